"""Validate saved responses and split their payloads into records.

A *record* is an element of a JSON payload's data array or a line of a text payload. The parsers
in :mod:`shirestats.sources.parsers` return valid and rejected rows in one DataFrame so that each
payload is parsed only once. A rejected row has a ``reason``, the raw ``rejected`` text and, unless
the whole response is invalid, the record's ``position``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import literal, named_columns, is_in

VERDICT_OK = "ok"
QUARANTINE_COLUMNS = (
    "response_id",
    "request_path",
    "fetched_at",
    "position",
    "reason",
    "rejected",
)
_QUARANTINE_ONLY_COLUMNS = ("request_path", "position", "reason", "rejected")


@dataclass(frozen=True)
class JsonLayout:
    """The path to a JSON payload's record array, and the DDL type of one record."""

    path: Sequence[str]
    record: str

    def payload_type(self, record_type: str | None = None) -> str:
        ddl = f"array<{record_type or self.record}>"
        for field in reversed(self.path):
            ddl = f"struct<{field}: {ddl}>"
        return ddl


def _string_struct_type(fields: str) -> str:
    return f"struct<{', '.join(f'{field}: string' for field in fields.split())}>"


_ACCOUNTS_JSON_PATH = ("BEAAPI", "Results", "Data")
JSON_LAYOUTS = {
    "series": JsonLayout(("observations",), _string_struct_type("date value")),
    "survey": JsonLayout((), "array<string>"),
    "regional": JsonLayout(
        _ACCOUNTS_JSON_PATH,
        _string_struct_type(
            "Code GeoFips GeoName TimePeriod CL_UNIT UNIT_MULT DataValue"
        ),
    ),
    "national": JsonLayout(
        _ACCOUNTS_JSON_PATH,
        _string_struct_type(
            "TableName LineNumber TimePeriod METRIC_NAME UNIT_MULT DataValue"
        ),
    ),
}
# The keyword that must appear in the first line of each text feed.
HEADER_KEYWORDS = {
    "employment": "area_fips",
    "county_list": "FIPS",
    "abbreviations": "Abbreviations",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}
_RESPONSE_ERROR_EXPR = rf"""CASE
    WHEN NOT http_status <=> 200 THEN 'http_error'
    WHEN payload IS NULL OR NOT payload RLIKE r'[^ \t\r\n]' THEN 'empty'
    WHEN NOT {is_in("feed", [*JSON_LAYOUTS, *HEADER_KEYWORDS])} THEN 'unknown_feed' END"""


def with_verdict(responses: DataFrame) -> DataFrame:
    """Validate responses of any feed in a single pass and add the result as ``verdict``.

    The verdict is the first match among ``http_error``, ``empty``, ``unknown_feed``, ``malformed``
    (invalid or incomplete JSON), ``no_data`` (no records or no header) and ``ok``.
    """
    return _validate_responses(responses, list(JSON_LAYOUTS)).select(
        *responses.columns, "verdict"
    )


def parse_json_records(responses: DataFrame, feed: str) -> DataFrame:
    """Return a JSON feed's responses with their parsed ``records`` or a rejection ``reason``."""
    return _validate_responses(
        responses.where(f"feed = {literal(feed)}"), [feed]
    ).select(
        *responses.columns,
        *named_columns(reason=f"nullif(verdict, '{VERDICT_OK}')", records=f"_{feed}"),
    )


def parse_text_records(responses: DataFrame, feed: str) -> DataFrame:
    """Return a text feed's responses with their lines as ``records`` or a rejection ``reason``."""
    lines = r"split(replace(payload, '\r\n', '\n'), '\n')"
    return responses.where(f"feed = {literal(feed)}").select(
        "*", *named_columns(reason=_RESPONSE_ERROR_EXPR, records=lines)
    )


def explode_records(
    parsed_df: DataFrame, carry: Sequence[str] = (), skip: int = 0
) -> DataFrame:
    """Explode to one row per ``record`` after the first ``skip``, plus one per invalid response."""
    passthrough_columns = [
        "response_id",
        "request_path",
        "fetched_at",
        "reason",
        *carry,
    ]
    projected_df = parsed_df.select(
        *passthrough_columns,
        *named_columns(
            rejected="CASE WHEN reason IS NOT NULL THEN payload END",
            records="CASE WHEN reason IS NULL THEN records END",
        ),
    )
    exploded_df = projected_df.selectExpr(
        "*", "posexplode_outer(records) AS (position, record)"
    ).drop("records")
    return exploded_df.where(f"reason IS NOT NULL OR position >= {skip}")


def to_typed_rows(
    records_df: DataFrame,
    fields: Mapping[str, str],
    error_expr: str = "NULL",
    text: str = "NULL",
) -> DataFrame:
    """Project records to the parser output schema.

    A record for which ``error_expr`` is not null is rejected, with ``text`` as its raw content.
    """
    reason = f"coalesce(reason, {error_expr})"
    return records_df.select(
        "response_id",
        *named_columns(**fields),
        "fetched_at",
        *named_columns(
            request_path=f"CASE WHEN {reason} IS NOT NULL THEN request_path END",
            position=f"CASE WHEN {reason} IS NOT NULL THEN position END",
            reason=reason,
            rejected=f"""CASE WHEN reason IS NOT NULL THEN rejected
                              WHEN {error_expr} IS NOT NULL THEN {text} END""",
        ),
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    return parsed_df.where("reason IS NULL").drop(*_QUARANTINE_ONLY_COLUMNS)


def select_quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected responses and records of a parser's output."""
    return parsed_df.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column, so one write separates valid and rejected rows."""
    return parsed_df.select(
        "*", *named_columns(outcome="IF(reason IS NULL, 'accepted', 'quarantined')")
    )


def select_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that have a rejection ``reason``, in the quarantine schema."""
    return select_quarantined_rows(
        validated_df.select(
            "*", *named_columns(position="int(NULL)", rejected="payload")
        )
    )


def has_header_keyword(payload: str, feed: str) -> str:
    """Return a SQL predicate checking the payload's first line for the feed's header keyword."""
    return rf"contains(substring_index({payload}, '\n', 1), {literal(HEADER_KEYWORDS[feed])})"


def _validate_responses(responses: DataFrame, json_feeds: Sequence[str]) -> DataFrame:
    """Add ``verdict`` and a ``_<feed>`` column of parsed records for each JSON feed."""
    has_data = {feed: has_header_keyword("payload", feed) for feed in HEADER_KEYWORDS}
    has_data |= {feed: f"_{feed} IS NOT NULL" for feed in json_feeds}
    if "survey" in json_feeds:
        has_data["survey"] = (
            "size(_survey) > 0 AND forall(_survey, row -> row IS NOT NULL)"
        )
    feed_cases = " ".join(
        f"WHEN '{feed}' THEN {predicate}" for feed, predicate in has_data.items()
    )
    verdict = f"""CASE
        WHEN _problem IS NOT NULL THEN _problem
        WHEN {is_in("feed", json_feeds)} AND NOT _complete THEN 'malformed'
        WHEN CASE feed {feed_cases} END THEN '{VERDICT_OK}'
        ELSE 'no_data' END"""
    checked_df = responses.select("*", *named_columns(_problem=_RESPONSE_ERROR_EXPR))
    return _with_parsed_json(checked_df, json_feeds).select(
        "*", *named_columns(verdict=verdict)
    )


def _with_parsed_json(responses: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Add the ``_complete`` flag and the parsed records of each feed.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the
    payload is parsed as an object field and counted as an array element, each time followed by a
    sentinel. Trailing content may be valid in one of these wrappers, but never in both.

    Parsing with the declared schema is fast, but one element of the wrong type fails the whole
    array. The few payloads that fail are reparsed as variants, which lose only that element. If a
    payload has duplicate keys, which variants do not support, it is parsed element by element.
    """
    payload = f"CASE WHEN _problem IS NULL AND {is_in('feed', feeds)} THEN payload END"
    wrapped_json = F.expr(
        f"""concat('{{"', feed, '":', {payload}, ',"closed":true}}')"""
    )

    def parse_payload(record_type: str | None = None) -> Column:
        feeds_ddl = ", ".join(
            f"{feed} {JSON_LAYOUTS[feed].payload_type(record_type)}" for feed in feeds
        )
        return F.from_json(
            wrapped_json,
            f"{feeds_ddl}, closed boolean, failure string",
            _STRICT_JSON_OPTIONS,
        )

    def is_parsed(column: str) -> str:
        return f"({column}.failure IS NULL AND {column}.closed <=> true)"

    record_exprs = {}
    for feed in feeds:
        layout = JSON_LAYOUTS[feed]
        path = ".".join([feed, *layout.path])
        record_exprs[f"_{feed}"] = f"""CASE
            WHEN {is_parsed("_declared")} THEN _declared.{path}
            WHEN _variant IS NULL
                THEN transform(_elements.{path}, element -> from_json(element, '{layout.record}'))
            ELSE try_variant_get(_variant, '$.{path}', 'array<{layout.record}>') END"""
    is_complete = f"""({is_parsed("_declared")} OR _variant IS NOT NULL OR {is_parsed("_elements")})
        AND json_array_length(concat('[', {payload}, ',0]')) <=> 2"""
    needs_fallback = F.expr(f"NOT {is_parsed('_declared')}")
    fallbacks = {
        "_variant": F.try_parse_json(wrapped_json),
        "_elements": parse_payload("string"),
    }
    return (
        responses.withColumn("_declared", parse_payload())
        .withColumns(
            {
                name: F.when(needs_fallback, fallback)
                for name, fallback in fallbacks.items()
            }
        )
        .select(
            *responses.columns, *named_columns(_complete=is_complete, **record_exprs)
        )
    )
