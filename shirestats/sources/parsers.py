"""Parsers for the seven raw feed formats.

Each parser takes saved responses and returns typed rows together with rejected rows; see
:mod:`shirestats.sources.responses` for how to separate them. Records and responses are not
deduplicated, and a malformed payload never fails a job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.dates import parse_iso_date
from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.functions.text import (
    extract_partition_value,
    parse_decimal,
    parse_grouped_decimal,
    split_text,
)
from shirestats.settings import DEFAULT_SETTINGS
from shirestats.sources.codes import EDUCATION_VARIABLES
from shirestats.sources.responses import (
    parse_json_records,
    explode_records,
    parse_text_records,
    to_typed_rows,
)

# Maps each output column to its CSV header name and SQL type.
ColumnSpecs = Mapping[str, tuple[str, str]]
EMPLOYMENT_COLUMNS: ColumnSpecs = {
    "area_fips": ("area_fips", "STRING"),
    "own_code": ("own_code", "INT"),
    "industry_code": ("industry_code", "STRING"),
    "data_year": ("year", "INT"),
    "annual_avg_estabs": ("annual_avg_estabs", "BIGINT"),
    "annual_avg_emplvl": ("annual_avg_emplvl", "BIGINT"),
}

# Matches a field after a comma. In a quoted field, commas before the closing quote are literal.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?+)*+[^,]*+)'
_TOKEN_PATTERN = r'"[^"]*+"|[^ \t]++'


def parse_series(
    responses: DataFrame, first_year: int = DEFAULT_SETTINGS.history_from
) -> DataFrame:
    """Parse time series observations from ``first_year`` onward.

    The series id comes from the request path, not the payload. Non-numeric values become null and
    their rows are kept; rows with an invalid date are rejected.
    """
    parsed_df = parse_json_records(responses, "series").select(
        "*",
        *named_columns(series_id=extract_partition_value("request_path", "series_id")),
    )
    records_df = (
        explode_records(parsed_df, carry=["series_id"])
        .select("*", *named_columns(day=parse_iso_date("record.date")))
        .where(f"record.date >= '{first_year:04d}' OR day IS NULL")
    )
    fields = {
        "series_id": "series_id",
        "obs_date": "day",
        "obs_value": parse_decimal("record.value"),
    }
    error_expr = "CASE WHEN day IS NULL THEN 'bad_date' END"
    return to_typed_rows(records_df, fields, error_expr, text="to_json(record)")


def parse_schooling(responses: DataFrame) -> DataFrame:
    """Parse education survey responses into one row per place and aliased variable.

    A payload is a header array followed by data arrays, and columns are resolved from each
    response's own header. The source uses a large negative sentinel for missing values, so
    negative values become null.
    """

    def column_index(name: str) -> str:
        return _column_index_expr("get(records, 0)", name)

    def parse_count(index: str) -> str:
        cell = f"get(record, {index})"
        return f"CASE WHEN {parse_decimal(cell)} >= 0 THEN CAST({cell} AS DOUBLE) END"

    variables = rows_of(
        {
            "variable_code": literal(code),
            "variable_alias": literal(alias),
            "estimate_at": column_index(f"{code}E"),
            "moe_at": column_index(f"{code}M"),
        }
        for alias, code in EDUCATION_VARIABLES.items()
    )
    layout = {
        f"{name.lower()}_at": column_index(name)
        for name in ("NAME", "state", "county", "us")
    }
    layout["variables"] = f"filter({variables}, variable -> variable.estimate_at >= 0)"
    layout["data_year"] = extract_partition_value("request_path", "year")
    parsed_df = parse_json_records(responses, "survey").select(
        "*", *named_columns(**layout)
    )
    estimates_df = (
        explode_records(parsed_df, carry=list(layout), skip=1)
        .selectExpr("*", "inline_outer(CASE WHEN reason IS NULL THEN variables END)")
        .where("reason IS NOT NULL OR variable_code IS NOT NULL")
    )
    county_fips = "concat(get(record, state_at), get(record, county_at))"
    fields = {
        "data_year": "data_year",
        "geoid": f"coalesce({county_fips}, get(record, us_at))",
        "place_name": "get(record, name_at)",
        "variable_code": "variable_code",
        "variable_alias": "variable_alias",
        "estimate": parse_count("estimate_at"),
        "moe": parse_count("moe_at"),
    }
    return to_typed_rows(estimates_df, fields)


def parse_regional_accounts(responses: DataFrame) -> DataFrame:
    """Parse county and state accounts without scaling. Markers such as ``(D)`` become null."""
    fields = {
        "line_code": "record.Code",
        "geo_fips": "record.GeoFips",
        "geo_name": "record.GeoName",
        "time_period": "record.TimePeriod",
        "cl_unit": "record.CL_UNIT",
        "unit_mult": "try_cast(record.UNIT_MULT AS INT)",
        "data_value": parse_grouped_decimal("record.DataValue"),
    }
    return to_typed_rows(
        explode_records(parse_json_records(responses, "regional")), fields
    )


def parse_national_accounts(responses: DataFrame) -> DataFrame:
    """Parse annual national accounts without scaling. Quarterly records are filtered out."""
    records_df = explode_records(parse_json_records(responses, "national")).where(
        r"reason IS NOT NULL OR record.TimePeriod RLIKE r'\A\d{4}\z'"
    )
    fields = {
        "table_code": "record.TableName",
        "line_number": "record.LineNumber",
        "time_period": "record.TimePeriod",
        "metric_name": "record.METRIC_NAME",
        "unit_mult": "try_cast(record.UNIT_MULT AS INT)",
        "data_value": parse_grouped_decimal("record.DataValue"),
    }
    return to_typed_rows(records_df, fields)


def parse_employment(responses: DataFrame) -> DataFrame:
    """Parse employment rows from CSV files whose column order varies.

    Spark's CSV reader applies a schema by position, so columns are resolved from each file's own
    header instead. A line with more or fewer fields than the header is rejected.
    """
    files_df = with_employment_layout(
        parse_text_records(responses, "employment"), "records[0]"
    )
    layout_columns = [*(f"{name}_at" for name in EMPLOYMENT_COLUMNS), "width"]
    return parse_employment_records(explode_records(files_df, layout_columns, skip=1))


def with_employment_layout(
    files: DataFrame, header_line: str, columns: ColumnSpecs = EMPLOYMENT_COLUMNS
) -> DataFrame:
    """Add each file's field count (``width``) and column indexes (``<column>_at``).

    A file whose header lacks the area column gets a rejection ``reason``.
    """
    header = f"transform({_split_csv_fields(header_line)}, field -> {_unquote_csv_field('field')})"
    indexes = {
        f"{name}_at": _column_index_expr("header", csv_name)
        for name, (csv_name, _) in columns.items()
    }
    header_df = files.select("*", *named_columns(header=header))
    layout_df = header_df.select(
        *files.columns, *named_columns(**indexes, width="size(header)")
    )
    return _require_header(layout_df, "area_fips_at >= 0")


def parse_employment_records(
    records_df: DataFrame,
    columns: ColumnSpecs = EMPLOYMENT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV lines (``record``) into typed rows using their file's layout columns."""
    raw_fields = {
        name: f"CASE WHEN size(cells) = width THEN {_unquote_csv_field(f'get(cells, {name}_at)')} END"
        for name in columns
    }
    lines_df = (
        records_df.where("NOT record <=> ''")
        .select("*", *named_columns(cells=_split_csv_fields("record")))
        .select("*", *named_columns(**raw_fields))
    )
    fields = {name: name for name in keep} | {
        name: f"CASE WHEN {name} NOT IN ('', ' ') THEN try_cast({name} AS {data_type}) END"
        for name, (_, data_type) in columns.items()
    }
    error_expr = "CASE WHEN size(cells) <> width THEN 'wrong_field_count' END"
    return to_typed_rows(lines_df, fields, error_expr, text="record")


def parse_county_list(responses: DataFrame) -> DataFrame:
    """Parse counties from tab-separated text with the header FIPS, Name, State.

    Fields are trimmed and unquoted; codes remain strings to preserve leading zeros.
    """

    def split_fields(line: str) -> str:
        raw_fields = split_text(line, "\t")
        return f"transform({raw_fields}, field -> {_unquote('trim(field)')})"

    has_header = f"{split_fields('records[0]')} = array('FIPS', 'Name', 'State')"
    parsed_df = _require_header(
        parse_text_records(responses, "county_list"), has_header
    )
    lines_df = (
        explode_records(parsed_df, skip=1)
        .where("NOT record <=> ''")
        .select("*", *named_columns(cells=split_fields("record")))
    )
    fields = {
        "fips": "get(cells, 0)",
        "county_name": "get(cells, 1)",
        "state_abbr": "get(cells, 2)",
    }
    error_expr = """CASE WHEN size(cells) <> 3 THEN 'wrong_field_count'
                      WHEN array_contains(cells, '') THEN 'empty_field' END"""
    return to_typed_rows(lines_df, fields, error_expr, text="record")


def parse_abbreviations(responses: DataFrame) -> DataFrame:
    """Parse county names and abbreviations delimited by spaces or tabs.

    A quoted name is a single token. The header may repeat, so it is detected by content rather
    than position. The state comes from the request path.
    """
    parsed_df = parse_text_records(responses, "abbreviations").select(
        "*", *named_columns(state_abbr=extract_partition_value("request_path", "state"))
    )
    raw_tokens = f"regexp_extract_all(record, {literal(_TOKEN_PATTERN)}, 0)"
    lines_df = (
        explode_records(parsed_df, carry=["state_abbr"])
        .select(
            "*",
            *named_columns(
                tokens=f"transform({raw_tokens}, token -> {_unquote('token')})"
            ),
        )
        .where(
            "reason IS NOT NULL OR tokens NOT IN (array(), array('Name', 'Abbreviations'))"
        )
    )
    fields = {
        "state_abbr": "state_abbr",
        "county_name": "get(tokens, 0)",
        "abbreviation": "get(tokens, 1)",
    }
    error_expr = "CASE WHEN size(tokens) <> 2 THEN 'wrong_field_count' END"
    return to_typed_rows(lines_df, fields, error_expr, text="record")


def _require_header(df: DataFrame, has_header: str) -> DataFrame:
    reason = f"coalesce(reason, CASE WHEN NOT ({has_header}) THEN 'no_data' END)"
    return df.withColumn("reason", F.expr(reason))


def _split_csv_fields(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), {literal(_CSV_FIELD_PATTERN)}, 1)"


def _column_index_expr(header: str, name: str) -> str:
    """Return SQL for a column's zero-based index. A missing one is -1, so ``get`` yields null."""
    return f"CAST(array_position({header}, {literal(name)}) AS INT) - 1"


def _is_quoted(text: str) -> str:
    return f"""startswith({text}, '"') AND endswith({text}, '"') AND {text} <> '"'"""


def _strip_outer_quotes(text: str) -> str:
    return f"substr({text}, 2, length({text}) - 2)"


def _unquote(text: str) -> str:
    return f"IF({_is_quoted(text)}, {_strip_outer_quotes(text)}, {text})"


def _unquote_csv_field(text: str) -> str:
    return f"""IF({_is_quoted(text)}, replace({_strip_outer_quotes(text)}, '""', '"'), {text})"""
