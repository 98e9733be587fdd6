"""SQL expressions for numeric parsing, string templates and place names."""

import re
from string import Formatter

from shirestats.functions.expressions import literal

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``inf`` and ``7d``."""
    number = f"CASE WHEN {text} RLIKE {literal(_DECIMAL_PATTERN)} THEN CAST({text} AS DOUBLE) END"
    return f"CASE WHEN abs({number}) < double('inf') THEN CAST({text} AS DOUBLE) END"


def parse_grouped_decimal(text: str) -> str:
    """Parse a decimal number that may use commas as thousands separators."""
    return parse_decimal(f"replace({text}, ',', '')")


def parse_area_code(code: str) -> str:
    """Parse an area code of 1 to 18 digits, returning null for codes such as ``US000``."""
    return rf"CASE WHEN {code} RLIKE r'\A\d{{1,18}}\z' THEN CAST({code} AS BIGINT) END"


def split_text(text: str, separator: str) -> str:
    """Split text on a literal separator, preserving empty items and whitespace."""
    pattern = separator if separator in ",\t" else re.escape(separator)
    return f"split({text}, {literal(pattern)})"


def split_item(text: str, separator: str, index: int) -> str:
    """Return the item of :func:`split_text` at a zero-based index, or null if out of range."""
    return f"get({split_text(text, separator)}, {index})"


def extract_county_name(place_name: str) -> str:
    """Extract ``Elm`` from ``Elm County, Northland``. Suffixes other than `` County`` are kept."""
    return f"replace({split_item(place_name, ',', 0)}, ' County', '')"


def contains_ignore_case(text: str, term: str) -> str:
    """Check whether the text contains ``term`` as a case-insensitive substring."""
    return f"{text} RLIKE {literal('(?iu)' + re.escape(term))}"


def fill_template(template: str) -> str:
    """Substitute each ``{column}`` placeholder, returning null if any of the columns is null."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if column:
            parts.append(f"CAST({column} AS STRING)")
    return f"concat({', '.join(parts)})"


def matches_template(text: str, template: str) -> str:
    """Check whether the text has the template's prefix and suffix. Supports Parquet pushdown."""
    prefix = template.partition("{")[0]
    suffix = template.rpartition("}")[2]
    return f"(startswith({text}, {literal(prefix)}) AND endswith({text}, {literal(suffix)}))"


def extract_partition_value(path: str, name: str) -> str:
    """Extract the value of a ``/name=value`` partition directory from a path, or null if absent."""
    return f"nullif(regexp_extract({path}, {literal(f'/{re.escape(name)}=([^/]*)')}, 1), '')"
