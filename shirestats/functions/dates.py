"""SQL expressions for years and dates. A year is stored as the date of its 1 January."""


def year_start(year: str) -> str:
    """Return 1 January of a numeric or string year, or null for values such as ``2020Q1``."""
    year_int = f"try_cast({year} AS INT)"
    return (
        f"CASE WHEN {year_int} BETWEEN 1 AND 9999 THEN make_date({year_int}, 1, 1) END"
    )


def is_in_or_after_year(date_expr: str, year: int) -> str:
    """Check whether a date is in or after ``year``. Supports Parquet predicate pushdown."""
    return f"{date_expr} >= DATE'{year:04d}-01-01'"


def is_year_start(date_expr: str) -> str:
    """Check whether a date is 1 January."""
    return f"dayofyear({date_expr}) = 1"


def parse_iso_date(text: str) -> str:
    """Parse ``yyyy-MM-dd``, returning null for other formats and invalid dates like 30 February."""
    return rf"CASE WHEN {text} RLIKE r'\A\d\d\d\d-\d\d-\d\d\z' THEN try_cast({text} AS DATE) END"
