"""SQL expressions for rates, changes, totals and the rounding of all published percentages."""

from collections.abc import Iterable

PERCENT_DIGITS = 4


def round_half_even(value: str, digits: int) -> str:
    """Round ``value`` to the nearest double with ``digits`` decimals, with ties to even.

    ``bround`` uses the decimal representation of a double, so it treats 0.15 as a tie and returns
    0.2. This function compares distances as doubles and returns 0.1. It never returns negative
    zero.
    """
    x, scale = f"({value})", f"1e{digits}D"
    lower = f"rint({x} * {scale} - 0.5D)"
    direction = f"signum(({x} - {lower} / {scale}) - (({lower} + 1D) / {scale} - {x}))"
    rounded = f"rint({lower} + 0.5D + {direction} * 0.5D) / {scale} + 0D"
    precision_limit = 2.0**52 / 10**digits
    return f"IF(abs({x}) < {precision_limit!r}D, {rounded}, {x})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null for a null operand or a zero denominator."""
    return f"try_divide({numerator}, {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute a published percentage by rounding the ratio first, then multiplying by 100."""
    return (
        f"{round_half_even(safe_divide(numerator, denominator), PERCENT_DIGITS)} * 100D"
    )


def percent_change(value: str, base: str) -> str:
    """Compute the percent change from ``base``. For rates, this is not in percentage points."""
    return percent(f"({value}) - ({base})", base)


def thousands_to_persons(thousands: str) -> str:
    """Convert a population in thousands to a count of persons."""
    return f"try_cast(rint(({thousands}) * 1000D) AS BIGINT)"


def sum_columns(columns: Iterable[str]) -> str:
    """Sum columns row-wise, returning null if any of them is null."""
    return "(" + " + ".join(columns) + ")"


def strict_sum(value: str, among: str | None = None) -> str:
    """Sum over a group, returning null if any value is null to avoid reporting a partial total.

    ``among`` is a predicate for the rows that require a value; ``value`` must be null elsewhere.
    """
    expected_count = f"count_if({among})" if among else "count(1)"
    return f"CASE WHEN count({value}) = {expected_count} THEN sum({value}) END"


def strict_mean(value: str) -> str:
    """Compute the unweighted mean over a group, returning null if any value is null."""
    return f"CASE WHEN count({value}) = count(1) THEN avg({value}) END"
