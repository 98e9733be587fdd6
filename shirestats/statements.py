"""Reference SQL queries for verifying job output with DuckDB on a single machine.

Each ``<job>.sql`` file sits next to the job's module and reads the input tables by name. It is
written for clarity rather than scale and shares no logic with the Spark code. Three macros keep
the files short:

* ``@name`` inlines the query in ``name.sql`` as a subquery;
* ``pct(n, d)`` is n / d rounded to the nearest four-decimal double, ties to even, times 100;
* ``change(x, k)`` is the ``pct`` change of x from its k-row lag over the window named ``w``.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_CHANGE_MACRO_PATTERN = re.compile(r"\bchange\((\w+), (\d+)\)")
_PERCENT_MACRO_PATTERN = re.compile(r"\bpct\(([^(),]+), ([^(),]+)\)")
_INCLUDE_PATTERN = re.compile(r"@(\w+)")


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if SQL cannot reproduce its output exactly."""
    return _expand_sql(job.__name__) if job.__name__ in _find_sql_files() else None


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql = _PERCENT_MACRO_PATTERN.sub(lambda match: _percent_sql(*match.groups()), sql)
    sql = _CHANGE_MACRO_PATTERN.sub(lambda match: _change_sql(*match.groups()), sql)
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{_expand_sql(match[1])})", sql)


def _change_sql(value: str, offset: str) -> str:
    lagged_value = f"lag({value}, {offset}) OVER w"
    return _percent_sql(f"{value} - {lagged_value}", lagged_value)


def _percent_sql(numerator: str, denominator: str) -> str:
    quotient = f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"
    candidates = ", ".join(
        f"{{'gap': abs(q - {n} / 1e4), 'odd': abs({n} % 2), 'rounded': {n} / 1e4}}"
        for n in ("floor(q * 1e4)", "ceil(q * 1e4)")
    )
    return f"list_transform([{quotient}], lambda q: least({candidates}).rounded * 100 + 0e0)[1]"
