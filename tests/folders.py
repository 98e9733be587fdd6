"""Helpers for writing small Parquet input tables in tests."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shirestats.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def year_start(year: int) -> date:
    return date(year, 1, 1)


def fetch_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day)


def write_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table to ``data_dir``; tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
