"""Session catalog views that switch to new data files atomically.

Each table is exposed as a view over a single *pointer* view, which unions the current Parquet
directories of all tables. Altering the pointer view is one catalog operation, so a failure cannot
leave some views on old data and others on new data. Catalyst prunes the other tables from a query
and pushes its filters down to the file scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shirestats.functions.expressions import literal
from shirestats.storage.files import escape_glob

POINTER_VIEW = "live_tables"


@dataclass(frozen=True)
class ViewTarget:
    """The Parquet path and schema behind a view, and the column names the view exposes.

    If ``path`` is ``None``, the view is empty.
    """

    path: str | None
    schema: StructType
    columns: Sequence[str]

    def row(self) -> str:
        values = (
            (
                _quote_identifier(field.name)
                if self.path
                else f"CAST(NULL AS {field.dataType.simpleString()})"
            )
            for field in self.schema
        )
        fields = (
            f"{literal(name)}, {value}" for name, value in zip(self.columns, values)
        )
        return f"named_struct({', '.join(fields)})"

    def source(self) -> str:
        return (
            f"parquet.{_quote_identifier(escape_glob(self.path))}"
            if self.path
            else "range(0)"
        )


class ViewCatalog:
    """Manages the views of one database. ``location`` is an empty directory for the database."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self._location = location

    def point_at(self, targets: Mapping[str, ViewTarget]) -> None:
        """Point each view at its target, skipping views that are already up to date."""
        sql = self.spark.sql
        pointer_view = f"{self.database}.{POINTER_VIEW}"
        query = _build_union_query(targets)
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {literal(self._location)}"
        )
        view_rows = sql(f"SHOW VIEWS IN {self.database}").collect()
        existing_views = {view.viewName for view in view_rows if not view.isTemporary}
        if POINTER_VIEW not in existing_views:
            sql(f"CREATE VIEW {pointer_view} AS {query}")
        elif (
            not sql(f"SHOW CREATE TABLE {pointer_view}")
            .collect()[0][0]
            .rstrip()
            .endswith(query)
        ):
            sql(f"ALTER VIEW {pointer_view} AS {query}")
        for name in targets.keys() - existing_views:
            view_query = f"SELECT {name}.* FROM {pointer_view} WHERE table_name = {literal(name)}"
            sql(
                f"CREATE VIEW {self.database}.{name} WITH SCHEMA EVOLUTION AS {view_query}"
            )


def _build_union_query(targets: Mapping[str, ViewTarget]) -> str:
    """Build a union with ``table_name`` and one struct per table, null for other tables' rows."""
    names, selects = sorted(targets), []
    for name in names:
        struct_columns = ", ".join(
            f"{targets[n].row() if n == name else 'NULL'} AS {n}" for n in names
        )
        selects.append(
            f"SELECT {literal(name)} AS table_name, {struct_columns} FROM {targets[name].source()}"
        )
    return " UNION ALL ".join(selects)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
