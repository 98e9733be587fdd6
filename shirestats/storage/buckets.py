"""A bucketed (pre-shuffled) table whose parts can be replaced independently."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shirestats.functions.expressions import literal
from shirestats.storage.files import escape_glob
from shirestats.storage.tables import Table, no_check


class BucketedTable(Table):
    """A table of named parts that share a schema, each bucketed by ``key`` into ``n_buckets``.

    All parts are read as one relation whose partitioning Spark knows, so aggregations, joins and
    windows on the key need no shuffle. Parts with a different bucket count are treated as missing.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, n_buckets: int
    ) -> None:
        super().__init__(spark, path)
        self.key, self.n_buckets = key, n_buckets
        self._committing = Lock()

    def stamps(self) -> dict[str, str]:
        """Return each part's stamp, which identifies the inputs it was built from."""
        version = self.current()
        return json.loads(version.stamp).get(str(self.n_buckets), {}) if version else {}

    def replace_part(
        self, name: str, df: DataFrame, stamp: str, check: Callable[[], None] = no_check
    ) -> None:
        """Overwrite a part with one file per bucket. Several parts may be replaced concurrently."""
        self._write_part(name, df, stamp, check, extend=False)

    def extend_part(
        self, name: str, df: DataFrame, stamp: str, check: Callable[[], None] = no_check
    ) -> None:
        """Like :meth:`replace_part`, but append. ``stamp`` covers both existing and new rows."""
        self._write_part(name, df, stamp, check, extend=True)

    def read(self) -> DataFrame:
        version = self._required()
        if not self.stamps():
            raise ValueError(
                f"{self.folder.path} is not stored in {self.n_buckets} buckets"
            )
        with self._declared(
            version.layers, StructType.fromJson(version.schema)
        ) as table_name:
            return self.spark.table(table_name)

    def _write_part(
        self,
        name: str,
        df: DataFrame,
        stamp: str,
        check: Callable[[], None],
        extend: bool,
    ) -> None:
        """Write and commit a layer under the role ``<name>``, or ``<name>+<layer>`` if appending."""
        layer = self.new_subfolder()
        self.folder.make(layer)
        with self._declared([layer], df.schema) as table_name:
            df.repartition(self.n_buckets, self.key).write.insertInto(table_name)
        check()
        with self._committing:
            stamps = self.stamps()
            retained_parts = stamps.keys() if extend else stamps.keys() - {name}
            current_roles = self.current().companions if stamps else {}
            roles = {
                role: path
                for role, path in current_roles.items()
                if role.partition("+")[0] in retained_parts
            }
            roles[f"{name}+{layer}" if extend else name] = layer
            state = json.dumps({self.n_buckets: stamps | {name: stamp}})
            self.commit(list(roles.values()), df.schema, roles, state)

    @contextmanager
    def _declared(self, layers: list[str], schema: StructType) -> Iterator[str]:
        """Temporarily register the layers as an external bucketed table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        """
        table_name = f"shirestats_{uuid4().hex}"
        location = f"{escape_glob(self.folder.qualified())}/{{{','.join(layers)}}}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS
                LOCATION {literal(location)}"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
