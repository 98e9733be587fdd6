"""Read corpus tables from Parquet."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.operators.sizes import estimate_size_bytes
from shirestats.storage.files import escape_glob

_MIN_BYTES_PER_TASK = 1 << 20
_MAX_REPARTITION_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``.

    A single small file often has only one row group and would be processed by a single task, so it
    is repartitioned first. Spark splits larger inputs without a shuffle.
    """
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        n_partitions > 1
        and size_bytes <= _MAX_REPARTITION_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df
