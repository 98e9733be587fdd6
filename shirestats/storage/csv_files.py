"""Read and write CSV that works in spreadsheets and dashboards and round-trips losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shirestats.storage.files import escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with a header.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, validating their headers against the schema."""
    # With the default nullValue (an empty string), "" would be read back as null.
    null_sentinel = uuid4().hex
    options = {"multiLine": True, "enforceSchema": False, "nullValue": null_sentinel}
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **options, mode="FAILFAST"
    )
    return reader.csv(escape_glob(path))
