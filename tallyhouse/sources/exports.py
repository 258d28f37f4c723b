"""CSV exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import LocationInUseError
from tallyhouse.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one file per partition to an empty directory. Nulls become empty fields, and empty strings ``""``."""
    if files.has_content(df.sparkSession, path):
        raise LocationInUseError(f"{path} is not empty")
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by :func:`write_csv`."""
    # Empty fields are always read as null. A unique null sentinel prevents "" from being read as null too.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)
