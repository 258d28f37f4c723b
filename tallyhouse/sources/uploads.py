"""Read and parse uploaded CSV files, each with its own header and column layout.

Files are read as splittable text, so large uploads are processed in parallel. An upload is either a file in
the landing directory, or a ``file_name=NAME`` directory of consecutive Spark part files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.parsing import csv_fields
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.slices import SlicedGroups
from tallyhouse.session import configured, get_default_parallelism, materialize, use_utc
from tallyhouse.sources import files

LINE_SCHEMA = "value string"

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, instead of the default of one task per directory."""
    return configured(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_default_parallelism(spark)
            )
        },
    )


def read_upload_text(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read all lines in the landing directory, along with their file split metadata."""
    use_utc(spark)
    if not files.exists(spark, landing_dir):
        raise MissingInputError(f"No landing folder at {landing_dir}")
    reader = spark.readStream if streaming else spark.read
    text_df = (
        reader.format("text")
        .schema(LINE_SCHEMA)
        .options(**_TEXT_READ_OPTIONS)
        .load(landing_dir)
    )
    line_text = F.rtrim("value", F.lit("\r")).alias("line_text")
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", line_text
    )


def parse_uploads(text_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse and materialize the data lines from :func:`read_upload_text`.

    Each row has a ``file_name``, a ``line_no``, and a global ``position`` across all files in name order.
    Rejected lines have a ``reason`` and their ``line_text``. Valid lines have a ``record`` struct with the
    fields in ``field_names``, and a ``has`` struct flagging which of them the file contains. Empty lines
    and repeated headers are skipped.
    """
    lines_df = materialize(
        text_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    fields = F.col("fields")
    expected_field_count = F.col("width")
    reject_reason = (
        F.when(expected_field_count.isNull(), "no_header")
        .when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) != expected_field_count, "field_count")
    )

    def build_struct(get_value: Callable[[Column], Column]) -> Column:
        return F.struct(
            *[
                get_value(F.col("places")[index]).alias(name)
                for index, name in enumerate(field_names)
            ]
        )

    return materialize(
        join_lookup(
            lines_df,
            _describe_splits(lines_df, field_names),
            _FILE_SPLIT_COLUMNS,
            "line_id",
        )
        .filter("line_text != '' AND line_text != header")
        .withColumn("fields", csv_fields(F.col("line_text")))
        .select(
            "file_name",
            (F.col("line_id") + F.col("to_line_no")).alias("line_no"),
            (F.col("line_id") + F.col("to_position")).alias("position"),
            F.when(reject_reason.isNotNull(), F.col("line_text")).alias("line_text"),
            reject_reason.alias("reason"),
            build_struct(lambda field_index: F.get(fields, field_index)).alias(
                "record"
            ),
            build_struct(lambda field_index: field_index >= 0).alias("has"),
        )
    )


def _describe_splits(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per split with its file's header, the indices of ``field_names``, and line number offsets.

    Line IDs are consecutive within a split, so adding a constant offset converts them to line numbers.
    """

    def get_line_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - F.col("lines") - F.col("first_id") + 1

    file_window = Window.partitionBy("upload").orderBy(*_FILE_SPLIT_COLUMNS)
    header_names = F.col("names")
    return (
        lines_df.groupBy(*_FILE_SPLIT_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            F.min_by("line_text", "line_id").alias("first_line"),
        )
        .withColumn(
            "upload", F.regexp_replace("file_path", r"(/file_name=[^/]*)/[^/]*\z", "$1")
        )
        .withColumn("header", F.first("first_line").over(file_window))
        .withColumn("names", csv_fields(F.col("header")))
        .select(
            *_FILE_SPLIT_COLUMNS,
            _upload_name(F.col("upload")).alias("file_name"),
            get_line_offset(file_window).alias("to_line_no"),
            get_line_offset(Window.orderBy(*_FILE_SPLIT_COLUMNS)).alias("to_position"),
            "header",
            F.when(F.col("header") != "", F.array_size(header_names)).alias("width"),
            F.transform(
                F.lit([*field_names]),
                lambda name: F.array_position(header_names, name).cast("int") - 1,
            ).alias("places"),
        )
    )


def _upload_name(path: Column) -> Column:
    """Extract the file name or partition value, mapping Spark's default partition name to an empty string."""

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    name = unescape(F.substring_index(path, "/", -1))
    partition_value = F.regexp_extract(
        name, r"=(?:__HIVE_DEFAULT_PARTITION__\z)?([^/]*)", 1
    )
    return F.when(name.startswith("file_name="), unescape(partition_value)).otherwise(
        name
    )


def read_records(
    spark: SparkSession, landing_dir: str, field_names: Sequence[str]
) -> DataFrame:
    """Read valid records from the landing directory, extracting ``field_names``, which must include ``tx_id``.

    ``record_no`` is a 1-based record number, set only for files without a ``tx_id`` column.
    """
    with limit_listing_parallelism(spark):
        text_df = read_upload_text(spark, landing_dir)
    valid_df = (
        parse_uploads(text_df, field_names)
        .filter("reason IS NULL")
        .drop("position", "line_text", "reason")
    )
    slices = SlicedGroups(valid_df.filter("NOT has.tx_id"), ["file_name"], ["line_no"])
    numbered_df = slices.running_sums({"record_no": F.lit(1)}).select(
        *valid_df.columns, "record_no"
    )
    return numbered_df.unionByName(
        valid_df.filter("has.tx_id"), allowMissingColumns=True
    )
