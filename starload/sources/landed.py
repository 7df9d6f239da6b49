"""Order lines that have already been landed as tables.

A landing job (or the shops' upload service) may split every delivered file
into a ``feed_files`` manifest (one row per file: name, header layout,
encoding, delivery run) and ``order_lines`` (one row per data line, each field
as the text that stood in the file, plus the surplus fields of over-long
lines).  This module turns those two tables into the *raw line* frame that the
CSV inbox reader also produces, so every operator downstream is shared.

Raw line frame columns: ``file_id``, ``file_name``, ``batch_no``, ``line_no``,
``n_header`` (fields in the file's header), ``n_fields`` (fields on the line),
``is_long`` (more fields than the header), ``is_short`` (fewer fields),
the sixteen feed columns and ``Notes`` as untouched text, and
``extra_fields`` (surplus fields of an over-long line, else null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.schema import TEXT_COLUMNS

RAW_KEYS = ["file_id", "file_name", "batch_no", "line_no", "n_header", "n_fields", "is_long", "is_short"]
RAW_COLUMNS = RAW_KEYS + TEXT_COLUMNS + ["extra_fields"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def manifest(feed_files: DataFrame) -> DataFrame:
    """The per-file manifest: id, name, run, encoding and header layout."""
    return feed_files.select(
        "file_id",
        "file_name",
        F.col("batch_no").cast("int").alias("batch_no"),
        "encoding",
        "layout",
        F.coalesce(F.size("layout"), F.lit(0)).cast("int").alias("n_header"),
    )


def raw_lines(feed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Raw line frame from the landed manifest and lines.

    The manifest has one row per file, so the planner broadcasts it by its
    measured size; the lines are never shuffled here.
    """
    files = manifest(feed_files).select(
        "file_id", "file_name", "batch_no", "n_header",
        F.array_position(F.lit(TEXT_COLUMNS), F.try_element_at("layout", F.lit(-1))).cast("int").alias("_last"),
    )
    lines = order_lines.select("file_id", "line_no", *TEXT_COLUMNS, "extra_fields")
    texts = F.array(*TEXT_COLUMNS)
    is_long = F.col("extra_fields").isNotNull()
    is_short = ~is_long & (F.col("n_header") > 0) & F.get(texts, F.col("_last") - 1).isNull()
    n_fields = (
        F.when(is_long, F.col("n_header") + F.size("extra_fields"))
        .when(is_short, F.size(F.array_compact(texts)))
        .otherwise(F.col("n_header"))
    )
    return lines.join(files, "file_id", "inner").select(
        *RAW_COLUMNS[:5], n_fields.cast("int").alias("n_fields"), is_long.alias("is_long"),
        is_short.alias("is_short"), *TEXT_COLUMNS, "extra_fields",
    )


def raw_lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw line frame from a folder holding ``feed_files`` and ``order_lines``."""
    return raw_lines(read_table(spark, folder, "feed_files"), read_table(spark, folder, "order_lines"))
