"""The way of every delivered line: loaded, a repeat of another line, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import text
from starload.plans import runs as R


def fact_sources(facts: DataFrame, outcomes: list[R.RunOutcome]) -> DataFrame:
    """``order_number`` of every fact with the line it was appended from.

    That is the first line, by record number, with the order number in the run that
    appended the fact: an accepted run holds one version of each order line. Facts
    stored before the first run have no line.
    """
    found = facts.select("order_number", "loaded_run")
    loaded = [o.staged.select("OrderNumber", "batch_no", "RecordId", "file_id", "line_no") for o in outcomes if o.loaded]
    if not loaded:
        return found.select("order_number", *[F.lit(None).cast("bigint").alias(c) for c in ("source_file_id", "source_line_no")])
    lines = loaded[0]
    for more in loaded[1:]:
        lines = lines.unionByName(more)
    first = lines.groupBy(F.col("OrderNumber").alias("order_number"), F.col("batch_no").alias("loaded_run")).agg(
        F.min(F.struct("RecordId", "file_id", "line_no")).alias("_first"))
    return found.join(first, ["order_number", "loaded_run"], "left").select(
        "order_number", F.col("_first.file_id").alias("source_file_id"), F.col("_first.line_no").alias("source_line_no"))


def trace_lines(raw: DataFrame, inbox: R.Inbox, outcomes: list[R.RunOutcome], facts: DataFrame) -> DataFrame:
    """Every raw line with its ``fate`` and, if its order is in the warehouse, the source line.

    Fates, the first that holds: ``not_csv``, ``long`` (more fields than the header),
    ``rejected_file`` (an unreadable measure), ``refused_run``, ``loaded``, ``repeat``.
    """
    refused = [b for o in outcomes if not o.loaded for b in o.batches]
    rejected = inbox.rejects.select("file_id", F.lit(True).alias("_rejected"))
    left_out = (
        F.when(~text.is_csv_name(F.col("file_name")), "not_csv")
        .when(F.col("is_long"), "long")
        .when(F.col("_rejected"), "rejected_file")
        .when(F.col("batch_no").isin(refused), "refused_run")
    )
    judged = raw.select("file_id", "line_no", "file_name", "batch_no", "is_long", "OrderNumber").join(
        rejected, "file_id", "left").withColumn("_out", left_out)
    # Lines left out look for no source, so they carry no key into the join.
    sought = judged.withColumn("order_number", F.when(F.col("_out").isNull(), F.col("OrderNumber")))
    source = [F.col("source_file_id"), F.col("source_line_no")]
    own = (source[0] == F.col("file_id")) & (source[1] == F.col("line_no"))
    return sought.join(fact_sources(facts, outcomes), "order_number", "left").select(
        "file_id", "line_no", F.coalesce("_out", F.when(own, "loaded").otherwise("repeat")).alias("fate"), *source)
