"""Execution helpers shared by every job: materialising and numbering.

Nothing here collects data to the driver.  Intermediate results that several
outputs must see identically (the numbered batch, each run's warehouse state)
are written as parquet under the shared folder named by ``spark.checkpoint.dir``
so that a lost executor recomputes nothing nondeterministic and lineage stays
short.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per ordering bucket when numbering rows without a global window.
INDEX_BUCKET_ROWS = 1 << 20


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be a folder every executor can reach (HDFS, object
    store); the session owner sets it with ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: starload materialises intermediate "
            "tables there, so point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the scratch root."""
    return f"{scratch_root(spark)}/starload-{uuid.uuid4().hex}/{name}"


def materialize(df: DataFrame, name: str = "table", by: str | None = None) -> DataFrame:
    """Write ``df`` once as parquet in the scratch folder and read it back.

    Every later action sees exactly the same rows, and lineage is cut. With ``by``
    each value of that column has files of its own, so a filter on it reads no others.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    if by:
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def written(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """``df`` written once as a new table in ``folder``, else as an intermediate table."""
    if folder is None:
        return materialize(df, name)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def side_by_side(spark: SparkSession, actions: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """The results of independent Spark actions, started together so that small jobs share the cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(action)) for name, action in actions.items()}
        return {name: job.result() for name, job in started.items()}


def scalar(df: DataFrame, default=None):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    if row is None or row[0] is None:
        return default
    return row[0]


def running_offsets(counts: DataFrame, order: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``counts`` with ``_off``: the sum of ``_n`` over the rows before each in ``order``.

    The counts are range-partitioned and summed within each partition; only the
    totals, one row per partition, pass through a window over all of them.  The
    result is written, so the planner knows its size when it joins.
    """
    groups = list(groups)

    def before(partition: list[str], by: Sequence[str]):
        return Window.partitionBy(*partition).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)

    placed = materialize(
        counts.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()), "counts"
    )
    totals = placed.groupBy(*groups, "_part").agg(F.sum("_n").alias("_total")).select(
        *groups, "_part", F.coalesce(F.sum("_total").over(before(groups, ["_part"])), F.lit(0)).alias("_base")
    )
    inside = F.coalesce(F.sum("_n").over(before([*groups, "_part"], order)), F.lit(0))
    summed = placed.withColumn("_inside", inside).join(totals, [*groups, "_part"])
    return materialize(
        summed.withColumn("_off", F.col("_base") + F.col("_inside")).drop("_part", "_base", "_inside"), "offsets"
    )


def consecutive_index(
    df: DataFrame,
    order: Sequence[str],
    buckets: Sequence[Column],
    out: str,
    start: int | Column = 0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Number rows start, start+1, ... in ``order``, gap-free, within each of ``groups``.

    A global window would move every row to one task.  Instead rows fall into
    ordered buckets (``buckets``: columns whose lexicographic order agrees with
    ``order`` and which hold a bounded number of rows each).  A small table of
    per-bucket counts gets a running sum, which is joined back, and a window
    partitioned by bucket numbers the rows inside it.  ``order`` must be unique
    within a group.

    The join and the window use the same keys, so one shuffle of the rows by
    bucket serves both; the offsets table is one row per bucket.  ``start``
    may be a Column, such as a scalar subquery over a stored table.
    """
    bnames = [f"_bucket{i}" for i in range(len(buckets))]
    b = df.select("*", *[c.alias(n) for c, n in zip(buckets, bnames)])
    keys = list(groups) + bnames
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*groups).orderBy(*bnames)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = b.join(offsets, keys, "inner")
    within = Window.partitionBy(*keys).orderBy(*order)
    first = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(
        out, (first + F.col("_off") + F.row_number().over(within) - 1).cast("bigint")
    ).drop(*bnames, "_off")


def index_by_unique_long(df: DataFrame, order: str, out: str, start: int | Column = 0,
                         groups: Sequence[str] = ()) -> DataFrame:
    """``consecutive_index`` for a unique BIGINT order column such as RecordId."""
    return consecutive_index(
        df, [order], [F.floor(F.col(order) / INDEX_BUCKET_ROWS)], out, start, groups
    )


def tune_session(spark: SparkSession) -> None:
    """Settings the jobs rely on, unless set already.

    Adaptive execution splits skewed join partitions (one client may own a
    tenth of all lines) and coalesces small shuffle partitions.  The JVM never
    compiles methods of more than 8000 bytes, so Spark should not generate them:
    parsing the dates of wide rows took more than twice as long.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    for k, v in defaults.items():
        try:
            if spark.conf.get(k, None) is None:
                spark.conf.set(k, v)
        except Exception:
            pass
