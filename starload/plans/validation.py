"""The quality gate of a load: which rules fire, and whether they block.

A run is loaded only when no blocking rule fires; the 'length' rule only
reports.  Rules are counted for any number of runs in one pass by grouping on
``batch_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators import quality
from starload.operators.staging import unparseable_dates

# Rule name -> whether it blocks the load.
RULES = {
    "not_null": True,
    "unique": True,
    "date": True,
    "decimal": True,
    "payment_column": True,
    "length": False,
}


def payment_column_missing(manifest: DataFrame, groups: Sequence[str] = ("batch_no",)) -> DataFrame:
    """Per run: 1 when none of its files has a PaymentDate column, 0 otherwise."""
    has = F.coalesce(F.array_contains("layout", "PaymentDate"), F.lit(False))
    return manifest.groupBy(*groups).agg(
        F.when(~F.bool_or(has), 1).otherwise(0)
        .cast("bigint").alias("violations")
    )


def rule_violations(staged: DataFrame, candidates: dict[str, DataFrame], manifest: DataFrame,
                    groups: Sequence[str] = ("batch_no",)) -> DataFrame:
    """Long table (groups..., rule, violations) of every rule that fired."""
    g = list(groups)
    counts = [
        quality.value_violations(candidates, g),
        quality.duplicate_order_numbers(candidates["facts"], g)
        .groupBy(*g).agg(F.count(F.lit(1)).alias("violations")).withColumn("rule", F.lit("unique")),
        unparseable_dates(staged).groupBy(*g).agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("date")),
        payment_column_missing(manifest, g).withColumn("rule", F.lit("payment_column")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rule_table(runs: DataFrame, violations: DataFrame, groups: Sequence[str] = ("batch_no",)) -> DataFrame:
    """One row per (run, rule): violations, blocking, loaded.

    ``runs`` lists the runs (one row per group value).  Rules that did not
    fire get 0 violations.
    """
    g = list(groups)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("blocking")) for r, b in RULES.items()])
    grid = runs.select(*g).distinct().select(*g, F.explode(rules).alias("_r")).select(*g, "_r.*")
    v = violations.groupBy(*g, "rule").agg(F.sum("violations").alias("violations"))
    t = grid.join(v, g + ["rule"], "left").withColumn(
        "violations", F.coalesce("violations", F.lit(0)).cast("bigint")
    )
    blocked = t.filter(F.col("blocking") & (F.col("violations") > 0)).select(*g).distinct() \
        .withColumn("_blocked", F.lit(True))
    return t.join(blocked, g, "left").select(
        *g, "rule", "violations", "blocking", F.coalesce(~F.col("_blocked"), F.lit(True)).alias("loaded")
    )
