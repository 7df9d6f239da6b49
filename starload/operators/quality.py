"""Data-quality rules of the warehouse, as queries that return violating rows.

Parquet tables do not enforce NOT NULL or UNIQUE, so the declared constraints
are checked on the load candidates before anything is written.  Each check
makes one pass over its candidate frame: the names of the offending columns
are gathered in an array and exploded, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import measures
from starload.schema import MAX_TEXT_LENGTH, REQUIRED_COLUMNS

OUTPUTS = ["clients", "payments", "products", "facts"]

# Text columns checked against VARCHAR(255), per candidate output.
TEXT_BOUND_COLUMNS = {
    "clients": [
        "client_name",
        "delivery_address",
        "delivery_city",
        "delivery_postcode",
        "delivery_country",
        "delivery_contact_number",
    ],
    "payments": ["payment_billing_code", "payment_type", "currency"],
    "products": ["product_name", "product_type"],
    "facts": [],
}

MONEY_COLUMNS = ["unit_price", "total_price"]


def _flagged(df: DataFrame, output: str, flags: list[tuple[tuple, Column]], extra: list[str],
             groups: list[str]) -> DataFrame:
    """Explode (column, problem) flags into one row per violation."""
    if not flags:
        items = [F.struct(F.lit("").alias("column"), *[F.lit("").alias(e) for e in extra])]
        return (
            df.select(*groups, "RecordId", F.explode(F.array(*items)).alias("_v"))
            .filter(F.lit(False))
            .select(*groups, F.lit(output).alias("output"), "RecordId", "_v.*")
        )
    items = [
        F.when(cond, F.struct(F.lit(col).alias("column"), *[F.lit(v).alias(e) for e, v in zip(extra, tag)]))
        for (col, *tag), cond in flags
    ]
    return (
        df.select(*groups, "RecordId", F.explode(F.array_compact(F.array(*items))).alias("_v"))
        .select(*groups, F.lit(output).alias("output"), "RecordId", "_v.*")
    )


def not_null_violations(candidates: dict[str, DataFrame], groups: Sequence[str] = ()) -> DataFrame:
    """One row per (output, RecordId, column) where a NOT NULL column is null."""
    parts = []
    for output in OUTPUTS:
        df = candidates[output]
        flags = [((c,), F.col(c).isNull()) for c in REQUIRED_COLUMNS[output]]
        parts.append(_flagged(df, output, flags, [], list(groups)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_bound_violations(candidates: dict[str, DataFrame], groups: Sequence[str] = ()) -> DataFrame:
    """Text over 255 characters ('length'); money over DECIMAL(10,2) ('overflow')
    or with more than two decimals ('rounding')."""
    parts = []
    for output in OUTPUTS:
        df = candidates[output]
        flags = [
            ((c, "length"), F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False)))
            for c in TEXT_BOUND_COLUMNS[output]
        ]
        if output == "facts":
            for c in MONEY_COLUMNS:
                flags.append(((c, "overflow"), F.coalesce(measures.over_money_bound(F.col(c)), F.lit(False))))
                flags.append(((c, "rounding"), F.coalesce(measures.needs_rounding(F.col(c)), F.lit(False))))
        parts.append(_flagged(df, output, flags, ["problem"], list(groups)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_violations(candidates: dict[str, DataFrame], groups: Sequence[str] = ()) -> DataFrame:
    """``groups..., rule, violations``: how many values break the rules 'not_null',
    'decimal' (money over its bound) and 'length', counted in one pass over each output."""

    def broken(flags: list[Column]) -> Column:
        return F.sum(sum((F.coalesce(f, F.lit(False)).cast("long") for f in flags), F.lit(0)))

    parts = []
    for output in OUTPUTS:
        flags = {
            "not_null": [F.col(c).isNull() for c in REQUIRED_COLUMNS[output]],
            "decimal": [measures.over_money_bound(F.col(c)) for c in MONEY_COLUMNS if output == "facts"],
            "length": [F.length(c) > MAX_TEXT_LENGTH for c in TEXT_BOUND_COLUMNS[output]],
        }
        counts = candidates[output].groupBy(*groups).agg(*[broken(f).alias(rule) for rule, f in flags.items()])
        rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in flags])
        parts.append(counts.select(*groups, F.inline(rules)).where("violations > 0"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def foreign_key_violations(facts: DataFrame, clients: DataFrame, products: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Stored fact rows whose key has no row in its dimension (reported, not refused)."""
    parts = []
    for key, dim in (("client_key", clients), ("product_key", products), ("payment_key", payments)):
        orphans = facts.select("order_number", key).join(dim.select(key), key, "left_anti")
        parts.append(
            orphans.select("order_number", F.lit(key).alias("key_column"), F.col(key).alias("key_value"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_order_numbers(facts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Order numbers with two or more fact candidates in one batch."""
    return (
        facts.groupBy(*groups, "order_number")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter("rows >= 2")
    )
