"""Key lookups, the fact build and the fact append rules.

Lookups are inner equi-joins of staged lines to a dimension's business key;
lines without a match drop out.  The planner broadcasts a dimension whose
stored size is under the broadcast threshold; otherwise it is a shuffle join,
and adaptive execution splits the partition of a hot client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import money
from starload.operators.dedup import dedup_fact_orders

LINE_KEYS = ["file_id", "line_no"]


def lookup_client_key(staged: DataFrame, clients: DataFrame) -> DataFrame:
    dim = clients.select("client_name", "client_key")
    return staged.join(dim, "client_name", "inner")


def lookup_product_key(staged: DataFrame, products: DataFrame) -> DataFrame:
    dim = products.select(F.col("product_name").alias("ProductName"), "product_key")
    return staged.join(dim, "ProductName", "inner")


def lookup_payment_key(staged: DataFrame, payments: DataFrame) -> DataFrame:
    dim = payments.select(F.col("payment_billing_code").alias("PaymentBillingCode"), "payment_key")
    return staged.join(dim, "PaymentBillingCode", "inner")


FACT_BUILD_COLUMNS = [
    "RecordId",
    "order_number",
    "client_key",
    "product_key",
    "payment_key",
    "unit_price",
    "product_quantity",
    "total_price",
]


def build_fact_orders(staged: DataFrame, clients: DataFrame, products: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Batch fact rows: three key lookups, then keep-first per order number and measures."""
    lines = staged.select(
        "RecordId", "OrderNumber", "client_name", "ProductName", "PaymentBillingCode",
        "unit_price", "product_quantity", "total_price",
    )
    keyed = lookup_payment_key(lookup_product_key(lookup_client_key(lines, clients), products), payments)
    facts = dedup_fact_orders(keyed, carry=["client_key", "product_key", "payment_key"])
    return facts.select(*FACT_BUILD_COLUMNS)


MEASURES = ["unit_price", "product_quantity", "total_price"]


def _measured(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Order numbers and measures of stored and new rows, money as DECIMAL(10,2), with their origin."""
    st = stored.select(
        "order_number", "unit_price", "product_quantity", "total_price",
        F.lit(True).alias("_stored"), F.lit(False).alias("_new"),
    )
    nw = new.select(
        "order_number",
        money(F.col("unit_price")).alias("unit_price"),
        "product_quantity",
        money(F.col("total_price")).alias("total_price"),
        F.lit(False).alias("_stored"), F.lit(True).alias("_new"),
    )
    return st.unionByName(nw)


def _versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct versions of each order number's measures with their origin."""
    return _measured(stored, new).groupBy("order_number", *MEASURES).agg(
        F.max("_stored").alias("in_stored"), F.max("_new").alias("in_new"))


def conflicting_orders(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Order numbers that ``append_status`` calls 'conflict', found in one aggregation.

    They have two versions if a measure differs between rows or is missing in some only.
    """
    rows = F.count(F.lit(1))
    differs = [(F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < rows)) for c in MEASURES]
    several = F.coalesce(differs[0], F.lit(False))
    for d in differs[1:]:
        several = several | F.coalesce(d, F.lit(False))
    return _measured(stored, new).groupBy("order_number").agg(several.alias("_several")).filter("_several").select(
        "order_number")


def order_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per order number: versions, whether stored holds it, whether new rows hold it,
    and whether every new row equals a stored version."""
    v = _versions(stored, new)
    return v.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("in_stored").alias("stored"),
        F.max("in_new").alias("has_new"),
        F.min(F.when(F.col("in_new"), F.col("in_stored"))).alias("new_all_stored"),
    )


def check_unique(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Order numbers with two or more measure versions among stored and new rows."""
    return order_versions(stored, new).filter(F.col("versions") >= 2).select(
        "order_number", "versions", "stored"
    )


def append_status(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per order number: 'stored', 'replay', 'new' or 'conflict', with its version count."""
    ov = order_versions(stored, new)
    status = (
        F.when(F.col("versions") >= 2, "conflict")
        .when(~F.col("has_new"), "stored")
        .when(F.col("stored"), "replay")
        .otherwise("new")
    )
    return ov.select("order_number", status.alias("status"), "versions")


def facts_to_append(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Built facts (warehouse types) that equal no stored fact on number and measures.

    Prices that differ only beyond the second decimal are one version, so the
    earliest of them is kept.
    """
    keys = ["order_number", "unit_price", "product_quantity", "total_price"]
    carried = ["client_key", "product_key", "payment_key"]
    typed = built.withColumns({c: money(F.col(c)) for c in ("unit_price", "total_price")})
    first = typed.groupBy(*keys).agg(F.min(F.struct("RecordId", *carried)).alias("_first")).select(*keys, "_first.*")
    rows = first.select("order_number", *carried, "unit_price", "product_quantity", "total_price")
    st = stored.select(*keys)
    return rows.join(st, [rows[k].eqNullSafe(st[k]) for k in keys], "left_anti")
