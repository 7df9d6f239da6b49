"""Load candidates: the first line of each distinct combination, by RecordId.

Keep-first is an aggregate, ``min(struct(RecordId, ...))`` grouped by the
dedup key, not a window: partial aggregation before the shuffle collapses a
hot key (one client owns a tenth of the lines) to one row per task, where a
window would send all of its lines to a single task.  Grouping treats null as
equal to null, as the dedup rules require.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.runtime import materialize, side_by_side


def keep_first(df: DataFrame, keys: Sequence[str], carry: Sequence[str],
               order: str = "RecordId") -> DataFrame:
    """One row per distinct ``keys``: the ``carry`` columns of its smallest ``order``.

    Without ``carry`` a hash table does it; other columns make Spark sort the rows.
    """
    if not carry:
        return df.groupBy(*keys).agg(F.min(order).alias(order))
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("_first")
    return df.groupBy(*keys).agg(winner).select(
        *keys, F.col(f"_first.{order}").alias(order), *[F.col(f"_first.{c}").alias(c) for c in carry]
    )


def dedup_clients(staged: DataFrame, groups: Sequence[str] = (), carry: Sequence[str] = ("OrderNumber",)) -> DataFrame:
    """First line per lower-cased client name and delivery fields."""
    g = list(groups)
    keys = [
        "client_name",
        "delivery_address",
        "delivery_city",
        "delivery_postcode",
        "delivery_country",
        "delivery_contact_number",
    ]
    src = staged.select(
        *g,
        "RecordId",
        "OrderNumber",
        "client_name",
        F.col("DeliveryAddress").alias("delivery_address"),
        F.col("DeliveryCity").alias("delivery_city"),
        F.col("DeliveryPostcode").alias("delivery_postcode"),
        F.col("DeliveryCountry").alias("delivery_country"),
        F.col("DeliveryContactNumber").alias("delivery_contact_number"),
    )
    return keep_first(src, g + keys, carry).select(*g, "RecordId", *carry, *keys)


def dedup_payments(staged: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """First line per billing code, with its type, parsed date and currency."""
    g = list(groups)
    src = staged.select(
        *g,
        "RecordId",
        "OrderNumber",
        F.col("PaymentBillingCode").alias("payment_billing_code"),
        F.col("PaymentType").alias("payment_type"),
        "payment_date",
        F.col("Currency").alias("currency"),
    )
    return keep_first(
        src, g + ["payment_billing_code"], ["OrderNumber", "payment_type", "payment_date", "currency"]
    ).select(*g, "RecordId", "OrderNumber", "payment_billing_code", "payment_type", "payment_date", "currency")


def dedup_products(staged: DataFrame, groups: Sequence[str] = (), carry: Sequence[str] = ("OrderNumber",)) -> DataFrame:
    """First line per product name and type (exact, case-sensitive)."""
    g = list(groups)
    src = staged.select(
        *g,
        "RecordId",
        "OrderNumber",
        F.col("ProductName").alias("product_name"),
        F.col("ProductType").alias("product_type"),
    )
    return keep_first(src, g + ["product_name", "product_type"], carry).select(
        *g, "RecordId", *carry, "product_name", "product_type"
    )


FACT_KEYS = ["order_number", "unit_price", "product_quantity", "total_price"]


def dedup_fact_orders(lines: DataFrame, carry: Sequence[str] = (),
                      groups: Sequence[str] = ()) -> DataFrame:
    """First line per order number and measures; other columns are not compared.

    ``lines`` are staged lines (or lines with looked-up keys, whose key columns
    are named in ``carry``).
    """
    g = list(groups)
    src = lines.select(
        *g,
        "RecordId",
        F.col("OrderNumber").alias("order_number"),
        "unit_price",
        "product_quantity",
        "total_price",
        *carry,
    )
    return keep_first(src, g + FACT_KEYS, list(carry)).select(*g, "RecordId", *FACT_KEYS, *carry)


def load_candidates(staged: DataFrame, groups: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four candidate outputs of a staged batch, by output name.

    With ``groups`` (such as ``batch_no``) each group is deduplicated on its own.
    Clients and products come without the order number of their first line, which
    no dimension holds.
    """
    return {
        "clients": dedup_clients(staged, groups, carry=()),
        "payments": dedup_payments(staged, groups),
        "products": dedup_products(staged, groups, carry=()),
        "facts": dedup_fact_orders(staged, groups=groups),
    }


def written_candidates(staged: DataFrame, groups: Sequence[str] = (), by: str | None = None) -> dict[str, DataFrame]:
    """The candidates, written once (``by`` as in ``materialize``) for the checks and loads that read them."""
    return side_by_side(staged.sparkSession, {
        name: partial(materialize, df, name, by) for name, df in load_candidates(staged, groups).items()})
