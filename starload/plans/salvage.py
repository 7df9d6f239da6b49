"""Loading the good lines of refused runs.

A run is refused as a whole, but its faults lie in single lines. Those are set
aside with their reasons, and the others are loaded as one further run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import measures
from starload.plans import runs as R
from starload.plans.warehouse import Warehouse
from starload.runtime import materialize
from starload.schema import FEED_COLUMNS


def _cents(price: Column) -> Column:
    """A price to two decimals, however large."""
    return F.round(price.try_cast("decimal(38,10)"), 2)


def conflicting_orders(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Order numbers with several versions of their measures among lines and facts."""
    version = [_cents(F.col("unit_price")).alias("unit"), "product_quantity", _cents(F.col("total_price")).alias("total")]
    versions = staged.select(F.col("OrderNumber").alias("order_number"), *version).union(
        facts.select("order_number", *version)).distinct()
    return versions.groupBy("order_number").count().where("count > 1").select(F.col("order_number").alias("OrderNumber"))


def with_reasons(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Staged lines with ``reasons``, the faults that keep each from being loaded.

    ``null``: a field other than the contact number is missing; ``date``: the payment
    date is no date; ``decimal``: a price is too large for the warehouse;
    ``conflict``: its order number has several versions.
    """
    needed = [c for c in FEED_COLUMNS if c != "DeliveryContactNumber"]
    tests = {
        "conflict": F.coalesce("_conflict", F.lit(False)),
        "date": F.col("PaymentDate").isNotNull() & F.col("payment_date").isNull(),
        "decimal": F.coalesce(F.greatest(*[measures.over_money_bound(F.col(c)) for c in ("unit_price", "total_price")]), F.lit(False)),
        "null": F.exists(F.array(*needed), lambda x: x.isNull()),
    }
    conflicts = materialize(conflicting_orders(staged, facts), "conflicts").withColumn("_conflict", F.lit(True))
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return staged.join(conflicts, "OrderNumber", "left").withColumn("reasons", reasons).drop("_conflict")


def salvage_runs(state: Warehouse, inbox: R.Inbox, refused: list[int], run: int) -> tuple[DataFrame, R.RunOutcome]:
    """Load the faultless lines of the ``refused`` runs as ``run``; returns all their
    lines with reasons, written once, and the outcome. The caller keeps the faulty ones."""
    judged = materialize(with_reasons(R.stage_run(inbox, refused, run), state.facts), "judged_lines")
    # Prices that are equal in the warehouse are no second version of an order line.
    cents = {c: _cents(F.col(c)).cast("double") for c in ("unit_price", "total_price")}
    good = judged.where(F.size("reasons") == 0).drop("reasons").withColumns(cents)
    return judged, R.load_run(state, inbox, refused, run, staged=good)
