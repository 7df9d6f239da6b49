"""What clients buy together, and whether they come back: questions to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one payment that a task pairs at a time.
BLOCK_PRODUCTS = 512


def basket_pairs(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_a`` < ``product_b`` for each pair of products in each payment.

    ``baskets`` has distinct (payment_key, product_key) rows. The products of a payment
    are dealt into blocks of about ``block``, and each pair of blocks is joined on its own,
    so that a payment with very many products is spread over tasks.
    """
    sizes = baskets.groupBy("payment_key").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1").select(
        "payment_key", F.ceil(F.col("_size") / block).cast("int").alias("_blocks"))
    dealt = baskets.join(sizes, "payment_key").withColumn("_own", F.expr("pmod(xxhash64(product_key), _blocks)").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("payment_key", F.col("product_key").alias("product_a"), F.col("_own").alias("_a"), others.alias("_b"))
    right = dealt.select("payment_key", F.col("product_key").alias("product_b"), F.col("_own").alias("_b"), others.alias("_a"))
    return left.join(right, ["payment_key", "_a", "_b"]).where("product_a < product_b").select("product_a", "product_b")


def products_bought_together(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share a payment, with the number of payments that hold
    both and each, and the lift: how much more often than chance they are bought together.

    A product counts once a payment. Rows without a payment or product are no purchase. A
    product that the dimension lacks has no name.
    """
    baskets = facts.select("payment_key", "product_key").dropna().distinct()
    each = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    names = each.join(products.select("product_key", "product_name"), "product_key", "left")
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.agg(F.countDistinct("payment_key").alias("_total"))
    for side in "ab":
        pairs = pairs.join(names.select(F.col("product_key").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"),
                                        F.col("product_name").alias(f"name_{side}")), f"product_{side}")
    lift = F.col("baskets").cast("double") * total.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "name_a", "name_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def retention_cohorts(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """How many clients buy again, by the month of their first purchase and the months since.

    A purchase lies in the month of its payment's date; facts without a dated payment or
    without a client are left out.
    """
    months = payments.select("payment_key", F.trunc(F.col("payment_date").cast("date"), "month").alias("month"))
    bought = facts.select("client_key", "payment_key").join(months, "payment_key").dropna().distinct()
    first = bought.groupBy("client_key").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_clients"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = bought.join(first, "client_key").groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.countDistinct("client_key").alias("clients"), F.countDistinct("payment_key").alias("payments"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "cohort_clients", "clients", "payments",
        (F.col("clients") / F.col("cohort_clients")).alias("share"))
