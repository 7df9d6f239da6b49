"""Dimension upserts without MERGE: set-based joins of candidates to the stored table.

Candidates arrive deduplicated (see ``dedup``), and the order of
application is RecordId, so "the last candidate" is the one with the largest
RecordId.  Stored rows keep their surrogate keys; new members get keys after
the stored maximum, in order of their first candidate, numbered without a
global window (``runtime.index_by_unique_long``).

Three policies:

* products, type 1: the type follows the last candidate;
* clients: only the street address follows the last candidate; city,
  postcode, country and contact number stay as first seen;
* payments, type 0: known billing codes are left untouched.

The result is a new frame; callers write it to a new folder and never
overwrite the table they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.runtime import index_by_unique_long, scalar


def max_key(stored: DataFrame, key: str) -> int:
    """Largest stored surrogate key, 0 for an empty table (one small job)."""
    return int(scalar(stored.agg(F.max(key)), 0))


def next_key(stored: DataFrame, key: str):
    """Column: the stored maximum key plus one, as a scalar subquery Spark runs once."""
    return F.coalesce(stored.select(F.max(key)).scalar(), F.lit(0)) + F.lit(1)


def _new_keys(new: DataFrame, order: str, key: str, stored: DataFrame) -> DataFrame:
    return index_by_unique_long(new, order, key, start=next_key(stored, key))


def product_changes(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per product name: stored row (if any) beside the candidates' last type.

    Columns: product_name, product_key, stored_type, has_candidate, new_type,
    first_record.
    """
    cands = candidates.filter(F.col("product_name").isNotNull())
    agg = cands.groupBy("product_name").agg(
        F.max(F.struct("RecordId", "product_type")).alias("_last"),
        F.min("RecordId").alias("first_record"),
    )
    agg = agg.select(
        "product_name",
        F.col("_last.product_type").alias("new_type"),
        "first_record",
        F.lit(True).alias("has_candidate"),
    )
    st = stored.select("product_key", "product_name", F.col("product_type").alias("stored_type"))
    return st.join(agg, "product_name", "full_outer").withColumn(
        "has_candidate", F.coalesce("has_candidate", F.lit(False))
    )


def assign_product_keys(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every stored or candidate product name with its key and whether it is new."""
    ch = product_changes(stored, candidates)
    old = ch.filter(F.col("product_key").isNotNull())
    new = _new_keys(ch.filter(F.col("product_key").isNull()).drop("product_key"),
                    "first_record", "product_key", stored)
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def upsert_products(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Type-1 upsert of product candidates into the product dimension."""
    keyed = assign_product_keys(stored, candidates)
    ptype = F.when(F.col("has_candidate"), F.col("new_type")).otherwise(F.col("stored_type"))
    return keyed.select("product_key", "product_name", ptype.alias("product_type"))


CLIENT_FIRST = ["delivery_city", "delivery_postcode", "delivery_country", "delivery_contact_number"]


def client_changes(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per client name: stored row (if any) beside its first and last candidate."""
    cands = candidates.filter(F.col("client_name").isNotNull())
    agg = cands.groupBy("client_name").agg(
        F.min(F.struct("RecordId", *CLIENT_FIRST)).alias("_first"),
        F.max(F.struct("RecordId", "delivery_address")).alias("_last"),
        F.count(F.lit(1)).alias("candidates"),
    )
    agg = agg.select(
        "client_name",
        F.col("_first.RecordId").alias("first_record"),
        *[F.col(f"_first.{c}").alias(f"new_{c}") for c in CLIENT_FIRST],
        F.col("_last.delivery_address").alias("new_address"),
        "candidates",
        F.lit(True).alias("has_candidate"),
    )
    st = stored.select(
        "client_key", "client_name", F.col("delivery_address").alias("stored_address"), *CLIENT_FIRST
    )
    return st.join(agg, "client_name", "full_outer").withColumn(
        "has_candidate", F.coalesce("has_candidate", F.lit(False))
    )


def upsert_clients(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert client candidates: new names inserted, known names get the last street only."""
    ch = client_changes(stored, candidates)
    address = F.when(F.col("has_candidate"), F.col("new_address")).otherwise(F.col("stored_address"))
    old = ch.filter(F.col("client_key").isNotNull()).select(
        "client_key", "client_name", address.alias("delivery_address"), *CLIENT_FIRST
    )
    new = _new_keys(ch.filter(F.col("client_key").isNull()).drop("client_key"),
                    "first_record", "client_key", stored)
    new = new.select(
        "client_key",
        "client_name",
        F.col("new_address").alias("delivery_address"),
        *[F.col(f"new_{c}").alias(c) for c in CLIENT_FIRST],
    )
    return old.unionByName(new).select(
        "client_key", "client_name", "delivery_address", *CLIENT_FIRST
    )


def insert_ignore_payments(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Type-0 load: candidates with a new billing code are appended, stored rows untouched."""
    cands = candidates.filter(F.col("payment_billing_code").isNotNull())
    fresh = cands.join(stored.select("payment_billing_code"), "payment_billing_code", "left_anti")
    new = _new_keys(fresh, "RecordId", "payment_key", stored)
    cols = ["payment_key", "payment_date", "payment_type", "payment_billing_code", "currency"]
    return stored.select(*cols).unionByName(new.select(*cols))


def ignored_payment_updates(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored billing codes whose candidate differs in type, date or currency."""
    st = stored.select(
        "payment_billing_code",
        F.col("payment_type").alias("stored_type"),
        F.col("payment_date").alias("stored_date"),
        F.col("currency").alias("stored_currency"),
    )
    cd = candidates.select(
        "payment_billing_code",
        F.col("payment_type").alias("feed_type"),
        F.col("payment_date").alias("feed_date"),
        F.col("currency").alias("feed_currency"),
    )
    j = st.join(cd, "payment_billing_code", "inner")
    differs = (
        ~F.col("stored_type").eqNullSafe(F.col("feed_type"))
        | ~F.col("stored_date").eqNullSafe(F.col("feed_date"))
        | ~F.col("stored_currency").eqNullSafe(F.col("feed_currency"))
    )
    return j.filter(differs).select(
        "payment_billing_code", "stored_type", "feed_type", "stored_date", "feed_date",
        "stored_currency", "feed_currency",
    )
