"""One client under one key, and every version of its delivery details.

The upsert tells clients apart by their exact lower-cased names, so a stray space
makes a second client, and it keeps only the newest street. These operators merge
such doubles and keep a history beside the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.dedup import dedup_clients

DELIVERY = ["delivery_address", "delivery_city", "delivery_postcode", "delivery_country", "delivery_contact_number"]


def plain_name(name: Column) -> Column:
    """A client's name in lower case, with single spaces between its words.

    Any Unicode white space counts as a space; punctuation and accents stay.
    """
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def surviving_keys(clients: DataFrame) -> DataFrame:
    """``client_key``, ``client_name`` and ``kept_key``, the smallest key of the client's
    plain name. A client without a name keeps its own key."""
    named = clients.select("client_key", "client_name", plain_name(F.col("client_name")).alias("_plain"))
    kept = named.where("_plain is not null").groupBy("_plain").agg(F.min("client_key").alias("kept_key"))
    return named.join(kept, "_plain", "left").select(
        "client_key", "client_name", F.coalesce("kept_key", "client_key").alias("kept_key"))


def merged_clients(clients: DataFrame, keys: DataFrame) -> DataFrame:
    """The client dimension without the rows that were merged into others."""
    return clients.join(keys.where("client_key != kept_key").select("client_key"), "client_key", "left_anti").select(
        *clients.columns)


def redirected_facts(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Facts under the keys of the surviving clients.

    Facts of clients that the dimension lacks stay as they are. Only merged rows take
    part in the join, so a client with very many orders and no double moves nothing.
    """
    moved = keys.where("client_key != kept_key").select("client_key", "kept_key")
    return facts.join(moved, "client_key", "left").withColumn("client_key", F.coalesce("kept_key", "client_key")).select(
        *facts.columns)


def stored_versions(clients: DataFrame) -> DataFrame:
    """The stored dimension as a history: one version a client, valid since run 0."""
    return clients.select("client_key", *DELIVERY, F.lit(0).alias("from_run"))


def run_details(staged: DataFrame, clients: DataFrame) -> DataFrame:
    """Each client's delivery details after each run (``batch_no``) of the staged lines.

    They are those of its last candidate of the run, as in the upsert.
    """
    last = dedup_clients(staged, ["batch_no"]).groupBy("batch_no", "client_name").agg(
        F.max(F.struct("RecordId", *DELIVERY)).alias("_last"))
    return last.join(clients.select("client_key", "client_name"), "client_name").select(
        "client_key", *[f"_last.{c}" for c in DELIVERY], F.col("batch_no").cast("int").alias("from_run"))


def client_history(versions: DataFrame, details: DataFrame) -> DataFrame:
    """``versions`` extended by the ``details`` that runs delivered.

    A version starts with the run whose details differ from those before it and ends
    where the next one starts (``to_run``, null for the open version). A run that is
    already part of the history adds nothing, and a late run is put in its place.
    """
    known = versions.select("client_key", *DELIVERY, "from_run", F.lit(0).alias("_given"))
    given = details.select("client_key", *DELIVERY, "from_run", F.lit(1).alias("_given"))
    # A recorded version wins over details of the same run.
    single = known.unionByName(given).groupBy("client_key", "from_run").agg(
        F.min(F.struct("_given", F.struct(*DELIVERY).alias("state"))).alias("_first")).select(
        "client_key", "from_run", F.col("_first.state").alias("_state"))
    by_run = Window.partitionBy("client_key").orderBy("from_run")
    starts = single.withColumn("_before", F.lag("_state").over(by_run)).where(
        F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    return starts.select(
        "client_key", F.row_number().over(by_run).alias("version"), "_state.*", "from_run",
        F.lead("from_run").over(by_run).alias("to_run"))
