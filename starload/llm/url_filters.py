"""Block lists that change over time, applied as of each capture's fetch time.

A list entry names a host or an address and is added or withdrawn on a date.
Each entry's dated actions become validity intervals. A capture is tested under
every name that could cover it (its address, the folders above it, its host and
the parent domains), and the entries valid when it was fetched decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame, name_column: str = "entry", action_column: str = "action",
              time_column: str = "changed_at") -> DataFrame:
    """``name, valid_from, valid_to`` (null: still valid) from dated actions.

    ``add`` opens an interval and anything else closes it. Of actions at one
    instant the withdrawal wins. Rows without a name or a time are left out, and
    repeated actions change nothing.
    """
    name = with_plain(entries, name_column)
    dated = name.where(F.col("_name").isNotNull() & (F.col("_name") != "") & F.col(time_column).isNotNull())
    state = dated.groupBy("_name", F.col(time_column).alias("valid_from")).agg(
        F.bool_and(F.coalesce(F.col(action_column) == "add", F.lit(False))).alias("valid"))
    order = Window.partitionBy("_name").orderBy("valid_from")
    turns = state.withColumn("was", F.lag("valid", 1, False).over(order)).where("valid <> was")
    return (turns.withColumn("valid_to", F.lead("valid_from").over(order)).where("valid")
            .select(F.col("_name").alias("name"), "valid_from", "valid_to"))


def with_plain(rows: DataFrame, column: str) -> DataFrame:
    """The rows with the plain form of an address as ``_name``."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(F.col(column)), r"^(?i)(?:[a-z][a-z0-9+.-]*:)?//", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.lower(F.substring_index("_rest", "/", 1)), r"^[^@]*@|:\d*$|\.$", "")
    path = F.regexp_replace(F.regexp_extract("_rest", r"^[^/]*(/.*)$", 1), r"/+$", "")
    return rows.withColumn("_rest", rest).withColumn(
        "_name", F.concat(F.regexp_replace(host, r"^www\.", ""), path)).drop("_rest")


def covering_names(name: Column) -> Column:
    """The names under which an address may be listed: itself, its folders, its
    host and the host's parent domains."""
    parts, labels = F.split(name, "/"), F.split(F.substring_index(name, "/", 1), r"\.")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return F.array_distinct(F.concat(folders, domains))


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked_by``, the longest name that blocked them when
    they were fetched, and ``blocked``.

    A capture without an address or a fetch time is not blocked. Only the names
    travel in the join: each distinct pair of address and fetch time once, so a
    page captured often costs no more than its distinct times.
    """
    named = with_plain(captures, url_column)
    seen = named.select("_name", F.col(time_column).alias("_time")).where("_name <> '' and _time is not null").distinct()
    tried = seen.select("_name", "_time", F.explode(covering_names(F.col("_name"))).alias("name"))
    valid = (F.col("valid_from") <= F.col("_time")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    hits = tried.join(intervals(entries), "name").where(valid)
    best = hits.groupBy("_name", "_time").agg(F.max_by("name", F.struct(F.length("name"), "name")).alias("blocked_by"))
    joined = named.drop("blocked_by", "blocked").join(
        best.withColumnsRenamed({"_name": "_hit", "_time": "_at"}),
        (F.col("_name") == F.col("_hit")) & (F.col(time_column) == F.col("_at")), "left")
    return joined.drop("_name", "_hit", "_at").withColumn("blocked", F.col("blocked_by").isNotNull())
