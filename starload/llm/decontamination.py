"""Benchmark items found inside documents, also with other numbers or names.

Texts are brought to a template: punctuation and case go, and numbers, units
and names become typed placeholders. Windows of template words are matched with
those of the benchmark by hash, and so are windows as written, in lower case: a copy in
other case has names that nothing marks. In a match the placeholders must have been
filled consistently: each value of the item stands for one value in the
document, as it would if the question had been asked anew with other figures.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.common import reliable

WINDOW = 5
#: The part of an item's windows that a document must hold.
LEAST_SHARE = 0.8
#: Benchmark windows that may be broadcast, at about 100 bytes each; a larger
#: benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 500_000

NUMBER, UNIT, NAME = "\u00010", "\u00011", "\u00012"
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks months "
         "years percent usd eur gbp dollars euros pounds cents miles metres meters kilometres kilometers feet "
         "inches grams kilograms litres liters").split()

#: A capitalised word that follows a word or comma.
_NAME = r"(?<=[\p{L}\p{N},] )\p{Lu}\p{Ll}+(?!\p{L})"


def split(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, the ``words`` of each text as written, and with placeholders
    (``typed``); equally many."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = F.regexp_replace(F.regexp_replace(text, "[\\s\u0001]+", " "), _NAME, "$0\u0001")
    plain = F.regexp_replace(F.regexp_replace(marked, "[^\\p{L}\\p{N}\u0001]+", " "), "(\\p{N})(?=\\p{L})", "$1 ")
    typed = F.transform(F.split("plain", " "), lambda w: F.when(w.endswith("\u0001"), F.lit(NAME))
                        .when(w.substr(1, 1).between("0", "9"), F.lit(NUMBER))
                        .when((F.length(w) <= 10) & w.isin(UNITS), F.lit(UNIT)).otherwise(w))
    return texts.select(F.col(id_column).alias("id"), F.lower(F.btrim(plain)).alias("plain")).select(
        "id", F.split(F.translate("plain", "\u0001", ""), " ").alias("words"), typed.alias("typed"))


def windows(texts: DataFrame, lengths: Sequence[int] = ()) -> DataFrame:
    """``id``, ``at``, ``key``: a row for each window of a split text with its
    hash, and another for its hash as written if that differs. A shorter text is
    one window; that of a text without letters and digits has no hash. Windows of
    the further ``lengths`` are hashed as written only.

    The words stay behind, as each window's row would hold a copy of the text.
    An outer explode keeps the optimizer from adding a filter on the array, which
    would compute the words anew for every window.
    """
    hashed = texts.select("id", (F.col("words")[0] != "").alias("full"),
                          F.transform("typed", lambda w: F.xxhash64(w)).alias("typed"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("words"))

    def keys(first: str, length: int) -> Column:
        def of(column: str, i: Column) -> Column:
            return F.xxhash64(*[F.get(column, i + k) for k in range(length)])

        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), of(first, i).alias("key"), of("words", i).alias("plain")))

    every = F.concat(keys("typed", WINDOW), *[keys("words", n) for n in lengths])
    each = hashed.select("id", F.explode_outer(F.when(F.col("full"), every)).alias("_k")).select("id", "_k.*")
    forms = F.when(F.col("plain") != F.col("key"), F.array("key", "plain")).otherwise(F.array("key"))
    return each.select("id", "at", F.explode_outer(forms).alias("key"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    ``share`` is the part of the item's distinct windows found at a consistent
    filling of the placeholders; ``refilled`` says that some value differs from
    the item's. Null or empty texts on either side match nothing. Rows that repeat
    an id count as one document.
    """
    def span(column: str, at: str) -> Column:
        return F.slice(column, F.col(at) + 1, WINDOW)

    item_texts = split(benchmark, item_column, item_text_column)
    items = windows(item_texts).where("key is not null").join(item_texts, "id").select(
        F.col("id").alias("item"), F.col("at").alias("item_at"), "key", F.xxhash64(span("typed", "at")).alias("window"),
        span("words", "at").alias("item_words"), span("typed", "at").alias("kinds"))
    items = reliable(items.join(items.groupBy("item").agg(F.count_distinct("window").alias("size")), "item"))
    lengths = sorted(r[0] for r in items.select(F.size("kinds")).distinct().collect() if r[0] < WINDOW)
    keys = items.select("key", "item", "item_at", "window", "size").distinct()
    if items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)

    # Only documents with enough of an item's windows are split again to look at the values.
    hits = reliable(windows(split(documents, id_column, text_column), lengths).join(keys, "key"))
    enough = hits.groupBy("id", "item").agg((F.count_distinct("window") / F.first("size")).alias("share")).where(
        F.col("share") >= LEAST_SHARE).select("id", "item")
    texts = split(documents.join(enough.select(F.col("id").alias(id_column)).distinct(), id_column, "left_semi"),
                  id_column, text_column)
    found = (hits.join(enough, ["id", "item"]).join(texts, "id")
             .select("item", "item_at", "key", "id", "size", "window", "at", span("words", "at").alias("ours"),
                     span("typed", "at").alias("ours_typed"))
             .join(items.select("item", "item_at", "key", "item_words", "kinds").distinct(), ["item", "item_at", "key"])
             .withColumn("ours", F.slice("ours", F.lit(1), F.size("kinds")))
             .where((F.col("ours") == F.col("item_words")) | (F.slice("ours_typed", F.lit(1), F.size("kinds")) == F.col("kinds")))
             .select("id", "item", "size", "window", (F.col("at") - F.col("item_at")).alias("shift"),
                     F.filter(F.arrays_zip(F.col("item_words").alias("theirs"), "ours", F.col("kinds").alias("kind")),
                              lambda s: s["kind"].isin(NUMBER, UNIT, NAME)).alias("slots")))
    # A shift is one alignment of item and document, so a group is at most as long as the item.
    aligned = found.groupBy("id", "item", "size", "shift").agg(
        F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    ours = F.size(F.array_distinct(F.col("slots.ours")))
    theirs = F.size(F.array_distinct(F.col("slots.theirs")))
    consistent = aligned.where((ours == F.size("slots")) & (theirs == F.size("slots"))).withColumn(
        "refilled", F.exists("slots", lambda s: s["ours"] != s["theirs"]))
    share = F.count_distinct("window") / F.first("size")
    return (consistent.select("id", "item", "size", "refilled", F.explode("windows").alias("window"))
            .groupBy("id", "item").agg(share.alias("share"), F.bool_or("refilled").alias("refilled"))
            .where(F.col("share") >= LEAST_SHARE)
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share", "refilled"))


def remove_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_leaks(documents, benchmark, id_column, text_column, item_column, item_text_column)
    return documents.join(leaks.select(id_column).distinct(), id_column, "left_anti").select(*documents.columns)
