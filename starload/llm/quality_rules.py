"""Quality rules whose cutoffs come with a guarantee on good documents lost.

Every document is measured; a rule rejects a document whose measure exceeds the
rule's cutoff for its stratum. Cutoffs are chosen on documents labelled good.
All rules are set together, and a setting is allowed only if an exact binomial
test shows that it rejects less than the permitted share of good documents.
Strata with too few labels for that use a setting proven on all strata together.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.common import reliable

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Cutoffs tried for each rule, strictest first.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5],
    "repeated_line_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "repeated_word_share": [0.02, 0.05, 0.1, 0.15],
    "mean_word_chars": [8, 9, 10, 12, 15, 20, 30],
}

#: Joint settings of all rules, from loose to strict. A rule with fewer cutoffs
#: stays at its strictest one.
SETTINGS = [{rule: cutoffs[max(-1 - k, -len(cutoffs))] for rule, cutoffs in CUTOFFS.items()}
            for k in range(max(map(len, CUTOFFS.values())))]

#: The share of good documents that all rules together may reject in a stratum,
#: and the chance that any of the guarantees is wrong.
MOST_LOST = 0.02
ERROR_LEVEL = 0.05
#: A stratum is an attribute with few values; more than this is a mistake.
MOST_STRATA = 1000


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words and fails.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    hashes = F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    first = documents.select(
        "*", hashes.alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))

    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    second = first.select(
        "*", windows.alias("_windows"), F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))

    # Only texts with a repeated window are sorted to find where the repeats are.
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(some, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = second.withColumn("_placed", placed)
    repeats = F.filter("_placed", lambda x, k: F.coalesce(F.get("_placed", k - 1)["h"] == x["h"], F.lit(False))
                       | F.coalesce(F.get("_placed", k + 1)["h"] == x["h"], F.lit(False)))
    fourth = third.withColumn("_at", F.sort_array(F.transform(repeats, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_at", lambda p, k: F.least(F.lit(WINDOW), p - F.coalesce(F.get("_at", k - 1), F.lit(-WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return (fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .drop("_words", "_lines", "_windows", "_placed", "_at"))


def rule_values() -> dict[str, Column]:
    """Each rule's value from the measures; texts without words have 0."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
    }


def log_factorial(n: Column) -> Column:
    """Stirling's series for ln n!, shifted by eight so that it is exact to
    double precision from n = 0 on."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3))) \
        + 1 / (1260 * F.pow(z, F.lit(5)))
    shift = F.lit(0.0)
    for k in range(1, 9):
        shift = shift + F.log(n + float(k))
    return series - shift


def binomial_tail(lost: Column, total: Column, share: float) -> Column:
    """P(X <= lost) for X binomial with ``total`` trials of chance ``share``.

    Terms are summed downwards from ``lost``; those more than forty standard
    deviations away are below double precision.
    """
    reach = F.ceil(40 * F.sqrt(total + F.lit(1.0))).cast("long")

    def term(k: Column) -> Column:
        return F.exp(log_factorial(total) - log_factorial(k) - log_factorial(total - k)
                     + k * log(share) + (total - k) * log(1 - share))

    ks = F.sequence(F.greatest(lost - reach, F.lit(0).cast("long")), lost)
    return F.aggregate(ks, F.lit(0.0), lambda so_far, k: so_far + term(k))


def choose_cutoffs(measured: DataFrame, good: DataFrame, stratum: str, id_column: str = "doc_id",
                   most_lost: float = MOST_LOST, error_level: float = ERROR_LEVEL,
                   documents: DataFrame | None = None) -> DataFrame:
    """``stratum, rule, cutoff, pooled``: the strictest setting proven for each stratum.

    ``good`` holds the ids of documents labelled good. Settings are tested from
    loose to strict until one fails, so each test may use a stratum's whole
    error level. Half of ``error_level`` is divided among the strata. The other
    half goes to one setting for all good documents together, which strata that
    prove none of their own use (``pooled``); it bounds the loss over all of
    them, not in each. ``documents`` names all strata if ``measured`` has only
    the labelled rows.
    """
    holdout = measured.where(~F.col("base_failed")).join(good.select(id_column).distinct(), id_column, "left_semi")
    values = rule_values()
    lost = [F.count_if(reduce(or_, [values[rule] > cutoff for rule, cutoff in setting.items()])).alias(f"lost{i}")
            for i, setting in enumerate(SETTINGS)]
    counts = holdout.groupBy(stratum).agg(F.count(F.lit(1)).alias("total"), *lost)
    sums = [F.sum(c).alias(c) for c in ["total", *(f"lost{i}" for i in range(len(SETTINGS)))]]
    strata = F.greatest(F.lit(1), F.lit(counts.count()))

    def strictest(level: Column) -> Column:
        passed = F.array(*[F.coalesce((F.col(f"lost{i}") < most_lost * F.col("total"))
                                      & (binomial_tail(F.col(f"lost{i}"), F.col("total"), most_lost) <= level), F.lit(False))
                           for i in range(len(SETTINGS))])
        failed = F.array_position(passed, False)
        return F.when(failed == 0, len(SETTINGS)).otherwise(failed - 1).cast("int")

    pooled = counts.agg(*sums)
    pooled = pooled.select(strictest(F.lit(error_level / 2)).alias("_all"))
    own = counts.select(stratum, strictest(F.lit(error_level / 2) / strata).alias("_own"))
    every = (measured if documents is None else documents).select(stratum).distinct().join(
        own.withColumnRenamed(stratum, "_s"), F.col(stratum).eqNullSafe(F.col("_s")), "left")
    chosen = every.crossJoin(pooled).select(
        stratum, (F.coalesce("_own", F.lit(0)) == 0).alias("pooled"),
        F.when(F.coalesce("_own", F.lit(0)) > 0, F.col("_own")).otherwise(F.col("_all")).alias("_setting")).where("_setting > 0")
    settings = F.array(*[F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(float(cutoff)).alias("cutoff"))
                                   for rule, cutoff in setting.items()]) for setting in SETTINGS])
    return chosen.select(stratum, "pooled", F.explode(F.element_at(settings, F.col("_setting"))).alias("t")).select(
        stratum, "t.rule", "t.cutoff", "pooled")


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """The measured documents with ``kept``: false if the base rules fail or a
    rule's value exceeds its cutoff in the document's stratum."""
    chosen = cutoffs.limit(MOST_STRATA * len(CUTOFFS) + 1).collect()
    if len(chosen) > MOST_STRATA * len(CUTOFFS):
        raise ValueError(f"{stratum} has more than {MOST_STRATA} values; choose a coarser stratum")
    rejected = F.col("base_failed")
    values = rule_values()
    for rule in CUTOFFS:
        pairs = [F.lit(x) for r in chosen if r["rule"] == rule and r[stratum] is not None
                 for x in (r[stratum], r["cutoff"])]
        missing = [r["cutoff"] for r in chosen if r["rule"] == rule and r[stratum] is None]
        limit = F.element_at(F.create_map(*pairs), F.col(stratum)) if pairs else F.lit(None).cast("double")
        if missing:
            limit = F.when(F.col(stratum).isNull(), F.lit(missing[0])).otherwise(limit)
        rejected = rejected | F.coalesce(values[rule] > limit, F.lit(False))
    return measured.withColumn("kept", ~rejected)


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The measures of every document, without its text, and whether it is kept.

    The measures are written once; choosing the cutoffs and applying them read
    only those.
    """
    columns = [id_column, stratum, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = reliable(measure(documents.select(id_column, stratum, text_column), text_column).select(*columns))
    cutoffs = choose_cutoffs(measured, labels.where(F.col(label_column) == 1), stratum, id_column)
    return apply_cutoffs(measured, cutoffs, stratum)


def keep_good(documents: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
              text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are measured a second time where they lie, which is cheaper than
    moving them to join with the first measures. The explode keeps the
    optimizer from moving the filter below the measures, which would repeat
    their expressions over and over.
    """
    good = labels.where(F.col(label_column) == 1).select(id_column).distinct()
    columns = [id_column, stratum, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = reliable(measure(documents.select(id_column, stratum, text_column), text_column).select(*columns)
                        .join(good, id_column, "left_semi"))
    cutoffs = choose_cutoffs(measured, good, stratum, id_column, documents=documents)
    judged = apply_cutoffs(measure(documents, text_column), cutoffs, stratum)
    return (judged.select(*documents.columns, F.explode_outer(F.array("kept")).alias("_pass"))
            .where("_pass").drop("_pass"))
