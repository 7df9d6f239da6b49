"""How much the sources of each language differ in the words they use.

Every source of a language has a count for each common term. The terms are dealt
into blocks, and in a block each source's counts are the leaves of a segment
tree. Equal subtrees are stored once, whoever has them: rare terms are absent
from most sources, so most of the trees is shared. Two sources are compared by
walking both trees together from the root. Equal pairs of nodes met at several
places are followed once, with their number, so the work follows the number of
different pairs, not that of the terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.runtime import materialize

#: Counts (sources times terms) that a block holds at most, about.
BLOCK_COUNTS = 1 << 20
#: Distinct terms a task counts before it passes them on.
HELD_TERMS = 500_000
#: Bytes of a text split at a time.
PIECE = 1 << 20
#: Frequencies are whole parts of this number.
WHOLE = 1_000_000_000

#: Bytes to themselves, A-Z to lower case, and what belongs to no term to a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, some at a time: runs of ASCII letters and of
    characters beyond ASCII, with A-Z in lower case."""
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE].translate(_LETTERS)
        end = len(piece)
        if start + end < len(text):
            end = piece.rfind(b" ") + 1
            if not end:  # a term longer than a piece
                piece = text[start:].translate(_LETTERS)
                end = piece.find(b" ") + 1 or len(piece)
        yield piece[:end].split()
        start += end


def term_counts(documents: DataFrame, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """``lang, source, term, count, documents``, and a row without a term for
    every source of a language."""

    def rows(counts: dict, found: dict) -> pa.RecordBatch:
        flat = [(lang, source, term, n, found[lang, source][term]) for (lang, source), c in counts.items()
                for term, n in c.items()] + [(lang, source, None, 0, 0) for lang, source in counts]
        columns = list(zip(*flat)) or [[]] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["lang", "source", "term", "count", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found = {}, {}
        for batch in batches:
            for text, lang, source in zip(*(batch.column(i) for i in range(3))):
                key = lang.as_py(), source.as_py()
                total = counts.setdefault(key, Counter())
                own = set()
                for terms in terms_of(text.as_py()):
                    total.update(terms)
                    own.update(terms)
                found.setdefault(key, Counter()).update(own)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield rows(counts, found)
                counts, found = {}, {}
        yield rows(counts, found)

    def filled(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    texts = documents.select(filled(text_column).cast("binary").alias("text"), filled(lang_column).alias("lang"),
                             filled(source_column).alias("source"))
    each = texts.mapInArrow(run, "lang string, source string, term binary, count long, documents long")
    return each.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def frequency(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * terms)), in two exact steps
    that stay within 64 bits."""
    whole = np.asarray(total) + 2 * terms
    first, rest = np.divmod((count + 2) * 31_250, whole)
    return 1 + first * (WHOLE // 31_250) + rest * (WHOLE // 31_250) // whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Trees:
    """Segment trees over rows of counts, with equal subtrees stored once.

    ``leaves`` are the different counts; ``levels`` hold the two children of
    every node, from the leaves up; ``roots`` has a node for each row. Rows are
    filled up to a power of two with -1, which stands for no term.
    """

    def __init__(self, counts: np.ndarray):
        size = 1 << max(counts.shape[1] - 1, 0).bit_length()
        full = np.full((len(counts), size), -1, dtype=np.int64)
        full[:, : counts.shape[1]] = counts
        self.leaves, nodes = np.unique(full, return_inverse=True)
        nodes, self.levels = nodes.reshape(full.shape), []
        while nodes.shape[1] > 1:
            known = int(nodes.max()) + 1
            pairs, nodes = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(full), -1)
            self.levels.append(np.divmod(pairs, known))
        self.roots = nodes[:, 0]

    def compare(self, one: int, others: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """The summed distances of one row from each of the others."""
        if not len(others):
            return np.zeros(0, dtype=np.int64)
        row, times = np.arange(len(others)), np.ones(len(others), dtype=np.int64)
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        for left, right in reversed(self.levels):
            row, times = np.tile(row, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            order = np.lexsort((b, a, row))
            row, a, b = row[order], a[order], b[order]
            new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)))
            row, a, b, times = row[new], a[new], b[new], np.add.reduceat(times[order], new)
        real = self.leaves[a] >= 0
        row, a, b, times = row[real], self.leaves[a[real]], self.leaves[b[real]], times[real]
        out = np.zeros(len(others), dtype=np.int64)
        if len(row):
            price = distance(frequency(a, totals[one], terms), frequency(b, totals[others][row], terms))
            np.add.at(out, row, price * times)
        return out


def block_values(block: pa.Table, top: int) -> pa.Table:
    """What a block adds to the distances of all pairs of sources, and the
    ``top`` terms that each source uses more than its language does."""
    rows = {n: block.column(n).to_pylist() for n in ("source", "term")}
    number = {n: block.column(n).to_numpy() for n in ("count", "in_lang", "total", "lang_total", "terms")}
    marks = [i for i, t in enumerate(rows["term"]) if t is None]
    sources = sorted(rows["source"][i] for i in marks)
    place = {s: i for i, s in enumerate(sources)}
    totals = np.zeros(len(sources), dtype=np.int64)
    for i in marks:
        totals[place[rows["source"][i]]] = number["total"][i]
    lang_total, terms = int(number["lang_total"][marks[0]]), int(number["terms"][marks[0]])

    words = sorted({t for t in rows["term"] if t is not None})
    column = {t: i for i, t in enumerate(words)}
    used = [i for i, t in enumerate(rows["term"]) if t is not None]
    counts, in_lang = np.zeros((len(sources), len(words)), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    at = np.array([column[rows["term"][i]] for i in used], dtype=np.int64)
    counts[np.array([place[rows["source"][i]] for i in used], dtype=np.int64), at] = number["count"][used]
    in_lang[at] = number["in_lang"][used]

    out = []
    trees = Trees(counts)
    for i, source in enumerate(sources):
        others = np.arange(i + 1, len(sources))
        for other, value in zip(others, trees.compare(i, others, totals, terms).tolist()):
            out += [(source, "pair", sources[other], value), (sources[other], "pair", source, value)]
        own = np.flatnonzero(counts[i])
        if len(own):
            p, q = frequency(counts[i, own], totals[i], terms), frequency(in_lang[own], lang_total, terms)
            value, more = distance(p, q), p > q
            best = np.flatnonzero(more)[np.argsort(-value[more], kind="stable")[:top]]
            out += [(source, "term", words[own[k]].decode(), int(value[k])) for k in best]
    lang = block.column("lang")[0].as_py()
    columns = list(zip(*out)) or [[]] * 4
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(columns[0], pa.string()),
                     "part": pa.array(columns[1], pa.string()), "item": pa.array(columns[2], pa.string()),
                     "value": pa.array(columns[3], pa.int64())})


def compare_sources(documents: DataFrame, least_documents: int = 10, top: int = 10, text_column: str = "text",
                    lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has the distance of each source from every other source of the
    language, ``term`` the ``top`` terms that a source uses more often than its
    language. Terms in fewer than ``least_documents`` documents of a language do
    not count. Frequencies are smoothed and rounded to whole billionths, so all
    sums are exact. Null texts, languages and sources count as empty ones, and a
    row that repeats counts again. A source without common terms is compared
    like any other; in a language without any, all distances are 0.
    """
    counts = materialize(term_counts(documents, text_column, lang_column, source_column), "term_counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("count").alias("in_lang"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents).select("lang", "term", "in_lang")
    kept = materialize(counts.drop("documents").join(common, ["lang", "term"]), "common_terms")

    sources = counts.where("term is null").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total")).join(
        sizes, "lang", "left").fillna(0, ["terms"])
    langs = materialize(langs.select("lang", "lang_total", "terms", F.greatest(
        F.lit(1), F.ceil(F.col("terms") * F.col("sources") / BLOCK_COUNTS)).cast("int").alias("blocks")), "languages")

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    columns = ["lang", "block", "source", "term", "count", "in_lang", "total", "lang_total", "terms"]
    nothing = F.lit(0).cast("long")
    of_terms = kept.join(langs, "lang").select("*", block.alias("block"), nothing.alias("total"))
    # Every block needs all sources: those without any of its terms differ from the others too.
    of_sources = sources.join(langs, "lang").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("binary").alias("term"),
        nothing.alias("count"), nothing.alias("in_lang"))
    values = of_terms.select(*columns).union(of_sources.select(*columns)).groupBy("lang", "block").applyInArrow(
        lambda table: block_values(table, top), "lang string, source string, part string, item string, value long")

    # A term lies in one block, a pair in all.
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
