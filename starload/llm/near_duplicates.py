"""Near-duplicate groups by a chosen-path similarity join.

A document is the set of its word shingles. Documents with equal sets are
grouped first and stand in as one. The others walk down several independent
random trees: a node splits by the value that one of its members' minwise hash
functions takes, so similar documents stay together. Each document is compared
with the first member of its nodes; these links gather most of a group of
copies into one class, and later steps compare across classes only. All members
of a small node are compared. Members of large nodes are compared if they share
one of their rarest shingles, which similar sets always do. Candidates are
confirmed on the full sets, and confirmed links are followed to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.common import chunks, reliable

#: Minwise values a document keeps, and levels of a tree.
VALUES = 64
DEPTH = 4
#: The least chance that two documents just at the threshold share a node.
RECALL = 0.999
#: A node with at most so many members is compared exhaustively.
SMALL_NODE = 32
#: Members of a small node whose minwise values agree this much less than the
#: threshold are dropped unconfirmed: four standard errors of the estimate.
MARGIN = 0.19
#: Entries of the table that tells how common a shingle is.
SLOTS = 1 << 22

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = _RNG.integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle has its whole sequence as one; a text
    without words has none.
    """
    out = []
    for start, end in chunks(texts):
        parts = [t.encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts[start:end]]
        data = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
        edge = np.flatnonzero(np.diff(_SPACE[data].astype(np.int8)))
        first, last = edge[::2] + 1, edge[1::2] + 1
        total = np.cumsum(np.append(np.uint64(0), _BYTE[data] * powers(_BASE, len(data))), dtype=np.uint64)
        word = mixed((total[last] - total[first]) * powers(_INVERSE, len(data))[first])
        cut = np.searchsorted(first, np.cumsum([1, *(len(p) + 1 for p in parts)]))
        for a, b in zip(cut, cut[1:]):
            w = word[a:b]
            size = min(words, len(w))
            state = np.full(len(w) - size + 1 if size else 0, size, dtype=np.uint64)
            for k in range(size):
                state = mixed(state * np.uint64(_BASE) + w[k : len(w) - size + 1 + k])
            out.append(np.unique(state))
    return out


def minwise(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the smallest value over the set, as 32 bits."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[start : start + 4096, None] * _FACTOR).min(axis=0))
    return (low >> np.uint64(24)).astype(np.uint32)


def trees_for(percent: int) -> int:
    """How many trees reach ``RECALL`` at the threshold."""
    together = min(percent / 100, 0.999) ** DEPTH
    return ceil(log(1 - RECALL) / log(1 - together))


def nodes(values: np.ndarray, tree: int) -> np.ndarray:
    """The node where each document (a row of minwise values) ends in a tree. A
    node draws where its members' next value is taken from."""
    rows = np.arange(len(values))
    node = np.full(len(values), mixed(np.uint64([tree + 1]) * np.uint64(_BASE))[0])
    draw = node
    for d in range(DEPTH):
        at = ((draw >> np.uint64(8)) + np.uint64(d) * (draw | np.uint64(1))) % np.uint64(VALUES)
        node = mixed(node * np.uint64(_BASE) + values[rows, at.astype(np.int64)])
        draw = node if d == 0 else draw
    return node.view(np.int64)


def describe(documents: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """Per document: its set's size, two hashes of the whole set, minwise values."""
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, high long, low long, mins binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets([t or "" for t in batch.column(text_column).to_pylist()], words)
            whole = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets],
                             dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[:, 0]),
                 pa.array(whole[:, 1]), pa.array([minwise(s).tobytes() for s in sets], pa.binary())],
                names=["id", "n_shingles", "high", "low", "mins"])

    return documents.select(id_column, text_column).mapInArrow(run, schema)


def places(described: DataFrame, kind: str, trees: int) -> DataFrame:
    """The node of each document in each tree: ``id, node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("mins").to_pylist()), np.uint32).reshape(-1, VALUES)
            for tree in range(trees):
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes(values, tree))], names=["id", "node"])

    return described.select("id", "mins").mapInArrow(run, f"id {kind}, node long")


def similar_within(groups: DataFrame, kind: str, least: float) -> DataFrame:
    """Pairs of different classes inside each row's ``members`` whose minwise
    values agree enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column("members").to_pylist():
                ids = [m["id"] for m in members]
                known = {c: n for n, c in enumerate({m["class"] for m in members})}
                classes = np.array([known[m["class"]] for m in members])
                values = np.frombuffer(b"".join(m["mins"] for m in members), np.uint32).reshape(-1, VALUES)
                for i in range(len(ids) - 1):
                    alike = (values[i + 1 :] == values[i]).mean(axis=1) >= least
                    for j in np.flatnonzero(alike & (classes[i + 1 :] != classes[i])):
                        a, b = ids[i], ids[i + 1 + j]
                        left.append(min(a, b))
                        right.append(max(a, b))
            id_type = batch.schema.field("members").type.value_type.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(left, id_type), pa.array(right, id_type)], names=["a", "b"])

    return groups.mapInArrow(run, f"a {kind}, b {kind}")


def sets_of(texts: DataFrame, kind: str, words: int) -> DataFrame:
    """The whole shingle set of each text: ``id, shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()], words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"])

    return texts.select("id", "text").mapInArrow(run, f"id {kind}, shingles binary")


def commonness(sets: DataFrame) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, by hash modulo ``SLOTS``;
    0 for those in few sets. Shingles that share an entry get the larger value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            shingle, count = np.unique(every, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(count, pa.int64())], names=["shingle", "count"])

    counts = sets.select("shingles").mapInArrow(run, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    levels = (counts.where(F.col("count") > SMALL_NODE)
              .groupBy(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot"))
              .agg(F.max(F.round(4 * F.log2("count"))).cast("short").alias("level"))).toArrow()
    table = np.zeros(SLOTS, dtype=np.uint8)
    table[levels["slot"].to_numpy()] = levels["level"].to_numpy()
    return table


def rarest_shingles(sets: DataFrame, kind: str, percent: int) -> DataFrame:
    """Each set's rarest shingles, so many that two similar sets have one in common.

    ``size`` is the size of the set and ``rest`` how many of its shingles
    are at least as common as this one, itself included.
    """
    table = commonness(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in found], dtype=np.int64)
            taken = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
            rare = [s[np.lexsort((s, table[s % np.uint64(SLOTS)]))[:n]] for s, n in zip(found, taken)]
            rest = [np.arange(size, size - n, -1) for size, n in zip(sizes, taken)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(found)), taken))),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *rare]).view(np.int64)),
                 pa.array(np.repeat(sizes, taken)), pa.array(np.concatenate([np.empty(0, np.int64), *rest]))],
                names=["id", "shingle", "size", "rest"])

    return sets.mapInArrow(run, f"id {kind}, shingle long, size long, rest long")


def with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with the class of their ``id``; a document without links is its own."""
    return rows.join(classes.toDF("id", "class"), "id", "left").withColumn("class", F.coalesce("class", "id"))


def sharing_rare(sets: DataFrame, classes: DataFrame, kind: str, percent: int) -> DataFrame:
    """All pairs of different classes that may be similar by a rare shingle they share.

    Take the rarest shingle that two similar sets share: all they have in common
    is among the ``rest`` of both. That rules out sets which share only what a
    crowd shares. In a shingle's largest class no two members are compared.
    """
    rare = reliable(with_class(rarest_shingles(sets, kind, percent), classes))
    shared = (rare.groupBy("shingle", "class").count().groupBy("shingle")
              .agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes"))
              .where("classes > 1").drop("classes"))
    rare = reliable(rare.join(shared, "shingle").withColumn("main", F.col("class") == F.col("largest")).drop("largest"))
    shorter = rare.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    longer = rare.withColumn("with_main", F.explode(F.when(F.col("main"), F.array(F.lit(False)))
                                                    .otherwise(F.array(F.lit(False), F.lit(True)))))
    s, o = shorter.alias("s"), longer.alias("o")
    return s.join(o, (F.col("s.shingle") == F.col("o.shingle")) & (F.col("s.main") == F.col("o.with_main"))
                  & (F.col("s.class") != F.col("o.class")) & (F.col("s.size") <= F.col("o.size"))
                  & ((100 + percent) * F.least("s.rest", "o.rest") >= percent * (F.col("s.size") + F.col("o.size")))
                  ).select(F.least("s.id", "o.id").alias("a"), F.greatest("s.id", "o.id").alias("b"))


def confirmed(pairs: DataFrame, sets: DataFrame, kind: str, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def across(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one class yet."""
    known = {end: classes.toDF(end, f"class_{end}") for end in "ab"}
    return pairs.join(known["a"], "a", "left").join(known["b"], "b", "left").where(
        F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def linked_classes(single: DataFrame, texts: DataFrame, kind: str, words: int, percent: int) -> DataFrame:
    """The components of all links: ``id``, ``component``.

    In a group of copies the pairs grow with the square of its size. So each
    document is first compared with one other, and then only across the classes
    that these links connect.
    """
    placed = places(single, kind, trees_for(percent))
    sizes = placed.groupBy("node").agg(F.count("*").alias("count"), F.min("id").alias("first")).where("count > 1")
    placed = reliable(placed.join(sizes, "node"))
    met = texts.join(placed.select("id").distinct(), "id", "left_semi")
    sets = reliable(sets_of(met, kind, words).dropDuplicates(["id"]))
    nearest = (placed.where("id <> first").groupBy("id", "first").count()
               .groupBy("id").agg(F.max_by("first", F.struct("count", "first")).alias("first")))
    nearest = nearest.select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = reliable(confirmed(nearest, sets, kind, percent))
    classes = components(links)

    members = with_class(placed.where(F.col("count") <= SMALL_NODE).select("node", "id"), classes).join(single.select("id", "mins"), "id")
    groups = members.groupBy("node").agg(F.collect_list(F.struct("id", "class", "mins")).alias("members"))
    crowded = placed.where(F.col("count") > SMALL_NODE).select("id").distinct()
    pairs = reliable(similar_within(groups.select("members"), kind, percent / 100 - MARGIN).union(
        sharing_rare(sets.join(crowded, "id", "left_semi"), classes, kind, percent)).distinct())

    both = pairs.union(pairs.select("b", "a"))
    chosen = both.groupBy("a").agg(F.min("b").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    chosen = reliable(chosen.distinct())
    links = reliable(links.union(confirmed(chosen, sets, kind, percent)))
    left = across(pairs.join(chosen, ["a", "b"], "left_anti"), components(links))
    return components(links.union(confirmed(left, sets, kind, percent)))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked document: ``id``, ``component``."""
    both = reliable(links.union(links.select("b", "a")).toDF("id", "other").distinct())
    labels = reliable(both.groupBy("id").agg(F.min("other").alias("m"))
                      .select("id", F.least("id", "m").alias("component")))
    while True:
        near = both.join(labels.toDF("other", "m"), "other").groupBy("id").agg(F.min("m").alias("m"))
        moved = labels.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "m").alias("via"))
        after = labels.toDF("via", "component")
        moved = reliable(moved.join(after, "via").select("id", "was", F.least("via", "component").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component <> was").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest id reachable over links, and
    that document is kept. Documents without words (or text) are linked with
    nothing and kept. Rows that repeat an id share its component.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    described = reliable(describe(documents, words, id_column, text_column))
    key = ["high", "low", "n_shingles"]
    firsts = described.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("first"))
    grouped = reliable(described.join(firsts, key, "left").withColumn("first", F.coalesce("first", "id")))
    single = grouped.where("id = first and n_shingles > 0").select("id", "mins").dropDuplicates(["id"])
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labels = linked_classes(single, texts, kind, words, percent)
    return (grouped.join(labels.toDF("first", "component"), "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
