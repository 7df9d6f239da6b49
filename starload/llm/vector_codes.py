"""Vectors compressed to one byte for each of their parts.

Every part position has a codebook of entries, and a part is stored as the
number of its nearest entry. Lloyd's rounds move the entries to the means of
their parts. Most entries soon stand still, so a part remembers its entry and
exact distance: if that entry did not move, only the moved ones are compared
with it. All arithmetic is on integers, so results do not depend on how rows are
dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.runtime import materialize

#: A component is held as a whole number of this fraction, at most ``LARGEST`` of them.
SCALE = 256
LARGEST = 1 << 24
#: Rows compared at a time inside a task.
ROWS = 2048


class Compressed(NamedTuple):
    """``codes`` (id, label, ``codes`` with a byte per part, ``error``), and the
    entries by part, number and position."""

    codes: DataFrame
    codebooks: np.ndarray


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label``, ``components``: rows with a usable vector, in whole numbers."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    held = F.transform(vector_column, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.where(finite & (F.size(vector_column) > 0)).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), held.alias("components"))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts (rows) from all entries."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * parts.shape[1] * largest**2 < 1 << 53:  # exact in floating point, which is faster
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    out = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for position in range(parts.shape[1]):
        out += (parts[:, position, None] - entries[:, position]) ** 2
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, the lower number at a tie, and the distance."""
    distances = squared_distances(parts, entries)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best]


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after some have moved, from those before.

    A part whose entry stands still can only change to a moved entry that is
    nearer, or as near with a lower number. The others look at all entries.
    """
    codes, distances = codes.copy(), distances.copy()
    active = np.flatnonzero(moved)
    free = moved[codes]
    codes[free], distances[free] = nearest(parts[free], entries)
    still = np.flatnonzero(~free)
    if len(active) and len(still):
        best, distance = nearest(parts[still], entries[active])
        best = active[best]
        closer = (distance < distances[still]) | ((distance == distances[still]) & (best < codes[still]))
        codes[still[closer]], distances[still[closer]] = best[closer], distance[closer]
    return codes, distances


def components_of(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch by row, part and position."""
    values = batch.column("components").flatten().to_numpy().astype(np.int64)
    sizes = batch.column("components").value_lengths().to_numpy()
    if len(sizes) and ((sizes != sizes[0]).any() or sizes[0] % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(set(sizes.tolist()))[:5]}")
    return values.reshape(len(sizes), parts, -1) if len(sizes) else values.reshape(0, parts, 0)


def binary_rows(values: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(values), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.astype(np.uint8).tobytes())])


def assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The rows with their ``codes`` and ``distances``. Without ``moved`` (for each
    part and entry) they have none yet."""
    parts = len(codebooks)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = (f"id {kinds['id']}, label {kinds['label']}, components array<int>, codes binary, "
              "distances array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = components_of(batch, parts)
                shape = len(vectors), parts
                codes, distances = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
                if moved is not None:
                    codes[:] = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(shape)
                    distances[:] = batch.column("distances").flatten().to_numpy().reshape(shape)
                for part, entries in enumerate(codebooks):
                    own = vectors[:, part]
                    codes[:, part], distances[:, part] = nearest(own, entries) if moved is None else reassign(
                        own, codes[:, part], distances[:, part], entries, moved[part])
                offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), batch.column("components"), binary_rows(codes),
                     pa.ListArray.from_arrays(offsets, pa.array(distances.ravel()))],
                    names=["id", "label", "components", "codes", "distances"])

    return rows.mapInArrow(run, schema)


def updated(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused ones stay.

    A task sends one sum for each entry and position, so what reaches the driver
    is as large as the codebooks.
    """
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), dtype=np.int64), np.zeros(parts * size, dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = components_of(batch, parts)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
                entry = (codes + np.arange(parts) * size).ravel()
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[used] += np.add.reduceat(vectors.reshape(-1, width)[order], first, axis=0)
                counts += np.bincount(entry, minlength=parts * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["entry", "position", "total", "count"])

    found = (rows.select("components", "codes").mapInArrow(run, "entry long, position long, total long, count long")
             .groupBy("entry", "position").agg(F.sum("total"), F.sum("count")).collect())
    after = codebooks.reshape(parts * size, width).copy()
    for entry, position, total, count in found:
        after[entry, position] = total // count
    return after.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label") -> Compressed:
    """Codes for all vectors, and the codebooks that they refer to.

    Rows are left out if their vector is null or empty or holds a component that
    is null or not finite. Components count in steps of 1/256, rounded down, and
    are held at 65,536 either way. Vectors of different lengths, or of a length
    that ``parts`` does not divide, are an error. The codebooks start as the
    parts of the ``entries`` rows with the smallest ids (null ids last, equal
    ids by vector); a smaller table has smaller codebooks. Each state is
    written, so a lost executor repeats one round at most. Rows may repeat.
    """
    rows = whole_numbers(vectors, id_column, vector_column, label_column)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    if not first:
        codebooks = np.zeros((parts, 0, 0), dtype=np.int64)
        return Compressed(rows.select("id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), codebooks)
    if len({len(r[0]) for r in first}) > 1 or len(first[0][0]) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    codebooks = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    moved = None
    for _ in range(rounds):
        rows = materialize(assigned(rows, codebooks, moved), "vector_codes")
        after = updated(rows, codebooks)
        moved, codebooks = (after != codebooks).any(axis=2), after
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return Compressed(assigned(rows, codebooks, moved).select("id", "label", "codes", error.alias("error")), codebooks)
