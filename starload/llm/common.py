"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points handled at a time inside a task; bounds the working memory.
CHUNK_CHARS = 1_000_000


def reliable(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    A session without ``spark.checkpoint.dir`` (a single machine) gets a
    temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="starload-"))
    return df.checkpoint()


def remainder(key: str, modulus: int) -> Column:
    """crc32 of a key's text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bounded_sample(rows: DataFrame, key: str, stratum: str, most: int) -> DataFrame:
    """About ``most`` rows of each stratum, or all where there are fewer.

    The choice follows a hash of the key, so it is the same in every run. Only
    the key and the stratum are read for the counts.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(stratum) == F.lit(value), min(1.0, most / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.where(draw < share)


def chunks(texts: Sequence[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` code points together; a
    longer text is a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as a list, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each text between spaces, and the index
    of the space before each text (one more entry at the end)."""
    joined = " " + " ".join(texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return codes, starts.astype(np.int64)


def hashed_ngrams(codes: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the positions and bucket numbers of the n-grams that
    touch white space at their ends only."""
    space = codes <= 32
    state = codes * np.uint32(0x9E3779B1)
    inner = np.zeros(len(codes), dtype=bool)
    for size in range(2, max(sizes) + 1):
        count = len(codes) - size + 1
        if count <= 0:
            return
        if size > 2:
            inner = inner[:count] | space[size - 2 : size - 2 + count]
        state = (state[:count] ^ codes[size - 1 :]) * np.uint32(0x85EBCA6B)
        state ^= state >> np.uint32(13)
        if size in sizes:
            at = np.flatnonzero(~inner[:count])
            yield at, (state[at] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits)
