"""Text quality learned without hand-made labels.

Simple heuristics vote on every text: good, bad, or no opinion. How far each can
be trusted is estimated from how they agree over all documents, by expectation
maximisation. The resulting probabilities are the labels for a linear scorer
over hashed character shapes, which also judges texts that no heuristic covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.common import bounded_sample, chunks, code_points, hashed_ngrams, reliable, texts_of

SYMBOLS = "#*$%&|<>{}[]\\^~=_@"
#: A heuristic calls a text good up to the first bound and bad from the second;
#: between them it has no opinion.
HEURISTICS = {
    "symbol_share": (0.01, 0.05),
    "upper_share": (0.15, 0.5),
    "repeated_word_share": (0.6, 0.9),
    "same_word_again_share": (0.02, 0.2),
    "repeated_line_share": (0.1, 0.3),
    "mean_word_excess": (2.0, 5.0),
    "missing_stop_share": (0.97, 0.995),
}
NO_OPINION = -1
#: Texts of each weak label used to fit the scorer, at most about this many.
FIT_ROWS = 2000
SIZES = (2, 3)
BITS = 12


def facts(text: str) -> list[float]:
    """The heuristics' measures of a text, each higher for worse texts."""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [
        sum(map(text.count, SYMBOLS)) / max(len(text), 1),
        0.0 if text.islower() else sum(w.isupper() for w in words) / n,
        1 - len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        abs(len(text) / n - 6.5) if words else 99.0,
        1 - sum(map(text.count, ".!?")) / n,
    ]


def vote(measures: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, ``NO_OPINION`` between; one column a heuristic."""
    low, high = np.array(list(HEURISTICS.values())).T
    return np.where(measures <= low, 1, np.where(measures >= high, 0, NO_OPINION)).astype(np.int64)


def agree(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text with each pattern of votes is good.

    Every heuristic has a chance to say good of a good and of a bad text; these
    chances and the share of good texts are estimated in turn with the
    probabilities. The start trusts the majority, which fixes which class is
    the good one.
    """
    said = votes != NO_OPINION
    good = np.clip((votes == 1).sum(1) / np.maximum(said.sum(1), 1), 0.05, 0.95)
    good = np.where(said.any(1), good, 0.5)
    for _ in range(rounds):
        share = np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        chance = []
        for weight in (good * counts, (1 - good) * counts):
            yes = (weight[:, None] * (votes == 1)).sum(0) + 1
            chance.append(yes / ((weight[:, None] * said).sum(0) + 2))
        for value, (a, b) in ((1, chance), (0, [1 - c for c in chance])):
            odds += np.where(votes == value, np.log(a / b), 0).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


@dataclass
class QualityModel:
    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts) @ self.weight + self.bias, -30, 30)))


def features(texts: list[str]) -> np.ndarray:
    """The roots of the shares of hashed shape n-grams, and the heuristics'
    measures. A shape has one letter for all lower-case letters, one for capitals
    and one for digits."""
    out = np.zeros((len(texts), (1 << BITS) + len(HEURISTICS)), dtype=np.float32)
    for start, end in chunks(texts):
        codes, starts = code_points(texts[start:end])
        shape = SHAPE[np.minimum(codes, len(SHAPE) - 1)]
        for at, bucket in hashed_ngrams(shape, SIZES, BITS):
            cut = np.searchsorted(at, starts)
            for i in range(end - start):
                out[start + i, : 1 << BITS] += np.bincount(bucket[cut[i] : cut[i + 1]], minlength=1 << BITS)
    total = out.sum(axis=1, keepdims=True)
    out = np.sqrt(out / np.maximum(total, 1))
    out[:, 1 << BITS :] = np.minimum([facts(t) for t in texts], 5) if texts else 0
    return out


SHAPE = np.array([ord("0") if c.isdigit() else ord("A") if c.isupper() else ord("a") if c.isalpha() else ord(c)
                  for c in map(chr, range(0x3000))], dtype=np.uint32)


def fit(texts: list[str], good: np.ndarray, steps: int = 300, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on probabilities as labels."""
    x = np.concatenate([features(texts[i : i + 500]) for i in range(0, len(texts), 500)] or [features([])])
    w, first, second = np.zeros(x.shape[1]), np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    bias = 0.0
    for step in range(1, steps + 1 if len(texts) else 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - good) / len(texts)
        slope = np.append(error @ x + decay * w, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return QualityModel(w, bias)


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``weak_label`` (the heuristics' joint verdict),
    ``score`` (the scorer's) and ``kept`` (score of 0.5 or more).

    Null and empty texts score as the scorer finds texts without features. With
    no documents the result is empty.
    """
    schema = documents.select(id_column).schema

    def cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(HEURISTICS))
        for batch in batches:
            votes = vote(np.array([facts(t) for t in texts_of(batch, text_column)]).reshape(-1, len(HEURISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array((votes + 1) @ powers, pa.int64())],
                                             names=[id_column, "votes"])

    texts = documents.select(id_column, text_column)
    voted = reliable(texts.mapInArrow(cast_votes, documents.select(id_column).schema.add("votes", "long")))
    # At most 3 ** 7 patterns, however many documents there are.
    patterns = voted.groupBy("votes").count().toPandas()
    code = patterns["votes"].to_numpy(dtype=np.int64)
    votes = code[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1
    good = np.full(3 ** len(HEURISTICS), 0.5)
    good[code] = agree(votes, patterns["count"].to_numpy())

    spark = documents.sparkSession
    table = spark.createDataFrame([(int(c), float(good[c])) for c in code], "votes long, weak_label double")
    labelled = voted.join(F.broadcast(table), "votes").withColumn("side", (F.col("weak_label") >= 0.5).cast("int"))
    sample = bounded_sample(labelled.dropDuplicates([id_column]), id_column, "side", FIT_ROWS)
    rows = texts.join(F.broadcast(sample), id_column).toArrow()
    model = spark.sparkContext.broadcast(fit(
        [t or "" for t in rows.column(text_column).to_pylist()], rows.column("weak_label").to_numpy()))
    shared = spark.sparkContext.broadcast(good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(HEURISTICS))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                x = features(texts_of(batch, text_column))
                scores = 1 / (1 + np.exp(-np.clip(x @ model.value.weight + model.value.bias, -30, 30)))
                said = vote(np.array([facts(t) for t in texts_of(batch, text_column)]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column), pa.array(shared.value[(said + 1) @ powers]), pa.array(scores),
                     pa.array(scores >= 0.5)], names=[id_column, "weak_label", "score", "kept"])

    return texts.mapInArrow(score, schema.add("weak_label", "double").add("score", "double").add("kept", "boolean"))
