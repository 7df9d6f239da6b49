"""Toxicity scores from a character n-gram model learned on labelled texts.

A text's features are the character n-grams that occur in it. Each is scaled
by its naive Bayes log-count ratio (how much more often toxic texts hold it),
and a logistic regression weighs the scaled features. Presence, not frequency,
counts, so one insult in a long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.common import bounded_sample, chunks, code_points, hashed_ngrams, texts_of

SIZES = (3, 4, 5)
BITS = 20
#: Labelled texts of each class used for fitting, at most about this many.
FIT_ROWS = 3000
#: N-grams kept in the model, and the fewest texts one must occur in.
FEATURES = 3000
LEAST_TEXTS = 4


@dataclass
class ToxicityModel:
    """weight: the log-odds that an n-gram bucket adds where it occurs (0: none)."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic class for each text."""
        total = np.full(len(texts), self.bias)
        for start, end in chunks(texts):
            owner, bucket = present(texts[start:end], self.weight != 0)
            total[start:end] += np.bincount(owner, self.weight[bucket], end - start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def present(texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram buckets among the wanted ones, as pairs."""
    codes, starts = code_points([t.lower() for t in texts])
    pairs = [np.empty(0, dtype=np.int64)]
    for at, bucket in hashed_ngrams(codes, SIZES, BITS):
        hit = np.flatnonzero(wanted[bucket])
        owner = np.searchsorted(starts, at[hit], side="right") - 1
        pairs.append((owner.astype(np.int64) << BITS) | bucket[hit])
    both = np.unique(np.concatenate(pairs))
    return both >> BITS, both & ((1 << BITS) - 1)


def fit(texts: list[str], toxic: np.ndarray, steps: int = 300, decay: float = 1e-3) -> ToxicityModel:
    """Learn the ratios, then the logistic regression on the scaled features.

    With one class only, every text gets that class's smoothed frequency.
    """
    texts = [t or "" for t in texts]
    toxic = np.asarray(toxic, dtype=float)
    weight = np.zeros(1 << BITS)
    prior = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weight, prior)

    seen = np.zeros((2, 1 << BITS))
    everything = np.ones(1 << BITS, dtype=bool)
    for text, label in zip(texts, toxic):
        seen[int(label), present([text], everything)[1]] += 1
    share = (seen + 1) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    evidence = np.abs(ratio) * np.sqrt(seen.sum(0)) * (seen.sum(0) >= LEAST_TEXTS)
    chosen = np.argsort(-evidence)[:FEATURES]
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[chosen[evidence[chosen] > 0]] = True

    column = np.cumsum(wanted) - 1
    rows, columns = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for start, end in chunks(texts):
        owner, bucket = present(texts[start:end], wanted)
        rows.append(owner + start)
        columns.append(column[bucket])
    row, col = np.concatenate(rows), np.concatenate(columns)
    scale = ratio[wanted]

    # Adam on the log loss, with the rarer class weighted up.
    balance = np.sqrt(np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))) / len(toxic)
    w, bias = np.full(len(scale), 0.01), 0.0
    first, second = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, (w * scale)[col], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * balance
        slope = np.append(np.bincount(col, error[row], len(scale)) * scale + decay * w, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weight[wanted] = w * scale
    return ToxicityModel(weight, bias)


def fit_from(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents.

    Rows without a label or with another value than 0 and 1 are left out.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).groupBy(id_column).agg(
        F.max(label_column).alias("_label"))
    chosen = bounded_sample(known, id_column, "_label", FIT_ROWS)
    rows = documents.select(id_column, text_column).join(F.broadcast(chosen), id_column).toArrow()
    return fit(texts_of(rows.combine_chunks().to_batches()[0], text_column) if rows.num_rows else [],
               rows.column("_label").to_numpy())


def score_texts(documents: DataFrame, model: ToxicityModel, text_column: str = "text",
                score_column: str = "score") -> DataFrame:
    """The documents with a score column; a null or empty text gets the score
    of a text without any known n-gram."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.drop(score_column).schema.add(score_column, "double")
    names = schema.names[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(texts_of(batch, text_column))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(scores)], names=schema.names)

    return documents.mapInArrow(run, schema)
