"""Language identification from averaged subword embeddings.

Every character n-gram of a text picks an embedding by its hash; their average
goes through a linear softmax. Both layers are learned by stochastic gradient
descent on segments of texts whose language is known. A temperature and a
rejection threshold are then calibrated on texts kept out of the training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.common import bounded_sample, chunks, code_points, hashed_ngrams, texts_of

SIZES = (2, 3, 4)
BITS = 16
DIMENSIONS = 12
#: Texts of each language used for fitting, at most about this many.
FIT_ROWS = 400
SEGMENT_CHARS = 200
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as a half or a raised two are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


@dataclass
class LanguageModel:
    """logits: what an n-gram bucket adds for each language before averaging."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        for start, end in chunks(texts):
            codes, starts = code_points([t.lower() for t in texts[start:end]])
            total = np.zeros((end - start, len(self.languages)))
            count = np.zeros(end - start)
            for at, bucket in hashed_ngrams(codes, SIZES, BITS):
                cut = np.searchsorted(at, starts)
                size = np.diff(cut)
                full = np.flatnonzero(size)
                if len(full):
                    total[full] += np.add.reduceat(self.logits[bucket], cut[full], axis=0)
                count += size
            out[start:end] = total / np.maximum(count, 1)[:, None]
        z = (out + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def segments(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Texts cut into pieces of about ``SEGMENT_CHARS``, each with its label."""
    pieces, of = [], []
    for text, label in zip(texts, labels):
        for start in range(0, len(text), SEGMENT_CHARS):
            if has_letter(piece := text[start : start + SEGMENT_CHARS]):
                pieces.append(piece)
                of.append(label)
    return pieces, np.array(of, dtype=np.int64)


def fit(texts: list[str], languages: list[str], epochs: int = 2, rate: float = 30.0,
        batch: int = 64, most_errors: float = 0.01, seed: int = 7) -> LanguageModel:
    """Learn the two layers, then calibrate on every tenth text.

    ``least_score`` is the lowest score above which at most ``most_errors`` of
    the calibration texts are wrong. Without a usable text the model knows no
    language.
    """
    usable = [(t, g) for t, g in zip(texts, languages) if t and g and has_letter(t)]
    names = sorted({g for _, g in usable})
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    if not names:
        return LanguageModel(names, table @ output, bias)
    labels = np.array([names.index(g) for _, g in usable])
    aside = np.arange(len(usable)) % 10 == 9 if len(usable) >= 50 else np.zeros(len(usable), bool)
    pieces, of = segments([t.lower() for (t, _), out in zip(usable, aside) if not out], labels[~aside])

    order = np.concatenate([rng.permutation(len(pieces)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), batch)):
        pick = order[start : start + batch]
        codes, starts = code_points([pieces[i] for i in pick])
        found = list(hashed_ngrams(codes, SIZES, BITS))
        buckets = np.concatenate([b for _, b in found])
        owner = np.concatenate([np.searchsorted(starts, at, side="right") - 1 for at, _ in found])
        size = np.maximum(np.bincount(owner, minlength=len(pick)), 1)[:, None]
        by = np.argsort(owner, kind="stable")
        cut = np.searchsorted(owner[by], np.arange(len(pick)))
        hidden = np.add.reduceat(table[buckets[by]], cut, axis=0) / size
        z = hidden @ output + bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        error = z / z.sum(axis=1, keepdims=True)
        error[np.arange(len(pick)), of[pick]] -= 1
        speed = 1 - start / len(order)
        back = (error @ output.T / size).astype(np.float32)
        output -= (0.5 * speed / len(pick) * hidden.T @ error).astype(np.float32)
        bias -= (0.1 * speed * error.mean(axis=0)).astype(np.float32)
        by = np.argsort(buckets, kind="stable")
        which, first = np.unique(buckets[by], return_index=True)
        table[which] -= rate * speed / len(pick) * np.add.reduceat(back[owner[by]], first, axis=0)
    model = LanguageModel(names, table @ output, bias)
    return calibrated(model, [t for (t, _), out in zip(usable, aside) if out], labels[aside], most_errors)


def calibrated(model: LanguageModel, texts: list[str], labels: np.ndarray, most_errors: float) -> LanguageModel:
    if not texts:
        return model
    base = np.log(model.probabilities(texts) + 1e-12)

    def loss(temperature: float) -> float:
        z = base / temperature
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(labels)), labels]))

    model.temperature = min(np.geomspace(0.1, 5, 40), key=loss)
    chance = model.probabilities(texts)
    score, wrong = chance.max(axis=1), chance.argmax(axis=1) != labels
    order = np.argsort(-score)
    good = np.flatnonzero(np.cumsum(wrong[order]) <= most_errors * np.arange(1, len(order) + 1))
    model.least_score = 0.0 if len(good) and good[-1] == len(order) - 1 else (
        float(score[order][good[-1]]) if len(good) else 1.0)
    return model


def fit_from(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             language_column: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of the documents whose language is known."""
    known = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    rows = bounded_sample(known.select(id_column, text_column, language_column),
                          id_column, language_column, FIT_ROWS).orderBy(F.xxhash64(id_column)).toArrow()
    return fit(rows.column(text_column).to_pylist(), rows.column(language_column).to_pylist())


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, its ``score`` and ``rejected``.

    A null text or one without a letter gets ``und`` and score 0. ``rejected``
    marks predictions below the calibrated threshold; their best guess stays.
    """
    added = ["lang_pred", "score", "rejected"]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.drop(*added).schema
    names = list(schema.names)
    schema = schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = texts_of(batch, text_column)
            known = np.array([bool(model.languages and has_letter(t)) for t in texts], dtype=bool)
            chance = model.probabilities(texts) if model.languages else np.zeros((len(texts), 1))
            best, score = chance.argmax(axis=1), np.where(known, chance.max(axis=1), 0.0)
            language = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(language, pa.string()), pa.array(score),
                 pa.array(~known | (score < model.least_score))], names=schema.names)

    return documents.mapInArrow(run, schema)
