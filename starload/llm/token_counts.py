"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A text falls into pre-tokens that no vocabulary piece can span: a word with the
spaces before it, a run of spaces, or a line break. The distinct pre-tokens of a
batch are held as ragged rows of symbols. In each round every row merges its
best pair at once (the leftmost on ties), until no row has one left; what
remains is the row's token count. Counts are remembered between batches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starload.llm.common import texts_of

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Rows longer than this merge through a queue, as rounds over them would grow
#: with the square of the length.
LONG = 256
REMEMBERED = 400_000
NONE = np.iinfo(np.int32).max


class MergeTable:
    """The merges of a BPE vocabulary: which neighbours join, in which order."""

    def __init__(self, model_file: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        score = {library.id_to_piece(i): library.get_score(i) for i in range(library.vocab_size())
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in score):
            raise ValueError("pieces of this vocabulary span words; it cannot be counted word by word")
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.symbol = {p: i for i, p in enumerate(dict.fromkeys([*score, *(c for p in score for c in p)]))}
        self.weight = np.array([*(1 if p in score else len(p.encode()) for p in self.symbol), 0])
        self.width = len(self.symbol) + 1
        # By code point: its symbol and the tokens it counts alone. Symbols outside the
        # vocabulary share the last number, which joins nothing, and count their bytes.
        self.other = self.width - 1
        code = np.arange(0x110000)
        self.start = np.full(len(code), self.other, dtype=np.int32)
        self.alone = (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)).astype(np.int8)
        for piece, i in self.symbol.items():
            if len(piece) == 1:
                self.start[ord(piece)], self.alone[ord(piece)] = i, self.weight[i]
        merges = {}
        for piece, value in score.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol.get(piece[:cut]), self.symbol.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = (rank[value], self.symbol[piece])
        self.merges = merges
        self.pair = np.array(sorted(merges), dtype=np.int64)
        self.rank = np.array([merges[p][0] for p in self.pair], dtype=np.int32)
        self.joined = np.array([merges[p][1] for p in self.pair], dtype=np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; pairs that never join have rank NONE."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        fits = self.pair[at] == key
        return np.where(fits, self.rank[at], NONE), self.joined[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word."""
        length = np.array([len(w) for w in words], dtype=np.int64)
        first = np.cumsum(length) - length
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.start[codes]
        total = np.add.reduceat(self.alone[codes], first, dtype=np.int64)
        low = 1
        while low < LONG:
            rows = np.flatnonzero((length > low) & (length <= 2 * low))
            low *= 2
            if len(rows):
                column = np.arange(low + 1)
                at = np.minimum(first[rows, None] + column, len(symbols) - 1)
                total[rows] -= self.merged(np.where(column < length[rows, None], symbols[at], self.other))
        for i in np.flatnonzero(length > LONG):
            total[i] -= self.merged_by_queue(symbols[first[i] : first[i] + length[i]].tolist())
        return total

    def merged(self, grid: np.ndarray) -> np.ndarray:
        """How many tokens the merges save in each row of symbols."""
        rows, width = grid.shape
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = np.tile(np.arange(-1, width - 1), (rows, 1))
        rank, joined = self.find(grid[:, :-1], grid[:, 1:])
        saved, weight = np.zeros(rows, dtype=np.int64), self.weight
        row = np.arange(rows)
        while len(row):
            at = rank[row].argmin(axis=1)
            live = rank[row, at] < NONE
            row, at = row[live], at[live]
            right = after[row, at]
            new = joined[row, at]
            saved[row] += weight[grid[row, at]] + weight[grid[row, right]] - weight[new]
            grid[row, at] = new
            follow = after[row, right]
            after[row, at] = follow
            rank[row, np.minimum(right, width - 2)] = NONE
            inside = follow < width
            before[row[inside], follow[inside]] = at[inside]
            rank[row, at] = NONE
            r, a, f = row[inside], at[inside], follow[inside]
            rank[r, a], joined[r, a] = self.find(grid[r, a], grid[r, f])
            left = before[row, at]
            r, a, b = row[left >= 0], at[left >= 0], left[left >= 0]
            rank[r, b], joined[r, b] = self.find(grid[r, b], grid[r, a])
        return saved

    def merged_by_queue(self, symbols: list[int]) -> int:
        """``merged`` for one long row."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        saved, weight = 0, self.weight.tolist()

        def pair(i: int) -> tuple | None:
            found = self.merges.get(symbols[i] * self.width + symbols[after[i]]) if after[i] >= 0 else None
            return found and (found[0], i, symbols[i], symbols[after[i]], found[1])

        queue = [p for i in range(len(symbols)) if (p := pair(i))]
        heapify(queue)
        while queue:
            _, i, left, right, new = heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            saved += weight[left] + weight[right] - weight[new]
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heappush(queue, p)
        return saved


class TokenCounter:
    """Counts tokens text by text and remembers the words it has met."""

    def __init__(self, model_file: str):
        self.table = MergeTable(model_file)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for start in range(0, len(texts), 256):
            bags = [Counter(PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE))) if t else {}
                    for t in texts[start : start + 256]]
            if len(self.known) > REMEMBERED:
                self.known = {}
            known = self.known
            new = list({w for bag in bags for w in bag if w not in known})
            known.update(zip(new, self.table.count(new).tolist() if new else []))
            out += [sum(known[w] * n for w, n in bag.items()) for bag in bags]
        return out


def count_tokens(documents: DataFrame, model_file: str, text_column: str = "text",
                 limit: int = 4096) -> DataFrame:
    """The documents with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    The counts are those of the SentencePiece library without begin and end
    tokens. A null or empty text has 0 bytes and 0 tokens. ``model_file`` is
    read on the driver and sent to the executors.
    """
    added = ["n_bytes", "n_tokens", "over_limit"]
    documents.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rsplit("/", 1)[-1]
    schema = documents.drop(*added, text_column).schema
    names = list(schema.names)
    schema = schema.add("n_bytes", "long").add("n_tokens", "long").add("over_limit", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(SparkFiles.get(file_name))
        for batch in batches:
            texts = texts_of(batch, text_column)
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])], names=schema.names)

    return documents.mapInArrow(run, schema)
