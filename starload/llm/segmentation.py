"""Distinct sampled segmentations of texts into SentencePiece tokens, and back.

Training on several segmentations of a text makes a model robust to how words
are cut. The ways to cut a text form a lattice. The samples are those with the
highest Gumbel-perturbed log-probability, which is sampling without replacement.
They are found best first: a sample splits the rest of the lattice into parts
that leave its path at one step each, every part's best perturbed value is drawn
at once, and the part with the highest value holds the next sample.

The vocabulary's merge order stands in for piece frequencies by Zipf's law.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from starload.llm.common import chunks, texts_of
from starload.llm.token_counts import PRE_TOKEN, SPACE

#: Lattice edges a task remembers before it starts anew.
REMEMBERED = 3_000_000
#: Code points of texts, and of new words, handled at a time. A place in a word
#: has about five edges, and each takes some hundred bytes while it is built.
TEXT_CHARS, WORD_CHARS = 500_000, 150_000
#: Rows of a batch handled at a time.
ROWS = 500
#: The perturbations that ``uniform`` can give differ by less than this.
SPREAD = 42


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(key: np.ndarray, *parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on a row's key and a position only."""
    for part in parts:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + np.asarray(part).astype(np.uint64) + np.uint64(1))
    return ((key >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


class Column:
    """An array that grows at its end in constant time for each value."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1024, dtype=kind), 0

    def extend(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.room):
            room = np.empty(2 * size, dtype=self.room.dtype)
            room[: self.size] = self.values
            self.room = room
        self.room[self.size : size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]


class Lattices:
    """The lattices of the words met so far, as one table of edges.

    A state is a place in a word. ``reach`` holds, for each edge, its state's
    number plus the probability of this edge and those before it, so the first
    edge that reaches state + chance is the piece drawn.
    """

    def __init__(self, model_file: str, sharpness: float):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.byte, branches, ends = {}, {}, {}
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i)):
                node = 0
                for c in piece:
                    node = branches.setdefault((node << 21) + ord(c), len(branches) + 1)
                ends[node] = i, -sharpness * log(2 - library.get_score(i))
        # The vocabulary as a prefix tree: sorted branches, and the piece that ends at each node.
        self.branch = np.array(sorted(branches), dtype=np.int64)
        self.child = np.array([branches[b] for b in self.branch.tolist()], dtype=np.int64)
        self.ending = np.full(len(branches) + 1, -1, dtype=np.int64)
        self.score = np.zeros(len(branches) + 1)
        for node, (i, score) in ends.items():
            self.ending[node], self.score[node] = i, score
        # Most characters of a word begin no long piece, so the first step is a plain table.
        first = self.branch < 1 << 21
        self.opening = np.zeros(0x110000, dtype=np.int32)
        self.opening[self.branch[first]] = self.child[first]
        self.unknown = -sharpness * log(10 * library.vocab_size())
        self.single = np.array([self.byte[c] if c < 128 else -1 for c in range(128)])
        self.columns = {"first": Column(np.int64), "reach": Column(np.float64), "log": Column(np.float64),
                        "next": Column(np.int32), "piece": Column(np.int32)}
        self.clear()

    def clear(self) -> None:
        self.start: dict[str, int] = {}
        self.states = 0
        for column in self.columns.values():
            column.size = 0  # its room is used again
        self.refresh()

    def refresh(self) -> None:
        self.first, self.reach, self.log, self.next, self.piece = (
            c.values for c in self.columns.values())

    def edges(self, codes: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that fit at each place before its word's end: places,
        next places, piece numbers and scores, in order of place, the longest first. A
        character outside the vocabulary has the number -1 - its code point, or
        that of its byte."""
        place, node, size = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64), 0
        found, alone = [], np.zeros(len(codes), dtype=bool)
        while len(place):
            if size:
                key = (node << 21) + codes[place + size]
                at = np.minimum(np.searchsorted(self.branch, key), len(self.branch) - 1)
                fits, after = self.branch[at] == key, self.child[at]
            else:
                after = self.opening[codes].astype(np.int64)
                fits = after > 0
            place, node, size = place[fits], after[fits], size + 1
            full = self.ending[node] >= 0
            found.append((place[full], place[full] + size, self.ending[node[full]], self.score[node[full]]))
            if size == 1:
                alone[place[full]] = True
            more = place + size < end[place]
            place, node = place[more], node[more]
        other = np.flatnonzero(~alone)
        code = codes[other]
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        number = np.where(code < 128, self.single[np.minimum(code, 127)], -1 - code)
        found.insert(0, (other, other + 1, number, self.unknown * width))
        count = np.zeros(len(codes), dtype=np.int64)
        for place, *_ in found:
            count[place] += 1  # a place has one piece of each length at most
        free = np.cumsum(count) - count
        out = tuple(np.empty(count.sum(), dtype=x.dtype) for x in found[0])
        for columns in reversed(found):
            at = free[columns[0]]
            free[columns[0]] += 1
            for target, values in zip(out, columns):
                target[at] = values
        return out

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words. Edges lead to the next state, or to
        -1 where the word ends."""
        if not words:
            return
        size = np.array([len(w) for w in words], dtype=np.int64)
        end = np.repeat(np.cumsum(size), size)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        start, stop, piece, score = self.edges(codes, end)
        self.start.update(zip(words, (self.states + np.cumsum(size) - size).tolist()))

        # Log-probability mass from each place to its word's end, last places first.
        left = end - np.arange(len(codes))
        left = left.astype(np.uint16 if left.max() < 1 << 16 else np.int64)  # short numbers sort faster
        order = np.argsort(left[start], kind="stable")
        cut = np.searchsorted(left[start][order], np.arange(1, size.max() + 2))
        ahead = np.zeros(len(codes) + 1)
        ended = stop == end[start]
        for a, b in zip(cut, cut[1:]):
            edge = order[a:b]
            if len(edge):
                total = score[edge] + np.where(ended[edge], 0, ahead[stop[edge]])
                new = np.flatnonzero(np.diff(start[edge], prepend=-1))
                ahead[start[edge[new]]] = np.logaddexp.reduceat(total, new)
        chance = np.minimum(score + np.where(ended, 0, ahead[stop]) - ahead[start], 0)
        count = np.bincount(start, minlength=len(codes))
        first = np.cumsum(count) - count
        share = np.cumsum(np.exp(chance))
        share -= np.concatenate([[0], share])[first][start]
        last = np.append(first[1:], len(start)) - 1
        share[last] = 1
        chance[first[first == last]] = 0

        known, reach = len(self.reach), self.states + start + np.clip(share, 0, 1)
        added = {"first": first + known, "reach": reach, "log": chance, "piece": piece,
                 "next": np.where(ended, -1, self.states + stop)}
        for name, values in added.items():
            self.columns[name].extend(values)
        self.refresh()
        self.states += len(codes)

    def edges_of(self, state: int) -> range:
        end = self.first[state + 1] if state + 1 < self.states else len(self.reach)
        return range(self.first[state], end)

    def walk(self, states: np.ndarray, keys: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each state to its word's end: the edges of all
        paths in order, and how many each has."""
        row, state, steps = np.arange(len(states)), states, []
        length = np.zeros(len(states), dtype=np.int64)
        key = mixed(keys + mixed(np.array([sample + 1], dtype=np.uint64)))
        while len(row):
            target = state + uniform(key, len(steps))
            edge = self.first[state]  # the longest piece, which is mostly the likeliest
            short = np.flatnonzero(self.reach[edge] < target)
            while len(short):
                edge[short] += 1
                short = short[self.reach[edge[short]] < target[short]]
            steps.append((row, edge))
            length[row] += 1
            state = self.next[edge]
            on = np.flatnonzero(state >= 0)
            row, state, key = row[on], state[on], key[on]
        at = np.cumsum(length) - length
        out = np.empty(length.sum(), dtype=np.int64)
        for step, (row, edge) in enumerate(steps):
            out[at[row] + step] = edge
        return out, length


def truncated(mass: np.ndarray, bound: float, chance: np.ndarray) -> np.ndarray:
    """The highest perturbed value in parts of a log mass, known to be below a bound."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(chance)) - mass)


def distinct_paths(lattices: Lattices, draws: list[tuple[np.ndarray, np.ndarray]], key: np.uint64,
                   count: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``count`` different paths through a text, best perturbed value
    first, each with its log-probability and the log of its chance to be among
    so many samples. ``draws`` holds as many independent paths (edges, and the
    word of each edge)."""
    logs, key = lattices.log, np.array([key], dtype=np.uint64)
    paths, out = [], []

    def keep(edges: np.ndarray, words: np.ndarray, start: int, value: float) -> None:
        # A sample uses up one part at most. So one of the first ``count`` parts is left to the end, and
        # parts whose mass is smaller than theirs by more than the spread of perturbations never win.
        chance = logs[edges]
        before = np.cumsum(chance) - chance
        some = start + np.flatnonzero(chance[start:] < 0)[:count]
        end = len(edges)
        if len(some) == count:
            least = (before[some] + np.log(-np.expm1(chance[some]))).min()
            end = int(np.searchsorted(-before, SPREAD - least, side="right"))
        with np.errstate(divide="ignore"):
            mass = before[start:end] + np.log(-np.expm1(np.minimum(chance[start:end], 0)))
        best = np.full(end, -np.inf)
        best[start:] = truncated(mass, value, uniform(key, 1000 + len(paths), np.arange(start, end)))
        paths.append((edges, words, before, best, {}))
        out.append((edges, float(chance.sum())))

    keep(*draws[0], 0, float(-np.log(-np.log(uniform(key, 999)[0]))))
    while True:
        i = max(range(len(paths)), key=lambda p: paths[p][3].max(initial=-np.inf))
        edges, words, before, best, left = paths[i]
        step = int(best.argmax()) if len(best) else 0
        limit = float(best[step]) if len(best) else -np.inf
        if len(out) == count or limit == -np.inf:
            break
        state = int(np.searchsorted(lattices.first, edges[step], side="right")) - 1
        gone = left.setdefault(step, [int(edges[step])])
        other = [e for e in lattices.edges_of(state) if e not in gone]
        share = np.cumsum(np.exp(logs[other]))
        number = len(paths)
        pick = uniform(key, 2000 + number, np.arange(2))
        edge = other[min(int(np.searchsorted(share, pick[0] * share[-1])), len(other) - 1)]
        gone.append(edge)
        rest = [e for e in other if e != edge]
        mass = before[step] + np.log(np.exp(logs[rest]).sum()) if rest else -np.inf
        best[step] = truncated(np.array([mass]), limit, pick[1:])[0] if rest else -np.inf
        middle = [edge]
        if (state := int(lattices.next[edge])) >= 0:
            middle += lattices.walk(np.array([state]), key, 3000 + number)[0].tolist()
        fresh, of = draws[number]
        tail = int(np.searchsorted(of, words[step], side="right"))
        keep(np.concatenate([edges[:step], middle, fresh[tail:]]).astype(np.int64),
             np.concatenate([words[:step], np.full(len(middle), words[step]), of[tail:]]), step + 1, limit)
    with np.errstate(divide="ignore", over="ignore"):
        return [(edges, total, float(total - limit if total - limit < -30 else np.log(-np.expm1(-np.exp(total - limit)))))
                for edges, total in out]


class Sampler:
    def __init__(self, model_file: str, samples: int, sharpness: float):
        self.lattices, self.samples = Lattices(model_file, sharpness), samples

    def encode(self, texts: list[str], keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text its samples: token numbers, log-probability, log chance."""
        lattices, out = self.lattices, []
        for start, end in chunks(texts, TEXT_CHARS):
            if len(lattices.reach) > REMEMBERED:
                lattices.clear()
            words = [PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[start:end]]
            flat = list(chain.from_iterable(words))
            new = [w for w in dict.fromkeys(flat) if w not in lattices.start]
            for first, last in chunks(new, WORD_CHARS):
                lattices.add(new[first:last])
            states = np.array(list(map(lattices.start.__getitem__, flat)), dtype=np.int64)
            size = np.array([len(row) for row in words], dtype=np.int64)
            place = np.arange(len(states)) - np.repeat(np.cumsum(size) - size, size)
            word_key = mixed(np.repeat(keys[start:end], size) + mixed(place.astype(np.uint64)))
            draws = []
            for sample in range(self.samples):
                edges, length = lattices.walk(states, word_key, sample)
                cut = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(size)])]
                draws.append((edges, np.repeat(place, length), cut))
            for i in range(end - start):
                if not size[i]:
                    out.append([(np.zeros(0, dtype=np.int64), 0.0, 0.0)])
                    continue
                own = [(e[c[i] : c[i + 1]], w[c[i] : c[i + 1]]) for e, w, c in draws]
                out.append([(self.tokens(edges), total, chance) for edges, total, chance in
                            distinct_paths(lattices, own, keys[start + i], self.samples)])
        return out

    def tokens(self, edges: np.ndarray) -> np.ndarray:
        pieces = self.lattices.piece[edges]
        if len(pieces) and pieces.min() < 0:
            pieces = np.array([t for p in pieces.tolist() for t in (
                [p] if p >= 0 else [self.lattices.byte[b] for b in chr(-1 - p).encode()])], dtype=np.int64)
        return pieces


class Decoder:
    def __init__(self, model_file: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spelling = [b""] * library.vocab_size()
        for i in range(library.vocab_size()):
            if library.is_byte(i):
                spelling[i] = bytes([int(library.id_to_piece(i)[3:5], 16)])
            elif not (library.is_control(i) or library.is_unknown(i)):
                spelling[i] = library.id_to_piece(i).replace(SPACE, " ").encode()
        self.letters = np.frombuffer(b"".join(spelling), dtype=np.uint8)
        self.size = np.array([len(x) for x in spelling], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token numbers; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.spelled(tokens[i : i + TEXT_CHARS]) for i in range(0, len(tokens), TEXT_CHARS))[1:].decode(
            "utf-8", "replace")

    def spelled(self, tokens: np.ndarray) -> bytes:
        size = self.size[tokens]
        letter = np.repeat(self.start[tokens] - np.cumsum(size) + size, size)
        return self.letters[letter + np.arange(len(letter))].tobytes()


def sample_segmentations(documents: DataFrame, model_file: str, samples: int = 2, sharpness: float = 1.0,
                         id_column: str = "doc_id", text_column: str = "text", seed: int = 0,
                         verify: bool = False) -> DataFrame:
    """Up to ``samples`` rows for each document, each with another segmentation.

    Adds ``sample`` (1 has the highest perturbed value), ``tokens``,
    ``log_prob`` and ``log_inclusion``, the log of the chance that this
    segmentation is among the samples. A higher ``sharpness`` favours the common
    pieces. The draws depend on the document's id and ``seed`` only. A null or
    empty text has one segmentation without tokens; a text that can be cut in
    fewer ways than asked for has fewer rows. With ``verify`` the tokens are decoded
    again in the same task, and ``restored``, whether they spell the text, stands in
    place of the text.
    """
    added = ["sample", "tokens", "log_prob", "log_inclusion"] + (["restored", text_column] if verify else [])
    documents.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rsplit("/", 1)[-1]
    schema = documents.drop(*added).schema
    names = list(schema.names)
    schema = (schema.add("sample", "integer").add("tokens", ArrayType(IntegerType())).add("log_prob", "double")
              .add("log_inclusion", "double"))
    if verify:
        schema = schema.add("restored", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(SparkFiles.get(file_name), samples, sharpness)
        decoder = Decoder(SparkFiles.get(file_name)) if verify else None
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = batch.column(id_column).to_pylist()
                keys = np.array([hash_of(i, seed) for i in ids], dtype=np.uint64)
                texts = texts_of(batch, text_column)
                found = sampler.encode(texts, keys)
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                flat = [s for f in found for s in f]
                cut = np.concatenate([[0], np.cumsum([len(s[0]) for s in flat])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(cut), pa.array(
                    np.concatenate([s[0] for s in flat]).astype(np.int32) if flat else [], pa.int32()))
                checked = [pa.array([decoder.decode(s[0]) == text for text, f in zip(texts, found) for s in f],
                                    pa.bool_())] if verify else []
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(n).take(rows) for n in names],
                     pa.array([k + 1 for f in found for k in range(len(f))], pa.int32()), tokens,
                     pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64()), *checked],
                    names=schema.names)

    return documents.mapInArrow(run, schema)


def hash_of(key: object, seed: int) -> int:
    """A 64-bit number for any key, the same in every process."""
    return int.from_bytes(blake2b(f"{seed} {key}".encode(), digest_size=8).digest(), "little")


def decode_tokens(rows: DataFrame, model_file: str, tokens_column: str = "tokens",
                  text_column: str = "decoded") -> DataFrame:
    """The rows with the text that their tokens spell; null without tokens."""
    rows.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rsplit("/", 1)[-1]
    schema = rows.drop(text_column).schema
    names = list(schema.names)
    schema = schema.add(text_column, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(SparkFiles.get(file_name))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = [decoder.decode(t.values.to_numpy()) if t.is_valid else None for t in batch.column(tokens_column)]
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(texts, pa.string())],
                                                 names=schema.names)

    return rows.mapInArrow(run, schema)
