"""Vector codes, source divergence and web archives against plain Python, on
small made-up tables with nulls, ties, repeated rows and clashing columns."""

import gzip
import math
import random
import re
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import queries, source_divergence, vector_codes, warc


# --- vector codes ---------------------------------------------------------------------

def lloyd(rows, parts, entries, rounds):
    """Codes, errors and codebooks by looking at every entry every time."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        out = []
        for c in cut:
            near = [min((sum((a - b) ** 2 for a, b in zip(c[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)]
            out.append(([k for _, k in near], sum(d for d, _ in near)))
        return out

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, (codes, _) in zip(cut, found) if codes[p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, bytes(codes), error) for (i, _), (codes, error) in zip(kept, assign())), books


@pytest.mark.parametrize("scale,rounds", [(1.0, 2), (0.01, 3), (200.0, 2), (60000.0, 1)])
def test_vector_codes_equal_full_rescans(spark, scale, rounds):
    rng = random.Random(5)
    rows = [(i, [scale * rng.choice([-1, 0, 0.5, rng.random()]) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)] + [rows[7], (400, None), (401, []), (402, [1.0] * 7 + [None]),
                                                           (403, [float("nan")] * 8), (404, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows],
                                  "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    got = vector_codes.compress_vectors(table, parts=4, entries=16, rounds=rounds)
    codes, books = lloyd(rows, 4, 16, rounds)
    assert sorted((r.id, bytes(r.codes), r.error) for r in got.codes.collect()) == codes
    assert got.codebooks.tolist() == books


def test_a_part_compares_all_entries_once_its_own_moved():
    rng = np.random.default_rng(3)
    for _ in range(50):
        parts, before = rng.integers(-4, 5, (60, 2)), rng.integers(-4, 5, (9, 2))
        after = np.where(rng.random((9, 1)) < 0.4, rng.integers(-4, 5, (9, 2)), before)
        moved = (after != before).any(axis=1)
        found = vector_codes.reassign(parts, *vector_codes.nearest(parts, before), after, moved)
        assert all((a == b).all() for a, b in zip(found, vector_codes.nearest(parts, after)))


def test_vector_codes_of_few_or_unfit_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(empty).codes.count() == 0
    few = spark.createDataFrame([(None, [1.0] * 16, 1), (5, [2.0] * 16, None)], "vec_id long, embedding array<float>, label int")
    got = vector_codes.compress_vectors(few)
    assert {(r.id, bytes(r.codes), r.error) for r in got.codes.collect()} == {(5, bytes(16), 0), (None, b"\1" * 16, 0)}
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 10, 1)], few.schema))


# --- source divergence ----------------------------------------------------------------

def divergence(rows, least, top):
    """All values and ranks by a loop over every term."""
    rows = [(t or "", lang or "", s or "") for t, lang, s in rows]
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        counts[lang, source].update(words)
        found[lang].update(set(words))
    out = []

    def freq(count, total, terms):
        return 1 + math.floor(Fraction(10**9 * (count + 2), total + 2 * terms))

    for lang, source in list(counts):
        kept = [w for w, n in found[lang].items() if n >= least]
        sources = sorted(s for g, s in counts if g == lang)
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])
        total = lambda c: sum(c[w] for w in kept)
        price = lambda p, q: (p - q) ** 2 // (p + q)
        share = lambda c: {w: freq(c[w], total(c), len(kept)) for w in kept}
        own, all_ = share(counts[lang, source]), share(whole)
        pairs = [(sum(price(own[w], other[w]) for w in kept), s) for s in sources if s != source
                 for other in [share(counts[lang, s])]]
        terms = [(price(own[w], all_[w]), w) for w in kept if counts[lang, source][w] and own[w] > all_[w]]
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                out.append((lang, source, part, item, value, rank))
    return sorted(out)


def mixed_texts():
    rng = random.Random(11)
    words = [a + b for a in "sun Moon sea Été 世界 x".split() for b in ["", "s", "-ray", "1ly", "É"]]
    rows = [(" ".join(rng.choice(words[: 6 + 4 * (i % 6)]) for _ in range(rng.randint(0, 40))), f"l{i % 2}", f"s{i % 7}")
            for i in range(260)]
    return rows + rows[:9] + [(None, "l0", "s1"), ("sun", None, None), ("", "l9", "a"), ("\x00", "l9", "b"), ("once", "l1", "rare")]


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_source_divergence_equals_a_loop_over_terms(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", cells)
    rows = mixed_texts()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, count int")
    got = source_divergence.compare_sources(table.repartition(4), least_documents=3, top=4)
    assert sorted(map(tuple, got.collect())) == divergence(rows, 3, 4)


def test_source_divergence_of_an_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_terms_of_long_texts_and_words_are_whole(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 7)
    text = "aBc  defghijklmnop q, É" * 9
    assert [t for ts in source_divergence.terms_of(text.encode()) for t in ts] == [
        w.encode() for w in re.findall("[A-Za-zÉ]+", text.replace("B", "b"))]


def test_frequencies_are_exact_for_large_counts():
    for count, total, terms in [(0, 0, 1), (10**13, 10**14, 10**7), (123456789012, 987654321098, 54321)]:
        assert source_divergence.frequency(np.array([count]), total, terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)


# --- web archives ---------------------------------------------------------------------

def pages(spark):
    long, wide = "<p>line\r\n\r\nWARC/1.1\r\n" * 9000, "é" * 900
    html = [None, "", "short", "short", long, long, long + "x", wide, wide, "y" * 999, "y" * 999, "z" * 1000, "z" * 1000, "\U0001f600" * 40000]
    rows = [(i * 3, f"http://h/{i}" if i % 5 else None, h, "clash", 7) for i, h in enumerate(html)] + [(100, "http://h/ä b\r\nx", "q", "", 0)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string, data string, chunk int").repartition(3)


def test_archives_return_every_payload(spark):
    rows, table = pages(spark)
    folder = tempfile.mkdtemp(prefix="warc-test-")
    archives = warc.write_archives(table, folder)
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    read = defaultdict(dict)
    for r in warc.read_archives(archives).withColumn("page", warc.record_key("record_id")).collect():
        read[int(r.page)][r.chunk] = r
    largest = {h: max(i for i, _, other, *_ in rows if other == h) for _, _, h, *_ in rows}
    for i, url, html, *_ in rows:
        data = (html or "").encode()
        chunks = [read[i][k] for k in range(len(read[i]))]
        again = len(data) >= 1000 and largest[html] != i
        assert b"".join(c.data for c in chunks) == (b"" if again else data)
        assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert (chunks[-1].bytes, chunks[-1].digest) == (len(data), sha1(data).hexdigest())
        assert (chunks[-1].type, chunks[-1].refers_to) == (("revisit", f"<urn:x-record:{largest[html]}>") if again else ("response", None))
        assert url is None or chunks[0].uri.replace("%20", " ").replace("%0D", "\r").replace("%0A", "\n") == url


def test_plain_archives_and_damaged_ones(spark, tmp_path):
    _, table = pages(spark)
    (tmp_path / "made").mkdir()
    archives = warc.write_archives(table.coalesce(1), str(tmp_path / "made"))
    packed = archives.first().path
    plain = gzip.open(packed).read()
    (tmp_path / "plain.warc").write_bytes(plain)
    (tmp_path / "cut.warc").write_bytes(plain[:-500])

    def last(path):
        frame = spark.createDataFrame([(str(path),)], "path string")
        return sorted((r.record, r.bytes, r.digest) for r in warc.read_archives(frame, with_data=False).collect())

    assert last(tmp_path / "plain.warc") == last(packed) and len(last(packed)) == 15
    with pytest.raises(Exception, match="ends"):
        last(tmp_path / "cut.warc")


def test_archives_of_no_pages(spark, tmp_path):
    empty = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(empty).count() == 0


# --- over a folder of tables ------------------------------------------------------------

def test_jobs_over_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    codes = queries.compressed_vectors(spark, folder).toPandas()
    assert codes.code.str.fullmatch("([0-3][0-9a-f]){16}").all() and codes.codebooks_sha256.nunique() == 1
    assert (codes.groupby("label", dropna=False).error.transform("sum") == codes.label_error).all()
    archived = queries.archived_pages(spark, folder).toPandas().set_index("page_id")
    for page in queries.table(spark, folder, "pages").collect():
        data = (page.html or "").encode()
        assert tuple(archived.loc[page.page_id, ["payload_bytes", "payload_digest"]]) == (len(data), sha1(data).hexdigest())
    texts = [tuple(r) for r in queries.table(spark, folder, "documents").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, queries.source_differences(spark, folder).collect())) == divergence(texts, 10, 10)
