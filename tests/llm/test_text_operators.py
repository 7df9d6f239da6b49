"""The text operators on small made-up texts, with nulls, empty texts, repeated
rows, columns that clash with added ones, and empty tables."""

import math
import os
import random
import re
from datetime import datetime

import pytest
import sentencepiece
from pyspark.sql import functions as F

from starload.llm import (decontamination, language_id, near_duplicates, page_text, quality_model, quality_rules,
                          segmentation, token_counts, toxicity, url_filters)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "<s> </s> <unk> ▁x", "tab\there\r\nline\n\n  two  spaces ", "\U0001f600‍é世\x00",
             "x" * 3000, "ab " * 2000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone cloud market winter letter garden engine paper silver".split())
                    + rng.choice(["", "s", "ed", "ing"]) for _ in range(words))


def shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD_TEXTS) + [prose(s) for s in range(20)]
    base = prose(99, 120)
    texts += [base] * 3 + [base.replace(" ", "  ").upper()]
    for k in range(50):  # a group larger than a node that is compared exhaustively
        words = base.split()
        words[k] = f"changed{k}"
        texts.append(" ".join(words))
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicates(frame(spark, texts), words=3, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


def test_twins_in_a_crowd_that_shares_boilerplate_are_linked(spark):
    common, texts = prose(7, 180), []
    for k in range(600):
        own = [f"own{k}x{i}" for i in range(30)]
        texts.append(" ".join([common, *own]))
        if k < 100:
            texts.append(" ".join([common, *own[:15], *(f"twin{k}x{i}" for i in range(15))]))
    sets = [shingles(t, 3) for t in texts]
    linked = {(i, j) for j in range(len(texts)) for i in range(j)
              if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert linked == {(2 * k, 2 * k + 1) for k in range(100)}
    rows = near_duplicates.near_duplicates(frame(spark, texts), words=3, percent=85).collect()
    assert {(r.component_id, r.doc_id) for r in rows if not r.kept} == linked


def test_twins_are_linked_where_every_word_is_common(spark):
    draw, pool = random.Random(5), [f"word{k}" for k in range(200)]
    sets = [set(draw.sample(pool, 180)) for _ in range(200)]
    for k in range(60):
        gone = draw.sample(sorted(sets[k]), 12)
        sets.append(sets[k] - set(gone) | set(draw.sample(sorted(set(pool) - sets[k]), 12)))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    texts = frame(spark, [" ".join(sorted(s)) for s in sets])
    rows = near_duplicates.near_duplicates(texts, words=1, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_token_counts_equal_the_library(spark, model_file):
    texts = ODD_TEXTS + [prose(1), "Zürich, 12.5 km; naïve café"]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = frame(spark, texts).withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model_file, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 100)


def test_sampled_segmentations_are_distinct_repeatable_and_spell_the_text(spark, model_file):
    texts = [t for t in ODD_TEXTS if t is None or "▁" not in t] + [prose(2)]
    sampled = segmentation.sample_segmentations(frame(spark, texts), model_file, samples=3)
    rows = segmentation.decode_tokens(sampled, model_file).collect()
    seen = {(r.doc_id, tuple(r.tokens)) for r in rows}
    assert len(seen) == len(rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.decoded == (texts[r.doc_id] or "") for r in rows)
    assert all(r.log_inclusion <= 0 for r in rows)
    again = segmentation.sample_segmentations(frame(spark, texts).repartition(3), model_file, samples=3).collect()
    assert seen == {(r.doc_id, tuple(r.tokens)) for r in again}


def test_toxicity_separates_held_out_texts(spark):
    # Made-up texts; the insult is invented for the test.
    texts = [prose(s) + (" you filthy grobnak" if s % 3 == 0 else "") for s in range(90)]
    labels = spark.createDataFrame([(s, int(s % 3 == 0)) for s in range(60)] + [(1, None), (2, 7)], "doc_id long, toxic int")
    docs = frame(spark, texts + ODD_TEXTS)
    model = toxicity.fit_from(docs, labels)
    rows = toxicity.score_texts(docs.withColumn("score", F.lit(1)), model).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows if 60 <= r.doc_id < 90)


def test_languages_of_held_out_texts(spark):
    words = {"aa": "bato kilo rumo sati velo".split(), "bb": "schrim gwent pfoll thrakt zwurn".split()}
    texts = [" ".join(random.Random(s).choices(words["aa" if s % 2 else "bb"], k=40)) for s in range(120)]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    model = language_id.fit_from(docs.where("doc_id < 80"))
    got = {r.doc_id: r for r in language_id.identify(frame(spark, texts + [None, "", "12 ?!"]), model).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(80, 120))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in range(120, 123))


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_plain_python(spark):
    texts = [t if t is None else t[:900] for t in ODD_TEXTS] + [
        prose(3), "same line here\nsame line here\n\n \nother #1 & <b>", "one two three four five six " * 3 + prose(4)]
    rows = quality_rules.measure(frame(spark, texts)).collect()
    for r in rows:
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500), (3, 700), (40, 5000), (0, 1)]
    df = spark.createDataFrame(cases, "lost long, total long")
    for r in df.select("*", quality_rules.binomial_tail(F.col("lost"), F.col("total"), 0.01).alias("p")).collect():
        want = sum(math.comb(r.total, k) * 0.01**k * 0.99 ** (r.total - k) for k in range(r.lost + 1))
        assert r.p == pytest.approx(want, rel=1e-9)


def test_quality_rules_reject_symbols_and_keep_good_texts(spark):
    texts = [prose(s) for s in range(3000)] + ["### $$$ " * 3 + prose(s, 30) for s in range(5)] + [None]
    docs = frame(spark, texts).withColumn("lang", F.lit("aa"))
    labels = spark.createDataFrame([(s, 1) for s in range(3000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == set(range(3000))
    judged = quality_rules.judge(docs, labels).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in judged} == kept


def test_quality_rules_reject_symbols_in_small_strata(spark):
    texts = [prose(s) for s in range(405)] + ["### $$$ " * 3 + "#" * 400 + " " + prose(s, 30) for s in range(3)]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 400, "aa").when(F.col("doc_id") < 405, "bb")
                                          .otherwise(F.element_at(F.array(F.lit("aa"), F.lit("bb"), F.lit(None)),
                                                                  (F.col("doc_id") - 404).cast("int"))))
    labels = spark.createDataFrame([(s, 1) for s in range(405)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == set(range(405))
    assert {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()} == set(range(405))


def test_quality_model_prefers_clean_texts(spark):
    texts = [prose(s) + ". " + prose(s + 500) + "." for s in range(60)] + ["#$% BUY NOW NOW NOW <<>> " * 12] * 30 + [None, ""]
    rows = {r.doc_id: r for r in quality_model.judge_quality(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 90))


def test_benchmark_items_are_found_with_other_figures(spark):
    item = "A farmer in the valley sells 12 crates of apples for 30 dollars and then buys 12 ropes from a trader"
    other = item.replace("12", "45").replace("30", "99")
    uneven = item.replace("12 crates", "45 crates").replace("30", "99").replace("12 ropes", "71 ropes")
    texts = [prose(1) + ". " + item + ". " + prose(2), prose(3) + ". " + other + ".", prose(4), None, "", uneven]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = decontamination.find_leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.refilled) for r in rows) == [(0, 7, False), (1, 7, True)]
    assert {r.doc_id for r in decontamination.remove_leaks(frame(spark, texts), benchmark).collect()} == {2, 3, 4, 5}


def test_benchmark_items_are_found_in_other_case_and_spacing(spark):
    item = ("On the first day of spring Anna gave old Peter three red apples and then walked with Maria "
            "to the market where they sold all of the bread")
    texts = [prose(1) + ". " + item.lower().replace(" ", "  "), item.replace(" Anna", "\nAnna").replace(" Peter", "\nPeter"),
             prose(2) + " what is a quark " + prose(3), prose(4)]
    benchmark = spark.createDataFrame([(7, item), (8, "What is a quark?")], "item_id long, text string")
    rows = decontamination.find_leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.refilled) for r in rows) == [
        (0, 7, 1.0, False), (1, 7, 1.0, False), (2, 8, 1.0, False)]


def test_pages_lose_site_lines_and_keep_the_article(spark):
    def page(body):
        return f"<html><body><div>Our site</div><nav>Menu</nav>{body}<div>Call us</div></body></html>"

    pages = spark.createDataFrame([
        (1, "http://a.example/x/1", page("<div>First  &amp; own\ntext</div>")),
        (2, "http://a.example/x/2", page("<div>Second text</div><script>var t='</div>';</script>")),
        (3, "http://b.example/1", "<article><h1>Title</h1><p>One<b>two</b><p>Three</article><div class='comments'>Hi</div>"),
        (4, None, None), (5, "http://b.example/2", ""),
    ], "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {1: "First & own text", 2: "Second text", 3: "Title\nOnetwo\nThree", 4: "", 5: ""}
    assert got == {k: (v, len(v)) for k, v in want.items()}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(300):
        one, two = (rng.choices("abcdef", k=rng.randrange(14)) for _ in range(2))
        longest = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(two):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        found = [one[i] for i in sorted(page_text.shared(one, two))]
        rest = iter(two)
        assert len(found) == longest[-1][-1] and all(line in rest for line in found)


def test_neighbours_decide_on_lines_around_an_article():
    page, other = (page_text.page_lines(f"<div>Our site</div><div>Lead {k}</div><nav>Menu {k}</nav>"
                                        f"<article><p>Story {k}<p>Same words</article>") for k in range(2))
    assert page_text.main_text(page, [other]) == "Lead 0\nStory 0\nSame words"
    assert page_text.main_text(page, []) == "Story 0\nSame words"


def test_partners_do_not_depend_on_captures_or_partitions(spark):
    rows = [(10 * k + copy, f"http://a.example/show?id={k}", f"<div>Our site</div><div>Own {k}</div><div>Call us</div>")
            for k in range(6) for copy in range(9 if k == 3 else 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    try:
        for tasks in (1, 3, 8, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
            got = sorted((r.page_id, r.text) for r in page_text.extract_text(pages).collect())
            assert got == [(i, f"Own {i // 10}") for i, _, _ in rows]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(n):
        return datetime(2025, 1, n)

    entries = spark.createDataFrame([
        ("bad.example", "add", day(5)), ("bad.example", "add", day(6)), ("bad.example", "remove", day(10)),
        ("ok.example/ads", "add", day(1)), (None, "add", day(1)), ("x.example", "add", None),
    ], "entry string, action string, changed_at timestamp")
    captures = spark.createDataFrame([
        (1, "http://www.bad.example/a", day(4)), (2, "https://sub.bad.example/a?q", day(5)), (3, "http://bad.example", day(10)),
        (4, "http://ok.example/ads/1", day(2)), (5, "http://ok.example/news", day(2)), (6, None, day(2)),
        (7, "http://bad.example", None), (2, "https://sub.bad.example/a?q", day(5)),
    ], "id long, url string, fetched_at timestamp")
    rows = url_filters.filter_captures(captures, entries).collect()
    assert sorted((r.id, r.blocked_by) for r in rows if r.blocked) == [
        (2, "bad.example"), (2, "bad.example"), (4, "ok.example/ads")]
    assert len(rows) == 8


def test_deep_folders_and_domains_are_looked_up(spark):
    name = "a.b.c.d.e.f.g.h.i.example/1/2/3/4/5/6/7/8/9/10"
    names = spark.range(1).select(url_filters.covering_names(F.lit(name))).first()[0]
    assert {name, name[:-3], "b.c.d.e.f.g.h.i.example", "i.example"} <= set(names) and "example" not in names


def test_empty_tables_give_empty_results(spark, model_file):
    docs = frame(spark, []).withColumn("lang", F.lit("aa"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicates(docs), token_counts.count_tokens(docs, model_file),
        segmentation.sample_segmentations(docs, model_file), toxicity.score_texts(docs, toxicity.fit_from(docs, labels)),
        language_id.identify(docs, language_id.fit_from(docs)), quality_rules.judge(docs, labels),
        quality_rules.keep_good(docs, labels), quality_model.judge_quality(docs),
        decontamination.find_leaks(docs, benchmark),
        page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert all(r.count() == 0 for r in results)
