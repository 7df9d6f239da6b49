"""The corpus pipeline's stages and the jobs' folds. All texts are made up."""

import random
import zlib

import corpus_pipeline
from starload.llm import queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(11)
    first, other, third = (_text(rng) for _ in range(3))
    near = first + " ending"
    rows = [(1, first), (1, first), (2, near), (3, first), (4, other), (4, third), (5, None), (6, ""), (None, third[:100]), (None, third[:100])]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(1, first), (4, other), (4, third), (5, None), (6, ""), (None, third[:100])], key=repr)
    unique = docs.where("doc_id in (2, 3, 5)")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, unique, "").collect()) == [2, 5]


def test_scores_name_the_documents_they_were_not_learned_from(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids = {r.doc_id for r in queries.table(spark, folder, "documents").select("doc_id").collect()}
    toxic = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id for r in toxic} == ids and len(toxic) == len(ids)
    for r in toxic:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    languages = queries.document_languages(spark, folder).collect()
    assert {r.doc_id for r in languages} == ids and len(languages) == len(ids)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in languages)
