"""The text operators applied to a folder of tables.

Each job takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet, and works on a whole table.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (decontamination, language_id, near_duplicates, page_text, quality_model, quality_rules,
                          segmentation, source_divergence, token_counts, toxicity, vector_codes, warc)
from starload.llm.common import remainder
from starload.runtime import materialize, new_scratch_path
from starload.sources.storage import storage_of


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file() -> str:
    """The SentencePiece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned on four fifths of the labels."""
    documents = table(spark, folder, "documents")
    aside = remainder("doc_id", 5) == 0
    model = toxicity.fit_from(documents, table(spark, folder, "labels").where(~aside))
    scored = toxicity.score_texts(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned on two thirds of them."""
    documents = table(spark, folder, "documents")
    aside = remainder("doc_id", 3) == 1
    model = language_id.fit_from(documents.where(~aside))
    return language_id.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", aside.alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), model_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from agreeing heuristics."""
    return quality_model.judge_quality(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the calibrated rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("lang")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, by three-word shingles and 85 %."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two segmentations of every document, and whether each spells its text."""
    return restored_segmentations(table(spark, folder, "documents").select("doc_id", "text"))


def restored_segmentations(documents: DataFrame) -> DataFrame:
    sampled = segmentation.sample_segmentations(documents.select("doc_id", "text"), model_file(), verify=True)
    return sampled.select("doc_id", "sample", "tokens", F.size("tokens").alias("n_tokens"), "log_prob", "log_inclusion", "restored")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, and which."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as 16 codes, its error, and that of all with its label."""
    codes, codebooks = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    rows = materialize(codes, "codes")
    # Labels are few and this table is written first, so the planner knows its size.
    errors = materialize(rows.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error")), "errors")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(errors, F.col("label").eqNullSafe(F.col("same")), "left").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"), "label")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The distances between the sources of each language, and their typical terms."""
    return source_divergence.compare_sources(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives written for it."""
    pages = table(spark, folder, "pages")
    place = new_scratch_path(spark, "warc")
    storage, inner = storage_of(place)
    storage.create_dir(inner)
    records = warc.read_archives(warc.write_archives(pages, place), with_data=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        warc.record_key("record_id").cast(kind).alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        warc.record_key("refers_to").cast(kind).alias("refers_to"))
