"""From raw documents to token sequences for training, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns the documents that go on. The last returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import decontamination, near_duplicates, quality_rules, toxicity
from starload.llm.common import reliable
from starload.llm.queries import restored_segmentations, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the calibrated quality rules."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit_from(docs, table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model, score_column="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Rows that repeat both id and text are one document. Rows that share only an id
    stay or go together. Documents without an id belong to no group.
    """
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = reliable(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, table(spark, folder, "benchmark"))


def sample_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    return restored_segmentations(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", sample_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's result is written under the session's ``spark.checkpoint.dir``
    and read back, so a lost executor repeats no earlier stage.
    """
    docs = table(spark, folder, "documents")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    place = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
