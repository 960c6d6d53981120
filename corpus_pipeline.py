"""From raw documents to packed token sequences, stage by stage.

Every stage takes what its predecessor kept.  :func:`run` stores each stage's result, so a
stage that fails can start from the last stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm import decontaminate, jaccard_join, packing, quality, secret_scan
from complaintlens.llm.common import read_table, stored, tokenizer_file


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops poorly written and toxic documents."""
    return quality.judge_documents(docs, read_table(spark, folder, "labels")).where("judgement.accepted").drop("judgement")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of nearly equal ones."""
    return jaccard_join.one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quote the benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by their kind."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; ids are little-endian four-byte numbers."""
    encoded = packing.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packing.pack_documents(encoded).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", accept_quality),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
