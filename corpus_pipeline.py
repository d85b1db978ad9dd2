"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` and returns a
DataFrame, which ``run`` writes and reads back as the next step's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from motorpool.llm import exact_dedup, packing, quality, secret_scan, simhash
from motorpool.llm.texts import stored
from motorpool.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
