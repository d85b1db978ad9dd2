"""Ready-to-run corpus jobs: each takes ``(spark, root)`` and works on whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm import (
    bpe, exact_dedup, html_blocks, packing, periodic_runs, quality, repeats, secret_scan, sharding, simhash, spellings,
    suffix_tree, token_counts,
)
from motorpool.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def _vocabulary(folder: str | None) -> str:
    """The word-level tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    return exact_dedup.exact_groups(_documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    return quality.judge(_documents(spark, root)).drop("symbol_rate", "line_rate", "repeat_rate")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts per basic kind, their digest, and all spans as text."""
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = secret_scan.find_secrets(_documents(spark, root))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    basics = F.filter("spans", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *counts, F.sha2(listed(basics), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's place in shards of near equal bytes; documents with equal texts share one."""
    placed = sharding.shard_documents(_documents(spark, root), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 4,096 tokens."""
    return packing.pack_documents(_documents(spark, root), _vocabulary(tokenizer_dir))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_and_decode(_documents(spark, root), _vocabulary(tokenizer_dir))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return suffix_tree.score_texts(_documents(spark, root), held_out)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of 50 words or more that a document shares with others."""
    return repeats.shared_passages(_documents(spark, root))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return html_blocks.main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


def text_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Every document's size in bytes and byte-level tokens, and whether it has more tokens than the limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_documents(spark, root), path).withColumn("over_limit", F.col("n_tokens") > limit)


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words of all documents, each with the more frequent word it may be a variant of."""
    return spellings.group_spellings(_documents(spark, root))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic runs, the one with most periods, and digests of all runs
    and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    most = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", none, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def repeated_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's periodic runs in figures and digests."""
    return run_digests(_documents(spark, root))
