"""Exact duplicates: documents whose texts are equal apart from white space.

Documents are grouped by a 128-bit hash of their text without white space.  Only texts of
hashes that occur more than once are compared byte by byte, as grouping keys, so that each
distinct text travels once per task however many copies it has.  Two texts that share the
hash stay apart through their SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import kept_once, row_key, stored, whole, without_spaces


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of each group of equal texts the row with the most characters in its original text
    stays, then the one with the smallest id.  A null text counts as empty, and empty texts
    are equal to each other.  Rows repeated with one id count separately in ``group_size``
    and are kept or dropped together; a null id sorts before all others.  Columns other
    than the id and the text are ignored.  An empty table gives an empty result.
    """
    text = whole(F.col(text_col))
    normal = without_spaces(text)
    keys = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_points"), normal.alias("normal"))
        .select("doc_id", "n_points", content_hash(F.col("normal")).alias("content_hash"),
                F.sha2("normal", 256).alias("text_sha256")),
        "content-keys",
    )
    _compare_bytes(docs.select(normal.alias("normal")), keys, content_hash)
    group = ["content_hash", "text_sha256"]
    copies = (
        keys.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("n_points"), "doc_id")).alias("first"))
        .where("group_size > 1")
        .select(*group, "group_size", F.col("first.doc_id").alias("keep_id"))
    )
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        keys.join(copies, group, "left")
        .select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
    )


def _compare_bytes(texts: DataFrame, keys: DataFrame, content_hash: Callable[[Column], Column]) -> None:
    """Fail if two different texts share both digests, which would merge them wrongly."""
    repeated = keys.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content_hash")
    merged = (
        texts.select("normal", content_hash(F.col("normal")).alias("content_hash"))
        .join(repeated, "content_hash", "left_semi")
        .groupBy("content_hash", "normal").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("content_hash", F.sha2("normal", 256).alias("text_sha256"))
        .agg(F.count(F.lit(1)).alias("texts"))
        .where("texts > 1")
    )
    if not merged.isEmpty():
        raise ValueError("two different texts share a 128-bit hash and a SHA-256 digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts; columns stay as they are.

    Ids may repeat or be null: rows are told apart by all their columns, and of identical
    rows one stays.
    """
    return kept_once(docs, exact_groups(docs.select(row_key(docs).alias("doc_id"), "text")), "dropped-copies")
