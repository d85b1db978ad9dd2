"""Helpers the text operators share: white space, row keys and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.session import scratch_folder

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = "[ \\t-\\r]+"


def whole(text: Column | str) -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_spaces(text: Column) -> Column:
    """The text with every separating character deleted."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES_PATTERN))


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else the next free one."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


def row_key(docs: DataFrame) -> Column:
    """What tells a document's row from others even if ids repeat or lack: its id and a hash of all columns."""
    return F.struct(docs["doc_id"], F.xxhash64(*[docs[c] for c in docs.columns]).alias("row_hash"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose keys are not in ``dropped``, a table with the keys as ``doc_id``."""
    return docs.join(dropped, row_key(docs) == dropped["doc_id"], "left_anti")


def kept_once(docs: DataFrame, judged: DataFrame, purpose: str) -> DataFrame:
    """The rows that ``judged`` keeps, and only one of several identical rows.

    ``judged`` has the key of each row as ``doc_id``, and ``kept``.
    """
    special = stored(judged.groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                     .where("not kept or n > 1").select("doc_id", "kept"), purpose)
    repeated = special.where("kept")
    once = (docs.select(row_key(docs).alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
            .join(repeated, F.col("key") == F.col("doc_id"), "left_semi").dropDuplicates(["key"]).select("row.*"))
    return without_rows(docs, special).unionByName(once)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` under the session's checkpoint folder and return it read back.

    The files cut lineage, survive the loss of executors, and tell the planner the table's
    true size, so that it broadcasts the table only while it is small.
    """
    path = f"{scratch_folder(table.sparkSession, purpose)}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
