"""Half-open interval overlap joins keyed by car, driver or any other member.

Comparing every pair of one car's intervals grows quadratically with the car's history, and one
popular car can hold a large share of all rows.  Of two intervals that overlap, one holds the
other's start.  Time is therefore cut into blocks of 1, 4, 16, ... days.  An interval is laid into
the one or two blocks that cover it at the first length that lets them, and each start is looked
up in its block of every length that some interval of the other side uses.  An interval costs at
most two rows and as many more as there are lengths in use, however many years it takes, and a
task's work is bounded by how many intervals share one car and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _day(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts)).cast("long")


def _block(ts: Column) -> Column:
    return F.floor(_day(ts) / F.pow(F.lit(4), F.col("_level"))).cast("long")


def _laid(df: DataFrame, start: str, end: str) -> DataFrame:
    """Non-empty intervals with the ``_level`` of their blocks, one row per ``_block``."""
    s, e = F.col(start), F.col(end)
    leveled = df.filter(s < e).withColumn("_level", F.ceil(F.log(4.0, _day(e) - _day(s) + 1)).cast("int"))
    return leveled.withColumn("_block", F.explode(F.array_distinct(F.array(_block(s), _block(e)))))


def _looked_up(df: DataFrame, start: str, laid: DataFrame) -> DataFrame:
    """One row per start and level that ``laid`` uses, with the block that holds the start."""
    levels = laid.select(F.collect_set("_level")).scalar()
    return df.withColumn("_level", F.explode(levels)).withColumn("_block", _block(F.col(start)))


def overlap_join(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str],
                 right_span: tuple[str, str], extra: Column | None = None, literal_right: bool = False) -> DataFrame:
    """Pairs of rows with equal ``key`` where ``left.start < right.end`` and
    ``right.start < left.end``.

    Column names of the two sides must differ except for ``key``.  ``extra`` is an
    additional join condition (for example an id order for self-joins).  Left intervals
    must be non-empty; ``literal_right`` also matches right intervals whose end is not
    after their start, exactly as the predicate reads.
    """
    (ls, le), (rs, re) = left_span, right_span
    cond = (F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
    if extra is not None:
        cond = cond & extra
    left, right = _usable(left, right, left_span, right_span, literal_right)
    left_laid, right_laid = _laid(left, ls, le), _laid(right, rs, re)
    at = [key, "_level", "_block"]
    starts_inside = _looked_up(left, ls, right_laid).join(right_laid, at).filter(cond & (F.col(rs) <= F.col(ls)))
    holds_start = left_laid.join(_looked_up(right, rs, left_laid), at).filter(cond & (F.col(rs) > F.col(ls)))
    return starts_inside.unionByName(holds_start).drop("_level", "_block")


def overlapping(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str],
                right_span: tuple[str, str], extra: Column | None = None, literal_right: bool = False) -> DataFrame:
    """Rows of ``left`` that some row of ``right`` with equal ``key`` overlaps, by the rule of
    ``overlap_join`` but without its pairs; a row can appear more than once."""
    (ls, le), (rs, re) = left_span, right_span
    cond = (F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
    if extra is not None:
        cond = cond & extra
    left, right = _usable(left, right, left_span, right_span, literal_right)
    left_laid, right_laid = _laid(left, ls, le), _laid(right, rs, re)

    def met(asked: DataFrame, others: DataFrame) -> DataFrame:
        renamed = others.withColumnsRenamed({key: "_key", "_level": "_other_level", "_block": "_other_block"})
        same = ((F.col(key) == F.col("_key")) & (F.col("_level") == F.col("_other_level"))
                & (F.col("_block") == F.col("_other_block")))
        return asked.join(renamed, same & cond, "left_semi")

    return met(_looked_up(left, ls, right_laid), right_laid).unionByName(
        met(left_laid, _looked_up(right, rs, left_laid))).drop("_level", "_block")


def _usable(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str],
            literal_right: bool) -> tuple[DataFrame, DataFrame]:
    (ls, le), (rs, re) = map(F.col, left_span), map(F.col, right_span)
    known = rs.isNotNull() & re.isNotNull() if literal_right else rs < re
    return left.filter(ls < le), right.filter(known)
