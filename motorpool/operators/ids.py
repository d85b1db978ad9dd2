"""Dense id assignment that continues from a high-water mark.

A global ``row_number`` would pull every row into one partition.  Instead rows are range
partitioned on the ordering key, sorted within partitions and tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in the low
bits).  The tagged frame is checkpointed so that the per-partition row counts and the final
numbering see the same partitioning; the offsets table has one row per partition, so its
broadcast is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.session import cut_lineage

_POSITION_BITS = 33


def next_id_after(table: DataFrame, column: str = "id") -> Column:
    """Scalar subquery: the maximum ``column`` of ``table`` (0 when empty) plus one."""
    return table.select(F.coalesce(F.max(column), F.lit(0)).cast("long") + F.lit(1)).scalar()


def assign_dense_ids(rows: DataFrame, order_by: list[str], first_id: Column | int,
                     id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number ``rows`` ``first_id``, ``first_id + 1``, ... in ascending ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key).  Ties across the range
    bounds cannot occur for a total order, so the numbering has no gaps and no repeats.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(
        rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (first + F.col("_offset") + local).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def rank_within(rows: DataFrame, group: str, order_by: list[str], rank_col: str) -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order_by`` order, which must be total.

    It equals a ``row_number`` over the group, but a group that holds most rows is sorted and
    numbered by many tasks.
    """
    numbered = assign_dense_ids(rows, [group, *order_by], 1, id_col="_place")
    first = numbered.groupBy(group).agg(F.min("_place").alias("_first"))
    return numbered.join(first, group).withColumn(rank_col, (F.col("_place") - F.col("_first") + 1).cast("int")).drop(
        "_place", "_first")
