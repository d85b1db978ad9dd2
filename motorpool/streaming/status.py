"""Admin status updates applied as they arrive.

Repeated deliveries are removed by a streaming ``dropDuplicates(["seq"])``, whose state
in the checkpoint makes the removal exact across batches and restarts.  Each batch splits
its changes into applied ones and rejects, then writes an upsert of the touched bookings:
the highest-seq change so far, merged with what earlier batches wrote for the same ids, so
a late change with a lower seq never overrides a later one.  Bookings are read back as the
stored table with the latest upsert per id laid over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from motorpool.operators.upkeep import valid_status_changes
from motorpool.sources.schemas import STATUS_CHANGES
from motorpool.streaming.common import BatchStore, kept, read_stream

UPSERT_SCHEMA = StructType([
    StructField("id", LongType()), StructField("last_seq", LongType()), StructField("status", StringType()),
    StructField("changed_at", TimestampType()), StructField("applied_changes", LongType()),
])
REJECT_SCHEMA = StructType([
    StructField("id", LongType()), StructField("seq", LongType()), StructField("status", StringType()),
    StructField("changed_at", TimestampType()), StructField("reason", StringType()),
])


def _upserts(spark: SparkSession, sink: str) -> BatchStore:
    return BatchStore(spark, f"{sink}/upserts", UPSERT_SCHEMA, fold=_latest)


def _latest(rows: DataFrame) -> DataFrame:
    """The last upsert of each booking."""
    return rows.groupBy("id").agg(F.max_by(F.struct(*UPSERT_SCHEMA.names[1:]), "batch").alias("u"), F.max("batch").alias("batch")).select(
        "id", "u.*", "batch")


def start_status_changes(spark: SparkSession, bookings: DataFrame, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    changes = read_stream(spark, source, STATUS_CHANGES, max_files_per_trigger).dropDuplicates(["seq"])
    upserts, refused = _upserts(spark, sink), BatchStore(spark, f"{sink}/rejects", REJECT_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            apply_kept(batch, batch_id)

    def apply_kept(batch: DataFrame, batch_id: int) -> None:
        named = bookings.select("id").join(batch.select("id"), "id", "left_semi")
        valid, rejects = valid_status_changes(named, batch)
        refused.write(rejects.select("id", "seq", "status", "changed_at", "reason"), batch_id)
        fresh = valid.groupBy("id").agg(
            F.max("seq").alias("last_seq"), F.max_by("status", "seq").alias("status"),
            F.max_by("changed_at", "seq").alias("changed_at"), F.count(F.lit(1)).alias("applied_changes"))
        earlier = upserts.read(before=batch_id)
        previous = earlier.join(fresh.select("id"), "id", "left_semi").groupBy("id").agg(
            F.max_by(F.struct("last_seq", "status", "changed_at", "applied_changes"), "batch").alias("p"))
        merged = fresh.join(previous, "id", "left").select(
            "id",
            F.greatest(F.col("last_seq"), F.coalesce(F.col("p.last_seq"), F.col("last_seq"))).alias("last_seq"),
            F.when(F.col("p.last_seq") > F.col("last_seq"), F.col("p.status")).otherwise(F.col("status")).alias("status"),
            F.when(F.col("p.last_seq") > F.col("last_seq"), F.col("p.changed_at")).otherwise(F.col("changed_at"))
            .alias("changed_at"),
            (F.col("applied_changes") + F.coalesce(F.col("p.applied_changes"), F.lit(0))).alias("applied_changes"),
        )
        upserts.write(merged, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_status_view(spark: SparkSession, bookings: DataFrame, sink: str) -> DataFrame:
    """Bookings with the latest upsert per id applied: ``id, status, updated_at, applied_changes``."""
    upserts = _latest(_upserts(spark, sink).read()).select("id", F.struct("status", "changed_at", "applied_changes").alias("u"))
    return bookings.dropDuplicates(["id"]).join(upserts, "id", "left").select(
        "id", F.coalesce(F.col("u.status"), F.col("status")).alias("status"),
        F.coalesce(F.col("u.changed_at"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("u.applied_changes"), F.lit(0)).cast("long").alias("applied_changes"))
