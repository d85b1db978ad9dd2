"""Quota breaches over the request log as a stream, however late its rows arrive.

A row may come minutes or years after later-stamped ones, so no bound on the stream's own state
would count it.  The requests counted so far are kept in a store with a folder per day instead.
A batch counts again only the windows its rows fall into, and reads only their days, from the
first such window on; it writes the full count of every such window that is over its limit.  Exact repeats count once, in one
batch or in several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from motorpool.operators.quotas import AUTH_RULE, LOG_COLUMNS, is_api, quota_breaches, tag_rules
from motorpool.sources.schemas import REQUEST_LOG
from motorpool.streaming.common import BatchStore, kept, read_stream

BREACH_SCHEMA = StructType([
    StructField("client", StringType()), StructField("rule", StringType()),
    StructField("window_start", TimestampType()), StructField("requests", LongType()),
])
COUNTED_SCHEMA = StructType([*REQUEST_LOG.fields, StructField("day", DateType())])
LONGEST_WINDOW = AUTH_RULE[1] * 1_000_000
WINDOW = ["client", "rule", "window_start"]


def _breaches(spark: SparkSession, sink: str) -> BatchStore:
    return BatchStore(spark, f"{sink}/breaches", BREACH_SCHEMA, fold=_latest)


def _latest(rows: DataFrame) -> DataFrame:
    """A window's count only grows, so the highest is the latest."""
    return rows.groupBy(*WINDOW).agg(F.max("requests").alias("requests"), F.max("batch").alias("batch"))


def start_quota_breaches(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    log = read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    counted = BatchStore(spark, f"{sink}/counted", COUNTED_SCHEMA, by="day",
                         fold=lambda rows: rows.dropDuplicates(LOG_COLUMNS))
    breaches = _breaches(spark, sink)
    # Windows begin at whole quarters of an hour since 1970, so none reaches into another day.
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(is_api(F.col("path"))).dropDuplicates(LOG_COLUMNS).withColumn("day", day)
        with kept(fresh):
            days, first = fresh.agg(F.collect_set("day"), F.min(F.unix_micros("ts"))).first()
            since = F.timestamp_micros(F.lit((first or 0) - LONGEST_WINDOW))
            earlier = counted.read(before=batch_id).filter(F.col("day").isin(days) & (F.col("ts") > since)).select(*LOG_COLUMNS)
            touched = tag_rules(fresh).select(*WINDOW).distinct()
            over = quota_breaches(earlier.unionByName(fresh.select(*LOG_COLUMNS))).join(touched, WINDOW, "left_semi")
            breaches.write(over, batch_id)
            counted.write(fresh, batch_id)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_breaches(spark: SparkSession, sink: str) -> DataFrame:
    """Every window over its limit so far, with its full count."""
    return _latest(_breaches(spark, sink).read()).drop("batch")
