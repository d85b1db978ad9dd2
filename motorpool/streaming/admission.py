"""Booking admission and the notification outbox as streams.

Requests are judged in the order they were received, ``(received_at, request_id)``, however the
stream is cut into batches and whatever order its files come in.  A batch goes back to its
earliest request: outcomes and slots of requests received before that stand, later ones are judged
again together with the new ones.  In a stream that arrives in order nothing is judged twice.

Every batch notes how far back it went.  A row that a batch wrote stands unless a later batch went
back to it or beyond, so nothing is ever changed in place, and a batch that runs again after a stop
replaces just its own rows.  Requests delivered again are dropped by ``request_id`` in the stream's
own state.  Status changes stream separately into the same outbox.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from motorpool.operators import admission, notifications
from motorpool.session import cut_lineage
from motorpool.sources.schemas import BOOKING_REQUESTS, BOOKINGS, STATUS_CHANGES
from motorpool.streaming.common import BatchStore, kept, read_stream

ORDER = StructType([StructField("received_at", TimestampType()), StructField("request_id", LongType())])
OUTCOME_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("outcome", StringType()),
    StructField("first_booking_id", LongType()), StructField("slots", IntegerType()),
])
# How far back a batch went, the last request it judged, and the first id the stream gave out.
MARK_SCHEMA = StructType([StructField("first", ORDER), StructField("last", ORDER), StructField("first_id", LongType())])
OUTBOX_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("event_id", LongType()), StructField("booking_id", LongType()),
    StructField("code", StringType()), StructField("status", StringType()), StructField("user_name", StringType()),
    StructField("car_name", StringType()), StructField("driver_name", StringType()),
    StructField("start_text", StringType()), StructField("end_text", StringType()),
    StructField("pickup_location", StringType()), StructField("repeat_count", IntegerType()),
])


class Journal:
    """What the admission stream wrote, and which of its rows still stand."""

    def __init__(self, spark: SparkSession, sink: str, outbox: str | None = None):
        placed = lambda schema: StructType([*schema.fields, StructField("place", ORDER)])
        self.marks = BatchStore(spark, f"{sink}/marks", MARK_SCHEMA)
        self.requests = BatchStore(spark, f"{sink}/requests", BOOKING_REQUESTS)
        self.bookings = BatchStore(spark, f"{sink}/bookings", placed(BOOKINGS), fold=self.standing)
        self.outcomes = BatchStore(spark, f"{sink}/outcomes", placed(OUTCOME_SCHEMA), fold=self.standing)
        self.messages = BatchStore(spark, f"{outbox or sink}/new", placed(OUTBOX_SCHEMA), fold=self.standing)

    def standing(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """The rows to whose ``place`` no later batch went back; there is one mark per batch."""
        later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        limits = self.marks.read(before).select("batch", F.min("first").over(later).alias("_limit"))
        return rows.join(F.broadcast(limits), "batch").filter(F.col("_limit").isNull() | (F.col("place") < F.col("_limit"))).drop("_limit")


def start_admission(spark: SparkSession, tables: Callable[[], dict[str, DataFrame]], source: str, sink: str,
                    checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                    outbox: str | None = None) -> StreamingQuery:
    """``tables`` loads bookings, cars, car_types, drivers and users; each batch calls it, so a
    stream that runs for long sees cancellations and new cars.  Only this stream may add bookings:
    its first batch looks up the next free id once."""
    requests = read_stream(spark, source, BOOKING_REQUESTS, max_files_per_trigger).dropDuplicates(["request_id"])
    journal = Journal(spark, sink, outbox)
    place = F.struct("received_at", "request_id")

    def admit_batch(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            admit_kept(batch, batch_id)

    def admit_kept(batch: DataFrame, batch_id: int) -> None:
        current = tables()
        new = batch.agg(F.min(place).alias("first"), F.max(place).alias("last"))
        before = journal.marks.read(before=batch_id).agg(F.max("last").alias("last_before"), F.max("first_id").alias("first_id"))
        mark = cut_lineage(new.crossJoin(before).withColumn("late", F.coalesce(F.col("first") < F.col("last_before"), F.lit(False))))
        late, first_id = mark.select("late", "first_id").first()
        first_id = first_id or (current["bookings"].agg(F.max("id")).first()[0] or 0) + 1
        first, judged = mark.select("first").scalar(), batch
        if late:
            judged = batch.unionByName(journal.requests.read(before=batch_id).drop("batch").filter(place > first))
        added = journal.standing(journal.bookings.read(before=batch_id), batch_id).filter(F.col("place") < first)
        added = cut_lineage(added.select(*BOOKINGS.names))
        next_id = added.agg(F.coalesce(F.max("id") + 1, F.lit(first_id))).first()[0]
        result = admission.admit_bookings(
            judged, current["bookings"].unionByName(added), current["cars"], current["car_types"], current["drivers"],
            current["users"], order_by="received_at", first_id=next_id)
        rows = cut_lineage(result.rows)
        places = judged.select("request_id", place.alias("place")).dropDuplicates(["request_id"])
        journal.requests.write(batch, batch_id)
        slots = admission.as_booking_rows(rows, keep=["request_id"]).join(places, "request_id").drop("request_id")
        journal.bookings.write(slots, batch_id)
        journal.outcomes.write(result.outcomes.join(places, "request_id"), batch_id)
        if outbox:
            messages = notifications.new_booking_messages(judged, result.outcomes, rows)
            journal.messages.write(messages.join(places, F.col("event_id") == F.col("request_id")).drop("request_id"), batch_id)
        # The mark comes last: without it, nothing that the batch wrote stands.
        journal.marks.write(mark.withColumn("first_id", F.lit(first_id).cast("long")), batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(admit_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    journal = Journal(spark, sink)
    return journal.standing(journal.outcomes.read()).select(*OUTCOME_SCHEMA.names)


def read_added_bookings(spark: SparkSession, sink: str) -> DataFrame:
    journal = Journal(spark, sink)
    return journal.standing(journal.bookings.read()).select(*BOOKINGS.names)


def start_status_messages(spark: SparkSession, bookings: DataFrame, source: str, outbox: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    changes = read_stream(spark, source, STATUS_CHANGES, max_files_per_trigger).dropDuplicates(["seq"])
    messages = BatchStore(spark, f"{outbox}/status", OUTBOX_SCHEMA)

    def message_batch(batch: DataFrame, batch_id: int) -> None:
        messages.write(notifications.status_messages(batch, bookings), batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(message_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_outbox(spark: SparkSession, sink: str, outbox: str) -> DataFrame:
    """The messages for accepted requests, as they stand now, and for applied status changes."""
    journal = Journal(spark, sink, outbox)
    new = journal.standing(journal.messages.read()).select(*OUTBOX_SCHEMA.names)
    return new.unionByName(BatchStore(spark, f"{outbox}/status", OUTBOX_SCHEMA).read().drop("batch"))
