"""Stream sources and batch-folder sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def source_path(spark: SparkSession, path: str) -> str:
    """A file stream reads a folder of arriving files; a single stored table file is read
    through a one-name glob, since the file source needs a folder as its base."""
    trimmed = path.rstrip("/")
    stored = spark._jvm.org.apache.hadoop.fs.Path(trimmed)
    store = stored.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(stored) and store.getFileStatus(stored).isFile():
        folder, name = trimmed.rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return trimmed


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(spark, path))


@contextmanager
def kept(batch: DataFrame) -> Iterator[None]:
    """Keep a micro-batch while its outputs are written, so its source is read only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class BatchStore:
    """Rows that a stream writes batch by batch and reads back in later batches.

    Each batch has its own folder, which is replaced when the batch runs again.  Every tenth batch
    first folds the ten before it into one folder, every hundredth folds ten of those, and so on.
    So a read opens at most nine folders of each size however long the stream runs, and a row is
    rewritten once per size.  A folder counts once it is complete: a stop while folding loses nothing.
    Folders that were folded stay in place unread.
    """

    FOLD = 10

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, by: str | None = None,
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        """``by`` names a column whose values get folders of their own.  ``fold`` may leave out rows,
        given with their ``batch``, that others of the same batches make needless.

        With ``by``, rows are put in order of that column first, so that a task writes to few of
        its folders; the other columns split a value that holds many rows over several tasks."""
        self.spark, self.folder, self.by, self.fold = spark, folder, by, fold
        self.schema = StructType([*schema.fields, StructField("batch", LongType())])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        count = self.FOLD
        while batch_id and batch_id % count == 0:
            first = batch_id - count
            if (first, count) not in self._complete():
                self._write(self.fold(self._read(first, batch_id)), first, count)
            count *= self.FOLD
        self._write(rows.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, 1)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows of the batches before one, or of all, with their ``batch``."""
        return self._read(0, before)

    def _write(self, rows: DataFrame, first: int, count: int) -> None:
        rows = rows.select(*self.schema.names)
        if self.by:
            rows = rows.repartitionByRange(self.by, *[name for name in self.schema.names if name != self.by])
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(self.by) if self.by else writer).parquet(f"{self.folder}/batches={first}-{count}")

    def _read(self, first: int, end: int | None) -> DataFrame:
        paths = [f"{self.folder}/batches={at}-{count}" for at, count in self.folders(first, end)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        full = StructType([*self.schema.fields, StructField("batches", StringType())])
        return self.spark.read.schema(full).option("basePath", self.folder).parquet(*paths).select(*self.schema.names)

    def folders(self, first: int, end: int | None) -> list[tuple[int, int]]:
        """The fewest complete folders that hold the batches, each as its first batch and their number."""
        complete = self._complete()
        end = max((at + count for at, count in complete), default=0) if end is None else end
        found = []
        while first < end:
            count = max((c for at, c in complete if at == first and at + c <= end), default=0)
            if count:
                found.append((first, count))
            first += count or 1
        return found

    def _complete(self) -> set[tuple[int, int]]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        store = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = store.globStatus(path(f"{self.folder}/batches=*/_SUCCESS")) or []
        names = [status.getPath().getParent().getName().removeprefix("batches=") for status in done]
        return {(int(first), int(count)) for first, count in (name.split("-") for name in names)}
