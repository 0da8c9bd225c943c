"""The landing folder as a stream, and the end-of-input marker.

A live feed never ends, so its last hourly windows stay open until later
posts move the watermark past them.  When an archive is replayed as a stream,
``write_end_of_input`` appends two marker lines with a far-future created_at:
the first moves the watermark past every window, the second runs the batch in
which those windows close.  Markers carry no indicator, so they add no count;
their line_ids are the two largest bigints and feed selection lets them pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_SCHEMA = "line_id bigint, landed_at timestamp, account_id bigint, value string"

MARKER_IDS = (9223372036854775806, 9223372036854775807)
_MARKER_TIME = dt.datetime(2999, 12, 31, 23, 0, 0)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_settings(spark: SparkSession, rocksdb: bool = False) -> None:
    """Session settings the stream jobs rely on.

    * no empty micro-batches: a window closes in the first batch *with data*
      after the watermark passed its end, so a late row landing in that batch
      still counts;
    * with `rocksdb`, the RocksDB state store, which suits state larger than
      memory.  The provider is
      fixed in a query's checkpoint when it first starts.
    """
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    else:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of a landing folder as a stream, files taken in arrival (modification time) order.

    With `files_per_batch` 1 every landed file is one micro-batch.  Columns:
    line_id, landed_at, account_id, value.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def date_files(spark: SparkSession, folder: str) -> None:
    """Dates the files of an ``hour=<epoch seconds>`` partitioned folder by the end of that hour, the last they hold.

    A file stream source takes files by modification time, so it then reads
    the hours in order, whatever order they were written in.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/hour=*/part-*")
    store = files.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in store.globStatus(files) or []:
        path = status.getPath()
        store.setTimes(path, (int(path.getParent().getName().split("=")[1]) + 3600) * 1000, -1)


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Drops a line_id seen before, in this or any earlier micro-batch (keyed state on line_id)."""
    return lines.dropDuplicates(["line_id"])


def is_marker(line_id) -> "F.Column":
    return line_id.isin(*MARKER_IDS)


def end_of_input_lines(spark: SparkSession, which: int) -> DataFrame:
    created = _MARKER_TIME.strftime("%a %b %d %H:%M:%S +0000 %Y")
    value = '{"created_at":"%s","text":"","lang":"en"}' % created
    row = (MARKER_IDS[which], _MARKER_TIME, None, value)
    return spark.createDataFrame([row], LANDING_SCHEMA)


def write_end_of_input(spark: SparkSession, folder: str, which: tuple[int, ...] = (0, 1)) -> None:
    """Appends the two end-of-input marker files to a landing folder, one file each.

    Each needs a micro-batch of its own.  A job that takes several files at
    once runs after the first (`which` (0,)) and again after the second (1,).
    """
    for i in which:
        end_of_input_lines(spark, i).coalesce(1).write.mode("append").parquet(folder)


def lines_from_source(df: DataFrame) -> DataFrame:
    """Normalises any stream (or table) that carries raw messages to landed lines.

    A DataFrame with line_id, landed_at and value is used as is.  One with a
    message-bus shape (value, partition, offset, timestamp, as a Kafka
    source gives) gets line_id from partition and offset (partition in the
    high bits) and landed_at from the record timestamp; value is cast to a
    string.
    """
    cols = set(df.columns)
    if {"line_id", "landed_at", "value"} <= cols:
        return df.select("line_id", "landed_at", F.col("value").cast("string").alias("value"))
    if {"value", "partition", "offset", "timestamp"} <= cols:
        line_id = F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset").cast("bigint")
        return df.select(line_id.alias("line_id"), F.col("timestamp").alias("landed_at"),
                         F.col("value").cast("string").alias("value"))
    raise ValueError("expected columns line_id, landed_at, value or value, partition, offset, timestamp")
