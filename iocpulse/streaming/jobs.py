"""Stream jobs over a landing folder.

Each job builds a streaming DataFrame from the shared steps and writes it
with a checkpoint, so a stopped job restarts where it stopped.  ``run``
drains what the folder holds now (an available-now trigger) and returns when
done; a live deployment starts the same writer with a processing-time
trigger instead.

Sinks are replay-safe: file sinks commit exactly once through their
metadata log, and ``foreachBatch`` sinks overwrite the folder of their batch
id or append only keys they do not hold yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from iocpulse.functions import indicators as I
from iocpulse.operators.counts import index_documents, latest_stored_counts
from iocpulse.operators.feed import FEED_FIELDS, broadcast_if_small, select_stream_feed, stream_feed_flag
from iocpulse.operators.posts import POST_COLUMNS, classify_lines
from iocpulse.operators.trends import alert_messages
from iocpulse.sinks.index import write_index
from iocpulse.sinks.tables import append_outbox
from iocpulse.streaming.processor import TrendState, earlier_state
from iocpulse.streaming.source import (
    MARKER_IDS, date_files, distinct_line_stream, is_marker, landing_stream, stream_settings)


def run(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> list[dict]:
    """Runs a writer over everything available now, then stops; raises on failure or timeout.

    Returns the progress reports of the run's micro-batches.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        finished = q.awaitTermination(timeout_s)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    if finished is False:
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    return list(q.recentProgress)


def begun(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a job with this checkpoint has started a micro-batch."""
    first = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets/0")
    return first.getFileSystem(spark._jsc.hadoopConfiguration()).exists(first)


def dropped_rows(progress: list[dict]) -> list[tuple[int, int]]:
    """(batch id, rows dropped as too late) of every batch that dropped rows."""
    out = []
    for p in progress:
        n = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        n += ((p.get("observedMetrics") or {}).get("late") or {"mentions": 0})["mentions"]
        if n:
            out.append((int(p["batchId"]), int(n)))
    return out


def per_batch_folder(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each batch to its own batch_id folder (a replay overwrites it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


# ---------------------------------------------------------------- stream building blocks

def classified_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1,
                      columns: tuple[str, ...] = POST_COLUMNS[2:]) -> DataFrame:
    """Landed lines with their reject reason and post fields (see classify_lines).

    A line delivered again is still there: jobs drop it from the rows they
    keep, so that whole messages are parsed where they are read and never shuffled.
    """
    stream_settings(spark, rocksdb=True)
    return classify_lines(landing_stream(spark, landing, files_per_batch), columns)


def post_stream(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def count_stream(mentions: DataFrame, window: str = "1 hour") -> DataFrame:
    """Hourly counts, each emitted once when the watermark closes its window (append mode)."""
    agg = mentions.groupBy(F.window("ts", window).alias("w"), "token").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first_ts")
    )
    return agg.select(
        "token", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("cnt").cast("bigint").alias("cnt"), "first_ts",
    )


# ---------------------------------------------------------------- jobs

def stream_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_batch: int | None = 1) -> DataFrame:
    stream_settings(spark, rocksdb=True)
    lines = distinct_line_stream(landing_stream(spark, landing, files_per_batch)).select("line_id", "landed_at", "value")
    run(lines.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_parse_posts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    posts = post_stream(classified_stream(spark, landing, files_per_batch)).select(*POST_COLUMNS)
    run(distinct_line_stream(posts).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_rejected_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    c = classified_stream(spark, landing, files_per_batch, columns=())
    rejects = c.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    run(distinct_line_stream(rejects).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_select_feed(spark: SparkSession, landing: str, out: str, checkpoint: str, follows: DataFrame,
                       terms: DataFrame, langs=("en",), files_per_batch: int | None = 1) -> DataFrame:
    posts = post_stream(classified_stream(spark, landing, files_per_batch, FEED_FIELDS))
    sel = select_stream_feed(posts, follows, terms, langs).select(
        "line_id", "ts", "text", "user_id", "followed", "term_match")
    run(distinct_line_stream(sel).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_progress(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    files_per_batch: int | None = 24) -> None:
    """Records, per landed hour, its posts, their latest ts and their mentions.

    The counting stream takes one landed hour per micro-batch; this record
    keeps the same per-hour facts while reading many hours per trigger, so
    the watermark after each hourly batch and the late mentions follow from
    it (see ``watermarks`` and ``late_mentions``).  Copies of a replayed line
    share landed_at, so per-hour distinct counts remove them exactly, and the
    job needs no state.  Each trigger overwrites its own batch-id folder, so a
    replay writes nothing twice.
    """
    stream_settings(spark)
    c = classify_lines(landing_stream(spark, landing, files_per_batch), ("text",))
    placed = F.transform(I.lowered_tokens(F.col("text")), lambda token, i: F.struct((i + 1).alias("pos"), token.alias("token")))
    mentions = F.filter(placed, lambda m: I.is_mention(m.token))
    rows = c.select(
        F.window("landed_at", "1 hour").start.alias("batch_hour"), "line_id", "landed_at", "reason", "ts",
        F.when(F.col("reason").isNull(), mentions).alias("mentions"),
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # Narrow rows; without this every use below would parse the lines again.
        posts = batch.where(F.col("reason").isNull())
        summary = posts.groupBy("batch_hour").agg(
            F.count_distinct("line_id").alias("posts"), F.max("ts").alias("max_ts"))
        hours = batch.select("batch_hour").distinct()
        summary = hours.join(summary, "batch_hour", "left").select(
            "batch_hour", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), "max_ts",
            F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("token"), F.lit(None).cast("timestamp").alias("ts"),
            F.lit(None).cast("timestamp").alias("landed_at"))
        m = posts.select("batch_hour", "line_id", "ts", "landed_at", F.inline("mentions")).select(
            "batch_hour", F.lit(None).cast("bigint").alias("posts"), F.lit(None).cast("timestamp").alias("max_ts"),
            "line_id", "pos", "token", "ts", "landed_at")
        summary.unionByName(m).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    run(rows.writeStream.foreachBatch(record), checkpoint)


def watermarks(spark: SparkSession, progress: str, delay_seconds: int = 60) -> DataFrame:
    """Watermark after each hourly batch: latest post ts so far minus the delay (NULL before any post).

    One row per landed hour with batch_index (its position in arrival order).
    The hours form a short table (one row per hour of the stream's span), so
    a single ordered window over it is cheap.
    """
    from pyspark.sql import Window

    rec = spark.read.parquet(progress).where(F.col("line_id").isNull())
    b = rec.groupBy("batch_hour").agg(F.sum("posts").cast("bigint").alias("posts"), F.max("max_ts").alias("max_ts"))
    order = Window.orderBy("batch_hour")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return b.select(
        F.row_number().over(order).alias("batch_index"), "batch_hour", "posts",
        (F.max("max_ts").over(upto) - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"),
    )


def late_mentions(spark: SparkSession, progress: str, delay_seconds: int = 60, window: str = "1 hour") -> DataFrame:
    """Mentions that arrived after their window closed.

    A window closes in the hourly batch after the first one whose watermark
    reaches its end; a mention arriving in batch a is dropped when the
    watermark after batch a - 2 already reached its window end.
    """
    wm = watermarks(spark, progress, delay_seconds)
    arrival = wm.select("batch_hour", "batch_index")
    late_mark = wm.select((F.col("batch_index") + 2).alias("batch_index"), F.col("watermark").alias("late_mark"))
    m = spark.read.parquet(progress).where(F.col("line_id").isNotNull()).select(
        "batch_hour", "line_id", "pos", "token", "ts", "landed_at").dropDuplicates(["line_id", "pos"])
    m = m.withColumn("window_end", F.window("ts", window).end)
    j = m.join(broadcast_if_small(arrival), "batch_hour").join(broadcast_if_small(late_mark), "batch_index", "left")
    return j.where(F.col("late_mark").isNotNull() & (F.col("window_end") <= F.col("late_mark"))).select(
        "line_id", "pos", "token", "ts", "window_end", "landed_at")


COUNTS_SCHEMA = "token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp"


MENTIONS_SCHEMA = "landed_at timestamp, ts timestamp, tokens array<string>, reached timestamp"

# Landed hours that may share a file of mentions, so that a backlog leaves few files to list and open.
HOURS_PER_FILE = 12


def _reached(spark: SparkSession, hours: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Per landed hour the latest post time up to the hour two before it, in order of arrival.

    `hours` has hour and latest (its latest post time), one row per landed
    hour of a micro-batch.  The times that the next micro-batch needs are kept at `path`.
    Adds `until`, the last hour that shares a file with the row's hour.
    """
    before = [None, None]
    if batch_id:
        before = list(spark.read.parquet(f"{path}/batch_id={batch_id - 1}").first())
    rows = []
    for hour, latest in hours.select("hour", F.unix_micros("latest")).orderBy("hour").collect():
        rows.append((hour, before[0]))
        before = [before[1], max((t for t in (before[1], latest) if t is not None), default=None)]
    spark.createDataFrame([tuple(before)], "earlier bigint, last bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/batch_id={batch_id}")
    until = {hour // (HOURS_PER_FILE * 3600): hour for hour, _ in rows}
    rows = [(hour, reached, until[hour // (HOURS_PER_FILE * 3600)]) for hour, reached in rows]
    return spark.createDataFrame(rows, "hour bigint, reached bigint, until bigint").select(
        "hour", F.timestamp_micros("reached").alias("reached"), "until")


def mention_columns(post: Column) -> list[Column]:
    """What ``mention_files`` takes of classified lines, apart from their hour; `post` is true for lines that count."""
    return [F.col("landed_at"), F.when(post, F.col("ts")).alias("ts"),
            F.when(post, F.filter(I.lowered_tokens(F.col("text")), I.is_mention)).alias("tokens"),
            F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")]


def mention_files(spark: SparkSession, out: str, checkpoint: str, quarantine: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink of ``stream_mentions``: a file for a few landed hours in a row, and rejected lines to `quarantine`.

    Its rows have landed_at, hour (epoch seconds), ts, tokens, reason and
    value; ts is NULL for a line that does not count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out.rstrip('/')}/batch_id={batch_id}"
        batch = batch.persist()
        none = F.array().cast("array<string>")
        posts = batch.where("ts is not null").select("landed_at", "ts", F.coalesce("tokens", none).alias("tokens"), "hour")
        hours = batch.groupBy("hour").agg(F.min("landed_at").alias("landed_at"), F.max("ts").alias("latest"))
        reached = _reached(spark, hours, f"{checkpoint.rstrip('/')}_reached", batch_id)
        empty = hours.select("landed_at", F.lit(None).cast("timestamp"), none, "hour")
        rows = posts.union(empty).join(F.broadcast(reached), "hour").drop("hour").withColumnRenamed("until", "hour")
        rows.repartition("hour").write.mode("overwrite").partitionBy("hour").parquet(folder)
        date_files(spark, folder)
        if quarantine:
            rejected = batch.where("reason is not null").select(*[c for c in ("line_id", "value", "reason") if c in batch.columns])
            rejected.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    return write


def stream_mentions(spark: SparkSession, landing: str, out: str, checkpoint: str, follows: DataFrame | None = None,
                    terms: DataFrame | None = None, langs=("en",), files_per_batch: int | None = 24,
                    quarantine: str | None = None) -> None:
    """Landing stream to posts with their indicators only, in files of whole landed hours.

    Parsing needs no watermark, so it takes many landed hours at once and
    leaves narrow rows to the counting stream.  Posts without an indicator
    stay, since they move the watermark, and every landed hour leaves a row,
    also one without posts, so the watermark rule can count it.
    A line that is delivered again, in the same file or a later one, counts
    once: its id is remembered in the RocksDB state store, which is not bound
    by memory, and only the narrow rows are shuffled for it.  Each row tells
    how far post times had `reached` two landed hours before, which decides
    whether its mentions are too late.  With `follows`
    and `terms` only selected posts are kept; rejected lines go to the table
    `quarantine` with their reason.
    """
    stream_settings(spark, rocksdb=True)
    selects = follows is not None and terms is not None
    lines = classify_lines(landing_stream(spark, landing, files_per_batch), FEED_FIELDS if selects else ("text",))
    post = F.col("reason").isNull()
    if selects:
        lines = stream_feed_flag(lines, follows, terms, langs)
        post = post & (F.col("selected") | is_marker(F.col("line_id")))
    hour = F.unix_timestamp(F.window("landed_at", "1 hour").start) + F.when(F.col("line_id") == MARKER_IDS[1], 3600).otherwise(0)
    rows = distinct_line_stream(lines.select("line_id", *mention_columns(post), hour.alias("hour")))

    run(rows.writeStream.foreachBatch(mention_files(spark, out, checkpoint, quarantine)), checkpoint)


def closed_counts(spark: SparkSession, mentions: str, delay: str = "60 seconds", window: str = "1 hour", files_per_batch: int = 1) -> DataFrame:
    """The stream of closed hourly counts over a table of ``mention_files``."""
    posts = (spark.readStream.schema(MENTIONS_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).option("maxFileAge", "36500d")
             .option("recursiveFileLookup", "true").parquet(mentions))
    # An outer explode: the filter that Spark derives from a plain one would slip below the watermark,
    # and posts without an indicator would no longer move it.
    mentions_seen = posts.withWatermark("ts", delay).select("ts", "reached", F.explode_outer("tokens").alias("token"))
    late = F.coalesce(F.window("ts", window).end <= F.col("reached") - F.expr(f"INTERVAL {delay}"), F.lit(False))
    mentions_seen = mentions_seen.where(F.col("token").isNotNull()).withColumn("late", late)
    mentions_seen = mentions_seen.observe("late", F.count_if("late").alias("mentions"))
    return count_stream(mentions_seen.where(~F.col("late")), window)


def stream_counts(spark: SparkSession, mentions: str, out: str, checkpoint: str, delay: str = "60 seconds",
                  window: str = "1 hour", files_per_batch: int = 1) -> DataFrame:
    """Table of ``stream_mentions`` to closed hourly counts, appended to the counts table at `out`.

    A window closes one landed hour after the one whose posts moved the
    watermark past its end.  Later mentions are left out by what their rows
    tell of the watermark then, so the counts are the same however many
    landed hours a file holds and however many files (`files_per_batch`) a
    micro-batch takes; windows only leave later with more.  The file sink commits each micro-batch once, so a
    window is written once also across restarts.
    """
    stream_settings(spark)
    counts = closed_counts(spark, mentions, delay, window, files_per_batch)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "100000")
    progress = run(counts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    # Late mentions per micro-batch, from the progress reports.
    drops = dropped_rows(progress)
    if drops:
        spark.createDataFrame(drops, "batch_id bigint, rows_dropped bigint").write.mode("append").parquet(
            f"{out.rstrip('/')}_dropped_rows")
    return spark.read.parquet(out)


def counts_table_stream(spark: SparkSession, counts: str) -> DataFrame:
    """A counts table written by ``stream_counts`` read as a stream (committed files only)."""
    return spark.readStream.schema(COUNTS_SCHEMA).parquet(counts)


def stream_trends(spark: SparkSession, counts: str, out: str, checkpoint: str, size: int = 5, slide: int = 1,
                  tolerance: float = 0.01, cooldown_hours: float | None = 24, alert_ttl_ms: int | None = None,
                  lead_in: str = "Rising indicator: ", earlier: DataFrame | None = None, since: dt.datetime | None = None) -> None:
    """Counts table to trends, trend lines and alerts, with keyed state.

    Writes under `out`, per micro-batch: ``trends/`` (counts with state and
    is_alert) and ``trend_lines/`` (text '<token>: <STATE>'); alerts are
    appended to ``outbox/``, idempotent on (token, window_end); ``state/``
    holds each token's last counts and latest alert.  `earlier` is the state
    to start with, read when the job first starts, `since` the start of the
    first window to take.
    """
    stream_settings(spark)
    taken = counts_table_stream(spark, counts)
    if since is not None:
        taken = taken.where(F.col("window_start") >= F.lit(since))
    base = out.rstrip("/")
    state = TrendState(spark, f"{base}/state", size, slide, tolerance, cooldown_hours, alert_ttl_ms)
    if earlier is not None and not begun(spark, checkpoint):
        state.start_with(earlier)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        state.label(batch, batch_id).write.mode("overwrite").parquet(f"{base}/trends/batch_id={batch_id}")
        saved = spark.read.parquet(f"{base}/trends/batch_id={batch_id}")
        saved.select(F.concat_ws(": ", "token", "state").alias("line")).write.mode("overwrite").text(
            f"{base}/trend_lines/batch_id={batch_id}")
        alerts = alert_messages(saved.where(F.col("is_alert")).select("token", "window_end"), lead_in)
        append_outbox(spark, alerts, f"{base}/outbox")
        state.keep(batch, alerts, batch_id)

    run(taken.writeStream.foreachBatch(fan_out), checkpoint)


def take_over(spark: SparkSession, counts: str, out: str, checkpoint: str, stored: DataFrame, sent: DataFrame,
              takeover: dt.datetime) -> None:
    """``stream_trends`` for windows from `takeover` on, continuing the counts and alerts of an earlier run.

    `stored` are its stored counts, of which windows before `takeover` count,
    and `sent` its alerts up to then; they stay in the outbox as they are.
    Both are read when the job first starts; a restart goes on from the
    checkpoint alone.
    """
    told = sent.where(F.col("window_end") <= F.lit(takeover))
    if not begun(spark, checkpoint):
        append_outbox(spark, told, f"{out.rstrip('/')}/outbox")
    before = latest_stored_counts(stored).where(F.col("window_start") < F.lit(takeover))
    stream_trends(spark, counts, out, checkpoint, earlier=earlier_state(before, told), since=takeover)


def stream_index(spark: SparkSession, counts: str, out: str, checkpoint: str, index: str = "indicators") -> None:
    """Counts table to search-index documents with stable ids, written per micro-batch."""
    stream_settings(spark)
    docs = index_documents(counts_table_stream(spark, counts))

    def to_index(batch: DataFrame, batch_id: int) -> None:
        write_index(spark, batch, out, index, batch=batch_id)

    run(docs.writeStream.foreachBatch(to_index), checkpoint)


def stream_hour_summaries(spark: SparkSession, counts: str, out: str, checkpoint: str, lg_k: int = 14) -> None:
    """Per closed hour: mentions and an HLL estimate of distinct tokens.

    A window is emitted whole in one micro-batch of the counts table, so each
    batch's per-hour aggregate is final.
    """
    stream_settings(spark)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("window_start").agg(
            F.sum("cnt").cast("bigint").alias("mentions"), F.hll_sketch_agg("token", lg_k).alias("sk"))
        agg.select("window_start", "mentions",
                   F.round(F.hll_sketch_estimate("sk").cast("double")).alias("distinct_tokens")).write.mode(
            "overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    run(counts_table_stream(spark, counts).writeStream.foreachBatch(summarise), checkpoint)


def stream_quarantine(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Rejected lines of the landing stream appended to a quarantine table."""
    c = classified_stream(spark, landing, files_per_batch, columns=())
    rejects = c.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    run(distinct_line_stream(rejects).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)
