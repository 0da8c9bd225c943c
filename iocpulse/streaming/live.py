"""The live run on any stream of messages, with all its outputs.

The caller hands in a streaming DataFrame with a `value` column, such as a
message bus or a landing folder gives, and a trigger.  Every message counts;
there are no line ids.  Three checkpointed queries do the work:

* messages that are no post go to ``quarantine/`` with their reason;
* posts pass the feed selection, then the watermark, and are counted per
  token and hour; each count is appended to ``counts/`` once, when its window
  closes;
* the counts table is read as a stream and, with each token's state, labelled
  and searched for alerts: ``trends/``, ``trend_lines/`` and, on request,
  ``index/`` and ``outbox/``.

A backlog can be worked off faster when its messages also tell when they landed
(`landed_at`): with an available-now trigger many landed hours then share a
micro-batch, and the counts are those of one landed hour a micro-batch.

Each query continues from its own checkpoint under ``checkpoints/``.  The
first two append through file sinks that commit a micro-batch once; the last
replaces the folders of a repeated micro-batch and appends only new alerts.
So a run that stops anywhere and starts again loses and repeats nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iocpulse.config import DEFAULTS
from iocpulse.functions import indicators as I
from iocpulse.operators.counts import index_documents
from iocpulse.operators.feed import FEED_FIELDS, select_stream_feed, stream_feed_flag
from iocpulse.operators.posts import classify_lines
from iocpulse.operators.trends import alert_messages
from iocpulse.sinks.index import write_index
from iocpulse.sinks.tables import append_outbox
from iocpulse.streaming.jobs import begun, closed_counts, count_stream, counts_table_stream, mention_columns, mention_files
from iocpulse.streaming.processor import TrendState
from iocpulse.streaming.source import stream_settings


@dataclass
class LiveRun:
    """A live run that keeps its tables and checkpoints under `folder`.

    Without `follows` and `terms` all posts are counted.  `index` names the
    search index to write documents for, `outbox` asks for alerts.
    """

    spark: SparkSession
    folder: str
    follows: DataFrame | None = None
    terms: DataFrame | None = None
    languages: tuple[str, ...] = DEFAULTS.languages
    index: str | None = None
    outbox: bool = False
    delay: str = DEFAULTS.watermark_delay
    lead_in: str = DEFAULTS.alert_lead_in

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _start(self, rows: DataFrame, name: str, trigger: dict, sink=None) -> StreamingQuery:
        writer = rows.writeStream.option("checkpointLocation", self.path(f"checkpoints/{name}")).trigger(**trigger)
        return (writer.foreachBatch(sink) if sink else writer.format("parquet").option("path", self.path(name))).start()

    def read_messages(self, messages: DataFrame, trigger: dict) -> list[StreamingQuery]:
        """Starts the queries that read the messages: quarantine and hourly counts."""
        stream_settings(self.spark)
        classified = classify_lines(messages.select(F.col("value").cast("string").alias("value")), FEED_FIELDS)
        rejected = classified.where(F.col("reason").isNotNull()).select("value", "reason")
        posts = classified.where(F.col("reason").isNull())
        if self.follows is not None and self.terms is not None:
            posts = select_stream_feed(posts, self.follows, self.terms, self.languages)
        # An outer explode keeps posts without an indicator, which move the watermark too.
        tokens = posts.select("ts", F.filter(I.lowered_tokens(F.col("text")), I.is_mention).alias("tokens"))
        seen = tokens.withWatermark("ts", self.delay).select("ts", F.explode_outer("tokens").alias("token"))
        counts = count_stream(seen.where(F.col("token").isNotNull()), DEFAULTS.count_window)
        return [self._start(rejected, "quarantine", trigger), self._start(counts, "counts", trigger)]

    def read_backlog(self, messages: DataFrame, trigger: dict) -> list[StreamingQuery]:
        """Works off messages with `landed_at`, in order of landing: first to narrow rows, then to hourly counts."""
        stream_settings(self.spark)
        lines = classify_lines(messages.select(F.col("value").cast("string").alias("value"), "landed_at"), FEED_FIELDS)
        post = F.col("reason").isNull()
        if self.follows is not None and self.terms is not None:
            lines = stream_feed_flag(lines, self.follows, self.terms, self.languages)
            post = post & F.col("selected")
        hour = F.floor(F.unix_timestamp("landed_at") / 3600) * 3600
        hour = F.coalesce(hour, F.raise_error(F.lit("a message without landed_at")).cast("bigint"))
        sink = mention_files(self.spark, self.path("mentions"), self.path("checkpoints/mentions"), self.path("quarantine"))
        read = self._start(lines.select(*mention_columns(post), hour.alias("hour")), "mentions", trigger, sink)
        read.awaitTermination()
        counts = closed_counts(self.spark, self.path("mentions"), self.delay, DEFAULTS.count_window, files_per_batch=10)
        return [read, self._start(counts, "counts", trigger)]

    def read_counts(self, trigger: dict) -> StreamingQuery:
        """Starts the query that labels the counts and writes what follows from them."""
        stream_settings(self.spark)
        state = TrendState(self.spark, self.path("state"), cooldown_hours=DEFAULTS.alert_cooldown_hours)

        def fan_out(batch: DataFrame, batch_id: int) -> None:
            part = f"batch_id={batch_id}"
            state.label(batch, batch_id).withColumnRenamed("is_alert", "alert").write.mode("overwrite").parquet(self.path(f"trends/{part}"))
            trends = self.spark.read.parquet(self.path(f"trends/{part}"))
            trends.select(F.concat_ws(": ", "token", "state")).write.mode("overwrite").text(self.path(f"trend_lines/{part}"))
            if self.index:
                write_index(self.spark, index_documents(trends), self.path("index"), self.index, batch=batch_id)
            if self.outbox:
                append_outbox(self.spark, alert_messages(trends.where("alert"), self.lead_in), self.path("outbox"))
            state.keep(batch, trends.where("alert"), batch_id)

        return self._start(counts_table_stream(self.spark, self.path("counts")), "trends", trigger, fan_out)

    def start(self, messages: DataFrame, **trigger) -> list[StreamingQuery]:
        """Starts or continues the run and returns its queries.

        `trigger` is that of a stream writer, for instance
        ``processingTime="1 minute"``.  With ``availableNow=True`` the call
        works off what is there and returns when all is written.  A run that
        began with `landed_at` and that trigger has to go on so.
        """
        backlog = bool(trigger.get("availableNow")) and "landed_at" in messages.columns
        if begun(self.spark, self.path(f"checkpoints/{'quarantine' if backlog else 'mentions'}")):
            raise ValueError("the run began in the other way; its checkpoints do not fit this stream and trigger")
        queries = (self.read_backlog if backlog else self.read_messages)(messages, trigger)
        if not trigger.get("availableNow"):
            # The file sink makes its folder with its first micro-batch; a stream can only read one that exists.
            counts = self.spark._jvm.org.apache.hadoop.fs.Path(self.path("counts"))
            counts.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(counts)
            return [*queries, self.read_counts(trigger)]
        for query in queries:
            query.awaitTermination()
        last = self.read_counts(trigger)
        last.awaitTermination()
        return [*queries, last]

    def trends(self) -> DataFrame:
        """Every emitted count with its state and `alert`."""
        return self.spark.read.parquet(self.path("trends")).drop("batch_id")
