"""Keyed state of the trend stream: labels and alert cooldown per token.

State per token: its last counts, the number of counts seen (for the slide),
and its latest alert with the time that was written.  It is kept in a
``RunTable``, one run per micro-batch: a micro-batch reads what the ones before
it left and writes the tokens it changes, so a repeated one gives the same
rows.  Labels and alerts follow the rules of the archive run, as joins and
windows over all tokens of a micro-batch at once.  Its counts may arrive in
any order; counts of later micro-batches always close later windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iocpulse.operators.trends import rising_trends, rolling_summaries, token_trends, trend_alerts
from iocpulse.sinks.runs import RunTable

STATE_SCHEMA = (
    "token string, last array<struct<window_end:timestamp,cnt:bigint>>, seen bigint, alert timestamp, alert_written timestamp"
)


def label(total: int, entries: int, last: int, tolerance: float) -> str:
    """The trend rule for a single summary, in numpy float32 like the column form."""
    f = np.float32
    if entries == 1:
        return "INCREASING"
    mean = f(f(total) / f(entries))
    change = f(f(f(last) - mean) / mean)
    if abs(change) < f(tolerance):
        return "NO_CHANGE"
    return "INCREASING" if change > 0 else "DECREASING"


def _newest(counts: Column, size: int) -> Column:
    return F.slice(F.array_sort(counts), F.greatest(F.size(counts) - size + 1, F.lit(1)), size)


def earlier_state(counts: DataFrame, alerts: DataFrame, size: int = 5) -> DataFrame:
    """State that an earlier run left, one row per token, for ``TrendState`` to start with.

    `counts` has one row per token and hour, `alerts` the (token, window_end)
    of sent alerts.
    """
    last = counts.groupBy("token").agg(
        F.collect_list(F.struct("window_end", F.col("cnt").cast("bigint").alias("cnt"))).alias("all"), F.count("*").alias("seen"))
    told = alerts.groupBy("token").agg(F.max("window_end").alias("alert"))
    return last.select("token", _newest(F.col("all"), size).alias("last"), "seen").join(told, "token", "full").select(
        "token", "last", "seen", "alert", F.when(F.col("alert").isNotNull(), F.current_timestamp()).alias("alert_written"))


class TrendState:
    """Labels counts by trend and flags alerts, with the state of each token kept at `path`.

    `cooldown_hours` None: only a token's first rising count alerts.
    `alert_ttl_ms`: processing-time cooldown; an alert is forgotten that long
    after it is written, and a rising count alerts whenever none is known.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 5, slide: int = 1, tolerance: float = 0.01,
                 cooldown_hours: float | None = 24, alert_ttl_ms: int | None = None):
        self.table = RunTable(spark, path, ("token",), STATE_SCHEMA)
        self.size = size
        self.slide = slide
        self.tolerance = tolerance
        self.cooldown = cooldown_hours if alert_ttl_ms is None else None
        self.alert_ttl_ms = alert_ttl_ms

    @staticmethod
    def _run(batch_id: int) -> str:
        return f"{batch_id + 1:012d}"

    def start_with(self, earlier: DataFrame) -> None:
        """Keeps the rows of ``earlier_state`` for the first micro-batch."""
        self.table.write(earlier, self._run(-1))

    def label(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """The counts of a micro-batch with their `state` and `is_alert`."""
        before = self.table.read(before=self._run(batch_id)).join(counts.select("token").distinct(), "token", "left_semi")
        past = before.select("token", F.explode("last").alias("count")).select("token", "count.*")
        keep = ("window_start", "first_ts")
        rolled = rolling_summaries(counts.unionByName(past, allowMissingColumns=True), self.size, keep=keep)
        trends = token_trends(rolled, self.tolerance, keep=keep).where(F.col("window_start").isNotNull())
        if self.slide != 1:
            number = F.coalesce("seen", F.lit(0)) + F.row_number().over(Window.partitionBy("token").orderBy("window_end"))
            trends = trends.join(before.select("token", "seen"), "token", "left").withColumn("number", number)
            trends = trends.where(F.col("number") % self.slide == 0)
        told = before.where(F.col("alert").isNotNull())
        if self.alert_ttl_ms is not None:
            told = told.where(F.unix_millis("alert_written") + self.alert_ttl_ms > F.unix_millis(F.current_timestamp()))
        alerts = trend_alerts(rising_trends(trends), self.cooldown, told.select("token", F.col("alert").alias("window_end")))
        return trends.join(alerts.withColumn("is_alert", F.lit(True)), ["token", "window_end"], "left").select(
            "token", "window_start", "window_end", "cnt", "first_ts", "state", F.coalesce("is_alert", F.lit(False)).alias("is_alert"))

    def keep(self, counts: DataFrame, alerts: DataFrame, batch_id: int) -> None:
        """Keeps the state after a micro-batch, given its counts and alerts."""
        fresh = counts.groupBy("token").agg(F.collect_list(F.struct("window_end", "cnt")).alias("fresh"), F.count("*").alias("n"))
        told = alerts.groupBy("token").agg(F.max("window_end").alias("told"))
        before = self.table.read(before=self._run(batch_id))
        none = F.array().cast("array<struct<window_end:timestamp,cnt:bigint>>")
        every = F.concat(F.coalesce("last", none), "fresh")
        self.table.write(fresh.join(before, "token", "left").join(told, "token", "left").select(
            "token", _newest(every, self.size).alias("last"), (F.coalesce("seen", F.lit(0)) + F.col("n")).alias("seen"),
            F.coalesce("told", "alert").alias("alert"),
            F.when(F.col("told").isNotNull(), F.current_timestamp()).otherwise(F.col("alert_written")).alias("alert_written")),
            self._run(batch_id))
