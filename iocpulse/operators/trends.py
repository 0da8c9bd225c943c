"""Trend summaries, trend labels and the alert cooldown.

Per-token history is a window over a token's hourly counts, partitioned by
token.  A token has at most one count per hour, so a partition grows with the
time span covered, not with the number of mentions, and a hot token stays
cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.functions.trend import INCREASING, cooldown_fold, trend_state


def trend_summaries(counts: DataFrame) -> DataFrame:
    """Per token: total of cnt, number of counts, and the newest count with its window_end."""
    agg = counts.groupBy("token").agg(
        F.sum("cnt").alias("total"),
        F.count(F.lit(1)).alias("entries"),
        F.max_by("cnt", "window_end").alias("last_cnt"),
        F.max("window_end").alias("last_window_end"),
    )
    return agg.select(
        "token",
        F.col("total").cast("bigint"),
        F.col("entries").cast("bigint"),
        F.col("last_cnt").cast("bigint"),
        "last_window_end",
    )


def latest_snapshot(saved: DataFrame) -> DataFrame:
    """One saved summary per token: the latest saved_at; ties to larger entries, total, last_cnt."""
    best = saved.groupBy("token").agg(
        F.max(F.struct("saved_at", "entries", "total", "last_cnt")).alias("s")
    )
    return best.select(
        "token",
        F.col("s.total").alias("total"),
        F.col("s.entries").alias("entries"),
        F.col("s.last_cnt").alias("last_cnt"),
    )


def merge_summaries(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Combine two summary tables per token: totals and entries add, last_cnt from the newer side.

    source is 'both', 'newer' or 'older'.  Tokens compare exactly.
    """
    n = newer.select("token", "total", "entries", "last_cnt").withColumn("_side", F.lit(1))
    o = older.select("token", "total", "entries", "last_cnt").withColumn("_side", F.lit(0))
    agg = n.unionByName(o).groupBy("token").agg(
        F.sum("total").alias("total"),
        F.sum("entries").alias("entries"),
        F.max_by("last_cnt", "_side").alias("last_cnt"),
        F.min("_side").alias("lo"),
        F.max("_side").alias("hi"),
    )
    source = F.when(F.col("lo") == 1, "newer").when(F.col("hi") == 0, "older").otherwise("both")
    return agg.select(
        "token",
        F.col("total").cast("bigint"),
        F.col("entries").cast("bigint"),
        F.col("last_cnt").cast("bigint"),
        source.alias("source"),
    )


def rolling_summaries(counts: DataFrame, size: int = 5, slide: int = 1, keep=()) -> DataFrame:
    """For each count, the summary of its token's last `size` counts including it.

    Counts are numbered per token in window_end order; only those whose number
    is a multiple of `slide` are emitted.  `keep` names extra count columns
    to carry along.
    """
    order = Window.partitionBy("token").orderBy("window_end")
    frame = order.rowsBetween(1 - size, Window.currentRow)
    rolled = counts.select(
        "token",
        "window_end",
        *keep,
        F.sum("cnt").over(frame).cast("bigint").alias("total"),
        F.count(F.lit(1)).over(frame).cast("bigint").alias("entries"),
        F.col("cnt").cast("bigint").alias("last_cnt"),
        F.row_number().over(order).alias("_i"),
    )
    if slide != 1:
        rolled = rolled.where(F.col("_i") % slide == 0)
    return rolled.drop("_i")


def token_trends(summaries: DataFrame, tolerance: float = 0.01, keep=()) -> DataFrame:
    """Label each rolling summary INCREASING, DECREASING or NO_CHANGE."""
    state = trend_state(F.col("total"), F.col("entries"), F.col("last_cnt"), tolerance)
    return summaries.select("token", "window_end", *keep, F.col("last_cnt").alias("cnt"), state.alias("state"))


def label_summaries(summaries: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Adds the trend state of each summary row (total, entries, last_cnt)."""
    state = trend_state(F.col("total"), F.col("entries"), F.col("last_cnt"), tolerance)
    return summaries.withColumn("state", state)


def counts_with_trends(counts: DataFrame, size: int = 5, slide: int = 1, tolerance: float = 0.01) -> DataFrame:
    """Hourly counts labelled by trend: token, window_start, window_end, cnt, first_ts, state."""
    rolled = rolling_summaries(counts, size, slide, keep=("window_start", "first_ts"))
    labelled = token_trends(rolled, tolerance, keep=("window_start", "first_ts"))
    return labelled.select("token", "window_start", "window_end", "cnt", "first_ts", "state")


def rising_trends(trends: DataFrame) -> DataFrame:
    return trends.where(F.col("state") == INCREASING).select("token", "window_end", "cnt")


def trend_alerts(rising: DataFrame, cooldown_hours: float | None = 24, prior: DataFrame | None = None) -> DataFrame:
    """Rising rows that pass the per-token cooldown; the archive form.

    Per token in window_end order the first rising row is an alert; a later
    one is an alert when it is at least `cooldown_hours` after the token's
    latest alert.  Suppressed rows do not extend the cooldown.  With
    `cooldown_hours` None only a token's first rising row alerts.

    `prior` optionally holds alerts already sent (token, window_end).  Each is
    an alert that restarts the cooldown, and a rising row equal to one is not
    new.  Only new alerts are returned: token, window_end.

    The cooldown is sequential within a token, so each token's rising rows
    are gathered (at most one per hour of history) and folded in order with
    a SQL higher-order function; tokens are spread over tasks by the shuffle.
    """
    cooldown = None if cooldown_hours is None else int(round(cooldown_hours * 3600))
    ev = rising.select("token", F.unix_seconds("window_end").alias("t"), F.lit(False).alias("prior"))
    if prior is not None:
        p = prior.select("token", F.unix_seconds("window_end").alias("t")).distinct().withColumn("prior", F.lit(True))
        # A rising row equal to a prior alert is that alert, not a new one.
        ev = ev.join(p.select("token", "t"), ["token", "t"], "left_anti").unionByName(p)
    # Sort key puts a prior alert before a rising row at the same second.
    gathered = ev.groupBy("token").agg(
        F.array_sort(F.collect_list(F.struct("t", (~F.col("prior")).alias("k"), "prior"))).alias("evs")
    )
    folded = gathered.select(
        "token",
        F.explode(cooldown_fold(F.transform("evs", lambda e: F.struct(e["t"].alias("t"), e["prior"].alias("prior"))), cooldown)).alias("t"),
    )
    return folded.select("token", F.timestamp_seconds("t").alias("window_end"))


def alert_messages(alerts: DataFrame, lead_in: str = "Rising indicator: ") -> DataFrame:
    """Published text of each alert: the lead-in followed by the whole token."""
    return alerts.select("token", "window_end", F.concat(F.lit(lead_in), F.col("token")).alias("message"))


def trend_lines(trends: DataFrame) -> DataFrame:
    """The always-on trend output, one '<token>: <STATE>' line per trend."""
    return trends.select("token", "window_end", F.concat_ws(": ", "token", "state").alias("line"))


# Reference SQL (DuckDB) for label_saved_summaries: the trend rule in 32-bit float.
LABEL_SAVED_SUMMARIES_SQL = """
WITH m AS (
  SELECT token, total, entries, last_cnt, saved_at,
         CAST(CAST(total AS FLOAT) / CAST(entries AS FLOAT) AS FLOAT) AS mean
  FROM saved_summaries
), c AS (
  SELECT *, CAST(CAST(CAST(last_cnt AS FLOAT) - mean AS FLOAT) / mean AS FLOAT) AS change FROM m
)
SELECT token, total, entries, last_cnt, saved_at,
       CASE WHEN entries = 1 THEN 'INCREASING'
            WHEN abs(change) < CAST(0.01 AS FLOAT) THEN 'NO_CHANGE'
            WHEN change > 0 THEN 'INCREASING'
            ELSE 'DECREASING' END AS state
FROM c
"""
