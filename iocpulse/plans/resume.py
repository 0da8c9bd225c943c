"""Restarting from the state an earlier run left: stored counts and sent alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.operators.counts import latest_stored_counts
from iocpulse.operators.trends import (
    alert_messages, rising_trends, rolling_summaries, token_trends, trend_alerts,
)
from iocpulse.sinks.tables import read_version
from iocpulse.sources.tables import stored_counts


def stored_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Current stored counts: the newest version of `table`, or the counts in `folder` before there is one."""
    stored = read_version(spark, table)
    return latest_stored_counts(stored_counts(spark, folder) if stored is None else stored)


def label_merged(merged: DataFrame, size: int = 5, slide: int = 1, tolerance: float = 0.01) -> DataFrame:
    """Merged counts (``upsert_counts`` output) labelled against the whole history.

    Returns one row per count of this run with its state and ``replaced``
    (the key was stored before).  ``origin`` rides along the per-token window,
    so the merged counts are read once and shuffled once, by token.
    """
    keep = ("window_start", "first_ts", "origin")
    labelled = token_trends(rolling_summaries(merged, size, slide, keep=keep), tolerance, keep=keep)
    return labelled.where(F.col("origin") != "stored").select(
        "token", "window_start", "window_end", "cnt", "first_ts", "state",
        (F.col("origin") == "replaced").alias("replaced"),
    )


def resume_alerts(trends: DataFrame, sent: DataFrame, cooldown_hours: float | None = 24,
                  lead_in: str = "Rising indicator: ") -> DataFrame:
    """New alerts that respect the cooldown of alerts already sent."""
    prior = sent.select("token", "window_end").distinct()
    alerts = trend_alerts(rising_trends(trends), cooldown_hours, prior=prior)
    return alert_messages(alerts, lead_in)
