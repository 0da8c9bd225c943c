"""The archive run as a daily job, and the repair of counts that a live run left incomplete.

Both keep one table of labelled hourly counts (``counts_table``).  A run reads
its own lines and the stored counts of the tokens it touches, and writes only
the rows that change; the archive is never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.config import DEFAULTS
from iocpulse.operators.counts import COUNT_COLUMNS, index_documents, token_counts
from iocpulse.operators.reports import utc_day
from iocpulse.operators.trends import rolling_summaries, token_trends
from iocpulse.plans.archive import extract_lines, extract_mentions, extract_rejects
from iocpulse.sinks.index import write_index
from iocpulse.sinks.runs import RunTable
from iocpulse.sinks.tables import write_table

COUNTS_SCHEMA = ("token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp, "
                 "state string, runs bigint")


def counts_table(spark: SparkSession, path: str) -> RunTable:
    """Labelled hourly counts; `runs` is the number of runs that added a mention to the row.

    A row with a count of 0 removes its hour.
    """
    return RunTable(spark, path, ("token", "window_start"), COUNTS_SCHEMA, present="cnt > 0")


def added_counts(stored: DataFrame, added: DataFrame, size: int = DEFAULTS.trend_size,
                 tolerance: float = DEFAULTS.trend_tolerance) -> DataFrame:
    """The rows of a counts table that change when further counts join it.

    `added` are counts of mentions that `stored` does not include.  They are
    added to the hours they fall in, however old, and the token's counts are
    labelled again.  A row changes when its count does, or when an addition to
    an earlier hour gives it another label.  Only tokens in `added` are read,
    and their rows are shuffled once, by token.
    """
    own = stored.join(added.select("token").distinct(), "token", "left_semi")
    both = (own.select(*COUNT_COLUMNS, "runs", "state", F.lit(False).alias("new"))
            .union(added.select(*COUNT_COLUMNS, F.lit(1).cast("bigint"), F.lit(None).cast("string"), F.lit(True)))
            .repartition("token"))
    merged = both.groupBy("token", "window_start").agg(
        F.max("window_end").alias("window_end"), F.sum("cnt").alias("cnt"), F.min("first_ts").alias("first_ts"),
        F.sum("runs").alias("runs"), F.max("state").alias("before"), F.max("new").alias("new"))
    keep = ("window_start", "first_ts", "runs", "before", "new")
    labelled = token_trends(rolling_summaries(merged, size, keep=keep), tolerance, keep=keep)
    return labelled.where(F.col("new") | (F.col("state") != F.col("before"))).select(*COUNT_COLUMNS, "state", "runs")


def daily_update(spark: SparkSession, folder: str, lines: DataFrame, day: dt.date) -> DataFrame:
    """Brings the counts table under `folder` up to date with the lines landed on one UTC day.

    `lines` is the landing log; only rows of that day are read.  Days run in
    order, and the latest one may be repeated, also after an interruption.
    Rejected lines go to ``quarantine/run=<day>``.  Returns the counts table.
    """
    folder, run = folder.rstrip("/"), day.isoformat()
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    landed = lines.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + dt.timedelta(days=1))))
    # Copies of a line are told by its few mentions, so whole lines are not shuffled.
    extract = write_table(extract_lines(landed).dropDuplicates(["line_id", "pos"]), f"{folder}/extract")
    write_table(extract_rejects(extract), f"{folder}/quarantine/run={run}")
    counts = counts_table(spark, f"{folder}/counts")
    added = token_counts(extract_mentions(extract), dedup=False)
    return counts.write(added_counts(counts.read(before=run), added), run)


def catch_up(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """Runs ``daily_update`` for every UTC day of the landing log after the latest one done; returns the counts table."""
    days = [r.day for r in lines.select(utc_day(F.col("landed_at")).alias("day")).distinct().orderBy("day").collect()]
    table = counts_table(spark, f"{folder.rstrip('/')}/counts")
    done = table.runs()
    for day in days:
        if not done or day.isoformat() > done[-1]:
            daily_update(spark, folder, lines, day)
    return table.read()


def count_differences(stored: DataFrame, complete: DataFrame) -> DataFrame:
    """Rows of `complete` that `stored` lacks or holds with another count or label, with what it holds."""
    live = stored.select("token", "window_start", F.col("cnt").alias("live_cnt"), F.col("state").alias("live_state"))
    differs = ~F.col("live_cnt").eqNullSafe(F.col("cnt")) | ~F.col("live_state").eqNullSafe(F.col("state"))
    return complete.join(live, ["token", "window_start"], "left").where(differs).select(
        "token", "window_start", "window_end", "live_cnt", "live_state", "cnt", "first_ts", "state")


def repair_counts(spark: SparkSession, folder: str, complete: DataFrame, run: str, index: str = "indicators") -> DataFrame:
    """Replaces the stored counts that lack late mentions by those of a complete run.

    `folder` holds the counts table and the index of a live run.  Only rows
    that differ are written, to both.  Returns them as ``count_differences``
    does; a second repair finds none.
    """
    folder = folder.rstrip("/")
    counts = counts_table(spark, f"{folder}/counts")
    report = write_table(count_differences(counts.read(), complete), f"{folder}/repairs/run={run}")
    # The index comes first: a repair that stops in between finds the same rows again.
    write_index(spark, index_documents(report), f"{folder}/index", index)
    counts.write(report.withColumn("runs", F.lit(1).cast("bigint")), run)
    return report
