"""Hourly indicator counts and the stored-counts table of earlier runs.

Counting shuffles mentions once, on (token, hour): the hash of both keys
spreads a hot token over its hours, and the replay de-duplication and the
count share that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ("token", "window_start", "window_end", "cnt", "first_ts")


def token_counts(mentions: DataFrame, window: str = "1 hour", dedup: bool = True) -> DataFrame:
    """Per token and half-open, epoch-aligned UTC window: cnt and the earliest mention time.

    `mentions` has line_id, pos, token, cnt, ts.  With `dedup`, copies of a
    mention from a replayed line (same line_id and pos) count once.  Windows
    without mentions give no row.
    """
    m = mentions.select("line_id", "pos", "token", "cnt", "ts", F.window("ts", window).alias("w"))
    if dedup:
        m = m.repartition("token", "w").dropDuplicates(["token", "w", "line_id", "pos"])
    counted = m.groupBy("token", "w").agg(F.sum("cnt").alias("cnt"), F.min("ts").alias("first_ts"))
    return counted.select(
        "token",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("cnt").cast("bigint").alias("cnt"),
        "first_ts",
    )


def latest_stored_counts(stored: DataFrame) -> DataFrame:
    """One current row per (token, window_start) of a stored-counts table.

    The current row has the latest written_at; ties go to the larger cnt, then
    the earlier first_ts.  ``versions`` counts the key's distinct rows.  One
    aggregation: the maximum of a struct ordered by the tie-break keys.
    """
    keyed = stored.select(
        "token",
        "window_start",
        F.struct(
            F.col("written_at"),
            F.col("cnt"),
            (-F.unix_micros("first_ts")).alias("neg_first"),
            F.col("first_ts"),
            F.col("window_end"),
        ).alias("row"),
    )
    best = keyed.groupBy("token", "window_start").agg(
        F.max("row").alias("row"),
        F.count_distinct(F.col("row.written_at"), F.col("row.cnt"), F.col("row.first_ts"), F.col("row.window_end")).alias("versions"),
    )
    return best.select(
        "token",
        "window_start",
        F.col("row.window_end").alias("window_end"),
        F.col("row.cnt").alias("cnt"),
        F.col("row.first_ts").alias("first_ts"),
        F.col("row.written_at").alias("written_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def upsert_counts(stored_current: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge new hourly counts into current stored ones; the new row wins a shared key.

    origin is 'stored' (old only), 'new' (new only) or 'replaced' (both).
    written_at is when the row last changed, so the result can be stored and
    merged again; applying the same new counts a second time changes no row.
    """
    old = stored_current.select(*COUNT_COLUMNS, "written_at").withColumn("_side", F.lit(0))
    new = new_counts.select(*COUNT_COLUMNS, F.current_timestamp().alias("written_at")).withColumn("_side", F.lit(1))
    content = F.struct(*[F.col(c) for c in COUNT_COLUMNS[2:]])
    both = old.unionByName(new)
    merged = both.groupBy("token", "window_start").agg(
        F.max_by(content, F.col("_side")).alias("row"),
        F.min_by(content, F.col("_side")).alias("before"),
        F.min_by("written_at", F.col("_side")).alias("written_before"),
        F.max_by("written_at", F.col("_side")).alias("written"),
        F.min("_side").alias("lo"),
        F.max("_side").alias("hi"),
    )
    origin = F.when(F.col("lo") == 1, "new").when(F.col("hi") == 0, "stored").otherwise("replaced")
    return merged.select(
        "token",
        "window_start",
        F.col("row.window_end").alias("window_end"),
        F.col("row.cnt").alias("cnt"),
        F.col("row.first_ts").alias("first_ts"),
        origin.alias("origin"),
        F.when(F.col("row") == F.col("before"), F.col("written_before")).otherwise(F.col("written")).alias("written_at"),
    )


def count_drift(stored_current: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Keys present in both runs: stored and new cnt, their difference, and whether first_ts moved."""
    s = stored_current.select("token", "window_start", F.col("cnt").alias("stored_cnt"), F.col("first_ts").alias("s_first"))
    n = new_counts.select("token", "window_start", F.col("cnt").alias("new_cnt"), F.col("first_ts").alias("n_first"))
    j = s.join(n, ["token", "window_start"], "inner")
    return j.select(
        "token",
        "window_start",
        "stored_cnt",
        "new_cnt",
        (F.col("new_cnt") - F.col("stored_cnt")).alias("diff"),
        (F.col("s_first") != F.col("n_first")).alias("first_ts_moved"),
    )


def index_documents(counts: DataFrame) -> DataFrame:
    """One search document per hourly count, with a stable id.

    doc_id is the SHA-256 of the token and the window start in epoch
    microseconds, separated by a NUL character, so equal keys give equal ids
    and a replayed count overwrites its document.
    """
    doc_id = F.sha2(F.concat_ws("\u0000", F.col("token"), F.unix_micros("window_start").cast("string")), 256)
    return counts.select(
        doc_id.alias("doc_id"),
        "token",
        "window_start",
        F.col("cnt").alias("count"),
        F.col("first_ts").alias("timestamp"),
    )


# Reference SQL (DuckDB) for latest_stored_counts over the stored_counts table.
LATEST_STORED_COUNTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY token, window_start
                               ORDER BY written_at DESC, cnt DESC, first_ts ASC) AS rn
  FROM stored_counts
), versions AS (
  SELECT token, window_start, count(*) AS versions
  FROM (SELECT DISTINCT token, window_start, window_end, cnt, first_ts, written_at FROM stored_counts)
  GROUP BY token, window_start
)
SELECT r.token, r.window_start, r.window_end, r.cnt, r.first_ts, r.written_at, v.versions
FROM ranked r JOIN versions v USING (token, window_start)
WHERE r.rn = 1
"""
