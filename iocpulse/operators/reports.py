"""Reports over mentions, counts, trends and the state tables.

All are single aggregations or joins; distinct counts run as two-level
aggregations that Spark plans with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.functions import indicators as I


def utc_day(ts):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Per landed day and reason: rejected lines and their share of the day's distinct lines.

    `classified` are distinct landed lines with landed_at and reason, null for posts.
    """
    per = classified.groupBy(utc_day(F.col("landed_at")).alias("day"), "reason").agg(F.count(F.lit(1)).alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("day"))
    return per.select("day", "reason", "lines", share.cast("double").alias("share")).where(F.col("reason").isNotNull())


def indicator_catalog(mentions: DataFrame) -> DataFrame:
    """Per token: first and last mention, mentions, posts, distinct authors and hours."""
    return mentions.groupBy("token").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("line_id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.count_distinct(F.window("ts", "1 hour").start).alias("hours"),
    )


def new_indicators(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Tokens never counted in the stored counts: token, first_seen, mentions."""
    per = mentions.groupBy("token").agg(F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("mentions"))
    known = stored.select("token").distinct()
    return per.join(known, "token", "left_anti")


def kind_hourly_counts(mentions: DataFrame) -> DataFrame:
    """Per UTC hour and indicator kind: mentions and distinct tokens (a mention counts in each kind)."""
    # Kinds are a function of the token, so they are computed once per (hour, token).
    per_token = mentions.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "token").agg(
        F.count(F.lit(1)).alias("m")
    )
    k = per_token.select("window_start", "token", "m", F.explode(I.kinds_array(F.col("token"))).alias("kind"))
    return k.groupBy("window_start", "kind").agg(
        F.sum("m").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("tokens")
    )


def daily_top_indicators(mentions: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most mentioned tokens per UTC day; ties to the token first in code-point order."""
    per = mentions.groupBy(utc_day(F.col("ts")).alias("day"), "token").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("day").orderBy(F.desc("mentions"), F.asc("token"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "token", "mentions")


def account_indicator_counts(mentions: DataFrame) -> DataFrame:
    """Per author with mentions: posts, mentions, distinct tokens, first and last mention."""
    return mentions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("line_id").alias("posts"),
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("token").alias("tokens"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_trend_states(trends: DataFrame) -> DataFrame:
    """Per UTC day of window_start and state: trend rows, distinct tokens, sum of cnt."""
    return trends.groupBy(utc_day(F.col("window_start")).alias("day"), "state").agg(
        F.count(F.lit(1)).alias("trends"),
        F.count_distinct("token").alias("tokens"),
        F.sum("cnt").cast("bigint").alias("mentions"),
    )



def kind_daily_trends(trends: DataFrame) -> DataFrame:
    """Per UTC day of window_start, indicator kind and state: trend rows, distinct tokens, sum of cnt.

    A token matching several kinds counts in each.  Kinds are a function of
    the token, so they are computed in the row and no join is needed.
    """
    k = trends.select(utc_day(F.col("window_start")).alias("day"), "state", "token", "cnt",
                      F.explode(I.kinds_array(F.col("token"))).alias("kind"))
    return k.groupBy("day", "kind", "state").agg(
        F.count(F.lit(1)).alias("trends"),
        F.count_distinct("token").alias("tokens"),
        F.sum("cnt").cast("bigint").alias("mentions"),
    )

def landing_replays(landed: DataFrame) -> DataFrame:
    """line_ids landed more than once: copies, and whether all copies are equal (nulls equal)."""
    row = F.struct(*[F.col(c) for c in landed.columns if c != "line_id"])
    per = landed.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    # All copies are equal exactly when the smallest and largest copy are equal.
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return per.where(F.col("copies") > 1).select("line_id", "copies", same.alias("identical"))


def redelivered_posts(posts_with_landing: DataFrame) -> DataFrame:
    """post_ids held by more than one line: deliveries, first and last landing time."""
    per = posts_with_landing.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count_distinct("line_id").alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per.where(F.col("deliveries") > 1)


def sent_alert_resends(sent: DataFrame) -> DataFrame:
    """(token, window_end) published more than once: sends, first and last send time."""
    per = sent.groupBy("token", "window_end").agg(
        F.count(F.lit(1)).alias("sends"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )
    return per.where(F.col("sends") > 1)


# Reference SQL (DuckDB) for landing_replays over post_lines.
LANDING_REPLAYS_SQL = """
SELECT line_id, count(*) AS copies,
       count(DISTINCT (landed_at, account_id, value)) = 1 AS identical
FROM post_lines
GROUP BY line_id
HAVING count(*) > 1
"""

# Reference SQL (DuckDB) for sent_alert_resends over sent_alerts.
SENT_ALERT_RESENDS_SQL = """
SELECT token, window_end, count(*) AS sends, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM sent_alerts
GROUP BY token, window_end
HAVING count(*) > 1
"""


def arrival_delay_percentiles(posts_landed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of landing: posts, and approximate p50/p90/p99/max of the landing delay in seconds.

    The delay is landed_at minus the post's event time; its upper percentiles
    tell how long a watermark must wait before closing a window.  Input:
    distinct posts with ts and landed_at.
    """
    delay = (F.unix_micros("landed_at") - F.unix_micros("ts")) / 1e6
    d = posts_landed.select(utc_day(F.col("landed_at")).alias("day"), delay.alias("delay"))
    agg = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("p"),
        F.max("delay").alias("max_delay"),
    )
    return agg.select(
        "day", F.col("posts").cast("bigint"),
        F.col("p")[0].cast("double").alias("p50_s"), F.col("p")[1].cast("double").alias("p90_s"),
        F.col("p")[2].cast("double").alias("p99_s"), F.col("max_delay").cast("double").alias("max_s"),
    )


def alert_latency(mentions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per alerted token: first mention, first alert (window_end) and the hours between them."""
    first = mentions.groupBy("token").agg(F.min("ts").alias("first_seen"))
    first_alert = alerts.groupBy("token").agg(F.min("window_end").alias("first_alert"), F.count(F.lit(1)).alias("alerts"))
    j = first_alert.join(first, "token")
    hours = (F.unix_seconds("first_alert") - F.unix_seconds("first_seen")) / 3600.0
    return j.select("token", "first_seen", "first_alert", F.col("alerts").cast("bigint"), hours.cast("double").alias("latency_hours"))
