"""Delete notices of the feed: takes deleted posts out of everything that is stored.

The stored state lies in one folder:

``archive/``  landed lines (line_id, landed_at, value) in folders by UTC day
``counts/``   labelled hourly counts (``plans.daily.counts_table``)
``index/``    one search document per count

Counts of the hours that lose a mention are taken again from the posts that
stay, and only the archive days that hold a deleted post are written again.
The archive comes last, so a run that was interrupted finds the same posts
when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.config import DEFAULTS
from iocpulse.functions import indicators as I
from iocpulse.functions import parsing as P
from iocpulse.operators.counts import index_documents
from iocpulse.operators.feed import broadcast_if_small
from iocpulse.operators.posts import classify_lines
from iocpulse.operators.reports import utc_day
from iocpulse.operators.trends import rolling_summaries, token_trends
from iocpulse.plans.daily import counts_table
from iocpulse.session import scratch_folder
from iocpulse.sinks.index import write_index
from iocpulse.sinks.tables import write_table
from iocpulse.sources.tables import distinct_by_line, hour_start


def store_archive(lines: DataFrame, folder: str) -> None:
    """Writes landed lines as the archive under `folder`."""
    days = lines.select("line_id", "landed_at", "value", utc_day(F.col("landed_at")).alias("day"))
    days.repartition("day", F.pmod("line_id", F.lit(16))).write.partitionBy("day").parquet(f"{folder.rstrip('/')}/archive")


def _narrow(lines: DataFrame) -> DataFrame:
    """Posts with their indicators, and the post id that a delete notice names (`deletes`)."""
    # The key of a notice stands there as it is or holds an escape.
    maybe = F.col("value").contains("delete") | F.col("value").contains("\\u")
    deletes = F.when(maybe & P.starts_json(F.col("value")), P.json_bigint(P.message_variant(F.col("value")), "$.delete.status.id"))
    tokens = F.filter(I.lowered_tokens(F.col("text")), I.is_mention)
    rows = classify_lines(lines.withColumn("deletes", deletes))
    # The one-row generator keeps the filter from looking for the indicators a second time.
    rows = rows.select("line_id", "day", "deletes", "post_id", "ts", F.explode(F.array(tokens)).alias("tokens"))
    return rows.where("deletes is not null or post_id is not null or size(tokens) > 0")


def corrected_hours(posts: DataFrame) -> DataFrame:
    """Per token and hour that loses a mention: mentions `erased`, those `left`, and the earliest of these.

    `posts` has ts, tokens and `gone`, true for a deleted post.
    """
    stays = F.when(~F.col("gone"), F.col("ts"))
    return (posts.select("gone", "ts", F.explode("tokens").alias("token")).groupBy("token", hour_start(F.col("ts")).alias("window_start"))
            .agg(F.count_if("gone").alias("erased"), F.count(stays).alias("left"), F.min(stays).alias("first_left")).where("erased > 0"))


def corrected_counts(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows of a counts table that change, with `erased`; hours without a mention left have a count of 0."""
    own = stored.join(hours.select("token").distinct(), "token", "left_semi").join(hours, ["token", "window_start"], "left")
    own = own.withColumns({"cnt": F.coalesce("left", "cnt"), "before": F.col("state"), "erased": F.coalesce("erased", F.lit(0)),
                           "first_ts": F.when(F.col("left").isNull(), F.col("first_ts")).otherwise(F.col("first_left"))})
    keep = ("window_start", "first_ts", "runs", "before", "erased")
    labelled = token_trends(rolling_summaries(own.where("cnt > 0"), DEFAULTS.trend_size, keep=keep), DEFAULTS.trend_tolerance, keep=keep)
    columns = ("token", "window_start", "window_end", "cnt", "first_ts", "state", "runs", "erased")
    emptied = own.where("cnt = 0").withColumn("state", F.lit(None).cast("string"))
    return labelled.where("erased > 0 or state <> before").select(*columns).union(emptied.select(*columns))


def erase_posts(spark: SparkSession, folder: str, run: str, index: str = "indicators") -> DataFrame:
    """Erases every post that a delete notice in the archive names, redelivered copies included.

    `run` names this run in the counts table and sorts after earlier ones.
    Posts without an id stay.  Returns the counts table afterwards with the
    mentions `erased` from each hour.
    """
    folder, work = folder.rstrip("/"), scratch_folder(spark, "erase")
    archive = spark.read.parquet(f"{folder}/archive")
    posts = write_table(distinct_by_line(archive, _narrow), f"{work}/posts")
    deleted = posts.where("deletes is not null").select(F.col("deletes").alias("post_id"), F.lit(True).alias("gone")).distinct()
    posts = posts.join(broadcast_if_small(deleted), "post_id", "left").withColumn("gone", F.col("gone").isNotNull())

    counts = counts_table(spark, f"{folder}/counts")
    changes = write_table(corrected_counts(counts.read(before=run), corrected_hours(posts)), f"{work}/changes")
    removed = F.when(F.col("cnt") > 0, F.col("cnt"))
    write_index(spark, index_documents(changes.where("erased > 0").withColumn("cnt", removed)), f"{folder}/index", index)
    table = counts.write(changes.drop("erased"), run)

    lines = write_table(posts.where("gone").select("line_id", "day"), f"{work}/lines")
    days = [r.day for r in lines.select("day").distinct().collect()]
    kept = archive.where(F.col("day").isin(days)).join(broadcast_if_small(lines.select("line_id")), "line_id", "left_anti")
    kept = write_table(kept, f"{work}/kept")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/archive")
    # A day without any line left is not among those just written.
    for day in set(days) - {r.day for r in kept.select("day").distinct().collect()}:
        kept.drop("day").limit(0).write.mode("overwrite").parquet(f"{folder}/archive/day={day}")
    return table.join(changes.select("token", "window_start", "erased"), ["token", "window_start"], "left").select(
        "token", "window_start", "window_end", "cnt", "first_ts", "state", F.coalesce("erased", F.lit(0)).cast("bigint").alias("erased"))
