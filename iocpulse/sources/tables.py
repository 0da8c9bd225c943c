"""Archive readers.

Tables are Parquet datasets addressed by a folder and a table name; the
caller passes the folder, nothing here knows where data lives.  Reads select
only the columns a job needs so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "landed_at", "value")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread_scan(scan: DataFrame) -> DataFrame:
    """Spreads a scan that has fewer input splits than the session has task slots.

    Parsing a landed line costs far more than reading it.  An archive kept in
    few large row groups reads in few tasks and would leave most slots idle
    for the whole parse, so its rows are dealt round-robin over all slots
    first.  The shuffle is added only then, which bounds what it moves by one
    wave of splits (slots x ``spark.sql.files.maxPartitionBytes``); a large
    archive has many more splits than slots and is parsed where it is read.
    Round-robin output is deterministic (rows are sorted before dealing), so a
    lost task recomputes the same rows.
    """
    slots = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < slots:
        return scan.repartition(slots)
    return scan


def landing_log(spark: SparkSession, folder: str, columns=LINE_COLUMNS) -> DataFrame:
    """Every landed row of the landing log, replays included."""
    return spread_scan(read_table(spark, folder, "post_lines").select(*columns))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of an archive of landed lines: one row per distinct line_id.

    `path` is the archive (a Parquet dataset with line_id, landed_at, value).
    Rows sharing a line_id are one line landed twice (replays are identical),
    so one of them is kept; redeliveries under a new line_id stay separate.
    Values are returned unchanged, null and blank ones included.
    """
    return distinct_by_line(spread_scan(spark.read.parquet(path).select(*LINE_COLUMNS)))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a plain UTF-8 text file or folder: one row (value) per line.

    A line ends only at a line feed; a carriage return right before it is not
    part of the line.  Lines carry no id, so each is a message of its own.
    """
    lines = spread_scan(spark.read.option("lineSep", "\n").text(path).select("value"))
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


# Largest number of replayed line_ids handled by a broadcast join instead of a full shuffle.
REPLAY_BROADCAST_LIMIT = 1_000_000


def replayed_line_ids(landed: DataFrame) -> DataFrame:
    """line_ids that landed more than once (a narrow aggregation over line_id alone)."""
    return landed.groupBy("line_id").count().where(F.col("count") > 1).select("line_id")


def distinct_by_line(landed: DataFrame, derive=None, keys=("line_id",),
                     limit: int = REPLAY_BROADCAST_LIMIT) -> DataFrame:
    """``derive(landed)`` without the copies that replayed lines produce.

    `derive` maps landed rows to rows carrying line_id (posts, rejects,
    mentions, ...), row by row; `keys` identify one derived row (line_id, or
    line_id and pos for mentions).  Replays are rare, so the replayed
    line_ids are found first from line_id alone.  When there are at most
    `limit` of them they are broadcast and split the landed rows before any
    parsing: rows of other ids pass through a broadcast anti-join with no
    shuffle, and only the replayed ones are de-duplicated.  Above the limit a
    shuffle on `keys` de-duplicates everything.
    """
    from iocpulse.session import checkpoint_root

    derive = derive or (lambda df: df)
    checkpoint_root(landed.sparkSession)
    # Materialised once, capped just above the limit: both joins read the same small id table.
    ids = replayed_line_ids(landed).limit(limit + 1).checkpoint()
    n = ids.count()
    if n > limit:
        return derive(landed).dropDuplicates(list(keys))
    if n == 0:
        return derive(landed)
    b = F.broadcast(ids)
    single = derive(landed.join(b, "line_id", "left_anti"))
    repeated = derive(landed.join(b, "line_id", "left_semi")).dropDuplicates(list(keys))
    return single.unionByName(repeated)


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_counts")


def saved_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_summaries")


def sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sent_alerts")


def followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "followed_accounts")


def tracked_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracked_terms")


def indicator_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_verdicts")


def hour_start(ts) -> "F.Column":
    """Start of the epoch-aligned UTC hour holding `ts`, independent of the session time zone."""
    return F.window(ts, "1 hour").start


# Reference SQL (DuckDB) for read_lines: copies of a line_id are identical rows.
READ_LINES_SQL = """
SELECT DISTINCT line_id, landed_at, value FROM post_lines
"""
