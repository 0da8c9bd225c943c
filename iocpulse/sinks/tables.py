"""Table and text sinks.

``write_table`` writes a DataFrame as Parquet and returns it read back, which
both materialises the step once and cuts the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of a table, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName().split("-")[1]) for f in found)


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table written by ``replace_table``; None before the first."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/version-{versions[-1]}") if versions else None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replaces a table that `df` itself may read from, and returns the new one.

    The rows go to a version beside the current one, which readers follow only
    once it is complete; a run that fails leaves the table as it was.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version-{(_versions(spark, path) or [0])[-1] + 1}")
    return read_version(spark, path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Writes a one-column DataFrame of strings as a text folder, one line per row."""
    lines.write.mode("overwrite").text(path)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


OUTBOX_SCHEMA = "token string, window_end timestamp, message string"


def append_outbox(spark: SparkSession, alerts: DataFrame, path: str) -> DataFrame:
    """Appends alerts whose (token, window_end) the outbox does not hold yet.

    The outbox is a Parquet folder.  Rows already present stay unchanged, so
    appending the same alerts again, or replaying a batch, adds nothing;
    (token, window_end) is the idempotency key for the publisher.  Returns
    the outbox afterwards.
    """
    existing = read_if_exists(spark, path, OUTBOX_SCHEMA)
    fresh = (
        alerts.select("token", "window_end", "message")
        .dropDuplicates(["token", "window_end"])
        .join(existing.select("token", "window_end"), ["token", "window_end"], "left_anti")
    )
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path)


def publish_alerts(alerts: DataFrame, sender, attempts: int = 5) -> None:
    """Hands each partition's alerts to `sender`, in parallel, with bounded retry.

    `sender` receives a list of dicts with token, window_end, message and
    key (token and window_end, the idempotency key a publisher uses to drop
    repeats); it raises ``RejectedWrite`` to ask for a retry.
    """
    from iocpulse.sinks.index import send_with_retry

    def ship(rows) -> None:
        batch = [{"token": r["token"], "window_end": r["window_end"], "message": r["message"],
                  "key": f"{r['token']}\u0000{r['window_end'].isoformat()}"} for r in rows]
        if batch:
            send_with_retry(sender, batch, attempts)

    alerts.select("token", "window_end", "message").foreachPartition(ship)
