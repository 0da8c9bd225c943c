"""Landed lines to posts, with every rejected line given a reason.

``classify_lines`` parses each line once and carries both outcomes; the
public functions are projections of it.  None of them shuffles except where a
result must hold one row per distinct line_id: copies of a replayed line are
identical, so the de-duplication runs on the narrowest projection available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.functions import parsing as P
from iocpulse.sources.tables import distinct_by_line

POST_COLUMNS = ("line_id", "ts", "text", "post_id", "user_id", "reply_to_user_id", "reposted_user_id", "lang")


def classify_lines(lines: DataFrame, columns: tuple[str, ...] = POST_COLUMNS[2:]) -> DataFrame:
    """Adds ``reason`` (NULL for a post) and the post fields to each line.

    Input columns: line_id, value (others are carried along).  Output adds
    reason, ts, text, post_id, user_id, reply_to_user_id, reposted_user_id,
    lang.  Post fields are NULL for rejected lines.  Wrongly typed optional
    fields become NULL and never reject a line.  `columns` names the
    fields to read after ts; leaving out those that a job does not need saves
    up to half of the parsing time.
    """
    value = F.col("value")
    msg = F.when(P.starts_json(value), P.message_variant(value))
    staged = P.accept_repeated_keys(lines).withColumn("_msg", msg)
    staged = staged.withColumn("_ts", P.created_at_instant(P.message_field(F.col("_msg"), "created_at")))
    staged = staged.withColumn("_reason", P.reject_reason(value, F.col("_msg"), F.col("_ts")))
    reason = F.col("_reason")
    m = F.col("_msg")
    ok = reason.isNull()
    fields = F.struct(
        reason.alias("reason"),
        F.when(ok, F.col("_ts")).alias("ts"),
        *[F.when(ok, P.message_field(m, c)).alias(c) for c in columns],
    )
    # The fields leave through a one-row generator: a later filter on them
    # cannot be pushed below it, so the message is parsed once per line.
    return staged.select(*lines.columns, F.inline(F.array(fields)))


def posts_of(lines: DataFrame) -> DataFrame:
    """Posts of landed lines without de-duplication (a replayed line gives its post twice)."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*POST_COLUMNS)


def parse_posts(lines: DataFrame) -> DataFrame:
    """One post per valid message: line_id, ts (UTC), text and optional ids.

    `lines` are landed lines (line_id, value); replays are removed here.
    """
    return distinct_by_line(lines, posts_of)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct rejected line_id with value and reason."""
    def rejects(df: DataFrame) -> DataFrame:
        c = classify_lines(df.select("line_id", "value"))
        return c.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")

    return distinct_by_line(lines, rejects)


def json_lines(lines: DataFrame) -> DataFrame:
    """Lines whose first character is '{'; nothing else is checked."""
    return distinct_by_line(lines, lambda df: df.where(P.starts_json(F.col("value"))).select("line_id", "value"))


def drop_api_errors(lines: DataFrame) -> DataFrame:
    """JSON lines that parse as an object and carry no top-level 'errors' key."""
    msg = P.message_variant(F.col("value"))

    def kept(df: DataFrame) -> DataFrame:
        return (
            P.accept_repeated_keys(df).where(P.starts_json(F.col("value")))
            .select("line_id", "value", msg.alias("_msg"))
            .where(F.col("_msg").isNotNull() & ~P.has_key(F.col("_msg"), "errors"))
            .select("line_id", "value")
        )

    return distinct_by_line(lines, kept)


def post_times(lines: DataFrame) -> DataFrame:
    """created_at text and its UTC instant for every parsed object with a created_at key.

    ts is NULL when created_at is not a valid timestamp string.
    """
    msg = P.message_variant(F.col("value"))
    m = F.col("_msg")

    def times(df: DataFrame) -> DataFrame:
        staged = (
            P.accept_repeated_keys(df).where(P.starts_json(F.col("value")))
            .select("line_id", msg.alias("_msg"))
            .where(m.isNotNull() & P.has_key(m, "created_at"))
        )
        return staged.select(
            "line_id",
            P.json_text(m, "created_at").alias("created_at"),
            P.created_at_instant(P.json_string(m, "$.created_at")).alias("ts"),
        )

    return distinct_by_line(lines, times)


# Reference SQL (DuckDB) for json_lines.
JSON_LINES_SQL = """
SELECT DISTINCT line_id, value FROM post_lines
WHERE value IS NOT NULL AND substr(value, 1, 1) = '{'
"""
