"""Posts to tokens and indicator mentions.

Tokens are exploded inline from the split expression (no intermediate array
column), and every rule test is a built-in expression, so extraction is one
narrow, code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.functions import indicators as I


def tokenize_posts(posts: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per token occurrence: the `keep` columns, pos (1-based) and token.

    Text is lower-cased and split on space, tab, LF, CR and form feed only;
    empty pieces are dropped, so null or blank text gives no rows.
    """
    exploded = posts.select(*keep, F.posexplode(I.lowered_tokens(F.col("text"))).alias("pos0", "token"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def candidate_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.where(I.is_candidate(F.col("token")))


def hash_indicators(candidates: DataFrame) -> DataFrame:
    return candidates.where(I.is_hash(F.col("token")))


def link_indicators(candidates: DataFrame) -> DataFrame:
    return candidates.where(I.is_link(F.col("token")))


def windows_path_indicators(candidates: DataFrame) -> DataFrame:
    return candidates.where(I.is_windows_path(F.col("token")))


def unix_path_indicators(candidates: DataFrame) -> DataFrame:
    return candidates.where(I.is_unix_path(F.col("token")))


def drop_forum_names(candidates: DataFrame) -> DataFrame:
    return candidates.where(~I.is_forum_name(F.col("token")))


def mentions_of(posts: DataFrame, keep=("line_id", "ts")) -> DataFrame:
    """Indicator mentions of posts, without de-duplication.

    One row per occurrence: the `keep` columns, pos, token and cnt = 1.  A
    token matching several kind rules is one mention.
    """
    toks = tokenize_posts(posts, keep=keep)
    return toks.where(I.is_mention(F.col("token"))).withColumn("cnt", F.lit(1).cast("bigint"))


def extract_indicators(posts: DataFrame) -> DataFrame:
    """Indicator mentions: line_id, pos, token, cnt = 1, ts."""
    return mentions_of(posts).select("line_id", "pos", "token", "cnt", "ts")


def indicator_kinds(mentions: DataFrame) -> DataFrame:
    """One row per distinct token: its four kind flags and its number of mentions."""
    per_token = mentions.groupBy("token").agg(F.count(F.lit(1)).alias("mentions"))
    return per_token.select("token", *I.kind_flags(F.col("token")), "mentions")
