"""Who and what stands behind mentions: bursts, alert sources, early accounts, and lost indicators.

Mentions are first added up per token, hour and account, which combines on the
map side, so a token that holds much of all mentions never gathers in one
task.  Windows then run over a token's hours only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.functions import indicators as I
from iocpulse.operators.feed import broadcast_if_small
from iocpulse.session import scratch_folder
from iocpulse.sinks.tables import write_table
from iocpulse.sources.tables import hour_start


def hourly_accounts(mentions: DataFrame) -> DataFrame:
    """Mentions per token, UTC hour and account (null: unknown), with the first and last time."""
    return mentions.groupBy("token", hour_start(F.col("ts")).alias("hour"), "user_id").agg(
        F.count("*").alias("mentions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def indicator_bursts(accounts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Bursts of each token's mentions, separated by `gap_hours` or more of silence.

    `accounts` is the table of ``hourly_accounts``.  Two mentions of one hour
    are never a gap apart, so only the first and last mention of each hour
    matter.  Per burst: its number in time order, first and last mention,
    mentions, distinct known authors and the hour with most mentions (the
    earliest on a tie).
    """
    if gap_hours < 1:
        raise ValueError("the gap must be an hour or more")
    order = Window.partitionBy("token").orderBy("hour")
    hours = accounts.groupBy("token", "hour").agg(
        F.sum("mentions").alias("mentions"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    before = F.lag("last_ts").over(order)
    opens = before.isNull() | (F.unix_micros("first_ts") - F.unix_micros(before) >= gap_hours * 3_600_000_000)
    hours = hours.withColumn("opens", opens.cast("bigint")).withColumn("burst", F.sum("opens").over(order))
    bursts = hours.groupBy("token", "burst").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("mentions").alias("mentions"),
        F.max(F.struct("mentions", (-F.unix_seconds("hour")).alias("early"), "hour")).alias("peak"))
    authors = (accounts.where("user_id is not null").join(hours.select("token", "hour", "burst"), ["token", "hour"])
               .groupBy("token", "burst").agg(F.count_distinct("user_id").alias("authors")))
    return bursts.join(authors, ["token", "burst"], "left").select(
        "token", "burst", "first_ts", "last_ts", "mentions", F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
        F.col("peak.hour").alias("peak_hour"))


def alert_sources(alerts: DataFrame, mentions: DataFrame, posts: DataFrame) -> DataFrame:
    """Per alert: the mentions of its hour, their authors, the largest share of one account, and redelivered ones.

    `mentions` has line_id, post_id, user_id, token and ts; `posts` has the
    line_id and post_id of every post.  A mention is redelivered when its post
    id already came with a smaller line_id.
    """
    hours = alerts.select("token", "window_end", (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("hour"))
    behind = mentions.withColumn("hour", hour_start(F.col("ts"))).join(hours, ["token", "hour"])
    first = posts.where("post_id is not null").groupBy("post_id").agg(F.min("line_id").alias("first_line"))
    again = F.coalesce(F.col("line_id") > F.col("first_line"), F.lit(False)).cast("bigint")
    accounts = behind.join(first, "post_id", "left").groupBy("token", "window_end", "user_id").agg(
        F.count("*").alias("n"), F.sum(again).alias("again"))
    known = F.when(F.col("user_id").isNotNull(), F.col("n"))
    return accounts.groupBy("token", "window_end").agg(
        F.sum("n").alias("cnt"), F.count("user_id").alias("authors"), F.coalesce(F.max(known), F.lit(0)).alias("top_mentions"),
        F.sum("again").alias("redelivered"))


def follow_suggestions(mentions: DataFrame, followed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Accounts that mentioned malicious tokens before any followed account did.

    `followed` has the distinct followed user_id, `verdicts` the current
    verdict per token.  Per account that is not followed: the malicious tokens
    it is ahead on, those of them that no followed account mentions, and all
    tokens it mentions.  Equal times are not ahead.
    """
    first = mentions.where("user_id is not null").groupBy("token", "user_id").agg(F.min("ts").alias("ts"))
    listed = broadcast_if_small(followed.select("user_id", F.lit(True).alias("listed")))
    bad = verdicts.where("verdict = 'malicious'").select("token", F.lit(True).alias("bad"))
    first = first.join(listed, "user_id", "left").join(broadcast_if_small(bad), "token", "left")
    known = first.where("bad and listed").groupBy("token").agg(F.min("ts").alias("known"))
    others = first.where("listed is null").join(broadcast_if_small(known), "token", "left")
    ahead = F.col("bad") & (F.col("known").isNull() | (F.col("ts") < F.col("known")))
    return others.groupBy("user_id").agg(
        F.count(F.when(ahead, 1)).alias("ahead"), F.count(F.when(ahead & F.col("known").isNull(), 1)).alias("unseen"),
        F.count("*").alias("tokens")).where("ahead > 0")


def account_times(mentions: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """First and last mention of a token by an account in each slot of time that is `gap_minutes` long.

    Mentions in between meet no account that these two do not meet.
    """
    slot = F.expr(f"unix_micros(ts) - pmod(unix_micros(ts), {_gap(gap_minutes)})") / _gap(gap_minutes)
    return mentions.where("user_id is not null").groupBy("token", "user_id", F.round(slot).cast("bigint").alias("slot")).agg(
        F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))


def _gap(minutes: int) -> int:
    if minutes < 1:
        raise ValueError("the gap must be a minute or more")
    return minutes * 60_000_000


def coordinated_accounts(times: DataFrame, gap_minutes: int = 5, least: int = 3) -> DataFrame:
    """Pairs of accounts that mention at least `least` of the same tokens within `gap_minutes` of each other.

    `times` is the table of ``account_times`` for the same gap.  Accounts are
    compared only where they mention the same token in the same or the next
    slot, never on all their mentions.  Accounts with too few tokens are left
    out first, and tokens are numbered, so that a meeting is three numbers.
    """
    gap = _gap(gap_minutes)
    spark = times.sparkSession
    own = times.select("token", "user_id").distinct()
    totals = own.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Written, so that every use sees the same numbers.
    numbers = write_table(times.select("token").distinct().withColumn("number", F.monotonically_increasing_id()),
                          scratch_folder(spark, "token_numbers"))
    active = times.join(totals.select("user_id"), "user_id", "left_semi").join(numbers, "token")

    def side(name: str, *slots: int) -> DataFrame:
        return active.select("number", F.col("user_id").alias(f"user_{name}"), F.explode(F.array(*[F.col("slot") + s for s in slots])).alias("slot"),
                             F.col("first").alias(f"first_{name}"), F.col("last").alias(f"last_{name}"))

    near = (F.col("first_b") - F.col("last_a") <= gap) & (F.col("first_a") - F.col("last_b") <= gap)
    meetings = side("a", 0).join(side("b", -1, 0, 1), ["number", "slot"]).where(near & (F.col("user_a") < F.col("user_b")))
    met = (meetings.select("user_a", "user_b", "number").distinct().groupBy("user_a", "user_b").agg(F.count("*").alias("tokens"))
           .where(F.col("tokens") >= least))
    for name in "ab":
        met = met.join(totals.select(F.col("user_id").alias(f"user_{name}"), F.col("n").alias(f"tokens_{name}")), f"user_{name}")
    return met.select("user_a", "user_b", "tokens", "tokens_a", "tokens_b")


# Characters that posts put around an indicator.
LEADING, TRAILING = r"""\A[(\[{<"']+""", r"""[)\]}>"',;:!?.]+\z"""


def cleaned_token(token: Column) -> Column:
    """The token without surrounding punctuation and defanging; a word cut off by an ellipsis stays as it is."""
    bare = F.regexp_replace(F.regexp_replace(token, LEADING, ""), TRAILING, "")
    whole = F.replace(F.regexp_replace(bare, r"\Ahxxp", "http"), F.lit("[.]"), F.lit("."))
    return F.when(token.endswith("…"), token).otherwise(whole)


def cleaned_mentions(tokens: DataFrame) -> DataFrame:
    """Tokens that are indicators once cleaned: line_id, pos, token (cleaned) and written (as in the post)."""
    token = F.col("token")
    # Cleaning adds no '/' or ':' and makes no token longer, so most words need none.  The cleaned token leaves through
    # a one-row generator, so that the rules below do not clean it again each time they look at it.
    likely = tokens.where((F.length(token) >= 64) | token.contains("/") | token.contains(":"))
    cleaned = likely.select("line_id", "pos", F.explode(F.array(cleaned_token(token))).alias("token"), token.alias("written"))
    return cleaned.where(I.is_mention(F.col("token")))


def recovered_indicators(cleaned: DataFrame) -> DataFrame:
    """Indicators whose mentions are lost or split by the way posts write them.

    Per cleaned token the occurrences that were clean (`same`), that count as
    an indicator of their own as written (`split`), and that are no indicator
    as written (`lost`).  Tokens that are always written clean are left out.
    """
    clean = F.col("written") == F.col("token")
    passes = I.is_mention(F.col("written"))
    return cleaned.groupBy("token").agg(
        F.count(F.when(clean, 1)).alias("same"), F.count(F.when(~clean & passes, 1)).alias("split"),
        F.count(F.when(~clean & ~passes, 1)).alias("lost")).where("split + lost > 0")
