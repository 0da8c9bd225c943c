"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds the Parquet tables post_lines, followed_accounts,
tracked_terms, stored_counts, saved_summaries, sent_alerts and
indicator_verdicts.  Every function reads whole tables and returns a
DataFrame; jobs that write (quarantine, counts table, trend lines, outbox,
index) write under a fresh folder inside the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.config import DEFAULTS
from iocpulse.functions import indicators as I
from iocpulse.operators import counts as C
from iocpulse.operators import feed as FD
from iocpulse.operators import origins as O
from iocpulse.operators import posts as PO
from iocpulse.operators import reports as R
from iocpulse.operators import tokens as T
from iocpulse.operators import trends as TR
from iocpulse.operators import verdicts as V
from iocpulse.operators.backtest import alert_backtest
from iocpulse.plans.archive import ArchiveRun
from iocpulse.plans.daily import catch_up
from iocpulse.plans.resume import label_merged, resume_alerts, stored_history
from iocpulse.session import scratch_folder
from iocpulse.sinks.index import write_index as write_index_docs
from iocpulse.sinks.tables import append_outbox, replace_table, write_table, write_text_lines
from iocpulse.sources import tables as S


# ---------------------------------------------------------------- shared inputs

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return S.landing_log(spark, folder)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return PO.parse_posts(_landed(spark, folder).select("line_id", "value"))


def _mention_rows(lines: DataFrame) -> DataFrame:
    return T.mentions_of(PO.posts_of(lines), keep=("line_id", "ts", "user_id"))


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator mentions, one per (line_id, pos), with line_id, pos, token, cnt, ts, user_id."""
    landed = _landed(spark, folder).select("line_id", "value")
    return S.distinct_by_line(landed, _mention_rows, keys=("line_id", "pos"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts; replays are removed before counting, so the count aggregates map-side."""
    return C.token_counts(_mentions(spark, folder), dedup=False)


def _trends(spark: SparkSession, folder: str) -> DataFrame:
    return TR.counts_with_trends(_counts(spark, folder))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trend_alerts(TR.rising_trends(_trends(spark, folder)), DEFAULTS.alert_cooldown_hours)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return T.candidate_tokens(T.tokenize_posts(_posts(spark, folder)))


# ---------------------------------------------------------------- lines and posts

def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines: one row per distinct line_id, values unchanged."""
    return S.read_lines(spark, S.table_path(folder, "post_lines"))


def json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose first character is '{'; everything else is dropped silently."""
    return PO.json_lines(_landed(spark, folder))


def drop_api_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed JSON objects without a top-level 'errors' key."""
    return PO.drop_api_errors(_landed(spark, folder))


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages as posts: UTC event time, text and optional ids."""
    return _posts(spark, folder)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table and read back."""
    out = scratch_folder(spark, "quarantine")
    return write_table(PO.rejected_lines(_landed(spark, folder)), out)


def post_times(spark: SparkSession, folder: str) -> DataFrame:
    """created_at text and its UTC instant (NULL when invalid) of every parsed object that has one."""
    return PO.post_times(_landed(spark, folder))


# ---------------------------------------------------------------- tokens and indicators

def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every lower-cased token of every post with its 1-based position."""
    return T.tokenize_posts(_posts(spark, folder))


def candidate_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens long enough (five UTF-16 units) and not starting with '#' or '@'."""
    return _candidates(spark, folder)


def hash_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate tokens that are SHA-256 hashes (64 hex digits)."""
    return T.hash_indicators(_candidates(spark, folder))


def link_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate tokens holding an analysis-site or code-hosting path."""
    return T.link_indicators(_candidates(spark, folder))


def windows_path_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate tokens that are Windows paths."""
    return T.windows_path_indicators(_candidates(spark, folder))


def unix_path_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate tokens that are absolute Unix paths, user handles excepted."""
    return T.unix_path_indicators(_candidates(spark, folder))


def drop_forum_names(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate tokens without forum names ('/r/<name>')."""
    return T.drop_forum_names(_candidates(spark, folder))


def extract_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator mentions: one row per token occurrence with the post's event time."""
    return _mentions(spark, folder).select("line_id", "pos", "token", "cnt", "ts")


def indicator_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct indicator with the kinds it matches and its number of mentions."""
    return T.indicator_kinds(_mentions(spark, folder))


# ---------------------------------------------------------------- counts, summaries, trends

def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per indicator and UTC hour, with the earliest mention time."""
    return _counts(spark, folder)


def trend_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: total, number and newest of its hourly counts."""
    return TR.trend_summaries(_counts(spark, folder))


def merge_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """This run's summaries merged with the latest saved snapshot per indicator."""
    newer = TR.trend_summaries(_counts(spark, folder))
    older = TR.latest_snapshot(S.saved_summaries(spark, folder))
    return TR.merge_summaries(newer, older)


def rolling_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """For each hourly count, the summary of its indicator's last five counts."""
    return TR.rolling_summaries(_counts(spark, folder), DEFAULTS.trend_size, DEFAULTS.trend_slide)


def token_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each hourly count labelled INCREASING, DECREASING or NO_CHANGE."""
    rolled = TR.rolling_summaries(_counts(spark, folder), DEFAULTS.trend_size, DEFAULTS.trend_slide)
    return TR.token_trends(rolled, DEFAULTS.trend_tolerance)


def label_saved_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved summary labelled by the trend rule, to inspect an earlier run's state."""
    saved = S.saved_summaries(spark, folder).select("token", "total", "entries", "last_cnt", "saved_at")
    return TR.label_summaries(saved, DEFAULTS.trend_tolerance)


def rising_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Rising hourly counts, the alert candidates."""
    return TR.rising_trends(_trends(spark, folder))


def trend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rising indicators that pass the one-day cooldown (event time)."""
    return _alerts(spark, folder)


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Published text of every alert."""
    return TR.alert_messages(_alerts(spark, folder), DEFAULTS.alert_lead_in)


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trend lines, also written to a text folder."""
    lines = TR.trend_lines(_trends(spark, folder))
    out = write_table(lines, scratch_folder(spark, "trend_lines_table"))
    write_text_lines(out.select("line"), scratch_folder(spark, "trend_lines"))
    return out


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per hourly count, with a stable id."""
    return C.index_documents(_counts(spark, folder))


# ---------------------------------------------------------------- whole jobs

def archive_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive run: quarantine, hourly counts table, trends and trend lines; returns the trends."""
    run = ArchiveRun(spark, scratch_folder(spark, "archive"))
    return run.trends(_landed(spark, folder))


def archive_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive run with alerts appended to an outbox; returns the outbox."""
    run = ArchiveRun(spark, scratch_folder(spark, "archive"))
    run.alerts(_landed(spark, folder))
    return spark.read.parquet(run.path("outbox"))


def text_archive_job(spark: SparkSession, path: str) -> DataFrame:
    """The archive run over a plain text file or folder, with index documents and alerts; returns trends with `alert`."""
    return ArchiveRun(spark, scratch_folder(spark, "archive")).outputs(S.text_lines(spark, path), index=True, outbox=True)


def daily_update_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Daily runs over every UTC day of the landing log that `state` does not hold yet; returns the counts table.

    `state` is the folder that runs leave counts and trends in; without it a new one is started.
    """
    return catch_up(spark, state or scratch_folder(spark, "daily"), _landed(spark, folder))


def latest_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly counts compacted to the current row per indicator and hour."""
    return C.latest_stored_counts(S.stored_counts(spark, folder))


def upsert_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stored counts with this run's counts merged in, written back as the counts table.

    `table` holds the counts between runs; without it a new one is started
    from the folder's stored counts.
    """
    table = table or scratch_folder(spark, "counts")
    merged = C.upsert_counts(stored_history(spark, folder, table), _counts(spark, folder))
    return replace_table(merged, table).drop("written_at")


def resume_trend_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """This run's counts labelled against the stored history; the merged counts are written back to `table`."""
    table = table or scratch_folder(spark, "counts")
    new = write_table(_counts(spark, folder), scratch_folder(spark, "new_counts"))
    merged = replace_table(C.upsert_counts(stored_history(spark, folder, table), new), table)
    return label_merged(merged, DEFAULTS.trend_size, DEFAULTS.trend_slide, DEFAULTS.trend_tolerance)


def resume_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """New alerts outside the cooldown of sent ones, appended to an outbox holding the sent alerts."""
    sent = S.sent_alerts(spark, folder)
    alerts = resume_alerts(_trends(spark, folder), sent, DEFAULTS.alert_cooldown_hours, DEFAULTS.alert_lead_in)
    alerts = write_table(alerts, scratch_folder(spark, "new_alerts"))
    outbox = scratch_folder(spark, "outbox")
    append_outbox(spark, sent.select("token", "window_end", "message"), outbox)
    append_outbox(spark, alerts, outbox)
    return alerts


def write_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the archive run appended (twice, to show idempotency) to an outbox; returns the outbox."""
    alerts = TR.alert_messages(_alerts(spark, folder), DEFAULTS.alert_lead_in)
    alerts = write_table(alerts, scratch_folder(spark, "alerts"))
    outbox = scratch_folder(spark, "outbox")
    append_outbox(spark, alerts, outbox)
    return append_outbox(spark, alerts, outbox)


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index documents written twice to an index folder; returns the documents it holds."""
    docs = write_table(C.index_documents(_counts(spark, folder)), scratch_folder(spark, "docs"))
    target = scratch_folder(spark, "index")
    write_index_docs(spark, docs, target)
    return write_index_docs(spark, docs, target)


# ---------------------------------------------------------------- feed selection

def _follows(spark, folder):
    return S.followed_accounts(spark, folder)


def _terms(spark, folder):
    return S.tracked_terms(spark, folder)


def follow_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct followed account ids over all listed pages."""
    return FD.follow_ids(_follows(spark, folder))


def term_list(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked terms resolved to distinct word lists."""
    return FD.term_list(_terms(spark, folder))


def filter_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Posts matching a tracked term."""
    return FD.filter_terms(_posts(spark, folder), _terms(spark, folder)).select("line_id", "post_id", "text")


def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts in the selected languages (English by default)."""
    return FD.filter_language(_posts(spark, folder), DEFAULTS.languages).select("line_id", "lang")


def filter_followed(spark: SparkSession, folder: str) -> DataFrame:
    """Posts written by, replying to or reposting a followed account."""
    return FD.filter_followed(_posts(spark, folder), _follows(spark, folder)).select("line_id", "user_id")


def select_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole subscription: (followed or term match) and language, with both flags."""
    sel = FD.select_feed(_posts(spark, folder), _follows(spark, folder), _terms(spark, folder), DEFAULTS.languages)
    return sel.select("line_id", "ts", "text", "user_id", "followed", "term_match")


# ---------------------------------------------------------------- reports

def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily validation report: rejected lines per reason and their share."""
    def reasons(df: DataFrame) -> DataFrame:
        return PO.classify_lines(df).select("line_id", "landed_at", "reason")

    return R.reject_reason_counts(S.distinct_by_line(_landed(spark, folder), reasons))


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: first and last mention, mentions, posts, authors, hours."""
    return R.indicator_catalog(_mentions(spark, folder))


def new_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of this run that the stored counts never held."""
    return R.new_indicators(_mentions(spark, folder), S.stored_counts(spark, folder))


def kind_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mentions and distinct indicators per indicator kind."""
    return R.kind_hourly_counts(_mentions(spark, folder))


def daily_top_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned indicators of each day."""
    return R.daily_top_indicators(_mentions(spark, folder))


def account_indicator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: posts with indicators, mentions, distinct indicators, first and last."""
    return R.account_indicator_counts(_mentions(spark, folder))


def daily_trend_states(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of rising, falling and steady hourly counts."""
    return R.daily_trend_states(_trends(spark, folder))


def kind_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, indicator kind and trend label: hourly counts, distinct indicators and mentions."""
    return R.kind_daily_trends(_trends(spark, folder))


def count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of this run against the stored ones where both exist."""
    return C.count_drift(C.latest_stored_counts(S.stored_counts(spark, folder)), _counts(spark, folder))


def landing_replays(spark: SparkSession, folder: str) -> DataFrame:
    """line_ids landed more than once, and whether their copies agree."""
    return R.landing_replays(S.read_table(spark, folder, "post_lines"))


def redelivered_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered under several line_ids, by post id."""
    classified = PO.classify_lines(_landed(spark, folder))
    posts = classified.where(F.col("reason").isNull()).select("line_id", "post_id", "landed_at")
    return R.redelivered_posts(posts)


def sent_alert_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of one indicator and hour published more than once."""
    return R.sent_alert_resends(S.sent_alerts(spark, folder))


def latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Current analyst verdict per normalised indicator."""
    return V.latest_verdicts(S.indicator_verdicts(spark, folder))


def alert_verdict_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per day by the current verdict of their indicator."""
    return V.alert_verdict_rates(_alerts(spark, folder), V.latest_verdicts(S.indicator_verdicts(spark, folder)))


# ---------------------------------------------------------------- approximate and learned reports

def approx_distinct_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: mentions and a sketch estimate of distinct indicators."""
    from iocpulse.operators.approx import approx_distinct_indicators as run
    return run(_mentions(spark, folder))


def approx_heavy_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: indicators holding a noticeable share of mentions, from a frequent-items sketch."""
    from iocpulse.operators.approx import approx_heavy_indicators as run
    return run(_mentions(spark, folder))


def approx_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of hourly counts per indicator kind, to set thresholds."""
    from iocpulse.operators.approx import approx_count_percentiles as run
    return run(_counts(spark, folder))


def indicator_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of indicators mentioned in the same post."""
    from iocpulse.operators.clusters import indicator_clusters as run
    return run(_mentions(spark, folder))


def indicator_verdict_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-fitted maliciousness score for every mentioned token."""
    from iocpulse.operators.scoring import score_tokens, token_features, verdict_labels
    feats = token_features(_mentions(spark, folder))
    labels = verdict_labels(V.latest_verdicts(S.indicator_verdicts(spark, folder)))
    return score_tokens(feats, labels)


def hourly_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour forecast per token over the stored history with this run's counts upserted."""
    from iocpulse.operators.forecast import hourly_count_forecast as run
    merged = C.upsert_counts(C.latest_stored_counts(S.stored_counts(spark, folder)), _counts(spark, folder))
    return run(write_table(merged, scratch_folder(spark, "merged_counts")))


# ---------------------------------------------------------------- operations reports

def arrival_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay per day, to size the stream's watermark delay."""
    def posts(df: DataFrame) -> DataFrame:
        return PO.classify_lines(df).where(F.col("reason").isNull()).select("line_id", "ts", "landed_at")

    return R.arrival_delay_percentiles(S.distinct_by_line(_landed(spark, folder), posts))


def alert_backtest_job(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Alerts of the archive under many trend and cooldown settings, and how analysts judged them."""
    counts = write_table(_counts(spark, folder), scratch_folder(spark, "counts"))
    return alert_backtest(counts, V.latest_verdicts(S.indicator_verdicts(spark, folder)), **settings)


def reviewed_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive run with alerts that leave out indicators judged benign by then; appended to an outbox."""
    run = ArchiveRun(spark, scratch_folder(spark, "archive"))
    rising = V.verdicts_at(TR.rising_trends(run.trends(_landed(spark, folder))), S.indicator_verdicts(spark, folder))
    rising = write_table(rising.where("verdict is distinct from 'benign'"), run.path("reviewed"))
    alerts = TR.alert_messages(TR.trend_alerts(rising, DEFAULTS.alert_cooldown_hours), DEFAULTS.alert_lead_in)
    append_outbox(spark, alerts, run.path("outbox"))
    return rising.join(alerts, ["token", "window_end"]).select("token", "window_end", "verdict", "message")


# ---------------------------------------------------------------- who stands behind mentions

def _post_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every post parsed once to line_id, post_id, user_id, ts and its indicators, as a written table."""
    def narrow(df: DataFrame) -> DataFrame:
        found = F.filter(I.lowered_tokens(F.col("text")), I.is_mention)
        return PO.posts_of(df).select("line_id", "post_id", "user_id", "ts", found.alias("tokens"))

    return write_table(S.distinct_by_line(_landed(spark, folder), narrow), scratch_folder(spark, "post_mentions"))


def indicator_bursts(spark: SparkSession, folder: str, gap_hours: int = 24) -> DataFrame:
    """Bursts of each indicator's mentions, separated by a day of silence."""
    accounts = write_table(O.hourly_accounts(_mentions(spark, folder)), scratch_folder(spark, "hourly_accounts"))
    return O.indicator_bursts(accounts, gap_hours)


def alert_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and redeliveries behind the rising hour of each alert."""
    posts = _post_mentions(spark, folder)
    mentions = posts.select("line_id", "post_id", "user_id", "ts", F.explode("tokens").alias("token"))
    counts = C.token_counts(mentions.withColumns({"pos": F.lit(0), "cnt": F.lit(1)}), dedup=False)
    alerts = TR.trend_alerts(TR.rising_trends(TR.counts_with_trends(counts)), DEFAULTS.alert_cooldown_hours)
    return O.alert_sources(alerts, mentions, posts)


def coordinated_accounts(spark: SparkSession, folder: str, gap_minutes: int = 5, least: int = 3) -> DataFrame:
    """Pairs of accounts that keep mentioning the same indicators within minutes of each other."""
    times = write_table(O.account_times(_mentions(spark, folder), gap_minutes), scratch_folder(spark, "account_times"))
    return O.coordinated_accounts(times, gap_minutes, least)


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that mentioned malicious indicators before any followed account."""
    return O.follow_suggestions(_mentions(spark, folder), FD.follow_ids(_follows(spark, folder)),
                                V.latest_verdicts(S.indicator_verdicts(spark, folder)))


def term_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each tracked term brings to the feed."""
    return FD.term_yield(_posts(spark, folder), _follows(spark, folder), _terms(spark, folder), DEFAULTS.languages)


def recovered_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators that posts defang or wrap in punctuation, with the mentions each would gain."""
    def cleaned(df: DataFrame) -> DataFrame:
        return O.cleaned_mentions(T.tokenize_posts(PO.posts_of(df)))

    return O.recovered_indicators(S.distinct_by_line(_landed(spark, folder), cleaned, keys=("line_id", "pos")))


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each alerted indicator's first mention to its first alert."""
    return R.alert_latency(_mentions(spark, folder), _alerts(spark, folder))
