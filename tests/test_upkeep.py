"""Runs that keep stored counts up to date: daily updates, repairs, text archives, and the alert backtest."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import scale_folder

import model
from iocpulse import entrypoints as E
from iocpulse.operators.backtest import alert_backtest
from iocpulse.operators.counts import index_documents
from iocpulse.plans.daily import catch_up, counts_table, daily_update
from iocpulse.sinks.runs import RunTable
from iocpulse.sources.tables import text_lines
from iocpulse.streaming.source import LANDING_SCHEMA

HASH, LINK = "a" * 64, "github.com/a/b"
DAY = dt.date(2024, 3, 4)


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(v, "tzinfo", None) else v


def rows(df, *columns):
    return sorted(tuple(_utc(r[c]) for c in columns or df.columns) for r in df.collect())


def post(day, hour, text):
    return '{"created_at":"%s","text":"%s"}' % (dt.datetime(2024, 3, day, hour, 5).strftime("%a %b %d %H:%M:%S +0000 %Y"), text)


def landed(spark, lines):
    """(line_id, landed day of March 2024, value) as landed lines."""
    return spark.createDataFrame([(i, dt.datetime(2024, 3, d, 12, tzinfo=dt.timezone.utc), None, v) for i, d, v in lines], LANDING_SCHEMA)


# ---------------------------------------------------------------- daily runs

def test_daily_runs_add_up_to_the_archive(spark, data_dir, scratch):
    folder = scale_folder(data_dir, "sf0.001")
    lines = {r["line_id"]: r for r in pq.read_table(f"{folder}/post_lines.parquet").to_pylist() if r["landed_at"].day < 10}
    posts, _ = model.posts_of([(i, r["value"]) for i, r in lines.items()])
    days = defaultdict(set)
    for i, _, token, ts in model.mentions(posts):
        days[token, model.hour(ts)].add(_utc(lines[i]["landed_at"]).date())
    counts = model.counts(model.mentions(posts))
    states = model.trends(counts)
    want = sorted((t, ws, n, first, states[t, ws], len(days[t, ws])) for (t, ws), (n, first) in counts.items())
    log = spark.read.parquet(f"{folder}/post_lines.parquet").where("landed_at < '2024-03-10'")
    catch_up(spark, scratch, log.where("landed_at < '2024-03-07'"))
    found = catch_up(spark, scratch, log)
    assert rows(found, "token", "window_start", "cnt", "first_ts", "state", "runs") == want


def test_a_late_mention_relabels_later_counts_and_repeats_change_nothing(spark, scratch):
    lines = landed(spark, [
        (1, 4, post(4, 1, HASH)), (2, 4, post(4, 3, HASH)), (3, 4, post(4, 3, LINK)), (3, 4, post(4, 3, LINK)), (4, 4, "no json"),
        (5, 5, post(4, 1, f"{HASH} {HASH}")), (6, 5, post(5, 2, HASH))])
    first = rows(daily_update(spark, scratch, lines, DAY), "token", "window_start", "cnt", "state", "runs")
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    assert first == [(HASH, at(4, 1), 1, "INCREASING", 1), (HASH, at(4, 3), 1, "NO_CHANGE", 1), (LINK, at(4, 3), 1, "INCREASING", 1)]
    want = [(HASH, at(4, 1), 3, "INCREASING", 2), (HASH, at(4, 3), 1, "DECREASING", 1), (HASH, at(5, 2), 1, "DECREASING", 1), first[2]]
    for _ in range(2):
        assert rows(daily_update(spark, scratch, lines, DAY + dt.timedelta(1)), "token", "window_start", "cnt", "state", "runs") == want
    changed = spark.read.parquet(f"{scratch}/counts/kind=changes/run=2024-03-05")
    assert changed.where(f"token = '{LINK}'").count() == 0
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["not_json"]
    # An interrupted run leaves no completion mark; the table stays as it was before, until the run is repeated.
    os.remove(f"{scratch}/counts/kind=changes/run=2024-03-05/_SUCCESS")
    assert rows(counts_table(spark, f"{scratch}/counts").read(), "token", "window_start", "cnt", "state", "runs") == first
    assert rows(daily_update(spark, scratch, lines, DAY + dt.timedelta(1)), "token", "window_start", "cnt", "state", "runs") == want
    with pytest.raises(ValueError):
        daily_update(spark, scratch, lines, DAY)


def test_merged_runs_read_like_single_ones(spark, scratch):
    table = RunTable(spark, f"{scratch}/t", ("k",), "k int, v string", merge_after=2)
    assert table.read().count() == 0
    want = {}
    for n, run in enumerate("abcdefg"):
        new = {n: run, n // 2: run}
        want |= new
        frame = spark.createDataFrame(list(new.items()), "k int, v string")
        assert dict(map(tuple, table.write(frame, run).collect())) == want
        assert len(table._folders(None)) <= 3
    assert dict(map(tuple, table.write(frame, "g").collect())) == want
    assert "g" not in dict(map(tuple, table.read(before="g").collect())).values()


# ---------------------------------------------------------------- repair


# ---------------------------------------------------------------- deleted posts


# ---------------------------------------------------------------- text archive


# ---------------------------------------------------------------- backtest

def test_backtest_equals_one_run_per_setting(spark, data_dir):
    folder = scale_folder(data_dir, "sf0.001")
    counts = E.token_counts(spark, folder).checkpoint()
    known = model_counts = {(r.token, _utc(r.window_start)): (r.cnt, _utc(r.first_ts)) for r in counts.collect()}
    tokens = sorted({t for t, _ in known})
    verdict = {t: ("malicious", "benign", "unknown")[i % 3] for i, t in enumerate(tokens) if i % 4}
    judged = spark.createDataFrame(list(verdict.items()), "token string, verdict string")
    want = set()
    for size in (1, 3, 5):
        for percent in (1, 50):
            rising = defaultdict(list)
            for (t, ws), state in sorted(model.trends(model_counts, size, percent / 100).items()):
                if state == "INCREASING":
                    rising[t].append(ws)
            for hours in (6, 24):
                alerts = Counter()
                for t, times in rising.items():
                    n = len(model.cooldown(times, hours))
                    alerts["all"] += n
                    alerts[verdict.get(t)] += n
                want.add((size, percent, hours, alerts["all"], alerts["malicious"], alerts["benign"]))
    found = alert_backtest(counts, judged, sizes=[5, 3, 1, 5], tolerances=[50, 1], cooldowns=[24, 6, 6]).collect()
    assert {tuple(r) for r in found} == want and len(found) == 12
    none = alert_backtest(counts.limit(0), judged).collect()
    assert len(none) == 27 and not any(r.alerts or r.malicious or r.benign for r in none)
