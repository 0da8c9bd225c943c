"""Spark jobs against the pure-Python model, over whole test tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from conftest import scale_folder

import model
from iocpulse import entrypoints as E

SCALES = ["sf0.001", "odd"]


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = scale_folder(data_dir, request.param)
    t = pq.read_table(f"{folder}/post_lines.parquet", columns=["line_id", "value"]).to_pylist()
    posts, rejects = model.posts_of([(r["line_id"], r["value"]) for r in t])
    mentions = model.mentions(posts)
    counts = model.counts(mentions)
    return folder, posts, rejects, mentions, counts


def test_posts_and_rejects(spark, case):
    folder, posts, rejects, _, _ = case
    got = {r.line_id: r for r in E.parse_posts(spark, folder).collect()}
    assert set(got) == set(posts)
    for k, p in posts.items():
        g = got[k]
        assert _utc(g.ts) == p["ts"], k
        assert g.text == p["text"], k
        assert (g.post_id, g.user_id, g.reply_to_user_id, g.reposted_user_id, g.lang) == (
            p["post_id"], p["user_id"], p["reply_to_user_id"], p["reposted_user_id"], p["lang"]), k
    rej = {r.line_id: r.reason for r in E.rejected_lines(spark, folder).collect()}
    assert rej == rejects


def test_mentions(spark, case):
    folder, _, _, mentions, _ = case
    got = sorted((r.line_id, r.pos, r.token, _utc(r.ts)) for r in E.extract_indicators(spark, folder).collect())
    assert got == sorted(mentions)


def test_counts_and_trends(spark, case):
    folder, _, _, _, counts = case
    got = {(r.token, _utc(r.window_start)): (r.cnt, _utc(r.first_ts), r.state)
           for r in E.archive_trend_job(spark, folder).collect()}
    states = model.trends(counts)
    assert set(got) == set(counts)
    for k, (c, f) in counts.items():
        assert got[k] == (c, f, states[k]), k


def test_alerts(spark, case):
    folder, _, _, _, counts = case
    states = model.trends(counts)
    rising = {}
    for (t, ws), s in states.items():
        if s == "INCREASING":
            rising.setdefault(t, []).append(ws + dt.timedelta(hours=1))
    want = sorted((t, x) for t, xs in rising.items() for x in model.cooldown(sorted(xs)))
    got = sorted((r.token, _utc(r.window_end)) for r in E.archive_alert_job(spark, folder).collect())
    assert got == want
