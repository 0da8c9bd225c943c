"""Whole jobs against the model, and sink behaviour."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from conftest import scale_folder

import model
from iocpulse import entrypoints as E
from iocpulse.sinks.tables import append_outbox


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(v, "tzinfo", None) else v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = scale_folder(data_dir, request.param)
    t = pq.read_table(f"{folder}/post_lines.parquet", columns=["line_id", "landed_at", "value"]).to_pylist()
    posts, rejects = model.posts_of([(r["line_id"], r["value"]) for r in t])
    landed = {r["line_id"]: _utc(r["landed_at"]) for r in t}
    return folder, posts, rejects, landed, model.counts(model.mentions(posts))


def _table(folder, name):
    return [{k: _utc(v) for k, v in r.items()} for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]


def _current_stored(folder):
    best = {}
    for r in _table(folder, "stored_counts"):
        k = (r["token"], r["window_start"])
        key = (r["written_at"], r["cnt"], -r["first_ts"].timestamp())
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: (v[1]["cnt"], v[1]["first_ts"]) for k, v in best.items()}


def test_resume_trend_job(spark, case):
    folder, _, _, _, counts = case
    merged = dict(_current_stored(folder))
    merged.update(counts)
    states = model.trends(merged)
    stored = _current_stored(folder)
    want = sorted((t, ws, c, f, states[(t, ws)], (t, ws) in stored) for (t, ws), (c, f) in counts.items())
    got = sorted((r.token, _utc(r.window_start), r.cnt, _utc(r.first_ts), r.state, r.replaced)
                 for r in E.resume_trend_job(spark, folder).collect())
    assert got == want


def test_resume_alert_job(spark, case):
    folder, _, _, _, counts = case
    states = model.trends(counts)
    rising = collections.defaultdict(list)
    for (t, ws), s in states.items():
        if s == "INCREASING":
            rising[t].append(ws + dt.timedelta(hours=1))
    prior = collections.defaultdict(set)
    for r in _table(folder, "sent_alerts"):
        prior[r["token"]].add(r["window_end"])
    want = sorted((t, x) for t in rising for x in model.cooldown(sorted(rising[t]), 24, prior=prior.get(t, ())))
    got = sorted((r.token, _utc(r.window_end)) for r in E.resume_alert_job(spark, folder).collect())
    assert got == want



def test_select_feed(spark, case):
    folder, posts, _, _, _ = case
    follows = {r["user_id"] for r in _table(folder, "followed_accounts") if r["user_id"] is not None}
    term_lists = set()
    for r in _table(folder, "tracked_terms"):
        ws = tuple(w.lower() for w in re.split(r"[\W]+", r["term"] or "") if w)
        if ws:
            term_lists.add(ws)
    want = {}
    for k, p in posts.items():
        pw = {w.lower() for w in re.split(r"[\W]+", p["text"] or "") if w}
        followed = any(p[c] in follows for c in ("user_id", "reply_to_user_id", "reposted_user_id") if p[c] is not None)
        term = any(all(w in pw for w in t) for t in term_lists)
        if p["lang"] == "en" and (followed or term):
            want[k] = (followed, term)
    got = {r.line_id: (r.followed, r.term_match) for r in E.select_feed(spark, folder).collect()}
    assert got == want


def test_reject_reasons_and_redeliveries(spark, case):
    folder, posts, rejects, landed, _ = case
    day_all = collections.Counter(v.date() for v in landed.values())
    per = collections.Counter((landed[k].date(), r) for k, r in rejects.items())
    want = sorted((d, r, n, n / day_all[d]) for (d, r), n in per.items())
    got = sorted((r.day, r.reason, r.lines, r.share) for r in E.reject_reason_counts(spark, folder).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))
    by_post = collections.defaultdict(list)
    for k, p in posts.items():
        if p["post_id"] is not None:
            by_post[p["post_id"]].append(landed[k])
    want = sorted((pid, len(v), min(v), max(v)) for pid, v in by_post.items() if len(v) > 1)
    got = sorted((r.post_id, r.deliveries, _utc(r.first_landed), _utc(r.last_landed))
                 for r in E.redelivered_posts(spark, folder).collect())
    assert got == want


def test_outbox_is_idempotent(spark, scratch):
    t = dt.datetime(2024, 3, 4, 1)
    alerts = spark.createDataFrame([("a", t, "Rising indicator: a"), ("b", t, "Rising indicator: b")],
                                   "token string, window_end timestamp, message string")
    out = f"{scratch}/outbox"
    append_outbox(spark, alerts.limit(1), out)
    append_outbox(spark, alerts, out)
    final = append_outbox(spark, alerts, out)
    assert sorted((r.token, r.message) for r in final.collect()) == [("a", "Rising indicator: a"), ("b", "Rising indicator: b")]


def test_lines_from_message_bus_shape(spark):
    from iocpulse.streaming.source import lines_from_source

    t = dt.datetime(2024, 3, 4, 1)
    bus = spark.createDataFrame([(bytearray(b'{"a":1}'), 3, 17, t)], "value binary, partition int, offset bigint, timestamp timestamp")
    r = lines_from_source(bus).first()
    assert (r.line_id, r.landed_at, r.value) == ((3 << 40) + 17, t, '{"a":1}')
    with pytest.raises(ValueError):
        lines_from_source(spark.createDataFrame([(1,)], "x int"))
