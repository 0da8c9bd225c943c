"""Reports against brute-force versions on whole small tables."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from conftest import scale_folder

import model
from iocpulse import entrypoints as E

SCALES = ["sf0.001", "odd"]


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(v, "tzinfo", None) else v


@pytest.fixture(scope="module", params=SCALES)
def mentions(request, data_dir):
    folder = scale_folder(data_dir, request.param)
    t = pq.read_table(f"{folder}/post_lines.parquet", columns=["line_id", "value"]).to_pylist()
    posts, _ = model.posts_of([(r["line_id"], r["value"]) for r in t])
    return folder, posts, model.mentions(posts)


def test_clusters_are_connected_components(spark, mentions):
    folder, _, rows = mentions
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_post = collections.defaultdict(set)
    for line_id, _, tok, _ in rows:
        parent.setdefault(tok, tok)
        by_post[line_id].add(tok)
    for toks in by_post.values():
        toks = sorted(toks)
        for t in toks[1:]:
            a, b = find(toks[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for t in parent:
        comp[find(t)].append(t)
    want = {t: (min(ts), len(ts)) for ts in comp.values() for t in ts}
    got = {r.token: (r.cluster, r.size) for r in E.indicator_clusters(spark, folder).collect()}
    assert got == want

def _day(ts):
    return ts.date()


def test_daily_top_and_catalog(spark, mentions):
    folder, posts, rows = mentions
    per = collections.Counter((_day(ts), tok) for _, _, tok, ts in rows)
    days = collections.defaultdict(list)
    for (d, tok), n in per.items():
        days[d].append((-n, tok))
    want = sorted((d, i + 1, tok, -n) for d, xs in days.items() for i, (n, tok) in enumerate(sorted(xs)[:10]))
    got = sorted((r.day, r.rank, r.token, r.mentions) for r in E.daily_top_indicators(spark, folder).collect())
    assert got == want
    cat = {r.token: r for r in E.indicator_catalog(spark, folder).collect()}
    for tok in {t for _, _, t, _ in rows}:
        mine = [(l, ts) for l, _, t, ts in rows if t == tok]
        r = cat[tok]
        assert r.mentions == len(mine)
        assert r.posts == len({l for l, _ in mine})
        assert r.hours == len({model.hour(ts) for _, ts in mine})
        assert r.authors == len({posts[l]["user_id"] for l, _ in mine if posts[l]["user_id"] is not None})


def test_approx_reports_within_bounds(spark, mentions):
    folder, _, rows = mentions
    per_day = collections.defaultdict(collections.Counter)
    for _, _, tok, ts in rows:
        per_day[_day(ts)][tok] += 1
    got = {r.day: r for r in E.approx_distinct_indicators(spark, folder).collect()}
    assert set(got) == set(per_day)
    for d, c in per_day.items():
        assert got[d].mentions == sum(c.values())
        exact = len(c)
        if exact < 100:
            assert got[d].distinct_tokens == exact
        else:
            assert abs(got[d].distinct_tokens - exact) <= 0.05 * exact
    heavy = {(r.day, r.token): r.est_share for r in E.approx_heavy_indicators(spark, folder).collect()}
    for d, c in per_day.items():
        n = sum(c.values())
        for tok, k in c.items():
            share = k / n
            if share >= 0.01:
                assert (d, tok) in heavy
            if share < 0.005:
                assert (d, tok) not in heavy
            if (d, tok) in heavy:
                assert abs(heavy[(d, tok)] - share) <= 0.0025


def test_count_percentiles_within_rank_error(spark, mentions):
    folder, _, rows = mentions
    counts = model.counts(rows)
    by_kind = collections.defaultdict(list)
    for (tok, _), (c, _) in counts.items():
        for k, hit in model.kinds(tok).items():
            if hit:
                by_kind[k].append(c)
    got = {r.kind: r for r in E.approx_count_percentiles(spark, folder).collect()}
    assert set(got) == set(by_kind)
    for k, xs in by_kind.items():
        xs.sort()
        n = len(xs)
        assert got[k].n == n
        for p, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(p * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_arrival_delay_percentiles(spark, mentions, data_dir):
    folder, posts, _ = mentions
    t = pq.read_table(f"{folder}/post_lines.parquet", columns=["line_id", "landed_at"]).to_pylist()
    landed = {r["line_id"]: _utc(r["landed_at"]) for r in t}
    per_day = collections.defaultdict(list)
    for k, p in posts.items():
        per_day[landed[k].date()].append((landed[k] - p["ts"]).total_seconds())
    got = {r.day: r for r in E.arrival_delay_percentiles(spark, folder).collect()}
    assert set(got) == set(per_day)
    for d, xs in per_day.items():
        xs.sort()
        n = len(xs)
        r = got[d]
        assert r.posts == n and abs(r.max_s - xs[-1]) < 1e-6
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = math.ceil(p * n)
            lo = sum(1 for x in xs if x < v - 1e-6) + 1
            hi = sum(1 for x in xs if x <= v + 1e-6)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_alert_latency(spark, mentions):
    folder, _, rows = mentions
    counts = model.counts(rows)
    states = model.trends(counts)
    rising = collections.defaultdict(list)
    for (t, ws), s in states.items():
        if s == "INCREASING":
            rising[t].append(ws + dt.timedelta(hours=1))
    first_seen = {}
    for _, _, tok, ts in rows:
        first_seen[tok] = min(ts, first_seen.get(tok, ts))
    want = {}
    for tok, xs in rising.items():
        alerts = model.cooldown(sorted(xs))
        want[tok] = (first_seen[tok], alerts[0], len(alerts))
    got = {r.token: (_utc(r.first_seen), _utc(r.first_alert), r.alerts) for r in E.alert_latency(spark, folder).collect()}
    assert got == want


def test_kind_daily_trends(spark, mentions):
    folder, _, rows = mentions
    counts = model.counts(rows)
    states = model.trends(counts)
    per = collections.defaultdict(lambda: [0, set(), 0])
    for (tok, ws), state in states.items():
        for kind, hit in model.kinds(tok).items():
            if hit:
                acc = per[(ws.date(), kind, state)]
                acc[0] += 1
                acc[1].add(tok)
                acc[2] += counts[(tok, ws)][0]
    want = {k: (n, len(toks), m) for k, (n, toks, m) in per.items()}
    assert want
    got = {(r.day, r.kind, r.state): (r.trends, r.tokens, r.mentions)
           for r in E.kind_daily_trends(spark, folder).collect()}
    assert got == want
