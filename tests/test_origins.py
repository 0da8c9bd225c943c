"""Bursts, alert sources, follow suggestions, term yields, recovered indicators and reviewed alerts against plain Python."""

import datetime as dt
import re
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import scale_folder
from pyspark.sql import functions as F

import model
from iocpulse import entrypoints as E
from iocpulse.operators import origins as O
from iocpulse.operators.feed import filter_terms

HOUR = dt.timedelta(hours=1)


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(v, "tzinfo", None) else v


class Case:
    def __init__(self, folder):
        self.folder = folder
        self.posts, _ = model.posts_of([(r["line_id"], r["value"]) for r in self.table("post_lines")])
        self.mentions = model.mentions(self.posts)
        self.counts = model.counts(self.mentions)
        self.follows = {r["user_id"] for r in self.table("followed_accounts")} - {None}
        self.verdicts = defaultdict(list)
        for r in self.table("indicator_verdicts"):
            verdict = (r["verdict"] or "").strip().lower()
            if r["token"] is not None and verdict in ("malicious", "benign", "unknown"):
                token = re.sub(r"\Ahxxp", "http", r["token"].strip().lower()).replace("[.]", ".")
                self.verdicts[token].append((r["decided_at"], r["verdict_id"], verdict))

    def table(self, name):
        return [{k: _utc(v) for k, v in r.items()} for r in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()]

    def rising(self):
        out = defaultdict(list)
        for (t, ws), state in sorted(model.trends(self.counts).items()):
            if state == "INCREASING":
                out[t].append(ws + HOUR)
        return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    return Case(scale_folder(data_dir, request.param))


def found(df):
    rows = [tuple(_utc(v) for v in r) for r in df.collect()]
    assert len(set(map(str, rows))) == len(rows)
    return sorted(rows, key=str)


def test_indicator_bursts(spark, case):
    times = defaultdict(list)
    for line, _, t, ts in case.mentions:
        times[t].append((ts, line))
    want = []
    for t, rows in times.items():
        bursts = []
        for ts, line in sorted(rows):
            if not bursts or ts - bursts[-1][-1][0] >= 24 * HOUR:
                bursts.append([])
            bursts[-1].append((ts, line))
        for n, b in enumerate(bursts, 1):
            hours = Counter(model.hour(ts) for ts, _ in b)
            peak = min(hours, key=lambda h: (-hours[h], h))
            want.append((t, n, b[0][0], b[-1][0], len(b), len({case.posts[i]["user_id"] for _, i in b} - {None}), peak))
    assert found(E.indicator_bursts(spark, case.folder)) == sorted(want, key=str)


def test_alert_sources(spark, case):
    first = {}
    for i, p in case.posts.items():
        if p["post_id"] is not None:
            first[p["post_id"]] = min(i, first.get(p["post_id"], i))
    hours = defaultdict(list)
    for line, _, t, ts in case.mentions:
        hours[t, model.hour(ts)].append(line)
    want = []
    for t, times in case.rising().items():
        for end in model.cooldown(times):
            lines = hours[t, end - HOUR]
            users = Counter(case.posts[i]["user_id"] for i in lines if case.posts[i]["user_id"] is not None)
            again = sum(case.posts[i]["post_id"] is not None and first[case.posts[i]["post_id"]] < i for i in lines)
            want.append((t, end, len(lines), len(users), max(users.values(), default=0), again))
    assert found(E.alert_sources(spark, case.folder)) == sorted(want, key=str)


def test_follow_suggestions(spark, case):
    first, tokens = {}, defaultdict(set)
    for line, _, t, ts in case.mentions:
        user = case.posts[line]["user_id"]
        if user is not None:
            first[t, user] = min(ts, first.get((t, user), ts))
            tokens[user].add(t)
    known = {}
    for (t, user), ts in first.items():
        if user in case.follows:
            known[t] = min(ts, known.get(t, ts))
    bad = {t for t, v in case.verdicts.items() if max(v)[2] == "malicious"}
    want = []
    for user in tokens.keys() - case.follows:
        ahead = [t for t in tokens[user] & bad if t not in known or first[t, user] < known[t]]
        if ahead:
            want.append((user, len(ahead), sum(t not in known for t in ahead), len(tokens[user])))
    assert found(E.follow_suggestions(spark, case.folder)) == sorted(want, key=str) and want


@pytest.mark.parametrize("gap,least", [(5, 3), (600, 3), (600, 1)])
def test_coordinated_accounts(spark, case, gap, least):
    times = defaultdict(lambda: defaultdict(list))
    for line, _, t, ts in case.mentions:
        if case.posts[line]["user_id"] is not None:
            times[case.posts[line]["user_id"]][t].append(ts)
    pairs = Counter()
    by_token = defaultdict(list)
    for user, tokens in times.items():
        for t in tokens:
            by_token[t].append(user)
    for t, users in by_token.items():
        for a in users:
            pairs.update((a, b) for b in users if a < b and any(
                abs(x - y) <= gap * dt.timedelta(minutes=1) for x in times[a][t] for y in times[b][t]))
    want = [(a, b, n, len(times[a]), len(times[b])) for (a, b), n in pairs.items() if n >= least]
    assert found(E.coordinated_accounts(spark, case.folder, gap, least)) == sorted(want, key=str)


def test_accounts_meet_at_exactly_the_gap(spark):
    at = lambda s: dt.datetime(2024, 3, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    rows = [(t, u, at(s)) for t in "xyz" for u, s in ((1, 0), (1, 7), (2, 307), (3, 608), (3, -9999))] + [("x", None, at(0))]
    times = O.account_times(spark.createDataFrame(rows, "token string, user_id bigint, ts timestamp"))
    assert found(O.coordinated_accounts(times)) == [(1, 2, 3, 3, 3)]
    assert found(O.coordinated_accounts(times, least=4)) == []


def test_an_account_that_meets_thousands_of_others(spark):
    n = 20_000
    # Account 0 mentions every token, one an hour; each other account mentions three in a row at the same times.
    rows = spark.range(n).select("id", F.explode(F.array(*map(F.lit, (None, 1, 2, 3)))).alias("k")).select(
        F.concat(F.lit("/tmp/"), "id").alias("token"), F.coalesce((F.col("id") + F.col("k")) % n + 1, F.lit(0)).alias("user_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("ts"))
    began = time.monotonic()
    pairs = O.coordinated_accounts(O.account_times(rows)).groupBy("user_a", "tokens", "tokens_a", "tokens_b").count()
    assert found(pairs) == [(0, 3, n, 3, n)]
    assert time.monotonic() - began < 30


def test_term_yield(spark, case):
    split = lambda text: [w.lower() for w in re.split(r"[\W]+", text or "") if w]
    want = {tuple(w): [0, 0, 0] for w in (split(r["term"]) for r in case.table("tracked_terms")) if w}
    mentioning = {line for line, *_ in case.mentions}
    for i, p in case.posts.items():
        if p["lang"] == "en":
            have = set(split(p["text"]))
            hits = [t for t in want if set(t) <= have]
            followed = any(p[c] in case.follows for c in ("user_id", "reply_to_user_id", "reposted_user_id"))
            for t in hits:
                want[t][0] += 1
                want[t][1] += i in mentioning
                want[t][2] += len(hits) == 1 and not followed
    assert {tuple(r.words): list(r)[1:] for r in E.term_yield(spark, case.folder).collect()} == want


def test_recovered_indicators(spark, case):
    want = defaultdict(lambda: [0, 0, 0])
    for p in case.posts.values():
        for t in model.tokens(p["text"]):
            clean = t
            if not t.endswith("…"):
                clean = re.sub(r"\Ahxxp", "http", t.lstrip("([{<\"'").rstrip(")]}>\"',;:!?.")).replace("[.]", ".")
            if clean and model.is_mention(clean):
                want[clean][0 if clean == t else 1 if model.is_mention(t) else 2] += 1
    want = sorted(((t, *n) for t, n in want.items() if n[1] + n[2]), key=str)
    assert found(E.recovered_indicators(spark, case.folder)) == want and want


def test_reviewed_alerts(spark, case):
    want = []
    for t, times in case.rising().items():
        known = {end: max([v for v in case.verdicts[t] if v[0] <= end], default=(None,) * 3)[2] for end in times}
        for end in model.cooldown([x for x in times if known[x] != "benign"]):
            want.append((t, end, known[end], f"Rising indicator: {t}"))
    assert found(E.reviewed_alert_job(spark, case.folder)) == sorted(want, key=str)


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_split_once_to_find_terms(spark):
    posts = spark.createDataFrame([(1, "A zero-day"), (2, "day one"), (3, None)], "line_id bigint, text string")
    terms = spark.createDataFrame([(1, "Zero Day"), (2, "two")], "term_id bigint, term string")
    found = filter_terms(posts, terms)
    assert [r.line_id for r in found.collect()] == [1]
    assert _optimized(found).count("split(coalesce(text") == 1


def test_tokens_are_cleaned_once(spark):
    written = ["(github[.]com/a/b)", '"' + "a" * 64 + '"', "<c:\\xy>", "hxxps://github.com/a.", "word.", "/r/name,"]
    tokens = spark.createDataFrame([(n, 1, t) for n, t in enumerate(written)], "line_id bigint, pos int, token string")
    cleaned = O.cleaned_mentions(tokens)
    assert {r.token for r in cleaned.collect()} == {"github.com/a/b", "a" * 64, "c:\\xy", "https://github.com/a"}
    assert _optimized(cleaned).count("hxxp") == 1
