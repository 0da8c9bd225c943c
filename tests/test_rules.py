"""Small built inputs for each rule, including odd rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from iocpulse.functions import indicators as I
from iocpulse.functions.trend import trend_state
from iocpulse.operators import counts as C
from iocpulse.operators import feed as FD
from iocpulse.operators import posts as PO
from iocpulse.operators import tokens as T
from iocpulse.operators import trends as TR
from iocpulse.streaming.processor import label


def _state(spark, total, entries, last, tol):
    df = spark.createDataFrame([(total, entries, last)], "total bigint, entries bigint, last_cnt bigint")
    return df.select(trend_state(F.col("total"), F.col("entries"), F.col("last_cnt"), tol)).first()[0]


@pytest.mark.parametrize("summary,tol,want", [
    ((6, 2, 3), 0.0001, "NO_CHANGE"),
    ((7, 2, 3), 0.143, "NO_CHANGE"),
    ((6, 2, 2), 0.0001, "DECREASING"),
    ((6, 2, 4), 0.0001, "INCREASING"),
    ((5, 1, 5), 0.01, "INCREASING"),
])
def test_trend_rule_cases(spark, summary, tol, want):
    assert _state(spark, *summary, tol) == want
    assert label(*summary, tol) == want


@pytest.mark.parametrize("cnts,want", [
    ([1, 1], "IN"),
    ([2, 4, 3, 1], "IIND"),
    ([9, 1, 1, 1, 1, 1], "IDDDDN"),
    ([99, 101], "II"),
    ([200, 203], "IN"),
    ([33, 34, 33], "IIN"),
])
def test_trend_sequences(spark, cnts, want):
    base = dt.datetime(2024, 3, 4)
    rows = [("t", base + dt.timedelta(days=7 * i), base + dt.timedelta(days=7 * i, hours=1), c, base)
            for i, c in enumerate(cnts)]
    counts = spark.createDataFrame(rows, "token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp")
    got = "".join(r.state[0] for r in TR.counts_with_trends(counts).orderBy("window_end").collect())
    assert got == want


def test_add_and_merge_summaries(spark):
    counts = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, h), c) for h, c in [(1, 3), (2, 3), (3, 5)]],
        "token string, window_end timestamp, cnt bigint")
    s = TR.trend_summaries(counts).first()
    assert (s.total, s.entries, s.last_cnt) == (11, 3, 5)
    newer = spark.createDataFrame([("tokenA", 4, 2, 3), ("n", 1, 1, 1)], "token string, total bigint, entries bigint, last_cnt bigint")
    older = spark.createDataFrame([("tokenA", 6, 2, 1), ("o", 2, 2, 1)], "token string, total bigint, entries bigint, last_cnt bigint")
    got = {r.token: (r.total, r.entries, r.last_cnt, r.source) for r in TR.merge_summaries(newer, older).collect()}
    assert got == {"tokenA": (10, 4, 3, "both"), "n": (1, 1, 1, "newer"), "o": (2, 2, 1, "older")}


@pytest.mark.parametrize("token,dropped", [("/r/something", True), ("/r/is/path", False), ("not/r/eddit", False),
                                           ("/r/name/", False)])
def test_forum_names(spark, token, dropped):
    df = spark.createDataFrame([(token,)], "token string")
    assert df.select(I.is_forum_name(F.col("token"))).first()[0] == dropped


KEPT = ["a" * 0 + "0" * 64, "https://github.com/a", "githubxcom/a", "notgithub.com/a", "(github.com/a),",
        "c:\\temp\\a.exe", "c://temp", "/etc/passwd", "/etc/", "/r/name/", "/r/is/path", "/a/\U0001F600",
        "/x/github.com/a"]
DROPPED = ["0" * 63, "0" * 32, "0" * 64 + ",", "github.com", "github[.]com/a", "https://t.co/abc", "c:/temp",
           "c:\\temp\\", "/passwd", "/my-dir/x", "/u/name", "not/r/eddit", "/etc/pa\u2028ss", "/r/name", "/a/b",
           "#github.com/a", "@github.com/a"]


@pytest.mark.parametrize("token", KEPT + DROPPED)
def test_mention_rule_matches_model(spark, token):
    df = spark.createDataFrame([(token,)], "token string")
    got = df.select(I.is_mention(F.col("token"))).first()[0]
    assert got == model.is_mention(token)
    assert got == (token in KEPT)


def test_tokenize_positions_and_delimiters(spark):
    # Made-up post texts for the test.
    posts = spark.createDataFrame(
        [(1, "  A\tb\u000bc\nD  \u00a0e \f"), (2, None), (3, ""), (4, " \t ")], "line_id bigint, text string")
    got = [(r.line_id, r.pos, r.token) for r in T.tokenize_posts(posts).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b\u000bc"), (1, 3, "d"), (1, 4, "\u00a0e")]


LINES = [
    (1, '{"created_at":"Mon Jan 01 10:00:00 +0000 2024","id":1,"text":"dropper writes /tmp/stage2","lang":"en","user":{"id":7}}'),
    (2, ' {"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"x"}'),
    (3, '{"created_at":"Mon Jan 01 10:00:00 +0000 2024","te'),
    (4, "{'created_at':'Mon Jan 01 10:00:00 +0000 2024','text':'x'}"),
    (5, '{"errors":null,"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"x"}'),
    (6, '{"errors":[],"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"x"}'),
    (7, '{"created_at":"Mon Jan 01 10:00:00 +0000 2024"}'),
    (8, '{"created_at":"Tue Jan 01 10:00:00 +0000 2024","text":"x"}'),
    (9, '{"created_at":"Mon JAN 01 10:00:00 +0000 2024","text":"x"}'),
    (10, '{"created_at":"Fri Feb 30 10:00:00 +0000 2024","text":"x"}'),
    (11, '{"created_at":"Mon Jan 01 24:00:00 +0000 2024","text":"x"}'),
    (12, '{"created_at":"Mon Jan 01 01:00:00 +0530 2024","text":null,"user":{"errors":1}}'),
    (13, '{"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":{"a":"github.com/x"},"id":"5","user":"u","lang":3}'),
    (14, '{"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"a"} {"second":1}'),
    (15, None),
    (16, ""),
    (17, '[{"created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"x"}]'),
    (18, '{"created_at":123,"text":"x"}'),
    (19, '{"created_at":null,"text":"x"}'),
]


def test_every_line_is_a_post_or_a_reject(spark):
    lines = spark.createDataFrame(LINES + [LINES[0]], "line_id bigint, value string")
    posts = {r.line_id: r for r in PO.parse_posts(lines).collect()}
    rejects = {r.line_id: r.reason for r in PO.rejected_lines(lines).collect()}
    assert set(posts) | set(rejects) == {i for i, _ in LINES}
    assert not set(posts) & set(rejects)
    for i, v in LINES:
        reason, post = model.classify(v)
        assert rejects.get(i) == reason, i
        if post:
            assert posts[i].text == post["text"] and posts[i].ts == post["ts"], i
    assert posts[12].ts == dt.datetime(2023, 12, 31, 19, 30) and posts[12].text is None
    assert posts[13].text == "" and posts[13].post_id is None and posts[13].lang is None


def _hours(*hs):
    base = dt.datetime(2024, 3, 4)
    return [base + dt.timedelta(hours=h) for h in hs]


@pytest.mark.parametrize("rising,want", [((0, 20, 30), (0, 30)), ((0, 23, 24, 47, 48), (0, 24, 48))])
def test_cooldown_cases(spark, rising, want):
    df = spark.createDataFrame([("t", x, 1) for x in _hours(*rising)], "token string, window_end timestamp, cnt bigint")
    got = sorted(r.window_end for r in TR.trend_alerts(df, 24).collect())
    assert got == _hours(*want)
    first = [r.window_end for r in TR.trend_alerts(df, None).collect()]
    assert first == _hours(rising[0])


def test_cooldown_with_prior_alerts(spark):
    rising = spark.createDataFrame([("t", x, 1) for x in _hours(5, 10, 30, 40)], "token string, window_end timestamp, cnt bigint")
    prior = spark.createDataFrame([("t", x) for x in _hours(0, 10)], "token string, window_end timestamp")
    got = sorted(r.window_end for r in TR.trend_alerts(rising, 24, prior=prior).collect())
    assert got == _hours(40) == model.cooldown(_hours(5, 10, 30, 40), 24, prior=_hours(0, 10))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=12),
       st.sampled_from([0.01, 0.0001, 0.143, 0.5]))
def test_trend_rule_property(spark, cnts, tol):
    base = dt.datetime(2024, 3, 4)
    rows = [("t", base + dt.timedelta(hours=i), base + dt.timedelta(hours=i + 1), c, base) for i, c in enumerate(cnts)]
    counts = spark.createDataFrame(rows, "token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp")
    got = [r.state for r in TR.counts_with_trends(counts, tolerance=tol).orderBy("window_end").collect()]
    cm = {("t", base + dt.timedelta(hours=i)): (c, base) for i, c in enumerate(cnts)}
    want = model.trends(cm, tol=tol)
    assert got == [want[("t", base + dt.timedelta(hours=i))] for i in range(len(cnts))]


@settings(max_examples=30, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=200), min_size=1, max_size=25), st.sampled_from([None, 1, 24, 48]))
def test_cooldown_property(spark, hours, cooldown):
    hs = sorted(hours)
    df = spark.createDataFrame([("t", x, 1) for x in _hours(*hs)], "token string, window_end timestamp, cnt bigint")
    got = sorted(r.window_end for r in TR.trend_alerts(df, cooldown).collect())
    assert got == model.cooldown(_hours(*hs), cooldown)


def test_follow_pages(spark):
    one = spark.createDataFrame([(i, dt.datetime(2024, 1, 1)) for i in (1, 2, 3)], "user_id bigint, followed_at timestamp")
    two = one.unionByName(spark.createDataFrame([(3, dt.datetime(2024, 1, 2)), (4, dt.datetime(2024, 1, 2))], "user_id bigint, followed_at timestamp"))
    empty = spark.createDataFrame([], "user_id bigint, followed_at timestamp")
    assert FD.follow_ids(one).count() == 3
    got = {r.user_id: (r.listed, r.first_followed) for r in FD.follow_ids(two).collect()}
    assert got == {1: (1, dt.datetime(2024, 1, 1)), 2: (1, dt.datetime(2024, 1, 1)), 3: (2, dt.datetime(2024, 1, 1)), 4: (1, dt.datetime(2024, 1, 2))}
    assert FD.follow_ids(empty).count() == 0


def test_feed_selection(spark):
    # Made-up posts, accounts and terms for the test.
    posts = spark.createDataFrame([
        (1, 10, None, None, "en", "New Ransomware sample"),
        (2, 11, 10, None, "en", "nothing here"),
        (3, 12, None, 10, "de", "ransomware"),
        (4, 13, None, None, "en", "cobalt-strike beacon seen"),
        (5, None, None, None, "en", None),
        (6, 14, None, None, "en", "strike cobalt ransomware"),
    ], "line_id bigint, user_id bigint, reply_to_user_id bigint, reposted_user_id bigint, lang string, text string")
    follows = spark.createDataFrame([(10,), (10,), (None,)], "user_id bigint")
    terms = spark.createDataFrame([(1, " RANSOMWARE "), (2, "ransomware"), (3, "cobalt strike"), (4, "  "), (5, None)],
                                  "term_id bigint, term string")
    tl = {tuple(r.words): r.term_ids for r in FD.term_list(terms).collect()}
    assert tl == {("ransomware",): [1, 2], ("cobalt", "strike"): [3]}
    assert sorted(r.line_id for r in FD.filter_terms(posts, terms).collect()) == [1, 3, 4, 6]
    assert sorted(r.line_id for r in FD.filter_followed(posts, follows).collect()) == [1, 2, 3]
    assert sorted(r.line_id for r in FD.filter_followed(posts, follows, ids=[13]).collect()) == [4]
    sel = {r.line_id: (r.followed, r.term_match) for r in FD.select_feed(posts, follows, terms).collect()}
    assert sel == {1: (True, True), 2: (True, False), 4: (False, True), 6: (False, True)}
    stream_form = {r.line_id: (r.followed, r.term_match) for r in FD.select_stream_feed(posts, follows, terms).collect()}
    assert stream_form == sel
    # Lists sharing a first word, a repeated word, and a list no post holds:
    # the in-row lookup and the word join agree.
    more = terms.unionByName(spark.createDataFrame(
        [(6, "cobalt beacon"), (7, "seen seen"), (8, "cobalt zeus")], "term_id bigint, term string"))
    lists = FD.term_list(more)
    in_row = {r.line_id: r.term_match for r in FD.term_flag(posts, lists).collect()}
    joined = {r.line_id: r.term_match for r in FD.term_flag(posts, lists, limit=0).collect()}
    assert in_row == joined == {1: True, 2: False, 3: True, 4: True, 5: False, 6: True}
    ids = follows.where(F.col("user_id").isNotNull())
    probed = {r.line_id: r.followed for r in FD.followed_flag(posts, ids).collect()}
    by_line = {r.line_id: r.followed for r in FD.followed_flag(posts, ids, limit=0).collect()}
    assert probed == by_line == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_upsert_is_idempotent_and_latest_rows(spark):
    t = dt.datetime(2024, 3, 4)
    h = dt.timedelta(hours=1)
    stored = spark.createDataFrame([
        ("a", t, t + h, 2, t, t + 2 * h), ("a", t, t + h, 2, t, t + 2 * h), ("a", t, t + h, 3, t, t + 3 * h),
        ("b", t, t + h, 1, t, t + 2 * h),
    ], "token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp, written_at timestamp")
    cur = {r.token: (r.cnt, r.versions) for r in C.latest_stored_counts(stored).collect()}
    assert cur == {"a": (3, 2), "b": (1, 1)}
    new = spark.createDataFrame([("b", t, t + h, 5, t), ("c", t, t + h, 1, t)],
                                "token string, window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp")
    once = C.upsert_counts(C.latest_stored_counts(stored), new)
    got = {r.token: (r.cnt, r.origin) for r in once.collect()}
    assert got == {"a": (3, "stored"), "b": (5, "replaced"), "c": (1, "new")}
    twice = C.upsert_counts(once, new)
    assert sorted((r.token, r.cnt) for r in twice.collect()) == sorted((r.token, r.cnt) for r in once.collect())


def test_spread_scan_only_spreads_scans_with_fewer_splits_than_slots(spark):
    from iocpulse.sources.tables import spread_scan

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    spread = spread_scan(narrow)
    assert spread.rdd.getNumPartitions() == slots
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    wide = spark.range(0, 1000, 1, slots * 2)
    assert spread_scan(wide) is wide


def test_terms_match_alike_in_rows_in_blocks_and_by_join(spark):
    from iocpulse.operators import feed

    terms = [f"word{i} tail{i % 7}" for i in range(40)] + ["solo", "solo solo", " ", None]
    texts = [f"Tail{i % 5}, word{i} and more" for i in range(50)] + ["so SOLO", "", None]
    t = spark.createDataFrame(list(enumerate(terms)), "term_id long, term string")
    p = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    want = {i for i in range(40) if i % 5 == i % 7} | {50}
    lists = feed.term_list(t)
    for flagged in (feed.term_flag(p, lists), feed.term_flag(p, lists, limit=5),
                    feed.stream_term_flag(p, t), feed.stream_term_flag(p, t, limit=15)):
        rows = flagged.select("line_id", "term_match").collect()
        assert len(rows) == len(texts) and {r.line_id for r in rows if r.term_match} == want
