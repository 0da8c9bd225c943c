"""The live run: restarts, lines delivered again, quarantine, and all outputs of one run."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from iocpulse.operators.trends import counts_with_trends, rising_trends, trend_alerts
from iocpulse.streaming import jobs as J
from iocpulse.streaming.live import LiveRun
from iocpulse.streaming.source import LANDING_SCHEMA, write_end_of_input

HASH, LINK = "a" * 64, "github.com/a/b"


def post(hour, minute, text, user=1, lang="en", day=4):
    at = dt.datetime(2024, 3, day, hour, minute).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return '{"created_at":"%s","text":"%s","lang":"%s","user":{"id":%d}}' % (at, text, lang, user)


def deliver(spark, folder, rows, schema, order):
    """Adds one file, dated after those delivered before it."""
    part = f"{folder}/part={order}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    for name in os.listdir(part):
        os.utime(f"{part}/{name}", (1_700_000_000 + order,) * 2)


def test_a_line_delivered_again_in_a_later_file_counts_once(spark, scratch):
    own = spark.newSession()
    at = lambda hour: dt.datetime(2024, 3, 4, hour, tzinfo=dt.timezone.utc)
    first = (1, at(1), None, post(0, 10, HASH))
    files = [[first, (2, at(1), None, "<html>")], [(1, at(2), None, first[3]), (3, at(2), None, post(1, 50, HASH)), (2, at(2), None, "<html>")]]
    for n, lines in enumerate(files):
        deliver(spark, f"{scratch}/landing", lines, LANDING_SCHEMA, n)
        if n == 1:
            write_end_of_input(spark, f"{scratch}/landing/end")
        J.stream_mentions(own, f"{scratch}/landing", f"{scratch}/mentions", f"{scratch}/ck/m", quarantine=f"{scratch}/quarantine")
        counts = J.stream_counts(own, f"{scratch}/mentions", f"{scratch}/counts", f"{scratch}/ck/c")
    assert {(r.token, r.window_start.hour, r.cnt) for r in counts.collect()} == {(HASH, 0, 1), (HASH, 1, 1)}
    assert [(r.line_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [(2, "not_json")]


def test_streams_remember_only_the_lines_they_keep(spark, scratch):
    own = spark.newSession()
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    for n in range(2):  # The same three lines are delivered twice.
        deliver(spark, f"{scratch}/landing", [(1, at, None, post(0, 10, HASH)), (2, at, None, "<html>"), (3, at, None, post(0, 20, LINK))],
                LANDING_SCHEMA, n)
        rejected = J.stream_rejected_lines(own, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    assert [(r.line_id, r.reason) for r in rejected.collect()] == [(2, "not_json")]
    assert own.read.format("statestore").load(f"{scratch}/ck").count() == 1


@pytest.fixture(scope="module")
def feed(spark):
    follows = spark.createDataFrame([(1, "one", dt.datetime(2024, 1, 1))], "user_id bigint, screen_name string, followed_at timestamp")
    terms = spark.createDataFrame([(1, "Zero Day")], "term_id bigint, term string")
    return follows, terms


# One list is one micro-batch.  The last two close all windows.
BATCHES = [
    [post(0, 10, f"{HASH} {HASH}"), post(0, 20, HASH, user=2), post(0, 20, f"a zero {LINK} day", user=2), None, "plain"],
    [post(1, 5, "no indicator"), post(0, 30, HASH)],
    [post(0, 40, HASH), post(2, 0, f"{HASH} late", lang="de"), post(2, 1, HASH), '{"errors":1}'],
    [post(0, 50, HASH), post(3, 30, HASH), post(3, 30, HASH)],
    [post(0, 0, "end", day=20)],
    [post(0, 0, "end", day=20)],
]


def test_a_backlog_gives_the_rows_of_one_landed_hour_a_micro_batch(spark, scratch, feed):
    own = spark.newSession()
    run = LiveRun(own, f"{scratch}/run", *feed, outbox=True)
    schema = "value string, landed_at timestamp"
    source = own.readStream.schema(schema).option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
    for n, values in enumerate(BATCHES):
        at = dt.datetime(2024, 3, 5, n, 30, tzinfo=dt.timezone.utc)
        deliver(spark, f"{scratch}/in", [(v, at) for v in values], schema, n)
        if n >= 3:  # The first four hours are one micro-batch.
            for query in run.start(source.parquet(f"{scratch}/in"), availableNow=True):
                assert query.exception() is None
    found = {(r.token, r.window_start.hour, r.cnt, r.first_ts.minute) for r in run.trends().collect()}
    assert found == {(HASH, 0, 4, 10), (LINK, 0, 1, 20), (HASH, 2, 1, 1), (HASH, 3, 2, 30)}
    assert sorted(r.reason for r in spark.read.parquet(run.path("quarantine")).collect()) == ["api_error", "not_json", "not_json"]
    with pytest.raises(ValueError):
        run.start(source.parquet(f"{scratch}/in").select("value"), availableNow=True)


def test_a_service_keeps_running_until_it_is_stopped(spark, scratch):
    own = spark.newSession()
    run = LiveRun(own, f"{scratch}/run")
    deliver(spark, f"{scratch}/in", [(post(0, 10, HASH),)], "value string", 0)
    queries = run.start(own.readStream.schema("value string").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
                        .parquet(f"{scratch}/in"), processingTime="0 seconds")
    for query in queries[:2]:
        query.processAllAvailable()
    assert all(query.isActive for query in queries)
    for query in queries:
        query.stop()


def test_a_run_takes_over_from_an_earlier_one(spark, scratch):
    own = spark.newSession()
    at = lambda hour: dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    row = lambda token, hour, n: (token, at(hour), at(hour + 1), n, at(hour))
    # From hour 10 on.  "a" has seven earlier counts, "b" an alert only, "c" nothing; "d" does not return.
    earlier = [row("a", h, n) for h, n in enumerate((90, 90, 4, 4, 4, 4, 4))] + [row("d", 1, 1), row("c", 12, 50)]
    stored = spark.createDataFrame([(*r, at(0)) for r in earlier] + [(*row("a", 6, 99), at(-1))], f"{J.COUNTS_SCHEMA}, written_at timestamp")
    sent = spark.createDataFrame([("b", at(9), "sent"), ("a", at(-20), "sent"), ("c", at(11), "after")], "token string, window_end timestamp, message string")
    new = [[row("a", 9, 500), row("a", 10, 4), row("b", 10, 1), row("c", 10, 1)],
           [row("a", 11, 9), row("a", 12, 10), row("b", 33, 9), row("c", 12, 9), row("a", 40, 99)]]
    for n, counts in enumerate(new):
        deliver(spark, f"{scratch}/counts", counts, J.COUNTS_SCHEMA, n)
        # The restart is given no earlier state, since it must not need any.
        J.take_over(own, f"{scratch}/counts", f"{scratch}/out", f"{scratch}/ck", *(x.limit(0) if n else x for x in (stored, sent)), at(10))
    found = spark.read.parquet(f"{scratch}/out/trends").drop("batch_id")
    before = [r for r in earlier if r[1] < at(10)]
    taken = spark.createDataFrame(before + [r for part in new for r in part if r[1] >= at(10)], J.COUNTS_SCHEMA)
    want = counts_with_trends(taken).where(f"window_start >= timestamp_seconds({at(10).timestamp()})").checkpoint()
    assert set(map(tuple, found.drop("is_alert").collect())) == set(map(tuple, want.collect()))
    alerts = {tuple(r) for r in trend_alerts(rising_trends(want), 24, prior=sent.where("message = 'sent'")).collect()}
    assert {(r.token, r.window_end) for r in found.where("is_alert").collect()} == alerts and len(alerts) == 4
    outbox = spark.read.parquet(f"{scratch}/out/outbox").collect()
    assert len(outbox) == 6 and {(r.token, r.window_end.hour) for r in outbox if r.message == "sent"} == {("b", 9), ("a", 4)}


def test_trend_state_of_many_tokens(spark, scratch):
    own = spark.newSession()
    hours = [(0, 1), (2, 3)]  # Two deliveries of two hours each.
    for n, part in enumerate(hours):
        counts = own.range(20_000).select(F.concat(F.lit("/tmp/"), "id").alias("token"), F.explode(F.array(*map(F.lit, part))).alias("hour"))
        at = lambda hour: F.timestamp_seconds(F.lit(1_709_510_400) + hour * 3600)
        counts.select("token", at(F.col("hour")).alias("window_start"), at(F.col("hour") + 1).alias("window_end"),
                      (F.col("hour") + 1).cast("bigint").alias("cnt"), at(F.col("hour")).alias("first_ts")).write.mode("append").parquet(f"{scratch}/counts")
        began = time.monotonic()
        J.stream_trends(own, f"{scratch}/counts", f"{scratch}/out", f"{scratch}/ck", slide=2, alert_ttl_ms=3_600_000)
        assert time.monotonic() - began < 60
    found = spark.read.parquet(f"{scratch}/out/trends")
    # Every second count is labelled; the second alert is held back, as the first was written within the hour.
    assert {tuple(r) for r in found.groupBy("cnt", "state", "is_alert").count().collect()} == {
        (2, "INCREASING", True, 20_000), (4, "INCREASING", False, 20_000)}
