"""State that outlives a run: stored counts, the index folder, and what counts as a replay."""

import datetime as dt

import pytest

from iocpulse import entrypoints as E
from iocpulse.operators import posts as PO
from iocpulse.sinks.tables import read_version, replace_table
from iocpulse.streaming import jobs as J
from iocpulse.streaming.source import LANDING_SCHEMA, date_files, write_end_of_input
from conftest import scale_folder

HASH = "a" * 64


def message(minute, text, hour=0):
    return ('{"created_at":"Mon Mar 04 %02d:%02d:00 +0000 2024","text":"%s"}' % (hour, minute, text))


def landed(spark, lines):
    """(line_id, landed hour, value) as landed lines."""
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at + dt.timedelta(hours=h), None, v) for i, h, v in lines], LANDING_SCHEMA)


def test_an_object_with_a_repeated_key_is_a_post(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = landed(spark, [(1, 0, '{"text":"first","created_at":"Mon Mar 04 00:10:00 +0000 2024","text":"last"}'), (2, 0, '{"text":')])
    assert [(r.line_id, r.text) for r in PO.parse_posts(lines).collect()] == [(1, "last")]
    assert [r.line_id for r in PO.rejected_lines(lines).collect()] == [2]
    assert [r.line_id for r in PO.drop_api_errors(lines).collect()] == [1]
    assert [r.line_id for r in PO.post_times(lines).collect()] == [1]


def test_resuming_twice_leaves_the_counts_table_unchanged(spark, data_dir, scratch):
    folder, table = scale_folder(data_dir, "sf0.001"), f"{scratch}/counts"
    first = {tuple(r) for r in E.resume_trend_job(spark, folder, table).drop("replaced").collect()}
    before = {tuple(r) for r in read_version(spark, table).drop("origin").collect()}
    second = {tuple(r) for r in E.resume_trend_job(spark, folder, table).drop("replaced").collect()}
    assert {tuple(r) for r in read_version(spark, table).drop("origin").collect()} == before
    assert first == second and first


def test_a_failed_replacement_leaves_the_table_as_it_was(spark, scratch):
    table = f"{scratch}/t"
    replace_table(spark.range(3), table)
    with pytest.raises(Exception):
        replace_table(spark.range(5).selectExpr("id", "raise_error('stop') AS x"), table)
    assert read_version(spark, table).count() == 3
    assert replace_table(read_version(spark, table).where("id > 0"), table).count() == 2


def test_stream_counts_close_one_batch_after_the_watermark(spark, scratch):
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", "UTC")
    own.conf.set("spark.sql.shuffle.partitions", "1")
    hours = [[(1, 0, message(10, HASH)), (2, 0, message(1, "no indicator", hour=1))], [(3, 1, message(20, HASH))],
             [(4, 2, message(30, HASH))], [(5, 3, message(50, HASH, hour=1))]]
    for i, lines in enumerate(hours):  # the job stops and restarts after every landed hour
        folder = f"{scratch}/landing/{i}"
        landed(own, lines).selectExpr("*", "unix_timestamp(landed_at) AS hour").coalesce(1).write.partitionBy("hour").parquet(folder)
        date_files(own, folder)
        if i == len(hours) - 1:
            write_end_of_input(own, f"{scratch}/landing/end")
        J.stream_mentions(own, f"{scratch}/landing", f"{scratch}/mentions", f"{scratch}/ck1")
        J.stream_counts(own, f"{scratch}/mentions", f"{scratch}/counts", f"{scratch}/ck2")
    counts = own.read.parquet(f"{scratch}/counts").orderBy("window_start").collect()
    assert [r.cnt for r in counts] == [2, 1]


def test_stream_counts_do_not_depend_on_the_hours_in_a_micro_batch(spark, scratch):
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", "UTC")
    # The third hour comes in time for the window of hour 0, the fourth does not; hour 1 stays open until the end.
    lines = [(1, 0, message(10, HASH)), (2, 1, message(1, "no indicator", hour=1)), (3, 2, message(20, HASH)),
             (4, 3, message(30, HASH)), (5, 3, message(50, HASH, hour=1)), (6, 4, message(40, HASH))]
    landed(own, lines).selectExpr("*", "unix_timestamp(date_trunc('HOUR', landed_at)) AS hour").repartition("hour").write.partitionBy("hour").parquet(
        f"{scratch}/landing/lines")
    date_files(own, f"{scratch}/landing/lines")
    for marker in (None, 0, 1):
        if marker is not None:
            write_end_of_input(own, f"{scratch}/landing/end", (marker,))
        J.stream_mentions(own, f"{scratch}/landing", f"{scratch}/mentions", f"{scratch}/ck1", files_per_batch=3)
        counts = J.stream_counts(own, f"{scratch}/mentions", f"{scratch}/counts", f"{scratch}/ck2", files_per_batch=50)
    assert [r.cnt for r in counts.orderBy("window_start").collect()] == [2, 1]
    assert [r.rows_dropped for r in own.read.parquet(f"{scratch}/counts_dropped_rows").collect()] == [2]


def test_a_backlog_of_many_hours_leaves_few_files_of_mentions(spark, scratch):
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", "UTC")
    lines = landed(own, [(i, i % 24, message(10, HASH, hour=i % 24)) for i in range(48)])
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    J.stream_mentions(own, f"{scratch}/landing", f"{scratch}/mentions", f"{scratch}/ck")
    mentions = own.read.parquet(f"{scratch}/mentions")
    assert mentions.where("ts is not null").count() == 48
    assert len(mentions.inputFiles()) == 2


def test_a_job_reads_only_the_post_fields_it_names(spark):
    lines = landed(spark, [(1, 0, message(10, HASH)), (2, 0, "<html>")])
    whole, named = PO.classify_lines(lines), PO.classify_lines(lines, ("text",))
    assert named.columns == [*lines.columns, "reason", "ts", "text"]
    assert sorted(named.collect()) == sorted(whole.select(named.columns).collect())
