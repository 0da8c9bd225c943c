"""Jobs against their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math

import duckdb
import pytest
from conftest import scale_folder

from iocpulse import entrypoints as E
from iocpulse.oracle import ORACLE_SQL

TABLES = ["post_lines", "followed_accounts", "tracked_terms", "stored_counts", "saved_summaries",
          "sent_alerts", "indicator_verdicts"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = scale_folder(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(tuple(r) for r in getattr(E, name)(spark, folder).collect())
    assert got == want
