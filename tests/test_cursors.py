"""Cursors: capped batches with ties, draining, high-water marks and lookback."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablesync.operators import cursors


def _rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    return [(i, rnd.choice("ab"), base + dt.timedelta(minutes=rnd.randrange(60))) for i in range(n)]


def test_bounded_batch_takes_boundary_ties(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "i int, src string, t timestamp")
    got = cursors.bounded_batch(df, "t", ["src"], per_page=10, max_pages=2).collect()
    for s in "ab":
        ts = sorted(r[2] for r in rows if r[1] == s)
        boundary = ts[min(20, len(ts)) - 1]
        want = {r[0] for r in rows if r[1] == s and r[2] <= boundary}
        assert {r.i for r in got if r.src == s} == want


def test_drain_reads_every_row_once_and_stops(spark):
    rows = _rows(2, n=300)
    df = spark.createDataFrame(rows, "i int, src string, t timestamp")
    got = {r.src: r for r in cursors.drain_bounded_batches(df, "t", ["src"], per_page=7, max_pages=1).collect()}
    for s in "ab":
        mine = [r for r in rows if r[1] == s]
        assert got[s].rows == len(mine)
        assert got[s].max_cursor == max(r[2] for r in mine)
        assert got[s].batches >= 1


def test_next_cursor_keeps_previous_and_lookback_never_goes_back(spark):
    t = dt.datetime(2025, 3, 1, 12, 0, 0)
    df = spark.createDataFrame([("a", t), ("a", t - dt.timedelta(hours=1)), ("c", None)], "src string, t timestamp")
    prev = spark.createDataFrame([("a", t - dt.timedelta(seconds=100)), ("b", t)], "src string, previous timestamp")
    got = {r.src: r.next_cursor for r in cursors.next_cursor(df, "t", by=["src"], previous=prev, lookback_seconds=300).collect()}
    assert got["a"] == t - dt.timedelta(seconds=100)
    assert got["b"] == t
    assert got["c"] is None


def test_date_windows_cut_at_end(spark):
    w = cursors.date_windows(spark, "2025-01-01", "2025-01-20", 7).orderBy("window_no").collect()
    assert [(r.window_start.day, r.window_end.day) for r in w] == [(1, 7), (8, 14), (15, 20)]
