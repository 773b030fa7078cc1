"""Sync runs keep tables, rejects and cursors, and go on from them in a new session."""

import collections
import datetime as dt
import json
import os
import random
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.operators.cursors import drain_bounded_batches
from tablesync.operators.publish import keep, published
from tablesync.plans import code, runs

T0 = dt.datetime(2025, 1, 1)


def _issues(seed=4, n=300):
    """Landed issue versions, made up: (row_id, owner, repo, endpoint, fetched_at, payload)."""
    r, rows = random.Random(seed), []
    for i in range(n):
        landed = T0 + dt.timedelta(hours=r.randrange(24 * 8))
        updated = None if r.random() < 0.1 else landed - dt.timedelta(minutes=r.choice([0, 1, 4, 6, 90, 3000]))
        payload = {"id": r.randrange(40), "title": str(i), "updated_at": updated and updated.isoformat() + "Z"}
        rows.append((i, "o", r.choice("ab"), "issues", landed, json.dumps(payload) if r.random() < 0.95 else "{broken"))
    return rows


def _expected_runs(rows):
    cursor, report = {}, {}
    for day in sorted({r[4].date() for r in rows}):
        for repo in "ab":
            found = [json.loads(r[5]).get("updated_at") for r in rows if r[4].date() == day and r[2] == repo and r[5] != "{broken"]
            if not found:
                continue
            times = [t and dt.datetime.fromisoformat(t[:-1]) for t in found]
            saved = cursor.get(repo)
            taken = [t for t in times if t is None or saved is None or t >= saved]
            latest = max((t for t in taken if t), default=None)
            if latest:
                cursor[repo] = max(latest - dt.timedelta(seconds=300), saved or dt.datetime.min)
            report[repo, day] = (len(taken), len(times) - len(taken), cursor.get(repo))
    return report


SESSION = """
import sys
from tablesync.plans import runs
from tablesync.session import build_session
from tablesync.streaming import jobs
base, work, until = sys.argv[1:]
spark = build_session("local[2]", conf={"spark.checkpoint.dir": work, "spark.sql.shuffle.partitions": "2"})
runs.daily_issue_runs(spark, base, until or None).write.parquet(f"{work}/report-{until}")
jobs.charges_at(spark, base).write.parquet(f"{work}/charges-{until}")
"""


def _in_new_session(base, work, until):
    subprocess.run([sys.executable, "-c", SESSION, base, work, until], check=True, timeout=300, env={**os.environ, "TZ": "UTC"})


def test_cursors_never_go_back(spark, scratch):
    table = lambda *r: spark.createDataFrame(list(r), "source string, at int")
    greatest = lambda t: t.groupBy("source").agg(F.max("at").alias("next_cursor"))
    keep(scratch, "t", table(("a", 5), ("b", 1)), table(("bad", 0)), greatest)
    assert keep(scratch, "t", table(("a", 3), ("c", 2)), cursor=greatest).count() == 2
    assert {r.source: r.next_cursor for r in published(spark, scratch, "t_cursor").collect()} == {"a": 5, "b": 1, "c": 2}
    assert [r.source for r in published(spark, scratch, "t_rejects").collect()] == ["bad"]


def test_commits_are_appended_once(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = runs.commits(spark, base).count()
    assert runs.commits(spark, base).count() == first == code.append_commits_at(spark, base).count() > 0


def test_an_empty_listing_does_not_replace_places(spark, data_root, scratch):
    found = spark.read.parquet(os.path.join(data_root, "sf0.001", "places.parquet"))
    base = f"{scratch}/{uuid.uuid4().hex}"
    found.write.parquet(f"{base}/places.parquet/day=1")
    kept = runs.places_snapshot(spark, base)
    assert not kept.isEmpty()
    for folder in (base, f"{scratch}/empty"):  # with a table from an earlier run, and without
        found.limit(0).write.mode("overwrite").parquet(f"{folder}/places.parquet")
        with pytest.raises(ValueError, match="empty"):
            runs.places_snapshot(spark, folder)
    assert published(spark, runs.tables(spark, base), "places").count() == kept.count()


@pytest.mark.parametrize("pages", [1, 3, 100])
def test_batch_counts_equal_reading_batch_by_batch(spark, pages):
    r = random.Random(pages)
    rows = [(source, r.randrange(60)) for source, n in (("a", 400), ("b", 7), ("c", 1)) for _ in range(n)]
    got = drain_bounded_batches(spark.createDataFrame([*rows, ("d", None)], "source string, at int"), "at", ["source"], 7, pages)
    want = {}
    for source in "abc":
        times, batches = sorted(t for s, t in rows if s == source), 0
        total, last = len(times), times[-1]
        while times:
            end = times[min(7 * pages, len(times)) - 1]
            times, batches = [t for t in times if t > end], batches + 1
        want[source] = (batches, total, last)
    assert {x.source: (x.batches, x.rows, x.max_cursor) for x in got.collect()} == want
    assert collections.Counter(x.source for x in got.collect()) == {"a": 1, "b": 1, "c": 1}


def test_issue_runs_take_rows_that_land_late(spark, scratch):
    rows = _issues()
    schema = "row_id bigint, owner string, repo string, endpoint string, fetched_at timestamp, payload string"
    table = spark.createDataFrame([(*r[:4], r[4].replace(tzinfo=dt.timezone.utc), r[5]) for r in rows], schema)
    for part in range(3):  # each day's rows land in three goes
        table.filter(F.pmod(F.hash("row_id"), F.lit(3)) == part).write.mode("append").parquet(f"{scratch}/code_records.parquet")
        report = runs.daily_issue_runs(spark, scratch)
    utc = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert {(r.repo, r.run_date): (r.taken, r.skipped, utc(r.next_cursor)) for r in report.collect()} == _expected_runs(rows)
