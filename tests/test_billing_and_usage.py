"""Billing tables, product usage, snapshots, address look-up and conversion to
schemas on small rows. Every record below is made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tablesync.functions import coerce, names
from tablesync.plans import code, places, sync, usage, writeback

T0 = dt.datetime(2025, 1, 1)
PAGES = ("page_id bigint, source string, run_id bigint, endpoint string, owner string, repo string, parent string, page_no int, "
         "has_next boolean, http_status int, fetched_at timestamp, body string")


def _pages(spark, source, rows):
    """Pages from (endpoint, owner, parent, run, page_no, has_next, status, body)."""
    return spark.createDataFrame(
        [(i, source, run, endpoint, owner, None, parent, no, more, status, T0 + dt.timedelta(hours=i), body if isinstance(body, str) else json.dumps(body))
         for i, (endpoint, owner, parent, run, no, more, status, body) in enumerate(rows)], PAGES)


def _lists(spark, *pages):
    return _pages(spark, "payments", [(e, "a", None, 1, i, False, 200, {"object": "list", "has_more": False, "data": data}) for i, (e, data) in enumerate(pages)])


def test_usage(spark):
    m = lambda n: T0 + dt.timedelta(minutes=n)
    rows = [("u", "Page Viewed", m(0)), ("u", "Add To Cart", m(30)), ("u", "x", m(61)), ("u", "x", m(61)), ("v", "Add To Cart", m(1)), ("v", "Page Viewed", m(2)),
            ("u", "Checkout Started", m(30)), ("w", "Page Viewed", m(60 * 24 * 9)), ("u", "x", m(60 * 24 * 8)), ("", "x", m(1)), (None, "x", m(1)), ("u", "x", None)]
    df = spark.createDataFrame(rows, "distinct_id string, event string, event_time timestamp")
    found = {(r.distinct_id, r.session_start): (r.events, r.duration_seconds) for r in usage.sessions(df).collect()}
    assert found == {("u", m(0)): (3, 1800.0), ("u", m(61)): (2, 0.0), ("u", m(60 * 24 * 8)): (1, 0.0), ("v", m(1)): (2, 60.0), ("w", m(60 * 24 * 9)): (1, 0.0)}
    assert [(r.step, r.users, r.conversion) for r in usage.funnel(df).orderBy("step").collect()] == [(1, 3, None), (2, 1, 1 / 3), (3, 0, 0.0), (4, 0, None)]
    kept = {(str(r.cohort_week), r.weeks_later): (r.users, r.retention) for r in usage.retention(df).collect()}
    assert kept == {("2024-12-30", 0): (2, 1.0), ("2024-12-30", 1): (1, 0.5), ("2025-01-06", 0): (1, 1.0)}


def test_snapshots_drop_what_left_and_take_details(spark):
    team = lambda n: {"id": n, "slug": f"t{n}", "organization": {"login": "org"}}
    df = _pages(spark, "code", [
        ("branches", "o", None, 1, 1, False, 200, [{"name": "main"}, {"name": "old"}, None]), ("branches", "o", None, 2, 1, False, 200, [{"name": "main"}]),
        ("branches", "o", None, 3, 1, True, 200, []), ("branches", "o", None, 3, 2, True, 500, "error"),
        ("team_details", "org", "t1", 1, 1, False, 200, {"id": 1, "slug": "t1", "description": "d"}), ("teams", "o", None, 1, 1, False, 200, [team(1), team(2), {"id": 3}])])
    got = {(r.endpoint, r.snapshot_key): (r.organization_login, r.has_detail, "description" in r.record) for r in code.repository_snapshots(df).collect()}
    assert got == {("branches", "main"): ("o", None, False), ("teams", "1"): ("org", True, True), ("teams", "2"): ("org", False, False)}


def test_written_rows_that_came_back(spark):
    log = [(1, {"a": "x", "b": 1}), (2, {"a": "x", "b": "1"}), (3, {"a": None}), (4, {}), (5, {"a": "X"}), (6, {"a": "late"})]
    log = spark.createDataFrame([(i, "write", "contacts", T0, json.dumps(r)) for i, r in log], "record_id bigint, kind string, object_type string, logged_at timestamp, record string")
    records = [(1, "contacts", T0, {"a": "x", "b": 1, "c": 2}), (2, "deals", T0, {"a": "X"}), (3, "contacts", T0 - dt.timedelta(days=1), {"a": "late"})]
    records = spark.createDataFrame([(i, o, t, json.dumps({"properties": p})) for i, o, t, p in records], "record_id bigint, object_type string, fetched_at timestamp, record string")
    missing = writeback.missing_writes(log, records)
    assert {r.write_id for r in missing.collect()} == {2, 3, 4, 5, 6}
    assert [tuple(r) for r in writeback.write_counts(log, missing).collect()] == [("contacts", 6, 1)]


def test_a_place_without_address_is_found(spark):
    df = spark.sql("SELECT 'p' AS id, named_struct('text', 'Harbour Museum') AS displayName, CAST(null AS string) AS formattedAddress, CAST(null AS array<string>) AS types, 1L AS userRatingCount")
    assert places.search(df, spark.createDataFrame([(1, "harbour museum")], "param_id bigint, text_query string")).count() == 1


def test_options_are_filled_once(spark):
    row = spark.sql("SELECT '{a}-{b_slug}-{c}' AS t, map('a', '{b}', 'b', 'X Y') AS o")
    assert row.select(names.render_template(F.col("t"), F.col("o"))).first()[0] == "{b}-x_y-{c}"


def test_fractions_are_cut_toward_zero(spark):
    df = spark.sql("SELECT parse_json('2.9999999999') AS v UNION ALL SELECT parse_json('-2.9999999999')")
    assert sorted(r[0] for r in df.select(coerce.as_long("v")).collect()) == [-2, 2]


def test_a_refunded_charge_wins_over_its_first_version(spark):
    rows = spark.createDataFrame([("c", T0, 1, "paid"), ("c", T0, 2, "refunded")], "id string, created timestamp, page_id bigint, status string")
    for df in (rows, rows.orderBy(F.desc("page_id"))):
        assert [r.status for r in sync.apply_mode(df, ["id"], "created", "cdc", "SCD_TYPE_1", None, ["page_id"]).collect()] == ["refunded"]
