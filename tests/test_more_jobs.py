"""Jobs over endpoints the shared landings lack, and the sync plumbing, on
small rows built here.  Every record below is made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tablesync.operators.publish import folder_name, publish, published
from tablesync.plans import code, crm, desk, params, sync
from tablesync.sources import extract

T0 = dt.datetime(2025, 1, 1)


# All pages and records below are made up for the tests.
PAGES = ("page_id bigint, source string, endpoint string, owner string, repo string, parent string, http_status int, "
         "fetched_at timestamp, body string")


def _pages(spark, source, rows):
    """List pages from (endpoint, parent, http_status, body)."""
    return spark.createDataFrame([(i, source, endpoint, "o", "r", parent, status, T0 + dt.timedelta(minutes=i), body if isinstance(body, str) else json.dumps(body))
                                  for i, (endpoint, parent, status, body) in enumerate(rows)], PAGES)


def test_directory_keeps_latest_per_endpoint_and_id(spark):
    user = lambda i, name, day, **more: {"id": i, "name": name, "updated_at": day and f"2025-01-{day:02d}T00:00:00Z", **more}
    rows = [("users", None, 200, {"users": [user(1, "old", 1), user("2", "text id", None, tags="lone", user_fields={"seats": 3, "tier": None})]}),
            ("users", None, 429, {"users": [user(1, "failed page", 9)]}),
            ("users", None, 200, {"users": [user(1, "new", 3), None]}),
            ("users", None, 200, {"users": [user(1, "late but older", 2)]}),
            ("users", None, 200, "{broken"),
            ("organizations", None, 200, {"organizations": [user(1, "org", 5)]}),
            ("articles", None, 200, {"articles": [user(1, "no directory entry", 5)]})]
    table = desk.directory(_pages(spark, "desk", rows))
    got = {(r.endpoint, r.id): r for r in table.collect()}
    assert {k: r.name for k, r in got.items()} == {("users", 1): "new", ("users", 2): "text id", ("organizations", 1): "org"}
    assert (got["users", 2].tags, got["users", 2].custom_fields) == (["lone"], {"seats": "3", "tier": None})
    assert {r.endpoint: r.next_cursor for r in desk.next_offsets(table).collect()} == {"users": 1735862400, "organizations": 1736035200}


def test_help_center_reads_every_page(spark):
    rows = [("articles", None, 200, {"articles": [{"id": 7, "name": "a", "updated_at": "2025-01-01T00:00:00Z"}]}),
            ("articles", None, 200, {"articles": [{"id": 7, "name": "b", "updated_at": "2025-01-02T00:00:00Z", "label_names": []}]}),
            ("topics", None, 200, {"topics": [{"id": 7, "name": "t", "updated_at": None}]})]
    got = {(r.endpoint, r.id): r.name for r in desk.help_center(_pages(spark, "desk", rows)).collect()}
    assert got == {("articles", 7): "b", ("topics", 7): "t"}


def test_pull_reviews_are_children_of_pulls(spark):
    def row(i, ep, p):
        return (i, "o", "r", ep, T0 + dt.timedelta(minutes=i), json.dumps(p))
    records = [row(1, "pulls", {"id": 100, "number": 5, "state": "open", "updated_at": "2025-01-01T00:00:00Z", "pull_request": {}}),
               row(2, "issues", {"id": 101, "number": 6, "state": "open", "updated_at": "2025-01-01T00:00:00Z"})]
    issues = spark.createDataFrame(records, "row_id bigint, owner string, repo string, endpoint string, fetched_at timestamp, payload string")
    review = {"id": 1, "state": "APPROVED", "user": {"login": "u"}}
    pages = _pages(spark, "code", [("reviews", "5", 200, [review, None]), ("reviews", "5", 200, [review]), ("reviews", "6", 200, [{"id": 2}]),
                                   ("reviews", "5", 502, [{"id": 3}]), ("reviews", "5", 200, [{"id": 4, "user": None}])])
    got = [(r.pull_id, r.id, r.user_login) for r in code.pull_reviews(issues, pages).orderBy("id").collect()]
    assert got == [(100, 1, "u"), (100, 4, None)]
    assert code.pull_reviews(issues, pages, pull_number=6).count() == 0


def test_activity_objects_from_schemas(spark):
    call = {"id": "9", "updatedAt": "2025-01-01T00:00:00.000Z", "archived": False, "properties": {"hs_call_title": "hi", "unlisted": "1"}}
    log = [("schema", "0-48", {"name": "Calls", "properties": [{"name": "hs_call_title", "type": "string"}]}),
           ("schema", "0-1", {"name": "Contacts", "properties": [{"name": "email", "type": "string"}]}),
           ("schema", "2-1", {"name": "", "properties": []}),
           ("schema", "2-2", {"name": "Vessels", "properties": []}),
           ("object", "calls", call), ("object", "calls", {**call, "updatedAt": "2024-01-01T00:00:00.000Z", "properties": {}}),
           ("object", "vessels", {"id": "3", "properties": {"unlisted": "1"}}),
           ("object", "contacts", {"id": "1", "properties": {"email": "x"}}), ("object", "crates", {"id": "1"}), ("write", "calls", {"id": "8"})]
    df = spark.createDataFrame([(i, kind, of, T0, json.dumps(r)) for i, (kind, of, r) in enumerate(log)],
                               "record_id bigint, kind string, object_type string, logged_at timestamp, record string")
    got = {(r.object_type, r.id): dict(r.properties) for r in crm.activity_objects(df).collect()}
    assert got == {("calls", "9"): {"hs_call_title": "hi"}, ("vessels", "3"): {}}


def test_publish_replaces_without_deleting(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    p1, n1 = publish(a, scratch, "near_{city}_x")
    p2, n2 = publish(b, scratch, "near_{city}_x")
    assert (n1, n2) == (1, 2)
    assert os.path.exists(p1.replace("file:", "")) and p1 != p2
    assert sorted(r.x for r in published(spark, scratch, "near_{city}_x").collect()) == [2, 3]
    assert "{" not in folder_name("near_{city}_x")


def test_apply_mode(spark):
    rows = spark.createDataFrame([(1, 1, "a", False), (1, 2, "b", False), (2, 1, "c", False), (2, 3, "c", True)],
                                 "id int, seq int, v string, is_delete boolean")
    assert sync.apply_mode(rows, [], None, "append", None, None).count() == 4
    one = {r.id: r.v for r in sync.apply_mode(rows, ["id"], "seq", "cdc_with_deletes", "SCD_TYPE_1", "is_delete").collect()}
    assert one == {1: "b"}
    two = sync.apply_mode(rows.drop("is_delete"), ["id"], "seq", "cdc", "SCD_TYPE_2", None).collect()
    assert sorted((r.id, r.valid_from, r.valid_to) for r in two) == [(1, 1, 2), (1, 2, None), (2, 1, None)]


def test_resolve_settings_and_destinations(spark):
    rows = [(1, "maps", "places", {"city": "Port Sarnu"}, "places_{city_slug}", "main", "bronze", None, None, None),
            (2, "maps", "places", {}, None, None, "bronze", ["pid"], None, "SCD_TYPE_2"),
            (3, "desk", "tickets", {}, None, None, None, None, None, "APPEND_ONLY"),
            (4, "x", "unknown", {}, "t_{missing}", None, None, None, "ts", None)]
    df = spark.createDataFrame(rows, "param_id bigint, source string, source_table string, options map<string,string>, "
                                     "destination string, catalog string, schema_name string, primary_keys array<string>, "
                                     "sequence_by string, scd_type string")
    s = {r.param_id: r for r in params.resolve_settings(df).collect()}
    assert (s[1].primary_keys, s[1].ingestion_type, s[1].scd_type) == (["id"], "snapshot", "SCD_TYPE_1")
    assert (s[2].primary_keys, s[2].scd_type) == (["pid"], "SCD_TYPE_2")
    assert (s[3].ingestion_type, s[3].scd_type, s[3].sequence_by) == ("append", None, "updated_at")
    assert (s[4].primary_keys, s[4].sequence_by, s[4].ingestion_type) == (None, "ts", "cdc")
    d = {r.param_id: r.destination for r in params.destinations(df).collect()}
    assert d == {1: "main.bronze.places_port_sarnu", 2: "places_1", 3: "tickets_0", 4: "t_{missing}"}


class _Pages:
    """A transport over pages built in memory (made up for the test)."""

    def __call__(self, request, token):
        n = int(token or 0)
        if request["chain"] == "broken" and n == 1:
            return 500, "<html>error</html>", None
        if request["chain"] == "gap" and n == 1:
            return 500, "<html>error</html>", "2"
        if request["chain"] == "circle":
            return 200, "{}", str((n + 1) % 3 + 1)
        last = n == (12_000 if request["chain"] == "long" else 2)
        return 200, json.dumps({"data": [n], "has_more": not last}), None if last else str(n + 1)


def test_fetch_pages_keeps_every_page(spark):
    import sys

    from tablesync.sources.extract import ship_by_value

    ship_by_value(sys.modules[__name__])
    chains = lambda *names: spark.createDataFrame([(i, json.dumps({"chain": n})) for i, n in enumerate(names, 1)], "request_id bigint, request string")
    rows = extract.fetch_pages(chains("ok", "broken", "gap", "long"), _Pages(), partitions=2, buffer_bytes=1000).collect()
    got = sorted((r.request_id, r.page_no, r.http_status) for r in rows)
    assert got[:8] == [(1, 0, 200), (1, 1, 200), (1, 2, 200), (2, 0, 200), (2, 1, 500), (3, 0, 200), (3, 1, 500), (3, 2, 200)]
    assert got[8:] == [(4, n, 200) for n in range(12_001)]
    stopped = next(r for r in rows if r.request_id == 2 and r.http_status == 500)
    assert (stopped.token, stopped.attempts) == ("1", 3)
    resumed = chains("ok").withColumn("token", F.lit(stopped.token))
    assert [r.page_no for r in extract.fetch_pages(resumed, _Pages(), partitions=1).collect()] == [0, 1]
    with pytest.raises(Exception, match="never ends"):
        extract.fetch_pages(chains("circle"), _Pages(), partitions=1).collect()
