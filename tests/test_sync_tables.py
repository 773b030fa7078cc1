"""All configured targets synced in one pass per source."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablesync.operators.publish import published
from tablesync.plans import code, crm, sync
from tablesync.sources import landing


def rows_of(df):
    return sorted(str(sorted(r.asDict(recursive=True).items(), key=lambda x: x[0])) for r in df.collect())


def test_each_target_equals_its_own_query(spark, sf001, scratch):
    report = {r.param_id: r for r in sync.sync_tables(spark, sf001, scratch).collect()}
    settings = {r.param_id: r for r in landing.read(spark, sf001, "sync_params").collect()}
    assert report.keys() == settings.keys()

    issues = code.issue_rows(landing.read(spark, sf001, "code_records"))
    for n in [n for n, s in settings.items() if s.source_table == "issues"]:
        o = settings[n].options
        own = issues.where((F.col("owner") == o["owner"]) & (F.col("repo") == o["repo"]) & (F.col("updated_at") >= F.to_timestamp(F.lit(o["start_date"]))))
        own = sync.apply_mode(own, ["id"], "updated_at", "cdc", "SCD_TYPE_1", None, ["fetched_at", "row_id"])
        assert rows_of(published(spark, scratch, report[n].destination)) == rows_of(own)
        assert report[n].row_count == own.count()

    found = landing.read(spark, sf001, "places")
    for n in [n for n, s in settings.items() if s.source_table == "places"]:
        ids = found.where(F.col("search_id") == n).where("id IS NOT NULL").select("id").distinct()
        table = published(spark, scratch, report[n].destination)
        assert {r.id for r in ids.collect()} == {r.id for r in table.select("id").distinct().collect()}

    deals = crm.crm_changes(landing.read(spark, sf001, "crm_records"), landing.read(spark, sf001, "crm_properties")).where("object_type = 'deals'")
    n = next(n for n, s in settings.items() if s.source_table == "deals")
    own = sync.apply_mode(deals, ["id"], "updatedAt", "cdc_with_deletes", settings[n].scd_type or "SCD_TYPE_1", "is_delete", ["fetched_at", "record_id"])
    assert rows_of(published(spark, scratch, report[n].destination)) == rows_of(own)


def test_later_runs_parse_only_new_files(spark, scratch):
    base, root = f"{scratch}/landing", f"{scratch}/tables"
    page = "named_struct('id', id, 'status', 'paid', 'created', 1700000000 + n)"
    charge = lambda page_id, ids, n: spark.sql(
        f"SELECT '{page_id}' AS page_id, 'charges' AS resource, timestamp '2025-01-01' + make_interval(0, 0, 0, {n}) AS fetched_at, 1 AS page_no, "
        f"0L AS created_gte, 200 AS http_status, to_json(named_struct('object', 'list', 'data', collect_list({page}))) AS body "
        f"FROM (SELECT explode(array({ids})) AS id, {n} AS n)")
    charge("p1", "'a', 'b'", 1).write.parquet(f"{base}/charge_pages.parquet")
    spark.sql("""SELECT 1L AS param_id, 'payments' AS source, 'charges' AS source_table, map('x', 'y') AS options, CAST(NULL AS string) AS destination,
        CAST(NULL AS string) AS catalog, CAST(NULL AS string) AS schema_name, CAST(NULL AS array<string>) AS primary_keys,
        CAST(NULL AS string) AS sequence_by, CAST(NULL AS string) AS scd_type""").write.parquet(f"{base}/sync_params.parquet")
    parts = lambda: published(spark, root, "source_charges_parts").count()
    count = lambda **how: [r.row_count for r in sync.sync_tables(spark, base, root, **how).collect()]

    assert count() == [2] and parts() == 1
    runs = os.listdir(f"{root}/targets")
    assert count() == [2] and os.listdir(f"{root}/targets") == runs  # nothing new, nothing written
    charge("p2", "'b', 'c'", 2).write.mode("append").parquet(f"{base}/charge_pages.parquet")
    assert count() == [3] and parts() == 2
    assert count(full_refresh=True) == [3] and parts() == 1


def test_rows_reach_every_target_that_they_match(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), (None, "x", 3), ("b", None, 4)], "owner string, repo string, n int")
    targets = [(1, {"owner": "a"}, {}), (2, {"owner": "a", "repo": "x"}, {}), (3, {}, {}), (4, {"repo": "x"}, {}), (5, {"owner": None}, {}), (6, {"owner": "z"}, {})]
    got = sorted((r.target, r.n) for r in sync.route(rows, targets, {"owner": "owner", "repo": "repo"}).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4), (4, 1), (4, 3)]
