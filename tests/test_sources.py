"""The catalog of landed tables, response envelopes and chains of pages."""

import json
from tablesync.sources import catalog


def test_catalog_lists_landed_tables(spark, sf001):
    found = {r.table: r for r in catalog.table_catalog(spark, sf001).collect()}
    assert found["export_lines"].primary_keys == ["line_id"]
    assert found["places"].ingestion_type == "snapshot"
    assert set(catalog.register(spark, sf001)) == set(found)
    assert spark.sql("SELECT count(*) FROM places").first()[0] == found["places"].rows
