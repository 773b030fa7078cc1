"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, and filters and column pruning reaching the Parquet scan."""

import os

import pytest

from tablesync.plans import (code, places,
                             )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(code.issues_since_at(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [" in plan and "In(endpoint, [issues,pulls])" in plan
    assert "ReadSchema: struct<row_id:bigint,owner:string,repo:string,endpoint:string,payload:string>" in plan


def test_spatial_join_is_an_equi_join(spark, data_root):
    plan = _plan(places.nearby_at(spark, os.path.join(data_root, "sf0.001")))
    assert "_g_band" in plan and "_g_cell" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
