"""The landed tables of a source: what identifies their rows, which column tells
new rows from old ones, and how a sync applies them. All are read with Spark's own
Parquet reader, in batch (:func:`register`, ``landing.read``) and as a stream
(``landing.stream``), from any storage that Spark reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sources import landing

# Primary keys, cursor column and how a sync applies the rows.
LANDING_TABLES = {
    "export_lines": (["line_id"], "fetched_at", "append"),
    "crm_records": (["record_id"], "fetched_at", "append"),
    "crm_properties": (["object_type", "name"], None, "snapshot"),
    "crm_log": (["record_id"], "logged_at", "append"),
    "charge_pages": (["page_id"], "fetched_at", "append"),
    "list_pages": (["page_id"], "fetched_at", "append"),
    "api_responses": (["response_id"], "fetched_at", "append"),
    "desk_records": (["row_id"], "fetched_at", "append"),
    "code_records": (["row_id"], "fetched_at", "append"),
    "places": (["search_id", "id"], "fetched_at", "snapshot"),
    "geocodes": (["request_id", "result_index"], "fetched_at", "snapshot"),
    "matrix_responses": (["request_id"], "fetched_at", "snapshot"),
    "member_snapshots": (["run_id", "cohort_id", "distinct_id"], "taken_at", "snapshot"),
    "profile_records": (["row_id"], "fetched_at", "append"),
    "address_lookups": (["lookup_id"], None, "snapshot"),
    "sync_params": (["param_id"], None, "snapshot"),
}


def landed(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The tables there are under ``base``, by name."""
    found = {name: landing.read_if_present(spark, base, name) for name in LANDING_TABLES}
    return {name: df for name, df in found.items() if df is not None}


def register(spark: SparkSession, base: str) -> list[str]:
    """Make the landed tables known to SQL under their names, which are returned."""
    tables = landed(spark, base)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def table_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Landed tables under ``base`` with keys, cursor, ingestion type and number of
    ``rows``, which comes from a scan without columns."""
    schema = "table string, primary_keys array<string>, cursor_field string, ingestion_type string"
    tables = landed(spark, base)
    listed = spark.createDataFrame([(name, *LANDING_TABLES[name]) for name in tables], schema)
    counts = [df.groupBy().agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    if not counts:
        return listed.withColumn("rows", F.lit(None).cast("bigint"))
    return listed.join(reduce(DataFrame.union, counts), "table")
