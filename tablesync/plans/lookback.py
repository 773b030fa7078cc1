"""How far behind their cursor incremental runs must read.

A run takes what was updated since the latest update that the runs before it saw. A
record that arrives late, with an update time before that cursor, is lost unless the run
reads further back. These jobs measure on landed records how late they arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.sources import landing

# Landed table to the columns of its endpoint and JSON text, the field with the update time, and what has a cursor of its own.
FEEDS = {
    "crm_records": ("object_type", "record", "updatedAt", ()),
    "desk_records": ("endpoint", "payload", "updated_at", ()),
    "code_records": ("endpoint", "payload", "updated_at", ("owner", "repo")),
}


def updates(spark: SparkSession, base: str, table: str) -> DataFrame:
    """``table_name, endpoint, feed, fetched_at, updated_at`` of each distinct record, as it first landed."""
    endpoint, text, field, own = FEEDS[table]
    rows = landing.read(spark, base, table).select(
        F.lit(table).alias("table_name"), F.col(endpoint).alias("endpoint"), F.array(*own).cast("array<string>").alias("feed"), "fetched_at", F.col(text).alias("text"))
    # Texts are compared by their hash, so that only short rows are shuffled.
    rows = C.with_leaves(C.project_once(rows, {"_v": C.parse_json("text")}), "_v", {"at": field}, prefix="_")
    rows = rows.where("startswith(ltrim(text), '{')").select(
        "table_name", "endpoint", "feed", "fetched_at", F.sha2("text", 256).alias("text"), C.iso_timestamp(C.get_text_sql(*C.leaf("at", "_"))).alias("updated_at"))
    first = rows.where("updated_at IS NOT NULL").groupBy("table_name", "endpoint", "text").agg(F.min(F.struct("fetched_at", "feed", "updated_at")).alias("_first"))
    return first.select("table_name", "endpoint", "_first.*")


def delays(rows: DataFrame) -> DataFrame:
    """Rows of :func:`updates` per time of landing, with the ``cursor`` that they met.

    The cursor is the latest update among all that landed before. It is found day by day,
    and within each day apart, so that no feed has to pass through one task.
    """
    feed = ["table_name", "endpoint", "feed"]
    met = rows.groupBy(*feed, "fetched_at").agg(F.max("updated_at").alias("latest")).withColumn("day", F.to_date("fetched_at"))
    before = lambda by, order: F.max("latest").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    days = met.groupBy(*feed, "day").agg(F.max("latest").alias("latest")).select(*feed, "day", before(feed, "day").alias("_days"))
    met = met.withColumn("_today", before([*feed, "day"], "fetched_at")).join(days, [*feed, "day"])
    return rows.join(met.select(*feed, "fetched_at", F.greatest("_today", "_days").alias("cursor")), [*feed, "fetched_at"])


def needed_lookback(rows: DataFrame, lookback_seconds: float = 300) -> DataFrame:
    """Per table and endpoint: records, how many came late, how many of them a lookback of
    ``lookback_seconds`` loses, and the least lookback that loses none."""
    late = F.expr("greatest((unix_micros(cursor) - unix_micros(updated_at)) / 1e6, 0)")  # null for the first
    found = delays(rows).select("table_name", "endpoint", F.coalesce(late, F.lit(0.0)).alias("delay"))
    return found.groupBy("table_name", "endpoint").agg(
        F.count("*").alias("records"), F.count_if(F.col("delay") > 0).alias("late"), F.count_if(F.col("delay") > lookback_seconds).alias("lost"),
        F.max("delay").alias("lookback_seconds"))


def needed_lookback_at(spark: SparkSession, base: str) -> DataFrame:
    return needed_lookback(reduce(DataFrame.unionByName, [updates(spark, base, table) for table in FEEDS]))
