"""Publishing derived tables.

A published table is written once per run into a folder of its own and
recorded in an append-only register; readers take the newest entry.  A new
publication therefore replaces the old one for every reader without
deleting anything, and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablesync.sources.landing import unless_missing

REGISTER = "_published"


def folder_name(name: str) -> str:
    """A folder name for a table name: characters that paths or globs treat
    specially become ``_``, and a short hash keeps distinct names apart."""
    safe = re.sub(r"[^A-Za-z0-9._-]", "_", name)
    return safe if safe == name else f"{safe}-{hashlib.sha1(name.encode()).hexdigest()[:8]}"


def publish(df: DataFrame, root: str, name: str, run_id: str | None = None) -> tuple[str, int]:
    """Write ``df`` as the new version of table ``name`` under ``root``.

    Returns the folder written and its row count (read from the written
    files).  A write error propagates: nothing is registered then.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex
    path = os.path.join(root, folder_name(name), f"run={run_id}")
    df.write.mode("errorifexists").parquet(path)
    n = spark.read.parquet(path).count()
    register(spark, root, [(name, path, run_id, n)])
    return path, n


def register(spark: SparkSession, root: str, tables: list[tuple[str, str, str, int]]) -> None:
    """Make written tables, each a ``name, path, run_id, row_count``, the newest versions
    of their names, all at once. Of tables with one name the last counts."""
    now = dt.datetime.now(dt.timezone.utc)
    entries = spark.createDataFrame(
        [(*table, now + dt.timedelta(microseconds=i)) for i, table in enumerate(tables)],
        "table_name string, path string, run_id string, row_count bigint, published_at timestamp")
    # One folder per entry, so concurrent publications never share a write.
    entries.coalesce(1).write.mode("errorifexists").parquet(os.path.join(root, REGISTER, f"entry={uuid.uuid4().hex}"))


def newest_entry(spark: SparkSession, root: str, name: str) -> Row | None:
    """The register's newest entry for table ``name``, or None before the first."""
    reg = unless_missing(lambda: spark.read.parquet(os.path.join(root, REGISTER)))
    found = reg and reg.filter(F.col("table_name") == name).orderBy(F.col("published_at").desc()).head(1)
    return found[0] if found else None


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of table ``name``."""
    entry = newest_entry(spark, root, name)
    if entry is None:
        raise FileNotFoundError(f"table {name} was never published under {root}")
    return spark.read.parquet(entry["path"])


def keep(root: str, name: str, table: DataFrame, rejects: DataFrame | None = None,
         cursor: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Publish what one sync run leaves behind, and return its table as written.

    ``rejects`` is published as ``<name>_rejects``. ``cursor`` finds the next
    offsets in the written table, as ``next_cursor`` per source; they are
    published last, as ``<name>_cursor``, and never go back behind those of an
    earlier run. A run that fails in between is thus read again by the next.
    """
    spark = table.sparkSession
    path, _ = publish(table, root, name)
    written = spark.read.schema(table.schema).parquet(path)
    if rejects is not None:
        publish(rejects, root, f"{name}_rejects")
    if cursor is not None:
        save_cursor(root, name, cursor(written))
    return written


def save_cursor(root: str, name: str, offsets: DataFrame) -> None:
    """Publish the next offsets of a table, none behind those of an earlier run."""
    spark = offsets.sparkSession
    if newest_entry(spark, root, f"{name}_cursor"):
        offsets = offsets.unionByName(published(spark, root, f"{name}_cursor"))
    by = [c for c in offsets.columns if c != "next_cursor"]
    publish(offsets.groupBy(*by).agg(F.max("next_cursor").alias("next_cursor")), root, f"{name}_cursor")


def has_rows(df: DataFrame | None) -> bool:
    return df is not None and not df.isEmpty()
