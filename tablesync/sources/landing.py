"""Reading landed tables.

Landing tables are Parquet files named ``<name>.parquet`` under a base folder
(one file or a folder of part files).  Reads are lazy: Catalyst prunes the
columns a job uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


# Landed tables whose rows are raw JSON text: parsing them is the heaviest
# per-row work, so a coarse scan of them is spread over more tasks.
JSON_LANDINGS = frozenset({"export_lines", "crm_records", "charge_pages", "desk_records", "code_records",
                           "profile_records"})


# Session setting: how many tasks parse a landing.  Unset, it is one per scan task.
PARTITIONS = "tablesync.landing.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many tasks as :data:`PARTITIONS` says.

    A landing kept in a few large files scans as a few tasks (one per row
    group), which leaves cores idle during CPU-heavy parsing; whoever runs the
    job knows that and sets the number.  Filters and column pruning still reach
    the scan below.
    """
    n = df.sparkSession.conf.get(PARTITIONS, None)
    return df.repartition(int(n)) if n else df


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``base`` (raw-JSON landings spread,
    see :func:`spread`)."""
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if name in JSON_LANDINGS else df


def read_if_present(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The landed table, or None when it is missing.  One that can't be read fails."""
    return unless_missing(lambda: read(spark, base, name))


def unless_missing(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``load`` reads, or None where its path doesn't exist."""
    try:
        return load()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table ``name`` read as a stream of new files.

    A landing folder is streamed as is; a landing kept as a single file is
    streamed from its folder with a file-name filter.  The schema comes from
    the Parquet footers, so nothing is inferred from data.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
