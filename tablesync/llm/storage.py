"""Tables and files that a job writes between its steps, on storage that all
executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name no other run uses, under the cluster's ``spark.checkpoint.dir``.

    Only a session without that setting (a local one) gets a temporary folder.
    Results are read lazily, so the folder stays until the cluster clears it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{base or tempfile.mkdtemp(prefix='tablesync-')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows, written as Parquet and read back: later steps neither compute
    them again nor depend on the executors that did."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
