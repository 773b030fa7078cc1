"""Sync runs that read only what has landed since the last one.

A run compares the landing's files with those that earlier runs have read, so a row
counts as new whenever it lands, whatever its own times say. New rows are parsed once
and written; the table, the rejects and the next cursor all come from that copy. The
table is kept in buckets by a hash of its keys. Only buckets with changed keys are
read, merged and written again; a list of buckets, published last, says where each
one lies. A run that fails before that has changed nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changes
from tablesync.operators.publish import folder_name, newest_entry, publish, published, save_cursor
from tablesync.sources import landing

# Landed bytes for each bucket of a table, when it is first built.
BUCKET_BYTES = 64 << 20


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a landed table, from a scan that reads none of its columns."""
    file = "_metadata.file_path AS file", "_metadata.file_size AS bytes", "_metadata.file_modification_time AS changed"
    return spark.read.parquet(path).selectExpr(*file).distinct()


def current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as the last run left it, with tombstones and ordering columns."""
    where = published(spark, root, f"{name}_buckets").collect()  # one row for each bucket
    return _read(spark, where)


def _read(spark: SparkSession, where: list) -> DataFrame:
    # Runs lie in folders of their own; a table that gained columns since has nulls in old buckets.
    return spark.read.option("mergeSchema", "true").parquet(*[f"{w['folder']}/bucket={w['bucket']}" for w in where])


def sync_new_rows(
    spark: SparkSession, base: str, table: str, root: str, name: str,
    parse: Callable[[DataFrame], DataFrame], keys: Sequence[str], order: Sequence[str],
    reject_columns: Sequence[str] = (), cursor: Callable[[DataFrame], DataFrame] | None = None,
    full_refresh: bool = False, buckets: int | None = None,
) -> DataFrame:
    """Bring table ``name`` up to date with the landed ``table`` and return it.

    ``parse`` turns landed rows into versions with ``keys`` and ``order``; the
    greatest ``order`` wins, and rows without a key are no versions. Rows with a
    ``reason`` are rejects, published as ``<name>_rejects`` with
    ``reject_columns``. ``cursor`` finds the next offsets in new versions. A landing
    whose known files changed or went, and ``full_refresh``, rebuild everything.
    """
    files = landed_files(spark, landing.table_path(base, table)).checkpoint()
    known = published(spark, root, f"{name}_files") if newest_entry(spark, root, f"{name}_files") else None
    rebuild = full_refresh or known is None or not known.join(files, known.columns, "left_anti").isEmpty()
    rows = landing.read(spark, base, table)
    if not rebuild:
        new = [r["file"] for r in files.join(known, files.columns, "left_anti").select("file").collect()]
        if not new:
            return current(spark, root, name)
        rows = landing.spread(spark.read.schema(rows.schema).parquet(*new))

    folder = f"{root}/{folder_name(name)}-runs/{uuid.uuid4().hex}"
    parsed = parse(rows)
    parsed.write.parquet(f"{folder}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{folder}/parsed")
    good = parsed.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if reject_columns:
        good = good.where("reason IS NULL").drop("reason")

    where = {} if rebuild else {r["bucket"]: r for r in published(spark, root, f"{name}_buckets").collect()}
    n = next(iter(where.values()))["buckets"] if where else buckets or 1 + (files.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")
    versions = changes.latest_per_key(good, keys, order)
    if where:
        touched = [r[0] for r in good.select(bucket).distinct().collect()]
        stored = [where[b] for b in touched if b in where]
        if stored:
            versions = changes.latest_per_key(versions.unionByName(_read(spark, stored), allowMissingColumns=True), keys, order)
    versions.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/table")
    written = spark.read.schema(versions.schema.add("bucket", "integer")).parquet(f"{folder}/table")
    for row in written.select("bucket").distinct().collect():
        where[row["bucket"]] = {"bucket": row["bucket"], "buckets": n, "folder": f"{folder}/table"}

    if reject_columns:
        rejects = parsed.where("reason IS NOT NULL").select(*reject_columns).distinct()
        if not rebuild:
            rejects = rejects.unionByName(published(spark, root, f"{name}_rejects"))
        publish(rejects, root, f"{name}_rejects")
    if cursor is not None:
        save_cursor(root, name, cursor(good))
    if not where:  # nothing has a key yet
        return written.drop("bucket")
    places = [(w["bucket"], w["buckets"], w["folder"]) for w in where.values()]
    publish(spark.createDataFrame(places, "bucket int, buckets long, folder string"), root, f"{name}_buckets")
    publish(files, root, f"{name}_files")
    return current(spark, root, name)


def parsed_rows(
    spark: SparkSession, base: str, tables: Sequence[str], root: str, name: str, parse: Callable[..., DataFrame], full_refresh: bool = False,
) -> tuple[DataFrame, bool]:
    """All rows of the first landed table as ``parse`` makes them, and whether this run added any.

    ``parse`` gets the landed ``tables`` and works row by row on the first; the others
    are looked up. Each landed file is parsed once and its rows are kept under
    ``<name>_parts``. Other tables that changed, known files that changed or went, and
    ``full_refresh`` have everything parsed again.
    """
    listed = [landed_files(spark, landing.table_path(base, t)).withColumn("place", F.lit(i)) for i, t in enumerate(tables)]
    files = reduce(DataFrame.unionByName, listed).checkpoint()
    known = published(spark, root, f"{name}_parsed_files") if newest_entry(spark, root, f"{name}_parsed_files") else None
    rows, folders = landing.read(spark, base, tables[0]), []
    if known is not None and not full_refresh:
        new = files.join(known, files.columns, "left_anti").checkpoint()
        if new.where("place > 0").isEmpty() and known.join(files, files.columns, "left_anti").isEmpty():
            folders = [r["folder"] for r in published(spark, root, f"{name}_parts").collect()]  # one for each run
            fresh = [r["file"] for r in new.collect()]
            if not fresh:
                return spark.read.option("mergeSchema", "true").parquet(*folders), False
            rows = landing.spread(spark.read.schema(rows.schema).parquet(*fresh))
    folder = f"{root}/{folder_name(name)}-parsed/{uuid.uuid4().hex}"
    parse(rows, *[landing.read(spark, base, t) for t in tables[1:]]).write.parquet(folder)
    folders.append(folder)
    publish(spark.createDataFrame([(f,) for f in folders], "folder string"), root, f"{name}_parts")
    publish(files, root, f"{name}_parsed_files")
    return spark.read.option("mergeSchema", "true").parquet(*folders), True
