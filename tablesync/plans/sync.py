"""Sync every configured table in its own mode, in one pass over each source.

The parameter matrix (``sync_params``) configures the targets: one row per
target with its source table, options, destination template and optional
overrides of keys, sequence column and SCD type.  One source table may feed
several targets (for example one place search per city).

The landed rows of a source are parsed once, however many targets it has.  An
index of the targets' option values then sends each row to every target that it
matches, and all targets with the same settings are built and written together:

* ``append``: rows as landed, typed;
* ``snapshot``: the latest record per key (type 1) or the history of
  fetched versions (type 2);
* ``cdc`` / ``cdc_with_deletes``: change application of type 1 or 2 on the
  resolved keys and sequence, deletes applied where the source has them.

A later run parses only files that landed since, and leaves the targets of a
source alone if neither its rows nor their settings changed.  A full refresh
does everything again.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tablesync import session
from tablesync.operators import changes
from tablesync.operators.incremental import parsed_rows
from tablesync.operators.publish import newest_entry, publish, published, register
from tablesync.plans import code, crm, desk, events, geocodes, params, payments, places, routes
from tablesync.sources import landing

# Source field names (as written in settings) to the column that holds them.
FIELD_ALIASES = {
    "$insert_id": "insert_id",
    "properties.time": "event_time",
    "updatedAt": "seq",
}
REPORT = "param_id bigint, destination string, ingestion_type string, scd_type string, row_count bigint"


class Source(NamedTuple):
    """Where a source table's rows come from and which options choose among them."""

    tables: tuple[str, ...]
    parse: Callable[..., DataFrame]
    tiebreak: tuple[str, ...]  # decides between versions of equal sequence
    by: dict[str, str] = {}  # option to the column that must equal it
    since: str | None = None  # column that the option start_date bounds
    deletes: str | None = None  # flag of deleted rows


def _crm(object_type: str) -> Source:
    rows = lambda records, properties: crm.crm_changes(records.where(F.col("object_type") == object_type), properties)
    return Source(("crm_records", "crm_properties"), rows, ("fetched_at", "record_id"), deletes="is_delete")


# Columns named _by_... only choose rows; no target has them.
SOURCES = {
    "places": Source(
        ("places",), lambda p: places.flatten(p.withColumn("_by_search", F.col("search_id")), "_by_search").withColumnRenamed("place_id", "id"),
        ("fetched_at",), {"search": "_by_search"}),
    "geocoder": Source(
        ("geocodes",), lambda g: geocodes.flatten(g.withColumn("_by_address", F.lower(F.trim("query_address"))), "fetched_at", "_by_address"),
        ("request_id", "result_index"), {"address": "_by_address"}),
    "distance_matrix": Source(("matrix_responses",), routes.flatten, ("request_id",), {"request": "request_id"}),
    "issues": Source(
        ("code_records",), code.issue_rows, ("fetched_at", "row_id"), {"owner": "owner", "repo": "repo", "state": "state"}, "updated_at"),
    "export_lines": Source(("export_lines",), events.event_versions, ("processing_time_ms", "line_id")),
    "contacts": _crm("contacts"),
    "companies": _crm("companies"),
    "deals": _crm("deals"),
    "tickets": Source(("desk_records",), desk.ticket_versions, ("fetched_at", "row_id"), since="updated_at"),
    "charges": Source(("charge_pages",), payments.charge_versions, ("fetched_at", "page_id", "position")),
}


def route(rows: DataFrame, targets: Sequence[tuple[int, dict, dict]], by: dict[str, str]) -> DataFrame:
    """Each row once for every target that it matches, with the ``target`` and its ``options``.

    A target is its number, the values that it wants in the columns of ``by``, and its
    options. Rows meet targets by an equality join on these values, once for each set
    of columns that some target chooses by.
    """
    key = lambda wanted: [x for name in sorted(wanted) for x in (name, wanted[name])]
    index = [(n, key(wanted), options) for n, wanted, options in targets if None not in wanted.values()]
    chosen = sorted({tuple(sorted(wanted)) for _, wanted, _ in targets})
    values = [F.array(*[x for name in names for x in (F.lit(name), F.col(by[name]).cast("string"))]).cast("array<string>") for names in chosen]
    index = rows.sparkSession.createDataFrame(index, "target long, _key array<string>, options map<string, string>")
    return rows.withColumn("_key", F.explode(F.array(*values))).join(index, "_key").drop("_key")


def matching_requests(matrix: DataFrame, targets: Sequence[tuple[int, dict]]) -> dict[int, str]:
    """Per target, the request with the newest OK response to its ``mode``, ``origins``
    and ``destinations`` (lists separated by ``|``, each an address or its end)."""
    wanted = [(n, {"mode": options["mode"]} if "mode" in options else {}, options) for n, options in targets]
    found = route(matrix.where("status = 'OK'"), wanted, {"mode": "mode"})
    for option, column in (("origins", "origin_addresses"), ("destinations", "destination_addresses")):
        found = found.where(f"""options['{option}'] IS NULL OR forall({column}, a ->
            exists(split(options['{option}'], '[|]'), e -> endswith(lower(a), lower(trim(e)))))""")
    newest = found.groupBy("target").agg(F.expr("max_by(request_id, struct(fetched_at, request_id))").cast("string"))
    return dict(map(tuple, newest.collect()))  # one row for each target


def _wanted(source: Source, table: str, target: Row, requests: dict[int, str]) -> dict[str, str | None]:
    """The values that a target wants in the columns its source is chosen by."""
    options = dict(target["options"] or {})
    if table == "places":
        options["search"] = str(target["param_id"])
    if table == "distance_matrix":
        options["request"] = requests.get(target["param_id"])
    if options.get("address"):
        options["address"] = options["address"].strip(" ").lower()
    if options.get("state") == "all":
        del options["state"]
    return {name: options[name] for name in source.by if name in options}


def _col(name: str) -> str:
    return FIELD_ALIASES.get(name, name)


def apply_mode(rows: DataFrame, keys: list[str], sequence: str | None, mode: str, scd_type: str | None,
               delete_flag: str | None, tiebreak: list[str] = ()) -> DataFrame:
    """Apply one target's ingestion mode to its change rows.  Versions of equal
    sequence are decided by ``tiebreak``, then by a hash of the row."""
    keys = [_col(k) for k in keys or []]
    seq = _col(sequence) if sequence else None
    if mode == "append" or not keys:
        return rows
    if mode == "snapshot":
        seq = seq or "fetched_at"
    if mode not in ("append", "snapshot", "cdc", "cdc_with_deletes"):
        raise ValueError(f"unknown ingestion mode {mode!r}")
    dele = delete_flag if mode == "cdc_with_deletes" else None
    if seq not in rows.columns:
        rows = rows.withColumn(seq, F.lit(None).cast("timestamp"))
    hashable = [c for c in rows.columns if c not in keys and not isinstance(rows.schema[c].dataType, MapType)]
    rows = rows.withColumn("_row_hash", F.xxhash64(*hashable))
    if scd_type == "SCD_TYPE_2":
        tracked = [c for c in rows.columns if c not in set(keys) | {seq, "fetched_at", "row_id", "record_id", "line_id",
                                                                    "page_id", "position", "is_delete", "seq", "_row_hash"}]
        return changes.scd2(rows, keys, seq, tracked=tracked, tiebreak=[*tiebreak, "_row_hash"], is_delete=dele).drop("_row_hash")
    return changes.scd1(rows, keys, seq, tiebreak=[*tiebreak, "_row_hash"], is_delete=dele).drop("_row_hash")


def sync_source(spark: SparkSession, base: str, root: str, table: str, targets: list[Row], full_refresh: bool = False) -> list[tuple]:
    """Bring all targets of one source table up to date; a row of :data:`REPORT` for each."""
    source = SOURCES[table]
    rows, changed = parsed_rows(spark, base, source.tables, root, f"source_{table}", source.parse, full_refresh)
    settings = json.dumps([t.asDict() for t in targets], sort_keys=True)
    if not changed and newest_entry(spark, root, f"report_{table}"):
        last = published(spark, root, f"report_{table}").where(F.col("settings") == settings).drop("settings").collect()
        if last:
            return [tuple(r) for r in last]

    requests = {}
    if table == "distance_matrix":
        requests = matching_requests(landing.read(spark, base, source.tables[0]), [(t["param_id"], dict(t["options"] or {})) for t in targets])
    alike = defaultdict(list)
    for t in targets:
        alike[tuple(t["primary_keys"] or ()), t["sequence_by"], t["ingestion_type"], t["scd_type"]].append(t)
    run, entries, report = uuid.uuid4().hex, [], []
    for number, ((keys, sequence, mode, scd_type), members) in enumerate(alike.items()):
        found = route(rows, [(t["param_id"], _wanted(source, table, t, requests), dict(t["options"] or {})) for t in members], source.by)
        if source.since:
            found = found.where(f"options['start_date'] IS NULL OR {source.since} >= to_timestamp(options['start_date'])")
        found = found.drop("options", *[c for c in rows.columns if c.startswith("_by_")])
        built = apply_mode(found, keys and ["target", *keys], sequence, mode, scd_type, source.deletes, source.tiebreak)
        folder = f"{root}/targets/{run}/{table}-{number}"
        # Small targets get one file each, large ones are split over several tasks.
        built.hint("rebalance", F.col("target")).write.partitionBy("target").parquet(f"{folder}/rows")
        counts = dict(map(tuple, spark.read.schema(built.schema).parquet(f"{folder}/rows").groupBy("target").count().collect()))
        if len(counts) < len(members):  # tables without rows still have columns
            spark.createDataFrame([], built.drop("target").schema).write.parquet(f"{folder}/none")
        for t in members:
            n = counts.get(t["param_id"], 0)
            entries.append((t["destination"], f"{folder}/rows/target={t['param_id']}" if n else f"{folder}/none", run, n))
            report.append((t["param_id"], t["destination"], mode, scd_type, n))
    register(spark, root, entries)
    publish(spark.createDataFrame(report, REPORT).withColumn("settings", F.lit(settings)), root, f"report_{table}")
    return report


def sync_tables(
    spark: SparkSession, base: str, root: str, param_ids: list[int] | None = None, concurrency: int = 4, full_refresh: bool = False,
) -> DataFrame:
    """Sync every configured target; one row per target.  One whose source
    table is unknown is listed without a row count.

    Sources are independent Spark jobs, so up to ``concurrency`` of them are
    submitted at once from driver threads and share the cluster.
    """
    p = landing.read(spark, base, "sync_params")
    if param_ids is not None:
        p = p.filter(F.col("param_id").isin(list(param_ids)))
    conf = (params.resolve_settings(p).join(params.destinations(p), "param_id")
            .join(p.select("param_id", "source_table", "options"), "param_id").orderBy("param_id"))
    # The configuration is one row per target, so it is read on the driver.
    by_source = defaultdict(list)
    for t in conf.collect():
        by_source[t["source_table"]].append(t)

    def one(table: str) -> list[tuple]:
        if table not in SOURCES:
            return [(t["param_id"], t["destination"], t["ingestion_type"], t["scd_type"], None) for t in by_source[table]]
        return sync_source(spark, base, root, table, by_source[table], full_refresh)

    with ThreadPoolExecutor(max_workers=max(1, int(concurrency))) as pool:
        out = [row for rows in pool.map(one, by_source) for row in rows]
    return spark.createDataFrame(sorted(out, key=lambda row: row[0]), REPORT)


def sync_tables_at(spark, base: str) -> DataFrame:
    return sync_tables(spark, base, session.work_dir(spark, "targets", base))
