"""Data audits of landing tables and of write-back round trips.

``audit_landing`` checks, over every row of each landing table, that records
parse and that their key and cursor paths resolve, and counts each kind of
failure per table and endpoint.  ``reconcile`` finds rows written to a
source that did not come back on the next read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.sources import landing, pages as P

# Key and cursor paths per (landing table, endpoint); endpoint None applies to
# every endpoint of the table.
AUDIT_PATHS = {
    ("export_lines", None): ("properties.$insert_id", "properties.time"),
    ("crm_records", None): ("id", "updatedAt"),
    ("desk_records", "tickets"): ("id", "updated_at"),
    ("desk_records", "ticket_events"): ("id", "created_at"),
    ("code_records", "issues"): ("id", "updated_at"),
    ("code_records", "pulls"): ("id", "updated_at"),
    ("code_records", "comments"): ("id", "updated_at"),
    ("code_records", "commits"): ("sha", "commit.author.date"),
    ("charge_pages", None): ("id", "created"),
}


def _checked(rows: DataFrame, table: str, endpoint: Column, record: Column) -> DataFrame:
    """Per landing record: parsed?, key text, cursor present?"""
    paths = {k: v for k, v in AUDIT_PATHS.items() if k[0] == table}
    leaves = {}
    for i, ((_, ep), (kp, cp)) in enumerate(paths.items()):
        leaves[f"k{i}"], leaves[f"c{i}"] = kp, cp
    df = rows.select(endpoint.alias("endpoint"), C.parse_json(record).alias("_v"))
    df = C.with_leaves(df, "_v", {"obj": "$", **leaves}, prefix="_")
    key, cur = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for i, ((_, ep), _) in enumerate(paths.items()):
        kt = C.json_text(*C.leaf(f"k{i}", "_"))
        cp = F.coalesce(F.col(f"_c{i}__k").isin("null"), F.lit(True))
        if ep is None:
            key, cur = kt, ~cp
        else:
            key = F.when(F.col("endpoint") == ep, kt).otherwise(key)
            cur = F.when(F.col("endpoint") == ep, ~cp).otherwise(cur)
    parsed = F.coalesce(F.col("_obj__k") == "object", F.lit(False))
    return df.select(F.lit(table).alias("table_name"), "endpoint", parsed.alias("parsed"),
                     F.when(parsed, key).alias("key"), F.when(parsed, F.coalesce(cur, F.lit(False))).alias("has_cursor"))


def _summarise(checked: DataFrame) -> DataFrame:
    """Counted per key first and then summed up, so that every table is read once."""
    per_key = checked.groupBy("table_name", "endpoint", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("parsed")).alias("_broken"),
        F.count_if(F.col("parsed") & ~F.col("has_cursor")).alias("_no_cursor"))
    keyed = F.coalesce(F.col("key") != "", F.lit(False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_key.groupBy("table_name", "endpoint").agg(
        total("_n").alias("records"), total("_broken").alias("unparseable"),
        total(F.when(~keyed, F.col("_n") - F.col("_broken"))).alias("null_keys"),
        F.count_if(keyed & (F.col("_n") > 1)).alias("duplicate_keys"), total("_no_cursor").alias("null_cursors"))


def audit_landing(tables: dict[str, DataFrame]) -> DataFrame:
    """Failure counts per landing table and endpoint, over whole tables."""
    parts = []
    if "export_lines" in tables:
        parts.append(_checked(tables["export_lines"], "export_lines", F.lit("events"), F.col("line")))
    if "crm_records" in tables:
        parts.append(_checked(tables["crm_records"], "crm_records", F.col("object_type"), F.col("record")))
    if "desk_records" in tables:
        parts.append(_checked(tables["desk_records"], "desk_records", F.col("endpoint"), F.col("payload")))
    if "code_records" in tables:
        parts.append(_checked(tables["code_records"], "code_records", F.col("endpoint"), F.col("payload")))
    if "charge_pages" in tables:
        pg = P.classify_pages(tables["charge_pages"])
        good = pg.filter(F.col("page_reason").isNull()).select("resource", F.explode("_records").alias("_rec"))
        bad = pg.filter(F.col("page_reason").isNotNull()).select("resource", F.lit(None).cast("string").alias("_rec"))
        parts.append(_checked(good.unionByName(bad), "charge_pages", F.col("resource"), F.col("_rec")))
    return _summarise(reduce(DataFrame.unionByName, parts))


def reconcile(written: DataFrame, read_back: DataFrame, mapping: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows written to a source that did not come back on the next read.

    ``mapping`` maps each written column to a dotted path in the read-back
    rows (for example ``email -> properties.email``).  Matching is NULL-safe
    on every mapped column.  Returns ``(missing, counts)`` where ``counts``
    has the written, read-back and missing row counts in one row.
    """
    rb = read_back.select(*[F.col(p).alias(f"_rb_{w}") for w, p in mapping.items()]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(w).eqNullSafe(F.col(f"_rb_{w}")) for w in mapping])
    missing = written.join(rb, cond, "left_anti")
    tag = lambda df, w, r, m: df.select(F.lit(w).alias("w"), F.lit(r).alias("r"), F.lit(m).alias("m"))
    counts = (tag(written, 1, 0, 0).unionByName(tag(read_back, 0, 1, 0)).unionByName(tag(missing, 0, 0, 1))
              .agg(F.sum("w").cast("bigint").alias("written"), F.sum("r").cast("bigint").alias("read_back"),
                   F.sum("m").cast("bigint").alias("missing")))
    return missing, counts


LANDING_TABLES = ("export_lines", "crm_records", "desk_records", "code_records", "charge_pages")


def audit_landing_at(spark, base: str) -> DataFrame:
    tables = {t: df for t in LANDING_TABLES if (df := landing.read_if_present(spark, base, t)) is not None}
    return audit_landing(tables)
