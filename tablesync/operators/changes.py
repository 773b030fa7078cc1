"""Change application: keep destination tables equal to a change feed.

Semantics (slowly changing dimensions):

* Changes of a key are ordered by ``(sequence, is_delete, *tiebreak)``; the
  greatest wins, so a delete beats an upsert with the same sequence.  NULL
  sequences sort lowest.  Arrival order never matters.
* Type 1 keeps the winning change per key and drops keys whose winner is a
  delete.  A later upsert revives a deleted key; a tombstone still blocks an
  older, late upsert.
* Type 2 keeps every version of a key with ``valid_from``/``valid_to``
  (exclusive, NULL while open) and ``is_current``.  One change survives per key
  and sequence value; consecutive upserts with equal tracked columns collapse
  into the earlier one; a delete closes the open version.

Type 1 is a grouped ``max_by`` rather than a window: the aggregation is
combined map-side, so a key that holds a large share of all changes is reduced
per input partition before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, ArrayType, DataType


def _contains_map(dt: DataType) -> bool:
    if isinstance(dt, MapType):
        return True
    if isinstance(dt, StructType):
        return any(_contains_map(f.dataType) for f in dt.fields)
    if isinstance(dt, ArrayType):
        return _contains_map(dt.elementType)
    return False


def comparable(c: Column, dt: DataType) -> Column:
    """A form of ``c`` that Spark can compare and hash.

    Maps are neither comparable nor hashable, so they are turned into their
    entries sorted by key, recursively.
    """
    if isinstance(dt, MapType):
        entries = F.map_entries(c)
        if _contains_map(dt.valueType):
            entries = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], dt.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dt, StructType) and _contains_map(dt):
        return F.struct(*[comparable(c[f.name], f.dataType).alias(f.name) for f in dt.fields])
    if isinstance(dt, ArrayType) and _contains_map(dt.elementType):
        return F.transform(c, lambda x: comparable(x, dt.elementType))
    return c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (map-side combined)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    won = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_w"))
    return won.select("_w.*")


def scd1(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Column | str,
    tiebreak: Sequence[Column | str] = (),
    is_delete: Column | str | None = None,
    keep_tombstones: bool = False,
) -> DataFrame:
    """Type 1: the latest change per key, deletes applied.

    ``is_delete`` marks tombstone rows.  With ``keep_tombstones`` the winning
    tombstones stay in the output (with ``_is_delete`` true) so that a later
    run can block late, older upserts; otherwise they are dropped.
    """
    seq = F.col(sequence_by) if isinstance(sequence_by, str) else sequence_by
    dele = F.lit(False) if is_delete is None else (F.col(is_delete) if isinstance(is_delete, str) else is_delete)
    tagged = changes.withColumn("_is_delete", F.coalesce(dele, F.lit(False)))
    for k in keys:
        tagged = tagged.filter(F.col(k).isNotNull())
    won = latest_per_key(tagged, keys, [seq, F.col("_is_delete"), *tiebreak])
    if keep_tombstones:
        return won
    return won.filter(~F.col("_is_delete")).drop("_is_delete")


def _shift(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], bucket: str | None,
           direction: str, prefix: str) -> DataFrame:
    """Add ``<prefix><col>``: each column's value on the previous (``lag``) or
    next (``lead``) row of the same key in ``order``.

    Without ``bucket`` this is a window per key.  With ``bucket`` (a column
    that grows with ``order``) the window runs per key and bucket, so one key
    with a very long history is spread over many tasks; the rows at bucket
    edges take their neighbour from a small table of each bucket's first and
    last row, shifted over the buckets of the key.
    """
    fn = F.lag if direction == "lag" else F.lead
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return df.select("*", *[fn(c).over(w).alias(prefix + c) for c in cols])
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    edge = F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(
        F.col(order).asc() if direction == "lag" else F.col(order).desc()))
    inner = df.select("*", *[fn(c).over(w).alias(prefix + c) for c in cols], (edge == 1).alias("_edge"))
    pick = F.max_by if direction == "lag" else F.min_by
    ends = df.groupBy(*keys, bucket).agg(pick(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_end"))
    over_buckets = Window.partitionBy(*keys).orderBy(bucket)
    neighbour = ends.select(*keys, bucket, fn("_end").over(over_buckets).alias("_nb"))
    j = inner.join(neighbour, [*keys, bucket], "left")
    return j.select(*[c for c in inner.columns if c not in [prefix + x for x in cols] and c != "_edge"],
                    *[F.when(F.col("_edge"), F.col("_nb")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols])


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str],
    tiebreak: Sequence[Column | str] = (),
    is_delete: Column | str | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    split_by: Column | None = None,
) -> DataFrame:
    """Type 2: every distinct version per key with its validity interval.

    Rows with a NULL key or sequence are rejects and are dropped here.  The
    change log is first reduced to one change per key and sequence value
    (delete first, then ``tiebreak``); consecutive upserts whose ``tracked``
    columns are equal (NULL equals NULL, maps compared as sets of entries)
    collapse into the earlier; each remaining upsert is a version whose
    interval ends at the next change of the key.

    ``split_by`` (an expression of the sequence that grows with it, such as
    its month) splits each key's history into buckets for the ordered steps,
    so a key with a very long history does not land whole in one task.
    """
    dele = F.lit(False) if is_delete is None else (F.col(is_delete) if isinstance(is_delete, str) else is_delete)
    log = changes.withColumn("_is_delete", F.coalesce(dele, F.lit(False)))
    log = log.filter(F.col(sequence_by).isNotNull())
    for k in keys:
        log = log.filter(F.col(k).isNotNull())
    log = latest_per_key(log, [*keys, sequence_by], [F.col("_is_delete"), *tiebreak])

    types = dict((f.name, f.dataType) for f in log.schema.fields)
    sig = F.struct(*[comparable(F.col(c), types[c]).alias(c) for c in tracked])
    log = log.withColumn("_sig", F.when(~F.col("_is_delete"), sig))
    bucket = None
    if split_by is not None:
        log = log.withColumn("_bucket", split_by)
        bucket = "_bucket"
    marked = _shift(log, keys, sequence_by, ["_sig", "_is_delete"], bucket, "lag", "_prev")
    # An upsert starts a version unless the previous change is an upsert with
    # the same tracked values.
    starts = (~F.col("_is_delete")) & (F.col("_prev_is_delete").isNull() | F.col("_prev_is_delete")
                                       | ~F.col("_prev_sig").eqNullSafe(F.col("_sig")))
    # Keep version starts and deletes; a version ends at the next kept change.
    kept = marked.withColumn("_starts", starts).filter(F.col("_starts") | F.col("_is_delete"))
    kept = kept.withColumn("_seq", F.col(sequence_by))
    out = _shift(kept, keys, sequence_by, ["_seq"], bucket, "lead", "_next").withColumnRenamed("_next_seq", valid_to)
    out = out.filter(F.col("_starts"))
    out = out.withColumnRenamed(sequence_by, valid_from) if valid_from != sequence_by else out
    out = out.withColumn("is_current", F.col(valid_to).isNull())
    return out.drop("_sig", "_starts", "_is_delete", "_prev_sig", "_prev_is_delete", "_seq", "_bucket")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str] = ()) -> DataFrame:
    """Classify keys between two snapshots as insert, update or delete.

    Unchanged keys give no row.  ``compare`` lists the columns whose change
    makes an update (none: keys only, so only inserts and deletes).
    """
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare]).withColumn("_in_old", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in compare]).withColumn("_in_new", F.lit(True))
    j = o.join(n, on=list(keys), how="full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(~same, "update")
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(*keys, "change")


def apply_snapshot(rows: DataFrame, keys: Sequence[str], run: str, scope: Sequence[str] = (), tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The table as its newest snapshot has it: per ``scope``, only the rows of
    the greatest ``run``, one per key.  Keys that the newest snapshot lacks are gone."""
    newest = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in scope]).agg(F.max(run).alias("_newest"))
    same = F.col(run) == F.col("_newest")
    for c in scope:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return latest_per_key(rows.join(newest, same).select(*rows.columns), [*scope, *keys], tiebreak)
