"""Cursors for incremental reads.

An incremental read keeps rows at or after a saved offset and saves the next
offset as the high-water mark of what it read.  These operators work per
source (a repository, an object type, an endpoint) with plain filters,
grouped maxima and joins, so offsets for any number of sources are computed
in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.session import shared_folder


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def since(df: DataFrame, cursor: str, offset=None, start=None, where: Column | None = None) -> DataFrame:
    """Rows whose cursor is at or after the bound.

    The bound is ``offset`` if given, else ``start``; with neither, every row
    passes the time test.  A NULL cursor fails when a bound exists.  ``where``
    adds an option filter (for example a state).  Plain filters, so a Parquet
    scan receives them as pushed predicates.
    """
    bound = offset if offset is not None else start
    out = df
    if bound is not None:
        out = out.filter(F.col(cursor) >= F.to_timestamp(F.lit(bound)))
    if where is not None:
        out = out.filter(where)
    return out


def since_lenient(df: DataFrame, cursor: str, offset) -> DataFrame:
    """Rows at or after ``offset``, plus rows whose cursor is NULL (unreadable)."""
    c = F.col(cursor)
    return df.filter(c.isNull() | (c >= F.to_timestamp(F.lit(offset))))


def next_cursor(
    df: DataFrame,
    cursor: str,
    by: Sequence[str] = (),
    previous: DataFrame | Mapping | None = None,
    lookback_seconds: int | None = None,
    name: str = "next_cursor",
) -> DataFrame:
    """High-water mark of a batch per source.

    ``previous`` gives the saved offset per source (a DataFrame with ``by``
    columns and ``previous``, or a mapping for a single source column).  A
    source with no rows keeps its previous offset.  With ``lookback_seconds``
    the offset is the maximum minus the lookback, never below the previous one.
    """
    agg = df.groupBy(*by).agg(F.max(cursor).alias("_max"), F.count(F.lit(1)).alias("_n"))
    prev = previous
    if isinstance(previous, Mapping):
        spark = df.sparkSession
        prev = spark.createDataFrame([(k, v) for k, v in previous.items()], [by[0], "previous"])
    if prev is not None:
        agg = prev.join(agg, list(by), "full_outer") if by else prev.crossJoin(agg)
    else:
        agg = agg.withColumn("previous", F.lit(None).cast(df.schema[cursor].dataType))
    high = F.col("_max")
    if lookback_seconds is not None:
        high = high - F.make_interval(secs=F.lit(lookback_seconds))
    nxt = F.when(high.isNull(), F.col("previous")).otherwise(
        F.when(F.col("previous").isNull(), high).otherwise(F.greatest(high, F.col("previous"))))
    return agg.select(*by, F.col("_max").alias("max_cursor"), nxt.alias(name), F.coalesce("_n", F.lit(0)).alias("records"))


def date_windows(spark: SparkSession, start: str, end: str, days: int = 7) -> DataFrame:
    """Inclusive date windows of ``days`` days from ``start``, the last cut at ``end``.

    Columns: ``window_no`` (0-based), ``window_start``, ``window_end``.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    starts = F.sequence(s, e, F.expr(f"INTERVAL {int(days)} DAYS"))
    w = spark.range(1).select(F.posexplode(starts).alias("window_no", "window_start"))
    return w.select(
        F.col("window_no").cast("int"), "window_start",
        F.least(F.date_add("window_start", days - 1), e).alias("window_end"))


def window_of(ts: Column | str, start: str, days: int = 7) -> Column:
    """The 0-based request window of a timestamp or date, as an equi-join key."""
    return F.floor(F.datediff(F.to_date(_c(ts)), F.to_date(F.lit(start))) / F.lit(days)).cast("int")


def clamp_per_page(per_page: int) -> int:
    """Page size accepted by paged APIs: 1..100."""
    return max(1, min(100, int(per_page)))


def bounded_batch(df: DataFrame, cursor: str, by: Sequence[str], per_page: int = 100, max_pages: int = 50, offset=None) -> DataFrame:
    """The first capped batch per source, oldest first, with all boundary ties.

    ``cap = per_page * max_pages``.  The boundary is the cursor of the cap-th
    row (the last row if fewer); the batch is every row at or before it.  A
    row is in the batch exactly when its ``rank`` is at most ``cap``, so Spark
    applies the limit per input partition before the shuffle (window group
    limit) and a large source never moves whole.  With ``offset`` only rows
    strictly after it are read, which is how the next batch resumes.
    """
    cap = clamp_per_page(per_page) * int(max_pages)
    rows = df.filter(F.col(cursor).isNotNull())
    if offset is not None:
        rows = rows.filter(F.col(cursor) > offset)
    w = Window.partitionBy(*by).orderBy(F.col(cursor))
    return rows.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= cap).drop("_rank")


def drain_bounded_batches(df: DataFrame, cursor: str, by: Sequence[str], per_page: int = 100, max_pages: int = 50) -> DataFrame:
    """What reading every row through repeated capped batches comes to: per
    source the number of non-empty ``batches``, the ``rows`` read and the last
    ``max_cursor``.

    A batch ends where the count of rows since its start reaches the cap, ties
    included. So the rows are counted per source and cursor value once, and each
    possible end gets the end of the batch after it. Following these steps in
    doubled strides takes as many passes over that small table as the number of
    batches has binary digits; each is a checkpoint.
    """
    cap, spark = clamp_per_page(per_page) * int(max_pages), df.sparkSession
    shared_folder(spark)  # checkpoints need one
    counts = df.filter(F.col(cursor).isNotNull()).groupBy(*by, cursor).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*by).orderBy(cursor).rowsBetween(Window.unboundedPreceding, 0)
    ends = counts.select(*by, cursor, F.sum("_n").over(upto).alias("_end")).checkpoint()
    totals = ends.groupBy(*by).agg(F.max("_end").alias("rows"), F.max(cursor).alias("max_cursor"))

    # A batch that starts behind ``_at`` rows ends at the first end that is at least ``_at + cap``, else at the last.
    starts = ends.select(*by, F.col("_end").alias("_at")).union(totals.select(*by, F.lit(0).cast("bigint")))
    marks = ends.select(*by, F.col("_end").alias("_mark"), F.col("_end").alias("_next"), F.lit(None).cast("bigint").alias("_at")).union(
        starts.select(*by, F.col("_at") + cap, F.lit(None).cast("bigint"), "_at"))
    back = Window.partitionBy(*by).orderBy(F.desc("_mark"), F.col("_next").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    steps = marks.withColumn("_next", F.last("_next", ignorenulls=True).over(back)).filter("_at IS NOT NULL")
    steps = steps.join(totals.select(*by, "rows"), list(by)).select(
        *by, "_at", F.coalesce("_next", "rows").alias("_next"), (F.col("_at") < F.col("rows")).cast("bigint").alias("batches"), "rows").checkpoint()
    while not steps.filter("_at = 0 AND _next < rows").isEmpty():
        onward = steps.select(*by, F.col("_at").alias("_next"), F.col("_next").alias("_then"), F.col("batches").alias("_more"))
        steps = steps.join(onward, [*by, "_next"]).select(
            *by, "_at", F.col("_then").alias("_next"), (F.col("batches") + F.col("_more")).alias("batches"), "rows").checkpoint()
    return steps.filter("_at = 0").select(*by, "batches").join(totals, list(by)).select(*by, "batches", "rows", "max_cursor")


def to_tombstones(df: DataFrame, deleted_at: str, offset, cursor: str = "cursor") -> DataFrame:
    """Rows deleted strictly after ``offset``, the deletion time copied into
    the cursor column.  Rows without a deletion time are dropped."""
    return (
        df.filter(F.col(deleted_at).isNotNull() & (F.col(deleted_at) > F.to_timestamp(F.lit(offset))))
        .withColumn(cursor, F.col(deleted_at))
    )
