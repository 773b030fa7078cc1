"""How people use the product: sessions, a purchase funnel and weekly retention,
from the current events table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync import session
from tablesync.plans import events

FUNNEL = ("Page Viewed", "Add To Cart", "Checkout Started", "Purchase")


def of_users(current: DataFrame) -> DataFrame:
    """Events with a time and a user."""
    return current.filter("event_time IS NOT NULL AND distinct_id != ''").select("distinct_id", "event", "event_time")


def sessions(current: DataFrame) -> DataFrame:
    """Sessions per user, split where more than thirty minutes pass without an event.

    Events of one half hour can't be further apart than that, so they are
    counted first, on the side that reads them. What is left per user to put in
    order is bounded by time, not by how much the user does.
    """
    half_hour = F.floor(F.unix_micros("event_time") / 1_800_000_000)
    slots = of_users(current).groupBy("distinct_id", half_hour.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("n"))
    by_time = Window.partitionBy("distinct_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    numbered = slots.withColumn("new", F.coalesce(gap > 1_800_000_000, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(by_time))
    found = numbered.groupBy("distinct_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events"))
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return found.select("distinct_id", "session_start", "session_end", "events", seconds.alias("duration_seconds"))


def funnel(current: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Users who reach each step, every one strictly later than the step before.

    ``current`` is read once per step.
    """
    spark, rows = current.sparkSession, of_users(current)
    reached, counts = None, None
    for number, name in enumerate(steps, 1):
        step = rows.filter(F.col("event") == name)
        if reached is not None:
            step = step.join(reached, "distinct_id").filter("event_time > reached")
        reached = step.groupBy("distinct_id").agg(F.min("event_time").alias("reached"))
        count = reached.agg(F.count("*").alias("users")).select(F.lit(number).alias("step"), F.lit(name).alias("event"), "users")
        counts = count if counts is None else counts.union(count)
    before = F.lag("users").over(Window.orderBy("step"))  # a row per step
    return counts.select("step", "event", "users", (F.col("users") / F.nullif(before, F.lit(0))).alias("conversion"))


def retention(current: DataFrame) -> DataFrame:
    """Users active again, per week of their first event and weeks since."""
    weeks = of_users(current).select("distinct_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("distinct_id"))  # a row per user and week
    later = weeks.withColumn("cohort_week", first).groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("users"))
    size = F.first("users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return later.withColumn("retention", F.col("users") / size)


def sessions_at(spark, base: str) -> DataFrame:
    return sessions(events.current_events_at(spark, base))


def funnel_at(spark, base: str) -> DataFrame:
    """The funnel over the landing; its few columns are written once, not parsed per step."""
    path = session.work_dir(spark, f"funnel-{uuid.uuid4().hex}")
    events.current_events_at(spark, base).filter(F.col("event").isin(*FUNNEL)).select("distinct_id", "event", "event_time").write.parquet(path)
    return funnel(spark.read.parquet(path))


def retention_at(spark, base: str) -> DataFrame:
    return retention(events.current_events_at(spark, base))
