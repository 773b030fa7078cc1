"""Cohort membership from successive full listings (snapshots).

Every weekly run lists each cohort's members in full.  A listing that shrank
to less than half of the cohort's last accepted listing is taken as
truncated and refused.  From the accepted listings these jobs build the
current membership, the membership history and the changes between
consecutive listings, all as joins on (cohort, member, run) so a large
cohort is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.sources import landing


def listings(snapshots: DataFrame) -> DataFrame:
    """Distinct members per (cohort, run); empty ids skipped, repeats collapsed."""
    return (snapshots.filter(F.col("distinct_id") != "")
            .select("cohort_id", "run_id", "distinct_id").distinct())


def accepted_runs(snapshots: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Accepted runs per cohort, with the previous and next accepted run and
    the run's position among them.

    A run is accepted unless it has fewer than ``min_ratio`` times the members
    of the cohort's latest accepted earlier run.  Acceptance depends on the
    previous decision, so it is a fold over each cohort's runs in order; the
    fold runs over one row per run (member counts), never over members.
    """
    counts = listings(snapshots).groupBy("cohort_id", "run_id").agg(F.count(F.lit(1)).alias("n"))
    names = snapshots.filter(F.col("distinct_id") != "").groupBy("cohort_id", "run_id").agg(F.max("cohort_name").alias("cohort_name"))
    runs = counts.groupBy("cohort_id").agg(F.array_sort(F.collect_list(F.struct("run_id", "n"))).alias("_runs"))
    init = F.struct(F.lit(None).cast("bigint").alias("last_n"), F.array().cast("array<bigint>").alias("acc"))

    def step(state, x):
        take = state["last_n"].isNull() | (x["n"] >= F.lit(min_ratio) * state["last_n"])
        return F.when(take, F.struct(x["n"].alias("last_n"), F.array_append(state["acc"], x["run_id"]).alias("acc"))).otherwise(state)

    folded = runs.select("cohort_id", F.aggregate("_runs", init, step)["acc"].alias("_acc"))
    acc = folded.select("cohort_id", F.posexplode("_acc").alias("idx", "run_id"))
    w = Window.partitionBy("cohort_id").orderBy("idx")
    acc = acc.select("cohort_id", "run_id", F.col("idx").cast("int"),
                     F.lag("run_id").over(w).alias("prev_run"), F.lead("run_id").over(w).alias("next_run"))
    return acc.join(names, ["cohort_id", "run_id"], "left")


def current_members(snapshots: DataFrame) -> DataFrame:
    """Members of each cohort's newest accepted listing."""
    acc = accepted_runs(snapshots).filter(F.col("next_run").isNull()).select("cohort_id", "run_id", "cohort_name")
    return listings(snapshots).join(acc, ["cohort_id", "run_id"]).select("cohort_id", "distinct_id", "cohort_name", "run_id")


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Inserts and deletes between consecutive accepted listings of each cohort."""
    acc = accepted_runs(snapshots).filter(F.col("prev_run").isNotNull()).select("cohort_id", "run_id", "prev_run")
    mem = listings(snapshots)
    now = mem.join(acc, ["cohort_id", "run_id"])
    before = mem.select("cohort_id", F.col("run_id").alias("prev_run"), "distinct_id")
    inserts = now.join(before, ["cohort_id", "prev_run", "distinct_id"], "left_anti").select(
        "cohort_id", "run_id", "distinct_id", F.lit("insert").alias("change"), F.col("prev_run").alias("previous_run_id"))
    was = before.join(acc, ["cohort_id", "prev_run"])
    deletes = was.join(mem, ["cohort_id", "run_id", "distinct_id"], "left_anti").select(
        "cohort_id", "run_id", "distinct_id", F.lit("delete").alias("change"), F.col("prev_run").alias("previous_run_id"))
    return inserts.unionByName(deletes)


def membership_history(snapshots: DataFrame) -> DataFrame:
    """Type 2 membership intervals over accepted runs; absence is a delete.

    Consecutive accepted runs in which a member is present form one interval
    (gaps and islands over the run positions); it ends at the next accepted
    run, NULL while the member is still present in the last one.
    """
    acc = accepted_runs(snapshots).select("cohort_id", "run_id", "idx")
    present = listings(snapshots).join(acc, ["cohort_id", "run_id"])
    w = Window.partitionBy("cohort_id", "distinct_id").orderBy("idx")
    islands = present.withColumn("_island", F.col("idx") - F.row_number().over(w))
    spans = islands.groupBy("cohort_id", "distinct_id", "_island").agg(
        F.min_by("run_id", "idx").alias("valid_from_run"), (F.max("idx") + 1).alias("_end_idx"))
    ends = acc.select("cohort_id", F.col("idx").alias("_end_idx"), F.col("run_id").alias("valid_to_run"))
    out = spans.join(ends, ["cohort_id", "_end_idx"], "left")
    return out.select("cohort_id", "distinct_id", "valid_from_run", "valid_to_run",
                      F.col("valid_to_run").isNull().alias("is_current"))


def member_activity(members: DataFrame, events: DataFrame) -> DataFrame:
    """Event count and last event time per current cohort member.

    Events are reduced to one row per user first (combined map-side, so a
    very active user is summed per partition before the shuffle), then joined
    to the members.
    """
    per_user = events.groupBy("distinct_id").agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event_time"))
    j = members.select("cohort_id", "distinct_id").join(per_user, "distinct_id", "left")
    return j.select("cohort_id", "distinct_id", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "last_event_time")


def _snap(spark, base):
    return landing.read(spark, base, "member_snapshots")


def current_members_at(spark, base: str) -> DataFrame:
    return current_members(_snap(spark, base))


def snapshot_diff_at(spark, base: str) -> DataFrame:
    return snapshot_diff(_snap(spark, base))


def membership_history_at(spark, base: str) -> DataFrame:
    return membership_history(_snap(spark, base))


def member_activity_at(spark, base: str) -> DataFrame:
    from tablesync.plans import events
    return member_activity(current_members_at(spark, base), events.current_events_at(spark, base))
