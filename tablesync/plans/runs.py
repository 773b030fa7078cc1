"""Sync runs: each job builds its table from a landing folder and keeps the table,
what it set aside and the next cursor in the shared work folder.

The tables themselves are defined in the other modules of this package.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync import session
from tablesync.operators import changes
from tablesync.operators.incremental import sync_new_rows
from tablesync.operators.publish import keep, newest_entry, publish, published
from tablesync.plans import billing, chains, code, cohorts, crm, desk, events, geocodes, payments, places, profiles
from tablesync.sources import landing


def tables(spark: SparkSession, base: str) -> str:
    """Where the runs over ``base`` keep their tables."""
    return session.work_dir(spark, "tables", base)


def _greatest(column: str, *by: str):
    """The greatest ``column`` per ``by`` as the next cursor."""
    return lambda table: table.groupBy(*by).agg(F.max(column).alias("next_cursor"))


def page_chains(spark: SparkSession, base: str) -> DataFrame:
    """The order of recorded pages; good answers that no chain reaches are set aside."""
    root = tables(spark, base)
    found = chains.answers(landing.read(spark, base, "api_responses")).checkpoint()
    order = chains.page_chains(found).checkpoint()
    return keep(root, "page_chains", order, chains.unreached(found, order))


def recorded_pages(spark: SparkSession, base: str) -> DataFrame:
    """The pages of all recorded chains, in order, as fetching them would bring them."""
    return chains.pages_in_order(landing.read(spark, base, "api_responses"), chains.page_chains_at(spark, base))


def product_events(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    """Events; the next request window starts the day after the latest one."""
    return sync_new_rows(
        spark, base, "export_lines", tables(spark, base), "events", lambda lines: events.typed_lines(events.classify_lines(lines)),
        ["insert_id"], ["event_time", "processing_time_ms", "line_id"], ["line_id", "reason", "chunk_from"],
        lambda new: events.next_window_offset(new).withColumnRenamed("next_offset", "next_cursor"), full_refresh,
    ).select(*events.EVENT_COLUMNS)


def charges(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    return sync_new_rows(
        spark, base, "charge_pages", tables(spark, base), "charges", payments.charge_rows, ["id"], ["fetched_at", "page_id", "position"],
        ["page_id", "reason"], payments.next_created_cursor, full_refresh,
    ).select(*payments.CHARGE_COLUMNS)


def payment_customers(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    return sync_new_rows(
        spark, base, "charge_pages", tables(spark, base), "customers", payments.customer_rows, ["id"], ["fetched_at", "page_id", "position"],
        ["page_id", "reason"], payments.next_created_cursor, full_refresh,
    ).select(*payments.CUSTOMER_COLUMNS)


def billing_objects(spark: SparkSession, base: str) -> DataFrame:
    pages = landing.read(spark, base, "list_pages")
    return keep(tables(spark, base), "billing_objects", billing.billing_objects(pages), billing.page_rejects(pages), billing.next_cursors)


def invoices(spark: SparkSession, base: str) -> DataFrame:
    pages = landing.read(spark, base, "list_pages")
    return keep(tables(spark, base), "invoices", billing.invoices(pages), billing.invoice_rejects(pages))


def crm_objects(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    """CRM objects. Deleted ones stay in the kept table, so that late changes revive
    none; all properties do too, so that the catalog may change."""
    kept = sync_new_rows(
        spark, base, "crm_records", tables(spark, base), "crm_objects", crm.parse_records, ["object_type", "id"],
        ["seq", "is_delete", "fetched_at", "record_id"], ["record_id", "object_type", "reason"], _greatest("updated_at", "object_type"), full_refresh)
    return crm.cut_to_catalog(kept.where("NOT is_delete"), landing.read(spark, base, "crm_properties")).select(*crm.OBJECT_COLUMNS)


def crm_object_history(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "crm_object_history", crm.object_history_at(spark, base))


def crm_tombstones(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "crm_tombstones", crm.tombstones_at(spark, base), cursor=_greatest("archived_at"))


def tickets(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    return sync_new_rows(
        spark, base, "desk_records", tables(spark, base), "tickets", desk.ticket_rows, ["id"], ["updated_at", "fetched_at", "row_id"],
        ["row_id", "reason"], lambda new: new.agg(F.max(F.unix_seconds("updated_at")).alias("next_cursor")), full_refresh,
    ).select(*desk.TICKET_COLUMNS)


def ticket_history(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "ticket_history", desk.ticket_history_at(spark, base))


def ticket_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comments; the cursor covers all audits, with or without comments."""
    rows = landing.read(spark, base, "desk_records")
    audits = desk.cursor_epoch(rows.filter("endpoint = 'ticket_events'")).select(F.col("next_offset").alias("next_cursor"))
    return keep(tables(spark, base), "ticket_comments", desk.current_comments(rows), cursor=lambda _: audits)


def desk_directory(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "desk_directory", desk.directory_at(spark, base), cursor=desk.next_offsets)


def _with_lookback(table: DataFrame) -> DataFrame:
    """Per repository, the latest update less the lookback."""
    return table.groupBy("owner", "repo").agg(code.reread_from(F.max("updated_at")).alias("next_cursor"))


def issues(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "issues", code.current_issues_at(spark, base), cursor=_with_lookback)


def issue_comments(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "issue_comments", code.current_comments_at(spark, base), cursor=_with_lookback)


def commits(spark: SparkSession, base: str) -> DataFrame:
    """Commits; a run appends those that the table lacks."""
    rows, root = landing.read(spark, base, "code_records"), tables(spark, base)
    path = f"{root}/commits"
    known = landing.unless_missing(lambda: spark.read.parquet(path))
    code.append_commits(rows, known).write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    publish(code.commit_offsets(table), root, "commits_cursor")
    return table


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles; the kept table also has the time of the load."""
    records = landing.read(spark, base, "profile_records")
    stamped = profiles.stamp_load_time(profiles.current_profiles(records), dt.datetime.now(dt.timezone.utc))
    return keep(tables(spark, base), "profiles", stamped, profiles.profile_rejects(records)).select(*profiles.PROFILE_COLUMNS)


def places_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Places. An empty listing is refused, so it can't replace a good table."""
    found = landing.read(spark, base, "places")
    if found.isEmpty():
        raise ValueError("the places listing is empty; any table from an earlier run stays")
    return keep(tables(spark, base), "places", places.snapshot(found))


def scored_places(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "scored_places", places.score_at(spark, base))


def cohort_members(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "cohort_members", cohorts.current_members_at(spark, base))


def cohort_history(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "cohort_history", cohorts.membership_history_at(spark, base))


def flat_geocodes(spark: SparkSession, base: str) -> DataFrame:
    results = landing.read(spark, base, "geocodes")
    return keep(tables(spark, base), "geocodes", geocodes.flatten(results), geocodes.failed_requests(results))


def event_fields(spark: SparkSession, base: str) -> DataFrame:
    return keep(tables(spark, base), "event_fields", *events.coerce_event_fields(landing.read(spark, base, "export_lines")))


def contact_properties(spark: SparkSession, base: str) -> DataFrame:
    properties = landing.read(spark, base, "crm_properties")
    typed, rejects = crm.typed_properties(crm.current_objects_at(spark, base), properties, "contacts")
    return keep(tables(spark, base), "contact_properties", typed.select(*crm.CONTACT_COLUMNS), rejects)


def events_since(spark: SparkSession, base: str) -> DataFrame:
    """Lines without a readable time are read, but don't move the cursor."""
    return keep(tables(spark, base), "recent_events", events.events_since_lenient_at(spark, base), cursor=_greatest("event_time"))


def profiles_since(spark: SparkSession, base: str) -> DataFrame:
    """Profiles without a readable time are read, but don't move the cursor."""
    return keep(tables(spark, base), "recent_profiles", profiles.since_lenient_at(spark, base), cursor=_greatest("last_seen"))


def daily_issue_runs(spark: SparkSession, base: str, until: str | None = None) -> DataFrame:
    """Sync issues day by day and report per repository and day what was ``taken``
    and ``skipped`` and the cursor saved then.

    The rows landed on a day (UTC) are one run. It takes those updated at or after
    the repository's saved cursor and those without a readable time, and upserts
    them. The cursor then moves to the latest update taken less the lookback, never
    back. ``until`` is the last day to do.

    A later call, in whatever session, goes on from the saved cursors. Where rows
    have landed on a day that was done, the repository is done again from that day
    on, from the cursor saved before it. Counts of landed rows tell these days; only
    their payloads are read.

    The latest update of a day moves the cursor only if it was taken, and less the
    lookback only if it lies beyond. So each day's cursor is the greatest over the
    days before, and all days are done at once.
    """
    root, repo = tables(spark, base), ["owner", "repo"]
    rows = landing.read(spark, base, "code_records").filter("endpoint IN ('issues', 'pulls')").withColumn("run_date", F.to_date("fetched_at"))
    if until:
        rows = rows.filter(F.col("run_date") <= F.lit(until).cast("date"))
    landed = rows.groupBy(*repo, "run_date").agg(F.count("*").alias("landed")).checkpoint()
    done, redo = None, landed
    if newest_entry(spark, root, "issue_days"):
        redo = landed.join(published(spark, root, "issue_days"), landed.columns, "left_anti")
        done = published(spark, root, "issue_runs")
    redo = redo.groupBy(*repo).agg(F.min("run_date").alias("since"))
    first = redo.agg(F.min("since")).first()[0]
    if first is None and done is not None:
        return done
    if done is not None:
        rows = rows.filter(F.col("fetched_at") >= F.lit(first).cast("timestamp"))  # files of earlier days aren't read
        done = done.join(redo, repo, "left").where("since IS NULL OR run_date < since").drop("since")
    versions = code.issue_rows(rows.join(redo, repo).where("run_date >= since").drop("since", "run_date"))
    versions = versions.filter("id IS NOT NULL").withColumn("run_date", F.to_date("fetched_at"))
    staged = f"{root}/issue-versions-{uuid.uuid4().hex}"
    versions.write.parquet(staged)  # parsed once, read for the cursors and for the rows
    versions = spark.read.schema(versions.schema).parquet(staged)

    days = versions.groupBy(*repo, "run_date").agg(code.reread_from(F.max("updated_at")).alias("reach"))
    before = Window.partitionBy(*repo).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.max("reach").over(before).alias("cursor"))
    if done is not None:
        saved = done.groupBy(*repo).agg(F.max("next_cursor").alias("saved"))
        days = days.join(saved, repo, "left").withColumn("cursor", F.greatest("cursor", "saved")).drop("saved")
    marked = versions.join(days, [*repo, "run_date"]).withColumn("take", F.expr("updated_at IS NULL OR cursor IS NULL OR updated_at >= cursor"))

    taken = marked.filter("take").select(*code.ISSUE_COLUMNS, "fetched_at", "row_id")
    if newest_entry(spark, root, "issues_by_day"):
        taken = taken.unionByName(published(spark, root, "issues_by_day"))
    publish(changes.latest_per_key(taken, ["id"], ["updated_at", "fetched_at", "row_id"]), root, "issues_by_day")
    report = marked.groupBy(*repo, "run_date").agg(
        F.count_if("take").alias("taken"), F.count_if(~F.col("take")).alias("skipped"), F.max(F.greatest("cursor", "reach")).alias("next_cursor"))
    report = keep(root, "issue_runs", report if done is None else done.unionByName(report))
    publish(landed, root, "issue_days")  # last: a run that fails before is done again
    return report
