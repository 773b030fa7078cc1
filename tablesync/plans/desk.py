"""Helpdesk incremental export: tickets and ticket audits.

Tickets land as whole-record versions, many per ticket, late and replayed.
Ticket audits carry child events: ``Comment`` children (comments) and
``Change`` children (field changes such as status).  These jobs build the
current tickets, their status history, comments and status changes, and the
next export offsets in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.operators import changes
from tablesync.sources import landing

TICKET_COLUMNS = ("id", "created_at", "updated_at", "status", "priority", "subject", "requester_id",
                  "assignee_id", "organization_id", "group_id", "tags", "custom_field_values")


def parse_payload(df: DataFrame, leaves: dict[str, str], col: str = "payload") -> DataFrame:
    """Parse the payload once and project the named leaves with their kinds."""
    out = C.project_once(df, {"_v": C.parse_json(F.col(col))})
    return C.with_leaves(out, "_v", {"obj": "$", **leaves}, prefix="_")


def _text(name):
    return C.json_text(*C.leaf(name, "_"))


def _text_sql(name, prefix="_"):
    return C.json_text_sql(*C.leaf(name, prefix))


def _tags(v: str, k: str) -> Column:
    """A list stays a list in order; a lone string becomes a one-element list."""
    return F.expr(f"CASE WHEN {k} = 'array' THEN transform(try_variant_get({v}, '$', 'array<variant>'), e -> {C.json_text_sql('e')}) "
                  f"WHEN {k} = 'string' THEN array(try_variant_get({v}, '$', 'string')) END")


def _custom_fields(v: str, k: str) -> Column:
    """``custom_fields`` as a map from field id (decimal text) to value text;
    a repeated id keeps its last value."""
    ents = (f"filter(transform(try_variant_get({v}, '$', 'array<variant>'), e -> named_struct("
            f"'k', {C.json_text_sql("variant_get(e, '$.id')")}, 'v', {C.json_text_sql("variant_get(e, '$.value')")})), "
            f"e -> e.k IS NOT NULL)")
    last = f"filter({ents}, (e, i) -> NOT exists(slice({ents}, i + 2, greatest(size({ents}), 1)), x -> x.k = e.k))"
    return F.expr(f"CASE WHEN {k} = 'array' THEN map_from_entries({last}) END")


def ticket_versions(desk: DataFrame) -> DataFrame:
    """Every ticket record that conforms, with its sequence and tiebreaks."""
    leaves = {f: f for f in ("id", "created_at", "updated_at", "status", "priority", "subject", "requester_id",
                             "assignee_id", "organization_id", "group_id", "tags", "custom_fields")}
    t = parse_payload(desk.filter(F.col("endpoint") == "tickets"), leaves)
    out = t.select(
        "row_id", "fetched_at",
        F.when(F.col("_obj__k") == "object", C.as_integer_only(*C.leaf("id", "_"))).alias("id"),
        C.iso_timestamp(_text_sql("created_at")).alias("created_at"),
        C.iso_timestamp(_text_sql("updated_at")).alias("updated_at"),
        _text("status").alias("status"), _text("priority").alias("priority"), _text("subject").alias("subject"),
        *[C.as_integer_only(*C.leaf(c, "_")).alias(c) for c in ("requester_id", "assignee_id", "organization_id", "group_id")],
        _tags(*C.leaf("tags", "_")).alias("tags"),
        _custom_fields(*C.leaf("custom_fields", "_")).alias("custom_field_values"),
    )
    return out


def ticket_rows(desk: DataFrame) -> DataFrame:
    """Every ticket record, with a ``reason`` where it doesn't conform."""
    return ticket_versions(desk).withColumn("reason", F.expr("CASE WHEN id IS NULL THEN 'no integer id' END"))


def ticket_rejects(desk: DataFrame) -> DataFrame:
    """Ticket rows whose payload is not an object with an integer id."""
    return ticket_versions(desk).filter(F.col("id").isNull()).select("row_id", F.lit("no integer id").alias("reason"))


def current_tickets(desk: DataFrame) -> DataFrame:
    won = changes.scd1(ticket_versions(desk), ["id"], "updated_at", tiebreak=["fetched_at", "row_id"])
    return won.select(*TICKET_COLUMNS)


def ticket_history(desk: DataFrame) -> DataFrame:
    """Type 2 history of status, priority, assignee and group per ticket."""
    tracked = ["status", "priority", "assignee_id", "group_id"]
    hist = changes.scd2(ticket_versions(desk), ["id"], "updated_at", tracked=tracked, tiebreak=["fetched_at", "row_id"],
                        split_by=F.date_trunc("month", F.col("updated_at")))
    return hist.select("id", "valid_from", "valid_to", "is_current", *tracked)


def backlog(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per day and group, the tickets that are unsolved at the end of the day, how many
    of them are urgent and how old they are on average.

    Tickets aren't repeated for each day that they wait: every interval adds itself on its
    first day and takes itself off on the day it ends, and running sums do the rest.
    """
    last = history.agg(F.to_date(F.max("valid_from")).alias("last"))  # one row
    waiting = history.where("coalesce(status NOT IN ('solved', 'closed', 'deleted'), true)").join(tickets.select("id", "created_at"), "id", "left")
    sums = {"tickets": "1L", "urgent": "if(priority = 'urgent', 1L, 0L)", "dated": "if(created_at IS NULL, 0L, 1L)",
            "born": "cast(coalesce(unix_micros(created_at), 0) AS decimal(30, 0))"}  # whole microseconds, so sums are exact
    edges = waiting.select("group_id", *[F.expr(sql).alias(n) for n, sql in sums.items()], F.expr(
        "inline(filter(array(struct(to_date(valid_from) AS day, 1 AS sign), struct(to_date(valid_to) AS day, -1 AS sign)), e -> e.day IS NOT NULL))"))
    steps = edges.groupBy("group_id", "day").agg(*[F.sum(F.col(n) * F.col("sign")).alias(n) for n in sums])
    by_day = Window.partitionBy("group_id").orderBy("day")
    steps = steps.select("group_id", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(n).over(by_day).alias(n) for n in sums])
    # Between two steps nothing changes but the age.
    until = steps.where("tickets > 0").crossJoin(F.broadcast(last)).withColumn("until", F.expr("coalesce(date_sub(next, 1), last)"))
    days = until.withColumn("day", F.explode(F.expr("sequence(day, until)")))
    age = "(unix_micros(cast(date_add(day, 1) AS timestamp)) - born / nullif(dated, 0)) / 86400e6"
    return days.select("day", "group_id", F.col("tickets").cast("long"), F.col("urgent").cast("long"), F.expr(f"cast({age} AS double)").alias("mean_age_days"))


def audit_children(desk: DataFrame, kind: str) -> DataFrame:
    """One row per child event of ``kind`` in each ticket audit, with the
    parent's id, ticket id, epoch ``timestamp`` and ``created_at``."""
    a = parse_payload(desk.filter(F.col("endpoint") == "ticket_events"),
                      {"id": "id", "ticket_id": "ticket_id", "timestamp": "timestamp", "created_at": "created_at",
                       "child_events": "child_events"})
    a = a.filter(F.col("_obj__k") == "object")
    a = a.select(
        "row_id",
        C.as_integer_only(*C.leaf("id", "_")).alias("audit_id"),
        C.as_integer_only(*C.leaf("ticket_id", "_")).alias("ticket_id"),
        C.epoch_number_to_ts(*C.leaf("timestamp", "_")).alias("parent_time"),
        C.iso_timestamp(_text_sql("created_at")).alias("parent_created_at"),
        F.explode(F.expr(f"filter(try_variant_get(`_child_events`, '$', 'array<variant>'), "
                         f"e -> {C.get_text_sql("variant_get(e, '$.event_type')")} = '{kind}')")).alias("_c"),
    )
    return a


def current_comments(desk: DataFrame) -> DataFrame:
    """Comments from audit children; a repeated comment id keeps the one whose
    audit is latest, then greatest landing row."""
    c = audit_children(desk, "Comment")
    c = C.with_leaves(c, "_c", {"id": "id", "created_at": "created_at", "body": "body", "author_id": "author_id",
                                "public": "public"}, prefix="_c_")
    out = c.select(
        C.as_integer_only(*C.leaf("id", "_c_")).alias("id"), "ticket_id", "audit_id",
        F.coalesce(C.iso_timestamp(_text_sql("created_at", "_c_")), F.col("parent_created_at")).alias("created_at"),
        C.json_text(*C.leaf("body", "_c_")).alias("body"),
        C.as_integer_only(*C.leaf("author_id", "_c_")).alias("author_id"),
        C.json_boolean(*C.leaf("public", "_c_")).alias("public"),
        "parent_time", "row_id",
    )
    won = changes.latest_per_key(out.filter(F.col("id").isNotNull()), ["id"], ["parent_time", "row_id"])
    return won.select("id", "ticket_id", "audit_id", "created_at", "body", "author_id", "public")


def status_changes(desk: DataFrame) -> DataFrame:
    """Status changes recorded in audit ``Change`` children, once per child id."""
    c = audit_children(desk, "Change")
    c = C.with_leaves(c, "_c", {"id": "id", "field_name": "field_name", "value": "value",
                                "previous_value": "previous_value"}, prefix="_c_")
    out = c.filter(C.json_text(*C.leaf("field_name", "_c_")) == "status").select(
        C.as_integer_only(*C.leaf("id", "_c_")).alias("change_id"), "audit_id", "ticket_id",
        F.col("parent_time").alias("changed_at"),
        C.json_text(*C.leaf("previous_value", "_c_")).alias("from_status"),
        C.json_text(*C.leaf("value", "_c_")).alias("to_status"),
        "row_id",
    )
    won = changes.latest_per_key(out.filter(F.col("change_id").isNotNull()), ["change_id"], ["changed_at", "row_id"])
    return won.select("change_id", "audit_id", "ticket_id", "changed_at", "from_status", "to_status")


def cursor_epoch(desk: DataFrame) -> DataFrame:
    """Next offset per endpoint in whole epoch seconds; unreadable cursors count as 0."""
    p = parse_payload(desk, {"updated_at": "updated_at", "created_at": "created_at"}).filter(F.col("_obj__k") == "object")
    cur = F.when(F.col("endpoint") == "ticket_events", C.iso_timestamp(_text_sql("created_at"))).otherwise(C.iso_timestamp(_text_sql("updated_at")))
    return p.groupBy("endpoint").agg(F.max(C.epoch_seconds_of(cur)).alias("next_offset"))


def resolution_times(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Hours from creation to the first solved or closed status per ticket,
    and whether another status followed."""
    solved = (history.filter(F.col("status").isin("solved", "closed"))
              .groupBy("id").agg(F.min("valid_from").alias("solved_at")))
    later = (history.join(solved, "id").filter(~F.col("status").isin("solved", "closed")
                                               & (F.col("valid_from") > F.col("solved_at")))
             .select("id").distinct().withColumn("_reopened", F.lit(True)))
    t = tickets.select("id", "created_at").join(solved, "id", "left").join(later, "id", "left")
    hours = (F.unix_micros("solved_at") - F.unix_micros("created_at")) / F.lit(3600.0 * 1e6)
    return t.select("id", "created_at", "solved_at", hours.alias("hours_to_solve"),
                    F.coalesce("_reopened", F.lit(False)).alias("reopened"))


def _desk(spark, base):
    return landing.read(spark, base, "desk_records")


def current_tickets_at(spark, base: str) -> DataFrame:
    return current_tickets(_desk(spark, base))


def ticket_history_at(spark, base: str) -> DataFrame:
    return ticket_history(_desk(spark, base))


def current_comments_at(spark, base: str) -> DataFrame:
    return current_comments(_desk(spark, base))


def status_changes_at(spark, base: str) -> DataFrame:
    return status_changes(_desk(spark, base))


def cursor_epoch_at(spark, base: str) -> DataFrame:
    return cursor_epoch(_desk(spark, base))


def resolution_times_at(spark, base: str) -> DataFrame:
    d = _desk(spark, base)
    return resolution_times(current_tickets(d), ticket_history(d))


def listed_records(pages: DataFrame, *endpoints: str) -> DataFrame:
    """The records of every good list page of ``endpoints``, one row each, with
    the fields that helpdesk and help-center records have.

    A page's body holds its records under the endpoint's name. Page numbers
    shift while records are edited, so every landed page counts.
    """
    good = pages.filter((F.col("source") == "desk") & (F.col("http_status") == 200) & F.col("endpoint").isin(*endpoints))
    good = C.project_once(good, {"_b": C.parse_json(F.col("body"))})
    items = F.expr("try_variant_get(try_variant_get(_b, '$', 'map<string, variant>')[endpoint], '$', 'array<variant>')")
    rows = good.select("endpoint", "fetched_at", "page_id", F.posexplode(items).alias("position", "_r"))
    texts = ("name", "details", "email", "role", "title", "body", "locale", "description")
    fields = {n: n for n in (*texts, "id", "created_at", "updated_at", "tags", "label_names", "organization_id", "suspended", "draft",
                             "organization_fields", "user_fields")}
    rows = C.with_leaves(rows, "_r", fields, prefix="_")
    own = "coalesce(try_variant_get(_organization_fields, '$', 'map<string, variant>'), try_variant_get(_user_fields, '$', 'map<string, variant>'))"
    return rows.select(
        "endpoint", "fetched_at", "page_id", "position", C.as_integer_only(*C.leaf("id", "_")).alias("id"),
        C.iso_timestamp(_text_sql("created_at")).alias("created_at"), C.iso_timestamp(_text_sql("updated_at")).alias("updated_at"),
        *[_text(n).alias(n) for n in texts], _tags(*C.leaf("tags", "_")).alias("tags"), _tags(*C.leaf("label_names", "_")).alias("label_names"),
        C.as_integer_only(*C.leaf("organization_id", "_")).alias("organization_id"),
        C.json_boolean(*C.leaf("suspended", "_")).alias("suspended"), C.json_boolean(*C.leaf("draft", "_")).alias("draft"),
        F.expr(f"transform_values({own}, (k, v) -> {C.json_text_sql('v')})").alias("custom_fields"),
    )


def _latest_listed(pages: DataFrame, *endpoints: str) -> DataFrame:
    return changes.scd1(listed_records(pages, *endpoints), ["endpoint", "id"], "updated_at", tiebreak=["fetched_at", "page_id", "position"])


def directory(pages: DataFrame) -> DataFrame:
    """Current helpdesk organizations and users, upserted by (endpoint, id) on ``updated_at``."""
    return _latest_listed(pages, "organizations", "users").select(
        "endpoint", "id", "name", "created_at", "updated_at", "details", "tags", "email", "role", "organization_id", "suspended", "custom_fields")


def next_offsets(table: DataFrame) -> DataFrame:
    """The next offset per endpoint: its greatest ``updated_at`` in epoch seconds."""
    return table.groupBy("endpoint").agg(F.max(C.epoch_seconds_of(F.col("updated_at"))).alias("next_cursor"))


def help_center(pages: DataFrame) -> DataFrame:
    """Current help-center articles, brands, groups and topics."""
    return _latest_listed(pages, "articles", "brands", "groups", "topics").select(
        "endpoint", "id", "name", "created_at", "updated_at", "title", "body", "description", "draft", "label_names", "locale")


def directory_at(spark, base: str) -> DataFrame:
    return directory(landing.read(spark, base, "list_pages"))


def help_center_at(spark, base: str) -> DataFrame:
    return help_center(landing.read(spark, base, "list_pages"))


def backlog_at(spark, base: str) -> DataFrame:
    d = _desk(spark, base)
    return backlog(ticket_history(d), current_tickets(d))
