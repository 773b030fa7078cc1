"""Code-hosting API: issues, pull requests, comments and commits per repository.

Records land per ``(owner, repo)`` and endpoint.  Issues, pulls and comments
are upserted by id with an update-time cursor read back 300 seconds so late
edits are seen again; commits are append-only and de-duplicated by
repository and sha.  Incremental reads are capped per request chain and
resume strictly after the last batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.operators import changes, cursors
from tablesync.plans.desk import parse_payload
from tablesync.sources import landing

LOOKBACK_SECONDS = 300


def reread_from(latest: Column) -> Column:
    """The cursor to save after reading up to ``latest``: late edits are read again."""
    return latest - F.make_interval(secs=F.lit(LOOKBACK_SECONDS))


def _text(name, prefix="_"):
    return C.json_text(*C.leaf(name, prefix))


def _text_sql(name, prefix="_"):
    return C.json_text_sql(*C.leaf(name, prefix))


def issue_rows(code: DataFrame) -> DataFrame:
    """Issue and pull-request versions: every landing row whose payload is a
    JSON object, typed; ``id`` is NULL unless the payload id is an integer."""
    leaves = {"id": "id", "number": "number", "title": "title", "state": "state", "user_login": "user.login",
              "labels": "labels", "milestone_title": "milestone.title", "comments": "comments",
              "created_at": "created_at", "updated_at": "updated_at", "closed_at": "closed_at",
              "pull_request": "pull_request"}
    p = parse_payload(code.filter(F.col("endpoint").isin("issues", "pulls")), leaves)
    p = p.filter(F.col("_obj__k") == "object")
    return p.select(
        "row_id", "owner", "repo", "fetched_at",
        F.when(F.col("_id__k") == "integer", F.try_variant_get(F.col("_id"), "$", "bigint")).alias("id"),
        C.as_integer_only(*C.leaf("number", "_")).alias("number"),
        _text("title").alias("title"), _text("state").alias("state"), _text("user_login").alias("user_login"),
        F.expr(f"coalesce(transform(try_variant_get(`_labels`, '$', 'array<variant>'), "
               f"e -> {C.json_text_sql("variant_get(e, '$.name')")}), CAST(array() AS ARRAY<STRING>))").alias("label_names"),
        _text("milestone_title").alias("milestone_title"),
        C.as_integer_only(*C.leaf("comments", "_")).alias("comments"),
        C.iso_timestamp(_text_sql("created_at")).alias("created_at"),
        C.iso_timestamp(_text_sql("updated_at")).alias("updated_at"),
        C.iso_timestamp(_text_sql("closed_at")).alias("closed_at"),
        F.coalesce(F.col("_pull_request__k") == "object", F.lit(False)).alias("is_pull_request"),
    )


ISSUE_COLUMNS = ("id", "owner", "repo", "number", "title", "state", "user_login", "label_names",
                 "milestone_title", "comments", "created_at", "updated_at", "closed_at", "is_pull_request")


def issues_since(code: DataFrame, offset="2025-03-01T00:00:00Z", start_date=None, state: str = "open") -> DataFrame:
    """Issue versions at or after the saved cursor (else the start date),
    filtered by state unless ``state`` is ``all``."""
    rows = issue_rows(code).filter(F.col("id").isNotNull())
    where = None if state == "all" else (F.col("state") == state)
    out = cursors.since(rows, "updated_at", offset=offset, start=start_date, where=where)
    return out.select("row_id", "owner", "repo", "id", "state", "updated_at")


def cursor_with_lookback(code: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Next cursor per repository: latest update minus 300 s, never below the
    previous cursor; a repository without a readable update keeps it."""
    rows = issue_rows(code)
    nc = cursors.next_cursor(rows, "updated_at", by=["owner", "repo"], previous=previous,
                             lookback_seconds=LOOKBACK_SECONDS)
    return nc.select("owner", "repo", F.col("max_cursor").alias("max_updated_at"), "next_cursor")


def bounded_issue_batch(code: DataFrame, per_page: int = 100, max_pages: int = 50, offset=None) -> DataFrame:
    rows = issue_rows(code)
    b = cursors.bounded_batch(rows, "updated_at", ["owner", "repo"], per_page, max_pages, offset)
    return b.select("row_id", "owner", "repo", "id", "updated_at")


def drain_issue_batches(code: DataFrame, per_page: int = 100, max_pages: int = 50) -> DataFrame:
    rows = issue_rows(code)
    d = cursors.drain_bounded_batches(rows, "updated_at", ["owner", "repo"], per_page, max_pages)
    return d.select("owner", "repo", F.col("batches").cast("bigint"), F.col("rows").cast("bigint"),
                    F.col("max_cursor").alias("max_updated_at"))


def current_issues(code: DataFrame) -> DataFrame:
    won = changes.scd1(issue_rows(code), ["id"], "updated_at", tiebreak=["fetched_at", "row_id"])
    return won.select(*ISSUE_COLUMNS)


def comment_rows(code: DataFrame) -> DataFrame:
    leaves = {"id": "id", "issue_number": "issue_number", "user_login": "user.login", "body": "body",
              "created_at": "created_at", "updated_at": "updated_at"}
    p = parse_payload(code.filter(F.col("endpoint") == "comments"), leaves).filter(F.col("_obj__k") == "object")
    return p.select(
        "row_id", "owner", "repo", "fetched_at",
        F.when(F.col("_id__k") == "integer", F.try_variant_get(F.col("_id"), "$", "bigint")).alias("id"),
        C.as_integer_only(*C.leaf("issue_number", "_")).alias("issue_number"),
        _text("user_login").alias("user_login"), _text("body").alias("body"),
        C.iso_timestamp(_text_sql("created_at")).alias("created_at"),
        C.iso_timestamp(_text_sql("updated_at")).alias("updated_at"),
    )


COMMENT_COLUMNS = ("id", "owner", "repo", "issue_number", "user_login", "body", "created_at", "updated_at")


def current_comments(code: DataFrame) -> DataFrame:
    won = changes.scd1(comment_rows(code), ["id"], "updated_at", tiebreak=["fetched_at", "row_id"])
    return won.select(*COMMENT_COLUMNS)


def comments_of_open_issues(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments whose parent issue is open, tagged with the parent's id."""
    parents = issues.filter(F.col("state") == "open").select(
        "owner", "repo", F.col("number").alias("issue_number"), F.col("id").alias("issue_id"))
    return comments.join(parents, ["owner", "repo", "issue_number"]).select(
        F.col("id").alias("comment_id"), "issue_id", "owner", "repo", "issue_number", "user_login", "updated_at")


def commit_rows(code: DataFrame) -> DataFrame:
    leaves = {"sha": "sha", "message": "commit.message",
              "author_name": "commit.author.name", "author_email": "commit.author.email",
              "author_date": "commit.author.date", "committer_name": "commit.committer.name",
              "committer_email": "commit.committer.email", "committer_date": "commit.committer.date",
              "author_login": "author.login"}
    p = parse_payload(code.filter(F.col("endpoint") == "commits"), leaves)
    p = p.filter((F.col("_obj__k") == "object") & (F.col("_sha__k") == "string"))
    return p.select(
        "owner", "repo", F.try_variant_get(F.col("_sha"), "$", "string").alias("sha"),
        _text("message").alias("message"), _text("author_name").alias("author_name"),
        _text("author_email").alias("author_email"), C.iso_timestamp(_text_sql("author_date")).alias("author_date"),
        _text("committer_name").alias("committer_name"), _text("committer_email").alias("committer_email"),
        C.iso_timestamp(_text_sql("committer_date")).alias("committer_date"),
        _text("author_login").alias("author_login"),
        "fetched_at", "row_id",
    )


COMMIT_COLUMNS = ("owner", "repo", "sha", "message", "author_name", "author_email", "author_date",
                  "committer_name", "committer_email", "committer_date", "author_login")


def append_commits(code: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Commits de-duplicated by (owner, repo, sha); with ``existing`` only
    commits not already in the table are returned, ready to append."""
    won = changes.latest_per_key(commit_rows(code), ["owner", "repo", "sha"], ["fetched_at", "row_id"])
    won = won.select(*COMMIT_COLUMNS)
    if existing is not None:
        won = won.join(existing.select("owner", "repo", "sha"), ["owner", "repo", "sha"], "left_anti")
    return won


def commit_offsets(commits: DataFrame) -> DataFrame:
    """Next saved offset per repository: the latest author date."""
    return commits.groupBy("owner", "repo").agg(F.max("author_date").alias("next_offset"))


def _code(spark, base):
    return landing.read(spark, base, "code_records")


def issues_since_at(spark, base: str) -> DataFrame:
    return issues_since(_code(spark, base))


def cursor_with_lookback_at(spark, base: str) -> DataFrame:
    return cursor_with_lookback(_code(spark, base))


def bounded_issue_batch_at(spark, base: str) -> DataFrame:
    return bounded_issue_batch(_code(spark, base))


def drain_issue_batches_at(spark, base: str) -> DataFrame:
    return drain_issue_batches(_code(spark, base))


def current_issues_at(spark, base: str) -> DataFrame:
    return current_issues(_code(spark, base))


def current_comments_at(spark, base: str) -> DataFrame:
    return current_comments(_code(spark, base))


def comments_of_open_issues_at(spark, base: str) -> DataFrame:
    c = _code(spark, base)
    return comments_of_open_issues(current_issues(c), current_comments(c))


def append_commits_at(spark, base: str) -> DataFrame:
    return append_commits(_code(spark, base))


def children_of(parents: DataFrame, children: DataFrame, on: list[str], parent_id: str = "parent_id") -> DataFrame:
    """Children of the selected parents, tagged with the parent id (an inner
    equi-join on ``on``, so parents without children give no rows)."""
    return children.join(parents.select(*on, F.col("id").alias(parent_id)), on)


def expand_details(summaries: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """Swap each summary for its detail row; summaries with an empty key are
    skipped and a missing detail is an error."""
    s = summaries.filter(F.col(on).isNotNull() & (F.col(on).cast("string") != ""))
    missing = s.join(details, on, "left_anti")
    if not missing.isEmpty():
        raise ValueError(f"summaries without a detail record on {on}")
    return details.join(s.select(on, *[c for c in s.columns if c not in details.columns and c != on]), on)


def pull_reviews(code: DataFrame, pages: DataFrame, pull_number: int | None = None) -> DataFrame:
    """Pull-request reviews, read as children of one pull request or of every
    one, stamped with owner and repository; append-only, one row per (owner, repo, id).

    ``pages`` are landed list pages, whose ``parent`` is the pull request's number.
    """
    good = pages.filter((F.col("source") == "code") & (F.col("http_status") == 200) & (F.col("endpoint") == "reviews"))
    good = C.project_once(good, {"_b": C.parse_json(F.col("body"))})
    rows = good.select("owner", "repo", F.expr("try_cast(parent AS bigint)").alias("number"), "fetched_at", "page_id",
                       F.posexplode(F.expr("try_variant_get(_b, '$', 'array<variant>')")).alias("position", "_r"))
    rows = C.with_leaves(rows, "_r", {"id": "id", "user_login": "user.login", "state": "state", "body": "body", "submitted_at": "submitted_at"}, prefix="_")
    reviews = rows.select("owner", "repo", "number", "fetched_at", "page_id", "position",
                          C.as_integer_only(*C.leaf("id", "_")).alias("review_id"),
                          _text("user_login").alias("user_login"), _text("state").alias("state"), _text("body").alias("body"),
                          C.iso_timestamp(_text_sql("submitted_at")).alias("submitted_at"))
    pulls = current_issues(code).filter(F.col("is_pull_request"))
    if pull_number is not None:
        pulls = pulls.filter(F.col("number") == pull_number)
    won = changes.latest_per_key(reviews.filter("review_id IS NOT NULL"), ["owner", "repo", "review_id"], ["fetched_at", "page_id", "position"])
    return children_of(pulls, won, ["owner", "repo", "number"], parent_id="pull_id").select(
        "owner", "repo", "pull_id", F.col("number").alias("pull_number"), F.col("review_id").alias("id"), "user_login", "state", "body", "submitted_at")


def review_turnaround(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """How long pull requests wait for a first review by someone else than their author,
    per repository and month in which they were created."""
    pulls = pulls.where("is_pull_request AND created_at IS NOT NULL").select("owner", "repo", F.col("id").alias("pull_id"), "user_login", "created_at")
    given = reviews.where("user_login IS NOT NULL").select("pull_id", F.col("user_login").alias("reviewer"), "submitted_at")
    first = pulls.join(given, "pull_id").where("NOT reviewer <=> user_login AND submitted_at >= created_at").groupBy("pull_id").agg(F.min("submitted_at").alias("first"))
    waits = pulls.join(first, "pull_id", "left").withColumn("hours", F.expr("(unix_micros(first) - unix_micros(created_at)) / 3600e6"))
    return waits.groupBy("owner", "repo", F.trunc("created_at", "month").alias("month")).agg(
        F.count("*").alias("pulls"), F.count("first").alias("reviewed"), F.percentile("hours", F.lit(0.5)).alias("median_hours"),
        F.percentile("hours", F.lit(0.9)).alias("p90_hours"))


SNAPSHOT_ENDPOINTS = ("repositories", "branches", "collaborators", "assignees", "organizations", "users", "teams")


def repository_snapshots(pages: DataFrame) -> DataFrame:
    """Repositories, branches, people and teams as their newest complete listing has them.

    ``pages`` are landed list pages whose body is a JSON array, or one object.
    A listing is one run over an endpoint for an owner, repository and parent;
    it counts if every page up to its last one came back.  Rows that the newest
    one lacks are gone.  Team summaries are swapped for their detail record;
    those without a slug are skipped, and a missing detail leaves the summary's
    ``has_detail`` false.
    """
    listing = ["endpoint", "owner", "repo", "parent"]
    good = pages.filter((F.col("source") == "code") & (F.col("http_status") == 200) & F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS, "team_details"))
    good = C.project_once(good, {"_b": F.try_parse_json(F.col("body"))}).filter("_b IS NOT NULL")
    runs = good.groupBy(*[F.col(c).alias(f"_{c}") for c in listing], F.col("run_id").alias("_run")).agg(
        F.max(F.when(~F.col("has_next"), F.col("page_no"))).alias("_last"), F.min("page_no").alias("_first"), F.count_distinct("page_no").alias("_n"))
    same = F.col("run_id") == F.col("_run")
    for c in listing:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    whole = good.join(runs.filter("_n = _last - _first + 1"), same)
    items = F.expr("coalesce(try_variant_get(_b, '$', 'array<variant>'), array(_b))")
    rows = whole.select(*listing, "run_id", "fetched_at", "page_id", F.posexplode(items).alias("position", "_r"))
    rows = C.with_leaves(rows, "_r", {"obj": "$", "id": "id", "name": "name", "login": "login", "slug": "slug", "org": "organization.login"}, prefix="_")
    rows = rows.filter(F.col("_obj__k") == "object").select(
        *listing, "run_id", "fetched_at", "page_id", "position", C.as_integer_only(*C.leaf("id", "_")).alias("id"), _text("slug").alias("slug"),
        F.coalesce(_text("name"), _text("login"), _text("slug")).alias("name"), F.coalesce(_text("org"), F.col("owner")).alias("organization_login"),
        F.to_json("_r").alias("record"))
    key = F.when(F.col("endpoint") == "branches", F.col("name")).otherwise(F.coalesce(F.col("id").cast("string"), F.col("name")))
    rows = rows.withColumn("snapshot_key", key).filter("snapshot_key IS NOT NULL")
    won = changes.apply_snapshot(rows, ["snapshot_key"], "run_id", listing, ["fetched_at", "page_id", "position"])
    details = won.filter("endpoint = 'team_details'").select(F.col("owner").alias("organization_login"), F.col("parent").alias("slug"), F.col("record").alias("_detail"))
    lists = won.filter("endpoint != 'team_details' AND (endpoint != 'teams' OR slug != '')").join(details, ["organization_login", "slug"], "left")
    team = F.col("endpoint") == "teams"
    return lists.select(
        "endpoint", "owner", "repo", "snapshot_key", "id", "name", "organization_login",
        F.when(team, F.coalesce("_detail", "record")).otherwise(F.col("record")).alias("record"),
        F.when(team, F.col("_detail").isNotNull()).alias("has_detail"))


def pull_reviews_at(spark, base: str) -> DataFrame:
    return pull_reviews(_code(spark, base), landing.read(spark, base, "list_pages"))


def repository_snapshots_at(spark, base: str) -> DataFrame:
    return repository_snapshots(landing.read(spark, base, "list_pages"))


def review_turnaround_at(spark, base: str) -> DataFrame:
    return review_turnaround(current_issues_at(spark, base), pull_reviews_at(spark, base))
