"""Ticket backlog, revenue movements and open places against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from tablesync.plans import code, desk, places


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backlog_equals_counting_each_day(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    history = desk.ticket_history_at(spark, base).collect()
    created = {r.id: r.created_at for r in desk.current_tickets_at(spark, base).collect()}
    first, last = (f(h.valid_from for h in history).date() for f in (min, max))
    want = defaultdict(list)
    for day in (first + dt.timedelta(n) for n in range((last - first).days + 1)):
        end = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        for h in history:
            if h.valid_from < end and (h.valid_to is None or h.valid_to >= end) and h.status not in ("solved", "closed", "deleted"):
                want[day, h.group_id].append((h.priority == "urgent", (end - created[h.id]).total_seconds() / 86400 if created[h.id] else None))
    got = {(r.day, r.group_id): r for r in desk.backlog_at(spark, base).collect()}
    assert got.keys() == want.keys() and got
    for key, tickets in want.items():
        ages = [age for _, age in tickets if age is not None]
        assert (got[key].tickets, got[key].urgent) == (len(tickets), sum(u for u, _ in tickets))
        assert got[key].mean_age_days == (pytest.approx(sum(ages) / len(ages), abs=1e-6) if ages else None)


def test_open_places_equal_trying_all(spark, sf001):
    now, week = dt.datetime(2025, 3, 4, 18, 30), 7 * 1440
    minute = lambda t: t.day * 1440 + t.hour * 60 + (t.minute or 0)

    def is_open(p):
        if p.utcOffsetMinutes is None or p.regularOpeningHours is None:
            return False
        local = now + dt.timedelta(minutes=p.utcOffsetMinutes)
        at = local.isoweekday() % 7 * 1440 + local.hour * 60 + local.minute
        for x in p.regularOpeningHours.periods or []:
            if x.close is None:
                return True
            start, end = minute(x.open), minute(x.close)
            end += week if end <= start else 0
            if start <= at < end or start <= at + week < end:
                return True
        return False

    def metres(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    types, current = ["restaurant", "cafe", "bar"], places.current_places_at(spark, sf001)
    located = [p for p in current.collect() if p.location and p.location.latitude is not None and p.location.longitude is not None]
    fit = [p for p in located if set(types) & set(p.types or ()) and (p.rating or 0) >= 3.5 and is_open(p)]
    want = {}
    for a in located:
        near = [p for p in fit if metres(a.location.latitude, a.location.longitude, p.location.latitude, p.location.longitude) <= 2000]
        near.sort(key=lambda p: (-p.rating, math.inf if p.userRatingCount is None else -p.userRatingCount, p.id))
        want |= {(a.id, i): p.id for i, p in enumerate(near[:3], 1)}
    centres = current.selectExpr("id AS lookup_id", "location.latitude AS c_lat", "location.longitude AS c_lon").where("c_lat IS NOT NULL AND c_lon IS NOT NULL")
    got = places.find_open(centres, current, "2025-03-04 18:30:00", types, 3.5, 2000.0, 3)
    assert {(r.lookup_id, r.position): r.place_id for r in got.collect()} == want and want


def test_opening_times(spark):
    """Tuesday 18:30 UTC: periods over midnight, over the week's end, and without close."""
    t = lambda day, hour, minute="0": f"named_struct('day', {day}, 'hour', {hour}, 'minute', {minute})"
    none = "CAST(NULL AS struct<day: int, hour: int, minute: int>)"
    cases = [(0, t(2, 18, 30), t(2, 19), True), (0, t(2, 10), t(2, 18, 30), False), (0, t(2, 10), t(2, 18, "NULL"), False), (0, t(5, 10), t(3, 1), True),
             (0, t(6, 10), t(1, 1), False), (0, t(4, 10), none, True), (0, t(2, 9), t(2, 9), True), ("NULL", t(2, 10), t(2, 20), False), (330, t(3, 0), t(3, 1), True)]
    for offset, opens, closes, want in cases:
        df = spark.sql(f"SELECT CAST({offset} AS int) AS utcOffsetMinutes, named_struct('periods', array(named_struct('open', {opens}, 'close', {closes}))) AS regularOpeningHours")
        assert df.select(places.open_at("2025-03-04 18:30:00")).first()[0] is want, (offset, opens, closes)


def test_review_turnaround(spark):
    """Reviews made up for the test: by the author, by nobody, too early, twice."""
    at = lambda hours: dt.datetime(2025, 1, 31) + dt.timedelta(hours=hours)
    pulls = spark.createDataFrame(
        [("o", "r", i, user, at(0), True) for i, user in enumerate(["ann", "ann", None, "bob"])] + [("o", "r", 9, "x", at(0), False), ("o", "r", 8, "x", at(24), True), ("o", "r", 7, "x", None, True)],
        "owner string, repo string, id long, user_login string, created_at timestamp, is_pull_request boolean")
    reviews = spark.createDataFrame(
        [(0, "ann", at(1)), (0, "bob", at(4)), (0, "cat", at(3)), (1, None, at(1)), (1, "bob", None), (1, "bob", at(-1)), (2, "bob", at(5)), (2, "bob", at(5)), (3, "ann", at(10)), (9, "a", at(1))],
        "pull_id long, user_login string, submitted_at timestamp")
    got = {str(r.month): tuple(r)[3:] for r in code.review_turnaround(pulls, reviews).collect()}
    assert got == {"2025-01-01": (4, 3, 5.0, pytest.approx(9.0)), "2025-02-01": (1, 0, None, None)}
