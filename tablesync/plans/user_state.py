"""Current state of each user from the shared ``events`` change feed.

Each event row is a change of its user, sequenced by ``ts`` with
``event_id`` breaking ties; an ``error`` event deletes the user's state.
The result keeps each user's latest change unless it is a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import changes
from tablesync.sources import landing


def current_user_state(events: DataFrame, delete_type: str = "error") -> DataFrame:
    feed = events.select("user_id", "event_id", "event_type", "value", "ts",
                         F.coalesce(F.col("event_type") == delete_type, F.lit(False)).alias("is_delete"))
    won = changes.scd1(feed, ["user_id"], "ts", tiebreak=["event_id"], is_delete="is_delete")
    return won.select("user_id", "event_id", "event_type", "value")


def current_user_state_at(spark, base: str) -> DataFrame:
    return current_user_state(landing.read(spark, base, "events"))
