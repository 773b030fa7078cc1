"""People-profile export: current profiles with a lenient last-seen cursor.

Profiles land as whole records, several versions per user, with
``$last_seen`` written in many forms (ISO with or without a zone, with a
space, epoch seconds, epoch milliseconds as text, junk).  The current profile
is the version seen last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.operators import changes, cursors
from tablesync.sources import landing

# Profile property keys that are typed columns; every other key goes to the
# custom map.
STANDARD_PROFILE_KEYS = (
    "$first_name", "$last_name", "$email", "$created", "$last_seen", "$name", "$phone", "$city",
    "$region", "$country_code", "$timezone", "$browser", "$os",
)

PROFILE_COLUMNS = ("distinct_id", "email", "first_name", "last_name", "created", "last_seen", "city",
                   "country_code", "timezone", "custom_properties")


def parse_profiles(records: DataFrame) -> DataFrame:
    """Parse each record once; add ``distinct_id``, ``last_seen``, ``created``
    and ``reason`` (NULL for a good record)."""
    df = C.project_once(records, {"_v": C.parse_json(F.col("record"))})
    df = C.with_leaves(df, "_v", {"obj": "$", "did": "$distinct_id", "props": "$properties",
                                  "last_seen": "$properties.$last_seen", "created": "$properties.$created"}, prefix="_")
    did = C.get_text(*C.leaf("did", "_"))
    reason = (F.when(F.col("_v").isNull(), "unparseable").when(F.col("_obj__k") != "object", "not_an_object")
              .when(did.isNull() | (did == ""), "no_distinct_id").when(F.col("_props__k") != "object", "no_properties"))
    raw = F.from_json(C.strip_space(F.col("record")), "struct<`$properties`: map<string,string>>")["$properties"]
    return df.select(
        "row_id", "fetched_at", did.alias("distinct_id"), reason.alias("reason"),
        C.lenient_instant(*C.leaf("last_seen", "_")).alias("last_seen"),
        C.lenient_instant(*C.leaf("created", "_")).alias("created"),
        raw.alias("_raw"),
    )


def current_profiles(records: DataFrame) -> DataFrame:
    """One row per distinct id: greatest last-seen, then fetch time, then row."""
    p = parse_profiles(records).filter(F.col("reason").isNull())
    standard = F.array(*[F.lit(k) for k in STANDARD_PROFILE_KEYS])
    raw = F.col("_raw")
    p = p.select(
        "distinct_id", raw["$email"].alias("email"), raw["$first_name"].alias("first_name"),
        raw["$last_name"].alias("last_name"), "created", "last_seen", raw["$city"].alias("city"),
        raw["$country_code"].alias("country_code"), raw["$timezone"].alias("timezone"),
        F.map_filter(raw, lambda k, _: ~F.array_contains(standard, k)).alias("custom_properties"),
        "fetched_at", "row_id")
    won = changes.scd1(p, ["distinct_id"], "last_seen", tiebreak=["fetched_at", "row_id"])
    return won.select(*PROFILE_COLUMNS)


def profile_rejects(records: DataFrame) -> DataFrame:
    return parse_profiles(records).filter(F.col("reason").isNotNull()).select("row_id", "reason")


def since_lenient(records: DataFrame, offset: str = "2025-03-01T00:00:00Z") -> DataFrame:
    """Profile rows seen at or after ``offset``, plus rows whose last-seen is unreadable."""
    p = parse_profiles(records).filter(F.col("reason").isNull() | (F.col("reason") == "no_properties"))
    return cursors.since_lenient(p, "last_seen", offset).select("row_id", "distinct_id", "last_seen")


def stamp_load_time(df: DataFrame, as_of: dt.datetime, column: str = "loaded_at_ms") -> DataFrame:
    """Stamp rows with the load time in epoch milliseconds; the clock is passed in."""
    return df.withColumn(column, F.unix_millis(F.lit(as_of).cast("timestamp")))


def _records(spark, base):
    return landing.read(spark, base, "profile_records")


def current_profiles_at(spark, base: str) -> DataFrame:
    return current_profiles(_records(spark, base))


def since_lenient_at(spark, base: str) -> DataFrame:
    return since_lenient(_records(spark, base))
