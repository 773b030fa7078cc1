"""Rows written back to the CRM against what its next reads returned.

A written row came back if one later record has all its values. Comparing every
pair of one object type would be quadratic, and joining on any value would be so
for common ones. Each written row is therefore joined on the one of its values
that the fewest records have, and its other values are compared then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.sources import landing


def _values(json: str, path: str) -> F.Column:
    """Name and value, as JSON text, of each field of the object at a path; null if there is none."""
    fields = f"try_variant_get(try_parse_json({json}), '{path}', 'map<string, variant>')"
    return F.expr(f"transform(map_entries({fields}), e -> named_struct('name', e.key, 'value', coalesce(to_json(e.value), 'null')))")


def missing_writes(log: DataFrame, records: DataFrame) -> DataFrame:
    """``write_id, object_type, written_at`` of every ``write`` in ``log`` that no
    record of its type, fetched since, has all values of.  Text never equals a
    number, and a written null equals nothing."""
    written = log.filter("kind = 'write'").select(
        F.col("record_id").alias("write_id"), "object_type", F.col("logged_at").alias("written_at"), _values("record", "$").alias("wrote"))
    seen = records.select("record_id", "object_type", "fetched_at", _values("record", "$.properties").alias("has")).filter("has IS NOT NULL")
    fields = seen.select("record_id", "object_type", "fetched_at", "has", F.explode("has").alias("field")).filter("field.value != 'null'")
    common = fields.groupBy("object_type", "field").agg(F.count("*").alias("n"))
    # A value that no record has leaves the row without a match.
    possible = written.filter("size(wrote) > 0 AND NOT exists(wrote, f -> f.value = 'null')")
    rarest = (
        possible.select("*", F.explode("wrote").alias("field")).join(common, ["object_type", "field"])
        .groupBy("write_id", "object_type", "written_at", "wrote").agg(F.min_by("field", F.struct("n", "field")).alias("field"), F.count("*").alias("known"))
        .filter("known = size(wrote)")
    )
    back = rarest.join(fields, ["object_type", "field"]).filter("fetched_at >= written_at AND size(array_except(wrote, has)) = 0").select("write_id").distinct()
    return written.join(back, "write_id", "left_anti").select("write_id", "object_type", "written_at")


def write_counts(log: DataFrame, missing: DataFrame) -> DataFrame:
    """Per object type, how many rows were written and how many came back."""
    lost = missing.groupBy("object_type").agg(F.count("*").alias("lost"))
    written = log.filter("kind = 'write'").groupBy("object_type").agg(F.count("*").alias("written"))
    return written.join(lost, "object_type", "left").select("object_type", "written", (F.col("written") - F.coalesce("lost", F.lit(0))).alias("came_back"))


def missing_writes_at(spark, base: str) -> DataFrame:
    return missing_writes(landing.read(spark, base, "crm_log"), landing.read(spark, base, "crm_records"))
