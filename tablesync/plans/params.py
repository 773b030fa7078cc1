"""The parameter matrix: one source table read for many parameter sets.

``sync_params`` lists sync requests: a source table, an options map, an
optional destination name template, optional catalog and schema, and
optional key, sequence and mode overrides.  These jobs resolve effective
options and settings and name each destination, as DataFrame operations over
the matrix so any number of parameter sets is handled in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions import names
from tablesync.sources import landing

# Options every place search starts from; a parameter set's own values win.
COMMON_PLACE_OPTIONS = {"radius": "1000", "language": "en", "max_results": "60"}

# Source defaults per table: (primary keys, sequence column, ingestion mode).
TABLE_DEFAULTS = {
    "places": (["id"], None, "snapshot"),
    "geocoder": (["place_id"], None, "snapshot"),
    "distance_matrix": (["origin_index", "destination_index"], None, "snapshot"),
    "issues": (["id"], "updated_at", "cdc"),
    "export_lines": (["$insert_id"], "properties.time", "cdc"),
    "contacts": (["id"], "updatedAt", "cdc_with_deletes"),
    "deals": (["id"], "updatedAt", "cdc_with_deletes"),
    "tickets": (["id"], "updated_at", "cdc"),
    "charges": (["id"], "created", "cdc"),
}


def fan_out(params: DataFrame, source: str, source_table: str, common: dict[str, str]) -> DataFrame:
    """Effective options of every parameter set of one source table: the
    common options overlaid by the set's own (its value wins, even ``''``)."""
    rows = params.filter((F.col("source") == source) & (F.col("source_table") == source_table))
    base = F.create_map(*[x for k, v in common.items() for x in (F.lit(k), F.lit(v))])
    own = F.coalesce(F.col("options"), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(base, lambda k, _: ~F.array_contains(F.map_keys(own), k))
    return rows.select("param_id", F.map_concat(kept, own).alias("effective_options"))


def option_slugs(params: DataFrame) -> DataFrame:
    """Slug of every distinct non-null option value."""
    vals = params.select(F.explode(F.map_values("options")).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return vals.select("value", names.slugify(F.col("value")).alias("slug"))


def destinations(params: DataFrame) -> DataFrame:
    """The destination table name of every parameter set.

    Without a template the name is ``<source_table>_<i>``, ``i`` the set's
    0-based rank by ``param_id`` among sets of the same source table.  A
    template has ``{p}`` and ``{p_slug}`` filled from the options; unknown
    placeholders stay.  The name is qualified only when both catalog and
    schema are given.
    """
    w = Window.partitionBy("source", "source_table").orderBy("param_id")
    idx = (F.row_number().over(w) - 1).cast("string")
    rendered = names.render_template(F.col("destination"), F.col("options"))
    name = F.when(F.col("destination").isNull(), F.concat(F.col("source_table"), F.lit("_"), idx)).otherwise(rendered)
    qualified = F.when(F.col("catalog").isNotNull() & F.col("schema_name").isNotNull(),
                       F.concat_ws(".", F.col("catalog"), F.col("schema_name"), name)).otherwise(name)
    return params.select("param_id", qualified.alias("destination"))


def write_routed(rows: DataFrame, destination: str, base_path: str) -> None:
    """Route rows to their destinations in one write, one folder per name."""
    rows.write.mode("overwrite").partitionBy(destination).parquet(base_path)


def _defaults(spark) -> DataFrame:
    data = [(t, k, s, m) for t, (k, s, m) in TABLE_DEFAULTS.items()]
    return spark.createDataFrame(data, "source_table string, d_keys array<string>, d_seq string, d_mode string")


def resolve_settings(params: DataFrame) -> DataFrame:
    """Primary keys, sequence column, ingestion mode and SCD type of every set.

    The set's own keys and sequence win over the source defaults; an unknown
    table has none and mode ``cdc``; ``APPEND_ONLY`` forces ``append`` (and no
    SCD type); a missing SCD type means ``SCD_TYPE_1``.
    """
    d = F.broadcast(_defaults(params.sparkSession))
    j = params.join(d, "source_table", "left")
    mode = F.when(F.col("scd_type") == "APPEND_ONLY", "append").otherwise(F.coalesce("d_mode", F.lit("cdc")))
    scd = F.when(mode == "append", F.lit(None).cast("string")).otherwise(F.coalesce("scd_type", F.lit("SCD_TYPE_1")))
    return j.select("param_id", F.coalesce("primary_keys", "d_keys").alias("primary_keys"),
                    F.coalesce("sequence_by", "d_seq").alias("sequence_by"), mode.alias("ingestion_type"),
                    scd.alias("scd_type"))


def _params(spark, base):
    return landing.read(spark, base, "sync_params")


def place_searches_at(spark, base: str) -> DataFrame:
    return fan_out(_params(spark, base), "maps", "places", COMMON_PLACE_OPTIONS)


def option_slugs_at(spark, base: str) -> DataFrame:
    return option_slugs(_params(spark, base))


def destinations_at(spark, base: str) -> DataFrame:
    return destinations(_params(spark, base))


def resolve_settings_at(spark, base: str) -> DataFrame:
    return resolve_settings(_params(spark, base))
