"""Raw to flattened to analytic place tables, published as named tables.

``build_place_layers`` publishes the eight flattened tables of places,
geocodes and routes; ``build_gold_layer`` publishes the seven analytic
tables.  A table whose input is missing or empty is skipped and not
reported; a write error fails the job.  Each returns one row per published
table with its row count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablesync import session
from tablesync.operators.publish import has_rows, publish
from tablesync.plans import geocodes as G, places as PL, routes as R
from tablesync.sources import landing


def _inputs(spark: SparkSession, base: str) -> dict[str, DataFrame | None]:
    return {t: landing.read_if_present(spark, base, t) for t in ("places", "geocodes", "matrix_responses")}


def _publish_all(spark: SparkSession, root: str, steps: list) -> DataFrame:
    """Publish ``(name, source, build)`` in order; a source may be the name of a
    table published before."""
    run_id = uuid.uuid4().hex
    out, paths = [], {}
    for name, source, build in steps:
        if isinstance(source, str):
            source = spark.read.parquet(paths[source]) if source in paths else None
        if not has_rows(source):
            continue
        paths[name], n = publish(build(source), root, name, run_id)
        out.append((name, n))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def build_place_layers(spark: SparkSession, base: str, root: str) -> DataFrame:
    i = _inputs(spark, base)
    cur = lambda p: PL.current_places(p)
    steps = [
        ("flatten_places", i["places"], lambda p: PL.flatten(cur(p))),
        ("place_address_components", i["places"], lambda p: PL.address_components(cur(p))),
        ("place_types", i["places"], lambda p: PL.place_types(cur(p))),
        ("place_opening_periods", i["places"], lambda p: PL.opening_periods(cur(p))),
        ("flatten_geocodes", i["geocodes"], G.flatten),
        ("geocode_address_components", i["geocodes"], G.address_components),
        ("geocode_address_pivot", i["geocodes"], G.address_pivot),
        ("flatten_routes", i["matrix_responses"], R.flatten),
    ]
    return _publish_all(spark, root, steps)


def build_gold_layer(spark: SparkSession, base: str, root: str) -> DataFrame:
    i = _inputs(spark, base)
    steps = [
        ("score_places", i["places"], lambda p: PL.ranked(PL.score(PL.flatten(PL.current_places(p))))),
        ("location_summary", "score_places", PL.location_summary),
        ("places_by_type", "score_places", PL.by_type),
        ("top_rated_places", "score_places", PL.top_rated),
        ("nearest_places", "score_places", PL.nearest),
        ("travel_analysis", i["matrix_responses"], lambda m: R.travel_analysis(R.flatten(m))),
        ("enrich_geocodes", i["geocodes"], G.enrich),
    ]
    return _publish_all(spark, root, steps)


def place_layers_at(spark, base: str) -> DataFrame:
    return build_place_layers(spark, base, session.work_dir(spark, "silver"))


def gold_layer_at(spark, base: str) -> DataFrame:
    return build_gold_layer(spark, base, session.work_dir(spark, "gold"))
