"""Slugs and destination-name templates."""

from pyspark.sql import functions as F

from tablesync.functions import names


def test_slugify(spark):
    vals = ["Port Sarnu", "  --Île-Quarante!! ", "ßeta-Tool", "a__b", "Ærøby Nord", "***", "MiXed 42"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.s for r in df.select(names.slugify(F.col("v")).alias("s")).collect()]
    assert got == ["port_sarnu", "le_quarante", "eta_tool", "a_b", "r_by_nord", "", "mixed_42"]


def test_render_template_fills_known_and_keeps_unknown(spark):
    df = spark.createDataFrame([("near_{city}_{unknown}", {"city": "Port Sarnu"}),
                                ("places_{city_slug}", {"city": "Port Sarnu"}),
                                ("t_{a}_{a_slug}", {"a": "X Y", "b": None})],
                               "t string, o map<string,string>")
    got = [r.n for r in df.select(names.render_template(F.col("t"), F.col("o")).alias("n")).collect()]
    assert got == ["near_Port Sarnu_{unknown}", "places_port_sarnu", "t_X Y_x_y"]
