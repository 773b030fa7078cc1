"""Lenient coercion of JSON values, on small rows built here (odd ones included)."""

import datetime as dt

from pyspark.sql import functions as F

from tablesync.functions import coerce as C


def _one(spark, json_values, fn):
    rows = [(i, v) for i, v in enumerate(json_values)]
    df = spark.createDataFrame(rows, "i int, j string").withColumn("v", F.try_parse_json("j"))
    out = df.select("i", fn("variant_get(v, '$.x', 'variant')").alias("o")).orderBy("i").collect()
    return [r.o for r in out]


def test_as_long_truncates_and_rejects(spark):
    vals = ['{"x": 5}', '{"x": "3.7"}', '{"x": "-2.5"}', '{"x": 2.9}', '{"x": true}', '{"x": false}',
            '{"x": ""}', '{"x": "1e3"}', '{"x": "n/a"}', '{"x": null}', '{}', '{"x": " 12 "}']
    assert _one(spark, vals, C.as_long) == [5, 3, -2, 2, 1, 0, None, None, None, None, None, 12]


def test_as_double_accepts_exponent_text(spark):
    vals = ['{"x": 1.5}', '{"x": "2.25"}', '{"x": "1e3"}', '{"x": 7}', '{"x": "abc"}', '{"x": true}']
    assert _one(spark, vals, C.as_double) == [1.5, 2.25, 1000.0, 7.0, None, None]


def test_as_boolean_word_forms(spark):
    vals = ['{"x": "Yes"}', '{"x": " t "}', '{"x": "0"}', '{"x": "No"}', '{"x": ""}', '{"x": "maybe"}',
            '{"x": 0}', '{"x": 2}', '{"x": false}', '{"x": null}']
    assert _one(spark, vals, C.as_boolean) == [True, True, False, False, False, True, False, True, False, None]


def test_as_string_python_style_booleans_and_json(spark):
    vals = ['{"x": "a"}', '{"x": true}', '{"x": false}', '{"x": 12}', '{"x": {"b": [1, 2]}}', '{"x": null}']
    assert _one(spark, vals, C.as_string) == ["a", "True", "False", "12", '{"b":[1,2]}', None]


def test_as_timestamp_forms(spark):
    vals = ['{"x": 0}', '{"x": 1.5}', '{"x": "2025-01-02T03:04:05Z"}', '{"x": "2025-01-02T05:04:05+02:00"}',
            '{"x": "2025-01-02 03:04:05"}', '{"x": "2025/01/02 03:04:05"}', '{"x": "1736000000"}', '{"x": "junk"}']
    got = _one(spark, vals, C.as_timestamp)
    t = dt.datetime(2025, 1, 2, 3, 4, 5)
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 1, 500000), t, t, t, t, None, None]


def test_lenient_instant_seconds_millis_and_iso(spark):
    vals = ['{"x": 1736000000}', '{"x": "1736000000000"}', '{"x": 1736000000000}', '{"x": "2025-01-04T14:13:20"}',
            '{"x": "2025-01-04 14:13:20"}', '{"x": "yesterday"}']
    t = dt.datetime(2025, 1, 4, 14, 13, 20)
    assert _one(spark, vals, C.lenient_instant) == [t, t, t, t, t, None]


def test_as_date_layouts(spark):
    vals = ['{"x": "2024-3-5"}', '{"x": "3/5/2024"}', '{"x": "5-3-2024"}', '{"x": "2024/3/5"}',
            '{"x": "2024-03-05T10:00:00Z"}', '{"x": "junk"}']
    d = dt.date(2024, 3, 5)
    assert _one(spark, vals, C.as_date) == [d, d, d, d, d, None]


def test_as_binary_sources(spark):
    vals = ['{"x": "aGVsbG8="}', '{"x": "68656c6c6f"}', '{"x": "hello"}', '{"x": [104, 105]}', '{"x": 12}']
    got = [bytes(b) if b is not None else None for b in _one(spark, vals, C.as_binary)]
    assert got == [b"hello", b"hello", b"hello", b"hi", b"12"]


def test_truncate_decimal_text_is_exact(spark):
    df = spark.createDataFrame([("99999999999999999.99",), ("-0.5",), ("+.9",), ("12abc",)], "t string")
    got = [r.o for r in df.select(C.truncate_decimal_text("t").alias("o")).collect()]
    assert got == [99999999999999999, 0, 0, None]
