"""Column helpers and the pandas row transform."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.functions.text import composite_key, map_top_entries, split_composite_key
from revlens.operators import feed
from revlens.operators.transform import epoch_year_rows, run_row_code, transform_rows
from revlens.sources.tables import read_raw_feed


def test_map_top_entries(spark):
    df = spark.createDataFrame([({"a": 3, "b": 2, "z": 1, "y": 1, "c": 2, "q": 1},)], "m map<string,bigint>")
    got = df.select(map_top_entries("m", 5).alias("t")).first()["t"]
    assert got["keys"] == ["a", "c", "b", "z", "y"] and got["values"] == [3, 2, 2, 1, 1]


def test_composite_key_round_trip(spark):
    df = spark.createDataFrame([(2010, "P1")], "y int, p string")
    row = df.select(composite_key("y", "p").alias("k")).select(
        "k", split_composite_key("k", 1).alias("y"), split_composite_key("k", 2).alias("p")
    ).first()
    assert (row.k, row.y, row.p) == ("2010~P1", "2010", "P1")


def test_composite_key_keeps_odd_fields(spark):
    fields = ["P~1", None, "", "50%", "%N", "%S~"]
    df = spark.createDataFrame([tuple(fields)], "a string, b string, c string, d string, e string, f string")
    packed = df.select(composite_key(*"abcdef").alias("k"))
    assert list(packed.select(*(split_composite_key("k", i + 1) for i in range(6))).first()) == fields


def test_row_code_failures_are_reported(spark):
    def code(time_s, product_id, text):
        if product_id == "two":
            return [(2001, product_id, text), (2002, product_id, None)]
        if product_id == "form":
            return [("no year", product_id, text)]
        return [(10 // time_s, product_id, text)]

    made = [(1, 5, "one", "a"), (2, 5, "two", "b"), (3, 0, "zero", "c"), (4, 5, "form", "d")]
    raw = spark.createDataFrame(made, "review_id bigint, time_s bigint, product_id string, review_text string")
    rows, failures = run_row_code(raw, code)
    assert sorted(map(tuple, rows.collect()), key=str) == [(2, "one", "a"), (2001, "two", "b"), (2002, "two", None)]
    assert {r.review_id: r.error.split(":")[0] for r in failures.collect()}.keys() == {3, 4}


def test_pandas_row_transform_equals_native(spark, data_root):
    raw = read_raw_feed(spark, os.path.join(data_root, "odd"))
    schema = "review_year int, product_id string, review_text string"
    got = transform_rows(raw.select("time_s", "product_id", "review_text"), epoch_year_rows, schema)
    want = feed.epoch_rows(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("review_year").isNull()).count() == 0
