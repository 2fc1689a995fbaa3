"""Operators on small inputs built here (made up for the tests), including awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import ranking
from tillroll.sinks.keyed import KeyedTable
from tillroll.session import run_dir


def test_row_number_is_the_place_in_the_order(spark):
    rows = [(i % 37, f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(5)
    got = {r["k"]: r["rank"] for r in ranking.row_number(df, [F.col("v").desc(), F.col("k")]).collect()}
    assert got == {k: n + 1 for n, (_, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}


def test_keyed_table_is_order_independent_and_skips_applied_batches(spark):
    ts = dt.datetime
    rows = [("A", 1, 10, ts(2010, 1, 2), 1), ("A", 1, 99, ts(2010, 1, 1), 2), ("B", 1, 5, ts(2010, 1, 1), 3)]
    schema = "k string, n int, v int, at timestamp_ntz, batch long"
    df = spark.createDataFrame(rows, schema)
    t = KeyedTable(spark, run_dir(spark, "keyed-test"), ["k", "n"], ["at", "batch"])
    t.merge(df.where("batch = 2"), [2])
    t.merge(df.where("batch <> 2"), [1, 3])
    got = {(r["k"], r["n"]): r["v"] for r in t.read().collect()}
    assert got == {("A", 1): 10, ("B", 1): 5}
    assert sorted(r[0] for r in t.versions.applied().collect()) == [1, 2, 3]
    again = KeyedTable(spark, t.versions.root, ["k", "n"], ["at", "batch"])
    assert again.versions.current() == t.versions.current() and again.read().count() == 2
