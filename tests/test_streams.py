"""Streaming jobs against batch computations of the same results."""

from collections import Counter

import pandas as pd
import pytest

from tests.compare import norm
from tillroll.functions import fix_country, strip_capitals
from tillroll.functions.rules import is_valid_sale
from tillroll.plans import analysis, streams
from tillroll.sources.tables import read_table


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_cleanse(spark, request, which):
    sf001 = request.getfixturevalue(which)
    arr = read_table(spark, sf001, "retail_arrivals")
    want = arr.where(is_valid_sale()).withColumns({"Country": fix_country("Country"),
                                                   "StockCode": strip_capitals("StockCode")})
    got = streams.stream_cleanse_sales(spark, sf001)
    assert bag(got.select(*arr.columns).collect()) == bag(want.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_latest_rates(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {r["date"]: r["Rate"] for r in streams.stream_latest_rates(spark, sf001).collect()}
    want = {r["date"]: r["Rate"] for r in analysis.daily_rates(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_convert(spark, request, which):
    sf001 = request.getfixturevalue(which)
    arr = pd.read_parquet(f"{sf001}/retail_arrivals.parquet")
    cols = ["InvoiceNo", "line_no", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
            "CustomerID", "Country"]
    first = arr.sort_values(["arrived_at", "extract_id"]).drop_duplicates(cols, keep="first")
    got = streams.stream_convert_sales(spark, sf001).collect()
    assert len(got) == len(first)
    want_ids = Counter(zip(first["extract_id"], first["InvoiceNo"], first["line_no"]))
    assert Counter((r["extract_id"], r["InvoiceNo"], r["line_no"]) for r in got) == want_ids
    rates = {r["date"]: r["Rate"] for r in analysis.daily_rates(spark, sf001).collect()}
    for r in got[:500]:
        rate = rates.get(r["InvoiceDate"].date()) if r["InvoiceDate"] is not None else None
        assert r["Rate"] == rate


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_counts(spark, request, which):
    sf001 = request.getfixturevalue(which)
    arr = pd.read_parquet(f"{sf001}/retail_arrivals.parquet")
    arr["day"] = arr["InvoiceDate"].dt.date
    got = {(r["day"], r["Country"]): (r["delivered_rows"], r["distinct_lines"], r["quantity"])
           for r in streams.stream_daily_country_counts(spark, sf001).collect()}
    keys = ["day", "Country", "InvoiceNo", "line_no"]
    last = arr.groupby(keys, dropna=False)[["arrived_at", "extract_id"]].transform("max")
    newest = arr[(arr["arrived_at"] == last["arrived_at"])]
    newest = newest[newest["extract_id"] == newest.groupby(keys, dropna=False)["extract_id"].transform("max")]
    # One delivery may hold differing rows for a line; any of them is an acceptable latest value.
    q = newest.groupby(keys, dropna=False)["Quantity"]
    assert sum(v[0] for v in got.values()) == len(arr)
    assert sum(v[1] for v in got.values()) == q.ngroups
    total = sum(v[2] or 0 for v in got.values())
    assert q.min().sum() <= total <= q.max().sum()


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """The tables as folders of part files, the first half to start with and all of them later."""
    half, full = (str(tmp_path_factory.mktemp(n)) for n in ("half", "full"))
    for table in ("retail_arrivals", "rate_payloads"):
        rows = read_table(spark, sf0001, table)
        rows.repartition(6).write.parquet(f"{full}/{table}.parquet")
    return half, full


def copy_parts(source, target, table, parts):
    import os
    import shutil
    folder = f"{target}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    names = sorted(n for n in os.listdir(f"{source}/{table}.parquet") if n.startswith("part-"))
    for n in names[parts]:
        shutil.copy(f"{source}/{table}.parquet/{n}", f"{folder}/{n}")


def counts_by_hand(arrivals):
    """Per day and country: rows, distinct lines, and the range that the latest quantities may sum to."""
    arrivals = arrivals.assign(day=arrivals["InvoiceDate"].dt.date)
    out = {}
    for (day, country), g in arrivals.groupby(["day", "Country"], dropna=False):
        order = g.sort_values(["arrived_at", "extract_id"])
        last = order.groupby(["InvoiceNo", "line_no"])[["arrived_at", "extract_id"]].transform("last")
        newest = order[(order["arrived_at"] == last["arrived_at"]) & (order["extract_id"] == last["extract_id"])]
        q = newest.groupby(["InvoiceNo", "line_no"])["Quantity"]
        key = (None if pd.isna(day) else day, None if pd.isna(country) else country)
        out[key] = (len(g), q.ngroups, q.min().sum(), q.max().sum())
    return out
