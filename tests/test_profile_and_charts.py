"""Profiles and chart numbers against brute-force computations over all rows."""

import math

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import charts, profile
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans import analysis, exploration, profiling
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def lines_pd(sf001):
    return pd.read_parquet(f"{sf001}/retail_lines.parquet")


def linear_q(x, p):
    x = np.sort(x)
    h = (len(x) - 1) * p + 1
    lo = math.floor(h)
    if lo >= len(x):
        return float(x[-1])
    return float(x[lo - 1] + (h - lo) * (x[lo] - x[lo - 1]))


def test_boxplot(spark, sf001, lines_pd):
    x = lines_pd["UnitPrice"].dropna().to_numpy()
    q1, med, q3 = (linear_q(x, p) for p in (0.25, 0.5, 0.75))
    iqr = q3 - q1
    inside = x[(x >= q1 - 1.5 * iqr) & (x <= q3 + 1.5 * iqr)]
    r = profiling.price_boxplot(spark, sf001).first()
    assert r["n"] == len(x)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert (r["whisker_low"], r["whisker_high"]) == (inside.min(), inside.max())
    assert r["outliers"] == len(x) - len(inside)


def test_histogram(spark, sf001, lines_pd):
    x = lines_pd["UnitPrice"].dropna().to_numpy()
    n, lo, hi = len(x), x.min(), x.max()
    bins = charts.histogram_bins(n, lo, hi, linear_q(x, 0.25), linear_q(x, 0.75))
    width = (hi - lo) / bins
    idx = np.minimum(np.floor((x - lo) / width), bins - 1).astype(int)
    want = np.bincount(idx, minlength=bins)
    rows = sorted(profiling.price_histogram(spark, sf001).collect(), key=lambda r: r["bin"])
    assert [r["bin"] for r in rows] == list(range(bins))
    assert [r["count"] for r in rows] == list(want)
    assert sum(r["count"] for r in rows) == n
    assert rows[3]["density"] == pytest.approx(want[3] / (n * width))


def test_density(spark, sf001, lines_pd):
    x = lines_pd["UnitPrice"].dropna().to_numpy()
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = (x.min() - 3 * h) + np.arange(200) * (x.max() - x.min() + 6 * h) / 199
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    rows = sorted(profiling.price_density(spark, sf001).collect(), key=lambda r: r["point"])
    assert len(rows) == 200
    assert np.allclose([r["x"] for r in rows], grid)
    assert np.allclose([r["density"] for r in rows], want, rtol=1e-9, atol=1e-12)


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(5, 2, size=3000)], "x double")
    rows = sorted(charts.density_curve(df, "x").collect(), key=lambda r: r["point"])
    xs, ys = [r["x"] for r in rows], [r["density"] for r in rows]
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.02)


def test_exact_quantiles_match_sorting(spark):
    rng = np.random.default_rng(7)
    vals = [int(v) for v in rng.integers(-50, 50, size=2001)] + [7] * 500
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x int")
    for method in ("linear", "lower"):
        n, got = exact_quantiles(df, "x", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], method)
        assert n == len(vals)
        s = np.sort(vals)
        for p, g in zip([0.0, 0.1, 0.25, 0.5, 0.9, 1.0], got):
            want = linear_q(s, p) if method == "linear" else s[max(1, math.ceil(p * n)) - 1]
            assert g == pytest.approx(want)


def test_empty_and_constant_columns(spark):
    empty = spark.createDataFrame([], "x double")
    assert charts.boxplot_stats(empty, "x").first()["n"] == 0
    assert charts.histogram(empty, "x").count() == 0
    assert charts.density_curve(empty, "x").count() == 0
    const = spark.createDataFrame([(2.0,)] * 5 + [(None,)], "x double")
    h = charts.histogram(const, "x").collect()
    assert len(h) == 1 and h[0]["count"] == 5 and h[0]["density"] is None
    assert charts.density_curve(const, "x").count() == 0
    assert profile.null_counts(empty).first()["x"] == 0
    d = profile.describe_columns(spark.createDataFrame([(None, None)], "a double, b string")).collect()
    assert [(r["count"], r["mean"], r["min_text"]) for r in d] == [(0, None, None), (0, None, None)]


def test_describe(spark, sf001, lines_pd):
    rows = {r["column"]: r for r in profiling.column_describe(spark, sf001).collect()}
    assert list(rows) == list(lines_pd.columns)
    for c in ["Quantity", "UnitPrice", "CustomerID"]:
        s = lines_pd[c].dropna()
        assert rows[c]["count"] == len(s)
        assert rows[c]["mean"] == pytest.approx(s.mean())
        assert rows[c]["stddev"] == pytest.approx(s.std(ddof=1))
        assert rows[c]["min_num"] == s.min() and rows[c]["max_num"] == s.max()
    for c in ["InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country"]:
        s = lines_pd[c].dropna().tolist()
        assert rows[c]["count"] == len(s) and rows[c]["mean"] is None
        key = [v.encode("utf-8") for v in s]
        assert rows[c]["min_text"].encode("utf-8") == min(key) and rows[c]["max_text"].encode("utf-8") == max(key)


def rank_ok(sorted_vals, value, p, n):
    target = math.ceil(p * n)
    positions = np.nonzero(sorted_vals == value)[0] + 1
    return len(positions) > 0 and min(abs(positions - target)) <= 0.01 * n + 1


def test_summary_quartiles_within_one_percent(spark, sf001, lines_pd):
    for r in profiling.column_summary(spark, sf001).collect():
        s = np.sort(lines_pd[r["column"]].dropna().to_numpy())
        assert r["count"] == len(s)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert rank_ok(s, q, p, len(s))
    med = profiling.median_quantity_approx(spark, sf001).first()["median"]
    s = np.sort(lines_pd["Quantity"].dropna().to_numpy())
    assert rank_ok(s, med, 0.5, len(s))


def test_quality_report(spark, sf001, lines_pd):
    rows = {r["column"]: r for r in profiling.data_quality_report(spark, sf001).collect()}
    for c in lines_pd.columns:
        assert rows[c]["rows"] == len(lines_pd)
        assert rows[c]["nulls"] == lines_pd[c].isna().sum()
        assert rows[c]["distinct_values"] == lines_pd[c].dropna().nunique()
    q = lines_pd["Quantity"].dropna()
    assert rows["Quantity"]["rule_failures"] == (q <= 0).sum()
    sc = lines_pd["StockCode"].dropna()
    assert rows["StockCode"]["rule_failures"] == (~sc.str.fullmatch(r"[0-9]{5}")).sum()
    assert rows["InvoiceNo"]["rule_failures"] is None


def test_approx_groups(spark, sf001, lines_pd):
    df = lines_pd.assign(Country=lines_pd["Country"].where(lines_pd["Country"] != "EIREs", "EIRE"))
    exact = df.groupby("Country", dropna=False)["CustomerID"].nunique()
    got = {r["Country"]: r["customers"] for r in profiling.distinct_customers_approx(spark, sf001).collect()}
    for k, v in exact.items():
        key = None if isinstance(k, float) and math.isnan(k) else k
        assert abs(got[key] - v) <= 0.05 * v
    valid = df[(df["UnitPrice"] > 0) & (df["Quantity"] > 0)]
    for r in profiling.price_quantiles_by_country_approx(spark, sf001).collect():
        grp = valid[valid["Country"].isna()] if r["Country"] is None else valid[valid["Country"] == r["Country"]]
        s = np.sort(grp["UnitPrice"].to_numpy())
        assert r["n"] == len(s)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert rank_ok(s, q, p, len(s))


def test_value_profiles(spark, sf001, lines_pd):
    got = {r["Description"]: (r["matches"], r["rows"]) for r in exploration.description_contains(spark, sf001).collect()}
    for desc, cnt in lines_pd["Description"].value_counts(dropna=False).items():
        key = None if not isinstance(desc, str) else desc
        want = None if key is None else ("box" in key.lower())
        assert got[key] == (want, cnt)
    v = {r["StockCode"]: r for r in analysis.stock_description_variants(spark, sf001).collect()}
    sub = lines_pd.dropna(subset=["StockCode"])
    raw = sub.groupby("StockCode")["Description"].nunique()
    folded = sub.assign(f=sub["Description"].map(lambda s: " ".join(s.split()).upper() if isinstance(s, str) else None)) \
        .groupby("StockCode")["f"].nunique()
    assert set(v) == set(raw[raw >= 2].index)
    for code, r in v.items():
        assert (r["raw_variants"], r["folded_variants"]) == (raw[code], folded[code])
    schema = [tuple(r) for r in profiling.schema_profile(spark, sf001).collect()]
    assert schema[0] == (1, "InvoiceNo", "string", True) and schema[3] == (4, "Quantity", "int", True)
    assert read_table(spark, sf001, "retail_lines").count() == len(lines_pd)
