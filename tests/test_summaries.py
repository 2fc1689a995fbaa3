"""Cells, samples and rolling profiles against their plain definitions."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from tillroll.operators.charts import density_curve, scatter_cells
from tillroll.operators.rolling import daily_summaries, profile_ranges
from tillroll.operators.sampling import sample_groups
from tillroll.plans.exploration import duplicate_lines
from tillroll.plans.profiling import country_sample


def cut(cell, points, total):
    low_x, low_y, width = cell
    inside = [p for p in points if low_x <= p[0] < low_x + width and low_y <= p[1] < low_y + width]
    if len(inside) * 100 > total and width > 0.125:
        half = width / 2
        return [c for x in (0, half) for y in (0, half) for c in cut((low_x + x, low_y + y, half), inside, total)]
    return [(low_x, low_x + width, low_y, low_y + width, len(inside))] if inside else []


def test_cells_by_definition(spark):
    rng = np.random.default_rng(1)
    points = [(round(float(p), 2), int(q)) for p, q in zip(rng.exponential(3, 900), rng.integers(-9, 12, 900))]
    points += [(1.25, 1)] * 300 + [(-64.0, 3), (63.99, 0), (-1e-20, 0), (0.125, -5)]
    rows = points + [(None, 1), (1.0, None), (math.inf, 1), (math.nan, 2)]
    table = spark.createDataFrame(rows, "p double, q int")
    got = sorted(tuple(r) for r in scatter_cells(table, "p", "q").collect())
    assert got == sorted(cut((-64.0, -64.0, 128.0), points, len(points)))
    assert scatter_cells(table.limit(0), "p", "q").count() == 0


def test_samples_are_fair_and_repeatable(spark):
    rows = [("big", i, None) for i in range(2000)] + [("big", -1, "copy")] * 2000 + [(None, i, "x") for i in range(5)]
    table = spark.createDataFrame(rows, "g string, i int, t string")
    got = Counter(tuple(r) for r in sample_groups(table, "g", 400).collect())
    again = Counter(tuple(r) for r in sample_groups(table.orderBy(F.desc("i")).repartition(7), "g", 400).collect())
    assert got == again and not got - Counter(rows)
    assert got.total() == 405 and sum(n for r, n in got.items() if r[0] is None) == 5
    assert 130 < got["big", -1, "copy"] < 270, "half of the rows are copies of one row"
    low = sum(n for r, n in got.items() if r[2] is None and r[1] < 1000)
    assert 60 < low < 140, "a quarter of the rows"


def test_profiles_of_ranges(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2011, 1, 1)
    rows = [(start + dt.timedelta(days=int(d)), float(np.round(v, 2)) if v < 60 else None)
            for d, v in zip(rng.integers(0, 40, 30_000) ** 2 // 40, rng.exponential(20, 30_000))]
    rows += [(dt.date(2012, 1, 1), None), (None, 5.0)]
    days = daily_summaries(spark.createDataFrame(rows, "day date, v double"), F.col("day"), ["v"])
    ranges = days.select("date", F.date_sub("date", 27).alias("first"), F.col("date").alias("last")).distinct()
    got = {r.date: r for r in profile_ranges(days, ranges).collect()}
    assert set(got) == {d for d, _ in rows if d}
    for day, r in got.items():
        own = np.sort([v for d, v in rows if d and v is not None and 0 <= (day - d).days <= 27])
        assert r["count"] == len(own)
        if not len(own):
            assert r.distinct_values == 0 and {r.mean, r.stddev, r.min, r.q25, r.q50, r.q75, r.max} == {None}
            continue
        assert [r.mean, r.stddev, r.min, r.max] == pytest.approx([own.mean(), own.std(ddof=1), own[0], own[-1]])
        assert abs(r.distinct_values - len(set(own))) <= 0.05 * len(set(own))
        for p, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(own, value), np.searchsorted(own, value, "right")
            assert high > low and low - 0.01 * len(own) < math.ceil(p * len(own)) <= high + 0.01 * len(own)


def test_density_error_bound(spark):
    values = np.concatenate([np.random.default_rng(2).lognormal(0, 2, 500), [4000.0, -3.0], [1.5] * 300])
    rows = sorted(density_curve(spark.createDataFrame([(float(v),) for v in values], "v double"), "v").collect())
    h = values.std(ddof=1) * len(values) ** -0.2
    top = 1 / (h * math.sqrt(2 * math.pi))
    for point, x, density in rows:
        exact = np.exp(-((x - values) / h) ** 2 / 2).mean() * top
        assert 0 <= density <= top and abs(density - exact) < 1e-14 * top
    assert len(rows) == 200 and norm(rows[0]["x"]) == pytest.approx(values.min() - 3 * h)


@pytest.mark.parametrize("job", [duplicate_lines, country_sample])
def test_rows_are_spread_before_they_are_grouped(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
