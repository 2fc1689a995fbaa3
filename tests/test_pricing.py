"""The table of priced sales: against SQL, with other runs, and what each run rewrites."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, norm
from tillroll.plans.pricing import PRICED_WAREHOUSE_REFRESH_SQL, PricedSales, priced_warehouse_refresh
from tillroll.plans.sales import rate_payloads, retail_arrivals
from tillroll.session import run_dir, unique_name


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refreshed_table(spark, request, which):
    data = request.getfixturevalue(which)
    assert_same(priced_warehouse_refresh(spark, data), data, PRICED_WAREHOUSE_REFRESH_SQL)


def test_other_runs_give_the_same_table(spark, sf0001):
    deliveries, responses = retail_arrivals(spark, sf0001), rate_payloads(spark, sf0001)
    table = PricedSales(spark, f"{run_dir(spark, 'priced')}/t", unique_name("priced"), 40)
    for until in ("2009-01-01", "2011-06-30", "2011-07-02", "2011-07-02", "2010-01-01", None, None):
        table.run(deliveries, responses, until and dt.datetime.fromisoformat(until))
    assert_same(table.read(), sf0001, PRICED_WAREHOUSE_REFRESH_SQL)
    assert_same(spark.table(table.lines.name), sf0001, PRICED_WAREHOUSE_REFRESH_SQL)
    assert not table.run(deliveries, responses)


def places(table):
    return {r[table.lines.PART]: r[table.lines.MERGE] for r in table.lines.part("places").collect()}


def test_runs_rewrite_only_what_changed(spark):
    """Deliveries and rate responses made up for the test: one invoice a day, in blocks of one invoice."""
    at = lambda day, hour=0: dt.datetime(2011, 3, day, hour)
    lines = [(d, at(d, 20), str(d), 1, "10001", "MUG", 2, at(d, 9), 1.5, 7, "France") for d in range(1, 7)]
    lines.append((9, at(20), "2", 1, "10001", "MUG", 5, at(2, 9), 1.5, 7, "France"))
    deliveries = spark.createDataFrame(lines, retail_schema())
    body = lambda day, rate: f'{{"Rate": {{"2011-03-{day:02d}": {rate}}}}}'
    responses = spark.createDataFrame(
        [(1, "u", at(7), 200, body(1, 50)), (2, "u", at(21), 200, body(4, 48.5)), (3, "u", at(22), 200, body(1, 51)),
         (4, "u", at(23), 500, body(3, 1))], "fetch_id long, url string, fetched_at timestamp_ntz, status int, body string")
    table = PricedSales(spark, f"{run_dir(spark, 'priced')}/t", unique_name("priced"), 1)
    table.run(deliveries, responses, at(10))
    first = places(table)
    changed = []
    for until in (at(21), at(22), at(23), at(24)):
        table.run(deliveries, responses, until)
        now = places(table)
        changed.append(sorted(p for p in now if now[p] != first[p]))
        first = now
    assert changed == [["p2"], ["p4"], ["p1"], []]
    got = {r.InvoiceNo: (r.Quantity, r.Rate, r.THBPrice) for r in table.read().collect()}
    assert got == {"1": (2, 51.0, 76.5), "2": (5, None, None), "3": (2, None, None), "4": (2, 48.5, 72.75),
                   "5": (2, None, None), "6": (2, None, None)}
    files = spark.table(table.lines.name).inputFiles()
    assert files and not any(f in name for name in files for f in table.lines.superseded())
    assert len(table.lines.superseded()) == 3


def retail_schema():
    from tillroll.schemas import ARRIVALS_SCHEMA
    return ARRIVALS_SCHEMA


def test_nothing_landed_yet(spark, sf0001):
    table = PricedSales(spark, f"{run_dir(spark, 'priced')}/t", unique_name("priced"))
    nothing = F.lit(False)
    assert not table.run(retail_arrivals(spark, sf0001).where(nothing), rate_payloads(spark, sf0001).where(nothing))
    assert table.read() is None
