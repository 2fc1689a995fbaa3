"""Warehouse models against plain Python over the same rows, with nulls and repeated rows."""

from collections import Counter, defaultdict

import pytest

from tillroll.functions import fix_country, parse_any_time, strip_capitals
from tillroll.functions.rules import is_valid_sale
from tillroll.plans import warehouse
from tillroll.plans.sales import retail_arrivals, retail_lines

VALUES = ["StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country", "InvoiceDate"]


def low_nulls(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_line_history(spark, request, which):
    arrivals = retail_arrivals(spark, request.getfixturevalue(which))
    order = [c for c in arrivals.columns if c in VALUES]
    lines = defaultdict(dict)
    for r in arrivals.collect():
        seen, key = lines[r.InvoiceNo, r.line_no], (r.arrived_at, r.extract_id)
        seen[key] = max(seen.get(key, ()), low_nulls(r[c] for c in order))
    want = {}
    for line, seen in lines.items():
        ordered = sorted(seen)
        starts = [k for i, k in enumerate(ordered) if not i or seen[k] != seen[ordered[i - 1]]]
        for i, k in enumerate(starts):
            want[(*line, i + 1)] = (seen[k], k[1], k[0], starts[i + 1][0] if i + 1 < len(starts) else None)
    got = warehouse.sales_line_history(spark, request.getfixturevalue(which)).collect()
    assert len(got) == len(want)
    assert {(r.InvoiceNo, r.line_no, r.version): (low_nulls(r[c] for c in order), r.extract_id, r.valid_from, r.valid_to)
            for r in got} == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_cancellation_matches(spark, request, which):
    rows = retail_lines(spark, request.getfixturevalue(which)).withColumn("at", parse_any_time("InvoiceDate")).collect()
    sales = defaultdict(list)
    for r in rows:
        if r.InvoiceNo[:1] not in "Cc" and (r.UnitPrice or 0) > 0 and (r.Quantity or 0) > 0 and r["at"]:
            sales[r.CustomerID, r.StockCode].append((r["at"], r.InvoiceNo))
    want = Counter()
    for r in rows:
        if r.InvoiceNo[:1] in "Cc":
            found = [s for s in sales[r.CustomerID, r.StockCode] if r["at"] and s[0] <= r["at"]]
            sale = max(found) if found and r.CustomerID is not None and r.StockCode is not None else (None, None)
            want[r.InvoiceNo, r.StockCode, r.Quantity, r.UnitPrice, r.CustomerID, r["at"], sale[1], sale[0]] += 1
    got = warehouse.cancellation_matches(spark, request.getfixturevalue(which))
    assert Counter(map(tuple, got.collect())) == want


def test_star_schema(spark, odd):
    sales = retail_lines(spark, odd).where(is_valid_sale()).withColumns(
        {"StockCode": strip_capitals("StockCode"), "Country": fix_country("Country")}).collect()
    names, countries = defaultdict(Counter), defaultdict(Counter)
    for r in sales:
        if r.Description is not None:
            names[r.StockCode][r.Description.strip(" ")] += 1
        if r.Country is not None:
            countries[r.CustomerID][r.Country] += 1
    top = lambda counts: min(counts, key=lambda t: (-counts[t], t)) if counts else None
    want = Counter((r.InvoiceNo, r.StockCode, None if r.StockCode is None else top(names[r.StockCode]), r.Quantity, r.CustomerID,
                    None if r.CustomerID is None else top(countries[r.CustomerID])) for r in sales)
    got = warehouse.star_schema_load(spark, odd).collect()
    assert Counter((r.InvoiceNo, r.StockCode, r.ProductName, r.Quantity, r.CustomerID, r.CustomerCountry) for r in got) == want


def test_all_sources(spark, odd):
    got = warehouse.all_sources_to_warehouse(spark, odd)
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts["database"] == retail_lines(spark, odd).count()
    assert counts["delivery"] == retail_arrivals(spark, odd).select("InvoiceNo", "line_no").distinct().count()
    assert counts["export"] > 0 and got.columns == ["source", *warehouse.SOURCE_COLUMNS]
