"""Hot keys: results stay exact when one key holds a third of the rows (inputs made up for the tests)."""

import datetime as dt
import os
from collections import Counter

import pandas as pd

from tests.compare import assert_same
from tillroll.plans import analysis, exploration, profiling, streams


def write_tables(folder: str, arrivals: pd.DataFrame | None = None, lines: pd.DataFrame | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    if arrivals is not None:
        arrivals.to_parquet(os.path.join(folder, "retail_arrivals.parquet"), index=False, coerce_timestamps="us")
    if lines is not None:
        lines.to_parquet(os.path.join(folder, "retail_lines.parquet"), index=False)
    return folder


def skewed_arrivals() -> pd.DataFrame:
    rows = []
    base = dt.datetime(2011, 1, 1, 9)
    for e in range(30):
        at = base + dt.timedelta(days=e)
        for line in range(1, 21):
            rows.append((e, at, f"{5000 + e}", line, "12345", "CUP", line, at - dt.timedelta(hours=line * 3), 1.5, 12100, "UK"))
        # the hot row: the same line version redelivered by every extract, many times
        for _ in range(300):
            rows.append((e, at, "4999", 1, "99999", "HOT", 7, base - dt.timedelta(days=3), 2.0, 12100, "UK"))
    # one giant invoice with 700 lines and a correction of every tenth line
    for line in range(1, 701):
        rows.append((100, base, "7000", line, "22222", "BIG", 1, base, 1.0, None, "EIRE"))
        if line % 10 == 0:
            rows.append((101, base + dt.timedelta(days=1), "7000", line, "22222", "BIG", 2, base, 1.0, None, "EIRE"))
    cols = ["extract_id", "arrived_at", "InvoiceNo", "line_no", "StockCode", "Description", "Quantity",
            "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    df = pd.DataFrame(rows, columns=cols)
    return df.astype({"extract_id": "int64", "line_no": "int32", "Quantity": "int32", "CustomerID": "Int64"})


def test_late_arrivals_with_a_hot_row(spark, tmp_path):
    folder = write_tables(str(tmp_path / "arr"), arrivals=skewed_arrivals())
    assert_same(analysis.late_arrivals_report(spark, folder), folder, analysis.LATE_ARRIVALS_REPORT_SQL)


def test_stream_dedup_with_a_giant_invoice(spark, tmp_path):
    arr = skewed_arrivals()
    folder = write_tables(str(tmp_path / "arr2"), arrivals=arr)
    pd.DataFrame({"fetch_id": pd.Series([1], dtype="int64"), "url": ["u"],
                  "fetched_at": [dt.datetime(2011, 1, 1)], "status": pd.Series([200], dtype="int32"),
                  "body": ['{"Rate": {"2011-01-01": 50.0}}']}).to_parquet(os.path.join(folder, "rate_payloads.parquet"), index=False, coerce_timestamps="us")
    key = ["InvoiceNo", "line_no", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
           "CustomerID", "Country"]
    first = arr.sort_values(["arrived_at", "extract_id"], kind="stable").drop_duplicates(key)
    got = streams.stream_convert_sales(spark, folder).collect()
    assert Counter((r["InvoiceNo"], r["line_no"], r["Quantity"], r["extract_id"]) for r in got) == \
        Counter(zip(first["InvoiceNo"], first["line_no"], first["Quantity"], first["extract_id"]))


def test_hot_customer_and_country(spark, tmp_path):
    n = 3000
    lines = pd.DataFrame({
        "InvoiceNo": [f"{500000 + i // 5}" for i in range(n)],
        "StockCode": ["12345"] * n,
        "Description": ["MUG"] * n,
        "Quantity": pd.Series([1 + i % 7 for i in range(n)], dtype="int32"),
        "InvoiceDate": [f"{1 + i % 28}/1/2011 10:00" for i in range(n)],
        "UnitPrice": [0.5 + (i % 11) for i in range(n)],
        "CustomerID": pd.Series([12100 if i % 3 == 0 else 12000 + i % 50 for i in range(n)], dtype="Int64"),
        "Country": ["United Kingdom" if i % 3 else "EIREs" for i in range(n)],
    })
    lines = pd.concat([lines, lines.iloc[[0] * (n // 2)]], ignore_index=True)
    folder = write_tables(str(tmp_path / "lines"), lines=lines)
    assert_same(analysis.customer_sales_summary(spark, folder), folder,
                analysis.CUSTOMER_SALES_SUMMARY_SQL)
    assert_same(analysis.invoice_totals(spark, folder), folder, analysis.INVOICE_TOTALS_SQL)
    assert_same(exploration.country_ranking(spark, folder), folder, exploration.COUNTRY_RANKING_SQL, ordered=True)
    assert_same(profiling.median_quantity_exact(spark, folder), folder, profiling.MEDIAN_QUANTITY_EXACT_SQL)
    assert_same(exploration.duplicate_lines(spark, folder), folder, exploration.DUPLICATE_LINES_SQL)
    assert_same(exploration.stock_code_violations(spark, folder), folder, exploration.STOCK_CODE_VIOLATIONS_SQL)
