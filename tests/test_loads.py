"""File exports, warehouse loads and incremental loads: written, read back and compared."""

from collections import Counter

import pandas as pd
import pytest

from tests.compare import norm
from tillroll.plans import analysis, loads
from tillroll.plans.sales import retail_lines
from tillroll.session import list_files
from tillroll.sources.tables import read_table


def bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("job", [loads.csv_export, loads.csv_write_parts, loads.csv_write_single])
def test_csv_round_trips_keep_every_line(spark, odd, job):
    assert bag(job(spark, odd)) == bag(retail_lines(spark, odd))


def test_cleansed_roundtrip(spark, odd):
    from tillroll.plans.sales import cleanse
    assert bag(loads.cleansed_csv_roundtrip(spark, odd)) == bag(cleanse(retail_lines(spark, odd)))


def test_quarantine_law(spark, odd):
    n = retail_lines(spark, odd).count()
    assert loads.cleanse_sales(spark, odd).count() + loads.sales_quarantine(spark, odd).count() == n


def test_warehouse_loads(spark, sf0001):
    converted = analysis.convert_currency(spark, sf0001)
    once = bag(converted)
    assert bag(loads.retail_to_warehouse(spark, sf0001)) == once
    twice = bag(loads.warehouse_append_load(spark, sf0001))
    assert twice == Counter({k: 2 * v for k, v in once.items()})
    part = loads.partitioned_warehouse_load(spark, sf0001)
    assert bag(part) == bag(converted, loads.PARTITIONED_COLUMNS)


def latest_lines(arrivals: pd.DataFrame) -> dict:
    ordered = arrivals.sort_values(["arrived_at", "extract_id"])
    return {k: (g["extract_id"].iloc[-1], g["arrived_at"].iloc[-1])
            for k, g in ordered.groupby(["InvoiceNo", "line_no"])}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_load_and_restart(spark, request, which):
    sf001 = request.getfixturevalue(which)
    arrivals = pd.read_parquet(f"{sf001}/retail_arrivals.parquet")
    want = latest_lines(arrivals)
    for job in (loads.incremental_sales_load, loads.restart_after_stop):
        rows = job(spark, sf001).collect()
        got = {(r["InvoiceNo"], r["line_no"]): (r["extract_id"], pd.Timestamp(r["arrived_at"])) for r in rows}
        assert len(rows) == len(got) == len(want)
        assert got == want
    full = {tuple(norm(x) for x in r) for r in loads.incremental_sales_load(spark, sf001).collect()}
    src = {tuple(norm(x) for x in r) for r in read_table(spark, sf001, "retail_arrivals")
           .select(*loads.CURRENT_COLUMNS).collect()}
    assert full <= src


def parts_of(table):
    """Where each partition of the current version lies."""
    return {(r[table.PART], r[table.MERGE]) for r in table._places().collect()}


def test_csv_of_a_warehouse_load_is_compressed(spark, odd, tmp_path):
    lines, payloads = retail_lines(spark, odd), read_table(spark, odd, "rate_payloads")
    table = loads.run_retail_to_warehouse(lines, payloads, str(tmp_path), "compressed_load")
    files = [f for f in list_files(spark, str(tmp_path / "result")) if f.startswith("part-")]
    assert files and all(f.endswith(".csv.lz4") for f in files)
    assert Counter(map(norm, table.collect())) == Counter(map(norm, loads.retail_etl(spark, odd).collect()))


def test_later_merges_leave_untouched_partitions_alone(spark, sf001):
    from tillroll.session import run_dir, unique_name
    arrivals = read_table(spark, sf001, "retail_arrivals")
    table = loads.current_lines_table(spark, f"{run_dir(spark, 'partition-merge')}/lines", unique_name("lines"), 50)
    loads.apply_deliveries(table, arrivals.where("arrived_at < timestamp_ntz'2011-01-01 00:00:00'"))
    before = parts_of(table)
    loads.apply_deliveries(table, arrivals)
    after = parts_of(table)
    assert before & after, "every partition was rewritten"
    assert len(after) > len(before)
    want = latest_lines(pd.read_parquet(f"{sf001}/retail_arrivals.parquet"))
    for rows in (table.read(), spark.table(table.name)):
        got = {(r["InvoiceNo"], r["line_no"]): (r["extract_id"], pd.Timestamp(r["arrived_at"])) for r in rows.collect()}
        assert got == want


def test_a_stop_before_publishing_loses_nothing(spark, odd, monkeypatch):
    from tillroll.session import run_dir, unique_name
    from tillroll.sinks.keyed import Versions
    arrivals = read_table(spark, odd, "retail_arrivals")
    root, name = f"{run_dir(spark, 'stopped-merge')}/lines", unique_name("lines")
    table = loads.current_lines_table(spark, root, name)
    loads.apply_deliveries(table, arrivals.where("arrived_at < timestamp_ntz'2010-06-01 00:00:00'"))
    before = bag(table.read())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Versions, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.apply_deliveries(table, arrivals)
    restarted = loads.current_lines_table(spark, root, name)
    assert bag(restarted.read()) == before
    loads.apply_deliveries(restarted, arrivals)
    got = {(r["InvoiceNo"], r["line_no"]): (r["extract_id"], pd.Timestamp(r["arrived_at"])) for r in restarted.read().collect()}
    assert got == latest_lines(pd.read_parquet(f"{odd}/retail_arrivals.parquet"))
    assert not loads.apply_deliveries(restarted, arrivals)


def test_inferred_types(spark, tmp_path):
    from tillroll.sources.inference import read_csv_inferred
    path = tmp_path / "any.csv"
    path.write_text("id,big,price,day,at,ok,text,none\n1,3000000000,1.5,2011-01-02,2011-01-02 10:00:00,true,x,\n"
                    "-2,4,2,2011-02-28,2011-01-02T10:00,FALSE,7,\n")
    df = read_csv_inferred(spark, str(path))
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "date", "timestamp_ntz", "boolean", "string", "string"]
    assert df.count() == 2
