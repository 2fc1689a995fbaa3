"""Collect-convert-load jobs, file exports and incremental warehouse loads.

Library entry points take explicit paths and table names. The ``job(spark, data_dir)`` forms
write into a fresh run folder under the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back, so every output is checked by reading it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.rules import INVOICES_PER_BLOCK, invoice_block
from tillroll.operators.currency import convert_currency
from tillroll.operators.rates import rejected_payloads, resolve_daily_rates
from tillroll.plans.sales import (
    cleanse,
    quarantine,
    rate_payloads,
    retail_arrivals,
    retail_lines,
    stage_sales,
)
from tillroll.plans.statements import DAILY_RATES_CTE, SALES_VIEW_SQL, any_time_sql
from tillroll.schemas import CLEANSED_SCHEMA, CONVERTED_SCHEMA, SALES_SCHEMA
from tillroll.session import broadcast_if_small, list_files, run_dir, unique_name
from tillroll.sinks import csv as csv_sink
from tillroll.sinks import warehouse
from tillroll.sinks.keyed import PartitionedKeyedTable
from tillroll.sources.csvfiles import read_csv

# ---------------------------------------------------------------- staging and ETL


def ingest_sales_to(lines: DataFrame, staging_path: str) -> DataFrame:
    """Stage the sales with ``InvoiceTimestamp`` and a calendar ``InvoiceDate`` as Parquet in a new folder."""
    stage_sales(lines).write.parquet(staging_path)
    return lines.sparkSession.read.parquet(staging_path)


def ingest_rates_to(payloads: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Stage the resolved daily rates in a new folder; responses that do not count go to a quarantine folder."""
    rejected_payloads(payloads).select("fetch_id", "reason", "status", "url", "fetched_at", "body") \
        .write.parquet(quarantine_path)
    resolve_daily_rates(payloads).coalesce(1).write.parquet(staging_path)
    return payloads.sparkSession.read.parquet(staging_path)


def run_retail_etl(lines: DataFrame, payloads: DataFrame, output_path: str, staging_root: str | None = None,
                   run_date: dt.date | None = None, compression: str = "none") -> DataFrame:
    """Ingest sales and rates, convert prices to baht and write the result as one CSV folder.

    With ``staging_root`` the staged sales, staged rates and rejected responses of this run are
    kept in a new folder ``staging_root/run_date=<day>/run=<id>/``; the conversion then reads the
    staged copies, so the rate API responses are parsed once. Earlier output at ``output_path`` is
    replaced, which is the export's purpose; staged runs are never overwritten.
    """
    spark = lines.sparkSession
    day = (run_date or dt.date.today()).isoformat()
    if staging_root:
        base = f"{staging_root.rstrip('/')}/run_date={day}/run={uuid.uuid4().hex[:12]}"
        sales = ingest_sales_to(lines, f"{base}/sales")
        daily = ingest_rates_to(payloads, f"{base}/rates", f"{base}/rejected_rates")
    else:
        sales, daily = stage_sales(lines), resolve_daily_rates(payloads)
    converted = convert_currency(sales, daily)
    csv_sink.export_csv(converted.select(*CONVERTED_SCHEMA.fieldNames()), output_path, compression)
    return read_csv(spark, output_path, CONVERTED_SCHEMA)


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales lines staged with the full invoice time and its calendar date."""
    return ingest_sales_to(retail_lines(spark, data_dir), f"{run_dir(spark, 'ingest_sales')}/sales")


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated daily rate per date, staged; rejected responses quarantined beside it."""
    base = run_dir(spark, "ingest_rates")
    return ingest_rates_to(rate_payloads(spark, data_dir), f"{base}/rates", f"{base}/rejected")


def retail_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collect-and-convert job end to end, read back from its CSV output."""
    base = run_dir(spark, "retail_etl")
    return run_retail_etl(retail_lines(spark, data_dir), rate_payloads(spark, data_dir),
                          f"{base}/result", staging_root=f"{base}/staging")


def load_converted_csv(spark: SparkSession, csv_path: str, table: str, mode: str,
                       location: str | None = None) -> DataFrame:
    """Load a converted-sales CSV into a catalog table with its declared schema.

    ``mode='append'`` creates the table on the first load and appends afterwards;
    ``mode='replace'`` replaces the table's content so a rerun leaves the same table.
    """
    df = read_csv(spark, csv_path, CONVERTED_SCHEMA)
    if mode == "append":
        warehouse.append_table(df, table, location)
    elif mode == "replace":
        warehouse.replace_table(df, table, location)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    return spark.table(table)


def run_retail_to_warehouse(lines: DataFrame, payloads: DataFrame, work: str, table: str) -> DataFrame:
    """Run the ETL into ``work/result`` and load its CSV into ``table``, replacing the content.

    The CSV only serves the load, so it is compressed (LZ4, as Hadoop writes it) to save disk.
    """
    spark = lines.sparkSession
    run_retail_etl(lines, payloads, f"{work}/result", compression="lz4")
    return load_converted_csv(spark, f"{work}/result", table, "replace", f"{work}/table")


def retail_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL plus a replacing warehouse load, run twice; the table holds one copy."""
    base, table = run_dir(spark, "retail_to_warehouse"), unique_name("retail_wh")
    lines, payloads = retail_lines(spark, data_dir), rate_payloads(spark, data_dir)
    run_retail_to_warehouse(lines, payloads, base, table)
    return run_retail_to_warehouse(lines, payloads, base, table)


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A converted-sales CSV loaded twice into a new table; each load appends."""
    base, table = run_dir(spark, "warehouse_append_load"), unique_name("retail_append")
    run_retail_etl(retail_lines(spark, data_dir), rate_payloads(spark, data_dir), f"{base}/result")
    load_converted_csv(spark, f"{base}/result", table, "append", f"{base}/table")
    return load_converted_csv(spark, f"{base}/result", table, "append", f"{base}/table")


PARTITIONED_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID",
                       "Country", "InvoiceTimestamp", "Rate", "THBPrice", "InvoiceDate"]


def partitioned_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted sales loaded by sale-date partition: early dates, then all, then all again.

    Each load replaces exactly the dates it contains, so the table ends with one copy.
    """
    base, table = run_dir(spark, "partitioned_warehouse_load"), unique_name("retail_by_day")
    sales = stage_sales(retail_lines(spark, data_dir))
    daily = resolve_daily_rates(rate_payloads(spark, data_dir))
    staged = convert_currency(sales, daily).select(*PARTITIONED_COLUMNS)
    staged.write.parquet(f"{base}/converted")
    converted = spark.read.parquet(f"{base}/converted")
    early = converted.where(F.col("InvoiceDate") < F.lit(dt.date(2011, 1, 1)))
    for load in (early, converted, converted):
        warehouse.overwrite_partitions(load, table, "InvoiceDate", f"{base}/table")
    return spark.table(table).select(*PARTITIONED_COLUMNS)


# ---------------------------------------------------------------- cleansing outputs


def run_cleanse_sales(lines: DataFrame, output_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the cleansed sales as a CSV folder with a header (and the quarantine beside it)."""
    spark = lines.sparkSession
    csv_sink.export_csv(cleanse(lines), output_path)
    if quarantine_path:
        csv_sink.export_csv(quarantine(lines), quarantine_path)
    return read_csv(spark, output_path, CLEANSED_SCHEMA)


QUARANTINE_SCHEMA = StructType(SALES_SCHEMA.fields + [StructField("reason", StringType())])


def cleanse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansing job: cleansed sales written as CSV, read back."""
    base = run_dir(spark, "cleanse_sales")
    return run_cleanse_sales(retail_lines(spark, data_dir), f"{base}/cleansed", f"{base}/quarantine")


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the cleansing drops, with reasons, written next to the cleansed output."""
    base = run_dir(spark, "sales_quarantine")
    run_cleanse_sales(retail_lines(spark, data_dir), f"{base}/cleansed", f"{base}/quarantine")
    return read_csv(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)


def cleansed_csv_roundtrip(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Cleansed sales written as several headed parts and read back through one glob.

    The written rows are counted (from the staged cleansed Parquet) against the rows read back;
    a mismatch fails the job.
    """
    base = run_dir(spark, "cleansed_csv_roundtrip")
    cleansed = cleanse(retail_lines(spark, data_dir))
    cleansed.write.parquet(f"{base}/cleansed")
    written = spark.read.parquet(f"{base}/cleansed")
    csv_sink.write_csv(written, f"{base}/csv", partitions=parts)
    back = read_csv(spark, f"{base}/csv/part-*.csv", CLEANSED_SCHEMA)
    n_written, n_read = written.count(), back.count()
    if n_written != n_read:
        raise RuntimeError(f"CSV round trip lost rows: wrote {n_written}, read {n_read}")
    return back


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export France's lines, then every line, to one path; the second export replaces the first."""
    path = f"{run_dir(spark, 'csv_export')}/export"
    lines = retail_lines(spark, data_dir)
    csv_sink.export_csv(lines.where(F.col("Country") == "France"), path)
    csv_sink.export_csv(lines, path)
    return read_csv(spark, path, SALES_SCHEMA)


def csv_write_parts(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """All lines as a new folder of headed part files; writing again to it must fail."""
    path = f"{run_dir(spark, 'csv_write_parts')}/parts"
    lines = retail_lines(spark, data_dir)
    csv_sink.write_csv(lines, path, partitions=parts)
    try:
        csv_sink.write_csv(lines, path, partitions=parts)
    except Exception as err:
        if "already exists" not in str(err) and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("writing to an existing folder did not fail")
    return read_csv(spark, path, SALES_SCHEMA)


def csv_write_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines as a folder holding exactly one CSV data file."""
    path = f"{run_dir(spark, 'csv_write_single')}/single"
    csv_sink.write_csv_single(retail_lines(spark, data_dir), path)
    data_files = [f for f in list_files(spark, path) if f.startswith("part-")]
    if len(data_files) != 1:
        raise RuntimeError(f"expected one data file, found {len(data_files)}")
    return read_csv(spark, f"{path}/{data_files[0]}", SALES_SCHEMA)


# ---------------------------------------------------------------- incremental loads

LINE_KEYS = ["InvoiceNo", "line_no"]
DELIVERY_ORDER = ["arrived_at", "extract_id"]
CURRENT_COLUMNS = ["InvoiceNo", "line_no", "StockCode", "Description", "Quantity", "InvoiceDate",
                   "UnitPrice", "CustomerID", "Country", "extract_id", "arrived_at"]


def current_lines_table(spark: SparkSession, root: str, name: str,
                        invoices_per_partition: int = INVOICES_PER_BLOCK) -> PartitionedKeyedTable:
    """The warehouse table of current source lines, keyed by (InvoiceNo, line_no), partitioned by invoice block."""
    return PartitionedKeyedTable(spark, root, name, LINE_KEYS, DELIVERY_ORDER, invoice_block(invoices_per_partition))


def apply_deliveries(table: PartitionedKeyedTable, deliveries: DataFrame) -> bool:
    """Merge every delivery not yet in the table's ledger; False when none was pending.

    All pending deliveries are merged in one commit: for each line the delivery latest by
    (arrived_at, extract_id) wins, which equals applying them one by one in arrival order, and
    only the invoice blocks they touch are rewritten. The ledger of applied extract ids (one row
    per delivery) is broadcast for the anti-join after a size check.
    """
    done = broadcast_if_small(table.versions.applied().withColumnRenamed("batch_id", "extract_id"))
    pending = deliveries.join(done, "extract_id", "left_anti").select(*CURRENT_COLUMNS)
    ids = pending.select("extract_id").distinct()
    if ids.isEmpty():
        return False
    table.merge(pending, ids)
    return True


def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every extract delivery to the current-lines warehouse table; return its content."""
    base = run_dir(spark, "incremental_sales_load")
    table = current_lines_table(spark, f"{base}/lines", unique_name("current_lines"))
    apply_deliveries(table, retail_arrivals(spark, data_dir))
    return table.read().select(*CURRENT_COLUMNS)


def restart_after_stop(spark: SparkSession, data_dir: str, stop_before: str = "2010-06-01 00:00:00") -> DataFrame:
    """Load the deliveries before a cut-off, stop, restart on all deliveries from saved progress."""
    base, name = run_dir(spark, "restart_after_stop"), unique_name("current_lines")
    arrivals = retail_arrivals(spark, data_dir)
    first = current_lines_table(spark, f"{base}/lines", name)
    apply_deliveries(first, arrivals.where(F.col("arrived_at") < F.lit(stop_before).cast("timestamp_ntz")))
    resumed = current_lines_table(spark, f"{base}/lines", name)
    apply_deliveries(resumed, arrivals)
    return resumed.read().select(*CURRENT_COLUMNS)



# SQL statements of what the jobs above return (DuckDB dialect), used to check them.

INGEST_RATES_SQL = f"WITH {DAILY_RATES_CTE.strip()} SELECT date, Rate FROM daily"


INGEST_SALES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, CAST({any_time_sql('InvoiceDate')} AS DATE) AS InvoiceDate,
       UnitPrice, CustomerID, Country, {any_time_sql('InvoiceDate')} AS InvoiceTimestamp
FROM retail_lines
"""


CLEANSE_SALES_SQL = f"SELECT * FROM ({SALES_VIEW_SQL}) WHERE UnitPrice > 0 AND Quantity > 0"


SALES_QUARANTINE_SQL = """
SELECT *, CASE WHEN Quantity IS NULL THEN 'null_quantity' WHEN UnitPrice IS NULL THEN 'null_price'
               WHEN Quantity <= 0 THEN 'non_positive_quantity' ELSE 'non_positive_price' END AS reason
FROM retail_lines WHERE NOT coalesce(UnitPrice > 0 AND Quantity > 0, false)
"""
