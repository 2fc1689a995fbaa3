"""Warehouse models of the sales: line history, returns, a star schema and one table of all sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import fix_country, parse_any_time, parse_day_first, strip_capitals
from tillroll.functions.rules import invoice_block, is_cancellation, is_valid_sale
from tillroll.operators.reconcile import reconcile
from tillroll.plans.sales import retail_arrivals, retail_lines
from tillroll.session import run_dir, unique_name
from tillroll.sinks.keyed import latest_rows
from tillroll.sinks.warehouse import replace_table
from tillroll.sources import csvtext
from tillroll.sources.tables import read_table

LINE, DELIVERY = ["InvoiceNo", "line_no"], ["arrived_at", "extract_id"]


def line_versions(arrivals: DataFrame) -> DataFrame:
    """Every version of each delivered line, with the time span in which it was current.

    A version starts at the line's first delivery and at each delivery with other values than the one
    before. Rows that differ within one delivery count as one, the greatest; a window then holds
    one row per delivery of a line.
    """
    values = [c for c in arrivals.columns if c not in LINE + DELIVERY]
    deliveries = arrivals.groupBy(*LINE, *DELIVERY).agg(F.max(F.struct(*values)).alias("v"))
    in_order = Window.partitionBy(*LINE).orderBy(*DELIVERY)
    changes = deliveries.withColumn("before", F.lag("v").over(in_order)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changes.withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead("arrived_at").over(in_order)}).select(
        *LINE, "version", "v.StockCode", "v.Description", "v.Quantity", "v.InvoiceDate", "v.UnitPrice", "v.CustomerID",
        "v.Country", "extract_id", F.col("arrived_at").alias("valid_from"), "valid_to")


def sales_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every line that the daily extracts delivered, so past reports can be reproduced."""
    return line_versions(retail_arrivals(spark, data_dir))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's latest purchase of that product up to then.

    Purchases are first reduced to one per customer, product and time. Cancelled lines and purchases
    then lie in one order of time, and each cancelled line looks back to the last purchase. Lines
    that lack a customer, product or time never match and skip the sort.
    """
    timed = lines.withColumn("at", parse_any_time("InvoiceDate"))
    cancelled = timed.where(is_cancellation("InvoiceNo")).select(
        "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID", F.col("at").alias("cancel_time"))
    whole = F.col("StockCode").isNotNull() & F.col("CustomerID").isNotNull()
    purchases = (timed.where(~is_cancellation("InvoiceNo") & is_valid_sale() & whole & F.col("at").isNotNull())
                 .groupBy("CustomerID", "StockCode", "at").agg(F.max("InvoiceNo").alias("sale_invoice")))
    both = cancelled.where(whole & F.col("cancel_time").isNotNull()).withColumns(
        {"at": F.col("cancel_time"), "cancelled": F.lit(True)}).unionByName(
        purchases.withColumns({"sale_time": F.col("at"), "cancelled": F.lit(False)}), allowMissingColumns=True)
    so_far = (Window.partitionBy("CustomerID", "StockCode").orderBy("at", "cancelled")
              .rowsBetween(Window.unboundedPreceding, 0))
    matched = both.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("sale_invoice", "sale_time")})
    unmatched = cancelled.where(~(whole & F.col("cancel_time").isNotNull()))
    return matched.where("cancelled").drop("at", "cancelled").unionByName(unmatched, allowMissingColumns=True)


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines with the sale they return, or none, to tell returns from mere corrections."""
    return match_cancellations(retail_lines(spark, data_dir))


def most_frequent(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per non-null ``key`` with its most frequent non-null ``value``; ties go to the smallest."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(value).alias("n"))
    best = F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value).alias("value"))))
    return counts.groupBy(key).agg(best.alias("best")).select(key, F.col("best.value").alias(name))


def load_star_schema(lines: DataFrame, root: str, prefix: str) -> DataFrame:
    """Write ``<prefix>_sales``, ``_products`` and ``_customers`` under ``root``; returns the three joined.

    Each code has one product name and each customer one country, whatever single lines say.
    """
    spark = lines.sparkSession
    sales = lines.where(is_valid_sale()).select(
        "InvoiceNo", strip_capitals("StockCode").alias("StockCode"), "Quantity", "UnitPrice",
        parse_day_first("InvoiceDate").alias("InvoiceDateTime"), "CustomerID",
        F.trim("Description").alias("Description"), fix_country("Country").alias("Country"))
    replace_table(sales.drop("Description", "Country"), f"{prefix}_sales", f"{root}/sales")
    replace_table(most_frequent(sales, "StockCode", "Description", "ProductName"), f"{prefix}_products", f"{root}/products")
    replace_table(most_frequent(sales, "CustomerID", "Country", "CustomerCountry"), f"{prefix}_customers", f"{root}/customers")
    return (spark.table(f"{prefix}_sales").join(spark.table(f"{prefix}_products"), "StockCode", "left")
            .join(spark.table(f"{prefix}_customers"), "CustomerID", "left")
            .select("InvoiceNo", "StockCode", "ProductName", "Quantity", "UnitPrice", "InvoiceDateTime", "CustomerID",
                    "CustomerCountry"))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales in a fact table with a product and a customer dimension, joined again."""
    return load_star_schema(retail_lines(spark, data_dir), run_dir(spark, "star_schema"), unique_name("star"))


SOURCE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceTimestamp", "UnitPrice", "CustomerID", "Country"]


def gather_sources(lines: DataFrame, arrivals: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Sales lines of the database, the latest delivery of each delivered line, and good export lines."""
    values = [c for c in arrivals.columns if c not in LINE + DELIVERY]
    latest = arrivals.groupBy(*LINE).agg(F.max(F.struct(*DELIVERY, *values)).alias("v")).select(*LINE, "v.*")
    exports = csvtext.good_records(csvtext.parse_lines(export_lines))
    typed = {"database": lines.withColumn("InvoiceTimestamp", parse_any_time("InvoiceDate")),
             "delivery": latest.withColumn("InvoiceTimestamp", F.col("InvoiceDate")),
             "export": exports.withColumn("InvoiceTimestamp", parse_any_time("InvoiceDate"))}
    first, *others = [rows.select(F.lit(name).alias("source"), *SOURCE_COLUMNS) for name, rows in typed.items()]
    for rows in others:
        first = first.unionByName(rows)
    return first


def all_sources_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed warehouse table of all three sources, loaded twice to the same content."""
    base, table = run_dir(spark, "all_sources"), unique_name("all_sales")
    exports = read_table(spark, data_dir, "retail_csv_text")
    csvtext.bad_lines(csvtext.parse_lines(exports)).write.parquet(f"{base}/bad_export_lines")
    for _ in range(2):
        replace_table(gather_sources(retail_lines(spark, data_dir), retail_arrivals(spark, data_dir), exports),
                      table, f"{base}/sales")
    return spark.table(table)


def column_report(table: DataFrame, label: str, value: str | int) -> DataFrame:
    """Per column of ``table``: position, name, type, rows, nulls and distinct values, after a column ``label``.

    Each column is counted by a scan of its own, which reads no other and shuffles only its distinct values.
    """
    def report(position: int, name: str, kind: str) -> DataFrame:
        column = F.col(f"`{name}`")
        return table.select(column.alias("value")).groupBy("value").agg(F.count("*").alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).select(
                F.lit(value).alias(label), F.lit(position).alias("position"), F.lit(name).alias("name"),
                F.lit(kind).alias("type"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.union, [report(i, *column) for i, column in enumerate(table.dtypes, start=1)])


def latest_deliveries(arrivals: DataFrame) -> DataFrame:
    """One row per delivered line with the values of its latest delivery, the greatest where that repeats a line."""
    values = [c for c in arrivals.columns if c not in LINE + DELIVERY]
    return latest_rows(arrivals, LINE, DELIVERY + values).select(*LINE, *values)


def reconcile_lines(arrivals: DataFrame, loaded: DataFrame) -> DataFrame:
    """Delivered lines that a loaded table has lost, repeated or left outdated."""
    return reconcile(latest_deliveries(arrivals), loaded, LINE, invoice_block(), invoice_block(100))
