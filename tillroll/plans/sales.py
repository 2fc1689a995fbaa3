"""The retail steps shared by the jobs: staging, cleansing, rate resolution and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import fix_country, not_valid_sale, parse_any_time, parse_day_first, strip_capitals
from tillroll.functions.rules import is_valid_sale
from tillroll.operators.currency import convert_currency
from tillroll.operators.rates import resolve_daily_rates
from tillroll.schemas import SALES_COLUMNS
from tillroll.sources.tables import read_table


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_payloads")


def retail_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_arrivals")


def sales_view(lines: DataFrame) -> DataFrame:
    """Every line with the day-first time parsed and Country and StockCode repaired.

    Column order follows the cleansing notebook: each repaired column moves to the end.
    """
    return lines.select(
        "InvoiceNo", "Description", "Quantity", "UnitPrice", "CustomerID",
        parse_day_first("InvoiceDate").alias("InvoiceDateTime"),
        fix_country("Country").alias("Country"),
        strip_capitals("StockCode").alias("StockCode"),
    )


def cleanse(lines: DataFrame) -> DataFrame:
    """Cleansed sales: the repaired view, keeping positive price and quantity (nulls drop).

    One narrow stage (project + filter), no shuffle; repeats, null customers and unparseable
    times stay.
    """
    return sales_view(lines).where(is_valid_sale())


def quarantine(lines: DataFrame) -> DataFrame:
    """The lines the cleansing drops, unchanged, with the first reason that applies."""
    reason = (F.when(F.col("Quantity").isNull(), "null_quantity")
              .when(F.col("UnitPrice").isNull(), "null_price")
              .when(F.col("Quantity") <= 0, "non_positive_quantity")
              .when(F.col("UnitPrice") <= 0, "non_positive_price"))
    return lines.where(not_valid_sale()).select(*SALES_COLUMNS, reason.alias("reason"))


def stage_sales(lines: DataFrame) -> DataFrame:
    """Keep the full time as ``InvoiceTimestamp`` and cut ``InvoiceDate`` to its calendar date."""
    ts = parse_any_time("InvoiceDate")
    return lines.select(
        "InvoiceNo", "StockCode", "Description", "Quantity", F.to_date(ts).alias("InvoiceDate"),
        "UnitPrice", "CustomerID", "Country", ts.alias("InvoiceTimestamp"))


def converted_sales(lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """Staged sales left-joined to the resolved daily rate, with ``THBPrice``."""
    return convert_currency(stage_sales(lines), resolve_daily_rates(payloads))


def sale_day(c: str = "InvoiceDate"):
    """Calendar date of the sale time, read in any source form."""
    return F.to_date(parse_any_time(c))
