"""Profiling jobs over the invoice lines: shape, schema, statistics, nulls, rules and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import fix_country, is_five_digit_code, not_valid_sale, parse_day_first
from tillroll.functions.rules import is_valid_sale
from tillroll.operators import charts, profile
from tillroll.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles
from tillroll.operators.repairs import propose_repairs
from tillroll.operators.rolling import daily_summaries, profile_ranges
from tillroll.operators.sampling import sample_groups
from tillroll.plans.sales import retail_lines, sale_day
from tillroll.plans.statements import day_first_sql
from tillroll.session import run_dir

NUMERIC_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the sales table."""
    return profile.table_shape(retail_lines(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(8 AS INTEGER) AS columns FROM retail_lines"


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each column."""
    return profile.schema_profile(retail_lines(spark, data_dir))


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed describe of every column in one scan."""
    return profile.describe_columns(retail_lines(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe plus approximate quartiles for the numeric columns, one scan."""
    return profile.summary_columns(retail_lines(spark, data_dir), NUMERIC_COLUMNS)


def median_quantity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact lower median of Quantity (an observed value), by distributed selection."""
    lines = retail_lines(spark, data_dir)
    _, (med,) = exact_quantiles(lines, "Quantity", [0.5], "lower")
    return lines.agg(F.lit(med).cast("int").alias("median"))


MEDIAN_QUANTITY_EXACT_SQL = "SELECT CAST(quantile_disc(Quantity, 0.5) AS INTEGER) AS median FROM retail_lines"


def median_quantity_approx(spark: SparkSession, data_dir: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """An approximate median of Quantity from one mergeable sketch (rank error <= n / accuracy)."""
    return retail_lines(spark, data_dir).agg(
        F.percentile_approx("Quantity", 0.5, accuracy).cast("int").alias("median"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, one row under the same column names."""
    return profile.null_counts(retail_lines(spark, data_dir))


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in
    ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
) + " FROM retail_lines"


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines break each data rule, in one pass."""
    return profile.count_rules(retail_lines(spark, data_dir), {
        "bad_stock_code": ~F.coalesce(is_five_digit_code("StockCode"), F.lit(False)),
        "not_valid_sale": not_valid_sale(),
        "eire_typo": F.col("Country") == "EIREs",
        "bad_time": parse_day_first("InvoiceDate").isNull(),
        "no_customer": F.col("CustomerID").isNull(),
        "no_description": F.col("Description").isNull(),
    })


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls, distinct values and rule failures, from one aggregation."""
    return profile.quality_report(retail_lines(spark, data_dir), {
        "StockCode": ~is_five_digit_code("StockCode"),
        "Quantity": F.col("Quantity") <= 0,
        "UnitPrice": F.col("UnitPrice") <= 0,
        "InvoiceDate": parse_day_first("InvoiceDate").isNull(),
        "Country": F.col("Country") == "EIREs",
    })


def price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of UnitPrice over all lines."""
    return charts.boxplot_stats(retail_lines(spark, data_dir), "UnitPrice")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of UnitPrice over all lines."""
    return charts.histogram(retail_lines(spark, data_dir), "UnitPrice")


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of UnitPrice on a 200-point grid."""
    return charts.density_curve(retail_lines(spark, data_dir), "UnitPrice")


def price_quantity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (UnitPrice, Quantity) points and how often each occurs."""
    return charts.scatter_points(retail_lines(spark, data_dir), "UnitPrice", "Quantity")


PRICE_QUANTITY_POINTS_SQL = """
SELECT UnitPrice, Quantity, count(*) AS count FROM retail_lines
WHERE UnitPrice IS NOT NULL AND Quantity IS NOT NULL GROUP BY UnitPrice, Quantity
"""


def distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per repaired country (HyperLogLog++, relative error ``rsd``)."""
    lines = retail_lines(spark, data_dir)
    return (lines.groupBy(fix_country("Country").alias("Country"))
            .agg(F.approx_count_distinct("CustomerID", rsd).alias("customers")))


def price_quantiles_by_country_approx(spark: SparkSession, data_dir: str,
                                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quartiles of valid-sale prices per repaired country, one sketch per country."""
    lines = retail_lines(spark, data_dir).where(is_valid_sale())
    return (lines.groupBy(fix_country("Country").alias("Country"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("UnitPrice", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("Country", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


# SQL statements of what the jobs above return (DuckDB dialect), used to check them.

RULE_COUNTS_SQL = rf"""
SELECT count(*) AS rows,
  CAST(count_if(NOT coalesce(regexp_matches(StockCode, '^[0-9]{{5}}$'), false)) AS BIGINT) AS bad_stock_code,
  CAST(count_if(NOT coalesce(UnitPrice > 0 AND Quantity > 0, false)) AS BIGINT) AS not_valid_sale,
  CAST(count_if(Country = 'EIREs') AS BIGINT) AS eire_typo,
  CAST(count_if({day_first_sql('InvoiceDate')} IS NULL) AS BIGINT) AS bad_time,
  CAST(count_if(CustomerID IS NULL) AS BIGINT) AS no_customer,
  CAST(count_if(Description IS NULL) AS BIGINT) AS no_description
FROM retail_lines
"""


def misspelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A more frequent close value for each country and product description that has one."""
    return propose_repairs(retail_lines(spark, data_dir), ["Country", "Description"])


def price_quantity_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scatter plot of price and quantity as a few hundred cells."""
    cells = charts.scatter_cells(retail_lines(spark, data_dir), "UnitPrice", "Quantity")
    return cells.select(F.col("x_from").alias("price_from"), F.col("x_to").alias("price_to"),
                        F.col("y_from").alias("quantity_from"), F.col("y_to").alias("quantity_to"), "count")


def country_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 lines of every country, each with the same chance."""
    return sample_groups(retail_lines(spark, data_dir), "Country", 500)


def rolling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns over the four weeks up to each sale date, from a stored table of daily summaries."""
    path = f"{run_dir(spark, 'rolling_profiles')}/days"
    daily_summaries(retail_lines(spark, data_dir), sale_day(), NUMERIC_COLUMNS).write.parquet(path)
    days = spark.read.parquet(path)
    four_weeks = days.select("date", F.date_sub("date", 27).alias("first"), F.col("date").alias("last")).distinct()
    return profile_ranges(days, four_weeks)
