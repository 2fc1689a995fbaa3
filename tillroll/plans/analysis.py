"""Business analyses: invoices, customers, countries, deliveries and exchange rates.

Joins with the daily rate table broadcast it after a size check (one row per calendar day);
where a rate is constant per group (per sale date) the sales are aggregated first and only the
aggregates meet the rates. Distinct counts use Spark's two-level aggregation, so the customer
holding a tenth of all lines is combined on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import fix_country, fold_text, is_cancellation, parse_any_time, parse_day_first
from tillroll.functions.rules import is_valid_sale
from tillroll.operators import currency, rates
from tillroll.operators.ranking import top_k
from tillroll.plans.sales import converted_sales, rate_payloads, retail_arrivals, retail_lines, sale_day
from tillroll.plans.statements import DAILY_RATES_CTE, any_time_sql, day_first_sql
from tillroll.schemas import LINE_COLUMNS, SALES_COLUMNS
from tillroll.session import broadcast_if_small


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: lines, units, sterling value, cancellation flag and distinct customers."""
    lines = retail_lines(spark, data_dir)
    return (lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("gbp"),
        F.count_distinct("CustomerID").alias("customers"))
        .select("InvoiceNo", "lines", "units", "gbp", is_cancellation("InvoiceNo").alias("cancelled"), "customers"))


INVOICE_TOTALS_SQL = """
SELECT InvoiceNo, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units, sum(Quantity * UnitPrice) AS gbp,
       lower(substr(InvoiceNo, 1, 1)) = 'c' AS cancelled, count(DISTINCT CustomerID) AS customers
FROM retail_lines GROUP BY InvoiceNo
"""


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with valid sales: invoices, lines, units, sterling value, first and last purchase."""
    lines = retail_lines(spark, data_dir).where(is_valid_sale() & F.col("CustomerID").isNotNull())
    t = parse_day_first("InvoiceDate")
    return lines.groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("gbp"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"))


def country_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per repaired country and calendar month."""
    lines = retail_lines(spark, data_dir).where(is_valid_sale())
    month = F.trunc(F.to_date(parse_day_first("InvoiceDate")), "month")
    return lines.groupBy(fix_country("Country").alias("Country"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("gbp"))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers recorded under two or more (repaired) countries."""
    lines = retail_lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    return (lines.groupBy("CustomerID").agg(
        F.sort_array(F.collect_set(fix_country("Country"))).alias("countries"),
        F.count(F.lit(1)).alias("rows"))
        .where(F.size("countries") >= 2))


def stock_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions, raw and after trimming and case folding."""
    lines = retail_lines(spark, data_dir).where(F.col("StockCode").isNotNull())
    texts = lines.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("rows"))
    folded = texts.groupBy("StockCode", fold_text("Description").alias("text")).agg(
        F.count("Description").alias("raw"), F.sum("rows").alias("rows"))
    return (folded.groupBy("StockCode").agg(
        F.sum("raw").alias("raw_variants"), F.count("text").alias("folded_variants"), F.sum("rows").alias("rows"))
        .where(F.col("raw_variants") >= 2))


def late_arrivals_report(spark: SparkSession, data_dir: str, late_hours: int = 48) -> DataFrame:
    """Per delivery: rows, late rows (invoice over ``late_hours`` before arrival), largest delay, redelivery.

    A delivery is a redelivery when some row of it, equal in every source column, arrived earlier
    under another extract (delivery times compared, each the earliest on its rows). Rows are first
    collapsed to one per (row content, delivery), so the window that finds each content's earliest
    delivery holds at most one row per delivery even when one row repeats across a large share of
    the table; the per-delivery arrival times (one row per delivery) are broadcast after a size check.
    """
    arr = retail_arrivals(spark, data_dir)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("arrived_at"))
    per_delivery = arr.groupBy("extract_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(late_hours * 3_600_000_000)).alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
    arrivals = broadcast_if_small(per_delivery.select("extract_id", F.col("arrived_at").alias("arrival")))
    contents = arr.select(*LINE_COLUMNS, "extract_id").distinct().join(arrivals, "extract_id")
    first_seen = F.min("arrival").over(Window.partitionBy(*LINE_COLUMNS))
    redelivered = (contents.select("extract_id", (first_seen < F.col("arrival")).alias("earlier"))
                   .groupBy("extract_id").agg(F.bool_or("earlier").alias("redelivered")))
    return per_delivery.join(redelivered, "extract_id").select(
        "extract_id", "arrived_at", "rows", "late_rows", "max_delay_hours", "redelivered")


def parse_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate response classified: JSON object or not, why not, and its member count."""
    return rates.check_payloads(rate_payloads(spark, data_dir)).select(
        "fetch_id", "status", "is_object", "reason", "members")


def rate_columns_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-oriented rate bodies as one row per (fetch_id, key) with Rate and Change."""
    return rates.columns_to_rows(rate_payloads(spark, data_dir))


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose rate differs between responses, with the spread and the winning value."""
    return rates.rate_revisions(rate_payloads(spark, data_dir))


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.resolve_daily_rates(rate_payloads(spark, data_dir))


def _known_day():
    """Drop the null-date group after aggregating per date.

    The test also reads the aggregated count, so Catalyst keeps it above the aggregation; a test
    of the date alone would be pushed below it and re-run the time parse on every scanned row.
    """
    return F.when(F.col("date").isNull(), F.lit(False)).otherwise(F.col("lines") > 0)


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates with sales but no rate, with their ISO weekday and line count."""
    lines = retail_lines(spark, data_dir)
    days = lines.groupBy(sale_day().alias("date")).agg(F.count(F.lit(1)).alias("lines"))
    r = broadcast_if_small(daily_rates(spark, data_dir).select("date"))
    return (days.join(r, "date", "left_anti").where(_known_day())
            .select("date", (F.weekday("date") + 1).cast("int").alias("weekday"), "lines"))


def daily_thb_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per sale date in sterling and baht, flagging dates without a rate.

    The rate is constant within a date, so lines are summed per date first and only those
    per-date sums meet the rate table.
    """
    lines = retail_lines(spark, data_dir).where(is_valid_sale())
    per_day = lines.groupBy(sale_day().alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("gbp"))
    r = broadcast_if_small(daily_rates(spark, data_dir))
    return (per_day.join(r, "date", "left")
            .select("date", "lines", "gbp", "Rate", (F.col("gbp") * F.col("Rate")).alias("thb"),
                    F.col("Rate").isNotNull().alias("has_rate")))


def country_month_thb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales per repaired country and month in sterling and baht, with lines lacking a rate.

    Lines are first summed per (country, sale date); only those sums meet the broadcast daily
    rates, and the priced days are then rolled up to months.
    """
    lines = retail_lines(spark, data_dir).where(is_valid_sale())
    per_day = lines.groupBy(fix_country("Country").alias("Country"), sale_day().alias("date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("gbp"))
    r = broadcast_if_small(daily_rates(spark, data_dir))
    priced = per_day.join(r, "date", "left")
    return priced.groupBy("Country", F.trunc("date", "month").alias("month")).agg(
        F.sum("lines").alias("lines"),
        F.sum("gbp").alias("gbp"),
        F.sum(F.col("gbp") * F.col("Rate")).alias("thb"),
        F.sum(F.when(F.col("Rate").isNull(), F.col("lines")).otherwise(0)).alias("lines_without_rate"))


def top_customers_thb(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest baht value of valid sales, ranked."""
    lines = retail_lines(spark, data_dir).where(is_valid_sale() & F.col("CustomerID").isNotNull())
    r = broadcast_if_small(daily_rates(spark, data_dir))
    priced = lines.select("CustomerID", "Quantity", "UnitPrice", sale_day().alias("date")).join(r, "date", "left")
    per_customer = priced.groupBy("CustomerID").agg(
        F.sum(F.col("Quantity") * F.col("UnitPrice") * F.col("Rate")).alias("thb"),
        F.count(F.lit(1)).alias("lines"))
    top = top_k(per_customer, [F.col("thb").desc_nulls_last(), F.col("CustomerID").asc()], k)
    return top.select(F.row_number().over(Window.orderBy(F.col("thb").desc_nulls_last(), "CustomerID"))
                      .cast("int").alias("rank"), "CustomerID", "thb", "lines")


def rate_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date with sales: the as-of rate date used for it and how many days old that rate is.

    Sales are counted per date first; only those dates meet the carried-forward rate calendar.
    """
    lines = retail_lines(spark, data_dir)
    days = lines.groupBy(sale_day().alias("date")).agg(F.count(F.lit(1)).alias("lines")).where(_known_day())
    rates = daily_rates(spark, data_dir)
    out = currency.convert_currency_asof(days, rates, F.col("date"), price_col="lines", out_col="_unused")
    return out.select("date", "lines", "rate_date",
                      F.date_diff("date", "rate_date").alias("stale_days"), "Rate")


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line joined to its day's rate, with the unit price in baht."""
    return converted_sales(retail_lines(spark, data_dir), rate_payloads(spark, data_dir))


def convert_currency_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line priced with the latest rate on or before its sale date."""
    lines = retail_lines(spark, data_dir)
    ts = parse_any_time("InvoiceDate")
    staged = lines.select(*SALES_COLUMNS, ts.alias("InvoiceTimestamp"))
    out = currency.convert_currency_asof(staged, daily_rates(spark, data_dir), F.to_date(F.col("InvoiceTimestamp")))
    return out.select(*SALES_COLUMNS, "InvoiceTimestamp", "rate_date", "Rate", "THBPrice")


# SQL statements of what the jobs above return (DuckDB dialect), used to check them.

CONVERT_CURRENCY_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, staged AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, CAST({any_time_sql('InvoiceDate')} AS DATE) AS InvoiceDate,
         UnitPrice, CustomerID, Country, {any_time_sql('InvoiceDate')} AS InvoiceTimestamp
  FROM retail_lines
)
SELECT s.*, d.date, d.Rate, s.UnitPrice * d.Rate AS THBPrice
FROM staged s LEFT JOIN daily d ON s.InvoiceDate = d.date
"""


CUSTOMER_SALES_SUMMARY_SQL = f"""
SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(Quantity * UnitPrice) AS gbp, min({day_first_sql('InvoiceDate')}) AS first_time,
       max({day_first_sql('InvoiceDate')}) AS last_time
FROM retail_lines WHERE UnitPrice > 0 AND Quantity > 0 AND CustomerID IS NOT NULL GROUP BY CustomerID
"""


COUNTRY_MONTH_SALES_SQL = f"""
SELECT CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END AS Country,
       CAST(date_trunc('month', {day_first_sql('InvoiceDate')}) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers,
       CAST(sum(Quantity) AS BIGINT) AS units, sum(Quantity * UnitPrice) AS gbp
FROM retail_lines WHERE UnitPrice > 0 AND Quantity > 0 GROUP BY 1, 2
"""


DAILY_THB_REVENUE_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, per_day AS (
  SELECT CAST({any_time_sql('InvoiceDate')} AS DATE) AS date, count(*) AS lines, sum(Quantity * UnitPrice) AS gbp
  FROM retail_lines WHERE UnitPrice > 0 AND Quantity > 0 GROUP BY 1
)
SELECT p.date, p.lines, p.gbp, d.Rate, p.gbp * d.Rate AS thb, d.Rate IS NOT NULL AS has_rate
FROM per_day p LEFT JOIN daily d ON p.date = d.date
"""


RATE_COVERAGE_GAPS_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, days AS (
  SELECT CAST({any_time_sql('InvoiceDate')} AS DATE) AS date, count(*) AS lines FROM retail_lines GROUP BY 1
)
SELECT date, CAST(isodow(date) AS INTEGER) AS weekday, lines FROM days
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM daily)
"""


RATE_REVISIONS_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}
SELECT date, count(DISTINCT fetch_id) AS responses, count(DISTINCT Rate) AS "values", min(Rate) AS min_rate, max(Rate) AS max_rate,
       arg_max(Rate, (fetched_at, fetch_id)) AS latest_rate
FROM obs WHERE date IS NOT NULL AND Rate IS NOT NULL GROUP BY date HAVING count(DISTINCT Rate) >= 2
"""


TOP_CUSTOMERS_THB_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, per_customer AS (
  SELECT CustomerID, sum(Quantity * UnitPrice * d.Rate) AS thb, count(*) AS lines
  FROM retail_lines s LEFT JOIN daily d ON CAST({any_time_sql('s.InvoiceDate')} AS DATE) = d.date
  WHERE UnitPrice > 0 AND Quantity > 0 AND CustomerID IS NOT NULL GROUP BY CustomerID
)
SELECT CAST(row_number() OVER (ORDER BY thb DESC NULLS LAST, CustomerID) AS INTEGER) AS rank, CustomerID, thb, lines
FROM per_customer ORDER BY rank LIMIT 10
"""


CONVERT_CURRENCY_ASOF_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, staged AS (
  SELECT *, {any_time_sql('InvoiceDate')} AS InvoiceTimestamp FROM retail_lines
)
SELECT s.InvoiceNo, s.StockCode, s.Description, s.Quantity, s.InvoiceDate, s.UnitPrice, s.CustomerID, s.Country,
       s.InvoiceTimestamp, d.date AS rate_date, d.Rate, s.UnitPrice * d.Rate AS THBPrice
FROM staged s ASOF LEFT JOIN daily d ON CAST(s.InvoiceTimestamp AS DATE) >= d.date
"""


LATE_ARRIVALS_REPORT_SQL = """
WITH per_delivery AS (
  SELECT extract_id, min(arrived_at) AS arrived_at, count(*) AS rows,
         CAST(coalesce(count_if(InvoiceDate < arrived_at - INTERVAL 48 HOUR), 0) AS BIGINT) AS late_rows,
         max(epoch_us(arrived_at) - epoch_us(InvoiceDate)) / 3600000000.0 AS max_delay_hours
  FROM retail_arrivals GROUP BY extract_id
), contents AS (
  SELECT DISTINCT InvoiceNo, line_no, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         extract_id FROM retail_arrivals
), flagged AS (
  SELECT c.extract_id, min(p.arrived_at) OVER (PARTITION BY InvoiceNo, line_no, StockCode, Description, Quantity,
         InvoiceDate, UnitPrice, CustomerID, Country) < p.arrived_at AS earlier
  FROM contents c JOIN per_delivery p USING (extract_id)
)
SELECT p.*, f.redelivered FROM per_delivery p
JOIN (SELECT extract_id, bool_or(earlier) AS redelivered FROM flagged GROUP BY extract_id) f USING (extract_id)
"""


CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT CustomerID, list_sort(list_distinct(list(CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END))) AS countries,
       count(*) AS rows
FROM retail_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
HAVING len(list_distinct(list(CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END))) >= 2
"""


COUNTRY_MONTH_THB_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, per_day AS (
  SELECT CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END AS Country,
         CAST({any_time_sql('InvoiceDate')} AS DATE) AS date, count(*) AS lines, sum(Quantity * UnitPrice) AS gbp
  FROM retail_lines WHERE UnitPrice > 0 AND Quantity > 0 GROUP BY 1, 2
)
SELECT p.Country, CAST(date_trunc('month', p.date) AS DATE) AS month, CAST(sum(p.lines) AS BIGINT) AS lines,
       sum(p.gbp) AS gbp, sum(p.gbp * d.Rate) AS thb,
       CAST(sum(CASE WHEN d.Rate IS NULL THEN p.lines ELSE 0 END) AS BIGINT) AS lines_without_rate
FROM per_day p LEFT JOIN daily d ON p.date = d.date GROUP BY 1, 2
"""


RATE_STALENESS_REPORT_SQL = f"""
WITH {DAILY_RATES_CTE.strip()}, days AS (
  SELECT CAST({any_time_sql('InvoiceDate')} AS DATE) AS date, count(*) AS lines FROM retail_lines GROUP BY 1
)
SELECT s.date, s.lines, d.date AS rate_date, CAST(s.date - d.date AS INTEGER) AS stale_days, d.Rate
FROM days s ASOF LEFT JOIN daily d ON s.date >= d.date
WHERE s.date IS NOT NULL
"""
