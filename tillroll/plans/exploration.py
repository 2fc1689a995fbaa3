"""Exploration jobs over the invoice lines: filters, lists, counts, rankings and repairs.

Filters are single narrow stages whose predicates reach the Parquet scan (``PushedFilters``).
Counts aggregate partially on every partition before their one shuffle, so a hot value (one
country holds over half the lines) costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    contains_word,
    fill_missing,
    fix_country,
    is_cancellation,
    is_five_digit_code,
    parse_any_time,
    parse_day_first,
    strip_capitals,
    time_shape,
)
from tillroll.functions.rules import is_valid_sale
from tillroll.operators.profile import count_by, value_profile
from tillroll.operators.ranking import row_number, top_k
from tillroll.plans.sales import retail_lines, sales_view
from tillroll.plans.statements import SALES_VIEW_SQL, any_time_sql, day_first_sql
from tillroll.schemas import SALES_COLUMNS
from tillroll.session import gather_equal_rows


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a positive quantity."""
    return retail_lines(spark, data_dir).where(F.col("Quantity") > 0)


POSITIVE_QUANTITY_SQL = "SELECT * FROM retail_lines WHERE Quantity > 0"


def country_equals(spark: SparkSession, data_dir: str, value: str = "EIREs") -> DataFrame:
    """Lines whose Country is exactly ``value`` (case and blanks significant)."""
    return retail_lines(spark, data_dir).where(F.col("Country") == F.lit(value))


COUNTRY_EQUALS_SQL = "SELECT * FROM retail_lines WHERE Country = 'EIREs'"


def quantity_open_range(spark: SparkSession, data_dir: str, lo: int = 50, hi: int = 120) -> DataFrame:
    """Lines with lo < Quantity < hi (ends excluded)."""
    q = F.col("Quantity")
    return retail_lines(spark, data_dir).where((q > lo) & (q < hi))


QUANTITY_OPEN_RANGE_SQL = "SELECT * FROM retail_lines WHERE Quantity > 50 AND Quantity < 120"


def price_closed_range(spark: SparkSession, data_dir: str, lo: float = 0.1, hi: float = 0.5) -> DataFrame:
    """Lines with lo <= UnitPrice <= hi (ends included)."""
    return retail_lines(spark, data_dir).where(F.col("UnitPrice").between(lo, hi))


PRICE_CLOSED_RANGE_SQL = "SELECT * FROM retail_lines WHERE UnitPrice BETWEEN 0.1 AND 0.5"


def quantity_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with Quantity in 50..120 and UnitPrice in 0.1..0.5, all ends included."""
    return retail_lines(spark, data_dir).where(
        F.col("Quantity").between(50, 120) & F.col("UnitPrice").between(0.1, 0.5))


QUANTITY_PRICE_RANGES_SQL = (
    "SELECT * FROM retail_lines WHERE Quantity BETWEEN 50 AND 120 AND UnitPrice BETWEEN 0.1 AND 0.5")


def valid_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose StockCode is exactly five ASCII digits."""
    return retail_lines(spark, data_dir).where(is_five_digit_code("StockCode"))


VALID_STOCK_CODES_SQL = r"SELECT * FROM retail_lines WHERE regexp_matches(StockCode, '^[0-9]{5}\z')"


def missing_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with no Description (empty text is not missing)."""
    return retail_lines(spark, data_dir).where(F.col("Description").isNull())


MISSING_DESCRIPTION_SQL = "SELECT * FROM retail_lines WHERE Description IS NULL"


def missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with no customer number."""
    return retail_lines(spark, data_dir).where(F.col("CustomerID").isNull())


MISSING_CUSTOMER_SQL = "SELECT * FROM retail_lines WHERE CustomerID IS NULL"


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a positive price and quantity; a null in either drops the line."""
    return retail_lines(spark, data_dir).where(is_valid_sale())


VALID_SALES_SQL = "SELECT * FROM retail_lines WHERE UnitPrice > 0 AND Quantity > 0"


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice number starts with C or c, whatever their quantity."""
    return retail_lines(spark, data_dir).where(is_cancellation("InvoiceNo"))


CANCELLATION_LINES_SQL = "SELECT * FROM retail_lines WHERE lower(substr(InvoiceNo, 1, 1)) = 'c'"


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines ordered by all eight columns, nulls first (a display sample)."""
    order = [F.col(c).asc_nulls_first() for c in SALES_COLUMNS]
    return top_k(retail_lines(spark, data_dir), order, n)


FIRST_ROWS_SQL = ("SELECT * FROM retail_lines ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in SALES_COLUMNS)
                  + " LIMIT 20")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per exact Country value, null its own group."""
    return count_by(retail_lines(spark, data_dir), "Country")


COUNTRY_COUNTS_SQL = "SELECT Country, count(*) AS cnt_row FROM retail_lines GROUP BY Country"


def _by_size():
    return [F.col("cnt_row").desc(), F.col("Country").asc_nulls_last()]


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked 1, 2, 3, ... by line count, ties by name (nulls last)."""
    counts = count_by(retail_lines(spark, data_dir), "Country")
    return row_number(counts, _by_size(), "rank").select("rank", "Country", "cnt_row").orderBy("rank")


COUNTRY_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt_row DESC, Country ASC NULLS LAST) AS INTEGER) AS rank, Country, cnt_row
FROM (SELECT Country, count(*) AS cnt_row FROM retail_lines GROUP BY Country) ORDER BY rank
"""


def top_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` countries with the most lines, in that order."""
    return top_k(count_by(retail_lines(spark, data_dir), "Country"), _by_size(), k)


TOP_COUNTRIES_SQL = """
SELECT Country, count(*) AS cnt_row FROM retail_lines GROUP BY Country
ORDER BY cnt_row DESC, Country ASC NULLS LAST LIMIT 5
"""


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct Country value, null included."""
    return retail_lines(spark, data_dir).select("Country").distinct()


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT Country FROM retail_lines"


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once (all eight columns equal, null equal to null) and their copies."""
    return (gather_equal_rows(retail_lines(spark, data_dir)).groupBy(*SALES_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


DUPLICATE_LINES_SQL = ("SELECT *, count(*) AS copies FROM retail_lines GROUP BY ALL HAVING count(*) > 1")


def stock_code_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows whose StockCode is not five digits (null included): all rows minus the good ones.

    Written as a negated filter plus ``distinct``, which is what ``EXCEPT DISTINCT`` of a table and
    its own filter optimises to: one scan and one shuffle.
    """
    lines = retail_lines(spark, data_dir)
    return lines.where(~F.coalesce(is_five_digit_code("StockCode"), F.lit(False))).distinct()


STOCK_CODE_VIOLATIONS_SQL = (
    r"SELECT * FROM retail_lines EXCEPT SELECT * FROM retail_lines WHERE regexp_matches(StockCode, '^[0-9]{5}\z')")


def description_contains(spark: SparkSession, data_dir: str, word: str = "box") -> DataFrame:
    """Per distinct Description: its row count and whether it contains ``word``, ignoring case."""
    return value_profile(retail_lines(spark, data_dir), "Description",
                         {"matches": contains_word("Description", word)})


def fix_country_typo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct Country: the repaired value (exact EIREs becomes EIRE) and its row count."""
    return value_profile(retail_lines(spark, data_dir), "Country", {"Country_fixed": fix_country("Country")})


FIX_COUNTRY_TYPO_SQL = """
SELECT Country, CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END AS Country_fixed, count(*) AS rows
FROM retail_lines GROUP BY Country
"""


def strip_stock_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct StockCode: capitals deleted, whether it is still invalid, and its row count."""
    fixed = strip_capitals("StockCode")
    return value_profile(retail_lines(spark, data_dir), "StockCode", {
        "StockCode_fixed": fixed,
        "still_invalid": ~is_five_digit_code(fixed),
    })


STRIP_STOCK_LETTERS_SQL = r"""
SELECT StockCode, regexp_replace(StockCode, '[A-Z]', '', 'g') AS StockCode_fixed,
       NOT regexp_matches(regexp_replace(StockCode, '[A-Z]', '', 'g'), '^[0-9]{5}\z') AS still_invalid,
       count(*) AS rows
FROM retail_lines GROUP BY StockCode
"""


def fill_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line plus ``customerID_notnull``: the customer number, or -1 when missing."""
    lines = retail_lines(spark, data_dir)
    return lines.select(*SALES_COLUMNS, fill_missing("CustomerID", -1).alias("customerID_notnull"))


FILL_MISSING_CUSTOMER_SQL = "SELECT *, coalesce(CustomerID, -1) AS customerID_notnull FROM retail_lines"


def parse_invoice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct InvoiceDate text: the day-first parse (null when invalid) and its row count."""
    return value_profile(retail_lines(spark, data_dir), "InvoiceDate",
                         {"InvoiceDateTime": parse_day_first("InvoiceDate")})


def parse_time_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct InvoiceDate text: the parse in any source form (ISO, then day first) and its count."""
    return value_profile(retail_lines(spark, data_dir), "InvoiceDate",
                         {"InvoiceTimestamp": parse_any_time("InvoiceDate")})


def invoice_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the time text (digits as 9) with their row counts and how many parse day first."""
    lines = retail_lines(spark, data_dir)
    return (lines.groupBy(time_shape("InvoiceDate").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(parse_day_first("InvoiceDate").isNotNull()).alias("parsed")))


SALES_VIEW = "sales"


def register_sales_view(spark: SparkSession, data_dir: str, name: str = SALES_VIEW) -> str:
    """Register the repaired sales (no rows dropped) as a temporary view and return its name."""
    sales_view(retail_lines(spark, data_dir)).createOrReplaceTempView(name)
    return name


def sales_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per Country through SQL over the registered sales view."""
    view = register_sales_view(spark, data_dir)
    return spark.sql("SELECT Country, count(*) AS cnt_row FROM IDENTIFIER(:view) GROUP BY Country",
                     args={"view": view})


SALES_SINCE_QUERY = """
SELECT * FROM IDENTIFIER(:view)
WHERE UnitPrice > :price AND Country = :country AND InvoiceDateTime >= CAST(:since AS TIMESTAMP_NTZ)
"""

SALES_SEARCH_QUERY = """
SELECT * FROM IDENTIFIER(:view)
WHERE UnitPrice > :price AND Country = :country AND lower(Description) LIKE concat('%', lower(:word), '%')
  AND InvoiceDateTime >= CAST(:since AS TIMESTAMP_NTZ)
"""


def usa_sales_since(spark: SparkSession, data_dir: str, since: str = "2010-12-01 00:00:00",
                    price: float = 3.5, country: str = "USA") -> DataFrame:
    """Sales of one country from a time onward above a price, through the parameterised view query."""
    view = register_sales_view(spark, data_dir)
    return spark.sql(SALES_SINCE_QUERY, args={"view": view, "since": since, "price": price, "country": country})


def france_box_search(spark: SparkSession, data_dir: str, since: str = "2010-12-05 00:00:00",
                      price: float = 5.5, country: str = "France", word: str = "box") -> DataFrame:
    """As ``usa_sales_since`` plus a case-insensitive description search."""
    view = register_sales_view(spark, data_dir)
    return spark.sql(SALES_SEARCH_QUERY, args={"view": view, "since": since, "price": price,
                                               "country": country, "word": word})


# SQL statements of what the jobs above return (DuckDB dialect), used to check them.

PARSE_INVOICE_TIME_SQL = f"""
SELECT InvoiceDate, {day_first_sql('InvoiceDate')} AS InvoiceDateTime, count(*) AS rows
FROM retail_lines GROUP BY InvoiceDate
"""


PARSE_TIME_ANY_SQL = f"""
SELECT InvoiceDate, {any_time_sql('InvoiceDate')} AS InvoiceTimestamp, count(*) AS rows
FROM retail_lines GROUP BY InvoiceDate
"""


INVOICE_TIME_FORMATS_SQL = f"""
SELECT regexp_replace(InvoiceDate, '[0-9]', '9', 'g') AS shape, count(*) AS rows,
       CAST(count({day_first_sql('InvoiceDate')}) AS BIGINT) AS parsed
FROM retail_lines GROUP BY 1
"""


SALES_SQL_VIEW_SQL = f"SELECT Country, count(*) AS cnt_row FROM ({SALES_VIEW_SQL}) GROUP BY Country"


USA_SALES_SINCE_SQL = f"""
SELECT * FROM ({SALES_VIEW_SQL})
WHERE InvoiceDateTime >= TIMESTAMP '2010-12-01 00:00:00' AND UnitPrice > 3.5 AND Country = 'USA'
"""


FRANCE_BOX_SEARCH_SQL = f"""
SELECT * FROM ({SALES_VIEW_SQL})
WHERE InvoiceDateTime >= TIMESTAMP '2010-12-05 00:00:00' AND UnitPrice > 5.5 AND Country = 'France'
  AND lower(Description) LIKE '%box%'
"""
