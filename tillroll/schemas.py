"""Column lists and declared schemas of the retail sources and outputs."""

from pyspark.sql.types import (
    LongType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: Invoice-line columns in source order.
SALES_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

#: Header line of the CSV export files.
EXPORT_HEADER = ",".join(SALES_COLUMNS)

SALES_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", StringType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", LongType()),
    StructField("Country", StringType()),
])

#: Cleansed sales, as the cleansing notebook leaves them (repaired columns moved last).
CLEANSED_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", LongType()),
    StructField("InvoiceDateTime", TimestampNTZType()),
    StructField("Country", StringType()),
    StructField("StockCode", StringType()),
])

#: Sales converted to baht.
CONVERTED_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", DateType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", LongType()),
    StructField("Country", StringType()),
    StructField("InvoiceTimestamp", TimestampNTZType()),
    StructField("date", DateType()),
    StructField("Rate", DoubleType()),
    StructField("THBPrice", DoubleType()),
])

#: Delivered invoice lines (daily extract runs).
ARRIVALS_SCHEMA = StructType([
    StructField("extract_id", LongType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("InvoiceNo", StringType()),
    StructField("line_no", IntegerType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", TimestampNTZType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", LongType()),
    StructField("Country", StringType()),
])

RATE_PAYLOADS_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

#: Source columns of a delivered line, without the delivery's own columns.
LINE_COLUMNS = [
    "InvoiceNo", "line_no", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]
