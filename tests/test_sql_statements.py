"""Each job against a SQL statement of what it returns, over the sf0.01 and odd tables."""

import pytest

from tests.compare import assert_same
from tillroll.plans import analysis, exploration, loads, profiling

CASES = [
    (exploration.positive_quantity, exploration.POSITIVE_QUANTITY_SQL),
    (exploration.country_equals, exploration.COUNTRY_EQUALS_SQL),
    (exploration.quantity_open_range, exploration.QUANTITY_OPEN_RANGE_SQL),
    (exploration.price_closed_range, exploration.PRICE_CLOSED_RANGE_SQL),
    (exploration.quantity_price_ranges, exploration.QUANTITY_PRICE_RANGES_SQL),
    (exploration.valid_stock_codes, exploration.VALID_STOCK_CODES_SQL),
    (exploration.missing_description, exploration.MISSING_DESCRIPTION_SQL),
    (exploration.missing_customer, exploration.MISSING_CUSTOMER_SQL),
    (exploration.valid_sales, exploration.VALID_SALES_SQL),
    (exploration.cancellation_lines, exploration.CANCELLATION_LINES_SQL),
    (exploration.country_counts, exploration.COUNTRY_COUNTS_SQL),
    (exploration.distinct_countries, exploration.DISTINCT_COUNTRIES_SQL),
    (exploration.duplicate_lines, exploration.DUPLICATE_LINES_SQL),
    (exploration.stock_code_violations, exploration.STOCK_CODE_VIOLATIONS_SQL),
    (exploration.fix_country_typo, exploration.FIX_COUNTRY_TYPO_SQL),
    (exploration.strip_stock_letters, exploration.STRIP_STOCK_LETTERS_SQL),
    (exploration.fill_missing_customer, exploration.FILL_MISSING_CUSTOMER_SQL),
    (exploration.parse_invoice_time, exploration.PARSE_INVOICE_TIME_SQL),
    (exploration.parse_time_any, exploration.PARSE_TIME_ANY_SQL),
    (exploration.invoice_time_formats, exploration.INVOICE_TIME_FORMATS_SQL),
    (exploration.sales_sql_view, exploration.SALES_SQL_VIEW_SQL),
    (exploration.usa_sales_since, exploration.USA_SALES_SINCE_SQL),
    (exploration.france_box_search, exploration.FRANCE_BOX_SEARCH_SQL),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.median_quantity_exact, profiling.MEDIAN_QUANTITY_EXACT_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.price_quantity_points, profiling.PRICE_QUANTITY_POINTS_SQL),
    (profiling.rule_counts, profiling.RULE_COUNTS_SQL),
    (analysis.invoice_totals, analysis.INVOICE_TOTALS_SQL),
    (analysis.customer_sales_summary, analysis.CUSTOMER_SALES_SUMMARY_SQL),
    (analysis.country_month_sales, analysis.COUNTRY_MONTH_SALES_SQL),
    (analysis.customer_country_conflicts, analysis.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (analysis.late_arrivals_report, analysis.LATE_ARRIVALS_REPORT_SQL),
    (analysis.convert_currency, analysis.CONVERT_CURRENCY_SQL),
    (analysis.convert_currency_asof, analysis.CONVERT_CURRENCY_ASOF_SQL),
    (analysis.daily_thb_revenue, analysis.DAILY_THB_REVENUE_SQL),
    (analysis.country_month_thb, analysis.COUNTRY_MONTH_THB_SQL),
    (analysis.rate_staleness_report, analysis.RATE_STALENESS_REPORT_SQL),
    (analysis.rate_coverage_gaps, analysis.RATE_COVERAGE_GAPS_SQL),
    (analysis.rate_revisions, analysis.RATE_REVISIONS_SQL),
    (loads.ingest_sales, loads.INGEST_SALES_SQL),
    (loads.ingest_rates, loads.INGEST_RATES_SQL),
    (loads.cleanse_sales, loads.CLEANSE_SALES_SQL),
    (loads.sales_quarantine, loads.SALES_QUARANTINE_SQL),
    (loads.retail_etl, analysis.CONVERT_CURRENCY_SQL),
]

ORDERED = [
    (exploration.first_rows, exploration.FIRST_ROWS_SQL),
    (exploration.country_ranking, exploration.COUNTRY_RANKING_SQL),
    (exploration.top_countries, exploration.TOP_COUNTRIES_SQL),
    (analysis.top_customers_thb, analysis.TOP_CUSTOMERS_THB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ordered_job_matches_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert_same(job(spark, data), data, sql, ordered=True)
