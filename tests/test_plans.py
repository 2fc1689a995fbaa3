"""Physical plans: pushed filters, broadcast lookups, no Python in the batch hot paths."""

import pytest

from tillroll.plans import analysis, exploration
from tillroll.plans.sales import cleanse, retail_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_is_one_narrow_stage(spark, sf001):
    plan = plan_of(cleanse(retail_lines(spark, sf001)))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(UnitPrice), IsNotNull(Quantity), GreaterThan(UnitPrice,0.0)" in plan


def test_conversion_broadcasts_the_rates_and_keeps_sales_unshuffled(spark, sf001):
    plan = plan_of(analysis.convert_currency(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(InvoiceDate" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [exploration.positive_quantity, exploration.valid_sales,
                                 exploration.quantity_price_ranges, exploration.missing_customer])
def test_filters_reach_the_scan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan
    assert "Exchange" not in plan


def test_projection_is_pruned(spark, sf001):
    plan = plan_of(analysis.invoice_totals(spark, sf001))
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:int,UnitPrice:double,CustomerID:bigint>" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(exploration.country_counts(spark, sf001))
    assert "partial_count" in plan
