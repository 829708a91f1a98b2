"""How reports meet a customer dimension too large to broadcast: rows made up for the tests, results and plans."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeledger.plans import reports
from lakeledger.plans.gold import Star
from lakeledger.streaming.sales import country_category_totals_stream

SALES = (
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id INT, sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, "
    "sls_sales INT, sls_quantity INT, sls_price INT"
)
BROADCAST = 2


@pytest.fixture
def star(spark):
    """Customer 1 is on two rows of the dimension, 2 to 4 are on one, 9 is on none."""
    day = dt.date(2024, 1, 5)
    sales = [(f"S{i}", "P1" if i % 7 else "P?", customer, day, day, day, 10, 1, 10) for i, customer in enumerate((1, 2, 3, 4, 9, None, 1, 2))]
    customers = [(i, f"C{i}", "France", "Male", 1) for i in (1, 1, 2, 3, 4)]
    products = [("P1", "Bell", "Parts", "Road", 1)]
    return Star(
        dim_customers=spark.createDataFrame(customers, "customer_id INT, customer_number STRING, country STRING, gender STRING, customer_key BIGINT"),
        dim_products=spark.createDataFrame(products, "product_number STRING, product_name STRING, category STRING, product_line STRING, product_key BIGINT"),
        fact_sales=None,
        sales=spark.createDataFrame(sales, SALES),
    )


def _plan(df, which: str) -> str:
    return getattr(df._jdf.queryExecution(), which)().toString()


def _joins(df) -> list[str]:
    return [line for line in _plan(df, "optimizedPlan").splitlines() if "Join " in line]


def test_retention_uses_more_tasks_for_more_lines(spark, star):
    customers = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "cst_id INT")
    report = reports.customer_retention(star.sales, customers, lines_per_task=2)
    assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 1, 1), 0, 4, 60)]
    assert "RepartitionByExpression [sls_cust_id" in _plan(report, "optimizedPlan")


def test_reconciliation_joins_customers_to_sums(star):
    report = reports.report_totals_reconcile(star, max_broadcast_rows=BROADCAST)
    assert tuple(report.first()) == (10, 5, 7, 100, 50, 70)
    assert "Aggregate [sls_cust_id" in _plan(report, "optimizedPlan")


def test_reports_without_customers_look_up_repeated_ones_only(star):
    by_month = reports.sales_by_order_month(star, max_broadcast_rows=BROADCAST)
    assert [tuple(r) for r in by_month.collect()] == [(dt.date(2024, 1, 1), "Parts", 70, 7)]
    assert all("strategy=broadcast" in join for join in _joins(by_month))


def test_top_products_look_up_repeated_customers_only(star):
    top = reports.top_products(star, max_broadcast_rows=BROADCAST)
    assert [tuple(r) for r in top.collect()] == [("Bell", 70, 7)]
    assert all("strategy=broadcast" in join for join in _joins(top))


def test_star_lines_meet_customers_before_product_texts(star):
    lines = reports.sales_star_lines(star, max_broadcast_rows=BROADCAST)
    assert lines.count() == 5
    assert "sls_prd_key" in _joins(lines)[0] and "sls_cust_id" in _joins(lines)[1]


def test_running_totals_need_no_sorted_lines(spark, star):
    raw = star.sales.selectExpr("* EXCEPT (sls_order_dt, sls_ship_dt, sls_due_dt)", *(f"20240105 AS {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")))
    totals = country_category_totals_stream(raw, star)
    assert "SortAggregate" not in _plan(totals, "sparkPlan")
    assert [tuple(r) for r in totals.collect()] == [("France", "Parts", 50)]


def test_labels_of_many_customers_are_found_without_shuffling_lines(spark, star, monkeypatch):
    monkeypatch.setattr(reports, "BLOCK_BITS", 1)
    genders = ["Male", "Female", None, "male ", "Female"]
    customers = [(i, genders[i - 1]) for i in (3, 1, 5, 2, 4)]
    facts = [(1, key, 10 ** i) for i, key in enumerate((1, 2, 3, 4, 5, None, 5))] + [(None, 1, 5)]
    numbered = Star(
        dim_customers=spark.createDataFrame(customers, "customer_key BIGINT, gender STRING"),
        dim_products=star.dim_products,
        fact_sales=spark.createDataFrame(facts, "product_key BIGINT, customer_key BIGINT, sales_amount INT"),
    )
    report = reports.sales_by_gender_product_line(numbered, max_broadcast_rows=BROADCAST)
    expected = [("Female", "Road", 1_010_010), ("Male", "Road", 1_001), (None, "Road", 100)]
    assert [tuple(r) for r in report.collect()] == expected
    assert "Aggregate [customer_key" not in _plan(report, "optimizedPlan")
    shuffled = reports.sales_by_gender_product_line(numbered, max_broadcast_rows=0)
    assert [tuple(r) for r in shuffled.collect()] == expected
