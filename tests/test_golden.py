"""A small hand-worked warehouse: one load, then batches of changes.

The names, cities and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.helpers import batch_rows, feeds
from tillhouse.plans.warehouse import Warehouse

T0 = dt.datetime(2024, 3, 31)
T1 = dt.datetime(2024, 4, 2)
T2 = dt.datetime(2024, 4, 3)
AS_OF = dt.date(2024, 4, 1)

CUSTOMERS = [("1", " ann LEE ", "pune", "2023-01-10"), ("2", "Bo", None, "2023-02-01"),
             ("3", None, "Delhi", "oops"), ("4", "Cy", "Delhi", "2023-03-01")]
PRODUCTS = [("10", "Lamp", "home", "100"), ("11", "Rug", "HOME", "50.005"), ("12", "Cap", "fashion", "20"),
            ("13", "Hat", "fashion", "-1")]
ORDERS = [("100", "1", "2023-12-31", "40000"), ("101", "1", "2024-01-01", "10000"), ("102", "9", "2024-03-02", "500"),
          ("103", "2", "oops", None)]
ITEMS = [("1", "100", "10", "2"), ("2", "100", "11", "1"), ("3", "101", "10", "1"), ("4", "102", "13", "3"),
         ("5", "103", "10", "1"), ("6", "101", "11", "0")]
ACTIVITY = [("a1", "1", " Purchase ", "2024-03-02 23:59:00"), ("a2", "1", "view", "2024-01-05 08:00:00"),
            ("a3", "1", "click", "2024-01-05 08:01:00"), ("a4", "2", "login", "2024-03-01 23:59:00"),
            ("a5", "2", "logout", "never")]


def first_load():
    return {
        "customers": batch_rows("customers", CUSTOMERS, T0),
        "products": batch_rows("products", PRODUCTS, T0),
        "orders": batch_rows("orders", ORDERS, T0),
        "order_items": batch_rows("order_items", ITEMS, T0),
        "user_activity": batch_rows("user_activity", ACTIVITY, T0),
    }


@pytest.fixture(scope="module")
def golden(spark):
    return Warehouse(feeds(spark, first_load()), AS_OF)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validation(golden):
    assert rows(golden.validated("customers"), "customer_id", "name", "city") == [
        ("1", "Ann Lee", "Pune"), ("2", "Bo", None), ("4", "Cy", "Delhi")]
    assert rows(golden.quarantine("customers"), "customer_id", "error_message") == [("3", "NAME NULL")]
    assert rows(golden.validated("products"), "product_id", "category", "price") == [
        ("10", "Home", D("100.00")), ("11", "Home", D("50.01")), ("12", "Fashion", D("20.00"))]
    assert rows(golden.quarantine("orders"), "order_id", "error_message") == [("103", "INVALID DATE")]
    assert rows(golden.quarantine("order_items"), "order_item_id", "error_message") == [("6", "NON-POSITIVE QUANTITY")]
    assert rows(golden.quarantine("user_activity"), "activity_id", "error_message") == [("a5", "INVALID TIMESTAMP")]


def test_facts_and_dates(golden):
    assert [r[0] for r in rows(golden.fact_sales(), "fact_order_key")] == [
        "ORD-100-1", "ORD-100-2", "ORD-101-3", "ORD-102-4"]
    assert rows(golden.dim_date(), "full_date", "day_of_week", "is_weekend") == [
        (dt.date(2023, 12, 31), "Sun", True), (dt.date(2024, 1, 1), "Mon", False), (dt.date(2024, 3, 2), "Sat", True)]


def test_monthly(golden):
    cols = ("year", "month", "total_orders", "unique_customers", "total_units_sold", "total_revenue",
            "total_gross_amount", "avg_order_value", "revenue_per_customer")
    assert rows(golden.sales_performance_summary(), *cols) == [
        (2023, 12, 1, 1, 3, D("80000.00"), D("250.01"), D("40000.00"), D("80000.00")),
        (2024, 1, 1, 1, 1, D("10000.00"), D("100.00"), D("10000.00"), D("10000.00")),
        (2024, 3, 1, 0, 3, D("500.00"), None, D("500.00"), None),
    ]
    cols = ("year", "month", "prev_month_revenue", "revenue_growth_pct", "rolling_3m_avg_revenue", "ytd_revenue")
    assert rows(golden.monthly_revenue_trends(), *cols) == [
        (2023, 12, None, None, D("80000.00"), D("80000.00")),
        (2024, 1, D("80000.00"), D("-87.50"), D("45000.00"), D("10000.00")),
        (2024, 3, D("10000.00"), D("-95.00"), D("30166.67"), D("10500.00")),
    ]


def test_lifetime_value(golden):
    cols = ("customer_id", "name", "city", "days_since_signup", "total_orders", "total_items_purchased",
            "total_spend", "total_gross_amount", "avg_order_value", "customer_lifetime_days", "avg_monthly_spend",
            "customer_tier")
    assert rows(golden.customer_lifetime_value(), *cols) == [
        ("1", "Ann Lee", "Pune", 447, 2, 4, D("90000.00"), D("350.01"), D("30000.00"), 1, D("45000.00"), "GOLD"),
        ("2", "Bo", None, 425, 0, None, None, None, None, None, None, "BRONZE"),
        ("4", "Cy", "Delhi", 397, 0, None, None, None, None, None, None, "BRONZE"),
    ]


def test_product_performance(golden):
    cols = ("product_id", "total_gross_revenue", "revenue_rank", "category_revenue_rank", "revenue_contribution_pct",
            "total_orders")
    assert rows(golden.product_performance_analytics(), *cols) == [
        ("10", D("300.00"), 2, 1, D("85.71"), 2),
        ("11", D("50.01"), 3, 2, D("14.29"), 1),
        ("12", None, 1, 1, None, 0),
    ]


def test_activity(golden):
    cols = ("customer_id", "total_activities", "purchase_count", "view_count", "login_count",
            "days_since_last_activity", "purchase_conversion_rate", "engagement_status")
    assert rows(golden.customer_activity_insights(), *cols) == [
        ("1", 3, 1, 1, 0, 30, 33.33, "HIGHLY ACTIVE"),
        ("2", 1, 0, 0, 1, 31, 0.0, "ACTIVE"),
    ]


@pytest.fixture(scope="module")
def changed(spark):
    r = first_load()
    r["customers"] += batch_rows("customers", [("1", "Ann Lee", "Mumbai", "2023-01-10"),
                                               ("2", "Bo", None, "2023-02-01"),
                                               ("5", "Eve", "Goa", "2023-05-05"),
                                               ("5", "Eve", "Agra", "2023-05-05")], T1)
    r["customers"] += batch_rows("customers", [("4", "Cy", "Delhi", "2023-03-01"), ("77", "Zed", "X", "2023-01-01"),
                                               ("3", None, "Delhi", "oops")], T1, action="DELETE", start=10)
    r["customers"] += batch_rows("customers", [("2", "Bo", None, "bad")], T2)
    r["products"] += batch_rows("products", [("10", "Lamp", "home", "120")], T1)
    r["order_items"] += batch_rows("order_items", [("3", "100", "10", "1")], T1)
    return Warehouse(feeds(spark, r), dt.date(2024, 4, 5))


def test_customer_versions(changed):
    cols = ("customer_id", "city", "effective_from", "effective_to", "is_current")
    end = dt.datetime(9999, 12, 31)
    assert rows(changed.dim_customers(), *cols) == [
        ("1", "Mumbai", T1, end, True),
        ("1", "Pune", T0, T1, False),
        ("2", None, T0, end, True),
        ("4", "Delhi", T0, T1, False),
        ("5", "Agra", T1, end, True),
    ]
    # Unchanged re-send, delete of unknown and rejected keys give no change rows.
    assert rows(changed.changes("customers").filter("changed_at > '2024-04-01'"), "customer_id", "_action") == [
        ("1", "DELETE"), ("1", "INSERT"), ("4", "DELETE"), ("5", "INSERT")]
    assert rows(changed.quarantine("customers"), "customer_id", "error_message", "load_timestamp") == [
        ("2", "INVALID DATE", T2), ("3", "NAME NULL", T0)]


def test_changes_reach_facts(changed):
    facts = {r["fact_order_key"]: r for r in changed.fact_sales().collect()}
    assert sorted(facts) == ["ORD-100-1", "ORD-100-2", "ORD-100-3", "ORD-102-4"]
    # The product's new price does not restate the earlier facts; the moved item uses it.
    assert facts["ORD-100-1"]["gross_amount"] == D("200.00")
    assert facts["ORD-100-3"]["gross_amount"] == D("120.00")
    keys = {r["product_id"]: r["product_key"] for r in changed.dim_products().collect()}
    assert facts["ORD-100-1"]["product_key"] == keys["10"] == facts["ORD-100-3"]["product_key"]
    clv = {r["customer_id"]: r for r in changed.customer_lifetime_value().collect()}
    # Earlier sales stay with the closed version; only the item moved in the same batch as the
    # move lands on the new one.
    assert clv["1"]["total_orders"] == 1 and clv["1"]["total_spend"] == D("40000.00")
    assert clv["1"]["customer_tier"] == "SILVER"
    assert "1" not in {r["customer_id"] for r in changed.customer_activity_insights().collect()}
    fc = rows(changed.fact_changes().filter("changed_at > '2024-04-01'"), "fact_order_key", "_action", "_is_update")
    assert fc == [("ORD-100-3", "INSERT", False), ("ORD-101-3", "DELETE", False)]


def test_added_reports(changed):
    from tillhouse.plans import reports

    late = rows(reports.late_arriving_orders(changed), "order_id", "lag_days")
    assert late == [("100", 91), ("101", 90)]
    assert rows(reports.product_price_history(changed), "product_id", "old_price", "new_price") == [
        ("10", D("100.00"), D("120.00"))]
    got = rows(reports.customer_version_changes(changed), "customer_id", "versions", "city_changes", "is_current")
    assert got == [("1", 2, 1, True), ("2", 1, 0, True), ("4", 1, 0, False), ("5", 1, 0, True)]


def test_report_order(golden):
    assert [r["month"] for r in golden.monthly_revenue_trends().collect()] == [12, 1, 3]
    spend = [r["total_spend"] for r in golden.customer_lifetime_value().collect()]
    assert spend[-1] == D("90000.00") and spend[0] is None
    assert [r["product_id"] for r in golden.product_performance_analytics().collect()] == ["12", "10", "11"]
