"""Analyses without reference SQL, on small hand-worked feeds.  All names and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.helpers import batch_rows, feeds
from tillhouse.functions import local_timestamp
from tillhouse.plans.analysis import as_fact_table, backfilled_facts, month_end_restatement, quarantine_resolution
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import read_feeds

T0, T1, T2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 2)
AS_OF = dt.date(2024, 5, 1)


def customer(i, name="Ann", date="2023-01-10"):
    return (i, name, "Pune", date)


def test_quarantine_resolution(spark):
    rows = (
        batch_rows("customers", [customer("1", None), customer(" ", "Bo"), customer("2", date="oops"), customer("3")], T0)
        + batch_rows("customers", [customer(" 1 "), customer(None), customer("3", None), customer("4", None)], T1)
        + batch_rows("customers", [customer("1", "Eve"), customer("4"), customer("4", date="")], T2)
        + batch_rows("customers", [customer("1", "Eve")], dt.datetime(2024, 4, 3), action="DELETE")
    )
    got = {r.record_id: tuple(r)[2:] for r in quarantine_resolution(Warehouse(feeds(spark, {"customers": rows}), AS_OF)).collect()}
    assert got == {
        None: (2, T1, "CUSTOMER_ID NULL", None, False),
        "1": (1, T0, "NAME NULL", T1, False),
        "2": (1, T0, "INVALID DATE", None, False),
        "3": (1, T1, "NAME NULL", None, True),
        "4": (2, T2, "INVALID DATE", None, True),
    }


def test_backfill_finds_late_orders_and_keys(spark):
    rows = {
        "order_items": batch_rows("order_items", [("1", "100", "10", "2"), ("2", "101", "11", "1"), ("3", "999", "10", "1")], T0),
        "orders": batch_rows("orders", [("101", "7", "2024-02-28", "50")], T0)
        + batch_rows("orders", [("100", "1", "2024-02-29", "200")], T1),
        "customers": batch_rows("customers", [customer("1")], T0) + batch_rows("customers", [customer("1", "Eve")], T1)
        + batch_rows("customers", [customer("7")], T2),
        "products": batch_rows("products", [("10", "Lamp", "home", "100")], T0)
        + batch_rows("products", [("10", "Lamp", "home", "120")], T1),
    }
    w = Warehouse(feeds(spark, rows), AS_OF)
    out = backfilled_facts(w)
    got = {r.order_item_id: (r.customer_from, r.unit_price, r.gross_amount, r.difference) for r in out.collect()}
    assert got == {"1": (T0, D("100.00"), D("200.00"), "ADDED"), "2": (T2, None, None, "CHANGED")}
    assert as_fact_table(out).schema.simpleString() == w.fact_sales().schema.simpleString()


def test_restatement_equals_runs_up_to_each_month_end(spark, data_root):
    all_feeds = read_feeds(spark, str(data_root / "sf0.001"))
    got = {(r.year, r.month): r for r in month_end_restatement(Warehouse(all_feeds, AS_OF)).collect()}

    def months(feed_set):
        sums, orders = defaultdict(D), defaultdict(set)
        for r in Warehouse(feed_set, AS_OF).fact_sales().select("order_date", "order_id", "total_amount").collect():
            sums[r.order_date.year, r.order_date.month] += r.total_amount
            orders[r.order_date.year, r.order_date.month].add(r.order_id)
        return sums, orders

    final, final_orders = months(all_feeds)
    assert {m: (r.final_revenue, r.final_orders) for m, r in got.items() if r.final_orders} == {
        m: (final[m], len(final_orders[m])) for m in final
    }
    for month, close in (((2023, 5), dt.datetime(2023, 6, 1)), ((2023, 12), dt.datetime(2024, 1, 1))):
        known, orders = months({e: f.filter(F.col("changed_at") < local_timestamp(close)) for e, f in all_feeds.items()})
        assert (got[month].revenue_at_close, got[month].orders_at_close) == (known[month], len(orders[month]))
