"""Backfilled landing gaps and repaired rejects, on small hand-worked feeds.  All names and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.helpers import batch_rows, feeds
from tillhouse.plans import analysis, repair
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.raw_tables import RawTables
from tillhouse.sources.tables import TableStore

T = [dt.datetime(2024, 3, d) for d in range(1, 6)]


def test_backfill_takes_lines_at_their_own_time(spark, scratch):
    rows = {
        "orders": batch_rows("orders", [("100", "1", "2024-02-28", "50")], T[2]),
        "order_items": batch_rows("order_items", [("1", "100", "10", "2"), ("2", "100", "11", "1"), ("3", "101", "10", "4")], T[3]),
        "products": batch_rows("products", [("11", "Mug", "home", "7")], T[0]),
    }
    items = rows["order_items"][0][6]
    lines = [
        ("landing/customers/2024-03-01/a.csv", 1, "customer_id,name,city,signup_date", T[0]),
        ("landing/customers/2024-03-01/a.csv", 2, "1,Ann,NULL,2023-01-10", T[0]),
        ("landing/customers/2024-03-01/a.csv", 3, ",,", T[0]),
        ("landing/products/2024-03-02/a.csv", 2, "10,Lamp,home,100", T[1]),
        ("landing/orders/2024-03-02/a.csv", 2, "101,8,2024-02-29,60", T[1]),
        ("landing/orders/2024-03-02/a.csv", 3, "102,8,never,60", T[1]),
        (items, 2, "1,100,10,2", T[3]), (items, 3, "2,100,11,1", T[3]), (items, 4, "3,101,10,4", T[3]),
        (items, 5, "2,101,11,1", T[4]),
    ]
    archive = spark.createDataFrame(lines, "file_name string, line_no long, line string, landed_at timestamp_ntz")
    store, raw_feeds = TableStore(spark, str(scratch / "store")), feeds(spark, rows)
    day, price = dt.date(2024, 2, 28), D("50.00")
    got = {tuple(r) for r in repair.backfill_landing_gaps(raw_feeds, archive, store, dt.date(2024, 5, 1)).collect()}
    assert got == {
        ("ORD-100-1", "UPDATE", "100", "1", day, 2, price, D("200.00"), True, True),
        ("ORD-100-2", "DELETE", "100", "2", day, 1, price, D("7.00"), False, True),
        ("ORD-101-2", "INSERT", "101", "2", dt.date(2024, 2, 29), 1, D("60.00"), D("7.00"), False, True),
        ("ORD-101-3", "INSERT", "101", "3", dt.date(2024, 2, 29), 4, D("60.00"), D("400.00"), False, True),
    }
    assert [r.error_message for r in store.read("quarantine", "quarantine_orders").collect()] == ["INVALID DATE"]
    raw = RawTables(store)
    status = analysis.landing_to_raw_reconciliation(archive, raw.feeds(raw.last())).select("status").distinct().collect()
    assert {r.status for r in status} == {"LOADED"}
    assert repair.backfill_landing_gaps(raw_feeds, archive, store).count() == 0


def test_repaired_texts(spark):
    def repaired(fix, texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        return [r.t for r in df.select("i", fix("t").alias("t")).orderBy("i").collect()]

    same = ["$-5", "1,29", "12,34,567", "US$5", "abc", "", None]
    assert repaired(repair.repair_money, [" $1,299.00 ", "-$45", "1,234,567", *same]) == ["1299.00", "-45", "1234567", *same]
    assert repaired(repair.repair_date, [" 20240305", "2024035", "2024-03-05", None]) == ["2024-03-05", "2024035", "2024-03-05", None]
    assert repaired(repair.repair_time, ["1/5/2024 8:00", "12/31/2024 23:59 ", "1/5/24 8:00", None]) == ["2024-01-05 08:00", "2024-12-31 23:59", "1/5/24 8:00", None]


def test_repairs_are_replayed_in_time(spark, scratch):
    rows = {
        "products": batch_rows("products", [("1", "Lamp", "home", "$1,299.00"), ("2", "Mug", "home", "$5"), ("3", "Pen", "home", "N/A")], T[0])
        + batch_rows("products", [("2", "Mug", "home", "6")], T[1]),
        "orders": batch_rows("orders", [("1", "7", "2024-02-01", "10"), ("2", "7", "2024-02-01", "10")], T[0])
        + batch_rows("orders", [("1", "7", "20240202", "10")], T[1])
        + batch_rows("orders", [("2", "7", "20240201", "10")], T[2], action="DELETE"),
        "user_activity": batch_rows("user_activity", [("1", "7", "view", "1/5/2024 8:00"), ("2", "7", "view", "2/30/2024 8:00")], T[0]),
    }
    w, store = Warehouse(feeds(spark, rows)), TableStore(spark, str(scratch / "store"))
    assert {tuple(r) for r in repair.replay_repaired_rows(w, store).collect()} == {
        ("products", "1", "ADDED", None, D("1299.00"), None),
        ("orders", "1", "CHANGED", dt.date(2024, 2, 2), D("10.00"), None),
        ("orders", "2", "REMOVED", None, None, None),
        ("user_activity", "1", "ADDED", None, None, dt.datetime(2024, 1, 5, 8)),
    }
    assert repair.replay_repaired_rows(w, store).count() == 0
