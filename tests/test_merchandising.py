"""Sales subtotals, demand forecasts and erasure, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from tests.helpers import batch_rows, feeds
from tillhouse.plans import queries
from tillhouse.plans.erasure import erase_removed_customers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import TableStore

START = dt.date(2024, 10, 1)


def test_erasure_clears_removed_customers_only(spark, scratch):
    """Names and dates are made up for the test."""
    t = [dt.datetime(2024, 3, d) for d in (1, 2, 3, 4)]
    rows = (
        batch_rows("customers", [("1", "Ann", "Pune", "2023-01-10"), ("2", "Bo", "Agra", "2023-01-11"), (None, "Cy", "Goa", "2023-01-12")], t[0])
        + batch_rows("customers", [(" 1 ", "Ann", "Delhi", "2023-01-10"), ("1", "Ann", "Delhi", "junk")], t[1])
        + batch_rows("customers", [("1", "Ann", "Delhi", "2023-01-10")], t[2], action="DELETE")
    )
    name = "landing/customers/2024-03-01/a.csv"
    lines = [(name, 1, "1,name,city,signup_date"), (name, 2, " 1,Ann,Pune,2023-01-10"), (name, 3, "2,Bo,Agra,x"), (name, 4, "1"), (name, 5, "1,Ann"),
             ("landing/orders/2024-03-01/a.csv", 2, "1,1,2024-01-01,5")]
    archive = spark.createDataFrame([(*x, t[3]) for x in lines], "file_name string, line_no long, line string, landed_at timestamp_ntz")
    w, store = Warehouse(feeds(spark, {"customers": rows})), TableStore(spark, str(scratch / "store"))
    assert [tuple(r) for r in erase_removed_customers(w, archive, store).collect()] == [("1", 4, 1, 2, 2)]

    cleared = {("landing/customers/2024-03-01/a.csv", 2): " 1,,,", (name, 5): "1,,,"}
    assert {tuple(r)[:3] for r in store.read("raw", "landing_archive").collect()} == {(f, n, cleared.get((f, n), x)) for f, n, x in lines}
    for layer, table, before in (("raw", "raw_customers", w.feeds["customers"]), ("quarantine", "quarantine_customers", w.quarantine("customers")),
                                 ("curated", "dim_customers_history", w.dim_customers())):
        personal = ("name", "city", "signup_date")
        want = [{c: None if c in personal and (r.customer_id or "").strip() == "1" else r[c] for c in before.columns} for r in before.collect()]
        after = store.read(layer, table)
        assert after.columns == before.columns
        assert sorted(map(str, want)) == sorted(str(r.asDict()) for r in after.collect())
