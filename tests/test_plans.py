"""Plan checks: no Python in the plans and no single-partition exchange over feed or fact rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import batch_rows, feeds
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import TableStore

T0 = dt.datetime(2024, 3, 31)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unbounded_single_partitions(text: str) -> int:
    """Single-partition exchanges over more than one row per partition.

    Allowed: per-partition counts of the offset method and global totals after
    a partial aggregate, both at most one row per partition.
    """
    lines = text.splitlines()
    bad = 0
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1 : i + 3])
            if "keys=[_pid" not in below and "HashAggregate(keys=[], functions=[partial_" not in below:
                bad += 1
    return bad


@pytest.fixture(scope="module")
def w(spark):
    rows = {
        "customers": batch_rows("customers", [("1", "Ann", "Pune", "2023-01-10")], T0),
        "products": batch_rows("products", [("10", "Lamp", "home", "100")], T0),
        "orders": batch_rows("orders", [("100", "1", "2023-12-31", "40000")], T0),
        "order_items": batch_rows("order_items", [("1", "100", "10", "2")], T0),
        "user_activity": batch_rows("user_activity", [("a1", "1", "view", "2024-03-02 23:59:00")], T0),
    }
    return Warehouse(feeds(spark, rows), dt.date(2024, 4, 1))


@pytest.mark.parametrize(
    "build",
    [
        lambda w: w.changes("orders"),
        lambda w: w.validated("user_activity"),
        lambda w: w.fact_sales(),
        lambda w: w.customer_lifetime_value(),
        lambda w: w.customer_activity_insights(),
        lambda w: w.sales_performance_summary(),
    ],
)
def test_no_python_and_no_single_partition(w, build):
    text = plan_text(build(w))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert unbounded_single_partitions(text) == 0


def test_product_ranks_avoid_a_global_window(w):
    text = plan_text(w.product_performance_analytics())
    assert "EvalPython" not in text
    assert unbounded_single_partitions(text) == 0


def test_activity_history_is_not_computed_again_for_its_keys(w):
    assert "lead(changed_at" in plan_text(w.history("user_activity"))
    assert "lead(changed_at" not in plan_text(w.dim_user_activity())


def test_a_history_shuffles_its_raw_rows_once(w):
    text = plan_text(w.history("user_activity"))
    assert text.count("Exchange") == 1 and "HashAggregate" not in text


def test_activities_keep_their_keys_without_a_lookup(w):
    """Only customers are joined; no second table of activities is."""
    text = plan_text(w.dim_user_activity()).split("== Initial Plan ==")[0]
    joins = [line for line in text.splitlines() if "Join" in line and "_pid" not in line]
    assert len(joins) == 1 and "customer_id" in joins[0]


def test_written_tables_are_compressed_well(spark, scratch):
    TableStore(spark, str(scratch)).write(spark.range(9), "work", "numbers")
    assert [p.name for p in scratch.glob("work/numbers/*.parquet")] == [p.name for p in scratch.glob("work/numbers/*.zstd.parquet")] != []
