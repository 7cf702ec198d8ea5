"""Landed files load once and change the warehouse like one more batch.  The lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import feeds
from tillhouse.plans import loading
from tillhouse.sources import raw_tables
from tillhouse.sources.raw_tables import RawTables
from tillhouse.sources.tables import TableStore

T0 = dt.datetime(2024, 3, 1)
AS_OF = dt.date(2024, 5, 1)
LINES = "file_name string, line_no bigint, line string"


def landed(spark, files):
    return spark.createDataFrame([(n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)], LINES)


def test_files_load_once_and_again_after_a_reset(spark, scratch):
    store = TableStore(spark, str(scratch))
    first = {"incoming/orders/d/a.csv": ["order_id,..", "1,2,3,NULL", "short,line", ""]}
    assert loading.load_landed_files(store, landed(spark, first)).count() == 1
    assert loading.load_landed_files(store, landed(spark, first)).count() == 1
    both = first | {"incoming/orders/d/copy.csv": first["incoming/orders/d/a.csv"]}
    rows = loading.load_landed_files(store, landed(spark, both)).collect()
    assert sorted((r.file_name, r.line_no, r.field3, r.field4) for r in rows) == [
        ("incoming/orders/d/a.csv", 2, "3", None), ("incoming/orders/d/copy.csv", 2, "3", None)]
    for table in ("raw_orders", raw_tables.RECORD):
        store.truncate("raw", table)
    assert loading.load_landed_files(store, landed(spark, first)).count() == 1


def test_a_load_that_breaks_off_leaves_nothing_behind(spark, scratch, monkeypatch):
    store = TableStore(spark, str(scratch))
    files = landed(spark, {f"incoming/orders/d/{i}.csv": ["h", *["1,2,3,4"] * 500] for i in range(2)}).repartition(8)
    with monkeypatch.context() as m:
        m.setattr(RawTables, "record", lambda *_: 1 / 0)  # made-up failure
        with pytest.raises(ZeroDivisionError):
            loading.load_landed_files(store, files)
    assert RawTables(store).last() is None
    assert loading.load_landed_files(store, files).count() == 1000
    assert loading.load_landed_files(store, files).count() == 1000
    written = store.read("raw", "raw_orders").select("_metadata.file_path").distinct().count()
    assert written > 2  # a file's rows are written by many tasks
