"""Load landed files once each and carry them through the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import local_timestamp
from tillhouse.operators.history import TIME
from tillhouse.plans.batch import publish, warehouse_over_store
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.changelog import to_change_log
from tillhouse.sources.landing import parse_landing_lines
from tillhouse.sources.raw_tables import RawTables
from tillhouse.sources.tables import TableStore

EPOCH = dt.datetime(1970, 1, 1)
COLUMNS = ("entity", "file_name", "line_no", "field1", "field2", "field3", "field4")
FACT_ROWS = (
    "fact_order_key string, change string, order_id string, order_item_id string, order_date date, quantity bigint, "
    "total_amount decimal(10,2), gross_amount decimal(10,2)"
)


def load_landed_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append the rows of files not loaded before to the raw tables; returns all landed rows so far."""
    raw = RawTables(store)
    last = raw.last()
    new = raw.append(lines, EPOCH if last is None else next_batch_time(raw.feeds(last)))
    if new:
        raw.record(*new)
    elif last is None:
        return parse_landing_lines(lines).select(*COLUMNS).limit(0)
    landed = to_change_log(raw.feeds(raw.last(), since=1))
    return landed.withColumn("line_no", F.col("file_row") + 1).select(*COLUMNS)


def next_batch_time(feeds: dict[str, DataFrame]) -> dt.datetime:
    """One second after the last batch of all feeds (the epoch when they are empty)."""
    newest = to_change_log(feeds).agg(F.max(TIME)).first()[0]
    return newest + dt.timedelta(seconds=1) if newest else EPOCH


def process_landed_files(
    feeds: dict[str, DataFrame], lines: DataFrame, store: TableStore, as_of: dt.date | None = None
) -> DataFrame:
    """Load new files as the last batch, bring every table up to date, and return the fact rows they changed.

    A store without raw tables starts from ``feeds``.  Without a new file nothing is written and no
    row returned.  A run that broke off is repeated whole by the next one.
    """
    raw = RawTables(store)
    if raw.last() is None:
        raw.replace(feeds)
    at = next_batch_time(raw.feeds(raw.last()))
    new = raw.append(lines, at)
    if new is None:
        return store.spark.createDataFrame([], FACT_ROWS)
    load, files = new
    w = warehouse_over_store(raw.feeds(load), store, as_of)
    publish(w, store)
    store.write(fact_rows_changed_at(w, at), "changes", f"fact_rows_of_load_{load}")
    raw.record(load, files)
    return store.read("changes", f"fact_rows_of_load_{load}")


def fact_rows_changed_at(w: Warehouse, at: dt.datetime) -> DataFrame:
    """One row per fact key that the batch at ``at`` changed: the new values, or the old ones of a removed key."""
    changes = w.fact_changes().filter(F.col(TIME) == local_timestamp(at))
    update, insert = F.col("_is_update"), F.col("_action") == "INSERT"
    return changes.filter(insert | ~update).select(
        "fact_order_key",
        F.when(update, "UPDATE").otherwise(F.col("_action")).alias("change"),
        "order_id",
        "order_item_id",
        "order_date",
        "quantity",
        "total_amount",
        "gross_amount",
    )
