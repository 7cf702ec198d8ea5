"""Correct the warehouse afterwards: landed lines that were never loaded, and rejected rows that can be read after all.

Both put rows at their own place in time.  Every table is derived from the feeds' history, so the
result is as if these rows had always been there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import trim_spaces
from tillhouse.operators.validation import ENTITIES, STATUS, VALID
from tillhouse.plans.batch import publish, warehouse_over_store
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import FEED_COLUMNS, FEEDS, conform_feed
from tillhouse.sources.landing import as_raw_feed, parse_landing_lines
from tillhouse.sources.raw_tables import RawTables
from tillhouse.sources.tables import TableStore

ARCHIVED_ENTITY = r"(?:^|/)landing/([^/]+)/"
FACT_COLUMNS = (
    "order_id string, order_item_id string, order_date date, quantity bigint, total_amount decimal(10,2), "
    "gross_amount decimal(10,2), customer_known boolean, product_known boolean"
)


def never_loaded(lines: DataFrame, feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Loadable archived lines without an INSERT row in their feed, as feed rows at the time they landed."""
    parsed = parse_landing_lines(lines).withColumn("entity", F.regexp_extract("file_name", ARCHIVED_ENTITY, 1))
    line = ["file_name", "file_row"]
    return {
        e: conform_feed(as_raw_feed(parsed, e, FEED_COLUMNS[e]), e).join(
            feeds[e].filter(F.col("_action") == "INSERT").select(*line), line, "left_anti"
        ).select(feeds[e].columns)
        for e in FEEDS
    }


def compare_rows(before: DataFrame, after: DataFrame, key: str, columns: list[str], names: tuple[str, str, str]) -> DataFrame:
    """Keys whose ``columns`` differ, with the new values (the old ones of a removed key); ``names`` for added, changed and removed."""
    old = before.select(key, F.struct(*columns).alias("_old"))
    new = after.select(key, F.struct(*columns).alias("_new"))
    change = F.when(F.col("_old").isNull(), names[0]).when(F.col("_new").isNull(), names[2]).otherwise(names[1])
    rows = old.join(new, key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    return rows.select(key, change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select(key, "change", "_row.*")


def _facts(w: Warehouse) -> DataFrame:
    known = {"customer_known": F.col("customer_key").isNotNull(), "product_known": F.col("product_key").isNotNull()}
    return w.fact_sales().withColumns(known)


def backfill_landing_gaps(feeds: dict[str, DataFrame], lines: DataFrame, store: TableStore, as_of: dt.date | None = None) -> DataFrame:
    """Load the archived lines that never reached the raw tables, rebuild every table, and return the changed fact rows.

    A store without raw tables starts from ``feeds``.  Without a missing line nothing is written and no
    row returned.  The load is recorded last, so a run that broke off is repeated whole.
    """
    raw = RawTables(store)
    if raw.last() is None:
        raw.replace(feeds)
    loaded = raw.feeds(raw.last())
    missing = {e: store.write_and_read(rows, "work", f"never_loaded_{e}") for e, rows in never_loaded(lines, loaded).items()}
    if all(rows.isEmpty() for rows in missing.values()):
        return store.spark.createDataFrame([], f"fact_order_key string, change string, {FACT_COLUMNS}")
    columns = [c.split()[0] for c in FACT_COLUMNS.split(", ")]
    before = store.write_and_read(_facts(Warehouse(loaded)).select("fact_order_key", *columns), "work", "facts_before_backfill")
    load = raw.append_rows(missing)
    w = warehouse_over_store(raw.feeds(load), store, as_of)
    publish(w, store)
    changed = compare_rows(before, _facts(w), "fact_order_key", columns, ("INSERT", "UPDATE", "DELETE"))
    changed = store.write_and_read(changed, "changes", f"fact_rows_of_backfill_{load}")
    raw.record(load, reduce(DataFrame.unionByName, [rows.select("file_name") for rows in missing.values()]).distinct())
    return changed


# Rejected texts that can be read after all ---------------------------------------

def repair_money(c: str) -> Column:
    """``$1,299.00`` as ``1299.00``: a dollar sign right before the digits, commas between groups of three."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?\z"), F.regexp_replace(t, "[$,]", "")).otherwise(F.col(c))


def repair_date(c: str) -> Column:
    """``20240305`` as ``2024-03-05``."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^\d{8}\z"), F.regexp_replace(t, r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3")).otherwise(F.col(c))


def repair_time(c: str) -> Column:
    """``1/5/2024 8:00`` (month first) as ``2024-01-05 08:00``."""
    t, form = trim_spaces(c), r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
    month, day, year, hour, minute = (F.regexp_extract(t, form, i) for i in range(1, 6))
    two = lambda part: F.lpad(part, 2, "0")
    written = F.concat(year, F.lit("-"), two(month), F.lit("-"), two(day), F.lit(" "), two(hour), F.lit(":"), minute)
    return F.when(t.rlike(form), written).otherwise(F.col(c))


REPAIRS = {"price": repair_money, "total_amount": repair_money, "signup_date": repair_date, "order_date": repair_date, "activity_time": repair_time}
# What a report of repaired records shows of each entity's row.
SHOWN = {"event_date": ("date", ("signup_date", "order_date")), "amount": ("decimal(10,2)", ("price", "total_amount")),
         "activity_time": ("timestamp_ntz", ("activity_time",))}


def repaired_feed(w: Warehouse, entity: str) -> DataFrame:
    """The raw feed with the texts of rejected rows repaired; valid rows stay as they are."""
    rejected = F.col(STATUS) != VALID
    repairs = {c: F.when(rejected, REPAIRS[c](c)).otherwise(F.col(c)) for c in FEED_COLUMNS[entity] if c in REPAIRS}
    return conform_feed(w.labelled(entity).withColumns(repairs), entity)


def replay_repaired_rows(w: Warehouse, store: TableStore) -> DataFrame:
    """Merge repaired rows into the validated tables of ``store``; one row per record that this changes.

    The store's own validated tables are compared, where it has them, so a second run changes nothing.
    Quarantine tables are left as they are.
    """
    repaired = warehouse_over_store({e: repaired_feed(w, e) for e in FEEDS}, store)
    changes = []
    for e in FEEDS:
        key, values = ENTITIES[e].key, list(ENTITIES[e].value_columns)
        before = store.read("validated", f"validated_{e}") if store.exists("validated", f"validated_{e}") else w.validated(e)
        rows = compare_rows(before, repaired.validated(e), key, values, ("ADDED", "CHANGED", "REMOVED"))
        present = F.col("change") != "REMOVED"
        shown = [
            F.when(present, F.col(next((c for c in sources if c in values), "_none")).cast(kind)).alias(name)
            for name, (kind, sources) in SHOWN.items()
        ]
        rows = rows.withColumn("_none", F.lit(None))
        changes.append(rows.select(F.lit(e).alias("entity"), F.col(key).alias("record_id"), "change", *shown))
    changed = store.write_and_read(reduce(DataFrame.unionByName, changes), "changes", "repaired_records")
    for e in FEEDS:
        store.write(repaired.validated(e), "validated", f"validated_{e}")
    return changed
