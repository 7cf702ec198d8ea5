"""Erase the personal data of customers that the source removed, from every layer that stores it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import trim_spaces
from tillhouse.operators.model import CUSTOMER_VALUES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import TableStore

CUSTOMER_FILES = "landing/customers/"


def removed_customers(versions: DataFrame) -> DataFrame:
    """Ids in the customer history that have no current version."""
    return versions.groupBy("customer_id").agg(F.bool_or("is_current").alias("_current")).filter("NOT _current").select("customer_id")


def _clear(rows: DataFrame, owner: Column, removed: DataFrame, cleared: dict[str, Column]) -> DataFrame:
    """The rows with some columns replaced where the owner was removed; ``_owner`` names that customer."""
    ids = removed.select(F.col("customer_id").alias("_owner"))
    marked = rows.withColumn("_id", owner).join(ids, F.col("_id") == F.col("_owner"), "left").drop("_id")
    return marked.withColumns({c: F.when(F.col("_owner").isNull(), F.col(c)).otherwise(v) for c, v in cleared.items()})


def erase_removed_customers(w: Warehouse, archive: DataFrame, store: TableStore) -> DataFrame:
    """Write the cleared tables to ``store``; a receipt per customer with the rows each table holds.

    Name, city and signup date become NULL in the raw feed, the quarantine and the customer history.
    Archived lines of customer files keep only the id before their first comma.  No row goes and
    no other column changes, so keys, facts and KPIs stay as they are.  Tables are written whole, so
    ``store`` must not be where the given ones are read from.
    """
    removed = store.write_and_read(removed_customers(w.dim_customers()), "work", "removed_customers")
    personal = {c: F.lit(None) for c in CUSTOMER_VALUES}
    line, own_id = F.col("line"), trim_spaces("customer_id")
    before_comma = F.substring_index(line, ",", 1)
    holds_customer = F.col("file_name").startswith(CUSTOMER_FILES) & (F.col("line_no") > 1) & line.contains(",")
    tables = {
        "raw_rows": ("raw", "raw_customers", _clear(w.feeds["customers"], own_id, removed, personal)),
        "quarantined_rows": ("quarantine", "quarantine_customers", _clear(w.quarantine("customers"), own_id, removed, personal)),
        "history_versions": ("curated", "dim_customers_history", _clear(w.dim_customers(), F.col("customer_id"), removed, personal)),
        "archived_lines": (
            "raw",
            "landing_archive",
            _clear(archive, F.when(holds_customer, trim_spaces(before_comma)), removed, {"line": F.concat(before_comma, F.lit(",,,"))}),
        ),
    }
    held = []
    for count, (layer, name, rows) in tables.items():
        store.write(rows.drop("_owner"), layer, name)
        owned = rows.filter("_owner IS NOT NULL").groupBy(F.col("_owner").alias("customer_id")).agg(F.count(F.lit(1)).alias("_n"))
        held.append(owned.select("customer_id", *[(F.col("_n") if c == count else F.lit(0)).cast("bigint").alias(c) for c in tables]))
    return reduce(DataFrame.unionByName, held).groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in tables])
