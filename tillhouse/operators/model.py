"""The star schema: customer history, product catalogue, dates, activities and sales facts.

Each builder takes the keyed histories of the validated tables (see
``history``) and works out every state as of the batch that produced it, so a
fact loaded at time t sees the order, customer version and product price that
were current at t -- the same answer a batch-by-batch merge would give, without
looping over batches.  Customer and product versions are carried forward in time
(see ``asof``), since a few keys have very many versions and rows.  An order has few
images and few items, so items meet their order in an equi-join with a
``[valid_from, valid_to)`` condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import day_name, is_weekend
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.history import (
    INSERT,
    KIND,
    LAST_CHANGED,
    NEXT_TIME,
    OLD,
    SINCE,
    TIME,
    history_changes,
    history_final,
    keyed_history,
    last_per_batch,
    open_end,
    within,
)
from tillhouse.operators.keys import assign_surrogate_keys

CUSTOMER_VALUES = ("name", "city", "signup_date")
FACT_VALUES = (
    "order_id",
    "customer_key",
    "product_key",
    "order_date",
    "order_item_id",
    "quantity",
    "total_amount",
    "record_type",
    "activity_id",
    "activity_time",
    "activity_type",
    "gross_amount",
)


def customer_versions(history: DataFrame, start_after: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """Type 2 versions of customers from the validated customers history.

    A new key opens a version, changed values close the current one and open
    another, a removal only closes it; identical re-sends do nothing.  One
    clock per batch: a version closes at exactly the time its successor opens,
    so ranges are ``[effective_from, effective_to)`` without gaps.  New
    versions are keyed in (``effective_from``, ``customer_id``) order after
    ``start_after``.  ``existing`` versions (from earlier runs) keep their
    keys; the current one of a customer with new events is closed at the
    first of them.
    """
    events = history.filter(F.col(KIND).isin("fresh", "changed", "removed"))
    w = Window.partitionBy("customer_id").orderBy(TIME)
    events = events.withColumn("_close", F.lead(TIME).over(w))
    opened = events.filter(F.col(KIND).isin("fresh", "changed")).select(
        "customer_id",
        *CUSTOMER_VALUES,
        F.col(TIME).alias("effective_from"),
        F.coalesce(F.col("_close"), open_end()).alias("effective_to"),
        F.col("_close").isNull().alias("is_current"),
    )
    keyed = assign_surrogate_keys(opened, ["effective_from", "customer_id"], "customer_key", start_after)
    cols = ["customer_key", "customer_id", *CUSTOMER_VALUES, "effective_from", "effective_to", "is_current"]
    keyed = keyed.select(*cols)
    if existing is None:
        return keyed
    first = events.groupBy("customer_id").agg(F.min(TIME).alias("_first"))
    closing = F.col("is_current") & F.col("_first").isNotNull()
    old = existing.join(first, "customer_id", "left").select(
        "customer_key",
        "customer_id",
        *CUSTOMER_VALUES,
        "effective_from",
        F.when(closing, F.col("_first")).otherwise(F.col("effective_to")).alias("effective_to"),
        (F.col("is_current") & ~F.coalesce(closing, F.lit(False))).alias("is_current"),
    )
    return old.select(*cols).unionByName(keyed)


def close_all_versions(dim_customers: DataFrame, at) -> DataFrame:
    """Close every current version at ``at`` and open none (the effect of emptying the source)."""
    cur = F.col("is_current")
    return dim_customers.withColumns(
        {
            "effective_to": F.when(cur, at).otherwise(F.col("effective_to")),
            "is_current": F.lit(False),
        }
    )


def product_runs(history: DataFrame, start_after: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """One surrogate key per presence of a product id: ``product_id, since, product_key``.

    A product removed and inserted again is a new row with a new key; keys
    are never reused.  Runs are keyed in (insert time, ``product_id``) order;
    ``existing`` runs keep theirs.
    """
    fresh = history.filter(F.col(KIND) == "fresh").select("product_id", F.col(TIME).alias(SINCE))
    keyed = assign_surrogate_keys(fresh, [SINCE, "product_id"], "product_key", start_after)
    return keyed if existing is None else existing.select("product_id", SINCE, "product_key").unionByName(keyed)


def product_intervals(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Price and key of each product over ``[valid_from, valid_to)``."""
    states = history.filter(F.col("_present")).select(
        "product_id", F.col(TIME).alias("valid_from"), F.col(NEXT_TIME).alias("valid_to"), "price", SINCE
    )
    return states.join(runs, ["product_id", SINCE]).drop(SINCE)


def dim_products(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Type 1 product dimension: the current catalogue, overwritten in place.

    ``created_at`` is the insert of the current presence, ``updated_at`` the
    last batch that changed its values (identical re-sends change nothing).
    """
    final = history_final(history).select(
        "product_id", "product_name", "category", "price", SINCE, LAST_CHANGED
    )
    return final.join(runs, ["product_id", SINCE]).select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        "price",
        F.col(SINCE).alias("created_at"),
        F.col(LAST_CHANGED).alias("updated_at"),
    )


def dim_date(order_changes: DataFrame, start_after: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for every order date written by an insert or update.

    Dates are never removed and gaps are not filled.  New dates are keyed in
    (first time seen, date) order after ``start_after``.
    """
    seen = (
        order_changes.filter((F.col("_action") == INSERT) & F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("full_date"))
        .agg(F.min(TIME).alias("_first_seen"))
    )
    if existing is not None:
        seen = seen.join(existing.select("full_date"), "full_date", "left_anti")
    keyed = assign_surrogate_keys(seen, ["_first_seen", "full_date"], "date_key", start_after)
    d = F.col("full_date")
    new_rows = keyed.select(
        "date_key",
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )
    return new_rows if existing is None else existing.unionByName(new_rows)


def activity_runs(history: DataFrame, start_after: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """One surrogate key per presence of an activity id, keyed in (insert time, id) order."""
    fresh = history.filter(F.col(KIND) == "fresh").select("activity_id", F.col(TIME).alias(SINCE))
    keyed = assign_surrogate_keys(fresh, [SINCE, "activity_id"], "activity_key", start_after)
    return keyed if existing is None else existing.select("activity_id", SINCE, "activity_key").unionByName(keyed)


def numbered_activities(history: DataFrame) -> DataFrame:
    """Final activities with their surrogate keys, those of ``activity_runs`` over a whole history.

    Every presence of an activity either lasts, and is a final row, or ended with a removal that
    knows its start.  So these rows are numbered as they are, and none has to look its key up.
    """
    lasts = F.col(NEXT_TIME).isNull() & F.col("_present")
    values = ("customer_id", "activity_type", "activity_time", LAST_CHANGED)
    presences = history.filter(lasts | (F.col(KIND) == "removed")).select(
        "activity_id",
        F.when(lasts, F.col(SINCE)).otherwise(F.col(OLD + SINCE)).alias(SINCE),
        *[F.when(lasts, F.col(v)).alias(v) for v in values],
        lasts.alias("_lasts"),
    )
    return assign_surrogate_keys(presences, [SINCE, "activity_id"], "activity_key").filter("_lasts").drop("_lasts")


def keyed_activities(history: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Final activities with the customer key current when each was last written.

    The key is looked up once, for the batch that last inserted or changed
    the activity, and never refreshed; unknown or later-loaded customers give
    NULL.  The trimmed ``customer_id`` is kept for reporting.
    """
    final = history_final(history).select(
        "activity_id", "customer_id", "activity_type", "activity_time", SINCE, LAST_CHANGED
    )
    return with_customer_keys(final.join(runs, ["activity_id", SINCE]), versions)


def with_customer_keys(activities: DataFrame, versions: DataFrame) -> DataFrame:
    """Activities with the key of the customer version current when each was last written."""
    return join_as_of(
        activities, versions, "customer_id", LAST_CHANGED, "customer_id", "effective_from", "effective_to", ["customer_key"]
    ).select("activity_key", "activity_id", "customer_key", "activity_type", "activity_time", "customer_id")


def dim_user_activity(keyed: DataFrame) -> DataFrame:
    """The activity dimension's published columns."""
    return keyed.select("activity_key", "activity_id", "customer_key", "activity_type", "activity_time")


def fact_events(
    item_changes: DataFrame,
    order_intervals: DataFrame,
    versions: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Fact writes and deletes caused by item changes, one winner per (fact key, batch).

    Each old image deletes its fact key and each new image writes one, but
    only when the item's order exists in the validated orders after that
    batch; otherwise the change is dropped and never retried.  The fact key is
    ``ORD-<order_id>-<order_item_id>``; the line carries the whole order's
    total, the customer's current version key and the product's key and
    price at that batch (NULL when unknown), and gross = quantity x price.
    Reports that need no customer or product columns leave ``versions`` or
    ``products`` out, which leaves those columns NULL.
    """
    o = order_intervals.select("order_id", "customer_id", "order_date", "total_amount", "valid_from", "valid_to")
    t = F.col(TIME)
    lines = (
        item_changes.select("order_item_id", "order_id", "product_id", "quantity", "_action", TIME)
        .join(o.withColumnRenamed("order_id", "_order"), (F.col("order_id") == F.col("_order"))
              & within(t, F.col("valid_from"), F.col("valid_to")))
        .drop("_order", "valid_from", "valid_to")
    )
    # Only new images are looked up: a delete needs no more than its key.
    written = F.col("_action") == INSERT
    customer_key = product_key = F.lit(None).cast("bigint")
    price = F.lit(None).cast("decimal(10,2)")
    if versions is not None:
        lines = join_as_of(
            lines, versions, "customer_id", TIME, "customer_id", "effective_from", "effective_to", ["customer_key"], written
        )
        customer_key = F.col("customer_key")
    if products is not None:
        lines = join_as_of(
            lines, products, "product_id", TIME, "product_id", "valid_from", "valid_to", ["product_key", "price"], written
        )
        product_key, price = F.col("product_key"), F.col("price")
    null = F.lit(None)
    events = lines.select(
        F.concat(F.lit("ORD-"), F.col("order_id"), F.lit("-"), F.col("order_item_id")).alias("fact_order_key"),
        TIME,
        "_action",
        written.cast("int").alias("_seq"),
        F.col("order_item_id").alias("_item"),
        "order_id",
        customer_key.alias("customer_key"),
        product_key.alias("product_key"),
        "order_date",
        "order_item_id",
        "quantity",
        "total_amount",
        F.lit("ORDER").alias("record_type"),
        null.cast("string").alias("activity_id"),
        null.cast("timestamp_ntz").alias("activity_time"),
        null.cast("string").alias("activity_type"),
        (F.col("quantity") * price).cast("decimal(10,2)").alias("gross_amount"),
    )
    # Within a batch the delete of an old image comes before the write of a new one.
    return last_per_batch(events, "fact_order_key", FACT_VALUES, order=("_seq", "_item"))


def fact_history(events: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """History of the sales fact; ``prior`` is the current fact table, if any."""
    if prior is not None:
        prior = prior.select(
            "fact_order_key",
            *FACT_VALUES,
            F.col("updated_at").alias(TIME),
            F.col("created_at").alias(SINCE),
            F.col("updated_at").alias(LAST_CHANGED),
        )
    return keyed_history(events, "fact_order_key", FACT_VALUES, prior)


def fact_sales(history: DataFrame) -> DataFrame:
    """The sales fact: ``created_at`` is the insert of the key, ``updated_at`` its last write."""
    return history_final(history).select(
        "fact_order_key",
        *FACT_VALUES,
        F.col(SINCE).alias("created_at"),
        F.col(TIME).alias("updated_at"),
    )


def fact_changes(history: DataFrame) -> DataFrame:
    """Net fact changes per batch; equal-value rewrites give nothing."""
    return history_changes(history, "fact_order_key", FACT_VALUES)


__all__ = [
    "CUSTOMER_VALUES",
    "FACT_VALUES",
    "customer_versions",
    "close_all_versions",
    "product_runs",
    "product_intervals",
    "dim_products",
    "dim_date",
    "activity_runs",
    "numbered_activities",
    "keyed_activities",
    "with_customer_keys",
    "dim_user_activity",
    "fact_events",
    "fact_history",
    "fact_sales",
    "fact_changes",
    "last_per_batch",
]
