"""Analyses over the validated tables and the sales fact: cohorts, visits, baskets, restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import month_boundaries_between, round_half_away
from tillhouse.functions.parsing import trim_spaces
from tillhouse.operators.history import LAST_CHANGED, NEXT_TIME, TIME, history_final, within
from tillhouse.operators.model import FACT_VALUES
from tillhouse.operators.validation import ENTITIES, STATUS, VALID
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import is_loadable

MONEY = "decimal(20,2)"


def customer_cohort_retention(w: Warehouse) -> DataFrame:
    """Per month of first order and months since: customers who ordered, their share and order value.

    Orders are summed per customer and month first, so what the window sees of
    one customer is bounded by the calendar, however many orders it placed.
    """
    months = (
        w.validated("orders")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
        .agg(F.sum("total_amount").alias("_value"))
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", month_boundaries_between(F.col("cohort_month"), F.col("_month")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_value").cast(MONEY).alias("order_value"))
    )
    # Every customer of a cohort orders in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    share = F.col("active_customers").cast("decimal(18,0)") * 100 / F.col("cohort_customers").cast("decimal(18,0)")
    return active.withColumn("cohort_customers", size).select(
        "cohort_month",
        F.col("months_later").cast("int").alias("months_later"),
        "cohort_customers",
        "active_customers",
        round_half_away(share, 2, "decimal(5,2)").alias("retention_pct"),
        "order_value",
    )


def customer_visit_sessions(w: Warehouse, gap_minutes: int = 30) -> DataFrame:
    """Visits per customer: runs of activities with no pause longer than ``gap_minutes``.

    Activities in the same clock slot of ``gap_minutes`` always share a visit.
    They are combined before the shuffle, so even a customer with a large
    share of all activities brings at most one row per slot to the window.
    """
    t = F.col("activity_type")
    counts = {
        "activities": F.count(F.lit(1)),
        "view_count": F.count_if(t == "view"),
        "cart_count": F.count_if(t == "add_to_cart"),
        "purchase_count": F.count_if(t == "purchase"),
    }
    slots = (
        w.validated("user_activity")
        .groupBy("customer_id", F.window("activity_time", f"{gap_minutes} minutes").alias("_slot"))
        .agg(
            F.min("activity_time").alias("_start"),
            F.max("activity_time").alias("_end"),
            F.min(F.when(t == "purchase", F.col("activity_time"))).alias("_purchase"),
            *[c.alias(name) for name, c in counts.items()],
        )
    )
    by_time = Window.partitionBy("customer_id").orderBy("_start")
    pause = F.col("_start") > F.lag("_end").over(by_time) + F.expr(f"INTERVAL '{gap_minutes}' MINUTE")
    return (
        slots.withColumn("_opens", F.coalesce(pause, F.lit(False)).cast("int"))
        .withColumn("_visit", F.sum("_opens").over(by_time))
        .groupBy("customer_id", "_visit")
        .agg(
            F.min("_start").alias("visit_start"),
            F.max("_end").alias("visit_end"),
            *[F.sum(name).alias(name) for name in counts],
            F.min("_purchase").alias("first_purchase_time"),
        )
        .drop("_visit")
    )


def products_bought_together(w: Warehouse) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance (lift)."""
    baskets = w.validated("order_items").select("order_id", "product_id").distinct()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
    )
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    both, n_a, n_b = (F.col(c).cast("double") for c in ("baskets_both", "baskets_a", "baskets_b"))
    return (
        pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("_n").alias("baskets_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("_n").alias("baskets_b")), "product_b")
        .select(
            "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", (both * total / (n_a * n_b)).alias("lift")
        )
    )


def quarantine_resolution(w: Warehouse) -> DataFrame:
    """Per rejected record: how often and why it was rejected, and when a valid version followed."""
    frames = [_resolution_of(w, e) for e in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _resolution_of(w: Warehouse, entity: str) -> DataFrame:
    key = trim_spaces(ENTITIES[entity].key)
    rows = w.labelled(entity).select(
        F.when(key != "", key).alias("record_id"),
        F.struct(TIME, "file_name", "file_row").alias("_at"),
        "_action",
        STATUS,
    )
    valid = rows.filter(F.col(STATUS) == VALID)
    rejects = (
        rows.filter((F.col("_action") == "INSERT") & (F.col(STATUS) != VALID))
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.max(F.struct("_at", STATUS)).alias("_last"))
    )
    # A valid version may come many times: only the first after the last reject and the last of all count.
    later = (F.col("_action") == "INSERT") & (F.col("_at") > F.col("_last._at"))
    follow = (
        valid.join(rejects.select("record_id", "_last"), "record_id")
        .groupBy("record_id")
        .agg(
            F.min(F.when(later, F.col("_at"))).alias("_resolved"),
            F.max(F.struct("_at", "_action")).alias("_final"),
        )
    )
    return rejects.join(follow, "record_id", "left").select(
        F.lit(entity).alias("entity"),
        "record_id",
        "rejected_rows",
        F.col(f"_last._at.{TIME}").alias("last_rejected_at"),
        F.col(f"_last.{STATUS}").alias("last_error"),
        F.col(f"_resolved.{TIME}").alias("resolved_at"),
        F.coalesce(F.col("_final._action") == "INSERT", F.lit(False)).alias("present"),
    )


def month_end_restatement(w: Warehouse) -> DataFrame:
    """Revenue and orders per month as known when the month closed, against their final values.

    Both states are read from the fact's history in one pass.  A line counts
    in the month of its order date in either state.
    """
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    nxt = F.col(NEXT_TIME)
    states = w.fact_history(lookups=()).filter("_present").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "order_id",
        "total_amount",
        ((F.col(TIME) < close) & (nxt.isNull() | (nxt >= close))).alias("_closed"),
        nxt.isNull().alias("_final"),
    ).filter(F.col("_closed") | F.col("_final"))

    def revenue(state: str) -> Column:
        return F.sum(F.when(F.col(state), F.col("total_amount")))

    orders = states.groupBy("year", "month", "order_id").agg(
        revenue("_closed").alias("_at_close"),
        revenue("_final").alias("_at_end"),
        F.bool_or("_closed").alias("_closed"),
        F.bool_or("_final").alias("_final"),
    )
    zero = F.lit(0).cast(MONEY)
    months = orders.groupBy("year", "month").agg(
        F.coalesce(F.sum("_at_close").cast(MONEY), zero).alias("revenue_at_close"),
        F.coalesce(F.sum("_at_end").cast(MONEY), zero).alias("final_revenue"),
        F.count_if("_closed").alias("orders_at_close"),
        F.count_if("_final").alias("final_orders"),
    )
    change = F.col("final_revenue") - F.col("revenue_at_close")
    return months.withColumn("restated_amount", change.cast(MONEY))


def landing_to_raw_reconciliation(lines: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per landed file: its loadable lines, how many reached the raw feeds, and a status.

    Line ``n`` of a file is row ``n - 1`` of its feed.  Lines and feed rows are
    counted together per file and row, so no join is needed.
    """
    marks = lines.select(
        "file_name",
        (F.col("line_no") - 1).cast("bigint").alias("_row"),
        F.lit(1).alias("_line"),
        (F.col("line_no") > 1).cast("int").alias("_data"),
        is_loadable().cast("int").alias("_loadable"),
        F.lit(0).alias("_loads"),
    )
    for feed in feeds.values():
        zero = F.lit(0)
        marks = marks.unionByName(
            feed.filter(F.col("_action") == "INSERT").select(
                "file_name",
                F.col("file_row").cast("bigint").alias("_row"),
                zero.alias("_line"),
                zero.alias("_data"),
                zero.alias("_loadable"),
                F.lit(1).alias("_loads"),
            )
        )
    rows = marks.groupBy("file_name", "_row").agg(
        F.max("_line").alias("_line"),
        F.max("_data").alias("_data"),
        (F.max("_loadable") == 1).alias("_loadable"),
        F.sum("_loads").alias("_loads"),
    )
    ok, loads = F.col("_loadable"), F.col("_loads")
    files = rows.groupBy("file_name").agg(
        F.max("_line").alias("_landed"),
        F.sum("_data").alias("data_lines"),
        F.count_if(ok).alias("loadable_lines"),
        F.count_if(ok & (loads > 0)).alias("loaded_lines"),
        F.count_if(ok & (loads > 1)).alias("repeated_lines"),
        F.coalesce(F.sum(F.when(~ok, loads)), F.lit(0)).alias("stray_rows"),
    )
    status = (
        F.when(F.col("loadable_lines") == 0, "NOTHING TO LOAD")
        .when(F.col("loaded_lines") == 0, "NOT LOADED")
        .when(F.col("loaded_lines") < F.col("loadable_lines"), "INCOMPLETE")
        .when(F.col("repeated_lines") == F.col("loadable_lines"), "LOADED TWICE")
        .otherwise("LOADED")
    )
    return files.filter(F.col("_landed") == 1).drop("_landed").withColumn("status", status)


def _or_next(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Stretch each validity range back to the end of the one before it.

    A lookup at a time without a valid version then finds the next one.
    """
    before = F.lag(end).over(Window.partitionBy(key).orderBy(start))
    return ranges.withColumn("_from", F.coalesce(before, F.lit("0001-01-01").cast("timestamp_ntz")))


def backfilled_facts(w: Warehouse) -> DataFrame:
    """The sales fact as if no order, customer or product had come late.

    One row per final item whose order exists, with the order's final values.
    Customer version and price are those valid when the item last changed, or
    else the first that came later.  ``difference`` compares each row with the
    incrementally loaded fact: ADDED, CHANGED or SAME.
    """
    items = history_final(w.history("order_items")).select(
        "order_item_id", "order_id", "product_id", "quantity", F.col(LAST_CHANGED).alias("_t")
    )
    orders = w.validated("orders").select("order_id", "customer_id", "order_date", "total_amount")
    versions = _or_next(w.dim_customers(), "customer_id", "effective_from", "effective_to").select(
        F.col("customer_id").alias("_c"),
        F.col("customer_key"),
        F.col("effective_from").alias("customer_from"),
        F.col("_from").alias("_c_from"),
        F.col("effective_to").alias("_c_to"),
    )
    prices = _or_next(w.product_intervals(), "product_id", "valid_from", "valid_to").select(
        F.col("product_id").alias("_p"),
        "product_key",
        F.col("price").alias("unit_price"),
        F.col("_from").alias("_p_from"),
        F.col("valid_to").alias("_p_to"),
    )
    t = F.col("_t")
    rows = (
        items.join(orders, "order_id")
        .join(versions, (F.col("customer_id") == F.col("_c")) & within(t, F.col("_c_from"), F.col("_c_to")), "left")
        .join(prices, (F.col("product_id") == F.col("_p")) & within(t, F.col("_p_from"), F.col("_p_to")), "left")
        .withColumn("gross_amount", (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)"))
        .withColumn("fact_order_key", F.concat(F.lit("ORD-"), "order_id", F.lit("-"), "order_item_id"))
    )
    compared = ("order_date", "quantity", "total_amount", "gross_amount", "customer_key")
    loaded = w.fact_sales().select(
        "fact_order_key", F.struct(*compared).alias("_loaded"), F.col("created_at").alias("_created")
    )
    same = F.struct(*compared) == F.col("_loaded")
    return rows.join(loaded, "fact_order_key", "left").select(
        "fact_order_key",
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "customer_key",
        "customer_from",
        "product_key",
        "order_date",
        "quantity",
        "total_amount",
        "unit_price",
        "gross_amount",
        F.when(F.col("_loaded").isNull(), "ADDED").when(same, "SAME").otherwise("CHANGED").alias("difference"),
        F.coalesce("_created", "_t").alias("created_at"),
        F.col("_t").alias("updated_at"),
    )


def as_fact_table(backfilled: DataFrame) -> DataFrame:
    """Backfilled rows in the columns of the sales fact."""
    unused = {"activity_id": "string", "activity_time": "timestamp_ntz", "activity_type": "string"}
    rows = backfilled.withColumns(
        {"record_type": F.lit("ORDER"), **{c: F.lit(None).cast(t) for c, t in unused.items()}}
    )
    return rows.select("fact_order_key", *FACT_VALUES, "created_at", "updated_at")
