"""Data-quality and reconciliation reports over the raw feeds and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import parse_date, parse_money, parse_quantity, parse_timestamp, title_case, trim_spaces
from tillhouse.operators.validation import STATUS, VALID
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import FEEDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _distinct_texts(frames: list[DataFrame]) -> DataFrame:
    return _union([f.select(F.col(f.columns[0]).alias("raw_value")) for f in frames]).filter(
        F.col("raw_value").isNotNull()
    ).distinct()


def parse_date_texts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw signup and order date text with its parsed date."""
    texts = _distinct_texts([feeds["customers"].select("signup_date"), feeds["orders"].select("order_date")])
    return texts.select("raw_value", parse_date("raw_value").alias("parsed"))


def parse_timestamp_texts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw activity time text with its parsed timestamp."""
    texts = _distinct_texts([feeds["user_activity"].select("activity_time")])
    return texts.select("raw_value", parse_timestamp("raw_value").alias("parsed"))


def parse_money_texts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw price and order amount text with its parsed two-place decimal."""
    texts = _distinct_texts([feeds["products"].select("price"), feeds["orders"].select("total_amount")])
    return texts.select("raw_value", parse_money("raw_value").alias("parsed"))


def parse_quantity_texts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw quantity text with its parsed whole number."""
    texts = _distinct_texts([feeds["order_items"].select("quantity")])
    return texts.select("raw_value", parse_quantity("raw_value").alias("parsed"))


def title_case_texts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw customer name, city and product category, cleansed."""
    texts = _distinct_texts(
        [
            feeds["customers"].select("name"),
            feeds["customers"].select("city"),
            feeds["products"].select("category"),
        ]
    )
    return texts.select("raw_value", title_case(trim_spaces("raw_value")).alias("cleaned"))


def validation_rule_counts(w: Warehouse) -> DataFrame:
    """INSERT rows per entity and validation outcome (VALID or the first failing rule)."""
    frames = [
        w.labelled(e)
        .filter(F.col("_action") == "INSERT")
        .groupBy(F.lit(e).alias("entity"), F.col(STATUS).alias("record_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        for e in FEEDS
    ]
    return _union(frames)


def landing_file_audit(w: Warehouse) -> DataFrame:
    """Per landed file: lines loaded, valid, rejected, later removed and distinct lines."""
    frames = []
    for e in FEEDS:
        lab = w.labelled(e)
        ins = F.col("_action") == "INSERT"
        frames.append(
            lab.groupBy("file_name")
            .agg(
                F.min(F.when(ins, F.col("changed_at"))).alias("changed_at"),
                F.count_if(ins).alias("loaded_rows"),
                F.count_if(ins & (F.col(STATUS) == VALID)).alias("valid_rows"),
                F.count_if(ins & (F.col(STATUS) != VALID)).alias("rejected_rows"),
                F.count_if(F.col("_action") == "DELETE").alias("removed_rows"),
                F.count_distinct(F.when(ins, F.col("file_row"))).alias("distinct_lines"),
            )
            .select("file_name", F.lit(e).alias("entity"), "changed_at", "loaded_rows", "valid_rows",
                    "rejected_rows", "removed_rows", "distinct_lines")
        )
    return _union(frames)


def raw_feed_repeats(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered more than once (all columns equal, NULLs equal) per feed."""
    frames = []
    for e in FEEDS:
        f = feeds[e]
        frames.append(
            f.groupBy(*f.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(e).alias("entity"), "file_name", "file_row", "_action", "copies")
        )
    return _union(frames)


def orphan_order_items(w: Warehouse) -> DataFrame:
    """Valid items without a fact row, with why: the order never came, or came later."""
    items = w.validated("order_items").withColumn(
        "fact_order_key", F.concat(F.lit("ORD-"), F.col("order_id"), F.lit("-"), F.col("order_item_id"))
    )
    missing = items.join(w.fact_sales(lookups=()).select("fact_order_key"), "fact_order_key", "left_anti")
    orders = w.validated("orders").select("order_id", F.lit(True).alias("_has_order"))
    return missing.join(orders, "order_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.when(F.col("_has_order"), F.lit("ORDER LATER")).otherwise(F.lit("NO ORDER")).alias("reason"),
    )


def facts_with_unknown_keys(w: Warehouse) -> DataFrame:
    """Fact rows whose customer, product or both were unknown at load."""
    ck, pk = F.col("customer_key").isNull(), F.col("product_key").isNull()
    missing = F.when(ck & pk, F.lit("BOTH")).when(ck, F.lit("CUSTOMER")).when(pk, F.lit("PRODUCT"))
    f = w.fact_sales().withColumn("missing", missing).filter(F.col("missing").isNotNull())
    return f.groupBy("missing").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount_sum"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def unsold_products(w: Warehouse) -> DataFrame:
    """Catalogue products with no ORDER fact under their current key."""
    sold = w.fact_sales(lookups=("products",)).filter(F.col("record_type") == "ORDER").select("product_key").distinct()
    return (
        w.dim_products()
        .join(sold, "product_key", "left_anti")
        .select("product_id", "product_name", "category", "price")
    )


def order_revenue_repetition(w: Warehouse) -> DataFrame:
    """How often each order's total is counted in revenue (once per item line)."""
    f = w.fact_sales(lookups=("products",)).filter(F.col("record_type") == "ORDER")
    return f.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.max("total_amount").alias("order_total"),
        F.sum("total_amount").cast("decimal(20,2)").alias("counted_revenue"),
        F.sum("gross_amount").cast("decimal(20,2)").alias("gross_sum"),
    )


def activities_without_customer(w: Warehouse) -> DataFrame:
    """Activities keyed to no customer version at load, per activity type."""
    a = w.keyed_activities().filter(F.col("customer_key").isNull())
    return a.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("customer_id").alias("customers"),
    )


def late_arriving_orders(w: Warehouse, min_days: int = 30) -> DataFrame:
    """Validated orders first loaded ``min_days`` or more after their order date.

    Late orders land in months whose KPIs were already published, so this
    lists what a month-end reconciliation has to restate.
    """
    o = w.validated("orders")
    lag = F.datediff(F.to_date("load_timestamp"), F.col("order_date"))
    return o.select("order_id", "customer_id", "order_date", "total_amount", "load_timestamp", lag.alias("lag_days")).filter(
        F.col("lag_days") >= min_days
    )


def product_price_history(w: Warehouse) -> DataFrame:
    """Every validated price change: old and new price per product and batch.

    The type 1 product dimension overwrites prices in place, so the change
    feed is the only record of earlier prices.
    """
    ch = w.changes("products").filter(F.col("_is_update"))
    old = ch.filter(F.col("_action") == "DELETE").select("product_id", "changed_at", F.col("price").alias("old_price"))
    new = ch.filter(F.col("_action") == "INSERT").select("product_id", "changed_at", F.col("price").alias("new_price"))
    return old.join(new, ["product_id", "changed_at"]).filter(~F.col("old_price").eqNullSafe(F.col("new_price")))


def customer_version_changes(w: Warehouse) -> DataFrame:
    """Per customer: versions opened and how often each attribute changed between versions."""
    v = w.dim_customers()
    by_time = Window.partitionBy("customer_id").orderBy("effective_from")

    def changed(c: str):
        prev = F.lag(c).over(by_time)
        return F.when(prev.isNotNull() | F.lag("effective_from").over(by_time).isNotNull(), ~F.col(c).eqNullSafe(prev))

    flagged = v.select(
        "customer_id",
        "is_current",
        changed("name").alias("_name"),
        changed("city").alias("_city"),
        changed("signup_date").alias("_signup"),
    )
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("_name")).alias("name_changes"),
        F.count_if(F.col("_city")).alias("city_changes"),
        F.count_if(F.col("_signup")).alias("signup_date_changes"),
        F.bool_or("is_current").alias("is_current"),
    )
