"""The five KPI tables and the two segmentations.

Facts are aggregated by surrogate key first and only then joined to the
dimension, so the wide dimension columns never enter a shuffle of fact rows
and hot keys are reduced map-side.  Ratios are computed from exact decimal
sums (never ``avg``, whose result keeps six decimals) and rounded half away
from zero.

Revenue note: every fact line carries its whole order's total, so revenue
counts an order once per item line and "average order value" is weighted by
line count.  Tiers depend on this, so it is kept on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import days_between, month_boundaries_between, round_half_away
from tillhouse.operators.keys import rank_desc

MONEY = "decimal(20,2)"

# Spend tiers: (tier, minimum spend, minimum distinct orders), tried in order.
TIER_THRESHOLDS = (("PLATINUM", 150000, 3), ("GOLD", 80000, 2), ("SILVER", 30000, 0))
# Engagement by days since the last activity: (status, at most this many days).
ENGAGEMENT_THRESHOLDS = (("HIGHLY ACTIVE", 30), ("ACTIVE", 90), ("AT RISK", 180))
# Report order of each KPI table: (column, descending); descending measures put NULLs first.
# The id comes last so that equal measures, such as those of all unsold products, sort in many tasks.
REPORT_ORDER = {
    "sales_performance_summary": (("year", False), ("month", False)),
    "monthly_revenue_trends": (("year", False), ("month", False)),
    "customer_lifetime_value": (("total_spend", True), ("customer_key", False)),
    "product_performance_analytics": (("total_gross_revenue", True), ("product_key", False)),
    "customer_activity_insights": (("total_activities", True), ("customer_key", False)),
}


def in_report_order(name: str, df: DataFrame) -> DataFrame:
    """Sort a KPI table into its report order (a range-partitioned, distributed sort)."""
    cols = [F.col(c).desc_nulls_first() if desc else F.col(c).asc() for c, desc in REPORT_ORDER[name]]
    return df.orderBy(*cols)


def order_facts(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales."""
    return fact.filter(F.col("record_type") == "ORDER")


def _reporting_date(as_of: dt.date | None) -> Column:
    """The date that ages are measured against: the current one unless another is given."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _hundred() -> Column:
    """100 as a narrow decimal, which keeps percent ratios at a high scale before rounding."""
    return F.lit(100).cast("decimal(3,0)")


def _ratio(numer: Column, denom: Column) -> Column:
    """numer / denom rounded to cents; NULL when denom is 0 or NULL."""
    d = denom.cast("decimal(20,0)")
    return round_half_away(F.when(d != 0, numer.cast(MONEY) / d), 2, MONEY)


def customer_tier(spend: Column, orders: Column, thresholds=TIER_THRESHOLDS) -> Column:
    """Segment a customer by spend and distinct order count; BRONZE otherwise."""
    chain = None
    for tier, min_spend, min_orders in thresholds:
        cond = (spend >= min_spend) & (orders >= min_orders)
        chain = F.when(cond, F.lit(tier)) if chain is None else chain.when(cond, F.lit(tier))
    return F.coalesce(chain, F.lit("BRONZE"))


def engagement_status(days: Column, thresholds=ENGAGEMENT_THRESHOLDS) -> Column:
    """Segment by days since the last activity (future activity counts as 0 or fewer)."""
    chain = None
    for status, max_days in thresholds:
        cond = days <= max_days
        chain = F.when(cond, F.lit(status)) if chain is None else chain.when(cond, F.lit(status))
    return chain.otherwise(F.lit("INACTIVE"))


def monthly_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """The monthly aggregate shared by the sales summary and the revenue trend.

    Facts join the date dimension on the order date (facts without a date
    row drop); one row per (year, month, quarter) with sales.  Distinct
    customer keys count each customer version separately; NULL keys count as
    facts but not as customers.
    """
    f = order_facts(fact).select("order_id", "customer_key", "order_date", "quantity", "total_amount", "gross_amount")
    d = dates.select(F.col("full_date").alias("order_date"), "year", "month", "quarter")
    j = f.join(d, "order_date")
    agg = j.groupBy("year", "month", "quarter").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("total_amount").alias("_revenue"),
        F.sum("gross_amount").alias("_gross"),
        F.count("total_amount").alias("_amount_rows"),
    )
    return agg


def sales_performance_summary(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly orders, customers, units, revenue, gross and averages."""
    m = monthly_sales(fact, dates)
    return m.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("quarter").cast("int").alias("quarter"),
        "total_orders",
        "unique_customers",
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        round_half_away(F.col("_revenue"), 2, MONEY).alias("total_revenue"),
        round_half_away(F.col("_gross"), 2, MONEY).alias("total_gross_amount"),
        _ratio(F.col("_revenue"), F.col("_amount_rows")).alias("avg_order_value"),
        _ratio(F.col("_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
    )


def monthly_revenue_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly revenue with previous month, growth, 3-row rolling average and year to date.

    "Previous" and "three months" are rows: months without sales are skipped,
    not filled.  The windows run over one row per month, a set bounded by the
    calendar, so the unpartitioned ordering is safe.
    """
    m = monthly_sales(fact, dates).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("quarter").cast("int").alias("quarter"),
        "total_orders",
        "unique_customers",
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        round_half_away(F.col("_revenue"), 2, MONEY).alias("total_revenue"),
        round_half_away(F.col("_gross"), 2, MONEY).alias("total_gross_revenue"),
    )
    by_month = Window.orderBy("year", "month")
    last3 = by_month.rowsBetween(-2, Window.currentRow)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev = F.col("total_revenue")
    prev = F.lag(rev).over(by_month)
    m = m.withColumns(
        {
            "prev_month_revenue": prev.cast(MONEY),
            "_roll_sum": F.sum(rev).over(last3),
            "_roll_n": F.count(rev).over(last3),
            "ytd_revenue": F.sum(rev).over(ytd).cast(MONEY),
        }
    )
    p = F.col("prev_month_revenue")
    growth = F.when(p != 0, (rev - p) * _hundred() / p)
    return m.select(
        "year",
        "month",
        "quarter",
        "total_orders",
        "unique_customers",
        "total_units_sold",
        "total_revenue",
        "total_gross_revenue",
        "prev_month_revenue",
        round_half_away(growth, 2, MONEY).alias("revenue_growth_pct"),
        _ratio(F.col("_roll_sum"), F.col("_roll_n")).alias("rolling_3m_avg_revenue"),
        "ytd_revenue",
    )


def _facts_by(fact: DataFrame, key: str) -> DataFrame:
    f = order_facts(fact)
    return f.groupBy(key).agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_revenue"),
        F.sum("gross_amount").alias("_gross"),
        F.count("total_amount").alias("_amount_rows"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.count_distinct("customer_key").alias("_buyers"),
    )


def customer_lifetime_value(dim_customers: DataFrame, fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Spend, orders, lifetime and tier for every current customer version.

    Only facts carrying the current version's key count, so a customer's
    earlier sales drop out after an attribute change.  Customers without
    sales appear with 0 orders, NULL sums and tier BRONZE.
    """
    today = _reporting_date(as_of)
    cur = dim_customers.filter(F.col("is_current")).select("customer_key", "customer_id", "name", "city", "signup_date")
    agg = _facts_by(fact.filter(F.col("customer_key").isNotNull()), "customer_key")
    j = cur.join(agg, "customer_key", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    spend = round_half_away(F.col("_revenue"), 2, MONEY)
    months = month_boundaries_between(F.col("_first"), F.col("_last")) + 1
    return j.select(
        "customer_key",
        "customer_id",
        "name",
        "city",
        "signup_date",
        days_between(F.col("signup_date"), today).alias("days_since_signup"),
        orders.alias("total_orders"),
        F.col("_units").cast("bigint").alias("total_items_purchased"),
        spend.alias("total_spend"),
        round_half_away(F.col("_gross"), 2, MONEY).alias("total_gross_amount"),
        _ratio(F.col("_revenue"), F.col("_amount_rows")).alias("avg_order_value"),
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
        days_between(F.col("_first"), F.col("_last")).alias("customer_lifetime_days"),
        _ratio(F.col("_revenue"), months).alias("avg_monthly_spend"),
        customer_tier(spend, orders).alias("customer_tier"),
    )


def product_performance_analytics(dim_products: DataFrame, fact: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Sales, overall and in-category revenue ranks, and revenue share per product.

    Ranks order the unrounded gross sum descending; with ``nulls_first``
    (the default) unsold products share rank 1.  The share divides by the
    gross total of all products, taken as a scalar subquery.
    """
    agg = _facts_by(fact.filter(F.col("product_key").isNotNull()), "product_key")
    j = dim_products.select("product_key", "product_id", "product_name", "category", "price").join(
        agg, "product_key", "left"
    )
    ranked = rank_desc(j, "_gross", "revenue_rank", nulls_first=nulls_first)
    ranked = rank_desc(ranked, "_gross", "category_revenue_rank", group=["category"], nulls_first=nulls_first)
    # The ranked rows are read back from the checkpoint, so the total does not recompute the join.
    total = ranked.agg(F.sum("_gross").alias("_total")).scalar()
    share = F.when(total != 0, F.col("_gross") * _hundred() / total)
    return ranked.select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        F.col("price").alias("unit_price"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("bigint").alias("unique_buyers"),
        F.col("_units").cast("bigint").alias("total_units_sold"),
        round_half_away(F.col("_gross"), 2, MONEY).alias("total_gross_revenue"),
        round_half_away(F.col("_revenue"), 2, MONEY).alias("total_order_revenue"),
        _ratio(F.col("_units"), F.col("_rows")).alias("avg_quantity_per_order"),
        "revenue_rank",
        "category_revenue_rank",
        round_half_away(share, 2, MONEY).alias("revenue_contribution_pct"),
    )


def customer_activity_insights(dim_customers: DataFrame, activities: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Activity counts, recency, conversion and engagement per current customer with activity."""
    today = _reporting_date(as_of)
    t = F.col("activity_type")
    agg = (
        activities.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("total_activities"),
            F.count_if(t == "purchase").alias("purchase_count"),
            F.count_if(t == "view").alias("view_count"),
            F.count_if(t == "login").alias("login_count"),
            F.count_if(t == "logout").alias("logout_count"),
            F.min("activity_time").alias("first_activity_time"),
            F.max("activity_time").alias("last_activity_time"),
        )
    )
    cur = dim_customers.filter(F.col("is_current")).select("customer_key", "customer_id", "name", "city")
    j = cur.join(agg, "customer_key")
    days = days_between(F.col("last_activity_time"), today)
    # purchases / total x 100 to two places, half away from zero, in exact integers.
    rate = F.expr("(20000 * purchase_count + total_activities) div (2 * total_activities)") / F.lit(100.0)
    return j.select(
        "customer_key",
        "customer_id",
        "name",
        "city",
        "total_activities",
        "purchase_count",
        "view_count",
        "login_count",
        "logout_count",
        "first_activity_time",
        "last_activity_time",
        days.alias("days_since_last_activity"),
        rate.cast("double").alias("purchase_conversion_rate"),
        engagement_status(days).alias("engagement_status"),
    )


def count_by(df: DataFrame, column: str, name: str = "customers") -> DataFrame:
    """Rows per value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
