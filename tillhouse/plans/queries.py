"""Named warehouse queries over a data folder holding the raw feeds.

Each function takes ``(spark, data_dir)``, reads the five raw feeds
``raw_<entity>.parquet`` (or ``landing_lines.parquet``) under ``data_dir``
and returns a DataFrame.  KPIs measure time against ``AS_OF``, the
reporting date, and comparisons of two points in time take the state before
``SNAPSHOT_CUTOFF`` and the final one.  Queries that write tables do so in a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import local_timestamp
from tillhouse.operators.changes import classify_changes, net_row_changes, snapshot_diff
from tillhouse.operators.history import history_as_of
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.kpis import count_by, in_report_order
from tillhouse.operators.validation import ENTITIES, cleanse_rows
from tillhouse.plans import analysis, erasure, loading, repair, reports
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import new_scratch_dir
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.tables import TableStore
from tillhouse.streaming.validation import ValidationStream

AS_OF = dt.date(2025, 4, 1)
SNAPSHOT_CUTOFF = dt.datetime(2024, 7, 1)
FORECAST_FROM = dt.date(2024, 10, 1)
# When the truncation demo empties the validated customers (after every batch).
TRUNCATE_AT = dt.datetime(2025, 4, 1)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(read_feeds(spark, data_dir), AS_OF)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_scratch_dir(spark, purpose))


# Validation and quarantine -------------------------------------------------

def validation_stream(spark, data_dir, entity):
    """Read one raw feed to its end as a checkpointed stream, into a new validated table and quarantine."""
    stream = ValidationStream(_store(spark, "validation"), entity)
    stream.start(f"{data_dir}/raw_{entity}.parquet").awaitTermination()
    return stream


def validated_customers(spark, data_dir):
    return validation_stream(spark, data_dir, "customers").validated()


def validated_products(spark, data_dir):
    return validation_stream(spark, data_dir, "products").validated()


def validated_orders(spark, data_dir):
    return validation_stream(spark, data_dir, "orders").validated()


def validated_order_items(spark, data_dir):
    return validation_stream(spark, data_dir, "order_items").validated()


def validated_user_activity(spark, data_dir):
    return validation_stream(spark, data_dir, "user_activity").validated()


def quarantine_customers(spark, data_dir):
    return validation_stream(spark, data_dir, "customers").quarantine()


def quarantine_products(spark, data_dir):
    return validation_stream(spark, data_dir, "products").quarantine()


def quarantine_orders(spark, data_dir):
    return validation_stream(spark, data_dir, "orders").quarantine()


def quarantine_order_items(spark, data_dir):
    return validation_stream(spark, data_dir, "order_items").quarantine()


def quarantine_user_activity(spark, data_dir):
    return validation_stream(spark, data_dir, "user_activity").quarantine()


# Change feeds -------------------------------------------------------------

def validated_customers_changes(spark, data_dir):
    return warehouse(spark, data_dir).changes("customers")


def validated_products_changes(spark, data_dir):
    return warehouse(spark, data_dir).changes("products")


def validated_orders_changes(spark, data_dir):
    return warehouse(spark, data_dir).changes("orders")


def validated_order_items_changes(spark, data_dir):
    return warehouse(spark, data_dir).changes("order_items")


def validated_user_activity_changes(spark, data_dir):
    return warehouse(spark, data_dir).changes("user_activity")


def classify_customer_changes(spark, data_dir):
    ch = classify_changes(warehouse(spark, data_dir).changes("customers"))
    return ch.select("customer_id", "_action", "_is_update", "changed_at", "change_type")


def snapshot_diff_customers(spark, data_dir):
    w = warehouse(spark, data_dir)
    values = ("name", "city", "signup_date")
    before = history_as_of(w.history("customers"), local_timestamp(SNAPSHOT_CUTOFF))
    return snapshot_diff(before, w.validated("customers"), "customer_id", values)


def latest_valid_order_image(spark, data_dir):
    """The last valid INSERT image per trimmed order id, ignoring removals."""
    w = warehouse(spark, data_dir)
    e = ENTITIES["orders"]
    valid = cleanse_rows(w.labelled("orders"), e).filter(F.col("_action") == "INSERT")
    latest = valid.groupBy(e.key).agg(
        F.max_by(
            F.struct(*[F.col(c) for c in e.value_columns], F.col("changed_at")),
            F.struct("changed_at", "file_name", "file_row"),
        ).alias("_w")
    )
    return latest.select(e.key, "_w.*")


def surrogate_key_assignment(spark, data_dir):
    """Keys 1..n for the final product ids in code-point order of the id text."""
    ids = warehouse(spark, data_dir).validated("products").select("product_id")
    return assign_surrogate_keys(ids, ["product_id"], "product_key", start_after=0)


def fact_sales_changes(spark, data_dir):
    ch = warehouse(spark, data_dir).fact_changes()
    return ch.select(
        "fact_order_key", "order_id", "order_item_id", "order_date", "quantity", "total_amount",
        "gross_amount", "_action", "_is_update", "changed_at",
    )


# Star schema ----------------------------------------------------------------

def dim_customers_history(spark, data_dir):
    return warehouse(spark, data_dir).dim_customers()


def dim_products_current(spark, data_dir):
    return warehouse(spark, data_dir).dim_products()


def dim_date_calendar(spark, data_dir):
    return warehouse(spark, data_dir).dim_date()


def dim_user_activity_keyed(spark, data_dir):
    return warehouse(spark, data_dir).dim_user_activity()


def fact_sales_lines(spark, data_dir):
    return warehouse(spark, data_dir).fact_sales()


# KPIs -------------------------------------------------------------------------

def kpi_table(spark, data_dir, name):
    """Overwrite one KPI table in a store; its rows in report order."""
    written = _store(spark, "kpis").write_and_read(warehouse(spark, data_dir).kpi(name), "analytics", name)
    return in_report_order(name, written)


def sales_performance_summary(spark, data_dir):
    return kpi_table(spark, data_dir, "sales_performance_summary")


def customer_lifetime_value(spark, data_dir):
    return kpi_table(spark, data_dir, "customer_lifetime_value")


def product_performance_analytics(spark, data_dir):
    return kpi_table(spark, data_dir, "product_performance_analytics")


def customer_activity_insights(spark, data_dir):
    return kpi_table(spark, data_dir, "customer_activity_insights")


def monthly_revenue_trends(spark, data_dir):
    return kpi_table(spark, data_dir, "monthly_revenue_trends")


def customer_tier_counts(spark, data_dir):
    return count_by(warehouse(spark, data_dir).customer_lifetime_value(), "customer_tier")


def engagement_status_counts(spark, data_dir):
    return count_by(warehouse(spark, data_dir).customer_activity_insights(), "engagement_status")


# Whole-warehouse jobs ----------------------------------------------------------


# Landing -----------------------------------------------------------------------

def _landing_lines(spark, data_dir, table="landing_lines"):
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def load_landing_files(spark, data_dir):
    """Load the landed files into a fresh store; the rows they left there."""
    return loading.load_landed_files(_store(spark, "landing"), _landing_lines(spark, data_dir))


def landed_files_to_warehouse(spark, data_dir):
    """Fact rows changed by loading the landed files after everything else."""
    store = _store(spark, "warehouse")
    return loading.process_landed_files(read_feeds(spark, data_dir), _landing_lines(spark, data_dir), store, AS_OF)


def landing_to_raw_reconciliation(spark, data_dir):
    lines = _landing_lines(spark, data_dir, "landing_archive")
    return analysis.landing_to_raw_reconciliation(lines, read_feeds(spark, data_dir))


# Parsing and quality reports ----------------------------------------------------

def parse_date_texts(spark, data_dir):
    return reports.parse_date_texts(read_feeds(spark, data_dir))


def parse_timestamp_texts(spark, data_dir):
    return reports.parse_timestamp_texts(read_feeds(spark, data_dir))


def parse_money_texts(spark, data_dir):
    return reports.parse_money_texts(read_feeds(spark, data_dir))


def parse_quantity_texts(spark, data_dir):
    return reports.parse_quantity_texts(read_feeds(spark, data_dir))


def title_case_texts(spark, data_dir):
    return reports.title_case_texts(read_feeds(spark, data_dir))


def validation_rule_counts(spark, data_dir):
    return reports.validation_rule_counts(warehouse(spark, data_dir))


def landing_file_audit(spark, data_dir):
    return reports.landing_file_audit(warehouse(spark, data_dir))


def raw_feed_repeats(spark, data_dir):
    return reports.raw_feed_repeats(read_feeds(spark, data_dir))


def orphan_order_items(spark, data_dir):
    return reports.orphan_order_items(warehouse(spark, data_dir))


def facts_with_unknown_keys(spark, data_dir):
    return reports.facts_with_unknown_keys(warehouse(spark, data_dir))


def unsold_products(spark, data_dir):
    return reports.unsold_products(warehouse(spark, data_dir))


def order_revenue_repetition(spark, data_dir):
    return reports.order_revenue_repetition(warehouse(spark, data_dir))


def activities_without_customer(spark, data_dir):
    return reports.activities_without_customer(warehouse(spark, data_dir))


def late_arriving_orders(spark, data_dir):
    return reports.late_arriving_orders(warehouse(spark, data_dir))


def product_price_history(spark, data_dir):
    return reports.product_price_history(warehouse(spark, data_dir))


def customer_version_changes(spark, data_dir):
    return reports.customer_version_changes(warehouse(spark, data_dir))


# Analyses -----------------------------------------------------------------------

def customer_cohort_retention(spark, data_dir):
    return analysis.customer_cohort_retention(warehouse(spark, data_dir))


def customer_visit_sessions(spark, data_dir):
    return analysis.customer_visit_sessions(warehouse(spark, data_dir))


def products_bought_together(spark, data_dir):
    return analysis.products_bought_together(warehouse(spark, data_dir))


def quarantine_resolution(spark, data_dir):
    return analysis.quarantine_resolution(warehouse(spark, data_dir))


def month_end_restatement(spark, data_dir):
    return analysis.month_end_restatement(warehouse(spark, data_dir))


# Corrections ----------------------------------------------------------------------

def landing_gap_backfill(spark, data_dir):
    """Fact rows changed by loading the archived lines that never reached the raw tables."""
    archive = _landing_lines(spark, data_dir, "landing_archive")
    return repair.backfill_landing_gaps(read_feeds(spark, data_dir), archive, _store(spark, "warehouse"), AS_OF)


def quarantine_repair_replay(spark, data_dir):
    """Validated records that change when rejected rows with readable texts are repaired."""
    return repair.replay_repaired_rows(warehouse(spark, data_dir), _store(spark, "repair"))
