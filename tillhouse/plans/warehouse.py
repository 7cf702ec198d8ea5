"""The whole warehouse computed from the five raw feeds in one batch plan.

``Warehouse`` builds every table lazily and at most once: validation and
quarantine, the validated tables and their change feeds, the four
dimensions, the sales fact and its change feed, and the five KPI tables.
Batch times are the feeds' ``changed_at`` values; at each time validation
comes first, then customers, products, dates, activities and the fact, which
the as-of joins in ``model`` reproduce without looping over batches.

``materialize`` decides how shared intermediate results are kept: by default
they stay lazy (one plan per requested table); a batch run passes a function
that writes each one to the table store and reads it back, which cuts the
lineage and lets a lost executor recompute from the written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import is_blank
from tillhouse.operators import kpis, model
from tillhouse.operators.history import (
    SINCE,
    collapse_copies,
    history_changes,
    history_final,
    history_intervals,
    keyed_history,
    last_per_batch,
)
from tillhouse.operators.validation import ENTITIES, cleanse_rows, label_rows, quarantine_rows

Materializer = Callable[[str, DataFrame], DataFrame]

KPI_TABLES = (
    "sales_performance_summary",
    "customer_lifetime_value",
    "product_performance_analytics",
    "customer_activity_insights",
    "monthly_revenue_trends",
)

# Dimensions whose keys the sales fact looks up.
FACT_LOOKUPS = ("customers", "products")


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


class Warehouse:
    """Every warehouse table, derived on demand from raw feeds."""

    def __init__(
        self,
        feeds: dict[str, DataFrame],
        as_of: dt.date | None = None,
        materialize: Materializer = _lazy,
    ) -> None:
        self.feeds = feeds
        self.as_of = as_of
        self._materialize = materialize
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build: Callable[[], DataFrame], keep: bool = False) -> DataFrame:
        if name not in self._memo:
            df = build()
            self._memo[name] = self._materialize(name, df) if keep else df
        return self._memo[name]

    # Validation -------------------------------------------------------------

    def labelled(self, entity: str) -> DataFrame:
        """Raw rows with ``record_status``."""
        return self._get(f"labelled_{entity}", lambda: label_rows(self.feeds[entity], ENTITIES[entity]))

    def quarantine(self, entity: str) -> DataFrame:
        """Rejected INSERT rows with load time and reason."""
        return self._get(
            f"quarantine_{entity}", lambda: quarantine_rows(self.labelled(entity), ENTITIES[entity])
        )

    def history(self, entity: str) -> DataFrame:
        """Keyed history of the validated table of ``entity``."""

        def build() -> DataFrame:
            e = ENTITIES[entity]
            # Exact repeated deliveries never change a merge: collapse them first, so that a
            # line delivered many times stays cheap.
            # Then shuffle on the trimmed key, the partitioning the history needs, so that
            # parsing runs in every shuffle partition rather than in the raw file splits.
            # Rows without a key are never valid, and would all meet in one task.
            raw = collapse_copies(self.feeds[entity].filter(~is_blank(e.key)), e.key).repartition(F.trim(F.col(e.key)))
            valid = cleanse_rows(label_rows(raw, e), e)
            events = last_per_batch(valid, e.key, e.value_columns)
            return keyed_history(events, e.key, e.value_columns)

        return self._get(f"history_{entity}", build, keep=True)

    def validated(self, entity: str) -> DataFrame:
        """The validated table after the last batch."""
        e = ENTITIES[entity]
        return self._get(
            f"validated_{entity}",
            lambda: history_final(self.history(entity)).select(
                e.key, *e.value_columns, F.col(SINCE).alias("load_timestamp")
            ),
        )

    def changes(self, entity: str) -> DataFrame:
        """Net change rows of the validated table, batch by batch."""
        e = ENTITIES[entity]
        return self._get(
            f"changes_{entity}",
            lambda: history_changes(self.history(entity), e.key, e.value_columns, stamp="load_timestamp"),
        )

    # Curation ---------------------------------------------------------------

    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: model.customer_versions(self.history("customers")), keep=True)

    def product_runs(self) -> DataFrame:
        return self._get("product_runs", lambda: model.product_runs(self.history("products")), keep=True)

    def product_intervals(self) -> DataFrame:
        return self._get(
            "product_intervals", lambda: model.product_intervals(self.history("products"), self.product_runs())
        )

    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: model.dim_products(self.history("products"), self.product_runs()))

    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: model.dim_date(self.changes("orders")), keep=True)

    def keyed_activities(self) -> DataFrame:
        """Activity dimension rows plus the trimmed customer id they were keyed from."""

        def build() -> DataFrame:
            return model.with_customer_keys(model.numbered_activities(self.history("user_activity")), self.dim_customers())

        return self._get("keyed_activities", build)

    def dim_user_activity(self) -> DataFrame:
        return self._get("dim_user_activity", lambda: model.dim_user_activity(self.keyed_activities()))

    def use_written_activities(self, table: DataFrame) -> None:
        """Let the KPIs read the activity dimension from where it was written, not join it again."""
        self._memo["dim_user_activity"] = table

    def order_intervals(self) -> DataFrame:
        e = ENTITIES["orders"]
        return self._get(
            "order_intervals", lambda: history_intervals(self.history("orders"), e.key, e.value_columns)
        )

    def fact_history(self, lookups: tuple[str, ...] = FACT_LOOKUPS) -> DataFrame:
        """History of the sales fact; ``lookups`` names the dimensions whose columns the caller needs."""

        def build() -> DataFrame:
            events = model.fact_events(
                self.changes("order_items"),
                self.order_intervals(),
                self.dim_customers() if "customers" in lookups else None,
                self.product_intervals() if "products" in lookups else None,
            )
            return model.fact_history(events)

        if "fact_history" in self._memo:
            return self._memo["fact_history"]
        name = "fact_history" if set(lookups) == set(FACT_LOOKUPS) else "_".join(["fact_history_with", *lookups])
        return self._get(name, build, keep=True)

    def fact_sales(self, lookups: tuple[str, ...] = FACT_LOOKUPS) -> DataFrame:
        return model.fact_sales(self.fact_history(lookups))

    def fact_changes(self) -> DataFrame:
        return self._get("fact_changes", lambda: model.fact_changes(self.fact_history()))

    # KPIs -------------------------------------------------------------------

    def sales_performance_summary(self) -> DataFrame:
        df = kpis.sales_performance_summary(self.fact_sales(), self.dim_date())
        return kpis.in_report_order("sales_performance_summary", df)

    def monthly_revenue_trends(self) -> DataFrame:
        df = kpis.monthly_revenue_trends(self.fact_sales(), self.dim_date())
        return kpis.in_report_order("monthly_revenue_trends", df)

    def customer_lifetime_value(self) -> DataFrame:
        df = kpis.customer_lifetime_value(self.dim_customers(), self.fact_sales(), self.as_of)
        return kpis.in_report_order("customer_lifetime_value", df)

    def product_performance_analytics(self) -> DataFrame:
        df = kpis.product_performance_analytics(self.dim_products(), self.fact_sales())
        return kpis.in_report_order("product_performance_analytics", df)

    def customer_activity_insights(self) -> DataFrame:
        df = kpis.customer_activity_insights(self.dim_customers(), self.dim_user_activity(), self.as_of)
        return kpis.in_report_order("customer_activity_insights", df)

    def kpi(self, name: str) -> DataFrame:
        return getattr(self, name)()
