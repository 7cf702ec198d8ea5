"""Validation, cleansing and quarantine of raw feed rows.

Each entity is described as data: its merge key, the ordered validation rules
(the first failing rule labels the row) and the cleansing expressions that
type a valid row.  One labeller, one cleanser and one quarantine builder then
serve all five feeds.  Labelling is a single projection, so it runs inside
whole-stage codegen and pushes no work through Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import (
    is_blank,
    parse_date,
    parse_money,
    parse_quantity,
    parse_timestamp,
    title_case,
    trim_spaces,
)
from tillhouse.sources.feeds import FEED_COLUMNS

VALID = "VALID"
STATUS = "record_status"

Rule = tuple[str, Callable[[], Column]]


@dataclass(frozen=True)
class Entity:
    """How one raw feed is validated, cleansed and quarantined."""

    name: str
    key: str
    rules: tuple[Rule, ...]
    cleansed: Callable[[], dict[str, Column]]
    validated_types: tuple[tuple[str, str], ...]
    quarantine_overrides: Callable[[], dict[str, Column]] = lambda: {}

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return FEED_COLUMNS[self.name]

    @property
    def value_columns(self) -> tuple[str, ...]:
        """Validated columns other than the key."""
        return tuple(c for c, _ in self.validated_types if c != self.key)


def _c(name: str) -> Column:
    return F.col(name)


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    rules=(
        ("CUSTOMER_ID NULL", lambda: is_blank("customer_id")),
        ("NAME NULL", lambda: is_blank("name")),
        ("INVALID DATE", lambda: parse_date("signup_date").isNull()),
    ),
    cleansed=lambda: {
        "customer_id": trim_spaces("customer_id"),
        "name": title_case(trim_spaces("name")),
        "city": title_case(trim_spaces("city")),
        "signup_date": parse_date("signup_date"),
    },
    validated_types=(
        ("customer_id", "string"),
        ("name", "string"),
        ("city", "string"),
        ("signup_date", "date"),
    ),
    # The customer quarantine keeps the parsed signup date, not its text.
    quarantine_overrides=lambda: {"signup_date": parse_date("signup_date")},
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    rules=(
        ("PRODUCT_ID NULL", lambda: is_blank("product_id")),
        ("PRODUCT_NAME NULL", lambda: is_blank("product_name")),
        ("CATEGORY NULL", lambda: is_blank("category")),
        ("INVALID PRICE", lambda: parse_money("price").isNull()),
        ("NEGATIVE PRICE", lambda: parse_money("price") < 0),
    ),
    cleansed=lambda: {
        "product_id": trim_spaces("product_id"),
        "product_name": trim_spaces("product_name"),
        "category": title_case(trim_spaces("category")),
        "price": parse_money("price"),
    },
    validated_types=(
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("price", "decimal(10,2)"),
    ),
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    rules=(
        ("ORDER_ID NULL", lambda: is_blank("order_id")),
        ("CUSTOMER_ID NULL", lambda: is_blank("customer_id")),
        ("INVALID DATE", lambda: parse_date("order_date").isNull()),
        ("INVALID AMOUNT", lambda: parse_money("total_amount").isNull()),
        ("NEGATIVE AMOUNT", lambda: parse_money("total_amount") < 0),
    ),
    cleansed=lambda: {
        "order_id": trim_spaces("order_id"),
        "customer_id": trim_spaces("customer_id"),
        "order_date": parse_date("order_date"),
        "total_amount": parse_money("total_amount"),
    },
    validated_types=(
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_date", "date"),
        ("total_amount", "decimal(10,2)"),
    ),
)

ORDER_ITEMS = Entity(
    name="order_items",
    key="order_item_id",
    rules=(
        ("ORDER_ITEM_ID NULL", lambda: is_blank("order_item_id")),
        ("ORDER_ID NULL", lambda: is_blank("order_id")),
        ("PRODUCT_ID NULL", lambda: is_blank("product_id")),
        ("INVALID QUANTITY", lambda: parse_quantity("quantity").isNull()),
        ("NON-POSITIVE QUANTITY", lambda: parse_quantity("quantity") <= 0),
    ),
    cleansed=lambda: {
        "order_item_id": trim_spaces("order_item_id"),
        "order_id": trim_spaces("order_id"),
        "product_id": trim_spaces("product_id"),
        "quantity": parse_quantity("quantity"),
    },
    validated_types=(
        ("order_item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "bigint"),
    ),
)

USER_ACTIVITY = Entity(
    name="user_activity",
    key="activity_id",
    rules=(
        ("ACTIVITY_ID NULL", lambda: is_blank("activity_id")),
        ("CUSTOMER_ID NULL", lambda: is_blank("customer_id")),
        ("ACTIVITY_TYPE NULL", lambda: is_blank("activity_type")),
        ("INVALID TIMESTAMP", lambda: parse_timestamp("activity_time").isNull()),
    ),
    cleansed=lambda: {
        "activity_id": trim_spaces("activity_id"),
        "customer_id": trim_spaces("customer_id"),
        "activity_type": F.lower(trim_spaces("activity_type")),
        "activity_time": parse_timestamp("activity_time"),
    },
    validated_types=(
        ("activity_id", "string"),
        ("customer_id", "string"),
        ("activity_type", "string"),
        ("activity_time", "timestamp_ntz"),
    ),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, USER_ACTIVITY)
}


def status_expr(entity: Entity) -> Column:
    """The first failing rule's label, or VALID."""
    chain = None
    for label, predicate in entity.rules:
        chain = F.when(predicate(), F.lit(label)) if chain is None else chain.when(predicate(), F.lit(label))
    return chain.otherwise(F.lit(VALID))


def label_rows(feed: DataFrame, entity: Entity) -> DataFrame:
    """Add ``record_status`` to every raw row (both actions)."""
    return feed.withColumn(STATUS, status_expr(entity))


def cleanse_rows(labelled: DataFrame, entity: Entity) -> DataFrame:
    """Keep VALID rows and replace the raw columns by their typed, cleansed values.

    The change columns (``_action``, ``changed_at``, ``file_name``,
    ``file_row``) are carried along when present.
    """
    exprs = entity.cleansed()
    typed = [exprs[c].cast(t).alias(c) for c, t in entity.validated_types]
    extra = [c for c in ("_action", "changed_at", "file_name", "file_row") if c in labelled.columns]
    return labelled.filter(F.col(STATUS) == VALID).select(*typed, *extra)


def quarantine_rows(labelled: DataFrame, entity: Entity) -> DataFrame:
    """Rejected INSERT rows, raw columns untouched, with load time and reason.

    DELETE rows are never quarantined, so removing a rejected line does not
    reject it twice.  Repeated deliveries are kept as repeated rows: the
    quarantine is an append-only audit log.
    """
    overrides = entity.quarantine_overrides()
    cols = [overrides.get(c, F.col(c)).alias(c) for c in entity.raw_columns]
    return labelled.filter((F.col("_action") == "INSERT") & (F.col(STATUS) != VALID)).select(
        *cols,
        F.col("changed_at").alias("load_timestamp"),
        F.col(STATUS).alias("error_message"),
    )
