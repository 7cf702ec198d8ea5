"""Raw change feeds.

A raw feed is the change log of one raw landing table: one row per CSV data
line loaded (``INSERT``) and one per loaded line later removed (``DELETE``).
Business columns are raw text; ``changed_at`` stamps the arrival, and
(``file_name``, ``file_row``) names the line.  Rows sharing a ``changed_at``
form one batch; batches apply in ``changed_at`` order, and inside a batch the
line order (``file_name``, ``file_row``) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = {
    "customers": ("customer_id", "name", "city", "signup_date"),
    "products": ("product_id", "product_name", "category", "price"),
    "orders": ("order_id", "customer_id", "order_date", "total_amount"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity"),
    "user_activity": ("activity_id", "customer_id", "activity_type", "activity_time"),
}
FEEDS = tuple(FEED_COLUMNS)
FEED_SCHEMA_TAIL = "_action string, changed_at timestamp_ntz, file_name string, file_row bigint"


def feed_schema(entity: str) -> str:
    """DDL schema of a raw feed: four text columns plus the change columns."""
    cols = ", ".join(f"{c} string" for c in FEED_COLUMNS[entity])
    return f"{cols}, {FEED_SCHEMA_TAIL}"


def conform_feed(df: DataFrame, entity: str) -> DataFrame:
    """Select a feed's columns in order with their declared types."""
    cols = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[entity]]
    return df.select(
        *cols,
        F.col("_action").cast("string").alias("_action"),
        F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("file_row").cast("bigint").alias("file_row"),
    )


def read_feed(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one raw feed stored as Parquet, with its declared schema (no inference pass)."""
    return conform_feed(spark.read.schema(feed_schema(entity)).parquet(path), entity)


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw feeds ``raw_<entity>.parquet`` under ``data_dir``."""
    return {e: read_feed(spark, f"{data_dir.rstrip('/')}/raw_{e}.parquet", e) for e in FEEDS}
