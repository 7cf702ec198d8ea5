"""Small hand-built feeds for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import FEEDS, feed_schema


def feed(spark: SparkSession, entity: str, rows: list[tuple]) -> DataFrame:
    """Rows are (four raw values..., action, changed_at, file_name, file_row)."""
    return spark.createDataFrame(rows, feed_schema(entity))


def batch_rows(entity: str, lines: list[tuple], at: dt.datetime, action: str = "INSERT", start: int = 1) -> list[tuple]:
    """Lines of one landed file: four raw values each, numbered from ``start``."""
    name = f"landing/{entity}/{at:%Y-%m-%d}/{entity}_{at:%Y%m%d_%H%M}_test.csv"
    return [(*line, action, at, name, start + i) for i, line in enumerate(lines)]


def feeds(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {e: feed(spark, e, rows.get(e, [])) for e in FEEDS}
