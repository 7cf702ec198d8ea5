"""Connected components, and joins whose memory on the driver is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

BROADCAST_ROWS = 500_000


def small_or_shuffled(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a narrow written table for broadcast if it is counted to be small; else it shuffles."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else shuffled_if_large(df, rows)


def shuffled_if_large(df: DataFrame, rows: int) -> DataFrame:
    """Join a table of many rows by a shuffle only.

    Spark decides by the size of files whether to broadcast a table.  Files of ids are so small that
    millions of rows pass for a small table, and then take hundreds of megabytes of the driver's memory.
    """
    return df.hint("merge") if rows > BROADCAST_ROWS else df


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (a, b), where component is the smallest id reachable.

    Alternating star contraction: every round links the larger neighbours of an id to its
    smallest neighbour, then its smaller ones, until nothing changes.  The rounds grow with
    the logarithm of the graph's size.  An id's neighbours are only ever aggregated and joined,
    so a hub with many neighbours is not gathered in one place.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = materialize(edges, "edges"), None
    n = edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(shuffled_if_large(lowest, n), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(shuffled_if_large(lowest, n), "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = materialize(smaller.select("e.*").where("u <> v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, n = state, state[0]
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
