"""Surrogate keys and ranks computed without a single-task window.

A global ``row_number()`` or ``rank()`` without ``PARTITION BY`` runs in one
task.  Both are computed here with the offset method instead: range-partition
the rows by the ordering, number rows within each partition, write them once
(so that the sampled range bounds are fixed and survive executor loss), and add the count of all rows in earlier partitions.
The per-partition counts are one row per partition, so broadcasting them is
bounded by the partition count, not by the data.  Equal ordering values always
land in one range partition, so ties never straddle a boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint_root, materialize


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Rows in ranges of ``order``, with the number of their range and their place in it, written once."""
    laid_out = df.repartitionByRange(_partition_count(df, num_partitions), *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return materialize(laid_out.withColumns({"_pid": pid, "_idx": place}), "ranges")


def _join_same(rows: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner join on equal columns, NULLs being equal."""
    other = other.withColumnsRenamed({c: f"_other_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns]
    return rows.join(other, same).drop(*[f"_other_{c}" for c in columns])


def _with_offsets(local: DataFrame, group: Sequence[str], number: Column | None = None) -> DataFrame:
    """Join each row to the sum of ``number`` (by default the number of rows) of its group in earlier partitions."""
    counts = local.groupBy("_pid", *group).agg(F.sum(F.lit(1) if number is None else number).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    if not group:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    return _join_same(local, offsets, ["_pid", *group])


def assign_surrogate_keys(
    rows: DataFrame,
    order: Sequence[str],
    key_name: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` consecutively after ``start_after`` in the order of ``order``.

    The result equals ``start_after + row_number() over (order by order)``;
    strings compare by code point, so ``0123`` sorts before ``123``.  ``order``
    must identify rows uniquely for the keys to be reproducible.
    """
    order_cols = [F.col(c) for c in order]
    keyed = _with_offsets(_ranged(rows, order_cols, num_partitions), [])
    key = F.lit(start_after).cast("bigint") + F.col("_offset") + F.col("_idx") + F.lit(1)
    return keyed.withColumn(key_name, key).drop("_pid", "_idx", "_offset")


def rank_desc(
    rows: DataFrame,
    value: str,
    rank_name: str,
    group: Sequence[str] = (),
    nulls_first: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """``rank()`` by ``value`` descending, optionally within ``group``, with gaps after ties.

    With ``nulls_first`` NULL values rank before every number, so all of them
    share rank 1.  Equivalent to ``rank() over (partition by group order by
    value desc nulls first)``.  A rank is one more than the number of rows with
    greater values, so only the distinct values are sorted, with their counts, and
    the rows look theirs up in a join.  Any number of rows may share one value.
    NULLs stay in the partitions they are in.
    """
    v = F.col(value)
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    numbers, nulls = rows.filter(v.isNotNull()), rows.filter(v.isNull())
    values = numbers.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    local = _ranged(values, [F.col(g) for g in group] + [v.desc()], num_partitions).drop("_idx")
    greater = Window.partitionBy("_pid", *group).orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = local.withColumn("_greater", F.coalesce(F.sum("_n").over(greater), F.lit(0)))
    rank = (F.col("_offset") + F.col("_greater") + 1).alias(rank_name)
    ranked = _join_same(numbers, _with_offsets(local, group, F.col("_n")).select(*group, value, rank), [*group, value])

    # Those that rank first push the others back by their number.
    first, second = (nulls, ranked) if nulls_first else (numbers, nulls.withColumn(rank_name, F.lit(1)))
    ahead = first.groupBy(*group).agg(F.count(F.lit(1)).alias("_ahead"))
    if group:
        ahead = ahead.withColumnsRenamed({g: f"_ahead_{g}" for g in group})
        same = [F.col(g).eqNullSafe(F.col(f"_ahead_{g}")) for g in group]
        second = second.join(ahead, same, "left").drop(*[f"_ahead_{g}" for g in group])
    else:
        second = second.withColumn("_ahead", ahead.scalar())
    second = second.withColumn(rank_name, F.col(rank_name) + F.coalesce("_ahead", F.lit(0))).drop("_ahead")
    first = nulls.withColumn(rank_name, F.lit(1)) if nulls_first else ranked
    return second.unionByName(first).withColumn(rank_name, F.col(rank_name).cast("bigint"))
