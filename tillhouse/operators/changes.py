"""Change classification, snapshot diffs, truncation changes, and changes of tables without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.history import DELETE, INSERT, TIME


def classify_changes(changes: DataFrame) -> DataFrame:
    """Add ``change_type``: INSERT, UPDATE (new image of an update), SKIP (old image) or DELETE.

    UPDATE and DELETE close the current history version; INSERT and UPDATE
    open one; SKIP does neither.
    """
    a, u = F.col("_action"), F.col("_is_update")
    change_type = (
        F.when((a == INSERT) & ~u, F.lit("INSERT"))
        .when((a == INSERT) & u, F.lit("UPDATE"))
        .when((a == DELETE) & u, F.lit("SKIP"))
        .when((a == DELETE) & ~u, F.lit("DELETE"))
    )
    return changes.withColumn("change_type", change_type)


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Net changes that turn ``before`` into ``after``, compared on ``values`` with NULLs equal.

    One full outer join on the key; a key only after gives INSERT, only
    before gives DELETE, and a changed key gives a DELETE of the old and an
    INSERT of the new image, both flagged ``_is_update``.
    """
    b = before.select(key, *[F.col(v).alias("_b_" + v) for v in values], F.lit(True).alias("_in_b"))
    a = after.select(key, *[F.col(v).alias("_a_" + v) for v in values], F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    same = F.lit(True)
    for v in values:
        same = same & F.col("_b_" + v).eqNullSafe(F.col("_a_" + v))
    changed = in_a & in_b & ~same

    def image(prefix: str, action: str, is_update: bool):
        return F.struct(
            *[F.col(prefix + v).alias(v) for v in values],
            F.lit(action).alias("_action"),
            F.lit(is_update).alias("_is_update"),
        )

    rows = F.array(
        F.when(in_a & ~in_b, image("_a_", INSERT, False)),
        F.when(in_b & ~in_a, image("_b_", DELETE, False)),
        F.when(changed, image("_b_", DELETE, True)),
        F.when(changed, image("_a_", INSERT, True)),
    )
    return j.select(key, F.inline(F.filter(rows, lambda r: r.isNotNull())))


def truncation_changes(table: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """The change rows emitted by emptying ``table``: one DELETE per row."""
    return table.select(key, *values, F.lit(DELETE).alias("_action"), F.lit(False).alias("_is_update"))


def net_row_changes(log: DataFrame, columns: Sequence[str], since: Column) -> DataFrame:
    """What a table without a key gained and lost from ``since`` to the end of its change log.

    Each INSERT of a file's line adds a copy of its values; a DELETE removes all copies that the
    line added until then.  Rows can't be told apart but by their values, so the table is a count
    per combination of ``columns``, and the change is the sum of signed counts: one row per
    combination whose number differs, with ``_action`` (INSERT for more, DELETE for fewer) and the
    number of ``copies``.
    """
    early = F.col(TIME) < since
    line = ["file_name", "file_row"]
    removals = log.filter(F.col("_action") == DELETE).groupBy(*[F.col(c).alias(f"_removed_{c}") for c in line]).agg(
        F.max(TIME).alias("_removed"), F.max(F.when(early, F.col(TIME))).alias("_removed_early")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_removed_{c}")) for c in line]
    added = log.filter(F.col("_action") == INSERT).join(removals, same, "left")
    stays = lambda last: (F.col(last).isNull() | (F.col(TIME) > F.col(last))).cast("int")
    signed = stays("_removed") - F.when(early, stays("_removed_early")).otherwise(0)
    # Most copies are there at both times; they change no sum and needn't be shuffled.
    changed = added.select(*columns, signed.alias("_n")).filter("_n != 0").groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    return changed.select(*columns, F.when(F.col("_n") > 0, INSERT).otherwise(DELETE).alias("_action"), F.abs("_n").alias("copies"))
