"""Keyed change history: the merge, the change feed and as-of states in one pass.

A keyed table that receives batches of upserts and deletes is fully described
by its *history*: per key, the winning change of each batch in time order.
Window functions partitioned by the key turn that sequence into

* the state after every batch (present or not, values, time of the insert
  that started the current presence and of the last real change),
* the net change rows of every batch (INSERT for a new key, DELETE+INSERT
  flagged as updates for changed values, DELETE for a removed key, nothing
  for identical re-sends or deletes of absent keys),
* the final state, the state as of any time, and validity intervals for
  as-of lookups from other tables.

All windows share one shuffle on the key (also with ``last_per_batch``), and no
batch loop runs on the driver.  A streaming micro-batch uses the same function
with the prior state of each key passed in as a baseline row, so batch and
streaming runs produce the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT = "INSERT"
DELETE = "DELETE"
TIME = "changed_at"
NEXT_TIME = "_next_time"
KIND = "_kind"
SINCE = "since"
LAST_CHANGED = "last_changed"
OLD = "_old_"
MANY_ROWS = 100_000  # of one key, above which its repeated rows are collapsed before the merge


def open_end() -> Column:
    """End of an open validity range."""
    return F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'")


def collapse_copies(rows: DataFrame, key: str, many: int = MANY_ROWS) -> DataFrame:
    """Leave out repeated rows of the few keys that have more than about ``many`` rows.

    Copies never change a merge, but a line delivered very many times would fill the task of its key.
    Other keys keep theirs: looking for copies in all rows takes a shuffle of whole rows, and a hash
    table of each file split in memory.
    """
    trimmed = F.trim(F.col(key))
    top = rows.filter(F.col(key).isNotNull()).agg(F.call_function("approx_top_k", trimmed, F.lit(1000), F.lit(10000))).first()[0]
    often = [t["item"] for t in top or [] if t["count"] > many]
    if not often:
        return rows
    repeated = F.coalesce(trimmed.isin(often), F.lit(False))
    return rows.filter(~repeated).unionByName(rows.filter(repeated).distinct())


def last_per_batch(
    rows: DataFrame,
    key: str,
    values: Sequence[str],
    order: Sequence[str] = ("file_name", "file_row"),
    layout: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, batch): the change that is last by ``order``.

    Uses the same partitioning and ordering as ``keyed_history`` (by key,
    then time), so the two together need a single shuffle on the key.
    ``layout`` names columns that follow from the key; they are kept, and rows
    that were laid out by them are not shuffled.
    """
    w = Window.partitionBy(*layout, key).orderBy(TIME, *order)
    nxt = F.lead(TIME).over(w)
    last = nxt.isNull() | (nxt != F.col(TIME))
    return rows.select(*layout, key, TIME, "_action", *values, last.alias("_last")).filter("_last").drop("_last")


def _null_safe_same(values: Sequence[str]) -> Column:
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(OLD + v))
    return same


def keyed_history(
    events: DataFrame,
    key: str,
    values: Sequence[str],
    prior: DataFrame | None = None,
    layout: Sequence[str] = (),
) -> DataFrame:
    """Build the history of a keyed table from per-batch winning changes.

    ``events`` has one row per (key, ``changed_at``) with ``_action``
    (INSERT upserts, DELETE removes) and the value columns.  ``prior``
    optionally holds the state before these events: key, ``changed_at`` (time
    of its last change), values, ``since`` and ``last_changed``.  ``layout`` is
    that of ``last_per_batch``; both inputs have its columns.

    Output, one row per input row: key, ``changed_at``, ``_next_time``,
    ``_present``, values, ``since``, ``last_changed``, ``_kind`` (``prior``,
    ``fresh``, ``changed``, ``same``, ``removed`` or ``noop``) and the
    previous state as ``_old_*`` columns.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    ev = events.select(
        *layout,
        key,
        TIME,
        "_action",
        *values,
        null_ts.alias("_prior_since"),
        null_ts.alias("_prior_changed"),
        F.lit(False).alias("_prior"),
    )
    if prior is not None:
        # Laid out by key as the events are, so that the union keeps their layout and isn't shuffled again.
        ev = ev.unionByName(
            prior.select(
                *layout,
                key,
                TIME,
                F.lit(INSERT).alias("_action"),
                *values,
                F.col(SINCE).alias("_prior_since"),
                F.col(LAST_CHANGED).alias("_prior_changed"),
                F.lit(True).alias("_prior"),
            ).repartition(*(layout or [key]))
        )
    w = Window.partitionBy(*layout, key).orderBy(TIME)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.col("_action") == INSERT

    h = ev.select(
        "*",
        present.alias("_present"),
        F.coalesce(F.lag(present).over(w), F.lit(False)).alias("_prev_present"),
        F.lead(TIME).over(w).alias(NEXT_TIME),
        *[F.lag(v).over(w).alias(OLD + v) for v in values],
    )
    p, pp = F.col("_present"), F.col("_prev_present")
    kind = (
        F.when(F.col("_prior"), F.lit("prior"))
        .when(p & ~pp, F.lit("fresh"))
        .when(p & pp & ~_null_safe_same(values), F.lit("changed"))
        .when(p & pp, F.lit("same"))
        .when(~p & pp, F.lit("removed"))
        .otherwise(F.lit("noop"))
    )
    h = h.withColumn(KIND, kind)
    k = F.col(KIND)
    h = h.withColumns(
        {
            "_fresh_time": F.when(F.col("_prior"), F.col("_prior_since")).when(k == "fresh", F.col(TIME)),
            "_change_time": F.when(F.col("_prior"), F.col("_prior_changed")).when(
                k.isin("fresh", "changed"), F.col(TIME)
            ),
        }
    )
    h = h.withColumns(
        {
            SINCE: F.when(p, F.max("_fresh_time").over(running)),
            LAST_CHANGED: F.when(p, F.max("_change_time").over(running)),
        }
    )
    h = h.withColumns(
        {
            OLD + SINCE: F.lag(SINCE).over(w),
            OLD + LAST_CHANGED: F.lag(LAST_CHANGED).over(w),
        }
    )
    return h.drop("_prior_since", "_prior_changed", "_fresh_time", "_change_time")


def history_changes(
    history: DataFrame,
    key: str,
    values: Sequence[str],
    stamp: str | None = None,
) -> DataFrame:
    """Net change rows per batch: key, values, [stamp], ``_action``, ``_is_update``, ``changed_at``.

    ``stamp`` names an output column holding ``since`` of the image (the
    time the key was inserted), as validated tables carry it.
    """
    k = F.col(KIND)

    def image(action: str, is_update: bool, old: bool) -> Column:
        cols = [F.col((OLD if old else "") + v).alias(v) for v in values]
        if stamp:
            cols.append(F.col((OLD if old else "") + SINCE).alias(stamp))
        return F.struct(*cols, F.lit(action).alias("_action"), F.lit(is_update).alias("_is_update"))

    rows = F.array(
        F.when(k == "fresh", image(INSERT, False, old=False)),
        F.when(k == "changed", image(DELETE, True, old=True)),
        F.when(k == "changed", image(INSERT, True, old=False)),
        F.when(k == "removed", image(DELETE, False, old=True)),
    )
    out = history.filter(k.isin("fresh", "changed", "removed")).select(
        key, TIME, F.inline(F.filter(rows, lambda r: r.isNotNull()))
    )
    tail = ([stamp] if stamp else []) + ["_action", "_is_update", TIME]
    return out.select(key, *values, *tail)


def history_final(history: DataFrame) -> DataFrame:
    """The state after the last batch: present keys only."""
    return history.filter(F.col(NEXT_TIME).isNull() & F.col("_present"))


def history_as_of(history: DataFrame, before: Column) -> DataFrame:
    """The state after every batch with ``changed_at`` strictly before ``before``."""
    t = F.col(TIME)
    nxt = F.col(NEXT_TIME)
    return history.filter((t < before) & (nxt.isNull() | (nxt >= before)) & F.col("_present"))


def history_intervals(history: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Validity ranges ``[valid_from, valid_to)`` of present states (``valid_to`` NULL when open)."""
    return history.filter(F.col("_present")).select(
        key,
        F.col(TIME).alias("valid_from"),
        F.col(NEXT_TIME).alias("valid_to"),
        *values,
        SINCE,
        LAST_CHANGED,
    )


def within(t: Column, valid_from: Column, valid_to: Column) -> Column:
    """``t`` lies in ``[valid_from, valid_to)``; a NULL ``valid_to`` is open."""
    return (valid_from <= t) & (valid_to.isNull() | (t < valid_to))
