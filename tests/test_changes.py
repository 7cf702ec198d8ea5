"""Net changes of tables without a key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillhouse.operators.changes import net_row_changes

SINCE = dt.datetime(2024, 7, 1)
EARLY, LATE, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1)


def test_net_changes_count_copies_and_shuffle_lines_without_windows(spark):
    # Made up for the test.
    rows = [
        ("stays", "INSERT", EARLY, "f", 1),
        ("new", "INSERT", LATE, "f", 2),
        ("new", "INSERT", LATE, "f", 2),  # delivered twice: two copies
        ("gone", "INSERT", EARLY, "f", 3),
        ("gone", "DELETE", LATE, "f", 3),
        ("gone", "DELETE", LATER, "f", 3),  # removed already
        ("back", "INSERT", EARLY, "f", 4),
        ("back", "DELETE", EARLY, "f", 4),
        ("back", "INSERT", LATE, "f", 4),
        ("moved", "INSERT", EARLY, "f", 5),
        ("moved", "DELETE", LATE, "f", 5),
        ("moved", "INSERT", LATE, "g", 5),  # the same values from another file
        (None, "INSERT", LATE, "g", 6),
        ("never", "DELETE", LATE, "g", 7),
    ]
    log = spark.createDataFrame(rows, "v string, _action string, changed_at timestamp_ntz, file_name string, file_row bigint")
    changes = net_row_changes(log, ["v"], F.lit(SINCE).cast("timestamp_ntz"))
    assert "Window" not in changes._jdf.queryExecution().executedPlan().toString()
    assert set(map(tuple, changes.collect())) == {("new", "INSERT", 2), ("gone", "DELETE", 1), ("back", "INSERT", 1), (None, "INSERT", 1)}
