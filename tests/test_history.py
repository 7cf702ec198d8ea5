"""Laws of the keyed history: merges, change feeds, as-of states and baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import batch_rows, feeds
from tillhouse.operators import model
from tillhouse.operators.changes import classify_changes, snapshot_diff
from tillhouse.operators.history import (
    LAST_CHANGED,
    SINCE,
    TIME,
    collapse_copies,
    history_as_of,
    history_changes,
    history_final,
    keyed_history,
    last_per_batch,
)
from tillhouse.plans.warehouse import Warehouse

T = [dt.datetime(2024, 1, d) for d in range(1, 10)]
SCHEMA = "k string, changed_at timestamp_ntz, _action string, v string"


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


ROWS = [
    ("a", T[0], "INSERT", "x"),      # new key
    ("a", T[1], "INSERT", "x"),      # identical re-send: nothing
    ("a", T[2], "INSERT", "y"),      # update
    ("a", T[3], "DELETE", "y"),      # removal
    ("a", T[4], "DELETE", "y"),      # delete of an absent key: nothing
    ("a", T[5], "INSERT", "z"),      # fresh insert after removal
    ("b", T[0], "DELETE", "q"),      # delete of a never-seen key: nothing
    ("b", T[1], "INSERT", None),     # NULL values compare equal
    ("b", T[2], "INSERT", None),
]


def test_change_rows(spark):
    h = keyed_history(events(spark, ROWS), "k", ["v"])
    got = sorted(tuple(r) for r in history_changes(h, "k", ["v"], stamp="lt").collect())
    want = sorted([
        ("a", "x", T[0], "INSERT", False, T[0]),
        ("a", "x", T[0], "DELETE", True, T[2]),
        ("a", "y", T[0], "INSERT", True, T[2]),
        ("a", "y", T[0], "DELETE", False, T[3]),
        ("a", "z", T[5], "INSERT", False, T[5]),
        ("b", None, T[1], "INSERT", False, T[1]),
    ])
    assert got == want


def test_final_and_as_of(spark):
    h = keyed_history(events(spark, ROWS), "k", ["v"])
    final = {r["k"]: (r["v"], r[SINCE], r[LAST_CHANGED]) for r in history_final(h).collect()}
    assert final == {"a": ("z", T[5], T[5]), "b": (None, T[1], T[1])}
    mid = {r["k"]: r["v"] for r in history_as_of(h, F.lit(T[3]).cast("timestamp_ntz")).collect()}
    assert mid == {"a": "y", "b": None}


def test_applying_changes_gives_final_state(spark):
    h = keyed_history(events(spark, ROWS), "k", ["v"])
    state = {}
    for r in sorted(history_changes(h, "k", ["v"]).collect(), key=lambda r: (r[TIME], r["_action"] != "DELETE")):
        if r["_action"] == "DELETE":
            state.pop(r["k"])
        else:
            state[r["k"]] = r["v"]
    assert state == {r["k"]: r["v"] for r in history_final(h).collect()}


def test_baseline_split_equals_one_pass(spark):
    """Processing the events in two parts, the first part's final state as baseline, gives the same result."""
    whole = keyed_history(events(spark, ROWS), "k", ["v"])
    first = keyed_history(events(spark, [r for r in ROWS if r[1] < T[2]]), "k", ["v"])
    prior = history_final(first).select("k", "v", TIME, SINCE, LAST_CHANGED)
    second = keyed_history(events(spark, [r for r in ROWS if r[1] >= T[2]]), "k", ["v"], prior=prior)
    cols = ["k", "v", "lt", "_action", "_is_update", TIME]
    both = history_changes(first, "k", ["v"], "lt").unionByName(history_changes(second, "k", ["v"], "lt"))
    assert sorted(map(tuple, both.select(cols).collect())) == sorted(
        map(tuple, history_changes(whole, "k", ["v"], "lt").select(cols).collect())
    )
    f1 = sorted(map(tuple, history_final(second).select("k", "v", SINCE, LAST_CHANGED).collect()))
    f2 = sorted(map(tuple, history_final(whole).select("k", "v", SINCE, LAST_CHANGED).collect()))
    assert f1 == f2


def test_classify_changes(spark):
    h = keyed_history(events(spark, ROWS), "k", ["v"])
    types = sorted(
        (r["changed_at"], r["_action"], r["change_type"]) for r in classify_changes(history_changes(h, "k", ["v"])).collect()
    )
    assert [t for _, _, t in types] == ["INSERT", "INSERT", "SKIP", "UPDATE", "DELETE", "INSERT"]


def test_snapshot_diff(spark):
    before = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "k string, v string")
    after = spark.createDataFrame([("a", "x"), ("b", "z"), ("c", None), ("d", "w")], "k string, v string")
    got = sorted(tuple(r) for r in snapshot_diff(before, after, "k", ["v"]).collect())
    assert got == [("b", "y", "DELETE", True), ("b", "z", "INSERT", True), ("d", "w", "INSERT", False)]
    assert snapshot_diff(after, after, "k", ["v"]).isEmpty()


def test_copies_of_a_key_with_very_many_rows_are_collapsed(spark):
    # Made up for the test: one line delivered 5000 times, next to other keys, repeated rows and a missing key.
    rows = spark.createDataFrame([(" a", "x")] * 5000 + [("a", "y"), ("b", "x"), ("b", "x"), (None, "x")], "k string, v string")
    left = sorted(map(tuple, collapse_copies(rows, "k", many=1000).collect()), key=str)
    assert left == sorted([(" a", "x"), ("a", "y"), ("b", "x"), ("b", "x"), (None, "x")], key=str)
    assert collapse_copies(rows, "k").count() == 5004


def test_events_are_shuffled_once_with_and_without_a_state(spark):
    # Made up for the test: many events and a small state, whose shuffles differ in size.
    ids = spark.range(50_000).selectExpr("cast(id % 20000 AS string) AS k", "id")
    lines = ids.selectExpr("k", "timestamp_ntz'2024-01-02' AS changed_at", "'INSERT' AS _action", "'new' AS v", "'f' AS file_name", "id AS file_row")
    state = ids.filter("id < 3000").selectExpr("k", "timestamp_ntz'2024-01-01' AS changed_at", "'old' AS v", "timestamp_ntz'2024-01-01' AS since", "timestamp_ntz'2024-01-01' AS last_changed")
    h = keyed_history(last_per_batch(lines, "k", ["v"]), "k", ["v"], state)
    assert {r._kind: r["count"] for r in h.groupBy("_kind").count().collect()} == {"prior": 3000, "changed": 3000, "fresh": 17000}
    plan = h._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Union") < plan.index("Exchange")  # none above the union


def test_numbered_activities_have_the_keys_of_their_presences(spark):
    """Removed, returned, changed and lasting activities; a removal uses a key up."""
    lines = lambda ids, kind: [(i, "1", kind, "2024-03-02 23:59:00") for i in ids]
    steps = [("abc", "view", "INSERT"), ("ab", "view", "DELETE"), ("ad", "login", "INSERT"), ("cd", "login", "INSERT"), ("d", "login", "DELETE")]
    rows = [r for day, (ids, kind, action) in enumerate(steps, 1)
            for r in batch_rows("user_activity", lines(ids, kind), dt.datetime(2024, 4, day), action=action)]
    history = Warehouse(feeds(spark, {"user_activity": rows})).history("user_activity")
    runs = {(r.activity_id, r.since): r.activity_key for r in model.activity_runs(history).collect()}
    got = {(r.activity_id, r.since): r.activity_key for r in model.numbered_activities(history).collect()}
    assert len(runs) == 5 and {i for i, _ in got} == {"a", "c"} and got.items() <= runs.items()
