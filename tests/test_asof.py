"""As-of lookups against comparing every row with every version of its key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillhouse.operators.asof import join_as_of
from tillhouse.operators.history import within

START = dt.datetime(2024, 1, 1)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    time = lambda: START + dt.timedelta(hours=6 * rng.randrange(60))
    versions = []
    for key in [f"k{i}" for i in range(12)] + ["often"] * 1:
        times = sorted({time() for _ in range(40 if key == "often" else rng.randrange(6))})
        ends = times[1:] + [rng.choice([None, START + dt.timedelta(days=20)])]
        for start, end in zip(times, ends):
            if (end is None or end > start) and rng.random() < 0.9:  # some gaps
                versions.append((key, start, end, len(versions), rng.choice([None, "x"])))
    rows = [(i, rng.choice(["often", "unknown", None, *(f"k{j}" for j in range(12))]), rng.choice([None, *(time() for _ in range(9))]), rng.random() < 0.8) for i in range(900)]
    r = spark.createDataFrame(rows + rows[:5], "id int, key string, at timestamp_ntz, wanted boolean")
    v = spark.createDataFrame(versions, "vkey string, since timestamp_ntz, until timestamp_ntz, number int, label string")
    lookup = lambda few: join_as_of(r, v, "key", "at", "vkey", "since", "until", ["number", "label"], F.col("wanted"), few)
    same = (F.col("key") == F.col("vkey")) & within(F.col("at"), F.col("since"), F.col("until")) & F.col("wanted")
    expected = r.join(v, same, "left").select(*r.columns, "number", "label")
    assert expected.where("number is not null").count() > 200
    for found in (lookup(5), lookup(100)):
        assert found.columns == expected.columns
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_rows_are_not_multiplied_by_versions(spark):
    """One key with all rows and thousands of versions: no step has more rows than both tables together."""
    r = spark.range(20000).selectExpr("'a' as key", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, id % 9000) as at")
    v = spark.range(5000).selectExpr("'a' as vkey", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, id * 2) as since", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, id * 2 + 2) as until", "id as number")
    found = join_as_of(r, v, "key", "at", "vkey", "since", "until", ["number"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "since" not in plan and "NestedLoop" not in plan
    assert found.where("number = floor((unix_micros(cast(at as timestamp)) - unix_micros(cast(timestamp_ntz'2024-01-01' as timestamp))) / 120000000)").count() == 20000
