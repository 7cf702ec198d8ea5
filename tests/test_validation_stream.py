"""Validation streams: stops, failures, late and repeated files give the tables of the whole feed."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import batch_rows, feed
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import FEEDS, read_feeds
from tillhouse.sources.tables import TableStore
from tillhouse.streaming import validation
from tillhouse.streaming.validation import ValidationStream


class BreaksOff(ValidationStream):
    """Stops once, made up for the test, between the new bucket files and their record."""

    def _merge(self, changes, batch_id, committed):
        exists = self.store._fs_path

        def fail(path):
            if path.startswith(self._path("state", batch_id)):
                raise RuntimeError("made-up failure for the test")
            return exists(path)

        self.store._fs_path = fail
        super()._merge(changes, batch_id, committed)


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("entity, folder", [("orders", "odd"), ("customers", "sf0.001")])
def test_any_order_of_files_gives_the_whole_feed(spark, data_root, scratch, entity, folder):
    feeds = read_feeds(spark, str(data_root / folder))
    rows, source, warehouse = feeds[entity], str(scratch / "files"), str(scratch / "warehouse")
    part = F.pmod(F.xxhash64("file_name", "file_row"), F.lit(10))
    early = F.col("changed_at") < "2024-01-01"
    pieces = [early & (part != 3), ~early & (part != 4), early & (part == 3), ~early & (part == 4)]
    for i, piece in enumerate(pieces):
        rows.filter(piece).write.mode("append").parquet(source)
        kind = BreaksOff if i in (1, 2) else ValidationStream
        query = kind(TableStore(spark, warehouse), entity, buckets=5).start(source)
        if kind is BreaksOff:
            with pytest.raises(Exception, match="made-up failure"):
                query.awaitTermination()
            query = ValidationStream(TableStore(spark, warehouse), entity, buckets=5).start(source, max_files_per_trigger=2)
        query.awaitTermination()
    stream, expected = ValidationStream(TableStore(spark, warehouse), entity, buckets=5), Warehouse(feeds, dt.date(2025, 4, 1))
    assert same(stream.validated(), expected.validated(entity))
    assert same(stream.quarantine(), expected.quarantine(entity))


def test_only_buckets_of_new_keys_are_written(spark, scratch):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    stream = ValidationStream(TableStore(spark, str(scratch)), "products", buckets=16)
    lines = [(str(i), f"thing {i}", "home", "5") for i in range(200)] + [("", "no id", "home", "5")]
    stream.process(feed(spark, "products", batch_rows("products", lines, first)), 0)
    stream.process(feed(spark, "products", batch_rows("products", [("7", "Lamp", "home", "6")], later)), 1)
    record = stream._record([0, 1])
    assert len(record) == 16 and sorted(r.batch_id for r in record.values()) == [0] * 15 + [1]
    table = {r.product_id: (r.product_name, r.load_timestamp) for r in stream.validated().collect()}
    assert len(table) == 200 and table["7"] == ("Lamp", first)
    # The same micro-batch again changes nothing, and removing every key of a bucket leaves it empty.
    stream.process(feed(spark, "products", batch_rows("products", [("8", "Other", "home", "6")], later)), 1)
    assert stream.validated().where("product_name = 'Other'").count() == 0 and stream.quarantine().count() == 1
    stream.process(feed(spark, "products", batch_rows("products", lines, dt.datetime(2024, 1, 3), action="DELETE")), 2)
    assert stream.validated().count() == 0 and not any(r.filled for r in stream._record([2]).values())


def test_feeds_without_rows(spark, scratch):
    for entity in FEEDS:
        stream = ValidationStream(TableStore(spark, str(scratch / entity)), entity)
        assert stream.validated().count() == stream.quarantine().count() == 0
        stream.process(feed(spark, entity, []), 0)
        assert stream.validated().count() == stream.quarantine().count() == 0


def test_new_buckets_are_merged_without_a_state(spark, scratch, monkeypatch):
    stream = ValidationStream(TableStore(spark, str(scratch)), "products")
    monkeypatch.setattr(stream, "_state", None)  # joining even an empty state shuffles all changes again
    stream.process(feed(spark, "products", batch_rows("products", [("7", "Lamp", "home", "6")], dt.datetime(2024, 1, 1))), 0)
    monkeypatch.undo()
    assert stream.validated().count() == 1


def test_changes_are_shuffled_once(spark, scratch, monkeypatch):
    """Merging needs no other layout than that in which the changes are written, and none of its own."""
    plans = []
    final = validation.history_final

    def seen(history):
        plans.append(history._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return final(history)

    monkeypatch.setattr(validation, "history_final", seen)
    stream = ValidationStream(TableStore(spark, str(scratch)), "products", buckets=4)
    stream.process(feed(spark, "products", batch_rows("products", [("7", "Lamp", "home", "6")], dt.datetime(2024, 1, 1))), 0)
    assert len(plans) == 1 and "Window" in plans[0] and "Exchange" not in plans[0]


def test_large_buckets_are_merged_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(validation, "PIECE_ROWS", 10)
    stream = ValidationStream(TableStore(spark, str(scratch)), "products", buckets=2)
    times = [dt.datetime(2024, 1, day) for day in (2, 3, 1)]  # the last one is late
    for i, at in enumerate(times):
        lines = [(str(k), f"thing {i}", "home", "5") for k in range(i * 20, 100)]
        stream.process(feed(spark, "products", batch_rows("products", lines, at)), i)
    table = {int(r.product_id): (r.product_name, r.load_timestamp.day) for r in stream.validated().collect()}
    assert table == {k: ("thing 0", 2) if k < 20 else ("thing 1", 2) if k < 40 else ("thing 1", 1) for k in range(100)}
