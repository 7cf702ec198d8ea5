"""The raw tables of a store, and the record of the files that were loaded into them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import local_timestamp
from tillhouse.session import COMPRESSION
from tillhouse.sources.feeds import FEED_COLUMNS, FEEDS, conform_feed, feed_schema
from tillhouse.sources.landing import as_raw_feed, new_files_only, parse_landing_lines
from tillhouse.sources.tables import TableStore

LOAD = "load"
RECORD = "loaded_files"


class RawTables:
    """The five raw tables of a store, to which landed files are appended load by load.

    The rows of a load go to a folder of their own in each table, in as many tasks as they need.
    The names of its files are recorded after everything that the load causes is written.  Only
    recorded loads count: one that broke off leaves no row behind, and its files load again.
    """

    def __init__(self, store: TableStore) -> None:
        self.store, self.spark = store, store.spark

    def files(self) -> DataFrame | None:
        """The names of all loaded files, with their load."""
        return self.store.read("raw", RECORD) if self.store.exists("raw", RECORD) else None

    def last(self) -> int | None:
        """The last recorded load; 0 is a batch run's copy of whole feeds."""
        files = self.files()
        return None if files is None else files.agg(F.max(LOAD)).first()[0]

    def feeds(self, up_to: int, since: int = 0) -> dict[str, DataFrame]:
        """The raw tables after a load, as raw feeds; ``since`` leaves the loads before it out."""
        read = lambda e: self.spark.read.schema(f"{feed_schema(e)}, {LOAD} int").parquet(self.store.path("raw", f"raw_{e}"))
        return {e: read(e).filter(F.col(LOAD).between(since, up_to)).drop(LOAD) for e in FEEDS}

    def _write(self, feeds: dict[str, DataFrame], load: int) -> None:
        for e in FEEDS:
            feeds[e].write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.store.path('raw', f'raw_{e}')}/{LOAD}={load}")

    def replace(self, feeds: dict[str, DataFrame]) -> None:
        """Let the raw tables hold whole feeds and nothing else."""
        for e in FEEDS:
            feeds[e].withColumn(LOAD, F.lit(0)).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(LOAD).parquet(self.store.path("raw", f"raw_{e}"))
        self.store.write(self.spark.range(1).select(F.lit(None).cast("string").alias("file_name"), F.lit(0).alias(LOAD)), "raw", RECORD)

    def append(self, lines: DataFrame, at: dt.datetime) -> tuple[int, DataFrame] | None:
        """Write the rows of files not loaded before as one batch at ``at``.

        Returns the load and its file names, to be recorded, or None if there is no new file.  A copy under another
        name is another file.
        """
        new = new_files_only(lines, self.files())
        if new.isEmpty():
            return None
        load = (self.last() or 0) + 1
        rows = parse_landing_lines(new).withColumn("landed_at", local_timestamp(at))
        self._write({e: conform_feed(as_raw_feed(rows, e, FEED_COLUMNS[e]), e) for e in FEEDS}, load)
        return load, new.select("file_name").distinct()

    def append_rows(self, feeds: dict[str, DataFrame]) -> int:
        """Write feed rows that keep their own times; returns the load, to be recorded."""
        load = (self.last() or 0) + 1
        self._write(feeds, load)
        return load

    def record(self, load: int, files: DataFrame) -> None:
        """Mark a load as done.  One output file holds its names, so they are recorded together."""
        self.store.write(files.withColumn(LOAD, F.lit(load)).coalesce(1), "raw", RECORD, mode="append")
