"""One raw feed validated as a checkpointed stream, with its state in key buckets.

Each micro-batch labels its rows once, appends the rejected ones to the quarantine table and merges
the valid ones into the validated table.  That table is split into buckets by a hash of the key, and
a micro-batch writes new files for the buckets of its own keys only; all others keep their files.

The accepted changes are kept, in the same buckets.  Where a change comes later than changes after
it, its bucket is merged again from all of them, so late and split files give the table that files in
order give.  A micro-batch writes under its own id and ends with a record of which files
make up the table, so one that broke off leaves nothing behind and is repeated whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.history import LAST_CHANGED, SINCE, TIME, collapse_copies, history_final, keyed_history, last_per_batch
from tillhouse.operators.validation import ENTITIES, cleanse_rows, label_rows, quarantine_rows
from tillhouse.session import COMPRESSION
from tillhouse.sources.feeds import conform_feed, feed_schema
from tillhouse.sources.tables import TableStore

BUCKETS = 64
BUCKET = "bucket"
# A large bucket is worked on in pieces, by another hash of the key, of about so many rows.
PIECE, PIECE_ROWS = "_piece", 250_000
# Which buckets exist: the micro-batch that wrote each, its newest change, and whether it holds any row.
RECORD = f"{BUCKET} int, batch_id long, newest timestamp_ntz, filled boolean"


class ValidationStream:
    """The validated table and the quarantine of one entity, kept up to date by its raw feed."""

    def __init__(self, store: TableStore, entity: str, buckets: int = BUCKETS) -> None:
        self.store, self.spark, self.buckets = store, store.spark, buckets
        self.entity = ENTITIES[entity]
        self.root = store.stream_path(f"validated_{entity}")
        self._written: set[int] = set()  # micro-batches of this process
        self._replaced: list[str] = []  # their bucket files that the last commit replaced

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def _committed(self) -> list[int]:
        """Micro-batches that ended, in order; a write that broke off has no success file."""
        fs, folder = self.store._fs_path(f"{self.root}/commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        ids = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
        return [i for i in ids if fs.exists(self.store._fs_path(f"{self._path('commits', i)}/_SUCCESS")[1])]

    def _record(self, committed: list[int]) -> dict[int, tuple]:
        """The newest record by bucket: at most one row per bucket."""
        if not committed:
            return {}
        return {r[BUCKET]: r for r in self.spark.read.schema(RECORD).parquet(self._path("commits", committed[-1])).collect()}

    def _state_schema(self) -> str:
        columns = ", ".join(f"{c} {t}" for c, t in self.entity.validated_types)
        return f"{columns}, {TIME} timestamp_ntz, {SINCE} timestamp_ntz, {LAST_CHANGED} timestamp_ntz"

    def _state(self, rows: list) -> DataFrame:
        paths = [f"{self._path('state', r.batch_id)}/{BUCKET}={r[BUCKET]}" for r in rows if r.filled]
        if not paths:
            return self.spark.createDataFrame([], self._state_schema())
        return self.spark.read.schema(self._state_schema()).parquet(*paths)

    def validated(self) -> DataFrame:
        """The validated table after the last micro-batch."""
        rows = list(self._record(self._committed()).values())
        e = self.entity
        return self._state(rows).select(e.key, *e.value_columns, F.col(SINCE).alias("load_timestamp"))

    def quarantine(self) -> DataFrame:
        """All rejected rows with their load time and reason."""
        rejected = quarantine_rows(label_rows(self.spark.createDataFrame([], feed_schema(self.entity.name)), self.entity), self.entity)
        paths = [self._path("quarantine", b) for b in self._committed()]
        return self.spark.read.schema(rejected.schema).parquet(*paths) if paths else rejected

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (the ``foreachBatch`` function); one that ended before changes nothing."""
        committed = self._committed()
        if batch_id in committed:
            return
        # Both outputs come from one reading of the micro-batch.
        labelled = label_rows(conform_feed(batch, self.entity.name), self.entity).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine_rows(labelled, self.entity).write.mode("overwrite").option("compression", COMPRESSION).parquet(self._path("quarantine", batch_id))
            self._merge(collapse_copies(cleanse_rows(labelled, self.entity), self.entity.key), batch_id, committed)
        finally:
            labelled.unpersist()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.entity.key), F.lit(self.buckets)).cast("int")

    def _lay_out(self, rows: DataFrame, pieces: int) -> DataFrame:
        """Rows with their bucket and piece, and those of a piece in one task."""
        piece = F.pmod(F.hash(self.entity.key), F.lit(pieces))
        return rows.withColumns({BUCKET: self._bucket(), PIECE: piece}).repartition(BUCKET, PIECE)

    def _merge(self, changes: DataFrame, batch_id: int, committed: list[int]) -> None:
        spans = F.min(TIME).alias("oldest"), F.max(TIME).alias("newest"), F.count(F.lit(1)).alias("n")
        touched = changes.groupBy(self._bucket().alias(BUCKET)).agg(*spans).collect()  # at most one row per bucket
        pieces = 1 + max((t.n for t in touched), default=0) // PIECE_ROWS
        # Shuffled once: the changes are written and merged in this layout.
        own = self._lay_out(changes, pieces).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            own.drop(PIECE).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(BUCKET).parquet(self._path("changes", batch_id))
            self._merge_laid_out(own, touched, pieces, batch_id, committed)
        finally:
            own.unpersist()

    def _merge_laid_out(self, own: DataFrame, touched: list, pieces: int, batch_id: int, committed: list[int]) -> None:
        e, record = self.entity, self._record(committed)
        late = [t[BUCKET] for t in touched if t[BUCKET] in record and t.oldest <= record[t[BUCKET]].newest]
        in_order = [t[BUCKET] for t in touched if t[BUCKET] not in late]

        def merge(rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
            layout = (BUCKET, PIECE)
            events = last_per_batch(rows, e.key, e.value_columns, layout=layout)
            return history_final(keyed_history(events, e.key, e.value_columns, prior, layout))

        before = [record[b] for b in in_order if b in record and record[b].filled]
        state = merge(own.filter(F.col(BUCKET).isin(in_order)), self._lay_out(self._state(before), pieces) if before else None)
        if late:
            schema = f"{own.drop(BUCKET, PIECE).schema.toDDL()}, {BUCKET} int"
            paths = [self._path("changes", i) for i in (*committed, batch_id)]
            everything = self.spark.read.schema(schema).option("basePath", f"{self.root}/changes").parquet(*paths)
            everything = everything.filter(F.col(BUCKET).isin(late)).drop("batch")
            state = state.unionByName(merge(self._lay_out(everything, pieces)))
        columns = [e.key, *e.value_columns, TIME, SINCE, LAST_CHANGED]
        state.select(*columns, BUCKET).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(BUCKET).parquet(self._path("state", batch_id))

        fs, _ = self.store._fs_path(self.root)
        old = [record[t[BUCKET]] for t in touched if t[BUCKET] in record]
        replaced = [f"{self._path('state', r.batch_id)}/{BUCKET}={r[BUCKET]}" for r in old if r.filled and r.batch_id in self._written]
        for t in touched:
            newest = max(t.newest, record[t[BUCKET]].newest) if t[BUCKET] in record else t.newest
            filled = fs.exists(self.store._fs_path(f"{self._path('state', batch_id)}/{BUCKET}={t[BUCKET]}")[1])
            record[t[BUCKET]] = Row(t[BUCKET], batch_id, newest, bool(filled))
        self.spark.createDataFrame([tuple(r) for r in record.values()], RECORD).coalesce(1).write.mode("overwrite").parquet(self._path("commits", batch_id))
        # Readers may still use the files of the commit before; older ones go.
        for path in self._replaced:
            fs.delete(self.store._fs_path(path)[1], True)
        self._written.add(batch_id)
        self._replaced = replaced

    def start(self, source: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start reading the raw feed's Parquet files, a folder or a single file; stop and start again at any time."""
        reader = self.spark.readStream.schema(feed_schema(self.entity.name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        fs, path = self.store._fs_path(source)
        if fs.exists(path) and fs.getFileStatus(path).isFile():  # streams read folders
            reader, source = reader.option("pathGlobFilter", path.getName()), path.getParent().toString()
        writer = reader.parquet(source).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()
