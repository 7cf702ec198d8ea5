"""The layered table store: one Parquet folder per table.

Layers follow the warehouse: ``raw``, ``validated``, ``quarantine``,
``curated`` (dimensions and fact), ``analytics`` (KPIs), ``changes`` (change
feeds) and ``work`` (materialized intermediates).  Parquet has no row-level
writes, so a table is replaced whole; a plan never overwrites a path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import COMPRESSION


class TableStore:
    """Read, write and empty tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, layer: str, name: str) -> bool:
        fs, p = self._fs_path(self.path(layer, name))
        return bool(fs.exists(p))

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).option("compression", COMPRESSION).parquet(self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def write_and_read(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` and return the written table (cuts the lineage)."""
        self.write(df, layer, name)
        return self.read(layer, name)

    def truncate(self, layer: str, name: str) -> None:
        """Empty a table, keeping its schema."""
        schema = self.read(layer, name).schema
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, name))

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    # Stream positions and loaded-file records, by generation -----------------

    def generation(self) -> int:
        """The current stream generation (0 until the first reset)."""
        if not self.exists("streams", "_generation"):
            return 0
        return int(self.read("streams", "_generation").agg({"generation": "max"}).collect()[0][0])

    def next_generation(self) -> int:
        """Start a new generation: later streams use fresh positions and file records."""
        g = self.generation() + 1
        self.spark.range(1).selectExpr(f"{g} AS generation").write.mode("overwrite").parquet(
            self.path("streams", "_generation")
        )
        return g

    def stream_path(self, name: str) -> str:
        """Checkpoint or state folder of a stream in the current generation."""
        return self.path("streams", f"gen-{self.generation()}/{name}")
