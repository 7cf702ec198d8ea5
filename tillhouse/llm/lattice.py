"""Near-duplicate embeddings by E8 lattice hashing.

In each of several tables, a vector is projected at random to a few eight-dimensional points, and
each point is decoded to the nearest point of the E8 lattice.  The decoded points together name a
cell; the neighbouring cells, in which one point takes the nearest alternative, are probed too.
Vectors that meet in a cell are compared by cosine: first each with two others, which joins most
of what belongs together, then all pairs that are still in different components, in blocks.
Inside each final component all pairs are compared in blocks, which counts every link of its members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillhouse.llm.graph import connected_components, materialize
from tillhouse.llm.words import mix

COSINE = 0.95
TABLES = 16
POINTS = 3  # lattice points per cell name; more make cells smaller
SCALE = 0.25
BLOCK_ROWS = 2048
_ROWS = 4096  # vectors hashed at a time


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The closest whole-number points with an even sum (the lattice D8)."""
    r = np.rint(x)
    error = x - r
    odd = np.flatnonzero(r.sum(1) % 2)
    worst = np.abs(error[odd]).argmax(1)
    r[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return r


def decode_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of E8 and the nearest of the other half of the lattice, both doubled to integers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return tuple((2 * np.where(c, whole, half)).astype(np.int64) for c in (closer, ~closer))


def cell_keys(unit: np.ndarray, tables: int = TABLES, points: int = POINTS, scale: float = SCALE, seed: int = 5) -> np.ndarray:
    """Keys of each vector's own and neighbouring cells in all tables: [vector, tables * (points + 1)]."""
    rng, keys = np.random.default_rng(seed), []
    odd = mix(np.arange(1, 8 * points + 1, dtype=np.uint64)) | np.uint64(1)
    for table in range(tables):
        rows = rng.normal(size=(8 * points, unit.shape[1]))
        y = unit @ (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T / scale
        own, change = np.full(len(unit), table + 1, np.uint64), []
        for p in range(points):
            near, other = (mix((x.astype(np.uint64) * odd[8 * p : 8 * p + 8]).sum(1, dtype=np.uint64)) for x in decode_e8(y[:, 8 * p : 8 * p + 8]))
            own += near
            change.append(other - near)
        keys += [mix(own), *(mix(own + c) for c in change)]
    return np.stack(keys, 1)


def _units(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    v = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def _block_pairs(rows: DataFrame, *columns: str) -> DataFrame:
    """Every row once for each pair (``low``, ``high``) of its group's ``blocks`` in which its ``own`` block takes part."""
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    rows = rows.select(*columns, "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return rows.select(*columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a pair's low and high block."""
    own = table["own"].to_numpy()
    return np.flatnonzero(own == table["low"][0].as_py()), np.flatnonzero(own == table["high"][0].as_py())


def vector_links(embeddings: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link at a cosine of at least ``cosine``, computed in double precision.  ``component_id``
    is the smallest id reachable by links and ``kept`` marks the vector with that id.  Null, empty and zero vectors and
    those with null or non-finite components have no links.  Vectors of different lengths don't link.
    Equal vectors are one point with a weight, so their pairs are never listed.  An empty table gives no rows.
    """
    vectors = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    points = materialize(vectors.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vectors")

    def cells(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch["v"]], int)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for at in range(0, own.num_rows, _ROWS):
                    part = own.slice(at, _ROWS)
                    keys = cell_keys(_units(part["v"])) + np.uint64(size)
                    starts = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                    yield pa.record_batch([part["id"], pa.ListArray.from_arrays(starts, keys.ravel().view(np.int64))], ["id", "cells"])

    placed = materialize(points.select("id", "v").mapInArrow(cells, "id long, cells array<long>"), "vector-cells")
    in_cell = W.partitionBy("cell").orderBy("id")
    met = placed.select("id", F.explode("cells").alias("cell")).select(
        F.col("id").alias("b"),
        F.first("id").over(in_cell.rowsBetween(W.unboundedPreceding, 0)).alias("first"),
        F.lag("id").over(in_cell).alias("last"),
    )
    pairs = met.where("first <> b").select("b", F.explode(F.array("first", "last")).alias("a")).where("a <> b").distinct()

    def verify(batches):
        for batch in batches:
            if batch.num_rows:
                close = [len(x) == len(y) for x, y in zip(batch["va"], batch["vb"])]
                batch = batch.filter(pa.array(close))
                sizes = np.array([len(v) for v in batch["va"]], int)
                for size in np.unique(sizes):
                    own = batch.filter(pa.array(sizes == size))
                    near = np.einsum("ij,ij->i", _units(own["va"]), _units(own["vb"])) >= cosine
                    yield own.select(["a", "b"]).filter(pa.array(near))

    side = lambda c: points.select(F.col("id").alias(c), F.col("v").alias(f"v{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "va", "vb")
    parts = materialize(connected_components(both.mapInArrow(verify, "a long, b long")), "vector-components")

    def join_parts(table: pa.Table) -> pa.Table:
        """One link for each two components that have any between two blocks of a cell, or within one."""
        unit, part, ids = _units(table["v"]), table["part"].to_numpy(), table["id"].to_numpy()
        low, high = _sides(table)
        a, b = np.nonzero((unit[low] @ unit[high].T >= cosine) & (part[low][:, None] != part[high][None, :]))
        a, b = low[a], high[b]
        _, one = np.unique(np.stack([part[a], part[b]], 1), axis=0, return_index=True)
        return pa.table({"a": ids[a[one]], "b": ids[b[one]]})

    # Up to three vectors in a cell have all been compared.
    known = placed.join(parts, "id", "left").select("id", F.coalesce("component", "id").alias("part"), F.explode("cells").alias("cell"))
    crowded = known.groupBy("cell").agg(F.count("*").alias("n"), F.min("part").alias("least"), F.max("part").alias("most"))
    crowded = crowded.where("n > 3 and least < most").select("cell", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    rows = _block_pairs(known.join(crowded, "cell"), "cell", "id", "part").join(points, "id").withColumn("size", F.size("v"))
    more = rows.groupBy("cell", "size", "low", "high").applyInArrow(join_parts, "a long, b long")
    parts = connected_components(parts.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    parts = materialize(parts, "vector-components")

    blocks = parts.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    members = _block_pairs(parts.join(blocks, "component").join(points, "id"), "component", "id", "weight", "v")

    def count(table: pa.Table) -> pa.Table:
        """Links between two blocks of a component, or within one."""
        unit, weight = _units(table["v"]), table["weight"].to_numpy()
        low, high = _sides(table)
        near = unit[low] @ unit[high].T >= cosine
        links = np.zeros(len(unit), np.int64)
        if table["low"][0] == table["high"][0]:
            np.fill_diagonal(near, False)
        else:
            links[high] = weight[low] @ near
        links[low] = near @ weight[high]
        return pa.table({"id": table["id"], "linked": pa.array(links)})

    linked = members.groupBy("component", "low", "high").applyInArrow(count, "id long, linked long")
    linked = linked.groupBy("id").agg(F.sum("linked").alias("linked")).join(parts, "id")
    result = points.join(linked, "id", "left").select(
        "v", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("c")
    )
    found = vectors.where(usable).join(result, "v").select("vec_id", "n", "c")
    rest = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("c"))
    return found.unionByName(rest).select(
        "vec_id", F.col("n").alias("n_links"), F.col("c").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("c"), F.lit(True)).alias("kept")
    )
