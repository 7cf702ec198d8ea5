"""Exact n-gram Jaccard join with count-vector R-trees.

Every text becomes the set of its hashed word shingles.  The shingles are hashed into
groups, and two uses are made of the groups:

* **Finding clusters.**  Sets that reach the threshold differ in few shingles.  With more
  groups than possible differences, at least one group has the same content in both, so
  texts are joined on group contents.  Groups with equal content link texts to clusters
  that no qualifying pair can cross.  Passages that many texts share would join
  unrelated texts, so shingles known to be common are left out of the contents; equal groups
  stay equal without them.
* **Searching a cluster.**  Each text is a point: its shingle count per group.  Points
  are packed into an R-tree; the summed coordinate minima of two boxes bound the overlap of
  any pair inside, and only surviving pairs are verified on the full sets.

Clusters larger than a block are split: every block also holds the cluster's leader, and
texts that did not join the leader's component are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillhouse.llm import words as wd
from tillhouse.llm.graph import connected_components, materialize, shuffled_if_large, small_or_shuffled

BLOCK_ROWS = 2048
BLOCK_SHINGLES = 4_000_000
_LEAF = 32
_COORDINATES = 32
COMMON = 1_000_000
_OFTEN = 4  # texts among those of _COUNTED shingles
_COUNTED = 4_000_000


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, first = wd.shingles(wd.scan(texts, wd.NOT_SPACE), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _digest(s: np.ndarray) -> int:
    return int((wd.mix(s ^ np.uint64(0x5851F42D4C957F2D)) * (s | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def size_classes(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """The classes of sets of ``n`` shingles, each with the most differences of a qualifying pair in it.

    A class begins at one size and reaches so far that the partners of its smaller sizes are in it too.
    Classes are narrower for lower thresholds, which allow more differences.
    """
    low = 1
    while low <= n:
        after = max(low + 1, low + low * max(10, 4 * percent - 280) // 100)
        largest = (after - 1) * 100 // percent
        if n <= largest:
            yield low, (after - 1 + largest) * (100 - percent) // (100 + percent)
        low = after


def group_keys(s: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """One key per group content; sets that reach the threshold share at least one.

    ``common`` (sorted) may be any set of shingles.  Of ``k`` groups, ``must`` at least agree.  If
    fewer have no rare shingle, an agreeing one has some, and its rare content is its key.
    Otherwise, the groups without rare shingles have their whole content as a further key.
    """
    at = np.minimum(np.searchsorted(common, s), max(len(common) - 1, 0))
    rare = common[at] != s if len(common) else np.ones(len(s), bool)
    own = wd.mix(s)
    sums = np.zeros((2, len(s) + 1), np.uint64)
    np.cumsum(np.where(rare, own, np.uint64(0)), out=sums[0, 1:])
    np.cumsum(own, out=sums[1, 1:])
    out = []
    for low, differences in size_classes(len(s), percent):
        # Further groups, three times as many as will be empty, so that an empty one is rarely needed.
        k = differences + 1 + (2 + int(3 * differences * np.exp(-low / differences)) if differences else 0)
        must = k - differences
        group = ((s >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)  # ascending, as s is sorted
        edges = np.searchsorted(group, np.arange(k + 1, dtype=np.uint64))
        scarce, whole = sums[:, edges[1:]] - sums[:, edges[:-1]]
        name = wd.mix(np.arange(k, dtype=np.uint64) * np.uint64(1 << 32) + np.uint64(low))
        out.append(wd.mix(scarce + name)[scarce != 0])
        if (scarce == 0).sum() >= must:
            rest = scarce == 0
            if (whole == 0).sum() < must:
                rest &= whole != 0
            out.append(wd.mix(whole + name + np.uint64(1))[rest])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of shingles that occur in many different texts, at most ``COMMON`` of the most frequent.

    They only serve to tell texts apart sooner: results don't depend on which are found.
    """

    def count(batches):
        held, total, seen = [], 0, set()

        def often() -> pa.RecordBatch:
            own, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(own[n >= _OFTEN].view(np.int64)), pa.array(n[n >= _OFTEN])], ["shingle", "n"])

        for batch in wd.slices(batches):
            for s in _sets(batch["text"], size):
                if (mark := (len(s), _digest(s))) not in seen:
                    seen.add(mark)
                    held.append(s)
                    total += len(s)
            if total > _COUNTED:
                yield often()
                held, total = [], 0
        if total:
            yield often()

    counted = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "common-shingles")
    levels = counted.groupBy(F.floor(F.log2("n") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    least, room = None, COMMON
    for level, n in levels:
        if (room := room - n) < 0:
            break
        least = level
    if least is None:
        return np.empty(0, np.uint64)
    rows = counted.where(F.floor(F.log2("n") * 4) >= least).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _tree_join(counts: np.ndarray, n: np.ndarray, sets: list[np.ndarray], part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the points that join different parts; pairs of one part need no check.

    Leaves hold neighbouring points, and a leaf pair is opened only if its boxes may hold a link.
    """
    order = np.lexsort((*counts.T[:2], n))
    leaves = [order[i : i + _LEAF] for i in range(0, len(order), _LEAF)]
    high = np.array([counts[x].max(0) for x in leaves])
    least = np.array([n[x].min() for x in leaves])
    part, links = part.copy(), []
    for i, own in enumerate(leaves):
        bound = np.minimum(high[i], high[i:]).sum(1)
        for j in np.flatnonzero((100 + percent) * bound >= percent * (least[i] + least[i:])) + i:
            other = leaves[j]
            if (part[own] == part[other[0]]).all() and (part[other] == part[other[0]]).all():
                continue
            overlap = np.minimum(counts[own][:, None, :], counts[other][None, :, :]).sum(2)
            may = (100 + percent) * overlap >= percent * (n[own][:, None] + n[other][None, :])
            for a, b in zip(*np.nonzero(may)):
                x, y = own[a], other[b]
                if part[x] == part[y]:
                    continue
                both = np.concatenate([sets[x], sets[y]])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    part[part == part[y]] = part[x]
                    links.append((x, y))
    return links


def shingle_components(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Texts are lower-cased (A-Z) and split at white space; a document's set is its distinct
    ``size``-word shingles (the whole sequence if shorter).  Documents link when
    100 * intersection >= ``percent`` * union; ``component_id`` is the smallest id reachable by
    links, itself included.  Null, empty and blank texts have no shingles and link with nothing.
    Other columns are ignored; repeated ids yield repeated rows.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), "text")

    common = documents.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def summarize(batches):
        for batch in wd.slices(batches):
            sets = _sets(batch["text"], size)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "digest"],
            )

    def keys(batches):
        seen: set[tuple[int, int]] = set()  # copies in this partition have the same keys
        for batch in wd.slices(batches):
            ids, own = [], []
            for doc, s in zip(batch["doc_id"].to_pylist(), _sets(batch["text"], size)):
                if doc is None or not len(s) or (mark := (len(s), _digest(s))) in seen:
                    continue
                seen.add(mark)
                own.append(group_keys(s, common.value, percent))
                ids.append(np.full(len(own[-1]), doc, np.int64))
            if ids:
                yield pa.record_batch([pa.array(np.concatenate(own).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "doc_id"])

    summary = materialize(docs.mapInArrow(summarize, "doc_id long, n_shingles long, digest long"), "shingle-sets")
    n = summary.count()
    copies = summary.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("rep"))
    reps = materialize(
        summary.join(shuffled_if_large(copies, n), ["n_shingles", "digest"], "left").select(
            "doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")
        ),
        "shingle-representatives",
    )
    first = F.first("doc_id").over(W.partitionBy("key").orderBy("doc_id").rowsBetween(W.unboundedPreceding, 0))
    near = docs.mapInArrow(keys, "key long, doc_id long").select(F.col("doc_id").alias("a"), first.alias("b"))
    near = materialize(near.where("a <> b").distinct(), "shingle-neighbours")
    rep_of = reps.select("doc_id", "rep").distinct()
    for end in ("a", "b"):
        near = near.join(shuffled_if_large(rep_of.toDF(end, f"r{end}"), n), end)
    near = near.select(F.col("ra").alias("a"), F.col("rb").alias("b"))
    links = _verified(docs, reps, materialize(connected_components(near), "shingle-clusters"), size, percent)
    parts = connected_components(links)
    return (
        reps.join(shuffled_if_large(parts, n), reps["rep"] == parts["id"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    )


def texts_with_places(docs: DataFrame, held: DataFrame) -> DataFrame:
    """The documents that ``held`` (written; doc_id, places) lists, with their places.

    Only ids are broadcast, since a table of places with hundreds of thousands of rows takes more memory
    than a driver has to spare.  They leave only the texts of cluster members to be shuffled.
    """
    ids = small_or_shuffled(held.select("doc_id"))
    return docs.join(ids, "doc_id", "left_semi").join(held.hint("merge"), "doc_id")


def _verified(docs: DataFrame, reps: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) inside clusters that connect the same texts as all links do."""
    sized = shuffled_if_large(reps.select("doc_id", "n_shingles").distinct(), reps.count())
    members = clusters.toDF("doc_id", "cluster").join(sized, "doc_id")
    sizes = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(shuffled_if_large(sizes, clusters.count()), "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    members = materialize(members.select("doc_id", "cluster", "blocks", "block"), "shingle-members")

    def with_sets(batches):
        for batch in wd.slices(batches):
            sets = [s.tobytes() for s in _sets(batch["text"], size)]
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch[c] for c in rest), pa.array(sets, pa.binary())], [*rest, "hashes"])

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        ids, part = table["doc_id"].to_numpy(), table["part"].to_numpy()
        counts = np.array([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=_COORDINATES) for s in sets])
        pairs = _tree_join(counts, np.array([len(s) for s in sets]), sets, part, percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in pairs], pa.int64()), "b": pa.array([ids[y] for _, y in pairs], pa.int64())})

    def linked(rows: DataFrame) -> DataFrame:
        """rows: doc_id, cluster, block, chunk, part; texts are looked up once per document."""
        held = rows.groupBy("doc_id").agg(F.collect_set(F.struct("cluster", "block", "chunk", "part")).alias("places"))
        held = materialize(held, "shingle-places")
        texts = texts_with_places(docs, held)
        kinds = "doc_id long, places array<struct<cluster:long,block:long,chunk:long,part:long>>, hashes binary"
        sets = texts.select("doc_id", "places", "text").mapInArrow(with_sets, kinds)
        placed = sets.select("doc_id", "hashes", F.explode("places").alias("p")).select("p.*", "doc_id", "hashes")
        return materialize(placed.groupBy("cluster", "block", "chunk").applyInArrow(link, "a long, b long"), "shingle-links")

    zero = F.lit(0).cast("long")
    leaders = members.groupBy("cluster", "blocks").agg(F.min("doc_id").alias("doc_id")).where("blocks > 1")
    guests = leaders.select("doc_id", "cluster", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"))
    rows = members.select("doc_id", "cluster", "block").union(guests).distinct()
    links = linked(rows.select("doc_id", "cluster", "block", zero.alias("chunk"), F.col("doc_id").alias("part")))
    split = members.where("blocks > 1")
    if split.isEmpty():
        return links
    parts = connected_components(links)
    split = split.join(parts, split["doc_id"] == parts["id"], "left").withColumn("part", F.coalesce("component", "doc_id"))
    strays = split.join(leaders.select("cluster", F.col("doc_id").alias("leader")), "cluster").where("part <> leader")
    chunks = strays.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks"))
    strays = strays.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks"))
    guests = strays.select("doc_id", "cluster", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"), "chunk", "part")
    hosts = split.join(chunks, "cluster").select("doc_id", "cluster", "block", F.explode(F.sequence(zero, F.col("chunks") - 1)).alias("chunk"), "part")
    return links.union(linked(guests.union(hosts).distinct()))


def keep_one_per_component(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the smallest id stays.

    Documents without words have no duplicates and stay; so do rows with a null id.
    """
    parts = shingle_components(documents, size, percent)
    dropped = materialize(parts.where("component_id <> doc_id").select("doc_id").distinct(), "near-duplicates")
    return documents.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(documents.columns)
