"""How document filters interact, from relations of failing ids.

Each filter has a stored table of the documents that fail it.  What a filter removes after a given
set of others is its own table left-anti those of the others; what it finds already removed is the
left-semi part.  Filters applied in another order remove the same documents once the same ones
came before, so the joins cover sets of earlier filters and serve every order.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import new_scratch_dir

WORD_GAP = "[ \\t-\\r]+"
_HOT_SHARE = 10_000  # a text with more than this part of all rows is looked up by broadcast


def quality_filters() -> dict[str, Column]:
    """Failure conditions over a text: few words, few distinct words, many capitals, markup characters."""
    text, words = F.col("text"), F.col("words")
    count = F.size(words)
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * count.cast("long"),
        "C": 100 * (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The rows whose text, known by its ``digest``, also belongs to a smaller ``doc_id``.

    Texts that make up more than a ten-thousandth of all rows are at most ten thousand, so their
    smallest ids are broadcast; the others are joined on the digest.
    """
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    often = F.col("copies") * _HOT_SHARE > rows.agg(F.count(F.lit(1))).scalar()
    hot, others = F.broadcast(firsts.where(often).drop("copies")), firsts.where(~often).drop("copies")
    found = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(others, "digest"))
    return found.where("doc_id > first_id").drop("first_id")


def filter_interactions(
    documents: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, repeats: str = "E", part: str = "source"
) -> DataFrame:
    """What every filter removes in every order of the filters, per value of the column ``part``.

    ``filters`` maps one-letter names to failure conditions over ``text`` and its array ``words``;
    ``repeats`` names one more filter, which fails copies of a text with a smaller doc_id.  One row
    per part, ``filter_order`` and ``step``, with document counts: kept (after the step), removed
    (by it), redundant (failing its filter, removed earlier), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed, by label), and shapley (removed by the filter,
    summed over all orders).

    Null texts read as empty and null parts as the empty string.  Repeated rows count each; a
    document without a doc_id is nobody's copy.  Where labels are repeated, one that says so is
    enough.  Without documents there are no rows.  Other columns are ignored.
    """
    spark, folder = documents.sparkSession, new_scratch_dir(documents.sparkSession, "filters")
    conditions = quality_filters() if filters is None else filters
    names = sorted([*conditions, repeats])

    text = F.coalesce("text", F.lit(""))
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("words", F.filter(F.split("text", WORD_GAP), lambda w: w != ""))
    fails = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conditions.items()]))
    read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails")).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")

    # One table of failing ids per filter.  The text's digest belongs to the id, so that rows which
    # share a doc_id but not the text are documents of their own.
    said = lambda label: F.coalesce(F.max(F.col(label) == 1), F.lit(False)).alias(label)
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(said("quality"), said("toxic"))
    alone = checked.select("doc_id", "part", "digest", F.explode("fails").alias("filter"))
    copies = repeated_texts(checked.select("doc_id", "part", "digest")).withColumn("filter", F.lit(repeats))
    own_id = F.concat("digest", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")).alias("id")
    failing = alone.unionByName(copies).join(labelled, "doc_id", "left").select(own_id, "part", "quality", "toxic", "filter")
    failing.write.partitionBy("filter").parquet(f"{folder}/failing")
    failing = spark.read.schema("id binary, part string, quality boolean, toxic boolean, filter string").parquet(f"{folder}/failing").repartition("id")

    # Each failing id with every set of other filters that may have come before.
    sets = F.create_map(*[x for n in names for x in (F.lit(n), _sets([o for o in names if o != n]))])
    steps = failing.select("*", F.explode(sets[F.col("filter")]).alias("before")).alias("s")
    earlier = (F.col("s.id") == F.col("f.id")) & F.contains("s.before", "f.filter")
    ids = failing.select("id", "filter").alias("f")
    key, count = ["part", "filter", "before"], F.count(F.lit(1))
    removed = steps.join(ids, earlier, "left_anti").groupBy(*key).agg(count.alias("removed"), F.count_if("quality").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    redundant = steps.join(ids, earlier, "left_semi").groupBy(*key).agg(count.alias("redundant"))
    return _in_all_orders(removed.join(redundant, key, "full"), checked.groupBy("part").agg(count.alias("documents")), names)


def _sets(names: list[str]) -> Column:
    """All sets of names, each written in the order of the names."""
    return F.array(*[F.lit("".join(s)) for n in range(len(names) + 1) for s in combinations(names, n)])


def _in_all_orders(counts: DataFrame, parts: DataFrame, names: list[str]) -> DataFrame:
    """Lay the counts by filter and set before it out over the steps of every order, with zeros."""
    orders = F.array(*[F.lit("".join(o)) for o in permutations(names)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter"))
    steps = steps.where("filter != ''").withColumn("before", F.array_join(F.array_sort(F.split(F.expr("left(filter_order, at)"), "")), ""))
    zeros = ["removed", "redundant", "good_lost", "toxic_lost"]
    filled = steps.join(counts, ["part", "filter", "before"], "left").fillna(0, zeros)
    so_far = Window.partitionBy("part", "filter_order").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.partitionBy("part", "filter")
    last = F.length("before") == len(names) - 1
    return filled.select(
        "part", "filter_order", (F.col("at") + 1).alias("step"), (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        F.max(F.when(last, F.col("removed"))).over(everywhere).alias("unique_fails"), "good_lost", "toxic_lost", F.sum("removed").over(everywhere).alias("shapley"),
    )
