"""As-of lookups: the version of a key that was valid when something happened.

Joining on the key and filtering on the validity range compares every row with every version of its
key.  That is the cheapest way while no key has many versions, and far too slow for a best seller
with thousands of prices.  Then rows and versions are laid side by side in time order instead, and
the last version is carried forward to the rows after it, so each row is touched once.

A key may hold a large share of all rows, so its time line is cut into days that are worked on
apart.  What the earlier days leave behind is one version per key and day, which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.history import within
from tillhouse.session import checkpoint_root

FEW_VERSIONS = 100  # of any key, up to which rows are compared with all of them


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    version_key: str,
    valid_from: str,
    valid_to: str,
    values: Sequence[str],
    where: Column | None = None,
    few: int = FEW_VERSIONS,
) -> DataFrame:
    """Add ``values`` of the version valid at each row's time; NULLs where there is none.

    A version is valid in ``[valid_from, valid_to)``, for ever if ``valid_to`` is NULL, and the
    versions of a key don't overlap.  Rows for which ``where`` isn't true get no version, nor do
    rows without a key or a time.  All rows are kept, repeated ones too.
    """
    wanted = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    most = versions.groupBy(version_key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (most or 0) <= few:
        names = {v: f"_version_{v}" for v in (version_key, valid_from, valid_to, *values)}
        renamed = versions.select(*[F.col(v).alias(n) for v, n in names.items()])
        valid = (F.col(key) == F.col(names[version_key])) & within(F.col(at), F.col(names[valid_from]), F.col(names[valid_to]))
        return rows.join(renamed, wanted & F.col(at).isNotNull() & valid, "left").select(*rows.columns, *[F.col(names[v]).alias(v) for v in values])

    checkpoint_root(rows.sparkSession)
    lines = rows.select(
        F.when(wanted, F.col(key)).alias("_key"), F.col(at).alias("_at"), F.lit(True).alias("_is_row"), F.struct("*").alias("_row")
    ).unionByName(
        versions.select(
            F.col(version_key).alias("_key"),
            F.col(valid_from).alias("_at"),
            F.lit(False).alias("_is_row"),
            F.struct(F.col(valid_to).alias("_until"), *values).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    # Written once, since the days are read twice; both readings keep this layout.
    lines = lines.withColumn("_day", F.col("_at").cast("date")).repartition("_key", "_day").checkpoint(eager=True)

    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = lines.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).filter("_is_row")

    left_by_day = lines.groupBy("_key", "_day").agg(F.max_by("_version", F.when(~F.col("_is_row"), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_by_day.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).filter("_carried is not null").drop("_last")

    found = same_day.join(carried, ["_key", "_day"], "left").withColumn("_version", F.coalesce("_version", "_carried"))
    valid = F.col("_key").isNotNull() & (F.col("_version._until").isNull() | (F.col("_at") < F.col("_version._until")))
    return found.select("_row.*", *[F.when(valid, F.col(f"_version.{v}")).alias(v) for v in values])
