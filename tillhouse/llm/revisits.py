"""Web archive revisits: a capture answered "not modified" takes its content from an earlier one.

An as-of join by canonical URL finds the latest full response before each revisit.  If the
validators agree, the revisit gets that response's body, and its headers with those renewed that
a "not modified" answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Response headers that a 304 answer updates; all others describe the stored body.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "vary")
SLOT_SECONDS = 86_400  # captures of one URL are searched in slots of a day, so that a hot URL is split


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, www, default port, fragment, final slash and campaign parameters; parameters sorted."""
    part = lambda pattern: F.regexp_extract(F.trim(url), pattern, 1)
    host = F.regexp_replace(F.lower(part(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)")), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(part(r"^[^:/?#]+://[^/?#]*([^?#]*)"), "/+$", "")
    given = F.split(part(r"^[^?#]*\?([^#]*)"), "&")
    query = F.array_join(F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|fbclid|gclid)="))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then clash, the first stays."""
    headers = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    names = F.transform(F.map_keys(headers), F.lower)
    value = lambda n: F.element_at(F.map_values(headers), F.array_position(names, n).cast("int"))
    kept = F.array_distinct(names)
    return F.map_from_arrays(kept, F.transform(kept, value))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit among ``captures``.

    ``captures``: capture_id long, url string, fetched_at timestamp, revisit boolean,
    headers map<string,string>, digest string (of the body), body string.

    Result: capture_id, url, fetched_at, original_id, outcome, headers, body.  The outcome is

    * ``merged``: the latest response fetched before (not at the same time) agrees; of responses at one time, the highest id counts;
    * ``changed``: an entity tag, else a modification date, else a digest that both have differs;
    * ``unverified``: they have no validator in common;
    * ``missing``: there is no earlier response, or the revisit has no URL or time.

    Only ``merged`` revisits get a body and merged headers; others keep their own headers.  Equal rows are resolved each.
    """
    rows = captures.select(
        "capture_id", "url", "fetched_at", F.coalesce("revisit", F.lit(False)).alias("revisit"), _lower_names(F.col("headers")).alias("headers"), "digest"
    )
    tag = F.regexp_replace(F.element_at(F.col("headers"), "etag"), "^W/", "")
    rows = rows.select(
        "*", canonical_url(F.col("url")).alias("key"), F.unix_micros("fetched_at").alias("at"),
        F.struct(tag.alias("tag"), F.element_at("headers", "last-modified").alias("modified"), "digest").alias("validators"),
    )
    rows = rows.withColumn("slot", F.floor(F.col("at") / (SLOT_SECONDS * 1_000_000)))
    usable = F.col("key").isNotNull() & F.col("at").isNotNull()
    response = F.when(~F.col("revisit"), F.struct("at", "capture_id", "validators"))
    by_slot = rows.where(usable).groupBy("key", "slot").agg(F.max(response).alias("newest"))
    before = F.max("newest").over(W.partitionBy("key").orderBy("slot").rowsBetween(W.unboundedPreceding, -1))
    by_slot = by_slot.select("key", "slot", before.alias("carried"))
    earlier = F.max(response).over(W.partitionBy("key", "slot").orderBy("at").rangeBetween(W.unboundedPreceding, -1))
    known = rows.where(usable).drop("url", "headers").withColumn("same_slot", earlier).where("revisit").join(by_slot, ["key", "slot"])
    known = known.select("capture_id", "at", "validators", F.coalesce("same_slot", "carried").alias("original")).distinct()

    mine, theirs = F.col("validators"), F.col("original.validators")
    agrees = F.coalesce(*(mine[v] == theirs[v] for v in ("tag", "modified", "digest")))
    known = known.select(
        "capture_id", "at", "validators", F.col("original.capture_id").alias("original_id"),
        F.when(F.col("original").isNull(), "missing").when(agrees.isNull(), "unverified").when(agrees, "merged").otherwise("changed").alias("outcome"),
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("capture_id", "at", "validators")]
    revisits = rows.where("revisit").alias("r").join(known.alias("k"), same, "left").select(
        "r.capture_id", "url", "fetched_at", "headers", "original_id", F.coalesce("outcome", F.lit("missing")).alias("outcome")
    )
    bodies = captures.where(~F.coalesce("revisit", F.lit(False))).select(
        F.col("capture_id").alias("original_id"), _lower_names(F.col("headers")).alias("stored"), "body", F.lit("merged").alias("outcome")
    ).dropDuplicates(["original_id"])
    renewed = F.map_filter("headers", lambda k, v: k.isin(*RENEWED))
    kept = F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(renewed), k))
    merged = F.when(F.col("outcome") == "merged", F.map_concat(kept, renewed)).otherwise(F.col("headers"))
    return revisits.join(bodies, ["original_id", "outcome"], "left").select(
        "capture_id", "url", "fetched_at", "original_id", "outcome", merged.alias("headers"), "body"
    )
