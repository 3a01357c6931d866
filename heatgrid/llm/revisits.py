"""Crawl records that say "not modified", resolved to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.operators.positions import with_positions

#: Header fields that a "not modified" answer may replace in the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Moments of a page that are searched together at most.
RANGE = 10_000
#: Query parameters that don't change what a page shows.
TRACKING = r"(?i)^(utm_[^=]*|gclid|fbclid)(=.*)?$"


def canonical_url(url: Column) -> Column:
    """One form for the spellings of a URL that lead to the same page.

    Scheme, ``www.``, default ports, fragment, tracking parameters and slashes
    at the end go; the host is lower-case and parameters are sorted.  Null stays
    null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://(www\\.)?", "")
    place = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, "(?s)^[^/]*(.*)$", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, "(?s)\\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header fields in order of their lower-case names; of a repeated one the last value counts."""
    fields = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e.key).alias("name"), e.value.alias("value")))
    kept = F.filter(fields, lambda f, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda g: g["name"] == f["name"]))
    return F.coalesce(F.array_sort(kept), F.array().cast("array<struct<name:string,value:string>>"))


def _value(fields: Column, name: str) -> Column:
    return F.element_at(F.map_from_entries(fields), name)


def time_ranges(moments: DataFrame) -> DataFrame:
    """Each page's moments (page, at) with the number of their time range, which holds ``RANGE`` of them at most."""
    numbered = with_positions(moments, ["page"], [F.col("at").asc()])
    return numbered.withColumn("range", F.floor((F.col("position") - 1) / F.lit(RANGE))).drop("position")


def _latest_earlier(moments: DataFrame) -> DataFrame:
    """(page, at, full): the last response before each moment, from its own time range or carried over from earlier ones."""
    ranged = time_ranges(moments)
    before = (Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy("page").orderBy("range").rowsBetween(*before)
    carried = ranged.groupBy("page", "range").agg(F.max("last").alias("last"))
    carried = carried.select("page", "range", F.max("last").over(earlier_ranges).alias("carried"))
    earlier = Window.partitionBy("page", "range").orderBy("at").rowsBetween(*before)
    within = ranged.withColumn("own", F.max("last").over(earlier))
    return within.join(carried, ["page", "range"]).select("page", "at", F.coalesce("own", "carried").alias("full"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Pair every "not modified" record with the latest earlier full response of its page.

    ``records`` has record_id, url, captured_at (timestamp), revisit (boolean),
    headers (map) and payload_digest.  Returns one row per revisit: record_id,
    url, captured_at, refers_to (record_id of the response), status, headers
    and payload_digest of the resolved page.  status is

    * ``resolved``: every validator that both sides have (digest, strong or weak
      ETag, else Last-Modified) agrees; headers are the response's with the
      permitted fields taken from the revisit,
    * ``changed``: a validator differs, so the response isn't what was confirmed,
    * ``missing``: there is no earlier response, or no URL or time to find it by.

    Unless resolved, headers and payload_digest are the revisit's own.  Of
    responses captured at the same moment the greatest record_id counts, and a
    response at the very moment of a revisit isn't earlier.  Repeated rows stay.

    A page with very many captures is spread over many tasks, however close in
    time they are.
    """
    known = records.select(
        "record_id", "url", "captured_at", "payload_digest", F.coalesce("revisit", F.lit(False)).alias("revisit"),
        _lower_names(F.col("headers")).alias("fields"), canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"),
    )
    response = F.when(~F.col("revisit"), F.struct("at", "record_id", "fields", "payload_digest"))
    known = known.withColumn("response", response)
    findable = F.col("page").isNotNull() & F.col("at").isNotNull()

    moments = known.where(findable).groupBy("page", "at").agg(F.max("response").alias("last"))
    found = known.where(findable & F.col("revisit")).join(_latest_earlier(moments), ["page", "at"])
    lost = known.where(~findable & F.col("revisit")).withColumn("full", F.lit(None).cast(known.schema["response"].dataType))
    columns = ["record_id", "url", "captured_at", "payload_digest", "fields", "full"]
    paired = found.select(*columns).unionByName(lost.select(*columns))

    def differs(a: Column, b: Column) -> Column:
        return F.coalesce(a != b, F.lit(False))

    tag = [F.regexp_replace(_value(f, "etag"), "^W/", "") for f in (F.col("fields"), F.col("full.fields"))]
    dates = [_value(f, "last-modified") for f in (F.col("fields"), F.col("full.fields"))]
    no_tags = tag[0].isNull() | tag[1].isNull()
    changed = differs(F.col("payload_digest"), F.col("full.payload_digest")) | differs(*tag) | no_tags & differs(*dates)
    status = F.when(F.col("full").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    sent = F.filter("fields", lambda f: f["name"].isin(*UPDATED_HEADERS))
    stored = F.filter("full.fields", lambda f: ~F.exists(sent, lambda s: s["name"] == f["name"]))
    resolved = F.col("status") == "resolved"
    return paired.withColumn("status", status).select(
        "record_id",
        "url",
        "captured_at",
        F.col("full.record_id").alias("refers_to"),
        "status",
        F.map_from_entries(F.when(resolved, F.concat(stored, sent)).otherwise(F.col("fields"))).alias("headers"),
        F.when(resolved, F.coalesce("full.payload_digest", "payload_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )
