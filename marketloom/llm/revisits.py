"""Revisit records of a web archive resolved to the page that had not changed.

A server that answers "not modified" sends no page. Its record is joined as of
its time to the latest earlier full response for the same canonical address. If
the validators agree, the page is taken from there, with those headers renewed
that such an answer may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.addresses import canonical_url

# Headers that a "not modified" answer renews.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# An address is followed through time in spans of this length, each on its own.
SPAN_SECONDS = 86_400


def _by_name(headers: Column) -> Column:
    """Headers by lower-case name; the values of a repeated name are joined by commas, as HTTP has it.

    A map has no order, so they are sorted.
    """
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))

    def value(name: Column) -> Column:
        own = F.filter(entries, lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull())
        return F.when(F.size(own) > 0, F.array_join(F.array_sort(F.transform(own, lambda e: e["value"])), ", "))

    return F.map_from_arrays(names, F.transform(names, value))


def _etag(headers: str) -> Column:
    """The etag without the mark of a weak one, which a "not modified" answer may add or leave out."""
    return F.regexp_replace(F.trim(F.element_at(headers, F.lit("etag"))), "^W/", "")


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row for each revisit (status 304) with the page that it stands for.

    ``captures`` has capture_id, url, fetched_at, status, headers (a map) and
    body; status 200 is a full response. Returns capture_id, url, fetched_at,
    outcome, source_id, headers and body. The outcome is ``resolved``,
    ``changed`` (etag or, without one, last-modified disagree), ``unchecked``
    (no validator on both sides; the page is still taken) or ``missing`` (no
    earlier full response, no address or no time). Of full responses at the
    same time the one with the largest capture_id counts; one at the revisit's
    own time isn't earlier. Repeated rows of a capture_id count once. Header names
    may differ in case, and an etag may be weak on one side.
    """
    known = captures.select("capture_id", "url", "fetched_at", "status", _by_name(F.col("headers")).alias("headers"), "body")
    light = known.select(
        "capture_id",
        canonical_url(F.col("url")).alias("page"),
        F.col("fetched_at").alias("at"),
        F.col("status").alias("code"),
    ).where("page is not null and at is not null and code in (200, 304)")
    light = light.distinct().withColumn("span", F.floor(F.unix_timestamp("at") / span_seconds))
    full = F.when(F.col("code") == 200, F.struct("at", "capture_id"))
    # One address may hold a large part of all captures, so only one row per span goes through its whole history.
    ends = light.groupBy("page", "span").agg(F.max(full).alias("latest"))
    history = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "span", F.max("latest").over(history).alias("carried"))
    moments = light.groupBy("page", "span", "at").agg(F.max(full).alias("latest"))
    before = Window.partitionBy("page", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.select("page", "span", "at", F.max("latest").over(before).alias("near"))
    asked = light.where("code = 304").join(moments, ["page", "span", "at"]).join(carried, ["page", "span"])
    found = asked.select("capture_id", F.coalesce("near.capture_id", "carried.capture_id").alias("source_id"))

    revisits = known.where("status = 304").drop("body", "status").dropDuplicates(["capture_id"])
    pages = known.where("status = 200").dropDuplicates(["capture_id"])
    pages = pages.select(F.col("capture_id").alias("source_id"), F.col("headers").alias("old"), "body")
    joined = revisits.join(found.dropDuplicates(["capture_id"]), "capture_id", "left").join(pages, "source_id", "left")
    same = F.coalesce(
        _etag("headers") == _etag("old"),
        F.element_at("headers", F.lit("last-modified")) == F.element_at("old", F.lit("last-modified")),
    )
    outcome = F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    renewed = F.map_filter(F.coalesce("headers", F.expr("map()").cast("map<string,string>")), lambda k, _v: k.isin(*RENEWED))
    kept = F.map_filter(F.coalesce("old", F.expr("map()").cast("map<string,string>")), lambda k, _v: ~F.map_contains_key(renewed, k))
    merged = F.map_concat(kept, renewed)
    usable = F.col("outcome").isin("resolved", "unchecked")
    return joined.withColumn("outcome", outcome).select(
        "capture_id",
        "url",
        "fetched_at",
        "outcome",
        F.when(usable, F.col("source_id")).alias("source_id"),
        F.when(usable, merged).alias("headers"),
        F.when(usable, F.col("body")).alias("body"),
    )
