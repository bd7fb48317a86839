"""Blocked addresses, by the list entries in force when each page was fetched.

List entries are dated: an entry is added, and may be removed and added again.
They become validity intervals, and each capture is joined as of its time with
the intervals of its host, of the domains above it, and of its address's path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.addresses import canonical_url


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was in force, from rows of ``entry``, ``listed`` (added or removed) and ``changed_at``.

    Returns entry, valid_from and valid_to (exclusive, null while in force). Of
    changes at the same time, a removal counts. Entries are host names, or hosts
    with a path; case, scheme and ``www.`` don't matter. Rows with a null are
    ignored.
    """
    address = F.when(F.col("entry").contains("://"), F.col("entry")).otherwise(F.concat(F.lit("http://"), F.trim("entry")))
    dated = changes.select(canonical_url(address).alias("entry"), "listed", "changed_at").dropna()
    dated = dated.groupBy("entry", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("entry").orderBy("changed_at")
    turns = dated.withColumn("was", F.lag("listed").over(history)).where(F.col("listed") != F.coalesce("was", F.lit(False)))
    turns = turns.withColumn("valid_to", F.lead("changed_at").over(history))
    return turns.where("listed").select("entry", F.col("changed_at").alias("valid_from"), "valid_to")


def _names(page: Column) -> Column:
    """Everything an entry may name to cover a page: its host, the domains above, and each step of its path.

    An entry without a port covers all ports.
    """
    return F.array_distinct(F.concat(_parts_of(page), _parts_of(F.regexp_replace(page, r"^([^/?:]*):\d+", "$1"))))


def _parts_of(page: Column) -> Column:
    address = F.split(page, r"[/?]", 2)[0]
    labels = F.split(address, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    parts = F.split(F.split(page, r"\?", 2)[0], "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.concat(domains, paths, F.array(page))


def check_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture with the entry that blocked it at its time, if any.

    ``captures`` has capture_id, url and fetched_at; ``changes`` is what
    ``validity_intervals`` takes. Returns capture_id, url, fetched_at, blocked
    and entry: of several entries in force, the longest, then the first in
    order. Without an address or time, blocked is null. Repeated rows stay.
    """
    span = F.struct("valid_from", "valid_to")
    entries = validity_intervals(changes).groupBy("entry").agg(F.collect_list(span).alias("intervals"))
    asked = captures.select("url", "fetched_at").distinct().where("url is not null and fetched_at is not null")
    asked = asked.withColumn("page", canonical_url(F.col("url"))).where("page is not null")
    named = asked.select("url", "fetched_at", F.explode(_names(F.col("page"))).alias("entry"))
    at = F.col("fetched_at")
    in_force = F.exists("intervals", lambda i: (i["valid_from"] <= at) & (i["valid_to"].isNull() | (at < i["valid_to"])))
    hits = named.join(entries, "entry").where(in_force).groupBy("url", "fetched_at")
    hits = hits.agg(F.min_by("entry", F.struct(-F.length("entry"), "entry")).alias("entry"))
    rows = captures.select("capture_id", "url", "fetched_at").join(hits, ["url", "fetched_at"], "left")
    known = canonical_url(F.col("url")).isNotNull() & F.col("fetched_at").isNotNull()
    return rows.select("capture_id", "url", "fetched_at", F.when(known, F.col("entry").isNotNull()).alias("blocked"), "entry")
