"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.session import work_path


def _to_least(links: DataFrame) -> DataFrame:
    """Links ``a``-``b`` with ``least``, the smallest of ``a`` and everything it is linked with.

    The smallest number is a partial aggregate, and the join back can be split, so a node may have any
    number of links.
    """
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in a link.

    ``links`` has integer columns ``a`` and ``b``. Each round links every node
    with the smallest one in reach and is written to the checkpoint folder, so
    a lost executor repeats one round at most. Repeated links and links of a
    node with itself change nothing.
    """
    spark = links.sparkSession
    current = links.select("a", "b").where("a is not null and b is not null")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        smaller = _to_least(down)
        starred = smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
        starred = starred.unionByName(smaller.select("a", F.col("least").alias("b"))).distinct()
        path = work_path(spark, "components")
        starred.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
