"""Extremes and drawdowns over a row and the ``n - 1`` rows before it, at a constant cost per row.

Spark aggregates a sliding frame anew for every row. Here each key's rows are
cut into blocks of ``n``. A frame then is the end of one block and the start of
the next, and what is needed of both comes from running frames: the start is
summed up forwards, the end backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _blocks(df: DataFrame, key: str, order: str, n: int) -> tuple[DataFrame, Window, Window, Window]:
    """The rows with ``_row`` and ``_block``, and three windows: the key's rows, a block so far, a block from here on."""
    rows = Window.partitionBy(key).orderBy(order)
    df = df.withColumn("_row", F.row_number().over(rows) - 1).withColumn("_block", F.floor(F.col("_row") / n))
    block = Window.partitionBy(key, "_block")
    so_far = block.orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    from_here = block.orderBy(F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    return df, rows, so_far, from_here


def sliding_range(df: DataFrame, key: str, order: str, n: int, high: str, low: str) -> DataFrame:
    """Adds ``top`` and ``bottom``: the highest ``high`` and lowest ``low`` of the last ``n`` rows, or as many as there are."""
    cols = df.columns
    df, rows, so_far, from_here = _blocks(df, key, order, n)
    df = df.withColumn("_top", F.max(high).over(so_far)).withColumn("_bottom", F.min(low).over(so_far))
    df = df.withColumn("_rest_top", F.max(high).over(from_here)).withColumn("_rest_bottom", F.min(low).over(from_here))
    return df.select(
        *cols,
        F.greatest("_top", F.lag("_rest_top", n - 1).over(rows)).alias("top"),
        F.least("_bottom", F.lag("_rest_bottom", n - 1).over(rows)).alias("bottom"),
    )


def sliding_drawdown(df: DataFrame, key: str, order: str, n: int, value: str) -> DataFrame:
    """Adds ``drawdown``: the deepest fall from a peak within the last ``n`` rows, as a fraction; null for fewer rows."""
    cols = df.columns
    df, rows, so_far, from_here = _blocks(df, key, order, n)
    df = df.withColumn("_peak", F.max(value).over(so_far)).withColumn("_low", F.min(value).over(so_far))
    df = df.withColumn("_rest_peak", F.max(value).over(from_here)).withColumn("_rest_low", F.min(value).over(from_here))
    df = df.withColumn("_fall", F.min(F.try_divide(value, "_peak") - 1).over(so_far))
    df = df.withColumn("_rest_fall", F.min(F.try_divide("_rest_low", value) - 1).over(from_here))
    across = F.try_divide("_low", F.lag("_rest_peak", n - 1).over(rows)) - 1
    whole_block = F.col("_row") % n == n - 1
    fall = F.when(whole_block, F.col("_fall")).otherwise(F.least("_fall", F.lag("_rest_fall", n - 1).over(rows), across))
    return df.select(*cols, F.when(F.col("_row") >= n - 1, fall).alias("drawdown"))
