"""As-of joins without a range join.

Both sides are unioned into one time-ordered stream per key, and the right
side's values are carried to each left row with ``last``/``first`` ignoring
nulls over a running window. That is one shuffle by key and no pairwise
blow-up, whatever the number of right rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stream(left: DataFrame, right: DataFrame, keys, left_time, right_time, values, right_first: bool):
    keys = list(keys)
    lcols = [c for c in left.columns]
    l = left.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(left_time).alias("_t"),
        F.lit(0 if not right_first else 1).alias("_side"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*values)).schema[0].dataType).alias("_r"),
    )
    r = right.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(right_time).alias("_t"),
        F.lit(1 if not right_first else 0).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in values]).alias("_r"),
    )
    return l.unionByName(r), [f"_k{i}" for i in range(len(keys))], lcols


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    inclusive: bool = True,
    prefix: str = "",
) -> DataFrame:
    """Each left row with the values of the latest right row at or before (or strictly before) its time."""
    values = list(values)
    stream, kcols, lcols = _stream(left, right, keys, left_time, right_time, values, right_first=inclusive)
    w = Window.partitionBy(*kcols).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = stream.withColumn("_v", F.last("_r", ignorenulls=True).over(w)).where(F.col("_l").isNotNull())
    return carried.select(*[F.col("_l")[c].alias(c) for c in lcols], *[F.col("_v")[c].alias(prefix + c) for c in values])


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    inclusive: bool = True,
    prefix: str = "",
) -> DataFrame:
    """Each left row with the values of the earliest right row at or after (or strictly after) its time."""
    values = list(values)
    stream, kcols, lcols = _stream(left, right, keys, left_time, right_time, values, right_first=not inclusive)
    # For the forward direction the right row must sort after the left one when
    # the join is strict, and before it when inclusive. The stream is walked
    # newest first so the carry is a running frame: a frame running to the end
    # of the partition would be re-aggregated for every row.
    w = (
        Window.partitionBy(*kcols)
        .orderBy(F.desc("_t"), F.desc("_side"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried = stream.withColumn("_v", F.last("_r", ignorenulls=True).over(w)).where(F.col("_l").isNotNull())
    return carried.select(*[F.col("_l")[c].alias(c) for c in lcols], *[F.col("_v")[c].alias(prefix + c) for c in values])
