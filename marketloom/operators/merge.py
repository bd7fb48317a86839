"""Keyed merges on plain Parquet tables.

Last-wins and first-wins are decided by an explicit order key, never by
``dropDuplicates`` (which picks an arbitrary row). The winner per key is the
first row of ``row_number()`` over the key ordered by that order key. Spark
plans this as a window group limit on both sides of the shuffle, so every map
task ships at most one row per key (a key holding a third of the rows costs
one row per task, not all its rows on one reducer), and columns the caller
never reads are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.session import work_path


def _order(order: Sequence[str] | Column, descending: bool) -> list[Column]:
    cols = [order] if isinstance(order, Column) else [F.col(c) for c in order]
    return [F.desc_nulls_last(c) if descending else F.asc_nulls_first(c) for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] | Column, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest order key, nulls in its values included."""
    return _pick(df, keys, order, cols, descending=True)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] | Column, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest order key."""
    return _pick(df, keys, order, cols, descending=False)


def _pick(df, keys, order, cols, descending: bool) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending))
    ranked = df.withColumn("_pick_rn", F.row_number().over(w))
    return ranked.where(F.col("_pick_rn") == 1).select(*keys, *cols)


def upsert_latest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge a batch into a keyed table: new keys insert, matched keys take the batch row.

    Within the batch the greatest ``order`` wins. Every supplied column is
    overwritten, nulls included. Columns the batch does not carry keep their
    stored values.
    """
    latest = latest_by(batch, keys, order)
    if target is None:
        return latest
    keys = list(keys)
    supplied = [c for c in latest.columns if c not in keys]
    kept = [c for c in target.columns if c not in keys and c not in supplied]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys], F.lit(True).alias("_in_t"))
    b = latest.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in supplied], F.lit(True).alias("_in_b"))
    j = t.join(b, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in supplied:
        stored = F.col(f"_t_{c}") if c in target.columns else F.lit(None)
        out.append(F.when(F.col("_in_b").isNotNull(), F.col(f"_b_{c}")).otherwise(stored).alias(c))
    out += [F.col(f"_t_{c}").alias(c) for c in kept]
    return j.select(*out)


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update_cols: Sequence[str],
    as_of: str | None = None,
) -> DataFrame:
    """Merge a batch where a matched key changes only ``update_cols``.

    New keys insert with every column the batch supplies. A matched row keeps
    its other stored values; when the table has ``updated_at`` it is stamped
    with ``as_of`` (the current time when not given) on every match.
    """
    latest = latest_by(batch, keys, order)
    if target is None:
        return latest
    keys = list(keys)
    stamp = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys], F.lit(True).alias("_in_t"))
    b = latest.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in latest.columns if c not in keys], F.lit(True).alias("_in_b"))
    j = t.join(b, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in [c for c in target.columns if c not in keys]:
        stored = F.col(f"_t_{c}")
        supplied = F.col(f"_b_{c}") if c in latest.columns else F.lit(None)
        matched = F.col("_in_t").isNotNull() & F.col("_in_b").isNotNull()
        new = F.col("_in_t").isNull()
        if c == "updated_at":
            value = F.when(matched, stamp).when(new, F.coalesce(supplied, stamp)).otherwise(stored)
        elif c in update_cols:
            value = F.when(F.col("_in_b").isNotNull(), supplied).otherwise(stored)
        else:
            value = F.when(new, supplied).otherwise(stored)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def assign_ids(
    target: DataFrame | None, new_rows: DataFrame, id_col: str, group: str, order: Sequence[str], group_order: Sequence[str]
) -> DataFrame:
    """Give ``new_rows`` increasing surrogate ids above the stored maximum.

    Ids follow ``group_order`` across groups (for instance payloads by fetch
    time) and ``order`` within a group. The offsets come from one row per
    group, so only the small per-group counts are ordered globally; rows are
    numbered inside their own group. The ids are stable for the same input.
    """
    start = 0
    if target is not None:
        start = target.agg(F.max(id_col)).first()[0] or 0
    counts = new_rows.groupBy(group, *[c for c in group_order if c != group]).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*group_order, group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group).orderBy(*order)
    numbered = new_rows.withColumn("_rn", F.row_number().over(within)).join(offsets, group)
    return numbered.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("long")).drop("_rn", "_offset")


def insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add only keys not yet stored; within the batch the first row per key wins."""
    first = earliest_by(batch, keys, order)
    if target is None:
        return first
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table as Parquet and return it read back, which also cuts the lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result into a fresh folder under the shared checkpoint folder."""
    return write_table(df, work_path(spark, name))
