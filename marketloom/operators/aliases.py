"""Continuing a symbol's price series across renames and mergers.

An alias row says that ``old_symbol`` trades as ``new_symbol`` from
``effective_date``, one old share becoming ``ratio`` new shares (1 for a plain
rename). Chains (A became B, B later became C) are followed to the symbol in
use today, multiplying the ratios, with one small join per link of the
longest chain, however long it is. A symbol may be used again by another company:
each of its bars goes with the first change after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.merge import latest_by

PRICE_COLUMNS = ("open", "high", "low", "close")


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """For each old symbol and company: its final symbol, when its own series begins and ends, and the cumulative share ratio.

    ``since`` is the day of the symbol's change before, null for the first one. Of changes of a symbol on one day, one counts.
    """
    edges = aliases.select(
        F.col("old_symbol").alias("symbol"),
        F.col("new_symbol").alias("final_symbol"),
        F.col("effective_date").alias("until"),
        F.coalesce(F.col("ratio").cast("double"), F.lit(1.0)).alias("ratio"),
    )
    edges = latest_by(edges.where("symbol is not null and until is not null"), ["symbol", "until"], ["final_symbol", "ratio"])
    edges = edges.withColumn("since", F.lag("until").over(Window.partitionBy("symbol").orderBy("until")))
    paths = edges.withColumn("last_link", F.col("until"))
    while True:
        nxt = edges.select(
            F.col("symbol").alias("_via"), F.col("final_symbol").alias("_next"), F.col("until").alias("_until"), F.col("ratio").alias("_r"),
            F.col("since").alias("_since"),
        )
        # The path goes on with the first change of its symbol after its last link.
        first = (nxt._until > paths.last_link) & (nxt._since.isNull() | (nxt._since <= paths.last_link))
        step = paths.join(nxt, (paths.final_symbol == nxt._via) & first, "left")
        if step.where("_next is not null").isEmpty():
            return paths.drop("last_link")
        paths = step.select(
            "symbol",
            F.coalesce("_next", "final_symbol").alias("final_symbol"),
            "since",
            "until",
            (F.col("ratio") * F.coalesce("_r", F.lit(1.0))).alias("ratio"),
            F.coalesce("_until", "last_link").alias("last_link"),
        )


def stitch_symbol_history(bars: DataFrame, aliases: DataFrame) -> DataFrame:
    """Daily bars keyed by today's symbol, earlier names' bars carried over and share-adjusted.

    Bars an old symbol printed before its ``effective_date`` are attributed to
    its final symbol with prices divided and volume multiplied by the
    cumulative ratio. Where the final symbol has its own bar on the same date,
    its own bar wins. ``source_symbol`` tells where each row came from.
    """
    paths = resolve_aliases(aliases)
    own = paths.withColumnRenamed("symbol", "_old")
    within = (F.col("trade_date") < F.col("until")) & (F.col("since").isNull() | (F.col("trade_date") >= F.col("since")))
    moved = bars.join(own, (F.col("symbol") == F.col("_old")) & within, "left")
    carried = F.col("final_symbol").isNotNull()
    ratio = F.when(carried, F.col("ratio")).otherwise(F.lit(1.0))
    cols = [c for c in bars.columns if c not in ("symbol", "trade_date")]
    out = moved.select(
        F.when(carried, F.col("final_symbol")).otherwise(F.col("symbol")).alias("symbol"),
        "trade_date",
        *[(F.col(c) / ratio).alias(c) if c in PRICE_COLUMNS else (F.round(F.col(c) * ratio).cast("long").alias(c) if c == "volume" else F.col(c)) for c in cols],
        F.col("symbol").alias("source_symbol"),
        carried.cast("int").alias("_carried"),
    )
    # Own bars (not carried) rank first on a shared date.
    best = latest_by(out.withColumn("_own", 1 - F.col("_carried")), ["symbol", "trade_date"], ["_own", "source_symbol"])
    return best.drop("_carried", "_own")
