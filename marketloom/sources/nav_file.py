"""Scan of sectioned fund NAV text files.

A file is a header line, then blocks: a category line, an AMC line, and data
lines ``code;isin_payout;isin_growth;name;nav;date``. Category and AMC each
carry forward independently until the next line of their kind. Lines are
exploded with their position and the carry-forward is a running
``last(ignorenulls)`` over one file, so a file never leaves its partition
group and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import classify
from marketloom.functions import cleaning as C
from marketloom.operators.contracts import first_broken
from marketloom.sources.landed import ok_payloads

# Section lines that name a category rather than a fund house.
CATEGORY_MARKERS = ("Open Ended", "Close Ended", "Interval Fund Schemes")
HEADER_PREFIX = "Scheme Code"
NAV_DATE_FORMAT = "d-MMM-yyyy"


def nav_lines(payloads: DataFrame) -> DataFrame:
    """Every non-blank, non-header line of each file with its position and carried sections."""
    lines = payloads.select(
        "payload_id",
        "fetched_at",
        F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("pos", "raw"),
    ).select("payload_id", "fetched_at", "pos", C.strip("raw").alias("line"))
    lines = lines.where((F.col("line") != "") & ~F.col("line").startswith(HEADER_PREFIX))
    section = ~F.col("line").contains(";")
    is_category = F.lit(False)
    for marker in CATEGORY_MARKERS:
        is_category = is_category | F.col("line").contains(marker)
    w = Window.partitionBy("payload_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return lines.select(
        "payload_id",
        "fetched_at",
        "pos",
        "line",
        section.alias("is_section"),
        F.last(F.when(section & is_category, F.col("line")), ignorenulls=True).over(w).alias("category"),
        F.last(F.when(section & ~is_category, F.col("line")), ignorenulls=True).over(w).alias("amc_name"),
    )


def nav_file_scan(landed: DataFrame) -> DataFrame:
    """Data lines of every successful NAV file as typed rows, in input order.

    A data line has six or more fields, a code and a numeric NAV; rows whose
    date does not parse are dropped. ``isin_growth`` keeps the third field as
    given, '-' included.
    """
    kept = F.col("reason").isNull() | (F.col("reason") == "nav_date")
    return nav_records(landed).where(kept).drop("reason", "raw", "entity")


def nav_records(landed: DataFrame) -> DataFrame:
    """Every data line of the NAV files, with the reason if it is refused; ``pos`` counts all lines of its file."""
    lines = nav_lines(ok_payloads(landed, "nav_file").select("payload_id", "fetched_at", "body"))
    parts = F.transform(F.split(F.col("line"), ";"), lambda p: C.strip(p))
    data = lines.where(~F.col("is_section")).select("*", parts.alias("parts"))
    nav = F.replace(F.get("parts", 4), F.lit(","), F.lit("")).try_cast("double")
    code = F.get("parts", 0)

    def opt(i):
        return F.when(F.get("parts", i) != "", F.get("parts", i))

    rows = data.select(
        F.lit("nav_file").alias("entity"),
        F.col("line").alias("raw"),
        (F.size("parts") < 6).alias("short"),
        "payload_id",
        "fetched_at",
        "pos",
        code.alias("scheme_code"),
        opt(1).alias("isin_payout"),
        opt(2).alias("isin_growth"),
        F.get("parts", 3).alias("scheme_name"),
        nav.alias("nav"),
        F.try_to_date(F.get("parts", 5), NAV_DATE_FORMAT).alias("nav_date"),
        "amc_name",
        "category",
    )
    reason = first_broken(
        ("fields", F.col("short")),
        ("scheme_code", F.lower("scheme_code").isin("", "scheme code")),
        ("nav", F.col("nav").isNull()),
        ("nav_date", F.col("nav_date").isNull()),
    )
    return rows.withColumn("reason", reason).drop("short")


def conform_nav(rows: DataFrame) -> DataFrame:
    """Drop rows without a NAV date and add the plan class of the scheme name."""
    return rows.where(F.col("nav_date").isNotNull()).withColumn("plan", classify.plan_class("scheme_name"))
