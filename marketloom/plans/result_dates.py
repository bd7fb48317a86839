"""When companies publish their results: estimates from their habits, and board meetings that settle the date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.plans.ingest import board_meetings
from marketloom.tables import catalog

QUARTER_MONTHS = 3


def _quarter_after(date: str) -> F.Column:
    return F.last_day(F.add_months(date, QUARTER_MONTHS))


def estimated_dates(results: DataFrame, quarters: int = 4) -> DataFrame:
    """Every reported quarter of each company and the one to come, with the date its results are due by habit.

    The habit is the median delay after the quarter's end over the ``quarters``
    quarters before; a half day counts as a whole one.
    """
    reported = results.groupBy("symbol", "period_end_date").agg(F.min("result_date").alias("reported_date"))
    coming = reported.groupBy("symbol").agg(_quarter_after(F.max("period_end_date")).alias("period_end_date"))
    every = reported.unionByName(coming, allowMissingColumns=True)
    before = Window.partitionBy("symbol").orderBy("period_end_date").rowsBetween(-quarters, -1)
    # At most as many delays as ``quarters``; nulls are left out.
    delays = F.array_sort(F.collect_list(F.datediff("reported_date", "period_end_date")).over(before))
    every = every.withColumn("delays", delays).withColumn("n", F.size("delays"))
    low = F.get("delays", F.floor((F.col("n") - 1) / 2).cast("int"))
    high = F.get("delays", F.floor(F.col("n") / 2).cast("int"))
    delay = F.when(F.col("n") > 0, F.floor((low + high + 1) / 2).cast("int"))
    return every.select("symbol", "period_end_date", F.date_add("period_end_date", delay).alias("estimated_date"), "reported_date")


def expected_dates(results: DataFrame, meetings: DataFrame) -> DataFrame:
    """The estimated dates, each overridden by the board meeting nearest to it before the next quarter's end.

    ``meetings`` has a ``symbol`` and a ``meeting_date``. Each meeting is looked
    up under the four months in which its quarter may have ended, so meetings
    and quarters meet in an equi-join.
    """
    estimates = estimated_dates(results)
    back = F.explode(F.sequence(F.lit(0), F.lit(QUARTER_MONTHS)))
    candidates = meetings.select("symbol", "meeting_date", back.alias("back")).select(
        "symbol", "meeting_date", F.last_day(F.add_months("meeting_date", -F.col("back"))).alias("month")
    )
    near = estimates.withColumn("month", F.last_day("period_end_date")).join(candidates, ["symbol", "month"])
    near = near.where((F.col("meeting_date") > F.col("period_end_date")) & (F.col("meeting_date") <= _quarter_after("period_end_date")))
    distance = F.coalesce(F.abs(F.datediff("meeting_date", "estimated_date")), F.lit(0))
    nearest = near.groupBy("symbol", "period_end_date").agg(
        F.min(F.struct(distance.alias("days"), "meeting_date"))["meeting_date"].alias("meeting_date")
    )
    expected = F.coalesce("meeting_date", "estimated_date")
    return estimates.join(nearest, ["symbol", "period_end_date"], "left").select(
        "symbol",
        "period_end_date",
        "estimated_date",
        "meeting_date",
        expected.alias("expected_date"),
        F.col("meeting_date").isNotNull().alias("confirmed"),
        "reported_date",
        F.datediff("reported_date", expected).alias("error_days"),
    )


def results_calendar(spark: SparkSession, root: str) -> DataFrame:
    """When each company publishes each quarter's results: estimated, or confirmed by an announced board meeting."""
    cat = catalog(spark, root)
    listed = cat.securities.where("bse_code is not null").select("symbol", "bse_code").distinct()
    meetings = board_meetings(cat.landed_payloads).join(listed, "bse_code").select("symbol", "meeting_date").distinct()
    return expected_dates(cat.quarterly_results, meetings)
