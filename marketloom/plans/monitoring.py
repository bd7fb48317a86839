"""Pipeline health from the scraper run log and the landing table.

These are the dashboard and alert queries of the ingest pipeline, expressed
as aggregations over the run and fetch logs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.deliveries import DeliveryTable
from marketloom.session import stored_table_path
from marketloom.tables import catalog

AS_OF = "2025-12-31 12:00:00"


def _ts(s: str) -> F.Column:
    return F.lit(s).cast("timestamp")


def _duration_ms(start: str = "started_at", end: str = "ended_at") -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 1000.0


def ingest_throughput(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Records loaded per source in tumbling windows on UTC boundaries, and the rate per second."""
    runs = catalog(spark, root).scraper_runs
    micros = F.unix_micros("started_at")
    step = minutes * 60 * 1_000_000
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
    g = runs.groupBy(start.alias("window_start"), "source").agg(F.sum("records_inserted").cast("long").alias("records"))
    return g.withColumn("per_second", F.col("records") / float(minutes * 60))


def run_duration_p95(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th-percentile run duration per source (linear interpolation), over finished runs."""
    runs = catalog(spark, root).scraper_runs.where(F.col("ended_at").isNotNull())
    return runs.groupBy("source").agg(
        F.percentile(_duration_ms(), 0.95).alias("p95_ms"),
        F.count("*").alias("runs"),
    )


def run_duration_windows(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """95th-percentile run duration per source over the last ``minutes`` minutes, at every minute with a run in reach.

    Each minute's durations go into one small quantile sketch, and a window
    merges the sketches of its minutes, so a run is read once, however much the
    windows overlap. The result's rank is within about two percent of the exact
    one, and small windows are exact.
    """
    runs = catalog(spark, root).scraper_runs.where("ended_at is not null")
    sketches = runs.groupBy("source", F.date_trunc("minute", "ended_at").alias("minute")).agg(
        F.expr("kll_sketch_agg_double(CAST(unix_micros(ended_at) - unix_micros(started_at) AS DOUBLE) / 1000)").alias("sketch"),
        F.count("*").alias("runs"),
    )
    ends = F.transform(F.sequence(F.lit(1), F.lit(minutes)), lambda m: F.col("minute") + F.make_dt_interval(mins=m))
    windows = sketches.withColumn("window_end", F.explode(ends)).groupBy("source", "window_end").agg(
        F.expr("kll_merge_agg_double(sketch)").alias("sketch"), F.sum("runs").alias("runs")
    )
    p95 = F.expr("kll_sketch_get_quantile_double(sketch, 0.95D)")
    return windows.select("source", "window_end", p95.alias("p95_ms"), "runs")


def failure_streaks(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """Maximal runs of consecutive failed fetches per source, flagged at ``threshold``.

    A success closes a streak: the running count of successes identifies the
    streak each failure belongs to. One source may hold a third of all fetches,
    so the running count is built in two levels instead of one window over the
    whole source: successes per (source, hour) are summed over earlier hours
    (one row per hour), and each hour's fetches are numbered in their own
    window partition. A streak spanning hours is reassembled by the grouping.
    """
    p = catalog(spark, root).landed_payloads.select("source", "fetched_at", "payload_id", "http_status")
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    ok = F.when(F.col("_failed"), 0).otherwise(1)
    p = p.withColumn("_failed", failed).withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    per_hour = p.groupBy("source", "_hour").agg(F.sum(ok).alias("_ok"))
    earlier = Window.partitionBy("source").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select("source", "_hour", F.coalesce(F.sum("_ok").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("source", "_hour").orderBy("fetched_at", "payload_id").rowsBetween(Window.unboundedPreceding, 0)
    tagged = p.join(offsets, ["source", "_hour"]).withColumn("_streak", F.col("_offset") + F.sum(ok).over(within))
    g = tagged.where("_failed").groupBy("source", "_streak").agg(
        F.min("fetched_at").alias("streak_start"),
        F.max("fetched_at").alias("streak_end"),
        F.count("*").alias("length"),
    )
    return g.select("source", "streak_start", "streak_end", "length", (F.col("length") >= threshold).alias("tripped"))


def recent_runs(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest runs by start time; an unfinished run shows a zero duration."""
    runs = catalog(spark, root).scraper_runs
    top = runs.orderBy(F.desc("started_at"), F.desc("run_id")).limit(n)
    dur = F.when(F.col("ended_at").isNull(), F.lit(0)).otherwise(
        F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000)
    )
    return top.select("run_id", "source", "status", "started_at", dur.cast("long").alias("duration_ms"))


def source_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per source: last success, last run, failures in 7 days and mean duration over 30 days (strict bounds)."""
    runs = catalog(spark, root).scraper_runs
    now = _ts(as_of)
    recent30 = (F.col("started_at") > now - F.expr("INTERVAL 30 DAYS")) & F.col("ended_at").isNotNull()
    return runs.groupBy("source").agg(
        F.max(F.when(F.col("status") == "success", F.col("started_at"))).alias("last_success"),
        F.max("started_at").alias("last_run"),
        F.count_if((F.col("status") == "failed") & (F.col("started_at") > now - F.expr("INTERVAL 7 DAYS"))).alias("failures_7d"),
        F.avg(F.when(recent30, _duration_ms())).alias("avg_duration_ms_30d"),
    )


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Runs with an error counted by source and exception class, with per-source and grand subtotals."""
    runs = catalog(spark, root).scraper_runs.where(F.col("error_msg").isNotNull())
    runs = runs.withColumn("err_class", F.substring_index("error_msg", ":", 1))
    return runs.rollup("source", "err_class").agg(F.count("*").alias("n")).select("source", "err_class", "n")


def request_status_rates(spark: SparkSession, root: str, length_min: int = 5, slide_min: int = 1) -> DataFrame:
    """Fetch counts by source and HTTP status in sliding windows (5 minutes, every minute)."""
    p = catalog(spark, root).landed_payloads.select("source", "fetched_at", F.coalesce("http_status", F.lit(0)).alias("status"))
    # Counted per minute first, so that only minutes are copied into the windows they fall in.
    minutes = p.groupBy(F.date_trunc("minute", "fetched_at").alias("minute"), "source", "status").agg(F.count("*").alias("n"))
    win = F.window("minute", f"{length_min} minutes", f"{slide_min} minutes")
    g = minutes.groupBy(win.alias("w"), "source", "status").agg(F.sum("n").alias("n"))
    return g.select(F.col("w.start").alias("window_start"), "source", "status", "n")


def checkpoints_from_runs(runs: DataFrame) -> DataFrame:
    """Fold runs into one checkpoint per source.

    The last run time always advances; the last success time only moves when a
    successful run supplies one, so a failure never clears it.
    """
    incoming = runs.select(
        "source",
        F.col("started_at").alias("last_run_at"),
        F.when(F.col("status") == "success", F.col("started_at")).alias("last_success_at"),
    )
    return _newest_times(incoming)


def _newest_times(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.groupBy("source").agg(F.max("last_run_at").alias("last_run_at"), F.max("last_success_at").alias("last_success_at"))


def checkpoint_merge(spark: SparkSession, root: str) -> DataFrame:
    """One checkpoint row per source from the run log, merged with the stored checkpoints.

    Every merge appends a row per source. Times only move on, so the newest ones of all stored rows count.
    """
    path = stored_table_path(spark, root, "scraper_checkpoints")
    checkpoints_from_runs(catalog(spark, root).scraper_runs).coalesce(1).write.mode("append").parquet(path)
    return _newest_times(spark.read.parquet(path))


# Allowed age of the last success per source, in hours.
FRESHNESS_LIMIT_HOURS = {"nse": 24, "bse": 48, "moneycontrol": 24, "screener": 168, "amfi": 48}


def dq_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Sources whose last success is missing or older than their allowed age."""
    cp = checkpoints_from_runs(catalog(spark, root).scraper_runs)
    limits = spark.createDataFrame(list(FRESHNESS_LIMIT_HOURS.items()), "source string, limit_hours int")
    # One row per configured source.
    j = cp.join(F.broadcast(limits), "source")
    stale = F.col("last_success_at").isNull() | (
        F.col("last_success_at") < _ts(as_of) - F.make_dt_interval(F.lit(0), F.col("limit_hours"))
    )
    return j.where(stale).select("source", F.col("last_success_at").alias("last_success"), "limit_hours")


def run_log_build(spark: SparkSession, root: str) -> DataFrame:
    """One run-log row per run from its landed fetch attempts.

    The state of every run that is new, or has more attempts than the stored log knows, is
    appended to it. The state with most attempts counts.
    """
    cat = catalog(spark, root)
    p = cat.landed_payloads.select("run_id", "fetched_at", "payload_id", "http_status", "body")
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    g = p.groupBy("run_id").agg(
        F.count("*").alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok | ok.isNull()).alias("failed"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.min_by(F.col("http_status"), F.when(~F.coalesce(ok, F.lit(False)), F.struct("fetched_at", "payload_id"))).alias("first_error"),
    )
    status = (
        F.when((F.col("ok") == 0) & (F.col("failed") == 0), "skipped")
        .when(F.col("ok") == 0, "failed")
        .when(F.col("failed") > 0, "partial")
        .otherwise("success")
    )
    runs = cat.scraper_runs.select("run_id", "source")
    out = g.join(runs, "run_id", "left").select(
        "run_id", "source", "fetches", "ok", "failed", status.alias("status"), "started_at", "ended_at", "first_error"
    )
    columns = out.columns
    log = DeliveryTable(stored_table_path(spark, root, "run_log"), ["run_id"], ["fetches"], columns)
    stored = log.deliveries(spark)
    if stored is not None:
        logged = stored.select(F.col("run_id").alias("_logged"), F.col("fetches").alias("_fetches"))
        known = F.col("run_id").eqNullSafe(F.col("_logged")) & (F.col("_fetches") >= F.col("fetches"))
        out = out.join(logged, known, "left_anti")
    log.append(out, time.time_ns() // 1000)
    return log.read(spark).select(*columns)
