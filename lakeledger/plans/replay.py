"""Replay the daily job over past drop dates: which runs passed their checks, and which fact readers saw.

The versions of all transactions are made once. What each run's checks find follows from the versions
that begin and end with it; a fact is built only for runs that publish one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import convert_to_usd, ntz_literal
from lakeledger.functions.parsing import path_date
from lakeledger.operators import gold, quality
from lakeledger.operators.dimensions import broadcast_if_bounded
from lakeledger.plans.history import transaction_versions
from lakeledger.sources import runs, storage

JOB = "replay"
CHECKS = ("unique_transaction_id", "not_null_transaction_id", "amount_usd_at_least_0_01")
REPORT_SCHEMA = "run_date date, check_name string, failures bigint, passed boolean, fact_rows bigint, published boolean, readable_run date"


def run_findings(versions: DataFrame, rates: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per run, the rows of its fact (``fact_rows``) and the failures of each check on it."""
    # A currency listed twice gives a transaction two fact rows, one listed never gives it one without dollars.
    listed = gold.load_fx_rates(rates).groupBy("currency").agg(F.collect_list(F.struct("rate_to_usd")).alias("rates"))
    low = F.filter("rates", lambda rate: convert_to_usd(F.col("amount"), rate["rate_to_usd"]) < F.lit(quality.MIN_AMOUNT_USD).cast(S.USD_TYPE))
    rows = F.coalesce(F.size("rates"), F.lit(1))
    found = versions.join(broadcast_if_bounded(listed), "currency", "left").select(
        "valid_from",
        "valid_to",
        F.when(F.col("rates").isNull(), 1).otherwise(rows).alias("fact_rows"),
        F.when(F.col("rates").isNotNull() & (rows > 1) & F.col("transaction_id").isNotNull(), 1).otherwise(0).alias(CHECKS[0]),
        F.when(F.col("transaction_id").isNull(), 1).otherwise(0).alias(CHECKS[1]),
        F.when(F.col("rates").isNotNull(), F.size(low)).otherwise(0).alias(CHECKS[2]),
    )
    ends = F.array(*[F.struct(F.col(end).alias("run_date"), F.lit(sign).alias("sign")) for end, sign in (("valid_from", 1), ("valid_to", -1))])
    numbers = ("fact_rows", *CHECKS)
    changes = found.select(F.inline(ends), *numbers).groupBy("run_date").agg(*[F.sum(F.col("sign") * F.col(name)).alias(name) for name in numbers])
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return run_dates.join(changes, "run_date", "left").select("run_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in numbers])


def fact_of_run(versions: DataFrame, rates: DataFrame, run_date: _dt.date, run_time: _dt.datetime, build_time: _dt.datetime, batch_id: str) -> DataFrame:
    """The fact as the run of one drop date gave it."""
    day = F.lit(run_date)
    held = versions.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    active = F.col("completed_at").isNotNull() & (F.col("is_refunded") == 0)
    rows = held.select(
        "transaction_id", "store_id", "amount", "currency", ntz_literal(run_time).alias("pipeline_processed_at"), F.lit(batch_id).alias("batch_id"),
        F.coalesce(active, F.lit(False)).alias("is_active_transaction"), "created_at", "completed_at", "is_refunded",
    )
    return gold.finish_fact(rows, rates, build_time)


def replay_daily_runs(
    spark: SparkSession,
    sales_feed: DataFrame,
    status_feed: DataFrame,
    rates: DataFrame,
    out_root: str,
    run_time: _dt.datetime,
    build_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Run every drop date in order; returns three rows per run, one for each check.

    Each run is recorded under ``out_root`` (``sources.runs.read_runs``), failed ones as failed; a
    second replay replaces the records of the same dates. A run whose checks pass publishes its fact
    at ``out_root/fact``; after a failed run readers go on with the last one published.
    """
    root = out_root.rstrip("/")
    versions = storage.replace_table(spark, transaction_versions(sales_feed, status_feed), f"{root}/versions")
    day = path_date(F.col("file_name")).alias("run_date")
    run_dates = sales_feed.select(day).union(status_feed.select(day)).filter(F.col("run_date").isNotNull()).distinct()
    report, readable = [], None
    for run in run_findings(versions, rates, run_dates).orderBy("run_date").collect():
        checks = [{"check_name": name, "failures": run[name] if run.fact_rows else None, "passed": bool(run.fact_rows) and run[name] == 0} for name in CHECKS]
        published = all(check["passed"] for check in checks)
        if published:
            staged = storage.stage_version(fact_of_run(versions, rates, run.run_date, run_time, build_time, batch_id), f"{root}/fact")
            quality.fact_quality_gate(spark.read.parquet(staged))
            storage.publish_version(spark, staged)
            readable = run.run_date
        error = None if published else "fact quality checks failed" if run.fact_rows else "no Silver records"
        runs.record_run(spark, root, JOB, str(run.run_date), "published" if published else "failed", checks, error, name=f"{JOB}-{run.run_date}")
        report += [(run.run_date, check["check_name"], check["failures"], check["passed"], run.fact_rows, published, readable) for check in checks]
    return spark.createDataFrame(report, REPORT_SCHEMA)
