"""The daily consolidation: raw feeds to a checked, published US-dollar fact table.

Steps, each a Spark action over whole tables:

1. classify every line but each file's first, and store the verdicts for the length of the run, so that
   the feeds are parsed once and the next steps read only the columns they need;
2. write rejected lines (with their reason) to the reject folder, replacing it;
3. group the lines into Silver records, check them against the nested schema, store them with their
   milestones for the length of the run, and write Silver from there, replacing it;
4. check the written Silver is present, well-formed and non-empty;
5. build the fact from the stored records and milestones: no line is grouped twice, and no history is
   read for the fact. Its rows equal those of ``consolidated_fact``;
6. stage the fact as a new version, run the quality gate on the staged rows;
7. publish the version only when the gate passes.

A failure at any step leaves the last published fact readable and unchanged. Every run, failed or
not, is recorded with the findings of its checks (``sources.runs``).
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import ntz_literal, to_amount
from lakeledger.operators import gold, quality, silver
from lakeledger.operators import validation as V
from lakeledger.session import work_dir
from lakeledger.sources import runs, storage

log = logging.getLogger(__name__)

JOB = "consolidate"


@dataclass(frozen=True)
class OutputLayout:
    """Where one consolidation writes: rejects, Silver and the versioned fact."""

    root: str

    @property
    def rejects(self) -> str:
        return f"{self.root.rstrip('/')}/rejects"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver"

    @property
    def fact(self) -> str:
        return f"{self.root.rstrip('/')}/fact"


def silver_from_feeds(
    sales_feed: DataFrame,
    status_feed: DataFrame,
    run_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Silver records built from the raw feed tables (headers dropped here)."""
    return silver.build_silver(V.feed_lines(sales_feed), V.feed_lines(status_feed), run_time, batch_id)


def fact_from_silver(
    records: DataFrame, rates: DataFrame, build_time: _dt.datetime, rates_checked: bool = False
) -> DataFrame:
    """The fact over Silver records whose ids are unique (as ``build_silver`` makes them)."""
    return gold.build_fact(
        gold.stage_sales_from_silver(records), rates, build_time, unique_ids=True, rates_checked=rates_checked
    )


def consolidated_fact(
    sales_feed: DataFrame,
    status_feed: DataFrame,
    rates: DataFrame,
    run_time: _dt.datetime,
    build_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """The fact rows the daily job publishes, computed lazily without writing anything.

    The rows equal the fact built over Silver, but milestones and the active flag come
    from decomposable aggregates over the flat status events instead of from history
    arrays, so no transaction's events are ever gathered into one array: a hot id costs
    one partial row per input split. Reports over the fact use this path.
    """
    sales_lines, status_lines = V.feed_lines(sales_feed), V.feed_lines(status_feed)
    return fact_from_lines(V.valid_sales(sales_lines), V.status_lines_with_dates(status_lines), rates, run_time, build_time, batch_id)


def fact_from_lines(
    valid_sales: DataFrame,
    status_lines: DataFrame,
    rates: DataFrame,
    run_time: _dt.datetime,
    build_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """The fact from valid sales lines and valid status lines (NULL dates are skipped)."""
    winners = silver.first_sale_per_transaction(valid_sales)
    status, date = F.col("status"), F.col("date")
    dated = date.isNotNull()
    milestones = status_lines.groupBy("transaction_id").agg(
        F.min(F.when(status == "CREATED", date)).alias("created_at"),
        F.max(F.when(status == "COMPLETED", date)).alias("completed_at"),
        F.max(F.when(dated, F.when(status == "REFUNDED", 1).otherwise(0))).alias("is_refunded"),
        F.bool_or(dated & (status == "COMPLETED")).alias("_completed"),
        F.bool_or(dated & (status == "REFUNDED")).alias("_refunded"),
    )
    rows = winners.join(milestones, "transaction_id", "left").select(
        "transaction_id",
        "store_id",
        to_amount(F.col("amount")).alias("amount"),
        "currency",
        ntz_literal(run_time).alias("pipeline_processed_at"),
        F.lit(batch_id).alias("batch_id"),
        F.coalesce(F.col("_completed") & ~F.col("_refunded"), F.lit(False)).alias("is_active_transaction"),
        "created_at",
        "completed_at",
        "is_refunded",
    )
    return gold.finish_fact(rows, rates, build_time)


def consolidate(
    spark: SparkSession,
    sales_feed: DataFrame,
    status_feed: DataFrame,
    rates: DataFrame,
    out_root: str,
    run_time: _dt.datetime,
    build_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Run the whole daily job and return the newly published fact.

    Raises ``QualityGateError`` (publishing nothing) when Silver is not ready or a fact
    check fails; after a failed fact check the error's ``judged`` attribute holds the
    staged rows the gate judged.
    """
    # A folder of its own, so that no other run replaces the lines that this one still reads.
    checked = work_dir(spark, f"checked-{uuid.uuid4().hex}")
    try:
        fact, report = _consolidate(spark, sales_feed, status_feed, rates, OutputLayout(out_root), checked, run_time, build_time, batch_id)
    except Exception as failure:
        runs.record_run(spark, out_root, JOB, batch_id, "failed", getattr(failure, "report", ()), str(failure)[:2000])
        raise
    finally:
        storage.remove_own_folder(spark, checked)
    runs.record_run(spark, out_root, JOB, batch_id, "published", report)
    return fact


def _consolidate(spark, sales_feed, status_feed, rates, layout: OutputLayout, checked: str, run_time, build_time, batch_id):
    V.checked_sales(V.feed_lines(sales_feed)).write.mode("overwrite").parquet(f"{checked}/sales")
    V.checked_status(V.feed_lines(status_feed)).write.mode("overwrite").parquet(f"{checked}/status")
    sales, status = (spark.read.parquet(f"{checked}/{name}") for name in ("sales", "status"))
    valid = F.col("reason").isNull()
    rejected = sales.filter(~valid).select("line", "reason").unionByName(status.filter(~valid).select("line", "reason"))
    storage.write_rejects(rejected.select(F.concat("line", F.lit(","), "reason").alias("reject_line")), layout.rejects)

    sales, status = sales.filter(valid), status.filter(valid)
    records = quality.enforce_silver_schema(silver.silver_records(sales, status, run_time, batch_id), S.SILVER_SCHEMA)
    # Stored with the milestones, so that the fact needs neither the lines nor the histories again.
    milestones = gold.history_milestones()
    records.withColumns(milestones).write.mode("overwrite").parquet(f"{checked}/records")
    records = spark.read.parquet(f"{checked}/records")
    storage.write_silver(records.drop(*milestones), layout.silver)
    quality.check_silver_ready(spark, layout.silver)

    rows = gold.stage_sales_from_silver(records, *milestones).drop("status_history")
    staged_path = storage.stage_version(gold.finish_fact(rows, rates, build_time), layout.fact)
    staged = spark.read.parquet(staged_path)
    try:
        report = quality.fact_quality_gate(staged).collect()
    except quality.QualityGateError as failure:
        failure.judged = staged
        log.error("fact at %s not published: %s", staged_path, failure)
        raise
    storage.publish_version(spark, staged_path)
    log.info("published the fact at %s", staged_path)
    return staged, report


def consolidate_with_retries(
    spark: SparkSession,
    sales_feed: DataFrame,
    status_feed: DataFrame,
    rates: DataFrame,
    out_root: str,
    run_time: _dt.datetime,
    build_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
    retries: int = 2,
    retry_delay_s: float = 0.0,
) -> DataFrame:
    """Run ``consolidate``, retrying a failed run up to ``retries`` more times.

    Every attempt replaces rejects and Silver and stages its fact in a fresh version
    folder, so a stopped or failed attempt leaves nothing that a later one duplicates. A
    quality-gate failure is a verdict on the data, not a transient fault, and is not retried.
    """
    attempt = 0
    while True:
        try:
            return consolidate(spark, sales_feed, status_feed, rates, out_root, run_time, build_time, batch_id)
        except quality.QualityGateError:
            raise
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            log.warning("consolidation attempt %d failed; retrying", attempt, exc_info=True)
            if retry_delay_s:
                time.sleep(retry_delay_s)
