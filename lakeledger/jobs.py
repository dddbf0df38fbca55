"""Named queries: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``: the feed
tables ``sales_feed`` and ``status_feed`` (one row per physical line of an export file),
the Silver table ``sales_enriched``, its JSON landing copy ``sales_enriched_json`` and
the rate seed ``fx_rates``. Every function returns a lazy DataFrame unless its job
must write outputs (the consolidation and streaming jobs), in which case it runs the job
and returns what it published.

Clocks (Silver ``processed_at``, fact ``dbt_updated_at``) default to a pinned value so
that reruns and checks are reproducible; production callers pass the real clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lakeledger import schemas as S
from lakeledger.operators import gold, quality, silver
from lakeledger.operators import validation as V
from lakeledger.plans import consolidate as C
from lakeledger.plans import history as H
from lakeledger.plans import incremental as INC
from lakeledger.plans import insights as I
from lakeledger.plans import replay as RP
from lakeledger.plans import reports as R
from lakeledger.plans import statistics as ST
from lakeledger.plans import warehouse as W
from lakeledger.session import input_key, output_dir
from lakeledger.streaming import feeds as STREAM
from lakeledger.sources import runs, storage
from lakeledger.sources.landing import silver_to_landing, write_landing


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return storage.read_table(spark, tables_dir, "sales_feed"), storage.read_table(spark, tables_dir, "status_feed")


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    sales, status = _feeds(spark, tables_dir)
    return V.feed_lines(sales), V.feed_lines(status)


def _output(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the outputs made from one folder of tables stay; each job has names of its own, so that jobs can run side by side."""
    return output_dir(spark, f"{input_key(tables_dir)}/{name}")


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.read_table(spark, tables_dir, "fx_rates")


def _silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.read_table(spark, tables_dir, "sales_enriched")


def _landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.read_table(spark, tables_dir, "sales_enriched_json")


def consolidated_fact(
    spark: SparkSession,
    tables_dir: str,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """The fact rows of the daily consolidation, computed lazily from the feeds."""
    sales, status = _feeds(spark, tables_dir)
    return C.consolidated_fact(sales, status, _rates(spark, tables_dir), run_time, build_time, batch_id)


def built_silver(
    spark: SparkSession,
    tables_dir: str,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Silver records built lazily from the feeds."""
    sales, status = _feeds(spark, tables_dir)
    return C.silver_from_feeds(sales, status, run_time, batch_id)


def _sale_ids_and_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ids with a valid sale (once each) and the dated valid status events: the flat form of
    Silver that reports read instead of building one history array per id."""
    sales, status = _lines(spark, tables_dir)
    return V.valid_sales(sales).select("transaction_id").distinct(), V.status_events(status)


# Feed reading and validation


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as lines, header line of each file dropped."""
    sales, status = _feeds(spark, tables_dir)
    return V.read_feed_lines(sales, status)


def validate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales line classified with its first failing rule; valid lines parsed."""
    sales, _ = _lines(spark, tables_dir)
    return V.validate_sales_lines(sales).drop("line")


def validate_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status line classified as dropped, rejected or valid; valid lines split."""
    _, status = _lines(spark, tables_dir)
    return V.validate_status_lines(status).drop("line")


def parse_sale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount text of five-field sales lines, parsed."""
    sales, _ = _lines(spark, tables_dir)
    return V.parse_sale_amounts(sales)


def parse_status_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of valid status lines, parsed as a UTC time."""
    _, status = _lines(spark, tables_dir)
    return V.parse_status_dates(status)


def _rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, status = _lines(spark, tables_dir)
    return V.quarantine_rejects(sales, status)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected feed line with its reason to the reject folder, replacing it; returns the rejects."""
    rejects = _rejects(spark, tables_dir)
    storage.write_rejects(rejects, _output(spark, tables_dir, "rejects"))
    return rejects


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and dropped feed lines per source and reason, with their share."""
    sales, status = _lines(spark, tables_dir)
    return V.reject_summary(sales, status)


def expect_not_null_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-field sales lines with an empty transaction id."""
    sales, _ = _lines(spark, tables_dir)
    return V.expect_not_null_transaction(sales)


# Silver build


def first_sale_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept sale of every transaction id and how many valid lines it had."""
    sales, _ = _lines(spark, tables_dir)
    return silver.first_sale_per_transaction(V.valid_sales(sales))


def collect_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's valid, dated status events as one ordered history."""
    _, status = _lines(spark, tables_dir)
    return silver.collect_status_history(V.status_lines_with_dates(status))


def cogroup_sales_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales and valid status line counts per transaction id."""
    sales, status = _lines(spark, tables_dir)
    return silver.cogroup_sales_logs(V.valid_sales(sales), V.valid_status_lines(status))


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feeds' rejects and nested Silver records, replacing both; returns the stored records."""
    storage.write_rejects(_rejects(spark, tables_dir), _output(spark, tables_dir, "silver_rejects"))
    records = quality.enforce_silver_schema(built_silver(spark, tables_dir), S.SILVER_SCHEMA)
    return storage.replace_table(spark, records, _output(spark, tables_dir, "silver"))


def orphan_status_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid status lines whose id has no valid sale."""
    sales, status = _lines(spark, tables_dir)
    return silver.orphan_status_logs(sales, status)


def duplicate_sale_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose valid sales lines disagree, with the kept version."""
    sales, _ = _lines(spark, tables_dir)
    return silver.duplicate_sale_conflicts(V.valid_sales(sales))


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: header, rejected, dropped, orphaned and kept line counts."""
    sales, status = _feeds(spark, tables_dir)
    return silver.line_accounting(sales, status)


# Warehouse layer over Silver and landing tables


def load_fx_rates(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the rate seed as a typed table, replacing the stored one; returns the stored rates."""
    return storage.replace_table(spark, gold.load_fx_rates(_rates(spark, tables_dir)), out_path or _output(spark, tables_dir, "fx_rates"))


def stage_sales_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver records flattened into the staging columns."""
    return gold.stage_sales_from_silver(_silver_table(spark, tables_dir))


def stage_sales_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON landing table flattened and typed into the staging columns."""
    staged = gold.stage_sales_from_landing(_landing_table(spark, tables_dir))
    staged.createOrReplaceTempView("stg_sales")
    return staged


def convert_sales_to_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Silver sale converted to dollars."""
    return gold.convert_sales_to_usd(_silver_table(spark, tables_dir), _rates(spark, tables_dir))


def unnest_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Silver status event."""
    return gold.unnest_status_history(_silver_table(spark, tables_dir))


def status_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First creation, last completion and refund flag per transaction id."""
    return gold.status_milestones(gold.unnest_status_history(_silver_table(spark, tables_dir)))


def build_fact(spark: SparkSession, tables_dir: str, build_time: _dt.datetime = S.PINNED_CLOCK) -> DataFrame:
    """Build the sixteen-column fact from the Silver table, replacing the stored one; returns the stored rows."""
    return storage.replace_table(spark, _silver_fact(spark, tables_dir, build_time), _output(spark, tables_dir, "silver_fact"))


def _silver_fact(spark: SparkSession, tables_dir: str, build_time: _dt.datetime = S.PINNED_CLOCK) -> DataFrame:
    """The fact rows of the Silver table (ids may repeat), computed lazily."""
    staging = gold.stage_sales_from_silver(_silver_table(spark, tables_dir))
    return gold.build_fact(staging, _rates(spark, tables_dir), build_time)


def build_fact_from_landing(
    spark: SparkSession, tables_dir: str, build_time: _dt.datetime = S.PINNED_CLOCK
) -> DataFrame:
    """Seed the rate table, build the staging view and from both the fact, replacing the stored one."""
    rates = load_fx_rates(spark, tables_dir, _output(spark, tables_dir, "landing_rates"))
    stage_sales_from_landing(spark, tables_dir)
    fact = gold.build_fact(spark.table("stg_sales"), rates, build_time)
    return storage.replace_table(spark, fact, _output(spark, tables_dir, "landing_fact"))


def fact_kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and KPI labels of every fact row."""
    return gold.fact_kpi_labels(_silver_fact(spark, tables_dir))


def active_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose stored active flag disagrees with their history."""
    return gold.active_flag_audit(_silver_table(spark, tables_dir))


def load_silver_landing(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Copy every Silver file into the JSON landing table, replacing it; returns the stored rows."""
    silver_path = storage.table_path(tables_dir, "sales_enriched")
    landing = silver_to_landing(storage.read_silver(spark, silver_path))
    target = out_path or _output(spark, tables_dir, "sales_enriched_json")
    write_landing(landing, target)
    return spark.read.parquet(target)


# Quality checks


def expect_unique_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids repeated in the fact."""
    return quality.expect_unique_transaction(_silver_fact(spark, tables_dir))


def expect_amount_usd_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows below one cent."""
    return quality.expect_amount_usd_min(_silver_fact(spark, tables_dir))


def fact_quality_gate(spark: SparkSession, tables_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """The three fact checks over the fact built from the Silver table.

    The report is recorded as a run, failed or passed, and returned; pass ``raise_on_failure=True`` to
    have the run raise on a violation, as the daily job does.
    """
    report = quality.fact_quality_gate(_silver_fact(spark, tables_dir), raise_on_failure=False)
    found = report.collect()
    failed = [check.check_name for check in found if not check.passed]
    runs.record_run(spark, _output(spark, tables_dir, "gate"), "fact_quality_gate", S.DEFAULT_BATCH_ID, "failed" if failed else "passed", found)
    if failed and raise_on_failure:
        raise quality.QualityGateError(f"fact quality checks failed: {', '.join(failed)}", found)
    return report


def check_silver_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness report of the Silver table location; fails when it is not ready."""
    return quality.check_silver_ready(spark, storage.table_path(tables_dir, "sales_enriched"))


def validate_silver_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema mismatches of the Silver table against the declared nested schema."""
    return quality.validate_silver_schema(_silver_table(spark, tables_dir))


# The daily job


def consolidate_daily(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Run the daily consolidation over the feed tables and return the published fact.

    Outputs go under ``out_root``, by default a folder in the session's
    warehouse. When the quality gate fails nothing is published and the rows the gate
    judged are returned instead (the failure is logged); use ``plans.consolidate`` directly
    to have the run raise.
    """
    sales, status = _feeds(spark, tables_dir)
    root = out_root or _output(spark, tables_dir, "consolidation")
    try:
        return C.consolidate(spark, sales, status, _rates(spark, tables_dir), root, run_time, build_time, batch_id)
    except quality.QualityGateError as failure:
        if failure.judged is None:
            raise
        return failure.judged


def rerun_consolidation(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Rerun a daily consolidation into the same outputs, retrying a failure up to twice.

    ``out_root`` names the outputs of the run to repeat; by default this job repeats its own last run, so
    that it never meets a ``consolidate_daily`` that is still writing.

    Like ``consolidate_daily``, returns the judged rows when the quality gate fails.
    """
    sales, status = _feeds(spark, tables_dir)
    root = out_root or _output(spark, tables_dir, "rerun_consolidation")
    try:
        return C.consolidate_with_retries(
            spark, sales, status, _rates(spark, tables_dir), root, run_time, build_time, batch_id
        )
    except quality.QualityGateError as failure:
        if failure.judged is None:
            raise
        return failure.judged


def consolidate_exports(
    spark: SparkSession,
    sales_folder: str,
    status_folder: str,
    rates_file: str,
    out_root: str,
    root: str | None = None,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Run the daily consolidation from raw export files and the exchange-rate file.

    File names are relative to ``root``, by default each folder's parent. The stored rate table is
    replaced from its file first. Returns the judged rows, published or not, like ``consolidate_daily``.
    """
    def lines(folder: str) -> DataFrame:
        folder = folder.rstrip("/")
        return storage.read_text_lines(spark, folder, relative_to=root or folder.rsplit("/", 1)[0])

    rates = storage.replace_table(spark, storage.read_fx_rates_csv(spark, rates_file), f"{out_root.rstrip('/')}/fx_rates")
    try:
        return C.consolidate(spark, lines(sales_folder), lines(status_folder), rates, out_root, run_time, build_time, batch_id)
    except quality.QualityGateError as failure:
        if failure.judged is None:
            raise
        return failure.judged


def load_and_model_warehouse(spark: SparkSession, tables_dir: str, build_time: _dt.datetime = S.PINNED_CLOCK) -> DataFrame:
    """Load Silver and rates into the catalog, build staging and fact there, test it, and report each step."""
    return W.load_and_model(
        spark, _silver_table(spark, tables_dir), _rates(spark, tables_dir), f"lakeledger_{input_key(tables_dir)}", _output(spark, tables_dir, "warehouse"), build_time
    )


def compact_silver_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each transaction's current record of the Silver store, replacing the compacted store; returns its rows."""
    records = quality.enforce_silver_schema(H.current_records(_silver_table(spark, tables_dir)), S.SILVER_SCHEMA)
    return storage.replace_table(spark, records, _output(spark, tables_dir, "compacted_silver"))


# What earlier runs reported


def transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that the daily runs gave of a transaction, with the days on which it held."""
    return H.transaction_versions(*_feeds(spark, tables_dir))


def restated_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each daily run changed the transactions and net dollars of earlier days."""
    return H.restated_daily_revenue(transaction_versions(spark, tables_dir), _rates(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The money on all valid sales lines by currency and outcome: revenue, refunded, unconverted, re-sent or displaced."""
    sales, _ = _lines(spark, tables_dir)
    return H.revenue_reconciliation(sales, consolidated_fact(spark, tables_dir), _rates(spark, tables_dir))


def replay_daily_runs(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
) -> DataFrame:
    """Run the daily job for each drop date in turn; what each run's checks found and which fact readers then saw."""
    root = out_root or _output(spark, tables_dir, "replay")
    return RP.replay_daily_runs(spark, *_feeds(spark, tables_dir), _rates(spark, tables_dir), root, run_time, build_time)


# Questions beyond the fact


def explain_missing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with statuses but no sale: where their sales line was rejected, or that none arrived."""
    return I.explain_missing_sales(*_lines(spark, tables_dir))


def refund_timing_curve(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Share of completed sales refunded within so many days, as known at ``as_of``."""
    sales, status = _lines(spark, tables_dir)
    return I.refund_timing_curve(V.valid_sales(sales), V.status_events(status), as_of)


def store_record_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sale, its store's earlier sales, completions and refunds as known when it was created."""
    sales, status = _lines(spark, tables_dir)
    return I.store_record_at_sale(V.valid_sales(sales), V.status_events(status))


def product_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net dollars per product, and how much of all revenue the best sellers make up."""
    sales, status = _lines(spark, tables_dir)
    return I.product_revenue_concentration(sales, V.status_events(status), _rates(spark, tables_dir))


# Reports over the consolidated fact and Silver


def revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net dollars, refunds and unconverted rows per store."""
    return R.revenue_by_store(consolidated_fact(spark, tables_dir))


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local and dollar revenue per sold currency, with rate availability."""
    return R.revenue_by_currency(consolidated_fact(spark, tables_dir), _rates(spark, tables_dir))


def daily_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar revenue per UTC creation day."""
    return R.daily_net_revenue(consolidated_fact(spark, tables_dir))


def refund_rate_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of refunded transactions per store."""
    return R.refund_rate_by_store(consolidated_fact(spark, tables_dir))


def fulfillment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per store and KPI label pair."""
    return R.fulfillment_mix_by_store(consolidated_fact(spark, tables_dir))


def missing_rate_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales whose currency has no rate, per currency."""
    sales, _ = _lines(spark, tables_dir)
    winners = silver.first_sale_per_transaction(V.valid_sales(sales))
    return R.missing_rate_exposure(winners, _rates(spark, tables_dir))


def status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records reaching each lifecycle status."""
    sale_ids, events = _sale_ids_and_events(spark, tables_dir)
    return R.status_funnel(sale_ids, events)


def status_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver records whose history is out of business order."""
    sale_ids, events = _sale_ids_and_events(spark, tables_dir)
    return R.status_sequence_anomalies(sale_ids, events)


def stuck_transactions(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime = _dt.datetime(2026, 7, 1),
    max_hours: float = 24.0,
) -> DataFrame:
    """Created transactions neither completed nor refunded within ``max_hours`` of ``as_of``."""
    return R.stuck_transactions(consolidated_fact(spark, tables_dir), as_of, max_hours)


def top_stores_by_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores with the highest net dollars."""
    return R.top_stores_by_net_revenue(R.revenue_by_store(consolidated_fact(spark, tables_dir)))


def top_tickets_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest dollar tickets of each store."""
    return R.top_tickets_per_store(consolidated_fact(spark, tables_dir))


def store_rolling_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net dollars per store with a trailing seven-day total."""
    return R.store_rolling_revenue(consolidated_fact(spark, tables_dir))


def revenue_rollup_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net dollars per store, per city market and in total."""
    return R.revenue_rollup_by_market(consolidated_fact(spark, tables_dir))


def hourly_status_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid dated status events per hour and status."""
    _, status = _lines(spark, tables_dir)
    return R.hourly_status_volume(V.status_events(status))


def late_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lines in a file dropped after their own date."""
    _, status = _lines(spark, tables_dir)
    return R.late_status_lines(V.status_events(status))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent status transitions in Silver histories, with mean gap in minutes."""
    sale_ids, events = _sale_ids_and_events(spark, tables_dir)
    return R.status_transition_counts(sale_ids, events)


def silver_hot_id_report(spark: SparkSession, tables_dir: str, max_events: int = 100) -> DataFrame:
    """Ids whose Silver history has more than ``max_events`` entries."""
    sale_ids, events = _sale_ids_and_events(spark, tables_dir)
    return R.silver_hot_id_report(sale_ids, events, max_events)


# Order statistics, sketches and samples


def conversion_time_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact order statistics of conversion hours per store."""
    return ST.conversion_time_by_store(consolidated_fact(spark, tables_dir))


def approx_conversion_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate conversion-hour quantiles per currency."""
    return ST.approx_conversion_quantiles(consolidated_fact(spark, tables_dir))


def approx_distinct_transactions_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ids per feed file."""
    sales, status = _feeds(spark, tables_dir)
    return ST.approx_distinct_transactions_per_file(sales, status)


def approx_hot_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids holding at least 1% of status lines."""
    _, status = _feeds(spark, tables_dir)
    return ST.approx_hot_transaction_ids(status)


def sample_rejects_per_reason(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Up to 100 uniformly sampled rejects per source and reason."""
    return ST.sample_rejects_per_reason(_rejects(spark, tables_dir), seed)


def amount_outliers_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales far from their currency's median by a robust rule."""
    sales, _ = _lines(spark, tables_dir)
    winners = silver.first_sale_per_transaction(V.valid_sales(sales))
    return ST.amount_outliers_by_currency(winners)


# Streaming


def _streams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    def stream(name: str) -> DataFrame:
        path = storage.table_path(tables_dir, name)
        return STREAM.feed_stream(spark, path) if storage.is_folder(spark, path) else STREAM.feed_stream(spark, tables_dir, f"{name}.parquet")

    return stream("sales_feed"), stream("status_feed")


def _stream_dir(spark: SparkSession, tables_dir: str, out_root: str | None) -> str:
    return (out_root or _output(spark, tables_dir, "streams")).rstrip("/")


def stream_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate both feeds as streams and append their rejects once each; returns the quarantine folder."""
    root = _stream_dir(spark, tables_dir, out_root)
    sales_stream, status_stream = _streams(spark, tables_dir)
    STREAM.start_quarantine(sales_stream, status_stream, f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def stream_hourly_status_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly status counts maintained by a stream over the status feed; returns the current counts."""
    root = _stream_dir(spark, tables_dir, out_root)
    _, status_stream = _streams(spark, tables_dir)
    STREAM.start_hourly_status_counts(status_stream, f"{root}/hourly", f"{root}/_checkpoints/hourly")
    return spark.read.parquet(f"{root}/hourly")


def stream_silver_build(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Silver maintained by a stream over both feeds, with rejects written continuously."""
    root = _stream_dir(spark, tables_dir, out_root)
    sales_stream, status_stream = _streams(spark, tables_dir)
    STREAM.start_quarantine(sales_stream, status_stream, f"{root}/silver_rejects", f"{root}/_checkpoints/silver_rejects")
    sales_stream, status_stream = _streams(spark, tables_dir)
    STREAM.start_silver(sales_stream, status_stream, f"{root}/silver", f"{root}/_checkpoints/silver")
    return INC.read_silver(spark, f"{root}/silver")


# Incremental consolidation


def incremental_fact_merge(
    spark: SparkSession,
    tables_dir: str,
    state_root: str | None = None,
    run_time: _dt.datetime = S.PINNED_CLOCK,
    build_time: _dt.datetime = S.PINNED_CLOCK,
) -> DataFrame:
    """Merge the feed files that the stored state lacks, one drop date after another; returns the fact.

    The next call goes on from that state. The quality gate runs after every merge and its findings
    are recorded; the merge goes on, so that the fact can be compared with the full consolidation.
    """
    sales, status = _feeds(spark, tables_dir)
    root = state_root or _output(spark, tables_dir, "incremental")
    fact = INC.incremental_consolidation(
        spark, sales, status, _rates(spark, tables_dir), root, run_time, build_time, fail_on_gate=False
    )
    return fact.select(
        "transaction_id",
        "store_id",
        "amount_usd",
        "created_at",
        "completed_at",
        "is_refunded",
        "is_active_transaction",
        "net_revenue_usd",
        "fulfillment_category",
        "ticket_size",
    )
