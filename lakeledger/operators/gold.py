"""Silver to Gold: staging views, dollar conversion, lifecycle milestones and the fact table.

The fact needs, per transaction, the first creation, last completion and a refund flag.
Each Silver row yields those from its own history with array functions (no explode), and
only when ids may repeat are the per-row values pooled with a decomposable aggregate and
joined back. Rates join through a bounded broadcast, so the fact build over unique ids
has no shuffle at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions import labels as L
from lakeledger.operators.dimensions import broadcast_if_bounded


def load_fx_rates(rates: DataFrame) -> DataFrame:
    """The rate seed typed as ``currency STRING, rate_to_usd DECIMAL(12,6)``, rows unchanged."""
    return rates.select(F.col("currency").cast("string"), F.col("rate_to_usd").cast(S.RATE_TYPE))


def stage_sales_from_silver(silver: DataFrame, *more: str) -> DataFrame:
    """Flatten nested Silver records into the eight staging columns, one row per record, and keep the columns ``more``."""
    return silver.select(
        F.col("id").alias("transaction_id"),
        F.col("store").alias("store_id"),
        L.to_amount(F.col("financials.raw_amount")).alias("amount"),
        F.col("financials.currency").alias("currency"),
        F.col("status_history"),
        F.col("metadata.processed_at").alias("pipeline_processed_at"),
        F.col("metadata.batch_id").alias("batch_id"),
        F.col("metadata.is_active").alias("is_active_transaction"),
        *more,
    )


def _json(column: str, schema: str) -> str:
    """SQL that parses a JSON column and fails on malformed text."""
    return f"from_json({column}, '{schema}', map('mode', 'FAILFAST'))"


def _strict(text: str, kind: str) -> str:
    """SQL for the text as a value of type ``kind``; any other text fails the job, whatever the session's ANSI setting."""
    wrong = f"{text} IS NOT NULL AND try_cast({text} AS {kind}) IS NULL"
    return f"CASE WHEN {wrong} THEN raise_error(concat('malformed landing value: ', {text})) ELSE try_cast({text} AS {kind}) END"


_FINANCIALS = _json("financials", "raw_amount string, currency string")
_HISTORY = _json("status_history", "array<struct<status:string,date:string>>")
_METADATA = _json("metadata", "processed_at string, batch_id string, is_active string")

# The staging columns over the JSON landing table, for DataFrames and for a view in the catalog alike.
STAGING_SQL = (
    "id AS transaction_id",
    "store AS store_id",
    _strict(f"{_FINANCIALS}.raw_amount", "decimal(20,6)") + " AS amount",
    f"{_FINANCIALS}.currency AS currency",
    f"transform({_HISTORY}, e -> struct(e.status AS status, {_strict('e.date', 'timestamp_ntz')} AS date)) AS status_history",
    _strict(f"{_METADATA}.processed_at", "timestamp_ntz") + " AS pipeline_processed_at",
    f"{_METADATA}.batch_id AS batch_id",
    _strict(f"{_METADATA}.is_active", "boolean") + " AS is_active_transaction",
)


def stage_sales_from_landing(landing: DataFrame) -> DataFrame:
    """Flatten and type the JSON landing table into the eight staging columns.

    JSON is parsed in FAILFAST mode and values are cast strictly, so malformed text
    fails the job instead of turning into NULL. A JSON null amount gives a NULL amount.
    """
    return landing.selectExpr(*STAGING_SQL)


def convert_sales_to_usd(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Each Silver sale in dollars: one row per matching rate row, or one row with a NULL rate."""
    staged = silver.select(
        F.col("id").alias("transaction_id"),
        F.col("financials.currency").alias("currency"),
        L.to_amount(F.col("financials.raw_amount")).alias("amount"),
    )
    joined = staged.join(broadcast_if_bounded(load_fx_rates(rates)), "currency", "left")
    return joined.select(
        "transaction_id",
        "currency",
        "amount",
        "rate_to_usd",
        L.convert_to_usd(F.col("amount"), F.col("rate_to_usd")).alias("amount_usd"),
    )


def unnest_status_history(silver: DataFrame) -> DataFrame:
    """One row per history element; an empty history yields nothing."""
    return silver.select(F.col("id").alias("transaction_id"), F.inline("status_history")).select(
        "transaction_id", "status", F.col("date").alias("status_date")
    )


def status_milestones(events: DataFrame) -> DataFrame:
    """Per id with events: earliest CREATED, latest COMPLETED, 1/0 refund flag."""
    return events.groupBy("transaction_id").agg(
        F.min(F.when(F.col("status") == "CREATED", F.col("status_date"))).alias("created_at"),
        F.max(F.when(F.col("status") == "COMPLETED", F.col("status_date"))).alias("completed_at"),
        F.max(F.when(F.col("status") == "REFUNDED", 1).otherwise(0)).alias("is_refunded"),
    )


def history_milestones() -> dict[str, Column]:
    """First creation, last completion and refund flag from a row's own history."""
    history = F.col("status_history")
    return {"created_at": L.history_created_at(history), "completed_at": L.history_completed_at(history), "is_refunded": L.history_refunded(history)}


def _with_milestones(staging: DataFrame, unique_ids: bool) -> DataFrame:
    per_row = staging.withColumns(history_milestones()).drop("status_history")
    if unique_ids:
        return per_row
    pooled = per_row.groupBy("transaction_id").agg(
        F.min("created_at").alias("_created"),
        F.max("completed_at").alias("_completed"),
        F.max("is_refunded").alias("_refunded"),
    )
    return (
        per_row.drop("created_at", "completed_at", "is_refunded")
        .join(pooled, "transaction_id", "left")
        .withColumnRenamed("_created", "created_at")
        .withColumnRenamed("_completed", "completed_at")
        .withColumnRenamed("_refunded", "is_refunded")
    )


def build_fact(
    staging: DataFrame,
    rates: DataFrame,
    build_time: _dt.datetime,
    unique_ids: bool = False,
    rates_checked: bool = False,
) -> DataFrame:
    """The sixteen-column sales fact from staging rows and the rate seed.

    Milestones are pooled over all rows sharing a transaction id. Pass ``unique_ids=True``
    when ids are known to be unique (records built by ``build_silver``) to skip the pooling
    shuffle. A currency listed twice in the rates doubles its rows, which the uniqueness
    check then reports. Pass ``rates_checked=True`` when ``rates`` already went through
    ``broadcast_if_bounded`` (a job building many facts checks the size once).
    """
    return finish_fact(_with_milestones(staging, unique_ids), rates, build_time, rates_checked)


def finish_fact(
    rows: DataFrame, rates: DataFrame, build_time: _dt.datetime, rates_checked: bool = False
) -> DataFrame:
    """Dollar conversion, durations and labels for rows that already carry their milestones.

    ``rows`` holds the staging columns except the history, plus ``created_at``,
    ``completed_at`` and ``is_refunded``.
    """
    typed = load_fx_rates(rates)
    rows = rows.join(typed if rates_checked else broadcast_if_bounded(typed), "currency", "left")
    amount_usd = L.convert_to_usd(F.col("amount"), F.col("rate_to_usd"))
    hours = L.conversion_hours(F.col("created_at"), F.col("completed_at"))
    base = rows.select(
        "transaction_id",
        "store_id",
        "amount",
        "currency",
        amount_usd.alias("amount_usd"),
        "created_at",
        "completed_at",
        hours.alias("conversion_time_hours"),
        F.col("is_refunded").cast("int").alias("is_refunded"),
        "is_active_transaction",
        "pipeline_processed_at",
        "batch_id",
        L.instant_literal(build_time).alias("dbt_updated_at"),
    )
    return base.select(
        "*",
        L.net_revenue(F.col("is_refunded"), F.col("amount_usd")).alias("net_revenue_usd"),
        L.fulfillment_category(F.col("conversion_time_hours")).alias("fulfillment_category"),
        L.ticket_size(F.col("amount_usd")).alias("ticket_size"),
    )


def fact_kpi_labels(fact: DataFrame) -> DataFrame:
    """Net revenue and the two KPI labels, recomputed from each fact row's inputs."""
    return fact.select(
        "transaction_id",
        "conversion_time_hours",
        "is_refunded",
        "amount_usd",
        L.net_revenue(F.col("is_refunded"), F.col("amount_usd")).alias("net_revenue_usd"),
        L.fulfillment_category(F.col("conversion_time_hours")).alias("fulfillment_category"),
        L.ticket_size(F.col("amount_usd")).alias("ticket_size"),
    )


def active_flag_audit(silver: DataFrame) -> DataFrame:
    """Silver rows whose stored active flag differs from the one recomputed from the history."""
    recomputed = L.history_is_active(F.col("status_history"))
    return (
        silver.select(
            "id",
            F.col("metadata.batch_id").alias("batch_id"),
            F.col("metadata.is_active").alias("stored_is_active"),
            recomputed.alias("recomputed_is_active"),
        )
        .filter(~F.col("stored_is_active").eqNullSafe(F.col("recomputed_is_active")))
    )
