"""Bronze to Silver: keep one sale per transaction, collect its status history, nest the record.

Every grouping is by transaction id. Aggregates are decomposable (min, count, bool_or,
collect_list), so Spark combines rows map-side before the shuffle and a hot id (such as
the unconfigured-terminal id) reaches the reducers as one partial row per input split.
Both sides are aggregated before the join, so the join itself is one-to-one and reuses
the aggregates' hash partitioning without another exchange.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import ntz_literal
from lakeledger.functions.parsing import parse_utc_timestamp
from lakeledger.operators import validation as V


def first_sale_per_transaction(valid_sales: DataFrame) -> DataFrame:
    """One valid sale per id: the line with the smallest ``(file_name, line_no)``.

    ``duplicate_count`` counts the id's valid lines, the winner included. The other lines are
    neither summed nor rejected.
    """
    winner = F.min(F.struct("file_name", "line_no", "store_id", "amount", "currency")).alias("_w")
    return (
        valid_sales.groupBy("transaction_id")
        .agg(winner, F.count(F.lit(1)).alias("duplicate_count"))
        .select(
            "transaction_id",
            F.col("_w.store_id").alias("store_id"),
            F.col("_w.amount").alias("amount"),
            F.col("_w.currency").alias("currency"),
            F.col("_w.file_name").alias("file_name"),
            F.col("_w.line_no").alias("line_no"),
            "duplicate_count",
        )
    )


def _history_aggregates() -> list:
    """History, event count and status flags per id; lines whose ``date`` is NULL are skipped."""
    dated = F.col("date").isNotNull()
    sorted_events = F.array_sort(F.collect_list(F.when(dated, F.struct("date", "status"))))
    return [
        F.transform(sorted_events, lambda e: F.struct(e["status"].alias("status"), e["date"].alias("date"))).alias(
            "status_history"
        ),
        F.count_if(dated).alias("event_count"),
        F.bool_or(dated & (F.col("status") == "COMPLETED")).alias("_completed"),
        F.bool_or(dated & (F.col("status") == "REFUNDED")).alias("_refunded"),
    ]


def collect_status_history(events: DataFrame) -> DataFrame:
    """Per id with a dated valid event: all such events as ``(status, date)`` ordered by date
    then status, repeats kept. ``events`` may hold lines with a NULL date; they are skipped."""
    return (
        events.groupBy("transaction_id")
        .agg(*_history_aggregates())
        .filter(F.col("event_count") > 0)
        .select("transaction_id", "status_history", "event_count")
    )


def cogroup_sales_logs(valid_sales: DataFrame, valid_logs: DataFrame) -> DataFrame:
    """Per id on either side, the number of valid sales and valid status lines (dates unchecked)."""
    sales = valid_sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("valid_sales"))
    logs = valid_logs.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("valid_logs"))
    return (
        sales.join(logs, "transaction_id", "full")
        .select(
            "transaction_id",
            F.coalesce("valid_sales", F.lit(0)).alias("valid_sales"),
            F.coalesce("valid_logs", F.lit(0)).alias("valid_logs"),
        )
        .withColumn("has_sale", F.col("valid_sales") > 0)
    )


def nest_records(
    winners: DataFrame,
    histories: DataFrame,
    run_time: _dt.datetime | Column,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Join sale winners to their histories and build the nested Silver shape.

    Ids without a sale (orphan logs) vanish; sales without logs get an empty history and
    are inactive.
    """
    joined = winners.join(histories, "transaction_id", "left")
    empty = F.array().cast(S.SILVER_SCHEMA["status_history"].dataType)
    is_active = F.coalesce(F.col("_completed") & ~F.col("_refunded"), F.lit(False))
    return joined.select(
        F.col("transaction_id").alias("id"),
        F.col("store_id").alias("store"),
        F.struct(F.col("amount").alias("raw_amount"), F.col("currency").alias("currency")).alias("financials"),
        F.coalesce(F.col("status_history"), empty).alias("status_history"),
        F.struct(
            (run_time if isinstance(run_time, Column) else ntz_literal(run_time)).alias("processed_at"),
            F.lit(batch_id).alias("batch_id"),
            is_active.alias("is_active"),
        ).alias("metadata"),
    )


def silver_records(
    valid_sales: DataFrame,
    status_lines: DataFrame,
    run_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """One nested record per id with a valid sale; status lines with a NULL date are skipped."""
    histories = status_lines.groupBy("transaction_id").agg(*_history_aggregates())
    return nest_records(first_sale_per_transaction(valid_sales), histories, run_time, batch_id)


def build_silver(
    sales_lines: DataFrame,
    status_lines: DataFrame,
    run_time: _dt.datetime,
    batch_id: str = S.DEFAULT_BATCH_ID,
) -> DataFrame:
    """Raw feed lines (headers dropped) to one nested Silver record per transaction id."""
    return silver_records(V.valid_sales(sales_lines), V.status_lines_with_dates(status_lines), run_time, batch_id)


def orphan_status_logs(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Valid status lines (dates unchecked) whose id has no valid sale line.

    An anti-join needs no distinct ids; without that aggregate Spark can split a hot id's lines.
    """
    sale_ids = V.valid_sales(sales_lines).select("transaction_id")
    return (
        V.valid_status_lines(status_lines)
        .join(sale_ids, "transaction_id", "left_anti")
        .select("file_name", "line_no", "transaction_id", "status_name", "status_date_text")
    )


def duplicate_sale_conflicts(valid_sales: DataFrame) -> DataFrame:
    """Ids with several valid lines whose ``(store, amount, currency)`` disagree, and the kept version.

    Lines are first collapsed per distinct version, so exact re-sent copies cost one row each
    before the per-id shuffle.
    """
    versions = valid_sales.groupBy("transaction_id", "store_id", "amount", "currency").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
    )
    kept = F.min(
        F.struct(
            F.col("_first.file_name").alias("file_name"),
            F.col("_first.line_no").alias("line_no"),
            "store_id",
            "amount",
            "currency",
        )
    ).alias("_kept")
    return (
        versions.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("lines"), kept)
        .filter(F.col("versions") > 1)
        .select(
            "transaction_id",
            "versions",
            "lines",
            F.col("_kept.store_id").alias("kept_store"),
            F.col("_kept.amount").alias("kept_amount"),
            F.col("_kept.currency").alias("kept_currency"),
        )
    )


def line_accounting(sales_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """One row per feed file: total = header + rejected + dropped + orphaned + kept.

    The status feed is read once: every line is classified and counted per ``(file, id)``
    for dated valid lines, and per file for all other lines (their id is nulled, so they
    fold into one group per file). The counts combine map-side, so a hot id costs one
    partial row per input split, and the join with the sale ids sees one row per id and
    file instead of one per line.
    """
    is_header = F.col("line_no") == 1
    body = F.coalesce(~is_header, F.lit(False))
    sales = (
        V.validate_sales_lines(sales_feed)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(is_header).alias("header"),
            F.count_if(body & F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(body & F.col("reason").isNull()).alias("kept"),
        )
        .select(
            F.lit("sales").alias("source"),
            "file_name",
            "total_lines",
            "header",
            "rejected",
            F.lit(0).cast("bigint").alias("dropped"),
            F.lit(0).cast("bigint").alias("orphaned"),
            "kept",
        )
    )

    outcome = F.col("outcome")
    status_checked = V.validate_status_lines(status_feed).withColumn(
        "_date", parse_utc_timestamp(F.col("status_date_text"))
    )
    dated = body & (outcome == "valid") & F.col("_date").isNotNull()
    per_id = status_checked.groupBy(
        "file_name", F.when(dated, F.col("transaction_id")).alias("_id"), dated.alias("_dated")
    ).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(is_header).alias("_header"),
        F.count_if(body & (outcome == "rejected")).alias("_rejected"),
        F.count_if(body & ((outcome == "dropped") | ((outcome == "valid") & F.col("_date").isNull()))).alias(
            "_dropped"
        ),
    )
    sale_ids = V.valid_sales(V.feed_lines(sales_feed)).select(
        F.col("transaction_id").alias("_sale_id")
    ).distinct()
    has_sale = F.col("_sale_id").isNotNull()
    status = (
        per_id.join(sale_ids, F.col("_id") == F.col("_sale_id"), "left")
        .groupBy("file_name")
        .agg(
            F.sum("_total").alias("total_lines"),
            F.sum("_header").alias("header"),
            F.sum("_rejected").alias("rejected"),
            F.sum("_dropped").alias("dropped"),
            F.sum(F.when(F.col("_dated") & ~has_sale, F.col("_total")).otherwise(0)).alias("orphaned"),
            F.sum(F.when(F.col("_dated") & has_sale, F.col("_total")).otherwise(0)).alias("kept"),
        )
        .select(
            F.lit("status").alias("source"),
            "file_name",
            *[F.col(c).cast("bigint").alias(c) for c in ("total_lines", "header", "rejected", "dropped", "orphaned", "kept")],
        )
    )
    return sales.unionByName(status)
