"""Schemas, rule names and defaults shared by every layer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Lifecycle statuses accepted on a status line, compared exactly (case and spaces matter).
VALID_STATUSES = ("CREATED", "PENDING", "COMPLETED", "REFUNDED")

# Reject reasons of the sales rules, in the order the rules are tried.
INVALID_COLUMNS = "INVALID_COLUMNS"
NULL_CRITICAL_FIELD = "NULL_CRITICAL_FIELD"
NON_NUMERIC_AMOUNT = "NON_NUMERIC_AMOUNT"
NEGATIVE_OR_ZERO_AMOUNT = "NEGATIVE_OR_ZERO_AMOUNT"
AMOUNT_OUT_OF_RANGE = "ERROR:AMOUNT_OUT_OF_RANGE"
# Reject reason of the status rules.
INVALID_STATUS_OR_NULL = "INVALID_STATUS_OR_NULL"
# Reasons used only in reports for lines that are dropped without a reject.
DROPPED_WIDTH = "DROPPED_WIDTH"
DROPPED_BAD_DATE = "DROPPED_BAD_DATE"

# Field counts of the two feeds.
SALES_FIELDS = 5
STATUS_FIELDS = 3

# Amounts at or above this magnitude do not fit the fact's DECIMAL(20,6) and are rejected.
AMOUNT_LIMIT = 1e14

# Default batch label stamped on Silver records.
DEFAULT_BATCH_ID = "BATCH-002"

# Pinned clock used by the named queries so that reruns and checks are reproducible;
# production callers pass the real run time.
PINNED_CLOCK = _dt.datetime(2026, 8, 10, 2, 0, 0)

# Silver: one nested record per transaction.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField(
            "financials",
            T.StructType(
                [
                    T.StructField("raw_amount", T.DoubleType()),
                    T.StructField("currency", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "status_history",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("status", T.StringType()),
                        T.StructField("date", T.TimestampNTZType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("processed_at", T.TimestampNTZType()),
                    T.StructField("batch_id", T.StringType()),
                    T.StructField("is_active", T.BooleanType()),
                ]
            ),
        ),
    ]
)

# Money types of the warehouse layer.
AMOUNT_TYPE = T.DecimalType(20, 6)
RATE_TYPE = T.DecimalType(12, 6)
USD_TYPE = T.DecimalType(38, 6)

RATES_SCHEMA = T.StructType(
    [T.StructField("currency", T.StringType()), T.StructField("rate_to_usd", RATE_TYPE)]
)

# Raw feed tables: one row per physical line of an export file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGING_COLUMNS = (
    "transaction_id",
    "store_id",
    "amount",
    "currency",
    "status_history",
    "pipeline_processed_at",
    "batch_id",
    "is_active_transaction",
)

FACT_COLUMNS = (
    "transaction_id",
    "store_id",
    "amount",
    "currency",
    "amount_usd",
    "created_at",
    "completed_at",
    "conversion_time_hours",
    "is_refunded",
    "is_active_transaction",
    "pipeline_processed_at",
    "batch_id",
    "dbt_updated_at",
    "net_revenue_usd",
    "fulfillment_category",
    "ticket_size",
)
