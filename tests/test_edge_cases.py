"""Edge cases of validation, Silver and the fact that the sample scenario does not reach."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeledger.operators import gold
from lakeledger.operators import validation as V
from lakeledger.plans import consolidate as C

from .helpers import CLOCK, rates, sales, status

RATES = [("CLP", "950"), ("PEN", "3.7"), ("ARS", "800")]


def _reasons(spark, lines):
    rows = V.validate_sales_lines(V.feed_lines(sales(spark, lines))).orderBy("line_no").collect()
    return [r.reason for r in rows]


@pytest.mark.parametrize(
    "line, reason",
    [
        ("A,S,K,1,CLP,x", "INVALID_COLUMNS"),
        ("A,S,K,1", "INVALID_COLUMNS"),
        ("", "INVALID_COLUMNS"),
        ('"A,B",S,K,1,CLP', "INVALID_COLUMNS"),
        (",S,K,bad,CLP", "NULL_CRITICAL_FIELD"),
        ("A,S, ,5,CLP", None),
        ("A,S,K,,CLP", "NON_NUMERIC_AMOUNT"),
        ("A,S,K,1d,CLP", "NON_NUMERIC_AMOUNT"),
        ("A,S,K,0x1p3,CLP", "NON_NUMERIC_AMOUNT"),
        ("transaction_id,store_id,sku,amount,currency", "NON_NUMERIC_AMOUNT"),
        ("A,S,K,1e3,CLP", None),
        ("A,S,K,1_000,CLP", None),
        ("A,S,K,+5,CLP", None),
        ("A,S,K,.5,CLP", None),
        ("A,S,K,  7  ,CLP", None),
        ("A,S,K,-0,CLP", "NEGATIVE_OR_ZERO_AMOUNT"),
        ("A,S,K,1e-400,CLP", "NEGATIVE_OR_ZERO_AMOUNT"),
        ("A,S,K,-inf,CLP", "NEGATIVE_OR_ZERO_AMOUNT"),
        ("A,S,K,nan,CLP", None),
        ("A,S,K,inf,CLP", "ERROR:AMOUNT_OUT_OF_RANGE"),
        ("A,S,K,1e30,CLP", "ERROR:AMOUNT_OUT_OF_RANGE"),
        ("A,S,K,١٢,CLP", "NON_NUMERIC_AMOUNT"),
        ("A,S,K, 12,CLP", "NON_NUMERIC_AMOUNT"),
    ],
)
def test_sales_rules(spark, line, reason):
    assert _reasons(spark, [line]) == [reason]


def test_status_outcomes(spark):
    lines = [
        "A,CREATED",
        "A,CREATED,2026-06-20T10:00:00Z,x",
        ",CREATED,2026-06-20T10:00:00Z",
        "A,completed,2026-06-20T10:00:00Z",
        "A, CREATED,2026-06-20T10:00:00Z",
        "A,REFUNDED,2026-02-30T10:00:00Z",
    ]
    rows = V.validate_status_lines(V.feed_lines(status(spark, lines))).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == ["dropped", "dropped", "rejected", "rejected", "rejected", "valid"]
    assert [r.reason for r in rows] == [None, None] + ["INVALID_STATUS_OR_NULL"] * 3 + [None]


def _fact(spark, sale_lines, log_lines, rate_pairs=RATES):
    fact = C.consolidated_fact(sales(spark, sale_lines), status(spark, log_lines), rates(spark, rate_pairs), CLOCK, CLOCK)
    return {r.transaction_id: r for r in fact.collect()}


def test_duplicate_sales_keep_first_line(spark):
    rows = _fact(spark, ["A,S1,K,10,PEN", "A,S2,K,20,PEN"], [])
    assert list(rows) == ["A"] and rows["A"].store_id == "S1"


def test_bad_dates_and_repeats(spark):
    logs = [
        "A,REFUNDED,2026-02-30T10:00:00Z",
        "A,COMPLETED,2026-06-20T10:00:00.5Z",
        "A,CREATED,2030-1-2T3:4:5Z",
        "A,CREATED,2030-1-2T3:4:5Z",
    ]
    records = C.silver_from_feeds(sales(spark, ["A,S,K,10,PEN"]), status(spark, logs), CLOCK).collect()
    assert [(e.status, e.date) for e in records[0].status_history] == [("CREATED", dt.datetime(2030, 1, 2, 3, 4, 5))] * 2
    assert records[0].metadata.is_active is False


def test_sale_without_logs(spark):
    row = _fact(spark, ["A,S,K,10,PEN"], [])["A"]
    assert row.is_refunded is None and row.created_at is None
    assert row.net_revenue_usd == row.amount_usd and row.fulfillment_category == "Delayed"


def test_completed_after_refund_and_no_created(spark):
    rows = _fact(
        spark,
        ["A,S,K,10,PEN", "B,S,K,10,PEN"],
        ["A,REFUNDED,2026-06-20T10:00:00Z", "A,COMPLETED,2026-06-21T10:00:00Z", "B,COMPLETED,2026-06-20T10:00:00Z"],
    )
    assert rows["A"].is_active_transaction is False and rows["A"].net_revenue_usd == Decimal(0)
    assert rows["B"].is_active_transaction is True and rows["B"].conversion_time_hours is None
    assert rows["B"].fulfillment_category == "Delayed"


def test_milestones_pick_earliest_creation_latest_completion(spark):
    logs = [
        "A,CREATED,2026-06-20T10:00:00Z",
        "A,CREATED,2026-06-20T09:00:00Z",
        "A,COMPLETED,2026-06-20T11:00:00Z",
        "A,COMPLETED,2026-06-20T12:00:00Z",
    ]
    row = _fact(spark, ["A,S,K,10,PEN"], logs)["A"]
    assert row.conversion_time_hours == 3.0


@pytest.mark.parametrize(
    "completed, category",
    [
        ("2026-06-20T09:00:00Z", "Fast"),
        ("2026-06-20T10:59:59Z", "Fast"),
        ("2026-06-20T11:00:00Z", "Normal"),
        ("2026-06-21T10:00:00Z", "Normal"),
        ("2026-06-21T10:00:01Z", "Delayed"),
    ],
)
def test_fulfillment_thresholds(spark, completed, category):
    logs = ["A,CREATED,2026-06-20T10:00:00Z", f"A,COMPLETED,{completed}"]
    assert _fact(spark, ["A,S,K,10,PEN"], logs)["A"].fulfillment_category == category


def test_ticket_size_on_decimals(spark):
    rows = _fact(spark, ["A,S,K,370,PEN", "B,S,K,370.01,PEN"], [])
    assert rows["A"].amount_usd == Decimal("100.000000") and rows["A"].ticket_size == "Low Value"
    assert rows["B"].ticket_size == "High Value"


def test_unrated_currencies(spark):
    rows = _fact(spark, ["A,S,K,10,USD", "B,S,K,10,clp", "C,S,K,10,"], ["A,REFUNDED,2026-06-20T10:00:00Z"])
    assert all(rows[k].amount_usd is None for k in "ABC")
    assert rows["A"].net_revenue_usd == Decimal(0) and rows["B"].net_revenue_usd is None


def test_pooled_milestones_over_repeated_ids(spark):
    history = "array<struct<status:string,date:timestamp_ntz>>"
    staged = spark.createDataFrame(
        [
            ("A", "S", Decimal("10"), "PEN", [("CREATED", dt.datetime(2026, 6, 20, 10))], CLOCK, "B1", False),
            ("A", "S", Decimal("10"), "PEN", [("COMPLETED", dt.datetime(2026, 6, 20, 12))], CLOCK, "B2", True),
            ("B", "S", Decimal("10"), "PEN", [], CLOCK, "B2", False),
        ],
        f"transaction_id string, store_id string, amount decimal(20,6), currency string, status_history {history},"
        " pipeline_processed_at timestamp_ntz, batch_id string, is_active_transaction boolean",
    )
    rows = gold.build_fact(staged, rates(spark, RATES), CLOCK).collect()
    a_rows = [r for r in rows if r.transaction_id == "A"]
    assert len(a_rows) == 2 and all(r.conversion_time_hours == 2.0 for r in a_rows)
    b = [r for r in rows if r.transaction_id == "B"][0]
    assert b.is_refunded is None and b.created_at is None
