"""Reports and readiness checks against values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeledger import schemas as S
from lakeledger.operators import gold, silver
from lakeledger.operators import validation as V
from lakeledger.plans import reports as R

from .helpers import sales, status


def day(number: int) -> str:
    return f"2026-06-{number:02d}T10:00:00Z"


@pytest.fixture(scope="module")
def sale_ids(spark):
    return spark.createDataFrame([("A",), ("B",), ("C",)], "transaction_id string")


@pytest.fixture(scope="module")
def events(spark):
    """``A`` completes twice at the same time before its creation, ``C`` after its refund; ``X`` has no sale."""
    lines = [
        f"A,CREATED,{day(3)}", f"A,COMPLETED,{day(1)}", f"A,COMPLETED,{day(1)}",
        f"B,CREATED,{day(1)}", f"B,REFUNDED,{day(2)}",
        f"C,COMPLETED,{day(5)}", f"C,REFUNDED,{day(4)}",
        f"X,CREATED,{day(1)}",
    ]
    return V.status_events(V.feed_lines(status(spark, lines, "status/2026-06-04/log.csv")))


def test_funnel(sale_ids, events):
    got = {row.status: (row.transactions, row.events, row.share) for row in R.status_funnel(sale_ids, events).collect()}
    assert got == {"CREATED": (2, 2, 2 / 3), "PENDING": (0, 0, 0.0), "COMPLETED": (2, 3, 2 / 3), "REFUNDED": (2, 2, 2 / 3)}


def test_sequence_anomalies(sale_ids, events):
    got = {(row.id, row.anomaly) for row in R.status_sequence_anomalies(sale_ids, events).collect()}
    assert got == {
        ("A", "COMPLETED_BEFORE_CREATED"), ("A", "REPEATED_EVENT"), ("B", "REFUND_WITHOUT_COMPLETION"), ("C", "COMPLETED_AFTER_REFUND"), ("C", "NO_CREATED"),
    }


def test_late_lines(events):
    got = sorted((row.transaction_id, row.status_name, row.days_late) for row in R.late_status_lines(events).collect())
    assert got == [("A", "COMPLETED", 3), ("A", "COMPLETED", 3), ("A", "CREATED", 1), ("B", "CREATED", 3), ("B", "REFUNDED", 2), ("X", "CREATED", 3)]


def test_conflicts_are_sales_that_differ(spark):
    lines = V.valid_sales(V.feed_lines(sales(spark, ["A,S1,K,10,PEN", "A,S2,K,10,PEN", "B,S1,K,5,PEN", "B,S1,K,5,PEN", "C,S1,K,1,PEN"])))
    assert [row.transaction_id for row in silver.duplicate_sale_conflicts(lines).collect()] == ["A"]


def test_rollup_by_market(spark):
    rows = [("S-LIMA-1", Decimal(10)), ("S-LIMA-1", Decimal(5)), ("S-LIMA-2", None), ("X", Decimal(2))]
    rolled = R.revenue_rollup_by_market(spark.createDataFrame(rows, f"store_id string, net_revenue_usd {S.USD_TYPE.simpleString()}"))
    assert {tuple(row) for row in rolled.collect()} == {
        ("store", "LIMA", "S-LIMA-1", 2, Decimal(15)), ("store", "LIMA", "S-LIMA-2", 1, None), ("store", "", "X", 1, Decimal(2)),
        ("market", "LIMA", None, 3, Decimal(15)), ("market", "", None, 1, Decimal(2)), ("total", None, None, 4, Decimal(17)),
    }


def test_rolling_week(spark):
    rows = [("A", dt.datetime(2026, 6, number, 12), Decimal(value)) for number, value in ((1, 10), (7, 5), (8, 1))]
    rolled = R.store_rolling_revenue(spark.createDataFrame(rows, f"store_id string, created_at timestamp_ntz, net_revenue_usd {S.USD_TYPE.simpleString()}"))
    assert {row.day.day: row.rolling_7d_net_usd for row in rolled.collect()} == {1: 10, 7: 15, 8: 6}


def test_malformed_landing_text_fails_in_any_mode(spark):
    row = ("A", "S", '{"raw_amount": "ten", "currency": "PEN"}', "[]", '{"processed_at": "2026-06-01T00:00:00", "batch_id": "b", "is_active": true}')
    landing = spark.createDataFrame([row], "id string, store string, financials string, status_history string, metadata string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed landing value: ten"):
            gold.stage_sales_from_landing(landing).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
