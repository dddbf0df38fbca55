"""A small scenario, from feed lines to the fact, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from lakeledger.operators import validation as V
from lakeledger.plans import consolidate as C
from lakeledger.plans import reports as R

from .helpers import CLOCK, rates, sales, status

# Sales and status lines made up for the test.
SALES = [
    "K1,north,lamp,640,BRL",
    "K2,south,desk,1_000,BRL",
    "K2,south,desk,900,BRL",
    "K3,,chair,12.5,EUR",
    "K4,north,lamp,-3,BRL",
    "K5,north,,70,EUR",
    "K6,south,lamp,ten,EUR",
    "K7,south,lamp,40,XAF",
    "K8,south,lamp",
]
LOGS = [
    "K1,COMPLETED,2026-03-02T08:45:00Z",
    "K1,CREATED,2026-03-02T08:00:00Z",
    "K2,CREATED,2026-03-01T00:00:00Z",
    "K2,COMPLETED,2026-03-02T06:00:00Z",
    "K2,REFUNDED,2026-03-05T06:00:00Z",
    "K3,CREATED,2026-03-03T10:00:00Z",
    "K3,COMPLETED,2026-03-04T10:00:00Z",
    "K3,PACKED,2026-03-04T11:00:00Z",
    "K7,CREATED,2026-02-30T10:00:00Z",
    "K9,CREATED,2026-03-03T10:00:00Z",
]
RATES = [("BRL", "5"), ("EUR", "0.8")]


@pytest.fixture(scope="module")
def fact(spark):
    return C.consolidated_fact(sales(spark, SALES), status(spark, LOGS), rates(spark, RATES), CLOCK, CLOCK).cache()


def test_rejects(spark):
    rejects = V.quarantine_rejects(V.feed_lines(sales(spark, SALES)), V.feed_lines(status(spark, LOGS))).collect()
    assert sorted((r.raw_line, r.reason) for r in rejects) == [
        ("K3,PACKED,2026-03-04T11:00:00Z", "INVALID_STATUS_OR_NULL"),
        ("K4,north,lamp,-3,BRL", "NEGATIVE_OR_ZERO_AMOUNT"),
        ("K5,north,,70,EUR", "NULL_CRITICAL_FIELD"),
        ("K6,south,lamp,ten,EUR", "NON_NUMERIC_AMOUNT"),
        ("K8,south,lamp", "INVALID_COLUMNS"),
    ]


def test_fact(fact):
    got = {r.transaction_id: r for r in fact.collect()}
    # id: dollars, hours, refunded, active, net dollars, speed, ticket
    expected = {
        "K1": ("128", 0.75, 0, True, "128", "Fast", "High Value"),
        "K2": ("200", 30.0, 1, False, "0", "Delayed", "High Value"),
        "K3": ("15.625", 24.0, 0, True, "15.625", "Normal", "Low Value"),
        "K7": (None, None, None, False, None, "Delayed", "Low Value"),
    }
    assert set(got) == set(expected)
    for key, (usd, hours, refunded, active, net, speed, ticket) in expected.items():
        row = got[key]
        assert row.amount_usd == (usd and Decimal(usd)) and row.net_revenue_usd == (net and Decimal(net))
        assert (row.conversion_time_hours, row.is_refunded, row.is_active_transaction) == (hours, refunded, active)
        assert (row.fulfillment_category, row.ticket_size) == (speed, ticket)
    assert got["K3"].created_at == dt.datetime(2026, 3, 3, 10) and got["K3"].store_id == ""


def test_revenue_and_refunds_by_store(fact):
    stores = {r.store_id: r.asDict() for r in R.revenue_by_store(fact).collect()}
    assert {store: row["transactions"] for store, row in stores.items()} == {"north": 1, "south": 2, "": 1}
    assert stores["south"]["gross_usd"] == Decimal(200) and stores["north"]["gross_usd"] == Decimal(128)


def _events(spark):
    ids = V.valid_sales(V.feed_lines(sales(spark, SALES))).select("transaction_id").distinct()
    return ids, V.status_events(V.feed_lines(status(spark, LOGS)))


def test_transitions_cross_days_and_count_repeats(spark):
    ids, events = _events(spark)
    got = {(r.from_status, r.to_status): (r.transitions, r.avg_minutes) for r in R.status_transition_counts(ids, events.union(events)).collect()}
    assert got == {
        ("CREATED", "CREATED"): (3, 0.0),
        ("COMPLETED", "COMPLETED"): (3, 0.0),
        ("REFUNDED", "REFUNDED"): (1, 0.0),
        ("CREATED", "COMPLETED"): (3, (45 + 30 * 60 + 24 * 60) / 3),
        ("COMPLETED", "REFUNDED"): (1, 72 * 60.0),
    }


def test_hot_ids(spark):
    ids, events = _events(spark)
    rows = R.silver_hot_id_report(ids, events.union(events), max_events=4).collect()
    assert [(r.transaction_id, r.events, r.distinct_events, r.share) for r in rows] == [("K2", 6, 3, 6 / 14)]
    assert R.silver_hot_id_report(ids, events.union(events), max_events=6).count() == 0
