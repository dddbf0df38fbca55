"""Versions, restatements and reconciliation agree with running the daily job once per day."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger import schemas as S
from lakeledger.operators import validation as V
from lakeledger.plans import consolidate as C
from lakeledger.plans import history as H
from lakeledger.plans import replay as RP
from lakeledger.plans import reports as R
from lakeledger.sources import storage

from .helpers import CLOCK, SALES_HEADER, STATUS_HEADER, feed, rates

DAYS = ("2026-06-20", "2026-06-21", "2026-06-23", "2026-06-24")
SALES = {
    "pos/2026-06-20/b.csv": ["A,S1,K,100,PEN", "B,S1,K,7,USD", "C,S2,K,50,PEN", "C,S2,K,50,PEN", "X,,K,bad,PEN"],
    "pos/2026-06-21/a.csv": ["A,S9,K,40,PEN", "D,S2,K,80,CLP", "A,S1,K,100,PEN"],
    "pos/2026-06-24/a.csv": ["E,S3,K,nan,PEN", "F,S3,K,12,PEN"],
    "pos/undated/a.csv": ["G,S4,K,20,PEN"],
    "pos/2026-02-30/a.csv": ["H,S4,K,30,PEN"],
}
LOGS = {
    "status/2026-06-20/l.csv": ["A,CREATED,2026-06-20T10:00:00Z", "D,CREATED,2026-06-20T09:00:00Z", "C,COMPLETED,2026-06-20T12:00:00Z"],
    "status/2026-06-23/l.csv": ["A,REFUNDED,2026-06-22T10:00:00Z", "C,CREATED,2026-06-19T10:00:00Z", "Z,CREATED,2026-06-19T10:00:00Z"],
    "status/2026-06-24/l.csv": ["A,REFUNDED,2026-06-22T10:00:00Z", "D,CREATED,2026-06-25T09:00:00Z", "F,CREATED,2026-06-24T09:00:00Z"],
}
RATES = [("PEN", "4"), ("CLP", "800"), ("CLP", "900")]


def tables(spark, upto: str = "9999"):
    """Both feeds as a run of the day ``upto`` sees them."""

    def seen(files, header):
        empty = spark.createDataFrame([], S.FEED_SCHEMA)
        for name, lines in files.items():
            day = name.split("/")[1]
            if day not in DAYS or day <= upto:
                empty = empty.union(feed(spark, name, header, lines))
        return empty.coalesce(2)

    return seen(SALES, SALES_HEADER), seen(LOGS, STATUS_HEADER)


@pytest.fixture(scope="module")
def facts(spark):
    """What the daily job would have given on each day."""
    prices = rates(spark, RATES)
    return {day: C.consolidated_fact(*tables(spark, day), prices, CLOCK, CLOCK).persist() for day in DAYS}


def test_versions_equal_daily_reruns(spark, facts):
    want, latest = set(), {}
    for day in DAYS:
        for row in {tuple(r) for r in facts[day].select("transaction_id", *H.STATE).collect()}:
            if latest.get(row[0]) != row[1:]:
                latest[row[0]] = row[1:]
                want.add((row[0], day, *row[1:]))
    versions = H.transaction_versions(*tables(spark)).collect()
    assert {(r.transaction_id, str(r.valid_from), *[r[name] for name in H.STATE]) for r in versions} == want
    by_id = defaultdict(list)
    for r in sorted(versions, key=lambda r: (r.transaction_id, r.version)):
        by_id[r.transaction_id].append(r)
    for rows in by_id.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
    assert len(by_id["A"]) == 2


def test_restatements_equal_daily_reruns(spark, facts):
    want, before = {}, {}
    for run in DAYS:
        now = {r.day: (r.transactions, r.net_usd or 0) for r in R.daily_net_revenue(facts[run]).collect()}
        for day in now.keys() | before.keys():
            new, old = now.get(day, (0, 0)), before.get(day, (0, 0))
            if new != old:
                want[run, day] = (*new, new[0] - old[0], new[1] - old[1])
        before = now
    got = H.restated_daily_revenue(H.transaction_versions(*tables(spark)), rates(spark, RATES)).collect()
    assert {(str(r.run_date), r.day): (r.transactions, r.net_usd, r.change_transactions, r.change_usd) for r in got} == want
    assert all(r.days_after == (None if r.day is None else (r.run_date - r.day).days) for r in got)


def test_replay_without_a_sale_fails_before_its_checks(spark):
    logs = feed(spark, "status/2026-06-20/l.csv", STATUS_HEADER, ["A,CREATED,2026-06-20T10:00:00Z"])
    sales = feed(spark, "pos/2026-06-21/a.csv", SALES_HEADER, ["A,S1,K,100,PEN"])
    got = RP.replay_daily_runs(spark, sales, logs, rates(spark, RATES), tempfile.mkdtemp(prefix="replay-"), CLOCK, CLOCK).collect()
    assert [tuple(r[2:6]) for r in got] == [(None, False, 0, False)] * 3 + [(0, True, 1, True)] * 3


def test_every_valid_line_has_one_outcome(spark, facts):
    sales, _ = tables(spark)
    got = {(r.currency, r.outcome): (r.lines, r.amount and float(r.amount), r.amount_usd and float(r.amount_usd)) for r in H.revenue_reconciliation(V.feed_lines(sales), facts[DAYS[-1]], rates(spark, RATES)).collect()}
    assert got == {
        ("PEN", "refunded"): (1, 100, 25),
        ("PEN", "displaced"): (1, 40, 10),
        ("PEN", "resent"): (2, 150, 37.5),
        ("PEN", "revenue"): (4, 112, 28),
        ("PEN", "unconverted"): (1, None, None),
        ("USD", "unconverted"): (1, 7, None),
        ("CLP", "revenue"): (1, 80, 0.188889),
    }
    revenue = sum(usd for (_, outcome), (_, _, usd) in got.items() if outcome == "revenue")
    assert revenue == pytest.approx(float(facts[DAYS[-1]].agg(F.sum("net_revenue_usd")).first()[0]))


def test_laws_on_tables(spark, small_dir):
    fact = jobs.consolidated_fact(spark, small_dir).persist()
    present = jobs.transaction_versions(spark, small_dir).filter("valid_to is null").select("transaction_id", *H.STATE)
    assert Counter(map(tuple, present.collect())) == Counter(map(tuple, fact.select("transaction_id", *H.STATE).collect()))
    changes = jobs.restated_daily_revenue(spark, small_dir).groupBy("day").agg(F.sum("change_usd").alias("net")).filter("net != 0")
    daily = R.daily_net_revenue(fact).select("day", "net_usd").filter("net_usd != 0")
    assert {tuple(r) for r in changes.collect()} == {tuple(r) for r in daily.collect()}
    lines = V.valid_sales(V.feed_lines(storage.read_table(spark, small_dir, "sales_feed"))).count()
    assert jobs.revenue_reconciliation(spark, small_dir).agg(F.sum("lines")).first()[0] == lines


def test_compacting_keeps_the_latest_whole_record(spark):
    rows = [("A", "S1", (1.0, "PEN"), [], (day and CLOCK.replace(day=day), batch, False)) for day, batch in ((2, "old"), (9, "new"), (None, "undated"), (9, "new"))]
    rows += [("a ", "S1", (float("nan"), "PEN"), [("CREATED", CLOCK), ("CREATED", CLOCK)], (None, "b", True))]
    records = spark.createDataFrame(rows, S.SILVER_SCHEMA)
    once = H.current_records(records)
    assert {(r.id, r.metadata.batch_id, len(r.status_history)) for r in once.collect()} == {("A", "new", 0), ("a ", "b", 2)}
    assert once.schema == S.SILVER_SCHEMA and H.current_records(once).count() == 2


def test_export_files_give_the_same_fact(spark):
    root = tempfile.mkdtemp(prefix="exports +%41 ")
    for files, header in ((SALES, SALES_HEADER), (LOGS, STATUS_HEADER)):
        for name, lines in files.items():
            os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
            with open(f"{root}/{name}", "w", newline="") as file:
                file.write("".join(line + "\n" for line in ["﻿" + header, *lines, "", "I,S\r,K,10,PEN", header]))
    with open(f"{root}/rates.csv", "w") as file:
        file.write("currency,rate_to_usd\nPEN,4\nCLP,800\nBOB,\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        fact = jobs.consolidate_exports(spark, f"{root}/pos", f"{root}/status", f"{root}/rates.csv", f"{root}/out").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {r.transaction_id: (r.store_id, r.is_refunded) for r in fact}
    assert got == {"A": ("S1", 1), "B": ("S1", None), "C": ("S2", 0), "D": ("S2", 0), "E": ("S3", None), "F": ("S3", 0), "G": ("S4", None), "H": ("S4", None), "I": ("S\r", None)}
    # Five files, each with a blank line and a repeated header, which isn't a number; one bad line.
    assert spark.read.text(f"{root}/out/rejects", lineSep="\n").count() == 11 + 3
    assert storage.read_published(spark, f"{root}/out/fx_rates").filter("currency = 'BOB' and rate_to_usd is null").count() == 1
