"""Sketch error bounds, sampling rules and exact order statistics against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger import schemas as S
from lakeledger.functions.parsing import first_field
from lakeledger.plans import reports as R
from lakeledger.plans import statistics as ST
from lakeledger.sources import storage
from tests.helpers import metric_total


def test_exact_order_statistics_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.uniform(-5, 50)) for _ in range(3000)]
    rows += [(f"g{i % 37}", float(rng.randint(0, 20))) for i in range(6000)]
    rows += [("single", 1.5), ("pair", 2.0), ("pair", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in ST.exact_order_statistics(df, "g", "v", {"med": 0.5, "p90": 0.9}).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g].n == n
        assert got[g].med == values[ST.ceil_rank(0.5, n) - 1]
        assert got[g].p90 == values[ST.ceil_rank(0.9, n) - 1]
        assert got[g].min_value == values[0] and got[g].max_value == values[-1]


@pytest.mark.parametrize("busy_share", [R.BUSY_SHARE, 0.5])
def test_transitions_of_a_hot_id(spark, busy_share):
    rng = random.Random(5)
    start = dt.datetime(2026, 6, 1)
    rows = [("hot", rng.choice(S.VALID_STATUSES), start + dt.timedelta(minutes=rng.randint(0, 20_000))) for _ in range(3000)]
    rows += [(f"k{i % 40}", rng.choice(S.VALID_STATUSES), start + dt.timedelta(minutes=rng.randint(0, 5_000))) for i in range(400)]
    events = spark.createDataFrame(rows, "transaction_id string, status string, date timestamp_ntz").repartition(5)
    histories = defaultdict(list)
    for key, status, date in rows:
        histories[key].append((date, status))
    want = defaultdict(list)
    for key, history in histories.items():
        history.sort()
        for (before, one), (after, other) in zip(history, history[1:]) if key != "k0" else ():
            want[one, other].append((after - before).total_seconds() / 60)
    ids = spark.createDataFrame([(key,) for key in histories if key != "k0"], "transaction_id string")
    got = {(r.from_status, r.to_status): (r.transitions, round(r.avg_minutes, 6)) for r in R.status_transition_counts(ids, events, busy_share).collect()}
    assert got == {pair: (len(gaps), round(sum(gaps) / len(gaps), 6)) for pair, gaps in want.items()}


def test_transitions_shuffle_each_event_once(spark):
    day = dt.datetime(2026, 6, 1)
    rows = [(f"k{i}", status, day + dt.timedelta(hours=13 * n)) for i in range(3000) for n, status in enumerate(S.VALID_STATUSES)]
    events = spark.createDataFrame(rows, "transaction_id string, status string, date timestamp_ntz")
    ids = events.select("transaction_id").distinct()
    counts = R.status_transition_counts(ids, events, busy_share=0.1)
    assert {row.transitions for row in counts.collect()} == {3000}
    assert metric_total(counts, "shuffleRecordsWritten") < 1.6 * len(rows)


def test_transitions_skip_missing_ids_and_keep_repeated_events(spark):
    day = dt.datetime(2026, 6, 1)
    rows = [("a", "CREATED", day)] * 3 + [("a", "PENDING", day), (None, "CREATED", day), (None, "PENDING", day), ("b", "CREATED", day)]
    events = spark.createDataFrame(rows, "transaction_id string, status string, date timestamp_ntz")
    ids = spark.createDataFrame([("a",), ("b",), (None,)], "transaction_id string")
    for busy_share in (R.BUSY_SHARE, 1.0):
        got = {tuple(row) for row in R.status_transition_counts(ids, events, busy_share).collect()}
        assert got == {("CREATED", "CREATED", 2, 0.0), ("CREATED", "PENDING", 1, 0.0)}
    assert R.status_transition_counts(ids, events.limit(0)).count() == 0


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    fact = jobs.consolidated_fact(spark, mid_dir).filter(F.col("conversion_time_hours").isNotNull())
    values = defaultdict(list)
    for r in fact.select("currency", "conversion_time_hours").collect():
        values[r.currency].append(r.conversion_time_hours)
    for r in jobs.approx_conversion_quantiles(spark, mid_dir).collect():
        ordered = sorted(values[r.currency])
        n = len(ordered)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.currency, p)


def test_approx_distinct_within_bound(spark, mid_dir):
    sales = storage.read_table(spark, mid_dir, "sales_feed")
    status = storage.read_table(spark, mid_dir, "status_feed")
    both = sales.unionByName(status)
    exact = {
        r.file_name: r.n
        for r in both.filter(F.col("line_no") != 1)
        .groupBy("file_name")
        .agg(F.count_distinct(first_field("line")).alias("n"))
        .collect()
    }
    lines = dict(both.groupBy("file_name").count().collect())
    for r in jobs.approx_distinct_transactions_per_file(spark, mid_dir).collect():
        assert r.lines == lines[r.file_name]
        true = exact.get(r.file_name, 0)
        bound = 0.05 if true >= 1000 else 0.10
        assert abs(r.approx_ids - true) <= bound * max(true, 1), r.file_name


def test_hot_ids_are_exactly_the_heavy_ones(spark, mid_dir):
    status = storage.read_table(spark, mid_dir, "status_feed")
    ids = [r[0] for r in status.filter(F.col("line_no") != 1).select(first_field("line")).collect()]
    counts, total = Counter(ids), len(ids)
    got = {r.transaction_id: r for r in jobs.approx_hot_transaction_ids(spark, mid_dir).collect()}
    for tx, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert tx in got and abs(got[tx].est_lines - n) <= 0.001 * total
        if share < 0.005:
            assert tx not in got


def key(row):
    return (row.source, row.file_name, row.line_no)


def test_sample_rejects(spark, small_dir):
    rejects = jobs.quarantine_rejects(spark, small_dir)
    sizes = Counter((r.source, r.reason) for r in rejects.collect())
    first = jobs.sample_rejects_per_reason(spark, small_dir, seed=7).collect()
    again = jobs.sample_rejects_per_reason(spark, small_dir, seed=7).collect()
    other = jobs.sample_rejects_per_reason(spark, small_dir, seed=8).collect()
    assert sorted(map(key, first)) == sorted(map(key, again))
    got = Counter((r.source, r.reason) for r in first)
    for group, n in sizes.items():
        assert got[group] == min(n, 100)
    if any(n > 100 for n in sizes.values()):
        assert sorted(map(key, first)) != sorted(map(key, other))
    all_keys = {key(r) for r in rejects.collect()}
    assert {key(r) for r in first} <= all_keys


def test_outliers_match_brute_force(spark, small_dir):
    winners = jobs.first_sale_per_transaction(spark, small_dir).collect()
    by_currency = defaultdict(list)
    for w in winners:
        if not (math.isnan(w.amount) or math.isinf(w.amount)):
            by_currency[w.currency].append(w)
    expected = set()
    for rows in by_currency.values():
        values = sorted(r.amount for r in rows)
        med = values[ST.ceil_rank(0.5, len(values)) - 1]
        devs = sorted(abs(r.amount - med) for r in rows)
        mad = devs[ST.ceil_rank(0.5, len(devs)) - 1]
        expected |= {r.transaction_id for r in rows if mad > 0 and abs(r.amount - med) > 10 * mad}
    got = {r.transaction_id for r in jobs.amount_outliers_by_currency(spark, small_dir).collect()}
    assert got == expected
