"""The daily job publishes only checked facts, keeps the last good one on failure, and reruns cleanly."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeledger import jobs
from lakeledger import schemas as S
from lakeledger.operators import silver
from lakeledger.plans import consolidate as C
from lakeledger.sources import storage

from .conftest import norm
from .helpers import CLOCK, rates, sales, status

RATES = [("CLP", "950"), ("PEN", "3.7"), ("ARS", "800")]
GOOD_SALES = ["A,S1,K,100,PEN", "B,S2,K,50000,CLP"]
GOOD_LOGS = ["A,CREATED,2026-06-20T10:00:00Z", "A,COMPLETED,2026-06-20T10:30:00Z"]


def _run(spark, root, sale_lines, rate_pairs=RATES):
    return C.consolidate(spark, sales(spark, sale_lines), status(spark, GOOD_LOGS), rates(spark, rate_pairs), root, CLOCK, CLOCK)


def _rows(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def test_lines_are_grouped_once_for_silver_and_fact(spark, monkeypatch):
    # Made up: repeated ids, a sale without statuses, one with only a bad date, and a refund.
    lines = [*GOOD_SALES, "A,S9,K,7,ARS", "C,,K,9,XXX", "D,S1,K,nan,PEN", ",S1,K,5,PEN"]
    logs = [*GOOD_LOGS, GOOD_LOGS[0], "C,CREATED,never", "D,COMPLETED,2026-06-20T11:00:00Z", "D,REFUNDED,2026-06-21T11:00:00Z", "Z,CREATED,2026-06-20T10:00:00Z"]
    feeds = sales(spark, lines), status(spark, logs), rates(spark, RATES)
    expected = _rows(C.consolidated_fact(*feeds, CLOCK, CLOCK))
    grouped, first_sale = [], silver.first_sale_per_transaction
    monkeypatch.setattr(silver, "first_sale_per_transaction", lambda valid: grouped.append(valid) or first_sale(valid))
    root = tempfile.mkdtemp(prefix="daily-grouped-")
    assert _rows(C.consolidate(spark, *feeds, root, CLOCK, CLOCK)) == expected
    assert len(expected) == 4 and len(grouped) == 1
    assert spark.read.parquet(f"{root}/silver").columns == S.SILVER_SCHEMA.names


def test_rerun_after_stopped_attempt(spark):
    root = tempfile.mkdtemp(prefix="daily-rerun-")
    first = _rows(_run(spark, root, GOOD_SALES))
    # A stopped attempt leaves a staged, unpublished version behind.
    storage.stage_version(spark.range(5).toDF("junk"), f"{root}/fact")
    assert _rows(storage.read_published(spark, f"{root}/fact")) == first
    again = C.consolidate_with_retries(
        spark, sales(spark, GOOD_SALES), status(spark, GOOD_LOGS), rates(spark, RATES), root, CLOCK, CLOCK
    )
    assert _rows(again) == first
    assert _rows(storage.read_published(spark, f"{root}/fact")) == first
    assert spark.read.parquet(f"{root}/silver").count() == 2


def test_retries_transient_failures(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="daily-retry-")
    calls = {"n": 0}
    real = storage.write_silver

    def flaky(records, path):
        calls["n"] += 1
        if calls["n"] == 1:
            raise OSError("simulated lost executor")
        real(records, path)

    monkeypatch.setattr(storage, "write_silver", flaky)
    fact = C.consolidate_with_retries(
        spark, sales(spark, GOOD_SALES), status(spark, GOOD_LOGS), rates(spark, RATES), root, CLOCK, CLOCK
    )
    assert fact.count() == 2 and calls["n"] == 2


def test_daily_job_on_tables_matches_lazy_fact(spark, small_dir):
    out = tempfile.mkdtemp(prefix="daily-tables-")
    judged = jobs.consolidate_daily(spark, small_dir, out_root=out)
    assert _rows(judged) == _rows(jobs.consolidated_fact(spark, small_dir))
    rejects = spark.read.text(os.path.join(out, "rejects"))
    assert rejects.count() == jobs.quarantine_rejects(spark, small_dir).count()
    again = jobs.rerun_consolidation(spark, small_dir, out_root=out)
    assert _rows(again) == _rows(judged)
    assert spark.read.parquet(os.path.join(out, "silver")).count() == jobs.build_silver(spark, small_dir).count()


def test_storage_stays_bounded_and_readers_keep_their_version(spark):
    root = tempfile.mkdtemp(prefix="daily-often-") + "/table"
    before = None
    for number in range(10):
        now = storage.replace_table(spark, spark.range(number + 1), root)
        if before is not None:
            assert before.count() == number
        before = now
        storage.stage_version(spark.range(3), root)  # an attempt that is never published
        assert storage.read_published(spark, root).count() == number + 1
    assert len([name for name in os.listdir(root) if not name.startswith(".")]) == storage.KEPT_VERSIONS + 1


def test_a_rerun_beside_a_running_daily_job_disturbs_neither(spark, small_dir, monkeypatch):
    real, others = storage.write_rejects, []

    def meanwhile(rejects, path):
        if not others:
            others.append(None)
            others.append(_rows(jobs.rerun_consolidation(spark, small_dir)))
        real(rejects, path)

    monkeypatch.setattr(storage, "write_rejects", meanwhile)
    assert _rows(jobs.consolidate_daily(spark, small_dir)) == others[1]


def test_runs_keep_their_checked_lines_apart_and_leave_none(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="daily-beside-")
    real, seen = storage.write_rejects, []

    def meanwhile(rejects, path):
        seen.append({os.path.dirname(os.path.dirname(name)) for name in rejects.inputFiles()})
        if len(seen) == 1:
            _run(spark, root, GOOD_SALES)
        real(rejects, path)

    monkeypatch.setattr(storage, "write_rejects", meanwhile)
    assert _run(spark, root, GOOD_SALES).count() == 2
    (first,), (second,) = seen
    assert first != second and not any(os.path.exists(folder.removeprefix("file://")) for folder in (first, second))
