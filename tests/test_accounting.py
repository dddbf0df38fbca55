"""Every feed line is accounted for, and the per-file counts agree with the line-level queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.operators import silver

from .helpers import sales, status


def test_accounting_law_and_totals(spark, odd_dir):
    rows = jobs.line_accounting(spark, odd_dir).collect()
    for r in rows:
        assert r.total_lines == r.header + r.rejected + r.dropped + r.orphaned + r.kept, r.file_name
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    rejects = jobs.quarantine_rejects(spark, odd_dir).groupBy("source").count().collect()
    for r in rejects:
        assert sum(x.rejected for x in by_source[r.source]) == r["count"]
    orphans = jobs.orphan_status_logs(spark, odd_dir)
    dated_orphans = orphans.filter(F.col("status_date_text").isNotNull())
    summary = {(r.source, r.reason): r.line_count for r in jobs.reject_summary(spark, odd_dir).collect()}
    status_dropped = summary.get(("status", "DROPPED_WIDTH"), 0) + summary.get(("status", "DROPPED_BAD_DATE"), 0)
    assert sum(x.dropped for x in by_source["status"]) == status_dropped
    history_events = (
        jobs.build_silver(spark, odd_dir).select(F.sum(F.size("status_history"))).collect()[0][0]
    )
    assert sum(x.kept for x in by_source["status"]) == history_events
    assert sum(x.orphaned for x in by_source["status"]) <= dated_orphans.count()


def test_accounting_counts_built_lines(spark):
    sale_lines = ["A,S,K,10,PEN", "B,S,K,abc,PEN", "C,S,K,5", "A,S,K,10,PEN"]
    first_log = [
        "A,CREATED,2026-06-20T10:00:00Z",
        "A,CREATED,2026-06-20T10:00:00Z",
        "A,COMPLETED,2026-06-20T11:00:00Z",
        "Z,CREATED,2026-06-20T10:00:00Z",
        "A,CREATED",
        "A,CREATED,not-a-date",
        "A,UNKNOWN,2026-06-20T10:00:00Z",
    ]
    second_log = ["A,REFUNDED,2026-06-21T10:00:00Z"]
    logs = status(spark, first_log).unionByName(
        status(spark, second_log, file_name="status/2026-06-21/status_log_0000001.csv")
    )
    rows = {(r.source, r.file_name): r for r in silver.line_accounting(sales(spark, sale_lines), logs).collect()}
    counts = {k: (r.total_lines, r.header, r.rejected, r.dropped, r.orphaned, r.kept) for k, r in rows.items()}
    assert counts == {
        ("sales", "pos/2026-06-20/pos_export_0000000.csv"): (5, 1, 2, 0, 0, 2),
        ("status", "status/2026-06-20/status_log_0000000.csv"): (8, 1, 1, 2, 1, 3),
        ("status", "status/2026-06-21/status_log_0000001.csv"): (2, 1, 0, 0, 0, 1),
    }
