"""Raw text files read back with exact line numbers; plans stay JVM-side and shuffle only where needed."""

from __future__ import annotations

import os
import tempfile

from lakeledger import jobs
from lakeledger.operators import gold
from lakeledger.plans import consolidate as C
from lakeledger.sources import storage

from .helpers import CLOCK


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_lines_keep_order_blanks_and_repeated_headers(spark):
    folder = tempfile.mkdtemp(prefix="raw-feed-")
    # Invented export files, made up for the test: a BOM header, a blank line, a repeated header.
    files = {
        "a.csv": ["﻿transaction_id,store_id,sku,amount,currency", "TX-1,S,K,1,CLP", "", "TX-2,S,K,2,CLP"],
        "b.csv": ["transaction_id,store_id,sku,amount,currency"]
        + [f"TX-{i},S,K,{i},PEN" for i in range(3, 3000)]
        + ["transaction_id,store_id,sku,amount,currency", "  "],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = storage.read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, lines in files.items():
        expected = {i + 1: line for i, line in enumerate(lines)}
        expected[1] = expected[1].lstrip("\ufeff")
        assert got[name] == expected


def test_no_python_udfs_anywhere(spark, small_dir):
    for name in ("build_silver", "consolidated_fact", "quarantine_rejects", "line_accounting", "revenue_by_store"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fact_over_unique_silver_has_no_shuffle_and_broadcasts_rates(spark, small_dir):
    silver = storage.read_table(spark, small_dir, "sales_enriched")
    fact = C.fact_from_silver(silver, storage.read_table(spark, small_dir, "fx_rates"), CLOCK)
    plan = _plan(fact)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_general_fact_shuffles_each_side_once_for_pooled_milestones(spark, small_dir):
    staging = gold.stage_sales_from_silver(storage.read_table(spark, small_dir, "sales_enriched"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = _plan(gold.build_fact(staging, storage.read_table(spark, small_dir, "fx_rates"), CLOCK))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning(transaction_id") == plan.count("Exchange hashpartitioning") == 2


def test_feed_filters_reach_the_scan(spark, small_dir):
    plan = jobs.validate_sales_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in plan


def test_text_lines_are_numbered_without_a_shuffle_of_the_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-in-place-")
    for name in ("a.csv", "b+c.csv"):
        with open(os.path.join(folder, name), "w") as out:
            out.write("head\nfirst\n\nlast\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = storage.read_text_lines(spark, folder)
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        found = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(name, n + 1): line for name in ("a.csv", "b+c.csv") for n, line in enumerate(["head", "first", "", "last"])}
