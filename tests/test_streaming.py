"""Streaming jobs reach the batch results as files arrive in steps, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.sources import storage

from .conftest import norm
from .helpers import sales, status


def _drop_dates(feed):
    return sorted(r[0] for r in feed.select(F.regexp_extract("file_name", r"/(\d{4}-\d{2}-\d{2})/", 1)).distinct().collect())


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    """The small feeds split by drop date, plus a function that lands the files up to a date."""
    sales = storage.read_table(spark, small_dir, "sales_feed")
    status = storage.read_table(spark, small_dir, "status_feed")
    dates = sorted(set(_drop_dates(sales)) | set(_drop_dates(status)))
    landing_dir = tempfile.mkdtemp(prefix="arrivals-")
    sales_dir, status_dir = os.path.join(landing_dir, "sales"), os.path.join(landing_dir, "status")

    def land(upto: str) -> None:
        for name, feed, folder in (("sales", sales, sales_dir), ("status", status, status_dir)):
            for day in dates:
                target = os.path.join(folder, f"day={day}")
                if day <= upto and not os.path.exists(target):
                    feed.filter(F.col("file_name").contains(f"/{day}/")).write.parquet(target)

    return dates, sales_dir, status_dir, land


def _rows(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def test_registered_stream_queries_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-registered-")
    assert jobs.stream_quarantine(spark, small_dir, out).count() == jobs.quarantine_rejects(spark, small_dir).count()
    assert jobs.stream_silver_build(spark, small_dir, out).count() == jobs.build_silver(spark, small_dir).count()
    again = jobs.stream_quarantine(spark, small_dir, out)
    assert again.count() == jobs.quarantine_rejects(spark, small_dir).count()


def test_streams_read_tables_of_several_files(spark, small_dir):
    tables = tempfile.mkdtemp(prefix="stream-tables-")
    for name in ("sales_feed", "status_feed"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    assert jobs.stream_quarantine(spark, tables).count() == jobs.quarantine_rejects(spark, small_dir).count()
    assert jobs.stream_silver_build(spark, tables).count() == jobs.build_silver(spark, small_dir).count()
