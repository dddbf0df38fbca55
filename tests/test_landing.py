"""Silver to JSON landing text and back: values survive, files are all read, JDBC round trip."""

from __future__ import annotations

import json
import math
import os
import tempfile

from lakeledger import jobs
from lakeledger.operators import gold
from lakeledger.sources import landing, storage

from .conftest import norm


def _parsed(row):
    return (row.id, row.store, json.loads(row.financials), json.loads(row.status_history), json.loads(row.metadata))


def test_landing_round_trip_through_staging(spark, odd_dir):
    silver = storage.read_table(spark, odd_dir, "sales_enriched")
    via_landing = gold.stage_sales_from_landing(landing.silver_to_landing(silver))
    direct = gold.stage_sales_from_silver(silver)
    assert sorted(map(norm, via_landing.collect()), key=repr) == sorted(map(norm, direct.collect()), key=repr)


def test_json_spelling(spark, odd_dir):
    silver = storage.read_table(spark, odd_dir, "sales_enriched")
    rows = landing.silver_to_landing(silver).collect()
    for row in rows:
        fin, hist, meta = (json.loads(row.financials), json.loads(row.status_history), json.loads(row.metadata))
        assert list(fin) == ["raw_amount", "currency"] and list(meta) == ["processed_at", "batch_id", "is_active"]
        assert fin["raw_amount"] is None or not math.isnan(fin["raw_amount"])
        for e in hist:
            assert list(e) == ["status", "date"] and len(e["date"]) in (19, 26)
        assert isinstance(meta["is_active"], bool)
    nan_rows = silver.filter("isnan(financials.raw_amount)").count()
    assert sum(1 for r in rows if json.loads(r.financials)["raw_amount"] is None) >= nan_rows


def test_reads_every_file_and_replaces(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="silver-files-")
    silver = storage.read_table(spark, small_dir, "sales_enriched")
    silver.repartition(3).write.mode("overwrite").parquet(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="landing-"), "t")
    for _ in range(2):
        stored = jobs.load_silver_landing(spark, small_dir, out_path=out)
        assert stored.count() == silver.count()
    assert storage.read_silver(spark, folder).count() == silver.count()


def test_missing_silver_fails(spark):
    empty = tempfile.mkdtemp(prefix="no-silver-")
    try:
        storage.read_silver(spark, empty)
    except FileNotFoundError:
        return
    raise AssertionError("reading an empty Silver folder must fail")


def test_jdbc_round_trip(spark, small_dir):
    silver = storage.read_table(spark, small_dir, "sales_enriched").limit(50)
    rows = landing.silver_to_landing(silver)
    url = "jdbc:derby:memory:lakeledger_landing;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    landing.write_landing_jdbc(rows, url, "SALES_ENRICHED", props)
    landing.write_landing_jdbc(rows, url, "SALES_ENRICHED", props)
    back = landing.read_landing_jdbc(spark, url, "SALES_ENRICHED", props)
    assert sorted(map(_parsed, back.collect()), key=repr) == sorted(map(_parsed, rows.collect()), key=repr)
