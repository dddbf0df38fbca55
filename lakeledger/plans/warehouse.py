"""The warehouse half of the daily job on named objects of the catalog.

Silver is loaded into a landing table, the rates into a seed table, staging is a view on the landing
table, and the fact is built from the view and the rates by name. A table is stored as a new version
first; then its name moves to that version, so readers never find half a table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lakeledger import schemas as S
from lakeledger.operators import gold, quality
from lakeledger.sources import runs, storage
from lakeledger.sources.landing import silver_to_landing

STEPS_SCHEMA = "step int, name string, kind string, row_count bigint, failures bigint, passed boolean"


def store_table(spark: SparkSession, df: DataFrame, database: str, name: str, root: str) -> None:
    """Store ``df`` under ``root`` and let the catalog's table ``name`` stand for it."""
    path = storage.stage_version(df, f"{root.rstrip('/')}/{name}")
    storage.publish_version(spark, path)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")  # an external table: its files stay
    spark.catalog.createTable(f"`{database}`.`{name}`", path=path, source="parquet")


def load_and_model(
    spark: SparkSession, silver: DataFrame, rates: DataFrame, database: str, root: str, build_time: _dt.datetime
) -> DataFrame:
    """Load, seed, model and test, and report each of the seven steps.

    The run is recorded under ``root``, as failed when a test fails; the new fact is stored all the same.
    A step other than a test that fails ends the run with its error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    try:
        store_table(spark, silver_to_landing(silver), database, "sales_enriched", root)
        store_table(spark, gold.load_fx_rates(rates), database, "ref_exchange_rates", root)
        columns = ", ".join(gold.STAGING_SQL)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.stg_sales AS SELECT {columns} FROM `{database}`.sales_enriched")
        fact = gold.build_fact(spark.table(f"`{database}`.stg_sales"), spark.table(f"`{database}`.ref_exchange_rates"), build_time)
        store_table(spark, fact, database, "fct_sales", root)
        tests = quality.fact_quality_report(spark.table(f"`{database}`.fct_sales")).collect()
    except Exception as failure:
        runs.record_run(spark, root, "warehouse", database, "failed", error=str(failure)[:2000])
        raise
    runs.record_run(spark, root, "warehouse", database, "published" if all(test.passed for test in tests) else "failed", tests)
    objects = [("sales_enriched", "load"), ("ref_exchange_rates", "seed"), ("stg_sales", "view"), ("fct_sales", "table")]
    rows = [(name, kind, spark.table(f"`{database}`.`{name}`").count(), None, True) for name, kind in objects]
    rows += [(test.check_name, "test", None, test.failures, test.passed) for test in tests]
    return spark.createDataFrame([(step, *row) for step, row in enumerate(rows, 1)], STEPS_SCHEMA)
