"""The landing table: Silver records with their three nested columns as JSON text.

A warehouse that cannot store nested types receives Silver this way, and the staging
model parses it back (``operators.gold.stage_sales_from_landing``). The conversion is
column expressions only; the JSON is written by Spark's own generator with null fields
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_time_text(ts: Column) -> Column:
    """A zoneless time as ``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not zero.

    Built from the session-independent string form of ``timestamp_ntz``.
    """
    text = F.regexp_replace(ts.cast("string"), " ", "T")
    whole = F.substring_index(text, ".", 1)
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(F.instr(text, ".") > 0, F.concat(whole, F.lit("."), fraction)).otherwise(text)


def silver_to_landing(records: DataFrame) -> DataFrame:
    """One landing row per Silver row: id and store unchanged, nested columns as JSON text.

    NaN amounts become JSON null; times become ISO text; booleans stay JSON booleans.
    """
    raw = F.col("financials.raw_amount")
    financials = F.struct(
        F.when(~F.isnan(raw), raw).alias("raw_amount"), F.col("financials.currency").alias("currency")
    )
    history = F.transform(
        "status_history",
        lambda e: F.struct(e["status"].alias("status"), iso_time_text(e["date"]).alias("date")),
    )
    metadata = F.struct(
        iso_time_text(F.col("metadata.processed_at")).alias("processed_at"),
        F.col("metadata.batch_id").alias("batch_id"),
        F.col("metadata.is_active").alias("is_active"),
    )
    return records.select(
        "id",
        "store",
        F.to_json(financials, _JSON_OPTIONS).alias("financials"),
        F.to_json(history, _JSON_OPTIONS).alias("status_history"),
        F.to_json(metadata, _JSON_OPTIONS).alias("metadata"),
    )


def write_landing(landing: DataFrame, path: str) -> None:
    """Replace the landing table stored as Parquet at ``path``."""
    landing.write.mode("overwrite").parquet(path)


def write_landing_jdbc(landing: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database landing table over JDBC.

    ``truncate`` keeps a pre-created table (and its JSON column types) where the database
    supports it; the rows are written in parallel, one connection per partition.
    """
    props = {"truncate": "true", **(properties or {})}
    landing.write.mode("overwrite").jdbc(url, table, properties=props)


def read_landing_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database landing table over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})
