"""Validation of raw feed lines: classify, quarantine with a reason, and split valid lines.

Rules run as one ``when`` chain per feed, so the first failing rule is the only reason
reported. Nothing is trimmed or case-folded; store and currency are never checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.parsing import field, parse_amount, parse_utc_timestamp, split_fields


def feed_lines(feed: DataFrame) -> DataFrame:
    """All lines of a feed table except line 1 (the header) of each file.

    A header text found on a later line is an ordinary line. The predicate reaches the
    Parquet scan as a pushed filter.
    """
    return feed.filter(F.col("line_no") != 1).select("file_name", "line_no", "line")


def read_feed_lines(sales_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Both feeds as ``(source, file_name, line_no, line)``, headers dropped."""
    return feed_lines(sales_feed).select(F.lit("sales").alias("source"), "*").unionByName(
        feed_lines(status_feed).select(F.lit("status").alias("source"), "*")
    )


def with_computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Append the aliased ``columns`` to ``df`` so that each is evaluated once per row.

    Catalyst substitutes projected expressions into later filters and pushes those filters
    down, so a filter on a parsed value would repeat the parse once per reference (the
    sales reason refers to the amount three times). A one-element ``inline`` is a plan node
    that such filters stay above, so the parse runs once and every later reference reads
    its result. It runs inside whole-stage code generation and adds no shuffle.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _sales_reason(fields: Column, amount: Column) -> Column:
    tx_id, sku = field(fields, 0), field(fields, 2)
    return (
        F.when(F.size(fields) != S.SALES_FIELDS, F.lit(S.INVALID_COLUMNS))
        .when((F.length(tx_id) == 0) | (F.length(sku) == 0), F.lit(S.NULL_CRITICAL_FIELD))
        .when(amount.isNull(), F.lit(S.NON_NUMERIC_AMOUNT))
        .when(amount <= 0, F.lit(S.NEGATIVE_OR_ZERO_AMOUNT))
        .when(~F.isnan(amount) & (F.abs(amount) >= S.AMOUNT_LIMIT), F.lit(S.AMOUNT_OUT_OF_RANGE))
    )


def _classified_sales(lines: DataFrame) -> DataFrame:
    split = with_computed_once(lines.select("file_name", "line_no", "line"), split_fields("line").alias("_f"))
    checked = with_computed_once(split, parse_amount(field(F.col("_f"), 3)).alias("_amount"))
    return checked.withColumn("reason", _sales_reason(F.col("_f"), F.col("_amount")))


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Classify sales lines (header already dropped).

    Returns ``file_name, line_no, line, reason, transaction_id, store_id, amount, currency``;
    ``reason`` is NULL for a valid line, and the four parsed fields are NULL otherwise.
    """
    valid = F.col("reason").isNull()
    return _classified_sales(lines).select(
        "file_name",
        "line_no",
        "line",
        "reason",
        F.when(valid, field(F.col("_f"), 0)).alias("transaction_id"),
        F.when(valid, field(F.col("_f"), 1)).alias("store_id"),
        F.when(valid, F.col("_amount")).alias("amount"),
        F.when(valid, field(F.col("_f"), 4)).alias("currency"),
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    """Valid sales lines keyed by id: ``transaction_id, store_id, amount, currency, file_name, line_no``.

    The filter runs on the classification before the fields are read, so the optimizer
    does not copy the parsing into every output column.
    """
    return (
        _classified_sales(lines)
        .filter(F.col("reason").isNull())
        .select(
            field(F.col("_f"), 0).alias("transaction_id"),
            field(F.col("_f"), 1).alias("store_id"),
            F.col("_amount").alias("amount"),
            field(F.col("_f"), 4).alias("currency"),
            "file_name",
            "line_no",
        )
    )


def _classified_status(lines: DataFrame) -> DataFrame:
    checked = with_computed_once(lines.select("file_name", "line_no", "line"), split_fields("line").alias("_f"))
    tx_id, status = field(F.col("_f"), 0), field(F.col("_f"), 1)
    outcome = (
        F.when(F.size("_f") != S.STATUS_FIELDS, F.lit("dropped"))
        .when((F.length(tx_id) == 0) | ~status.isin(*S.VALID_STATUSES), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return checked.withColumn("outcome", outcome)


def validate_status_lines(lines: DataFrame) -> DataFrame:
    """Classify status lines (header already dropped) as dropped, rejected or valid.

    Lines of the wrong width are dropped without a reject. The date is not checked here.
    """
    valid = F.col("outcome") == "valid"
    return _classified_status(lines).select(
        "file_name",
        "line_no",
        "line",
        "outcome",
        F.when(F.col("outcome") == "rejected", F.lit(S.INVALID_STATUS_OR_NULL)).alias("reason"),
        F.when(valid, field(F.col("_f"), 0)).alias("transaction_id"),
        F.when(valid, field(F.col("_f"), 1)).alias("status_name"),
        F.when(valid, field(F.col("_f"), 2)).alias("status_date_text"),
    )


def valid_status_lines(lines: DataFrame) -> DataFrame:
    """Valid status lines: ``transaction_id, status_name, status_date_text, file_name, line_no``."""
    return (
        _classified_status(lines)
        .filter(F.col("outcome") == "valid")
        .select(
            field(F.col("_f"), 0).alias("transaction_id"),
            field(F.col("_f"), 1).alias("status_name"),
            field(F.col("_f"), 2).alias("status_date_text"),
            "file_name",
            "line_no",
        )
    )


def status_events(lines: DataFrame) -> DataFrame:
    """Valid status lines whose date parses: ``transaction_id, status, date, file_name, line_no``.

    Lines with a bad date are dropped silently, before any grouping.
    """
    dated = with_computed_once(valid_status_lines(lines), parse_utc_timestamp(F.col("status_date_text")).alias("date"))
    return dated.filter(F.col("date").isNotNull()).select(
        "transaction_id", F.col("status_name").alias("status"), "date", "file_name", "line_no"
    )


def status_lines_with_dates(lines: DataFrame) -> DataFrame:
    """Valid status lines with their parsed date, NULL when the date is bad.

    Consumers that aggregate skip the NULL dates inside their aggregates, so bad-dated
    lines need no separate filter.
    """
    return valid_status_lines(lines).select(
        "transaction_id",
        F.col("status_name").alias("status"),
        parse_utc_timestamp(F.col("status_date_text")).alias("date"),
        "file_name",
        "line_no",
    )


def checked_sales(lines: DataFrame) -> DataFrame:
    """Every sales line with its verdict, for jobs that read the result several times.

    The columns are those of ``validate_sales_lines``; the text is kept only for rejected lines.
    """
    return validate_sales_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def checked_status(lines: DataFrame) -> DataFrame:
    """Valid and rejected status lines: ``transaction_id, status, date`` of the valid ones (NULL for a bad
    date), ``reason`` and the text of the others. Lines of the wrong width are left out."""
    return validate_status_lines(lines).filter(F.col("outcome") != "dropped").select(
        "file_name",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        "transaction_id",
        F.col("status_name").alias("status"),
        parse_utc_timestamp(F.col("status_date_text")).alias("date"),
    )


def quarantine_rejects(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Every rejected line with its reason; wrong-width and bad-date status lines are not rejects."""
    sales = validate_sales_lines(sales_lines).filter(F.col("reason").isNotNull())
    status = validate_status_lines(status_lines).filter(F.col("outcome") == "rejected")

    def shape(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "file_name",
            "line_no",
            F.col("line").alias("raw_line"),
            "reason",
            F.concat(F.col("line"), F.lit(","), F.col("reason")).alias("reject_line"),
        )

    return shape(sales, "sales").unionByName(shape(status, "status"))


def parse_sale_amounts(sales_lines: DataFrame) -> DataFrame:
    """Every distinct amount text of five-field sales lines with its parsed value."""
    fields = split_fields("line")
    texts = (
        sales_lines.select(fields.alias("_f"))
        .filter(F.size("_f") == S.SALES_FIELDS)
        .select(field(F.col("_f"), 3).alias("amount_text"))
        .distinct()
    )
    return texts.select(
        "amount_text",
        parse_amount(F.col("amount_text")).alias("amount"),
    ).withColumn("is_number", F.col("amount").isNotNull())


def parse_status_dates(status_lines: DataFrame) -> DataFrame:
    """Every distinct date text of valid status lines with its parsed UTC time."""
    texts = valid_status_lines(status_lines).select("status_date_text").distinct()
    return texts.select(
        "status_date_text",
        parse_utc_timestamp(F.col("status_date_text")).alias("status_date"),
    ).withColumn("is_valid", F.col("status_date").isNotNull())


def expect_not_null_transaction(sales_lines: DataFrame) -> DataFrame:
    """Five-field sales lines whose id field is empty: the not-null test applied to raw sales."""
    fields = split_fields("line")
    return (
        sales_lines.select("file_name", "line_no", "line", fields.alias("_f"))
        .filter((F.size("_f") == S.SALES_FIELDS) & (F.nullif(field(F.col("_f"), 0), F.lit("")).isNull()))
        .select("file_name", "line_no", "line")
    )


def reject_summary(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Rejected and dropped lines per (source, reason), with their share of the source's lines.

    Dropped status lines appear as ``DROPPED_WIDTH`` (wrong field count) and
    ``DROPPED_BAD_DATE`` (valid line, unparseable date). One pass per feed classifies every
    line; the counts are combined map-side, and the per-source totals come from a window
    over the handful of result rows.
    """
    from pyspark.sql import Window

    sales = _classified_sales(sales_lines).select(F.lit("sales").alias("source"), F.col("reason").alias("_r"))
    status = _classified_status(status_lines)
    date_ok = parse_utc_timestamp(field(F.col("_f"), 2)).isNotNull()
    status_reason = (
        F.when(F.col("outcome") == "dropped", F.lit(S.DROPPED_WIDTH))
        .when(F.col("outcome") == "rejected", F.lit(S.INVALID_STATUS_OR_NULL))
        .when(~date_ok, F.lit(S.DROPPED_BAD_DATE))
    )
    status = status.select(F.lit("status").alias("source"), status_reason.alias("_r"))
    counts = sales.unionByName(status).groupBy("source", "_r").agg(F.count(F.lit(1)).alias("line_count"))
    total = F.sum("line_count").over(Window.partitionBy("source"))
    return (
        counts.withColumn("share", F.col("line_count") / total)
        .filter(F.col("_r").isNotNull())
        .select("source", F.col("_r").alias("reason"), "line_count", "share")
    )
