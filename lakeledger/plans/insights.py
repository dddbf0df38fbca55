"""Questions that the fact alone can't answer: missing sales, refunds to come, store records, products.

All start from the feeds' lines. Events are summed up per transaction, product or second before they are
ranked or joined, so a hot id or store arrives as few rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import convert_to_usd, net_revenue, ntz_literal, to_amount
from lakeledger.operators import silver
from lakeledger.operators import validation as V
from lakeledger.operators.dimensions import broadcast_if_bounded
from lakeledger.operators.gold import load_fx_rates
from lakeledger.plans.statistics import range_ordered

DAY_SECONDS = 24 * 60 * 60


def explain_missing_sales(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Ids with valid status lines but no valid sale, and the first rejected sales line of each.

    A rejected line belongs to the id before its first comma. ``reason``, ``file_name`` and ``line_no``
    are NULL if no sales line of the id ever arrived.
    """
    rejected = F.col("reason").isNotNull()
    sales = V.validate_sales_lines(sales_lines).groupBy(F.substring_index("line", ",", 1).alias("transaction_id")).agg(
        F.bool_or(~rejected).alias("sold"),
        F.count_if(rejected).alias("rejected_lines"),
        F.min(F.when(rejected, F.struct("file_name", "line_no", "reason"))).alias("first"),
    )
    statuses = V.valid_status_lines(status_lines).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("status_lines"), F.bool_or(F.col("status_name") == "COMPLETED").alias("completed")
    )
    return (
        statuses.join(sales, "transaction_id", "left")
        .filter(~F.coalesce("sold", F.lit(False)))
        .select("transaction_id", "status_lines", "completed", F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"), "first.reason", "first.file_name", "first.line_no")
    )


def refund_timing_curve(valid_sales: DataFrame, events: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Share of completed sales refunded within so many days, by the Kaplan-Meier estimate.

    A sale counts on each whole day since its first completion that had ended at ``as_of`` (by default
    the latest event of any sale), up to its refund. Young sales thus count only on the days that they
    have lived through. Days without a refund have no row.
    """
    completed, refunded = F.col("status") == "COMPLETED", F.col("status") == "REFUNDED"
    lives = events.groupBy("transaction_id").agg(F.min(F.when(completed, F.col("date"))).alias("start"), F.max("date").alias("latest"))
    lives = lives.join(valid_sales.select("transaction_id").distinct(), "transaction_id", "left_semi")
    end = lives.agg((F.max("latest") if as_of is None else F.any_value(ntz_literal(as_of))).alias("end"))
    starts = lives.filter(F.col("start").isNotNull()).select("transaction_id", "start")
    # Repeats go first, so an id with very many refunds has at most one row per second in the join.
    refunds = events.filter(refunded).select("transaction_id", "date").distinct().join(starts, "transaction_id").filter(F.col("date") >= F.col("start"))
    refunds = refunds.groupBy("transaction_id").agg(F.min("date").alias("refund"))

    def whole_days(until: str):
        return F.floor(F.timestamp_diff("SECOND", F.col("start"), F.col(until)) / DAY_SECONDS)

    days = starts.join(refunds, "transaction_id", "left").crossJoin(F.broadcast(end)).select(whole_days("end").alias("observed"), whole_days("refund").alias("refund_day"))
    # The last day that a sale counts on; the table of these is as long as the longest life in days.
    exits = days.filter(F.col("observed") > 0).groupBy((F.least("observed", F.col("refund_day") + 1) - 1).alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("refund_day") < F.col("observed")).alias("refunded")
    )
    at_risk = exits.withColumn("at_risk", F.sum("sales").over(Window.orderBy(F.desc("day"))))
    kept = F.product(1 - F.col("refunded") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.select(F.col("day").cast("int").alias("day"), "at_risk", "refunded", (1 - kept).alias("refunded_share")).filter(F.col("refunded") > 0)


def store_record_at_sale(valid_sales: DataFrame, events: DataFrame) -> DataFrame:
    """For each created sale, what its store had sold, completed and refunded before that moment.

    Only what was dated before the sale's creation counts, so the columns can serve a model as inputs;
    ``is_refunded`` is the outcome. Each store's events are first summed up per second, so the running
    totals of a very large store are as long as its history in seconds, not as its sales.
    """
    status, date = F.col("status"), F.col("date")
    firsts = events.groupBy("transaction_id").agg(*[F.min(F.when(status == name, date)).alias(name.lower()) for name in ("CREATED", "COMPLETED", "REFUNDED")])
    sales = silver.first_sale_per_transaction(valid_sales).select("transaction_id", "store_id")
    sales = sales.join(firsts.filter(F.col("created").isNotNull()), "transaction_id").checkpoint()

    def known(at, kind: str):
        return F.struct(at.alias("at"), *[F.lit(int(kind == name)).alias(name) for name in ("sales", "completions", "refunds")])

    # A completion counts from the moment on which both it and its sale lie in the past.
    moments = [known(F.col("created"), "sales")]
    moments += [known(F.when(F.col(own).isNotNull(), F.greatest("created", own)), kind) for own, kind in (("completed", "completions"), ("refunded", "refunds"))]
    steps = sales.select("store_id", F.inline(F.array(*moments))).filter(F.col("at").isNotNull())
    steps = steps.groupBy("store_id", "at").agg(*[F.sum(name).alias(name) for name in ("sales", "completions", "refunds")])
    before = Window.partitionBy("store_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    record = steps.select(
        "store_id",
        F.col("at").alias("created"),
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"earlier_{as_}") for name, as_ in (("sales", "sales"), ("completions", "completed"), ("refunds", "refunded"))],
        F.max(F.when(F.col("sales") > 0, F.col("at"))).over(before).alias("previous_sale_at"),
    )
    return sales.join(record, ["store_id", "created"]).select(
        "transaction_id",
        "store_id",
        F.col("created").alias("created_at"),
        "earlier_sales",
        "earlier_completed",
        "earlier_refunded",
        "previous_sale_at",
        F.col("refunded").isNotNull().cast("int").alias("is_refunded"),
    )


def product_revenue_concentration(sales_lines: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Net dollars per product code, its rank, and the share of all revenue that it and better sellers make up.

    The code is that of the sales line which the fact keeps. Products are ranked in ranges of revenue
    with running totals carried over, so that no task sees all of them.
    """
    sale = F.struct("file_name", "line_no", "store_id", "amount", "currency", F.split_part("line", F.lit(","), F.lit(3)).alias("sku"))
    kept = V.validate_sales_lines(sales_lines).filter(F.col("reason").isNull()).groupBy("transaction_id").agg(F.min(sale).alias("sale"))
    refunds = events.filter(F.col("status") == "REFUNDED").groupBy("transaction_id").agg(F.lit(1).alias("is_refunded"))
    # A currency listed twice gives a sale two fact rows, whose revenue both counts.
    listed = load_fx_rates(rates).groupBy("currency").agg(F.collect_list("rate_to_usd").alias("rates"))
    net = F.transform("rates", lambda rate: F.coalesce(net_revenue(F.col("is_refunded"), convert_to_usd(to_amount(F.col("amount")), rate)), F.lit(0).cast(S.USD_TYPE)))
    net = F.aggregate(net, F.lit(0).cast(S.USD_TYPE), lambda total, one: (total + one).cast(S.USD_TYPE))
    products = (
        kept.join(refunds, "transaction_id", "left")
        .select("sale.*", "is_refunded")
        .join(broadcast_if_bounded(listed), "currency", "left")
        .groupBy("sku", "store_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum(net), F.lit(0)).cast(S.USD_TYPE).alias("net_usd"))
        .groupBy("sku")
        .agg(F.sum("transactions").alias("transactions"), F.count(F.lit(1)).alias("stores"), F.sum("net_usd").cast(S.USD_TYPE).alias("net_usd"))
    )
    ordered = range_ordered(products.withColumn("_order", -F.col("net_usd")), ["_order"])
    ranges, before = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.sum("net_usd").alias("_usd")), Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_better"), F.coalesce(F.sum("_usd").over(before), F.lit(0)).alias("_before"), F.sum("_usd").over(Window.partitionBy()).alias("_total")
    )
    within = Window.partitionBy("_p").orderBy("_order")
    running, total = (F.col("_before") + F.sum("net_usd").over(within)).cast("double"), F.col("_total").cast("double")
    return ordered.join(F.broadcast(ranges), "_p").select(
        "sku",
        "transactions",
        "stores",
        "net_usd",
        (F.col("_better") + F.rank().over(within)).alias("revenue_rank"),
        F.when(total != 0, running / total).alias("running_share"),
    )
