"""What earlier daily runs reported: versions of transactions, and how revenue was restated.

A daily run sees the files dropped up to its day. Instead of running the daily job once per day, each
line gets the day on which it first became visible. Lines are summed up per transaction and day, and
running minima and maxima over those days give every state that a run saw. A transaction has at most
one row per run, so even a hot id stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import convert_to_usd, net_revenue, to_amount
from lakeledger.functions.parsing import path_date
from lakeledger.operators import validation as V
from lakeledger.operators.dimensions import broadcast_if_bounded
from lakeledger.operators.gold import load_fx_rates

STATE = ("store_id", "amount", "currency", "created_at", "completed_at", "is_refunded")


def transaction_versions(sales_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """One row per transaction and run in which its state first appears or changes.

    Runs are the drop dates of both feeds; files without one are visible from the first run. A version
    holds from ``valid_from`` until ``valid_to``, NULL for the present one.
    """
    day = path_date(F.col("file_name"))
    first_run = sales_feed.select(day.alias("d")).unionByName(status_feed.select(day.alias("d"))).agg(F.min("d").alias("first_run"))

    def seen(lines: DataFrame) -> DataFrame:
        return lines.crossJoin(F.broadcast(first_run)).withColumn("run", F.coalesce(day, "first_run")).filter(F.col("run").isNotNull())

    sale = F.struct("file_name", "line_no", "store_id", "amount", "currency")
    status, date = F.col("status"), F.col("date")
    sales = seen(V.valid_sales(V.feed_lines(sales_feed))).groupBy("transaction_id", "run").agg(F.min(sale).alias("sale"))
    events = seen(V.status_events(V.feed_lines(status_feed))).groupBy("transaction_id", "run").agg(
        F.min(F.when(status == "CREATED", date)).alias("created_at"),
        F.max(F.when(status == "COMPLETED", date)).alias("completed_at"),
        F.max(F.when(status == "REFUNDED", 1).otherwise(0)).alias("is_refunded"),
    )
    runs = Window.partitionBy("transaction_id").orderBy("run")
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    states = sales.join(events, ["transaction_id", "run"], "full").select(
        "transaction_id",
        "run",
        F.min("sale").over(so_far).alias("sale"),
        F.min("created_at").over(so_far).alias("created_at"),
        F.max("completed_at").over(so_far).alias("completed_at"),
        F.max("is_refunded").over(so_far).alias("is_refunded"),
    )
    sold = states.filter(F.col("sale").isNotNull()).select(
        "transaction_id", "run", F.col("sale.store_id").alias("store_id"), to_amount(F.col("sale.amount")).alias("amount"), F.col("sale.currency").alias("currency"), "created_at", "completed_at", "is_refunded"
    )
    before = F.lag(F.struct(*STATE)).over(runs)
    changed = sold.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*STATE)))
    return changed.select(
        "transaction_id",
        F.row_number().over(runs).alias("version"),
        F.col("run").alias("valid_from"),
        F.lead("run").over(runs).alias("valid_to"),
        *STATE,
    )


def restated_daily_revenue(versions: DataFrame, rates: DataFrame) -> DataFrame:
    """How each run changed the transactions and net dollars of every creation day.

    Each version adds to its day when it begins and takes away when it ends, so a run costs only the
    transactions that it changed.
    """
    usd = convert_to_usd(F.col("amount"), F.col("rate_to_usd"))
    priced = versions.join(broadcast_if_bounded(load_fx_rates(rates)), "currency", "left").select(
        F.to_date("created_at").alias("day"), "valid_from", "valid_to", F.coalesce(net_revenue(F.col("is_refunded"), usd), F.lit(0)).alias("net")
    )
    signed = priced.select(
        "day",
        F.inline(F.array(*[F.struct(F.col(end).alias("run_date"), F.lit(sign).alias("sign")) for end, sign in (("valid_from", 1), ("valid_to", -1))])),
        "net",
    ).filter(F.col("run_date").isNotNull())
    changes = signed.groupBy("run_date", "day").agg(F.sum("sign").alias("change_transactions"), F.sum(F.col("sign") * F.col("net")).cast(S.USD_TYPE).alias("change_usd"))
    so_far = Window.partitionBy("day").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.filter((F.col("change_transactions") != 0) | (F.col("change_usd") != 0))
        .withColumn("transactions", F.sum("change_transactions").over(so_far))
        .withColumn("net_usd", F.sum("change_usd").over(so_far).cast(S.USD_TYPE))
        .select("run_date", "day", F.date_diff("run_date", "day").alias("days_after"), "transactions", "net_usd", "change_transactions", "change_usd")
    )


def revenue_reconciliation(sales_lines: DataFrame, fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines, local money and dollars of all valid sales lines per currency and outcome.

    A line is its transaction's winner ('refunded', 'unconverted' or 'revenue', as the fact has it), or
    it lost: 'resent' if an earlier line has the same text, else 'displaced'. Lines are first summed up
    per distinct text, so neither copies nor a hot id gather in one place.
    """
    valid = V.validate_sales_lines(sales_lines).filter(F.col("reason").isNull())
    at = F.struct("file_name", "line_no")
    texts = valid.groupBy("transaction_id", "line", "amount", "currency").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("lines"))
    winners = texts.groupBy("transaction_id").agg(F.min("first").alias("winner"))
    outcomes = fact.groupBy("transaction_id").agg(F.max("is_refunded").alias("is_refunded"), F.max("amount_usd").alias("usd"))
    won = F.when(F.col("is_refunded") == 1, "refunded").when(F.col("usd").isNull(), "unconverted").otherwise("revenue")
    first = F.when(F.col("first") == F.col("winner"), won).otherwise("displaced")
    # The first line of each text has an outcome of its own; all later ones were re-sent.
    parts = (
        texts.join(winners.join(outcomes, "transaction_id", "left"), "transaction_id")
        .select("currency", "amount", F.inline(F.array(F.struct(first.alias("outcome"), F.lit(1).cast("long").alias("n")), F.struct(F.lit("resent").alias("outcome"), (F.col("lines") - 1).alias("n")))))
        .filter(F.col("n") > 0)
    )
    amount = to_amount(F.col("amount"))
    sums = parts.groupBy("currency", "outcome", amount.alias("amount")).agg(F.sum("n").alias("n"))
    typed = load_fx_rates(rates)
    # Rates of a currency that is listed twice all count, without counting its lines twice.
    listed = typed.groupBy("currency").agg(F.collect_list("rate_to_usd").alias("rates"))
    usd = F.aggregate(F.transform("rates", lambda rate: convert_to_usd(F.col("amount"), rate)), F.lit(None).cast(S.USD_TYPE), lambda total, one: F.coalesce(total + one, total, one).cast(S.USD_TYPE))
    return (
        sums.join(broadcast_if_bounded(listed), "currency", "left")
        .select("currency", "outcome", "n", (F.col("n") * F.col("amount")).alias("local"), (F.col("n") * usd).alias("usd"))
        .groupBy("currency", "outcome")
        .agg(F.sum("n").alias("lines"), F.sum("local").cast(S.USD_TYPE).alias("amount"), F.sum("usd").cast(S.USD_TYPE).alias("amount_usd"))
    )


def current_records(records: DataFrame) -> DataFrame:
    """Of each id's Silver records, the one processed last, taken whole; a NULL time counts as earliest."""
    latest = F.max_by(F.struct(*records.columns), F.struct(F.col("metadata.processed_at").isNotNull(), F.col("metadata.processed_at")))
    return records.groupBy(F.col("id").alias("_id")).agg(latest.alias("_record")).select("_record.*")
