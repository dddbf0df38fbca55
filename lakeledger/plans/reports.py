"""Reports over the consolidated fact, Silver records and status events.

All reports aggregate with decomposable functions (count, sum, min, max, avg), so each
group is combined map-side before the shuffle; a store or currency holding a large share
of the rows reaches the reducer as one partial row per input split. Rankings use a
row-number filter that Spark turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger import schemas as S
from lakeledger.functions.labels import ntz_literal
from lakeledger.functions.parsing import drop_date
from lakeledger.operators.dimensions import broadcast_if_bounded


def _usd_sum(c: str) -> Column:
    return F.sum(c).cast(S.USD_TYPE)


def revenue_by_store(fact: DataFrame) -> DataFrame:
    """Per store as stored: transactions, gross and net dollars, refunded and unconverted rows."""
    return fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _usd_sum("amount_usd").alias("gross_usd"),
        _usd_sum("net_revenue_usd").alias("net_usd"),
        F.count_if(F.col("is_refunded") == 1).alias("refunded"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted"),
    )


def revenue_by_currency(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency as sold: local and dollar revenue, and whether a rate exists for it."""
    totals = fact.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        _usd_sum("amount").alias("local_amount"),
        _usd_sum("amount_usd").alias("gross_usd"),
        _usd_sum("net_revenue_usd").alias("net_usd"),
    )
    rated = broadcast_if_bounded(rates.select("currency").distinct().withColumn("_rated", F.lit(True)))
    return totals.join(rated, "currency", "left").select(
        "currency",
        "transactions",
        "local_amount",
        "gross_usd",
        "net_usd",
        F.coalesce("_rated", F.lit(False)).alias("has_rate"),
    )


def daily_net_revenue(fact: DataFrame) -> DataFrame:
    """Per UTC creation day (NULL day for rows without a creation): counts and dollar sums."""
    return (
        fact.withColumn("day", F.to_date("created_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _usd_sum("amount_usd").alias("gross_usd"),
            _usd_sum("net_revenue_usd").alias("net_usd"),
            F.count("completed_at").alias("completed"),
        )
    )


def refund_rate_by_store(fact: DataFrame) -> DataFrame:
    """Per store: rows with a history, refunded rows, their share and refunded gross dollars."""
    refunded = F.col("is_refunded") == 1
    return (
        fact.groupBy("store_id")
        .agg(
            F.count("is_refunded").alias("with_history"),
            F.count_if(refunded).alias("refunded"),
            F.sum(F.when(refunded, F.col("amount_usd"))).cast(S.USD_TYPE).alias("refunded_gross_usd"),
        )
        .select(
            "store_id",
            "with_history",
            "refunded",
            F.when(F.col("with_history") > 0, F.col("refunded") / F.col("with_history")).alias("refund_rate"),
            "refunded_gross_usd",
        )
    )


def fulfillment_mix_by_store(fact: DataFrame) -> DataFrame:
    """Per store and label pair: transaction count and mean conversion hours."""
    return fact.groupBy("store_id", "fulfillment_category", "ticket_size").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("conversion_time_hours").alias("avg_hours"),
    )


def missing_rate_exposure(winners: DataFrame, rates: DataFrame) -> DataFrame:
    """Kept sales whose currency has no exactly equal rate row, per currency text."""
    rated = broadcast_if_bounded(rates.select("currency").distinct())
    unrated = winners.join(rated, "currency", "left_anti")
    return unrated.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("local_amount"),
        F.count_distinct("store_id").alias("stores"),
    )


def _status_counts_per_id(events: DataFrame) -> DataFrame:
    """Per transaction id: ``_n0.._n3``, its number of events with each lifecycle status."""
    return events.groupBy("transaction_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"_n{i}") for i, s in enumerate(S.VALID_STATUSES)]
    )


def status_funnel(sale_ids: DataFrame, events: DataFrame) -> DataFrame:
    """``status_funnel`` of the records the feeds would give, without building histories.

    ``sale_ids`` holds each id with a valid sale once; ``events`` are the dated valid status
    events. Events are counted per id with a decomposable aggregate (a hot id reaches the
    reducer as one partial row per input split) before they meet the sale ids, so the join
    sees one row per id on both sides.
    """
    counts = sale_ids.select("transaction_id").join(_status_counts_per_id(events), "transaction_id", "left")
    return _funnel_rows(
        counts.select(*[F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias(f"_n{i}") for i in range(len(S.VALID_STATUSES))])
    )


def _funnel_rows(counted: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_records")]
    for i in range(len(S.VALID_STATUSES)):
        aggs += [F.count_if(F.col(f"_n{i}") > 0).alias(f"_t{i}"), F.sum(f"_n{i}").alias(f"_e{i}")]
    totals = counted.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("status"),
                F.col(f"_t{i}").alias("transactions"),
                F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("bigint").alias("events"),
            )
            for i, s in enumerate(S.VALID_STATUSES)
        ]
    )
    return totals.select(F.col("_records"), F.explode(rows).alias("r")).select(
        "r.status",
        "r.transactions",
        "r.events",
        F.when(F.col("_records") > 0, F.col("r.transactions") / F.col("_records")).alias("share"),
    )


def status_sequence_anomalies(sale_ids: DataFrame, events: DataFrame) -> DataFrame:
    """``status_sequence_anomalies`` of the records the feeds would give, without histories.

    Events are first counted per ``(id, status, date)`` (repeats show as a count above one),
    then summarised per id with min, max and counts; both steps combine map-side, so no id's
    events are gathered in one place. Only ids with a valid sale are reported; ids without
    events have an empty history and no anomaly.
    """
    status, date = F.col("status"), F.col("date")
    keyed = events.groupBy("transaction_id", "status", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_id = keyed.groupBy("transaction_id").agg(
        F.min(F.when(status == "CREATED", date)).alias("first_created"),
        F.max(F.when(status == "COMPLETED", date)).alias("last_completed"),
        F.min(F.when(status == "REFUNDED", date)).alias("first_refunded"),
        F.bool_or(status == "CREATED").alias("has_created"),
        F.bool_or(status == "COMPLETED").alias("has_completed"),
        F.bool_or(status == "REFUNDED").alias("has_refunded"),
        F.bool_or(F.col("_n") > 1).alias("repeated"),
    )
    checks = [
        ("COMPLETED_BEFORE_CREATED", F.col("last_completed") < F.col("first_created")),
        ("REFUND_WITHOUT_COMPLETION", F.col("has_refunded") & ~F.col("has_completed")),
        ("COMPLETED_AFTER_REFUND", F.col("last_completed") > F.col("first_refunded")),
        ("NO_CREATED", ~F.col("has_created")),
        ("REPEATED_EVENT", F.col("repeated")),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return per_id.join(sale_ids.select("transaction_id"), "transaction_id", "left_semi").select(
        F.col("transaction_id").alias("id"), F.explode(F.array_compact(flags)).alias("anomaly")
    )


def stuck_transactions(fact: DataFrame, as_of: _dt.datetime, max_hours: float = 24.0) -> DataFrame:
    """Created, not completed, not refunded transactions open more than ``max_hours`` at ``as_of``."""
    as_of_col = ntz_literal(as_of)
    hours_open = F.timestamp_diff("MICROSECOND", F.col("created_at"), as_of_col) / F.lit(3_600_000_000.0)
    return (
        fact.filter(
            F.col("created_at").isNotNull()
            & (F.col("created_at") <= as_of_col)
            & F.col("completed_at").isNull()
            & (F.col("is_refunded") == 0)
        )
        .withColumn("hours_open", hours_open)
        .filter(F.col("hours_open") > max_hours)
        .select("transaction_id", "store_id", "created_at", "hours_open", "amount_usd")
    )


def top_stores_by_net_revenue(store_revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest net dollars, ties by store id; a global top-k."""
    order = [F.col("net_usd").desc(), F.col("store_id").asc()]
    top = store_revenue.filter(F.col("net_usd").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "store_id",
        "net_usd",
        "transactions",
    )


def top_tickets_per_store(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest dollar tickets of each store, ties by transaction id."""
    w = Window.partitionBy("store_id").orderBy(F.col("amount_usd").desc(), F.col("transaction_id").asc())
    return (
        fact.filter(F.col("amount_usd").isNotNull())
        .select("store_id", "transaction_id", "amount_usd", F.row_number().over(w).alias("rank_no"))
        .filter(F.col("rank_no") <= k)
        .select("store_id", F.col("rank_no").cast("int").alias("rank_no"), "transaction_id", "amount_usd")
    )


def store_rolling_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per store and creation day: net dollars and the trailing ``days``-day total.

    Rows are first reduced to one per (store, day); only that small table is windowed.
    """
    daily = (
        fact.filter(F.col("created_at").isNotNull())
        .withColumn("day", F.to_date("created_at"))
        .groupBy("store_id", "day")
        .agg(F.coalesce(F.sum("net_revenue_usd"), F.lit(0)).cast(S.USD_TYPE).alias("day_net_usd"))
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_id", "day", "day_net_usd", F.sum("day_net_usd").over(w).cast(S.USD_TYPE).alias("rolling_7d_net_usd")
    )


def market_of(store_id: Column) -> Column:
    """Text between the first and second '-' of a store id; '' with fewer than two dashes."""
    parts = F.split(store_id, "-", -1)
    return F.when(F.size(parts) >= 3, F.get(parts, 1)).otherwise(F.lit(""))


def revenue_rollup_by_market(fact: DataFrame) -> DataFrame:
    """Net dollars rolled up store → city market → grand total.

    Rows are first summed per store, so the grouping sets multiply stores, not transactions.
    """
    stores = fact.groupBy("store_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("net_revenue_usd").alias("_net"))
    rolled = (
        stores.withColumn("market", market_of(F.col("store_id")))
        .rollup("market", "store_id")
        .agg(
            F.sum("_rows").alias("transactions"),
            _usd_sum("_net").alias("net_usd"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "market").otherwise("total")
    return rolled.select(level.alias("level"), "market", "store_id", "transactions", "net_usd")


def hour_of(ts: Column) -> Column:
    """A zoneless time truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_status_volume(events: DataFrame) -> DataFrame:
    """Per hour and status: events (repeats counted) and distinct transactions."""
    return (
        events.withColumn("hour", hour_of(F.col("date")))
        .groupBy("hour", F.col("status").alias("status_name"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("transaction_id").alias("transactions"))
    )


def late_status_lines(events: DataFrame) -> DataFrame:
    """Dated valid status lines whose file was dropped after the line's own UTC date."""
    dropped = drop_date(F.col("file_name"), "status/")
    days_late = F.datediff(dropped, F.to_date("date"))
    return (
        events.withColumn("days_late", days_late)
        .filter(F.col("days_late") > 0)
        .select(
            "file_name",
            "line_no",
            "transaction_id",
            F.col("status").alias("status_name"),
            F.col("date").alias("status_date"),
            F.col("days_late").cast("int").alias("days_late"),
        )
    )


# Sums of gaps in microseconds: a wide decimal, so totals over billions of pairs stay exact.
_MICROS_SUM = "decimal(38,0)"
# An id with a larger share of the status events than this is spread over several tasks.
BUSY_SHARE = 0.001


def _busy_ids(events: DataFrame, share: float) -> list[str]:
    """All ids with more than ``share`` of the events, and perhaps a few others: at most ``1 / share``, however many events there are."""
    found = events.select("transaction_id").stat.freqItems(["transaction_id"], share).first()[0]
    return [transaction_id for transaction_id in found if transaction_id is not None]


def _with_next(events: DataFrame, *keys: str) -> DataFrame:
    """Each event with the status and date of the one after it among those with the same ``keys``."""
    order = Window.partitionBy(*keys).orderBy("date", "status")
    # Two plain columns: a struct of both would be shuffled beside the columns it is made of.
    return events.withColumns({"_next_status": F.lead("status").over(order), "_next_date": F.lead("date").over(order)})


def _transition(to_status: str, to_date: str, count: Column) -> list[Column]:
    micros = F.timestamp_diff("MICROSECOND", F.col("date"), F.col(to_date)).cast(_MICROS_SUM)
    return [F.col("status").alias("from_status"), F.col(to_status).alias("to_status"), count.cast("bigint").alias("_count"), micros.alias("_micros")]


def _busy_transitions(events: DataFrame) -> DataFrame:
    """Transitions of ids with many events, summed per id; no task sorts all events of an id.

    Events are counted per ``(id, date, status)``; ``n`` equal events give ``n - 1``
    transitions from the status to itself, zero minutes apart. Other steps are found within
    each id's day, and between the last event of a day and the first of the id's next day
    with events. So an id is spread over its days, and only two events a day meet per id.
    """
    counted = events.groupBy("transaction_id", "date", "status").agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.to_date("date"))
    is_first = F.row_number().over(Window.partitionBy("transaction_id", "_day").orderBy("date", "status")) == 1
    in_day = _with_next(counted, "transaction_id", "_day").withColumn("_is_first", is_first)
    is_last = F.col("_next_status").isNull()
    ends = in_day.filter(F.col("_is_first") | is_last).withColumn("_is_last", is_last)
    steps = in_day.filter(~is_last).drop("_is_first").unionByName(_with_next(ends, "transaction_id").filter("_is_last").drop("_is_first", "_is_last"))
    both = F.array(F.struct(*_transition("_next_status", "_next_date", F.lit(1))), F.struct(*_transition("status", "date", F.col("_n") - 1)))
    return (
        steps.select("transaction_id", F.inline(both))
        .filter(F.col("to_status").isNotNull() & (F.col("_count") > 0))
        .groupBy("transaction_id", "from_status", "to_status")
        .agg(F.sum("_count").alias("_count"), F.sum("_micros").alias("_micros"))
    )


def status_transition_counts(sale_ids: DataFrame, events: DataFrame, busy_share: float = BUSY_SHARE) -> DataFrame:
    """``status_transition_counts`` of the records the feeds would give, without histories.

    Most ids have a few events. These are shuffled once, by id, and meet the sale ids where they lie.
    Ids with more than ``busy_share`` of all events are summed apart, so that none fills a task.
    """
    is_busy = F.col("transaction_id").isin(_busy_ids(events, busy_share))
    following = _with_next(events.filter(~is_busy), "transaction_id").filter(F.col("_next_status").isNotNull())
    steps = following.select("transaction_id", *_transition("_next_status", "_next_date", F.lit(1)))
    with_sale = [part.join(sale_ids.select("transaction_id"), "transaction_id", "left_semi") for part in (steps, _busy_transitions(events.filter(is_busy)))]
    return with_sale[0].unionByName(with_sale[1]).groupBy("from_status", "to_status").agg(
        F.sum("_count").alias("transitions"),
        (F.sum("_micros").cast("double") / F.sum("_count") / F.lit(60_000_000.0)).alias("avg_minutes"),
    )


def silver_hot_id_report(sale_ids: DataFrame, events: DataFrame, max_events: int = 100) -> DataFrame:
    """Ids whose Silver history has more than ``max_events`` entries, with their share of all entries.

    Counted from the flat status events, so that no history is built to find out that it is long.
    """
    keyed = events.groupBy("transaction_id", "status", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_id = keyed.groupBy("transaction_id").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("distinct_events"), F.min("date").alias("first_event"), F.max("date").alias("last_event")
    )
    kept = per_id.join(sale_ids.select("transaction_id"), "transaction_id", "left_semi")
    total = F.broadcast(kept.agg(F.sum("events").alias("_total")))  # one row
    return kept.filter(F.col("events") > max_events).crossJoin(total).select(
        "transaction_id", "events", "distinct_events", "first_event", "last_event", (F.col("events") / F.col("_total")).alias("share")
    )
