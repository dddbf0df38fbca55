"""Order statistics, sketches and samples over the fact and the feeds.

Exact order statistics are computed without collecting any group into one task: rows are
range-partitioned by ``(group, value)`` (so a hot group is spread over many partitions),
each row gets its global position from per-partition counts, and the wanted positions
are picked with an equi-join. Approximate answers use Spark's mergeable sketches
(quantile summaries, HyperLogLog++, frequent items), which combine per partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import first_field
from lakeledger.operators.dimensions import broadcast_if_bounded


def range_ordered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, plus ``_p`` (its partition) and
    ``_id`` (increasing within the partition), checkpointed to the shared checkpoint folder.

    A group holding a large share of the rows is spread over many partitions, and the
    checkpoint pins the order so every later use sees the same partitions and ids.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint(eager=True)
    )


def ordered_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` plus ``_pos``, the 0-based global position of each row in ``order``.

    Positions come from ``range_ordered`` and per-partition counts; only the
    per-partition offset table (one row per shuffle partition) is broadcast.
    """
    ordered = range_ordered(df, order)
    per_part = ordered.groupBy("_p").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_p", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ordered.join(F.broadcast(offsets), "_p").select(
        *df.columns, (F.col("_offset") + F.col("_id") - F.col("_first")).alias("_pos")
    )


def _positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(_g, _v, _pos)`` with ``_pos`` the 0-based global position in ``(group, value)`` order."""
    return ordered_positions(df.select(F.col(group).alias("_g"), F.col(value).alias("_v")), ["_g", "_v"])


def _exact_ceil_rank(p: float, n: Column) -> Column:
    """``ceil(p * n)`` in decimal arithmetic, so 0.9 * 10 is exactly 9."""
    return F.ceil(F.lit(repr(p)).cast("decimal(12,10)") * n.cast("decimal(20,0)")).cast("bigint")


def exact_order_statistics(df: DataFrame, group: str, value: str, ranks: dict[str, float]) -> DataFrame:
    """Per group: ``n``, min, max, mean and, for each ``name: p``, the element at 1-based
    position ``ceil(p * n)`` of the ascending values (``p = 0.5`` is the lower median).

    NULL values must be filtered out by the caller. The per-partition offset table has
    one row per shuffle partition, so broadcasting it is bounded by configuration. The
    per-group summary (one row per group) is checkpointed, and the wanted positions are
    broadcast into the positioned rows only after a row-count check, so the large side
    is read in place instead of shuffled; above the bound the pick is a shuffle join.
    """
    pos = _positions(df, group, value)
    stats = (
        pos.groupBy("_g")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_pos").alias("_start"),
            F.min("_v").alias("min_value"),
            F.max("_v").alias("max_value"),
            F.avg("_v").alias("avg_value"),
        )
        .checkpoint(eager=True)
    )
    wanted = stats.select(
        "_g",
        "_start",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("_name"), _exact_ceil_rank(p, F.col("n")).alias("_rank"))
                    for name, p in ranks.items()
                ]
            )
        ).alias("_w"),
    ).select("_g", "_w._name", (F.col("_start") + F.greatest(F.col("_w._rank"), F.lit(1)) - 1).alias("_pos"))
    picked = pos.select("_pos", F.col("_v")).join(broadcast_if_bounded(wanted), "_pos").groupBy("_g").pivot("_name", list(ranks)).agg(
        F.first("_v")
    )
    return stats.drop("_start").join(picked, "_g").withColumnRenamed("_g", group)


def conversion_time_by_store(fact: DataFrame) -> DataFrame:
    """Per store: count, min, lower median, 90th percentile (element at ceil(0.9 n)), max, mean hours.

    Durations are whole seconds, so rows are first counted per store and duration. A running
    sum over these counts finds the wanted positions; no store's rows are sorted.
    """
    timed = fact.filter(F.col("conversion_time_hours").isNotNull())
    counted = timed.groupBy("store_id", F.col("conversion_time_hours").alias("hours")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counted.groupBy("store_id").agg(F.sum("rows").alias("n"), F.sum(F.round(F.col("hours") * 3600).cast("long") * F.col("rows")).alias("seconds"))
    running = F.sum("rows").over(Window.partitionBy("store_id").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumn("reached", running).join(totals.withColumnRenamed("store_id", "_store"), F.col("store_id").eqNullSafe(F.col("_store")))
    at = lambda p: F.min(F.when(F.col("reached") >= _exact_ceil_rank(p, F.col("n")), F.col("hours")))
    return placed.groupBy("store_id", "n", "seconds").agg(
        F.min("hours").alias("min_hours"), at(0.5).alias("median_hours"), at(0.9).alias("p90_hours"), F.max("hours").alias("max_hours")
    ).select("store_id", "n", "min_hours", "median_hours", "p90_hours", "max_hours", (F.col("seconds") / (3600 * F.col("n"))).alias("avg_hours"))


def amount_outliers_by_currency(winners: DataFrame, factor: float = 10.0) -> DataFrame:
    """Kept sales whose amount is more than ``factor`` median absolute deviations from the
    lower median of their currency (with a positive deviation)."""
    finite = winners.filter(~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf"))))
    med = exact_order_statistics(finite, "currency", "amount", {"med": 0.5}).select("currency", "med")
    dev = finite.join(broadcast_if_bounded(med), "currency").withColumn("_dev", F.abs(F.col("amount") - F.col("med")))
    mad = exact_order_statistics(dev, "currency", "_dev", {"mad": 0.5}).select("currency", "mad")
    return (
        dev.join(broadcast_if_bounded(mad), "currency")
        .filter((F.col("mad") > 0) & (F.col("_dev") > factor * F.col("mad")))
        .select(
            "transaction_id",
            "currency",
            "amount",
            F.col("med").alias("median_amount"),
            (F.col("_dev") / F.col("mad")).alias("score"),
        )
    )


def approx_conversion_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency: exact count and p50/p90/p99 hours from mergeable quantile summaries.

    The rank error is at most ``n / accuracy`` (1e-4 n by default, inside 0.01 n).
    """
    timed = fact.filter(F.col("conversion_time_hours").isNotNull())
    q = F.percentile_approx("conversion_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_transactions_per_file(sales_feed: DataFrame, status_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed file: exact row count and a HyperLogLog++ estimate of distinct first fields
    over lines other than line 1."""
    both = sales_feed.select("file_name", "line_no", "line").unionByName(status_feed.select("file_name", "line_no", "line"))
    ids = F.when(F.col("line_no") != 1, first_field("line"))
    return both.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(ids, rsd).alias("approx_ids")
    )


def approx_hot_transaction_ids(status_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of the status lines (line 1 of each file excluded).

    A frequent-items sketch (at most ``1 / support`` counters per partition, merged
    across partitions) proposes candidates with no false negatives; the candidates, a
    list bounded by the support, are then counted exactly in one more pass that groups
    every other id into a single NULL key (at most ``1 / support + 1`` groups, combined
    map-side). The window over that small result gives the total.
    """
    ids = status_feed.filter(F.col("line_no") != 1).select(first_field("line").alias("transaction_id"))
    support = min_share / 2
    found = ids.stat.freqItems(["transaction_id"], support).collect()[0][0]
    candidates = [c for c in found if c is not None]
    key = F.when(F.col("transaction_id").isin(candidates), F.col("transaction_id")) if candidates else F.lit(None)
    counts = ids.select(key.cast("string").alias("transaction_id")).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    total = F.sum("est_lines").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("est_lines") / total)
        .filter(F.col("transaction_id").isNotNull() & (F.col("share") >= min_share))
        .select("transaction_id", "est_lines", "share")
    )


def _row_key(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rejects_per_reason(rejects: DataFrame, seed: int = 42, per_group: int = 100) -> DataFrame:
    """Up to ``per_group`` rejects per (source, reason), every row equally likely.

    Each row's rank key is a seeded hash of its identity, so the choice repeats for a seed
    whatever the partitioning; the row-number filter becomes a per-partition group limit
    before the shuffle, so a large reason never reaches one task whole.
    """
    key = _row_key(seed, ["source", "file_name", "line_no"])
    w = Window.partitionBy("source", "reason").orderBy(key, "file_name", "line_no")
    return (
        rejects.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= per_group)
        .select("source", "file_name", "line_no", "raw_line", "reason")
    )


def ceil_rank(p: float, n: int) -> int:
    """1-based position of the ``p`` order statistic among ``n`` sorted values."""
    return max(1, math.ceil(Fraction(repr(p)) * n))
