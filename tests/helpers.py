"""Builders for small feed tables used by the unit tests."""

from __future__ import annotations

import datetime as dt

from lakeledger import schemas as S

SALES_HEADER = "transaction_id,store_id,sku,amount,currency"
STATUS_HEADER = "transaction_id,status_name,status_date"
CLOCK = dt.datetime(2026, 8, 10, 2, 0, 0)


def feed(spark, file_name: str, header: str, lines: list[str]):
    """A feed table holding one file: the header as line 1, then ``lines`` in order."""
    rows = [(file_name, 1, header)] + [(file_name, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def sales(spark, lines: list[str], file_name: str = "pos/2026-06-20/pos_export_0000000.csv"):
    return feed(spark, file_name, SALES_HEADER, lines)


def status(spark, lines: list[str], file_name: str = "status/2026-06-20/status_log_0000000.csv"):
    return feed(spark, file_name, STATUS_HEADER, lines)


def rates(spark, pairs: list[tuple[str, str]]):
    from decimal import Decimal

    return spark.createDataFrame([(c, Decimal(r)) for c, r in pairs], S.RATES_SCHEMA)


def plan_nodes(df):
    """The nodes of the plan that ran for ``df``, which must have been collected; what a node reuses is left out."""
    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        elif node.nodeName() != "ReusedExchange":
            yield node
            for n in range(node.children().size()):
                yield from walk(node.children().apply(n))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def metric_total(df, name: str) -> int:
    """The sum of one metric over the plan that ran for ``df``."""
    found = [node.metrics().get(name) for node in plan_nodes(df)]
    return sum(metric.get().value() for metric in found if metric.isDefined())
