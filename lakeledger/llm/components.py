"""Connected components of a large graph by repeated joins, never on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of ids; links with a null end and links of a node to itself
    count for nothing. Returns ``node, component`` for each node that has a link to another.
    Every round lets each node hand its larger, then its smaller neighbours to the smallest
    one, until each component is a star around its smallest node. Minima are combined before
    each shuffle, and each round's links are cut from their lineage by a checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = both.join(least, "node").where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = smaller.where(F.col("node") != F.col("to")).union(least.select("node", F.col("low").alias("to"))).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))
