"""Mix the sources of a corpus to target weights, in blocks of words.

Each source's words are packed into blocks of fixed length. Every output shard draws how many
blocks it takes from each source; the draws of all shards add up to the targets. A source's
slots are numbered through, and a pseudorandom permutation of its block numbers says which
block fills which slot, so no block comes again before all others of its source have come.
Blocks are then joined to slots by number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.columns import let
from lakeledger.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
# Words are packed in chunks of about this size, so that no source is packed by one task.
CHUNK_WORDS = 100_000
SHARDS = 64
SLOTS_AT_ONCE = 1 << 16


def targets(sizes: dict, weights: dict, most_repeats: float = 3) -> dict:
    """Share the total of all sizes by weight; what a source cannot give in ``most_repeats`` goes to the others."""
    result = {source: 0.0 for source in sizes}
    open_ = {source for source in sizes if weights.get(source, 0) > 0}
    left = float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[source] for source in open_)
        over = {source for source in open_ if weights[source] * unit > most_repeats * sizes[source]}
        for source in over or open_:
            result[source] = float(most_repeats * sizes[source]) if over else weights[source] * unit
        left -= sum(result[source] for source in over)
        open_ = open_ - over if over else set()
    return result


def draw_shards(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Multinomial counts per shard and source, without replacement: each source's counts add up to its slots."""
    draws = np.random.default_rng(seed)
    left = slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        missing = int(left.sum()) // (shards - shard)
        while missing:
            some = np.minimum(draws.multinomial(missing, left / left.sum()), left)
            counts[shard] += some
            left -= some
            missing -= int(some.sum())
    return counts


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed pseudorandom permutation of ``0 .. size - 1`` sends each place.

    Four rounds of a Feistel network permute the next power of four; places that land beyond
    ``size`` go through it again until they are inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values = places.astype(np.uint64)
    rest = np.arange(len(values))
    while len(rest):
        left, right = values[rest] >> half, values[rest] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) & 0xFFFFFFFF) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        values[rest] = left << half | right
        rest = rest[values[rest] >= size]
    return values.astype(np.int64)


def mix_sources(docs: DataFrame, weigh, most_repeats: int = 3, seed: int = 7, row_key: str | None = None) -> DataFrame:
    """Choose which words of each document the mix takes, and how often.

    ``docs`` has ``doc_id, text, source``. ``weigh`` gets the list of sources in order of code
    points, null last, and returns their weights; the list is the only thing that grows with
    the number of sources. The mix is as large as the corpus.

    Returns for every row ``doc_id, size, source_size, target, taken`` and ``pieces``: runs of
    words with ``first`` (from 0), ``words``, ``times`` (0 to ``most_repeats``) and ``shards``, the
    output shards that drew them, one entry for each time. A null text
    has size 0, takes part with nothing and gets 0. Null ids and repeated rows count as
    rows of their own. The same input gives the same mix. A column ``row_key`` of ``docs``, if
    named, is returned too, so that each row finds its own pieces whatever its id.
    """
    key = [row_key] if row_key else []
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select(*key, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    wanted = targets(sizes, dict(zip(sources, weigh(sources))), most_repeats)
    about = [(number, source, sizes[source], wanted[source], sizes[source] // CHUNK_WORDS + 1) for number, source in enumerate(sources)]
    about = F.broadcast(spark.createDataFrame(about, "number int, name string, source_size long, target double, chunks long"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.join(about, F.col("source").eqNullSafe(F.col("name"))).withColumn("order", order).withColumn("chunk", F.pmod(F.xxhash64("order"), "chunks"))

    filled = placed.groupBy("number", "chunk").agg(F.ceil(F.sum("size") / BLOCK_WORDS).alias("blocks"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0))).checkpoint()
    blocks = np.zeros(len(sources), np.int64)
    for row in filled.groupBy("number").agg(F.sum("blocks").alias("blocks")).collect():
        blocks[row["number"]] = row["blocks"]

    words = np.array([sizes[source] for source in sources], float)
    slots = np.minimum(np.rint(np.array([wanted[source] for source in sources]) * blocks / np.maximum(words, 1)), most_repeats * blocks)
    counts = draw_shards(slots, SHARDS, seed) if sources else np.zeros((0, 0), np.int64)
    firsts = np.cumsum(counts, axis=0) - counts
    drawn = [(shard, number, int(blocks[number]), int(firsts[shard, number]), int(counts[shard, number])) for shard, number in zip(*map(np.ndarray.tolist, np.nonzero(counts)))]

    def fill(batches):
        for batch in batches:
            for shard, number, size, first, count in zip(*(column.to_pylist() for column in batch.columns)):
                slot = first + np.arange(count)
                turn = slot // size
                block = np.concatenate([permute(slot[turn == one] % size, size, seed * 1_000_003 + number * 101 + int(one)) for one in np.unique(turn)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(count, shard, np.int32)), pa.array(np.full(count, number, np.int32)), pa.array(block)], ["shard", "number", "block"])

    runs = spark.createDataFrame(drawn, "shard int, number int, blocks long, first long, count long")
    runs = runs.withColumn("skip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
    runs = runs.select("shard", "number", "blocks", (F.col("first") + F.col("skip")).alias("first"), F.least(F.col("count") - F.col("skip"), F.lit(SLOTS_AT_ONCE)).alias("count"))
    uses = runs.repartition("number", "first").mapInArrow(fill, "shard int, number int, block long")
    uses = uses.groupBy("number", "block").agg(F.count("*").alias("times"), F.sort_array(F.collect_list("shard")).alias("shards"))

    packed = Window.partitionBy("number", "chunk").orderBy("order", "doc_id", "size")
    lined = placed.withColumn("place", F.row_number().over(packed)).withColumn("start", F.sum("size").over(packed.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    touched = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")))
    parts = lined.join(filled.select("number", "chunk", "first_block"), ["number", "chunk"]).withColumn("own", F.explode_outer(touched))
    first = F.greatest(F.col("own") * BLOCK_WORDS - F.col("start"), F.lit(0))
    parts = parts.select(
        *key, "number", "chunk", "place", "doc_id", "size", "source_size", "target",
        (F.col("first_block") + F.col("own")).alias("block"), first.alias("first"), (F.least((F.col("own") + 1) * BLOCK_WORDS - F.col("start"), F.col("size")) - first).alias("words"),
    )
    piece = F.struct("first", "words", F.coalesce("times", F.lit(0)).alias("times"), F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    return (
        parts.join(uses.hint("merge"), ["number", "block"], "left")  # uses has a row per block, which Spark cannot foresee
        .groupBy(*key, "number", "chunk", "place", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"), F.sort_array(F.collect_list(F.when(F.col("first").isNotNull(), piece))).alias("pieces"))
        .select(*key, "doc_id", "size", "source_size", "target", "taken", "pieces")
    )


def taken_text(text, pieces, most_repeats: int = 3):
    """The words that a mix takes from a text, with the white space before them; each repeat begins a new line."""

    def taken(words):
        rounds = [
            F.array_join(F.flatten(F.transform(F.filter(pieces, lambda piece: piece["times"] > turn), lambda piece: F.slice(words, (piece["first"] + 1).cast("int"), piece["words"].cast("int")))), "")
            for turn in range(most_repeats)
        ]
        return F.array_join(F.filter(F.array(*rounds), lambda part: part != ""), "\n")

    return let(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), taken)


def shard_texts(docs: DataFrame, weigh, row_key: str, most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The contents of every output shard: ``shard, source, doc_id, first, text``, a row per run of words drawn.

    All shards hold the same number of blocks, give or take one; how many come from each source is what
    the shard drew. ``row_key`` names a column of ``docs`` that is different in every row. Write the
    result partitioned by ``shard`` to train on one shard after another.
    """
    drawn = mix_sources(docs, weigh, most_repeats, seed, row_key).where(F.col("taken") > 0).select(row_key, "pieces")

    def runs(words):
        def texts(piece):
            text = F.array_join(F.slice(words, (piece["first"] + 1).cast("int"), piece["words"].cast("int")), "")
            return F.transform(piece["shards"], lambda shard: F.struct(shard.alias("shard"), piece["first"].alias("first"), text.alias("text")))

        return F.flatten(F.transform("pieces", texts))

    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    found = docs.select(row_key, "doc_id", "source", "text").join(drawn, row_key).select("doc_id", "source", F.explode(let(words, runs)).alias("run"))
    return found.select("run.shard", "source", "doc_id", "run.first", "run.text")
