"""Turn a folder of raw documents into token ids for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, with the columns of
``documents``; the last returns token ids. ``run`` writes each stage's rows as Parquet and reads
them again, so a failure costs one stage at most and no plan grows over the whole pipeline.
All stages take nulls in any column, empty texts, repeated rows and empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import bpe, language_id, mixing, repeats, simhash
from lakeledger.llm.queries import language_model, source_weights, tokenizer_path
from lakeledger.session import work_dir
from lakeledger.sources.storage import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the language found.

    A document goes when its text is null or has no letter, or when no language holds half of
    the probability.
    """
    found = language_id.identify(docs, language_model(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5))
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, written with a key of their own per row, and the key's name: ids may be missing or repeated."""
    key, path = f"row_{uuid.uuid4().hex}", work_dir(spark, f"keyed-{uuid.uuid4().hex}")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies.

    Only texts decide: unlike documents that share an id all stay, and so do those without an id.
    """
    keyed, key = with_row_key(spark, docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle=3, most_bits=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 13 words that an earlier document has; a document of which nothing is left stays, empty."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring each source near its share of all words; documents of which the mix takes nothing go.

    A passage that the mix takes more than once is repeated in its document's text.
    """
    keyed, key = with_row_key(spark, docs)
    pieces = f"pieces_{uuid.uuid4().hex}"
    taken = mixing.mix_sources(keyed, source_weights, row_key=key).where(F.col("taken") > 0).select(key, F.col("pieces").alias(pieces))
    mixed = keyed.join(taken, key).withColumn("text", mixing.taken_text(F.col("text"), F.col(pieces)))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit integers, with the text decoded from them."""
    encoded = bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_weight),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
