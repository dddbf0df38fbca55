"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import bpe, divergence, host_quality, language_id, main_text, mixing, repeats, simhash, token_files, toxicity, vector_search
from lakeledger.session import work_dir
from lakeledger.sources.storage import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A model of the languages in ``docs``, trained without the held-out quarter."""
    pieces = language_id.vocabulary_pieces(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return language_id.train(docs.where(~held_out()).select("text", "lang"), pieces)


def held_out():
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with the share of probability it holds."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that it is linked with."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_weights(sources: list) -> list[int]:
    """Weights 1, 2, 3, and again, over the sources in order."""
    return [place % 3 + 1 for place in range(len(sources))]


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once runs of 13 words that an earlier one has are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))  # the digest is that of the words, with one space between them
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def judge_documents_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether it and its host pass the rules."""
    return host_quality.judge_by_host(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth one."""
    return vector_search.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and describe each document as read back from them."""
    path = work_dir(spark, f"tokens-{uuid.uuid4().hex}")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from about 3,000 labelled ones outside a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    chosen = toxicity.sample_labels(read_table(spark, tables_dir, "labels").where(~held_out), "doc_id", "toxic")
    model = toxicity.train(docs.join(F.broadcast(chosen), "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
