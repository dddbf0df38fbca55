"""Spelling variants: words that differ by one letter, found by their rotations.

A marked word such as ``word.`` is written down in all its rotations. Two words that differ in one
letter, or by one letter more, have rotations that begin alike and differ in the last letter only.
So one sort brings all neighbours together, and no word is compared with any that isn't one.
A group that begins alike has at most one word for each letter of the alphabet.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.texts import TOKEN_SLICE_BYTES, slices, split_words
from lakeledger.session import ensure_checkpoint_dir

MARK = "\0"


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs in all texts: ``word, n``.

    Words are runs of the letters A to Z and of the accented letters (and signs) from U+00C0 to
    U+00FF; only A to Z are lower-cased. Words below ``least_count`` are left out, null texts have none.
    """

    def count(batches):
        for batch in slices(batches, text_column, TOKEN_SLICE_BYTES):
            texts = pc.ascii_lower(pc.fill_null(batch.column(0).cast(pa.string()), ""))
            _, words = split_words(pc.replace_substring_regex(texts, r"[^a-z\x{C0}-\x{FF}]+", " "))
            found = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), least_letters)))
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    words = docs.select(F.col(f"`{text_column}`")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word, n``: how many words are one letter away, and the most frequent of them.

    Adds ``n_near``, ``near`` and ``near_n``; of equally frequent words the first in code-point order
    counts. Words must not hold the character U+0000.
    """
    word, place, size = F.col("word"), F.col("place"), F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("place"))
    behind = F.substr(word, place + 1)
    letter, before = F.substr(word, place, F.lit(1)), F.substr(word, place - 1, F.lit(1))
    # Each rotation stands as a whole, and without its last letter where that is a letter of the word.
    whole = F.struct(F.concat(behind, F.lit(MARK), F.substr(word, F.lit(1), place)).alias("start"), F.lit(False).alias("cut"), F.lit(False).alias("first"))
    # A letter removed from a run of equal ones leaves the same word; only the run's first counts.
    cut = F.struct(F.concat(behind, F.lit(MARK), F.substr(word, F.lit(1), place - 1)).alias("start"), F.lit(True).alias("cut"), ((place == 1) | (letter != before)).alias("first"))
    starts = turned.select("word", "n", F.inline(F.when(place > 0, F.array(whole, cut)).otherwise(F.array(whole))))
    alike = Window.partitionBy("start")
    ranked = alike.orderBy(F.desc("n"), "word")
    other = F.struct((-F.col("n")).alias("n"), "word")
    seen = starts.select(
        "word",
        "n",
        F.when(F.row_number().over(ranked) == 1, F.lead(other).over(ranked)).otherwise(F.first(other).over(ranked)).alias("other"),
        F.when(F.col("cut"), F.count_if("cut").over(alike) - 1 + F.when(F.col("first"), F.count_if(~F.col("cut")).over(alike)).otherwise(0))
        .otherwise(F.count_if("first").over(alike))
        .alias("near"),
    )
    best = seen.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("other").alias("other"))
    return best.select("word", "n", "n_near", F.col("other.word").alias("near"), (-F.col("other.n")).alias("near_n"))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group the distinct ``word, n`` under the spellings that they are variants of.

    A word's ``form`` is its most frequent neighbour, if that occurs at least ``times`` as often; its
    ``root`` is the last word on the way from form to form, the word itself if it has none. Returns
    ``word, form, root, n, n_near, form_n``. Each step finds forms twice as far away, so the number
    of steps is small. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(words.sparkSession)
    frequent = F.col("near_n") >= times * F.col("n")
    found = near_words(words).select("word", "n", "n_near", F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")).checkpoint()
    ways = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    going = True
    while going:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        going = not ways.where("moved").isEmpty()
        ways = ways.drop("moved")
    return found.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
