"""Language identification by unigram pieces, summed over every way to cut a word.

A fixed public vocabulary gives the pieces; each language has its own piece probabilities.
A word's probability is the sum over all its segmentations, which a forward pass over the
word's letters finds without listing them. A text's score is the product over its words.
Probabilities are fitted by expectation-maximisation: a forward and a backward pass give
the expected number of times that each piece was used.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.texts import release_memory, slices, split_words

UNDETERMINED = "und"
# Runs of more letters are scored in parts, so that probabilities stay within a double's range.
LONGEST_WORD = 24
# How many words are cut up at once; each takes up to a few kilobytes.
LATTICE_WORDS = 5_000
LETTERS = regex.compile(r" ?\p{L}[\p{L}\p{M}]*| ?\p{M}[\p{L}\p{M}]*")
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(rank_file: str) -> list[str]:
    """Lower-cased pieces of letters from a file of base64 tokens and ranks; a space marks a word's start."""
    pieces = set()
    with open(rank_file, "rb") as file:
        for line in file:
            text = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").lower()
            if LETTERS.fullmatch(text):
                pieces.add(text)
    return sorted(pieces)


def piece_hashes(letters: np.ndarray, most: int):
    """For each length, a hash of the letters from each place on."""
    value = np.zeros(len(letters), np.uint64)
    for length in range(1, most + 1):
        stop = len(letters) - length + 1
        if stop <= 0:
            return
        value = value[:stop] * HASH_FACTOR + letters[length - 1 :] + np.uint64(1)
        yield length, value


class Lattice:
    """All pieces at all places of distinct words, ready for forward and backward passes."""

    def __init__(self, words: list[str], index: pd.Index):
        words = [" " + word for word in words]
        self.order = np.argsort([-len(word) for word in words], kind="stable")
        lengths = np.array([len(words[place]) for place in self.order], np.int64)
        letters = np.frombuffer("".join(words[place] for place in self.order).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum(lengths)
        self.starts, self.lengths = ends - lengths, lengths
        room = np.repeat(ends, lengths) - np.arange(len(letters))
        # The row after the vocabulary is that of an unknown letter; the last row holds zeros.
        self.longest = min(index.name, int(lengths.max(initial=0)))
        self.pieces = np.full((self.longest + 1, len(letters)), len(index) + 1, np.int32)
        for length, value in piece_hashes(letters, self.longest):
            inside = np.flatnonzero(room[: len(value)] >= length)
            found = index.get_indexer(value[inside])
            self.pieces[length, inside] = np.where(found >= 0, found, len(index) + (length > 1))
        self.reach = [int(np.searchsorted(-lengths, -step, side="right")) for step in range(int(lengths[0]) + 1)] if len(words) else []

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Per place, the summed probability of the letters before it; shape (places, words, languages)."""
        total = np.zeros((len(self.reach), len(self.starts), probability.shape[1]))
        total[0] = 1
        for step in range(1, len(self.reach)):
            live = self.reach[step]
            for length in range(1, min(step, self.longest) + 1):
                total[step, :live] += total[step - length, :live] * probability[self.pieces[length, self.starts[:live] + step - length]]
        return total

    def backward(self, probability: np.ndarray) -> np.ndarray:
        """Per place, the summed probability of the letters from it on."""
        total = np.zeros((len(self.reach), len(self.starts), probability.shape[1]))
        total[self.lengths, np.arange(len(self.starts))] = 1
        for step in range(len(self.reach) - 2, -1, -1):
            for length in range(1, min(self.longest, len(self.reach) - 1 - step) + 1):
                live = self.reach[step + length]
                total[step, :live] += total[step + length, :live] * probability[self.pieces[length, self.starts[:live] + step]]
        return total

    def log_scores(self, probability: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language, in the order the words were given."""
        scores = np.zeros((len(self.starts), probability.shape[1]))
        if len(self.starts):
            scores[self.order] = np.log(self.forward(probability)[self.lengths, np.arange(len(self.starts))])
        return scores


@dataclass
class LanguageModel:
    """Piece probabilities by language; rows follow ``index``, then an unknown letter, then zeros."""

    index: pd.Index
    languages: list[str]
    log_prior: np.ndarray
    probability: np.ndarray


def hashed_vocabulary(pieces: list[str]) -> pd.Index:
    """The pieces' hashes as a lookup table, named by the length of the longest piece."""
    return pd.Index([int([*piece_hashes(np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64), len(piece))][-1][1][0]) for piece in pieces], dtype="uint64", name=max(map(len, pieces), default=1))


def letter_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-cased runs of letters of each text: offsets and dictionary-encoded words."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\p{L}\p{M}]+", " ")
    plain = pc.replace_substring_regex(plain, rf"([^ ]{{{LONGEST_WORD}}})", r"\1 ")
    offsets, words = split_words(plain)
    return offsets, words.dictionary_encode()


def train(labelled: DataFrame, pieces: list[str], docs_per_language: int = 1500, passes: int = 3) -> LanguageModel:
    """Fit piece probabilities on at most ``docs_per_language`` documents of each language.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left out. The sample
    is the documents with the smallest text hashes, so reruns agree. Only the sum over
    pieces reaches the driver: at most one row per vocabulary piece and language.
    """
    index = hashed_vocabulary(pieces)
    by_hash = Window.partitionBy("lang").orderBy("hash")
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    # The cut passes about twice the sample's size, so that only such rows are sorted.
    cut = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, (2 * docs_per_language + 50) / sizes[lang]))]), F.col("lang")) if languages else F.lit(0.0)
    sample = known.select("lang", "text", F.xxhash64("text").alias("hash")).where(F.pmod("hash", F.lit(1 << 20)) < cut * (1 << 20))
    sample = sample.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= docs_per_language)

    def count(batches):
        for batch in slices(batches, "text"):
            offsets, words = letter_words(batch.column("text"))
            langs = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            rows = pd.DataFrame({"lang": np.array(batch.column("lang").to_pylist(), dtype=object)[langs], "code": words.indices.to_numpy()})
            sums = rows.groupby(["lang", "code"], sort=False).size().reset_index(name="n")
            yield pa.RecordBatch.from_arrays([pa.array(sums["lang"], pa.string()), words.dictionary.take(pa.array(sums["code"])), pa.array(sums["n"], pa.int64())], ["lang", "word", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    probability = np.full((len(index) + 2, len(languages)), 1 / (len(index) + 1))
    probability[-1] = 0
    for _ in range(passes if languages else 0):

        def expect(batches, probability=probability):
            used = np.zeros_like(probability)
            for batch in batches:
                lang = np.searchsorted(languages, np.array(batch.column("lang").to_pylist(), dtype=str)) if batch.num_rows else np.array([], int)
                for one in np.unique(lang):
                    rows = np.flatnonzero(lang == one)
                    for some in np.array_split(rows, len(rows) // LATTICE_WORDS + 1):
                        lattice = Lattice(batch.column("word").take(pa.array(some)).to_pylist(), index)
                        own = probability[:, [one]]
                        before, after = lattice.forward(own)[:, :, 0], lattice.backward(own)[:, :, 0]
                        weight = batch.column("n").to_numpy()[some][lattice.order] / after[0]
                        for step in range(len(lattice.reach) - 1):
                            for length in range(1, min(lattice.longest, len(lattice.reach) - 1 - step) + 1):
                                live = lattice.reach[step + length]
                                piece = lattice.pieces[length, lattice.starts[:live] + step]
                                share = before[step, :live] * own[piece, 0] * after[step + length, :live] * weight[:live]
                                used[:, one] += np.bincount(piece, share, len(used))
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(used[piece, lang])], ["piece", "lang", "used"])

        sums = counts.mapInArrow(expect, "piece int, lang int, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        used = np.full_like(probability, 0.01)
        used[sums["piece"], sums["lang"]] += sums["used"]
        used[-1] = 0
        probability = used / used.sum(axis=0)
    counts.unpersist()
    total = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(index, languages, np.log(total / max(total.sum(), 1)), probability)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language, to every row.

    The whole text counts. A text that is null or has no letter, and any text when the model
    has learned no language, gets ``und`` and score 0. Equal scores go to the language that
    sorts first. Columns of these two names are replaced; all others are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def predict(batches):
        model = shared.value
        known: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for batch in slices(batches, text_column):
            offsets, words = letter_words(batch.column(text_column))
            distinct = words.dictionary.to_pylist()
            if len(known) > 150_000:
                known.clear()
                table = table[:0]
            new = [word for word in distinct if word not in known]
            fresh = [Lattice(new[start : start + LATTICE_WORDS], model.index).log_scores(model.probability) for start in range(0, len(new), LATTICE_WORDS)]
            table = np.concatenate([table, *fresh])
            known.update(zip(new, range(len(known), len(known) + len(new))))
            rows = np.fromiter((known[word] for word in distinct), np.int64, len(distinct))
            sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[rows[words.indices.to_numpy()]], axis=0)])
            scores = sums[offsets[1:]] - sums[offsets[:-1]] + model.log_prior
            letters = pc.match_substring_regex(pc.fill_null(batch.column(text_column).cast(pa.string()), ""), r"\p{L}")
            spoken = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
            best, share = np.zeros(len(spoken), int), np.zeros(len(spoken))
            if model.languages:
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array([*model.languages, UNDETERMINED], dtype=object)[np.where(spoken, best, len(model.languages))]
            columns = [batch.column(name) for name in kept] + [pa.array(names, pa.string()), pa.array(np.where(spoken, share, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    def predict_and_release(batches):
        yield from predict(batches)  # what it held is free once it ends
        release_memory()

    schema = docs.select(*[F.col(f"`{name}`") for name in kept], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*[F.col(f"`{name}`") for name in kept]).mapInArrow(predict_and_release, schema)
