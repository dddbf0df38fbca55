"""Toxicity of texts by a support vector machine over gapped letter sequences.

The kernel compares two words by the sequences of four letters that they share. Up to one other
character may stand between neighbouring letters; the longer a sequence reaches, the less it counts.
So an insult is found with another ending, with inserted characters ("lo_ser") and with its letters
spelt out ("i.d.i.o.t", "i d i o t"). Landmark words stand for the whole space of words (the Nyström
method), which keeps the machine small. As the kernel is a product over listed sequences, the fitted
machine boils down to one weight per sequence. A text scores as its worst word does.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.texts import slices, split_words

LETTERS = 4  # in a sequence
DECAY = 0.8  # for each further character that a sequence reaches over
SYMBOLS = 32  # a to z, five for other letters; 0 is any other character
SPACE = 255
STEPS = list(product((1, 2), repeat=LETTERS - 1))
PADDING = " " * (2 * LETTERS)
LONGEST_PART = 1_000_000  # characters; longer texts are scored in parts that end at white space, if there is any
PARTS = re.compile(rf"(?s).{{1,{LONGEST_PART}}}(?=\s|\Z)|.{{{LONGEST_PART}}}")


@cache
def symbol_table() -> np.ndarray:
    """The symbol of each character below U+10000: case and accents don't count."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isspace():
            table[code] = SPACE
        elif letter.isalpha():
            base = ord(unicodedata.normalize("NFKD", letter)[0].lower()[0]) - ord("a")
            table[code] = base + 1 if 0 <= base < 26 else 27 + code % 5
    return table


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' symbols, the number of the word at each place, and each text's first word.

    White space ends a word. What stands between single letters is left out, so that a word that is
    spelt out becomes whole.
    """
    padded = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), PADDING, "")
    codes = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
    symbols = symbol_table()[np.minimum(codes, 0xFFFF)]
    if not len(symbols):
        return symbols, symbols, symbols
    letter = np.concatenate([[False, False], (symbols > 0) & (symbols < SPACE), [False, False]])
    single = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    kept = letter[2:-2] | ~(single[:-2] & single[2:])
    lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    symbols, starts = symbols[kept], (np.cumsum(kept) - 1)[np.cumsum(lengths) - lengths]
    number = np.cumsum(symbols == SPACE)
    return np.where(symbols == SPACE, 0, symbols), number, number[starts]


def sequences(symbols: np.ndarray, number: np.ndarray):
    """For each way to leave gaps: where sequences begin, which they are, and what each counts."""
    for steps in STEPS:
        reach = sum(steps)
        stop = len(symbols) - reach
        if stop <= 0:
            continue
        places = [0, *np.cumsum(steps)]
        whole = number[:stop] == number[reach:]
        code = np.zeros(stop, np.int32)
        for place in places:
            part = symbols[place : place + stop]
            whole &= part > 0
            code = code * SYMBOLS + part
        start = np.flatnonzero(whole)
        yield start, code[start], DECAY ** (reach + 1)


def sequence_matrix(words: list[str]) -> pd.DataFrame:
    """The gapped sequences of every word, weighted so that each word has length 1."""
    symbols, number, first = words_of(pa.array(words, pa.string()))
    found = [pd.DataFrame({"word": np.searchsorted(first, number[start], side="right") - 1, "code": code, "weight": weight}) for start, code, weight in sequences(symbols, number)]
    rows = pd.concat(found) if found else pd.DataFrame({"word": [], "code": [], "weight": []})
    return rows.assign(weight=rows["weight"] / np.sqrt((rows["weight"] ** 2).groupby(rows["word"]).transform("sum")))


def kernel(words: pd.DataFrame, landmarks: pd.DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """How much each word shares with each landmark, from their sequences."""
    pairs = words.merge(landmarks, on="code", suffixes=("", "_mark"))
    return np.bincount(pairs["word"].astype(int) * shape[1] + pairs["word_mark"].astype(int), pairs["weight"] * pairs["weight_mark"], shape[0] * shape[1]).reshape(shape)


def fit_machine(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float) -> np.ndarray:
    """Weights, and a constant, of a linear machine with squared hinge loss; each row stands on both sides, as often as it was seen there."""
    features = np.hstack([features, np.ones((len(features), 1))])
    solution = np.zeros(features.shape[1])
    for _ in range(25):
        value = features @ solution
        up, down = toxic * (value < 1), clean * (value > -1)
        updated = np.linalg.solve(features.T @ (features * (up + down)[:, None]) + ridge * np.eye(len(solution)), features.T @ (up - down))
        if np.allclose(updated, solution, atol=1e-6):
            break
        solution = updated
    return solution


def sequence_weights(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int, rounds: int = 4) -> np.ndarray:
    """Train the machine on words with their shares of toxic and clean texts.

    The first landmarks are the words most typical of toxic texts; each round adds the clean words
    that the machine judged worst.
    """
    marks = np.argsort(clean - toxic, kind="stable")[: landmarks // 2]
    rows = sequence_matrix(words)
    for left in reversed(range(rounds)):
        marked = sequence_matrix([words[place] for place in marks])
        among = kernel(marked, marked, (len(marks), len(marks)))
        values, vectors = np.linalg.eigh(among)
        real = values > 1e-6 * values.max()
        root = vectors[:, real] / np.sqrt(values[real])
        features = kernel(rows, marked, (len(words), len(marks))) @ root
        solution = fit_machine(features, 1000 * toxic, 1000 * clean, ridge=5)
        if left:
            wrong = np.argsort(-np.maximum(features @ solution[:-1] + solution[-1] + 1, 0) * clean, kind="stable")
            marks = np.concatenate([marks, wrong[~np.isin(wrong, marks)][: landmarks // 2 // (rounds - 1)]])
    share = (root @ solution[:-1])[marked["word"].astype(int)]
    return np.bincount(marked["code"].astype(int), share * marked["weight"], SYMBOLS**LETTERS).astype(np.float32)


def fit_line(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scored texts; both kinds of text weigh the same."""
    counts = np.array([(~toxic).sum(), toxic.sum()])
    if not counts.all():
        return 0.0, 4.0 if counts[1] else -4.0
    target = np.where(toxic, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    weight = 1 / counts[toxic.astype(int)]
    design = np.column_stack([values, np.ones(len(values))])
    line = np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (weight * (target - share)) - [1e-4 * line[0], 0]
        step = np.linalg.solve(design.T @ (design * (weight * share * (1 - share))[:, None]) + np.diag([1e-4, 1e-9]), slope)
        line += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return float(line[0]), float(line[1])


@dataclass
class ToxicityModel:
    """A weight per sequence, and the line that turns a text's worst word into a log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def worst_words(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The machine's value of each text's worst word; 0 if the text has none of four letters."""
    symbols, number, first = words_of(texts)
    if not len(symbols):
        return np.zeros(0)
    total, length = np.zeros(number[-1] + 1), np.full(number[-1] + 1, 1e-9)
    for start, code, weight in sequences(symbols, number):
        word = number[start]
        total += weight * np.bincount(word, weights[code], len(total))
        length += weight**2 * np.bincount(word, minlength=len(total))
    return np.maximum.reduceat(total / np.sqrt(length), first)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    The whole text counts. Null and empty texts get the score of a text without a suspicious word.
    A column named ``score`` is replaced; all others are kept as they are. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in docs.columns if name != "score"]

    def judge(batches):
        model = shared.value
        for batch in slices(batches, text_column):
            texts = batch.column(text_column)
            if len(texts) == 1 and len(texts[0].as_py() or "") > LONGEST_PART:
                values = np.array([max(worst_words(pa.array([part]), model.weights)[0] for part in PARTS.findall(texts[0].as_py()))])
            else:
                values = worst_words(texts, model.weights)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(1 / (1 + np.exp(-(model.slope * values + model.offset))))], [*kept, "score"])

    columns = [F.col(f"`{name}`") for name in kept]
    return docs.select(*columns).mapInArrow(judge, docs.select(*columns, F.lit(0.0).alias("score")).schema)


def sample_labels(labels: DataFrame, key: str, label: str, rows_per_label: int = 1500) -> DataFrame:
    """About ``rows_per_label`` keys of each label (0 or 1), chosen by their hashes; a key with both labels counts as 1."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias(label))
    sizes = dict(known.groupBy(label).count().collect())
    share = F.when(F.col(label) == 1, rows_per_label / max(sizes.get(1, 0), 1)).otherwise(rows_per_label / max(sizes.get(0, 0), 1))
    return known.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30))


def train(labelled: DataFrame, landmarks: int = 256, most_words: int = 30_000) -> ToxicityModel:
    """Train on a bounded number of sentences or longer texts: columns ``text`` and ``toxic`` (0 or 1).

    The caller bounds the rows (see ``sample_labels``). The driver gets their scores, and the
    ``most_words`` most frequent words with the number of toxic and clean texts that hold them.
    """

    def count(batches):
        for batch in slices(batches, "text"):
            offsets, words = split_words(pc.utf8_lower(batch.column("text")))
            words = words.dictionary_encode()
            rows = pd.DataFrame({"text": np.repeat(np.arange(batch.num_rows), np.diff(offsets)), "code": words.indices.to_numpy()}).drop_duplicates()
            sums = rows.assign(toxic=batch.column("toxic").to_numpy()[rows["text"]], seen=1).groupby("code")[["toxic", "seen"]].sum()
            yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(sums.index)), pa.array(sums["toxic"], pa.int64()), pa.array(sums["seen"], pa.int64())], ["word", "toxic", "seen"])

    known = labelled.where(F.col("text").isNotNull()).select("text", F.col("toxic").cast("long").alias("toxic")).persist()
    counts = known.mapInArrow(count, "word string, toxic long, seen long").where(F.length("word").between(LETTERS, 50)).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    words = counts.where("seen > 1").orderBy(F.desc("seen"), "word").limit(most_words).toPandas()
    texts = dict(known.groupBy("toxic").count().collect())
    model = ToxicityModel(np.zeros(SYMBOLS**LETTERS, np.float32))
    if len(words) and len(texts) == 2:
        toxic = words["toxic"].to_numpy() / texts[1]
        # Clean texts count three times, and one more, so that words found on both sides, or only once or twice, are clean.
        clean = 3 * ((words["seen"] - words["toxic"]).to_numpy() / texts[0] + 1 / texts[1])
        model.weights = sequence_weights(words["word"].tolist(), toxic, clean, landmarks)
    scored = score(known, model).select("toxic", "score").toPandas()
    known.unpersist()
    values = np.log(scored["score"] / (1 - scored["score"])).to_numpy()
    model.slope, model.offset = fit_line(values, scored["toxic"].to_numpy() == 1)
    return model
