"""Remove passages that an earlier document already has, finding repeated windows by doubling.

Windows of half the wanted length are looked up first. Only where such a window is repeated
can a window of the full length be, so only those places are extended to twice the length
and looked up again; places whose half is unique drop out. At the first level one half stands
for each full window, the one with the smallest hash, which equal windows choose alike.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.texts import slices, split_words

FACTOR = np.uint64(0x9E3779B97F4A7C15)
OTHER_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
SPACED_WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes."""
    values = (values ^ values >> np.uint64(31)) * OTHER_FACTOR
    return values ^ values >> np.uint64(29)


class Windows:
    """Hashes of the windows of each text in a batch; a window never leaves its text."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.offsets, self.words = split_words(texts)
        coded = self.words.dictionary_encode()
        distinct = pd.util.hash_array(np.array(coded.dictionary.to_pylist() or [""], dtype=object), categorize=False)
        hashes = distinct[coded.indices.to_numpy()]
        half = length - length // 2
        short = np.zeros(max(0, len(hashes) - half + 1), np.uint64)
        for place in range(half):
            short = short * FACTOR + hashes[place : place + len(short)]
        short = mix(short)
        count = max(0, len(hashes) - length + 1)
        full = mix(short[:count] * FACTOR + short[length - half : length - half + count])
        chosen = short[:count].copy()
        for place in range(1, length - half + 1):
            np.minimum(chosen, short[place : place + count], out=chosen)
        row = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))[:count]
        self.starts = np.flatnonzero(np.arange(count) + length <= self.offsets[1:][row]) if count else np.array([], int)
        self.rows, self.full, self.chosen = row[self.starts], full[self.starts], chosen[self.starts]

    def among(self, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which windows have their hash in their own text's list."""
        lists = lists.cast(pa.list_(pa.int64()))
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lists)), sizes).astype(np.uint64)
        listed = mix(lists.flatten().to_numpy().view(np.uint64) + rows * FACTOR)
        found = np.zeros(len(hashes), bool)
        some = np.flatnonzero(sizes[self.rows] > 0)
        found[some] = np.isin(mix(hashes[some] + self.rows[some].astype(np.uint64) * FACTOR), listed)
        return found


def announce(hashes: np.ndarray, docs: np.ndarray, with_first: bool) -> pa.RecordBatch:
    """Rows that tell other tasks of a batch's hashes: one per hash, with its smallest document.

    What the batch itself shows to be repeated is marked ``known``: all documents of a hash that
    two have, or without ``with_first`` all but the smallest. These rows get keys of their own, so
    however many documents share a window, no task receives them all.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
    single = fresh | np.concatenate([[True], docs[1:] != docs[:-1]])[: len(hashes)]
    hashes, docs, fresh = hashes[single], docs[single], fresh[single]
    shared = ~fresh
    if with_first:
        shared |= np.concatenate([~fresh[1:], [False]])[: len(hashes)]
    sent = np.flatnonzero(fresh)
    known = np.flatnonzero(shared)
    keys = np.concatenate([hashes[sent], mix(hashes[known] + docs[known].view(np.uint64) * FACTOR)])
    rows = np.concatenate([sent, known])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(hashes[rows].view(np.int64)), pa.array(docs[rows]), pa.array(np.arange(len(rows)) >= len(sent))], ["key", "hash", "doc_id", "known"]
    )


def repeated(announced: DataFrame, with_first: bool) -> DataFrame:
    """Per document the hashes that a smaller document has too; ``with_first`` adds the smallest document's."""

    def settle(batches):
        last, least, told = None, None, True  # the hash at the end of the rows so far, its first document, and whether that was given out
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            hashes, docs = batch.column("hash").to_numpy(), batch.column("doc_id").to_numpy()
            out_hashes, out_docs = [hashes[known]], [docs[known]]
            hashes, docs = hashes[~known], docs[~known]
            if len(hashes):
                if last is not None and hashes[0] == last:
                    hashes, docs = np.concatenate([[last], hashes]), np.concatenate([[least], docs])
                else:
                    told = True
                    last = None
                starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                sizes = np.diff(np.concatenate([starts, [len(hashes)]]))
                later = docs > np.repeat(docs[starts], sizes)
                if with_first:
                    first = starts[np.logical_or.reduceat(later, starts)]
                    if last is not None and told and len(first) and first[0] == 0:
                        first = first[1:]
                    later[first] = True
                    told = bool(later[starts[-1]]) or (last is not None and told and len(starts) == 1)
                out_hashes.append(hashes[later])
                out_docs.append(docs[later])
                last, least = hashes[-1], docs[starts[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_docs)), pa.array(np.concatenate(out_hashes))], ["doc_id", "hash"])

    dealt = announced.repartition("key").sortWithinPartitions("known", "hash", "doc_id")
    return dealt.mapInArrow(settle, "doc_id long, hash long").groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def without_words(text: str, kept: np.ndarray) -> str:
    """The text without the words that are not ``kept`` and the white space before them."""
    parts, place = [], 0
    for number, word in enumerate(SPACED_WORD.finditer(text)):
        if kept[number]:
            parts.append(word[0])
        place = word.end()
    return "".join(parts) + text[place:]


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Cut every word that lies in a run of ``length`` words which also starts in a document with a smaller id.

    Words lie between ASCII white space and are compared unchanged. Windows are judged on the
    texts as given, not on what is left of them. Returns all columns of ``docs``, with ``text``
    as it was but for the cut words and the white space before each, and ``n_words`` and
    ``n_removed``. A null text has no words and becomes empty. Rows without an id lose nothing and take nothing from others;
    rows that repeat an id count as one document. ``docs`` needs ``doc_id`` and ``text``.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_words", "n_removed")]
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{name}`") for name in others]).alias("rest"))

    def first_level(batches):
        for batch in slices(batches, "text"):
            windows = Windows(batch.column("text"), length)
            fresh = np.flatnonzero(np.concatenate([[True], (windows.chosen[1:] != windows.chosen[:-1]) | (windows.rows[1:] != windows.rows[:-1])])[: len(windows.rows)])
            yield announce(windows.chosen[fresh], batch.column("doc_id").to_numpy()[windows.rows[fresh]], True)

    def second_level(batches):
        for batch in slices(batches, "text"):
            batch = batch.filter(pc.is_valid(batch.column("hashes")))
            windows = Windows(batch.column("text"), length)
            extended = np.flatnonzero(windows.among(windows.chosen, batch.column("hashes")))
            yield announce(windows.full[extended], batch.column("doc_id").to_numpy()[windows.rows[extended]], False)

    def cut(batches):
        for batch in slices(batches, "text"):
            windows = Windows(batch.column("text"), length)
            starts = windows.starts[windows.among(windows.full, batch.column("hashes"))]
            edges = np.zeros(len(windows.words) + 1, np.int64)
            edges[starts] += 1
            edges[starts + length] -= 1
            kept = np.cumsum(edges)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[windows.offsets]
            words = np.diff(windows.offsets)
            texts = pc.fill_null(batch.column("text"), "")
            touched = words > np.diff(ends)
            if touched.any():
                rows = np.flatnonzero(touched)
                left = [without_words(text, kept[windows.offsets[row] : windows.offsets[row + 1]]) for row, text in zip(rows, texts.take(pa.array(rows)).to_pylist())]
                texts = pc.replace_with_mask(texts, pa.array(touched), pa.array(left, texts.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, batch.column("rest"), pa.array(words), pa.array(words - np.diff(ends))], ["doc_id", "text", "rest", "n_words", "n_removed"])

    announced = "key long, hash long, doc_id long, known boolean"
    named = whole.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    halves = repeated(named.mapInArrow(first_level, announced), True)
    # Both joins deal out the same columns of the documents by id, so Spark shuffles the texts once.
    covered = repeated(whole.join(halves, "doc_id", "left").mapInArrow(second_level, announced), False)
    schema = whole.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    done = whole.join(covered, "doc_id", "left").mapInArrow(cut, schema)
    return done.select(*[F.col(name) if name in ("doc_id", "text") else F.col(f"rest.`{name}`") for name in docs.columns if name not in ("n_words", "n_removed")], "n_words", "n_removed")
