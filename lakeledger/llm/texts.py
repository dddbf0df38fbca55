"""Helpers for tasks that read whole texts as Arrow batches.

Texts are handled as Arrow arrays and numpy offsets, so a task never builds a Python
object per word, and batches are cut by size, so a few very long texts cannot fill a
worker's memory.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Tokenizers take longer slices, in which more chunks repeat.
TOKEN_SLICE_BYTES = 6 << 20


def slices(batches, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``most`` bytes.

    A single longer value stays whole. Empty batches yield nothing.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // most)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Return freed memory to the system at a task's end, for Spark keeps the worker for tasks of other kinds."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only some C libraries hold freed memory back
    if trim:
        trim(0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between runs of ASCII white space: offsets per text (one more than texts) and all words.

    A null or blank text has no words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    flat = parts.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False), dtype=bool)
    if filled.all():
        return offsets, flat
    return np.concatenate([[0], np.cumsum(filled)])[offsets], flat.filter(pa.array(filled))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs ``start, start + 1, ...`` of the given lengths, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def space_chunks(texts: pa.Array, special: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts before each space, where byte-level tokenizers always begin a new piece.

    Returns offsets per text, the chunk number at each place, and the chunks, hardly any of them
    twice. Texts with white space before a space, or with the ``special`` token's string, depend on
    more context; each of them is one chunk.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    whole = pc.match_substring_regex(texts, rf"[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}] |\Q{special}\E")
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary
    opening, places = np.unique(codes[offsets[:-1]], return_inverse=True)  # no space stands before a text's first word
    codes[offsets[:-1]] = len(words) + places
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    codes[offsets[rows]] = len(words) + len(opening) + np.arange(len(rows))
    return offsets, codes.astype(np.int32), pa.concat_arrays([pc.binary_join_element_wise("", words, " "), words.take(pa.array(opening)), texts.take(pa.array(rows))])


class Recent:
    """A dictionary that forgets what has not been used for long, so that it stays below ``most`` entries."""

    def __init__(self, most: int):
        self.half, self.new, self.old = most // 2, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.half:
            self.new, self.old = {}, self.new
        self.new[key] = value


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Runs of little-endian 32-bit integers as one array of lists."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<u4")))


class ChunkEncoder:
    """Token ids of many texts, encoding each distinct chunk once and remembering short ones.

    ``encode`` maps an array of strings to a list of ids for each. What is
    remembered lies in Arrow arrays, so known chunks cost no Python work. Beyond ``remember``
    chunks, only those of the latest texts stay.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], special: str, remember: int = 700_000):
        self.encode, self.special, self.remember = encode, special, remember
        self.forget()

    def forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per text (one more than texts) and all ids."""
        return next(self.each([texts]))

    def each(self, arrays: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for every array; what is remembered is searched once for all of them."""
        cut = [space_chunks(texts, self.special) for texts in arrays]
        chunks = pa.concat_arrays([own for _, _, own in cut])
        known = pc.index_in(chunks, value_set=self.chunks)
        missing = known.is_null().to_numpy(zero_copy_only=False)
        coded = chunks.filter(pa.array(missing)).dictionary_encode()
        places, new = known.fill_null(0).to_numpy().astype(np.int64), coded.dictionary
        places[missing] = len(self.chunks) + coded.indices.to_numpy()
        fresh = pa.concat_arrays([self.ids[:0], *(self.encode(new.slice(start, 50_000)) for start in range(0, len(new), 50_000))])
        every = pa.concat_arrays([self.ids, fresh])
        if len(every) > self.remember:
            used = pa.array(np.unique(places))
            new, fresh = pa.concat_arrays([self.chunks, new]).take(used), every.take(used)
            self.chunks, self.ids = self.chunks[:0], self.ids[:0]
        short = pc.less_equal(pc.binary_length(new), 40)
        self.chunks, self.ids = pa.concat_arrays([self.chunks, new.filter(short)]), pa.concat_arrays([self.ids, fresh.filter(short)])
        first = 0
        for offsets, codes, own in cut:
            ids = every.take(pa.array(places[first:][codes]))
            first += len(own)
            yield ids.offsets.to_numpy().astype(np.int64)[offsets], ids.flatten().to_numpy()


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value per row from one array of numbers and the rows' offsets in it."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
