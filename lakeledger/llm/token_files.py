"""Token ids of a corpus in compressed files that many tasks can decode at once.

A folder holds ``table``, one frequency table shared by all files, and ``blocks``, Parquet files
with one row per block. A block holds the ids of whole documents, about a million, coded by a
range asymmetric numeral system: the ids are dealt to interleaved lanes, each with a state of
its own, and one stream takes the 32-bit words that the lanes give off. Every so many steps a
checkpoint keeps the lanes' states, the place in the stream and a checksum of the ids up to the
next one, so decoding can begin at any checkpoint of any block.
"""

from __future__ import annotations

import codecs
import gc
import os
import re
import string
import zlib
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.bpe import byte_letters
from lakeledger.llm.texts import TOKEN_SLICE_BYTES, ChunkEncoder, binary_rows, id_lists, slices

TABLE_BITS = 20
LEAST_STATE = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
BLOCK_IDS = 1 << 20
LANES = 1024
STEPS = 256
# Lines of a word of Latin letters or a number, then punctuation without apostrophes: byte-level tokenizers split them just there.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
LINE = rf"(?:[{LETTERS}]{{1,40}}|[0-9]{{1,40}})[!-&(-/:-@\[-`{{-~]{{0,40}}"
PLAIN = rf"\A ?{LINE}(?:\n{LINE})*\z"
PUNCTUATION = string.punctuation.replace("'", "")
NO_PUNCTUATION = " " + string.digits + "".join(re.findall(f"[{LETTERS}]", "".join(map(chr, range(256)))))
# No UTF-8 text has this byte, so no merge of a byte-level vocabulary joins it with another.
MARK = 0xFF
# Pieces that go to the tokenizer as one string, with marks between them.
GROUP = 32
# Slices of texts whose chunks are looked up together.
SLICES = 3


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts that add up to ``2 ** TABLE_BITS``; what occurs has at least 1."""
    room = 1 << TABLE_BITS
    seen = np.flatnonzero(counts)
    table = np.zeros(len(counts), np.int64)
    if not len(seen):
        return table
    if len(seen) > room:
        raise ValueError(f"more than {room} different ids")
    table[seen] = 1 + np.floor(counts[seen] * ((room - len(seen)) / counts.sum())).astype(np.int64)
    table[counts.argmax()] += room - table.sum()
    return table


class Coder:
    """Encodes and decodes runs of ids by one frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.int64)
        self.first = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray) -> dict:
        """The block's lanes, stream and checkpoints."""
        lanes = min(LANES, max(1, len(ids) // 64))
        frequency, first = self.frequency[ids].view(np.uint64), self.first[ids].view(np.uint64)
        most = frequency << np.uint64(63 - TABLE_BITS)
        states = np.full(lanes, LEAST_STATE)
        words, given, kept = [], 0, []
        for step in range(-(-len(ids) // lanes) - 1, -1, -1):
            some = slice(step * lanes, (step + 1) * lanes)
            own = states[: len(frequency[some])]
            full = own >= most[some]
            words.append(own[full].astype("<u4"))
            given += len(words[-1])
            whole, rest = np.divmod(np.where(full, own >> WORD_BITS, own), frequency[some])
            own[:] = (whole << np.uint64(TABLE_BITS)) + rest + first[some]
            if step % STEPS == 0:
                kept.append((states.copy(), given, zlib.crc32(ids[step * lanes : (step + STEPS) * lanes].astype("<u4").tobytes())))
        kept.reverse()
        return {
            "lanes": lanes,
            "stream": b"".join(part.tobytes() for part in reversed(words)),
            "states": b"".join(states.tobytes() for states, _, _ in kept),
            "places": array("q", [given - place for _, place, _ in kept]).tobytes(),
            "checksums": array("q", [checksum for _, _, checksum in kept]).tobytes(),
        }

    def decode(self, size: int, lanes: int, stream: bytes, states: bytes, places: bytes, checksums: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The ids between two checkpoints, by default all; a wrong checksum is an error."""
        words = np.frombuffer(stream, "<u4")
        starts = np.frombuffer(states, np.int64).reshape(-1, lanes)  # states stay below 2 ** 63, and signed numbers index faster
        places, checksums = np.frombuffer(places, np.int64), np.frombuffer(checksums, np.int64)
        parts = [np.array([], np.uint32)]
        for checkpoint in range(len(starts))[begin:end]:
            own, place = starts[checkpoint].copy(), int(places[checkpoint])
            first = checkpoint * STEPS * lanes
            ids = np.zeros(min(size - first, STEPS * lanes), np.uint32)
            for step in range(0, len(ids), lanes):
                state = own[: min(lanes, len(ids) - step)]
                slot = state & ((1 << TABLE_BITS) - 1)
                symbol = self.symbol[slot]
                ids[step : step + lanes] = symbol
                state[:] = self.frequency[symbol] * (state >> TABLE_BITS) + slot - self.first[symbol]
                low = np.flatnonzero(state < int(LEAST_STATE))
                state[low] = state[low] << 32 | words[place : place + len(low)]
                place += len(low)
            if zlib.crc32(ids.astype("<u4").tobytes()) != checksums[checkpoint]:
                raise ValueError("a block of token ids is damaged")
            parts.append(ids)
        return np.concatenate(parts)


class LibraryTokenizer:
    """Lists of token ids by the tokenizers library.

    Latin words and numbers, with punctuation or a line's end after them, are split here, and each
    distinct piece is handed to the library's model; that skips the library's own splitting, which takes most of its
    time. All other strings go through the whole library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.unsplit = Tokenizer(self.tokenizer.model)
        self.special = next((token.content for token in self.tokenizer.get_added_tokens_decoder().values()), "\0")
        letter_of = {byte: letter for letter, byte in byte_letters().items()}
        self.letters = "".join(letter_of[byte] for byte in range(256))
        self.mark = self.tokenizer.model.token_to_id(self.letters[MARK])

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Ids of pieces that the library would not split."""
        starts = pa.array([*range(0, len(pieces), GROUP), len(pieces)], pa.int32())
        groups = pc.binary_join(pa.ListArray.from_arrays(starts, pieces.cast(pa.binary())), bytes([MARK])).to_pylist()
        encoded = self.unsplit.encode_batch_fast([codecs.charmap_decode(group + bytes([MARK]), "strict", self.letters)[0] for group in groups], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(some.ids, np.uint32) for some in encoded)])
        ends = np.flatnonzero(ids == self.mark) - np.arange(len(pieces))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids[ids != self.mark]))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(texts, PLAIN).to_numpy(zero_copy_only=False).astype(bool) & (self.mark is not None)
        words, others = texts.filter(pa.array(plain)), texts.filter(pa.array(~plain))
        lines = pc.split_pattern(words, "\n")
        parts, last = lines.flatten(), np.zeros(len(lines.values), bool)
        last[lines.offsets.to_numpy()[1:] - 1] = True
        breaks = pa.array(["\n", ""]).take(pa.array(last.astype(np.int8)))
        pieces = pa.concat_arrays([pc.utf8_rtrim(parts, PUNCTUATION), pc.utf8_ltrim(parts, NO_PUNCTUATION), breaks]).dictionary_encode()
        found = self.encode_pieces(pieces.dictionary).take(pa.array(pieces.indices.to_numpy().reshape(3, -1).T.ravel()))
        found = pa.ListArray.from_arrays(found.offsets.take(pc.multiply(lines.offsets, 3)), found.values)
        rest = id_lists([array("I", some.ids).tobytes() for some in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)])
        return pa.concat_arrays([found, rest]).take(pa.array(np.where(plain, np.cumsum(plain) - 1, len(words) + np.cumsum(~plain) - 1)))


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkEncoder:
    """The worker's tokenizer; it keeps what earlier tasks encoded."""
    tokenizer = LibraryTokenizer(definition)
    return ChunkEncoder(tokenizer, tokenizer.special, remember=1_000_000)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text, add ``end_id``, and write the ids to the new folder ``path`` in order of ``doc_id``.

    A null text counts as empty and leaves its end id alone. Rows without an id come first;
    rows of the same id follow one another. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        gc.disable()  # nothing here makes cycles, and looking for them takes longer than the work
        encoder = library_encoder(definition.value)
        start, docs, sizes, ids = 0, [], [], []

        def block():
            joined = np.concatenate(ids)
            counts = np.bincount(joined)
            seen = np.flatnonzero(counts)
            narrow = joined.astype("<u2") if len(counts) <= 1 << 16 else joined
            row = {"part": TaskContext.get().partitionId(), "start": start, "docs": pa.concat_arrays(docs).to_pylist(), "sizes": np.concatenate(sizes), "size": len(joined)}
            return pa.RecordBatch.from_pylist([row | {"seen": seen, "times": counts[seen], "ids": narrow.tobytes()}], BLOCK)

        for some in batched(slices(batches, "text", TOKEN_SLICE_BYTES), SLICES):
            for batch, (offsets, found) in zip(some, encoder.each([batch.column("text") for batch in some])):
                docs.append(batch.column("doc_id"))
                sizes.append(np.diff(offsets) + 1)
                ids.append(np.insert(found, offsets[1:], end_id).astype("<u4"))
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield block()
                    start += sum(map(len, ids))
                    docs, sizes, ids = [], [], []
        if ids:
            yield block()

    BLOCK = pa.schema({"part": pa.int32(), "start": pa.int64(), "docs": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "size": pa.int64(), "seen": pa.list_(pa.int64()), "times": pa.list_(pa.int64()), "ids": pa.binary()})
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    plain = f"{path}/plain"
    ordered.mapInArrow(encode, "part int, start long, docs array<long>, sizes array<long>, size long, seen array<long>, times array<long>, ids binary").write.option("compression", "zstd").parquet(plain)

    blocks = spark.read.parquet(plain)
    found = blocks.select(F.explode(F.arrays_zip("seen", "times")).alias("id")).groupBy("id.seen").agg(F.sum("id.times").alias("times")).toPandas()
    counts = np.zeros(int(found["seen"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["seen"]] = found["times"]
    table = frequency_table(counts)
    spark.createDataFrame([(table.astype("<i8").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/table")

    def compress(batches):
        library_encoder.cache_clear()  # all texts are encoded; workers go on with the room
        coder = Coder(table)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = one.column("ids")[0].as_buffer()
                coded = coder.encode(np.frombuffer(ids, f"<u{len(ids) // one.column('size')[0].as_py()}"))
                yield pa.RecordBatch.from_arrays([*one.columns[:-1], *(pa.array([value], pa.int32() if name == "lanes" else pa.binary()) for name, value in coded.items())], [*one.schema.names[:-1], *coded])

    coded = "part int, start long, docs array<long>, sizes array<long>, size long, lanes int, stream binary, states binary, places binary, checksums binary"
    blocks.drop("seen", "times").mapInArrow(compress, coded).write.option("compression", "none").parquet(f"{path}/blocks")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(plain)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    table = np.frombuffer(spark.read.parquet(f"{path}/table").first()["frequencies"], "<i8")
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = sorted((row["part"], row["size"]) for row in blocks.groupBy("part").agg(F.sum("size").alias("size")).collect())
    before = dict(zip((part for part, _ in parts), np.cumsum([0, *(size for _, size in parts)]).tolist()))

    def decode(batches):
        coder = Coder(table)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = coder.decode(block["size"].as_py(), block["lanes"].as_py(), *(block[name].as_buffer() for name in ("stream", "states", "places", "checksums")))
                sizes = block["sizes"].values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                starts = offsets[:-1] + block["start"].as_py() + before[block["part"].as_py()]
                yield pa.RecordBatch.from_arrays([block["docs"].values, pa.array(starts), pa.array(sizes), binary_rows(ids, offsets)], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
