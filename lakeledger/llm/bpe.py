"""Byte-pair encoding and decoding of whole texts, sharing the work of common prefixes.

The encoding of a string ends in a last token, and what stands before that token is the
encoding of the shorter string. So the last token of every prefix is enough to read off
any encoding. Distinct words go into a trie; a depth-first walk finds the last token at
each node from the states above it, and a prefix shared by many words is encoded once.
"""

from __future__ import annotations

import gc
import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lakeledger.llm.texts import ChunkEncoder, Recent, binary_rows, id_lists, release_memory, slices

# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Later blocks have letters that Unicode added after the tokenizers library was built; it splits texts with such characters itself.
FIRST_NEW = "\u0530"
SPLITTER = ByteLevel(add_prefix_space=False)
END = -1
# How many words, and pairs of tokens, a worker remembers.
REMEMBERED = 150_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(rest)}


class BytePairModel:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = byte_letters()
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        vocabulary = {text: number for text, number in data["model"]["vocab"].items() if text not in self.special}
        spelled = {text: bytes(letters[letter] for letter in text) for text in vocabulary}
        self.bytes_of = {number: spelled[text] for text, number in vocabulary.items()} | {number: text.encode() for text, number in self.special.items()}
        self.single = {value[0]: number for number, value in self.bytes_of.items() if len(value) == 1}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"]]
        self.merges = {(vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right]) for rank, (left, right) in enumerate(pairs)}
        # A token that its own merges do not rebuild never appears in an encoding.
        self.tokens = {spelled[text]: number for text, number in vocabulary.items() if self.merge(spelled[text]) == [number]}
        self.heads: dict[bytes, int | None] = {token[:size]: None for token in self.tokens for size in range(len(token) + 1)}
        self.heads[b""] = 0
        self.read, self.endings, self.steps = [b""], [[]], {}
        self.sizes = {number: len(value) for number, value in self.bytes_of.items()}
        self.follows: dict[int, bool] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        table = [self.bytes_of.get(number, b"") for number in range(max(self.bytes_of) + 1)]
        self.table = pa.array(table, pa.large_binary())
        self.encoder = ChunkEncoder(lambda chunks: id_lists(self.encode(chunks.to_pylist())), next(iter(self.special), "\0"))
        self.forget()

    def forget(self) -> None:
        """Drop what was remembered of the texts; the vocabulary stays."""
        self.words = Recent(REMEMBERED)
        self.follows.clear()
        self.encoder.forget()

    def merge(self, value: bytes) -> list[int]:
        """Encode one short byte string by merging pairs in rank order."""
        parts = [self.single[byte] for byte in value]
        while len(parts) > 1:
            ranked = [(self.merges[pair][0], place) for place, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
            if not ranked:
                break
            place = min(ranked)[1]
            parts[place : place + 2] = [self.merges[parts[place], parts[place + 1]][1]]
        return parts

    def stays_split(self, pair: int) -> bool:
        """Whether two tokens next to each other are the encoding of their joined bytes."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        apart = self.follows[pair] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return apart

    def advance(self, step: int) -> int:
        """The state after one more byte: the longest end of what was read that begins a token.

        ``endings`` has the tokens that end at each state, the longest first.
        """
        text = self.read[step >> 8] + bytes([step & 255])
        while text not in self.heads:
            text = text[1:]
        state = self.heads[text]
        if state is None:
            state = self.heads[text] = len(self.read)
            self.read.append(text)
            self.endings.append([(len(text) - start, self.tokens[text[start:]]) for start in range(len(text)) if text[start:] in self.tokens])
        self.steps[step] = state
        return state

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of sorted, distinct words, each as little-endian 32-bit integers.

        Sorted words are their trie laid out depth first: each branches off the path of the one
        before where the two differ. ``last`` and ``states`` hold what was found along the path.
        """
        follows, stays_split, steps, endings, sizes = self.follows, self.stays_split, self.steps, self.endings, self.sizes
        last, states, encoded, before = [END], [0], [], b""
        for word in words:
            depth = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                depth += 1
            before = word
            del last[depth + 1 :], states[depth + 1 :]
            state = states[depth]
            for byte in word[depth:]:
                depth += 1
                step = state << 8 | byte
                state = steps.get(step)
                if state is None:
                    state = self.advance(step)
                states.append(state)
                for size, token in endings[state]:
                    if size == depth:
                        break
                    pair = last[depth - size] << 32 | token
                    apart = follows.get(pair)
                    if apart or (apart is None and stays_split(pair)):
                        break
                last.append(token)
            ids = []
            while depth:
                ids.append(last[depth])
                depth -= sizes[last[depth]]
            encoded.append(array("I", ids[::-1]).tobytes())
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, special tokens' strings included as such tokens."""
        split = []
        for text in texts:
            runs = self.split_special.split(text) if self.split_special else [text]
            split.append([piece for run in runs for piece in ([run] if run in self.special else split_pieces(run))])
        encoded = {piece: self.words.get(piece) for pieces in split for piece in pieces}
        encoded |= {text: array("I", [number]).tobytes() for text, number in self.special.items()}
        words = sorted(piece.encode() for piece, ids in encoded.items() if ids is None)
        for word, ids in zip(words, self.encode_words(words)):
            piece = word.decode()
            encoded[piece] = ids
            if len(word) <= 40:
                self.words.put(piece, ids)
        return [b"".join([encoded[piece] for piece in pieces]) for pieces in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids; bytes that are no UTF-8 become replacement characters."""
        joined = self.table.take(pa.array(ids.astype(np.int64)))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(ids) + 1]
        data = joined.buffers()[2]
        cuts = ends[offsets].tolist()
        whole = memoryview(data) if data is not None else memoryview(b"")
        return pa.array([str(whole[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])], pa.string())


def split_pieces(text: str) -> list[str]:
    """The pieces that the tokenizers library would encode one by one."""
    if text.isascii() or max(text) < FIRST_NEW:
        return WORDS.findall(text)
    return [text[start:end] for _, (start, end) in SPLITTER.pre_tokenize_str(text)]


@lru_cache(maxsize=2)
def model(definition: str) -> BytePairModel:
    """The worker's model, built once for all its tasks."""
    return BytePairModel(definition)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, then decode the ids again.

    Returns one row per input row: the id column, ``token_ids`` (binary, little-endian
    32-bit integers) and ``decoded``. A null text counts as empty and has no ids. Ids may
    be null or repeated; other columns are not read. ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        gc.disable()  # nothing here makes cycles, and looking for them takes longer than the work
        own = model(definition.value)
        try:
            for batch in slices(batches, "text"):
                offsets, ids = own.encoder(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), binary_rows(ids, offsets), own.decode(ids, offsets)], ["id", "token_ids", "decoded"])
        finally:
            batch = offsets = ids = None
            own.forget()
            gc.enable()
            release_memory()

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_column)
