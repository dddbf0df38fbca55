"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

Every 46-bit string lies within 6 bits of a word of the product of two binary Golay codes;
these words are the anchors. Two fingerprints that differ in at most ``most_bits`` bits are both
within ``6 + most_bits`` bits of the anchor nearest to either. So each distinct fingerprint is
sent to every anchor in that range, and fingerprints are compared only at a common anchor.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.components import connected_components
from lakeledger.llm.texts import slices, split_words, spread
from lakeledger.session import ensure_checkpoint_dir

CODE_BITS = 23
CODE_RADIUS = 3
GOLAY_GENERATOR = 0b110001110101
CHUNK = (1 << CODE_BITS) - 1
# Above this many fingerprints at an anchor, shared one-bit neighbours find the links instead of comparisons.
MANY = 48


def majority(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits that are set in more than half of them; 0 for an empty run.

    The bits of one byte are counted together, in the eight bytes of a 64-bit sum that takes up to 255 hashes.
    """
    values = np.zeros(len(runs), np.uint64)
    filled = np.flatnonzero(runs)
    if not len(filled):
        return values
    lanes = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    parts = -(-runs[filled] // 255)
    starts = spread(np.zeros_like(parts), parts) * 255 + np.repeat((np.cumsum(runs) - runs)[filled], parts)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.concatenate([np.add.reduceat(lanes[octets[:, place]], starts).view(np.uint8).reshape(-1, 8) for place in range(8)], axis=1)
    votes = np.add.reduceat(sums.astype(np.int64), np.cumsum(parts) - parts, axis=0)
    values[filled] = np.packbits(2 * votes > runs[filled, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return values


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The 64-bit SimHash of every whole text, as a signed long in ``fingerprint``.

    Words lie between ASCII white space, with A-Z lowered; each run of ``shingle`` words,
    repeats included, votes with its XXH64 (seed 42). Fewer words vote as one run. A null or
    blank text has fingerprint 0. Other columns are not read.
    """

    def hashed(batches):
        for batch in slices(batches, "text"):
            offsets, words = split_words(pc.ascii_lower(pc.fill_null(batch.column("text").cast(pa.string()), "")))
            counts = np.diff(offsets)
            runs = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
            first = spread(offsets[:-1], runs)
            last = np.minimum(first + shingle, np.repeat(offsets[1:], runs)) - 1
            ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            joined = pc.binary_join_element_wise(words, "", " ").buffers()[2].to_pybytes() if len(words) else b""
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[first].tolist(), (ends[last] - 1).tolist())), "<u8", len(first))
            values = majority(hashes, runs)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column)


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the Golay code's generator; 0 for a code word."""
    rest = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def combinations_of(words: list[int], most: int) -> np.ndarray:
    """The exclusive or of every choice of at most ``most`` of the words."""
    found = {0}
    for word in words if most >= len(words) else []:
        found |= {word ^ other for other in found}
    if most < len(words):
        found = {reduce(xor, some, 0) for size in range(most + 1) for some in combinations(words, size)}
    return np.array(sorted(found), np.int64)


@lru_cache(maxsize=4)
def code_tables(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome its smallest error, and code words near that error, ordered by distance.

    Returns errors, the words (one row per syndrome) and how many of them lie within each distance up to ``reach``.
    """
    light = combinations_of([1 << bit for bit in range(CODE_BITS)], CODE_RADIUS)
    errors = np.zeros(1 << 11, np.int64)
    errors[syndromes(light)] = light
    code = combinations_of([GOLAY_GENERATOR << shift for shift in range(12)], 12)
    distance = np.bitwise_count(errors[:, None].astype(np.int32) ^ code[None, :].astype(np.int32))
    within = np.stack([(distance <= most).sum(axis=1) for most in range(reach + 1)], axis=1)
    near = np.stack([code[np.argsort(row, kind="stable")[: within.max()]] for row in distance])
    return errors, near, within


def nearby_anchors(values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: every anchor within covering radius plus ``most_bits`` of each value."""
    reach = 2 * CODE_RADIUS + most_bits
    errors, near, within = code_tables(reach)
    halves = []
    for part in (values & CHUNK, values >> CODE_BITS & CHUNK):
        syndrome = syndromes(part)
        halves.append((part ^ errors[syndrome], syndrome))
    (left, s), (right, t) = halves
    rows, anchors = [], []
    for distance in range(reach + 1):
        skip = within[s, distance - 1] if distance else np.zeros_like(s)
        across = within[t, reach - distance]
        pairs = (within[s, distance] - skip) * across
        row = np.repeat(np.arange(len(values)), pairs)
        place = spread(np.zeros_like(pairs), pairs)
        one = left[row] ^ near[s[row], skip[row] + place // across[row]]
        rows.append(row)
        anchors.append(one | (right[row] ^ near[t[row], place % across[row]]) << CODE_BITS)
    return np.concatenate(rows), np.concatenate(anchors)


def lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of ``size`` nodes that each node reaches over the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def crowd_links(values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected among many fingerprints, without comparing all pairs.

    Two values differ in at most two bits exactly when they share a value that is at most one
    bit from each. The neighbours are made in rounds, so that memory stays bounded.
    """
    if most_bits != 2:
        rows = [(np.full(len(near), row), near + row + 1) for row in range(len(values) - 1) if len(near := np.flatnonzero(np.bitwise_count(values[row + 1 :] ^ values[row]) <= most_bits))]
        return tuple(np.concatenate(side) for side in zip(*rows)) if rows else (np.array([], int),) * 2
    flips = np.concatenate([[0], np.int64(1) << np.arange(64, dtype=np.int64)])
    root = np.arange(len(values))
    rounds = len(values) // 50_000 + 1
    for part in range(rounds):
        keys, owners = [], []
        for flip in flips:
            key = values ^ flip
            own = np.flatnonzero((key ^ key >> 17 ^ key >> 41) % rounds == part)
            keys.append(key[own])
            owners.append(own)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order][1:] == key[order][:-1])
        root = lowest_reachable(len(values), np.concatenate([np.arange(len(values)), owner[order][same]]), np.concatenate([root, owner[order][same + 1]]))
    moved = np.flatnonzero(root != np.arange(len(values)))
    return root[moved], moved


def anchor_links(anchors: np.ndarray, values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs to link among rows sorted by anchor.

    A pair counts at an anchor that is the nearest of one of the two; each pair has such an anchor.
    """
    home = (np.bitwise_count((values ^ anchors) & CHUNK) <= CODE_RADIUS) & (np.bitwise_count((values ^ anchors) >> CODE_BITS & CHUNK) <= CODE_RADIUS)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(anchors)]]))
    wanted = (np.add.reduceat(home.astype(np.int64), starts) > 0) & (sizes > 1)
    left, right = [], []
    few = wanted & (sizes <= MANY)
    rows, room = spread(starts[few], sizes[few]), np.repeat(starts[few] + sizes[few], sizes[few])
    for step in range(1, int(sizes[few].max(initial=0))):
        near = rows + step < room
        rows, room = rows[near], room[near]
        linked = rows[(np.bitwise_count(values[rows] ^ values[rows + step]) <= most_bits) & (home[rows] | home[rows + step])]
        left.append(linked)
        right.append(linked + step)
    for start, size in zip(starts[wanted & (sizes > MANY)].tolist(), sizes[wanted & (sizes > MANY)].tolist()):
        one, other = crowd_links(values[start : start + size], most_bits)
        left.append(one + start)
        right.append(other + start)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.array([], int),) * 2


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``most_bits`` bits or fewer.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``; the component is the
    smallest ``doc_id`` that can be reached, the document's own included. Repeated rows are in one
    group. A row without an id joins no group and gets a null component unless its fingerprint
    equals that of a row with an id. Copies are counted once per fingerprint before anything is compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    def replicate(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                some = batch.slice(start, 10_000)
                values = some.column("fingerprint").to_numpy()
                rows, anchors = nearby_anchors(values, most_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(values[rows]), some.column("first").take(pa.array(rows))], ["anchor", "fingerprint", "first"])

    def compare(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
            if held is None:
                continue
            anchors = held.column("anchor").to_numpy()
            done = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
            if done and (batch is None or len(anchors) >= 200_000):
                ready, held = held.slice(0, done), held.slice(done)
                left, right = anchor_links(anchors[:done], ready.column("fingerprint").to_numpy(), most_bits)
                first = ready.column("first").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(first[left]), pa.array(first[right])], ["a", "b"])

    placed = distinct.mapInArrow(replicate, "anchor long, fingerprint long, first long")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first")
    known = distinct.join(groups, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(known, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

