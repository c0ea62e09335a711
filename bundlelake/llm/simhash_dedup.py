"""Near-duplicate documents by SimHash fingerprints and fuzzy hashing with the Golay code.

Two 64-bit fingerprints are linked when at most four bits differ. To find such
pairs without comparing everything, a fingerprint is cut into three segments.
Each segment, padded to 23 bits, is decoded to the indices of all codewords of
the binary Golay code within four bits (one or six of them): two segments that
differ in at most two bits always have an index in common. With four differing
bits over three segments, either

* one segment is equal and one of the others differs in at most two bits, or
* all three differ, none of them in more than two bits.

So the keys (segment, codeword index) and (index, index, index) bring every
linked pair together, and each candidate is then verified on the whole 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.components import connected_components
from bundlelake.llm.storage import read_table, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_SLOT_BITS = 20
_LOCAL_LEAST = 32
GROUP_ROWS = 4096


# --- fingerprints ---------------------------------------------------------------------

def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: each bit is set if over half the shingle hashes have it set.

    Letters A-Z are lower-cased; words are separated by space and U+0009 to
    U+000D. Shingles keep their repeats. A text with fewer words than a shingle
    is one shingle, and one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(tokens) - words + 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(tokens)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 255):  # sums of up to 255 bits fit in a byte, and eight bytes are added at once
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8), bitorder="little")
        ones += bits.view(np.uint64).reshape(-1, 8).sum(axis=0).view(np.uint8)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fp``): the SimHash of each document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, words) for t in batch.column(1).to_pylist()),
                              np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))],
                                             ["doc_id", "fp"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, fp long")


# --- Golay keys -----------------------------------------------------------------------

def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit vector as a polynomial over GF(2) after division by the generator."""
    rest = vectors.astype(np.int32)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0).astype(np.int32)
    return rest


def near_error_table() -> np.ndarray:
    """For each syndrome the error patterns of at most four bits that lead to a codeword.

    The code is perfect, so one pattern has at most three bits. If it has
    exactly three, five patterns of four bits lead to other codewords.
    Missing patterns are -1.
    """
    table = np.full((2048, 6), -1, dtype=np.int32)
    filled = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for pattern, syndrome in zip(patterns, _syndromes(patterns), strict=True):
            table[syndrome, filled[syndrome]] = pattern
            filled[syndrome] += 1
    return table


def golay_indices(vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit vector, -1 where there are fewer than six."""
    errors = table[_syndromes(vectors)]
    return np.where(errors >= 0, (vectors[:, None].astype(np.int32) ^ errors) >> 11, -1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def candidate_keys(fps: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints and the position each key belongs to."""
    parts = [(fps >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1) for at, size in SEGMENTS]
    near = [golay_indices(part, table).astype(np.int64) for part in parts]
    keys, owners = [], []

    def add(key: np.ndarray, valid: np.ndarray, tag: int) -> None:
        found = np.nonzero(valid)
        keys.append(key[found] | tag << 40)
        owners.append(found[0])

    for i in range(3):
        for j in range(3):
            if i != j:
                add(parts[i][:, None] << 12 | near[j], near[j] >= 0, 3 * i + j)
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    add(a << 24 | b << 12 | c, (a >= 0) & (b >= 0) & (c >= 0), 15)
    return _mix(np.concatenate(keys).astype(np.uint64)), np.concatenate(owners)


# --- linking --------------------------------------------------------------------------

def _crowded_slots(distinct: DataFrame) -> Broadcast:
    """How many blocks the fingerprints under each key are dealt into.

    Keys are counted in a fixed number of slots. With many fingerprints every slot
    has many keys, so only what a slot has above the average, and above what
    chance adds to that, counts as crowded. A slot with few keys in a task isn't
    reported; that only lets a block grow by a few rows for each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, slots = near_error_table(), np.zeros(1 << _SLOT_BITS, dtype=np.int64)
        for fps in _fingerprint_blocks(batches):
            keys, _ = candidate_keys(fps, table)
            slots += np.bincount((keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64),
                                 minlength=1 << _SLOT_BITS)
        many = np.flatnonzero(slots >= _LOCAL_LEAST)
        yield pa.RecordBatch.from_arrays([pa.array(many), pa.array(slots[many])], ["slot", "n"])

    slots = saved(distinct.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")),
                  "simhash-slots")
    average = (slots.agg(F.sum("n")).first()[0] or 0) / (1 << _SLOT_BITS)
    usual = average + 6 * average ** 0.5
    blocks = np.ones(1 << _SLOT_BITS, dtype=np.int32)
    for row in slots.where(F.col("n") > usual + GROUP_ROWS).collect():
        blocks[row.slot] = -(-(row.n - usual) // GROUP_ROWS)
    return distinct.sparkSession.sparkContext.broadcast(blocks)


def _fingerprint_blocks(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[np.ndarray]:
    for batch in batches:
        fps = batch.column("fp").to_numpy().view(np.uint64)
        for at in range(0, len(fps), rows):
            yield fps[at:at + rows]


def _cells(distinct: DataFrame, crowded: Broadcast) -> DataFrame:
    """(``cell``, ``fp``): each fingerprint under its keys.

    The fingerprints under a crowded key are dealt into blocks, and a cell holds
    two blocks at a time, so that every pair of them meets in some cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, blocks = near_error_table(), crowded.value
        for fps in _fingerprint_blocks(batches):
            keys, owners = candidate_keys(fps, table)
            n = blocks[(keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
            cells, members = [keys[n == 1]], [fps[owners[n == 1]]]
            for count in np.unique(n[n > 1]):
                at = np.flatnonzero(n == count)
                own = _mix(fps[owners[at]]) % np.uint64(count)
                for other in range(count):
                    pair = np.minimum(own, other) * np.uint64(count) + np.maximum(own, other)
                    cells.append(_mix(keys[at] + pair + np.uint64(1)))
                    members.append(fps[owners[at]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (cells, members)], ["cell", "fp"])

    return distinct.mapInArrow(run, "cell long, fp long")


def spanning_links(fps: np.ndarray, most: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the fingerprints that differ in at most ``most`` bits.

    Each fingerprint is compared with those not reached yet, so a group gives
    fewer links than it has members, whatever its number of close pairs.
    """
    rest, left, right = fps, [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            now = queue.pop()
            near = np.bitwise_count(rest ^ now) <= most
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), now, dtype=np.uint64))
                right.append(found)
                queue.extend(found)
                rest = rest[~near]
    if not left:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def _group_links(cells: np.ndarray, fps: np.ndarray, most: int) -> np.ndarray:
    """Distinct links among rows sorted by cell, as pairs."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    first = starts[sizes == 2]
    close = np.bitwise_count(fps[first] ^ fps[first + 1]) <= most
    found = [(fps[first[close]], fps[first[close] + 1])]
    for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        found.append(spanning_links(np.unique(fps[at:at + size]), most))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)


def linked_fingerprints(distinct: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fp`` within ``most`` bits, at most four."""
    if not 0 <= most <= 4:
        raise ValueError("the keys find fingerprints that differ in at most four bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        links = np.empty((0, 2), np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if whole:  # the last cell may go on in the next batch
                links = np.unique(np.concatenate([links, _group_links(cells[:whole], fps[:whole], most)]), axis=0)
                cells, fps = cells[whole:], fps[whole:]
            if len(links) > 1 << 20:
                yield _pairs(links)
                links = links[:0]
        if len(cells):
            links = np.unique(np.concatenate([links, _group_links(cells, fps, most)]), axis=0)
        yield _pairs(links)

    cells = _cells(distinct, _crowded_slots(distinct))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long").distinct())


def _pairs(links: np.ndarray) -> pa.RecordBatch:
    signed = np.ascontiguousarray(links.T).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[0]), pa.array(signed[1])], ["a", "b"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked directly or over others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest doc_id of the group. Null and blank texts have
    fingerprint 0 and link like any other. A null doc_id gets its group's id too,
    and null if no other row is in the group. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, words), "simhash-prints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(linked_fingerprints(distinct.select("fp"), most))
    rooted = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-groups")
    known = saved(rooted.join(smallest, "root").select("fp", "component_id"), "simhash-components")
    return prints.join(known, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, all columns as they were.

    The document with the smallest doc_id stays; one without a doc_id only if no
    other is in the group. Rows are matched by doc_id and text, so a doc_id that
    stands for several texts loses only those that are copies. Of rows equal in
    both any one stays.
    """
    digest = F.xxhash64("text")
    groups = near_duplicates(docs.select(digest.alias("doc_id"), "text")).select(F.col("doc_id").alias("h"), "component_id")
    rows = docs.groupBy("doc_id", digest.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    grouped = saved(rows.join(groups.distinct(), "h"), "simhash-rows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "h")
    first = grouped.groupBy("component_id").agg(F.min(place).alias("first"))
    others = grouped.join(first, "component_id").where(place != F.col("first"))

    def without(those: DataFrame, how: str) -> DataFrame:
        those = those.select(F.col("doc_id").alias("its_id"), F.col("h").alias("its_text"))
        return docs.join(those, docs["doc_id"].eqNullSafe(those["its_id"]) & (digest == those["its_text"]), how)

    repeated = grouped.where("n > 1")
    if repeated.isEmpty():
        return without(others, "left_anti")
    stay = repeated.join(first, "component_id").where(place == F.col("first"))
    once = without(stay, "inner").dropDuplicates(["its_id", "its_text"]).select(docs.columns)
    return without(others.select("doc_id", "h").unionByName(stay.select("doc_id", "h")), "left_anti").unionByName(once)


def near_duplicate_components(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
