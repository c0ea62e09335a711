"""Remove byte strings that stand earlier in the corpus, by merging sorted suffixes.

Every 100-byte window of a text has one anchor: the 32-byte core with the
smallest hash in it. Equal windows have their anchor at the same place, so it's
enough to sort the suffixes that begin at anchors (about 3 in 100), each cut
where its last window ends and followed by what its first window has before it.

* Tasks sort their suffixes into runs and front-code them: a suffix keeps only
  what differs from the one before. Cores that occur once are left out.
* The runs are exchanged by ranges of the sort order. A loser tree merges them;
  it knows each head's common prefix with the last output and compares only
  bytes behind it.
* In the merged order equal suffixes are neighbours: all but the earliest are
  copies with all their windows. Suffixes that share only their core lie at the
  edges of repeated passages. A few of them are compared with each other; the
  windows of many, or of those that may have others in another task, are
  compared one by one, by their digests.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.byte_spans import Ranges, cut_ranges, merged
from bundlelake.llm.repeat_filter import build_repeat_filter, filter_bits, in_filter, text_bytes
from bundlelake.llm.storage import read_table, saved, small_batches

WINDOW = 100
CORE = 32
_CORES = WINDOW - CORE + 1  # cores in a window
_NO_ID = -(1 << 63)
_BLOCK = 1 << 18  # windows handled at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BYTES = 24 << 20  # suffixes sorted at once, with what Python needs to hold them
_SUFFIX_BYTES = 250
_PIECE = 4096  # suffixes in a row, itself a sorted run
_MERGED_BYTES = 2 << 20  # front-coded and packed bytes that a task merges
_ROWS = 50_000  # ranges written at once
_COMPARED = 16  # suffixes with one core that are compared with each other
_BOUND_SAMPLE = 1 << 17  # suffixes that the borders between the tasks are chosen from

# Ranges of windows that are copies, ranges at edges, and windows at edges, of which the first isn't a copy.
COPY, EDGE, WINDOW_AT_EDGE, FIRST = range(4)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, dtype=np.uint64))))


_UP = _powers(_BASE, _BLOCK + WINDOW)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _BLOCK + WINDOW)


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (core hash, anchor, first window, last window); the windows of a text are covered once."""
    codes = np.frombuffer(data, np.uint8)
    for at in range(0, len(codes) - WINDOW + 1, _BLOCK):
        block = codes[at:at + _BLOCK + WINDOW - 1]
        sums = np.concatenate(([np.uint64(0)], np.cumsum((block + np.uint64(1)) * _UP[:len(block)])))
        cores = (sums[CORE:] - sums[:-CORE]) * _DOWN[:len(block) - CORE + 1]
        cores = (cores ^ (cores >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        cores ^= cores >> np.uint64(32)
        # The smallest hash in each window, the first of equal ones: minima up to
        # and from the borders of blocks as long as a window has cores.
        places = np.arange(len(cores), dtype=np.uint64)
        ranks = (cores & np.uint64(0xFFFFFFFF00000000)) | places
        padded = np.full(-(-len(ranks) // _CORES) * _CORES, np.uint64(2**64 - 1))
        padded[:len(ranks)] = ranks
        table = padded.reshape(-1, _CORES)
        before = np.minimum.accumulate(table, axis=1).reshape(-1)
        after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        windows = len(block) - WINDOW + 1
        chosen = np.minimum(after[:windows], before[_CORES - 1:_CORES - 1 + windows]) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.append(first[1:], windows) - 1
        anchor = chosen[first].astype(np.int64)
        yield cores[anchor], anchor + at, first + at, last + at


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("data"))


def _core_hashes(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = [c[0] for data in batch.column(1)[at:at + 512].to_pylist() for c in anchors(data)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["h"])

    return texts.mapInArrow(run, "h long")


# --- front-coded runs -------------------------------------------------------------------

def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 16], b[known:known + 16]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + (n - (differ.bit_length() + 7) // 8 if differ else n)
        known += 16
    return end


PIECE_FIELDS = "prefixes binary, sizes binary, tails binary, docs binary, starts binary, counts binary"


_PIECE_NAMES = [field.split()[0] for field in PIECE_FIELDS.split(", ")]


def front_code(suffixes: list[tuple[bytes, int, int, int]]) -> tuple[bytes, ...]:
    """Sorted (suffix, doc_id, first window, windows) with common prefixes left out."""
    prefixes = [0, *(common_prefix(a[0], b[0]) for a, b in pairwise(suffixes))]
    tails = [s[0][p:] for s, p in zip(suffixes, prefixes, strict=True)]
    fields = (bytes(prefixes), bytes(map(len, tails)), b"".join(tails),
              np.array([s[1] for s in suffixes], np.int64).tobytes(),
              np.array([s[2] for s in suffixes], np.int64).tobytes(), bytes(s[3] for s in suffixes))
    pack = zstandard.ZstdCompressor().compress
    return tuple(pack(field) for field in fields)


def front_decode(fields: tuple[bytes, ...]) -> Iterator[tuple[int, bytes, int, int, int]]:
    """(common prefix with the one before, suffix, doc_id, first window, windows) of each suffix."""
    unpack = zstandard.ZstdDecompressor().decompress
    prefixes, sizes, tails, docs, starts, counts = (unpack(field) for field in fields)
    at, suffix = 0, b""
    docs, starts = np.frombuffer(docs, np.int64).tolist(), np.frombuffer(starts, np.int64).tolist()
    for prefix, size, doc, start, count in zip(prefixes, sizes, docs, starts, counts, strict=True):
        suffix = suffix[:prefix] + tails[at:at + size]
        at += size
        yield prefix, suffix, doc, start, count


def _sorted_runs(texts: DataFrame, repeats: Broadcast) -> DataFrame:
    """Front-coded runs with their first and last suffix.

    Of equal suffixes in a task only the earliest is sent on; ``copies`` has the others' windows.
    """

    def coded(suffixes: list[tuple[bytes, int, int, int]]) -> Iterator[pa.RecordBatch]:
        suffixes.sort()
        kept, copies = suffixes[:1], []
        for s in suffixes[1:]:
            if s[0] != kept[-1][0]:
                kept.append(s)
            elif s[1:] != kept[-1][1:]:
                copies.append(s[1:])
        suffixes.clear()
        for at in range(0, len(kept), _PIECE):
            piece = kept[at:at + _PIECE]
            found = b"" if at else np.array(copies, np.int64).tobytes()
            row = (piece[0][0], piece[-1][0], *front_code(piece), found)
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in row],
                                             ["head", "last", *_PIECE_NAMES, "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, size = [], 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = data.as_py()
                for cores, *places in anchors(data):
                    known = in_filter(repeats.value, cores)
                    for anchor, first, last in zip(*(p[known].tolist() for p in places), strict=True):
                        suffix = data[anchor:last + WINDOW] + data[first:anchor][::-1] + bytes([anchor - first])
                        suffixes.append((suffix, doc, first, last - first + 1))
                        size += len(suffix) + _SUFFIX_BYTES
                    if size >= _RUN_BYTES:
                        yield from coded(suffixes)
                        size = 0
        if suffixes:
            yield from coded(suffixes)

    return texts.mapInArrow(run, f"head binary, last binary, {PIECE_FIELDS}, copies binary")


def _dealt_runs(runs: DataFrame) -> DataFrame:
    """The runs cut at borders of the sort order, each with the number of the ``part`` it belongs to."""
    size = runs.agg(F.sum(F.octet_length("tails"))).first()[0] or 0
    heads = sorted(bytes(r.head) for r in runs.select("head").orderBy(F.xxhash64("head")).limit(_BOUND_SAMPLE).collect())
    parts = min(size // _MERGED_BYTES + 1, max(1, len(heads)))
    bounds = runs.sparkSession.sparkContext.broadcast(
        sorted({heads[len(heads) * i // parts] for i in range(1, parts)}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for head, last, *fields in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part, end = bisect_right(bounds.value, head), bisect_right(bounds.value, last)
                rows = [(part, *fields)]
                if part != end:
                    by_part = groupby((s[1:] for s in front_decode(fields)), lambda s: bisect_right(bounds.value, s[0]))
                    rows = [(n, *front_code(list(suffixes))) for n, suffixes in by_part]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                    ["part", *_PIECE_NAMES])

    return runs.select("head", "last", *_PIECE_NAMES).mapInArrow(cut, f"part long, {PIECE_FIELDS}")


# --- merging ----------------------------------------------------------------------------

def merge_runs(runs: list[Iterator[tuple[int, bytes, int, int, int]]]) -> Iterator[tuple[int, bytes, int, int, int]]:
    """Merge front-coded runs with a loser tree; each output has its common prefix with the one before.

    Each inner node keeps the loser of its match and the common prefix of loser
    and winner. Of two suffixes that follow the same output, the one with the
    longer common prefix with it is smaller; only with equal ones are bytes
    compared, and only behind that prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(r, None) for r in runs] + [None] * (size - len(runs))
    prefix = [0] * size  # with the last output, or with the winner that it lost to
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes the one with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        same = common_prefix(x, y, prefix[a])
        winner, loser = (a, b) if x[same:same + 1] <= y[same:same + 1] else (b, a)
        prefix[loser] = same
        return winner, loser

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield prefix[best], *heads[best][1:]
        heads[best] = next(runs[best], None)
        if heads[best] is not None:
            prefix[best] = heads[best][0]
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def _single_windows(suffix: bytes, place: tuple[int, int, int], shared: int) -> Iterator[tuple]:
    """The windows around a suffix with their digests, as far as the prefix ``shared`` with others reaches."""
    back = suffix[-1]
    right = len(suffix) - 1 - back
    text = suffix[right:-1][::-1] + suffix[:right]
    doc, start, count = place
    count = min(count, shared - WINDOW + back + 1)
    if count > 0:
        yield doc, start, start + count, EDGE, None, None
    for i in range(count):
        digest = xxhash.xxh3_128_intdigest(text[i:i + WINDOW])
        yield (doc, start + i, start + i + 1, WINDOW_AT_EDGE,
               (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63))


def _common_windows(group: list[tuple[bytes, tuple[int, int, int]]]) -> Iterator[tuple]:
    """Windows of each suffix that an earlier one of the group has too."""
    members = []
    for suffix, (doc, start, count) in group:
        back = suffix[-1]
        right = len(suffix) - 1 - back
        members.append((doc, start + back, suffix[:right], suffix[right:-1], back, count))
    members.sort()
    for i, (doc, anchor, right, left, back, count) in enumerate(members):
        for _, _, other_right, other_left, _, _ in members[:i]:
            # Bytes of a window before the anchor: all must be common, and so must the rest behind it.
            most = min(back, common_prefix(left, other_left))
            least = max(back - count + 1, WINDOW - common_prefix(right, other_right, CORE))
            if least <= most:
                yield doc, anchor - most, anchor - least + 1, COPY, None, None


def repeated_windows(order: Iterator[tuple[int, bytes, int, int, int]]) -> Iterator[tuple]:
    """(doc_id, start, end, kind, digest, digest) of the repeated windows around merged suffixes.

    Suffixes with the core of the first or the last one may stand in other tasks too.
    """
    group, one_by_one = [], True  # distinct suffixes with one core, and whether others are out of sight
    before = 2 * WINDOW  # common prefix of the last of the group with the one before it
    suffix = place = None
    for prefix, after, *its in order:
        its = tuple(its)
        if after == suffix:
            if its != place:
                copy, place = max(place, its), min(place, its)
                yield copy[0], copy[1], copy[1] + copy[2], COPY, None, None
            continue
        if suffix is not None:
            group.append((suffix, place, max(before, prefix)))
            before = prefix
            if one_by_one or len(group) > _COMPARED:
                one_by_one = True
                for member in group:
                    yield from _single_windows(*member)
                group = []
            if prefix < CORE:
                yield from _common_windows([member[:2] for member in group])
                group, one_by_one = [], False
        suffix, place = after, its
    if suffix is not None:
        for member in [*group, (suffix, place, 2 * WINDOW)]:
            yield from _single_windows(*member)


_RANGES = "doc_id long, start long, end long, kind int, h long, h2 long"


def _merged_ranges(runs: DataFrame) -> DataFrame:
    names = [field.split()[0] for field in _RANGES.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.int32()] + [pa.int64()] * 2

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [front_decode(fields) for batch in batches
                for fields in zip(*(batch.column(n).to_pylist() for n in _PIECE_NAMES), strict=True)]
        windows = repeated_windows(merge_runs(runs))
        while rows := list(islice(windows, _ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return _dealt_runs(runs).groupBy("part").applyInArrow(merge, _RANGES)


def _local_copies(runs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for copies in batch.column(0).to_pylist():
                doc, start, count = np.frombuffer(copies, np.int64).reshape(-1, 3).T.copy()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, start, start + count)],
                                                 ["doc_id", "start", "end"])

    return (runs.where(F.octet_length("copies") > 0).select("copies")
            .mapInArrow(run, "doc_id long, start long, end long").withColumn("kind", F.lit(COPY)))


def covered_bytes(starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> Ranges:
    """Bytes of all windows in the ranges of a document, except windows that are the first of their kind."""
    first = kinds == FIRST
    sizes = (ends - starts)[~first]
    windows = np.repeat(starts[~first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    windows = np.setdiff1d(windows, starts[first])
    return merged(windows, windows + WINDOW)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove each byte that belongs to a 100-byte string which also starts earlier.

    Earlier means in a smaller doc_id, or before in the same text; strings don't
    cross texts and are judged on the texts as given. Takes ``doc_id`` and
    ``text``; other columns are ignored. Returns for each row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the
    remaining bytes. Null texts are empty. Rows repeated under one doc_id count
    as one document; a null doc_id counts as the smallest.
    """
    texts = _texts(docs)
    n_anchors = 2 * text_bytes(docs) // (_CORES + 1)
    with small_batches(docs.sparkSession):
        repeats = build_repeat_filter(_core_hashes(texts), "h", filter_bits(n_anchors))
        runs = saved(_sorted_runs(texts, repeats), "suffix-runs")
    ranges = saved(_merged_ranges(runs), "suffix-ranges")
    columns = ["doc_id", "start", "end", "kind"]
    first = (ranges.where(F.col("kind") == WINDOW_AT_EDGE).groupBy("h", "h2")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"))
             .select("first.doc_id", "first.start", (F.col("first.start") + 1).alias("end"), F.lit(FIRST).alias("kind")))
    found = (ranges.where(F.col("kind") != WINDOW_AT_EDGE).select(columns)
             .unionByName(_local_copies(runs)).unionByName(first))
    return cut_ranges(docs, found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))), covered_bytes)


def documents_without_repeated_strings(spark, folder: str) -> DataFrame:
    """For every document how many bytes earlier text has too, and a digest of the others."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
