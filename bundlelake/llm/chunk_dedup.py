"""Remove passages that repeat across documents by content-defined chunking.

A gear hash rolls over the bytes of each text and cuts it where the hash of the
last 32 bytes has a given form. Cuts depend on the content alone, so a passage
gives the same chunks wherever it stands. Chunks with equal digests are copies;
the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.byte_spans import cut_ranges, merged
from bundlelake.llm.repeat_filter import build_repeat_filter, filter_bits, maybe_repeated, text_bytes
from bundlelake.llm.storage import read_table, saved

# Chunks at both ends of a passage differ between texts. They are small, so that
# the others of a passage of 50 words nearly always reach LEAST_REMOVED.
CUT_BITS = 4  # one position in 16 is a possible cut
LEAST_CHUNK = 16
LEAST_REMOVED = 100
_BLOCK = 1 << 20


def _gear_table() -> np.ndarray:
    """256 well-mixed numbers, one for each byte value."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(np.uint32)


_GEAR = _gear_table()


def chunk_ends(data: bytes, cut_bits: int = CUT_BITS, least: int = LEAST_CHUNK) -> list[int]:
    """Ends of the chunks of ``data``; no chunk but the last is shorter than ``least`` bytes.

    Cuts never fall inside a UTF-8 character.
    """
    codes, cuts = np.frombuffer(data, np.uint8), []
    for at in range(0, len(codes), _BLOCK):
        begin = max(0, at - 31)
        rolled = _GEAR[codes[begin:at + _BLOCK]]
        for reach in (1, 2, 4, 8, 16):  # hash of 2, 4, ... 32 bytes from two halves
            rolled[reach:] = rolled[reach:] + (rolled[:-reach] << np.uint32(reach))
        after = np.flatnonzero(rolled >> np.uint32(32 - cut_bits) == 0) + begin + 1
        after = after[(after > at) & (after < len(codes))]
        cuts.extend(after[codes[after] & 0xC0 != 0x80].tolist())
    ends, last = [], 0
    for cut in cuts:
        if cut - last >= least:
            ends.append(cut)
            last = cut
    return [*ends, len(data)] if len(data) > last else ends


def chunks(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``start``, ``end``, ``h``, ``h2``): all chunks with a digest of 128 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                texts = batch.column(1)[part:part + 512].to_pylist()
                ends = [chunk_ends(t) for t in texts]
                starts = [[0, *e[:-1]] if e else [] for e in ends]
                digests = b"".join(xxhash.xxh3_128_digest(t[a:b]) for t, s, e in zip(texts, starts, ends, strict=True)
                                   for a, b in zip(s, e, strict=True))
                owners = np.repeat(np.arange(len(texts)), [len(e) for e in ends])
                h = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part:part + 512].take(pa.array(owners)),
                     *(pa.array(np.concatenate([np.empty(0, np.int64), *map(np.array, x)]).astype(np.int64))
                       for x in (starts, ends)), pa.array(h[:, 0].copy()), pa.array(h[:, 1].copy())],
                    ["doc_id", "start", "end", "h", "h2"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    return texts.mapInArrow(run, "doc_id long, start long, end long, h long, h2 long")


def remove_repeated_chunks(docs: DataFrame, least: int = LEAST_REMOVED) -> DataFrame:
    """Texts without the chunks that stand earlier too, in a smaller doc_id or before in the same text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Successive
    repeated chunks are removed if they have ``least`` bytes together, so
    a phrase that two texts share by chance stays. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``text``, what
    is left. Null and empty texts stay empty. Rows repeated under one doc_id
    count as one document; a null doc_id counts as the smallest.
    """
    # Chunks are made twice, which takes less disk than writing those that don't repeat.
    n_chunks = text_bytes(docs) // (LEAST_CHUNK + (1 << CUT_BITS))
    repeats = build_repeat_filter(chunks(docs), "h", filter_bits(n_chunks))
    found = saved(chunks(docs).where(maybe_repeated(F.col("h"), repeats)), "chunks")
    first = saved(found.groupBy("h", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first")), "chunk-firsts")
    place = F.struct("doc_id", "start")
    again = found.join(first, ["h", "h2"]).where(~place.eqNullSafe(F.col("first")))
    cut = cut_ranges(docs, again.select("doc_id", "start", "end", F.lit(0).alias("kind")),
                     lambda starts, ends, _: merged(starts, ends, least))
    return cut.withColumn("text", F.col("kept").cast("string")).drop("kept")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Every document less the passages that an earlier document has."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))
