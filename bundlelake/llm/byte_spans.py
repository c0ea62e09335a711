"""Cut byte ranges out of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.repeat_filter import build_repeat_filter, filter_bits, maybe_repeated
from bundlelake.llm.storage import saved

Ranges = tuple[np.ndarray, np.ndarray]  # starts and ends
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def merged(starts: np.ndarray, ends: np.ndarray, least: int = 1) -> Ranges:
    """Join ranges that touch or overlap; leave out joined ranges shorter than ``least``."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1])) if len(starts) else np.empty(0, bool)
    first = np.flatnonzero(new)
    starts, ends = starts[first], reach[np.append(first[1:], len(reach)) - 1] if len(first) else reach[:0]
    long_enough = ends - starts >= least
    return starts[long_enough], ends[long_enough]


def cut_ranges(docs: DataFrame, found: DataFrame,
               ranges: Callable[[np.ndarray, np.ndarray, np.ndarray], Ranges]) -> DataFrame:
    """Remove from each text, as UTF-8 bytes, the ranges that ``found`` has for its ``doc_id``.

    ``found`` has rows (``doc_id``, ``start``, ``end``, ``kind``). ``ranges``
    turns the three arrays of a document into disjoint sorted ranges. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and
    ``kept``, the remaining bytes. A null text has no bytes.
    """
    lists = saved(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "kind")).alias("found")),
                  "byte-ranges")
    # Texts that have nothing to remove needn't be shuffled.
    concerned = maybe_repeated(F.xxhash64("doc_id"), build_repeat_filter(
        lists.select(F.xxhash64("doc_id").alias("h")), "h", filter_bits(lists.count()), least=1))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    some = texts.where(concerned)
    joined = some.join(lists, some["doc_id"].eqNullSafe(lists["doc_id"]), "left").select(some["doc_id"], "data", "found")
    joined = joined.unionByName(texts.where(~concerned), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, removed, n = data.as_py(), None, 0, 0
                if spans.is_valid:
                    fields = [spans.values.field(i).to_numpy() for i in range(3)]
                    starts, ends = ranges(*fields)
                    edges = zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True)
                    kept, removed, n = b"".join(data[a:b] for a, b in edges), int((ends - starts).sum()), len(starts)
                kept = data if kept is None else kept
                rows.append((len(data), removed, n, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                [field.split()[0] for field in SCHEMA.split(", ")])

    return joined.mapInArrow(run, SCHEMA)
