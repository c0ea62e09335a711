"""Pack tokenized documents into as few sequences of fixed length as possible.

Documents longer than a sequence are cut into whole sequences and a rest. The
packing is planned on the histogram of lengths alone: from the longest to the
shortest, all pieces of one length are put where they leave the least room. The
plan has a few thousand rows, whatever the number of documents. Pieces are then
numbered within their length, and a piece takes the place planned for its rank.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bundlelake.llm.storage import broadcast_if_small, read_table, saved

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0  # follows each document
_REMEMBERED = 1 << 20
_PARTS = re.compile("[a-z]+|[^a-z \t-\r]+")
_BATCH_BYTES = 16 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, local_rank long"
_OFFSET_BYTES = 32


class WordIds(dict):
    """Token ids of words without spaces, as little-endian 32-bit integers; they are computed once.

    ASCII words are tokenized by runs of letters and other signs, so that a new
    word with a comma or a capital costs no more than a look-up. Words with an
    apostrophe (contractions) or an angle bracket (special tokens) stay whole.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        parts = _PARTS.findall(word.lower()) if word.isascii() and "'" not in word and "<" not in word else [word]
        if parts != [word]:
            ids = b"".join([self[part] for part in parts])
        elif word.isascii() and word.isalpha():
            ids = np.array([token.id for token in self._model.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@cache
def _word_ids(tokenizer: str) -> WordIds:
    """The words that this Python worker has seen."""
    return WordIds(tokenizer)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in _PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
                                      [name for name, _ in fields])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document in pieces of at most ``length``, numbered within task and piece length."""
    text = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, part = _word_ids(text.value), Counter(), TaskContext.get().partitionId()
        rows, size = [], 0
        for batch in batches:
            for doc, document in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(map(words.__getitem__, document.as_py().split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    cut = ids[at:at + 4 * length]
                    n = len(cut) // 4
                    rows.append((doc, piece, at // 4, n, cut, part, seen[n]))
                    seen[n] += 1
                size += len(ids)
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, _PIECES))


def plan_packing(histogram: dict[int, int], length: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit over a histogram of piece lengths.

    Returns (piece length, first rank, pieces in a sequence, first sequence,
    offset): from that rank on, so many pieces go into each sequence, from that
    offset. Sequences filled alike are planned together. A length splits at most
    two groups of them, and few different lengths fit into one sequence, so the
    size of the plan is bounded by ``length``, not by the number of pieces.
    """
    plan, n_sequences = [], 0
    rooms: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), sorted
    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]
        while left:
            at = bisect_left(rooms, (size, 0, 0))
            if at < len(rooms):
                room, first, n = rooms.pop(at)
            else:
                room, first, n = length, n_sequences, -(-left // (length // size))
                n_sequences += n
            each = min(room // size, left)
            full = min(n, left // each)
            plan.append((size, rank, each, first, length - room))
            rank, left = rank + full * each, left - full * each
            if room > each * size:
                insort(rooms, (room - each * size, first, full))
            if full < n:  # the next round puts what is left into these
                insort(rooms, (room, first + full, n - full))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place the tokens of all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer that lower-cases, and takes white
    space and any change between letters and other signs as the end of a word. Takes ``doc_id`` and ``text``; other columns are ignored. The tokens of a
    document are its ids followed by ``END_ID``; only documents longer than
    ``length`` are cut. Returns for each piece ``doc_id``, ``piece``, ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    32-bit integers), ``sequence_id`` and ``offset``, its place there. Sequences
    have no gaps. Null and empty texts have one token. Rows repeated under one
    doc_id, or without one, are packed each for itself. An empty table gives an
    empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer, length), "token-pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = dict(counts.groupBy("length").agg(F.sum("n")).collect())  # at most ``length`` rows
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    plan = docs.sparkSession.sparkContext.broadcast(np.array(plan_packing(histogram, length), np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, first_rank, each, first, offset = plan.value.T
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        # The plan is in order of these keys: from long to short pieces, then by rank.
        row = np.searchsorted((length - size << 48) + first_rank, (length - sizes << 48) + ranks, "right") - 1
        nth = ranks - first_rank[row]
        return pd.DataFrame({"sequence_id": first[row] + nth // each[row],
                             "offset": offset[row] + nth % each[row] * sizes})

    ranked = pieces.join(broadcast_if_small(ranks, _OFFSET_BYTES), ["length", "part"])
    return (ranked.withColumn("place", place("length", F.col("first_rank") + F.col("local_rank")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def packed_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of a document is packed; the tokenizer's file comes from TOKENIZER_DIR by default."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        packed = pack_documents(read_table(spark, folder, "documents"), file.read())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
