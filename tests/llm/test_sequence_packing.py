"""Packing of tokens into sequences, checked against whole texts tokenized at once; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bundlelake.llm.sequence_packing import TOKENIZER, pack_documents, plan_packing

SCHEMA = "doc_id long, text string, length string, part long"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    words = ["It's", "Straße", "étude", "́", "1234", "x\ty", "\n\n", "\x1c", "漢字", "😀!", "ΟΔΟΣ", " ", "a", "", "Don't'll",
             "Word,next.Third", "A1b2", "x<|endoftext|>y", "\x7f--\x00a", "snake_case", "(End)\r\nNew", "\ta"]
    texts = [" ".join(rng.choices(words, k=min(int(rng.expovariate(0.03)), 300))) for _ in range(250)]
    return [None, "", " ", "same text", "same text", *texts, " ".join(rng.choices(words, k=4000))]


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, tokenizer, length):
    rows = [(i, text, "extra", 5) for i, text in enumerate(made_up_texts())] + [(None, "no id", "", 0)] * 3
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = pack_documents(docs, tokenizer, length).collect()
    whole = Tokenizer.from_str(tokenizer)
    texts: dict = {}
    for r in sorted((r for r in found if r.doc_id is not None), key=lambda r: (r.doc_id, r.piece)):
        ids = texts.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4)
        assert r.piece == len(ids) // length
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert texts == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows if i is not None}
    assert sum(r.doc_id is None for r in found) == 3
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= length
    assert len(filled) <= -(-sum(filled.values()) // length) + 1


def best_fit(lengths: list[int], size: int) -> int:
    """Number of sequences when pieces are placed one by one, the longest first."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 20, 100])
    lengths = [min(size, 1 + int(rng.expovariate(3 / size))) for _ in range(rng.randint(0, 400))]
    histogram, filled, places = Counter(lengths), Counter(), []
    plan = plan_packing(histogram, size)
    assert [p[:2] for p in plan] == sorted((p[:2] for p in plan), key=lambda p: (-p[0], p[1]))
    for i, (n, rank, each, first, offset) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == n else histogram[n]
        places += [(first + k // each, offset + k % each * n, n) for k in range(end - rank)]
    for sequence, offset, n in sorted(places):
        assert offset == filled[sequence]
        filled[sequence] += n
    assert Counter(n for *_, n in places) == histogram
    assert max(filled.values(), default=0) <= size and len(filled) == best_fit(lengths, size)


def test_plan_does_not_grow_with_the_documents():
    rng = random.Random(1)
    few = Counter(min(2048, 1 + int(rng.lognormvariate(5, 1.5))) for _ in range(100_000))
    many = {n: 1_000_003 * count for n, count in few.items()}
    assert len(plan_packing(many)) < 20_000


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_large_rank_table_is_joined_by_a_shuffle(spark, tokenizer, monkeypatch):
    from bundlelake.llm import storage

    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    monkeypatch.setattr(storage, "BROADCAST_BYTES", 0)
    found = pack_documents(docs, tokenizer, 12)
    assert found.groupBy("sequence_id").count().count() == 125
    assert found.select("sequence_id", "offset").distinct().count() == 500
