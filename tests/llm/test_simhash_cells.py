"""How often SimHash fingerprints are sent on, for made-up fingerprints."""

from __future__ import annotations

import numpy as np
import pytest

from bundlelake.llm import simhash_dedup


@pytest.fixture
def few_slots(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "_SLOT_BITS", 5)
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", 600)


def rows_for_each(spark, fps: np.ndarray) -> float:
    distinct = spark.createDataFrame([(int(fp),) for fp in fps.view(np.int64)], "fp long")
    return simhash_dedup._cells(distinct, simhash_dedup._crowded_slots(distinct)).count() / len(fps)


def test_rows_grow_in_proportion_to_the_fingerprints(spark, few_slots):
    fps = np.random.default_rng(3).integers(0, 1 << 63, 8000, dtype=np.uint64)
    few, many = rows_for_each(spark, fps[:1000]), rows_for_each(spark, fps)
    assert abs(many / few - 1) < 0.05


def test_fingerprints_with_a_common_segment_are_dealt_into_blocks(spark, few_slots):
    rng = np.random.default_rng(4)
    hot = np.unique(rng.integers(0, 1 << 20, 3000, dtype=np.uint64) << np.uint64(43))  # two equal segments
    crowded = simhash_dedup._crowded_slots(spark.createDataFrame([(int(f),) for f in hot.view(np.int64)], "fp long"))
    assert 1 < crowded.value.max() < len(hot)
    links = simhash_dedup.linked_fingerprints(spark.createDataFrame([(int(f),) for f in hot[:1500].view(np.int64)], "fp long"))
    near = np.bitwise_count(hot[:1500, None] ^ hot[None, :1500]) <= 4
    linked = {r.a for r in links.collect()} | {r.b for r in links.collect()}
    assert linked == set(hot[:1500][near.sum(axis=1) > 1].view(np.int64).tolist())
