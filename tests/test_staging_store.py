"""The incremental load: rows and rejects over many batches, folding, restarts and the key index."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from bundlelake.streaming.ingest_stream import BatchLoader
from bundlelake.streaming.staging_store import StagingStore

FILE = "file_path string, body string"
ROW = ["file_path", "pos", "resource_type", "resource_id", "resource"]


def bundle(*entries: tuple[str | None, str]) -> str:
    """A made-up bundle; an entry is a type with an id."""
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": {"resourceType": t, "id": i}} for t, i in entries]})


# Made-up files that repeat resources of each other.
FILES = [("/a.json", bundle(("Patient", "p1"), ("Patient", "p1"), ("Claim", "c1"), ("Location", "l1"))),
         ("/b.json", bundle(("Patient", "p1"), ("Patient", "p2"), ("Claim", "staged"))),
         ("/c.json", bundle(("Patient", "p2"), ("Claim", "c1"), ("Claim", "c2"), ("", "x"))),
         ("/d.json", '{"entry": ['),
         ("/e.json", bundle(("Claim", "c2"), ("Patient", "p3"), ("Patient", "p1")))]
N_ENTRIES = 4 + 3 + 4 + 3
ADDED = {("/a.json", 0), ("/a.json", 2), ("/b.json", 1), ("/c.json", 2), ("/e.json", 1)}


@pytest.fixture
def inputs(spark):
    routes = spark.createDataFrame([("Patient", "patients_raw", "id"), ("Claim", "claims_raw", "id")],
                                   "resource_type string, table_name string, id_column string")
    return routes, spark.createDataFrame([("Claim", "staged")], "resource_type string, resource_id string")


def check(store: StagingStore) -> None:
    rows = [(r.file_path, r.pos) for r in store.rows().collect()]
    rejects = [(r.file_path, r.pos, r.reason) for r in store.rejects().collect()]
    assert sorted(rows) == sorted(ADDED)
    assert ("/d.json", None, "malformed_json") in rejects
    assert len(rejects) == len(set(rejects)) == N_ENTRIES - len(ADDED) + 1
    assert sum(reason == "duplicate_id" for *_, reason in rejects) == 7


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]])
def test_rows_and_rejects_account_for_every_entry_in_any_order(spark, inputs, tmp_path, order):
    loader = BatchLoader(str(tmp_path), *inputs, fold_every=2)
    for batch, file in enumerate(order):
        loader(spark.createDataFrame([FILES[file]], FILE), batch)
    store = StagingStore(spark, str(tmp_path))
    assert 0 <= store.folded_batch() < 4
    check(store)
    loader(spark.createDataFrame([FILES[order[0]]], FILE), 0)  # a batch that was folded is replayed
    loader(spark.createDataFrame([FILES[order[4]]], FILE), 4)  # and one that wasn't
    check(store)
    store.fold()
    check(store)


def test_folding_that_stops_halfway_changes_nothing(spark, inputs, tmp_path, monkeypatch):
    loader = BatchLoader(str(tmp_path), *inputs)
    store = StagingStore(spark, str(tmp_path))
    for batch, file in enumerate(FILES):
        loader(spark.createDataFrame([file], FILE), batch)
        if batch == 1:
            store.fold()

    def stop(*args):
        raise RuntimeError("stopped before the catalog was written")

    with monkeypatch.context() as patch:
        patch.setattr(StagingStore, "_commit", stop)
        with pytest.raises(RuntimeError):
            store.fold()
    assert store.folded_batch() == 1
    check(store)
    store.fold()
    assert store.folded_batch() >= 3
    check(store)


def test_a_small_batch_reads_few_buckets_of_the_key_index(spark, inputs, tmp_path):
    keys = spark.range(20_000).select(F.lit("Claim").alias("resource_type"), F.col("id").cast("string").alias("resource_id"))
    store = StagingStore(spark, str(tmp_path))
    store.begin(keys)
    entries = spark.createDataFrame([("Claim", "77", None), ("Claim", "new", None), ("Claim", "5", "missing_id")],
                                    "resource_type string, resource_id string, reason string")
    known = store.known_keys(entries)
    assert known.where("resource_id = '77'").count() == 1 and known.where("resource_id = 'new'").isEmpty()
    assert known.count() < 3 / 16 * 20_000
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]
