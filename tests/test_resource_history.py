"""The history of resources: against plain Python, and the same however deliveries arrive."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from bundlelake.streaming.resource_history import resource_history


def _json(text):
    """Parsed JSON in which 1 and 1.0 are the same number."""
    return json.loads(text, parse_int=float)


def _rows(df):
    return sorted((r.resource_type, r.resource_id, r.version, str(r.valid_from), str(r.valid_to), r.delivery_id,
                   json.dumps(_json(r.resource), sort_keys=True)) for r in df.collect())


def test_each_text_is_parsed_once(spark, monkeypatch):
    # Made-up resources: "a" is delivered again with other content, the rest only staged.
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    monkeypatch.setattr("bundlelake.streaming.resource_history.parse", lambda text: F.try_parse_json(counted(text)))
    staged = spark.createDataFrame([("Device", key, '{"n": 1}') for key in "abcdefgh"],
                                   "resource_type string, resource_id string, resource string")
    states = (spark.createDataFrame([("Device", "a", 7, 0, "2024-01-01", '{"n": 2}')],
                                    "resource_type string, resource_id string, delivery_id long, pos int, "
                                    "valid_from string, resource string")
              .withColumn("valid_from", F.col("valid_from").cast("timestamp")))
    got = {(r.resource_id, r.version, r.resource) for r in resource_history(states, staged).collect()}
    assert got == {(key, 1, '{"n": 1}') for key in "abcdefgh"} | {("a", 2, '{"n": 2}')}
    assert reads.value == 9
