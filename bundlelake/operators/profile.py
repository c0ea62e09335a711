"""Which fields each resource type holds, how often and in which shape."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number",
          type(None): "null"}


def value_kinds(text: str) -> Counter:
    """Number of values of each (path, kind) in a JSON object, at any depth; none if it isn't valid JSON."""
    found: Counter = Counter()
    try:
        left = [("", json.loads(text))]
    except ValueError:
        return found
    while left:
        path, value = left.pop()
        if path:
            found[path, _KINDS[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{k}" if path else k, x) for k, x in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", x) for x in value]
    return found


def field_profile(staged: DataFrame) -> DataFrame:
    """Resources and values per (resource type, path, kind), with the share of the type's resources.

    Paths join keys by '.', with '[]' for each list entered. Every task counts
    its own rows first, so the shuffle carries about one row per path.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            resources, values = Counter(), Counter()
            for kind, text in zip(rows["resource_type"], rows["resource"]):
                resources[kind, None, None] += 1  # the type's total
                for (path, shape), n in value_kinds(text).items():
                    resources[kind, path, shape] += 1
                    values[kind, path, shape] += n
            yield pd.DataFrame([(*k, n, values[k]) for k, n in resources.items()],
                               columns=["resource_type", "path", "kind", "n_resources", "n_values"])

    counted = (staged.select("resource_type", "resource")
               .mapInPandas(count, "resource_type string, path string, kind string, n_resources long, n_values long")
               .groupBy("resource_type", "path", "kind")
               .agg(F.sum("n_resources").alias("n_resources"), F.sum("n_values").alias("n_values")))
    total = F.max(F.when(F.col("path").isNull(), F.col("n_resources"))).over(Window.partitionBy("resource_type"))
    return (counted.withColumn("share", F.col("n_resources") / total).where(F.col("path").isNotNull()))
