"""Landed bundle files: reading, parsing and exploding entries.

A landed file is one JSON document, normally a Bundle with an ``entry`` list
whose elements carry a ``resource``.  Files are the unit of parallelism (very
large ones are split by ``bundlelake.sources.large_files``): a
file is parsed once, in the task that reads it, and its entries are exploded
with their 0-based position so "first copy wins" can be decided by
``(file_path, pos)`` everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.fhir import parse, varr, vstr, vvar


def read_landing(spark: SparkSession, path: str, glob: str = "*.json", up_to: int | None = None) -> DataFrame:
    """A folder (recursively) of landed JSON files as (file_path, body) rows.

    Files of more than ``up_to`` bytes are left to ``large_files.entries_in_pieces``.
    """
    return (spark.read.option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True)
            .text(path, wholetext=True)
            .where(F.lit(True) if up_to is None else F.col("_metadata.file_size") <= up_to)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("body")))


def spread(files: DataFrame, per_core: int = 2) -> DataFrame:
    """Enough partitions that every core parses files.

    A table of landed files may arrive as a few large row groups (a single
    task would then parse every body); below ``per_core`` partitions per core
    the rows are dealt round-robin.  Inputs already split finer are left alone,
    so large inputs keep their scan parallelism without an extra shuffle.
    """
    target = files.sparkSession.sparkContext.defaultParallelism * per_core
    if files.rdd.getNumPartitions() >= target:
        return files
    return files.repartition(target)


def parse_files(files: DataFrame) -> DataFrame:
    """(file_path, doc, valid, entries) of (file_path, body) rows.

    ``doc`` is the body as VARIANT, which has a size limit (128 MiB); of larger
    valid bodies only the elements of ``entry`` are parsed, each on its own.
    ``valid`` tells whether the body is JSON, ``entries`` is NULL without a list.
    """
    # A repeated key isn't an error in JSON; the last one counts.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = spread(files.select("file_path", "body")).select("file_path", "body", parse("body").alias("doc"))
    large = F.from_json("body", "entry array<string>, bad string", {"columnNameOfCorruptRecord": "bad"})
    is_json = F.col("body").isNotNull() & large["bad"].isNull()
    return parsed.select(
        "file_path", "doc", F.when(F.col("doc").isNotNull(), True).otherwise(is_json).alias("valid"),
        F.when(F.col("doc").isNotNull(), varr("doc", "$.entry"))
        .when(is_json, F.transform(large["entry"], parse)).alias("entries"))


def file_entries(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each document's top-level ``entry`` list.

    Columns: file_path, pos, resource (VARIANT or NULL), resource_type,
    resource_id, plus ``keep``.  Documents without an entry list give no row.
    """
    return (parsed
            .select("file_path", *keep,
                    F.posexplode("entries").alias("pos", "entry"))
            .select("file_path", *keep, "pos",
                    vvar("entry", "$.resource").alias("resource"))
            .withColumn("resource_type", vstr("resource", "$.resourceType"))
            .withColumn("resource_id", vstr("resource", "$.id")))


def resource_missing(resource: str = "resource"):
    """True when an entry has no resource object (absent or JSON null)."""
    r = F.col(resource)
    return r.isNull() | F.is_variant_null(r)


def blank(c):
    """NULL or empty text."""
    return c.isNull() | (c == "")
