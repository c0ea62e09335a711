"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.session import run_dir

# Tables up to this many bytes are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs that run inside hand texts to Python in batches of at most ``size`` bytes.

    Spark limits batches by their number of rows alone; long texts then take
    several times their size in each task.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(size, int(before.rstrip("b")))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: executors lost later cost no recomputation of ``df``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows of ``row_bytes`` stay under the limit."""
    if df.count() * row_bytes <= BROADCAST_BYTES:
        return F.broadcast(df)
    return df
