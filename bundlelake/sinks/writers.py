"""Writers for the staging table, rejects, reports and curated tables.

Every writer appends or overwrites whole partitions of a parquet dataset
through Spark's commit protocol, so a failed or retried task never leaves a
partial file behind; re-running a load into the same folder with
``mode="overwrite"`` and dynamic partition overwrite replaces only the
partitions it writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType,
                               TimestampType)

from bundlelake.operators.ingest import counts_by_type, reason_counts
from bundlelake.operators.quality import enforce_required
from bundlelake.session import run_dir, saved

# Days whose folders one task writes, and the rows up to which a day counts as small.
DAYS_IN_TASK = 150
ROWS_OF_SMALL_DAY = 1000

STAGED_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("pos", IntegerType()),
    StructField("resource_id", StringType()),
    StructField("table_name", StringType()),
    StructField("resource", StringType()),
    StructField("load_timestamp", TimestampType()),
    StructField("resource_type", StringType()),
])


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def write_staged(added: DataFrame, path: str, load_ts=None, mode: str = "append") -> None:
    """Append staged rows, one partition folder per resource type.

    Rows are clustered by type before the write so each task writes few
    files per partition; adaptive execution sizes the writer tasks by data and
    splits a type that is too large for one.
    """
    load = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    (added.withColumn("load_timestamp", load)
     .select(*[f.name for f in STAGED_SCHEMA.fields])
     .hint("rebalance", "resource_type")
     .sortWithinPartitions("resource_type", "resource_id")
     .write.mode(mode).partitionBy("resource_type").parquet(path))


def write_ingest(added: DataFrame, set_aside: DataFrame, routes: DataFrame, out: str,
                 load_ts=None) -> dict[str, str]:
    """Write staged rows, rejects and the per-type / per-reason load reports.

    The reports (one row per route, one per reason) are written as parquet and
    as CSV with a header for people who read them outside Spark.
    """
    paths = {"staged": f"{out}/staged", "rejects": f"{out}/rejects",
             "load_report": f"{out}/load_report", "reject_report": f"{out}/reject_report",
             "load_report_csv": f"{out}/load_report_csv",
             "reject_report_csv": f"{out}/reject_report_csv"}
    write_staged(added, paths["staged"], load_ts)
    set_aside.write.mode("append").parquet(paths["rejects"])
    spark = added.sparkSession
    staged = spark.read.schema(STAGED_SCHEMA).parquet(paths["staged"])
    counts_by_type(staged.select("resource_type"), routes) \
        .coalesce(1).write.mode("overwrite").parquet(paths["load_report"])
    reason_counts(spark.read.parquet(paths["rejects"])) \
        .coalesce(1).write.mode("overwrite").parquet(paths["reject_report"])
    for name in ("load_report", "reject_report"):
        write_csv_report(spark.read.parquet(paths[name]), paths[f"{name}_csv"])
    return paths


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row-count metric filled in by the action that writes it.

    Attach it last: a job that samples rows for a range repartition would
    otherwise add them to the count.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write an unpartitioned parquet table; the number of rows written."""
    out, obs = counted(df)
    out.write.mode(mode).parquet(path)
    return int(obs.get["n_rows"])


def _clustered(df: DataFrame, partition_by: str | None, keys: list[str]) -> DataFrame:
    """Deal rows to the tasks that write them.

    Rebalancing sizes tasks by bytes: a hot day is split across writers, small
    days share one. Where most days have few rows, creating their folders is the
    work, so tasks are sized by the number of days instead.
    """
    if partition_by:
        size = df.agg(F.count_distinct(partition_by).alias("days"), F.count(F.lit(1)).alias("rows")).first()
        if size.days > DAYS_IN_TASK and size.rows < size.days * ROWS_OF_SMALL_DAY:
            return df.repartition(-(-size.days // DAYS_IN_TASK), partition_by)
    return df.hint("rebalance", keys[0])


def write_curated(df: DataFrame, path: str, partition_by: str | None = None,
                  cluster_by: list[str] | None = None, mode: str = "append") -> int:
    """Append a curated table, partitioned by a date column and clustered.

    Clustering sorts rows within each output file so min/max statistics let
    later scans skip row groups on the cluster keys. The rows should be written
    already, as the dates are counted first.  Returns the number of rows
    written, counted by the write itself (no second scan of a table with
    thousands of date folders).
    """
    out = df
    keys = ([partition_by] if partition_by else []) + list(cluster_by or [])
    if keys:
        out = _clustered(out, partition_by, keys).sortWithinPartitions(*keys)
    out, obs = counted(out)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["n_rows"])


def stored(df: DataFrame, name: str, partition_by: str | None = None,
           set_aside: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of a fresh run folder and return its rows.

    A partitioned table is written from one flat copy, which is also what is
    returned: reading thousands of folders back would take longer than writing
    them. Rows that a load sets aside go to ``set_aside`` beside the table.
    """
    out = run_dir(df.sparkSession, name)
    rows = saved(df, f"{name}-rows")
    if partition_by:
        write_curated(rows, f"{out}/{name}", partition_by)
    if set_aside is not None:
        write_table(set_aside, f"{out}/set_aside")
    return rows


def load_curated(rows: DataFrame, required: list[str], name: str, path: str, set_aside_path: str,
                 partition_by: str | None = None, cluster_by: list[str] | None = None) -> tuple[DataFrame, int, int]:
    """Load the rows of table ``name`` that have all ``required`` columns and set the others aside.

    The source is read and parsed once, into a flat copy that both tables are
    written from. Returns the loaded rows and how many were loaded and set aside.
    """
    loaded, incomplete = enforce_required(saved(rows, "curated-rows"), required)
    n_loaded = write_curated(loaded, path, partition_by, cluster_by)
    n_set_aside = write_table(incomplete.withColumn("table_name", F.lit(name)), set_aside_path, mode="append")
    return loaded, n_loaded, n_set_aside


def stored_complete(rows: DataFrame, required: list[str], name: str, partition_by: str | None = None) -> DataFrame:
    """Load ``rows`` as table ``name`` of a fresh run folder and return those that were loaded."""
    out = run_dir(rows.sparkSession, name)
    return load_curated(rows, required, name, f"{out}/{name}", f"{out}/set_aside", partition_by)[0]


def run_concurrently(tasks: list[Callable[[], list]], parallel: int = 4) -> list:
    """Run independent write tasks as concurrent Spark jobs; their results in order.

    Each task writes its own tables.  Submitting a few at once keeps the
    executors busy while another job's driver-side commit (one rename per
    written file) runs, which dominates for tables with many date folders.
    """
    if len(tasks) <= 1 or parallel <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(parallel, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def write_csv_report(df: DataFrame, path: str) -> None:
    """Small report as CSV with a header (one file)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
