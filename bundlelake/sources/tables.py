"""Readers for the input tables of a landing/staging folder.

A folder holds one parquet dataset per table (``<name>.parquet``):

* ``bundle_files``      landed bundle files, one row per file (file_path, folder, body, ...)
* ``staged_resources``  staging table, one row per resource (resource as JSON text)
* ``processed_files``   progress list of an earlier ingest
* ``directory_files``   hospital and practitioner directory files
* ``resource_routes``   resource type -> raw table name and id column
* ``value_sets``        code lists used by analytic jobs

Staged resources are read one resource type at a time: the filter on
``resource_type`` reaches the parquet scan (and partition pruning when the
staging table is partitioned by type), and only then is the JSON text parsed
to VARIANT, once per row, for all field reads of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.fhir import parse
from bundlelake.session import apply_job_conf, run_dir

# Resources are parsed by the task that reads their row group. Text packs so well that groups of
# the usual size would leave most cores idle.
ROW_GROUP_BYTES = 4 << 20


class Tables:
    """Lazy readers over one folder of input tables; ``staged`` replaces its staging table."""

    def __init__(self, spark: SparkSession, folder: str, staged: DataFrame | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._staged = staged
        self._is_split = False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def bundle_files(self) -> DataFrame:
        return self.read("bundle_files")

    def directory_files(self) -> DataFrame:
        return self.read("directory_files")

    def staged(self) -> DataFrame:
        return self.read("staged_resources") if self._staged is None else self._staged

    def processed_files(self) -> DataFrame:
        return self.read("processed_files")

    def routes(self) -> DataFrame:
        return self.read("resource_routes")

    def value_sets(self) -> DataFrame:
        return self.read("value_sets")

    def value_set(self, name: str) -> DataFrame:
        """Distinct (system, code, display) of one value set."""
        return (self.value_sets().where(F.col("set_name") == name)
                .select("system", "code", "display").dropDuplicates(["system", "code"]))

    def staged_of(self, *resource_types: str) -> DataFrame:
        """Staged rows of the given types with the resource parsed as ``v``."""
        return staged_of(self.staged(), *resource_types)

    def split_by_type(self) -> Tables:
        """The same tables with the staging rows written into one partition per resource type.

        For jobs that read many types: each read then opens the files of its type only,
        in row groups small enough to keep all cores busy. Tables already split stay as they are.
        """
        if self._is_split:
            return self
        path = run_dir(self.spark, "staged-by-type")
        rows = self.staged()
        (rows.hint("rebalance", "resource_type").write.option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy("resource_type").parquet(path))
        split = Tables(self.spark, self.folder, self.spark.read.schema(rows.schema).parquet(path))
        split._is_split = True
        return split


def staged_of(staged: DataFrame, *resource_types: str) -> DataFrame:
    """Rows of ``staged`` of the given types, with ``v`` = parsed resource."""
    cond = (F.col("resource_type") == resource_types[0] if len(resource_types) == 1
            else F.col("resource_type").isin(*resource_types))
    return staged.where(cond).withColumn("v", parse("resource"))


def register_staged_views(t: Tables, max_routes: int = 1000) -> list[str]:
    """One temporary view per routed resource type over the staging table.

    Each view is named by the route's raw table name and has the raw table's
    shape: ``id``, the route's id column, ``resource`` (JSON text) and
    ``load_timestamp``, so SQL written against per-type raw tables runs
    unchanged (``SELECT encounter_id FROM encounters_fhir_raw``).  Every view
    filters the one staging dataset by type, which reaches the parquet scan.
    Only the route table (one row per resource type, checked against
    ``max_routes``) is read on the driver.  Returns the view names.
    """
    routes = t.routes().select("resource_type", "table_name", "id_column") \
        .limit(max_routes + 1).collect()
    if len(routes) > max_routes:
        raise ValueError(f"more than {max_routes} routes")
    staged = t.staged()
    names = []
    for r in routes:
        (staged.where(F.col("resource_type") == r.resource_type)
         .select("id", F.col("resource_id").alias(r.id_column), "resource", "load_timestamp")
         .createOrReplaceTempView(r.table_name))
        names.append(r.table_name)
    return names
