"""Per-type views over the staging table answer raw-table SQL."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from bundlelake.session import run_dir
from bundlelake.sources.tables import Tables, register_staged_views


def test_each_view_holds_its_types_rows(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    names = register_staged_views(t)
    routes = {r.table_name: (r.resource_type, r.id_column) for r in t.routes().collect()}
    assert sorted(names) == sorted(routes)
    per_type = dict(t.staged().groupBy("resource_type").count().collect())
    for name, (rtype, id_column) in routes.items():
        view = spark.table(name)
        assert view.columns == ["id", id_column, "resource", "load_timestamp"]
        assert view.count() == per_type.get(rtype, 0), name


def test_raw_table_sql_runs_on_a_view(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    register_staged_views(t)
    got = spark.sql("SELECT count(DISTINCT encounter_id) AS n FROM encounters_fhir_raw").first().n
    want = (t.staged().where(F.col("resource_type") == "Encounter")
            .select(F.countDistinct("resource_id")).first()[0])
    assert got == want


def test_one_large_type_can_be_read_by_many_tasks(spark):
    # Made-up texts that don't compress: 20 MB of one type.
    text = F.concat(*[F.sha2(F.concat(F.lit(f"{i}-"), "id"), 512) for i in range(16)])
    path = run_dir(spark, "staged-test")
    spark.range(10_000).select(F.lit("Claim").alias("resource_type"), text.alias("resource")).write.parquet(path)
    t = Tables(spark, path, spark.read.parquet(path)).split_by_type()
    assert t.split_by_type() is t
    files = [f.removeprefix("file://") for f in t.staged().inputFiles()]
    groups = duckdb.execute("SELECT DISTINCT file_name, row_group_id, row_group_num_rows FROM parquet_metadata(?)",
                            [files]).fetchall()
    assert sum(rows for *_, rows in groups) == 10_000
    assert max(rows for *_, rows in groups) < 5_000
