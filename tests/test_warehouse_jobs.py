"""Multi-table jobs: the row counts they report equal what was written."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from bundlelake.plans import resources, warehouse
from bundlelake.sinks.writers import load_curated, run_concurrently, write_curated


@pytest.mark.parametrize("job", [warehouse.curate_warehouse,
                                 warehouse.flatten_bundles_to_tables,
                                 warehouse.star_schema_build])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reported_counts_equal_written_rows(spark, data_root, job, scale):
    folder = os.path.join(data_root, scale)
    summary = job(spark, folder).collect()
    assert summary
    for row in summary:
        files = glob.glob(os.path.join(row.path, "**", "*.parquet"), recursive=True)
        if row.n_rows == 0 and not files:
            # an empty partitioned write leaves no data file to read back
            continue
        assert spark.read.parquet(row.path).count() == row.n_rows, row.table_name


def test_curated_encounter_table_equals_the_query(spark, data_root):
    folder = os.path.join(data_root, "odd")
    summary = {(r.table_name, r.kind): r.path
               for r in warehouse.curate_warehouse(spark, folder).collect()}
    written = spark.read.parquet(summary[("encounter", "curated")])
    expected = resources.curated_encounter(spark, folder)
    cols = [c for c in expected.columns if c in written.columns]
    assert written.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(written.select(cols)).count() == 0


def test_count_ignores_the_range_sampling_job(spark, tmp_path):
    df = spark.range(5000).withColumn("day", (F.col("id") % 37).cast("string"))
    n = write_curated(df, str(tmp_path / "t"), "day", ["id"])
    assert n == 5000
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5000


def test_concurrent_tasks_keep_their_order():
    assert run_concurrently([lambda i=i: i for i in range(7)], parallel=3) == list(range(7))


def test_many_small_days_are_written_by_several_tasks(spark, tmp_path):
    days = spark.range(6000).withColumn("day", (F.col("id") % 600).cast("string"))
    days.write.parquet(str(tmp_path / "rows"))
    assert write_curated(spark.read.parquet(str(tmp_path / "rows")), str(tmp_path / "t"), "day", ["id"]) == 6000
    files = glob.glob(str(tmp_path / "t" / "**" / "*.parquet"), recursive=True)
    assert len(files) == 600  # one file for each day, from four tasks
    assert len({os.path.basename(f).split("-")[1] for f in files}) == 4


def test_rows_are_parsed_once_and_set_aside_with_what_they_miss(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def parse(text):
        parsed.add(1)
        return text or None

    rows = spark.createDataFrame([("a", "1"), ("", "2"), ("c", ""), ("d", "4")], "key string, text string")
    rows = rows.select("key", parse("text").alias("value"))
    loaded, n_loaded, n_set_aside = load_curated(rows, ["key", "value"], "made_up", str(tmp_path / "t"), str(tmp_path / "bad"))
    assert (n_loaded, n_set_aside, parsed.value) == (2, 2, 4)
    assert {r.key for r in loaded.collect()} == {r.key for r in spark.read.parquet(str(tmp_path / "t")).collect()} == {"a", "d"}
    assert {(r.key, r.detail, r.table_name) for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {
        ("", "key", "made_up"), ("c", "value", "made_up")}


def test_table_text_counts_filled_columns(spark):
    rows = spark.createDataFrame([("a", 1, "2024-01-01"), ("b", None, "2024-01-01"), (None, 3, None), ("", 4, None)],
                                 "id string, n int, day string")
    (row,) = warehouse._table_text("visits", rows, ["id"], "day", ["id", "n"]).collect()
    assert (row.table_name, row.n_columns) == ("visits", 3)
    assert row.ddl == ("CREATE TABLE visits (\n"
                       "  id STRING NOT NULL COMMENT 'filled in 2 of 2 rows',\n"
                       "  n INT COMMENT 'filled in 1 of 2 rows',\n"
                       "  day STRING COMMENT 'filled in 2 of 2 rows'\n)\n"
                       "PARTITIONED BY (day)\nCLUSTER BY (id,n)")


def test_table_text_of_every_curated_table(spark, sf0001):
    rows = {r.table_name: r.ddl for r in warehouse.schema_ddl_text(spark, sf0001).collect()}
    assert "  patient_id STRING NOT NULL COMMENT 'filled in " in rows["patients"]
    assert len(rows) == len({r.table_name for r in warehouse.curated_load_report(spark, sf0001).collect()})
