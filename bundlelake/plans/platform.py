"""The whole platform in one job: load, curate, build the star, score, and report per hospital."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.operators import analytics as A
from bundlelake.operators.directory import load_organizations
from bundlelake.operators.encounters import encounter_facts
from bundlelake.plans.ingest import run_ingest
from bundlelake.plans.models import score_stays
from bundlelake.plans.warehouse import write_star, write_warehouse
from bundlelake.session import saved
from bundlelake.sinks.writers import STAGED_SCHEMA, stored
from bundlelake.sources.tables import Tables


def hospital_outcomes(encounters: DataFrame, inpatient_codes: DataFrame, organizations: DataFrame,
                      scores: DataFrame) -> DataFrame:
    """Utilisation, readmissions and predicted risk per organization of an encounter.

    Each measure is one row per organization; they are put together by grouping,
    which also matches encounters without an organization.
    """
    encounters = encounters.where(A.not_in_error())
    readmissions = A.readmission_30d(encounters, inpatient_codes)
    measures = [
        encounters.groupBy("organization_id").agg(F.count(F.lit(1)).alias("n_encounters"),
                                                  F.countDistinct("patient_id").alias("n_patients")),
        A.wait_time(encounters).select("organization_id", "avg_wait_hours"),
        A.readmission_rate_by_org(readmissions).select("organization_id", F.col("n_index").alias("n_stays"),
                                                       "n_readmitted"),
        encounters.select("encounter_id", "organization_id").join(scores, "encounter_id").groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("score").alias("avg_risk")),
        organizations.select("organization_id", F.col("name").alias("organization_name")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    found = (together.groupBy("organization_id")
             .agg(*[F.max(c).alias(c) for c in together.columns if c != "organization_id"])
             .where(F.col("n_encounters").isNotNull())
             .fillna(0, ["n_stays", "n_readmitted", "n_scored"]))
    return found.select("organization_id", "organization_name", "n_encounters", "n_patients", "avg_wait_hours",
                        "n_stays", "n_readmitted",
                        F.try_divide("n_readmitted", "n_stays").alias("readmission_rate"), "n_scored", "avg_risk")


def outcomes_platform(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load landed exports, build warehouse and star from all staged rows, and report each hospital's outcomes.

    Newly landed resources are appended to the staging dataset of ``out``, bad
    files and entries set aside with a reason. Calling it again with the same
    ``out`` adds nothing and gives the same rows.
    """
    added = spark.read.schema(STAGED_SCHEMA).parquet(run_ingest(spark, folder, out)["staged"])
    staged = Tables(spark, folder).staged().unionByName(
        added.select("resource_type", "resource_id", "resource", "load_timestamp",
                     F.col("file_path").alias("source_file")), allowMissingColumns=True)
    t = Tables(spark, folder, staged).split_by_type()
    write_warehouse(t)
    encounters = saved(encounter_facts(t.staged_of("Encounter")), "encounter-facts")
    write_star(t, encounters=encounters)
    report = hospital_outcomes(encounters, t.value_set("inpatient_classes"),
                               load_organizations(t.directory_files()), score_stays(t, encounters=encounters))
    return stored(report, "hospital_outcomes")
