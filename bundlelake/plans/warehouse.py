"""Multi-table jobs: flatten landed bundles, build the curated warehouse and the
encounter star, plus schema and whole-document utilities.

Each job writes its tables below a fresh run folder in the shared work folder
(``spark.checkpoint.dir``) and returns a small summary DataFrame with one row
per written table, read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.fhir import parse
from bundlelake.functions.nested import field_values, human_readable, normalize
from bundlelake.operators import analytics as A
from bundlelake.operators import careplans as CP
from bundlelake.operators import claims as CL
from bundlelake.operators import clinical as C
from bundlelake.operators import directory as D
from bundlelake.operators import eobs as E
from bundlelake.operators import ingest as I
from bundlelake.operators import patients as PT
from bundlelake.operators import quality as Q
from bundlelake.operators.encounters import (ENCOUNTER_REQUIRED, curated_encounter_all,
                                             encounter_facts, flat_encounters)
from bundlelake.operators.release import deidentified
from bundlelake.session import run_dir
from bundlelake.sinks.writers import (STAGED_SCHEMA, load_curated, run_concurrently, stored, write_staged,
                                     write_table)
from bundlelake.sources.tables import Tables, staged_of


SUMMARY_SCHEMA = "table_name string, kind string, path string, n_rows bigint"


def _summary(spark: SparkSession, written: list[tuple]) -> DataFrame:
    """One (table_name, kind, path, n_rows) row per written table.

    Row counts come from the writes themselves, so the summary never lists
    or scans the written folders again.
    """
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


# -- bundles -> flat tables --------------------------------------------------------

FLAT_TABLES = {
    "patients": ("Patient", PT.flat_patients),
    "patient_addresses": ("Patient", PT.patient_addresses),
    "patient_telecoms": ("Patient", PT.patient_telecoms),
    "encounters": ("Encounter", flat_encounters),
    "conditions": ("Condition", C.flat_conditions),
    "observations": ("Observation", C.flat_observations),
    "diagnostic_reports": ("DiagnosticReport", C.diagnostic_reports),
    "document_references": ("DocumentReference", C.document_references),
    "care_plans": ("CarePlan", CP.care_plans),
    "claims": ("Claim", CL.flat_claims),
    "claim_items": ("Claim", CL.claim_items),
    "claim_diagnoses": ("Claim", CL.claim_diagnoses),
    "claim_insurance": ("Claim", CL.claim_insurance),
    "claim_supporting_info": ("Claim", CL.claim_supporting_info),
    "explanations_of_benefit": ("ExplanationOfBenefit", E.flat_eobs),
    "eob_contained": ("ExplanationOfBenefit", E.eob_contained),
    "immunizations": ("Immunization", C.immunizations),
    "devices": ("Device", C.devices),
    "medication_requests": ("MedicationRequest", C.medication_requests),
    "supply_deliveries": ("SupplyDelivery", C.supply_deliveries),
    "procedures": ("Procedure", C.procedures),
    "care_teams": ("CareTeam", C.care_teams),
    "medications": ("Medication", C.medications),
    "medication_administrations": ("MedicationAdministration", C.medication_administrations),
    "allergies": ("AllergyIntolerance", C.allergies),
    "imaging_studies": ("ImagingStudy", C.imaging_studies),
    "provenances": ("Provenance", C.provenances),
}


def flatten_bundles_to_tables(spark: SparkSession, folder: str,
                              out: str | None = None) -> DataFrame:
    """Landed bundles -> one flat parquet table per resource kind.

    The bundles are parsed once into a type-partitioned staging dataset
    (first copy of each resource wins, bad entries set aside); every flat
    table then reads only its type's partition.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "flatten")
    empty_keys = spark.createDataFrame([], "resource_type string, resource_id string")
    added, set_aside = I.plan_ingest(t.bundle_files(), t.routes(), empty_keys)
    write_staged(added, f"{out}/staged", mode="overwrite")
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{out}/staged")
    n_rejects = write_table(set_aside, f"{out}/rejects")
    tables = {name: build(staged_of(staged, rtype))
              for name, (rtype, build) in FLAT_TABLES.items()}
    tables["coverage"] = E.coverage_all(t.bundle_files(),
                                        staged.select("resource_id", "resource"))

    def task(name, table):
        return lambda: (name, "flat", f"{out}/{name}", write_table(table, f"{out}/{name}"))

    written = run_concurrently([task(n, df) for n, df in tables.items()])
    return _summary(spark, [("rejects", "rejects", f"{out}/rejects", n_rejects)] + written)


# -- staging -> curated warehouse -----------------------------------------------------

def _curated_specs(t: Tables, load_ts=None) -> list[tuple]:
    """(table, rows before the check, required columns, partition column, cluster keys)."""
    files = t.directory_files()
    load = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    specs = [
        ("practitioner_roles", D.practitioner_roles_all(files), D.ROLE_REQUIRED, None, None),
        ("patients", PT.curated_patients_all(t.staged_of("Patient")), ["patient_id"], None, None),
        ("conditions", C.curated_conditions(t.staged_of("Condition")),
         ["condition_id", "patient_id", "encounter_id"], "load_date", ["patient_id"]),
        ("observations", C.curated_observations_all(t.staged_of("Observation")),
         C.OBSERVATION_REQUIRED, "load_date", ["patient_id", "encounter_id"]),
        ("organizations", D.load_organizations(files).drop("resource", "file_path"),
         ["organization_id"], None, None),
        ("encounter", curated_encounter_all(t.staged_of("Encounter")), ENCOUNTER_REQUIRED,
         "start_date", ["organization_id", "encounter_class"]),
        ("diagnostic_reports", C.curated_diagnostic_reports(t.staged_of("DiagnosticReport")),
         ["diagnostic_report_id", "patient_id"], "issued_date", ["patient_id"]),
        ("diagnostic_report_observations",
         C.report_results(t.staged_of("DiagnosticReport")).drop("reference"),
         ["diagnostic_report_id", "observation_id"], None, ["diagnostic_report_id"]),
        ("claims", CL.curated_claims(t.staged_of("Claim")).drop("resource"), ["claim_id"],
         "billable_start_date", ["patient_id"]),
        ("care_teams", C.care_teams(t.staged_of("CareTeam")), ["care_team_id"], None,
         ["patient_id", "encounter_id"]),
        ("care_team_participants",
         CP.care_team_participants(t.staged_of("CareTeam"), t.staged_of("Claim")),
         ["care_team_id", "member_id"], "claim_date", ["care_team_id"]),
        ("procedures", C.procedures(t.staged_of("Procedure"))
         .withColumn("performed_date", F.to_date("performed_start")),
         ["procedure_id", "subject_patient_id"], "performed_date", ["subject_patient_id"]),
        ("devices", C.curated_devices(t.staged_of("Device")), ["device_id"], "load_date",
         ["device_id"]),
        ("medication_requests", C.medication_requests(t.staged_of("MedicationRequest"))
         .withColumn("authored_date", F.to_date("authored_on")),
         ["medrequest_id", "subject_patient_id"], "authored_date", ["subject_patient_id"]),
        ("medications", C.medications(t.staged_of("Medication")), ["medication_id"], "load_date",
         ["medication_id"]),
        ("medication_administration",
         C.medication_administrations(t.staged_of("MedicationAdministration")),
         ["medadmin_id", "patient_id"], "load_date", ["medadmin_id"]),
        ("eobs", E.curated_eobs_all(t.staged_of("ExplanationOfBenefit"), load_ts), E.EOB_REQUIRED,
         None, None),
        ("eob_items", E.eob_items(t.staged_of("ExplanationOfBenefit")), ["eob_id"], None,
         ["eob_id"]),
    ]
    return [(name, rows.withColumn("load_timestamp", load), *rest) for name, rows, *rest in specs]


def write_warehouse(t: Tables, out: str | None = None, load_ts=None) -> list[tuple]:
    """Write each curated table and its set-aside rows; (table, kind, path, n_rows) of each."""
    out = out or run_dir(t.spark, "warehouse")

    def task(name, rows, required, partition, cluster):
        def run():
            path, bad_path = f"{out}/{name}", f"{out}/rejects/{name}"
            _, n_loaded, n_bad = load_curated(rows, required, name, path, bad_path, partition, cluster)
            return [(name, "curated", path, n_loaded), (name, "rejected", bad_path, n_bad)]
        return run

    written = run_concurrently([task(*spec) for spec in _curated_specs(t.split_by_type(), load_ts)])
    return [row for rows in written for row in rows]


def curate_warehouse(spark: SparkSession, folder: str, out: str | None = None,
                     load_ts=None) -> DataFrame:
    """Build every curated table: declared columns, required checks, partitioned appends."""
    return _summary(spark, write_warehouse(Tables(spark, folder), out, load_ts))


def curated_load_report(spark: SparkSession, folder: str, out: str | None = None,
                        load_ts=None) -> DataFrame:
    """Build every curated table and report rows read, loaded and set aside for each."""
    def rows(kind):
        return F.sum(F.when(F.col("kind") == kind, F.col("n_rows")).otherwise(0))

    return (_summary(spark, write_warehouse(Tables(spark, folder), out, load_ts)).groupBy("table_name")
            .agg(F.sum("n_rows").alias("n_read"), rows("curated").alias("n_loaded"),
                 rows("rejected").alias("n_set_aside")))


# -- encounter star ------------------------------------------------------------------

def _key(column: str, name: str):
    """Surrogate key: 128 bits of a digest of the natural key; NULL where that is NULL."""
    return F.substring(F.sha2(F.col(column).cast("string"), 256), 1, 32).alias(name)


def star_tables(t: Tables, encounters: DataFrame | None = None) -> dict[str, DataFrame]:
    """Fact and dimension DataFrames of the encounter star; ``encounters`` are its encounter facts, if at hand."""
    files = t.directory_files()
    claims = t.staged_of("Claim")
    encounters = encounter_facts(t.staged_of("Encounter")) if encounters is None else encounters
    fact = A.fact_encounter(encounters, t.staged_of("Condition"), A.claim_facts(claims),
                            A.claim_encounter_links(claims))
    patients = PT.curated_patients_all(t.staged_of("Patient"))
    roles = D.practitioner_roles_all(files)
    first_role = (roles.groupBy("practitioner_id")
                  .agg(F.min_by(F.struct("organization_id", "specialty_code",
                                         "specialty_display"), "practitioner_role_id")
                       .alias("r")))
    providers = (D.practitioners(files)
                 .join(first_role, F.col("npi") == first_role["practitioner_id"], "left")
                 .select(_key("npi", "provider_key"), "npi", "first_name",
                         "last_name", "gender", F.col("r.organization_id").alias("organization_id"),
                         F.col("r.specialty_code").alias("specialty_code"),
                         F.col("r.specialty_display").alias("specialty_display")))
    orgs = D.load_organizations(files).select(
        _key("organization_id", "organization_key"), "organization_id", "name",
        "type_code", "active")
    diagnoses = (A.condition_codes(t.staged_of("Condition"))
                 .where("code IS NOT NULL")
                 .groupBy("code").agg(F.min("system").alias("system"), F.count(F.lit(1)).alias("n_conditions"))
                 .select(_key("code", "diagnosis_key"), "system", "code", "n_conditions"))
    return {
        "fact_encounter": fact.select(_key("encounter_id", "encounter_key"),
                                      _key("patient_id", "patient_key"),
                                      _key("organization_id", "organization_key"),
                                      _key("practitioner_npi", "provider_key"),
                                      _key("primary_diagnosis_code", "diagnosis_key"), "*"),
        "dim_patient": patients.select(_key("patient_id", "patient_key"), "*"),
        "dim_provider": providers,
        "dim_organization": orgs,
        "dim_diagnosis": diagnoses,
    }


def write_star(t: Tables, out: str | None = None, encounters: DataFrame | None = None) -> list[tuple]:
    """Write the encounter fact and its four dimensions; (table, kind, path, n_rows) of each."""
    out = out or run_dir(t.spark, "star")

    def task(name, df):
        return lambda: (name, "star", f"{out}/{name}", write_table(df, f"{out}/{name}"))

    return run_concurrently([task(n, df) for n, df in star_tables(t, encounters).items()])


def star_schema_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the encounter star; summary of row counts."""
    return _summary(spark, write_star(Tables(spark, folder), out))


# -- schema text and whole-document utilities -------------------------------------------

def _sql_type(dt) -> str:
    return dt.simpleString().upper()


def _table_text(name: str, rows: DataFrame, required: list[str], partition: str | None,
                cluster: list[str] | None) -> DataFrame:
    """One row with the CREATE TABLE text of ``rows`` and how many of them fill each column."""
    loaded, _ = Q.enforce_required(rows, required)
    lines = [F.concat(F.lit(f"  {f.name} {_sql_type(f.dataType)}{' NOT NULL' if f.name in required else ''}"
                            " COMMENT 'filled in "), F.count(f.name), F.lit(" of "), F.count(F.lit(1)), F.lit(" rows'"))
             for f in rows.schema.fields]
    tail = "\n)" + (f"\nPARTITIONED BY ({partition})" if partition else "")
    tail += f"\nCLUSTER BY ({','.join(cluster)})" if cluster else ""
    return loaded.agg(F.concat(F.lit(f"CREATE TABLE {name} (\n"), F.concat_ws(",\n", *lines), F.lit(tail)).alias("ddl")).select(
        F.lit(name).alias("table_name"), "ddl", F.lit(len(lines)).cast("bigint").alias("n_columns"))


def schema_ddl_text(spark: SparkSession, folder: str) -> DataFrame:
    """CREATE TABLE text for each curated table, from its columns in order.

    Each column's comment says how many of the rows to load have a value, so
    that columns which no export fills show before the table is made.
    """
    return reduce(DataFrame.unionByName, [_table_text(*spec) for spec in _curated_specs(Tables(spark, folder))])


def json_normalize(spark: SparkSession, folder: str,
                   resource_type: str | None = None) -> DataFrame:
    """Staged resources flattened to one column per nested object path.

    The wide table has all resources, or only those of ``resource_type``.
    """
    staged = Tables(spark, folder).staged()
    if resource_type:
        staged = staged.where(F.col("resource_type") == resource_type)
    rows = staged.select("resource_type", "resource_id", parse("resource").alias("v"))
    return normalize(rows, "v", keep=("resource_type", "resource_id"))


def human_readable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Readable text of every top-level field of every staged resource."""
    rows = Tables(spark, folder).staged().select(
        "resource_type", "resource_id", parse("resource").alias("v"))
    return (field_values(rows, "v", keep=("resource_type", "resource_id"))
            .where(~F.col("field").isin("resourceType", "id"))
            .select("resource_type", "resource_id", "field",
                    human_readable(F.col("value")).alias("text")))


def deidentified_release(spark: SparkSession, folder: str, secret: str = "research") -> DataFrame:
    """The whole staging table without identities, written as a table of its own.

    Who knows ``secret`` can tell which key belongs to a known id, so a real
    release needs one that stays private.
    """
    return stored(deidentified(Tables(spark, folder).staged(), secret), "deidentified_release")
