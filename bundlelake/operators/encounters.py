"""Encounter tables: the tidy flatten and the curated warehouse form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import first_coding, ref_id, ts, utc_date, vstr


def flat_encounters(encounters: DataFrame) -> DataFrame:
    """One tidy row per staged Encounter (``encounters`` = staged rows with ``v``)."""
    v = F.col("v")
    coding = first_coding(v, "$.type")
    patient_ref = vstr(v, "$.subject.reference")
    return encounters.select(
        F.col("resource_id").alias("encounter_id"),
        patient_ref.alias("patient_ref"),
        ref_id(patient_ref).alias("patient_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.class.code").alias("encounter_class"),
        vstr(coding, "$.code").alias("code"),
        vstr(coding, "$.display").alias("description"),
        ts(vstr(v, "$.period.start")).alias("start_date_time"),
        ts(vstr(v, "$.period.end")).alias("end_date_time"))


ENCOUNTER_REQUIRED = ["encounter_id", "patient_id"]


def encounter_columns(v=None) -> list:
    """Curated encounter columns from a parsed Encounter ``v``."""
    v = F.col("v") if v is None else v
    coding = first_coding(v, "$.type")
    start = ts(vstr(v, "$.period.start"))
    return [
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.class.code").alias("encounter_class"),
        vstr(coding, "$.code").alias("type_code"),
        vstr(coding, "$.display").alias("type_display"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.serviceProvider.reference")).alias("organization_id"),
        ref_id(vstr(v, "$.participant[0].individual.reference")).alias("practitioner_npi"),
        start.alias("start_date_time"),
        ts(vstr(v, "$.period.end")).alias("end_date_time"),
        utc_date(start).alias("start_date"),
        vstr(first_coding(v, "$.reasonCode"), "$.code").alias("reason_code"),
    ]


def curated_encounter_all(encounters: DataFrame) -> DataFrame:
    """Curated encounter rows before the required-column check."""
    return encounters.select(F.col("resource_id").alias("encounter_id"), *encounter_columns())


def encounter_facts(encounters: DataFrame) -> DataFrame:
    """Narrow encounter projection used by the analytic jobs."""
    v = F.col("v")
    return encounters.select(
        F.col("resource_id").alias("encounter_id"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.serviceProvider.reference")).alias("organization_id"),
        ref_id(vstr(v, "$.participant[0].individual.reference")).alias("practitioner_npi"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.class.code").alias("encounter_class"),
        ts(vstr(v, "$.period.start")).alias("start_at"),
        ts(vstr(v, "$.period.end")).alias("end_at"))
