"""What was known about a patient when an inpatient stay ended: the training table for readmission models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import first_coding, full_date, hours_between, ref_id, ts, utc_date, vget, vstr
from bundlelake.operators.analytics import not_in_error
from bundlelake.operators.costs import completed_years
from bundlelake.operators.sequence import MAX, SUM, aggregate_before, count_before


def _dated(rows: DataFrame, at: Column, code: str | None = None, **columns: Column) -> DataFrame:
    """(patient_id, at, code, ...) of the resources that have a time and aren't entered in error."""
    v = F.col("v")
    patient = F.coalesce(vstr(v, "$.subject.reference"), vstr(v, "$.patient.reference"))
    code_column = [vstr(first_coding(v, code), "$.code").alias("code")] if code else []
    return (rows.select(vstr(v, "$.status").alias("status"), ref_id(patient).alias("patient_id"),
                        ts(at).alias("at"), *code_column, *[c.alias(n) for n, c in columns.items()])
            .where(not_in_error()).drop("status").dropna(subset=["patient_id", "at"]))


def _with_codes(stays: DataFrame, coded: DataFrame) -> DataFrame:
    """Each stay with each code that its patient had before discharge: (stay columns, code).

    Repeats of a code are reduced to the earliest before the join.
    """
    first = (coded.where(F.col("code").isNotNull()).groupBy("patient_id", "code")
             .agg(F.min("at").alias("first_at")))
    return (stays.select("encounter_id", "patient_id", "discharge_at").join(first, "patient_id")
            .where(F.col("first_at") < F.col("discharge_at")).drop("first_at"))


def _codes_known(stays: DataFrame, coded: DataFrame, name: str) -> DataFrame:
    return (_with_codes(stays, coded).groupBy("encounter_id")
            .agg(F.sort_array(F.collect_list("code")).alias(name)))


def _last_values(stays: DataFrame, observations: DataFrame) -> DataFrame:
    """The latest value of each observation code before discharge, by code."""
    latest = aggregate_before(
        _with_codes(stays, observations),
        observations.withColumn("reading", F.struct("at", "id", "value")), ["patient_id", "code"],
        "discharge_at", "encounter_id", "at", {"latest": (MAX, "reading")})
    return latest.groupBy("encounter_id").agg(
        F.sort_array(F.collect_list(F.struct("code", F.col("latest.value").alias("value")))).alias("last_values"))


def discharge_features(stays: DataFrame, encounters: DataFrame, inpatient: DataFrame, patients: DataFrame,
                       conditions: DataFrame, medications: DataFrame, claims: DataFrame,
                       observations: DataFrame) -> DataFrame:
    """One row per stay with what was known at discharge, and whether a readmission followed.

    ``stays``: (encounter_id, patient_id, start_at, end_at, readmitted);
    ``encounters`` and ``inpatient``: encounter facts. The others are staged
    rows with parsed ``v``. Nothing dated at or after the discharge counts.
    """
    v = F.col("v")
    stays = (stays.select("encounter_id", "patient_id", "start_at", F.col("end_at").alias("discharge_at"), "readmitted")
             .withColumn("until", F.least("start_at", "discharge_at"))
             .withColumn("year_before", F.col("start_at") - F.expr("INTERVAL 365 DAYS")))
    encounters = encounters.where(not_in_error())
    quantity = vget(v, "$.valueQuantity.value", "double")
    readings = _dated(observations, vstr(v, "$.effectiveDateTime"), "$.code", id=F.col("resource_id"),
                      value=quantity).where(F.col("value").isNotNull())
    onset = F.coalesce(vstr(v, "$.onsetDateTime"), vstr(v, "$.recordedDate"))
    amounts = _dated(claims, vstr(v, "$.created"), total=vget(v, "$.total.value", "double"))

    def count(events, time, name):
        return count_before(stays.select("encounter_id", "patient_id", time), events, "patient_id", time,
                            "encounter_id", "start_at", name).select("encounter_id", name)

    parts = [
        count(encounters, "until", "n_earlier"), count(encounters, "year_before", "n_long_ago"),
        count(inpatient, "until", "n_stays_before"),
        _codes_known(stays, _dated(conditions, onset, "$.code"), "condition_codes"),
        _codes_known(stays, _dated(medications, vstr(v, "$.authoredOn"), "$.medicationCodeableConcept"),
                     "medication_codes"),
        aggregate_before(stays.select("encounter_id", "patient_id", "discharge_at"), amounts, ["patient_id"],
                         "discharge_at", "encounter_id", "at", {"claimed": (SUM, "total")})
        .select("encounter_id", "claimed"),
        _last_values(stays, readings),
    ]
    gender = F.regexp_replace(F.lower(vstr(v, "$.gender")), r"(?U)^\s+|\s+$", "")
    people = patients.groupBy(F.col("resource_id").alias("patient_id")).agg(F.min(
        F.struct(F.nullif(gender, F.lit("")).alias("gender"), full_date(vstr(v, "$.birthDate")).alias("born")))
        .alias("p"))
    found = stays.join(people, "patient_id", "left")
    for part in parts:
        found = found.join(part, "encounter_id", "left")

    def or_empty(name, element):
        return F.coalesce(name, F.array().cast(f"array<{element}>")).alias(name)

    return found.select(
        "encounter_id", "patient_id", "discharge_at",
        completed_years(F.col("p.born"), utc_date("discharge_at")).alias("age"), F.col("p.gender").alias("gender"),
        hours_between(F.col("discharge_at"), F.col("start_at")).alias("length_hours"),
        F.greatest(F.col("n_earlier") - F.col("n_long_ago"), F.lit(0)).alias("n_encounters_year"), "n_stays_before",
        or_empty("condition_codes", "string"), or_empty("medication_codes", "string"),
        F.coalesce("claimed", F.lit(0.0)).alias("claimed_before"),
        or_empty("last_values", "struct<code:string,value:double>"), "readmitted")
