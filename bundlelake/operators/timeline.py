"""One dated, ordered record of all clinical events of each patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import first_coding, ref_id, ts, vstr
from bundlelake.operators.sequence import numbered

# Where each resource type keeps the time of its event.
EVENT_TIMES = {
    "Encounter": "$.period.start",
    "Condition": "$.onsetDateTime",
    "Observation": "$.effectiveDateTime",
    "DiagnosticReport": "$.effectiveDateTime",
    "MedicationAdministration": "$.effectiveDateTime",
    "Procedure": "$.performedPeriod.start",
    "MedicationRequest": "$.authoredOn",
    "Immunization": "$.occurrenceDateTime",
    "ImagingStudy": "$.started",
    "AllergyIntolerance": "$.recordedDate",
}

# Where the code of an event stands, if not in ``code``.
EVENT_CODES = {
    "Encounter": "$.type",
    "Immunization": "$.vaccineCode",
    "MedicationRequest": "$.medicationCodeableConcept",
    "MedicationAdministration": "$.medicationCodeableConcept",
}


def patient_events(staged: DataFrame) -> DataFrame:
    """The events of ``staged`` (rows with parsed ``v``) that name a patient."""
    v, kind = F.col("v"), F.col("resource_type")

    def by_type(values: dict, otherwise=None):
        return F.coalesce(*[F.when(kind == t, x) for t, x in values.items()],
                          *([] if otherwise is None else [F.when(~kind.isin(*values), otherwise)]))

    coding = by_type({t: first_coding(v, path) for t, path in EVENT_CODES.items()}, first_coding(v, "$.code"))
    encounter = F.coalesce(vstr(v, "$.encounter.reference"), vstr(v, "$.context.reference"))
    return staged.select(
        ref_id(F.coalesce(vstr(v, "$.subject.reference"), vstr(v, "$.patient.reference"))).alias("patient_id"),
        ts(by_type({t: vstr(v, path) for t, path in EVENT_TIMES.items()})).alias("event_at"),
        "resource_type", "resource_id",
        F.when(kind == "Encounter", F.col("resource_id")).otherwise(ref_id(encounter)).alias("encounter_id"),
        F.when(kind != "ImagingStudy", vstr(coding, "$.code")).alias("code"),
        F.when(kind != "ImagingStudy", vstr(coding, "$.display")).alias("display"),
        vstr(v, "$.status").alias("status")).where(F.col("patient_id").isNotNull())


def patient_timeline(events: DataFrame) -> DataFrame:
    """Number each patient's events from 1 by time, undated ones last, then by type and id."""
    return numbered(events, "patient_id", "event_at", "resource_type", "resource_id", "event_no").select(
        "patient_id", "event_no", "event_at", "resource_type", "resource_id", "encounter_id", "code",
        "display", "status")
