"""Tidy and curated tables for clinical resource types.

Each function takes the staged rows of one resource type with the parsed
resource in ``v`` (see ``Tables.staged_of``) and is a single projection or a
projection plus one ``posexplode``: no shuffle, one pass over the partition
of that type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import (CODING_TYPE, codings, first_coding, nonempty, ref_id,
                                       ref_list, ts, utc_date, varr, vget, vstr, vvar)

V = "v"


def _v():
    return F.col(V)


def _code_parts(cc, *parts):
    coding = first_coding(_v(), cc)
    return [vstr(coding, f"$.{p}") for p in parts]


# -- conditions ------------------------------------------------------------------

def flat_conditions(conditions: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.code", "code", "display")
    return conditions.select(
        F.col("resource_id").alias("condition_id"),
        vstr(v, "$.subject.reference").alias("patient_ref"),
        vstr(v, "$.encounter.reference").alias("encounter_ref"),
        code.alias("code"), display.alias("description"),
        vstr(first_coding(v, "$.category"), "$.code").alias("category"),
        ts(vstr(v, "$.onsetDateTime")).alias("onset_date"),
        vstr(v, "$.clinicalStatus.coding[0].code").alias("clinical_status"),
        F.col("resource"))


def curated_conditions(conditions: DataFrame) -> DataFrame:
    v = _v()
    code, system, display = _code_parts("$.code", "code", "system", "display")
    category_codings = F.flatten(F.transform(
        varr(v, "$.category"), lambda c: F.coalesce(codings(c, "$"), F.array().cast(CODING_TYPE))))
    return conditions.select(
        F.col("resource_id").alias("condition_id"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        code.alias("code"), system.alias("system"), display.alias("display"),
        codings(v, "$.code").alias("codings"),
        category_codings.alias("category_codings"),
        vstr(v, "$.clinicalStatus.coding[0].code").alias("clinical_status"),
        vstr(v, "$.verificationStatus.coding[0].code").alias("verification_status"),
        ts(vstr(v, "$.onsetDateTime")).alias("onset_at"),
        ts(vstr(v, "$.abatementDateTime")).alias("abatement_at"),
        ts(vstr(v, "$.recordedDate")).alias("recorded_date"),
        utc_date(F.col("load_timestamp")).alias("load_date"))


# -- observations ----------------------------------------------------------------

def flat_observations(observations: DataFrame) -> DataFrame:
    v = _v()
    code, system, display = _code_parts("$.code", "code", "system", "display")
    return observations.select(
        F.col("resource_id").alias("observation_id"),
        code.alias("code"), system.alias("system"), display.alias("description"),
        vstr(v, "$.subject.reference").alias("patient_ref"),
        vstr(v, "$.encounter.reference").alias("encounter_ref"))


OBSERVATION_REQUIRED = ["observation_id", "patient_id"]


def curated_observations_all(observations: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.code", "code", "display")
    value_codings = codings(v, "$.valueCodeableConcept")
    return observations.select(
        F.col("resource_id").alias("observation_id"),
        vstr(v, "$.status").alias("status"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        code.alias("code"), display.alias("display"),
        vstr(first_coding(v, "$.category"), "$.code").alias("category"),
        ts(vstr(v, "$.effectiveDateTime")).alias("effective_at"),
        vget(v, "$.valueQuantity.value", "double").alias("value_numeric"),
        vstr(v, "$.valueQuantity.unit").alias("unit"),
        F.coalesce(vstr(v, "$.valueString"), vstr(v, "$.valueCodeableConcept.text"),
                   vstr(v, "$.valueCodeableConcept.coding[0].display")).alias("value_text"),
        nonempty(value_codings).alias("value_codings"),
        utc_date(F.col("load_timestamp")).alias("load_date"))


# -- diagnostic reports ------------------------------------------------------------

RESULT_TYPE = "array<struct<reference:string,display:string>>"


def diagnostic_reports(reports: DataFrame) -> DataFrame:
    v = _v()
    code, system, display = _code_parts("$.code", "code", "system", "display")
    return reports.select(
        F.col("resource_id").alias("diagnostic_id"),
        code.alias("code"), system.alias("system"), display.alias("description"),
        vstr(first_coding(v, "$.category"), "$.code").alias("category"),
        vstr(v, "$.subject.reference").alias("patient_ref"),
        vstr(v, "$.encounter.reference").alias("encounter_ref"),
        ts(vstr(v, "$.effectiveDateTime")).alias("effective_at"),
        ts(vstr(v, "$.issued")).alias("issued"),
        nonempty(vget(v, "$.result", RESULT_TYPE)).alias("results"))


def report_results(reports: DataFrame) -> DataFrame:
    """Every listed result of every report; ``reference`` may be missing."""
    return (reports.select(F.col("resource_id").alias("diagnostic_report_id"),
                           F.posexplode(varr(V, "$.result")).alias("result_pos", "r"))
            .select("diagnostic_report_id", "result_pos", vstr("r", "$.reference").alias("reference"))
            .withColumn("observation_id", ref_id("reference")))


def report_observation_bridge(reports: DataFrame) -> DataFrame:
    """Report to observation rows for the results that carry a reference."""
    return (report_results(reports).where(F.col("reference") != "")
            .drop("reference"))


def curated_diagnostic_reports(reports: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.code", "code", "display")
    issued = ts(vstr(v, "$.issued"))
    return reports.select(
        F.col("resource_id").alias("diagnostic_report_id"),
        vstr(v, "$.status").alias("status"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        code.alias("code"), display.alias("display"),
        vstr(first_coding(v, "$.category"), "$.code").alias("category_code"),
        ts(vstr(v, "$.effectiveDateTime")).alias("effective_at"),
        issued.alias("issued"),
        utc_date(issued).alias("issued_date"),
        F.coalesce(F.size(varr(v, "$.result")), F.lit(0)).cast("int").alias("n_results"))


# -- document references ----------------------------------------------------------

def note_text(v):
    """UTF-8 text of base64 ``content[0].attachment.data``; NULL if undecodable."""
    raw = F.try_to_binary(vstr(v, "$.content[0].attachment.data"), F.lit("base64"))
    return F.try_validate_utf8(raw.cast("string"))


def document_references(docs: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.type", "code", "display")
    return docs.select(
        F.col("resource_id").alias("document_id"),
        vstr(v, "$.status").alias("status"),
        code.alias("type_code"), display.alias("type_display"),
        vstr(v, "$.subject.reference").alias("patient_ref"),
        nonempty(ref_list(v, "$.context.encounter")).alias("encounter_refs"),
        ts(vstr(v, "$.date")).alias("date_time"),
        nonempty(ref_list(v, "$.author")).alias("author_refs"),
        vstr(v, "$.custodian.reference").alias("custodian_ref"),
        ts(vstr(v, "$.context.period.start")).alias("start_date_time"),
        ts(vstr(v, "$.context.period.end")).alias("end_date_time"),
        note_text(v).alias("note_text"))


# -- immunizations and devices ------------------------------------------------------

def immunizations(rows: DataFrame) -> DataFrame:
    v = _v()
    return rows.select(
        F.col("resource_id").alias("immunization_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.patient.reference").alias("patient_ref"),
        vstr(v, "$.encounter.reference").alias("encounter_ref"),
        ts(vstr(v, "$.occurrenceDateTime")).alias("occurrence_date_time"),
        vget(v, "$.primarySource", "boolean").alias("primary_source"),
        vstr(v, "$.location.reference").alias("location_ref"),
        vstr(v, "$.location.display").alias("location_display"),
        F.transform(varr(v, "$.vaccineCode.coding"), lambda c: vstr(c, "$.code"))
        .alias("vaccine_codes"),
        F.transform(varr(v, "$.performer"), lambda p: vstr(p, "$.actor.reference"))
        .alias("performer_refs"))


DEVICE_NAME_TYPE = "array<struct<name:string,type:string>>"


def devices(rows: DataFrame) -> DataFrame:
    v = _v()
    return rows.select(
        F.col("resource_id").alias("device_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.distinctIdentifier").alias("distinct_identifier"),
        vstr(v, "$.lotNumber").alias("lot_number"),
        vstr(v, "$.serialNumber").alias("serial_number"),
        ts(vstr(v, "$.manufactureDate")).alias("manufacture_date"),
        ts(vstr(v, "$.expirationDate")).alias("expiration_date"),
        vstr(v, "$.patient.reference").alias("patient_ref"),
        vget(v, "$.deviceName", DEVICE_NAME_TYPE).alias("device_names"),
        vget(vvar(v, "$.type[0]"), "$.coding", CODING_TYPE).alias("_list_codings"),
        codings(v, "$.type").alias("_obj_codings"),
    ).withColumn("codings", F.coalesce("_list_codings", "_obj_codings")) \
        .drop("_list_codings", "_obj_codings")


def curated_devices(rows: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.type", "code", "display")
    return rows.select(
        F.col("resource_id").alias("device_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.lotNumber").alias("lot_number"),
        vstr(v, "$.serialNumber").alias("serial_number"),
        ts(vstr(v, "$.manufactureDate")).alias("manufacture_date"),
        ts(vstr(v, "$.expirationDate")).alias("expiration_date"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        code.alias("code"), display.alias("display"),
        vstr(v, "$.deviceName[0].name").alias("device_name"),
        utc_date(F.col("load_timestamp")).alias("load_date"))


# -- medications, supply, procedures ----------------------------------------------

def _ref_of_type(ref, type_name: str):
    """Reduced id of a reference when it names a resource of ``type_name``."""
    return F.when(ref.startswith(f"{type_name}/") | ref.startswith(f"{type_name}?"),
                  ref_id(ref))


def medication_requests(rows: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.medicationCodeableConcept", "code", "display")
    requester = vstr(v, "$.requester.reference")
    return rows.select(
        F.col("resource_id").alias("medrequest_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.intent").alias("intent"),
        code.alias("medication_code"), display.alias("medication_display"),
        ref_id(vstr(v, "$.medicationReference.reference")).alias("medication_id"),
        ref_id(vstr(v, "$.subject.reference")).alias("subject_patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        _ref_of_type(requester, "Practitioner").alias("requester_practitioner_id"),
        _ref_of_type(requester, "Organization").alias("requester_org_id"),
        ts(vstr(v, "$.authoredOn")).alias("authored_on"),
        vstr(v, "$.dosageInstruction[0].text").alias("dosage_text"),
        vget(v, "$.dispenseRequest.quantity.value", "double").alias("dispense_quantity"))


def medication_administrations(rows: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.medicationCodeableConcept", "code", "display")
    return rows.select(
        F.col("resource_id").alias("medadmin_id"),
        vstr(v, "$.status").alias("status"),
        code.alias("medication_code"), display.alias("medication_display"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.context.reference")).alias("encounter_id"),
        F.coalesce(ts(vstr(v, "$.effectiveDateTime")),
                   ts(vstr(v, "$.effectivePeriod.start"))).alias("effective_at"),
        utc_date(F.col("load_timestamp")).alias("load_date"))


def medications(rows: DataFrame) -> DataFrame:
    v = _v()
    code, system, display = _code_parts("$.code", "code", "system", "display")
    return rows.select(
        F.col("resource_id").alias("medication_id"),
        code.alias("code"), system.alias("system"), display.alias("display"),
        vstr(v, "$.status").alias("status"),
        utc_date(F.col("load_timestamp")).alias("load_date"))


def supply_deliveries(rows: DataFrame) -> DataFrame:
    v = _v()
    item_code, item_display = _code_parts("$.suppliedItem.itemCodeableConcept",
                                          "code", "display")
    return rows.select(
        F.col("resource_id").alias("supplydelivery_id"),
        vstr(v, "$.status").alias("status"),
        vstr(first_coding(v, "$.type"), "$.code").alias("type_code"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.supplier.reference")).alias("supplier_org_id"),
        ref_id(vstr(v, "$.destination.reference")).alias("destination_org_id"),
        ts(vstr(v, "$.occurrenceDateTime")).alias("occurrence"),
        item_code.alias("item_code"), item_display.alias("item_display"),
        vget(v, "$.suppliedItem.quantity.value", "double").alias("item_quantity"))


def procedures(rows: DataFrame) -> DataFrame:
    v = _v()
    code, display = _code_parts("$.code", "code", "display")
    performed = ts(vstr(v, "$.performedDateTime"))
    return rows.select(
        F.col("resource_id").alias("procedure_id"),
        vstr(v, "$.status").alias("status"),
        vstr(first_coding(v, "$.category"), "$.code").alias("category_code"),
        code.alias("code"), display.alias("display"),
        ref_id(vstr(v, "$.subject.reference")).alias("subject_patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        vstr(v, "$.performer[0].actor.reference").alias("performer_ref"),
        vstr(first_coding(v, "$.reasonCode"), "$.code").alias("reason_code"),
        vstr(v, "$.reasonReference[0].reference").alias("reason_reference"),
        F.coalesce(ts(vstr(v, "$.performedPeriod.start")), performed).alias("performed_start"),
        F.coalesce(ts(vstr(v, "$.performedPeriod.end")), performed).alias("performed_end"))


# -- care teams ----------------------------------------------------------------------

def care_teams(rows: DataFrame) -> DataFrame:
    v = _v()
    return rows.select(
        F.col("resource_id").alias("care_team_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.name").alias("name"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        ts(vstr(v, "$.period.start")).alias("period_start"),
        ts(vstr(v, "$.period.end")).alias("period_end"),
        ref_id(vstr(v, "$.managingOrganization[0].reference")).alias("managing_org_id"))


# -- allergies, imaging studies, provenance ---------------------------------------------

def allergies(rows: DataFrame) -> DataFrame:
    """One tidy row per staged AllergyIntolerance."""
    v = _v()
    code, display = _code_parts("$.code", "code", "display")
    return rows.select(
        F.col("resource_id").alias("allergy_id"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        vstr(v, "$.type").alias("type"),
        vstr(v, "$.criticality").alias("criticality"),
        nonempty(vget(v, "$.category", "array<string>")).alias("categories"),
        code.alias("code"), display.alias("display"),
        vstr(first_coding(v, "$.clinicalStatus"), "$.code").alias("clinical_status"),
        vstr(first_coding(v, "$.verificationStatus"), "$.code").alias("verification_status"),
        ts(vstr(v, "$.recordedDate")).alias("recorded_at"))


def imaging_studies(rows: DataFrame) -> DataFrame:
    """One tidy row per staged ImagingStudy with the modality of each series."""
    v = _v()
    return rows.select(
        F.col("resource_id").alias("study_id"),
        vstr(v, "$.status").alias("status"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        ts(vstr(v, "$.started")).alias("started"),
        vget(v, "$.numberOfSeries", "int").alias("n_series"),
        vget(v, "$.numberOfInstances", "int").alias("n_instances"),
        nonempty(F.transform(varr(v, "$.series"), lambda s: vstr(s, "$.modality.code")))
        .alias("modality_codes"))


def provenances(rows: DataFrame) -> DataFrame:
    """One tidy row per staged Provenance: what was recorded, when and by whom."""
    v = _v()
    return rows.select(
        F.col("resource_id").alias("provenance_id"),
        nonempty(ref_list(v, "$.target")).alias("target_refs"),
        ts(vstr(v, "$.recorded")).alias("recorded"),
        nonempty(F.transform(varr(v, "$.agent"), lambda a: vstr(a, "$.who.reference")))
        .alias("agent_refs"))
