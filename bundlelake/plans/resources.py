"""Tidy and curated resource tables, each a function of (spark, tables folder).

Curated tables with required columns return the rows that pass the check and
write both sides (loaded and set aside) to a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundlelake.operators import careplans as CP
from bundlelake.operators import claims as CL
from bundlelake.operators import clinical as C
from bundlelake.operators import eobs as E
from bundlelake.operators import patients as PT
from bundlelake.operators.encounters import ENCOUNTER_REQUIRED, curated_encounter_all
from bundlelake.operators.encounters import flat_encounters as _flat_encounters
from bundlelake.sinks.writers import stored, stored_complete
from bundlelake.sources.tables import Tables


def _of(spark: SparkSession, folder: str, resource_type: str) -> DataFrame:
    return Tables(spark, folder).staged_of(resource_type)


# -- patients ---------------------------------------------------------------------

def flat_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Write the patients table: one tidy row per staged Patient."""
    return stored(PT.flat_patients(_of(spark, folder, "Patient")), "patients")


def patient_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with race, ethnicity and birth place as JSON objects."""
    return PT.patient_json_columns(_of(spark, folder, "Patient"))


def patient_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every address of every staged patient."""
    return PT.patient_addresses(_of(spark, folder, "Patient"))


def patient_telecoms(spark: SparkSession, folder: str) -> DataFrame:
    """Every telecom contact of every staged patient."""
    return PT.patient_telecoms(_of(spark, folder, "Patient"))


def patient_extension_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and extension url, the map of nested values."""
    return PT.patient_extension_map(_of(spark, folder, "Patient"))


def patient_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Basic patient facts straight from the landed files."""
    return PT.patient_single_file(Tables(spark, folder).bundle_files())


def curated_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse patient table."""
    return PT.curated_patients(_of(spark, folder, "Patient"))[0]


def clean_nested_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with typed nested columns, empty objects and lists as NULL."""
    return PT.clean_nested_patients(_of(spark, folder, "Patient"))


# -- encounters, conditions, observations -----------------------------------------

def flat_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Write the encounters table: one tidy row per staged Encounter."""
    return stored(_flat_encounters(_of(spark, folder, "Encounter")), "encounters")


def curated_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse encounters by start date; those without encounter or patient id are set aside."""
    return stored_complete(curated_encounter_all(_of(spark, folder, "Encounter")), ENCOUNTER_REQUIRED, "encounter", "start_date")


def flat_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """One tidy row per staged Condition."""
    return C.flat_conditions(_of(spark, folder, "Condition"))


def curated_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse conditions with all codings by load date."""
    return stored(C.curated_conditions(_of(spark, folder, "Condition")), "conditions", "load_date")


def flat_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One tidy row per staged Observation."""
    return C.flat_observations(_of(spark, folder, "Observation"))


def curated_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse observations by load date; those without observation or patient id are set aside."""
    rows = C.curated_observations_all(_of(spark, folder, "Observation"))
    return stored_complete(rows, C.OBSERVATION_REQUIRED, "observations", "load_date")


def diagnostic_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One tidy row per staged DiagnosticReport."""
    return C.diagnostic_reports(_of(spark, folder, "DiagnosticReport"))


def report_observation_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Report to observation bridge rows."""
    return C.report_observation_bridge(_of(spark, folder, "DiagnosticReport"))


def curated_diagnostic_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse diagnostic reports."""
    return C.curated_diagnostic_reports(_of(spark, folder, "DiagnosticReport"))


def document_references(spark: SparkSession, folder: str) -> DataFrame:
    """One tidy row per staged DocumentReference with its decoded note."""
    return C.document_references(_of(spark, folder, "DocumentReference"))


def immunizations(spark: SparkSession, folder: str) -> DataFrame:
    return C.immunizations(_of(spark, folder, "Immunization"))


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return C.devices(_of(spark, folder, "Device"))


def curated_devices(spark: SparkSession, folder: str) -> DataFrame:
    return C.curated_devices(_of(spark, folder, "Device"))


def medication_requests(spark: SparkSession, folder: str) -> DataFrame:
    return C.medication_requests(_of(spark, folder, "MedicationRequest"))


def medication_administrations(spark: SparkSession, folder: str) -> DataFrame:
    return C.medication_administrations(_of(spark, folder, "MedicationAdministration"))


def medications(spark: SparkSession, folder: str) -> DataFrame:
    return C.medications(_of(spark, folder, "Medication"))


def supply_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return C.supply_deliveries(_of(spark, folder, "SupplyDelivery"))


def procedures(spark: SparkSession, folder: str) -> DataFrame:
    return C.procedures(_of(spark, folder, "Procedure"))


def care_teams(spark: SparkSession, folder: str) -> DataFrame:
    return C.care_teams(_of(spark, folder, "CareTeam"))


def allergies(spark: SparkSession, folder: str) -> DataFrame:
    return C.allergies(_of(spark, folder, "AllergyIntolerance"))


def imaging_studies(spark: SparkSession, folder: str) -> DataFrame:
    return C.imaging_studies(_of(spark, folder, "ImagingStudy"))


def provenances(spark: SparkSession, folder: str) -> DataFrame:
    return C.provenances(_of(spark, folder, "Provenance"))


# -- care plans ---------------------------------------------------------------------

def care_plans(spark: SparkSession, folder: str) -> DataFrame:
    return CP.care_plans(_of(spark, folder, "CarePlan"))


def careplan_careteam(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return CP.careplan_careteam(t.staged_of("CarePlan"), t.staged_of("CareTeam"))


def careplan_conditions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return CP.careplan_conditions(t.staged_of("CarePlan"), t.staged_of("Condition"))


def care_team_participants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return CP.care_team_participants(t.staged_of("CareTeam"), t.staged_of("Claim"))


# -- claims ---------------------------------------------------------------------------

def flat_claims(spark: SparkSession, folder: str) -> DataFrame:
    return CL.flat_claims(_of(spark, folder, "Claim"))


def claim_items(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claim_items(_of(spark, folder, "Claim"))


def claim_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claim_diagnoses(_of(spark, folder, "Claim"))


def claim_insurance(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claim_insurance(_of(spark, folder, "Claim"))


def claim_supporting_info(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claim_supporting_info(_of(spark, folder, "Claim"))


def dedupe_supporting_info(spark: SparkSession, folder: str) -> DataFrame:
    return CL.dedupe_supporting_info(CL.claim_supporting_info(_of(spark, folder, "Claim")))


def claim_info_by_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claim_info_by_sequence(_of(spark, folder, "Claim"))


def claims_with_items(spark: SparkSession, folder: str) -> DataFrame:
    return CL.claims_with_items(_of(spark, folder, "Claim"))


def curated_claims(spark: SparkSession, folder: str) -> DataFrame:
    return CL.curated_claims(_of(spark, folder, "Claim"))


# -- explanations of benefit and coverage --------------------------------------------

def curated_eobs(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Write the warehouse explanations of benefit; those without id or patient are set aside."""
    return stored_complete(E.curated_eobs_all(_of(spark, folder, "ExplanationOfBenefit"), load_ts), E.EOB_REQUIRED, "eobs")


def flat_eobs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the explanation-of-benefit table: one tidy row per staged resource."""
    return stored(E.flat_eobs(_of(spark, folder, "ExplanationOfBenefit")), "explanations_of_benefit")


def eob_items(spark: SparkSession, folder: str) -> DataFrame:
    return E.eob_items(_of(spark, folder, "ExplanationOfBenefit"))


def eob_contained(spark: SparkSession, folder: str) -> DataFrame:
    return E.eob_contained(_of(spark, folder, "ExplanationOfBenefit"))


def coverage_all(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.coverage_all(t.bundle_files(), t.staged())
