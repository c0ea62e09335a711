"""Utilisation and outcome reports, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.operators import analytics as A
from bundlelake.operators import costs, profile, timeline
from bundlelake.operators.clinical import document_references
from bundlelake.operators.directory import load_organizations, practitioner_roles
from bundlelake.operators.encounters import encounter_facts
from bundlelake.sinks.writers import stored
from bundlelake.sources.tables import Tables


def _encounters(t: Tables) -> DataFrame:
    return encounter_facts(t.staged_of("Encounter"))


def encounters_by_org_class(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 (organization name, encounter class) groups by encounter count."""
    t = Tables(spark, folder)
    return A.encounters_by_org_class(_encounters(t), load_organizations(t.directory_files()))


def encounters_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter counts per specialty of the encounter's first practitioner."""
    t = Tables(spark, folder)
    roles, _ = practitioner_roles(t.directory_files())
    return A.encounters_by_specialty(_encounters(t), roles)


def readmission_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Per inpatient stay, the next inpatient admission and the 30-day flag."""
    t = Tables(spark, folder)
    return A.readmission_30d(_encounters(t), t.value_set("inpatient_classes")) \
        .drop("organization_id")


def readmission_rate_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-day readmission rate per organization of the index stay."""
    t = Tables(spark, folder)
    return A.readmission_rate_by_org(
        A.readmission_30d(_encounters(t), t.value_set("inpatient_classes")))


def wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap between consecutive encounters of a patient, per organization."""
    return A.wait_time(_encounters(Tables(spark, folder)))


def cost_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Claim count and total claimed amount per patient."""
    return A.cost_per_patient(A.claim_facts(Tables(spark, folder).staged_of("Claim")))


def _patient_ids(t: Tables) -> DataFrame:
    return t.staged().where(F.col("resource_type") == "Patient") \
        .select(F.col("resource_id").alias("patient_id"))


def chronic_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients with each chronic condition of the value set."""
    t = Tables(spark, folder)
    return A.chronic_prevalence(A.condition_codes(t.staged_of("Condition")), _patient_ids(t),
                                t.value_set("chronic_conditions"))


def provider_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients and claimed cost per organization."""
    t = Tables(spark, folder)
    claims = t.staged_of("Claim")
    return A.provider_efficiency(_encounters(t), A.claim_facts(claims),
                                 A.claim_encounter_links(claims))


def cohort_compare(spark: SparkSession, folder: str, code: str = "44054006") -> DataFrame:
    """Patients with condition ``code`` compared with all other patients."""
    t = Tables(spark, folder)
    return A.cohort_compare(_patient_ids(t), A.condition_codes(t.staged_of("Condition")),
                            _encounters(t), A.claim_facts(t.staged_of("Claim")),
                            t.value_set("inpatient_classes"), code)


def fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Star-schema encounter fact with diagnosis and claimed cost."""
    t = Tables(spark, folder)
    claims = t.staged_of("Claim")
    return A.fact_encounter(_encounters(t), t.staged_of("Condition"), A.claim_facts(claims),
                            A.claim_encounter_links(claims))


def readmission_diagnosis_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnoses on index stays: how much more often readmitted stays carry them."""
    t = Tables(spark, folder)
    readmissions = A.readmission_30d(_encounters(t), t.value_set("inpatient_classes"))
    return A.readmission_diagnosis_lift(readmissions, t.staged_of("Condition"))


def latest_vital_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of each vital sign of the value set, per patient."""
    t = Tables(spark, folder)
    return A.latest_vital_signs(t.staged_of("Observation"), t.value_set("vital_signs"))


def length_of_stay_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient stays and their length in hours per organization and class."""
    t = Tables(spark, folder)
    return A.length_of_stay_by_org(_encounters(t), t.value_set("inpatient_classes"))


def monthly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients and inpatient encounters per organization and month."""
    t = Tables(spark, folder)
    return A.monthly_utilization(_encounters(t), t.value_set("inpatient_classes"))


def utilization_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Utilisation figures by year, organization, class and specialty, for all drill-downs."""
    t = Tables(spark, folder)
    return A.utilization_dashboard(_encounters(t), practitioner_roles(t.directory_files())[0],
                                   t.value_set("inpatient_classes"))


def words_before_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Words of clinical notes that are more common in stays followed by a readmission."""
    t = Tables(spark, folder)
    readmissions = A.readmission_30d(_encounters(t), t.value_set("inpatient_classes"))
    words = A.stay_words(readmissions, document_references(t.staged_of("DocumentReference")))
    return A.words_before_readmission(stored(words, "stay_words"))


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """All clinical events of each patient in order."""
    return timeline.patient_timeline(
        timeline.patient_events(Tables(spark, folder).staged_of(*timeline.EVENT_TIMES)))


def claim_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, submitted, covered and paid amounts of each claim."""
    t = Tables(spark, folder)
    return costs.claim_settlement(t.staged_of("Claim"), t.staged_of("ExplanationOfBenefit"))


def cost_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed cost by gender, age, race, ethnicity, marital status and state."""
    t = Tables(spark, folder)
    return costs.cost_by_demographics(t.staged_of("Claim"), t.staged_of("Patient"))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that each staged resource type holds, how often and in which shape."""
    return profile.field_profile(Tables(spark, folder).staged())


def patient_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Account statement of each patient: charges and payments in order, with the balance owed."""
    t = Tables(spark, folder)
    return costs.patient_ledger(t.staged_of("Claim"), t.staged_of("ExplanationOfBenefit"))


def inpatient_census(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatients present at the end of each day per organization, with the day's movements."""
    t = Tables(spark, folder)
    return A.inpatient_census(_encounters(t), t.value_set("inpatient_classes"))


def condition_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions that patients have together, compared with chance, and which comes first."""
    t = Tables(spark, folder)
    return A.condition_pairs(t.staged_of("Condition"), _patient_ids(t))
