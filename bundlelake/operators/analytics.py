"""Utilisation and outcome reports over staged clinical resources.

Inputs are narrow projections (see ``encounter_facts``, ``claim_facts``,
``condition_codes``) so each report reads only the fields it needs.  Hot keys
are expected (one hospital serves a quarter of encounters, one patient owns a
tenth of all rows):

* group-bys use Spark's partial aggregation, so a hot group costs one row per
  map task in the shuffle;
* dimension joins (organizations, practitioner roles, value sets) broadcast the
  fixed-size directory side behind a row-count check;
* per-patient timelines go through ``bundlelake.operators.sequence``, which
  splits every patient's history into day buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bundlelake.functions.fhir import (first_coding, hours_between, ref_id, ts, utc_date, varr,
                                       vget, vstr)
from bundlelake.operators.joins import bounded_broadcast
from bundlelake.operators.sequence import next_at_or_after, previous_in_order
from bundlelake.session import saved

ENTERED_IN_ERROR = "entered-in-error"
READMIT_HOURS = 720


def not_in_error(status_col: str = "status"):
    return ~F.col(status_col).eqNullSafe(ENTERED_IN_ERROR)


def claim_facts(claims: DataFrame) -> DataFrame:
    """Narrow claim projection: id, patient, total, created."""
    v = F.col("v")
    return claims.select(
        F.col("resource_id").alias("claim_id"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        vget(v, "$.total.value", "double").alias("total_value"),
        ts(vstr(v, "$.created")).alias("created_at"))


def claim_encounter_links(claims: DataFrame) -> DataFrame:
    """Distinct (claim_id, encounter_id) over item encounter references."""
    items = claims.select(F.col("resource_id").alias("claim_id"),
                          F.explode(varr("v", "$.item")).alias("item"))
    return (items.select("claim_id", F.explode(varr("item", "$.encounter")).alias("e"))
            .select("claim_id", ref_id(vstr("e", "$.reference")).alias("encounter_id"))
            .where(F.col("encounter_id").isNotNull())
            .dropDuplicates())


def condition_codes(conditions: DataFrame) -> DataFrame:
    """(condition_id, patient_id, system, code) over every coding of ``code``."""
    return (conditions.select(
        F.col("resource_id").alias("condition_id"),
        ref_id(vstr("v", "$.subject.reference")).alias("patient_id"),
        F.explode(varr("v", "$.code.coding")).alias("c"))
        .select("condition_id", "patient_id",
                vstr("c", "$.system").alias("system"), vstr("c", "$.code").alias("code")))


# -- encounter volume --------------------------------------------------------

def encounters_by_org_class(encounters: DataFrame, organizations: DataFrame,
                            top: int = 50) -> DataFrame:
    """The ``top`` largest (organization name, encounter class) groups."""
    orgs = bounded_broadcast(organizations.select(
        "organization_id", F.col("name").alias("organization_name")))
    grouped = (encounters.select("organization_id", "encounter_class")
               .join(orgs, "organization_id", "left")
               .groupBy("organization_name", "encounter_class")
               .agg(F.count(F.lit(1)).alias("encounter_count")))
    return (grouped.orderBy(F.col("encounter_count").desc(),
                            F.col("organization_name").asc_nulls_last(),
                            F.col("encounter_class").asc_nulls_last())
            .limit(top))


def specialties(roles: DataFrame) -> DataFrame:
    """The specialty of each practitioner's first role."""
    return (roles.where(F.col("practitioner_id").isNotNull()).groupBy("practitioner_id")
            .agg(F.min_by("specialty_display", "practitioner_role_id").alias("specialty_display")))


def encounters_by_specialty(encounters: DataFrame, roles: DataFrame) -> DataFrame:
    """Encounter and practitioner counts per specialty of the first participant."""
    first_role = specialties(roles).withColumn("matched_npi", F.col("practitioner_id"))
    joined = (encounters.select(F.col("practitioner_npi").alias("practitioner_id"))
              .join(bounded_broadcast(first_role), "practitioner_id", "left"))
    return (joined.groupBy("specialty_display")
            .agg(F.count(F.lit(1)).alias("encounter_count"),
                 F.countDistinct("matched_npi").alias("practitioner_count")))


# -- readmissions and waits --------------------------------------------------

def inpatient_stays(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Inpatient encounters not entered in error and with a start time."""
    codes = bounded_broadcast(inpatient_codes.select(F.col("code").alias("encounter_class"))
                              .dropDuplicates())
    return (encounters.where(not_in_error() & F.col("start_at").isNotNull())
            .join(codes, "encounter_class", "left_semi"))


def next_admissions(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Inpatient stays with a discharge; adds ``next_time``, ``days_to_readmit`` and ``readmitted``."""
    stays = inpatient_stays(encounters, inpatient_codes)
    index = stays.where(F.col("end_at").isNotNull())
    nxt = next_at_or_after(index, stays, "patient_id", point_time="end_at",
                           point_id="encounter_id", event_time="start_at",
                           event_id="encounter_id")
    days = hours_between(F.col("next_time"), F.col("end_at")) / F.lit(24.0)
    readmitted = F.coalesce(
        F.col("next_time") <= F.col("end_at") + F.expr(f"INTERVAL {READMIT_HOURS} HOURS"),
        F.lit(False))
    return nxt.withColumn("days_to_readmit", days).withColumn("readmitted", readmitted)


def readmission_30d(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Per inpatient stay with a discharge: next inpatient admission and flag."""
    return next_admissions(encounters, inpatient_codes).select(
        "encounter_id", "patient_id", F.col("end_at").alias("discharge_at"),
        F.col("next_time").alias("next_admit_at"), "days_to_readmit", "readmitted", "organization_id")


def readmission_rate_by_org(readmissions: DataFrame) -> DataFrame:
    """Index stays, readmissions and rate per organization of the index stay."""
    return (readmissions.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("n_index"),
                 F.count(F.when(F.col("readmitted"), 1)).alias("n_readmitted"))
            .withColumn("rate", F.col("n_readmitted") / F.col("n_index")))


def wait_gaps(encounters: DataFrame) -> DataFrame:
    """Encounters that follow another of the patient, with the hours between them as ``gap``."""
    enc = encounters.where(F.col("start_at").isNotNull() & not_in_error()
                           & F.col("patient_id").isNotNull())
    with_prev = previous_in_order(enc, "patient_id", "start_at", "encounter_id", "end_at")
    gap = hours_between(F.col("start_at"), F.col("prev_value"))
    return (with_prev.where(F.col("has_prev") & F.col("prev_value").isNotNull())
            .withColumn("gap", gap).where(F.col("gap") >= 0))


def wait_time(encounters: DataFrame) -> DataFrame:
    """Mean hours from the previous encounter's end to the next start, per org."""
    return (wait_gaps(encounters).groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("avg_wait_hours")))


# -- cost and prevalence -----------------------------------------------------

def cost_per_patient(claims: DataFrame) -> DataFrame:
    """Claim count and summed total per patient (claims without patient left out)."""
    return (claims.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("total_value").alias("total_cost")))


def chronic_prevalence(codes: DataFrame, patient_ids: DataFrame,
                       chronic: DataFrame) -> DataFrame:
    """Share of staged patients with each condition of the chronic value set."""
    vs = bounded_broadcast(chronic.select("system", "code", "display"))
    having = (codes.join(vs.select("system", "code"), ["system", "code"], "inner")
              .where(F.col("patient_id").isNotNull())
              .select("code", "patient_id").dropDuplicates()
              .groupBy("code").agg(F.count(F.lit(1)).alias("n_patients")))
    # The denominator is one aggregated number, fetched as a scalar.
    n_total = patient_ids.agg(F.countDistinct("patient_id")).first()[0]
    return (vs.join(having, "code", "left").withColumn("n_total", F.lit(n_total))
            .select("code", "display",
                    F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"),
                    F.col("n_total").cast("bigint").alias("n_total"),
                    F.try_divide(F.coalesce("n_patients", F.lit(0)), F.col("n_total")).alias("prevalence")))


def provider_efficiency(encounters: DataFrame, claims: DataFrame,
                        links: DataFrame) -> DataFrame:
    """Encounters, distinct patients and linked claim cost per organization."""
    per_org = (encounters.groupBy("organization_id")
               .agg(F.count(F.lit(1)).alias("n_encounters"),
                    F.countDistinct("patient_id").alias("n_patients")))
    claim_org = (links.join(encounters.select("encounter_id", "organization_id"),
                            "encounter_id", "inner")
                 .select("claim_id", "organization_id").dropDuplicates())
    cost = (claim_org.join(claims.select("claim_id", "total_value"), "claim_id", "inner")
            .groupBy("organization_id").agg(F.sum("total_value").alias("cost")))
    joined = per_org.join(cost, per_org["organization_id"].eqNullSafe(cost["organization_id"]),
                          "left")
    total = F.coalesce(cost["cost"], F.lit(0.0))
    return joined.select(per_org["organization_id"], "n_encounters", "n_patients",
                         total.alias("total_cost"),
                         (total / F.col("n_encounters")).alias("cost_per_encounter"))


def cohort_compare(patient_ids: DataFrame, codes: DataFrame, encounters: DataFrame,
                   claims: DataFrame, inpatient_codes: DataFrame,
                   code: str = "44054006") -> DataFrame:
    """Patients with condition ``code`` against all others."""
    inpatient = bounded_broadcast(inpatient_codes.select(
        F.col("code").alias("encounter_class")).dropDuplicates()
        .withColumn("is_inpatient", F.lit(1)))
    enc = (encounters.join(inpatient, "encounter_class", "left")
           .groupBy("patient_id")
           .agg(F.count(F.lit(1)).alias("n_enc"),
                F.count("is_inpatient").alias("n_inp")))
    cost = claims.groupBy("patient_id").agg(F.sum("total_value").alias("cost"))
    cohort = (codes.where(F.col("code") == code).select("patient_id").dropDuplicates()
              .withColumn("in_cohort", F.lit(True)))
    people = (patient_ids.select("patient_id").dropDuplicates()
              .join(cohort, "patient_id", "left")
              .join(enc, "patient_id", "left").join(cost, "patient_id", "left")
              .select(F.coalesce("in_cohort", F.lit(False)).alias("in_cohort"),
                      F.coalesce("n_enc", F.lit(0)).alias("n_enc"),
                      F.coalesce("n_inp", F.lit(0)).alias("n_inp"),
                      F.coalesce("cost", F.lit(0.0)).alias("cost")))
    stats = (people.groupBy("in_cohort")
             .agg(F.count(F.lit(1)).alias("n_patients"),
                  F.avg("n_enc").alias("avg_encounters"),
                  (F.sum("n_inp") / F.when(F.sum("n_enc") > 0, F.sum("n_enc")))
                  .alias("inpatient_share"),
                  F.avg("cost").alias("avg_cost")))
    both = people.sparkSession.createDataFrame([(True,), (False,)], "in_cohort boolean")
    return (F.broadcast(both).join(stats, "in_cohort", "left")
            .select("in_cohort",
                    F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"),
                    "avg_encounters", "inpatient_share", "avg_cost"))


def fact_encounter(encounters: DataFrame, conditions: DataFrame, claims: DataFrame,
                   links: DataFrame) -> DataFrame:
    """Encounter fact: dimension keys, primary diagnosis and claimed cost."""
    v = F.col("v")
    cond = conditions.select(
        F.col("resource_id").alias("condition_id"),
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        ts(vstr(v, "$.onsetDateTime")).alias("onset"),
        vstr(first_coding(v, "$.code"), "$.code").alias("code"))
    order = F.struct(F.col("onset").isNull(), F.col("onset"), F.col("condition_id"))
    per_enc = (cond.where(F.col("encounter_id").isNotNull())
               .groupBy("encounter_id")
               .agg(F.min_by("code", order).alias("primary_diagnosis_code"),
                    F.count(F.lit(1)).alias("n_conditions")))
    cost = (links.join(claims.select("claim_id", "total_value"), "claim_id", "inner")
            .groupBy("encounter_id")
            .agg(F.sum("total_value").alias("claim_cost"),
                 F.count(F.lit(1)).alias("_n_claims")))
    return (encounters.join(per_enc, "encounter_id", "left")
            .join(cost, "encounter_id", "left")
            .select("encounter_id", "patient_id", "organization_id", "practitioner_npi",
                    "encounter_class",
                    F.col("start_at").alias("start_date_time"),
                    F.col("end_at").alias("end_date_time"),
                    "primary_diagnosis_code",
                    F.coalesce("n_conditions", F.lit(0)).cast("bigint").alias("n_conditions"),
                    "claim_cost",
                    hours_between(F.col("end_at"), F.col("start_at")).alias("length_hours")))


# -- diagnoses behind readmissions -------------------------------------------------

def readmission_diagnosis_lift(readmissions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Diagnoses recorded on index stays, readmitted stays against the rest.

    A diagnosis of a stay is any coding of a Condition whose encounter
    reference names the stay.  Per (system, code): distinct readmitted and
    other index stays carrying it, each as a share of all readmitted / other
    index stays, and ``lift`` = readmitted share / other share.  Grouping is
    partial on both levels, so a code found on a third of all stays costs one
    row per map task in each shuffle.
    """
    v = F.col("v")
    links = (conditions.select(
        ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
        F.explode(varr(v, "$.code.coding")).alias("c"))
        .select("encounter_id", vstr("c", "$.system").alias("system"),
                vstr("c", "$.code").alias("code"), vstr("c", "$.display").alias("display"))
        .where(F.col("code").isNotNull() & F.col("encounter_id").isNotNull()))
    stays = readmissions.select("encounter_id", "readmitted")
    per_stay = (links.join(stays, "encounter_id", "inner")
                .groupBy("system", "code", "encounter_id")
                .agg(F.min("display").alias("display"), F.max("readmitted").alias("readmitted")))
    per_code = (per_stay.groupBy("system", "code")
                .agg(F.min("display").alias("display"),
                     F.count(F.when(F.col("readmitted"), 1)).alias("n_readmitted_stays"),
                     F.count(F.when(~F.col("readmitted"), 1)).alias("n_other_stays")))
    # Both denominators are one aggregated row, fetched as scalars.
    totals = stays.agg(F.count(F.when(F.col("readmitted"), 1)),
                       F.count(F.when(~F.col("readmitted"), 1))).first()
    n_readmitted, n_other = int(totals[0]), int(totals[1])
    share_r = (F.col("n_readmitted_stays") / F.lit(n_readmitted)) if n_readmitted \
        else F.lit(None).cast("double")
    share_o = (F.col("n_other_stays") / F.lit(n_other)) if n_other \
        else F.lit(None).cast("double")
    return per_code.select(
        "system", "code", "display",
        F.col("n_readmitted_stays").cast("bigint").alias("n_readmitted_stays"),
        F.col("n_other_stays").cast("bigint").alias("n_other_stays"),
        share_r.alias("readmitted_share"), share_o.alias("other_share"),
        F.when(share_o > 0, share_r / share_o).alias("lift"))


# -- latest vital signs --------------------------------------------------------------

def latest_vital_signs(observations: DataFrame, vital_codes: DataFrame) -> DataFrame:
    """Latest reading of each vital sign per patient.

    An observation counts for a vital sign when any coding of its ``code``
    matches (system, code) of the value set; entered-in-error readings and
    readings without patient or effective time are left out.  Latest is the
    largest (effective time, observation id), taken with a ``max_by``
    aggregate, so a patient with a huge history is partially aggregated on
    every map task instead of sorted in one.
    """
    v = F.col("v")
    vs = bounded_broadcast(vital_codes.select("system", "code",
                                              F.col("display").alias("vital_sign")))
    readings = (observations.select(
        F.col("resource_id").alias("observation_id"),
        vstr(v, "$.status").alias("status"),
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ts(vstr(v, "$.effectiveDateTime")).alias("effective_at"),
        vget(v, "$.valueQuantity.value", "double").alias("value_numeric"),
        vstr(v, "$.valueQuantity.unit").alias("unit"),
        F.explode(varr(v, "$.code.coding")).alias("c"))
        .where(not_in_error() & F.col("patient_id").isNotNull()
               & (F.col("patient_id") != "") & F.col("effective_at").isNotNull())
        .select("observation_id", "patient_id", "effective_at", "value_numeric", "unit",
                vstr("c", "$.system").alias("system"), vstr("c", "$.code").alias("code")))
    matched = readings.join(vs, ["system", "code"], "inner").dropDuplicates(
        ["patient_id", "system", "code", "observation_id"])
    latest = (matched.groupBy("patient_id", "system", "code")
              .agg(F.max_by(F.struct("observation_id", "effective_at", "value_numeric",
                                     "unit", "vital_sign"),
                            F.struct("effective_at", "observation_id")).alias("r"),
                   F.count(F.lit(1)).alias("n_readings")))
    return latest.select("patient_id", "system", "code", F.col("r.vital_sign").alias("vital_sign"),
                         F.col("r.observation_id").alias("observation_id"),
                         F.col("r.effective_at").alias("effective_at"),
                         F.col("r.value_numeric").alias("value_numeric"),
                         F.col("r.unit").alias("unit"),
                         F.col("n_readings").cast("bigint").alias("n_readings"))


# -- length of stay ------------------------------------------------------------------

def length_of_stay_by_org(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Inpatient length of stay in hours per (organization, encounter class).

    Stays need a start and an end not before it.  Count, mean, minimum and
    maximum are all partial aggregates, so a hospital with a third of all
    stays is combined on every map task before the shuffle.
    """
    stays = inpatient_stays(encounters, inpatient_codes).where(
        F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("start_at")))
    hours = hours_between(F.col("end_at"), F.col("start_at"))
    return (stays.select("organization_id", "encounter_class", hours.alias("los_hours"))
            .groupBy("organization_id", "encounter_class")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_stays"),
                 F.avg("los_hours").alias("mean_los_hours"),
                 F.min("los_hours").alias("min_los_hours"),
                 F.max("los_hours").alias("max_los_hours")))


def monthly_utilization(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Encounters, distinct patients and inpatient encounters per organization and month.

    Months are calendar months of the encounter start (UTC), as the first day
    of the month; encounters entered in error or without a start are left
    out.  Counts are partial aggregates and the distinct-patient count is
    grouped on (organization, month, patient) first, so a hospital with a
    third of all encounters is spread over tasks by patient.
    """
    codes = bounded_broadcast(inpatient_codes.select(F.col("code").alias("encounter_class"),
                                                     F.lit(True).alias("inpatient"))
                              .dropDuplicates(["encounter_class"]))
    enc = (encounters.where(not_in_error() & F.col("start_at").isNotNull())
           .join(codes, "encounter_class", "left")
           .select("organization_id", "patient_id",
                   F.trunc("start_at", "month").alias("month"),
                   F.coalesce("inpatient", F.lit(False)).alias("inpatient")))
    return (enc.groupBy("organization_id", "month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_encounters"),
                 F.countDistinct("patient_id").cast("bigint").alias("n_patients"),
                 F.count(F.when(F.col("inpatient"), 1)).cast("bigint").alias("n_inpatient")))


# -- dashboard and note words ---------------------------------------------------------

DASHBOARD = ["year", "organization_id", "encounter_class", "specialty"]


def utilization_dashboard(encounters: DataFrame, roles: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Encounters, patients, waits and readmissions for every subset of the dashboard's dimensions.

    Encounters are summed by patient within the finest groups before they are
    repeated for the 16 subsets; patients are then counted from one row each.
    """
    practitioner = specialties(roles).select(F.col("practitioner_id").alias("practitioner_npi"),
                                             F.col("specialty_display").alias("specialty"))
    enc = (encounters.where(not_in_error()).withColumn("year", F.year(utc_date("start_at")))
           .join(bounded_broadcast(practitioner), "practitioner_npi", "left"))
    keys = [*DASHBOARD, "patient_id"]
    measures = (enc.select(*keys, F.lit(1).alias("encounter"))
                .unionByName(wait_gaps(enc).select(*keys, "gap"), allowMissingColumns=True)
                .unionByName(next_admissions(enc, inpatient_codes)
                             .select(*keys, F.lit(1).alias("stay"), F.col("readmitted").cast("int").alias("again")),
                             allowMissingColumns=True))
    fine = measures.groupBy(*keys).agg(
        F.count("encounter").alias("n_encounters"), F.sum("gap").alias("hours"), F.count("gap").alias("n_gaps"),
        F.count("stay").alias("n_stays"), F.coalesce(F.sum("again"), F.lit(0)).alias("n_readmitted"))
    levels = [[d for i, d in enumerate(DASHBOARD) if mask >> i & 1] for mask in range(1 << len(DASHBOARD))]
    types = dict(fine.dtypes)
    groups = F.explode(F.array(*[F.struct(
        F.lit(",".join(level)).alias("level"),
        *[(F.col(d) if d in level else F.lit(None).cast(types[d])).alias(d) for d in DASHBOARD]) for level in levels]))
    counts = ["n_encounters", "hours", "n_gaps", "n_stays", "n_readmitted"]
    group = [F.col(f"g.{c}").alias(c) for c in ("level", *DASHBOARD)]
    return (fine.select("patient_id", *counts, groups.alias("g")).select(*group, "patient_id", *counts)
            .groupBy("level", *DASHBOARD, "patient_id").agg(*[F.sum(c).alias(c) for c in counts])
            .groupBy("level", *DASHBOARD)
            .agg(F.count("patient_id").alias("n_patients"), *[F.sum(c).alias(c) for c in counts])
            .select("level", *DASHBOARD, "n_encounters", "n_patients",
                    F.try_divide("hours", "n_gaps").alias("avg_wait_hours"), "n_stays", "n_readmitted",
                    F.try_divide("n_readmitted", "n_stays").alias("readmission_rate")))


def stay_words(readmissions: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct (``encounter_id``, ``readmitted``, ``word``) over the notes of each stay."""
    notes = (documents.where(F.col("note_text").isNotNull())
             .select("note_text", F.explode("encounter_refs").alias("ref"))
             .select(ref_id("ref").alias("encounter_id"),
                     F.explode(F.array_distinct(F.transform(
                         F.regexp_extract_all("note_text", F.lit(r"(\p{L}+)"), 1), F.lower))).alias("word"))
             .dropDuplicates())
    return notes.join(readmissions.select("encounter_id", "readmitted"), "encounter_id")


def words_before_readmission(words: DataFrame) -> DataFrame:
    """How much more common each word is in stays followed by a readmission.

    ``words`` holds the rows of ``stay_words``; it is read twice.
    """
    again = F.count(F.when(F.col("readmitted"), 1))
    other = F.count(F.when(~F.col("readmitted"), 1))
    totals = (words.select("encounter_id", "readmitted").dropDuplicates()
              .agg(again.alias("again"), other.alias("other")).first())
    return (words.groupBy("word").agg(again.alias("n_readmitted"), other.alias("n_other"))
            .withColumn("share_readmitted", F.try_divide("n_readmitted", F.lit(totals.again)))
            .withColumn("share_other", F.try_divide("n_other", F.lit(totals.other)))
            .withColumn("lift", F.try_divide("share_readmitted", "share_other")))


# -- occupancy and conditions that go together ---------------------------------

def inpatient_census(encounters: DataFrame, inpatient_codes: DataFrame) -> DataFrame:
    """Inpatients present at the end of each day, admissions and discharges, per organization.

    A stay without an end lasts until the last day on which any stay starts or
    ends. Movements are counted by day first, so a large hospital brings one row
    a day to the running sum. Days on which nothing moves are filled in while
    someone is present.
    """
    stays = (inpatient_stays(encounters, inpatient_codes)
             .where(F.col("end_at").isNull() | (F.col("end_at") >= F.col("start_at"))))
    moves = stays.select("organization_id", F.explode(F.array(
        F.struct(utc_date("start_at").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged")),
        F.struct(utc_date("end_at").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged"))))
        .alias("m")).select("organization_id", "m.*").where(F.col("day").isNotNull())
    days = moves.groupBy("organization_id", "day").agg(F.sum("admitted").alias("admitted"),
                                                       F.sum("discharged").alias("discharged"))
    last_day = days.agg(F.max("day")).first()[0]
    order = Window.partitionBy("organization_id").orderBy("day")
    present = (days.withColumn("n_present", F.sum(F.col("admitted") - F.col("discharged")).over(order))
               .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(order), 1),
                                               F.lit(last_day).cast("date")))
               .withColumn("on", F.explode(F.when(F.col("n_present") > 0, F.sequence("day", "until"))
                                           .otherwise(F.array("day")))))
    moved = F.col("on") == F.col("day")
    return present.select("organization_id", F.col("on").alias("day"), "n_present",
                          F.when(moved, F.col("admitted")).otherwise(0).alias("n_admitted"),
                          F.when(moved, F.col("discharged")).otherwise(0).alias("n_discharged"))


def condition_pairs(conditions: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Pairs of condition codes that patients have together, and which usually comes first.

    ``lift`` compares the patients with both to what chance would give. A
    patient's conditions are reduced to one row per code before they are
    paired, so repeats cost nothing.
    """
    v = F.col("v")
    people = patient_ids.select("patient_id").distinct()
    first = (conditions.select(
        ref_id(vstr(v, "$.subject.reference")).alias("patient_id"),
        ts(F.coalesce(vstr(v, "$.onsetDateTime"), vstr(v, "$.recordedDate"))).alias("at"),
        F.explode(varr(v, "$.code.coding")).alias("c"))
        .select("patient_id", "at", vstr("c", "$.code").alias("code")).where(F.col("code") != "")
        .groupBy("patient_id", "code").agg(F.min("at").alias("at"))
        .join(people, "patient_id", "left_semi"))
    first = saved(first, "condition-codes")

    def having(side):
        return first.groupBy(F.col("code").alias(f"code_{side}")).agg(F.count(F.lit(1)).alias(f"n_{side}"))

    a = first.select("patient_id", F.col("code").alias("code_a"), F.col("at").alias("at_a"))
    b = first.select("patient_id", F.col("code").alias("code_b"), F.col("at").alias("at_b"))
    both = (a.join(b, "patient_id").where(F.col("code_a") < F.col("code_b")).groupBy("code_a", "code_b")
            .agg(F.count(F.lit(1)).alias("n_both"), F.count_if(F.col("at_a") < F.col("at_b")).alias("n_a_first"),
                 F.count_if(F.col("at_b") < F.col("at_a")).alias("n_b_first")))
    n_people = people.count()
    lift = F.col("n_both") * F.lit(float(n_people)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return (both.join(having("a"), "code_a").join(having("b"), "code_b")
            .select("code_a", "code_b", "n_a", "n_b", "n_both", lift.alias("lift"), "n_a_first", "n_b_first"))
