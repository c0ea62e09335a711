"""Care plans and the care teams and conditions they reference.

Resolving a reference is an equi-join on the referenced resource's id, with
the reference's position kept so order survives the join.  Care teams and
conditions are matched only against staged rows of that type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import (as_list, first_coding, nonempty, ref_id, ref_list, ts,
                                       utc_date, varr, vstr)


def care_plans(plans: DataFrame) -> DataFrame:
    """One tidy row per staged CarePlan with its category codes flattened."""
    v = F.col("v")
    codes = F.flatten(F.transform(
        F.coalesce(as_list(v, "$.category"), F.array()),
        lambda cat: F.flatten(F.transform(
            F.coalesce(varr(cat, "$.coding"), F.array()),
            lambda c: F.filter(F.array(vstr(c, "$.system"), vstr(c, "$.code"),
                                       vstr(c, "$.display")),
                               lambda x: x.isNotNull() & (x != ""))))))
    return plans.select(
        F.col("resource_id").alias("care_plan_id"),
        nonempty(codes).alias("codes"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.intent").alias("intent"),
        vstr(v, "$.subject.reference").alias("subject_ref"),
        vstr(v, "$.encounter.reference").alias("encounter_ref"),
        ts(vstr(v, "$.period.start")).alias("period_start"),
        ref_list(v, "$.careTeam").alias("careteam_refs"),
        ref_list(v, "$.addresses").alias("address_refs"))


def _plan_refs(plans: DataFrame, field: str, id_name: str) -> DataFrame:
    return (plans.select(F.col("resource_id").alias("care_plan_id"),
                         F.posexplode(varr("v", f"$.{field}")).alias("pos", "r"))
            .select("care_plan_id", "pos",
                    ref_id(vstr("r", "$.reference")).alias(id_name))
            .where(F.col(id_name).isNotNull()))


def careplan_careteam(plans: DataFrame, teams: DataFrame) -> DataFrame:
    """Each resolvable careTeam reference of each plan, with the team's facts."""
    v = F.col("v")
    team = teams.select(
        F.col("resource_id").alias("care_team_id"),
        vstr(v, "$.name").alias("care_team_name"),
        vstr(v, "$.managingOrganization[0].reference").alias("managing_org_ref"),
        F.coalesce(F.size(varr(v, "$.participant")), F.lit(0)).cast("int")
        .alias("n_participants"))
    return (_plan_refs(plans, "careTeam", "care_team_id")
            .join(team, "care_team_id", "inner")
            .select("care_plan_id", "pos", "care_team_id", "care_team_name",
                    "managing_org_ref", "n_participants"))


def careplan_conditions(plans: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each resolvable addresses reference of each plan, with the condition's codes."""
    v = F.col("v")
    cond = conditions.select(
        F.col("resource_id").alias("condition_id"),
        vstr(first_coding(v, "$.code"), "$.code").alias("code"),
        vstr(v, "$.clinicalStatus.coding[0].code").alias("clinical_status"),
        vstr(v, "$.verificationStatus.coding[0].code").alias("verification_status"))
    return (_plan_refs(plans, "addresses", "condition_id")
            .join(cond, "condition_id", "inner")
            .select("care_plan_id", "pos", "condition_id", "code", "clinical_status",
                    "verification_status"))


def claim_encounter_refs(claims: DataFrame) -> DataFrame:
    """(claim_id, encounter_id, created_at) over item and claim-level encounter refs."""
    v = F.col("v")
    item_refs = F.flatten(F.transform(
        F.coalesce(varr(v, "$.item"), F.array()),
        lambda i: F.coalesce(ref_list(i, "$.encounter"), F.array().cast("array<string>"))))
    own_refs = F.transform(F.coalesce(as_list(v, "$.encounter"), F.array()),
                           lambda e: vstr(e, "$.reference"))
    return (claims.select(F.col("resource_id").alias("claim_id"),
                          ts(vstr(v, "$.created")).alias("created_at"),
                          F.explode(F.concat(item_refs, own_refs)).alias("ref"))
            .select("claim_id", "created_at", ref_id("ref").alias("encounter_id"))
            .where(F.col("encounter_id").isNotNull()))


def care_team_participants(teams: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per participant, dated by the earliest claim of the team's encounter."""
    first_claim = (claim_encounter_refs(claims)
                   .groupBy("encounter_id")
                   .agg(F.min("created_at").alias("first_claim_at")))
    v = F.col("v")
    members = (teams.select(F.col("resource_id").alias("care_team_id"),
                            ref_id(vstr(v, "$.encounter.reference")).alias("encounter_id"),
                            F.posexplode(varr(v, "$.participant")).alias("pos", "p"))
               .select("care_team_id", "encounter_id", "pos",
                       ref_id(vstr("p", "$.member.reference")).alias("member_id"),
                       vstr("p", "$.member.display").alias("member_display"),
                       vstr("p", "$.role[0].coding[0].code").alias("role_code"),
                       vstr("p", "$.role[0].coding[0].display").alias("role_display")))
    return (members.join(first_claim, "encounter_id", "left")
            .select("care_team_id", "pos", "member_id", "member_display", "role_code",
                    "role_display", utc_date(F.col("first_claim_at")).alias("claim_date")))
