"""Explanations of benefit and insurance coverages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import (as_list, first_coding, json_text, parse, ref_id, ts, varr,
                                       vget, vstr, vvar)
from bundlelake.sources.bundles import file_entries, parse_files

EOB_REQUIRED = ["eob_id", "patient_id"]


def curated_eobs_all(eobs: DataFrame, load_ts=None) -> DataFrame:
    v = F.col("v")
    coding = first_coding(v, "$.type")
    load = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return eobs.select(
        F.col("resource_id").alias("eob_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.use").alias("use"),
        vstr(v, "$.outcome").alias("outcome"),
        vstr(coding, "$.code").alias("type_code"),
        vstr(coding, "$.system").alias("type_system"),
        vstr(coding, "$.display").alias("type_display"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        ts(vstr(v, "$.billablePeriod.start")).alias("billable_start"),
        ts(vstr(v, "$.billablePeriod.end")).alias("billable_end"),
        ts(vstr(v, "$.created")).alias("create_date"),
        F.coalesce(vstr(v, "$.insurer.reference"), vstr(v, "$.insurer.display")).alias("insurer"),
        vstr(v, "$.provider.reference").alias("provider"),
        vstr(v, "$.referral.reference").alias("referral_reference"),
        vstr(v, "$.facility.reference").alias("facility"),
        vget(v, "$.total[0].amount.value", "double").alias("total_value"),
        load.alias("load_timestamp"))


ADJUDICATION = "struct<code:string,display:string,value:double,currency:string>"


def eob_items(eobs: DataFrame) -> DataFrame:
    items = eobs.select(F.col("resource_id").alias("eob_id"),
                        F.posexplode(varr("v", "$.item")).alias("item_pos", "x"))
    x = F.col("x")
    product = first_coding(x, "$.productOrService")
    adjudication = F.transform(varr(x, "$.adjudication"), lambda a: F.struct(
        vstr(first_coding(a, "$.category"), "$.code").alias("code"),
        vstr(first_coding(a, "$.category"), "$.display").alias("display"),
        vget(a, "$.amount.value", "double").alias("value"),
        vstr(a, "$.amount.currency").alias("currency")))
    return items.select(
        "eob_id", "item_pos",
        vget(x, "$.sequence", "int").alias("sequence"),
        vget(x, "$.diagnosisSequence", "array<int>").alias("diagnosis_sequence"),
        vstr(first_coding(x, "$.category"), "$.code").alias("category_code"),
        vstr(product, "$.code").alias("product_code"),
        vstr(product, "$.display").alias("product_display"),
        ts(vstr(x, "$.servicedPeriod.start")).alias("service_start"),
        ts(vstr(x, "$.servicedPeriod.end")).alias("service_end"),
        vstr(first_coding(x, "$.locationCodeableConcept"), "$.code").alias("location_code"),
        ref_id(vstr(x, "$.encounter[0].reference")).alias("encounter_id"),
        vget(x, "$.net.value", "double").alias("net_value"),
        vstr(x, "$.net.currency").alias("net_currency"),
        adjudication.alias("adjudication"))


def flat_eobs(eobs: DataFrame) -> DataFrame:
    """One tidy row per staged ExplanationOfBenefit; missing lists are empty arrays."""
    v = F.col("v")

    def elements(path):
        return F.coalesce(varr(v, path), F.array().cast("array<variant>"))

    insurers = F.filter(elements("$.insurance"), lambda i: vvar(i, "$.provider").isNotNull())
    info = F.transform(elements("$.supportingInfo"), lambda s: F.struct(
        vstr(s, "$.resourceType").alias("resourceType"), vstr(s, "$.id").alias("id"),
        vstr(s, "$.status").alias("status"), vstr(s, "$.intent").alias("intent"),
        vstr(s, "$.subject.reference").alias("subject"),
        vstr(s, "$.requester.reference").alias("requester"),
        F.coalesce(F.transform(as_list(s, "$.performer"), lambda p: vstr(p, "$.actor.reference")),
                   F.array().cast("array<string>")).alias("performers")))
    return eobs.select(
        F.col("resource_id").alias("eob_id"),
        vstr(v, "$.patient.reference").alias("patient_ref"),
        vstr(v, "$.status").alias("status"),
        json_text(vvar(v, "$.type")).alias("type"),
        vstr(v, "$.use").alias("use"),
        ts(vstr(v, "$.created")).alias("created"),
        F.transform(insurers, lambda i: vstr(i, "$.provider.reference")).alias("insurer_refs"),
        info.alias("extracted_info"),
        F.col("resource"))


def eob_contained(eobs: DataFrame) -> DataFrame:
    rows = eobs.select(F.col("resource_id").alias("eob_id"),
                       F.posexplode(varr("v", "$.contained")).alias("pos", "c"))
    c = F.col("c")
    return rows.select(
        "eob_id", "pos",
        vstr(c, "$.resourceType").alias("type"),
        vstr(c, "$.id").alias("id"),
        vstr(c, "$.status").alias("status"),
        vstr(c, "$.intent").alias("intent"),
        vstr(c, "$.subject.reference").alias("subject"),
        vstr(c, "$.requester.reference").alias("requester"),
        F.transform(as_list(c, "$.performer"), lambda p: vstr(p, "$.reference"))
        .alias("performers"))


def coverage_columns(c) -> list:
    return [vstr(c, "$.id").alias("coverage_id"),
            vstr(c, "$.status").alias("status"),
            vstr(first_coding(c, "$.type"), "$.code").alias("type_code"),
            vstr(c, "$.subscriberId").alias("subscriber_id"),
            vstr(c, "$.beneficiary.reference").alias("beneficiary"),
            F.transform(varr(c, "$.payor"),
                        lambda p: F.coalesce(vstr(p, "$.display"), vstr(p, "$.reference")))
            .alias("payors"),
            ts(vstr(c, "$.period.start")).alias("period_start")]


def coverage_all(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Coverages standalone in landed bundles plus those contained in staged rows.

    Only staged rows whose text mentions ``Coverage`` (or holds any ``\\u``
    escape, which could spell it) are parsed, so the scan stays cheap while
    no contained Coverage can be missed.
    """
    bundled = (file_entries(parse_files(files)).where(F.col("resource_type") == "Coverage")
               .select(F.lit("bundle").alias("origin"),
                       F.lit(None).cast("string").alias("parent_id"),
                       *coverage_columns(F.col("resource"))))
    maybe = staged.where(F.col("resource").contains("Coverage")
                         | F.col("resource").contains("\\u"))
    contained = (maybe.select(F.col("resource_id").alias("parent_id"),
                              F.explode(varr(parse("resource"), "$.contained")).alias("c"))
                 .where(vstr("c", "$.resourceType") == "Coverage")
                 .select(F.lit("contained").alias("origin"), "parent_id",
                         *coverage_columns(F.col("c"))))
    return bundled.unionByName(contained)
