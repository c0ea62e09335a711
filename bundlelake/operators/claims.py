"""Claim tables: the tidy claim, its child lists and the curated nested form.

Child lists (items, diagnoses, insurance, supporting info) are exploded with
their 0-based position from the claim's own row, so they need no join back to
the claim.  Alignment by sequence is a union of the three lists followed by
one group-by on (claim, sequence); no full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import (first_coding, json_text, nonempty, ref_id, ts, utc_date,
                                       varr, vget, vstr)


def _size(v, path):
    return F.coalesce(F.size(varr(v, path)), F.lit(0)).cast("int")


def flat_claims(claims: DataFrame) -> DataFrame:
    """One tidy row per staged Claim."""
    v = F.col("v")
    return claims.select(
        F.col("resource_id").alias("claim_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.use").alias("use"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        vstr(first_coding(v, "$.type"), "$.code").alias("type_code"),
        vget(v, "$.total.value", "double").alias("total_value"),
        vstr(v, "$.total.currency").alias("total_currency"),
        ts(vstr(v, "$.billablePeriod.start")).alias("billable_start"),
        ts(vstr(v, "$.billablePeriod.end")).alias("billable_end"),
        ts(vstr(v, "$.created")).alias("created"),
        vstr(v, "$.provider.reference").alias("provider_ref"),
        vstr(v, "$.provider.display").alias("provider_name"),
        vstr(v, "$.facility.reference").alias("facility_ref"),
        vstr(v, "$.facility.display").alias("facility_name"),
        _size(v, "$.item").alias("n_items"),
        _size(v, "$.diagnosis").alias("n_diagnoses"),
        _size(v, "$.insurance").alias("n_insurance"),
        _size(v, "$.supportingInfo").alias("n_supporting_info"),
        F.col("resource"))


def _exploded(claims: DataFrame, field: str, pos_name: str) -> DataFrame:
    return claims.select(F.col("resource_id").alias("claim_id"),
                         F.posexplode(varr("v", f"$.{field}")).alias(pos_name, "x"))


def _encounter_ids(x):
    return nonempty(F.transform(varr(x, "$.encounter"),
                                lambda e: ref_id(vstr(e, "$.reference"))))


def item_columns(x) -> list:
    coding = first_coding(x, "$.productOrService")
    return [vget(x, "$.sequence", "int").alias("sequence"),
            vstr(coding, "$.code").alias("product_or_service"),
            F.coalesce(vstr(x, "$.productOrService.text"), vstr(coding, "$.display"))
            .alias("product_or_service_text"),
            _encounter_ids(x).alias("encounter_ids"),
            vget(x, "$.net.value", "double").alias("net_value")]


def claim_items(claims: DataFrame) -> DataFrame:
    return _exploded(claims, "item", "item_pos").select(
        "claim_id", "item_pos", *item_columns(F.col("x")))


def diagnosis_columns(x) -> list:
    return [vget(x, "$.sequence", "int").alias("sequence"),
            vstr(x, "$.diagnosisReference.reference").alias("diagnosis_reference"),
            vstr(first_coding(x, "$.diagnosisCodeableConcept"), "$.code")
            .alias("diagnosis_code")]


def claim_diagnoses(claims: DataFrame) -> DataFrame:
    return _exploded(claims, "diagnosis", "diagnosis_pos").select(
        "claim_id", "diagnosis_pos", *diagnosis_columns(F.col("x")))


def insurance_columns(x) -> list:
    ref = vstr(x, "$.coverage.reference")
    return [vget(x, "$.sequence", "int").alias("sequence"),
            vget(x, "$.focal", "boolean").alias("focal"),
            F.when(ref.isNotNull() & (ref != ""), ref)
            .otherwise(vstr(x, "$.coverage.display")).alias("coverage")]


def claim_insurance(claims: DataFrame) -> DataFrame:
    return _exploded(claims, "insurance", "insurance_pos").select(
        "claim_id", "insurance_pos", *insurance_columns(F.col("x")))


def _date(text):
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def supporting_info_columns(x) -> list:
    return [vget(x, "$.sequence", "int").alias("sequence"),
            F.transform(varr(x, "$.category.coding"), lambda c: vstr(c, "$.code"))
            .alias("category_codes"),
            vstr(x, "$.valueString").alias("value_string"),
            vget(x, "$.valueBoolean", "boolean").alias("value_boolean"),
            vget(x, "$.valueQuantity.value", "double").alias("value_quantity"),
            vstr(x, "$.valueReference.reference").alias("value_reference"),
            _date(vstr(x, "$.timingDate")).alias("timing_date"),
            ts(vstr(x, "$.timingPeriod.start")).alias("timing_start"),
            ts(vstr(x, "$.timingPeriod.end")).alias("timing_end")]


def claim_supporting_info(claims: DataFrame) -> DataFrame:
    """Supporting-info elements that carry a sequence, with original positions."""
    return (_exploded(claims, "supportingInfo", "pos")
            .select("claim_id", "pos", *supporting_info_columns(F.col("x")))
            .where(F.col("sequence").isNotNull()))


def dedupe_supporting_info(info: DataFrame) -> DataFrame:
    """Keep the first (smallest pos) of each (claim, sequence, value_reference).

    A group-by treats NULL references as equal and aggregates map-side, so a
    heavily repeated element never lands in one task.
    """
    return (info.groupBy("claim_id", "sequence", "value_reference")
            .agg(F.min("pos").alias("pos"))
            .select("claim_id", "pos", "sequence", "value_reference"))


def claim_info_by_sequence(claims: DataFrame) -> DataFrame:
    """Positions of supporting info, diagnoses and insurance per (claim, sequence)."""
    fields = {"supporting_info_pos": "$.supportingInfo", "diagnosis_pos": "$.diagnosis",
              "insurance_pos": "$.insurance"}
    lists = [F.coalesce(F.transform(varr("v", path), lambda x: vget(x, "$.sequence", "int")),
                        F.array().cast("array<int>")).alias(name) for name, path in fields.items()]
    rows = claims.select(F.col("resource_id").alias("claim_id"), *lists)
    sequences = F.array_distinct(F.filter(F.concat(*fields), lambda s: s.isNotNull()))

    def positions(name):
        return F.filter(F.transform(name, lambda s, i: F.when(s == F.col("sequence"), i)),
                        lambda i: i.isNotNull()).alias(name)

    return (rows.withColumn("sequence", F.explode(sequences))
            .select("claim_id", "sequence", *[positions(name) for name in fields]))


def claims_with_items(claims: DataFrame) -> DataFrame:
    v = F.col("v")
    n = F.size(varr(v, "$.item"))
    return (claims.select(F.col("resource_id").alias("claim_id"),
                          ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
                          n.cast("int").alias("n_items"))
            .where(F.col("n_items") > 0))


def curated_claims(claims: DataFrame) -> DataFrame:
    """Warehouse claims with nested child lists built from the claim row itself."""
    v = F.col("v")
    start = ts(vstr(v, "$.billablePeriod.start"))

    def nested(path, columns):
        return F.transform(varr(v, path), lambda x: F.struct(*columns(x)))

    def item_struct(x):
        return item_columns(x) + [
            vstr(x, "$.locationCodeableConcept.coding[0].code").alias("location_code")]

    return claims.select(
        F.col("resource_id").alias("claim_id"),
        vstr(v, "$.status").alias("status"),
        vstr(v, "$.use").alias("use"),
        ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
        vstr(first_coding(v, "$.type"), "$.code").alias("type_code"),
        vget(v, "$.total.value", "double").alias("total_value"),
        vstr(v, "$.total.currency").alias("total_currency"),
        start.alias("billable_start"),
        ts(vstr(v, "$.billablePeriod.end")).alias("billable_end"),
        ts(vstr(v, "$.created")).alias("created"),
        ref_id(vstr(v, "$.provider.reference")).alias("provider_id"),
        vstr(v, "$.provider.display").alias("provider_name"),
        ref_id(vstr(v, "$.facility.reference")).alias("facility_id"),
        nested("$.item", item_struct).alias("items"),
        nested("$.diagnosis", diagnosis_columns).alias("diagnoses"),
        nested("$.insurance", insurance_columns).alias("insurance"),
        nested("$.supportingInfo", supporting_info_columns).alias("supporting_info"),
        utc_date(start).alias("billable_start_date"),
        json_text(v).alias("resource"))
