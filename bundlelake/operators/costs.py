"""Claimed and paid amounts: claims against their benefits, and cost by patient group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import full_date, ref_id, ts, utc_date, varr, vget, vstr
from bundlelake.operators.patients import ethnicity, marital_status, race
from bundlelake.operators.sequence import numbered


def _adjudicated(v: Column, code: str) -> Column:
    """Sum over all items of the amounts adjudicated under ``code``; NULL if there are none."""
    amounts = F.flatten(F.transform(varr(v, "$.item"), lambda i: F.transform(
        F.filter(F.coalesce(varr(i, "$.adjudication"), F.array().cast("array<variant>")),
                 lambda a: F.exists(F.coalesce(varr(a, "$.category.coding"), F.array().cast("array<variant>")),
                                    lambda c: F.coalesce(vstr(c, "$.code") == code, F.lit(False)))),
        lambda a: vget(a, "$.amount.value", "double"))))
    known = F.filter(amounts, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda s, x: s + x))


def claim_settlement(claims: DataFrame, benefits: DataFrame) -> DataFrame:
    """Billed, submitted, covered and paid amounts of each claim.

    Claims that only a benefit names are kept, with ``is_staged`` false. Both
    sides are put together and summed by claim id, so a claim with very many
    benefits is summed up before the shuffle.
    """
    v = F.col("v")
    staged = claims.select(
        F.col("resource_id").alias("claim_id"),
        F.struct("id", ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
                 vget(v, "$.total.value", "double").alias("billed")).alias("claim"))
    paid = benefits.select(
        ref_id(vstr(v, "$.claim.reference")).alias("claim_id"), F.lit(1).alias("benefit"),
        _adjudicated(v, "submitted").alias("submitted"), _adjudicated(v, "benefit").alias("covered"),
        vget(v, "$.payment.amount.value", "double").alias("paid")).where("claim_id != ''")
    return (staged.unionByName(paid, allowMissingColumns=True).groupBy("claim_id")
            .agg(F.min("claim").alias("claim"), F.count("benefit").alias("n_benefits"),
                 F.sum("submitted").alias("submitted"), F.sum("covered").alias("covered"),
                 F.sum("paid").alias("paid"))
            .select("claim_id", F.col("claim").isNotNull().alias("is_staged"), "claim.patient_id",
                    "n_benefits", "claim.billed", "submitted", "covered", "paid",
                    F.when(F.col("claim.billed") != 0, F.col("paid") / F.col("claim.billed")).alias("paid_share")))


def patient_ledger(claims: DataFrame, benefits: DataFrame) -> DataFrame:
    """Each patient's charges and insurance payments in order, with the balance owed after each.

    Payments count as negative amounts. Lines without a time come last; a
    missing amount leaves the balance as it is.
    """
    v = F.col("v")

    def lines(rows, line_type, money, sign):
        period = [vstr(v, f"$.billablePeriod.{end}") for end in ("start", "end")]
        return rows.select(
            ref_id(vstr(v, "$.patient.reference")).alias("patient_id"), F.lit(line_type).alias("line_type"),
            F.col("resource_id").alias("source_id"), ts(vstr(v, "$.created")).alias("posted_at"),
            (vget(v, f"{money}.value", "decimal(18,2)") * F.lit(sign)).cast("decimal(18,2)").alias("amount"),
            F.concat(vstr(v, f"{money}.value"), F.lit(" "), vstr(v, f"{money}.currency")).alias("amount_text"),
            F.concat(period[0], F.lit("-"), period[1]).alias("period_text")).where(F.col("patient_id").isNotNull())

    both = lines(claims, "charge", "$.total", 1).unionByName(lines(benefits, "payment", "$.payment.amount", -1))
    return numbered(both, "patient_id", "posted_at", "line_type", "source_id", "line_no", "amount", "balance").select(
        "patient_id", "line_no", "line_type", "source_id", "posted_at", "amount",
        F.col("balance").cast("decimal(38,2)").alias("balance"), "amount_text", "period_text")


def completed_years(born: Column, day: Column) -> Column:
    """Full years from ``born`` to ``day``; who was born on 29 February turns older on 1 March in other years."""
    def in_year(d):
        return F.month(d) * 100 + F.dayofmonth(d)

    return F.year(day) - F.year(born) - (in_year(day) < in_year(born)).cast("int")


def cost_by_demographics(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients, claims and cost per value of each demographic dimension.

    Claims are summed by patient and day before the join, so a patient with
    very many claims brings few rows to it.
    """
    v = F.col("v")
    per_day = (claims.select(ref_id(vstr(v, "$.patient.reference")).alias("patient_id"),
                             utc_date(ts(vstr(v, "$.billablePeriod.start"))).alias("day"),
                             vget(v, "$.total.value", "double").alias("total"))
               .where(F.col("patient_id").isNotNull())
               .groupBy("patient_id", "day")
               .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total")))
    gender = F.regexp_replace(F.lower(vstr(v, "$.gender")), r"(?U)^\s+|\s+$", "")
    people = (patients.select(
        F.col("resource_id").alias("patient_id"), "id",
        F.struct(F.when(gender != "", gender).alias("gender"),
                 full_date(vstr(v, "$.birthDate")).alias("born"),
                 race(v).alias("race"), ethnicity(v).alias("ethnicity"),
                 marital_status(v).alias("marital_status"),
                 vstr(v, "$.address[0].state").alias("state")).alias("p"))
        .groupBy("patient_id").agg(F.min_by("p", "id").alias("p")))
    decade = F.floor(completed_years(F.col("p.born"), F.col("day")) / 10) * 10
    band = F.when(decade >= 0, F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string")))
    values = {"gender": F.col("p.gender"), "age_band": band, "race": F.col("p.race"),
              "ethnicity": F.col("p.ethnicity"), "marital_status": F.col("p.marital_status"),
              "state": F.col("p.state")}
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), x.alias("value")) for k, x in values.items()]))
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    return (per_day.join(people, "patient_id", "left").select("patient_id", "n", "total", each.alias("d"))
            .groupBy("d.dimension", "d.value", "patient_id").agg(*sums)
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("n_patients"), F.sum("n").alias("n_claims"), F.sum("total").alias("total_cost"))
            .withColumn("cost_per_patient", F.col("total_cost") / F.col("n_patients")))
