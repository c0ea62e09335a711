"""Data-quality checks: required columns of curated loads and reference integrity.

Parquet tables do not enforce NOT NULL, so every curated load passes its
declared required columns through ``enforce_required``: rows with a NULL (or
empty text) in any of them go to a rejects frame with the failing columns
named, the rest load.  Both sides come from one projection, so the split is a
pair of filters, not a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bundlelake.functions.fhir import ref_id, varr, vstr


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def missing_columns(df: DataFrame, required: list[str]):
    """Array of the required column names that are missing in a row."""
    return F.filter(F.array(*[F.when(_missing(df, c), F.lit(c)) for c in required]),
                    lambda x: x.isNotNull())


def enforce_required(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column present, rejected rows + reason)."""
    any_missing = None
    for c in required:
        m = _missing(df, c)
        any_missing = m if any_missing is None else (any_missing | m)
    ok = df.where(~any_missing)
    bad = (df.where(any_missing)
           .withColumn("reason", F.lit("missing_required"))
           .withColumn("detail", F.array_join(missing_columns(df, required), ",")))
    return ok, bad


# -- reference integrity ------------------------------------------------------------

# Single-valued reference fields checked on every staged resource, by FHIR
# element name.
REFERENCE_FIELDS = ["subject", "patient", "encounter", "context", "serviceProvider",
                    "provider", "requester"]


def reference_targets(staged_ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct ids a reference can resolve to: staged resource ids, directory
    resource ids and directory identifier values (identifier references such
    as ``Practitioner?identifier=<system>|<npi>`` end in the value)."""
    ids = staged_ids.select(F.col("resource_id").alias("target_id"))
    # one pass over the directory: each entry's id followed by its identifier values
    values = F.transform(F.coalesce(varr("resource", "$.identifier"), F.array()),
                         lambda i: vstr(i, "$.value"))
    dir_ids = directory.select(F.explode(F.concat(F.array(F.col("resource_id")), values))
                               .alias("target_id"))
    return (ids.unionByName(dir_ids)
            .where(F.col("target_id").isNotNull() & (F.col("target_id") != ""))
            .dropDuplicates())


def orphan_references(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """References per (referring type, field) and how many resolve to nothing.

    ``staged`` carries ``resource_type`` and the parsed resource ``v``.  The
    reference join shuffles on the target id; one hospital or patient named by
    a third of all references has one row on the target side, so adaptive
    execution splits the hot reference side across tasks.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"),
                               vstr("v", f"$.{f}.reference").alias("reference"))
                      for f in REFERENCE_FIELDS])
    refs = (staged.select("resource_type", F.explode(pairs).alias("p"))
            .where(F.col("p.reference").isNotNull())
            .select("resource_type", F.col("p.field").alias("field"),
                    ref_id(F.col("p.reference")).alias("target_id")))
    found = targets.select("target_id", F.lit(True).alias("found"))
    return (refs.join(found, "target_id", "left")
            .groupBy("resource_type", "field")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_references"),
                 F.count(F.when(F.col("found").isNull(), 1)).cast("bigint")
                 .alias("n_unresolved"))
            .withColumn("unresolved_share", F.col("n_unresolved") / F.col("n_references")))
