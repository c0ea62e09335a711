"""Hospital and practitioner directory files.

The directory is a handful of bundles of Organizations (hospital folder) and
Practitioners with their PractitionerRoles (practitioner folder).  Its size
does not grow with patient data, which is why the organization and role
tables built here are the dimension sides that analytic joins broadcast
(behind the size check in ``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bundlelake.functions.fhir import (first_coding, json_text, joined_nonempty, ref_id,
                                       varr, vget, vstr, vvar)
from bundlelake.operators.quality import enforce_required
from bundlelake.sources.bundles import blank, file_entries, parse_files

RAW_TABLES = {"Practitioner": "practitioners_fhir_raw",
              "PractitionerRole": "practitioner_roles_fhir_raw"}


def directory_entries(directory_files: DataFrame, folders: list[str]) -> DataFrame:
    """Entries of the directory files of ``folders`` (unparseable files give none)."""
    files = directory_files.where(F.col("folder").isin(*folders)).select("file_path", "body")
    return file_entries(parse_files(files))


def first_copies(entries: DataFrame, key: list[str]) -> DataFrame:
    """One entry per ``key``: the first by (file_path, pos)."""
    winner = F.min_by(F.struct("file_path", "pos", "resource"), F.struct("file_path", "pos"))
    return (entries.groupBy(*key).agg(winner.alias("w"))
            .select(*key, "w.file_path", "w.pos", F.col("w.resource").alias("resource")))


def _of_type(entries: DataFrame, *types: str) -> DataFrame:
    return entries.where(F.col("resource_type").isin(*types) & ~blank(F.col("resource_id")))


def load_organizations(directory_files: DataFrame) -> DataFrame:
    """Organization table: first copy of each id from all directory files."""
    orgs = first_copies(_of_type(directory_entries(directory_files,
                                                   ["hospitals", "practitioners"]),
                                 "Organization"), ["resource_id"])
    r = F.col("resource")
    return orgs.select(
        F.col("resource_id").alias("organization_id"),
        vstr(r, "$.name").alias("name"),
        vget(r, "$.active", "boolean").alias("active"),
        vstr(first_coding(r, "$.type"), "$.code").alias("type_code"),
        "file_path",
        json_text(r).alias("resource"))


def directory_skips(directory_files: DataFrame, folders: list[str], types: list[str],
                    key: list[str]) -> DataFrame:
    """Directory entries not loaded, with a reason, plus unparseable files."""
    parsed = parse_files(directory_files.where(F.col("folder").isin(*folders))
                         .select("file_path", "body"))
    bad_files = (parsed.where(~F.col("valid"))
                 .select("file_path", F.lit(None).cast("int").alias("pos"),
                         F.lit(None).cast("string").alias("resource_type"),
                         F.lit(None).cast("string").alias("resource_id"),
                         F.lit("malformed_json").alias("reason")))
    reason = (F.when(blank(F.col("resource_type")), F.lit("missing_type"))
              .when(~F.col("resource_type").isin(*types), F.lit("unsupported_type"))
              .when(blank(F.col("resource_id")), F.lit("missing_id")))
    entries = file_entries(parsed).select("file_path", "pos", "resource_type", "resource_id",
                                          reason.alias("reason"))
    # Only entries that could be loaded are compared with the first copy of their key.
    first = F.min(F.struct("file_path", "pos")).over(Window.partitionBy(*key))
    copies = (entries.where(F.col("reason").isNull()).withColumn("first", first)
              .where(F.struct("file_path", "pos") != F.col("first")).drop("first")
              .withColumn("reason", F.lit("duplicate_id")))
    return (bad_files.unionByName(entries.where(F.col("reason").isNotNull()))
            .unionByName(copies))


def load_practitioner_resources(directory_files: DataFrame) -> DataFrame:
    """Practitioner and PractitionerRole raw rows, first copy per (type, id)."""
    rows = first_copies(_of_type(directory_entries(directory_files, ["practitioners"]),
                                 *RAW_TABLES), ["resource_type", "resource_id"])
    table = F.when(F.col("resource_type") == "Practitioner", F.lit(RAW_TABLES["Practitioner"])) \
        .otherwise(F.lit(RAW_TABLES["PractitionerRole"]))
    return rows.select("resource_type", "resource_id", table.alias("table_name"),
                       "file_path", json_text("resource").alias("resource"))


def _practitioner_docs(directory_files: DataFrame, resource_type: str) -> DataFrame:
    entries = _of_type(directory_entries(directory_files, ["hospitals", "practitioners"]), resource_type)
    return first_copies(entries, ["resource_id"])


def practitioners(directory_files: DataFrame) -> DataFrame:
    """One tidy row per directory practitioner."""
    r = F.col("resource")
    email = F.filter(varr(r, "$.telecom"), lambda t: vstr(t, "$.system") == F.lit("email"))
    return _practitioner_docs(directory_files, "Practitioner").select(
        F.col("resource_id").alias("practitioner_id"),
        vstr(r, "$.identifier[0].value").alias("npi"),
        vstr(r, "$.name[0].given[0]").alias("first_name"),
        vstr(r, "$.name[0].family").alias("last_name"),
        vstr(r, "$.name[0].prefix[0]").alias("prefix"),
        vstr(r, "$.gender").alias("gender"),
        vstr(r, "$.address[0].city").alias("city"),
        vstr(r, "$.address[0].state").alias("state"),
        vstr(F.get(email, 0), "$.value").alias("email"))


def practitioner_addresses(directory_files: DataFrame) -> DataFrame:
    """Every address of every directory practitioner as its own row."""
    return (_practitioner_docs(directory_files, "Practitioner")
            .select(F.col("resource_id").alias("practitioner_id"),
                    F.posexplode(varr("resource", "$.address")).alias("address_pos", "a"))
            .select("practitioner_id", "address_pos",
                    joined_nonempty(vget("a", "$.line", "array<string>")).alias("line"),
                    vstr("a", "$.city").alias("city"),
                    vstr("a", "$.state").alias("state"),
                    vstr("a", "$.postalCode").alias("postal_code"),
                    vstr("a", "$.country").alias("country")))


def practitioner_telecoms(directory_files: DataFrame) -> DataFrame:
    """Every telecom contact of every directory practitioner as its own row."""
    return (_practitioner_docs(directory_files, "Practitioner")
            .select(F.col("resource_id").alias("practitioner_id"),
                    F.posexplode(varr("resource", "$.telecom")).alias("telecom_pos", "t"))
            .select("practitioner_id", "telecom_pos",
                    vstr("t", "$.system").alias("system"),
                    vstr("t", "$.value").alias("value"),
                    vstr("t", "$.use").alias("use"),
                    json_text(vvar("t", "$.extension")).alias("extension")))


ROLE_REQUIRED = ["practitioner_role_id", "practitioner_id"]


def practitioner_roles_all(directory_files: DataFrame) -> DataFrame:
    """Curated role rows before the required-column check."""
    r = F.col("resource")
    return _practitioner_docs(directory_files, "PractitionerRole").select(
        F.col("resource_id").alias("practitioner_role_id"),
        ref_id(vstr(r, "$.practitioner.reference")).alias("practitioner_id"),
        ref_id(vstr(r, "$.organization.reference")).alias("organization_id"),
        vstr(r, "$.specialty[0].coding[0].code").alias("specialty_code"),
        vstr(r, "$.specialty[0].coding[0].display").alias("specialty_display"),
        vstr(r, "$.code[0].coding[0].code").alias("role_code"))


def practitioner_roles(directory_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(roles passing the required check, set-aside roles)."""
    return enforce_required(practitioner_roles_all(directory_files), ROLE_REQUIRED)
