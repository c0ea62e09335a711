"""Patient tables: tidy patients, their addresses, telecoms and extensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import (extensions_by_url, full_date, identifier_by_type,
                                       joined_nonempty, json_text, omb_displays, ts, varr,
                                       vget, vstr, vvar)
from bundlelake.functions.nested import clean_nested
from bundlelake.operators.quality import enforce_required
from bundlelake.sources.bundles import file_entries, parse_files

# Extension and identifier codes defined by the US Core and FHIR core specs.
RACE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"
BIRTH_PLACE_URL = "http://hl7.org/fhir/StructureDefinition/patient-birthPlace"
GEOLOCATION_URL = "http://hl7.org/fhir/StructureDefinition/geolocation"
SSN, DRIVERS_LICENSE, PASSPORT = "SS", "DL", "PPN"


def race(v):
    """First ombCategory display under the race extension."""
    return F.get(omb_displays(v, RACE_URL), 0)


def ethnicity(v):
    """Last ombCategory display under the ethnicity extension."""
    return F.try_element_at(omb_displays(v, ETHNICITY_URL), F.lit(-1))


def birth_place(v):
    """'city, state, country' of the birth-place extension, empties skipped."""
    addr = vvar(F.get(extensions_by_url(v, BIRTH_PLACE_URL), 0), "$.valueAddress")
    return joined_nonempty(F.array(vstr(addr, "$.city"), vstr(addr, "$.state"),
                                   vstr(addr, "$.country")))


def marital_status(v):
    return F.coalesce(vstr(v, "$.maritalStatus.text"),
                      vstr(v, "$.maritalStatus.coding[0].display"))


def flat_patients(patients: DataFrame) -> DataFrame:
    """One tidy row per staged Patient (``patients`` = staged rows with ``v``)."""
    v = F.col("v")
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        vstr(v, "$.name[0].given[0]").alias("first_name"),
        vstr(v, "$.name[0].family").alias("last_name"),
        vstr(v, "$.name[0].prefix[0]").alias("prefix"),
        vstr(v, "$.gender").alias("gender"),
        vstr(v, "$.birthDate").alias("birth_date"),
        vstr(v, "$.deceasedDateTime").alias("deceased_date_time"),
        identifier_by_type(v, SSN).alias("ssn"),
        identifier_by_type(v, DRIVERS_LICENSE).alias("drivers_license"),
        identifier_by_type(v, PASSPORT).alias("passport"),
        marital_status(v).alias("marital_status"),
        race(v).alias("race"),
        ethnicity(v).alias("ethnicity"),
        birth_place(v).alias("birth_place"),
        F.col("resource"))


def patient_json_columns(patients: DataFrame) -> DataFrame:
    """Patients with race, ethnicity and birth place as JSON objects ``{"text": ...}``.

    For database tables that keep these columns as JSON: a missing value is
    the empty object, never NULL.
    """
    def as_object(text):
        return F.to_json(F.struct(text.alias("text")))

    v = F.col("v")
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        as_object(race(v)).alias("race"),
        as_object(ethnicity(v)).alias("ethnicity"),
        as_object(birth_place(v)).alias("birth_place"))


def _geo(address, axis: str):
    values = F.flatten(F.transform(
        extensions_by_url(address, GEOLOCATION_URL),
        lambda g: F.transform(
            F.filter(F.coalesce(varr(g, "$.extension"), F.array()),
                     lambda s: vstr(s, "$.url") == F.lit(axis)),
            lambda s: vvar(s, "$.valueDecimal"))))
    return vget(F.try_element_at(values, F.lit(-1)), "$", "double")


def address_columns(a) -> list:
    return [joined_nonempty(vget(a, "$.line", "array<string>")).alias("line"),
            vstr(a, "$.city").alias("city"),
            vstr(a, "$.state").alias("state"),
            vstr(a, "$.postalCode").alias("postal_code"),
            vstr(a, "$.country").alias("country")]


def patient_addresses(patients: DataFrame) -> DataFrame:
    """Every address of every staged patient, with geolocation."""
    return (patients.select(F.col("resource_id").alias("patient_id"),
                            F.posexplode(varr("v", "$.address")).alias("address_pos", "a"))
            .select("patient_id", "address_pos", *address_columns(F.col("a")),
                    _geo(F.col("a"), "latitude").alias("latitude"),
                    _geo(F.col("a"), "longitude").alias("longitude")))


def patient_telecoms(patients: DataFrame) -> DataFrame:
    """Every telecom contact of every staged patient."""
    return (patients.select(F.col("resource_id").alias("patient_id"),
                            F.posexplode(varr("v", "$.telecom")).alias("telecom_pos", "t"))
            .select("patient_id", "telecom_pos",
                    vstr("t", "$.system").alias("system"),
                    vstr("t", "$.value").alias("value"),
                    vstr("t", "$.use").alias("use"),
                    json_text(vvar("t", "$.extension")).alias("extension")))


def patient_extension_map(patients: DataFrame) -> DataFrame:
    """Per (patient, extension url): nested url -> valueString or coding display.

    A repeated nested url keeps the later value; NULL when nothing yields a value.
    """
    none = F.array().cast("array<variant>")
    pairs = F.flatten(F.transform(varr("v", "$.extension"), lambda e: F.transform(
        F.coalesce(varr(e, "$.extension"), none), lambda n: F.struct(
            vstr(e, "$.url").alias("url"), vstr(n, "$.url").alias("k"),
            F.coalesce(vstr(n, "$.valueString"), vstr(n, "$.valueCoding.display")).alias("val")))))
    urls = F.array_distinct(F.transform(varr("v", "$.extension"), lambda e: vstr(e, "$.url")))
    rows = (patients.select(F.col("resource_id").alias("patient_id"), pairs.alias("pairs"), urls.alias("urls"))
            .select("patient_id", "pairs", F.explode("urls").alias("url"))
            .withColumn("pairs", F.filter("pairs", lambda p: p["url"].eqNullSafe(F.col("url"))
                                          & p["k"].isNotNull() & p["val"].isNotNull())))
    keys = F.array_distinct(F.transform("pairs", lambda p: p["k"]))
    values = F.transform(keys, lambda k: F.element_at(F.filter("pairs", lambda p: p["k"] == k), -1)["val"])
    return rows.select("patient_id", "url",
                       F.when(F.size("pairs") > 0, F.map_from_arrays(keys, values)).alias("values"))


def patient_single_file(files: DataFrame) -> DataFrame:
    """Basic facts of every Patient in landed files (bundled or bare)."""
    parsed = parse_files(files)
    bundled = (file_entries(parsed).where(F.col("resource_type") == "Patient")
               .select("file_path", F.col("resource").alias("p")))
    bare = (parsed.where(vstr("doc", "$.resourceType") == "Patient")
            .select("file_path", F.col("doc").alias("p")))
    return bundled.unionByName(bare).select(
        "file_path",
        vstr("p", "$.id").alias("patient_id"),
        vstr("p", "$.name[0].given[0]").alias("name"),
        vstr("p", "$.gender").alias("gender"),
        vstr("p", "$.birthDate").alias("birth_date"))


def curated_patients_all(patients: DataFrame) -> DataFrame:
    v = F.col("v")
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        vstr(v, "$.name[0].given[0]").alias("first_name"),
        vstr(v, "$.name[0].family").alias("last_name"),
        vstr(v, "$.gender").alias("gender"),
        full_date(vstr(v, "$.birthDate")).alias("birth_date"),
        ts(vstr(v, "$.deceasedDateTime")).alias("deceased_at"),
        race(v).alias("race"),
        ethnicity(v).alias("ethnicity"),
        vstr(v, "$.address[0].city").alias("city"),
        vstr(v, "$.address[0].state").alias("state"))


def curated_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(warehouse patient rows, rows set aside for a missing patient_id)."""
    return enforce_required(curated_patients_all(patients), ["patient_id"])


NAME_TYPE = "array<struct<use:string,family:string,given:array<string>,prefix:array<string>>>"
TELECOM_TYPE = "array<struct<system:string,value:string,use:string>>"
IDENTIFIER_TYPE = ("array<struct<system:string,value:string,"
                   "type:struct<text:string,coding:array<struct<system:string,code:string,"
                   "display:string>>>>>")


def patients_nested(patients: DataFrame) -> DataFrame:
    """Patients with typed nested columns (names, identifiers, addresses, telecoms)."""
    v = F.col("v")
    addresses = F.transform(varr(v, "$.address"), lambda a: F.struct(
        vget(a, "$.line", "array<string>").alias("line"), vstr(a, "$.city").alias("city"),
        vstr(a, "$.state").alias("state"), vstr(a, "$.postalCode").alias("postal_code"),
        vstr(a, "$.country").alias("country"),
        _geo(a, "latitude").alias("latitude"), _geo(a, "longitude").alias("longitude")))
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        vstr(v, "$.gender").alias("gender"),
        vstr(v, "$.birthDate").alias("birth_date"),
        vget(v, "$.name", NAME_TYPE).alias("names"),
        vget(v, "$.identifier", IDENTIFIER_TYPE).alias("identifiers"),
        vget(v, "$.telecom", TELECOM_TYPE).alias("telecoms"),
        vget(v, "$.maritalStatus", "struct<text:string,coding:" +
             "array<struct<system:string,code:string,display:string>>>").alias("marital_status"),
        addresses.alias("addresses"))


def clean_nested_patients(patients: DataFrame) -> DataFrame:
    """Nested patient rows with every empty object and empty list turned to NULL."""
    return clean_nested(patients_nested(patients))
