"""Hospital and practitioner directory loads, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundlelake.operators import directory as D
from bundlelake.sinks.writers import stored, stored_complete
from bundlelake.sources.tables import Tables


def organization_skips(files: DataFrame) -> DataFrame:
    """Directory entries that the organization load skips, with the reason."""
    return D.directory_skips(files, ["hospitals", "practitioners"], ["Organization"], ["resource_id"])


def practitioner_skips(files: DataFrame) -> DataFrame:
    """Directory entries that the practitioner load skips, with the reason."""
    return D.directory_skips(files, ["practitioners"], ["Practitioner", "PractitionerRole"],
                             ["resource_type", "resource_id"])


def load_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the organization table, first copy of each id, and the entries skipped by reason."""
    files = Tables(spark, folder).directory_files()
    return stored(D.load_organizations(files), "organizations", set_aside=organization_skips(files))


def load_practitioners(spark: SparkSession, folder: str) -> DataFrame:
    """Write Practitioner and PractitionerRole raw rows, first copy of each (type, id), and the entries skipped."""
    files = Tables(spark, folder).directory_files()
    return stored(D.load_practitioner_resources(files), "practitioners_raw", "table_name",
                  set_aside=practitioner_skips(files))


def practitioners(spark: SparkSession, folder: str) -> DataFrame:
    return D.practitioners(Tables(spark, folder).directory_files())


def practitioner_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return D.practitioner_addresses(Tables(spark, folder).directory_files())


def practitioner_telecoms(spark: SparkSession, folder: str) -> DataFrame:
    """Write every telecom contact of every directory practitioner."""
    return stored(D.practitioner_telecoms(Tables(spark, folder).directory_files()), "practitioner_telecoms")


def practitioner_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated practitioner roles; those without a role or practitioner id are set aside."""
    roles = D.practitioner_roles_all(Tables(spark, folder).directory_files())
    return stored_complete(roles, D.ROLE_REQUIRED, "practitioner_roles")
