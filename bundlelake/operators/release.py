"""Staged resources without identities, for research."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.fhir import parse, vstr

# Keys that name or describe a person, or number what belongs to one.
REMOVED = {"identifier", "name", "telecom", "address", "contact", "photo", "text", "data", "uid", "valueString",
           "valueAddress", "subscriberId", "serialNumber", "lotNumber", "distinctIdentifier"}
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class _Number(str):
    """A JSON number with the digits it is written with."""


def _tail(reference: str) -> str:
    return re.split(r"[/:|#]", reference)[-1]


def _moved(text: str, days: int) -> str:
    """``text`` with the date that it starts with moved back; years before 1 aren't reached."""
    found = DATE.match(text)
    if not found:
        return text
    try:
        day = dt.date.fromisoformat(found[0])
    except ValueError:
        return text
    return dt.date.fromordinal(max(day.toordinal() - days, 1)).isoformat() + text[10:]


def without_identity(value, days: int, secret: str, key: str | None = None) -> str:
    """JSON text of a parsed value found under ``key``, without identities and with moved dates."""
    if isinstance(value, dict):
        gone = REMOVED | {"display"} if "reference" in value else REMOVED
        return "{" + ",".join(f"{json.dumps(k)}:{without_identity(x, days, secret, k)}"
                              for k, x in value.items() if k not in gone) + "}"
    if isinstance(value, list):
        return "[" + ",".join(without_identity(x, days, secret, key) for x in value) + "]"
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        if key in ("id", "reference"):
            value = hashlib.sha256((secret + (value if key == "id" else _tail(value))).encode()).hexdigest()
        else:
            value = _moved(value, days)
    return json.dumps(value, ensure_ascii=False)


def deidentified(staged: DataFrame, secret: str) -> DataFrame:
    """Every staged resource with ids replaced by keyed digests, dates moved and names and notes removed.

    All dates of a patient move by the same number of days, 1 to 365, which
    follows from the patient's key; links between resources stay intact. Each
    row is rewritten on its own, without a shuffle. Text that isn't JSON gives
    a NULL resource.
    """
    def hidden(x: Column) -> Column:
        return F.sha2(F.concat(F.lit(secret), x), 256)

    @F.pandas_udf("string")
    def rewritten(resources: pd.Series, days: pd.Series) -> pd.Series:
        def one(text, moved):
            try:
                value = json.loads(text, parse_float=_Number, parse_int=_Number)
            except (TypeError, ValueError):
                return None
            return without_identity(value, int(moved), secret)

        return pd.Series([one(text, moved) for text, moved in zip(resources, days)], dtype=object)

    v = parse("resource")
    reference = F.coalesce(vstr(v, "$.subject.reference"), vstr(v, "$.patient.reference"))
    person = (F.when(F.col("resource_type") == "Patient", F.col("resource_id"))
              .otherwise(F.regexp_extract(reference, r"([^/:|#]*)$", 1)))
    keys = staged.select("resource_type", hidden(F.col("resource_id")).alias("release_id"),
                         hidden(person).alias("patient_key"), "resource")
    number = F.conv(F.substring(F.coalesce("patient_key", "release_id"), 1, 8), 16, 10).cast("long")
    return keys.withColumn("resource", rewritten("resource", (number % 365 + 1).cast("int")))
