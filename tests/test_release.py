"""Resources released for research: no identities, links and distances between dates intact."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from bundlelake.operators.release import deidentified
from bundlelake.plans import warehouse

SCHEMA = "resource_type string, resource_id string, resource string"

# Made-up people and visits.
PATIENT = {"resourceType": "Patient", "id": "p1", "name": [{"family": "Doe"}], "birthDate": "1970-03-01",
           "maritalStatus": {"text": "Married", "coding": [{"code": "M", "display": "Married"}]},
           "extension": [{"url": "u", "valueString": "x"}], "contact": []}
VISIT = ('{"resourceType":"Encounter","id":"e1","subject":{"reference":"urn:uuid:p1","display":"Doe"},'
         '"period":{"start":"2020-01-31T10:00:00Z","end":"2020-02-01"},"note":"2020-13-01","year":"2020",'
         '"size":12.340000000000000000001,"count":12345678901234567890123,"flag":true,"none":null,'
         '"part":[{"reference":"#c1"},{"id":"c1"}]}')


def key(x):
    return hashlib.sha256(f"s{x}".encode()).hexdigest()


def test_identities_go_and_links_stay(spark):
    rows = [("Patient", "p1", json.dumps(PATIENT)), ("Encounter", "e1", VISIT), ("Device", "d1", '{"id":"d1"}'),
            ("Device", "d2", "{broken"), ("Device", "d3", '{"id":"d3","on":"0001-01-01"}')]
    got = {r.release_id: r for r in deidentified(spark.createDataFrame(rows, SCHEMA), "s").collect()}
    assert set(got) == {key(r[1]) for r in rows}
    person, visit = got[key("p1")], got[key("e1")]
    assert person.patient_key == visit.patient_key == key("p1") and got[key("d1")].patient_key is None
    days = dt.timedelta(1 + int(key("p1")[:8], 16) % 365)
    assert json.loads(person.resource) == {
        "resourceType": "Patient", "id": key("p1"), "birthDate": str(dt.date(1970, 3, 1) - days),
        "maritalStatus": {"coding": [{"code": "M", "display": "Married"}]}, "extension": [{"url": "u"}]}
    parsed = json.loads(visit.resource, parse_float=str, parse_int=str)
    assert parsed == {
        "resourceType": "Encounter", "id": key("e1"), "subject": {"reference": key("p1")},
        "period": {"start": f"{dt.date(2020, 1, 31) - days}T10:00:00Z", "end": str(dt.date(2020, 2, 1) - days)},
        "note": "2020-13-01", "year": "2020", "size": "12.340000000000000000001",
        "count": "12345678901234567890123", "flag": True, "none": None,
        "part": [{"reference": key("c1")}, {"id": key("c1")}]}
    assert got[key("d2")].resource is None
    assert json.loads(got[key("d3")].resource)["on"] == "0001-01-01"


def test_whole_staging_table_is_released(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    released = warehouse.deidentified_release(spark, folder)
    staged = spark.read.parquet(f"{folder}/staged_resources.parquet")
    assert released.count() == staged.count()
    assert released.where("resource is null").count() == 0
    names = {r[0] for r in staged.where("resource_type = 'Patient'")
             .selectExpr("get_json_object(resource, '$.name[0].family')").distinct().collect() if r[0]}
    texts = [r[0] for r in released.where("resource_type = 'Patient'").select("resource").collect()]
    assert names and not any(f'"{n}"' in t for n in names for t in texts)
