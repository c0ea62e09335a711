"""Queries compared with plain Python over the parsed resources of the small table sets."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from bundlelake.plans import analytics, directory, resources, warehouse

from compare import norm


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def staged(folder) -> dict[str, list[tuple[str, dict]]]:
    """(id, resource) of every staged row by type."""
    found = defaultdict(list)
    path = os.path.join(folder, "staged_resources.parquet")
    for kind, key, text in duckdb.sql(
            f"SELECT resource_type, resource_id, resource FROM read_parquet('{path}')").fetchall():
        found[kind].append((key, json.loads(text)))
    return found


def at(x, *path):
    """The value at ``path``; None where a step is missing or has another shape."""
    for step in path:
        if isinstance(step, int):
            x = x[step] if isinstance(x, list) and len(x) > step else None
        else:
            x = x.get(step) if isinstance(x, dict) else None
    return x


def short(reference):
    return None if reference is None else re.split(r"[/:|]", reference)[-1]


def when(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def coding(concept):
    return at(concept[0] if isinstance(concept, list) and concept else concept, "coding", 0)


def rows_of(df, *columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def same(df, want, *columns):
    assert rows_of(df, *columns) == sorted((tuple(norm(x) for x in w) for w in want), key=repr)


def test_allergies(spark, folder, staged):
    want = [(k, short(at(r, "patient", "reference")), r.get("category") or None, at(coding(r.get("code")), "code"),
             at(coding(r.get("clinicalStatus")), "code"), when(r.get("recordedDate")))
            for k, r in staged["AllergyIntolerance"]]
    same(resources.allergies(spark, folder), want,
         "allergy_id", "patient_id", "categories", "code", "clinical_status", "recorded_at")


def test_imaging_studies_and_provenances(spark, folder, staged):
    want = [(k, r.get("numberOfSeries"), r.get("numberOfInstances"), when(r.get("started")),
             [at(s, "modality", "code") for s in r.get("series") or []] or None) for k, r in staged["ImagingStudy"]]
    same(resources.imaging_studies(spark, folder), want,
         "study_id", "n_series", "n_instances", "started", "modality_codes")
    want = [(k, [at(x, "reference") for x in r.get("target") or []] or None, when(r.get("recorded")),
             [at(x, "who", "reference") for x in r.get("agent") or []] or None) for k, r in staged["Provenance"]]
    same(resources.provenances(spark, folder), want, "provenance_id", "target_refs", "recorded", "agent_refs")


def test_flat_eobs(spark, folder, staged):
    def performers(info):
        found = info.get("performer") or []
        return [at(p, "actor", "reference") for p in (found if isinstance(found, list) else [found])]

    want = [(k, at(r, "patient", "reference"), when(r.get("created")),
             [at(i, "provider", "reference") for i in r.get("insurance") or [] if i.get("provider")],
             [(s.get("resourceType"), s.get("id"), s.get("status"), s.get("intent"), at(s, "subject", "reference"),
               at(s, "requester", "reference"), performers(s)) for s in r.get("supportingInfo") or []])
            for k, r in staged["ExplanationOfBenefit"]]
    same(resources.flat_eobs(spark, folder), want, "eob_id", "patient_ref", "created", "insurer_refs", "extracted_info")


def test_patient_json_columns_hold_the_flat_values(spark, folder):
    flat = {r.patient_id: r for r in resources.flat_patients(spark, folder).collect()}
    rows = resources.patient_json_columns(spark, folder).collect()
    assert len(rows) == len(flat)
    for r in rows:
        for c in ("race", "ethnicity", "birth_place"):
            text = flat[r.patient_id][c]
            assert json.loads(r[c]) == ({} if text is None else {"text": text})


def test_practitioner_telecoms(spark, folder):
    path = os.path.join(folder, "directory_files.parquet")
    first = {}
    for (body,) in duckdb.sql(f"SELECT body FROM read_parquet('{path}') WHERE folder = 'practitioners' "
                              "ORDER BY file_path").fetchall():
        try:
            entries = json.loads(body).get("entry") or []
        except ValueError:
            continue
        for r in (at(e, "resource") for e in entries):
            if at(r, "resourceType") == "Practitioner" and r.get("id"):
                first.setdefault(r["id"], r)
    want = [(k, i, t.get("system"), t.get("value"), t.get("use"))
            for k, r in first.items() for i, t in enumerate(r.get("telecom") or [])]
    same(directory.practitioner_telecoms(spark, folder), want,
         "practitioner_id", "telecom_pos", "system", "value", "use")


def test_claim_settlement(spark, folder, staged):
    claims = dict(staged["Claim"])
    benefits = defaultdict(list)
    for _, r in staged["ExplanationOfBenefit"]:
        if short(at(r, "claim", "reference")):
            benefits[short(at(r, "claim", "reference"))].append(r)

    def total(values):
        values = [v for v in values if v is not None]
        return float(sum(values)) if values else None

    def adjudicated(found, code):
        return total(at(a, "amount", "value") for r in found for i in r.get("item") or []
                     for a in i.get("adjudication") or []
                     if any(at(c, "code") == code for c in at(a, "category", "coding") or []))

    want = []
    for key in claims.keys() | benefits.keys():
        billed, found = at(claims.get(key), "total", "value"), benefits[key]
        paid = total(at(r, "payment", "amount", "value") for r in found)
        want.append((key, key in claims, short(at(claims.get(key), "patient", "reference")), len(found),
                     None if billed is None else float(billed), adjudicated(found, "submitted"),
                     adjudicated(found, "benefit"), paid, paid / billed if billed and paid is not None else None))
    same(analytics.claim_settlement(spark, folder), want, "claim_id", "is_staged", "patient_id", "n_benefits",
         "billed", "submitted", "covered", "paid", "paid_share")


def test_cost_by_demographics(spark, folder, staged):
    people = {r.patient_id: r for r in resources.flat_patients(spark, folder).collect()}
    states = {k: at(r, "address", 0, "state") for k, r in staged["Patient"]}
    groups = defaultdict(lambda: [set(), 0, 0.0])
    for _, r in staged["Claim"]:
        who = short(at(r, "patient", "reference"))
        if who is None:
            continue
        p, start = people.get(who), when(at(r, "billablePeriod", "start"))
        band = None
        if p and start and re.fullmatch(r"\d{4}-\d\d-\d\d", p.birth_date or ""):
            born = dt.date.fromisoformat(p.birth_date)
            age = start.year - born.year - ((start.month, start.day) < (born.month, born.day))
            band = f"{age // 10 * 10}-{age // 10 * 10 + 9}" if age >= 0 else None
        values = {"gender": p and ((p.gender or "").strip().lower() or None), "age_band": band, "race": p and p.race,
                  "ethnicity": p and p.ethnicity, "marital_status": p and p.marital_status, "state": states.get(who)}
        for group in values.items():
            groups[group][0].add(who)
            groups[group][1] += 1
            groups[group][2] += at(r, "total", "value") or 0
    got = {(r.dimension, r.value): r for r in analytics.cost_by_demographics(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, (who, n, cost) in groups.items():
        assert (got[key].n_patients, got[key].n_claims) == (len(who), n), key
        assert got[key].total_cost == pytest.approx(cost)
        assert got[key].cost_per_patient == pytest.approx(cost / len(who))


def test_patient_timeline(spark, folder, staged):
    times = {"Encounter": ("period", "start"), "Condition": ("onsetDateTime",), "Observation": ("effectiveDateTime",),
             "DiagnosticReport": ("effectiveDateTime",), "MedicationAdministration": ("effectiveDateTime",),
             "Procedure": ("performedPeriod", "start"), "MedicationRequest": ("authoredOn",),
             "Immunization": ("occurrenceDateTime",), "ImagingStudy": ("started",),
             "AllergyIntolerance": ("recordedDate",)}
    codes = {"Encounter": "type", "Immunization": "vaccineCode", "MedicationRequest": "medicationCodeableConcept",
             "MedicationAdministration": "medicationCodeableConcept", "ImagingStudy": "-"}
    events = defaultdict(list)
    for kind, path in times.items():
        for k, r in staged[kind]:
            who = short(at(r, "subject", "reference") or at(r, "patient", "reference"))
            visit = k if kind == "Encounter" else short(at(r, "encounter", "reference") or at(r, "context", "reference"))
            if who is not None:
                t = when(at(r, *path))
                events[who].append((t is None, t or dt.datetime.max, kind, k, t, visit,
                                    at(coding(r.get(codes.get(kind, "code"))), "code"), r.get("status")))
    want = [(who, no, e[4], *e[2:4], *e[5:]) for who, found in events.items()
            for no, e in enumerate(sorted(found, key=lambda e: e[:4]), 1)]
    same(analytics.patient_timeline(spark, folder), want, "patient_id", "event_no", "event_at", "resource_type",
         "resource_id", "encounter_id", "code", "status")


def test_utilization_dashboard(spark, folder, staged):
    got = {(r.level, r.year, r.organization_id, r.encounter_class): r
           for r in analytics.utilization_dashboard(spark, folder).collect() if "specialty" not in r.level}
    groups = defaultdict(lambda: [0, set()])
    for _, r in staged["Encounter"]:
        if r.get("status") != "entered-in-error":
            start = when(at(r, "period", "start"))
            dims = {"year": start and start.year, "organization_id": short(at(r, "serviceProvider", "reference")),
                    "encounter_class": at(r, "class", "code")}
            for mask in range(8):
                kept = [d for i, d in enumerate(dims) if mask >> i & 1]
                group = groups[(",".join(kept), *[dims[d] if d in kept else None for d in dims])]
                group[0] += 1
                group[1].add(short(at(r, "subject", "reference")))
    assert {k: (r.n_encounters, r.n_patients) for k, r in got.items()} == {
        k: (n, len(who - {None})) for k, (n, who) in groups.items()}
    for r in analytics.wait_time(spark, folder).collect():
        assert got["organization_id", None, r.organization_id, None].avg_wait_hours == pytest.approx(r.avg_wait_hours)
    for r in analytics.readmission_rate_by_org(spark, folder).collect():
        row = got["organization_id", None, r.organization_id, None]
        assert (row.n_stays, row.n_readmitted) == (r.n_index, r.n_readmitted)


def test_words_before_readmission(spark, folder):
    stays = {r.encounter_id: r.readmitted for r in analytics.readmission_30d(spark, folder).collect()}
    words = defaultdict(set)
    for r in resources.document_references(spark, folder).collect():
        for ref in r.encounter_refs or []:
            if short(ref) in stays:
                words[short(ref)] |= {w.lower() for w in re.findall(r"[^\W\d_]+", r.note_text or "")}
    words = {k: w for k, w in words.items() if w}
    total = Counter(stays[k] for k in words)
    count = Counter((w, stays[k]) for k, found in words.items() for w in found)
    want = []
    for w in {w for w, _ in count}:
        shares = [count[w, again] / total[again] if total[again] else None for again in (True, False)]
        want.append((w, count[w, True], count[w, False], *shares,
                     shares[0] / shares[1] if shares[0] is not None and shares[1] else None))
    same(analytics.words_before_readmission(spark, folder), want,
         "word", "n_readmitted", "n_other", "share_readmitted", "share_other", "lift")


def test_field_profile(spark, folder, staged):
    def walk(x, path):
        if path:
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
            yield path, kind.get(type(x), "number")
        for key, y in x.items() if isinstance(x, dict) else [("[]", y) for y in x] if isinstance(x, list) else []:
            yield from walk(y, path + key if key == "[]" and isinstance(x, list) else f"{path}.{key}".lstrip("."))

    want = []
    for kind, found in staged.items():
        counts = [Counter(walk(r, "")) for _, r in found]
        for key in set().union(*counts):
            n = sum(key in c for c in counts)
            want.append((kind, *key, n, sum(c[key] for c in counts), n / len(found)))
    same(analytics.field_profile(spark, folder), want, "resource_type", "path", "kind", "n_resources", "n_values", "share")


def test_curated_load_report(spark, folder, staged):
    needed = {"conditions": ("Condition", "subject", "encounter"), "observations": ("Observation", "subject"),
              "encounter": ("Encounter", "subject"), "diagnostic_reports": ("DiagnosticReport", "subject"),
              "procedures": ("Procedure", "subject"), "medication_requests": ("MedicationRequest", "subject"),
              "medication_administration": ("MedicationAdministration", "subject"),
              "eobs": ("ExplanationOfBenefit", "patient"), "patients": ("Patient",), "claims": ("Claim",),
              "care_teams": ("CareTeam",), "devices": ("Device",), "medications": ("Medication",)}
    read = {name: [[k, *[at(r, f, "reference") for f in fields]] for k, r in staged[kind]]
            for name, (kind, *fields) in needed.items()}
    read["diagnostic_report_observations"] = [
        [k, at(x, "reference")] for k, r in staged["DiagnosticReport"] for x in r.get("result") or []]
    read["care_team_participants"] = [
        [k, at(x, "member", "reference")] for k, r in staged["CareTeam"] for x in r.get("participant") or []]
    read["eob_items"] = [[k] for k, r in staged["ExplanationOfBenefit"] for _ in r.get("item") or []]
    got = {r.table_name: (r.n_read, r.n_loaded, r.n_set_aside)
           for r in warehouse.curated_load_report(spark, folder).collect()}
    assert got.keys() == read.keys() | {"practitioner_roles", "organizations"}
    for name, rows in read.items():
        loaded = sum(all(row) for row in rows)
        assert got[name] == (len(rows), loaded, len(rows) - loaded), name


def test_eob_items_and_medication_requests(spark, folder, staged):
    want = [(k, i, x.get("sequence"), at(coding(x.get("productOrService")), "code"), at(x, "net", "value"),
             short(at(x, "encounter", 0, "reference")))
            for k, r in staged["ExplanationOfBenefit"] for i, x in enumerate(r.get("item") or [])]
    want = [(*w[:4], None if w[4] is None else float(w[4]), w[5]) for w in want]
    same(resources.eob_items(spark, folder), want,
         "eob_id", "item_pos", "sequence", "product_code", "net_value", "encounter_id")
    want = [(k, r.get("status"), at(coding(r.get("medicationCodeableConcept")), "code"),
             short(at(r, "subject", "reference")), when(r.get("authoredOn")), at(r, "dosageInstruction", 0, "text"))
            for k, r in staged["MedicationRequest"]]
    same(resources.medication_requests(spark, folder), want, "medrequest_id", "status", "medication_code",
         "subject_patient_id", "authored_on", "dosage_text")


def test_curated_observations_and_procedures(spark, folder, staged):
    def number(x):
        return None if x is None else float(x)

    want = [(k, short(at(r, "subject", "reference")), at(coding(r.get("code")), "code"),
             number(at(r, "valueQuantity", "value")), when(r.get("effectiveDateTime")))
            for k, r in staged["Observation"] if at(r, "subject", "reference")]
    same(resources.curated_observations(spark, folder), want,
         "observation_id", "patient_id", "code", "value_numeric", "effective_at")
    want = [(k, at(coding(r.get("code")), "code"), short(at(r, "subject", "reference")),
             short(at(r, "encounter", "reference"))) for k, r in staged["Procedure"]]
    same(resources.procedures(spark, folder), want, "procedure_id", "code", "subject_patient_id", "encounter_id")
