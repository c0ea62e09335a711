"""The whole platform in one job gives the figures of its single parts, and a second run changes nothing."""

from __future__ import annotations

import os

from compare import norm

from bundlelake.plans import platform
from bundlelake.session import run_dir


def test_second_run_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    out = run_dir(spark, "platform-test")
    first = sorted((norm(r) for r in platform.outcomes_platform(spark, folder, out).collect()), key=repr)
    n_staged = spark.read.parquet(f"{out}/staged").count()
    second = sorted((norm(r) for r in platform.outcomes_platform(spark, folder, out).collect()), key=repr)
    assert n_staged > 0 and spark.read.parquet(f"{out}/staged").count() == n_staged
    assert first == second
    assert len({r[0] for r in first}) == len(first)
    assert all(r[9] is None if r[8] == 0 else 0 <= r[9] <= 1 for r in first)


def test_outcomes_of_each_hospital(spark):
    # Made-up stays: p1 comes back to h1 after five days, p2 has no hospital.
    encounters = spark.createDataFrame(
        [("e1", "p1", "h1", None, "finished", "IMP", "2024-01-01", "2024-01-03"),
         ("e2", "p1", "h1", None, None, "IMP", "2024-01-08", "2024-01-09"),
         ("e3", "p2", None, None, "finished", "AMB", "2024-02-01", "2024-02-01"),
         ("e4", "p3", "h2", None, "entered-in-error", "IMP", "2024-02-01", "2024-02-01")],
        "encounter_id string, patient_id string, organization_id string, practitioner_npi string, status string, "
        "encounter_class string, start_at string, end_at string") \
        .selectExpr("* except (start_at, end_at)", "timestamp(start_at) start_at", "timestamp(end_at) end_at")
    codes = spark.createDataFrame([("s", "IMP", "d")], "system string, code string, display string")
    names = spark.createDataFrame([("h1", "First"), ("h9", "Ninth")], "organization_id string, name string")
    scores = spark.createDataFrame([("e1", 0.5, True), ("e2", 0.25, False)],
                                   "encounter_id string, score double, label boolean")
    got = {r.organization_id: tuple(r)[1:] for r in
           platform.hospital_outcomes(encounters, codes, names, scores).collect()}
    assert got == {"h1": ("First", 2, 1, 120.0, 2, 1, 0.5, 2, 0.375),
                   None: (None, 1, 1, None, 0, 0, None, 0, None)}
