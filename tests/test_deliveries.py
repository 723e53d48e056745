"""Two deliveries are compared row by row, and every insurer's dataset stands on its own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carecohort.operators.deliveries import compare_deliveries
from carecohort.plans.portfolio import split_dataset_by_insurer
from carecohort.sources.tables import read_tables

FACILITIES = "facility_id long, npi string, name string"
LINKS = "member_id long, condition_id long"


def test_changes_are_counted_and_written_with_both_versions(spark, tmp_path):
    """Made-up facilities and diagnoses, some of them delivered twice."""
    first = {"facilities": spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, None, None)], FACILITIES),
             "member_conditions": spark.createDataFrame([(1, 1), (1, 2), (None, 2)], LINKS)}
    second = {"facilities": spark.createDataFrame([(4, None, None), (3, "c", None), (2, "B", "x"), (2, "B", "x"), (5, "e", "z")], FACILITIES),
              "member_conditions": spark.createDataFrame([(None, 2), (1, 3)], LINKS), "plans": spark.createDataFrame([], "plan_id long")}
    there = {r[0]: tuple(r)[1:] for r in compare_deliveries(first, second, str(tmp_path / "a")).collect()}
    assert there == {"facilities": (4, 4, 1, 2, 1, 1, ["name", "npi"]), "member_conditions": (3, 2, 1, 0, 2, 1, []), "plans": (0, 0, 0, 0, 0, 0, [])}
    back = {r[0]: tuple(r)[1:] for r in compare_deliveries(second, first, str(tmp_path / "b")).collect()}
    assert back["facilities"] == (4, 4, 1, 2, 1, 1, ["name", "npi"]) and back["member_conditions"] == (2, 3, 1, 0, 1, 2, [])
    rows = spark.read.parquet(str(tmp_path / "a" / "facilities.parquet")).collect()
    assert {(r.change, r.before and r.before.name, r.after and r.after.name) for r in rows} == {
        ("removed", None, None), ("changed", "x", "x"), ("changed", "y", None), ("added", None, "z")}


def test_every_reference_of_an_insurers_dataset_has_its_target(spark, small_dir, tmp_path):
    split_dataset_by_insurer(spark, small_dir, str(tmp_path))
    t = read_tables(spark, str(tmp_path))
    assert len(t) == 8 and len([d for d in os.listdir(tmp_path / "plans.parquet") if d.startswith("insurer=")]) > 1
    for child, key, parent in [("members", "enrollment_id", "enrollments"), ("members", "facility_id", "facilities"), ("claims", "member_id", "members"),
                               ("enrollments", "plan_id", "plans"), ("member_conditions", "condition_id", "conditions"),
                               ("member_conditions", "member_id", "members"), ("members", "insurance_id", "insurers")]:
        assert t[child].where(F.col(key).isNotNull()).join(t[parent], [key, "insurer"], "left_anti").isEmpty(), (child, key)
    for name, key in [("members", "member_id"), ("plans", "plan_id"), ("enrollments", "enrollment_id"), ("claims", "claim_id")]:
        assert t[name].groupBy(key).agg(F.count_distinct("insurer").alias("n")).where("n > 1").isEmpty()
