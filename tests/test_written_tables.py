"""Jobs that make or change whole tables write them where the caller says, and never over others."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carecohort.__main__ import main
from carecohort.plans import generation
from carecohort.functions.text import is_json
from carecohort.sources.files import import_csv_dataset, reload_tables
from carecohort.streaming.claims import finished_batches, read_batches, stream_claim_totals_by_day, stream_validate_claims, write_batch


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_enrollment_writes_members_with_the_ids_of_their_enrollments(spark, small_dir, tmp_path):
    coverage = generation.enroll_members(spark, small_dir, str(tmp_path))
    members, enrollments = read(spark, str(tmp_path), "members"), read(spark, str(tmp_path), "enrollments")
    known = read(spark, small_dir, "members").select("member_id").distinct().count()
    assert members.count() == coverage.count() == known
    assert members.where("enrollment_id IS NOT NULL").join(enrollments, "enrollment_id").count() == enrollments.count() > 0
    with pytest.raises(AnalysisException):
        generation.enroll_members(spark, small_dir, str(tmp_path))


def test_calibration_writes_as_many_changes_as_it_reports(spark, small_dir, tmp_path):
    counts = generation.calibrate_rate_ratio(spark, small_dir, str(tmp_path)).agg(F.sum("added") - F.sum("deleted")).first()[0]
    holders = [read(spark, d, "member_conditions").join(read(spark, small_dir, "members").select("member_id").distinct(), "member_id")
               .join(read(spark, small_dir, "conditions").where("condition_name = 'Type 2 Diabetes'"), "condition_id")
               .select("member_id").distinct().count() for d in (small_dir, str(tmp_path))]
    assert holders[1] - holders[0] == counts


def test_target_rates_append_as_many_diagnoses_as_reported(spark, small_dir, tmp_path):
    rules = generation.apply_target_rate_rules(spark, small_dir, str(tmp_path))
    before, after = (read(spark, d, "member_conditions") for d in (small_dir, str(tmp_path)))
    assert after.count() - before.count() == rules.agg(F.sum("added")).first()[0]
    assert before.exceptAll(after.select(*before.columns)).count() == 0


def test_validation_fails_only_on_errors(spark, small_dir, tmp_path):
    status = main(small_dir, str(tmp_path))
    findings = read(spark, str(tmp_path), "findings")
    assert status == int(findings.where("severity = 'error' AND check <> 'verdict'").count() > 0)


def test_a_second_load_replaces_the_first_for_every_reader(spark, tmp_path):
    for names in (["a", "b", "b"], ["c"], ["c"]):
        table = spark.createDataFrame([(1, n) for n in names], "insurance_id long, insurance_name string")
        report = reload_tables({"insurers": table}, str(tmp_path), "reload_test").collect()
        assert [tuple(r) for r in report] == [(1, "insurers", len(names))]
        assert sorted(r[0] for r in spark.sql("SELECT insurance_name FROM reload_test.insurers").collect()) == names
    spark.sql("DROP DATABASE reload_test CASCADE")


def test_a_csv_dataset_is_read_by_its_headers(spark, tmp_path):
    # Made-up delivery: other column order, a line break in quotes, a damaged number, and records of wrong length.
    files = {"plans": 'plan_name,plan_id,insurance_id,base_rate\n"Gold\n""Plan""",1,1.0,12.50\nSilver,2,x,\\N\nshort,3\nlong,4,1,1,1\n',
             "claims": "claim_id,member_id,amount,claim_date,insurance_id\n"}
    for name, text in files.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "part.csv").write_text(text)
    found = {r["table_name"]: tuple(r)[1:] for r in import_csv_dataset(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert found["plans"] == (True, 4, 2, 2, 1) and found["claims"] == (True, 0, 0, 0, 0) and found["members"] == (False, None, None, None, None)
    plans = read(spark, str(tmp_path / "out"), "plans").orderBy("plan_id").collect()
    assert [tuple(r) for r in plans] == [(1, 'Gold\n"Plan"', 1, Decimal("12.50"), None), (2, "Silver", None, None, None)]
    damaged = read(spark, str(tmp_path / "out" / "malformed"), "plans").collect()
    assert sorted(r["malformed_record"].strip() for r in damaged) == ["long,4,1,1,1", "short,3"]


@pytest.mark.parametrize("text,valid", [('{"a":1,"a":2}', True), ('{"a":', False), ("{} x", False), ("1,2", False), ("null", True), ("{'a':1}", False),
                                        ("", False), (None, None), ('{"a":[1,{"b":"]"}]}', True), ("]", False)])
def test_json_is_valid_with_repeated_keys(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json("t")).first()[0] is valid


def test_a_replayed_batch_counts_once(spark, tmp_path):
    for batch, rows in ((0, 3), (1, 2), (1, 2)):
        write_batch(spark.range(rows), str(tmp_path), batch)
    assert read_batches(spark, str(tmp_path), "id long, batch_id long").count() == 5


def test_totals_go_on_over_several_batches(spark, small_dir, tmp_path):
    claims = read(spark, small_dir, "claims")
    for part in range(3):  # the last delivery repeats rows of the first
        claims.where(F.col("claim_id") % 2 == part % 2).repartition(1).write.mode("append").parquet(str(tmp_path / "claims.parquet"))
        if part:
            found = stream_claim_totals_by_day(spark, str(tmp_path), str(tmp_path / "out"))
    wanted = claims.distinct().groupBy("claim_date", "insurance_id").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    assert found.count() == wanted.count() and found.select("claim_date", "insurance_id", "claim_count", "claim_total").exceptAll(wanted).isEmpty()


@pytest.mark.parametrize("job,table", [(stream_claim_totals_by_day, "totals"), (stream_validate_claims, "verdicts")])
def test_files_that_have_landed_share_a_batch(spark, small_dir, tmp_path, job, table):
    read(spark, small_dir, "members").write.parquet(str(tmp_path / "members.parquet"))
    read(spark, small_dir, "claims").repartition(4).write.parquet(str(tmp_path / "claims.parquet"))
    assert not job(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert finished_batches(spark, str(tmp_path / "out" / table)).count() == 1
