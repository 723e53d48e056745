"""Worked cases for draws, rates and readers at their edges."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort import streaming
from carecohort.functions.rng import poisson, uniform
from carecohort.operators.claims import claim_rate, generate_claims
from carecohort.operators.enrollment import choose_plan
from carecohort.operators.prep import enrolled_members, exposure_window
from carecohort.sources.files import write_conformed


def test_member_of_a_one_plan_insurer_gets_that_plan(spark):
    members = spark.range(1, 501).select(F.col("id").alias("member_id"), F.lit(dt.date(1930, 1, 1)).alias("dob"))
    plans = spark.createDataFrame([(1, 7)], "plan_id long, insurance_id long")
    rows = choose_plan(members, plans).collect()
    assert len(rows) == 500 and {r["plan_id"] for r in rows} == {1}


def test_claim_rate_changes_after_the_last_age_of_each_band(spark):
    ages = [17, 18, 34, 35, 75]
    people = spark.createDataFrame([(a, M.REF_DATE - dt.timedelta(days=365 * a + 1)) for a in ages], "member_id long, dob date") \
        if isinstance(M.REF_DATE, dt.date) else spark.createDataFrame(
            [(a, dt.date.fromisoformat(str(M.REF_DATE)) - dt.timedelta(days=365 * a + 1)) for a in ages], "member_id long, dob date")
    rates = {r["member_id"]: r["rate"] for r in claim_rate(people, None, False, edges=M.CLAIM_RATE_LAST_AGES).collect()}
    assert rates == {17: 3.5, 18: 2.5, 34: 2.5, 35: 3.5, 75: 9.5}


def test_claims_add_up_to_rate_times_exposure(spark, medium_dir):
    members, enrollments = (spark.read.parquet(os.path.join(medium_dir, f"{t}.parquet")) for t in ("members", "enrollments"))
    exposed = exposure_window(claim_rate(enrolled_members(members, enrollments), None, False, edges=M.CLAIM_RATE_LAST_AGES))
    expected = exposed.agg(F.sum(F.col("rate") * F.col("exposure"))).first()[0]
    assert abs(generate_claims(members, enrollments).count() - expected) < 3 * expected ** 0.5


@pytest.mark.parametrize("mean", [0.5, 90.0, 130.0, 2000.0])
def test_poisson_draws_have_the_mean_and_variance_asked_for(spark, mean):
    draws = spark.range(20_000).select(poisson(uniform("p", "id", seed=3), F.lit(mean)).alias("k"))
    m, v = draws.agg(F.avg("k"), F.variance("k")).first()
    assert abs(m - mean) < 5 * (mean / 20_000) ** 0.5 and abs(v / mean - 1) < 0.06


def test_text_that_is_no_number_becomes_null_when_written(spark, tmp_path):
    claims = spark.createDataFrame([("1", "5", "10.50", "2023-05-01", r"\N"), ("2", "abc", "x", "never", "3")],
                                   "claim_id string, member_id string, amount string, claim_date string, insurance_id string")
    write_conformed({"claims": claims}, str(tmp_path))
    rows = spark.read.parquet(str(tmp_path / "claims.parquet")).orderBy("claim_id").collect()
    assert rows[0]["member_id"] == 5 and rows[0]["insurance_id"] is None
    assert rows[1]["member_id"] is None and rows[1]["claim_date"] is None and rows[1]["insurance_id"] == 3


def test_streams_read_a_folder_as_they_read_a_file(spark, small_dir, tmp_path):
    spark.read.parquet(os.path.join(small_dir, "claims.parquet")).repartition(3).write.parquet(str(tmp_path / "claims.parquet"))
    one = streaming.stream_claim_totals_by_day(spark, small_dir).collect()
    several = streaming.stream_claim_totals_by_day(spark, str(tmp_path)).collect()
    assert sorted(map(str, one)) == sorted(map(str, several)) and one
