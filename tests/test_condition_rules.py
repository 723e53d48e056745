"""Conditions, comorbidity rules and claims on worked cases, small enough to check by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.operators import claims as L
from carecohort.operators import conditions as C
from carecohort.operators.fitting import fit_settings, fitted_model

LINKS = "member_id long, condition_id long, diagnostic_date date"
RULES = ("rule_order int, triggers array<string>, target string, probability double, target_rate double, min_age int, "
         "delay_min_days int, delay_max_days int")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, "Hypertension"), (2, "Type 2 Diabetes"), (3, "COPD")], "condition_id long, condition_name string")


def members(spark, n: int, dob: dt.date = dt.date(1960, 1, 1), **columns):
    values = {"height_cm": 170.0, "weight_kg": 60.0, "smoker": 0, "drinker": 0, "housing_insecurity": 0} | columns
    return spark.range(n).select(F.col("id").alias("member_id"), F.lit(dob).alias("dob"), *[F.lit(v).alias(c) for c, v in values.items()])


def test_multipliers_shift_weights(spark, catalog):
    weights = spark.createDataFrame([("hypertension", "18-34", 0.1), ("type_2_diabetes", "18-34", 0.3)], "condition_name string, age_band string, weight double")
    multipliers = spark.createDataFrame([("smoker", "Hypertension", 7.0), ("obese", "hyper_tension", 2.0)], "factor string, condition_name string, multiplier double")
    found = {(r["age_band"], r["profile"], r["condition_id"]): r["weight"]
             for r in C.risk_weights(catalog.filter("condition_id < 3"), weights, multipliers).collect()}
    assert found["18-34", 2, 1] == pytest.approx(0.7) and found["18-34", 2, 2] == pytest.approx(0.3)
    assert found["18-34", 3, 1] == pytest.approx(1.4 / 1.7) and found["18-34", 12, 1] == pytest.approx(0.25)
    assert found["80+", 0, 1] == 0.5  # a band without weights treats all alike


def test_members_hold_as_many_conditions_as_their_age_group(spark, catalog):
    many = spark.range(100).select("id", F.concat(F.lit("c"), "id")).toDF("condition_id", "condition_name")
    weights = many.select("condition_name", F.lit("50-64").alias("age_band"), F.lit(1.0).alias("weight"))
    none = spark.createDataFrame([], "factor string, condition_name string, multiplier double")
    links = C.assign_conditions(members(spark, 20_000), many, weights, none)
    assert links.count() == links.distinct().count()
    assert abs(links.count() / 20_000 - 2.5) < 5 * math.sqrt(2.5 / 20_000)


def test_diagnoses_lie_between_first_birthday_and_reference_date(spark):
    people = members(spark, 5000).unionByName(members(spark, 1, dt.date(2023, 12, 1)).withColumn("member_id", F.lit(9999).cast("long")))
    days = C.diagnosis_dates(people.select("member_id", F.lit(1).cast("long").alias("condition_id")), people).join(people, "member_id")
    baby = days.filter("member_id = 9999").first()["diagnostic_date"]
    ages = days.filter("member_id < 9999").select(F.datediff("diagnostic_date", "dob").alias("d")).agg(F.min("d"), F.max("d"), F.avg("d")).first()
    alive = (M.REF_DATE - dt.date(1960, 1, 1)).days
    assert baby == M.REF_DATE and 365 <= ages[0] < 400 and alive - 40 < ages[1] <= alive - 1
    assert abs(ages[2] - (364 + alive) / 2) < 5 * alive / math.sqrt(12 * 5000)


def test_probability_rules_do_not_cascade_and_add_at_their_rate(spark, catalog):
    rules = spark.createDataFrame([(1, ["hypertension"], "COPD", 0.25, None, 60, 0, 0), (2, ["COPD"], "type 2 diabetes", 1.0, None, None, 0, 0),
                                   (3, ["Hypertension"], "copd", 0.5, None, None, 0, 0)], RULES)
    people = members(spark, 8000)
    links = people.select("member_id", F.lit(1).cast("long").alias("condition_id"), F.lit(dt.date(2020, 1, 1)).alias("diagnostic_date"))
    added = C.apply_probability_rules(C.match_rules(people, links, rules, catalog), rules, catalog)
    found = {(r["condition_id"], r["rule_order"]): r["count"] / 8000 for r in added.groupBy("condition_id", "rule_order").count().collect()}
    assert found.keys() == {(3, 1), (3, 3)}
    assert abs(found[3, 1] - 0.25) < 0.025 and abs(found[3, 3] - 0.75 * 0.5) < 0.027


def test_followups_wait_for_the_latest_trigger(spark, catalog):
    rules = spark.createDataFrame([(1, ["hypertension", "copd"], "type 2 diabetes", 1.0, None, None, 180, 180)], RULES)
    links = spark.createDataFrame([(0, 1, dt.date(2020, 1, 1)), (0, 3, dt.date(2021, 1, 1)), (1, 1, dt.date(2020, 1, 1)),
                                   (2, 1, dt.date(2023, 12, 1)), (2, 3, dt.date(2000, 1, 1))], LINKS)
    additions = C.apply_probability_rules(C.match_rules(members(spark, 3), links, rules, catalog), rules, catalog)
    found = {r["member_id"]: r["diagnostic_date"] for r in C.append_followups(links, additions, rules).filter("condition_id = 2").collect()}
    assert found == {0: dt.date(2021, 6, 30), 2: M.REF_DATE}


def test_conditions_shift_vital_signs(spark, catalog):
    people = spark.createDataFrame([(0, "120/80", 70, 99), (1, None, None, 89), (2, "240/100", 70, 97), (3, "n/a", 70, 97)],
                                   "member_id long, blood_pressure string, heart_rate int, blood_oxygen int")
    links = spark.createDataFrame([(0, 1, None), (1, 1, None), (1, 3, None), (2, 1, None)], LINKS)
    effects = [("systolic", "hypertension", 20.4, 0.0), ("blood_oxygen", "COPD", -5.0, 0.0), ("heart_rate", "copd", 8.0, 0.0)]
    found = {r[0]: r[1:] for r in C.adjust_vitals(people, links, catalog, effects).collect()}
    assert found == {0: ("140/80", 70, 99), 1: ("140/80", None, 88), 2: ("250/100", 70, 97), 3: ("n/a", 70, 97)}


def test_claim_amounts_follow_the_mixture(spark):
    amounts = L.claim_amounts(spark.range(50_000).withColumnRenamed("id", "claim_id"), ["claim_id"]).select(F.col("amount").cast("double").alias("a"))
    found = amounts.agg(F.min("a"), F.max("a"), F.avg((F.col("a") > 5000).cast("double")), F.percentile("a", 0.25)).first()

    def above(mu, sigma, low, x=5000):
        return 1.0 if low >= x else 0.5 * math.erfc((math.log(x) - mu) / sigma / math.sqrt(2))

    assert found[0] >= 100 and found[1] <= 250_000
    assert abs(found[2] - sum(w * above(mu, sigma, low) for _, w, mu, sigma, low, _ in M.CLAIM_TYPES)) < 0.01
    assert 180 < found[3] < 280  # mostly office visits, with a median of 250


def test_a_population_drawn_from_fitted_settings_has_the_same_prevalence(spark):
    people = members(spark, 20_000, sex="F", state="CA", employment_status=1, sleep_hours_per_night=7.0, exercise_minutes_per_week=50)
    links = people.filter("member_id % 4 = 0").select("member_id", F.lit(7).cast("long").alias("condition_id"), F.lit(M.REF_DATE).alias("diagnostic_date"))
    model, tables = fitted_model(fit_settings(people, links.unionByName(links)))
    drawn = C.hold_conditions(people, tables["prevalence"])
    assert abs(drawn.count() / 20_000 - 0.25) < 0.016 and drawn.distinct().count() == drawn.count()
    assert [g[3] for g in model.age_groups] == [0, 0, 0, 0, 0, 1, 0, 0]
    assert model.sex_shares == [("F", 1.0)] and model.exercise["median"] == 50 and model.sleep["mean"] == 7
    assert [tuple(r) for r in tables["state_weights"].collect()] == [("CA", 1.0)]
