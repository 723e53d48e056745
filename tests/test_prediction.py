"""Predicted claimants against what the next quarter brought, and independence of anything later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carecohort.functions.dates import age_years
from carecohort.operators.prediction import predict_claimants
from carecohort.sources.tables import read_tables

DAY = dt.date(2023, 10, 1)
TABLES = ["members", "enrollments", "member_conditions", "claims"]


def test_predictions_fit_the_quarter_they_did_not_see(spark, medium_dir):
    t = read_tables(spark, medium_dir, TABLES)
    filed = t["claims"].where("claim_date BETWEEN DATE'2023-10-01' AND DATE'2023-12-31'").select("member_id", F.lit(1).alias("filed")).distinct()
    rows = (predict_claimants(DAY, **t).join(t["members"].select("member_id", age_years(F.col("dob"), DAY).alias("age")).distinct(), "member_id")
            .join(filed, "member_id", "left").fillna(0, ["filed"]).toPandas())
    assert rows.member_id.is_unique and rows.probability.between(0, 1).all() and len(rows) > 5_000
    for low, high in [(-200, 200), (0, 17), (18, 34), (35, 49), (50, 64), (65, 200)]:
        band = rows[rows.age.between(low, high)]
        assert abs(band.probability.mean() - band.filed.mean()) < 0.03 + 2 / len(band) ** 0.5, (low, band.probability.mean(), band.filed.mean())
    ranks, claimants = rows.probability.rank(), rows.filed.sum()
    wins = (ranks[rows.filed == 1].sum() - claimants * (claimants + 1) / 2) / (claimants * (len(rows) - claimants))
    assert wins > 0.62, wins


def test_later_events_change_nothing(spark, small_dir):
    t = read_tables(spark, small_dir, TABLES)
    later = F.lit("2023-10-01").cast("date")
    changed = t | {
        "claims": t["claims"].where(F.col("claim_date") < later), "member_conditions": t["member_conditions"].where(F.col("diagnostic_date") < later),
        "enrollments": t["enrollments"].withColumn("end_date", F.when(F.col("end_date") > later, F.date_add("end_date", 50)).otherwise(F.col("end_date")))}
    before = {r.member_id: r.probability for r in predict_claimants(DAY, **t).collect()}
    after = {r.member_id: r.probability for r in predict_claimants(DAY, **changed).collect()}
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-6 for k in before)
    nothing = {name: table.limit(0) for name, table in t.items()}
    assert predict_claimants(DAY, **nothing).count() == 0
