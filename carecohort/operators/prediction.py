"""Predict which covered members will file a claim, from what is known on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import CLAIM_BAND_LABELS, age_years, claim_band
from carecohort.operators.prep import distinct_rows

# Days of claims and coverage that a prediction looks back on.
HISTORY = 180

BANDS = [f"band_{k}" for k in range(1, len(CLAIM_BAND_LABELS))]
SIGNS = [*BANDS, "conditions", "recent", "claims", "covered", "unseen"]


def known_on(day: dt.date, members: DataFrame, enrollments: DataFrame, member_conditions: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per member covered on ``day`` with the signs of a coming claim, all from before that day.

    Claims and diagnoses are counted per member before they are joined, so a
    member with very many of them is one row.
    """
    date = F.lit(day)
    covered = (distinct_rows(enrollments, "enrollment_id", "start_date", "end_date")
               .where((F.col("start_date") <= date) & (F.col("end_date").isNull() | (F.col("end_date") > date))))
    people = distinct_rows(members.where("enrollment_id IS NOT NULL"), "member_id", "dob", "enrollment_id").join(covered, "enrollment_id")
    held = (member_conditions.where(F.col("diagnostic_date") < date).groupBy("member_id")
            .agg(F.count_distinct("condition_id").alias("n_conditions")))
    age_of_claim = F.datediff(date, "claim_date")
    past = (distinct_rows(claims.where(age_of_claim.between(1, HISTORY)), "claim_id", "member_id", "claim_date").groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("n_claims"), F.count_if(age_of_claim <= HISTORY // 2).alias("n_recent")))
    band = claim_band(age_years(F.col("dob"), day))
    share = F.least(F.datediff(date, "start_date"), F.lit(HISTORY)) / F.lit(HISTORY)
    count = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("n_conditions", "n_claims", "n_recent")}
    return (people.join(held, "member_id", "left").join(past, "member_id", "left")
            .select("member_id", *[F.coalesce((band == label).cast("double"), F.lit(0.0)).alias(name) for name, label in zip(BANDS, CLAIM_BAND_LABELS[1:])],
                    F.log1p(count["n_conditions"]).alias("conditions"), F.log1p(count["n_recent"]).alias("recent"),
                    F.log1p(count["n_claims"]).alias("claims"), share.alias("covered"),
                    # No claim says more about a member who was covered for long.
                    F.when(count["n_claims"] == 0, share).otherwise(0.0).alias("unseen")))


def predict_claimants(day: dt.date, members: DataFrame, enrollments: DataFrame, member_conditions: DataFrame, claims: DataFrame,
                      days: int = 92) -> DataFrame:
    """``probability`` that a member covered on ``day`` has a claim within ``days`` from then on.

    A logistic regression learns from the period of the same length that ends
    the day before: who was covered at its start, what was known then, and who
    filed a claim in it. Nothing dated on or after ``day`` is used. Without
    both claimants and others to learn from, everyone gets their share.
    """
    start = day - dt.timedelta(days=days)
    tables = (members, enrollments, member_conditions, claims)
    filed = claims.where((F.col("claim_date") >= F.lit(start)) & (F.col("claim_date") < F.lit(day))).select("member_id", F.lit(1.0).alias("filed")).distinct()
    signs = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    lessons = signs.transform(known_on(start, *tables).join(filed, "member_id", "left").fillna(0.0, ["filed"])).select("signs", "filed")
    now = known_on(day, *tables)
    share = lessons.agg(F.avg("filed")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("member_id", F.lit(share or 0.0).alias("probability"))
    model = LogisticRegression(featuresCol="signs", labelCol="filed", regParam=1e-4, maxIter=50).fit(lessons)
    score = sum((F.lit(float(weight)) * F.col(sign) for sign, weight in zip(SIGNS, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("member_id", (1 / (1 + F.exp(-score))).alias("probability"))
