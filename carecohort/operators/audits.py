"""Declared table constraints and plausibility bounds as findings.

Constraints follow the table definitions: NOT NULL, UNIQUE keys, the
member-condition composite key, enumerations, text lengths, JSON validity
and value checks. A value check that evaluates to NULL passes, as in SQL.
All checks of one table run in one aggregate; uniqueness is a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years
from carecohort.functions.text import is_json
from carecohort.operators.findings import RowRules, evaluate, finding, finding_row, union_all
from carecohort.operators.prep import holders_of

_STATE = r"\A[A-Z]{2}\z"
_PRESSURE = r"\A[0-9]{2,3}/[0-9]{2,3}\z"


def _between(c, lo, hi):
    return (F.col(c) >= lo) & (F.col(c) <= hi)


# (table, subject, predicate that must hold; NULL result passes).
def nn(c):
    return F.col(c).isNotNull()


def _row_rules():
    return {
        "insurers": [("not_null:insurance_id", nn("insurance_id")), ("not_null:insurance_name", nn("insurance_name")),
                     ("length:insurance_name", F.length("insurance_name") <= 255), ("json:contact_info", is_json("contact_info"))],
        "plans": [("not_null:plan_id", nn("plan_id")), ("not_null:plan_name", nn("plan_name")),
                  ("not_null:insurance_id", nn("insurance_id")), ("not_null:base_rate", nn("base_rate")),
                  ("not_null:deductable", nn("deductable")), ("length:plan_name", F.length("plan_name") <= 255),
                  ("check:base_rate_nonneg", F.col("base_rate") >= 0), ("check:deductable_nonneg", F.col("deductable") >= 0)],
        "facilities": [("not_null:facility_id", nn("facility_id")), ("not_null:name", nn("name")), ("not_null:state", nn("state")),
                       ("length:npi", F.length("npi") <= 10), ("length:name", F.length("name") <= 255),
                       ("check:state_pattern", F.col("state").rlike(_STATE)), ("json:contact_info", is_json("contact_info"))],
        "conditions": [("not_null:condition_id", nn("condition_id")), ("not_null:condition_name", nn("condition_name")),
                       ("length:condition_name", F.length("condition_name") <= 255)],
        "members": [("not_null:member_id", nn("member_id")), ("not_null:dob", nn("dob")), ("not_null:sex", nn("sex")),
                    ("not_null:state", nn("state")), ("enum:sex", F.col("sex").isin("F", "M", "O")),
                    ("check:state_pattern", F.col("state").rlike(_STATE)),
                    ("check:weight_positive", F.col("weight_kg") > 0), ("check:height_positive", F.col("height_cm") > 0),
                    ("check:heart_rate_range", _between("heart_rate", 20, 300)),
                    ("length:blood_pressure", F.length("blood_pressure") <= 15),
                    ("check:blood_pressure_pattern", F.col("blood_pressure").rlike(_PRESSURE)),
                    ("check:blood_oxygen_range", _between("blood_oxygen", 0, 100)),
                    ("check:smoker_flag", F.col("smoker").isin(0, 1)), ("check:drinker_flag", F.col("drinker").isin(0, 1)),
                    ("check:housing_flag", F.col("housing_insecurity").isin(0, 1)),
                    ("check:employment_flag", F.col("employment_status").isin(0, 1)),
                    ("check:sleep_range", _between("sleep_hours_per_night", 0, 24)),
                    ("check:exercise_range", F.col("exercise_minutes_per_week") <= 10080)],
        "enrollments": [("not_null:enrollment_id", nn("enrollment_id")), ("not_null:coverage_tier", nn("coverage_tier")),
                        ("not_null:start_date", nn("start_date")), ("not_null:state", nn("state")),
                        ("not_null:plan_id", nn("plan_id")), ("not_null:premium", nn("premium")),
                        ("length:coverage_tier", F.length("coverage_tier") <= 50),
                        ("check:premium_nonneg", F.col("premium") >= 0),
                        ("check:dates", F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))),
                        ("check:state_pattern", F.col("state").rlike(_STATE))],
        "member_conditions": [("not_null:member_id", nn("member_id")), ("not_null:condition_id", nn("condition_id")),
                              ("not_null:diagnostic_date", nn("diagnostic_date"))],
        "claims": [("not_null:claim_id", nn("claim_id")), ("not_null:member_id", nn("member_id")),
                   ("not_null:amount", nn("amount")), ("not_null:claim_date", nn("claim_date")),
                   ("not_null:insurance_id", nn("insurance_id")), ("check:amount_nonneg", F.col("amount") >= 0)],
    }


# Unique keys: (table, subject, columns).
UNIQUE_KEYS = [
    ("insurers", "primary_key", ["insurance_id"]), ("insurers", "unique:insurance_name", ["insurance_name"]),
    ("plans", "primary_key", ["plan_id"]), ("plans", "unique:insurance_id,plan_name", ["insurance_id", "plan_name"]),
    ("facilities", "primary_key", ["facility_id"]), ("conditions", "primary_key", ["condition_id"]),
    ("conditions", "unique:condition_name", ["condition_name"]), ("members", "primary_key", ["member_id"]),
    ("enrollments", "primary_key", ["enrollment_id"]),
    ("member_conditions", "primary_key", ["member_id", "condition_id", "diagnostic_date"]),
    ("claims", "primary_key", ["claim_id"]),
]


def check_constraints(tables: dict[str, DataFrame], check: str = "check_constraints") -> DataFrame:
    """One finding per declared constraint: n = rows that break it (for keys, rows beyond the first)."""
    frames = evaluate(tables, [RowRules(table, {f"r{k}": F.count_if(~F.coalesce(holds, F.lit(True))) for k, (_, holds) in enumerate(rules)},
                                        [finding_row(check, table, subject, F.col(f"r{k}")) for k, (subject, _) in enumerate(rules)])
                               for table, rules in _row_rules().items()])
    for table, subject, cols in UNIQUE_KEYS:
        if table not in tables:
            continue
        all_set = F.lit(True)
        for c in cols:
            all_set = all_set & F.col(c).isNotNull()
        per_key = tables[table].where(all_set).groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
        agg = per_key.agg(F.coalesce(F.sum(F.col("cnt") - 1), F.lit(0)).alias("n"))
        frames.append(finding(agg, check, table, subject, F.col("n")))
    return union_all(frames, next(iter(tables.values())).sparkSession if tables else None)


def check_metric_bounds(tables: dict[str, DataFrame], check: str = "check_metric_bounds") -> DataFrame:
    """Headline figures against plausibility bounds (warnings outside them).

    Diabetes rate in (0.095, 0.115); hypertension among members 65+ in
    (0.60, 0.75); COPD oxygen at least 1.5 below the rest; mean claim in
    (1000, 5000); members with more than 10 claims hold more than 3
    conditions on average.
    """
    m = tables["members"].dropDuplicates(["member_id"])
    mc = tables["member_conditions"]
    cond = tables["conditions"]
    claims = tables["claims"]
    diab = holders_of(mc, cond, "Type 2 Diabetes").withColumn("diab", F.lit(True))
    hyp = holders_of(mc, cond, "Hypertension").withColumn("hyp", F.lit(True))
    copd = holders_of(mc, cond, "COPD").withColumn("copd", F.lit(True))
    x = (m.select("member_id", "dob", "blood_oxygen")
         .join(diab, "member_id", "left").join(hyp, "member_id", "left").join(copd, "member_id", "left"))
    old = age_years(F.col("dob")) >= 65
    a = x.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("diab").isNotNull()).alias("nd"),
              F.count_if(old).alias("n_old"), F.count_if(old & F.col("hyp").isNotNull()).alias("n_old_h"),
              F.count_if(F.col("copd").isNotNull()).alias("n_copd"),
              F.avg(F.when(F.col("copd").isNotNull(), F.col("blood_oxygen"))).alias("ox1"),
              F.avg(F.when(F.col("copd").isNull(), F.col("blood_oxygen"))).alias("ox0"))
    frames = []
    r = F.try_divide(F.col("nd").cast("double"), F.col("n").cast("double"))
    frames.append(finding(a, check, "members", "diabetes_rate", F.col("nd"),
                          F.when(r.isNull(), "skip").when((r > 0.095) & (r < 0.115), "info").otherwise("warning"), r))
    r = F.try_divide(F.col("n_old_h").cast("double"), F.col("n_old").cast("double"))
    frames.append(finding(a, check, "members", "elderly_hypertension_rate", F.col("n_old_h"),
                          F.when(r.isNull(), "skip").when((r > 0.60) & (r < 0.75), "info").otherwise("warning"), r))
    gap = F.col("ox0") - F.col("ox1")
    frames.append(finding(a, check, "members", "copd_oxygen_gap", F.col("n_copd"),
                          F.when(gap.isNull(), "skip").when(gap > 1.5, "info").otherwise("warning"), gap))
    c = claims.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("amount").cast("double")).alias("mean"))
    frames.append(finding(c, check, "claims", "mean_claim", F.col("n"),
                          F.when(F.col("mean").isNull(), "skip").when((F.col("mean") > 1000) & (F.col("mean") < 5000), "info")
                          .otherwise("warning"), F.col("mean")))
    heavy = (claims.groupBy("member_id").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 10)
             .join(mc.groupBy("member_id").agg(F.countDistinct("condition_id").alias("k")), "member_id", "left"))
    h = heavy.agg(F.count(F.lit(1)).alias("n"), F.avg(F.coalesce(F.col("k"), F.lit(0))).alias("avg_k"))
    frames.append(finding(h, check, "claims", "heavy_user_conditions", F.col("n"),
                          F.when(F.col("n") == 0, "skip").when(F.col("avg_k") > 3, "info").otherwise("warning"), F.col("avg_k")))
    return union_all(frames)

