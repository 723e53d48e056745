"""Validation jobs: structural, cohort and audit checks over a dataset folder.

Each job reads the tables it needs (absent tables skip their checks) and
returns findings (check, table_name, subject, severity, n, observed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import checks as C
from carecohort.session import work_dir
from carecohort.sources.files import save_table
from carecohort.sources.tables import DATASET_TABLES, read_tables


def _tables(spark: SparkSession, data_dir: str, names=None):
    return read_tables(spark, data_dir, names or DATASET_TABLES)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_row_counts(_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_primary_keys(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_foreign_keys(_tables(spark, data_dir))


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_patterns(_tables(spark, data_dir, ["members"]))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_ranges(_tables(spark, data_dir, ["members", "claims"]))


def check_period_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_period_order(_tables(spark, data_dir, ["enrollments"]))


def check_after_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_after_birth(_tables(spark, data_dir, ["member_conditions", "members"]))


def check_events_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_events_in_period(_tables(spark, data_dir, ["claims", "members", "enrollments"]))


def check_insurer_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_insurer_chain(_tables(spark, data_dir, ["members", "enrollments", "plans", "claims"]))


def check_rare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_rare_rows(_tables(spark, data_dir, ["members"]))


def rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rate_ratio(_tables(spark, data_dir, ["members", "member_conditions", "conditions"]))


def cooccurrence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cooccurrence_rate(_tables(spark, data_dir, ["member_conditions", "conditions"]))


def cohort_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_mean_gap(_tables(spark, data_dir, ["members", "member_conditions", "conditions"]))


def utilization_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.utilization_ratio(_tables(spark, data_dir, ["claims", "member_conditions"]))


def validate_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All structural findings and the verdict, also written as table ``findings`` into ``out_dir`` or a new work folder."""
    return save_table(C.validate_dataset(_tables(spark, data_dir)), out_dir or work_dir(spark, "validation"), "findings")


def _f(check, table, subject, n, severity=None, observed="NULL"):
    sev = severity or f"CASE WHEN ({n}) > 0 THEN 'error' ELSE 'info' END"
    return (f"SELECT '{check}' AS \"check\", '{table}' AS table_name, '{subject}' AS subject, {sev} AS severity, "
            f"CAST({n} AS BIGINT) AS n, CAST({observed} AS DOUBLE) AS observed")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH g AS (SELECT {key} AS k, count(*) AS cnt FROM {table} GROUP BY 1) "
    + _f("check_primary_keys", table, "null_key", "coalesce((SELECT sum(cnt) FROM g WHERE k IS NULL), 0)")
    + ")\nUNION ALL\nSELECT * FROM (WITH g AS (SELECT " + key + f" AS k, count(*) AS cnt FROM {table} GROUP BY 1) "
    + _f("check_primary_keys", table, "duplicate_key", "coalesce((SELECT sum(cnt - 1) FROM g), 0)") + ")"
    for table, key in [("insurers", "insurance_id"), ("plans", "plan_id"), ("facilities", "facility_id"),
                       ("conditions", "condition_id"), ("members", "member_id"),
                       ("enrollments", "enrollment_id"), ("claims", "claim_id")])

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _f("check_foreign_keys", child, f"{col}->{parent}",
       f"(SELECT count(*) FROM {child} c WHERE {'c.' + col + ' IS NOT NULL AND ' if optional else ''}"
       f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}))")
    for (child, col, parent, pcol), optional in
    [(r, False) for r in C.REQUIRED_FOREIGN_KEYS] + [(r, True) for r in C.OPTIONAL_FOREIGN_KEYS])

CHECK_PATTERNS_SQL = "\nUNION ALL\n".join([
    _f("check_patterns", "members", "blood_pressure",
       "(SELECT count(*) FROM members WHERE blood_pressure IS NOT NULL AND NOT regexp_full_match(blood_pressure, '[0-9]{2,3}/[0-9]{2,3}'))"),
    _f("check_patterns", "members", "state",
       "(SELECT count(*) FROM members WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}'))"),
])

CHECK_RANGES_SQL = "\nUNION ALL\n".join([
    _f("check_ranges", "members", "blood_oxygen", "(SELECT count(*) FROM members WHERE blood_oxygen < 88 OR blood_oxygen > 100)"),
    _f("check_ranges", "members", "heart_rate", "(SELECT count(*) FROM members WHERE heart_rate < 20 OR heart_rate > 300)"),
    _f("check_ranges", "claims", "amount", "(SELECT count(*) FROM claims WHERE amount <= 0 OR amount > 1000000)",
       severity="CASE WHEN (SELECT count(*) FROM claims WHERE amount <= 0 OR amount > 1000000) > 0 THEN 'warning' ELSE 'info' END"),
])

CHECK_PERIOD_ORDER_SQL = _f("check_period_order", "enrollments", "end_date",
                            "(SELECT count(*) FROM enrollments WHERE end_date IS NOT NULL AND end_date <= start_date)")

CHECK_AFTER_BIRTH_SQL = "\nUNION ALL\n".join([
    _f("check_after_birth", "member_conditions", "before_birth",
       "(SELECT count(*) FROM member_conditions mc JOIN (SELECT DISTINCT member_id, dob FROM members) m USING (member_id) WHERE mc.diagnostic_date < m.dob)"),
    _f("check_after_birth", "member_conditions", "after_reference",
       "(SELECT count(*) FROM member_conditions WHERE diagnostic_date > DATE '2024-01-01')"),
])

_PERIOD_JOIN = """(SELECT c.claim_date, e.start_date, e.end_date FROM claims c
  JOIN (SELECT DISTINCT member_id, enrollment_id FROM members) m USING (member_id)
  JOIN (SELECT DISTINCT enrollment_id, start_date, end_date FROM enrollments) e USING (enrollment_id))"""
_OUT = "(claim_date < start_date OR (end_date IS NOT NULL AND claim_date > end_date))"
CHECK_EVENTS_IN_PERIOD_SQL = _f(
    "check_events_in_period", "claims", "claim_date", f"(SELECT count(*) FROM {_PERIOD_JOIN} WHERE {_OUT})",
    observed=f"(SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_OUT}) / count(*) END FROM {_PERIOD_JOIN})")

CHECK_INSURER_CHAIN_SQL = "\nUNION ALL\n".join([
    _f("check_insurer_chain", "members", "enrolled_without_insurer",
       "(SELECT count(*) FROM members WHERE enrollment_id IS NOT NULL AND insurance_id IS NULL)"),
    _f("check_insurer_chain", "members", "member_vs_plan",
       "(SELECT count(*) FROM members m JOIN (SELECT DISTINCT enrollment_id, plan_id FROM enrollments) e USING (enrollment_id) "
       "JOIN plans p ON p.plan_id = e.plan_id WHERE m.insurance_id IS NOT NULL AND m.insurance_id <> p.insurance_id)"),
    _f("check_insurer_chain", "claims", "claim_vs_member",
       "(SELECT count(*) FROM claims c JOIN (SELECT DISTINCT member_id, insurance_id AS mi FROM members) m USING (member_id) "
       "WHERE c.insurance_id IS NOT NULL AND (m.mi IS NULL OR m.mi <> c.insurance_id))"),
])

_MEMBERS_DEDUP = "(SELECT DISTINCT * FROM members)"
_AGE = "floor(datediff('day', dob, DATE '2024-01-01') / 365)"
CHECK_RARE_ROWS_SQL = f"""
WITH m AS {_MEMBERS_DEDUP},
a AS (SELECT count(*) FILTER (WHERE {_AGE} < 16) AS minors,
             count(*) FILTER (WHERE {_AGE} < 16 AND employment_status = 1) AS emp,
             count(*) AS n, count(*) FILTER (WHERE exercise_minutes_per_week > 1200) AS heavy FROM m)
SELECT 'check_rare_rows' AS "check", 'members' AS table_name, 'employed_minor' AS subject,
  CASE WHEN minors = 0 THEN 'skip' WHEN emp / minors > 0.01 THEN 'warning' ELSE 'info' END AS severity,
  emp AS n, CASE WHEN minors > 0 THEN emp / minors END AS observed FROM a
UNION ALL
SELECT 'check_rare_rows', 'members', 'exercise_over_1200',
  CASE WHEN n = 0 THEN 'skip' WHEN heavy / n >= 0.01 THEN 'warning' ELSE 'info' END,
  heavy, CASE WHEN n > 0 THEN heavy / n END FROM a
"""

# Catalog id of a condition: highest id among names with the same letters and digits.
_ID = "(SELECT max(condition_id) FROM conditions WHERE regexp_replace(lower(condition_name), '[^a-z0-9]', '', 'g') = '{form}')"

RATE_RATIO_SQL = f"""
WITH m AS (SELECT DISTINCT member_id, coalesce(weight_kg / ((height_cm / 100) * (height_cm / 100)) >= 30
             AND height_cm > 0, false) AS obese FROM members),
h AS (SELECT DISTINCT member_id FROM member_conditions WHERE condition_id = {_ID.format(form='type2diabetes')}),
a AS (SELECT count(*) FILTER (WHERE obese) AS n1, count(*) FILTER (WHERE obese AND h.member_id IS NOT NULL) AS c1,
             count(*) FILTER (WHERE NOT obese) AS n0, count(*) FILTER (WHERE NOT obese AND h.member_id IS NOT NULL) AS c0
      FROM m LEFT JOIN h USING (member_id)),
r AS (SELECT *, CASE WHEN n1 > 100 AND c1 > 10 AND n0 > 0 AND c0 > 0 THEN (c1 / n1) / (c0 / n0) END AS obs FROM a)
SELECT 'rate_ratio' AS "check", 'member_conditions' AS table_name, 'obese_diabetes' AS subject,
  CASE WHEN obs IS NULL THEN 'skip' WHEN obs > 4 AND obs < 10 THEN 'info' ELSE 'warning' END AS severity,
  c1 AS n, obs AS observed FROM r
"""

COOCCURRENCE_RATE_SQL = f"""
WITH d AS (SELECT DISTINCT member_id FROM member_conditions WHERE condition_id = {_ID.format(form='type2diabetes')}),
h AS (SELECT DISTINCT member_id FROM member_conditions WHERE condition_id = {_ID.format(form='hypertension')}),
a AS (SELECT count(*) AS n, count(h.member_id) AS k FROM d LEFT JOIN h USING (member_id))
SELECT 'cooccurrence_rate' AS "check", 'member_conditions' AS table_name, 'diabetes_hypertension' AS subject,
  CASE WHEN n <= 50 THEN 'skip' WHEN k / n > 0.5 AND k / n < 0.85 THEN 'info' ELSE 'warning' END AS severity,
  n, CASE WHEN n > 50 THEN k / n END AS observed FROM a
"""

COHORT_MEAN_GAP_SQL = f"""
WITH m AS (SELECT DISTINCT member_id, CASE WHEN regexp_full_match(trim(blood_pressure, ' \t\n\r'), '[0-9]{{2,3}}/[0-9]{{2,3}}')
             THEN CAST(split_part(trim(blood_pressure, ' \t\n\r'), '/', 1) AS INTEGER) ELSE 120 END AS s FROM members),
h AS (SELECT DISTINCT member_id FROM member_conditions WHERE condition_id = {_ID.format(form='hypertension')}),
a AS (SELECT count(h.member_id) AS n, avg(s) FILTER (WHERE h.member_id IS NOT NULL) AS m1,
             avg(s) FILTER (WHERE h.member_id IS NULL) AS m0 FROM m LEFT JOIN h USING (member_id))
SELECT 'cohort_mean_gap' AS "check", 'members' AS table_name, 'hypertension_systolic' AS subject,
  CASE WHEN n <= 50 OR m0 IS NULL THEN 'skip' WHEN m1 - m0 < 10 THEN 'warning' ELSE 'info' END AS severity,
  n, CASE WHEN n > 50 THEN m1 - m0 END AS observed FROM a
"""

UTILIZATION_RATIO_SQL = """
WITH pm AS (SELECT member_id, count(*) AS cnt FROM claims GROUP BY member_id),
aff AS (SELECT DISTINCT member_id FROM member_conditions),
a AS (SELECT count(aff.member_id) AS n, avg(cnt) FILTER (WHERE aff.member_id IS NOT NULL) AS m1,
             avg(cnt) FILTER (WHERE aff.member_id IS NULL) AS m0, (SELECT count(*) FROM aff) AS affected
      FROM pm LEFT JOIN aff USING (member_id))
SELECT 'utilization_ratio' AS "check", 'claims' AS table_name, 'conditions_utilization' AS subject,
  CASE WHEN affected <= 100 OR m1 IS NULL OR coalesce(m0, 0) = 0 THEN 'skip' WHEN m1 / m0 < 1.2 THEN 'warning' ELSE 'info' END AS severity,
  n, CASE WHEN affected > 100 AND m1 IS NOT NULL AND coalesce(m0, 0) > 0 THEN m1 / m0 END AS observed FROM a
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    from carecohort.operators.audits import check_constraints as run
    return run(_tables(spark, data_dir))


def check_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    from carecohort.operators.audits import check_metric_bounds as run
    return run(_tables(spark, data_dir, ["members", "member_conditions", "conditions", "claims"]))


def _count_row(table: str, lo: str, hi: str, members_rows: bool = False) -> str:
    n = f"(SELECT count(*) FROM {table})"
    return (f"SELECT 'check_row_counts' AS \"check\", '{table}' AS table_name, 'row_count' AS subject, "
            f"CASE WHEN {n} < {lo} THEN 'error' WHEN {n} > {hi} THEN 'warning' ELSE 'info' END AS severity, "
            f"{n} AS n, CAST({n} AS DOUBLE) AS observed")


_E = "greatest(50, floor((SELECT count(*) FROM members) * 0.002))"
_T = f"greatest(50, floor({_E} / 2))"
CHECK_ROW_COUNTS_SQL = "\nUNION ALL\n".join([
    _count_row("insurers", "8", "8"), _count_row("plans", "40", "40"), _count_row("conditions", "50", "120"),
    _count_row("members", "1000", "10000000"),
    _count_row("facilities", f"greatest(50, {_E} - {_T})", f"{_E} + {_T}"),
])

VALIDATE_DATASET_SQL = "WITH f AS (\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in [CHECK_ROW_COUNTS_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL,
                                     CHECK_PATTERNS_SQL, CHECK_RANGES_SQL, CHECK_PERIOD_ORDER_SQL, RATE_RATIO_SQL,
                                     COOCCURRENCE_RATE_SQL, COHORT_MEAN_GAP_SQL, UTILIZATION_RATIO_SQL]) + """)
SELECT * FROM f
UNION ALL
SELECT 'verdict', NULL, NULL, CASE WHEN count(*) FILTER (WHERE severity = 'error') > 0 THEN 'error' ELSE 'info' END,
  count(*) FILTER (WHERE severity = 'error'), NULL FROM f
"""
