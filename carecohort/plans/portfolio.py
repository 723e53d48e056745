"""Jobs that audit care, coverage and prices of a dataset folder, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.model import CLAIM_TYPES
from carecohort.operators import portfolio as P
from carecohort.operators.deliveries import split_by_insurer
from carecohort.session import work_dir
from carecohort.sources.tables import read_tables


def claims_by_facility_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.claims_by_facility_state(**read_tables(spark, data_dir, ["claims", "members", "facilities"]))


CLAIMS_BY_FACILITY_STATE_SQL = """
WITH rows AS (
  SELECT upper(trim(f.state)) AS facility_state, upper(trim(m.state)) AS member_state, c.amount, c.member_id
  FROM (SELECT DISTINCT * FROM claims) c LEFT JOIN (SELECT DISTINCT * FROM members) m USING (member_id)
  LEFT JOIN (SELECT DISTINCT * FROM facilities) f USING (facility_id))
SELECT facility_state, member_state, count(*) AS claim_count, sum(amount) AS claim_total,
  count(DISTINCT member_id) AS claimants, count(*) / sum(count(*)) OVER (PARTITION BY member_state) AS share
FROM rows GROUP BY facility_state, member_state
"""


def enrollment_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.enrollment_flow_by_month(**read_tables(spark, data_dir, ["enrollments", "plans"]))


ENROLLMENT_FLOW_BY_MONTH_SQL = """
WITH e AS (SELECT p.insurance_id, start_date, end_date, end_date IS NULL OR end_date > start_date AS valid
           FROM (SELECT DISTINCT * FROM enrollments) LEFT JOIN plans p USING (plan_id)),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', least(min(start_date), min(end_date))),
                                              greatest(max(start_date), max(end_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM e)
SELECT e.insurance_id, month,
  count(*) FILTER (valid AND date_trunc('month', start_date) = month) AS started,
  count(*) FILTER (valid AND date_trunc('month', end_date) = month) AS ended,
  count(*) FILTER (valid AND start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month))) AS active,
  count(*) FILTER (NOT valid AND date_trunc('month', start_date) = month) AS invalid
FROM e CROSS JOIN months GROUP BY ALL
"""


def premium_fit_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.premium_fit_by_age(**read_tables(spark, data_dir, ["members", "enrollments", "plans"]))


PREMIUM_FIT_BY_AGE_SQL = """
WITH pairs AS (
  SELECT CAST(floor(datediff('day', dob, DATE '2024-01-01') / 365) AS INT) AS age,
    CAST(premium AS DOUBLE) / nullif(CAST(base_rate AS DOUBLE) * CASE coverage_tier WHEN 'Individual + Spouse' THEN 1.8::DOUBLE
      WHEN 'Individual + Children' THEN 1.6::DOUBLE WHEN 'Family' THEN 2.2::DOUBLE ELSE 1.0::DOUBLE END, 0) AS factor
  FROM (SELECT DISTINCT * FROM members) JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id) JOIN plans USING (plan_id)),
curve AS (SELECT *, CASE WHEN age < 21 THEN 1.0::DOUBLE WHEN age > 64 THEN 3.0::DOUBLE ELSE 1 + 2 * (age - 21) / 43.0::DOUBLE END AS expected
          FROM pairs)
SELECT age, count(*) AS enrollments, avg(factor) AS observed, expected, avg(factor) / expected AS ratio,
  count(*) FILTER (factor / expected < 0.80::DOUBLE OR factor / expected > 1.30::DOUBLE) AS outside
FROM curve GROUP BY age, expected
"""


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.member_profiles(**read_tables(spark, data_dir, [
        "members", "insurers", "plans", "enrollments", "conditions", "member_conditions", "claims"]))


MEMBER_PROFILES_SQL = """
WITH held AS (SELECT member_id, list_sort(list(DISTINCT condition_name)) AS conditions
              FROM member_conditions JOIN conditions USING (condition_id) GROUP BY member_id),
paid AS (SELECT member_id, count(*) AS claim_count, sum(amount) AS claim_total FROM (SELECT DISTINCT * FROM claims)
         WHERE claim_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY member_id)
SELECT m.member_id, CAST(floor(datediff('day', dob, DATE '2024-01-01') / 365) AS INT) AS age, sex, m.state,
  weight_kg / nullif((height_cm / 100) ^ 2, 0) AS bmi, insurance_name, plan_name, coverage_tier,
  coalesce(held.conditions, []) AS conditions, coalesce(claim_count, 0) AS claim_count, coalesce(claim_total, 0) AS claim_total
FROM (SELECT DISTINCT * FROM members) m LEFT JOIN insurers i ON i.insurance_id = m.insurance_id
LEFT JOIN (SELECT DISTINCT * FROM enrollments) e ON e.enrollment_id = m.enrollment_id
LEFT JOIN plans p ON p.plan_id = e.plan_id LEFT JOIN held ON held.member_id = m.member_id LEFT JOIN paid ON paid.member_id = m.member_id
"""


def claim_amount_fit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.claim_amount_fit_by_type(**read_tables(spark, data_dir, ["claims", "claim_types"]))


_TYPE_ROWS = ", ".join(f"('{name}', {w}::DOUBLE, {mu}::DOUBLE, {sd}::DOUBLE, {lo}, {hi})" for name, w, mu, sd, lo, hi in CLAIM_TYPES)
CLAIM_AMOUNT_FIT_BY_TYPE_SQL = f"""
WITH model(claim_type, weight, mu, sigma, lo, hi) AS (VALUES {_TYPE_ROWS}, ('unknown', NULL, NULL, NULL, NULL, NULL)),
typed AS (SELECT coalesce(model.claim_type, 'unknown') AS claim_type, CAST(amount AS DOUBLE) AS amount
  FROM (SELECT DISTINCT * FROM claims) c LEFT JOIN claim_types t USING (claim_id)
  LEFT JOIN model ON weight IS NOT NULL AND regexp_replace(lower(t.claim_type), '[^a-z0-9]', '', 'g') = replace(model.claim_type, ' ', ''))
SELECT claim_type, count(amount) AS claims, count(amount) / (SELECT count(*) FROM typed) AS share, any_value(weight) AS expected_share,
  median(amount) AS median_amount, exp(any_value(mu)) AS expected_median,
  CASE WHEN any_value(weight) IS NOT NULL THEN avg(CAST(amount BETWEEN exp(mu - sigma) AND exp(mu + sigma) AS INT)) END AS central_share,
  CASE WHEN any_value(weight) IS NOT NULL THEN count(*) FILTER (amount < lo OR amount > hi) END AS out_of_range
FROM model LEFT JOIN typed USING (claim_type) GROUP BY claim_type
"""


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.inpatient_readmissions(**read_tables(spark, data_dir, ["claims", "members", "claim_types"]))


INPATIENT_READMISSIONS_SQL = """
WITH stays AS (SELECT DISTINCT member_id, claim_date FROM claims JOIN claim_types USING (claim_id)
               WHERE regexp_replace(lower(claim_type), '[^a-z0-9]', '', 'g') = 'inpatient'),
counted AS (
  SELECT s.member_id, CAST(EXISTS (SELECT 1 FROM stays later WHERE later.member_id = s.member_id
    AND later.claim_date BETWEEN s.claim_date + 1 AND s.claim_date + 30) AS INT) AS again
  FROM stays s WHERE claim_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01')
SELECT insurance_id, count(*) AS stays, count(DISTINCT member_id) AS patients, sum(again) AS readmitted,
  count(DISTINCT member_id) FILTER (again = 1) AS readmitted_patients, avg(again) AS rate
FROM counted LEFT JOIN (SELECT DISTINCT * FROM members) USING (member_id) GROUP BY insurance_id
"""


def split_dataset_by_insurer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sizes of the datasets that each insurer gets; writes them below ``out_dir``."""
    return split_by_insurer(**read_tables(spark, data_dir), out_dir=out_dir or work_dir(spark, "insurers"))


SPLIT_DATASET_BY_INSURER_SQL = """
WITH i AS (SELECT DISTINCT insurance_id FROM insurers),
t AS (SELECT unnest(['insurers', 'plans', 'facilities', 'conditions', 'enrollments', 'members', 'member_conditions', 'claims']) AS table_name),
p AS (SELECT DISTINCT * FROM plans),
m AS (SELECT DISTINCT * FROM members WHERE insurance_id IN (SELECT insurance_id FROM i)),
e AS (SELECT DISTINCT enrollment_id, m.insurance_id FROM m JOIN enrollments USING (enrollment_id) JOIN p USING (plan_id) WHERE p.insurance_id = m.insurance_id),
sizes AS (
  SELECT insurance_id, 'insurers' AS table_name, 1 AS n, 0 AS lost FROM i
  UNION ALL SELECT insurance_id, 'plans', count(*), 0 FROM p GROUP BY 1
  UNION ALL SELECT insurance_id, 'facilities', count(DISTINCT facility_id), 0 FROM m JOIN facilities USING (facility_id) GROUP BY 1
  UNION ALL SELECT insurance_id, 'conditions', (SELECT count(DISTINCT condition_id) FROM conditions), 0 FROM i
  UNION ALL SELECT insurance_id, 'enrollments', count(*), 0 FROM e GROUP BY 1
  UNION ALL SELECT m.insurance_id, 'members', count(*), count(*) FILTER (m.enrollment_id IS NOT NULL AND e.enrollment_id IS NULL)
      + count(*) FILTER (facility_id NOT IN (SELECT facility_id FROM facilities))
    FROM m LEFT JOIN e ON e.enrollment_id = m.enrollment_id AND e.insurance_id = m.insurance_id GROUP BY 1
  UNION ALL SELECT insurance_id, 'member_conditions', count(*), 0 FROM (SELECT DISTINCT * FROM member_conditions) JOIN m USING (member_id)
    WHERE condition_id IN (SELECT condition_id FROM conditions) GROUP BY 1
  UNION ALL SELECT c.insurance_id, 'claims', count(*), 0 FROM (SELECT DISTINCT * FROM claims) c
    JOIN m ON m.member_id = c.member_id AND m.insurance_id = c.insurance_id GROUP BY 1)
SELECT insurance_id, table_name, coalesce(n, 0) AS row_count, coalesce(lost, 0) AS blanked
FROM i CROSS JOIN t LEFT JOIN sizes USING (insurance_id, table_name)
"""
