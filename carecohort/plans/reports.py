"""Report jobs: claim, premium and dataset summaries read from a dataset folder.

Each job takes (spark, data_dir) where data_dir holds one Parquet file per
table. The SQL constants state the same results in plain SQL over the tables
as views; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import reports as R
from carecohort.operators import summary as S
from carecohort.sources.tables import read_table, read_tables

# Age in whole 365-day years at the reference date, and the right-closed claim band.
_CLAIM_BAND_SQL = """CASE WHEN age <= 18 THEN '<=17' WHEN age <= 35 THEN '18-34' WHEN age <= 45 THEN '35-44'
  WHEN age <= 55 THEN '45-54' WHEN age <= 65 THEN '55-64' WHEN age <= 75 THEN '65-74' ELSE '75+' END"""


def claim_cost_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["claims", "members"])
    return R.claim_cost_by_age_band(t["claims"], t["members"])


CLAIM_COST_BY_AGE_BAND_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM claims),
pm AS (SELECT member_id, count(*) AS cnt, sum(amount) AS total FROM c GROUP BY member_id),
m AS (SELECT DISTINCT member_id, floor(datediff('day', dob, DATE '2024-01-01') / 365) AS age FROM members),
mb AS (SELECT member_id, {_CLAIM_BAND_SQL} AS claim_band FROM m)
SELECT claim_band, count(*) AS members, count(pm.cnt) AS claimants, coalesce(sum(cnt), 0) AS claim_count,
  CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS claim_total,
  coalesce(sum(cnt), 0) / count(*) AS claims_per_member
FROM mb LEFT JOIN pm USING (member_id) GROUP BY claim_band
"""


def claims_by_condition_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["claims", "members", "member_conditions", "conditions"])
    return R.claims_by_condition_category(t["claims"], t["members"], t["member_conditions"], t["conditions"])


CLAIMS_BY_CONDITION_CATEGORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
pm AS (SELECT member_id, count(*) AS cnt, sum(amount) AS total FROM c GROUP BY member_id),
m AS (SELECT DISTINCT member_id FROM members),
cats AS (SELECT DISTINCT mc.member_id, k.category FROM (SELECT DISTINCT * FROM member_conditions) mc
         JOIN (SELECT DISTINCT * FROM conditions) k USING (condition_id)),
mcat AS (SELECT m.member_id, coalesce(cats.category, 'none') AS category FROM m LEFT JOIN cats USING (member_id))
SELECT category, count(*) AS members, coalesce(sum(cnt), 0) AS claim_count,
  CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS claim_total, coalesce(sum(cnt), 0) / count(*) AS claims_per_member
FROM mcat LEFT JOIN pm USING (member_id) GROUP BY category
"""


def top_members_by_claim_total(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return R.top_members_by_claim_total(read_table(spark, data_dir, "claims"), k)


TOP_MEMBERS_BY_CLAIM_TOTAL_SQL = """
WITH pm AS (SELECT member_id, sum(amount) AS claim_total, count(*) AS claim_count
            FROM (SELECT DISTINCT * FROM claims) GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY claim_total DESC, member_id) AS INTEGER) AS rank, member_id,
  CAST(claim_total AS DECIMAL(22,2)) AS claim_total, claim_count
FROM pm ORDER BY claim_total DESC, member_id LIMIT 100
"""


def premium_by_state_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments"])
    return R.premium_by_state_tier(t["members"], t["enrollments"])


PREMIUM_BY_STATE_TIER_SQL = """
WITH m AS (SELECT DISTINCT member_id, enrollment_id, state FROM members WHERE enrollment_id IS NOT NULL),
e AS (SELECT DISTINCT enrollment_id, coverage_tier, end_date, premium FROM enrollments)
SELECT upper(trim(m.state)) AS state, coverage_tier, count(*) AS enrollments,
  CAST(sum(premium) AS DECIMAL(22,2)) AS premium_total, CAST(sum(premium) AS DOUBLE) / count(*) AS premium_mean
FROM m JOIN e USING (enrollment_id)
WHERE end_date IS NULL OR end_date > DATE '2024-01-01'
GROUP BY 1, 2
"""


def loss_ratio_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["claims", "members", "enrollments", "plans"])
    return R.loss_ratio_by_plan(t["claims"], t["members"], t["enrollments"], t["plans"])


LOSS_RATIO_BY_PLAN_SQL = """
WITH m AS (SELECT DISTINCT member_id, enrollment_id FROM members WHERE enrollment_id IS NOT NULL),
e AS (SELECT DISTINCT * FROM enrollments),
pairs AS (SELECT m.member_id, e.* FROM m JOIN e USING (enrollment_id) JOIN (SELECT DISTINCT plan_id FROM plans) p USING (plan_id)),
x AS (SELECT *, datediff('day', greatest(start_date, DATE '2024-01-01' - INTERVAL 365 DAY),
                         coalesce(end_date, DATE '2024-01-01')) AS days FROM pairs),
yc AS (SELECT member_id, sum(amount) AS member_claims FROM (SELECT DISTINCT * FROM claims)
       WHERE claim_date >= DATE '2023-01-01' AND claim_date < DATE '2024-01-01' GROUP BY member_id),
agg AS (SELECT plan_id, count(DISTINCT x.member_id) AS members,
          sum(CAST(premium AS DOUBLE) * 12 * CASE WHEN days > 0 THEN days / 365.0 ELSE 0 END) AS premium_year,
          CAST(coalesce(sum(member_claims), 0) AS DECIMAL(22,2)) AS claim_total
        FROM x LEFT JOIN yc USING (member_id) GROUP BY plan_id)
SELECT plan_id, members, premium_year, claim_total,
  CASE WHEN premium_year <> 0 THEN CAST(claim_total AS DOUBLE) / premium_year END AS loss_ratio FROM agg
"""


def monthly_claims_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_claims_by_insurer(read_table(spark, data_dir, "claims"))


MONTHLY_CLAIMS_BY_INSURER_SQL = """
SELECT insurance_id, CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claim_count,
  CAST(sum(amount) AS DECIMAL(22,2)) AS claim_total, count(DISTINCT member_id) AS claimants
FROM (SELECT DISTINCT * FROM claims) GROUP BY 1, 2
"""


def member_claim_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.member_claim_intervals(read_table(spark, data_dir, "claims"))


MEMBER_CLAIM_INTERVALS_SQL = """
SELECT claim_id, member_id,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  CAST(datediff('day', lag(claim_date) OVER w, claim_date) AS INTEGER) AS gap_days
FROM (SELECT DISTINCT * FROM claims)
WINDOW w AS (PARTITION BY member_id ORDER BY claim_date, claim_id)
"""


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_claim_quantiles(read_table(spark, data_dir, "claims"))


def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_claimants(read_table(spark, data_dir, "claims"))


EXACT_DISTINCT_CLAIMANTS_SQL = """
SELECT insurance_id, CAST(date_trunc('month', claim_date) AS DATE) AS month, count(DISTINCT member_id) AS claimants
FROM claims GROUP BY 1, 2
"""


def category_shares(spark: SparkSession, data_dir: str, column: str = "sex") -> DataFrame:
    return S.category_shares(read_table(spark, data_dir, "members"), column)


CATEGORY_SHARES_SQL = """
WITH t AS (SELECT count(*) AS total FROM members),
c AS (SELECT CAST(sex AS VARCHAR) AS value, count(*) AS count FROM members WHERE sex IS NOT NULL GROUP BY 1)
SELECT value, count, count / total AS share, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c, t
"""


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments"])
    return S.coverage_summary(t["members"], t["enrollments"])


COVERAGE_SUMMARY_SQL = """
SELECT m.members, m.insured, CASE WHEN m.members > 0 THEN m.insured / m.members END AS insured_share,
  e.enrollments, e.active, CASE WHEN e.enrollments > 0 THEN e.active / e.enrollments END AS active_share
FROM (SELECT count(*) AS members, count(insurance_id) AS insured FROM members) m,
     (SELECT count(*) AS enrollments, count(*) FILTER (WHERE end_date IS NULL) AS active FROM enrollments) e
"""


def condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.condition_summary(read_table(spark, data_dir, "member_conditions"))


CONDITION_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT member_id) AS affected,
  CASE WHEN count(DISTINCT member_id) > 0 THEN count(*) / count(DISTINCT member_id) END AS per_affected
FROM member_conditions
"""


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.claim_summary(read_table(spark, data_dir, "claims"))


CLAIM_SUMMARY_SQL = """
SELECT count(*) AS claim_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total, avg(CAST(amount AS DOUBLE)) AS mean,
  CAST(median(amount) AS DOUBLE) AS median
FROM claims
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dataset_summary(read_tables(spark, data_dir, ["members", "enrollments", "member_conditions", "claims"]))


DATASET_SUMMARY_SQL = """
WITH m AS (SELECT count(*) AS n, count(insurance_id) AS insured FROM members),
e AS (SELECT count(*) AS n, count(*) FILTER (WHERE end_date IS NULL) AS active FROM enrollments),
mc AS (SELECT count(*) AS n, count(DISTINCT member_id) AS affected FROM member_conditions),
c AS (SELECT count(*) AS n, sum(amount) AS total, avg(CAST(amount AS DOUBLE)) AS mean,
      CAST(median(amount) AS DOUBLE) AS median FROM claims)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'rows_members' AS metric, m.n AS value FROM m UNION ALL
  SELECT 'rows_enrollments', e.n FROM e UNION ALL
  SELECT 'rows_member_conditions', mc.n FROM mc UNION ALL
  SELECT 'rows_claims', c.n FROM c UNION ALL
  SELECT 'insured', m.insured FROM m UNION ALL
  SELECT 'insured_share', CASE WHEN m.n > 0 THEN m.insured / m.n END FROM m UNION ALL
  SELECT 'active', e.active FROM e UNION ALL
  SELECT 'active_share', CASE WHEN e.n > 0 THEN e.active / e.n END FROM e UNION ALL
  SELECT 'condition_rows', mc.n FROM mc UNION ALL
  SELECT 'affected_members', mc.affected FROM mc UNION ALL
  SELECT 'conditions_per_affected', CASE WHEN mc.affected > 0 THEN mc.n / mc.affected END FROM mc UNION ALL
  SELECT 'claim_count', c.n FROM c UNION ALL
  SELECT 'claim_total', c.total FROM c UNION ALL
  SELECT 'claim_mean', c.mean FROM c UNION ALL
  SELECT 'claim_median', c.median FROM c)
"""
