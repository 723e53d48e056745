"""Jobs that review diagnoses and comorbidity rules of a dataset folder, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import comorbidity as C
from carecohort.sources.tables import read_table, read_tables


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.comorbidity_pairs(**read_tables(spark, data_dir, ["members", "member_conditions", "conditions"]))


COMORBIDITY_PAIRS_SQL = """
WITH n AS (SELECT CAST(count(DISTINCT member_id) AS DOUBLE) AS n FROM members),
held AS (SELECT DISTINCT member_id, condition_id FROM member_conditions
         WHERE member_id IN (SELECT member_id FROM members) AND condition_id IN (SELECT condition_id FROM conditions)),
holders AS (SELECT condition_id, count(*) AS holders FROM held GROUP BY condition_id),
pairs AS (SELECT a.condition_id AS condition_a, b.condition_id AS condition_b, count(*) AS both_held
          FROM held a JOIN held b ON a.member_id = b.member_id AND a.condition_id < b.condition_id GROUP BY ALL)
SELECT condition_a, condition_b, a.holders AS holders_a, b.holders AS holders_b, both_held AS "both",
  both_held * n / (a.holders * b.holders) AS lift,
  (n * both_held - a.holders * b.holders) / nullif(sqrt(a.holders * (n - a.holders) * b.holders * (n - b.holders)), 0) AS r
FROM pairs JOIN holders a ON a.condition_id = condition_a JOIN holders b ON b.condition_id = condition_b CROSS JOIN n
"""


def discover_comorbidity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.discover_comorbidity_rules(**read_tables(spark, data_dir, ["members", "member_conditions", "conditions"]))


DISCOVER_COMORBIDITY_RULES_SQL = """
WITH held AS (SELECT member_id, condition_id, min(diagnostic_date) AS onset FROM member_conditions
              WHERE member_id IN (SELECT member_id FROM members) AND condition_id IN (SELECT condition_id FROM conditions) GROUP BY ALL),
triggers AS (SELECT member_id, condition_id AS a, NULL AS b, onset FROM held
  UNION ALL SELECT x.member_id, x.condition_id, y.condition_id, greatest(x.onset, y.onset)
  FROM held x JOIN held y ON x.member_id = y.member_id AND x.condition_id < y.condition_id),
matches AS (SELECT a, b, count(*) AS matched FROM triggers GROUP BY ALL),
delays AS (SELECT a, b, condition_id AS target, held.onset - triggers.onset AS delay FROM triggers JOIN held USING (member_id)
           WHERE condition_id <> a AND condition_id IS DISTINCT FROM b),
found AS (SELECT a, b, target, count(*) FILTER (delay >= 0) AS followed, count(*) FILTER (delay < 0) AS preceded,
            min(delay) FILTER (delay >= 0) AS delay_min, median(delay) FILTER (delay >= 0) AS delay_median,
            max(delay) FILTER (delay >= 0) AS delay_max FROM delays GROUP BY ALL)
SELECT f.a AS trigger_a, f.b AS trigger_b, target, matched, followed, preceded, followed / (matched - preceded) AS probability,
  (SELECT count(*) FROM held WHERE condition_id = target) / (SELECT count(DISTINCT member_id) FROM members) AS base_rate,
  delay_min, delay_median, delay_max
FROM found f JOIN matches m ON f.a = m.a AND f.b IS NOT DISTINCT FROM m.b WHERE followed > 0
"""

_FOLLOWUP_TABLES = ["members", "member_conditions", "conditions"]


def condition_onset_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.condition_onset_ages(**read_tables(spark, data_dir, _FOLLOWUP_TABLES),
                                  rules=read_table(spark, data_dir, "comorbidity_rules"),
                                  followups=read_table(spark, data_dir, "rule_followups"))


# Triggers of each rule with the highest catalog id of their letters and digits; NULL for unknown names.
_TRIGGERS_SQL = """
ids AS (SELECT regexp_replace(lower(condition_name), '[^a-z0-9]', '', 'g') AS form, max(condition_id) AS id FROM conditions GROUP BY 1),
triggers AS (SELECT DISTINCT rule_order, id AS trigger_id FROM (SELECT rule_order, unnest(triggers) AS name FROM comorbidity_rules)
             LEFT JOIN ids ON form = regexp_replace(lower(name), '[^a-z0-9]', '', 'g'))"""

CONDITION_ONSET_AGES_SQL = f"""
WITH {_TRIGGERS_SQL},
onset AS (SELECT c.member_id, condition_id, min(diagnostic_date) AS onset, any_value(dob) AS dob
          FROM member_conditions c JOIN (SELECT DISTINCT member_id, dob FROM members) USING (member_id) GROUP BY ALL),
rows AS (SELECT condition_id, datediff('day', dob, onset) AS days, floor(datediff('day', dob, DATE '2024-01-01') / 365.25) AS age,
  EXISTS (SELECT 1 FROM rule_followups f WHERE f.member_id = o.member_id AND f.condition_id = o.condition_id) AS marked,
  EXISTS (SELECT 1 FROM rule_followups f JOIN triggers USING (rule_order) JOIN onset t ON t.member_id = f.member_id AND t.condition_id = trigger_id
          WHERE f.member_id = o.member_id AND f.condition_id = o.condition_id AND o.onset < t.onset) AS early FROM onset o)
SELECT condition_id, CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64'
    WHEN age < 80 THEN '65-79' ELSE '80+' END AS age_band,
  count(*) AS members, min(days) / 365.25 AS min_age, avg(days) / 365.25 AS mean_age, median(days) / 365.25 AS median_age,
  max(days) / 365.25 AS max_age, count(*) FILTER (marked) AS followups, count(*) FILTER (early) AS before_trigger
FROM rows GROUP BY ALL
"""


def audit_comorbidity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.audit_comorbidity_rules(**read_tables(spark, data_dir, _FOLLOWUP_TABLES),
                                     rules=read_table(spark, data_dir, "comorbidity_rules"),
                                     followups=read_table(spark, data_dir, "rule_followups"))


AUDIT_COMORBIDITY_RULES_SQL = f"""
WITH {_TRIGGERS_SQL},
held AS (SELECT member_id, condition_id, min(diagnostic_date) AS first, max(diagnostic_date) AS last FROM member_conditions GROUP BY ALL),
usable AS (SELECT r.*, id AS target_id FROM comorbidity_rules r JOIN ids ON form = regexp_replace(lower(target), '[^a-z0-9]', '', 'g')
           WHERE rule_order NOT IN (SELECT rule_order FROM triggers WHERE trigger_id IS NULL)),
matches AS (SELECT rule_order, m.member_id, EXISTS (SELECT 1 FROM held h WHERE h.member_id = m.member_id AND h.condition_id = target_id) AS holds
  FROM usable u CROSS JOIN (SELECT DISTINCT member_id, dob FROM members) m
  WHERE (min_age IS NULL OR datediff('day', dob, DATE '2024-01-01') / 365 >= min_age)
    AND (SELECT count(*) FROM triggers t JOIN held h ON h.condition_id = trigger_id WHERE t.rule_order = u.rule_order AND h.member_id = m.member_id)
      = (SELECT count(*) FROM triggers t WHERE t.rule_order = u.rule_order)),
rates AS (SELECT rule_order, count(*) AS matched, count(*) FILTER (holds) AS holding FROM matches GROUP BY ALL),
added AS (SELECT f.rule_order, f.member_id, f.condition_id, any_value(d.first) AS date, max(t.last) AS trigger_date,
    bool_and(t.last IS NOT NULL) AND any_value(d.first) IS NOT NULL AS founded
  FROM (SELECT DISTINCT * FROM rule_followups) f JOIN triggers USING (rule_order)
  LEFT JOIN held t ON t.member_id = f.member_id AND t.condition_id = trigger_id
  LEFT JOIN held d ON d.member_id = f.member_id AND d.condition_id = f.condition_id GROUP BY ALL),
outcomes AS (SELECT rule_order, CASE WHEN NOT founded THEN 'unfounded'
    WHEN date < trigger_date + delay_min_days AND date <> DATE '2024-01-01' THEN 'early'
    WHEN date > trigger_date + delay_max_days THEN 'late' ELSE 'on_time' END AS outcome FROM added JOIN comorbidity_rules USING (rule_order)),
counts AS (SELECT rule_order, count(*) AS followups, count(*) FILTER (outcome = 'unfounded') AS unfounded,
    count(*) FILTER (outcome = 'early') AS early, count(*) FILTER (outcome = 'late') AS late,
    count(*) FILTER (outcome = 'on_time') AS on_time FROM outcomes GROUP BY ALL)
SELECT rule_order, coalesce(target_rate, probability) AS configured, coalesce(matched, 0) AS matched, coalesce(holding, 0) AS holding,
  holding / matched AS rate, coalesce(followups, 0) AS followups, coalesce(unfounded, 0) AS unfounded, coalesce(early, 0) AS early,
  coalesce(late, 0) AS late, coalesce(on_time, 0) AS on_time
FROM comorbidity_rules LEFT JOIN rates USING (rule_order) LEFT JOIN counts USING (rule_order)
"""
