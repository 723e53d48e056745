"""Catalog and parsing jobs: condition catalog, state weights, name matching, ages, blood pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.functions.dates import (CLAIM_BAND_RANGE_LABELS, age_years, claim_band, days_alive, enroll_band,
                                        stat_band)
from carecohort.operators import conditions as C
from carecohort.operators import population as P
from carecohort.operators.prep import diastolic_of, systolic_of, well_formed_pressure
from carecohort.sources.tables import read_table, read_tables


def load_lookup(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project a catalog to the columns generation and matching use, rows kept as delivered."""
    return df.select(*columns)


def load_condition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lookup(read_table(spark, data_dir, "conditions"), ["condition_id", "condition_name"])


LOAD_CONDITION_CATALOG_SQL = "SELECT condition_id, condition_name FROM conditions"


def normalize_state_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalized_state_weights(read_table(spark, data_dir, "state_weights"))


NORMALIZE_STATE_WEIGHTS_SQL = """
SELECT state_code, share, sum(share) OVER (ORDER BY state_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM (SELECT state_code, greatest(proportion, 0) / sum(greatest(proportion, 0)) OVER () AS share FROM state_weights)
"""


def match_condition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["conditions", "condition_weights", "risk_multipliers", "comorbidity_rules"])
    return C.match_condition_names(t["conditions"], t["condition_weights"], t["risk_multipliers"], t["comorbidity_rules"])


_FORM = "regexp_replace(lower({c}), '[^a-z0-9]', '', 'g')"
MATCH_CONDITION_NAMES_SQL = f"""
WITH ids AS (SELECT {_FORM.format(c='condition_name')} AS match_form, max(condition_id) AS condition_id
             FROM conditions WHERE condition_name IS NOT NULL GROUP BY 1),
names AS (SELECT DISTINCT source, raw_name FROM (
  SELECT 'condition_weights' AS source, condition_name AS raw_name FROM condition_weights UNION ALL
  SELECT 'risk_multipliers', condition_name FROM risk_multipliers UNION ALL
  SELECT 'rule_trigger', unnest(triggers) FROM comorbidity_rules UNION ALL
  SELECT 'rule_target', target FROM comorbidity_rules) WHERE raw_name IS NOT NULL)
SELECT source, raw_name, {_FORM.format(c='raw_name')} AS match_form, ids.condition_id, ids.condition_id IS NOT NULL AS matched
FROM names LEFT JOIN ids ON ids.match_form = {_FORM.format(c='raw_name')}
"""


def member_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at the reference date and the enrollment, claim and statistics bands, one row per members row."""
    m = read_table(spark, data_dir, "members")
    age = age_years(F.col("dob"))
    stat_age = days_alive(F.col("dob")) / F.lit(365.25)
    return m.select("member_id", age.alias("age"), enroll_band(age).alias("enroll_band"),
                    claim_band(age, CLAIM_BAND_RANGE_LABELS).alias("claim_band"),
                    stat_age.alias("stat_age"), stat_band(F.floor(stat_age)).alias("stat_band"))


MEMBER_AGE_BANDS_SQL = """
WITH a AS (SELECT member_id, CAST(floor(datediff('day', dob, DATE '2024-01-01') / 365) AS INTEGER) AS age,
             datediff('day', dob, DATE '2024-01-01') / 365.25 AS stat_age FROM members)
SELECT member_id, age,
  CASE WHEN age < 18 THEN '<18' WHEN age < 35 THEN '18-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
       WHEN age < 65 THEN '55-64' ELSE '65+' END AS enroll_band,
  CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '19-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
       WHEN age <= 65 THEN '56-65' WHEN age <= 75 THEN '66-75' ELSE '76+' END AS claim_band,
  stat_age,
  CASE WHEN floor(stat_age) < 18 THEN '0-17' WHEN floor(stat_age) < 25 THEN '18-24' WHEN floor(stat_age) < 35 THEN '25-34'
       WHEN floor(stat_age) < 45 THEN '35-44' WHEN floor(stat_age) < 55 THEN '45-54' WHEN floor(stat_age) < 65 THEN '55-64'
       WHEN floor(stat_age) < 75 THEN '65-74' ELSE '75+' END AS stat_band
FROM a
"""


def parse_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "members")
    bp = F.col("blood_pressure")
    status = F.when(bp.isNull(), F.lit("null")).when(well_formed_pressure(bp), F.lit("ok")).otherwise(F.lit("malformed"))
    return m.select("member_id", "blood_pressure", systolic_of(bp).alias("systolic"),
                    diastolic_of(bp).alias("diastolic"), status.alias("status"))


PARSE_BLOOD_PRESSURE_SQL = """
WITH t AS (SELECT member_id, blood_pressure, trim(blood_pressure, ' \t\n\r') AS s FROM members)
SELECT member_id, blood_pressure,
  CASE WHEN regexp_full_match(s, '[0-9]{2,3}/[0-9]{2,3}') THEN CAST(split_part(s, '/', 1) AS INTEGER) END AS systolic,
  CASE WHEN regexp_full_match(s, '[0-9]{2,3}/[0-9]{2,3}') THEN CAST(split_part(s, '/', 2) AS INTEGER) END AS diastolic,
  CASE WHEN blood_pressure IS NULL THEN 'null' WHEN regexp_full_match(s, '[0-9]{2,3}/[0-9]{2,3}') THEN 'ok' ELSE 'malformed' END AS status
FROM t
"""

