"""Shared preparation steps: deduplication, catalog lookups, enrollment pairs.

Delivered tables may repeat rows. The tables promise that rows equal in their
key are exact copies, so deduplicating the projected columns (which always
include the key) equals exact-row deduplication and shuffles only what the
query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years
from carecohort.functions.names import match_form, match_form_py
from carecohort.model import CLAIM_YEARS, REF_DATE
from carecohort.operators.joins import bounded_broadcast


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Exact duplicate rows removed, over the given columns (all when none)."""
    return (df.select(*cols) if cols else df).distinct()


def catalog_ids(conditions: DataFrame) -> DataFrame:
    """(match_form, condition_id): each match form resolved to its highest catalog id."""
    return (conditions.where(F.col("condition_name").isNotNull())
            .select(match_form(F.col("condition_name")).alias("match_form"), "condition_id")
            .groupBy("match_form").agg(F.max("condition_id").alias("condition_id")))


def condition_id_of(conditions: DataFrame, name: str) -> DataFrame:
    """One-row frame with the catalog id of a condition name (empty when unknown).

    The catalog has a fixed size, so the result is safe to broadcast.
    """
    return (catalog_ids(conditions).where(F.col("match_form") == F.lit(match_form_py(name)))
            .select("condition_id"))


def holders_of(member_conditions: DataFrame, conditions: DataFrame, name: str) -> DataFrame:
    """Distinct member ids holding the named condition."""
    ids = bounded_broadcast(condition_id_of(conditions, name))
    return member_conditions.select("member_id", "condition_id").join(ids, "condition_id", "left_semi") \
        .select("member_id").distinct()


def enrolled_members(members: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Members joined to their enrollment (inner equi-join on enrollment_id), both deduplicated."""
    m = distinct_rows(members.where(F.col("enrollment_id").isNotNull()),
                      "member_id", "enrollment_id", "dob", "insurance_id")
    e = distinct_rows(enrollments, "enrollment_id", "plan_id", "start_date", "end_date")
    return m.join(e, "enrollment_id", "inner").select(
        "member_id", "enrollment_id", "dob", "insurance_id", "plan_id", "start_date", "end_date")


def exposure_window(pairs: DataFrame, ref=REF_DATE, years: int = CLAIM_YEARS,
                    keep_empty: bool = False) -> DataFrame:
    """Clip coverage to the ``years`` before ``ref`` and measure exposure.

    win_start = max(start, ref - 365 x years); win_end = coalesce(end, ref);
    days = win_end - win_start; rows with days <= 0 are dropped unless
    ``keep_empty``; exposure = days / 365.
    """
    floor_date = F.date_sub(F.lit(ref), 365 * years)
    out = (pairs.withColumn("win_start", F.greatest(F.col("start_date"), floor_date))
           .withColumn("win_end", F.coalesce(F.col("end_date"), F.lit(ref)))
           .withColumn("days", F.datediff("win_end", "win_start").cast("int")))
    if not keep_empty:
        out = out.where(F.col("days") > 0)
    return out.withColumn("exposure", F.col("days") / F.lit(365.0))


def condition_counts(enrolled: DataFrame, member_conditions: DataFrame) -> DataFrame:
    """Diagnosis rows per enrolled member after exact-row deduplication; 0 when none.

    The counts are aggregated before the join, so a member with very many
    diagnoses becomes one row before any shuffle on member_id.
    """
    counts = (distinct_rows(member_conditions, "member_id", "condition_id", "diagnostic_date")
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("n_conditions")))
    return (enrolled.select("member_id").distinct().join(counts, "member_id", "left")
            .select("member_id", F.coalesce(F.col("n_conditions"), F.lit(0)).cast("long").alias("n_conditions")))


def member_age(dob: Column, ref=REF_DATE) -> Column:
    return age_years(dob, ref, 365)


def bmi(height_cm: Column, weight_kg: Column) -> Column:
    """kg / m^2; NULL when either is NULL or height is not positive."""
    return F.when(height_cm.isNull() | weight_kg.isNull() | (height_cm <= 0), F.lit(None)) \
        .otherwise(weight_kg / ((height_cm / F.lit(100.0)) * (height_cm / F.lit(100.0))))


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def well_formed_pressure(bp: Column) -> Column:
    """2-3 digits, '/', 2-3 digits after trimming surrounding white space."""
    return strip_space(bp).rlike(r"\A[0-9]{2,3}/[0-9]{2,3}\z")


def systolic_of(bp: Column) -> Column:
    return F.when(well_formed_pressure(bp), F.split_part(strip_space(bp), F.lit("/"), F.lit(1)).cast("int"))


def diastolic_of(bp: Column) -> Column:
    return F.when(well_formed_pressure(bp), F.split_part(strip_space(bp), F.lit("/"), F.lit(2)).cast("int"))
