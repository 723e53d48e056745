"""Ages and age bands at the reference date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecohort.model import AGE_GROUPS, CONDITION_BANDS, REF_DATE


def days_alive(dob: Column, ref: _dt.date = REF_DATE) -> Column:
    return F.datediff(F.lit(ref), dob)


def age_years(dob: Column, ref: _dt.date = REF_DATE, year_days: float = 365) -> Column:
    """Whole years between ``dob`` and ``ref`` with years of ``year_days`` days."""
    return F.floor(days_alive(dob, ref) / F.lit(float(year_days))).cast("int")


def _left_closed(age: Column, edges: list[int], labels: list[str]) -> Column:
    """Label by left-closed edges; below the first edge takes the first label."""
    expr = F.when(age.isNull(), F.lit(None))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(age < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def _right_closed(age: Column, edges: list[int], labels: list[str]) -> Column:
    """Label by right-closed edges: an age equal to an edge takes the younger band."""
    expr = F.when(age.isNull(), F.lit(None))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(age <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group(age: Column, labels: list[str] | None = None) -> Column:
    """The eight demographic age groups (0-17 ... 75+), left-closed."""
    edges = [g[1] for g in AGE_GROUPS[1:]]
    return _left_closed(age, edges, labels or [g[0] for g in AGE_GROUPS])


ENROLL_BAND_LABELS = ["<18", "18-34", "35-44", "45-54", "55-64", "65+"]
CLAIM_BAND_LABELS = ["<=17", "18-34", "35-44", "45-54", "55-64", "65-74", "75+"]
CLAIM_BAND_RANGE_LABELS = ["0-18", "19-35", "36-45", "46-55", "56-65", "66-75", "76+"]
STAT_BAND_LABELS = [g[0] for g in AGE_GROUPS]


def enroll_band(age: Column) -> Column:
    """Enrollment band, left-closed at 18, 35, 45, 55, 65."""
    return _left_closed(age, [18, 35, 45, 55, 65], ENROLL_BAND_LABELS)


def claim_band(age: Column, labels: list[str] | None = None, edges: list[int] | None = None) -> Column:
    """Claim band, right-closed: unless other ``edges`` are given, 18, 35, 45, 55, 65 and 75 fall in the younger band."""
    return _right_closed(age, edges or [18, 35, 45, 55, 65, 75], labels or CLAIM_BAND_LABELS)


def stat_band(age: Column) -> Column:
    """Statistics band on whole years of 365.25 days, left-closed."""
    return age_group(age, STAT_BAND_LABELS)


def condition_band(age: Column) -> Column:
    """The six bands of the condition weights table, left-closed."""
    edges = [b[1] for b in CONDITION_BANDS[1:]]
    return _left_closed(age, edges, [b[0] for b in CONDITION_BANDS])
