"""Model parameters of the insurance population.

Every value here is a published parameter of the synthetic population: the
generators draw from them and the statistical checks compare against them.
``PopulationModel`` gathers those that draws use; a caller passes a changed
copy, such as ``replace(DEFAULT_MODEL, coverage_rate=0.8)``, to any operator.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Reference ("as of") date of the population.
REF_DATE = _dt.date(2024, 1, 1)

# Default seed of every keyed draw.
DEFAULT_SEED = 42

# Age groups used by demographics, lifestyle and condition counts:
# (label, min age, max age, population share).
AGE_GROUPS = [
    ("0-17", 0, 17, 0.217),
    ("18-24", 18, 24, 0.089),
    ("25-34", 25, 34, 0.137),
    ("35-44", 35, 44, 0.126),
    ("45-54", 45, 54, 0.124),
    ("55-64", 55, 64, 0.128),
    ("65-74", 65, 74, 0.102),
    ("75+", 75, 95, 0.077),
]
AGE_GROUP_LABELS = [g[0] for g in AGE_GROUPS]
# Demographics writes the oldest group with its full range.
DEMOGRAPHIC_GROUP_LABELS = ["0-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75-95"]

# Sex shares.
SEX_SHARES = [("F", 0.505), ("M", 0.494), ("O", 0.001)]

# Height and weight by sex: height mean, sd; weight mean, sd; correlation.
BODY_BY_SEX = {
    "M": (175.3, 7.1, 88.8, 19.7, 0.60),
    "F": (161.3, 6.9, 76.9, 20.8, 0.58),
    "O": (168.0, 10.0, 82.0, 22.0, 0.59),
}
HEIGHT_BOUNDS = (140.0, 210.0)
WEIGHT_BOUNDS = (40.0, 200.0)

# Resting heart rate: mean, sd, bounds; shift under 18 and from 65.
HEART_RATE = dict(mean=72.0, sd=12.0, lo=40.0, hi=120.0, child_shift=10.0, senior_shift=-5.0)

# Blood pressure: systolic mean, sd, bounds; diastolic mean, sd, bounds;
# systolic rise per decade of age; diastolic follows 0.7 x half the systolic excess.
BLOOD_PRESSURE = dict(s_mean=120.0, s_sd=15.0, s_lo=90.0, s_hi=180.0,
                      d_mean=80.0, d_sd=10.0, d_lo=60.0, d_hi=120.0,
                      per_decade=2.0, coupling=0.7)

# Blood oxygen: mean, sd, bounds.
BLOOD_OXYGEN = dict(mean=97.0, sd=2.0, lo=88.0, hi=100.0)

# Lifestyle rates per age group, in AGE_GROUPS order.
SMOKER_RATES = [0.01, 0.095, 0.165, 0.165, 0.155, 0.145, 0.090, 0.050]
DRINKER_RATES = [0.00, 0.18, 0.20, 0.19, 0.17, 0.14, 0.10, 0.05]
EMPLOYMENT_RATES = [0.00, 0.55, 0.80, 0.85, 0.88, 0.70, 0.25, 0.05]
HOUSING_INSECURITY_RATE = 0.065
# Overall rates, used for an age group the tables above do not list.
SMOKER_OVERALL = 0.125
DRINKER_OVERALL = 0.16

# Weekly exercise minutes: log-normal with this median and log-sd, clipped.
EXERCISE = dict(median=60.0, sigma=1.0, lo=0.0, hi=1000.0)
# Sleep hours per night: normal, clipped, one decimal.
SLEEP = dict(mean=6.8, sd=1.2, lo=3.0, hi=12.0)

# Latent correlation of the six lifestyle variables, in this order.
LIFESTYLE_ORDER = ["smoker", "drinker", "exercise", "sleep", "housing_insecurity", "employment"]
LIFESTYLE_CORRELATION = [
    [1.00, 0.30, -0.15, -0.10, 0.08, -0.05],
    [0.30, 1.00, -0.10, -0.15, 0.05, -0.03],
    [-0.15, -0.10, 1.00, 0.25, -0.08, 0.12],
    [-0.10, -0.15, 0.25, 1.00, -0.15, 0.05],
    [0.08, 0.05, -0.08, -0.15, 1.00, -0.50],
    [-0.05, -0.03, 0.12, 0.05, -0.50, 1.00],
]

# Missing-value rates of member columns.
NULL_RATES = {
    "heart_rate": 0.10,
    "blood_pressure": 0.10,
    "blood_oxygen": 0.15,
    "housing_insecurity": 0.05,
    "employment_status": 0.05,
}

# Share of members with a primary care facility.
FACILITY_RATE = 0.70

# Mean number of conditions per age group, in AGE_GROUPS order.
CONDITION_COUNT_MEANS = [0.3, 0.4, 0.6, 1.0, 1.8, 2.5, 3.5, 4.5]
# Age bands of the condition weights table.
CONDITION_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49),
                   ("50-64", 50, 64), ("65-79", 65, 79), ("80+", 80, None)]
# Base weight of a condition in a band the weights table leaves out.
MISSING_BAND_WEIGHT = 0.01
# Risk factors and their bit in the profile number.
RISK_FACTORS = [("obese", 1), ("smoker", 2), ("drinker", 4), ("housing_insecure", 8)]

# Target obese to non-obese ratio of the Type 2 Diabetes rate.
DIABETES_OBESITY_RATIO = 7.0

# Effects of held conditions on vital signs: (vital, condition, mean, sd).
VITAL_EFFECTS = [
    ("systolic", "Hypertension", 20.0, 10.0),
    ("systolic", "Type 2 Diabetes", 8.0, 5.0),
    ("systolic", "Chronic Kidney Disease", 12.0, 6.0),
    ("diastolic", "Hypertension", 10.0, 5.0),
    ("heart_rate", "Anxiety Disorder", 8.0, 4.0),
    ("heart_rate", "Heart Failure", 10.0, 5.0),
    ("heart_rate", "COPD", 8.0, 4.0),
    ("heart_rate", "Hyperthyroidism", 15.0, 6.0),
    ("blood_oxygen", "COPD", -5.0, 2.0),
    ("blood_oxygen", "Asthma", -2.0, 1.5),
    ("blood_oxygen", "Sleep Apnea", -3.0, 2.0),
    ("blood_oxygen", "Heart Failure", -3.0, 1.5),
]
# Bounds after the effects: (low, high).
VITAL_BOUNDS = {"systolic": (90, 250), "diastolic": (60, 150), "heart_rate": (40, 120), "blood_oxygen": (88, 100)}

# Coverage.
COVERAGE_RATE = 0.90
OPEN_ENROLLMENT_RATE = 0.70
ENROLLMENT_YEARS = 2
# Coverage tiers: (tier, share, premium factor).
COVERAGE_TIERS = [
    ("Individual", 0.45, 1.0),
    ("Individual + Spouse", 0.20, 1.8),
    ("Individual + Children", 0.15, 1.6),
    ("Family", 0.20, 2.2),
]
# Plan tiers: (tier, base monthly rate, deductible).
PLAN_TIERS = [
    ("Catastrophic", 250.0, 8000.0),
    ("Bronze", 350.0, 6000.0),
    ("Silver", 450.0, 4000.0),
    ("Gold", 550.0, 2000.0),
    ("Platinum", 650.0, 1000.0),
]
PLAN_RATE_JITTER = (0.9, 1.1)
# Plan position preferences (positions 1-5) by enrollment age band.
PLAN_PREFERENCES = {
    "<18": [0.05, 0.15, 0.35, 0.35, 0.10],
    "18-34": [0.15, 0.30, 0.30, 0.20, 0.05],
    "35-44": [0.10, 0.25, 0.35, 0.25, 0.05],
    "45-54": [0.05, 0.20, 0.35, 0.30, 0.10],
    "55-64": [0.03, 0.15, 0.30, 0.35, 0.17],
    "65+": [0.00, 0.10, 0.30, 0.40, 0.20],
}
PLAN_PREFERENCE_DEFAULT = [0.10, 0.20, 0.30, 0.25, 0.15]
# State premium cost classes: states and factor range.
HIGH_COST_STATES = ["AK", "CA", "CT", "HI", "MA", "NY"]
LOW_COST_STATES = ["AL", "AR", "KY", "MS", "TN", "WV"]
COST_CLASS_RANGES = {"high": (1.15, 1.30), "low": (0.80, 0.95), "normal": (0.95, 1.10)}

# Claims: yearly rate per right-closed claim band, uplift per condition and cap.
CLAIM_BAND_RATES = [("<=17", 3.5), ("18-34", 2.5), ("35-44", 3.5), ("45-54", 4.5),
                    ("55-64", 6.0), ("65-74", 8.0), ("75+", 9.5)]
# Last age of each band but the oldest, when claims are drawn.
CLAIM_RATE_LAST_AGES = [17, 34, 44, 54, 64, 74]
CLAIM_UPLIFT_PER_CONDITION = 0.5
CLAIM_RATE_CAP = 25.0
CLAIM_YEARS = 1
# Claim types: (type, weight, mu, sigma, min amount, max amount).
CLAIM_TYPES = [
    ("office visit", 0.60, 5.52, 0.4, 100.0, 1000.0),
    ("specialist", 0.20, 6.21, 0.5, 200.0, 2500.0),
    ("emergency", 0.05, 8.52, 0.8, 500.0, 50000.0),
    ("inpatient", 0.05, 10.13, 1.0, 5000.0, 250000.0),
    ("outpatient surgery", 0.10, 9.21, 0.7, 2000.0, 150000.0),
]
CLAIM_AMOUNT_BOUNDS = (100.0, 1000000.0)
# Age scaling of claim amounts: factor under 18 and from 65.
CLAIM_AGE_FACTORS = (0.7, 1.4)

# Facility dimension: one per this many members, with a floor.
FACILITIES_PER_MEMBER = 0.002
MIN_FACILITIES = 50
FACILITY_TYPES = ["Medical Center", "Clinic", "Hospital", "Health Center",
                  "Family Practice", "Care Center", "Regional Hospital"]

# Statistical suite targets.
KS_NORMAL_TARGETS = [
    ("height_M", "height_cm", "M", 175.3, 7.1),
    ("height_F", "height_cm", "F", 161.3, 6.9),
    ("weight_M", "weight_kg", "M", 88.8, 19.7),
    ("weight_F", "weight_kg", "F", 76.9, 20.8),
    ("sleep", "sleep_hours_per_night", None, 6.8, 1.2),
]
HEIGHT_WEIGHT_CORRELATION = [("M", 0.60), ("F", 0.58)]
LIFESTYLE_PAIR_TARGETS = [
    ("smoker", "drinker", 0.30),
    ("exercise_minutes_per_week", "sleep_hours_per_night", 0.25),
    ("housing_insecurity", "employment_status", -0.50),
    ("smoker", "exercise_minutes_per_week", -0.15),
]
PREVALENCE_CONDITIONS = ["Hypertension", "Type 2 Diabetes", "COPD", "Depression",
                         "Chronic Kidney Disease", "Breast Cancer"]
STAT_SAMPLE_SIZE = 200000


def _own(setting):
    """A field that holds ``setting`` unless a model changes it."""
    return field(default_factory=lambda: setting)


@dataclass(frozen=True)
class PopulationModel:
    """Settings of every draw; each field is described at the constant of the same name.

    Rates per age group are in the order of ``AGE_GROUPS``, whose ages and
    labels are fixed; only their shares can differ.
    """

    age_groups: list = _own(AGE_GROUPS)
    sex_shares: list = _own(SEX_SHARES)
    body_by_sex: dict = _own(BODY_BY_SEX)
    height_bounds: tuple = _own(HEIGHT_BOUNDS)
    weight_bounds: tuple = _own(WEIGHT_BOUNDS)
    heart_rate: dict = _own(HEART_RATE)
    blood_pressure: dict = _own(BLOOD_PRESSURE)
    blood_oxygen: dict = _own(BLOOD_OXYGEN)
    smoker_rates: list = _own(SMOKER_RATES)
    drinker_rates: list = _own(DRINKER_RATES)
    employment_rates: list = _own(EMPLOYMENT_RATES)
    housing_insecurity_rate: float = HOUSING_INSECURITY_RATE
    smoker_overall: float = SMOKER_OVERALL
    drinker_overall: float = DRINKER_OVERALL
    exercise: dict = _own(EXERCISE)
    sleep: dict = _own(SLEEP)
    lifestyle_order: list = _own(LIFESTYLE_ORDER)
    lifestyle_correlation: list = _own(LIFESTYLE_CORRELATION)
    null_rates: dict = _own(NULL_RATES)
    facility_rate: float = FACILITY_RATE
    condition_count_means: list = _own(CONDITION_COUNT_MEANS)
    diabetes_obesity_ratio: float = DIABETES_OBESITY_RATIO
    vital_effects: list = _own(VITAL_EFFECTS)
    vital_bounds: dict = _own(VITAL_BOUNDS)
    coverage_rate: float = COVERAGE_RATE
    open_enrollment_rate: float = OPEN_ENROLLMENT_RATE
    enrollment_years: int = ENROLLMENT_YEARS
    coverage_tiers: list = _own(COVERAGE_TIERS)
    plan_preferences: dict = _own(PLAN_PREFERENCES)
    plan_preference_default: list = _own(PLAN_PREFERENCE_DEFAULT)
    high_cost_states: list = _own(HIGH_COST_STATES)
    low_cost_states: list = _own(LOW_COST_STATES)
    cost_class_ranges: dict = _own(COST_CLASS_RANGES)
    claim_band_rates: list = _own(CLAIM_BAND_RATES)
    claim_uplift_per_condition: float = CLAIM_UPLIFT_PER_CONDITION
    claim_rate_cap: float = CLAIM_RATE_CAP
    claim_types: list = _own(CLAIM_TYPES)
    claim_amount_bounds: tuple = _own(CLAIM_AMOUNT_BOUNDS)
    claim_age_factors: tuple = _own(CLAIM_AGE_FACTORS)


DEFAULT_MODEL = PopulationModel()
