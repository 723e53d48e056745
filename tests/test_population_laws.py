"""Draws of the population follow the model's shares, moments and bounds, also those of a changed model."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.operators import dimensions as D
from carecohort.operators import enrollment as E
from carecohort.operators.dataset import assign_facility

N = 60_000


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([("CA", 0.6), ("AL", 0.3), ("TX", 0.3)], "state_code string, proportion double")


def near(found: float, expected: float, n: float, sd: float | None = None) -> bool:
    """Within five standard errors of a share, or of a mean with the given deviation."""
    return abs(found - expected) < 5 * (sd or math.sqrt(expected * (1 - expected))) / math.sqrt(n) + 1e-9


def test_dimensions(spark, states):
    insurers = spark.createDataFrame([(1, 'The "Old" Health'), (2, "Blue Sky")], "insurance_id long, insurance_name string")
    contact = json.loads(D.build_insurers(insurers).filter("insurance_id = 2").first()["contact_info"])
    assert set(contact) == {"phone", "email", "website"} and "bluesky" in contact["email"] and "bluesky" in contact["website"]
    plans = {r["plan_id"]: r for r in D.build_plans(insurers).collect()}
    assert plans.keys() == set(range(1, 11))
    for plan_id, r in plans.items():
        tier, rate, deductible = M.PLAN_TIERS[(plan_id - 1) % 5]
        assert r["plan_name"] == f"{tier} Plan" and r["insurance_id"] == (plan_id + 4) // 5 and r["deductable"] == deductible
        assert 0.9 * rate <= float(r["base_rate"]) <= 1.1 * rate
    facilities = D.build_facilities(spark, 2_000_000, states).cache()
    assert facilities.count() == 4000 and D.build_facilities(spark, 10, states).count() == 50
    assert near(facilities.filter("state = 'CA'").count() / 4000, 0.5, 4000)
    assert facilities.filter(~F.col("npi").rlike("^[0-9]{10}$") | F.get_json_object("contact_info", "$.zip").isNull()
                             | (F.get_json_object("contact_info", "$.state") != F.col("state"))).isEmpty()
    factors = {r["state_code"]: r["factor"] for r in E.state_cost_factors(states).collect()}
    assert 1.15 <= factors["CA"] < 1.3 and 0.8 <= factors["AL"] < 0.95 <= factors["TX"] < 1.1
