"""Member weights meet the true shares, and targets out of reach are named."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.operators.weighting import rake, weight_members


def test_targets_that_no_weights_meet_are_reported(spark):
    """Made-up members: all women live in one state and all men in the other, so both shares can't hold."""
    rows = [(k, "1980-01-01", "F" if k % 2 else "M", " ca" if k % 2 else "NY") for k in range(100)] + [(100, "1980-01-01", "F", None), (101, None, "F", "CA")]
    members = spark.createDataFrame(rows, "member_id long, dob string, sex string, state string").withColumn("dob", F.col("dob").cast("date"))
    states = spark.createDataFrame([("CA", 0.9), ("NY", 0.1)], "state_code string, proportion double")
    weights, unmet = weight_members(members, states)
    assert {r["member_id"] for r in weights.where("weight IS NULL").collect()} == {100, 101}
    assert {r["kind"] for r in unmet.collect()} >= {"state"}
    weights, unmet = weight_members(members.limit(0), states)
    assert weights.count() == 0 and unmet.count() == 0


def test_rake_on_a_table_worked_by_hand():
    # Independent counts need one factor per row and column: 0.5 / 0.25 and so on.
    counts = np.outer([1.0, 3.0], [2.0, 2.0])
    weights, _ = rake(counts, [np.array([0.5, 0.5]), np.array([0.2, 0.8])])
    assert np.allclose(weights, np.outer([2.0, 2 / 3], [0.4, 1.6]))
