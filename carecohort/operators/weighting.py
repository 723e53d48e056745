"""Weights that make a delivered population stand for the true one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_group, age_years
from carecohort.session import cut_lineage

KINDS = ["state", "age_group", "sex"]


def rake(counts: np.ndarray, shares: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 20_000) -> tuple[np.ndarray, list[np.ndarray]]:
    """Weight of each cell of ``counts``, and what the cells along each axis then add up to.

    A weight is a product of one factor per axis. Each round sets the factors
    of one axis after the other so that its sums meet ``shares`` of all counts,
    until all axes agree (iterative proportional fitting).
    """
    axes = range(counts.ndim)
    wanted = [share * counts.sum() for share in shares]
    weights = (counts > 0).astype(float)

    def sums(axis: int) -> np.ndarray:
        return (weights * counts).sum(axis=tuple(a for a in axes if a != axis))

    for _ in range(rounds):
        for axis in axes:
            now = sums(axis)
            factor = np.divide(wanted[axis], now, out=np.zeros_like(now), where=now > 0)
            weights *= factor.reshape([-1 if a == axis else 1 for a in axes])
        if all(np.allclose(sums(axis), wanted[axis], rtol=tolerance, atol=0) for axis in axes):
            break
    return weights, [sums(axis) for axis in axes]


def weight_members(members: DataFrame, state_weights: DataFrame, ref=M.REF_DATE, model: M.PopulationModel = M.DEFAULT_MODEL,
                   tolerance: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """Weights with which states, age groups and sexes have their true shares, and the targets that none can meet.

    The first table has ``member_id`` and ``weight``; the weight is NULL for
    members without a known state, sex or age. The weights add up to the number
    of members that have one. Groups without such members are left out and the
    shares of the others scaled up.

    The second has ``kind``, ``value``, ``target`` and ``reached`` for every
    group that stays off its target by more than ``tolerance``, which happens
    where groups hardly overlap. Only the counts per state, age group and sex
    reach the caller.
    """
    spark = members.sparkSession
    shares = {"state": {}, "age_group": {g[0]: float(g[3]) for g in model.age_groups}, "sex": dict(model.sex_shares)}
    for row in state_weights.select(F.upper(F.trim("state_code")).alias("state"), F.col("proportion").cast("double")).distinct().dropna().collect():
        shares["state"][row["state"]] = row["proportion"]
    people = cut_lineage(members.dropDuplicates(["member_id"]).select(
        "member_id", F.upper(F.trim("state")).alias("state"), age_group(age_years(F.col("dob"), ref)).alias("age_group"), "sex"))
    known = people.where(F.col("state").isin(list(shares["state"])) & F.col("sex").isin(list(shares["sex"])) & F.col("age_group").isNotNull())
    cells = known.groupBy(*KINDS).agg(F.count(F.lit(1)).alias("n")).collect()

    values = {kind: sorted({cell[kind] for cell in cells}) for kind in KINDS}
    place = {kind: {value: k for k, value in enumerate(values[kind])} for kind in KINDS}
    counts = np.zeros([len(values[kind]) for kind in KINDS])
    for cell in cells:
        counts[tuple(place[kind][cell[kind]] for kind in KINDS)] = cell["n"]
    targets = [np.array([shares[kind][value] for value in values[kind]]) for kind in KINDS]
    targets = [share / share.sum() if share.sum() > 0 else share for share in targets]
    weights, reached = rake(counts, targets) if cells else (counts, targets)

    table = [(*(cell[kind] for kind in KINDS), float(weights[tuple(place[kind][cell[kind]] for kind in KINDS)])) for cell in cells]
    unmet = [(kind, value, float(target), float(got)) for kind, share, sums in zip(KINDS, targets, reached)
             for value, target, got in zip(values[kind], share * counts.sum(), sums) if abs(got - target) > tolerance * target]
    per_cell = F.broadcast(spark.createDataFrame(table, "state string, age_group string, sex string, weight double"))
    return (people.join(per_cell, KINDS, "left").select("member_id", "weight"),
            spark.createDataFrame(unmet, "kind string, value string, target double, reached double"))
