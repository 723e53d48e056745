"""Rows checked against the database schema: worked rows, made up for these tests, and what has to move for them."""

from __future__ import annotations

import datetime as dt

from carecohort.operators import load as L
from carecohort.operators.checks import check_foreign_keys
from carecohort.sources.tables import contract_schema

DAY = dt.date(2023, 5, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, contract_schema(name))


def diagnoses(spark):
    rows = [(1, 7, DAY), (1, 7, DAY), (1, 7, None), (1, 7, None), (1, 7, None), (2, 7, DAY), (3, 7, DAY), (None, 7, DAY), (2, 8, DAY), (2, 7, DAY)]
    people = spark.createDataFrame([(1,), (2,), (2,), (None,)], "member_id long")
    return table(spark, "member_conditions", rows), {"members": people, "conditions": spark.createDataFrame([(7,)], "condition_id long")}


def test_repeated_rows_and_missing_parents(spark):
    checked = L.check_rows("member_conditions", *diagnoses(spark)).collect()
    got = {(r["member_id"], r["condition_id"], r["diagnostic_date"]): (r["copies"], r["reasons"]) for r in checked}
    no_member, no_condition = "member_id has no row in members", "condition_id has no row in conditions"
    assert len(checked) == 6 and got == {
        (1, 7, DAY): (2, []), (1, 7, None): (3, []), (2, 7, DAY): (2, []), (3, 7, DAY): (1, [no_member]),
        (None, 7, DAY): (1, [no_member]), (2, 8, DAY): (1, [no_condition])}


def test_many_repeated_rows_are_grouped_as_a_whole(spark, monkeypatch):
    rows, _ = diagnoses(spark)
    few = sorted(map(str, L.distinct_with_copies(rows).collect()))
    monkeypatch.setattr(L, "BROADCAST_MAX_ROWS", 1)
    assert sorted(map(str, L.distinct_with_copies(rows).collect())) == few


def test_equal_numbers_of_different_sign_or_form_are_copies(spark):
    rows = spark.sql("SELECT explode(array(0.0D, -0.0D, double('NaN'), -double('NaN'), 1.0D)) AS x")
    assert sorted(r["copies"] for r in L.distinct_with_copies(rows).collect()) == [1, 2, 2]


def test_checked_rows_stay_where_they_are_read(spark):
    checked = L.check_rows("member_conditions", *diagnoses(spark))
    assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()


def test_foreign_keys_count_rows_and_not_keys(spark):
    rows, parents = diagnoses(spark)
    people = table(spark, "members", [(k, *[None] * 15, insurer, None) for k, insurer in [(1, 5), (2, 6), (2, 6), (None, None)]])
    insurers = table(spark, "insurers", [(5, "a", None), (None, "b", None)])
    tables = {"member_conditions": rows, **parents, "members": people, "insurers": insurers}
    got = {(r["table_name"], r["subject"]): r["n"] for r in check_foreign_keys(tables).collect()}
    assert got == {("member_conditions", "member_id->members"): 2, ("member_conditions", "condition_id->conditions"): 1,
                   ("members", "insurance_id->insurers"): 2}
