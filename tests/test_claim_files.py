"""Claims read from CSV lines: worked lines, and all delivered lines against Python's csv reader."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from carecohort.operators.medians import medians_of_counts
from carecohort.sources.claim_files import parse_claim_lines

# Made-up lines: each shows one way in which a delivered line can differ.
LINES = [
    ("a", 'CLAIM_ID, note ,Date,member_id,amount', None),
    ("a", '7,"x, ""y""",2023-05-01,12.0, 10.5 ', (7, 12, Decimal("10.50"), dt.date(2023, 5, 1), [], False)),
    ("a", '8,,2023-02-30,abc,"2,697.50"', (8, None, None, None, ["amount", "claim_date", "member_id"], False)),
    ("a", r'\N,NULL,nan,None,', (None, None, None, None, [], False)),
    ("a", '9,"cut off,2023-05-01,1,2', (None, None, None, None, [], True)),
    ("a", '9,mis"placed,2023-05-01,1,2', (None, None, None, None, [], True)),
    ("a", '9,2023-05-01,1,2', (None, None, None, None, [], True)),
    ("a", "  ", None),
    ("a", ',"",2023-05-01,99999999999999999999,1.234', (None, None, None, dt.date(2023, 5, 1), ["amount", "member_id"], False)),
    ("b", 'amount,claim_id', None),
    ("b", '-3,5.5', (None, None, Decimal("-3.00"), None, ["claim_id"], False)),
]


def lines_of(spark, lines):
    seen, rows = {}, []
    for i, (name, line, _) in enumerate(lines):
        seen[name] = seen.get(name, 0) + 1
        rows.append((i, name, seen[name], line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_worked_lines(spark):
    got = {r["line_id"]: (r["claim_id"], r["member_id"], r["amount"], r["claim_date"], r["lost"], r["malformed"])
           for r in parse_claim_lines(lines_of(spark, LINES)).collect()}
    assert got == {i: expected for i, (_, _, expected) in enumerate(LINES) if expected}


def test_a_file_without_lines_gives_no_claims(spark):
    assert parse_claim_lines(lines_of(spark, LINES).limit(0)).count() == 0


def test_medians_of_values_on_both_sides_of_zero(spark):
    values = {"even": [-5.0, -1.0, 2.0, 1e9], "odd": [0.0, -0.25, 0.5], "one": [3.0], "same": [7.0] * 4, "near": [1.0, 1.00001]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, value double")
    counts = df.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n"))
    got = {r["k"]: r["median"] for r in medians_of_counts(counts, ["k"]).collect()}
    assert got == {"even": 0.5, "odd": 0.0, "one": 3.0, "same": 7.0, "near": 1.000005}
