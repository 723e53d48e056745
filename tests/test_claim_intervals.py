"""Claim intervals: the chunked numbering of very large members equals a plain per-member window."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carecohort.operators.reports import member_claim_intervals

SCHEMA = "claim_id long, member_id long, amount decimal(12,2), claim_date date, insurance_id long"


def _claims(spark):
    rnd = random.Random(5)
    day0 = dt.date(2023, 3, 1)
    rows = []
    cid = 1
    # Member 1 is hot: many claims, most of them on the same two days, ids spread unevenly.
    for i in range(400):
        d = day0 + dt.timedelta(days=rnd.choice([0, 0, 0, 1, 1, 7, 30]))
        rows.append((cid * rnd.choice([1, 1, 3]) + 10_000, 1, Decimal("50.00"), d, 1))
        cid += 1
    for m in range(2, 40):
        for _ in range(rnd.randint(0, 6)):
            rows.append((cid, m, Decimal("20.00"), day0 + dt.timedelta(days=rnd.randint(0, 300)), 2))
            cid += 1
    rows = list({r[0]: r for r in rows}.values())
    rows += rows[:15]                      # rows delivered twice
    return spark.createDataFrame(rows, SCHEMA)


def _brute_force(claims):
    c = claims.dropDuplicates(["claim_id"])
    w = Window.partitionBy("member_id").orderBy("claim_date", "claim_id")
    return c.select("claim_id", "member_id", F.row_number().over(w).cast("int").alias("seq"),
                    F.datediff("claim_date", F.lag("claim_date").over(w)).cast("int").alias("gap_days"))


def test_chunked_numbering_matches_plain_window(spark):
    claims = _claims(spark)
    want = sorted(tuple(r) for r in _brute_force(claims).collect())
    for hot, chunk in [(1_000_000, 100_000), (50, 7), (10, 1)]:
        got = sorted(tuple(r) for r in member_claim_intervals(claims, min_hot_rows=hot, chunk_rows=chunk).collect())
        assert got == want, (hot, chunk)
