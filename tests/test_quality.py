"""Row-level cleaning, merges, CSV exchange and the claim streams, on small hand-built tables.

Every table here is made up for the test: a few members and claims with
repeated rows, NULL keys, orphans and malformed values.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from carecohort.sources import files as IO
from carecohort.sources.tables import contract_schema
from carecohort.streaming.claims import (claim_totals_stream, latest_totals, stream_claims,
                                         validate_claim_stream)

D = dt.date


def _member(mid, state="CA", bp="120/80", hr=70, ox=97, enr=None):
    return (mid, D(1980, 1, 1), "F", state, 165.0, 60.0, hr, bp, ox, 0, 0, 100, 7.0, 0, 1, None, None, enr)


@pytest.fixture()
def tables(spark):
    members = spark.createDataFrame([
        _member(1), _member(1),                  # exact copy: the second repeats the key
        _member(2, state="ca"),                  # lower-case state
        _member(3, bp="120-80", ox=120),         # malformed pressure, oxygen out of range
        _member(None),                           # NULL key
        _member(4, hr=None, ox=None, bp=None),   # NULLs pass ranges and the pressure pattern
    ], contract_schema("members"))
    insurers = spark.createDataFrame([(1, "A", None)], contract_schema("insurers"))
    claims = spark.createDataFrame([
        (10, 1, Decimal("5.00"), D(2023, 5, 1), 1),
        (10, 1, Decimal("5.00"), D(2023, 5, 1), 1),
        (11, 99, Decimal("5.00"), D(2023, 5, 1), 1),    # unknown member
        (12, 2, Decimal("-1.00"), D(2023, 5, 1), None),  # NULL insurer is an orphan; amount is only a warning
    ], contract_schema("claims"))
    return {"members": members, "insurers": insurers, "claims": claims}


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Names with quotes, commas, a line break, an empty string, accents and a NULL.
    rows = [(1, 'Say "hi", Inc.', '{"phone":"555"}'), (2, "", None), (3, "Zoë\nline two", "\\N text"),
            (4, "  padded  ", "x"), (4, "  padded  ", "x")]
    df = spark.createDataFrame(rows, contract_schema("insurers"))
    path = str(tmp_path / "insurers")
    IO.write_csv(df, path, "insurers")
    back = IO.read_csv(spark, path, "insurers")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    claims = spark.createDataFrame([(1, 2, Decimal("12.50"), D(2023, 1, 2), None)], contract_schema("claims"))
    IO.write_csv(claims, str(tmp_path / "claims"), "claims")
    text = "".join(open(os.path.join(tmp_path, "claims", f)).read()
                   for f in os.listdir(tmp_path / "claims") if f.endswith(".csv"))
    assert "1,2,12.50,2023-01-02,\\N" in text
    assert text.splitlines()[0] == "claim_id,member_id,amount,claim_date,insurance_id"


def test_coerce_integers_and_dates(spark):
    df = spark.createDataFrame([("72",), ("72.0",), ("72.5",), ("abc",), ("\\N",), ("",), (None,)], "t string")
    got = [r.v for r in df.select(IO.coerce(F.col("t"), df.schema["t"].dataType,
                                            contract_schema("members")["heart_rate"].dataType).alias("v")).collect()]
    assert got == [72, 72, None, None, None, None, None]
    dates = spark.createDataFrame([("2023-01-02",), ("01/02/2023",), ("2023-13-01",)], "t string")
    got = [r.v for r in dates.select(IO.coerce(F.col("t"), dates.schema["t"].dataType,
                                               contract_schema("claims")["claim_date"].dataType).alias("v")).collect()]
    assert got == [D(2023, 1, 2), None, None]


def _claim_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, contract_schema("claims")).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{i}"))


def _brute_force_verdicts(rows, members):
    seen, out = set(), []
    for r in rows:
        if r in seen:
            out.append((r[0], "duplicate"))
            continue
        seen.add(r)
        cid, mid, amount, day, _ = r
        if mid not in members:
            reason = "unknown_member"
        elif amount is None or amount <= 0 or amount > 1_000_000:
            reason = "bad_amount"
        elif day > D(2024, 1, 1):
            reason = "future_date"
        elif day < D(2023, 1, 1):
            reason = "stale_date"
        else:
            reason = None
        out.append((cid, reason))
    return Counter(out)


BATCHES = [
    [(1, 1, Decimal("10.00"), D(2023, 3, 1), 1), (1, 1, Decimal("10.00"), D(2023, 3, 1), 1),
     (2, 5, Decimal("10.00"), D(2023, 3, 1), 1)],
    [(3, 1, Decimal("0.00"), D(2023, 3, 2), None), (1, 1, Decimal("10.00"), D(2023, 3, 1), 1)],
    [(4, 2, Decimal("7.00"), D(2024, 2, 1), 1), (5, 2, Decimal("7.00"), D(2020, 2, 1), 1),
     (6, 2, Decimal("8.00"), D(2023, 3, 1), None)],
]


def test_validation_stream_survives_a_restart(spark, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    members = spark.createDataFrame([(1,), (2,)], "member_id long")
    _claim_files(spark, src, BATCHES[:2])
    validate_claim_stream(stream_claims(spark, src + "/*"), members, out)
    _claim_files(spark, src + "_late", BATCHES[2:])
    os.rename(os.path.join(src + "_late", "part0"), os.path.join(src, "part2"))
    validate_claim_stream(stream_claims(spark, src + "/*"), members, out)
    got = Counter((r.claim_id, r.reason) for r in spark.read.parquet(out + "/verdicts").collect())
    assert got == _brute_force_verdicts([r for b in BATCHES for r in b], {1, 2})
    clean = spark.read.parquet(out + "/clean").count()
    assert clean == sum(1 for (_, reason), n in got.items() if reason is None for _ in range(n))


def test_totals_stream_counts_each_distinct_row_once(spark, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _claim_files(spark, src, BATCHES)
    claim_totals_stream(stream_claims(spark, src + "/*"), out)
    claim_totals_stream(stream_claims(spark, src + "/*"), out)  # a rerun adds nothing
    distinct = {r for b in BATCHES for r in b}
    expected = Counter()
    totals = Counter()
    for _, _, amount, day, ins in distinct:
        expected[(day, ins)] += 1
        totals[(day, ins)] += amount
    got = {(r.claim_date, r.insurance_id): (r.claim_count, r.claim_total) for r in latest_totals(spark, out).collect()}
    assert got == {k: (expected[k], totals[k]) for k in expected}
