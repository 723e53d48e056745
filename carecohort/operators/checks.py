"""Structural and cohort checks over a delivered dataset.

Every check takes a dict of table name to DataFrame and returns findings
(check, table_name, subject, severity, n, observed). A table missing from the
dict skips the checks that need it. Checks of single rows are stated as rules,
and a suite gathers the rules of all its checks into one aggregate per table.
Fact tables are aggregated by key before any join, so a hot member becomes one
row per partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years
from carecohort.model import REF_DATE
from carecohort.operators.findings import RowRules, error_if_any, evaluate, finding, finding_row, findings, row_check, union_all
from carecohort.operators.prep import bmi, distinct_rows, holders_of, systolic_of
from carecohort.sources.tables import PRIMARY_KEYS
from carecohort.operators.joins import bounded_broadcast

# Row-count bounds: (low, high); None means unbounded on that side.
ROW_COUNT_BOUNDS = {
    "insurers": (8, 8),
    "plans": (40, 40),
    "conditions": (50, 120),
    "members": (1000, 10_000_000),
}

# Required foreign keys (NULL is an orphan) and optional ones (NULL passes):
# (child table, child column, parent table, parent column).
REQUIRED_FOREIGN_KEYS = [
    ("plans", "insurance_id", "insurers", "insurance_id"),
    ("enrollments", "plan_id", "plans", "plan_id"),
    ("member_conditions", "member_id", "members", "member_id"),
    ("member_conditions", "condition_id", "conditions", "condition_id"),
    ("claims", "member_id", "members", "member_id"),
    ("claims", "insurance_id", "insurers", "insurance_id"),
]
OPTIONAL_FOREIGN_KEYS = [
    ("members", "facility_id", "facilities", "facility_id"),
    ("members", "insurance_id", "insurers", "insurance_id"),
    ("members", "enrollment_id", "enrollments", "enrollment_id"),
]

PRESSURE_PATTERN = r"\A[0-9]{2,3}/[0-9]{2,3}\z"
STATE_PATTERN = r"\A[A-Z]{2}\z"


def _spark(tables: dict[str, DataFrame]) -> SparkSession | None:
    for df in tables.values():
        return df.sparkSession
    return None


@row_check
def check_catalog_counts(check: str) -> list[RowRules]:
    """Row counts against fixed ranges: too few is an error, too many a warning."""
    rows = F.col("rows")
    return [RowRules(name, {"rows": F.count(F.lit(1))},
                     [finding_row(check, name, "row_count", rows, F.when(rows < lo, "error").when(rows > hi, "warning").otherwise("info"), rows)])
            for name, (lo, hi) in ROW_COUNT_BOUNDS.items()]


def check_facility_count(tables: dict[str, DataFrame], check: str = "check_row_counts") -> DataFrame:
    """The number of facilities against the range that the number of members asks for."""
    if not ("facilities" in tables and "members" in tables):
        return union_all([], _spark(tables))
    both = (tables["facilities"].agg(F.count(F.lit(1)).alias("rows"))
            .join(tables["members"].agg(F.count(F.lit(1)).alias("member_rows")), how="inner"))
    e = F.greatest(F.lit(50), F.floor(F.col("member_rows") * F.lit(0.002)))
    t = F.greatest(F.lit(50), F.floor(e / 2))
    rows = F.col("rows")
    sev = F.when(rows < F.greatest(F.lit(50), e - t), "error").when(rows > e + t, "warning").otherwise("info")
    return finding(both, check, "facilities", "row_count", rows, sev, rows)


def check_row_counts(tables: dict[str, DataFrame], check: str = "check_row_counts") -> DataFrame:
    """Row counts against expected ranges: too few is an error, too many a warning."""
    return check_catalog_counts(tables, check).unionByName(check_facility_count(tables, check))


def _key_type(tables: dict[str, DataFrame], columns: list[tuple[str, str, str]]) -> str:
    """A type that holds the keys of all columns, also if some were delivered as text."""
    return "long" if {tables[table].schema[column].dataType.typeName() for _, table, column in columns} <= {"long", "integer"} else "string"


def _keys(tables: dict[str, DataFrame], columns: list[tuple[dict[str, object], str, str]], kind: str) -> DataFrame:
    """The labels and ``k`` for every row, from (labels, table, column); each table is read once for all its columns."""
    frames = []
    for table in dict.fromkeys(table for _, table, _ in columns):
        keys = [F.struct(*[F.lit(value).alias(label) for label, value in labels.items()], F.col(column).cast(kind).alias("k"))
                for labels, of, column in columns if of == table]
        frames.append(tables[table].select(F.inline(F.array(*keys))))
    return union_all(frames)


def check_primary_keys(tables: dict[str, DataFrame], check: str = "check_primary_keys") -> DataFrame:
    """NULL keys and repeated keys (rows beyond the first per key value, NULL counted as a value)."""
    present = {name: key for name, key in PRIMARY_KEYS.items() if name in tables}
    if not present:
        return union_all([], _spark(tables))
    columns = [({"name": name}, name, key) for name, key in present.items()]
    per_table = (_keys(tables, columns, _key_type(tables, columns)).groupBy("name", "k").agg(F.count(F.lit(1)).alias("cnt"))
                 .groupBy("name").agg(F.sum(F.when(F.col("k").isNull(), F.col("cnt"))).alias("null_n"), F.sum(F.col("cnt") - 1).alias("dup_n")))
    # One row of counts, as empty tables have none of their own.
    counts = per_table.agg(*[F.coalesce(F.max(F.when(F.col("name") == name, F.col(n))), F.lit(0)).alias(f"{name}_{n}")
                             for name in present for n in ("null_n", "dup_n")])
    return findings(counts, [finding_row(check, name, subject, F.col(f"{name}_{n}"))
                             for name in present for subject, n in (("null_key", "null_n"), ("duplicate_key", "dup_n"))])


def check_foreign_keys(tables: dict[str, DataFrame], check: str = "check_foreign_keys") -> DataFrame:
    """Rows whose key has no parent, for all relations at once.

    The keys of parents and children are gathered per value in one group-by,
    so one row per distinct key moves, whatever the skew.
    """
    relations = [r for r in REQUIRED_FOREIGN_KEYS + OPTIONAL_FOREIGN_KEYS if r[0] in tables and r[2] in tables]
    if not relations:
        return union_all([], _spark(tables))
    parents = list(dict.fromkeys((parent, key) for _, _, parent, key in relations))
    # Each relation has a number among those of its parent; the parent's own keys have -1.
    numbers = [[r for r in relations if r[2:] == parent].index(r) for r in relations for parent in [r[2:]]]
    columns = [({"parent": parents.index(r[2:]), "child": n}, r[0], r[1]) for r, n in zip(relations, numbers)]
    columns += [({"parent": i, "child": -1}, *parent) for i, parent in enumerate(parents)]
    per_key = _keys(tables, columns, _key_type(tables, columns)).groupBy("parent", "k").agg(
        F.bool_or(F.col("child") == -1).alias("found"), *[F.count_if(F.col("child") == n).alias(f"rows{n}") for n in range(max(numbers) + 1)])
    counts = per_key.where(F.col("k").isNull() | ~F.col("found")).agg(*[
        F.coalesce(F.sum(F.when((F.col("parent") == parents.index(r[2:])) & (F.col("k").isNotNull() | F.lit(r in REQUIRED_FOREIGN_KEYS)),
                                F.col(f"rows{n}"))), F.lit(0)).alias(f"n{i}")
        for i, (r, n) in enumerate(zip(relations, numbers))])
    return findings(counts, [finding_row(check, child, f"{column}->{parent}", F.col(f"n{i}")) for i, (child, column, parent, _) in enumerate(relations)])


@row_check
def check_patterns(check: str) -> list[RowRules]:
    """Blood pressure must be 2-3 digits '/' 2-3 digits (NULL passes); state two capitals (NULL fails)."""
    return [RowRules("members", {
        "bad_pressure": F.count_if(F.col("blood_pressure").isNotNull() & ~F.col("blood_pressure").rlike(PRESSURE_PATTERN)),
        "bad_state": F.count_if(F.col("state").isNull() | ~F.col("state").rlike(STATE_PATTERN)),
    }, [finding_row(check, "members", "blood_pressure", F.col("bad_pressure")), finding_row(check, "members", "state", F.col("bad_state"))])]


@row_check
def check_ranges(check: str) -> list[RowRules]:
    """Vitals outside their ranges are errors; claim amounts <= 0 or > 1,000,000 warnings. NULL passes."""
    return [
        RowRules("members", {
            "bad_oxygen": F.count_if((F.col("blood_oxygen") < 88) | (F.col("blood_oxygen") > 100)),
            "bad_rate": F.count_if((F.col("heart_rate") < 20) | (F.col("heart_rate") > 300)),
        }, [finding_row(check, "members", "blood_oxygen", F.col("bad_oxygen")), finding_row(check, "members", "heart_rate", F.col("bad_rate"))]),
        RowRules("claims", {"bad_amount": F.count_if((F.col("amount") <= 0) | (F.col("amount") > 1000000))},
                 [finding_row(check, "claims", "amount", F.col("bad_amount"), error_if_any(F.col("bad_amount"), "warning"))]),
    ]


@row_check
def check_period_order(check: str) -> list[RowRules]:
    """Enrollments whose end date is not after their start date."""
    return [RowRules("enrollments", {"bad_end": F.count_if(F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date")))},
                     [finding_row(check, "enrollments", "end_date", F.col("bad_end"))])]


def check_after_birth(tables: dict[str, DataFrame], check: str = "check_after_birth", ref=REF_DATE) -> DataFrame:
    """Diagnoses dated before the member's birth, and any dated after the reference date."""
    if not ("member_conditions" in tables and "members" in tables):
        return union_all([], _spark(tables))
    mc = tables["member_conditions"].select("member_id", "diagnostic_date")
    # Count rows per (member, date) first: repeated rows of one member collapse before the join.
    per_date = mc.groupBy("member_id", "diagnostic_date").agg(F.count(F.lit(1)).alias("cnt"))
    dob = distinct_rows(tables["members"], "member_id", "dob")
    before = per_date.join(dob, "member_id", "inner").agg(
        F.coalesce(F.sum(F.when(F.col("diagnostic_date") < F.col("dob"), F.col("cnt"))), F.lit(0)).alias("n"))
    after = mc.agg(F.count_if(F.col("diagnostic_date") > F.lit(ref)).alias("n"))
    return union_all([finding(before, check, "member_conditions", "before_birth", F.col("n")),
                      finding(after, check, "member_conditions", "after_reference", F.col("n"))])


def check_events_in_period(tables: dict[str, DataFrame], check: str = "check_events_in_period") -> DataFrame:
    """Claims dated before the coverage start or after a non-NULL end."""
    if not all(t in tables for t in ("claims", "members", "enrollments")):
        return union_all([], _spark(tables))
    periods = (distinct_rows(tables["members"], "member_id", "enrollment_id")
               .join(distinct_rows(tables["enrollments"], "enrollment_id", "start_date", "end_date"), "enrollment_id")
               .select("member_id", "start_date", "end_date"))
    per_day = tables["claims"].groupBy("member_id", "claim_date").agg(F.count(F.lit(1)).alias("cnt"))
    out_of_period = (F.col("claim_date") < F.col("start_date")) | (
        F.col("end_date").isNotNull() & (F.col("claim_date") > F.col("end_date")))
    agg = per_day.join(periods, "member_id", "inner").agg(
        F.coalesce(F.sum(F.when(out_of_period, F.col("cnt"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("joined"))
    return finding(agg, check, "claims", "claim_date", F.col("n"),
                   observed=F.try_divide(F.col("n").cast("double"), F.col("joined").cast("double")))


def check_insurer_chain(tables: dict[str, DataFrame], check: str = "check_insurer_chain") -> DataFrame:
    """Member, plan and claim insurers must agree along the enrollment chain."""
    frames = []
    if "members" in tables:
        m = tables["members"]
        agg = m.agg(F.count_if(F.col("enrollment_id").isNotNull() & F.col("insurance_id").isNull()).alias("n"))
        frames.append(finding(agg, check, "members", "enrolled_without_insurer", F.col("n")))
        if "enrollments" in tables and "plans" in tables:
            plan_insurer = (distinct_rows(tables["enrollments"], "enrollment_id", "plan_id")
                            .join(bounded_broadcast(tables["plans"].select("plan_id", F.col("insurance_id").alias("plan_insurer"))),
                                  "plan_id")
                            .select("enrollment_id", "plan_insurer"))
            agg = (m.where(F.col("insurance_id").isNotNull())
                   .select("enrollment_id", "insurance_id")
                   .join(plan_insurer, "enrollment_id", "inner")
                   .agg(F.count_if(F.col("insurance_id") != F.col("plan_insurer")).alias("n")))
            frames.append(finding(agg, check, "members", "member_vs_plan", F.col("n")))
        if "claims" in tables:
            per_pair = (tables["claims"].where(F.col("insurance_id").isNotNull())
                        .groupBy("member_id", "insurance_id").agg(F.count(F.lit(1)).alias("cnt")))
            member_ins = distinct_rows(m, "member_id", "insurance_id").withColumnRenamed("insurance_id", "member_insurer")
            differs = F.col("member_insurer").isNull() | (F.col("member_insurer") != F.col("insurance_id"))
            agg = per_pair.join(member_ins, "member_id", "inner").agg(
                F.coalesce(F.sum(F.when(differs, F.col("cnt"))), F.lit(0)).alias("n"))
            frames.append(finding(agg, check, "claims", "claim_vs_member", F.col("n")))
    return union_all(frames, _spark(tables))


def check_rare_rows(tables: dict[str, DataFrame], check: str = "check_rare_rows", ref=REF_DATE) -> DataFrame:
    """Employed minors and extreme weekly exercise must stay rare."""
    if "members" not in tables:
        return union_all([], _spark(tables))
    m = distinct_rows(tables["members"])
    minor = age_years(F.col("dob"), ref) < 16
    agg = m.agg(
        F.count_if(minor).alias("minors"),
        F.count_if(minor & (F.col("employment_status") == 1)).alias("employed_minors"),
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("exercise_minutes_per_week") > 1200).alias("heavy"))
    r1 = F.try_divide(F.col("employed_minors").cast("double"), F.col("minors").cast("double"))
    s1 = F.when(F.col("minors") == 0, "skip").when(r1 > 0.01, "warning").otherwise("info")
    r2 = F.try_divide(F.col("heavy").cast("double"), F.col("members").cast("double"))
    s2 = F.when(F.col("members") == 0, "skip").when(r2 >= 0.01, "warning").otherwise("info")
    return union_all([finding(agg, check, "members", "employed_minor", F.col("employed_minors"), s1, r1),
                      finding(agg, check, "members", "exercise_over_1200", F.col("heavy"), s2, r2)])


def rate_ratio(tables: dict[str, DataFrame], check: str = "rate_ratio", item: str = "Type 2 Diabetes") -> DataFrame:
    """Rate of an item among obese members over the rate among the rest."""
    if not all(t in tables for t in ("members", "member_conditions", "conditions")):
        return union_all([], _spark(tables))
    members = distinct_rows(tables["members"], "member_id", "height_cm", "weight_kg")
    members = members.select("member_id", (F.coalesce(bmi(F.col("height_cm"), F.col("weight_kg")) >= 30, F.lit(False))).alias("obese"))
    holders = holders_of(tables["member_conditions"], tables["conditions"], item).withColumn("holds", F.lit(True))
    agg = members.join(holders, "member_id", "left").agg(
        F.count_if(F.col("obese")).alias("n1"),
        F.count_if(F.col("obese") & F.col("holds").isNotNull()).alias("c1"),
        F.count_if(~F.col("obese")).alias("n0"),
        F.count_if(~F.col("obese") & F.col("holds").isNotNull()).alias("c0"))
    rate1 = F.col("c1") / F.col("n1")
    rate0 = F.try_divide(F.col("c0").cast("double"), F.col("n0").cast("double"))
    ok = (F.col("n1") > 100) & (F.col("c1") > 10) & (F.coalesce(rate0, F.lit(0.0)) > 0)
    observed = F.when(ok, rate1 / rate0)
    sev = F.when(~ok, "skip").when((observed > 4) & (observed < 10), "info").otherwise("warning")
    return finding(agg, check, "member_conditions", "obese_diabetes", F.col("c1"), sev, observed)


def cooccurrence_rate(tables: dict[str, DataFrame], check: str = "cooccurrence_rate",
                      given: str = "Type 2 Diabetes", item: str = "Hypertension") -> DataFrame:
    """Share of members holding ``given`` who also hold ``item``."""
    if not all(t in tables for t in ("member_conditions", "conditions")):
        return union_all([], _spark(tables))
    mc, cond = tables["member_conditions"], tables["conditions"]
    base = holders_of(mc, cond, given)
    both = holders_of(mc, cond, item).withColumn("also", F.lit(True))
    agg = base.join(both, "member_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("also").isNotNull()).alias("k"))
    ok = F.col("n") > 50
    observed = F.when(ok, F.col("k") / F.col("n"))
    sev = F.when(~ok, "skip").when((observed > 0.5) & (observed < 0.85), "info").otherwise("warning")
    return finding(agg, check, "member_conditions", "diabetes_hypertension", F.col("n"), sev, observed)


def cohort_mean_gap(tables: dict[str, DataFrame], check: str = "cohort_mean_gap", item: str = "Hypertension") -> DataFrame:
    """Mean systolic pressure of holders minus the rest; malformed or NULL pressure counts as 120."""
    if not all(t in tables for t in ("members", "member_conditions", "conditions")):
        return union_all([], _spark(tables))
    members = distinct_rows(tables["members"], "member_id", "blood_pressure").select(
        "member_id", F.coalesce(systolic_of(F.col("blood_pressure")), F.lit(120)).alias("systolic"))
    holders = holders_of(tables["member_conditions"], tables["conditions"], item).withColumn("holds", F.lit(True))
    agg = members.join(holders, "member_id", "left").agg(
        F.count_if(F.col("holds").isNotNull()).alias("n"),
        F.avg(F.when(F.col("holds").isNotNull(), F.col("systolic"))).alias("m1"),
        F.avg(F.when(F.col("holds").isNull(), F.col("systolic"))).alias("m0"))
    ok = F.col("n") > 50
    observed = F.when(ok, F.col("m1") - F.col("m0"))
    sev = F.when(~ok | observed.isNull(), "skip").when(observed < 10, "warning").otherwise("info")
    return finding(agg, check, "members", "hypertension_systolic", F.col("n"), sev, observed)


def utilization_ratio(tables: dict[str, DataFrame], check: str = "utilization_ratio") -> DataFrame:
    """Claims per claimant with any condition over claims per claimant without."""
    if not all(t in tables for t in ("claims", "member_conditions")):
        return union_all([], _spark(tables))
    per_member = tables["claims"].groupBy("member_id").agg(F.count(F.lit(1)).alias("cnt"))
    affected = tables["member_conditions"].select("member_id").distinct()
    n_affected = affected.agg(F.count(F.lit(1)).alias("affected_members"))
    flagged = per_member.join(affected.withColumn("aff", F.lit(True)), "member_id", "left")
    agg = flagged.agg(
        F.count_if(F.col("aff").isNotNull()).alias("n"),
        F.avg(F.when(F.col("aff").isNotNull(), F.col("cnt"))).alias("m1"),
        F.avg(F.when(F.col("aff").isNull(), F.col("cnt"))).alias("m0")).join(n_affected, how="inner")
    ok = (F.col("affected_members") > 100) & F.col("m1").isNotNull() & (F.coalesce(F.col("m0"), F.lit(0.0)) > 0)
    observed = F.when(ok, F.col("m1") / F.col("m0"))
    sev = F.when(~ok, "skip").when(observed < 1.2, "warning").otherwise("info")
    return finding(agg, check, "claims", "conditions_utilization", F.col("n"), sev, observed)


STRUCTURAL_SUITE = [check_catalog_counts, check_facility_count, check_primary_keys, check_foreign_keys, check_patterns, check_ranges,
                    check_period_order, rate_ratio, cooccurrence_rate, cohort_mean_gap, utilization_ratio]
# Checks that report under another name.
CHECK_NAMES = {"check_catalog_counts": "check_row_counts"}


def validate_dataset(tables: dict[str, DataFrame], suite=None) -> DataFrame:
    """All structural findings plus one 'verdict' row (error when any finding is an error).

    Row rules of all checks share one aggregate per table. The verdict is
    computed in the same aggregation as the findings (grouping sets), so the
    suite runs once.
    """
    suite = suite or STRUCTURAL_SUITE
    rules = [rule for check in suite if hasattr(check, "rules") for rule in check.rules(CHECK_NAMES.get(check.__name__, check.__name__))]
    found = union_all(evaluate(tables, rules) + [check(tables) for check in suite if not hasattr(check, "rules")], _spark(tables))
    cols = ["check", "table_name", "subject", "severity", "n", "observed"]
    grouped = found.groupingSets([cols, []], *cols).agg(
        F.count_if(F.col("severity") == "error").alias("errors"), F.grouping_id().alias("gid"))
    is_total = F.col("gid") != 0
    return grouped.select(
        F.when(is_total, F.lit("verdict")).otherwise(F.col("check")).alias("check"),
        F.when(is_total, F.lit(None)).otherwise(F.col("table_name")).cast("string").alias("table_name"),
        F.when(is_total, F.lit(None)).otherwise(F.col("subject")).cast("string").alias("subject"),
        F.when(is_total, F.when(F.col("errors") > 0, "error").otherwise("info")).otherwise(F.col("severity")).alias("severity"),
        F.when(is_total, F.col("errors")).otherwise(F.col("n")).cast("long").alias("n"),
        F.when(is_total, F.lit(None)).otherwise(F.col("observed")).cast("double").alias("observed"))
