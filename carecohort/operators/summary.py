"""Dataset summaries: shares, coverage, condition and claim figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.model import REF_DATE


def exact_median(values: DataFrame, column: str, max_bracket: int = 2_000_000, accuracy: int = 10_000):
    """Exact median of a numeric column (mean of the two middle values), or None.

    The median is found without gathering the column in one place: an
    approximate quantile sketch narrows a bracket [lo, hi] that provably holds
    the middle ranks (the counts below and inside it are exact), until the
    bracket holds at most ``max_bracket`` rows. Only the distinct values of
    that bracket are then ranked. Each step is one distributed aggregate.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = v.count()
    if n == 0:
        return None
    r1, r2 = (n - 1) // 2, n // 2
    lo, hi, below, inside = None, None, 0, n
    while inside > max_bracket:
        cond = F.lit(True)
        if lo is not None:
            cond = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
        q_mid = (r1 - below + 0.5) / inside
        q_lo, q_hi = max(0.0, q_mid - 3.0 / accuracy), min(1.0, q_mid + 3.0 / accuracy)
        bounds = v.where(cond).agg(F.percentile_approx("v", [q_lo, q_hi], accuracy).alias("b")).first()["b"]
        new_lo, new_hi = float(bounds[0]), float(bounds[1])
        row = v.agg(F.count_if(F.col("v") < F.lit(new_lo)).alias("below"),
                    F.count_if((F.col("v") >= F.lit(new_lo)) & (F.col("v") <= F.lit(new_hi))).alias("inside")).first()
        nb, ni = int(row["below"]), int(row["inside"])
        # Keep the new bracket only when it provably contains both middle ranks and shrank.
        if nb <= r1 and nb + ni > r2 and ni < inside:
            lo, hi, below, inside = new_lo, new_hi, nb, ni
        else:
            accuracy *= 4
            if accuracy > 10_000_000:
                break
    cond = F.lit(True) if lo is None else (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
    # Rank the bracket's distinct values; the bracket is bounded, so one ordered pass is fine.
    counts = v.where(cond).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("c").over(w) + F.lit(below))
    picks = ranked.agg(
        F.min_by("v", F.when(F.col("upto") > r1, F.col("upto"))).alias("a"),
        F.min_by("v", F.when(F.col("upto") > r2, F.col("upto"))).alias("b")).first()
    return (picks["a"] + picks["b"]) / 2.0


def category_shares(df: DataFrame, column: str = "sex") -> DataFrame:
    """Count and share of all rows per non-NULL value, ranked by count then value."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    # One row per distinct category value: a small table, ranked in one ordered pass.
    w = Window.orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.join(total, how="inner")
            .select("value", F.col("count").cast("long").alias("count"),
                    (F.col("count") / F.col("total")).cast("double").alias("share"),
                    F.row_number().over(w).cast("int").alias("rank")))


def coverage_summary(members: DataFrame, enrollments: DataFrame) -> DataFrame:
    m = members.agg(F.count(F.lit(1)).alias("members"),
                    F.count_if(F.col("insurance_id").isNotNull()).alias("insured"))
    e = enrollments.agg(F.count(F.lit(1)).alias("enrollments"),
                        F.count_if(F.col("end_date").isNull()).alias("active"))
    return m.join(e, how="inner").select(
        F.col("members").cast("long"), F.col("insured").cast("long"),
        F.try_divide(F.col("insured").cast("double"), F.col("members").cast("double")).alias("insured_share"),
        F.col("enrollments").cast("long"), F.col("active").cast("long"),
        F.try_divide(F.col("active").cast("double"), F.col("enrollments").cast("double")).alias("active_share"))


def condition_summary(member_conditions: DataFrame) -> DataFrame:
    return member_conditions.agg(F.count(F.lit(1)).alias("rows"),
                                 F.countDistinct("member_id").alias("affected")).select(
        F.col("rows").cast("long"), F.col("affected").cast("long"),
        F.try_divide(F.col("rows").cast("double"), F.col("affected").cast("double")).alias("per_affected"))


def claim_summary(claims: DataFrame) -> DataFrame:
    """Claim count (all rows), total, mean and exact median amount."""
    median = exact_median(claims, "amount")
    return claims.agg(
        F.count(F.lit(1)).cast("long").alias("claim_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean"),
        F.lit(median).cast("double").alias("median"))


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One (metric, value) row per figure of the printed dataset summary."""
    m, e, mc, c = (tables["members"], tables["enrollments"], tables["member_conditions"], tables["claims"])
    median = exact_median(c, "amount")
    figures = (m.agg(F.count(F.lit(1)).alias("rows_members"),
                     F.count_if(F.col("insurance_id").isNotNull()).alias("insured"))
               .join(e.agg(F.count(F.lit(1)).alias("rows_enrollments"),
                           F.count_if(F.col("end_date").isNull()).alias("active")), how="inner")
               .join(mc.agg(F.count(F.lit(1)).alias("rows_member_conditions"),
                            F.countDistinct("member_id").alias("affected_members")), how="inner")
               .join(c.agg(F.count(F.lit(1)).alias("rows_claims"),
                           F.sum("amount").alias("claim_total"),
                           F.avg(F.col("amount").cast("double")).alias("claim_mean")), how="inner"))

    def ratio(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    metrics = [
        ("rows_members", F.col("rows_members")), ("rows_enrollments", F.col("rows_enrollments")),
        ("rows_member_conditions", F.col("rows_member_conditions")), ("rows_claims", F.col("rows_claims")),
        ("insured", F.col("insured")), ("insured_share", ratio("insured", "rows_members")),
        ("active", F.col("active")), ("active_share", ratio("active", "rows_enrollments")),
        ("condition_rows", F.col("rows_member_conditions")), ("affected_members", F.col("affected_members")),
        ("conditions_per_affected", ratio("rows_member_conditions", "affected_members")),
        ("claim_count", F.col("rows_claims")), ("claim_total", F.col("claim_total")),
        ("claim_mean", F.col("claim_mean")), ("claim_median", F.lit(median)),
    ]
    packed = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
                       for name, expr in metrics])
    return figures.select(F.inline(packed))


def active_at(end_date, ref=REF_DATE):
    return end_date.isNull() | (end_date > F.lit(ref))
