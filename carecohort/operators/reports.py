"""Claim and premium reports over a delivered dataset.

Claims are the largest table and one member may hold a large share of them,
so every report aggregates claims per member (map-side combined) before it
joins them to members; no report joins raw claim rows on member_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years, claim_band
from carecohort.model import REF_DATE
from carecohort.operators.prep import distinct_rows, enrolled_members, exposure_window
from carecohort.operators.joins import bounded_broadcast

TOTAL = "decimal(22,2)"
CLAIM_COLUMNS = ["claim_id", "member_id", "amount", "claim_date", "insurance_id"]


def unique_claims(claims: DataFrame) -> DataFrame:
    """Claims with exact duplicate rows removed."""
    return distinct_rows(claims, *CLAIM_COLUMNS)


def claims_per_member(claims: DataFrame) -> DataFrame:
    """(member_id, claim_count, claim_total) over deduplicated claims."""
    return unique_claims(claims).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("amount").alias("claim_total"))


def claim_cost_by_age_band(claims: DataFrame, members: DataFrame, ref=REF_DATE) -> DataFrame:
    """Members, claimants, claim count and total per right-closed claim age band."""
    m = distinct_rows(members, "member_id", "dob").select(
        "member_id", claim_band(age_years(F.col("dob"), ref)).alias("claim_band"))
    per_member = claims_per_member(claims)
    return (m.join(per_member, "member_id", "left")
            .groupBy("claim_band")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count(F.col("claim_count")).alias("claimants"),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).alias("claim_count"),
                 F.coalesce(F.sum("claim_total"), F.lit(0)).alias("claim_total"))
            .select("claim_band", F.col("members").cast("long"), F.col("claimants").cast("long"),
                    F.col("claim_count").cast("long"), F.col("claim_total").cast(TOTAL),
                    (F.col("claim_count") / F.col("members")).cast("double").alias("claims_per_member")))


def claims_by_condition_category(claims: DataFrame, members: DataFrame, member_conditions: DataFrame,
                                 conditions: DataFrame) -> DataFrame:
    """Claim volume per condition category, plus 'none' for members without a known condition."""
    cats = (distinct_rows(member_conditions, "member_id", "condition_id")
            .join(bounded_broadcast(distinct_rows(conditions, "condition_id", "category")), "condition_id", "inner")
            .select("member_id", "category").distinct())
    m = distinct_rows(members, "member_id")
    member_cats = (m.join(cats, "member_id", "left")
                   .select("member_id", F.coalesce(F.col("category"), F.lit("none")).alias("category")))
    return (member_cats.join(claims_per_member(claims), "member_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).alias("claim_count"),
                 F.coalesce(F.sum("claim_total"), F.lit(0)).alias("claim_total"))
            .select("category", F.col("members").cast("long"), F.col("claim_count").cast("long"),
                    F.col("claim_total").cast(TOTAL),
                    (F.col("claim_count") / F.col("members")).cast("double").alias("claims_per_member")))


def top_members_by_claim_total(claims: DataFrame, k: int = 100) -> DataFrame:
    """The k members with the highest claim total (ties by member_id)."""
    top = (claims_per_member(claims)
           .orderBy(F.col("claim_total").desc(), F.col("member_id").asc())
           .limit(k))
    # At most k rows remain, so numbering them in one ordered pass is bounded.
    w = Window.orderBy(F.col("claim_total").desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id",
                      F.col("claim_total").cast(TOTAL).alias("claim_total"),
                      F.col("claim_count").cast("long").alias("claim_count"))


def premium_by_state_tier(members: DataFrame, enrollments: DataFrame, ref=REF_DATE) -> DataFrame:
    """Active enrollment premiums by member state (upper-cased, trimmed) and coverage tier."""
    m = distinct_rows(members.where(F.col("enrollment_id").isNotNull()), "member_id", "enrollment_id", "state")
    e = distinct_rows(enrollments, "enrollment_id", "coverage_tier", "end_date", "premium")
    active = F.col("end_date").isNull() | (F.col("end_date") > F.lit(ref))
    return (m.join(e, "enrollment_id", "inner").where(active)
            .groupBy(F.upper(F.trim(F.col("state"))).alias("state"), "coverage_tier")
            .agg(F.count(F.lit(1)).alias("enrollments"), F.sum("premium").alias("premium_total"))
            .select("state", "coverage_tier", F.col("enrollments").cast("long"),
                    F.col("premium_total").cast(TOTAL),
                    (F.col("premium_total").cast("double") / F.col("enrollments")).alias("premium_mean")))


def loss_ratio_by_plan(claims: DataFrame, members: DataFrame, enrollments: DataFrame, plans: DataFrame,
                       ref=REF_DATE) -> DataFrame:
    """Last-year claim cost per plan over the yearly premium of its enrolled members."""
    pairs = enrolled_members(members, enrollments).join(
        bounded_broadcast(distinct_rows(plans, "plan_id")), "plan_id", "inner")
    premiums = distinct_rows(enrollments, "enrollment_id", "premium")
    exposed = exposure_window(pairs, ref, keep_empty=True).withColumn(
        "exposure", F.when(F.col("days") > 0, F.col("exposure")).otherwise(F.lit(0.0)))
    start = F.add_months(F.lit(ref), -12)
    in_year = (F.col("claim_date") >= start) & (F.col("claim_date") < F.lit(ref))
    year_claims = (unique_claims(claims).where(in_year)
                   .groupBy("member_id").agg(F.sum("amount").alias("member_claims")))
    return (exposed.join(premiums, "enrollment_id", "inner")
            .join(year_claims, "member_id", "left")
            .groupBy("plan_id")
            .agg(F.countDistinct("member_id").alias("members"),
                 F.sum(F.col("premium").cast("double") * F.lit(12.0) * F.col("exposure")).alias("premium_year"),
                 F.coalesce(F.sum("member_claims"), F.lit(0)).alias("claim_total"))
            .select("plan_id", F.col("members").cast("long"), F.col("premium_year").cast("double"),
                    F.col("claim_total").cast(TOTAL),
                    F.when(F.col("premium_year") != 0,
                           F.col("claim_total").cast("double") / F.col("premium_year")).alias("loss_ratio")))


def monthly_claims_by_insurer(claims: DataFrame) -> DataFrame:
    """Monthly claim count, total and distinct claimants per insurer (NULL insurer its own group)."""
    return (unique_claims(claims)
            .groupBy("insurance_id", F.trunc("claim_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("claim_count"),
                 F.sum("amount").cast(TOTAL).alias("claim_total"),
                 F.countDistinct("member_id").cast("long").alias("claimants")))


def approx_claim_quantiles(claims: DataFrame, quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 1000) -> DataFrame:
    """Claim amount percentiles per insurer with rank error at most n / accuracy."""
    qs = [float(q) for q in quantiles]
    per_group = (claims.where(F.col("amount").isNotNull())
                 .groupBy("insurance_id")
                 .agg(F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("values")))
    return per_group.select("insurance_id", F.posexplode("values").alias("i", "value")).select(
        "insurance_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def approx_distinct_claimants(claims: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct claiming members per insurer and month, estimated with a HyperLogLog++ sketch."""
    return (claims.groupBy("insurance_id", F.trunc("claim_date", "month").alias("month"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("long").alias("claimants")))


def member_claim_intervals(claims: DataFrame, min_hot_rows: int = 100_000, chunk_rows: int = 100_000) -> DataFrame:
    """Per member, claims in (claim_date, claim_id) order with seq and days since the previous claim.

    A window per member would put all claims of a very large member in one
    task. Members holding more than ``min_hot_rows`` claims are therefore
    split into chunks that follow the claim order: one per claim day, and
    each day further cut into claim-id ranges of about ``chunk_rows`` claims
    (sized from that day's id span and count). Each chunk is numbered on
    its own; its numbering is then offset by the counts of the member's
    earlier chunks, and its first claim looks back at the last date of the
    previous chunk. The hot member list is bounded by rows / min_hot_rows.
    """
    c = unique_claims(claims).select("claim_id", "member_id", "claim_date")
    hot = (c.groupBy("member_id").agg(F.count(F.lit(1)).alias("cnt"))
           .where(F.col("cnt") > F.lit(min_hot_rows)).select("member_id", F.lit(True).alias("hot")))
    c = c.join(bounded_broadcast(hot), "member_id", "left").withColumn("hot", F.coalesce(F.col("hot"), F.lit(False)))
    day = F.unix_date("claim_date")
    # Id span and size of every hot member-day: only hot rows are aggregated.
    spans = (c.where(F.col("hot")).groupBy("member_id", day.alias("chunk_day"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("claim_id").alias("lo"), F.max("claim_id").alias("hi"))
             .withColumn("parts", F.ceil(F.col("n") / F.lit(chunk_rows)))
             .select("member_id", "chunk_day", "lo",
                     (F.floor((F.col("hi") - F.col("lo")) / F.col("parts")) + F.lit(1)).alias("width")))
    c = (c.withColumn("chunk_day", F.when(F.col("hot"), day).otherwise(F.lit(0)))
         .join(bounded_broadcast(spans), ["member_id", "chunk_day"], "left")
         .withColumn("chunk_part", F.when(F.col("hot"), F.floor((F.col("claim_id") - F.col("lo")) / F.col("width")))
                     .otherwise(F.lit(0)).cast("long")))
    local = Window.partitionBy("member_id", "chunk_day", "chunk_part").orderBy("claim_date", "claim_id")
    c = (c.withColumn("local_seq", F.row_number().over(local))
         .withColumn("local_gap", F.datediff(F.col("claim_date"), F.lag("claim_date").over(local))))
    chunks = (c.where(F.col("hot")).groupBy("member_id", "chunk_day", "chunk_part")
              .agg(F.count(F.lit(1)).alias("cnt"), F.max("claim_date").alias("last_date")))
    # A hot member has about rows / chunk_rows + days chunks: a bounded window per member.
    by_member = Window.partitionBy("member_id").orderBy("chunk_day", "chunk_part")
    chunks = chunks.select(
        "member_id", "chunk_day", "chunk_part",
        F.coalesce(F.sum("cnt").over(by_member.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last_date").over(by_member).alias("prev_last"))
    out = c.join(bounded_broadcast(chunks), ["member_id", "chunk_day", "chunk_part"], "left")
    return out.select(
        "claim_id", "member_id",
        (F.col("local_seq") + F.coalesce(F.col("offset"), F.lit(0))).cast("int").alias("seq"),
        F.when(F.col("local_seq") == 1, F.datediff(F.col("claim_date"), F.col("prev_last")))
         .otherwise(F.col("local_gap")).cast("int").alias("gap_days"))
