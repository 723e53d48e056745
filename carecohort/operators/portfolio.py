"""Reports that set claims, coverage and premiums against members, facilities and the model.

One member may hold a large share of all claims, and many members have no
facility or enrollment. Claims are therefore summed per member before any join
on members, and rows without a reference never take part in a join on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years
from carecohort.functions.names import match_form, match_form_py
from carecohort.model import CLAIM_TYPES, COST_CLASS_RANGES, COVERAGE_TIERS, REF_DATE
from carecohort.operators.joins import bounded_broadcast
from carecohort.operators.medians import medians_of_counts
from carecohort.operators.prep import distinct_rows
from carecohort.operators.reports import TOTAL, claims_per_member, unique_claims

UNKNOWN_TYPE = "unknown"


def _state(col: str) -> Column:
    return F.upper(F.trim(F.col(col)))


def claims_by_facility_state(claims: DataFrame, members: DataFrame, facilities: DataFrame) -> DataFrame:
    """Claims per state of the claimant's facility and state of the claimant.

    Members without a known facility have a NULL facility state; claims of
    unknown members have two NULL states. ``share`` is the part of all claims
    of the same member state.
    """
    people = distinct_rows(members, "member_id", "facility_id", "state")
    # Summed per facility first, so the many members without one are few rows when facilities are joined.
    per_facility = (claims_per_member(claims).join(people, "member_id", "left")
                    .groupBy("facility_id", _state("state").alias("member_state"))
                    .agg(F.sum("claim_count").alias("claim_count"), F.sum("claim_total").alias("claim_total"),
                         F.count(F.lit(1)).alias("claimants")))
    places = distinct_rows(facilities, "facility_id", "state").select("facility_id", _state("state").alias("facility_state"))
    pairs = (per_facility.join(places, "facility_id", "left").groupBy("facility_state", "member_state")
             .agg(F.sum("claim_count").alias("claim_count"), F.sum("claim_total").cast(TOTAL).alias("claim_total"),
                  F.sum("claimants").alias("claimants")))
    return pairs.withColumn("share", F.col("claim_count") / F.sum("claim_count").over(Window.partitionBy("member_state")))


def enrollment_flow_by_month(enrollments: DataFrame, plans: DataFrame) -> DataFrame:
    """Enrollments that start, end and are active per insurer and month, without gaps between months.

    An enrollment that ends on or before its start covers nobody and counts
    only as ``invalid``, in the month of its start. Plans that are not in the
    catalog belong to the NULL insurer.
    """
    insurer = bounded_broadcast(distinct_rows(plans, "plan_id", "insurance_id"))
    valid = F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))
    changes = F.array(
        F.struct(F.trunc("start_date", "month").alias("month"), valid.cast("long").alias("started"),
                 F.lit(0).cast("long").alias("ended"), (~valid).cast("long").alias("invalid")),
        F.struct(F.trunc("end_date", "month").alias("month"), F.lit(0).cast("long").alias("started"),
                 valid.cast("long").alias("ended"), F.lit(0).cast("long").alias("invalid")))
    flows = (distinct_rows(enrollments, "enrollment_id", "plan_id", "start_date", "end_date")
             .join(insurer, "plan_id", "left").select("insurance_id", F.inline(changes)).where("month IS NOT NULL")
             .groupBy("insurance_id", "month").agg(*[F.sum(c).alias(c) for c in ("started", "ended", "invalid")]))
    span = flows.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    none = F.lit(0).cast("long")
    calendar = (flows.select("insurance_id").distinct().join(F.broadcast(span))
                .select("insurance_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"),
                        none.alias("started"), none.alias("ended"), none.alias("invalid")))
    so_far = Window.partitionBy("insurance_id").orderBy("month")
    return (flows.unionByName(calendar).groupBy("insurance_id", "month")
            .agg(*[F.sum(c).alias(c) for c in ("started", "ended", "invalid")])
            .select("insurance_id", "month", "started", "ended",
                    F.sum(F.col("started") - F.col("ended")).over(so_far).alias("active"), "invalid"))


def premium_fit_by_age(members: DataFrame, enrollments: DataFrame, plans: DataFrame, ref=REF_DATE) -> DataFrame:
    """Premium over plan rate and tier factor per year of age, against the age-rating curve.

    ``outside`` counts premiums that no state cost factor of the model explains.
    Plans with a rate of 0 give no factor.
    """
    tier = F.lit(1.0)
    for name, _, factor in COVERAGE_TIERS:
        tier = F.when(F.col("coverage_tier") == name, F.lit(factor)).otherwise(tier)
    m = distinct_rows(members.where(F.col("enrollment_id").isNotNull()), "member_id", "enrollment_id", "dob")
    e = (distinct_rows(enrollments, "enrollment_id", "plan_id", "coverage_tier", "premium")
         .join(bounded_broadcast(distinct_rows(plans, "plan_id", "base_rate")), "plan_id"))
    age = F.col("age")
    curve = F.when(age < 21, F.lit(1.0)).when(age > 64, F.lit(3.0)).otherwise(1 + 2 * (age - 21) / F.lit(43.0))
    rate = F.col("base_rate").cast("double") * tier
    lowest, highest = COST_CLASS_RANGES["low"][0], COST_CLASS_RANGES["high"][1]
    fit = F.col("factor") / F.col("expected")
    return (m.join(e, "enrollment_id").withColumn("age", age_years(F.col("dob"), ref)).withColumn("expected", curve)
            .withColumn("factor", F.when(rate != 0, F.col("premium").cast("double") / rate))
            .groupBy("age", "expected")
            .agg(F.count(F.lit(1)).alias("enrollments"), F.avg("factor").alias("observed"),
                 F.count_if((fit < lowest) | (fit > highest)).alias("outside"))
            .select("age", "enrollments", "observed", "expected", (F.col("observed") / F.col("expected")).alias("ratio"),
                    "outside"))


def member_profiles(members: DataFrame, insurers: DataFrame, plans: DataFrame, enrollments: DataFrame,
                    conditions: DataFrame, member_conditions: DataFrame, claims: DataFrame, ref=REF_DATE) -> DataFrame:
    """One row per member: person, coverage, names of held conditions, and claims of the year before ``ref``."""
    people = members.select("member_id", "dob", "sex", "state", "height_cm", "weight_kg", "insurance_id",
                            "enrollment_id").dropDuplicates(["member_id"])
    plan = bounded_broadcast(distinct_rows(plans, "plan_id", "plan_name"))
    coverage = (people.where(F.col("enrollment_id").isNotNull()).select("member_id", "enrollment_id")
                .join(distinct_rows(enrollments, "enrollment_id", "plan_id", "coverage_tier"), "enrollment_id")
                .join(plan, "plan_id", "left").select("member_id", "plan_name", "coverage_tier"))
    catalog = bounded_broadcast(distinct_rows(conditions, "condition_id", "condition_name"))
    # A member's set holds at most as many names as the catalog.
    held = (member_conditions.select("member_id", "condition_id").join(catalog, "condition_id")
            .groupBy("member_id").agg(F.array_sort(F.collect_set("condition_name")).alias("conditions")))
    in_year = (F.col("claim_date") >= F.add_months(F.lit(ref), -12)) & (F.col("claim_date") < F.lit(ref))
    insurer = bounded_broadcast(distinct_rows(insurers, "insurance_id", "insurance_name"))
    height = F.col("height_cm") / 100
    return (people.join(coverage, "member_id", "left").join(held, "member_id", "left")
            .join(claims_per_member(claims.where(in_year)), "member_id", "left").join(insurer, "insurance_id", "left")
            .select("member_id", age_years(F.col("dob"), ref).alias("age"), "sex", "state",
                    F.when(height != 0, F.col("weight_kg") / (height * height)).alias("bmi"),
                    "insurance_name", "plan_name", "coverage_tier",
                    F.coalesce("conditions", F.array().cast("array<string>")).alias("conditions"),
                    F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
                    F.coalesce("claim_total", F.lit(0)).cast(TOTAL).alias("claim_total")))


def claim_amount_fit_by_type(claims: DataFrame, claim_types: DataFrame) -> DataFrame:
    """Share, median, spread and limits of claim amounts per type, against the model's mixture.

    Types are matched by letters and digits alone. Claims of no known type
    form the group 'unknown', which has no expected figures.
    """
    spark = claims.sparkSession
    model = F.broadcast(spark.createDataFrame(
        [(match_form_py(name), name, *figures) for name, *figures in CLAIM_TYPES],
        "form string, claim_type string, weight double, mu double, sigma double, lo double, hi double"))
    typed = (claim_types.select("claim_id", match_form(F.col("claim_type")).alias("form")).distinct()
             .join(model.select("form", "claim_type"), "form").select("claim_id", "claim_type"))
    # One row per type and amount: all figures follow from these counts.
    counts = (unique_claims(claims).join(typed, "claim_id", "left")
              .groupBy(F.coalesce("claim_type", F.lit(UNKNOWN_TYPE)).alias("claim_type"), "amount")
              .agg(F.count(F.lit(1)).alias("n")))
    amount = F.col("amount").cast("double")
    central = amount.between(F.exp(F.col("mu") - F.col("sigma")), F.exp(F.col("mu") + F.col("sigma")))
    sums = (counts.join(model, "claim_type", "left").groupBy("claim_type")
            .agg(F.sum("n").alias("claims"), F.sum(F.when(central, F.col("n")).otherwise(0)).alias("central"),
                 F.sum(F.when((amount < F.col("lo")) | (amount > F.col("hi")), F.col("n")).otherwise(0)).alias("outside")))
    groups = model.drop("form").unionByName(spark.createDataFrame([(UNKNOWN_TYPE,)], "claim_type string"),
                                            allowMissingColumns=True)
    known = F.col("weight").isNotNull()
    n = F.coalesce("claims", F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy())  # over the six groups
    return (groups.join(sums, "claim_type", "left")
            .join(medians_of_counts(counts, ["claim_type"], "amount"), "claim_type", "left")
            .select("claim_type", n.alias("claims"), F.when(total > 0, n / total).otherwise(0.0).alias("share"),
                    F.col("weight").alias("expected_share"), F.col("median").alias("median_amount"),
                    F.exp("mu").alias("expected_median"),
                    F.when(known & (n > 0), F.col("central") / n).alias("central_share"),
                    F.when(known, F.coalesce("outside", F.lit(0))).cast("long").alias("out_of_range")))


def inpatient_readmissions(claims: DataFrame, members: DataFrame, claim_types: DataFrame, first: str = "2023-01-01",
                           last: str = "2023-12-01", within_days: int = 30) -> DataFrame:
    """How many inpatient stays from ``first`` to ``last`` are followed by another of the same member, per insurer.

    All inpatient claims of a member on one day are one stay, so a member with
    very many claims still has at most one row a day. The next stay may lie
    after ``last``. Members without an insurer and unknown members form the
    NULL insurer.
    """
    inpatient = claim_types.where(match_form(F.col("claim_type")) == "inpatient").select("claim_id")
    stays = (claims.where("claim_date IS NOT NULL").select("claim_id", "member_id", "claim_date")
             .join(inpatient, "claim_id", "left_semi").select("member_id", "claim_date").distinct())
    following = F.lead("claim_date").over(Window.partitionBy("member_id").orderBy("claim_date"))
    per_member = (stays.withColumn("again", F.coalesce(F.datediff(following, "claim_date") <= within_days, F.lit(False)))
                  .where(F.col("claim_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
                  .groupBy("member_id").agg(F.count(F.lit(1)).alias("stays"), F.count_if("again").alias("readmitted")))
    return (per_member.join(distinct_rows(members, "member_id", "insurance_id"), "member_id", "left").groupBy("insurance_id")
            .agg(F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("patients"), F.sum("readmitted").alias("readmitted"),
                 F.count_if(F.col("readmitted") > 0).alias("readmitted_patients"))
            .withColumn("rate", F.col("readmitted") / F.col("stays")))
