"""Enrollment: coverage, plan choice, tier, premium and coverage period per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_years, enroll_band
from carecohort.functions.rng import by_group, categorical, uniform, uniform_int, uniform_real
from carecohort.operators.sampling import dense_ids, weighted_choice
from carecohort.operators.joins import bounded_broadcast
from carecohort.session import cut_lineage

KEY = "member_id"


def select_covered(members: DataFrame, rate: float | None = None, seed: int = M.DEFAULT_SEED,
                   model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    return members.where(uniform("covered", KEY, seed=seed) < F.lit(model.coverage_rate if rate is None else rate))


def coverage_tier(df: DataFrame, seed: int = M.DEFAULT_SEED, model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    tiers = model.coverage_tiers
    tier = categorical(F.col("_u_tier"), [t for t, _, _ in tiers], [w for _, w, _ in tiers])
    return (df.withColumn("_u_tier", uniform("coverage_tier", KEY, seed=seed))
              .withColumn("coverage_tier", tier)
              .withColumn("tier_factor", tier_factor(F.col("coverage_tier"), model)).drop("_u_tier"))


def tier_factor(tier, model: M.PopulationModel = M.DEFAULT_MODEL):
    return by_group(tier, {t: f for t, _, f in model.coverage_tiers}, F.lit(1.0)).cast("double")


def plan_position(df: DataFrame, n_plans_col: str | None = None, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                  model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Plan position 1-5 by enrollment band preference; vectors are cut to the insurer's plan count."""
    band = enroll_band(age_years(F.col("dob"), ref))
    u = F.col("_u_position")
    positions = [1, 2, 3, 4, 5]

    def cut(weights, n):
        # A band that wants none of the first n plans takes any of them.
        return weights[:n] if sum(weights[:n]) > 0 else [1.0] * n

    def choice(n):
        prefs = {b: categorical(u, positions[:n], cut(w, n)) for b, w in model.plan_preferences.items()}
        return by_group(F.col("band"), prefs, categorical(u, positions[:n], cut(model.plan_preference_default, n)))

    out = df.withColumn("band", band).withColumn("_u_position", uniform("plan_position", KEY, seed=seed))
    if n_plans_col is None:
        return out.withColumn("position", choice(5).cast("int")).drop("_u_position")
    n = F.least(F.col(n_plans_col), F.lit(5))
    return out.withColumn("position", by_group(n, {k: choice(k) for k in range(1, 6)}).cast("int")).drop("_u_position")


def choose_plan(members: DataFrame, plans: DataFrame, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Uniform insurer, then a plan position by band preference among that insurer's plans (plan_id order)."""
    from pyspark.sql import Window
    insurers = plans.select("insurance_id").distinct().withColumn("w", F.lit(1.0))
    chosen = weighted_choice(members, [KEY], insurers, "insurance_id", "w", "insurance_id", "insurer", seed)
    numbered = plans.select("plan_id", "insurance_id").withColumn(
        "position", F.row_number().over(Window.partitionBy("insurance_id").orderBy("plan_id")))
    counts = numbered.groupBy("insurance_id").agg(F.count(F.lit(1)).alias("n_plans"))
    chosen = chosen.join(bounded_broadcast(counts), "insurance_id", "inner")
    chosen = plan_position(chosen, "n_plans", seed, ref, model)
    return chosen.join(bounded_broadcast(numbered), ["insurance_id", "position"], "inner").drop("n_plans")


def state_cost_factors(states: DataFrame, seed: int = M.DEFAULT_SEED, model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """One premium factor per state, uniform in its cost class range, keyed by the state only."""
    code = F.col("state_code")
    cls = (F.when(code.isin(model.high_cost_states), F.lit("high"))
           .when(code.isin(model.low_cost_states), F.lit("low")).otherwise(F.lit("normal")))
    lo = by_group(F.col("cost_class"), {k: v[0] for k, v in model.cost_class_ranges.items()})
    hi = by_group(F.col("cost_class"), {k: v[1] for k, v in model.cost_class_ranges.items()})
    return (states.select("state_code").where(code.isNotNull()).distinct()
            .withColumn("cost_class", cls)
            .withColumn("factor", uniform_real(lo, hi, uniform("state_factor", "state_code", seed=seed))))


def age_factor(age):
    return (F.when(age < 21, F.lit(1.0)).when(age > 64, F.lit(3.0))
            .otherwise(F.lit(1.0) + F.lit(2.0) * (age - F.lit(21)) / F.lit(43.0)))


def coverage_periods(df: DataFrame, ref=M.REF_DATE, seed: int = M.DEFAULT_SEED,
                     model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """start = ref - U{30 .. 365 x years - 1}; open at the model's rate, else end = start + U{1 .. back - 1}."""
    back = uniform_int(30, 365 * model.enrollment_years - 1, uniform("coverage_back", KEY, seed=seed))
    out = df.withColumn("_back", back.cast("int")).withColumn("start_date", F.date_sub(F.lit(ref), F.col("_back")))
    length = uniform_int(1, F.col("_back") - 1, uniform("coverage_length", KEY, seed=seed))
    is_open = uniform("coverage_open", KEY, seed=seed) < F.lit(model.open_enrollment_rate)
    return out.withColumn("end_date", F.when(is_open, F.lit(None).cast("date"))
                          .otherwise(F.date_add(F.col("start_date"), length.cast("int")))).drop("_back")


def enroll_members(members: DataFrame, plans: DataFrame, state_weights: DataFrame, seed: int = M.DEFAULT_SEED,
                   ref=M.REF_DATE, model: M.PopulationModel = M.DEFAULT_MODEL) -> tuple[DataFrame, DataFrame]:
    """Enroll about 90% of members; returns (members with ids written back, enrollments).

    Covered members get one enrollment each, numbered 1..k in member_id order.
    premium = round(base_rate x age factor x state factor x tier factor, 2); an
    unknown state has factor 1.
    """
    base = members.select(KEY, "dob", "state").dropDuplicates([KEY])
    covered = select_covered(base, seed=seed, model=model)
    covered = choose_plan(covered, plans, seed, ref, model)
    covered = coverage_tier(covered, seed, model)
    covered = coverage_periods(covered, ref, seed, model)
    factors = bounded_broadcast(state_cost_factors(state_weights, seed, model).select(F.col("state_code").alias("state"), "factor"))
    rates = bounded_broadcast(plans.select("plan_id", "base_rate"))
    age = age_years(F.col("dob"), ref)
    covered = (covered.join(factors, "state", "left").join(rates, "plan_id", "inner")
               .withColumn("premium", F.round(F.col("base_rate").cast("double") * age_factor(age)
                                              * F.coalesce(F.col("factor"), F.lit(1.0)) * F.col("tier_factor"), 2)
                           .cast("decimal(12,2)")))
    # Numbering reads its rows twice, to find the ranges and to sort them, so the draws are made before.
    covered = dense_ids(cut_lineage(covered), [KEY], "enrollment_id")
    enrollments = covered.select("enrollment_id", "coverage_tier", "start_date", "end_date", "state", "plan_id", "premium")
    written = base.join(covered.select(KEY, "insurance_id", "enrollment_id", "plan_id", "coverage_tier",
                                       "start_date", "end_date", "premium"), KEY, "left")
    return written, enrollments
