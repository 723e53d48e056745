"""Estimate the settings of the population model from delivered members, and turn them into a model to draw from."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_group, age_years
from carecohort.functions.stats import pearson
from carecohort.session import cut_lineage

KEY = "member_id"


def _rows(figures: DataFrame, group: str | Column, **settings: Column) -> DataFrame:
    """One (setting, group, value) row per setting of each aggregated row; undefined values are NULL."""
    values = [F.struct(F.lit(name).alias("setting"), F.when(~F.isnan(v.cast("double")), v.cast("double")).alias("value"))
              for name, v in settings.items()]
    group = F.col(group) if isinstance(group, str) else group
    return figures.select(group.cast("string").alias("group"), F.inline(F.array(*values))).select("setting", "group", "value")


def _share(column: str) -> Column:
    return F.avg(F.when(F.col(column).isNotNull(), (F.col(column) == 1).cast("double")))


def fit_settings(members: DataFrame, links: DataFrame, ref=M.REF_DATE) -> DataFrame:
    """(setting, group, value): the shares, rates and moments that the model would need to draw such members.

    Copies of a member and repeated diagnoses count once. Members without a
    value for a group (age, sex or state) are left out of that group's shares.
    """
    people = cut_lineage(members.dropDuplicates([KEY]).select(
        KEY, age_group(age_years(F.col("dob"), ref)).alias("age_group"), "sex", F.upper(F.trim("state")).alias("state"), "smoker", "drinker",
        "employment_status", "housing_insecurity", "height_cm", "weight_kg", F.col("sleep_hours_per_night").alias("sleep"),
        F.col("exercise_minutes_per_week").alias("exercise")))
    held = cut_lineage(links.select(KEY, "condition_id").distinct().join(people.select(KEY, "age_group"), KEY)
                       .groupBy("age_group", "condition_id").agg(F.count("*").alias("held")))
    # Only age groups, sexes, states and conditions are left from here on.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    ages = (people.filter("age_group is not null").groupBy("age_group")
            .agg(F.count("*").alias("n"), *[_share(c).alias(c) for c in ("smoker", "drinker", "employment_status")]))
    per_age = ages.withColumn("share", share).join(held.groupBy("age_group").agg(F.sum("held").alias("diagnoses")), "age_group", "left")
    sexes = people.filter("sex is not null").groupBy("sex").agg(
        F.count("*").alias("n"), F.avg("height_cm").alias("hm"), F.stddev("height_cm").alias("hs"), F.avg("weight_kg").alias("wm"),
        F.stddev("weight_kg").alias("ws"), pearson(F.col("height_cm"), F.col("weight_kg")).alias("r")).withColumn("share", share)
    states = people.filter("state is not null").groupBy("state").agg(F.count("*").alias("n")).withColumn("share", share)
    everyone = people.agg(_share("housing_insecurity").alias("housing"), F.avg("sleep").alias("mean"), F.stddev("sleep").alias("sd"),
                          F.percentile("exercise", 0.5).alias("median"), F.stddev(F.when(F.col("exercise") > 0, F.log("exercise"))).alias("log_sd"))
    prevalence = held.join(ages.select("age_group", "n"), "age_group")
    return (_rows(per_age, "age_group", age_share=F.col("share"), smoker_rate=F.col("smoker"), drinker_rate=F.col("drinker"),
                  employment_rate=F.col("employment_status"), condition_mean=F.coalesce("diagnoses", F.lit(0)) / F.col("n"))
            .unionByName(_rows(sexes, "sex", sex_share=F.col("share"), height_mean=F.col("hm"), height_sd=F.col("hs"),
                               weight_mean=F.col("wm"), weight_sd=F.col("ws"), height_weight_r=F.col("r")))
            .unionByName(_rows(states, "state", state_share=F.col("share")))
            .unionByName(_rows(everyone, F.lit("all"), housing_rate=F.col("housing"), sleep_mean=F.col("mean"), sleep_sd=F.col("sd"),
                               exercise_median=F.col("median"), exercise_log_sd=F.col("log_sd")))
            .unionByName(_rows(prevalence, F.concat_ws(" ", "condition_id", "age_group"), prevalence=F.col("held") / F.col("n"))))


def fitted_model(settings: DataFrame, base: M.PopulationModel = M.DEFAULT_MODEL) -> tuple[M.PopulationModel, dict[str, DataFrame]]:
    """The model and the tables ``state_weights`` and ``prevalence`` that make generation draw by ``settings``.

    Settings that are absent or NULL keep the value of ``base``; shares of
    groups that did not occur are 0.
    """
    by_group = ~F.col("setting").isin("state_share", "prevalence")
    # A few values for each age group and sex.
    found = {(r["setting"], r["group"]): r["value"] for r in settings.filter(by_group & F.col("value").isNotNull()).collect()}

    def ages(setting: str, defaults: list[float]) -> list[float]:
        return [found.get((setting, group), default) for group, default in zip(M.AGE_GROUP_LABELS, defaults)]

    def everyone(setting: str, default: float) -> float:
        return found.get((setting, "all"), default)

    body = {}
    for sex, defaults in base.body_by_sex.items():
        names = ("height_mean", "height_sd", "weight_mean", "weight_sd", "height_weight_r")
        body[sex] = tuple(found.get((name, sex), default) for name, default in zip(names, defaults))
    shares = ages("age_share", [0.0] * len(base.age_groups))
    model = replace(
        base, body_by_sex=body,
        age_groups=[(*group[:3], share) for group, share in zip(base.age_groups, shares)] if any(shares) else base.age_groups,
        sex_shares=[(group, value) for (name, group), value in sorted(found.items()) if name == "sex_share"] or base.sex_shares,
        smoker_rates=ages("smoker_rate", base.smoker_rates), drinker_rates=ages("drinker_rate", base.drinker_rates),
        employment_rates=ages("employment_rate", base.employment_rates), condition_count_means=ages("condition_mean", base.condition_count_means),
        housing_insecurity_rate=everyone("housing_rate", base.housing_insecurity_rate),
        sleep=base.sleep | {"mean": everyone("sleep_mean", base.sleep["mean"]), "sd": everyone("sleep_sd", base.sleep["sd"])},
        exercise=base.exercise | {"median": max(1.0, everyone("exercise_median", base.exercise["median"])),
                                  "sigma": everyone("exercise_log_sd", base.exercise["sigma"])})
    tables = {
        "state_weights": settings.filter("setting = 'state_share'").select(F.col("group").alias("state_code"), F.col("value").alias("proportion")),
        "prevalence": settings.filter("setting = 'prevalence'").select(F.substring_index("group", " ", 1).try_cast("long").alias("condition_id"),
                                                                       F.substring_index("group", " ", -1).alias("age_group"), F.col("value").alias("prevalence")),
    }
    return model, tables
