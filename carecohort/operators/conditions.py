"""Condition assignment: weighted draws, calibration and comorbidity rules.

``links`` is the member-condition table (member_id, condition_id,
diagnostic_date). Catalog tables (conditions, weights, multipliers, rules)
have a fixed size and are broadcast; member tables are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_group, age_years, condition_band
from carecohort.functions.names import match_form, match_form_py
from carecohort.functions.rng import clip, std_normal, uniform, uniform_int
from carecohort.operators.population import condition_count
from carecohort.operators.prep import bmi, catalog_ids, condition_id_of, diastolic_of, distinct_rows, systolic_of
from carecohort.operators.sampling import quota_sample, weighted_sample_k
from carecohort.operators.joins import bounded_broadcast
from carecohort.session import cut_lineage

KEY = "member_id"


def risk_profile(members: DataFrame) -> DataFrame:
    """BMI (25 when unknown) and the four risk flags packed into a profile number 0-15."""
    b = F.coalesce(bmi(F.col("height_cm"), F.col("weight_kg")), F.lit(25.0))
    return (members.withColumn("bmi", b)
            .withColumn("obese", F.col("bmi") >= 30)
            .withColumn("smoker_flag", F.coalesce(F.col("smoker") == 1, F.lit(False)))
            .withColumn("drinker_flag", F.coalesce(F.col("drinker") == 1, F.lit(False)))
            .withColumn("housing_insecure", F.coalesce(F.col("housing_insecurity") == 1, F.lit(False)))
            .withColumn("profile", (F.col("obese").cast("int") + 2 * F.col("smoker_flag").cast("int")
                                    + 4 * F.col("drinker_flag").cast("int")
                                    + 8 * F.col("housing_insecure").cast("int")).cast("int")))


def match_condition_names(conditions: DataFrame, condition_weights: DataFrame, risk_multipliers: DataFrame,
                          comorbidity_rules: DataFrame) -> DataFrame:
    """Resolve every loosely spelled name to a catalog id; unmatched names get NULL."""
    names = (condition_weights.select(F.lit("condition_weights").alias("source"), F.col("condition_name").alias("raw_name"))
             .unionByName(risk_multipliers.select(F.lit("risk_multipliers").alias("source"),
                                                  F.col("condition_name").alias("raw_name")))
             .unionByName(comorbidity_rules.select(F.lit("rule_trigger").alias("source"),
                                                   F.explode("triggers").alias("raw_name")))
             .unionByName(comorbidity_rules.select(F.lit("rule_target").alias("source"), F.col("target").alias("raw_name")))
             .where(F.col("raw_name").isNotNull()).distinct()
             .withColumn("match_form", match_form(F.col("raw_name"))))
    return (names.join(bounded_broadcast(catalog_ids(conditions)), "match_form", "left")
            .select("source", "raw_name", "match_form", "condition_id",
                    F.col("condition_id").isNotNull().alias("matched")))


def band_weights(conditions: DataFrame, condition_weights: DataFrame) -> DataFrame:
    """(age_band, condition_id, weight) for names that match the catalog."""
    return (condition_weights.select("age_band", match_form(F.col("condition_name")).alias("match_form"), "weight")
            .join(bounded_broadcast(catalog_ids(conditions)), "match_form", "inner")
            .groupBy("age_band", "condition_id").agg(F.max("weight").alias("weight")))


def risk_weights(conditions: DataFrame, condition_weights: DataFrame, risk_multipliers: DataFrame) -> DataFrame:
    """Normalized weights per (age band, risk profile, condition).

    raw = base weight of the band (0.01 when absent) x the multiplier of every
    active factor naming the condition; weights sum to one per band and profile.
    """
    ids = catalog_ids(conditions).select("condition_id")
    grid = F.array(*[F.struct(F.lit(b).alias("age_band"), F.lit(p).alias("profile"))
                     for b, _, _ in M.CONDITION_BANDS for p in range(16)])
    cells = ids.select("condition_id", F.inline(grid))
    base = band_weights(conditions, condition_weights)
    mults = (risk_multipliers.select("factor", match_form(F.col("condition_name")).alias("match_form"), "multiplier")
             .join(bounded_broadcast(catalog_ids(conditions)), "match_form", "inner")
             .groupBy("condition_id").pivot("factor", [f for f, _ in M.RISK_FACTORS]).agg(F.max("multiplier")))
    raw = F.coalesce(F.col("weight"), F.lit(M.MISSING_BAND_WEIGHT))
    for factor, bit in M.RISK_FACTORS:
        active = F.col("profile").bitwiseAND(F.lit(bit)) != 0
        raw = raw * F.when(active, F.coalesce(F.col(factor), F.lit(1.0))).otherwise(F.lit(1.0))
    out = (cells.join(base, ["age_band", "condition_id"], "left").join(mults, "condition_id", "left")
           .withColumn("raw", raw))
    per_cell = Window.partitionBy("age_band", "profile")
    return out.select("age_band", F.col("profile").cast("int"), "condition_id",
                      (F.col("raw") / F.sum("raw").over(per_cell)).alias("weight"))


def assign_conditions(members: DataFrame, conditions: DataFrame, condition_weights: DataFrame,
                      risk_multipliers: DataFrame, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                      model: M.PopulationModel = M.DEFAULT_MODEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """(member_id, condition_id): a Poisson count of distinct conditions drawn by the member's weights.

    The columns ``keep`` of the members follow.

    The 96 weight vectors (6 bands x 16 profiles) are packed into arrays and
    broadcast; each member then draws inside its own row.
    """
    prof = risk_profile(members)
    age = age_years(F.col("dob"), ref)
    prof = (prof.withColumn("age_group", age_group(age)).withColumn("age_band", condition_band(age)))
    prof = condition_count(prof, seed, model=model)
    vectors = (risk_weights(conditions, condition_weights, risk_multipliers)
               .groupBy("age_band", "profile")
               .agg(F.collect_list(F.struct(F.col("condition_id").alias("id"), F.col("weight"))).alias("items")))
    joined = prof.select(KEY, "age_band", "profile", "k", *keep).join(bounded_broadcast(vectors), ["age_band", "profile"], "inner")
    return weighted_sample_k(joined, KEY, "k", "items", "condition_id", "condition_pick", seed).select(KEY, "condition_id", *keep)


def hold_conditions(members: DataFrame, prevalence: DataFrame, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE) -> DataFrame:
    """(member_id, condition_id): each condition held at the rate of the member's age group, independently of others.

    ``prevalence`` has the columns ``condition_id``, ``age_group`` and ``prevalence``.
    """
    rates = (prevalence.groupBy("age_group")
             .agg(F.collect_list(F.struct("condition_id", "prevalence")).alias("rates")))
    grouped = members.select(KEY, age_group(age_years(F.col("dob"), ref)).alias("age_group"))
    held = F.filter("rates", lambda r: uniform("condition_held", KEY, r["condition_id"], seed=seed) < r["prevalence"])
    return (grouped.join(bounded_broadcast(rates, at_most=len(M.AGE_GROUPS) + 1), "age_group")
            .select(KEY, F.explode(held).alias("held")).select(KEY, "held.condition_id"))


def diagnosis_dates(links: DataFrame, members: DataFrame | None, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                    cap_dates: bool = True) -> DataFrame:
    """Date each (member, condition) at dob + U{365 .. max(365, days alive - 1)}, capped at ref.

    Without ``members``, ``links`` has each pair once, with the member's ``dob``.
    """
    pairs = links
    if members is not None:
        pairs = distinct_rows(links, KEY, "condition_id").join(distinct_rows(members, KEY, "dob"), KEY, "inner")
    alive = F.datediff(F.lit(ref), F.col("dob"))
    offset = uniform_int(365, F.greatest(F.lit(365), alive - 1), uniform("diagnosis_date", KEY, "condition_id", seed=seed))
    date = F.date_add(F.col("dob"), offset.cast("int"))
    if cap_dates:
        date = F.least(date, F.lit(ref))
    return pairs.select(KEY, "condition_id", date.alias("diagnostic_date"))


def calibration_counts(members: DataFrame, links: DataFrame, conditions: DataFrame, item: str = "Type 2 Diabetes",
                       ratio: float | None = None, ref=M.REF_DATE, model: M.PopulationModel = M.DEFAULT_MODEL) -> tuple[DataFrame, DataFrame]:
    """Per age group: exposed (obese) and unexposed members, holders, and rows to delete and add.

    keep = min(c0, floor(N0 / m)); deleted = c0 - keep (unexposed holders only);
    need = min(N1, ceil(keep x m x N1 / N0)); added = max(0, need - c1).
    Returns (counts per group, members with group, exposure and holding flag).
    """
    item_id = bounded_broadcast(condition_id_of(conditions, item))
    holders = (links.select(KEY, "condition_id").join(item_id, "condition_id", "left_semi")
               .select(KEY).distinct().withColumn("holds", F.lit(True)))
    m = risk_profile(members.select(KEY, "dob", "height_cm", "weight_kg", "smoker", "drinker", "housing_insecurity")
                     .dropDuplicates([KEY]))
    m = (m.withColumn("age_group", age_group(age_years(F.col("dob"), ref)))
         .join(holders, KEY, "left")
         .select(KEY, "dob", "age_group", "obese", F.coalesce(F.col("holds"), F.lit(False)).alias("holds")))
    # The counts, both quotas and their rows read the members from here.
    m = cut_lineage(m)
    agg = m.groupBy("age_group").agg(
        F.count_if(F.col("obese")).alias("n1"), F.count_if(~F.col("obese")).alias("n0"),
        F.count_if(F.col("obese") & F.col("holds")).alias("c1"), F.count_if(~F.col("obese") & F.col("holds")).alias("c0"))
    skip = (F.col("n1") == 0) | (F.col("n0") == 0)
    keep = F.least(F.col("c0"), F.floor(F.col("n0") / F.lit(ratio or model.diabetes_obesity_ratio)))
    need = F.least(F.col("n1"), F.ceil(keep * F.lit(ratio or model.diabetes_obesity_ratio) * F.col("n1") / F.col("n0")))
    counts = agg.select(
        "age_group", *[F.col(c).cast("long") for c in ("n1", "n0", "c1", "c0")],
        F.when(skip, F.lit(0)).otherwise(F.col("c0") - keep).cast("long").alias("deleted"),
        F.when(skip, F.lit(0)).otherwise(F.greatest(F.lit(0), need - F.col("c1"))).cast("long").alias("added"))
    return counts, m


def calibrate_rate_ratio(members: DataFrame, links: DataFrame, conditions: DataFrame, item: str = "Type 2 Diabetes",
                         ratio: float | None = None, seed: int = M.DEFAULT_SEED,
                         ref=M.REF_DATE, model: M.PopulationModel = M.DEFAULT_MODEL) -> tuple[DataFrame, DataFrame]:
    """Delete and add item diagnoses per age group until the exposed/unexposed rate ratio reaches ``ratio``.

    Returns (counts, adjusted links). The members deleted and added are exact
    quotas chosen uniformly per group (see quota_sample); added rows are dated
    like any diagnosis.
    """
    counts, m = calibration_counts(members, links, conditions, item, ratio, ref, model)
    # One row per age group (the model's groups, plus NULL for a missing birth date).
    quotas = bounded_broadcast(counts.select("age_group", "deleted", "added"), at_most=len(M.AGE_GROUPS) + 1)
    item_id = bounded_broadcast(condition_id_of(conditions, item))
    drop_pool = m.where(~F.col("obese") & F.col("holds")).join(quotas, "age_group")
    add_pool = m.where(F.col("obese") & ~F.col("holds")).join(quotas, "age_group")
    dropped = _quota_by_column(drop_pool, "deleted", "calibrate_drop", seed)
    added = _quota_by_column(add_pool, "added", "calibrate_add", seed)
    # Only diagnoses of the item can go, so no others have to meet the dropped members.
    others = links.join(item_id, "condition_id", "left_anti")
    kept = links.join(item_id, "condition_id", "left_semi").join(dropped, KEY, "left_anti")
    new_rows = diagnosis_dates(added.select(KEY, "dob").join(item_id), None, seed, ref)
    return counts, others.unionByName(kept).unionByName(new_rows).select(*links.columns)


def _quota_by_column(pool: DataFrame, quota_col: str, stream: str, seed: int) -> DataFrame:
    """Exactly quota_col rows per age group, uniformly (quota varies by group)."""
    return quota_sample(pool, KEY, ["age_group"], quota_col, stream, seed)


def rule_catalog(rules: DataFrame, conditions: DataFrame) -> DataFrame:
    """Rules whose trigger and target names all match the catalog, with ids.

    Columns: rule_order, trigger_ids (array), n_triggers, target_id, probability,
    target_rate, min_age, delay_min_days, delay_max_days.
    """
    ids = bounded_broadcast(catalog_ids(conditions))
    trig = (rules.select("rule_order", F.explode("triggers").alias("name"))
            .withColumn("match_form", match_form(F.col("name")))
            .join(ids, "match_form", "left")
            .groupBy("rule_order")
            .agg(F.count_if(F.col("condition_id").isNull()).alias("unmatched"),
                 F.array_distinct(F.collect_list("condition_id")).alias("trigger_ids")))
    tgt = (rules.withColumn("match_form", match_form(F.col("target")))
           .join(ids, "match_form", "left").withColumnRenamed("condition_id", "target_id"))
    return (tgt.join(trig, "rule_order", "inner")
            .where((F.col("unmatched") == 0) & F.col("target_id").isNotNull())
            .select("rule_order", "trigger_ids", F.size("trigger_ids").alias("n_triggers"), "target_id",
                    "probability", "target_rate", "min_age", "delay_min_days", "delay_max_days"))


def match_rules(members: DataFrame, links: DataFrame, rules: DataFrame, conditions: DataFrame,
                ref=M.REF_DATE) -> DataFrame:
    """(member_id, rule_order, last_trigger_date, holds_target) for members holding every trigger.

    Each diagnosis meets the broadcast list of the rules that name it, and one
    grouping per (member, rule) counts the triggers held and looks for the
    target. All rules see the links as they were before any rule ran.
    """
    cat = rule_catalog(rules, conditions)
    named = (cat.select("rule_order", "n_triggers", "min_age", F.explode("trigger_ids").alias("condition_id"), F.lit(True).alias("trigger"))
             .unionByName(cat.select("rule_order", "n_triggers", "min_age", F.col("target_id").alias("condition_id"), F.lit(False).alias("trigger"))))
    held = links.groupBy(KEY, "condition_id").agg(F.max("diagnostic_date").alias("last_date"))
    rule = ["rule_order", "n_triggers", "min_age"]
    per_rule = (held.join(bounded_broadcast(named), "condition_id", "inner").groupBy(KEY, *rule)
                .agg(F.count_if("trigger").alias("held"), F.max(F.when(F.col("trigger"), F.col("last_date"))).alias("last_trigger_date"),
                     F.max(~F.col("trigger")).alias("holds_target"))
                .where(F.col("held") == F.col("n_triggers")))
    dob = members.select(KEY, "dob").dropDuplicates([KEY])
    age = F.datediff(F.lit(ref), F.col("dob")) / F.lit(365.0)
    return (per_rule.join(dob, KEY, "inner").where(F.col("min_age").isNull() | (age >= F.col("min_age")))
            .select(KEY, F.col("rule_order").cast("int"), "last_trigger_date", "holds_target"))


def apply_probability_rules(matches: DataFrame, rules: DataFrame, conditions: DataFrame,
                            seed: int = M.DEFAULT_SEED) -> DataFrame:
    """(member_id, condition_id, rule_order, last_trigger_date): targets added with each rule's probability.

    When several rules add the same target to a member, the lowest rule_order wins.
    """
    cat = bounded_broadcast(rule_catalog(rules, conditions).where(F.col("probability").isNotNull())
                      .select("rule_order", "target_id", "probability"))
    fired = (matches.where(~F.col("holds_target")).join(cat, "rule_order", "inner")
             .where(uniform("rule_fire", KEY, "rule_order", seed=seed) < F.col("probability")))
    return (fired.groupBy(KEY, F.col("target_id").alias("condition_id"))
            .agg(F.min("rule_order").alias("rule_order"), F.min_by("last_trigger_date", "rule_order").alias("last_trigger_date")))


def target_rate_counts(matches: DataFrame, rules: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per target-rate rule: matched, holders and added = max(0, min(n, round_half_even(rate x n)) - holders)."""
    cat = bounded_broadcast(rule_catalog(rules, conditions).where(F.col("target_rate").isNotNull())
                      .select("rule_order", "target_rate"))
    agg = (matches.join(cat, "rule_order", "inner").groupBy("rule_order", "target_rate")
           .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("holds_target")).alias("holders")))
    goal = F.least(F.col("matched"), F.bround(F.col("target_rate") * F.col("matched"), 0).cast("long"))
    return agg.select(F.col("rule_order").cast("int"), F.col("matched").cast("long"), F.col("holders").cast("long"),
                      F.greatest(F.lit(0), goal - F.col("holders")).cast("long").alias("added"))


def apply_target_rate_rules(matches: DataFrame, rules: DataFrame, conditions: DataFrame,
                            seed: int = M.DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(counts per rule, additions): exactly ``added`` matched non-holders gain each rule's target."""
    counts = target_rate_counts(matches, rules, conditions)
    cat = rule_catalog(rules, conditions).select("rule_order", "target_id")
    # At most one row per rule: the bound is the (small) rule catalog, counted instead of the matches.
    per_rule = bounded_broadcast(counts.select("rule_order", "added").join(cat, "rule_order"), at_most=rules.count())
    pool = (matches.where(~F.col("holds_target"))
            .join(per_rule, "rule_order", "inner")
            .withColumn("age_group", F.col("rule_order").cast("string")))
    chosen = _quota_by_column(pool, "added", "rule_top_up", seed)
    additions = chosen.select(KEY, F.col("target_id").alias("condition_id"), "rule_order", "last_trigger_date")
    return counts, additions


def append_followups(links: DataFrame, additions: DataFrame, rules: DataFrame, seed: int = M.DEFAULT_SEED,
                     ref=M.REF_DATE) -> DataFrame:
    """Existing links (one row per pair, earliest date) plus the new diagnoses of :func:`dated_followups`."""
    dated = _followup_dates(additions, rules, seed, ref).select("*", F.lit(True).alias("added"))
    both = links.select(KEY, "condition_id", "diagnostic_date", F.lit(None).cast("int").alias("rule_order"), F.lit(False).alias("added"))
    first = F.min(F.when(~F.col("added"), F.col("diagnostic_date")))
    return (both.unionByName(dated).groupBy(KEY, "condition_id")
            .agg(F.when(F.bool_and("added"), F.min_by("diagnostic_date", "rule_order")).otherwise(first).alias("diagnostic_date")))


def dated_followups(links: DataFrame, additions: DataFrame, rules: DataFrame, seed: int = M.DEFAULT_SEED,
                    ref=M.REF_DATE) -> DataFrame:
    """Each addition as a diagnosis dated after its latest trigger.

    date = min(ref, last_trigger_date + U{delay_min .. delay_max}); NULL delays mean 0..365.
    An addition for a pair that already exists, or a second addition for a
    pair, is dropped (the lowest rule_order wins).
    """
    return (_followup_dates(additions, rules, seed, ref).groupBy(KEY, "condition_id")
            .agg(F.min_by("diagnostic_date", "rule_order").alias("diagnostic_date"))
            .join(links.select(KEY, "condition_id"), [KEY, "condition_id"], "left_anti"))


def _followup_dates(additions: DataFrame, rules: DataFrame, seed: int, ref) -> DataFrame:
    """(member_id, condition_id, rule_order, diagnostic_date) of every addition."""
    delays = bounded_broadcast(rules.select("rule_order", F.coalesce("delay_min_days", F.lit(0)).alias("dmin"),
                                            F.coalesce("delay_max_days", F.lit(365)).alias("dmax")))
    delay = uniform_int(F.col("dmin"), F.greatest(F.col("dmin"), F.col("dmax")),
                        uniform("followup_delay", KEY, "condition_id", seed=seed))
    date = F.least(F.date_add(F.col("last_trigger_date"), delay.cast("int")), F.lit(ref))
    return additions.join(delays, "rule_order", "inner").select(KEY, "condition_id", "rule_order", date.alias("diagnostic_date"))


def adjust_vitals(members: DataFrame, links: DataFrame, conditions: DataFrame, effects=None,
                  seed: int = M.DEFAULT_SEED, model: M.PopulationModel = M.DEFAULT_MODEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shift vitals by one normal effect per held condition, then clip and truncate.

    Gives one row per row of ``members``, with its columns ``keep`` at the end.
    Members without an effect keep their values untouched. NULL or malformed
    pressure counts as 120/80 before the shift.
    """
    eff = effects or model.vital_effects
    spark = members.sparkSession
    table = spark.createDataFrame([(v, match_form_py(c), float(mu), float(sd)) for v, c, mu, sd in eff],
                                  "vital string, match_form string, mu double, sd double")
    table = bounded_broadcast(table.join(bounded_broadcast(catalog_ids(conditions)), "match_form", "inner").drop("match_form"))
    # Only diagnoses with an effect move, and all of a member's meet in one place.
    affecting = links.select(KEY, "condition_id").join(table.select("condition_id").distinct(), "condition_id", "left_semi")
    draws = (affecting.repartition(KEY).distinct().join(table, "condition_id", "inner")
             .withColumn("effect", F.col("mu") + F.col("sd") * std_normal("vital_effect", KEY, "condition_id", "vital", seed=seed)))
    vitals = ["systolic", "diastolic", "heart_rate", "blood_oxygen"]
    shifts = draws.groupBy(KEY).agg(*[F.sum(F.when(F.col("vital") == v, F.col("effect"))).alias(f"d_{v}") for v in vitals])
    x = members.select(KEY, "blood_pressure", "heart_rate", "blood_oxygen", *keep).join(shifts, KEY, "left")
    s0 = F.coalesce(systolic_of(F.col("blood_pressure")), F.lit(120))
    d0 = F.coalesce(diastolic_of(F.col("blood_pressure")), F.lit(80))

    def shifted(base, v):
        lo, hi = model.vital_bounds[v]
        return F.floor(clip(base.cast("double") + F.col(f"d_{v}"), lo, hi)).cast("int")

    bp_changed = F.col("d_systolic").isNotNull() | F.col("d_diastolic").isNotNull()
    s1 = F.when(F.col("d_systolic").isNotNull(), shifted(s0, "systolic")).otherwise(s0)
    d1 = F.when(F.col("d_diastolic").isNotNull(), shifted(d0, "diastolic")).otherwise(d0)
    return x.select(
        KEY,
        F.when(bp_changed, F.concat(s1.cast("string"), F.lit("/"), d1.cast("string")))
         .otherwise(F.col("blood_pressure")).alias("blood_pressure"),
        F.when(F.col("d_heart_rate").isNotNull(), shifted(F.col("heart_rate"), "heart_rate"))
         .otherwise(F.col("heart_rate")).cast("int").alias("heart_rate"),
        F.when(F.col("d_blood_oxygen").isNotNull(), shifted(F.col("blood_oxygen"), "blood_oxygen"))
         .otherwise(F.col("blood_oxygen")).cast("int").alias("blood_oxygen"), *keep)
