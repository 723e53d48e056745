"""Which conditions occur together, when they begin, and whether rule-added diagnoses fit their rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import age_years, condition_band
from carecohort.functions.names import match_form
from carecohort.model import REF_DATE
from carecohort.operators.conditions import match_rules
from carecohort.operators.joins import bounded_broadcast
from carecohort.operators.medians import medians_of_counts
from carecohort.operators.prep import catalog_ids, distinct_rows
from carecohort.session import cut_lineage

PAIR = ["member_id", "condition_id"]


def comorbidity_pairs(members: DataFrame, member_conditions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Lift and correlation of every two conditions that some member holds together.

    Repeated diagnoses count once; unknown members and conditions are left out.
    """
    people = members.select("member_id").distinct()
    known = bounded_broadcast(conditions.select("condition_id").distinct())
    # A member's set holds at most as many ids as the catalog.
    held = (member_conditions.select(*PAIR).join(known, "condition_id", "left_semi").join(people, "member_id", "left_semi")
            .groupBy("member_id").agg(F.array_sort(F.collect_set("condition_id")).alias("ids")))
    # A condition paired with itself counts its holders, so one pass gives both figures.
    both = (held.select(F.posexplode("ids").alias("i", "condition_a"), "ids")
            .select("condition_a", F.explode(F.expr("slice(ids, i + 1, size(ids))")).alias("condition_b"))
            .groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("both")))
    holders = both.where("condition_a = condition_b")
    a, b, joint, n = (F.col(c).cast("double") for c in ("holders_a", "holders_b", "both", "n"))
    spread = F.sqrt(a * (n - a) * b * (n - b))
    return (both.where("condition_a < condition_b")
            .join(holders.select("condition_a", F.col("both").alias("holders_a")), "condition_a")
            .join(holders.select("condition_b", F.col("both").alias("holders_b")), "condition_b")
            .join(F.broadcast(people.agg(F.count(F.lit(1)).alias("n"))))
            .select("condition_a", "condition_b", "holders_a", "holders_b", "both", (joint * n / (a * b)).alias("lift"),
                    F.when(spread > 0, (n * joint - a * b) / spread).alias("r")))


def discover_comorbidity_rules(members: DataFrame, member_conditions: DataFrame, conditions: DataFrame) -> DataFrame:
    """How often and how soon a condition follows one or two others, for all that do so at least once.

    A member's date for a condition is the earliest diagnosis. Two triggers
    count from the later of their dates. ``probability`` leaves out members who
    had the target before. Unknown members and conditions and diagnoses
    without a date are left out. All figures come from one table of counts per
    triggers, target and delay, whose size depends on the catalog and the
    period but not on the number of members.
    """
    people = members.select("member_id").distinct()
    known = bounded_broadcast(conditions.select("condition_id").distinct())
    onset = (member_conditions.where("diagnostic_date IS NOT NULL").join(known, "condition_id", "left_semi")
             .groupBy(*PAIR).agg(F.min("diagnostic_date").alias("onset")).join(people, "member_id", "left_semi"))
    held = onset.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("condition_id", "onset"))).alias("held"))
    # A condition paired with itself is a single trigger; a target that is a trigger itself counts the matching members.
    delay = F.datediff("target.onset", F.greatest("a.onset", "b.onset"))
    is_trigger = F.col("target.condition_id").isin(F.col("a.condition_id"), F.col("b.condition_id"))
    counts = cut_lineage(
        held.select(F.posexplode("held").alias("i", "a"), "held")
        .select("a", F.explode(F.expr("slice(held, i + 1, size(held))")).alias("b"), "held")
        .select("a", "b", F.explode("held").alias("target"))
        .groupBy(F.col("a.condition_id").alias("a"), F.col("b.condition_id").alias("b"), F.col("target.condition_id").alias("target"),
                 F.when(~is_trigger, delay).alias("delay")).agg(F.count(F.lit(1)).alias("n")))
    rule = ["a", "b", "target"]
    matches = counts.where("target = a").groupBy("a", "b").agg(F.sum("n").alias("matched"))
    holders = matches.where("a = b").select(F.col("a").alias("target"), F.col("matched").alias("holders"))
    after = counts.where("delay >= 0")
    followed = after.groupBy(*rule).agg(F.sum("n").alias("followed"), F.min("delay").alias("delay_min"), F.max("delay").alias("delay_max"))
    preceded = counts.where("delay < 0").groupBy(*rule).agg(F.sum("n").alias("preceded"))
    return (followed.join(preceded, rule, "left").fillna(0, ["preceded"]).join(medians_of_counts(after, rule, "delay"), rule)
            .join(matches, ["a", "b"]).join(holders, "target").join(F.broadcast(people.agg(F.count(F.lit(1)).alias("members"))))
            .select(F.col("a").alias("trigger_a"), F.when(F.col("a") != F.col("b"), F.col("b")).alias("trigger_b"), "target",
                    "matched", "followed", "preceded", (F.col("followed") / (F.col("matched") - F.col("preceded"))).alias("probability"),
                    (F.col("holders") / F.col("members")).alias("base_rate"), "delay_min", F.col("median").alias("delay_median"), "delay_max"))


def _triggers(rules: DataFrame, conditions: DataFrame) -> DataFrame:
    """(rule_order, trigger_id) per trigger of every rule; NULL for names the catalog lacks."""
    return (rules.select("rule_order", F.explode("triggers").alias("name"))
            .select("rule_order", match_form(F.col("name")).alias("match_form"))
            .join(bounded_broadcast(catalog_ids(conditions)), "match_form", "left")
            .select("rule_order", F.col("condition_id").alias("trigger_id")).distinct())


def condition_onset_ages(members: DataFrame, member_conditions: DataFrame, conditions: DataFrame, rules: DataFrame,
                         followups: DataFrame, ref=REF_DATE) -> DataFrame:
    """Age at the first diagnosis per condition and age band, and follow-ups that precede a trigger.

    Diagnoses of unknown members are left out. Triggers that are unknown or
    not held can't be preceded.
    """
    onset = (member_conditions.groupBy(*PAIR).agg(F.min("diagnostic_date").alias("onset"))
             .join(distinct_rows(members, "member_id", "dob"), "member_id"))
    triggers = bounded_broadcast(_triggers(rules, conditions))
    marked = (followups.select(*PAIR, "rule_order").distinct().join(triggers, "rule_order", "left")
              .join(onset.select("member_id", F.col("condition_id").alias("trigger_id"), F.col("onset").alias("trigger_onset")),
                    ["member_id", "trigger_id"], "left")
              .groupBy(*PAIR).agg(F.max("trigger_onset").alias("last_trigger"), F.lit(True).alias("marked")))
    days = F.datediff("onset", "dob")
    year = F.lit(365.25)
    return (onset.join(marked, PAIR, "left").withColumn("days", days)
            .groupBy("condition_id", condition_band(age_years(F.col("dob"), ref, 365.25)).alias("age_band"))
            # The median counts distinct days of age, of which there are some 40,000 at most.
            .agg(F.count(F.lit(1)).alias("members"), (F.min("days") / year).alias("min_age"),
                 (F.avg("days") / year).alias("mean_age"), (F.median("days") / year).alias("median_age"),
                 (F.max("days") / year).alias("max_age"), F.count_if("marked").alias("followups"),
                 F.count_if(F.col("onset") < F.col("last_trigger")).alias("before_trigger")))


def audit_comorbidity_rules(members: DataFrame, member_conditions: DataFrame, conditions: DataFrame, rules: DataFrame,
                            followups: DataFrame, ref=REF_DATE) -> DataFrame:
    """Per rule, how often matched members hold its target, and how its follow-ups fit triggers and delays.

    A follow-up counts once, as the first that holds of: unfounded (it or a
    trigger isn't held, or a trigger is unknown), early, late, on time. Dates
    cut off at ``ref`` are never early.
    """
    matches = (match_rules(members, member_conditions, rules, conditions, ref).groupBy("rule_order")
               .agg(F.count(F.lit(1)).alias("matched"), F.count_if("holds_target").alias("holding")))
    dates = member_conditions.groupBy(*PAIR).agg(F.min("diagnostic_date").alias("first"), F.max("diagnostic_date").alias("last"))
    triggers = bounded_broadcast(_triggers(rules, conditions))
    delays = bounded_broadcast(rules.select("rule_order", "delay_min_days", "delay_max_days"))
    added = (followups.select(*PAIR, "rule_order").distinct().join(triggers, "rule_order")
             .join(dates.select("member_id", F.col("condition_id").alias("trigger_id"), F.col("last").alias("trigger_date")),
                   ["member_id", "trigger_id"], "left")
             .groupBy(*PAIR, "rule_order")
             .agg(F.max("trigger_date").alias("trigger_date"), F.bool_and(F.col("trigger_date").isNotNull()).alias("founded"))
             .join(dates.select(*PAIR, F.col("first").alias("date")), PAIR, "left").join(delays, "rule_order"))
    outcome = (F.when(~F.col("founded") | F.col("date").isNull(), "unfounded")
               .when((F.col("date") < F.expr("date_add(trigger_date, delay_min_days)")) & (F.col("date") != F.lit(ref)), "early")
               .when(F.col("date") > F.expr("date_add(trigger_date, delay_max_days)"), "late").otherwise("on_time"))
    outcomes = ["unfounded", "early", "late", "on_time"]
    counts = (added.withColumn("outcome", outcome).groupBy("rule_order")
              .agg(F.count(F.lit(1)).alias("followups"), *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes]))
    zero = F.lit(0).cast("long")
    return (rules.select("rule_order", F.coalesce("target_rate", "probability").alias("configured"))
            .join(matches, "rule_order", "left").join(counts, "rule_order", "left")
            .select("rule_order", "configured", F.coalesce("matched", zero).alias("matched"),
                    F.coalesce("holding", zero).alias("holding"), (F.col("holding") / F.col("matched")).alias("rate"),
                    *[F.coalesce(c, zero).alias(c) for c in ("followups", *outcomes)]))
