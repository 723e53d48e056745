"""Generation jobs: draws, members, conditions, enrollment and claims from a dataset folder.

Each job takes (spark, data_dir), reads the catalogs and the member keys it
works on from the folder, and returns the contract columns of its result.
Draws are keyed by member (or claim, enrollment, state) id and seed, so the
results repeat exactly for the same input and seed. Jobs that make or change
whole tables write them into ``out_dir``, or a new folder below the checkpoint
folder if none is given; they never replace a table that is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_group, age_years, condition_band
from carecohort.functions.rng import uniform, uniform_int
from carecohort.operators import claims as L
from carecohort.operators import conditions as C
from carecohort.operators import enrollment as E
from carecohort.operators import population as P
from carecohort.operators import prep
from carecohort.operators.sampling import dense_ids, quota_sample, sample_rows
from carecohort.session import cut_lineage, work_dir
from carecohort.sources.files import save_table
from carecohort.sources.tables import contract_columns, read_table, read_tables
from carecohort.operators.joins import bounded_broadcast

KEY = "member_id"


def _member_keys(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct members (first copy per member_id) with the given columns."""
    return read_table(spark, data_dir, "members").select(KEY, *cols).dropDuplicates([KEY])


def _enrolled_keys(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    m = read_table(spark, data_dir, "members").where(F.col("enrollment_id").isNotNull())
    return m.select(KEY, *cols).dropDuplicates([KEY])


# Single draws -------------------------------------------------------------

def weighted_choice_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A population-weighted state per member."""
    sw = read_table(spark, data_dir, "state_weights")
    return P.draw_state(_member_keys(spark, data_dir), sw).select(KEY, "state")


def conditional_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plan position per enrolled member by the preferences of its enrollment band."""
    return E.plan_position(_enrolled_keys(spark, data_dir, "dob")).select(KEY, "band", "position")


def uniform_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """A date uniform over each enrollment's whole coverage days."""
    e = prep.distinct_rows(read_table(spark, data_dir, "enrollments"), "enrollment_id", "start_date", "end_date")
    end = F.coalesce(F.col("end_date"), F.lit(M.REF_DATE))
    span = F.datediff(end, F.col("start_date"))
    off = uniform_int(0, span - 1, uniform("coverage_day", "enrollment_id"))
    return (e.where(span > 0).select("enrollment_id", F.date_add(F.col("start_date"), off.cast("int")).alias("drawn_date")))


def bernoulli_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smoker flag per member at its age group's rate."""
    m = P.with_age_group(_member_keys(spark, data_dir, "dob"))
    return P.bernoulli_by_group(m, "flag", M.SMOKER_RATES, "smoker", M.SMOKER_OVERALL).select(KEY, "age_group", "flag")


def clipped_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood oxygen per member from a clipped, rounded normal."""
    return P.blood_oxygen(_member_keys(spark, data_dir), out_col="value").select(KEY, "value")


def clipped_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly exercise minutes per member from a clipped log-normal."""
    from carecohort.functions.rng import std_normal
    m = _member_keys(spark, data_dir)
    return m.select(KEY, P.exercise_minutes(std_normal("exercise", KEY)).alias("minutes"))


def correlated_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height and weight per member, correlated within sex."""
    return P.body_measures(_member_keys(spark, data_dir, "sex")).select(KEY, "sex", "height_cm", "weight_kg")


def gaussian_copula(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six correlated standard-normal lifestyle latents per member."""
    out = P.gaussian_copula(_member_keys(spark, data_dir), M.LIFESTYLE_ORDER, M.LIFESTYLE_CORRELATION, "lifestyle")
    return out.select(KEY, *[f"latent_{n}" for n in M.LIFESTYLE_ORDER])


def poisson_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Poisson condition count per member with its age group's mean."""
    m = P.with_age_group(_member_keys(spark, data_dir, "dob"))
    return P.condition_count(m).select(KEY, "age_group", "k")


def weighted_sample_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k distinct conditions per member by the base weights of its condition band."""
    t = read_tables(spark, data_dir, ["conditions", "condition_weights"])
    m = _member_keys(spark, data_dir, "dob")
    age = age_years(F.col("dob"))
    m = P.condition_count(m.withColumn("age_group", age_group(age)).withColumn("age_band", condition_band(age)))
    vectors = (C.band_weights(t["conditions"], t["condition_weights"])
               .groupBy("age_band").agg(F.collect_list(F.struct(F.col("condition_id").alias("id"), "weight")).alias("items")))
    joined = m.join(bounded_broadcast(vectors), "age_band", "inner")
    from carecohort.operators.sampling import weighted_sample_k as sample_k
    return sample_k(joined, KEY, "k", "items", "condition_id", "band_pick").select(KEY, "condition_id")


def quota_sample_by_state(spark: SparkSession, data_dir: str, quota: int = 100) -> DataFrame:
    """Exactly min(quota, size) members per state as stored."""
    return quota_sample(_member_keys(spark, data_dir, "state"), KEY, ["state"], quota).select("state", KEY)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member vitals and social fields blanked at their missingness rates."""
    cols = ["heart_rate", "blood_pressure", "blood_oxygen", "housing_insecurity", "employment_status"]
    m = read_table(spark, data_dir, "members").select(KEY, *cols)
    return P.inject_nulls(m).select(KEY, *cols)


def dense_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-amount claims renumbered 1..n in member, date and claim id order."""
    c = prep.distinct_rows(read_table(spark, data_dir, "claims").where(F.col("amount") > 0),
                           "claim_id", KEY, "claim_date")
    return dense_ids(c, [KEY, "claim_date", "claim_id"], "new_id").select("new_id", "claim_id", KEY, "claim_date")


DENSE_CLAIM_IDS_SQL = """
SELECT row_number() OVER (ORDER BY member_id, claim_date, claim_id) AS new_id, claim_id, member_id, claim_date
FROM (SELECT DISTINCT claim_id, member_id, claim_date FROM claims WHERE amount > 0)
"""


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members 1..n (n = delivered member count) with age group, birth date, sex and state."""
    n = read_table(spark, data_dir, "members").select(KEY).distinct().count()
    keys = spark.range(1, n + 1).withColumnRenamed("id", KEY)
    out = P.demographics(keys, read_table(spark, data_dir, "state_weights"))
    return out.select(KEY, F.col("age_group"), "dob", "sex", "state")


def heart_rate_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.heart_rate(_member_keys(spark, data_dir, "dob")).select(KEY, "heart_rate")


def blood_pressure_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.blood_pressure(_member_keys(spark, data_dir, "dob")).select(KEY, "systolic", "diastolic", "blood_pressure")


LIFESTYLE_COLUMNS = ["smoker", "drinker", "employment_status", "housing_insecurity",
                     "exercise_minutes_per_week", "sleep_hours_per_night"]


def lifestyle_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lifestyle_independent(_member_keys(spark, data_dir, "dob")).select(KEY, *LIFESTYLE_COLUMNS)


def lifestyle_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lifestyle_correlated(_member_keys(spark, data_dir, "dob")).select(KEY, *LIFESTYLE_COLUMNS)


def assign_facility(spark: SparkSession, data_dir: str, rate: float = M.FACILITY_RATE) -> DataFrame:
    """With probability ``rate`` a facility chosen uniformly over all facilities, else NULL.

    Facilities are numbered 1..F (distributed dense numbering), so the choice
    is an equi-join on a drawn index rather than a broadcast of a table that
    grows with the population.
    """
    fac = prep.distinct_rows(read_table(spark, data_dir, "facilities"), "facility_id")
    numbered = dense_ids(fac, ["facility_id"], "idx")
    n_fac = numbered.count()
    m = _member_keys(spark, data_dir)
    has = uniform("facility_assigned", KEY) < F.lit(rate)
    idx = F.when(has & F.lit(n_fac > 0), uniform_int(1, n_fac, uniform("facility_pick", KEY)))
    return m.withColumn("idx", idx).join(numbered, "idx", "left").select(KEY, "facility_id")


def build_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer contact details derived from each name (stored contact text is ignored)."""
    from carecohort.operators.dimensions import build_insurers as build
    return build(read_table(spark, data_dir, "insurers"))


def build_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    from carecohort.operators.dimensions import build_plans as build
    return build(read_table(spark, data_dir, "insurers"))


def build_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    from carecohort.operators.dimensions import build_facilities as build
    n_members = read_table(spark, data_dir, "members").count()
    return build(spark, n_members, read_table(spark, data_dir, "state_weights"))


def state_cost_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.state_cost_factors(read_table(spark, data_dir, "state_weights")).select("state_code", "cost_class", "factor")


def select_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.select_covered(_member_keys(spark, data_dir)).select(KEY)


def choose_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _enrolled_keys(spark, data_dir, "dob")
    return E.choose_plan(m, read_table(spark, data_dir, "plans")).select(KEY, "insurance_id", "plan_id", "position")


def coverage_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.coverage_tier(_enrolled_keys(spark, data_dir)).select(KEY, "coverage_tier", "tier_factor")


def coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.coverage_periods(_enrolled_keys(spark, data_dir)).select(KEY, "start_date", "end_date")


def enroll_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The coverage of each member; writes it, the enrollments, and the members with their new ids."""
    t = read_tables(spark, data_dir, ["members", "plans", "state_weights"])
    out = out_dir or work_dir(spark, "enrollment")
    members = t["members"].dropDuplicates([KEY])
    covered, enrollments = E.enroll_members(members, t["plans"], t["state_weights"])
    covered = save_table(covered.select(KEY, "insurance_id", "enrollment_id", "plan_id", "coverage_tier", "start_date",
                                        "end_date", "premium"), out, "coverage")
    save_table(enrollments, out, "enrollments")
    members = members.drop("insurance_id", "enrollment_id").join(covered.select(KEY, "insurance_id", "enrollment_id"), KEY)
    save_table(members.select(*contract_columns("members")), out, "members")
    return covered


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "members")
    return C.risk_profile(m).select(KEY, "bmi", "obese", F.col("smoker_flag").alias("smoker"),
                                    F.col("drinker_flag").alias("drinker"), "housing_insecure", "profile")


RISK_PROFILE_SQL = """
SELECT member_id, bmi, bmi >= 30 AS obese, coalesce(smoker = 1, false) AS smoker, coalesce(drinker = 1, false) AS drinker,
  coalesce(housing_insecurity = 1, false) AS housing_insecure,
  CAST((bmi >= 30)::INT + 2 * coalesce(smoker = 1, false)::INT + 4 * coalesce(drinker = 1, false)::INT
       + 8 * coalesce(housing_insecurity = 1, false)::INT AS INTEGER) AS profile
FROM (SELECT *, CASE WHEN height_cm IS NULL OR weight_kg IS NULL OR height_cm <= 0 THEN 25.0
                     ELSE weight_kg / ((height_cm / 100) * (height_cm / 100)) END AS bmi FROM members)
"""


def risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["conditions", "condition_weights", "risk_multipliers"])
    return C.risk_weights(t["conditions"], t["condition_weights"], t["risk_multipliers"])


def assign_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["conditions", "condition_weights", "risk_multipliers"])
    m = _member_keys(spark, data_dir, "dob", "height_cm", "weight_kg", "smoker", "drinker", "housing_insecurity")
    return C.assign_conditions(m, t["conditions"], t["condition_weights"], t["risk_multipliers"])


def diagnosis_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "member_conditions"])
    return C.diagnosis_dates(t["member_conditions"], t["members"])


def calibrate_rate_ratio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Diagnoses deleted and added per age group; writes the adjusted diagnoses."""
    t = read_tables(spark, data_dir, ["members", "member_conditions", "conditions"])
    links = prep.distinct_rows(t["member_conditions"], *contract_columns("member_conditions"))
    counts, adjusted = C.calibrate_rate_ratio(t["members"], links, t["conditions"])
    save_table(adjusted, out_dir or work_dir(spark, "calibration"), "member_conditions")
    return counts


def _matches(spark, data_dir):
    t = read_tables(spark, data_dir, ["members", "member_conditions", "comorbidity_rules", "conditions"])
    return t, C.match_rules(t["members"], t["member_conditions"], t["comorbidity_rules"], t["conditions"])


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matches(spark, data_dir)[1]


def apply_probability_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t, matches = _matches(spark, data_dir)
    return C.apply_probability_rules(matches, t["comorbidity_rules"], t["conditions"]).select(
        KEY, "condition_id", F.col("rule_order").cast("int"))


def apply_target_rate_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Diagnoses added per target-rate rule; writes all diagnoses with these at the end."""
    t, matches = _matches(spark, data_dir)
    rules, links = t["comorbidity_rules"], t["member_conditions"].select(*contract_columns("member_conditions"))
    counts, additions = C.apply_target_rate_rules(cut_lineage(matches), rules, t["conditions"])
    save_table(links.unionByName(C.dated_followups(links, additions, rules)), out_dir or work_dir(spark, "top-up"),
               "member_conditions")
    return counts


def append_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    t, matches = _matches(spark, data_dir)
    matches = cut_lineage(matches)
    rules, cond = t["comorbidity_rules"], t["conditions"]
    prob = C.apply_probability_rules(matches, rules, cond)
    _, rate = C.apply_target_rate_rules(matches, rules, cond)
    return C.append_followups(prep.distinct_rows(t["member_conditions"]), prob.unionByName(rate), rules)


def adjust_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "member_conditions", "conditions"])
    return C.adjust_vitals(t["members"].dropDuplicates([KEY]), t["member_conditions"], t["conditions"])


# Claims -------------------------------------------------------------------

def enrolled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments"])
    return prep.enrolled_members(t["members"], t["enrollments"])


_ENROLLED_SQL = """(SELECT m.member_id, m.enrollment_id, m.dob, m.insurance_id, e.plan_id, e.start_date, e.end_date
  FROM (SELECT DISTINCT member_id, enrollment_id, dob, insurance_id FROM members WHERE enrollment_id IS NOT NULL) m
  JOIN (SELECT DISTINCT enrollment_id, plan_id, start_date, end_date FROM enrollments) e USING (enrollment_id))"""
ENROLLED_MEMBERS_SQL = f"SELECT * FROM {_ENROLLED_SQL}"


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments", "member_conditions"])
    return prep.condition_counts(prep.enrolled_members(t["members"], t["enrollments"]), t["member_conditions"])


CONDITION_COUNTS_SQL = f"""
SELECT p.member_id, coalesce(c.n, 0) AS n_conditions FROM (SELECT DISTINCT member_id FROM {_ENROLLED_SQL}) p
LEFT JOIN (SELECT member_id, count(*) AS n FROM (SELECT DISTINCT * FROM member_conditions) GROUP BY 1) c USING (member_id)
"""


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the member x observed-condition flag matrix.

    Each member's held ids are gathered per member (bounded by the catalog),
    the observed ids once (also catalog-bounded); the pairs are then expanded
    inside each member row, with no join of members against links.
    """
    t = read_tables(spark, data_dir, ["members", "enrollments", "member_conditions"])
    mc = t["member_conditions"].select(KEY, "condition_id")
    members = prep.enrolled_members(t["members"], t["enrollments"]).select(KEY).distinct()
    held = mc.groupBy(KEY).agg(F.collect_set("condition_id").alias("held"))
    # A global aggregate is one row; its array holds at most the distinct condition ids observed.
    observed = bounded_broadcast(mc.agg(F.sort_array(F.collect_set("condition_id")).alias("ids")), at_most=1)
    return (members.join(held, KEY, "left").join(observed, how="inner")
            .select(KEY, "held", F.explode("ids").alias("condition_id"))
            .select(KEY, "condition_id", F.coalesce(F.array_contains("held", F.col("condition_id")), F.lit(False)).alias("holds")))


CONDITION_FLAGS_SQL = f"""
SELECT p.member_id, c.condition_id, EXISTS (SELECT 1 FROM member_conditions x
  WHERE x.member_id = p.member_id AND x.condition_id = c.condition_id) AS holds
FROM (SELECT DISTINCT member_id FROM {_ENROLLED_SQL}) p, (SELECT DISTINCT condition_id FROM member_conditions) c
"""


def exposure_window(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments"])
    return prep.exposure_window(prep.enrolled_members(t["members"], t["enrollments"])).select(
        KEY, "enrollment_id", "win_start", "win_end", "days", "exposure")


EXPOSURE_WINDOW_SQL = f"""
SELECT member_id, enrollment_id, win_start, win_end, CAST(datediff('day', win_start, win_end) AS INTEGER) AS days,
  datediff('day', win_start, win_end) / 365.0 AS exposure
FROM (SELECT member_id, enrollment_id, CAST(greatest(start_date, DATE '2024-01-01' - INTERVAL 365 DAY) AS DATE) AS win_start,
        coalesce(end_date, DATE '2024-01-01') AS win_end FROM {_ENROLLED_SQL})
WHERE datediff('day', win_start, win_end) > 0
"""


def claim_rate(spark: SparkSession, data_dir: str, uplift: bool = True) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments", "member_conditions"])
    pairs = prep.enrolled_members(t["members"], t["enrollments"])
    counts = prep.condition_counts(pairs, t["member_conditions"])
    return L.claim_rate(pairs.select(KEY, "dob").distinct(), counts, uplift).select(KEY, "claim_band", "n_conditions", "rate")


CLAIM_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT member_id, dob FROM {_ENROLLED_SQL}),
c AS (SELECT member_id, count(*) AS n FROM (SELECT DISTINCT * FROM member_conditions) GROUP BY 1),
a AS (SELECT p.member_id, floor(datediff('day', dob, DATE '2024-01-01') / 365) AS age, coalesce(c.n, 0) AS n_conditions
      FROM p LEFT JOIN c USING (member_id)),
b AS (SELECT *, CASE WHEN age <= 18 THEN '<=17' WHEN age <= 35 THEN '18-34' WHEN age <= 45 THEN '35-44'
  WHEN age <= 55 THEN '45-54' WHEN age <= 65 THEN '55-64' WHEN age <= 75 THEN '65-74' ELSE '75+' END AS claim_band FROM a)
SELECT member_id, claim_band, n_conditions, least(25.0, CASE claim_band WHEN '<=17' THEN 3.5 WHEN '18-34' THEN 2.5
  WHEN '35-44' THEN 3.5 WHEN '45-54' THEN 4.5 WHEN '55-64' THEN 6.0 WHEN '65-74' THEN 8.0 ELSE 9.5 END
  + 0.5 * n_conditions) AS rate FROM b
"""


def expand_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments", "member_conditions"])
    pairs = prep.enrolled_members(t["members"], t["enrollments"])
    counts = prep.condition_counts(pairs, t["member_conditions"])
    exposed = prep.exposure_window(L.claim_rate(pairs, counts, True))
    return L.expand_events(exposed).select(KEY, "seq", "claim_date")


def claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "claims").select("claim_id").distinct()
    return L.claim_amounts(c, ["claim_id"]).select("claim_id", "amount")


def scale_amounts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["claims", "members"])
    return L.scale_amounts_by_age(t["claims"], t["members"])


SCALE_AMOUNTS_BY_AGE_SQL = """
WITH c AS (SELECT DISTINCT claim_id, member_id, amount, claim_date FROM claims),
m AS (SELECT DISTINCT member_id, dob FROM members),
a AS (SELECT claim_id, amount, CAST(floor(datediff('day', dob, claim_date) / 365) AS INTEGER) AS age FROM c JOIN m USING (member_id))
SELECT claim_id, age, CASE WHEN age < 18 THEN 0.7 WHEN age >= 65 THEN 1.4 ELSE 1.0 END AS factor,
  CAST(round(least(greatest(amount * CASE WHEN age < 18 THEN 0.7 WHEN age >= 65 THEN 1.4 ELSE 1.0 END, 100), 1000000), 2)
       AS DECIMAL(12,2)) AS scaled
FROM a
"""


def rate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments", "plans"])
    m = prep.distinct_rows(t["members"].where(F.col("enrollment_id").isNotNull()), KEY, "enrollment_id", "dob")
    e = prep.distinct_rows(t["enrollments"], "enrollment_id", "plan_id", "coverage_tier", "premium")
    p = bounded_broadcast(t["plans"].select("plan_id", "base_rate"))
    age = age_years(F.col("dob"))
    x = (m.join(e, "enrollment_id").join(p, "plan_id")
         .withColumn("age", age).withColumn("age_factor", E.age_factor(F.col("age")))
         .withColumn("tier_factor", E.tier_factor(F.col("coverage_tier")))
         .withColumn("base_premium", F.col("base_rate").cast("double") * F.col("age_factor") * F.col("tier_factor")))
    return x.select(KEY, "enrollment_id", "age", "age_factor", "tier_factor", "base_premium",
                    F.try_divide(F.col("premium").cast("double"), F.col("base_premium")).alias("implied_state_factor"))


RATE_PREMIUM_SQL = """
WITH m AS (SELECT DISTINCT member_id, enrollment_id, dob FROM members WHERE enrollment_id IS NOT NULL),
e AS (SELECT DISTINCT enrollment_id, plan_id, coverage_tier, premium FROM enrollments),
x AS (SELECT m.member_id, m.enrollment_id, CAST(floor(datediff('day', dob, DATE '2024-01-01') / 365) AS INTEGER) AS age,
        e.coverage_tier, e.premium, p.base_rate FROM m JOIN e USING (enrollment_id) JOIN plans p USING (plan_id)),
y AS (SELECT *, CASE WHEN age < 21 THEN 1.0 WHEN age > 64 THEN 3.0 ELSE 1 + 2 * (age - 21) / 43.0 END AS age_factor,
        CASE coverage_tier WHEN 'Individual' THEN 1.0 WHEN 'Individual + Spouse' THEN 1.8
          WHEN 'Individual + Children' THEN 1.6 WHEN 'Family' THEN 2.2 ELSE 1.0 END AS tier_factor FROM x)
SELECT member_id, enrollment_id, age, age_factor, tier_factor,
  CAST(base_rate AS DOUBLE) * age_factor * tier_factor AS base_premium,
  CAST(premium AS DOUBLE) / (CAST(base_rate AS DOUBLE) * age_factor * tier_factor) AS implied_state_factor
FROM y
"""


def generate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["members", "enrollments"])
    return L.generate_claims(t["members"], t["enrollments"], uplift=False)


def sample_members(spark: SparkSession, data_dir: str, n: int = M.STAT_SAMPLE_SIZE) -> DataFrame:
    return sample_rows(read_table(spark, data_dir, "members").select(KEY), KEY, n)


def generate_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New members for the ids of the member table; writes them and their diagnoses."""
    from carecohort.operators.dataset import generate_members as gen
    t = read_tables(spark, data_dir, ["members", "facilities", "state_weights", "conditions", "condition_weights",
                                      "risk_multipliers", "comorbidity_rules"])
    keys = t["members"].select(KEY).distinct()
    members, links = gen(keys, t)
    out = out_dir or work_dir(spark, "members")
    save_table(links, out, "member_conditions")
    return save_table(members, out, "members")


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    from carecohort.operators.dataset import generate_dataset as gen
    t = read_tables(spark, data_dir, ["insurers", "conditions", "state_weights", "condition_weights",
                                      "risk_multipliers", "comorbidity_rules"])
    n_members = read_table(spark, data_dir, "members").select(KEY).distinct().count()
    return gen(spark, t, n_members, work_dir(spark, "dataset"))

