"""Whole-population generation: members with diagnoses, then enrollment and claims.

The member plan feeds conditions, which feed back into members (vitals), so
long lineages are cut at stage boundaries: base members and final links are
checkpointed to the shared checkpoint folder (``spark.checkpoint.dir``) and
the full dataset is written table by table, parents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.operators import claims as L
from carecohort.operators import conditions as C
from carecohort.operators import dimensions as D
from carecohort.operators import enrollment as E
from carecohort.operators import population as P
from carecohort.operators.checks import validate_dataset
from carecohort.operators.joins import bounded_broadcast
from carecohort.operators.sampling import dense_ids
from carecohort.functions.rng import uniform, uniform_int
from carecohort.session import checkpoint_root, cut_lineage
from carecohort.sources.files import save_table
from carecohort.sources.tables import DATASET_TABLES, contract_columns, table_path

KEY = "member_id"


def assign_facility(members: DataFrame, facilities: DataFrame, rate: float = M.FACILITY_RATE,
                    seed: int = M.DEFAULT_SEED) -> DataFrame:
    """With probability ``rate`` a facility chosen uniformly (any state), else NULL."""
    numbered = dense_ids(facilities.select("facility_id").distinct(), ["facility_id"], "_fidx")
    n_fac = numbered.count()
    has = (uniform("facility_assigned", KEY, seed=seed) < F.lit(rate)) & F.lit(n_fac > 0)
    idx = F.when(has, uniform_int(1, max(n_fac, 1), uniform("facility_pick", KEY, seed=seed)))
    out = members.drop("facility_id").withColumn("_fidx", idx)
    return out.join(bounded_broadcast(numbered), "_fidx", "left").drop("_fidx")


def generate_members(keys: DataFrame, tables: dict[str, DataFrame], seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                     model: M.PopulationModel = M.DEFAULT_MODEL) -> tuple[DataFrame, DataFrame]:
    """Members (contract columns, insurer and enrollment still NULL) and their diagnoses for the given keys.

    Order: demographics, body, vitals, lifestyle, conditions (weighted draw,
    dates, calibration, comorbidity rules, vital effects), facility, missing values.
    If ``tables`` has a table ``prevalence``, conditions are drawn at its rates
    alone: these hold what risks and rules have led to.
    """
    spark = keys.sparkSession
    checkpoint_root(spark)
    m = P.demographics(keys.select(KEY), tables["state_weights"], seed, ref, model)
    m = P.body_measures(m, seed, model)
    m = P.heart_rate(m, seed, ref, model)
    m = P.blood_pressure(m, seed, ref, model).drop("systolic", "diastolic")
    m = P.blood_oxygen(m, seed, model=model)
    m = P.lifestyle(m, seed, ref, model)
    base = cut_lineage(m.drop("age_group"))
    cond = tables["conditions"]
    if "prevalence" in tables:
        links = cut_lineage(C.diagnosis_dates(C.hold_conditions(base, tables["prevalence"], seed, ref), base, seed, ref))
    else:
        links = _conditions_by_risk(base, tables, seed, ref, model)

    others = tuple(c for c in base.columns if c not in {KEY, "blood_pressure", "heart_rate", "blood_oxygen"})
    m = C.adjust_vitals(base, links, cond, seed=seed, model=model, keep=others)
    if "facilities" in tables:
        m = assign_facility(m, tables["facilities"], model.facility_rate, seed)
    else:
        m = m.withColumn("facility_id", F.lit(None).cast("long"))
    m = P.inject_nulls(m, model.null_rates, seed)
    m = (m.withColumn("insurance_id", F.lit(None).cast("long")).withColumn("enrollment_id", F.lit(None).cast("long")))
    return m.select(*contract_columns("members")), links


def _conditions_by_risk(members: DataFrame, tables: dict[str, DataFrame], seed: int, ref, model: M.PopulationModel) -> DataFrame:
    """Diagnoses drawn by age and risk profile, calibrated, and followed up by the comorbidity rules."""
    cond, rules = tables["conditions"], tables["comorbidity_rules"]
    links = C.assign_conditions(members, cond, tables["condition_weights"], tables["risk_multipliers"], seed, ref, model, keep=("dob",))
    # Drawn links feed calibration several times (counts, pools, kept rows), so they are cut first.
    links = cut_lineage(C.diagnosis_dates(links, None, seed, ref))
    _, links = C.calibrate_rate_ratio(members, links, cond, seed=seed, ref=ref, model=model)
    links = cut_lineage(links)
    # Both kinds of rules and their counts read the matches.
    matches = cut_lineage(C.match_rules(members, links, rules, cond, ref))
    prob = C.apply_probability_rules(matches, rules, cond, seed)
    _, rate = C.apply_target_rate_rules(matches, rules, cond, seed)
    return cut_lineage(C.append_followups(links, prob.unionByName(rate), rules, seed, ref))


def generate_dataset(spark: SparkSession, tables: dict[str, DataFrame], n_members: int, out_dir: str,
                     seed: int = M.DEFAULT_SEED, ref=M.REF_DATE, condition_uplift: bool = True,
                     model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Generate all eight tables for members 1..n_members, write them as Parquet under ``out_dir``,
    validate the written tables and return (table_name, rows) with a final validation verdict row.
    Tables that are already there stop the job; none is overwritten.
    """
    insurers = D.build_insurers(tables["insurers"]).select("insurance_id", "insurance_name", "contact_info")
    plans = D.build_plans(insurers, seed)
    facilities = D.build_facilities(spark, n_members, tables["state_weights"], seed)
    conditions = tables["conditions"].select(*contract_columns("conditions"))
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        written[name] = save_table(df.select(*contract_columns(name)), out_dir, name)
        return written[name]

    save("insurers", insurers)
    plans = save("plans", plans)
    facilities = save("facilities", facilities)
    conditions = save("conditions", conditions)
    keys = spark.range(1, n_members + 1).withColumnRenamed("id", KEY)
    gen_tables = dict(tables, facilities=facilities, conditions=conditions)
    members, links = generate_members(keys, gen_tables, seed, ref, model)
    save("member_conditions", links)
    members = cut_lineage(members)
    enrolled, enrollments = E.enroll_members(members, plans, tables["state_weights"], seed, ref, model)
    enrollments = save("enrollments", enrollments)
    ids = enrolled.select(KEY, F.col("insurance_id").alias("_ins"), F.col("enrollment_id").alias("_enr"))
    members = (members.join(ids, KEY, "left")
               .withColumn("insurance_id", F.col("_ins")).withColumn("enrollment_id", F.col("_enr")))
    members = save("members", members)
    claims = L.generate_claims(members, enrollments, written["member_conditions"], condition_uplift, seed, ref, model)
    save("claims", claims.withColumnRenamed("date", "claim_date"))
    findings = validate_dataset(written)
    findings.write.parquet(f"{out_dir.rstrip('/')}/_findings.parquet")
    counts = [spark.read.parquet(table_path(out_dir, n)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), F.col("rows").cast("long"))
              for n in DATASET_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    verdict = (spark.read.parquet(f"{out_dir.rstrip('/')}/_findings.parquet").where(F.col("check") == "verdict")
               .select(F.lit("validation_errors").alias("table_name"), F.col("n").alias("rows")))
    return out.unionByName(verdict)
