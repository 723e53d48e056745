"""Dimension tables: insurers, plans and facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.rng import uniform, uniform_int, uniform_real
from carecohort.operators.population import draw_state

# Invented words for facility city names and street names.
CITY_WORDS = ["Ashford", "Brookvale", "Cedarton", "Dunmore", "Elmwood", "Fairhaven", "Glenridge", "Hollis",
              "Ironwood", "Juniper", "Kingsley", "Lakemont", "Maplewood", "Northbrook", "Oakdale", "Pinehurst",
              "Quarry Hill", "Riverton", "Stonebridge", "Thornfield", "Unity", "Valemount", "Westfield", "Yarrow"]
STREET_WORDS = ["Main", "Oak", "Maple", "Cedar", "Pine", "Elm", "Lake", "Hill", "Park", "River"]
STREET_KINDS = ["St", "Ave", "Rd", "Blvd", "Ln"]


def _pick(words: list[str], u) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), uniform_int(1, len(words), u).cast("int"))


def _phone(stream: str, key: str) -> F.Column:
    return F.format_string("555-%03d-%04d", uniform_int(100, 999, uniform(stream + ":a", key)).cast("int"),
                           uniform_int(0, 9999, uniform(stream + ":b", key)).cast("int"))


def build_insurers(insurers: DataFrame) -> DataFrame:
    """Id and name kept; email and website from the name without spaces; JSON contact details."""
    domain = F.regexp_replace(F.lower(F.col("insurance_name")), " ", "")
    out = (insurers.select("insurance_id", "insurance_name").dropDuplicates(["insurance_id"])
           .withColumn("email", F.concat(F.lit("customer.service@"), domain, F.lit(".com")))
           .withColumn("website", F.concat(F.lit("www."), domain, F.lit(".com")))
           .withColumn("phone", _phone("insurer_phone", "insurance_id")))
    return out.withColumn("contact_info", F.to_json(F.struct("phone", "email", "website"))).select(
        "insurance_id", "insurance_name", "email", "website", "phone", "contact_info")


def build_plans(insurers: DataFrame, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Insurer x tier; base rate jittered by U(0.9, 1.1) per plan and rounded to cents."""
    tiers = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("tier"), F.lit(b).alias("base"),
                               F.lit(d).alias("deductible")) for i, (t, b, d) in enumerate(M.PLAN_TIERS)])
    n = len(M.PLAN_TIERS)
    lo, hi = M.PLAN_RATE_JITTER
    plans = (insurers.select("insurance_id").distinct().select("insurance_id", F.inline(tiers))
             .withColumn("plan_id", (F.col("insurance_id") - 1) * n + F.col("position")))
    jitter = uniform_real(lo, hi, uniform("plan_rate", "plan_id", seed=seed))
    return plans.select(
        F.col("plan_id").cast("long"), F.concat(F.col("tier"), F.lit(" Plan")).alias("plan_name"),
        F.col("insurance_id").cast("long"),
        F.round(F.col("base") * jitter, 2).cast("decimal(12,2)").alias("base_rate"),
        F.col("deductible").cast("decimal(12,2)").alias("deductable"))


def facility_count(n_members: int) -> int:
    return max(M.MIN_FACILITIES, int(n_members * M.FACILITIES_PER_MEMBER))


def build_facilities(spark: SparkSession, n_members: int, state_weights: DataFrame, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """max(50, floor(0.002 N)) facilities with population-weighted states, NPI, name and contact JSON."""
    n = facility_count(n_members)
    ids = spark.range(1, n + 1).select(F.col("id").alias("member_id"))
    with_state = draw_state(ids, state_weights, "state", seed, "facility_state")
    key = "member_id"
    city = _pick(CITY_WORDS, uniform("facility_city", key, seed=seed))
    kind = _pick(M.FACILITY_TYPES, uniform("facility_kind", key, seed=seed))
    npi = uniform_int(1000000000, 9999999999, uniform("facility_npi", key, seed=seed)).cast("string")
    address = F.format_string("%d %s %s", uniform_int(100, 9999, uniform("facility_no", key, seed=seed)).cast("int"),
                              _pick(STREET_WORDS, uniform("facility_street", key, seed=seed)),
                              _pick(STREET_KINDS, uniform("facility_street_kind", key, seed=seed)))
    zip_code = F.format_string("%05d", uniform_int(1000, 99999, uniform("facility_zip", key, seed=seed)).cast("int"))
    out = (with_state.withColumn("city", city)
           .withColumn("name", F.concat(F.col("city"), F.lit(" "), kind))
           .withColumn("npi", npi)
           .withColumn("contact_info", F.to_json(F.struct(_phone("facility_phone", key).alias("phone"), address.alias("address"),
                                                          F.col("city"), F.col("state"), zip_code.alias("zip")))))
    return out.select(F.col(key).cast("long").alias("facility_id"), "npi", "name", "state", "contact_info")
