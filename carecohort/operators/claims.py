"""Claim generation: claim rates, exposure, Poisson event expansion and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort import model as M
from carecohort.functions.dates import age_years, claim_band
from carecohort.functions.rng import by_group, categorical, clip, poisson, std_normal, uniform, uniform_int
from carecohort.operators.prep import condition_counts, enrolled_members, exposure_window
from carecohort.operators.sampling import dense_ids
from carecohort.session import cut_lineage

KEY = "member_id"


def claim_rate(enrolled: DataFrame, counts: DataFrame | None, uplift: bool = True, ref=M.REF_DATE,
               edges: list[int] | None = None, model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Yearly claim rate by right-closed claim band, plus 0.5 per condition (capped at 25) with uplift.

    ``edges`` are the last ages of the bands, if not those of the claim reports.
    """
    base = by_group(F.col("claim_band"), dict(model.claim_band_rates))
    out = enrolled.withColumn("claim_band", claim_band(age_years(F.col("dob"), ref), edges=edges))
    if counts is not None:
        out = out.join(counts, KEY, "left").withColumn("n_conditions", F.coalesce(F.col("n_conditions"), F.lit(0)))
    else:
        out = out.withColumn("n_conditions", F.lit(0).cast("long"))
    rate = (F.least(F.lit(model.claim_rate_cap), base + F.lit(model.claim_uplift_per_condition) * F.col("n_conditions"))
            if uplift else base)
    return out.withColumn("rate", rate.cast("double"))


def expand_events(exposed: DataFrame, key: str = KEY, rate_col: str = "rate", seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Poisson(rate x exposure) events per row, dated win_start + U{0 .. days - 1}, seq 1..n in date order.

    Each row expands inside its own task (explode of a sorted array). A row
    with no event explodes an empty array, so no filter repeats the count's
    draw (``sequence(1, 0)`` would give two elements, hence the guard).
    """
    n = poisson(uniform("event_count", key, seed=seed), F.col(rate_col) * F.col("exposure"))
    with_n = exposed.withColumn("_n", n)
    offsets = F.transform(F.sequence(F.lit(1), F.greatest(F.col("_n"), F.lit(1))),
                          lambda i: uniform_int(0, F.col("days") - 1, uniform("event_day", key, i, seed=seed)).cast("int"))
    days = F.when(F.col("_n") > 0, F.sort_array(offsets)).otherwise(F.array().cast("array<int>"))
    return (with_n.select("*", F.posexplode(days).alias("_pos", "_off"))
            .withColumn("seq", (F.col("_pos") + 1).cast("int"))
            .withColumn("claim_date", F.date_add(F.col("win_start"), F.col("_off")))
            .drop("_n", "_pos", "_off"))


def claim_amounts(events: DataFrame, keys: list[str], seed: int = M.DEFAULT_SEED, age_col: str | None = None,
                  model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Claim type from the mixture, then a clipped log-normal amount in cents (the type is not kept).

    With ``age_col`` the amount is scaled x0.7 under 18 and x1.4 from 65 before clipping.
    """
    types = model.claim_types
    t = categorical(F.col("_u_type"), list(range(len(types))), [x[1] for x in types])
    z = std_normal("claim_amount", *keys, seed=seed)
    mu = by_group(F.col("_type"), {i: x[2] for i, x in enumerate(types)})
    sigma = by_group(F.col("_type"), {i: x[3] for i, x in enumerate(types)})
    lo = by_group(F.col("_type"), {i: x[4] for i, x in enumerate(types)})
    hi = by_group(F.col("_type"), {i: x[5] for i, x in enumerate(types)})
    raw = F.exp(mu + sigma * z)
    if age_col:
        young, old = model.claim_age_factors
        raw = raw * F.when(F.col(age_col) < 18, F.lit(young)).when(F.col(age_col) >= 65, F.lit(old)).otherwise(F.lit(1.0))
    amount = F.floor(F.least(F.greatest(raw, lo), hi) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
    return events.withColumn("_u_type", uniform("claim_type", *keys, seed=seed)).withColumn("_type", t) \
        .withColumn("amount", amount.cast("decimal(12,2)")).drop("_type", "_u_type")


def scale_amounts_by_age(claims: DataFrame, members: DataFrame, bounds: tuple[float, float] | None = None,
                         model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Scale existing amounts by the member's age at the claim date, then clip to the default bounds."""
    young, old = model.claim_age_factors
    dob = members.select(KEY, "dob").dropDuplicates([KEY])
    age = F.floor(F.datediff(F.col("claim_date"), F.col("dob")) / F.lit(365.0)).cast("int")
    factor = F.when(F.col("age") < 18, F.lit(young)).when(F.col("age") >= 65, F.lit(old)).otherwise(F.lit(1.0))
    scaled = clip(F.col("amount").cast("double") * F.col("factor"), *(bounds or model.claim_amount_bounds))
    return (claims.select("claim_id", KEY, "amount", "claim_date").distinct()
            .join(dob, KEY, "inner")
            .withColumn("age", age).withColumn("factor", factor)
            .select("claim_id", "age", "factor",
                    F.round(scaled.cast("decimal(20,6)"), 2).cast("decimal(12,2)").alias("scaled")))


def generate_claims(members: DataFrame, enrollments: DataFrame, links: DataFrame | None = None,
                    uplift: bool = False, seed: int = M.DEFAULT_SEED, ref=M.REF_DATE,
                    model: M.PopulationModel = M.DEFAULT_MODEL) -> DataFrame:
    """Claims for enrolled members over their exposure in the year before ``ref``.

    claim_id runs 1..n in (member_id, date, event) order. The insurer is the
    member's. Empty input gives an empty table with the same columns.
    """
    pairs = enrolled_members(members, enrollments)
    counts = condition_counts(pairs, links) if (uplift and links is not None) else None
    exposed = exposure_window(claim_rate(pairs, counts, uplift, ref, M.CLAIM_RATE_LAST_AGES, model), ref)
    events = expand_events(exposed, KEY, "rate", seed)
    priced = claim_amounts(events, [KEY, "seq"], seed, model=model)
    # Numbering reads its rows twice, to find the ranges and to sort them, so the draws are made before.
    priced = cut_lineage(priced.select(KEY, "seq", "claim_date", "amount", "insurance_id"))
    numbered = dense_ids(priced, [KEY, "claim_date", "seq"], "claim_id")
    return numbered.select("claim_id", KEY, "amount", F.col("claim_date").alias("date"), "insurance_id")
