"""Samplers: exact quotas and ids, repeatable draws, and laws checked against closed forms."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from carecohort.functions.rng import poisson, poisson_fixed, std_normal, uniform, uniform_of_hash
from carecohort.operators.sampling import dense_ids, quota_sample, sample_rows, weighted_choice, weighted_sample_k

N = 200_000


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(1, N + 1).withColumnRenamed("id", "member_id")


def test_uniform_moments(keys):
    row = keys.select(uniform("t", "member_id").alias("u")).agg(
        F.avg("u").alias("m"), F.var_samp("u").alias("v"), F.min("u").alias("lo"), F.max("u").alias("hi")).first()
    assert abs(row.m - 0.5) < 0.005 and abs(row.v - 1 / 12) < 0.002
    assert 0 < row.lo and row.hi < 1


def test_normal_moments(keys):
    row = keys.select(std_normal("z", "member_id").alias("z")).agg(
        F.avg("z").alias("m"), F.var_samp("z").alias("v"), F.avg(F.pow("z", 4)).alias("k")).first()
    assert abs(row.m) < 0.01 and abs(row.v - 1) < 0.015 and abs(row.k - 3) < 0.1


def test_draws_repeat_for_a_seed_and_change_with_it(keys):
    a = keys.select("member_id", uniform("s", "member_id", seed=1).alias("u"))
    b = keys.repartition(7).select("member_id", uniform("s", "member_id", seed=1).alias("u"))
    c = keys.select("member_id", uniform("s", "member_id", seed=2).alias("u"))
    assert a.exceptAll(b).count() == 0
    assert a.join(c, "member_id").where(a.u == c.u).count() < 5


@pytest.mark.parametrize("mean", [0.3, 1.8, 4.5])
def test_poisson_fixed_mean_and_variance(keys, mean):
    row = keys.select(poisson_fixed(uniform("p", "member_id"), mean).alias("k")).agg(
        F.avg("k").alias("m"), F.var_samp("k").alias("v")).first()
    assert abs(row.m - mean) < 0.02 * mean + 0.01
    assert abs(row.v - mean) < 0.04 * mean + 0.01


def test_poisson_per_row_mean(keys):
    df = keys.where(F.col("member_id") <= 50_000).withColumn("lam", F.lit(25.0))
    row = df.select(poisson(uniform("p", "member_id"), F.col("lam")).alias("k")).agg(
        F.avg("k").alias("m"), F.var_samp("k").alias("v")).first()
    assert abs(row.m - 25) < 0.2 and abs(row.v - 25) < 1.0
    zero = df.select(poisson(uniform("p", "member_id"), F.lit(0.0)).alias("k")).agg(F.max("k")).first()[0]
    assert zero == 0


@pytest.mark.parametrize("mean", [0.1, 9.9, 10.0, 40.0, 1_000.0, 1_000_000.0])
def test_poisson_mean_and_variance_for_any_mean(keys, mean):
    n = 40_000
    draws = keys.where(F.col("member_id") <= n).select(poisson(uniform("any", "member_id"), F.lit(mean)).alias("k"))
    row = draws.agg(F.count("k").alias("n"), F.avg("k").alias("m"), F.var_samp("k").alias("v"), F.skewness("k").alias("s")).first()
    assert row.n > 0.9 * n and abs(row.m - mean) < 4.5 * (mean / row.n) ** 0.5
    assert abs(row.v - mean) < 4.5 * ((2 * mean ** 2 + mean) / row.n) ** 0.5
    assert abs(row.s - mean ** -0.5) < 0.1


def test_weighted_choice_shares(spark, keys):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0), ("z", 0.0)], "v string, w double")
    got = weighted_choice(keys, ["member_id"], weights, "v", "w", "pick", "wc")
    assert got.count() == N
    shares = {r.pick: r["count"] / N for r in got.groupBy("pick").count().collect()}
    assert set(shares) == {"a", "b", "c"}
    for v, w in (("a", 0.5), ("b", 0.3), ("c", 0.2)):
        assert abs(shares[v] - w) < 0.006


def _inclusion(weights, k):
    """Exact inclusion probability of each item when k are drawn one by one without replacement."""
    probs = [0.0] * len(weights)
    for order in itertools.permutations(range(len(weights)), k):
        p, left = 1.0, sum(weights)
        for i in order:
            p *= weights[i] / left
            left -= weights[i]
        for i in order:
            probs[i] += p
    return probs


def test_weighted_sample_k_inclusion(spark, keys):
    weights = [0.6, 0.3, 0.1]
    items = F.array(*[F.struct(F.lit(i + 1).cast("long").alias("id"), F.lit(w).alias("weight"))
                      for i, w in enumerate(weights)])
    df = keys.withColumn("k", F.lit(2)).withColumn("items", items)
    got = weighted_sample_k(df, "member_id", "k", "items", "item", "ws")
    per_member = got.groupBy("member_id").agg(F.count("*").alias("n"), F.countDistinct("item").alias("d"))
    assert per_member.where((F.col("n") != 2) | (F.col("d") != 2)).count() == 0
    exact = _inclusion(weights, 2)
    counts = {r.item: r["count"] / N for r in got.groupBy("item").count().collect()}
    for i, p in enumerate(exact):
        assert abs(counts[i + 1] - p) < 0.006


def test_weighted_sample_k_caps_at_positive_items(spark):
    df = spark.createDataFrame([(1, 5), (2, 0)], "member_id long, k int").withColumn(
        "items", F.array(F.struct(F.lit(7).cast("long").alias("id"), F.lit(1.0).alias("weight")),
                         F.struct(F.lit(8).cast("long").alias("id"), F.lit(0.0).alias("weight"))))
    got = weighted_sample_k(df, "member_id", "k", "items", "item", "ws").select("member_id", "item").collect()
    assert [(r.member_id, r.item) for r in got] == [(1, 7)]


def test_draws_inside_tasks_equal_column_draws(spark):
    rows = (spark.range(-500, 500).select("id", (F.col("id") * 7_919_000_000_003).alias("item"))
            .select("item", F.xxhash64(F.lit("5:s"), "id").alias("h"), uniform("s", "id", "item", seed=5).alias("u")).toPandas())
    assert (uniform_of_hash(rows.h.to_numpy().view("uint64"), rows.item.to_numpy()) == rows.u).all()


def test_weighted_sample_k_takes_the_smallest_keys(spark):
    """Items of several lists, each with its own length, are ordered by -ln(u) / weight."""
    df = spark.range(300).select(F.col("id").alias("member_id"), (F.col("id") % 5).cast("int").alias("k"), F.expr(
        "transform(sequence(1, 1 + id % 9), i -> struct(i AS id, (i % 4) / 10D AS weight))").alias("items"))
    got = {(r.member_id, r.item) for r in weighted_sample_k(df, "member_id", "k", "items", "item", "ws", 3).collect()}
    keyed = (df.select("member_id", "k", F.explode("items").alias("i")).where("i.weight > 0")
             .select("member_id", "k", "i.id", (-F.log(uniform("ws", "member_id", "i.id", seed=3)) / F.col("i.weight")).alias("key")))
    wanted = {(m, i) for m, rows in keyed.toPandas().groupby("member_id") for i in rows.nsmallest(rows.k.iloc[0], "key").id}
    assert got == wanted


def test_quota_sample_is_exact_with_a_hot_group(spark):
    # One group holds a third of the rows; a NULL group is a group of its own.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{i % 11}")) for i in range(1, 30_001)]
    df = spark.createDataFrame(rows, "member_id long, grp string")
    sizes = {r.grp: r["count"] for r in df.groupBy("grp").count().collect()}
    for quota in (0, 5, 1000, 50_000):
        got = quota_sample(df, "member_id", ["grp"], quota, buckets=64)
        counts = {r.grp: r["count"] for r in got.groupBy("grp").count().collect()}
        for g, size in sizes.items():
            assert counts.get(g, 0) == min(quota, size)
        assert got.select("member_id").distinct().count() == got.count()


def test_quota_sample_ignores_partitioning(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "member_id").withColumn("grp", F.col("member_id") % 4)
    a = quota_sample(df, "member_id", ["grp"], 100)
    b = quota_sample(df.repartition(13), "member_id", ["grp"], 100)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quota_sample_uniform_inclusion(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "member_id").withColumn("grp", F.lit(1))
    hits = sum(quota_sample(df, "member_id", ["grp"], 500, stream=f"s{i}").where(F.col("member_id") <= 1000).count()
               for i in range(4))
    # Each row is picked with probability 1/4; 4 runs x 1000 rows x 1/4 = 1000 expected.
    assert abs(hits - 1000) < 110


def test_dense_ids_are_gap_free_and_ordered(spark):
    rows = [(i % 50, (i * 7919) % 10007) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = dense_ids(df, ["a", "b"], "rid", partitions=6).collect()
    ids = sorted(r.rid for r in got)
    assert ids == list(range(1, 3001))
    by_id = sorted(got, key=lambda r: r.rid)
    assert [(r.a, r.b) for r in by_id] == sorted(rows)


def test_sample_rows_is_bounded_and_repeatable(keys):
    a = sample_rows(keys, "member_id", 1000)
    b = sample_rows(keys.repartition(5), "member_id", 1000)
    assert a.count() == 1000 and a.exceptAll(b).count() == 0
    assert sample_rows(keys.where("member_id <= 10"), "member_id", 1000).count() == 10


def test_sample_rows_moments(keys):
    m = sample_rows(keys, "member_id", 20_000).agg(F.avg("member_id")).first()[0]
    assert math.isclose(m, (N + 1) / 2, rel_tol=0.03)


def test_sample_rows_equals_brute_force_top_n(keys):
    """The bucketed sample is exactly the n rows first in (uniform, key) order."""
    from carecohort.functions.rng import uniform
    n = 3_333
    got = {r[0] for r in sample_rows(keys, "member_id", n).select("member_id").collect()}
    ranked = keys.withColumn("_u", uniform("sample", "member_id")).orderBy("_u", "member_id").limit(n)
    assert got == {r[0] for r in ranked.select("member_id").collect()}
