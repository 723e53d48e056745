"""General sampling operators: each adds keyed draws or picks rows of any DataFrame.

All draws come from :mod:`carecohort.functions.rng`, so a row's draw depends
only on the seed, the stream name and its key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.rng import uniform, uniform_of_hash
from carecohort.model import DEFAULT_SEED
from carecohort.session import checkpoint_root, cut_lineage

# Weight tables above this many rows are joined with a shuffle instead of a broadcast.
BROADCAST_ROW_LIMIT = 200_000


def weighted_choice(df: DataFrame, keys: list[str], weights: DataFrame, value_col: str, weight_col: str,
                    out_col: str, stream: str, seed: int = DEFAULT_SEED, buckets: int = 4096) -> DataFrame:
    """Draw one ``value_col`` of ``weights`` per row of ``df``, with replacement.

    Weights are normalized; values of weight <= 0 never appear. The draw is a
    range join of the row's keyed uniform against cumulative intervals,
    written as an equi-join on a bucket of the unit interval: each interval is
    listed under every bucket it overlaps (at most rows + buckets entries), so
    every row meets only the few intervals of its own bucket. The interval
    table is broadcast when its size, checked here, is small, and shuffled on
    the bucket otherwise.
    """
    w = weights.where(F.col(weight_col) > 0).select(F.col(value_col).alias("_v"), F.col(weight_col).cast("double").alias("_w"))
    n_weights = w.count()
    # Cumulative bounds over the weight table in value order; the last bound is forced to 1.
    order = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    intervals = (w.withColumn("_total", F.sum("_w").over(whole))
                 .withColumn("_hi", F.sum("_w").over(order) / F.col("_total"))
                 .withColumn("_lo", F.col("_hi") - F.col("_w") / F.col("_total"))
                 .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_v").desc())))
                 .withColumn("_hi", F.when(F.col("_rank") == 1, F.lit(1.0)).otherwise(F.col("_hi")))
                 .withColumn("_b", F.explode(F.sequence(
                     F.floor(F.col("_lo") * buckets).cast("int"),
                     F.least(F.floor(F.col("_hi") * buckets).cast("int"), F.lit(buckets - 1)))))
                 .select("_b", "_lo", "_hi", "_v"))
    if n_weights + buckets <= BROADCAST_ROW_LIMIT:
        intervals = F.broadcast(intervals)
    u = uniform(stream, *keys, seed=seed)
    drawn = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    return (drawn.join(intervals, (drawn["_b"] == intervals["_b"]) & (drawn["_u"] >= intervals["_lo"])
                       & (drawn["_u"] < intervals["_hi"]), "inner")
            .drop("_b", "_lo", "_hi", "_u").withColumnRenamed("_v", out_col))


def quota_sample(df: DataFrame, key: str, by: list[str], quota, stream: str = "quota",
                 seed: int = DEFAULT_SEED, buckets: int = 4096) -> DataFrame:
    """Exactly min(quota, group size) rows per group, every subset equally likely.

    ``quota`` is a number or the name of a column that is constant per group.
    Rows are ranked by a keyed uniform. A plain window per group would put a
    whole group, however large, in one task. Instead each row gets a bucket
    of its uniform and bucket sizes per group are counted (at most groups x
    ``buckets`` rows). Buckets that end within the quota are taken whole with
    no sort; only the one bucket per group that straddles the quota is ranked,
    and it holds about 1/``buckets`` of its group.
    """
    u = uniform(stream, key, seed=seed)
    null_safe = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")).alias(f"_g{i}") for i, c in enumerate(by)]
    gcols = [f"_g{i}" for i in range(len(by))]
    q = F.col(quota) if isinstance(quota, str) else F.lit(int(quota))
    x = (df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
         .select("*", *null_safe, q.cast("long").alias("_quota")))
    sizes = x.groupBy(*gcols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"), F.max("_quota").alias("_q"))
    before = Window.partitionBy(*gcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
            .where(F.col("_offset") < F.col("_q"))
            .select(*gcols, "_bucket", "_offset", (F.col("_offset") + F.col("_cnt") <= F.col("_q")).alias("_whole")))
    kept = x.join(plan, gcols + ["_bucket"], "inner")
    whole = kept.where(F.col("_whole"))
    rank = F.row_number().over(Window.partitionBy(*gcols, "_bucket").orderBy("_u", key))
    edge = (kept.where(~F.col("_whole")).withColumn("_rank", F.col("_offset") + rank)
            .where(F.col("_rank") <= F.col("_quota")).drop("_rank"))
    return whole.unionByName(edge).drop("_u", "_bucket", "_offset", "_whole", "_quota", *gcols)


def dense_ids(df: DataFrame, order: list[str], out_col: str, partitions: int | None = None) -> DataFrame:
    """Gap-free ids 1..n following ``order`` (ties in any order).

    The rows are range-partitioned on the full order (the sampled bounds also
    split a very frequent leading key), sorted within partitions and given
    their position. That state is checkpointed to the shared checkpoint folder
    so positions are fixed, partition sizes are counted (one row per
    partition), and each partition's offset is their running sum.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    fixed = cut_lineage(ordered)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, summed in one ordered pass.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(out_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_pid", "_pos", "_offset"))


def sample_rows(df: DataFrame, key: str, n: int, stream: str = "sample", seed: int = DEFAULT_SEED) -> DataFrame:
    """At most n rows without replacement, the same for the same seed and input.

    The rows with the n smallest keyed uniforms (ties broken by key), found
    as a quota over one group: whole buckets of the uniform below the n-th
    row are kept without sorting and only the bucket that straddles it is
    ranked. A plain ``orderBy().limit(n)`` would merge n rows from every
    partition in a single task.
    """
    return quota_sample(df, key, [], int(n), stream, seed)


def weighted_sample_k(df: DataFrame, key: str, k_col: str, items_col: str, out_col: str, stream: str,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw min(k, positive items) distinct items per row without replacement, by weight.

    ``items_col`` is an array of struct(id long, weight). Each item gets the key
    -ln(u) / weight (Efraimidis and Spirakis, 2006) and the k smallest keys
    win, which is the same law as drawing one by one and renormalizing. The
    work stays inside each row: no shuffle.
    """
    items = F.col(items_col)
    chosen = F.arrow_udf(_smallest_keys, "array<long>")(
        F.xxhash64(F.lit(f"{seed}:{stream}"), F.col(key)), F.col(k_col).cast("int"),
        items["id"].cast("array<long>"), items["weight"].cast("array<double>"))
    return df.where(F.col(k_col) > 0).select("*", F.explode(chosen).alias(out_col))


def _smallest_keys(hashes: pa.Array, k: pa.Array, ids: pa.Array, weights: pa.Array) -> pa.Array:
    """Per row, the ids of its ``k`` smallest keys in ascending order of the key."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    listed = np.arange(sizes.max(initial=0)) < sizes[:, None]
    item = np.zeros(listed.shape, np.int64)
    item[listed] = pc.fill_null(ids.flatten(), 0).to_numpy(zero_copy_only=False)
    weight = np.zeros(listed.shape)
    weight[listed] = pc.fill_null(weights.flatten(), 0).to_numpy(zero_copy_only=False)
    u = uniform_of_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64)[:, None], item)
    keys = np.divide(-np.log(u), weight, out=np.full(listed.shape, np.inf), where=weight > 0)
    taken = np.minimum(k.to_numpy(zero_copy_only=False), (weight > 0).sum(axis=1))
    most = int(taken.max(initial=0))
    if most < listed.shape[1]:  # only the smallest keys need an order
        smallest = np.argpartition(keys, most, axis=1)[:, :most]
        keys, item = np.take_along_axis(keys, smallest, axis=1), np.take_along_axis(item, smallest, axis=1)
    picked = np.take_along_axis(item, np.argsort(keys, axis=1)[:, :most], axis=1)[np.arange(most) < taken[:, None]]
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32), picked)
