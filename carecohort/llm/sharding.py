"""Deal documents to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored, uniform

# Rows of one shard that are numbered together in one task.
SLOT_ROWS = 50_000


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float], seed: int = 11) -> Column:
    """The shard, from 0, at which a record's key scores highest.

    Each shard's score is an exponential draw from a hash of the key and the
    shard number, divided by the shard's weight. The smallest wins, which
    happens in proportion to the weights. A further shard changes no other
    score, so it only takes records from the others.
    """
    scores = [F.struct((-F.log(uniform(seed, F.lit(shard), *keys)) / float(weight)).alias("score"), F.lit(shard).alias("shard"))
              for shard, weight in enumerate(weights) if weight > 0]
    return F.array_min(F.array(*scores))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs``.

    ``weights`` holds one relative weight per shard. ``slot`` numbers the rows
    of a shard from 0 without gaps. Rows with equal keys, NULL included, go
    to the same shard; an empty table gives an empty result. Columns of
    ``docs`` named shard or slot are replaced.
    """
    # Slots are counted in buckets of keys, so no task numbers a whole shard.
    rows = docs.count()
    buckets = max(1, -(-rows // (SLOT_ROWS * max(1, len(weights)))))
    placed = stored(docs.withColumn("shard", rendezvous_shard(keys, weights))
                    .withColumn("shard_bucket", F.pmod(F.xxhash64(F.lit(3), *keys), F.lit(buckets))), "shards")
    before = (placed.groupBy("shard", "shard_bucket").agg(F.count("*").alias("n"))
              .withColumn("slots_before", F.sum("n").over(W.partitionBy("shard").orderBy("shard_bucket")) - F.col("n"))
              .drop("n"))
    within = W.partitionBy("shard", "shard_bucket").orderBy(*keys)
    return (placed.withColumn("slot", F.row_number().over(within) - 1)
            .join(before, ["shard", "shard_bucket"])
            .withColumn("slot", F.col("slot") + F.col("slots_before"))
            .drop("shard_bucket", "slots_before"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], keys: Sequence[str] = ("doc_id",)) -> None:
    """Write ``docs`` to ``path``, one ``shard=N`` folder per shard; further runs replace nothing and fail if it exists."""
    (docs.withColumn("shard", rendezvous_shard(keys, weights))
     .repartition("shard", F.pmod(F.xxhash64(F.lit(3), *keys), F.lit(16)))
     .write.partitionBy("shard").parquet(path))
