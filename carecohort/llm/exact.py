"""Find documents with equal text by sorting the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored

# A text is split over several partitions if it makes up more than this share of all rows,
# so there are at most its inverse of such texts.
HOT_SHARE = 1 / 1000

# Splitters hold the start of a text and a hash of all of it, so that a sample of them stays small.
SPLITTER_BYTES = 16

# Parts into which the copies of such a text are dealt.
HOT_PARTS = 64


def exact_duplicates(docs: DataFrame, normalize: Callable[[Column], Column] = lambda text: text,
                     keep: str = "smallest") -> DataFrame:
    """Group documents whose normalised texts are identical, and choose one of each group.

    Sampled splitters deal the texts to range partitions, each partition is
    sorted, and a group is a run of neighbours that compare equal in full. A
    text with very many copies is dealt to several runs, whose counts are
    added up afterwards.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the
    ``keep`` = "smallest" or "largest" identifier of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. NULL
    counts as an empty text. Rows that repeat the kept doc_id are all kept.
    An empty table gives an empty result.
    """
    best = F.max if keep == "largest" else F.min
    texts = docs.select("doc_id", F.coalesce(normalize(F.col("text")), F.lit("")).cast("binary").alias("content"))
    hashed = F.xxhash64("content")
    counts = stored(texts.groupBy(hashed.alias("hot")).agg(F.count("*").alias("n")), "text-counts")
    rows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / HOT_SHARE hashes.
    hot = F.broadcast(counts.filter(F.col("n") > max(1000, rows * HOT_SHARE)).select("hot"))
    dealt = (texts.join(hot, hashed == F.col("hot"), "left")
             .withColumn("part", F.when(F.col("hot").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(F.lit(0)))
             .withColumn("start", F.substring("content", 1, SPLITTER_BYTES)).withColumn("hash", hashed)
             .repartitionByRange("start", "hash", "part"))
    run = W.partitionBy("start", "hash", "content", "part")
    runs = stored(dealt.select(
        "doc_id", (F.col("hot").isNotNull()).alias("split"), "part", F.sha2("content", 256).alias("text_sha256"),
        best("doc_id").over(run).alias("run_keep"), F.count("*").over(run).alias("run_size")), "text-runs")
    joined = F.broadcast(
        runs.filter("split").groupBy("text_sha256", "part").agg(F.first("run_keep").alias("run_keep"), F.first("run_size").alias("run_size"))
        .groupBy(F.col("text_sha256").alias("joined_sha256"))
        .agg(best("run_keep").alias("joined_keep"), F.sum("run_size").alias("joined_size")))
    return (runs.join(joined, F.col("text_sha256") == F.col("joined_sha256"), "left")
            .select("doc_id", F.coalesce("joined_keep", "run_keep").alias("keep_id"),
                    F.coalesce("joined_size", "run_size").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
