"""Mix document sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored, uniform

# The sampling order of a source is cut inside one of this many slices; only that slice is sorted.
SLICES = 4096

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: str | Column = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order, NULL last, get the ``weights`` in turn. Together they
    take ``share`` times all words, in proportion to weight; where that
    exceeds ``max_copies`` times a source, the excess goes to the others.
    All sources below their limit so take the same number of words per unit
    of weight, the level. Running sums over the sources, in the order in
    which they reach their limits, give it directly: it is the first, and so
    the largest, that the source it was worked out for can bear.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    filling = W.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, W.unboundedFollowing)
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("weight", F.element_at(pattern, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_copies: int = 2,
                preference: Column | None = None, seed: int = 7) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet target weights.

    Every document of a source is taken as often as the target holds the
    whole source. What is left of the target is a sample of one more copy
    each, in Pareto order: documents are ranked by their random odds divided
    by the odds of their wanted inclusion probability, and taken from the
    front until the words are used up. The last place goes to the document
    whose size comes nearest to what is then left. ``preference`` (1 = as the
    others) makes a document more or less likely to be in the sample.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words times
    copies). Texts that are NULL or empty have size 0 and come along with the
    whole copies only. NULL is a source of its own. Rows that repeat a doc_id
    share one draw. No document is taken more than ``max_copies`` times. An
    empty table gives an empty result.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count().alias("size"), uniform(seed, "doc_id").alias("draw"),
        (F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))).alias("preference"),
    ), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, share, max_copies)
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("ratio") + 1e-12))
        .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))),
        "mix-targets")

    chance = F.least(F.greatest((F.col("ratio") - F.col("whole")) * F.col("preference"), F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = F.col("draw") / (1 - F.col("draw")) / (chance / (1 - chance))
    # The odds squeezed into (0, 1): the same order, in slices of bounded number.
    open_docs = (_with_source(sized, targets.filter("wanted > 0"))
                 .filter("size > 0")
                 .withColumn("place", odds / (1 + odds))
                 .withColumn("slice", F.floor(F.col("place") * SLICES)))
    upto = W.partitionBy("source").orderBy("slice")
    slices = (open_docs.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
              .withColumn("before", F.sum("words").over(upto) - F.col("words")))
    # One slice per source holds the document at which the words are used up.
    edge = stored(slices.filter("before <= wanted").groupBy("source")
            .agg(F.max_by(F.struct("slice", "before"), "slice").alias("edge"))
            .select("source", F.col("edge.slice").alias("edge"), F.col("edge.before").alias("before")), "mix-edges")
    rank = W.partitionBy("source").orderBy("place", "doc_id")
    cut = (_with_source(open_docs, edge).filter("slice = edge")
           .withColumn("upto", F.col("before") + F.sum("size").over(rank.rowsBetween(W.unboundedPreceding, 0)))
           .groupBy("source").agg(
               F.max(F.when(F.col("upto") <= F.col("wanted"), F.struct("place", "doc_id", "upto"))).alias("last"),
               F.first("before").alias("before"), F.first("edge").alias("edge"), F.first("wanted").alias("wanted"))
           .select("source", F.coalesce("last.place", F.col("edge") / SLICES).alias("cut_place"),
                   F.col("last.doc_id").alias("cut_doc"),
                   (F.col("wanted") - F.coalesce("last.upto", "before")).alias("gap")))
    cut = stored(cut, "mix-cuts")
    sampled = (F.col("place") < F.col("cut_place")) | (
        (F.col("place") == F.col("cut_place")) & F.coalesce(F.col("doc_id") <= F.col("cut_doc"), F.lit(False)))
    # One more document may come closer to the target than none.
    final = stored(_with_source(open_docs, cut).filter(~sampled).filter(F.col("size") < 2 * F.col("gap"))
             .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "place", "doc_id")).alias("best"))
             .select("source", F.col("best.doc_id").alias("final_doc")), "mix-finals")
    plan = (_with_source(_with_source(targets, cut, "left"), final, "left"))
    place = F.when(F.col("wanted") > 0, odds / (1 + odds))
    extra = (F.col("size") > 0) & F.coalesce(
        (place < F.col("cut_place")) | ((place == F.col("cut_place")) & (F.col("doc_id") <= F.col("cut_doc")))
        | (F.col("doc_id") == F.col("final_doc")), F.lit(False))
    return (_with_source(sized, plan)
            .withColumn("copies", (F.col("whole") + extra.cast("long")).cast("int"))
            .select("doc_id", "source", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where NULL equals NULL."""
    right = right.withColumnRenamed("source", "source_of")
    return left.join(right, F.col("source").eqNullSafe(F.col("source_of")), how).drop("source_of")


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as many times as it takes them.

    Rows that share a doc_id, or have none, are told apart by their source and
    by whether they have words, on which the number of copies depends.
    """
    copies = mix.filter("copies > 0").select(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"), (F.col("size") > 0).alias("mixed_words"),
                                             F.col("copies").alias("mixed_copies")).distinct()
    has_words = F.coalesce(docs["text"].rlike(WORD), F.lit(False))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("mixed_id")) & docs["source"].eqNullSafe(F.col("mixed_source")) & (has_words == F.col("mixed_words")))
    return joined.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), "mixed_copies"))).select(*[docs[c] for c in docs.columns])
