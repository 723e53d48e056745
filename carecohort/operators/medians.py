"""Exact medians of many groups without sorting a group in one task.

Equal values are counted first. The counts are dealt into bins that follow the
order of the values, so only the one or two bins around the middle of each
group are ranked value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bins per doubling of a value. Amounts in cents have at most a few thousand distinct values in one bin.
BINS_PER_DOUBLING = 4096


def medians_of_counts(counts: DataFrame, keys: list[str], value: str = "value", n: str = "n") -> DataFrame:
    """(keys, median) from one row per group and distinct value with its number of occurrences.

    The median of an even number of values is the midpoint of the middle two.
    Rows with a NULL value are left out; the keys themselves must not be NULL.
    """
    v = F.col(value)
    counts = (counts.where(v.isNotNull()).select(*keys, v.cast("double").alias("_v"), F.col(n).alias("_n"))
              .withColumn("_bin", F.floor(F.signum("_v") * F.log2(F.abs("_v") + 1) * BINS_PER_DOUBLING)))
    group = Window.partitionBy(*keys)
    bins = (counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n"))
            .select(*keys, "_bin", "_n", F.sum("_n").over(group).alias("_total"),
                    F.sum("_n").over(group.orderBy("_bin")).alias("_upto")))
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holds_middle = (F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high)
    middle = bins.where(holds_middle).select(*keys, "_bin", "_total", (F.col("_upto") - F.col("_n")).alias("_before"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(middle, [*keys, "_bin"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(in_bin))
    return ranked.where(holds_middle).groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2).alias("median"))
