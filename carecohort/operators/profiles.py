"""Profiles of whole tables: figures of every column, counts of every text, correlations of every two numbers."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecohort.operators.medians import medians_of_counts

_ROW = "struct<column_name:string,statistic:string,category:string,value:double>"


def _figure(column: str, statistic: str, value: Column, category: str | None = None) -> Column:
    return F.struct(F.lit(column), F.lit(statistic), F.lit(category), value.cast("double")).cast(_ROW)


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, statistic, category, value) for a table as delivered, repeated rows included.

    Every column has rows, nulls and distinct. Numbers other than ids also have
    mean, median, sd, min, max and their correlation with each other number.
    Texts have the count of each value. Undefined figures are NULL.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    numbers = sorted(c for c, t in kinds.items() if isinstance(t, T.NumericType) and not c.endswith("_id"))
    texts = [c for c, t in kinds.items() if isinstance(t, T.StringType)]
    number = {c: F.col(f"`{c}`").cast("double") for c in numbers}
    # One aggregate reads the table once for all figures that don't need its distinct values.
    figures = {}
    for c in df.columns:
        figures[c, "rows", None] = F.count(F.lit(1))
        figures[c, "nulls", None] = F.count_if(F.col(f"`{c}`").isNull())
    for c, v in number.items():
        figures |= {(c, "mean", None): F.avg(v), (c, "sd", None): F.stddev_samp(v), (c, "min", None): F.min(v), (c, "max", None): F.max(v)}
    for a, b in combinations(numbers, 2):
        figures[a, "correlation", b] = F.nanvl(F.corr(number[a], number[b]), F.lit(None).cast("double"))
    sums = df.agg(*[f.alias(f"_{i}") for i, f in enumerate(figures.values())])
    plain = sums.select(F.inline(F.array(*[_figure(c, s, F.col(f"_{i}"), other) for i, (c, s, other) in enumerate(figures)])))

    # Equal values of a column are counted before the shuffle; distinct counts, text counts and medians follow from that.
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
    counts = (df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    names = df.sparkSession.createDataFrame([(c, c in numbers) for c in df.columns], "column_name string, is_number boolean")
    distinct = (F.broadcast(names).join(counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("d")), "column_name", "left")
                .select("column_name", F.lit("distinct"), F.lit(None).cast("string"), F.coalesce("d", F.lit(0)).cast("double")))
    medians = (names.where("is_number").join(
        medians_of_counts(counts.where(F.col("column_name").isin(numbers)), ["column_name"]), "column_name", "left")
        .select("column_name", F.lit("median"), F.lit(None).cast("string"), "median"))
    values = counts.where(F.col("column_name").isin(texts)).select("column_name", F.lit("count"), "value", F.col("n").cast("double"))
    return plain.union(distinct).union(medians).union(values)


def profile_dataset(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of every table, with its name in front."""
    return reduce(DataFrame.unionByName, [
        profile_columns(df).select(F.lit(name).alias("table_name"), "column_name", "statistic", "category", "value")
        for name, df in tables.items()])
