"""Findings: the rows every check returns.

A structural finding is (check, table_name, subject, severity, n, observed);
a statistical one is (test, subject, status, n, statistic, p_value, observed,
target). Checks build them from one-row aggregates, so a whole suite is a
union of small aggregates that Spark runs as partial and final aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINDING_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("observed", T.DoubleType()),
])

STAT_SCHEMA = T.StructType([
    T.StructField("test", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("target", T.DoubleType()),
])


def error_if_any(n: Column, severity: str = "error") -> Column:
    return F.when(n > 0, F.lit(severity)).otherwise(F.lit("info"))


def finding_row(check: str, table: str | None, subject: str | None, n: Column, severity: Column | None = None,
                observed: Column | None = None) -> Column:
    """A finding as one value; without a severity it is an error if ``n`` is above 0."""
    return F.struct(
        F.lit(check).cast("string").alias("check"), F.lit(table).cast("string").alias("table_name"), F.lit(subject).cast("string").alias("subject"),
        (severity if severity is not None else error_if_any(n)).cast("string").alias("severity"), n.cast("long").alias("n"),
        (observed if observed is not None else F.lit(None)).cast("double").alias("observed"))


def findings(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Several findings from the same one-row aggregate, which is computed once."""
    return agg_row.select(F.inline(F.array(*rows)))


def finding(agg_row: DataFrame, check: str, table: str | None, subject: str | None,
            n: Column, severity: Column | None = None, observed: Column | None = None) -> DataFrame:
    """Project a one-row aggregate into a finding row."""
    return findings(agg_row, [finding_row(check, table, subject, n, severity, observed)])


class RowRules(NamedTuple):
    """Checks of one table that need each row alone: aggregates by name, and findings made of them."""

    table: str
    aggregates: dict[str, Column]
    findings: list[Column]


def row_check(rules: Callable[[str], list[RowRules]]) -> Callable[..., DataFrame]:
    """Turn a function that lists row rules into a check of a dataset.

    The rules stay at hand as ``rules``, so that a suite can collect those of
    all its checks and read each table once.
    """

    @wraps(rules)
    def check(tables: dict[str, DataFrame], check: str = rules.__name__) -> DataFrame:
        return union_all(evaluate(tables, rules(check)), next((df.sparkSession for df in tables.values()), None))

    check.rules = rules
    return check


def evaluate(tables: dict[str, DataFrame], rules: list[RowRules]) -> list[DataFrame]:
    """The findings of all rules, with one aggregate for each table that is there."""
    frames = []
    for table in dict.fromkeys(rule.table for rule in rules if rule.table in tables):
        own = [rule for rule in rules if rule.table == table]
        aggregates = {name: value for rule in own for name, value in rule.aggregates.items()}
        frames.append(findings(tables[table].agg(*[value.alias(name) for name, value in aggregates.items()]), [row for rule in own for row in rule.findings]))
    return frames


def union_all(frames: list[DataFrame], spark: SparkSession | None = None, schema: T.StructType = FINDING_SCHEMA) -> DataFrame:
    """Union findings; an empty list gives an empty frame of the schema."""
    if not frames:
        if spark is None:
            raise ValueError("a session is needed to build an empty result")
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def stat_row(agg_row: DataFrame, test: str, subject: str, status: Column, n: Column,
             statistic: Column | None = None, p_value: Column | None = None,
             observed: Column | None = None, target: Column | float | None = None) -> DataFrame:
    none = F.lit(None)
    tgt = target if isinstance(target, Column) else F.lit(target)
    return agg_row.select(
        F.lit(test).cast("string").alias("test"),
        F.lit(subject).cast("string").alias("subject"),
        status.cast("string").alias("status"),
        n.cast("long").alias("n"),
        (statistic if statistic is not None else none).cast("double").alias("statistic"),
        (p_value if p_value is not None else none).cast("double").alias("p_value"),
        (observed if observed is not None else none).cast("double").alias("observed"),
        tgt.cast("double").alias("target"),
    )
