"""Fit a delivery to a database schema: refuse rows it can't hold, blank values it can't hold, keep the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.text import is_json
from carecohort.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from carecohort.session import cut_lineage
from carecohort.sources.tables import PRIMARY_KEYS, contract_columns

# References of each table: column, parent table, and whether a row without the parent is refused (else the value is blanked).
REFERENCES = {
    "plans": [("insurance_id", "insurers", True)],
    "enrollments": [("plan_id", "plans", True)],
    "members": [("facility_id", "facilities", False), ("insurance_id", "insurers", False), ("enrollment_id", "enrollments", False)],
    "member_conditions": [("member_id", "members", True), ("condition_id", "conditions", True)],
    "claims": [("member_id", "members", True), ("insurance_id", "insurers", True)],
}
# Tables in an order in which every parent comes before its children.
LOAD_ORDER = ["insurers", "plans", "facilities", "conditions", "enrollments", "members", "member_conditions", "claims"]


def _not(condition: Column) -> Column:
    """True where the condition is false or NULL."""
    return ~F.coalesce(condition, F.lit(False))


_BAD_STATE = ("state is not two letters", lambda: _not(F.col("state").rlike(r"\A[A-Za-z]{2}\z")))
REFUSED: dict[str, list[tuple[str, Callable[[], Column]]]] = {
    "facilities": [_BAD_STATE, ("name is over 255 characters", lambda: F.length("name") > 255)],
    "enrollments": [_BAD_STATE, ("ends before it starts", lambda: F.col("end_date") < F.col("start_date")),
                    ("premium is negative", lambda: F.col("premium") < 0)],
    "members": [_BAD_STATE],
    "claims": [("amount is negative", lambda: F.col("amount") < 0)],
}
_BAD_CONTACT = ("contact_info", lambda: ~is_json("contact_info"))
BLANKED: dict[str, list[tuple[str, Callable[[], Column]]]] = {
    "insurers": [_BAD_CONTACT],
    "facilities": [_BAD_CONTACT],
    "members": [("heart_rate", lambda: ~F.col("heart_rate").between(20, 300)),
                ("blood_oxygen", lambda: ~F.col("blood_oxygen").between(0, 100)),
                ("blood_pressure", lambda: ~F.col("blood_pressure").rlike(r"\A[0-9]{2,3}/[0-9]{2,3}\z"))],
}


def distinct_with_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows with ``copies``, the number of times each was delivered.

    Only rows whose hash repeats are grouped and compared; all others stay where they are read.
    """
    columns = rows.columns
    row_hash = F.xxhash64(*columns)
    copies = F.count(F.lit(1)).alias("copies")
    repeated = cut_lineage(rows.groupBy(row_hash.alias("row_hash")).agg(copies).where("copies > 1").select("row_hash"))
    if repeated.count() > BROADCAST_MAX_ROWS:
        return cut_lineage(rows.groupBy(*columns).agg(copies))
    repeated = F.broadcast(repeated)
    several = cut_lineage(rows.join(repeated, row_hash == repeated["row_hash"], "left_semi").groupBy(*columns).agg(copies))
    once = rows.join(repeated, row_hash == repeated["row_hash"], "left_anti")
    return once.withColumn("copies", F.lit(1).cast("long")).unionByName(several)


def keys_without_parent(keys: DataFrame, parents: DataFrame) -> DataFrame:
    """The distinct values of the only column of ``keys`` that the only column of ``parents`` doesn't hold; NULL is none."""
    column = keys.columns[0]
    both = keys.withColumn("found", F.lit(False)).union(parents.withColumn("found", F.lit(True)))
    return both.where(F.col(column).isNotNull()).groupBy(column).agg(F.bool_or("found").alias("found")).where("NOT found").select(column)


def check_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table with ``copies``, ``reasons`` (empty if the row can be loaded) and ``blanked``.

    ``parents`` holds the loadable rows of the tables checked before. Values
    that the schema can't hold are NULL in the result, and ``blanked`` counts them.
    """
    columns = contract_columns(name)
    delivered = rows.select(*columns)
    rows = distinct_with_copies(delivered)
    none = F.array().cast("array<string>")
    reasons = [F.when(test(), F.array(F.lit(reason))).otherwise(none) for reason, test in REFUSED.get(name, [])]
    blanks = {column: F.col(column).isNotNull() & test() for column, test in BLANKED.get(name, [])}
    for column, parent, needed in REFERENCES.get(name, []):
        # Only the keys without a parent are joined: no row of a frequent or NULL key has to move.
        missing = cut_lineage(keys_without_parent(delivered.select(column), parents[parent].select(PRIMARY_KEYS[parent])))
        missing = bounded_broadcast(missing, at_most=missing.count())
        rows = rows.join(missing.withColumn(f"_no_{column}", F.lit(True)), column, "left")
        orphan = F.coalesce(F.col(f"_no_{column}"), F.lit(False))
        if needed:
            reasons.append(F.when(orphan | F.col(column).isNull(), F.array(F.lit(f"{column} has no row in {parent}"))).otherwise(none))
        else:
            blanks[column] = orphan
    blanked = sum((b.cast("int") for b in blanks.values()), F.lit(0))
    return rows.select(*[F.when(~blanks[c], F.col(c)).alias(c) if c in blanks else F.col(c) for c in columns], "copies",
                       F.concat(none, *reasons).alias("reasons"), blanked.alias("blanked"))


def load_report(name: str, delivered: DataFrame, changed: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row of counts for a table: delivered, repeated and refused rows, blanked values, and rows to load.

    ``changed`` holds the checked rows that were repeated, refused or blanked.
    """
    stays = F.size("reasons") == 0
    none = F.lit(0)
    return (delivered.agg(F.count(F.lit(1)).alias("rows_in"))
            .join(changed.agg(
                F.coalesce(F.sum(F.col("copies") - 1), none).cast("long").alias("repeated"), F.count_if(~stays).alias("refused"),
                F.coalesce(F.sum(F.when(stays, F.col("blanked"))), none).cast("long").alias("blanked")))
            .join(loaded.agg(F.count(F.lit(1)).alias("loaded"))).select(F.lit(name).alias("table_name"), "*"))
