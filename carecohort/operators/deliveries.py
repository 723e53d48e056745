"""Whole deliveries of a dataset: what changed between two, and one dataset per insurer out of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carecohort.operators.joins import bounded_broadcast
from carecohort.operators.prep import distinct_rows
from carecohort.session import cut_lineage
from carecohort.sources.files import save_table
from carecohort.sources.tables import DATASET_TABLES, PRIMARY_KEYS


def compare_table(name: str, first: DataFrame, second: DataFrame, key: list[str], out_dir: str) -> tuple:
    """Write the rows of a table that differ between two deliveries, and return the table's figures.

    Both deliveries are grouped by ``key`` in one shuffle, which also merges
    exact copies. Each row written has the ``change`` (added, removed or
    changed) and both versions, ``before`` and ``after``. The figures are taken
    from the rows on their way to the writer, so nothing is read twice.
    """
    row = F.struct(*first.columns)
    sides = first.select(row.alias("row"), F.lit(True).alias("is_first")).unionAll(second.select(row.alias("row"), F.lit(False).alias("is_first")))
    before, after = F.col("before"), F.col("after")
    versions = (sides.groupBy(F.struct(*[F.col("row")[c].alias(c) for c in key]).alias("key"))
                .agg(F.max(F.when(F.col("is_first"), F.col("row"))).alias("before"), F.max(F.when(~F.col("is_first"), F.col("row"))).alias("after"))
                .withColumn("change", F.when(before.isNull(), "added").when(after.isNull(), "removed")
                            .when(before.eqNullSafe(after), "same").otherwise("changed")))
    changed = F.col("change") == "changed"
    figures = Observation()
    observed = versions.observe(figures, *[F.count_if(F.col("change") == c).alias(c) for c in ("same", "changed", "removed", "added")],
                                *[F.count_if(changed & ~before[c].eqNullSafe(after[c])).alias(f"column {c}") for c in first.columns])
    save_table(observed.where("change <> 'same'").select("change", "before", "after"), out_dir, name)
    n = figures.get
    matched = n["same"] + n["changed"]
    return (name, matched + n["removed"], matched + n["added"], n["same"], n["changed"], n["removed"], n["added"],
            sorted(c for c in first.columns if n[f"column {c}"]))


def compare_deliveries(first: dict[str, DataFrame], second: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Rows added, removed and changed per table between two deliveries; writes the differing rows of each table.

    Rows match by their table's key, diagnoses by all columns. A table that
    only one delivery has counts as empty in the other.
    """
    rows = []
    for name in DATASET_TABLES:
        if name in first or name in second:
            one, other = first.get(name), second.get(name)
            one, other = one if one is not None else other.limit(0), other if other is not None else one.limit(0)
            rows.append(compare_table(name, one, other, [PRIMARY_KEYS[name]] if name in PRIMARY_KEYS else one.columns, out_dir))
            spark = one.sparkSession
    return spark.createDataFrame(rows, "table_name string, rows_first long, rows_second long, same long, changed long, "
                                       "removed long, added long, changed_columns array<string>")


def _or_own(reference: str) -> Column:
    """A reference, or a number that refers to nothing: rows without one then don't meet in one task when joined."""
    return F.coalesce(F.col(reference), -F.col("member_id"))


def split_by_insurer(insurers: DataFrame, plans: DataFrame, facilities: DataFrame, conditions: DataFrame, enrollments: DataFrame,
                     members: DataFrame, member_conditions: DataFrame, claims: DataFrame, out_dir: str) -> DataFrame:
    """Write every insurer's own eight tables and return their sizes.

    An insurer gets its plans, its members, the enrollments of these in its
    plans, the facilities they use, their known diagnoses, their claims against
    this insurer, and the whole catalog of conditions. References of members
    that would leave the insurer's data become NULL and are counted as
    ``blanked``. Members without a known insurer go to nobody. Every table has
    a folder per insurer, named by the column ``insurer``.
    """
    known = bounded_broadcast(insurers.select(F.col("insurance_id").alias("insurer")).distinct())
    own = F.col("insurance_id") == F.col("insurer")
    own_plans = distinct_rows(plans).join(known, own)
    people = distinct_rows(members).join(known, own)
    wanted = people.where("enrollment_id IS NOT NULL").select("enrollment_id", "insurer").distinct()
    covered = cut_lineage(distinct_rows(enrollments).join(bounded_broadcast(own_plans.select("plan_id", "insurer")), "plan_id")
                          .join(wanted, ["enrollment_id", "insurer"]))
    in_plan = covered.select(F.col("enrollment_id").alias("_enrollment"), F.col("insurer").alias("_insurer")).distinct()
    places = facilities.select(F.col("facility_id").alias("_facility")).distinct()
    lost = [F.col("enrollment_id").isNotNull() & F.col("_enrollment").isNull(), F.col("facility_id").isNotNull() & F.col("_facility").isNull()]
    delivered = cut_lineage(
        people.join(in_plan, (_or_own("enrollment_id") == F.col("_enrollment")) & (F.col("insurer") == F.col("_insurer")), "left")
        .join(places, _or_own("facility_id") == F.col("_facility"), "left")
        .withColumn("blanked", lost[0].cast("long") + lost[1].cast("long"))
        .withColumns({"enrollment_id": F.col("_enrollment"), "facility_id": F.col("_facility")})
        .select(*members.columns, "insurer", "blanked"))
    owner = delivered.select("member_id", "insurer").distinct()
    used = delivered.where("facility_id IS NOT NULL").select("facility_id", "insurer").distinct()
    catalog = distinct_rows(conditions)
    every = F.broadcast(known.agg(F.collect_set("insurer").alias("insurers")))  # one row
    tables = {
        "insurers": distinct_rows(insurers).withColumn("insurer", F.col("insurance_id")),
        "plans": own_plans,
        "facilities": distinct_rows(facilities).join(used, "facility_id"),
        "conditions": catalog.join(every).select(*conditions.columns, F.explode("insurers").alias("insurer")),
        "enrollments": covered,
        "members": delivered,
        "member_conditions": distinct_rows(member_conditions).join(bounded_broadcast(catalog.select("condition_id").distinct()), "condition_id", "left_semi")
        .join(owner, "member_id"),
        "claims": distinct_rows(claims).join(owner, "member_id").where(own),
    }
    columns = {"insurers": insurers, "plans": plans, "facilities": facilities, "conditions": conditions, "enrollments": enrollments,
               "members": members, "member_conditions": member_conditions, "claims": claims}
    sizes = None
    for name, table in tables.items():
        written = save_table(table.select(*columns[name].columns, "insurer"), out_dir, name, ["insurer"])
        size = written.groupBy("insurer").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        sizes = size if sizes is None else sizes.unionByName(size)
    blanked = delivered.groupBy("insurer").agg(F.sum("blanked").alias("blanked")).withColumn("table_name", F.lit("members"))
    cells = known.select("insurer", F.explode(F.array(*[F.lit(name) for name in tables])).alias("table_name"))
    return (cells.join(sizes, ["insurer", "table_name"], "left").join(blanked, ["insurer", "table_name"], "left")
            .select(F.col("insurer").alias("insurance_id"), "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("blanked", F.lit(0)).cast("long").alias("blanked")))
