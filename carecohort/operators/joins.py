"""Join helpers: broadcast only what is checked to be small.

A broadcast hint ships a whole table to every executor, so it is given only
after counting the table's rows against a bound. Above the bound the join is
left to the planner, which shuffles both sides and, with adaptive execution,
can still switch to a broadcast once it has measured the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog-sized tables: insurers, plans, conditions, rules, weights and the
# small tables derived from them stay far below this.
BROADCAST_MAX_ROWS = 1_000_000

# Tables at most this long are computed once and kept as literal rows in the
# plan, so later joins reuse them instead of recomputing their lineage.
LOCAL_MAX_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, at_most: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    ``at_most`` is a bound on the row count that follows from how ``df`` is
    built, such as one row per age group or per rule of a catalog. When it
    is given it replaces the count, so checking the size does not compute a
    table derived from the large inputs a second time.
    """
    if at_most is not None:
        return F.broadcast(df) if at_most <= max_rows else df
    rows = df.limit(LOCAL_MAX_ROWS + 1).collect()
    if len(rows) <= LOCAL_MAX_ROWS:
        # Small catalog-derived tables become literal rows: computed once, shipped with the plan.
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
