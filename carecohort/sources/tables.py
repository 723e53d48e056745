"""Table contracts and loading.

Each table of the insurance dataset has one contract: its columns in order
with their Spark types. Readers, writers and checks all use these lists.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_L, _S, _D, _I, _F = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.DoubleType()
MONEY = T.DecimalType(12, 2)

TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "insurers": [("insurance_id", _L), ("insurance_name", _S), ("contact_info", _S)],
    "plans": [("plan_id", _L), ("plan_name", _S), ("insurance_id", _L), ("base_rate", MONEY), ("deductable", MONEY)],
    "conditions": [("condition_id", _L), ("condition_name", _S), ("diagnosis_code", _S), ("category", _S)],
    "state_weights": [("state_code", _S), ("state_name", _S), ("population", _L), ("proportion", _F)],
    "condition_weights": [("condition_name", _S), ("age_band", _S), ("weight", _F)],
    "risk_multipliers": [("factor", _S), ("condition_name", _S), ("multiplier", _F)],
    "comorbidity_rules": [("rule_order", _I), ("triggers", T.ArrayType(_S)), ("target", _S), ("probability", _F),
                          ("target_rate", _F), ("min_age", _I), ("delay_min_days", _I), ("delay_max_days", _I)],
    "facilities": [("facility_id", _L), ("npi", _S), ("name", _S), ("state", _S), ("contact_info", _S)],
    "members": [("member_id", _L), ("dob", _D), ("sex", _S), ("state", _S), ("height_cm", _F), ("weight_kg", _F),
                ("heart_rate", _I), ("blood_pressure", _S), ("blood_oxygen", _I), ("smoker", _I), ("drinker", _I),
                ("exercise_minutes_per_week", _I), ("sleep_hours_per_night", _F), ("housing_insecurity", _I),
                ("employment_status", _I), ("facility_id", _L), ("insurance_id", _L), ("enrollment_id", _L)],
    "enrollments": [("enrollment_id", _L), ("coverage_tier", _S), ("start_date", _D), ("end_date", _D),
                    ("state", _S), ("plan_id", _L), ("premium", MONEY)],
    "member_conditions": [("member_id", _L), ("condition_id", _L), ("diagnostic_date", _D)],
    "claims": [("claim_id", _L), ("member_id", _L), ("amount", MONEY), ("claim_date", _D), ("insurance_id", _L)],
}

# The eight tables of a delivered dataset, parents before children.
DATASET_TABLES = ["insurers", "plans", "facilities", "conditions", "enrollments", "members",
                  "member_conditions", "claims"]

# Primary keys of the keyed tables.
PRIMARY_KEYS = {
    "insurers": "insurance_id",
    "plans": "plan_id",
    "facilities": "facility_id",
    "conditions": "condition_id",
    "members": "member_id",
    "enrollments": "enrollment_id",
    "claims": "claim_id",
}

# Catalogs and settings hold a fixed number of rows whatever the population
# size, so they are safe to broadcast.
FIXED_SIZE_TABLES = {"insurers", "plans", "conditions", "state_weights", "condition_weights",
                     "risk_multipliers", "comorbidity_rules"}


def contract_columns(name: str) -> list[str]:
    return [c for c, _ in TABLE_COLUMNS[name]]


def contract_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in TABLE_COLUMNS[name]])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read one Parquet table; None when it is absent."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException:
        return None


def read_tables(spark: SparkSession, data_dir: str, names=None, skip_damaged: bool = False) -> dict[str, DataFrame]:
    """Read the named tables that exist; absent ones are left out, and damaged ones too with ``skip_damaged``."""
    out = {}
    for name in names or DATASET_TABLES:
        try:
            df = read_table(spark, data_dir, name)
        except (PySparkException, Py4JJavaError):  # the file is there, but its footer can't be read
            if not skip_damaged:
                raise
            df = None
        if df is not None:
            out[name] = df
    return out


def require(tables: dict[str, DataFrame], *names: str) -> bool:
    return all(n in tables for n in names)
