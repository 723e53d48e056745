"""Reading and writing datasets: typed extracts, CSV exchange files and table reloads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from carecohort.session import compiled_methods
from carecohort.sources.tables import DATASET_TABLES, TABLE_COLUMNS, contract_columns, contract_schema, table_path

# Texts that mean "no value" in delivered extracts.
NULL_TOKENS = ["\\N", "NULL", "nan", "NaN", "None", ""]

# CSV exchange format: header, \N for NULL, ISO dates, quotes only when needed
# with embedded quotes doubled, surrounding spaces kept, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Contract columns in contract order, typed; missing ones and values that don't convert become NULL."""
    have = set(df.columns)
    return df.select(*[(coerce(F.col(c), df.schema[c].dataType, t).cast(t) if c in have else F.lit(None).cast(t)).alias(c)
                       for c, t in TABLE_COLUMNS[name]])


def conform_report(tables: dict[str, DataFrame], spark: SparkSession, names=None) -> DataFrame:
    """(table_name, column_name, position, status, ok_table) comparing delivered with contract columns.

    Built from schemas only; no data is read.
    """
    rows = []
    for name in names or DATASET_TABLES:
        contract = contract_columns(name)
        delivered = tables[name].columns if name in tables else []
        ok_table = all(c in delivered for c in contract)
        for i, c in enumerate(contract, start=1):
            rows.append((name, c, i, "ok" if c in delivered else "missing", ok_table))
        rows += [(name, c, None, "extra", ok_table) for c in delivered if c not in contract]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, status string, ok_table boolean")


def save_table(df: DataFrame, out_dir: str, name: str, by: list[str] | None = None) -> DataFrame:
    """Write a table into a folder and return it as read from there; a table already there stops the job.

    Rows with different values of the columns ``by`` go to folders of their own.
    """
    with compiled_methods(df.sparkSession):
        df.write.partitionBy(*by or []).parquet(table_path(out_dir, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_path(out_dir, name))


def write_conformed(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table with its contract columns in contract order (extras dropped); existing tables stop the job."""
    for name, df in tables.items():
        if name in TABLE_COLUMNS:
            _conform(df, name).write.parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def coerce(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Lenient conversion of a delivered column to its contract type; bad values become NULL."""
    if source == target:
        return col
    if isinstance(source, T.StringType):
        text = F.when(~F.trim(col).isin(NULL_TOKENS), F.trim(col))
        if isinstance(target, (T.IntegerType, T.LongType)):
            # Integer text: '72' and '72.0' convert, '72.5' and 'abc' do not.
            dec = text.try_cast(T.DecimalType(38, 10))
            whole = dec == F.floor(dec)
            return F.when(whole, dec.try_cast(target))
        if isinstance(target, T.DateType):
            return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
        return text.try_cast(target)
    return col.try_cast(target)


def is_null_token(col: Column, source: T.DataType) -> Column:
    if isinstance(source, T.StringType):
        return col.isNull() | F.trim(col).isin(NULL_TOKENS)
    return col.isNull()


def ingest_report(tables: dict[str, DataFrame], spark: SparkSession, names=None) -> DataFrame:
    """Per table and column: rows, presence, contract membership and values lost in conversion.

    One aggregate per table counts all rows and, per contract column, the
    non-NULL values that do not convert to the contract type.
    """
    frames = []
    for name in names or DATASET_TABLES:
        if name not in tables:
            frames.append(spark.createDataFrame([(name, None, False, None, 0, 0)],
                                                "table_name string, column_name string, present boolean, "
                                                "in_contract boolean, rows bigint, lost bigint"))
            continue
        df = tables[name]
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (c, t) in enumerate(TABLE_COLUMNS[name]):
            if c in types:
                lost = ~is_null_token(F.col(c), types[c]) & coerce(F.col(c), types[c], t).isNull()
                aggs.append(F.count_if(lost).alias(f"_l{i}"))
        agg = df.agg(*aggs)
        entries = []
        for i, (c, _) in enumerate(TABLE_COLUMNS[name]):
            present = c in types
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(present).alias("present"),
                                    F.lit(True).alias("in_contract"),
                                    (F.col(f"_l{i}") if present else F.lit(0)).cast("long").alias("lost")))
        for c in df.columns:
            if c not in contract_columns(name):
                entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                        F.lit(False).alias("in_contract"), F.lit(0).cast("long").alias("lost")))
        frames.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("rows"),
                                 F.inline(F.array(*entries)))
                      .select("table_name", "column_name", "present", "in_contract", "rows", "lost"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of a headed CSV folder as text columns named by the header; None if there is no such folder.

    ``malformed_record`` holds the text of a record that has more or fewer
    fields than the header, and is NULL for all others.
    """
    reader = spark.read.options(**dict(CSV_OPTIONS, emptyValue=""))
    try:
        header = reader.csv(path).schema
    except AnalysisException:
        return None
    # Fields are only counted if all of them are read.
    return (reader.option("columnPruning", "false").option("columnNameOfCorruptRecord", "malformed_record")
            .schema(T.StructType([*header.fields, T.StructField("malformed_record", T.StringType())])).csv(path))


def import_csv_dataset(spark: SparkSession, csv_dir: str, out_dir: str, names: list[str] = DATASET_TABLES) -> DataFrame:
    """Write the CSV folders of a delivered dataset as typed tables, and report on each table.

    Columns are found by their headers; absent ones become NULL. Malformed
    records go to ``malformed`` below ``out_dir``, with their text. Counts are
    taken while a table is written. Returns ``table_name``, ``found``,
    ``records``, ``malformed``, ``loaded`` and ``lost``, the values of loaded
    records that don't fit their column's type and become NULL.
    """
    report = []
    for name in names:
        rows = read_csv_records(spark, f"{csv_dir.rstrip('/')}/{name.lower()}")
        if rows is None:
            report.append((name, False, None, None, None, None))
            continue
        text, whole = T.StringType(), F.col("malformed_record").isNull()
        lost = [(~is_null_token(F.col(c), text) & coerce(F.col(c), text, t).isNull()).cast("int") for c, t in TABLE_COLUMNS[name] if c in rows.columns]
        seen = Observation()
        counted = rows.observe(seen, F.count("*").alias("records"), F.count_if(~whole).alias("malformed"),
                               F.sum(F.when(whole, sum(lost, F.lit(0)))).alias("lost"))
        save_table(_conform(counted.where(whole), name), out_dir, name)
        n = seen.get
        if n["malformed"]:
            save_table(rows.where(~whole), f"{out_dir.rstrip('/')}/malformed", name)
        report.append((name, True, n["records"], n["malformed"], n["records"] - n["malformed"], n["lost"] or 0))
    return spark.createDataFrame(report, "table_name string, found boolean, records long, malformed long, loaded long, lost long")


def write_csv(df: DataFrame, path: str, name: str) -> None:
    """Write one table as a headed CSV folder in the exchange format (contract column order)."""
    out = _conform(df, name)
    # Money keeps its two decimal places as text ('12.50', not '12.5').
    cols = [F.col(f.name).cast(T.StringType()).alias(f.name) if isinstance(f.dataType, T.DecimalType)
            else F.col(f.name) for f in out.schema.fields]
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}
    out.select(*cols).write.options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back into contract types.

    A quoted empty field ("") reads as the empty string and \\N as NULL.
    """
    opts = dict(CSV_OPTIONS, emptyValue="")
    return spark.read.options(**opts).schema(contract_schema(name)).csv(path)


def reload_tables(tables: dict[str, DataFrame], target_dir: str, database: str, order: list[str] = DATASET_TABLES) -> DataFrame:
    """Replace the contents of each catalog table of ``database``, parents before children, then report row counts.

    The new contents are written to a folder of their own below
    ``target_dir``; then the table is pointed there. Readers thus see the old
    contents or the new ones, never half of them, and nothing is deleted. A
    failure leaves the earlier tables replaced and names the table it stopped
    at; running the load again gives the same contents.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = []
    for k, name in enumerate(order, start=1):
        if name not in tables:
            continue
        table, path = f"{database}.{name}", f"{target_dir.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        try:
            rows = _conform(tables[name], name)
            rows.write.parquet(path)
            if spark.catalog.tableExists(table):
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                spark.catalog.refreshTable(table)
            else:
                spark.catalog.createTable(table, path, "parquet", rows.schema)
        except Exception as exc:
            raise RuntimeError(f"reload failed at table {name}; earlier tables are replaced") from exc
        report.append(spark.table(table).agg(F.count("*").alias("row_count"))
                      .select(F.lit(k).alias("load_order"), F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, report)
