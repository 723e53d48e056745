"""Claims arriving as a stream: validation with quarantine, and running daily totals.

Both jobs read Parquet files as they land in a folder and process each
micro-batch with ``foreachBatch``. Exactly-once results come from two rules:

* every attempt at batch ``b`` writes to a folder of its own below the one of
  ``b`` and is then noted in a small log. Readers take the last attempt that
  the log has for each batch, so a batch replayed after a failure counts once
  and no file is ever deleted; and
* the rows already seen are a table of row hashes written by earlier
  batches, partitioned by claim month, not state held in executor memory.
  Judging a batch reads only the months it touches, and the table grows
  on shared storage instead of in the state store.

Late rows (claims dated long before the others) are judged and counted
like any other: there is no watermark and nothing is dropped for lateness.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.model import REF_DATE
from carecohort.session import work_dir
from carecohort.sources.tables import contract_columns, contract_schema, read_table

CLAIM_COLUMNS = contract_columns("claims")
STALE_BEFORE = "2023-01-01"
AMOUNT_MAX = 1_000_000

# Rejection reasons, in the order they are tried.
REASONS = ["duplicate", "unknown_member", "bad_amount", "future_date", "stale_date"]


def row_hash(cols: list[str]) -> F.Column:
    """128 bits of the row's values, NULLs included, so equal rows share one hash."""
    values = [*cols, *[F.col(c).isNull() for c in cols]]
    return F.concat_ws("-", F.hex(F.xxhash64(F.lit(1), *values)), F.hex(F.xxhash64(F.lit(2), *values)))


def _month(col: F.Column) -> F.Column:
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit("none"))


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one batch of a table beside any earlier attempt at the same batch, and note that it is finished."""
    attempt = time.time_ns()
    rows.write.partitionBy(*partitions).parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    note = rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt long")
    note.coalesce(1).write.mode("append").parquet(f"{path}/_finished")


def finished_batches(spark: SparkSession, path: str) -> DataFrame:
    """(batch_id, attempt): the last finished attempt at each batch, one short row for each."""
    schema = "batch_id long, attempt long"
    try:
        notes = spark.read.schema(schema).parquet(f"{path}/_finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        notes = spark.createDataFrame([], schema)
    return notes.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last finished attempt at each batch of a table; ``schema`` includes ``batch_id``."""
    rows = spark.read.schema(f"{schema}, attempt long").parquet(path)
    return rows.join(finished_batches(spark, path), ["batch_id", "attempt"], "left_semi").select(*[c for c in rows.columns if c != "attempt"])


def _last_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What the last finished batch wrote, or the last one before ``before``; only its files are read."""
    done = finished_batches(spark, path)
    last = (done if before is None else done.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={last['batch_id']}/attempt={last['attempt']}")


SEEN_SCHEMA = "h string, month string, batch_id long"


def new_copies(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Each distinct row of the batch with its copies and whether an earlier batch delivered it.

    Returns the claim columns plus ``h``, ``month``, ``_copies`` and ``_seen``.
    """
    spark = batch.sparkSession
    rows = batch.groupBy(*CLAIM_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("h", row_hash(CLAIM_COLUMNS)).withColumn("month", _month(F.col("claim_date")))
    if finished_batches(spark, seen_path).where(F.col("batch_id") < batch_id).isEmpty():
        return rows.withColumn("_seen", F.lit(False))
    # A batch spans few months, and the history is stored by month.
    months = [r["month"] for r in batch.select(_month(F.col("claim_date")).alias("month")).distinct().collect()]
    seen = (read_batches(spark, seen_path, SEEN_SCHEMA).where(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
            .select("h", "month").distinct().withColumn("_seen", F.lit(True)))
    return rows.join(seen, ["month", "h"], "left").withColumn("_seen", F.coalesce("_seen", F.lit(False)))


def _write_seen(rows: DataFrame, seen_path: str, batch_id: int) -> None:
    # Few files for each month, and several where a month is large.
    write_batch(rows.where(~F.col("_seen")).select("h", "month").hint("rebalance", "month"), seen_path, batch_id, "month")


def judge_claims(rows: DataFrame, members: DataFrame, ref=REF_DATE) -> DataFrame:
    """Expand distinct rows back to delivered rows and give each the first failing reason.

    The first copy of a row not seen before is judged on its values; every
    other copy is a duplicate. Member ids are checked by joining the batch's
    distinct ids with the member keys.
    """
    ids = rows.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    known = ids.join(members.select("member_id").where(F.col("member_id").isNotNull()).distinct(), "member_id",
                     "left_semi").withColumn("_known", F.lit(True))
    judged = rows.join(known, "member_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    amount, day = F.col("amount"), F.col("claim_date")
    value_reason = (F.when(~F.col("_known"), F.lit("unknown_member"))
                    .when(amount.isNull() | (amount <= 0) | (amount > AMOUNT_MAX), F.lit("bad_amount"))
                    .when(day > F.lit(ref.isoformat()).cast("date"), F.lit("future_date"))
                    .when(day < F.lit(STALE_BEFORE).cast("date"), F.lit("stale_date")))
    copies = judged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    reason = F.when(F.col("_seen") | (F.col("_copy") > 1), F.lit("duplicate")).otherwise(value_reason)
    return copies.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def stream_claims(spark: SparkSession, source_dir: str, glob: str | None = None, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """A streaming DataFrame of claim files landing in ``source_dir``, which may be a pattern.

    Given as a pattern, a single file and a folder of files read the same.
    A batch takes all files that have landed, up to ``bytes_per_batch``: each batch
    compares its rows with those of earlier ones, so many small batches would cost
    far more than their rows.
    """
    reader = spark.readStream.schema(contract_schema("claims")).option("maxBytesPerTrigger", bytes_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def validate_claim_stream(stream: DataFrame, members: DataFrame, out_dir: str, ref=REF_DATE) -> None:
    """Run the validation stream to completion over the files available now.

    Writes ``clean`` (accepted rows), ``quarantine`` (rejected rows with
    their reason), ``verdicts`` (claim_id, accepted, reason per delivered
    row) and ``seen`` under ``out_dir``; the checkpoint lives there too, so
    a restart resumes at the first unfinished batch.
    """
    seen_path = f"{out_dir}/seen"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Four tables are written from the verdicts.
        judged = judge_claims(new_copies(batch, seen_path, batch_id), members, ref).persist()
        write_batch(judged.where("accepted").select(*CLAIM_COLUMNS), f"{out_dir}/clean", batch_id)
        write_batch(judged.where("NOT accepted").select(*CLAIM_COLUMNS, "reason"), f"{out_dir}/quarantine", batch_id)
        write_batch(judged.select("claim_id", "accepted", "reason"), f"{out_dir}/verdicts", batch_id)
        _write_seen(judged.where("_copy = 1"), seen_path, batch_id)
        judged.unpersist()

    query = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


TOTALS_SCHEMA = "claim_date date, insurance_id long, claim_count long, claim_total decimal(22,2)"


def claim_totals_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep (claim_date, insurance_id) counts and totals of distinct rows up to date, batch by batch.

    Totals after batch ``b`` are written to ``totals/batch_id=b`` from the
    totals of the last earlier batch plus the batch's new distinct rows, so a
    replayed batch gives the same totals and nothing is counted twice.
    """
    seen_path = f"{out_dir}/seen"
    totals_path = f"{out_dir}/totals"
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = new_copies(batch, seen_path, batch_id).persist()
        fresh = rows.where(~F.col("_seen")).groupBy("claim_date", "insurance_id").agg(
            F.count(F.lit(1)).alias("claim_count"), F.sum("amount").cast("decimal(22,2)").alias("claim_total"))
        before = _last_batch(spark, totals_path, TOTALS_SCHEMA, batch_id)
        merged = before.unionByName(fresh).groupBy("claim_date", "insurance_id").agg(
            F.sum("claim_count").cast("long").alias("claim_count"),
            F.sum("claim_total").cast("decimal(22,2)").alias("claim_total"))
        write_batch(merged, totals_path, batch_id)
        _write_seen(rows, seen_path, batch_id)
        rows.unpersist()

    query = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals table as of the last finished batch."""
    return _last_batch(spark, f"{out_dir}/totals", TOTALS_SCHEMA)


def stream_validate_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the claims table read as a stream; one verdict per delivered row.

    Called again with the same ``out_dir``, it goes on where it stopped.
    """
    members = read_table(spark, data_dir, "members")
    out = out_dir or work_dir(spark, "claims-stream")
    validate_claim_stream(stream_claims(spark, f"{data_dir}/[c]laims.parquet"), members, out)
    return read_batches(spark, f"{out}/verdicts", "claim_id long, accepted boolean, reason string, batch_id long") \
        .drop("batch_id")


def stream_claim_totals_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running claim counts and totals per claim day and insurer over the claims stream.

    Called again with the same ``out_dir``, it goes on where it stopped.
    """
    out = out_dir or work_dir(spark, "claim-totals-stream")
    claim_totals_stream(stream_claims(spark, f"{data_dir}/[c]laims.parquet"), out)
    return latest_totals(spark, out)


STREAM_VALIDATE_CLAIMS_SQL = """
WITH numbered AS (
  SELECT c.*, row_number() OVER (PARTITION BY claim_id, member_id, amount, claim_date, insurance_id) AS copy
  FROM claims c)
SELECT claim_id, reason IS NULL AS accepted, reason FROM (SELECT claim_id,
  CASE WHEN copy > 1 THEN 'duplicate'
       WHEN member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) THEN 'unknown_member'
       WHEN amount IS NULL OR amount <= 0 OR amount > 1000000 THEN 'bad_amount'
       WHEN claim_date > DATE '2024-01-01' THEN 'future_date'
       WHEN claim_date < DATE '2023-01-01' THEN 'stale_date' END AS reason
FROM numbered)
"""

STREAM_CLAIM_TOTALS_BY_DAY_SQL = """
SELECT claim_date, insurance_id, count(*) AS claim_count, CAST(sum(amount) AS DECIMAL(22,2)) AS claim_total
FROM (SELECT DISTINCT * FROM claims) GROUP BY claim_date, insurance_id
"""
