"""Prepare a corpus for training in stages; each works on the documents that the one before it kept.

A stage is a function of (spark, docs, data_dir) that returns the documents it
keeps, with the columns of ``docs``. Between stages the documents are written
to the shared checkpoint folder and read again, so a lost executor costs no
finished stage. The last stage returns the token ids of the finished mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.decontaminate import find_leaks
from carecohort.llm.language import identify_languages, train_languages
from carecohort.llm.mixing import mix_sources, take_mix
from carecohort.llm.near import find_near_duplicates
from carecohort.llm.queries import TOKENIZER, longer_texts_first
from carecohort.llm.tables import stored, whole_row
from carecohort.llm.tokens import read_tokens, write_tokens
from carecohort.session import work_dir
from carecohort.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those that read like none of the corpus's languages."""
    return identify_languages(docs, train_languages(docs, held_out=300), with_rows=True).filter("fits").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, whether or not doc_id tells the rows apart."""
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.join(find_near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")
    # Numbers in the order of doc_id, so that the first document of a group stays here too.
    numbered = stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
                      .select(F.monotonically_increasing_id().alias("doc_id"), *whole_row(docs, True)), "numbered")
    kept = find_near_duplicates(numbered.select("doc_id", "row.text")).filter("kept").select("doc_id")
    return numbered.join(kept, "doc_id", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages of benchmark items out of the documents."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_leaks(docs, benchmark, with_rows=True)
    text = F.coalesce("clean_text", "row.text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("clean_text").isNull(), F.col("row.n_chars")).otherwise(F.length("clean_text").cast("long")))
    return found.withColumn("row", row).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources weigh 3, 1, 2 in turn, some of them twice and some, rather the short ones, not at all."""
    return take_mix(docs, mix_sources(docs, weights=(3, 1, 2), share=1.5, max_copies=2, preference=longer_texts_first()))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as a token dataset and return what it holds: where each document starts, its length and its ids."""
    path = work_dir(spark, "corpus-tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        write_tokens(docs, path, file.read())
    return read_tokens(spark, path)


STAGES = [
    ("identify languages", keep_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("remove benchmark passages", drop_benchmark_leaks),
    ("mix sources", mix_to_weights),
    ("write token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
