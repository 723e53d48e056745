"""Corpus jobs over a folder of tables: each applies one operator to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.decontaminate import find_leaks
from carecohort.llm.divergence import source_divergence
from carecohort.llm.exact import exact_duplicates
from carecohort.llm.language import identify_languages, train_languages
from carecohort.llm.lattice import score_texts
from carecohort.llm.lines import remove_repeated_lines
from carecohort.llm.mixing import mix_sources
from carecohort.llm.near import find_near_duplicates
from carecohort.llm.quality import score_quality, train_quality
from carecohort.llm.sharding import rendezvous_shard, shard_documents
from carecohort.llm.tokens import read_tokens, write_tokens
from carecohort.session import work_dir
from carecohort.sources.tables import table_path

SHARDS = 24

# A byte-level vocabulary, in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"

# Its pieces alone, in order of frequency.
PIECES = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def longer_texts_first() -> Column:
    """Odds of a place in a sample: a text of 1,000 characters counts once, one of 30 half as much, one of 30,000 1.5 times."""
    return F.greatest(F.log10(F.coalesce(F.length("text"), F.lit(0)) + 1) / 3, F.lit(0.1))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix of one and a half times the corpus, with sources weighted 3, 1, 2 in turn and long texts preferred."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2, preference=longer_texts_first())


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in 24 equal shards, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return (shard_documents(docs, [1.0] * SHARDS)
            .withColumn("grown_shard", rendezvous_shard(["doc_id"], [1.0] * (SHARDS + 1)))
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; of each the latest document stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def _remainder(divisor: int) -> Column:
    """A fixed number below ``divisor`` for each document, which decides whether models may learn from it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return (score_quality(docs, train_quality(docs, labels))
            .select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the corpus's own language marks."""
    docs = _table(spark, data_dir, "documents")
    return (identify_languages(docs, train_languages(docs.filter(_remainder(4) != 2)))
            .select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written to a token dataset in the checkpoint folder and read back from it."""
    path = work_dir(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        write_tokens(_table(spark, data_dir, "documents"), path, file.read())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return find_near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    leaks = find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), encoding="ascii") as file:
        ranks = file.read()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_remainder(7) != 2).alias("learn"))
    return score_texts(docs, ranks).withColumn("held_out", _remainder(7) == 2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier document has, and where these were."""
    return remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines", "sources")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return source_divergence(_table(spark, data_dir, "documents"))
