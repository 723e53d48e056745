"""Compare the sources of a corpus by the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored

# What separates terms: every ASCII character but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Bytes of text split at once.
SLICE = 1 << 23

# Counts that a task gathers before it hands them on.
GATHERED = 1 << 20

# Chances are whole numbers of this many parts, so that sums do not depend on their order.
PARTS = 10**9

# Cells (sources x terms) of one shard of the comparison.
CELLS = 1 << 18


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """How far the word use of any two sources of a language differs, and which terms each source prefers.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; NULL counts as
    ''. Terms are runs of letters and characters beyond ASCII, with A-Z
    lower-cased. A language keeps the terms that at least ``min_docs`` of its
    documents have. A source gives each of them the chance
    (count + ``smoothing``) / (all its counts + ``smoothing`` x terms), in
    whole parts of 10^9 and one part more.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair``, the item is another source of the language and the value
    the sum of absolute differences over all terms. In part ``term``, it is
    one of the ``top_terms`` terms that the source uses more than the whole
    language does, and the value the difference. Equal values are ranked by
    item. A language with one source has no pairs; sources without terms have
    pairs only. Repeated rows count as often as they occur, texts of any
    length count whole, and an empty table gives an empty result.
    """
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    counted = docs.select(lang, source, text).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both the sums per source and the test over the whole language.
    sums = (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = W.partitionBy("lang", "term")
    kept = stored(sums.withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
                  .withColumn("first", (F.row_number().over(term.orderBy("source")) == 1) & (F.col("term") != ""))
                  .filter((F.col("term") == "") | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs"), "source-terms")
    groups = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), "source-totals")
    langs = stored(kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"),
                                            F.count_if(F.col("term") == "").alias("sources")), "language-totals")
    sizes = groups.join(langs, "lang").withColumn("absent", _chance(F.lit(0), "total", smoothing))
    rows = (kept.filter("term != ''").join(sizes, ["lang", "source"])
            .withColumn("p", _chance(F.col("n"), "total", smoothing)).withColumn("q", _chance(F.col("lang_n"), "lang_total", smoothing)))
    best = W.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    preferred = (rows.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms))
    return _pairs(rows, sizes).withColumn("rank", F.row_number().over(best)).unionByName(preferred)


def _chance(count: Column, total: str, smoothing: int) -> Column:
    """The smoothed share of a count in ``total``, in exact whole parts."""
    share = F.lit(PARTS).cast("decimal(10,0)") * (count + smoothing).cast("decimal(19,0)")
    whole = F.greatest(F.col(total) + smoothing * F.col("terms"), F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", share, whole) + 1


def _pairs(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Difference of every two sources of a language, summed over shards of its terms."""
    shards = F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / CELLS)
    # Every shard also has one row for each source, with the chance of terms that the source lacks.
    cells = (rows.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), shards).alias("shard"))
             .unionByName(sizes.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"),
                                       F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"))))
    sums = (cells.groupBy("lang", "shard").applyInArrow(_compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return (sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _compare_sources(cells: pa.Table) -> pa.Table:
    absent = cells.filter(pc.is_null(cells["term"])).sort_by("source")
    present = cells.filter(pc.is_valid(cells["term"]))
    terms = present["term"].combine_chunks().dictionary_encode()
    names = absent["source"].combine_chunks()
    chances = np.repeat(absent["p"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    chances[pc.index_in(present["source"], names).to_numpy(), terms.indices.to_numpy()] = present["p"].to_numpy()
    values = [np.abs(chances[k + 1:] - chances[k]).sum(axis=1) for k in range(len(names) - 1)]
    one, other = np.triu_indices(len(names), 1)
    return pa.table({"lang": pa.repeat(cells["lang"][0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                     "value": pa.array(np.concatenate(values) if values else [], pa.int64())})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that have it, for each source of a language; and a row without a term for each source."""
    gathered, rows = [], 0
    for batch in batches:
        for docs in _slices(batch):
            gathered.append(_slice_counts(docs))
            rows += gathered[-1].num_rows
            if rows > GATHERED:
                gathered = [_merged(gathered)]
                rows = gathered[0].num_rows
                if rows > GATHERED // 2:
                    yield from gathered[0].to_batches(max_chunksize=1 << 16)
                    gathered, rows = [], 0
    if gathered:
        yield from _merged(gathered).to_batches(max_chunksize=1 << 16)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE bytes of text, or one document."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def _slice_counts(docs: pa.RecordBatch) -> pa.Table:
    words = pc.split_pattern_regex(pc.ascii_lower(docs.column(2)), SEPARATORS)
    terms = pc.list_flatten(words).dictionary_encode()
    kinds = max(1, len(terms.dictionary))
    # A document and a term, and then a source and a term, are one number each.
    in_doc = pa.table({"key": pc.add(pc.multiply(pc.list_parent_indices(words).cast(pa.int64()), kinds), terms.indices.cast(pa.int64()))})
    in_doc = in_doc.group_by("key").aggregate([([], "count_all")])
    doc, term = np.divmod(in_doc["key"].to_numpy(), kinds)
    sources = pa.table({"lang": docs.column(0), "source": docs.column(1), "doc": np.arange(docs.num_rows)})
    named = sources.group_by(["lang", "source"]).aggregate([("doc", "list")])
    group = np.empty(docs.num_rows, dtype=np.int64)
    members = named["doc_list"].combine_chunks()
    group[pc.list_flatten(members).to_numpy()] = pc.list_parent_indices(members).to_numpy()
    found = (pa.table({"key": group[doc] * kinds + term, "n": in_doc["count_all"]}).group_by("key")
             .aggregate([("n", "sum"), ("n", "count")]))
    group, term = np.divmod(found["key"].to_numpy(), kinds)
    counts = pa.table({"lang": named["lang"].take(pa.array(group)), "source": named["source"].take(pa.array(group)), "term": terms.dictionary.take(pa.array(term)),
                       "n": found["n_sum"].cast(pa.int64()), "docs": found["n_count"].cast(pa.int64())})
    # Splitting leaves empty strings around separators.
    counts = counts.filter(pc.not_equal(counts["term"], ""))
    none = pa.array(np.zeros(named.num_rows, dtype=np.int64))
    return pa.concat_tables([counts, pa.table({"lang": named["lang"], "source": named["source"], "term": pa.repeat("", named.num_rows), "n": none, "docs": none})])


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"]).combine_chunks()
