"""Group near-duplicate documents: circulant MinHash finds candidates, full shingle sets decide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.llm.tables import stored, text_bytes
from carecohort.llm.words import hash_runs, hash_words, mix

# A shingle is this many consecutive words.
SHINGLE = 5

# Two documents that share three quarters of their shingles agree in all rows of some band
# but for 5 in a million cases.
BANDS, ROWS = 32, 4

# Members of a bucket that are compared with each other in one task.
BLOCK = 2048

# Distinct shingles compared at once.
COLUMNS = 4096

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; fewer words than a shingle are one."""
    words, _, _ = hash_words(text)
    return np.unique(hash_runs(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(items: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a set.

    A first permutation scatters the items. A second one, shifted by one
    place for each coordinate, gives all coordinates: the smallest value
    that any item gets.
    """
    places = (mix(items) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(places), 2048):
        x = (places[None, at:at + 2048] + _SHIFTS) * np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x9E3779B1)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band, equal if all rows of the band are."""
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9FB21C651E98DF25) + row)
    return key.view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (equal for equal shingle sets) and ``bands`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, bands = [], [], []
            for value in batch.column("bytes"):
                items = shingles(value.as_buffer())
                sizes.append(len(items))
                contents.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                bands.append(band_keys(signature(items)) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "bands"])

    rows = docs.select("doc_id", text_bytes().alias("bytes"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {doc_id}, n_shingles long, content binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the full set of its ``shingles``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                sets = [shingles(value.as_buffer()).view(np.int64) for value in piece.column("bytes")]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    rows = docs.select("doc_id", text_bytes().alias("bytes"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collect, f"doc_id {doc_id}, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .filter(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
            .select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes in ``links`` (``a``, ``b``).

    Each round a node takes the smallest label among its neighbours, then its
    label's label, which halves long chains. Labels stay in shared tables.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        after = stored(nearer.join(labels.select(F.col("node").alias("via"), F.col("component").alias("beyond")), "via")
                       .select("node", "old", F.least("via", "beyond").alias("component")), "components")
        labels = after.select("node", "component")
        if after.filter("old <> component").isEmpty():
            return labels


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Connect documents whose sets of word shingles are similar.

    Two documents are linked if their shared shingles are at least
    ``percent`` of all shingles of both. Documents with equal sets are one
    class from the start. In every bucket of equal band keys the members are
    first compared with the bucket's first member only, which settles groups
    of copies in linear time. Only buckets that still hold several components
    then have their remaining members compared with each other, in blocks.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id connected with it) and ``kept``
    (whether it is that document). Texts that are NULL, empty or without
    words have no shingles, link with nothing and are kept. Rows that repeat
    a doc_id belong together. An empty table gives an empty result.
    """
    signed = stored(sign_documents(docs), "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy("content")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    keys = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct("doc_id", "n_shingles")).alias("first")).filter("members > 1")
    members = stored(keys.join(shared, "bucket"), "buckets")
    sets = stored(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")), "shingles")
    # Sets of too different size can't be similar enough.
    stars = (members.filter("doc_id <> first.doc_id")
             .filter(100 * F.least("n_shingles", "first.n_shingles") >= percent * F.greatest("n_shingles", "first.n_shingles"))
             .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = stored(confirm(stars, sets, percent), "links")
    found = components(links)

    placed = (members.join(found, F.col("doc_id") == F.col("node"), "left")
              .select("bucket", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")))
    mixed = placed.filter("members > 2").groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    more = stored(confirm(compare_within(placed.join(mixed, "bucket").drop("low", "high"), sets, percent), sets, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))

    in_class = classes.select("content", F.col("doc_id").alias("first_id")).join(found, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "content")
            .join(in_class.select("content", "first_id", "component"), "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def compare_within(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs of documents that share a bucket but not yet a component.

    ``placed`` has ``bucket``, its number of ``members``, ``doc_id`` and
    ``component``. The members of a large bucket are dealt to blocks, and
    every two blocks meet in a task of their own. A document is paired with
    its most similar partner in each other component, which is enough to
    connect them.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "component"))
    # Half of each hash is enough to choose pairs; the full sets confirm them.
    short = sets.select("doc_id", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("shingles"))
    doc_type = sets.schema["doc_id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component = table.column("doc_id").to_numpy(), np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        own = table.column("own").to_numpy()
        lists = table.column("shingles").chunk(0) if table.num_rows else []
        sizes = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(ids)), sizes)
        _, item, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of one document alone are in no intersection.
        row, item = row[held[item] > 1], item[held[item] > 1]
        item = np.unique(item, return_inverse=True)[1]
        left = np.flatnonzero(own == own.min())
        right = np.flatnonzero(own == own.max())
        shared = np.zeros((len(left), len(right)), dtype=np.float32)
        order = np.argsort(item, kind="stable")
        row, item = row[order], item[order]
        for at in range(0, int(item[-1]) + 1 if len(item) else 0, COLUMNS):
            a, b = np.searchsorted(item, [at, at + COLUMNS])
            held_by = np.zeros((len(ids), COLUMNS), dtype=np.float32)
            held_by[row[a:b], item[a:b] - at] = 1
            shared += held_by[left] @ held_by[right].T
        joint = sizes[left][:, None] + sizes[right][None, :] - shared
        similar = (100 * shared >= (percent - 1) * joint) & (component[left][:, None] != component[right][None, :])
        a, b = np.nonzero(similar)
        best = np.lexsort((-shared[a, b] / joint[a, b], component[right[b]], a))
        a, b = a[best], b[best]
        first = np.ones(len(a), dtype=bool)
        first[1:] = (a[1:] != a[:-1]) | (component[right[b[1:]]] != component[right[b[:-1]]])
        return pa.table({"a": ids[left[a[first]]], "b": ids[right[b[first]]]})

    return (dealt.join(short, "doc_id").groupBy("bucket", "low", "high")
            .applyInArrow(compare, f"a {doc_type}, b {doc_type}").distinct())
