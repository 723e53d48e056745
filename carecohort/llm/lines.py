"""Remove passages of whole lines that an earlier document already has."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.llm.mixing import word_count
from carecohort.llm.tables import stored

# Shortest passage that is removed, in words.
PASSAGE_WORDS = 30

_BASE = 0x9E3779B97F4A7C13


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks (start in ``a``, start in ``b``, length) of two line sequences, by patience diff.

    Lines that occur once in both are matched, and the longest run of matches
    in the same order in both becomes the anchors. Blocks grow from these over
    equal neighbours; the gaps between blocks are aligned in the same way.
    """
    blocks, open_gaps = [], [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        place: dict[int, int] = {}
        for i in range(a0, a1):
            place[a[i]] = -1 if a[i] in place else i
        count: dict[int, int] = {}
        for j in range(b0, b1):
            count[b[j]] = count.get(b[j], 0) + 1
        matches = [(place[b[j]], j) for j in range(b0, b1) if count[b[j]] == 1 and place.get(b[j], -1) >= 0]
        # Longest increasing run of places in a, by piles as in the card game.
        tops: list[int] = []
        piles: list[int] = []
        before: list[int] = []
        for k, (i, _) in enumerate(matches):
            pile = bisect_left(tops, i)
            before.append(piles[pile - 1] if pile else -1)
            if pile == len(tops):
                tops.append(i)
                piles.append(k)
            else:
                tops[pile], piles[pile] = i, k
        anchors, k = [], piles[-1] if piles else -1
        while k >= 0:
            anchors.append(matches[k])
            k = before[k]
        at_a, at_b = a0, b0
        for i, j in reversed(anchors):
            if j < at_b:  # inside the block before
                continue
            start = 0
            while i - start > at_a and j - start > at_b and a[i - start - 1] == b[j - start - 1]:
                start += 1
            end = 1
            while i + end < a1 and j + end < b1 and a[i + end] == b[j + end]:
                end += 1
            blocks.append((i - start, j - start, start + end))
            open_gaps.append((at_a, i - start, at_b, j - start))
            at_a, at_b = i + end, j + end
        if anchors:
            open_gaps.append((at_a, a1, at_b, b1))
    return sorted(blocks, key=lambda block: block[1])


def longest_runs(a: list[int], b: list[int]) -> list[int]:
    """Length of the longest run of lines that ends at each line of ``b`` and occurs anywhere in ``a``.

    ``a`` becomes a suffix automaton, so the time grows with the number of
    lines alone, however often they repeat.
    """
    size, link, step, last = [0], [-1], [{}], 0
    for line in a:
        new, state = len(size), last
        size.append(size[last] + 1)
        link.append(0)
        step.append({})
        while state >= 0 and line not in step[state]:
            step[state][line] = new
            state = link[state]
        if state >= 0:
            after = step[state][line]
            if size[after] > size[state] + 1:
                # Shorter runs that end here go on in more ways than the longer ones, so they get a state of their own.
                long, after = after, len(size)
                size.append(size[state] + 1)
                link.append(link[long])
                step.append(dict(step[long]))
                while state >= 0 and step[state].get(line) == long:
                    step[state][line] = after
                    state = link[state]
                link[long] = after
            link[new] = after
        last = new
    out, state, length = [], 0, 0
    for line in b:
        while state and line not in step[state]:
            state = link[state]
            length = size[state]
        if line in step[state]:
            state, length = step[state][line], length + 1
        out.append(length)
    return out


def shared_passages(a: list[int], b: list[int], words: list[int], passage_words: int) -> list[int]:
    """Numbers of all lines of ``b`` in a run of at least ``passage_words`` words that ``a`` has too.

    Patience diff finds the passages that are in the same order in both. If
    other lines of ``b`` occur in ``a``, they may be passages that repeat or
    moved, so every common run is looked at. ``words`` are those of ``b``.
    """
    found = {line for _, start, n in patience_blocks(a, b) if sum(words[start:start + n]) >= passage_words for line in range(start, start + n)}
    known = set(a)
    if any(line in known and k not in found for k, line in enumerate(b)):
        upto = [0, *accumulate(words)]
        covered = 0
        for k, length in enumerate(longest_runs(a, b), 1):
            if upto[k] - upto[k - length] >= passage_words:
                found.update(range(max(covered, k - length), k))
                covered = k
    return sorted(found)


def passage_keys(batch: pa.RecordBatch, passage_words: int) -> pa.RecordBatch:
    """``doc_id`` and ``key`` of the shortest runs with ``passage_words`` words that start or end at each line of a document.

    Any longer passage is made up of such runs, so documents that share one
    share the keys of all its lines. Equal runs have equal keys.
    """
    edge = batch.column("hashes").offsets.to_numpy().astype(np.int64)
    lines, words = (batch.column(c).flatten().to_numpy() for c in ("hashes", "words"))
    edge = edge - edge[0]
    doc = np.repeat(np.arange(batch.num_rows), np.diff(edge))
    upto = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    at = np.arange(len(lines))
    start = np.concatenate((at, np.searchsorted(upto, upto[1:] - passage_words, side="right") - 1))
    end = np.concatenate((np.searchsorted(upto, upto[:-1] + passage_words), at + 1))
    doc = np.concatenate((doc, doc))
    inside = (start >= edge[doc]) & (end <= edge[doc + 1])
    start, end, doc = start[inside], end[inside], doc[inside]
    # A polynomial in _BASE over the lines; dividing by the power at its start makes it the same at every place.
    power, inverse = (np.cumprod(np.full(len(lines) + 1, base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(lines.view(np.uint64) * power[:-1], dtype=np.uint64)))
    key = (total[end] - total[start]) * inverse[start]
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc[new])), pa.array(key[new].view(np.int64))], ["doc_id", "key"])


def repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Lines of each document that belong to a passage of an earlier document.

    A passage is a run of lines with at least ``passage_words`` words. The
    earlier document of each shortest passage is the one with the smallest
    doc_id that has it. A document is aligned with every such earlier
    document, so a passage shared by many documents costs one pair each and
    none is left out. Returns ``doc_id``, ``lines`` (numbers from 0, ascending) and
    ``sources`` (the earlier documents), for documents with such lines.
    """
    text = docs.select("doc_id", F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1).alias("lines")).filter("doc_id is not null")
    hashed = stored(text.select("doc_id", F.transform("lines", lambda line: F.xxhash64(F.trim(line))).alias("hashes"),
                                F.transform("lines", lambda line: word_count(line).cast("int")).alias("words"))
                    .groupBy("doc_id").agg(F.first(F.struct("hashes", "words")).alias("of")).select("doc_id", "of.hashes", "of.words"), "lines")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    keys = hashed.mapInArrow(lambda batches: (passage_keys(batch, passage_words) for batch in batches), f"doc_id {doc_id}, key long")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("source"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pairs = keys.join(first, "key").filter("doc_id <> source").select("doc_id", "source").distinct()
    # Both tables grow with the corpus, so neither is broadcast while it happens to be small.
    earlier_lines = hashed.select(F.col("doc_id").alias("source"), F.col("hashes").alias("source_hashes"))
    lines = pairs.join(hashed.hint("merge"), "doc_id").join(earlier_lines.hint("merge"), "source")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, found = [], []
            for k, (hashes, words, earlier) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("hashes", "words", "source_hashes")))):
                out = shared_passages(earlier, hashes, words, passage_words)
                if out:
                    kept.append(k)
                    found.append(out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(kept, pa.int64())), batch.column("source").take(pa.array(kept, pa.int64())),
                 pa.array(found, pa.list_(pa.int32()))], ["doc_id", "source", "lines"])

    return (lines.mapInArrow(align, f"doc_id {doc_id}, source {doc_id}, lines array<int>").groupBy("doc_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"),
                 F.array_sort(F.collect_set("source")).alias("sources")))


def remove_repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Delete from each document the passages that an earlier document has.

    Returns every row of ``docs`` with ``text`` cleaned, ``removed_lines``
    (their numbers from 0) and ``sources`` (the documents that keep them), the
    last two empty where nothing was removed. Lines are compared without
    spaces at their ends. NULL and empty texts stay as they are. Rows with the
    same doc_id but other texts are documents of their own, and those that
    are equal in both are cleaned alike. Rows without a doc_id come after all
    others. Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("removed_lines", "sources")
    document = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("content"))
    found = stored(repeated_lines(docs.select(document.alias("doc_id"), "text"), passage_words), "repeated-lines").select(
        F.col("doc_id").alias("cleaned"), F.col("lines").alias("removed_lines"), F.array_distinct("sources.doc_id").alias("sources"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("removed_lines", k))
    return (docs.join(found.hint("merge"), document == F.col("cleaned"), "left").drop("cleaned")
            .withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .withColumn("sources", F.coalesce("sources", F.array().cast(found.schema["sources"].dataType))))
