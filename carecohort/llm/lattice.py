"""Score texts by all ways to build them from the pieces of an existing subword vocabulary.

Each piece has a chance. A text's chance is the sum over all its
segmentations of the product of their pieces' chances, ended by an end mark.
As no piece of a byte-level vocabulary reaches across a space between two
words, that sum is the product of the words' own sums, so each distinct word
is worked out once, whether or not the learned texts use it.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carecohort.llm.tables import stored, text_bytes
from carecohort.llm.words import hash_words, mix

# Words whose figures every task holds in memory, the most frequent ones; others are joined.
FREQUENT = 400_000

# Words of a text table that are counted at once in a task.
COUNTED = 2_000_000

# Bytes of words that are segmented at once.
SEGMENTED = 1 << 19

# Rows of a word table that a task takes together, so that few steps serve many words.
TOGETHER = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = mix(np.arange(1, 257, dtype=np.uint64))


def read_pieces(ranks: str) -> list[bytes]:
    """The pieces of a vocabulary file of base64 pieces and ranks, most frequent first."""
    rows = sorted((int(rank), base64.b64decode(piece)) for piece, rank in (line.split() for line in ranks.splitlines() if line))
    return [piece for _, piece in rows]


class PieceLattice:
    """Chances of pieces, and sums over all segmentations of words."""

    def __init__(self, pieces: list[bytes]):
        whole = set(pieces)
        # With all single bytes, every word has a segmentation.
        pieces = [p for p in pieces if p] + [b for b in (bytes([k]) for k in range(256)) if b not in whole]
        self.pieces = pieces
        self.lengths = {len(p) for p in pieces}
        key = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(key)
        self.key = key[self.order]
        self.first = np.searchsorted(self.key >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.diff(self.first).max())
        # The order of a vocabulary by frequency gives the first chances.
        self.set_counts(1 / (np.arange(len(pieces)) + 10.0), 0.01)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = np.zeros(1, dtype=np.uint64)
        for byte in piece:
            value = value * _STEP + _SYMBOL[byte]
        return int(mix(value)[0])

    def set_counts(self, counts: np.ndarray, ends: float) -> None:
        """Make chances from how often each piece and the end mark are used."""
        total = counts.sum() + ends
        self.score = np.log(counts / total)
        self.end_score = float(np.log(max(ends, 1e-9) / total))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of some hashes, -1 where there is no such piece."""
        hashes = mix(hashes)
        out = np.full(len(hashes), -1, dtype=np.int32)
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        rows = np.flatnonzero(at < end)
        for k in range(self.most):
            here = at[rows] + k
            rows, here = rows[here < end[rows]], here[here < end[rows]]
            same = self.key[here] == hashes[rows]
            out[rows[same]] = self.order[here[same]]
        return out

    def _edges(self, text: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces inside words that stand one after the other: their first bytes, lengths and numbers.

        ``rest`` has the bytes from each byte to the end of its word.
        """
        at, value, found = np.arange(len(text)), np.zeros(len(text), dtype=np.uint64), []
        for length in range(1, min(max(self.lengths), int(rest.max())) + 1):
            inside = rest[at] >= length
            at, value = at[inside], value[inside]
            value = value * _STEP + _SYMBOL[text[at + length - 1]]
            if length in self.lengths:
                pieces = self.find(value)
                here = np.flatnonzero(pieces >= 0)
                found.append((at[here], np.full(len(here), length), pieces[here]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def log_chances(self, words: list[bytes], weights: np.ndarray | None = None, used: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's sum over all segmentations, by forward recursion.

        With ``weights``, adds the expected uses of each piece to ``used``.
        The time grows with the bytes, however long a word is.
        """
        out = np.empty(len(words))
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        upto = np.cumsum(sizes[order])
        at = 0
        while at < len(order):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + SEGMENTED, side="right")))
            some = order[at:end]
            size, word = sizes[some], np.repeat(np.arange(end - at), sizes[some])
            first = np.cumsum(size) - size
            place = np.arange(len(word)) - first[word]
            start, length, pieces = self._edges(np.frombuffer(b"".join([words[k] for k in some]), dtype=np.uint8), size[word] - place)
            # A word has a node before each byte and one after the last.
            source = start + word[start]
            target, last, nodes = source + length, first + size + np.arange(end - at), len(word) + end - at
            forward = path_sums(source, target, self.score[pieces], place[start] + length, nodes)
            out[some] = forward[last]
            if used is not None:
                backward = path_sums(target, source, self.score[pieces], size[word[start]] - place[start], nodes)
                share = np.exp(forward[source] + self.score[pieces] + backward[target] - forward[last[word[start]]])
                used += np.bincount(pieces, share * weights[some[word[start]]], minlength=len(used))
            at = end
        return out


def path_sums(source: np.ndarray, target: np.ndarray, score: np.ndarray, step: np.ndarray, nodes: int) -> np.ndarray:
    """Log of the summed chances of all paths to each node, from where no edge leads to.

    Edges lead from ``source`` to ``target`` with the log chance ``score``.
    All that lead to a node have its ``step``, which grows along every path,
    so the nodes of one step are worked out together.
    """
    order = np.lexsort((target, step))
    source, target, score, step = source[order], target[order], score[order], step[order]
    group = np.flatnonzero(np.diff(target, prepend=-1))
    size = np.diff(group, append=len(target))
    sums = np.zeros(nodes)
    wave = np.flatnonzero(np.diff(step[group], prepend=-1))
    if len(group) < 16 * len(wave):  # few long words: plain numbers are faster than short arrays
        sums, source, score = sums.tolist(), source.tolist(), score.tolist()
        for node, at, n in zip(target[group].tolist(), group.tolist(), size.tolist()):
            ways = [sums[k] + x for k, x in zip(source[at:at + n], score[at:at + n])]
            most = max(ways)
            sums[node] = most + math.log(sum([math.exp(x - most) for x in ways]))
        return np.array(sums)
    for a, b in zip(wave, [*wave[1:], len(group)]):
        edges = slice(group[a], group[b - 1] + size[b - 1])
        ways, cuts = sums[source[edges]] + score[edges], group[a:b] - group[a]
        most = np.maximum.reduceat(ways, cuts)
        sums[target[group[a:b]]] = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, size[a:b])), cuts))
    return sums


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches to tables of about ``TOGETHER`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TOGETHER:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def count_words(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """``word`` and how often the texts marked by the boolean column ``learn`` use it; words of other texts come with 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, held = [], [], 0

        def counted() -> pa.RecordBatch:
            every = np.concatenate([h for h, _ in hashes])
            weight = np.repeat([w for _, w in hashes], [len(h) for h, _ in hashes])
            _, first, inverse = np.unique(every, return_index=True, return_inverse=True)
            edge = np.cumsum([0] + [len(h) for h, _ in hashes])
            text = np.searchsorted(edge, first, side="right") - 1
            words = [places[t][0][places[t][1][k]:places[t][2][k]].lower() for t, k in zip(text.tolist(), (first - edge[text]).tolist())]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(np.bincount(inverse, weight).astype(np.int64))], ["word", "n"])

        for batch in batches:
            for value, learned in zip(batch.column("bytes"), batch.column("learn").to_pylist()):
                text = value.as_py()
                words, starts, ends = hash_words(text)
                if len(words):
                    hashes.append((words, 1 if learned else 0))
                    places.append((text, starts.astype(np.int32), ends.astype(np.int32)))
                    held += len(words)
                if held > COUNTED:
                    yield counted()
                    hashes, places, held = [], [], 0
        if held:
            yield counted()

    rows = docs.select(text_bytes().alias("bytes"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, lattice: PieceLattice, ends: int, rounds: int = 2) -> PieceLattice:
    """Re-estimate the pieces' chances from all counted words by expectation and maximisation.

    Each task returns one figure per piece, so what reaches the driver
    depends on the vocabulary alone.
    """
    context = words.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(shared.value.pieces))
            for batch in together(batches):
                shared.value.log_chances([b" " + w for w in batch.column("word").to_pylist()], batch.column("n").to_numpy(), used)
            some = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(used[some])], ["piece", "uses"])

        uses = words.filter("n > 0").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        if not uses:
            break
        counts = np.full(len(lattice.pieces), 0.01)
        for row in uses:
            counts[row["piece"]] += row["uses"]
        lattice.set_counts(counts, max(ends, 1))
    return lattice


def score_texts(docs: DataFrame, ranks: str, learn: str = "learn", frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every whole text under a subword lattice, beside a plain word count model.

    Words are runs of anything but ASCII white space with A-Z lower-cased;
    an end mark follows the last one and counts as a token. ``ranks`` is the
    content of a vocabulary file. The boolean column ``learn`` marks the
    texts from which all counts come.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that the learned texts use), ``train_tokens`` (all
    tokens of these), ``base_score`` (add-one smoothed word counts) and
    ``score``. NULL counts as an empty text, which is the end mark alone. With
    nothing to learn from, only the vocabulary's order gives the chances.
    """
    spark = docs.sparkSession
    counted = stored(count_words(docs, learn), "word-counts")
    ends = docs.filter(F.col(learn)).count()
    total = counted.agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    train_tokens, distinct = (total["n"] or 0) + ends, total["distinct"] + (ends > 0)
    lattice = spark.sparkContext.broadcast(fit_pieces(counted, PieceLattice(read_pieces(ranks)), ends))
    end_score = lattice.value.end_score / math.log(10)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in together(batches):
            words = batch.column("word").to_pylist()
            keys = [hash_words(word)[0][0] for word in words] if len(words) < 100 else hash_words(b" ".join(words))[0]
            chance = lattice.value.log_chances([b" " + w for w in words]) / math.log(10)
            table = pa.table({"key": np.array(keys, dtype=np.uint64).view(np.int64), "n": batch.column("n"), "chance": chance})
            yield from table.to_batches(max_chunksize=50_000)

    words = stored(counted.mapInArrow(weigh, "key long, n long, chance double"), "word-chances")
    # The largest count such that at most `frequent` words are used more often.
    upto = W.orderBy(F.desc("n"))
    bound = (words.groupBy("n").agg(F.count("*").alias("words")).withColumn("upto", F.sum("words").over(upto))
             .filter(F.col("upto") > frequent).agg(F.max("n")).first()[0])
    top = words.filter(F.col("n") > (-1 if bound is None else bound)).toArrow()
    order = np.argsort(top.column("key").to_numpy().view(np.uint64))
    known = spark.sparkContext.broadcast((
        top.column("key").to_numpy().view(np.uint64)[order], np.log10(top.column("n").to_numpy()[order] + 1.0),
        top.column("n").to_numpy()[order] > 0, top.column("chance").to_numpy()[order]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, in_training, chances = known.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                found = [np.unique(hash_words(value.as_buffer())[0], return_counts=True) for value in piece.column("bytes")]
                size = np.array([len(k) for k, _ in found])
                every, times = np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])
                text = np.repeat(np.arange(len(found)), size)
                place = np.minimum(np.searchsorted(keys, every), max(0, len(keys) - 1))
                here = keys[place] == every if len(keys) else np.zeros(len(every), dtype=bool)

                def per_text(values: np.ndarray, text=text, here=here, found=found) -> np.ndarray:
                    return np.bincount(text[here], values, minlength=len(found)).astype(float)  # whole numbers if there are no words

                rest = np.flatnonzero(~here)
                edges = np.concatenate(([0], np.cumsum(np.bincount(text[rest], minlength=len(found))))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(found))), piece.column("doc_id"), pa.array(np.bincount(text, times, minlength=len(found)).astype(np.int64)),
                     pa.array(per_text((times[here] * in_training[place[here]]).astype(float)).astype(np.int64)),
                     pa.array(per_text(times[here] * counts[place[here]])), pa.array(per_text(times[here] * chances[place[here]])),
                     pa.ListArray.from_arrays(edges, pa.array(every[rest].view(np.int64))), pa.ListArray.from_arrays(edges, pa.array(times[rest].astype(np.int32)))],
                    ["row", "doc_id", "words", "known", "counts", "chances", "rare", "times"])
                row += len(found)

    texts = docs.select("doc_id", text_bytes().alias("bytes"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    scanned = stored(texts.mapInArrow(add_up, f"row long, doc_id {doc_id}, words long, known long, counts double, chances double, "
                                              "rare array<long>, times array<int>"), "text-scores")
    rare = (scanned.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word"))
            .select("row", F.col("word.rare").alias("key"), F.col("word.times").alias("times"))
            .join(words.filter(F.lit(False) if bound is None else F.col("n") <= bound), "key").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counts"), F.sum(F.col("times") * F.col("chance")).alias("rare_chances")))

    def both(common: str, others: str) -> Column:
        return F.col(common) + F.coalesce(F.col(others), F.lit(0))

    per_token = float(np.log10(train_tokens + distinct + 1))
    return (scanned.drop("rare", "times").join(rare, "row", "left")
            .select("doc_id", (F.col("words") + 1).alias("n_tokens"), (both("known", "rare_known") + int(ends > 0)).cast("long").alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (both("counts", "rare_counts") + float(np.log10(ends + 1)) - (F.col("words") + 1) * per_token).alias("base_score"),
                    (both("chances", "rare_chances") + end_score).alias("score")))
