"""Tell a text's language by how well each language's byte statistics compress it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.llm.tables import labelled_sample, stored, text_bytes, whole_row

UNDETERMINED = "und"

# Languages whose tables a task holds at once, some ten megabytes each.
AT_ONCE = 16

# Bytes whose contexts are looked up at once.
PIECE = 1 << 16

# Lengths of the stretches, in bytes, for which bounds of the code length are learned.
STRETCHES = [1 << k for k in range(10)]

# Stretches of each length that are measured in one text, and texts that a bound needs.
PER_TEXT, FEWEST = 8, 20

# Room above the longest code of the held-out texts: among many more texts some are longer still.
MARGIN = 1.3


class ByteContexts:
    """Frozen prediction by partial matching over bytes, for several languages at once.

    The contexts of up to ``order`` bytes seen in training form one tree,
    read from the latest byte backwards and shared by the languages. In each
    context a language predicts a byte it has seen there from its count, and
    otherwise pays an escape and asks the next shorter context; below the
    empty context all bytes are equally likely. As the statistics are frozen,
    the length of every code is worked out once, in bits.

    Only the samples travel to the tasks; each process builds the tables from
    them when it first needs them.

    ``bounds`` has for each language the most bits per byte that its texts
    take, by the lengths in ``STRETCHES``; languages without any are unbounded.
    """

    def __init__(self, samples: dict[str, list[bytes]], order: int = 3, bounds: dict[str, list[float]] | None = None):
        self.languages = sorted(samples)
        self.order = order
        self.samples = samples
        self.bounds = bounds or {}

    def parts(self) -> list[ByteContexts]:
        """The same languages in models small enough for a task; a language's codes don't depend on the others."""
        groups = [self.languages[k:k + AT_ONCE] for k in range(0, len(self.languages), AT_ONCE)]
        return [ByteContexts({lang: self.samples[lang] for lang in group}, self.order, self.bounds) for group in groups]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context that a further earlier byte leads to, whether there is none, and bits by context, byte and language."""
        order, samples = self.order, self.samples
        # Context 0 is the empty one; child[c, b] is context c with one earlier byte b, or c itself if never seen.
        texts = [np.frombuffer(b"\n" * order + b"\n".join(samples[lang]), dtype=np.uint8) for lang in self.languages]
        child, parents, level_of = [np.full(256, -1, dtype=np.int32)], [-1], [np.zeros(len(t) - order, dtype=np.int32) for t in texts]
        seen = [level_of]
        for depth in range(1, order + 1):
            keys = [level.astype(np.int64) * 256 + text[order - depth:len(text) - depth] for level, text in zip(seen[-1], texts)]
            distinct = np.unique(np.concatenate([np.unique(key) for key in keys]))
            first = len(parents)
            for key in distinct.tolist():
                child[key >> 8][key & 255] = len(parents)
                parents.append(key >> 8)
                child.append(np.full(256, -1, dtype=np.int32))
            seen.append([(first + np.searchsorted(distinct, k)).astype(np.int32) for k in keys])
        table = np.stack(child)
        own = np.arange(len(parents), dtype=np.int32)[:, None]
        stop = table < 0
        np.copyto(table, own, where=stop)
        bits = np.empty((len(parents), 256, len(self.languages)), dtype=np.float32)
        parent = np.array(parents)
        depth_starts = np.searchsorted([self._depth(parents, c) for c in range(len(parents))], np.arange(order + 2))
        for k, text in enumerate(texts):
            counts = np.zeros((len(parents), 256), dtype=np.float32)
            for level in seen:
                np.add.at(counts, (level[k], text[order:]), 1)
            for depth in range(order + 1):
                for at in range(depth_starts[depth], depth_starts[depth + 1], 1024):
                    rows = slice(at, min(at + 1024, depth_starts[depth + 1]))
                    shorter = np.exp2(-bits[parent[rows], :, k].astype(np.float64)) if depth else np.full((1, 256), 1 / 256)
                    bits[rows, :, k] = -np.log2(_blend(counts[rows], shorter))
        return table, stop, bits

    @staticmethod
    def _depth(parents: list[int], context: int) -> int:
        depth = 0
        while parents[context] >= 0:
            context, depth = parents[context], depth + 1
        return depth

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        child, stop, bits = self.tables
        total = np.zeros(len(self.languages))
        padded = np.frombuffer(b"\n" * self.order + text, dtype=np.uint8)
        for at in range(self.order, len(padded), PIECE):
            upto = min(at + PIECE, len(padded))
            context = np.zeros(upto - at, dtype=np.int32)
            stopped = np.zeros(upto - at, dtype=bool)
            for depth in range(1, self.order + 1):
                earlier = padded[at - depth:upto - depth]
                stopped |= stop[context, earlier]
                context = np.where(stopped, context, child[context, earlier])
            total += bits[context, padded[at:upto]].sum(axis=0, dtype=np.float64)
        return total

    def fits(self, language: str, size: int, bits: float) -> bool:
        """Whether a text of ``size`` bytes that takes ``bits`` may be in the language."""
        bounds = self.bounds.get(language)
        return bounds is None or bits <= size * bounds[min(size.bit_length(), len(bounds)) - 1]


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of all bytes in some contexts, from their counts and the next shorter contexts' chances.

    The escape weighs as much as the number of distinct bytes seen, and is
    shared among the unseen ones. A context without counts passes everything on.
    """
    seen = counts > 0
    kinds, total = seen.sum(axis=1, keepdims=True), counts.sum(axis=1, keepdims=True)
    unseen = np.where(seen, 0.0, shorter)
    rest = unseen.sum(axis=1, keepdims=True)
    escape = np.where(total > 0, np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0.0), 1.0)
    return np.where(seen, (1 - escape) * counts / np.maximum(total, 1), escape * unseen / np.maximum(rest, 1e-300)).clip(1e-12)


def train_languages(docs: DataFrame, per_language: int = 300, order: int = 3, held_out: int = 0) -> ByteContexts:
    """Learn the languages named in ``docs.lang`` from at most ``per_language`` whole texts of each.

    With ``held_out``, up to so many more texts of each language set the
    bounds beyond which a text is in none of them. Where a language has too
    few texts for both, they are shared out in proportion. All languages are
    learned; beyond some dozens each gets fewer texts, 20,000 in all.
    """
    texts = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language + held_out)
    apart = {lang: len(some) * held_out // (per_language + held_out) for lang, some in texts.items()}
    samples = {lang: some[apart[lang]:] for lang, some in texts.items()}
    bounds = {}
    for part in ByteContexts(samples, order).parts():
        bounds |= code_bounds(part, {lang: texts[lang][:apart[lang]] for lang in part.languages})
    return ByteContexts(samples, order, bounds)


def code_bounds(model: ByteContexts, held_out: dict[str, list[bytes]]) -> dict[str, list[float]]:
    """The most bits per byte that any stretch of a held-out text takes, by language and length of the stretch.

    Short stretches vary more than whole texts, so texts are held against
    stretches that are no longer than they are. Languages with fewer than
    ``FEWEST`` held-out texts get no bounds.
    """
    bounds = {}
    for lang, texts in held_out.items():
        if len(texts) < FEWEST:
            continue
        bounds[lang] = []
        for size in STRETCHES:
            starts = [(text, at) for text in texts if len(text) >= size
                      for at in np.unique(np.linspace(0, len(text) - size, PER_TEXT, dtype=np.int64)).tolist()]
            if len({id(text) for text, _ in starts}) < FEWEST:
                break
            bounds[lang].append(MARGIN * max(float(model.code_lengths(text[at:at + size]).min()) / size for text, at in starts))
    return bounds


def identify_languages(docs: DataFrame, model: ByteContexts, with_rows: bool = False) -> DataFrame:
    """The most likely language of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``,
    ``score``, the chance of that language if all are equally common
    beforehand, and ``fits``, whether the text's code is as short as the
    language's bounds ask. Texts that are NULL, empty or without any letter
    are ``und`` with score 0 and don't fit. If the model knows no language,
    all are ``und``, but those with letters fit, as nothing speaks against
    them. On a tie the first language by name wins. ``with_rows`` adds the whole input row as ``row``.
    """
    # A whole row holds the text already; it isn't sent twice.
    rows = docs.select("doc_id", *([] if with_rows else [text_bytes().alias("bytes")]),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), *whole_row(docs, with_rows),
                       F.lit(UNDETERMINED).alias("lang_pred"), F.col("letters").alias("fits"), F.lit(math.inf).alias("bits"), F.lit(0.0).alias("others"))
    for k, part in enumerate(model.parts()):
        # Each pass holds the tables of one part alone.
        rows = _best_of(stored(rows, "languages") if k else rows, part)
    chance = F.when(F.col("lang_pred") == UNDETERMINED, 0.0).otherwise(1 / (1 + F.col("others")))
    return rows.select("doc_id", "lang_pred", chance.alias("score"), "fits", *(["row"] if with_rows else []))


def _best_of(rows: DataFrame, model: ByteContexts) -> DataFrame:
    """``rows`` with a better language where ``model`` has one.

    ``bits`` is the length of the best code so far, and ``others`` the summed
    chances of all other languages in relation to it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = shared.value
        for batch in batches:
            best = {name: batch.column(name).to_pylist() for name in ("lang_pred", "fits", "bits", "others")}
            texts = batch.column("row").field("text") if "row" in batch.schema.names else batch.column("bytes")
            for k, (text, letters) in enumerate(zip(texts, batch.column("letters").to_pylist())):
                if not letters:
                    continue
                content = text.as_buffer()
                bits = contexts.code_lengths(content)
                first, before = int(bits.argmin()), best["bits"][k]
                least = min(float(bits[first]), before)
                chances = float(np.exp2(np.maximum(least - bits, -1000)).sum()) + (1 + best["others"][k]) * 2.0 ** max(least - before, -1000)
                best["others"][k] = chances - 1
                if bits[first] < before:
                    lang = contexts.languages[first]
                    best["lang_pred"][k], best["bits"][k], best["fits"][k] = lang, least, contexts.fits(lang, content.size, least)
            yield pa.RecordBatch.from_arrays([pa.array(best[name], column.type) if name in best else column
                                              for name, column in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return rows.mapInArrow(predict, rows.schema)
