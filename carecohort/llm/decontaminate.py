"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.llm.tables import result_schema, stored, text_bytes, whole_row
from carecohort.llm.words import ALPHANUMERIC, hash_runs, hash_words, word_spans

# Benchmark text whose windows a task holds at once, at some 8 bytes of memory per byte.
# The documents are read once for each block of a larger benchmark.
BLOCK_BYTES = 32_000_000


class Windows:
    """Hash set of the word windows of some benchmark items, kept in sorted arrays."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.names = [name for name, _ in items]
        self.text = b"\n".join(text for _, text in items)
        hashes, starts, ends = hash_words(self.text, ALPHANUMERIC)
        self.starts, self.ends = starts.astype(np.int32), ends.astype(np.int32)
        begins = np.cumsum([0, *(len(text) + 1 for _, text in items)])
        item = (np.searchsorted(begins, starts, side="right") - 1).astype(np.int32)
        length = np.minimum(np.bincount(item, minlength=1)[item], width)
        self.tables = {int(n): self._table(hashes, item, length, int(n)) for n in np.unique(length)}

    @staticmethod
    def _table(hashes: np.ndarray, item: np.ndarray, length: np.ndarray, n: int) -> tuple:
        """The windows of the items whose windows have ``n`` words: hash, first word and items of each."""
        runs = hash_runs(hashes, n)
        first = np.flatnonzero((length[:len(runs)] == n) & (item[:len(runs)] == item[n - 1:])).astype(np.int32)
        first = first[np.argsort(runs[first], kind="stable")]
        runs, owners = runs[first], item[first]
        new_window = np.append(True, runs[1:] != runs[:-1])
        once = new_window | np.append(True, owners[1:] != owners[:-1])
        bounds = np.append(np.flatnonzero(new_window[once]), once.sum()).astype(np.int32)
        windows = runs[new_window]
        # A flag per hash prefix settles nearly all of a text's windows without a search.
        shift = np.uint64(64 - min(26, max(12, int(np.ceil(np.log2(len(windows) * 64))))))
        flags = np.zeros(1 << (64 - int(shift)), dtype=bool)
        flags[windows >> shift] = True
        return windows, first[new_window], bounds, owners[once], shift, flags

    def search(self, text: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words of the text lie in a window of an item, and the items found."""
        hit, items = np.zeros(len(hashes) + 1, dtype=np.int32), set()
        for n, (windows, first, bounds, owners, shift, flags) in self.tables.items():
            runs = hash_runs(hashes, n)
            places = np.flatnonzero(flags[runs >> shift])
            nearest = np.minimum(np.searchsorted(windows, runs[places]), len(windows) - 1)
            same = windows[nearest] == runs[places]
            found = set()
            for at, window in zip(places[same].tolist(), nearest[same].tolist()):
                if spell(text, starts, ends, at, n) == spell(self.text, self.starts, self.ends, first[window], n):
                    hit[at] += 1
                    hit[at + n] -= 1
                    found.add(window)
            for window in found:
                items.update(self.names[k] for k in owners[bounds[window]:bounds[window + 1]].tolist())
        return np.cumsum(hit[:-1]) > 0, items


def spell(text: bytes, starts: np.ndarray, ends: np.ndarray, at: int, n: int) -> bytes:
    """A window's words as they are compared: lower case, one space between."""
    return b" ".join(bytes(text[s:e]).lower() for s, e in zip(starts[at:at + n].tolist(), ends[at:at + n].tolist()))


def text_blocks(items: Iterable[tuple[str, bytes]], most: int) -> Iterator[tuple[list[tuple[str, bytes]], bool]]:
    """The items in blocks of at most ``most`` bytes (or one item), each with whether it is the last."""
    block, size = [], 0
    for name, text in items:
        if block and size + len(text) > most:
            yield block, False
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block, True


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES,
               with_rows: bool = False) -> DataFrame:
    """Search every document for the benchmark's windows of ``width`` consecutive words.

    Words are runs of ASCII letters and digits and characters beyond ASCII,
    compared in lower case. An item with fewer words is one window. A
    matching hash counts only if the words agree too.

    The windows of ``block_bytes`` of benchmark text are sent to all tasks at
    once. For a larger benchmark the documents are written with what was found
    so far and read again for each further block, so memory stays bounded.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a window), ``items`` (the item ids found, sorted as text)
    and ``clean_text``, the text without each passage of hit words, or NULL
    where nothing was hit. Documents without words are never hit; items that
    are NULL or without words match nothing, and an empty benchmark leaves
    all documents clean. ``with_rows`` adds the whole input row as ``row``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text_bytes().alias("bytes"))
    rows = docs.select("doc_id", text_bytes().alias("bytes"), F.array().cast("array<int>").alias("passages"),
                       F.array().cast("array<string>").alias("items"), *whole_row(docs, with_rows))
    for block, last in text_blocks(((r["item"], bytes(r["bytes"])) for r in items.toLocalIterator()), block_bytes):
        rows = search_block(rows, Windows(block, width), last)
        if not last:
            rows = stored(rows, "searched")
    return rows


def search_block(rows: DataFrame, windows: Windows, last: bool) -> DataFrame:
    """Add what ``windows`` finds to the ``passages`` and ``items`` of each row; the last block gives the result's columns."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, hits, passages, items, clean = [], [], [], [], []
            for value, before, known in zip(*(batch.column(c) for c in ("bytes", "passages", "items"))):
                text = value.as_buffer()
                spans = hash_words(text, ALPHANUMERIC)
                hit, found = shared.value.search(text, *spans)
                edges = before.as_py()
                for first, after in zip(edges[::2], edges[1::2]):
                    hit[first:after] = True
                words.append(len(hit))
                hits.append(int(hit.sum()))
                items.append(sorted(found.union(known.as_py())))
                if last:
                    clean.append(without(bytes(text), hit) if hits[-1] else None)
                else:
                    passages.append(hit_edges(hit))
            found = ({"n_words": pa.array(words, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                      "items": pa.array(items, pa.list_(pa.string())), "clean_text": pa.array(clean, pa.string())} if last else
                     {"bytes": batch.column("bytes"), "passages": pa.array(passages, pa.list_(pa.int32())),
                      "items": pa.array(items, pa.list_(pa.string()))})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.values(), *batch.columns[4:]],
                                             ["doc_id", *found, *batch.schema.names[4:]])

    columns = "n_words long, n_hit long, items array<string>, clean_text string" if last else "bytes binary, passages array<int>, items array<string>"
    return rows.mapInArrow(scan, result_schema(rows, columns))


def hit_edges(hit: np.ndarray) -> np.ndarray:
    """First word of each passage of hit words and the word after it, in turn."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))


def without(text: bytes, hit: np.ndarray) -> str:
    """The text with each passage of hit words cut out."""
    starts, ends = word_spans(np.frombuffer(text, dtype=np.uint8), ALPHANUMERIC)
    edges = hit_edges(hit)
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[first]])
        at = ends[after - 1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")
