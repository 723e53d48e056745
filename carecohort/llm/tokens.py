"""Token ids of documents in compact files that give quick access to single short documents.

A dataset is a folder of two tables. ``dictionary`` holds one zstandard
dictionary, trained on the ids of some documents, and its hash. ``blocks``
holds the documents in ascending doc_id order, about a thousand to a row: the
compressed ids of each document, one after the other, with the offset index
that finds them and the hash of the dictionary that reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carecohort.llm.tables import text_bytes

# A row of the block table ends at either.
BLOCK_DOCS = 1000
BLOCK_BYTES = 1 << 20

# Documents whose ids train the dictionary.
DICTIONARY_DOCS = 1000
DICTIONARY_BYTES = 64 << 10

# Splits of a text whose ids a worker remembers.
REMEMBERED = 1_000_000

# How a byte-level tokenizer splits a text before it merges bytes within each split.
SPLITS = regex.compile(r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class _Remembered(dict):
    """Ids of splits, worked out when first asked for."""

    def __init__(self, merge: Callable[[str], bytes]):
        super().__init__()
        self.merge = merge

    def __missing__(self, split: str) -> bytes:
        self[split] = ids = self.merge(split)
        return ids


class SplitEncoder:
    """Encodes texts with a byte-level tokenizer, merging the bytes of each distinct split only once."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size()
        self.model = self.tokenizer.model
        self.packed = [number.to_bytes(4, "little") for number in range(self.size)]
        # The tokenizer's model spells each byte as one printable character.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {byte: spelled.pre_tokenize_str(chr(byte))[0][0] for byte in range(128)}
        pairs = [(chr(code).encode(), spelled.pre_tokenize_str(chr(code))[0][0])
                 for code in (*range(0x80, 0x800, 0x40), *range(0x80, 0xC0), *range(0x800, 0x10000, 0x800), *range(0x10000, 0x110000, 0x10000))
                 if not 0xD800 <= code < 0xE000]
        self.spelling.update({byte: letter for data, letters in pairs for byte, letter in zip(data, letters)})
        # Texts with the strings of special tokens, which come before all splits, are left to the tokenizer.
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.known = _Remembered(self._merge)

    def _merge(self, split: str) -> bytes:
        if split.isascii() and split.isprintable():  # only the space is spelled differently
            spelled = split.replace(" ", self.spelling[32])
        else:
            spelled = split.encode().decode("latin-1").translate(self.spelling)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(spelled)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = []
        for text in texts:
            if self.special and self.special.search(text):
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            else:
                ids = b"".join(map(self.known.__getitem__, SPLITS.findall(text)))
            out.append(ids + self.end)
        return out


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str, end_id: int) -> SplitEncoder:
    """The encoder of this process; a worker keeps it, and what it remembers, from task to task."""
    return SplitEncoder(tokenizer_json, end_id)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for id arrays, or none if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, dtype="<u4").astype(f"<u{width}").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` and write a token dataset to the new folder ``path``.

    NULL texts count as empty and hold the end id alone. Rows that repeat a
    doc_id are all written, next to each other. Special tokens are not added.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    encoder = encoder_of(tokenizer_json, end_id)
    width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
    # Ids are chosen first, so that only the chosen texts move.
    ids = rows.select("doc_id").distinct().orderBy(F.xxhash64(F.lit(9), "doc_id")).limit(DICTIONARY_DOCS)
    chosen = rows.join(F.broadcast(ids), "doc_id").limit(2 * DICTIONARY_DOCS).collect()
    dictionary = train_dictionary([narrow(x, width) for x in encoder.encode([r["text"] for r in chosen])])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary, width)], "dictionary string, data binary, id_bytes int").write.parquet(f"{path}/dictionary")
    shared = context.broadcast((tokenizer_json, dictionary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, data = shared.value
        encoder = encoder_of(tokenizer, end_id)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        part, number = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames]))).tolist()
            values = (part, number, name, ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        doc_type = None
        for batch in batches:
            if doc_type is None:
                doc_type = batch.schema.field("doc_id").type
                schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("doc_ids", pa.list_(doc_type)),
                                    ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])
            for at in range(0, batch.num_rows, 200):
                piece = batch.slice(at, 200)
                for doc_id, tokens in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text").to_pylist())):
                    ids.append(doc_id)
                    counts.append(len(tokens) // 4)
                    frames.append(compressor.compress(narrow(tokens, width)))
                    size += len(frames[-1])
                    if len(ids) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                        yield block()
                        number += 1
                        ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part int, block int, dictionary string, doc_ids array<{doc_id}>, n_tokens array<long>, "
                         "offsets array<long>, frames binary")
     .write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionaries = {r["dictionary"]: (bytes(r["data"]), r["id_bytes"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    count = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", count.alias("n"))
    parts = (sizes.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("part_start")))
    starts = (sizes.withColumn("within", F.sum("n").over(W.partitionBy("part").orderBy("block")) - F.col("n"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("within")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for batch in batches:
            for row in batch.to_pylist():
                name = row["dictionary"]
                data, width = dictionaries[name]
                if name not in readers:
                    readers[name] = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
                edges, frames = row["offsets"], row["frames"]
                ids = [np.frombuffer(readers[name].decompress(frames[a:b]), dtype=f"<u{width}").astype("<u4").tobytes()
                       for a, b in zip(edges, edges[1:])]
                before = row["start"] + np.cumsum([0, *row["n_tokens"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(before, pa.int64()),
                     pa.array(row["n_tokens"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, f"doc_id {doc_id}, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: object) -> list[int] | None:
    """The ids of one document; reads one block and decompresses one frame. None if there is no such document."""
    row = (spark.read.parquet(f"{path}/blocks").filter(F.array_contains("doc_ids", F.lit(doc_id)))
           .withColumn("at", F.array_position("doc_ids", F.lit(doc_id)).cast("int"))
           .select("dictionary", F.expr("substring(frames, int(offsets[at - 1]) + 1, int(offsets[at] - offsets[at - 1]))").alias("frame")).first())
    if row is None:
        return None
    data = spark.read.parquet(f"{path}/dictionary").filter(F.col("dictionary") == row["dictionary"]).first()
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data["data"])) if data["data"] else None)
    return np.frombuffer(reader.decompress(bytes(row["frame"])), dtype=f"<u{data['id_bytes']}").tolist()
