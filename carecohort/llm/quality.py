"""Judge the quality of whole texts with a small convolutional network over bytes, written in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carecohort.llm.tables import labelled_sample, text_bytes

# A filter sees a chunk of two blocks; the next chunk starts one block later.
BLOCK = 16

# A block is also compared with the bytes this far before it, which shows repeated words.
LAGS = range(2, 26)

# Blocks turned into features at once.
PIECE = 4096


# Numbers that the network learns for each byte.
CHANNELS = 8

INPUTS = BLOCK * CHANNELS + len(LAGS)


def first_channels() -> np.ndarray:
    """Where learning starts: the kinds of character, then random signs that tell bytes apart."""
    byte = np.arange(256)
    kinds = [(byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122), (byte >= 48) & (byte <= 57),
             (byte == 32) | ((byte >= 9) & (byte <= 13)), byte >= 128]
    signs = np.random.default_rng(0).choice([-0.5, 0.5], size=(256, CHANNELS - len(kinds)))
    return np.concatenate([np.stack(kinds, axis=1), signs], axis=1).astype(np.float32)


def block_features(text: bytes, channels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and bytes of a text's blocks, piece by piece; each piece begins with the last block of the one before."""
    reach = max(LAGS)
    blocks = max(2, -(-len(text) // BLOCK))
    data = np.zeros(reach + blocks * BLOCK, dtype=np.uint8)
    data[reach:reach + len(text)] = np.frombuffer(text, dtype=np.uint8)
    filled = data != 0
    ones = np.uint64(0x0101010101010101)
    for at in range(0, blocks - 1, PIECE):
        upto = min(at + PIECE + 1, blocks)
        a, b = reach + at * BLOCK, reach + upto * BLOCK
        out = np.empty((upto - at, INPUTS), dtype=np.float32)
        out[:, :-len(LAGS)] = channels[data[a:b]].reshape(upto - at, -1)
        for k, lag in enumerate(LAGS):
            same = ((data[a:b] == data[a - lag:b - lag]) & filled[a:b]).view(np.uint64)
            # The top byte of this product is the sum of the eight bytes.
            out[:, k - len(LAGS)] = ((same * ones) >> np.uint64(56)).reshape(-1, BLOCK // 8).sum(axis=1)
        out[:, -len(LAGS):] /= BLOCK
        yield out, data[a:b].reshape(-1, BLOCK)


class ChunkNetwork:
    """Learned channels of each byte, filters over overlapping chunks of them, the largest answer of each over the text, and a weighted sum of these."""

    def __init__(self, filters: int = 32, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "channels": first_channels(),
            "filters": rng.normal(0, 0.05, (2 * INPUTS, filters)).astype(np.float32),
            "offsets": np.zeros(filters, dtype=np.float32),
            "output": rng.normal(0, 0.3, filters).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def _pool(self, text: bytes, inputs: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Each filter's largest answer, and the inputs and bytes of the chunk that gave it."""
        w = self.weights["filters"]
        best = chosen = letters = None
        for blocks, data in block_features(text, self.weights["channels"]):
            answers = blocks[:-1] @ w[:INPUTS] + blocks[1:] @ w[INPUTS:]
            top = answers.max(axis=0)
            if inputs:
                at = answers.argmax(axis=0)
                chunks, parts = np.concatenate([blocks[at], blocks[at + 1]], axis=1), np.stack([data[at], data[at + 1]], axis=1)
                better = np.ones(len(top), dtype=bool) if best is None else top > best
                chosen = chunks if chosen is None else np.where(better[:, None], chunks, chosen)
                letters = parts if letters is None else np.where(better[:, None, None], parts, letters)
            best = top if best is None else np.maximum(best, top)
        return np.maximum(best + self.weights["offsets"], 0), chosen, letters

    def score(self, text: bytes) -> float:
        """Chance that the text is of good quality."""
        pooled = self._pool(text)[0]
        return float(_chance(pooled @ self.weights["output"] + self.weights["bias"][0]))

    def slopes(self, text: bytes, label: int) -> dict[str, np.ndarray]:
        """How the text's loss changes with each weight; a filter learns from the chunk that it answered to most."""
        pooled, chunks, letters = self._pool(text, inputs=True)
        error = _chance(pooled @ self.weights["output"] + self.weights["bias"][0]) - label
        back = error * self.weights["output"] * (pooled > 0)
        # Of each filter, the part that reads the bytes of both blocks: filter, block, byte, channel.
        reading = self.weights["filters"].T.reshape(len(back), 2, INPUTS)[:, :, :-len(LAGS)].reshape(len(back), 2, BLOCK, CHANNELS)
        channels = np.zeros_like(self.weights["channels"])
        np.add.at(channels, letters, back[:, None, None, None] * reading)
        return {"channels": channels, "filters": chunks.T * back, "offsets": back, "output": error * pooled, "bias": np.array([error])}

    def train(self, texts: list[bytes], labels: list[int], epochs: int = 6, batch: int = 16, rate: float = 0.003) -> ChunkNetwork:
        """Fit all weights with Adam."""
        rng = np.random.default_rng(2)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                slope = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for k in order[at:at + batch]:
                    for name, value in self.slopes(texts[k], labels[k]).items():
                        slope[name] += value
                step += 1
                for k, value in self.weights.items():
                    mean[k] += 0.1 * (slope[k] / batch - mean[k])
                    square[k] += 0.001 * ((slope[k] / batch) ** 2 - square[k])
                    value -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _chance(logit: float) -> float:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 800) -> ChunkNetwork:
    """Learn ``labels`` (``doc_id``, ``label`` 0 or 1) from at most ``per_label`` whole texts of each value."""
    sample = labelled_sample(docs, labels, per_label)
    texts = [(text, value) for value in sorted(sample) for text in sample[value]]
    return ChunkNetwork().train([t for t, _ in texts], [v for _, v in texts])


def score_quality(docs: DataFrame, model: ChunkNetwork) -> DataFrame:
    """The chance that each whole text is of good quality.

    Returns one row per row of ``docs``: ``doc_id`` and ``score``. NULL counts
    as an empty text, which the network scores like any other, as padding.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            scores = [network.score(text.as_buffer()) for text in batch.column("bytes")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", text_bytes().alias("bytes"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
