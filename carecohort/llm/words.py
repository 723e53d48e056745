"""Words of a text as 64-bit hashes, computed with numpy on its UTF-8 bytes.

Working on whole byte arrays costs a few nanoseconds a byte, and a text needs
some tens of bytes of memory per byte while it is hashed in pieces.
"""

from __future__ import annotations

import numpy as np

# Bytes hashed at once; a longer text is cut between words.
PIECE = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 9, 10, 11, 12, 13]] = False

# Words are runs of ASCII digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers after which every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_POWER = _powers(_BASE, PIECE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE)
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def word_spans(data: np.ndarray, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word of ``data``, a uint8 array."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(text: bytes, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of ``text``, equal for words equal once A-Z are lower-cased.

    A word's hash is a polynomial over its bytes, read off running sums, so
    that no loop over words is needed.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data, kind)
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        upto = max(int(np.searchsorted(ends, begin + PIECE, side="right")), at + 1)
        if ends[upto - 1] - begin > PIECE:  # one word longer than a piece
            out[at] = _hash_long(data[begin:ends[at]])
            at += 1
            continue
        piece = data[begin:ends[upto - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_LETTER[piece] * _POWER[: len(piece)], out=sums[1:])
        first = starts[at:upto] - begin
        out[at:upto] = (sums[ends[at:upto] - begin] - sums[first]) * _INVERSE[first]
        at = upto
    return mix(out), starts, ends


def _hash_long(word: np.ndarray) -> int:
    total, scale = 0, 1
    for k in range(0, len(word), PIECE):
        part = word[k:k + PIECE]
        total += scale * int((_LETTER[part] * _POWER[: len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, len(part), 1 << 64) % (1 << 64)
    return total % (1 << 64)


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[k:k + count]
    return mix(out)
