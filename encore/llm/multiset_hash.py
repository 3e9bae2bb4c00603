"""Fingerprints of documents as sums over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors: eight numbers modulo 2 ** 64 that tell whether two documents hold the
same paragraphs, in any order, and 256 numbers modulo 2 ** 32 that tell how alike they are.
The latter count the paragraph's stretches of 24 bytes with random signs.  Adding or taking
away a paragraph adds or subtracts its vector; the rest of the document is not needed.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT, _LANES, _WINDOW = 8, 256, 24
_ODD = np.random.default_rng(2).integers(1 << 62, dtype=np.uint64, size=(2, _EXACT)) * np.uint64(2) + np.uint64(1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_AT_ONCE = 1 << 20


def vector(text: str | None) -> bytes:
    """The fingerprint of a text; null is like the empty text, which is one empty paragraph."""
    data = (text or "").encode()
    paragraphs = data.split(b"\n")
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, paragraphs)), "<u8").reshape(-1, 2)
    mixed = digests[:, :1] * _ODD[0] + digests[:, 1:] * _ODD[1]
    exact = (mixed ^ mixed >> np.uint64(29)) * _MIX[3]
    # A paragraph shorter than a stretch counts as one.
    short = np.fromiter((0 < len(p) < _WINDOW for p in paragraphs), bool, len(paragraphs))
    lanes = _lanes(digests[short, 0])
    for at in range(0, len(data), _AT_ONCE):
        lanes += _lanes(_stretches(data[at:at + _AT_ONCE + _WINDOW - 1]))
    return exact.sum(axis=0, dtype=np.uint64).astype("<u8").tobytes() + lanes.astype("<u4").tobytes()


def _stretches(data: bytes) -> np.ndarray:
    """Hashes of all stretches of 24 bytes without a line end."""
    count = len(data) - _WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) == 10)])
    whole = ends[_WINDOW:] == ends[:count]
    hashes = words[:count] * _MIX[0] + words[8:8 + count] * _MIX[1] + words[16:16 + count] * _MIX[2]
    return ((hashes ^ hashes >> np.uint64(32)) * _MIX[3])[whole]


def _lanes(hashes: np.ndarray) -> np.ndarray:
    sign = 1 - 2.0 * (hashes >> np.uint64(20) & np.uint64(1))
    return np.bincount((hashes >> np.uint64(56)).astype(np.intp), sign, _LANES).astype(np.int64)


def added(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint with the paragraphs of ``other`` put in (or, with sign -1, taken out)."""
    cut = 8 * _EXACT
    exact = np.frombuffer(one[:cut], "<u8") + np.frombuffer(other[:cut], "<u8") * np.uint64(sign % (1 << 64))
    lanes = np.frombuffer(one[cut:], "<u4") + np.frombuffer(other[cut:], "<u4") * np.uint32(sign % (1 << 32))
    return exact.tobytes() + lanes.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """About the share of text that two documents have in common, from 0 to 1."""
    if one == other:
        return 1.0
    x, y = (np.frombuffer(v, "<i4", offset=8 * _EXACT).astype(float) for v in (one, other))
    length = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / length))) if length else 0.0


def written(fingerprint: bytes) -> str:
    """A fingerprint as text (base64)."""
    return base64.b64encode(fingerprint).decode()


def fingerprint(text: Column) -> Column:
    """Fingerprint column, as text."""
    @F.arrow_udf("string")
    def summed(texts: pa.Array) -> pa.Array:
        return pa.array([written(vector(t.as_py())) for t in texts], pa.string())
    return summed(text)
