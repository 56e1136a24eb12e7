"""Word and shingle hashes of many texts at once, as numpy arrays.

Texts are hashed from their UTF-8 bytes without creating a Python object per
word, so a batch costs a few array passes.  Equal words get equal 64-bit
hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import SparkSession

SPACE = 0x20
CHUNK_BYTES = 8 << 20
SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _table(is_separator) -> bytes:
    """Bytes table that lower-cases A-Z and turns separators into spaces."""
    low = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(SPACE if is_separator(b) else b for b in low)


#: Words are runs of anything but ASCII white space.
BY_WHITE_SPACE = _table(lambda b: b == SPACE or 9 <= b <= 13)
#: Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
BY_PUNCTUATION = _table(lambda b: b < 0x80 and not (48 <= b <= 57 or 97 <= b <= 122))
#: These characters and line breaks end a piece of text; words in it are runs of anything but spaces and tabs.
PIECE_ENDS = b".,;:!?\n\v\f\r"
IN_PIECES = _table(lambda b: b in PIECE_ENDS or b in (SPACE, 9))


class Words(NamedTuple):
    """Words of several texts in a row; text i has the words first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: bytes


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, SEGMENT_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SEGMENT_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def words(texts: list, table: bytes) -> Words:
    """Lower-cased words of the texts (None: no words), with their byte positions in ``data``."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in raw], out=offsets[1:])
    data = (b" ".join(raw) + b" ").translate(table)
    hashes, starts, ends = [], [], []
    lo, n = 0, len(data)
    while lo < n:
        cut = data.rfind(b" ", lo, lo + SEGMENT_BYTES) + 1
        if not cut:  # one word longer than a segment
            cut = data.find(b" ", lo) + 1
            hashes.append(np.array([xxhash.xxh3_64_intdigest(data[lo:cut - 1])], dtype=np.uint64))
            starts.append(np.array([lo]))
            ends.append(np.array([cut - 1]))
            lo = cut
            continue
        part = np.frombuffer(data, dtype=np.uint8, count=cut - lo, offset=lo)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], part != SPACE)).view(np.int8)))
        s, e = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * _DOWN[s]))
        starts.append(s + lo)
        ends.append(e + lo)
        lo = cut
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, dtype=kind)
    starts_ = join(starts, np.int64)
    return Words(join(hashes, np.uint64), starts_, join(ends, np.int64), np.searchsorted(starts_, offsets), data)


def chunks(texts: list, size_limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of the list with a few megabytes of text each (or one text), to bound memory."""
    lo = size = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > lo and size + n > size_limit:
            yield slice(lo, i)
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield slice(lo, len(texts))


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k hashes in a row; one entry per start position."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, k, dtype=np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j:j + n]
    return mix(out)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Shingles of k words; a shorter text is one shingle, a text without words has none."""
    return rolling(hashes, min(k, len(hashes))) if len(hashes) else hashes


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package, and bound the Arrow batches of texts in bytes."""
    from gridloom.session import ship_package

    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4096")
