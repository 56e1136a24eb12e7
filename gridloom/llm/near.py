"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets.

1. Each document's set of word shingles is hashed into 256 buckets; a bucket
   keeps its smallest hash as a count of leading zeros and ten mantissa bits.
   Documents with equal sets become one node from here on.
2. Sketches that agree on a band of six registers fall into one group, and
   groups that reach each other form a cluster.  In it, every two sketches
   with a common band are compared: a Jaccard estimate, corrected for
   registers that agree by chance, drops pairs far below the threshold.
3. What the remaining pairs connect is compared on its full sets.  In both
   steps clusters are cut into blocks of bounded size and every two blocks
   meet, so large clusters spread over many tasks and no link between
   different texts is lost.
4. Linked documents form classes, named by their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.clusters import KEY, compared, placed
from gridloom.llm.columns import saved, with_row_key
from gridloom.llm.graph import components
from gridloom.llm.words import BY_WHITE_SPACE, chunks, mix, prepare, shingles, words

BUCKETS = 256
MANTISSA_BITS = 10
BANDS, ROWS = 42, 6
#: Six standard deviations of the estimate at the threshold.
MARGIN = 0.15
BLOCK_SHINGLES = 1_000_000
BLOCK_SKETCHES = 4096

_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)
_VALUE = np.uint64((1 << 56) - 1)
#: The order in which an empty bucket looks for a filled one to copy.
_PROBES = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)


def registers(distinct: np.ndarray) -> np.ndarray:
    """Compressed bucket minima of a sorted, non-empty set of 64-bit hashes."""
    first = np.searchsorted(distinct, _EDGES)
    filled = np.diff(np.append(first, len(distinct))) > 0
    if not filled.all():
        probes = _PROBES[~filled]
        donor = np.arange(BUCKETS)
        donor[~filled] = probes[np.arange(len(probes)), np.argmax(filled[probes], axis=1)]
        first = first[donor]
    fraction, exponent = np.frexp((distinct[first] & _VALUE).astype(np.float64))
    return ((56 - exponent) * (1 << MANTISSA_BITS) + (np.maximum(fraction - 0.5, 0) * (2 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def _octaves(sizes: np.ndarray) -> np.ndarray:
    """How likely a register of a set of each size (rows) has each count of leading zeros."""
    high = 0.5 ** np.arange(56)
    return np.exp(-sizes[:, None] / BUCKETS * high / 2) - np.exp(-sizes[:, None] / BUCKETS * high)


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """Hash of every band of each sketch (rows); the band's number is part of it."""
    r = sketches[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    h = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), r.shape[:2])
    for i in range(ROWS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + r[:, :, i])
    return h


def alike(sketches: np.ndarray, sizes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all sketches with a common band and an estimated Jaccard similarity of ``least``.

    The estimate leaves out the share of registers that agree by chance.
    """
    band = np.unique(band_hashes(sketches), return_inverse=True)[1].reshape(len(sketches), BANDS)
    holders, first = np.argsort(band, axis=None, kind="stable") // BANDS, np.append(0, np.cumsum(np.bincount(band.reshape(-1))))
    octaves = _octaves(sizes)
    root = np.arange(len(sketches))
    out = []
    for i in range(len(sketches)):
        open_ = np.zeros(len(sketches), dtype=bool)
        for k in band[i]:
            if first[k + 1] - first[k] > 1:
                open_[holders[first[k]:first[k + 1]]] = True
        others = np.flatnonzero(open_ & (root != root[i]))
        if not len(others):
            continue
        chance = octaves[others] @ octaves[i] / (1 << MANTISSA_BITS)
        near = ((sketches[others] == sketches[i]).mean(axis=1) - chance) / (1 - chance) >= least
        for j in others[near].tolist():
            if root[i] != root[j]:
                out.append((i, j))
                root[root == root[j]] = root[i]
    return out


def _sets(texts: list, k: int) -> Iterator[np.ndarray]:
    for part in chunks(texts):
        found = words(texts[part], BY_WHITE_SPACE)
        for lo, hi in zip(found.first, found.first[1:]):
            yield np.unique(shingles(found.hashes[lo:hi], k))


def _name(distinct: np.ndarray) -> int:
    """64-bit name of a set."""
    total = np.array([np.bitwise_xor.reduce(mix(distinct)), distinct.sum(dtype=np.uint64)], dtype=np.uint64)
    return int(mix(total[:1] * np.uint64(3) + total[1:]).view(np.int64)[0])


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, sketches = [], [], []
            for s in _sets(batch.column(1).to_pylist(), k):
                sizes.append(len(s))
                names.append(_name(s) if len(s) else None)
                sketches.append(registers(s).tobytes() if len(s) else None)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                                  names=["id", "node", "n", "sketch"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and band."""
    for batch in batches:
        if batch.num_rows:
            h = band_hashes(np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS))
            yield pa.record_batch([pa.array(h.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["band", "node"])


def _alike(least: float):
    """The links found in groups of (node, n, sketch) rows."""
    def solve(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, sizes = rows.column("node").to_numpy(), rows.column("n").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
        links = [(lo + i, lo + j) for lo, hi in zip(cuts, cuts[1:]) if hi - lo > 1 for i, j in alike(sketches[lo:hi], sizes[lo:hi], least)]
        found = nodes[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return solve


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all sets whose Jaccard similarity is at least ``percent``, through an inverted list."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.append(0, np.cumsum(np.bincount(shingle)))
    root = np.arange(len(sets))
    out, at = [], 0
    for i, n in enumerate(size):
        mine = shingle[at:at + n]
        at += n
        counts = first[mine + 1] - first[mine]
        shift = np.repeat(first[mine] - np.append(0, np.cumsum(counts)[:-1]), counts)
        common = np.bincount(holders[np.arange(counts.sum()) + shift], minlength=len(sets))
        for j in np.flatnonzero((100 * common >= percent * (size + n - common)) & (root != root[i])).tolist():
            if root[i] != root[j]:
                out.append((i, j))
                root[root == root[j]] = root[i]
    return out


def _compare(k: int, percent: int):
    """The links found in groups of (node, text) rows."""
    def solve(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, sets = rows.column("node").to_numpy(), _sets(rows.column("text").to_pylist(), k)
        links = []
        for lo, hi in zip(cuts, cuts[1:]):
            # Rows that share an id may hold other texts; only the node's own set counts.
            own = {n: s for n, s in zip(nodes[lo:hi].tolist(), islice(sets, int(hi - lo))) if len(s) and _name(s) == n}
            if len(own) > 1:
                names = list(own)
                links += [(names[i], names[j]) for i, j in linked(list(own.values()), percent)]
        return pa.record_batch([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"])

    return solve


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id of its class.

    Two documents are linked if ``percent`` of their united shingles are
    common.  A text shorter than a shingle is one shingle; null and empty
    texts have none and stay alone.  Repeated rows fall into one class; rows
    without an id belong to classes but never name them, unless the whole
    class has none.
    """
    spark = documents.sparkSession
    prepare(spark)
    kind = documents.schema[id].dataType.simpleString()
    scanned = saved(documents.select(id, text).mapInArrow(_sketch(words_per_shingle), f"id {kind}, node bigint, n bigint, sketch binary"))
    nodes = saved(scanned.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))

    bands = nodes.select("node", "sketch").mapInArrow(_bands, "band bigint, node bigint")
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other").select("band", "hub")
    pairs = bands.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    groups = components(pairs).join(nodes.select("node", "n", "sketch"), "node")
    near = compared(placed(groups, F.lit(1), BLOCK_SKETCHES).select(*KEY, "node", "n", "sketch"), _alike(percent / 100 - MARGIN), "a bigint, b bigint")
    clusters = components(near)

    members = clusters.join(nodes.select("node", F.col("id").alias("of"), "n"), "node")
    texts = placed(members, F.col("n"), BLOCK_SHINGLES).join(
        documents.select(F.col(id).alias("id"), F.col(text).alias("text")), F.col("of").eqNullSafe(F.col("id")))
    links = compared(texts.select(*KEY, "node", "text"), _compare(words_per_shingle, percent), "a bigint, b bigint")
    classes = components(links)

    named = nodes.select("node", "id").join(classes, "node").groupBy("root").agg(F.min("id").alias("component_id"))
    names = classes.join(named, "root").select("node", "component_id")
    alone = nodes.join(classes, "node", "left_anti").select("node", F.col("id").alias("component_id"))
    return scanned.select("id", "node", "n").join(names.union(alone), "node", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_of_each(documents: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class, the one with the smallest id, with its columns unchanged.

    Rows count as the same document only if id and text are equal; of these one
    stays.  Rows without an id stay if nothing with an id is in their class.
    """
    keyed, key = with_row_key(documents, id, text)
    found = near_duplicates(keyed, id=key, text=text, **options)
    away = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return keyed.join(away, key, "left_anti").dropDuplicates([key]).select(documents.columns)
