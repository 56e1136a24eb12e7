"""Lines that repeat across documents, exactly or with a few edits.

Two lines within k edits of each other share at least one of k + 1 segments,
shifted by k places at most.  Each distinct line therefore probes the segments
of lines of its length and up to k shorter; lines that share a segment become
candidates and are confirmed by a banded, bit-parallel edit distance.

Short lines have no telling segments and repeat only as exact copies.  Blank
lines never count as repeated.  Null texts have no lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.clusters import KEY, compared, placed
from gridloom.llm.columns import free_name, saved, with_row_key
from gridloom.llm.graph import components
from gridloom.llm.words import chunks, mix, prepare

EDITS = 2
#: Shorter lines are compared exactly only.
LEAST_CHARS = 30
BLOCK_CHARS = 2_000_000
PAIRS_AT_ONCE = 50_000
#: Characters that are hashed at once, and that each side of the pairs compared at once may have; a longer line is taken alone.
CHARS_AT_ONCE = 1 << 18
PAIRED_CHARS = 5_000_000
_BASE = 0x9E3779B97F4A7C15


def _name(line: str) -> int:
    """64-bit name of a line; 0 for a blank one."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63) or 1 if line.strip() else 0


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, factor, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def probes(lines: list[str], edits: int = EDITS) -> np.ndarray:
    """Segment hashes of each line (rows); lines within ``edits`` edits have at least one in common.

    For a line of length n, each length from n down to n - edits is taken in
    turn: its segments are looked for where an alignment of that few edits
    can have moved them.
    """
    return np.concatenate([_probes(lines[part], edits) for part in chunks(lines, CHARS_AT_ONCE)])


def _probes(lines: list[str], edits: int) -> np.ndarray:
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    length = np.array([len(x) for x in lines])
    start = np.cumsum(length) - length
    up, down = _powers(len(chars) + 1)
    sums = np.append(np.uint64(0), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64))
    out = []
    for shorter in range(edits + 1):
        n = length - shorter
        size, longer = n // (edits + 1), n % (edits + 1)
        for i in range(edits + 1):
            # The last segments take one character more where the length does not divide evenly.
            extra = np.maximum(0, i - (edits + 1 - longer))
            at, width = i * size + extra, size + (i >= edits + 1 - longer)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                lo = start + at + move
                hash = (sums[np.minimum(lo + width, len(chars))] - sums[lo]) * down[lo]
                out.append(mix(mix(hash + np.uint64(i)) + n.astype(np.uint64)))
    return np.stack(out, axis=1)


def within(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """Whether the edit distance of each pair of lines is at most ``edits``.

    The matrix is kept as a band of 2 * edits + 1 diagonals.  A bit per
    diagonal says whether a cell equals the one before it on its diagonal, so
    the distance is the count of zeros on the diagonal that ends in the last cell.
    """
    m, n = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    width = max(m.max(), n.max()) + 2 * edits + 1
    table = lambda lines, pad, fill: np.frombuffer("".join(pad + x.ljust(width - len(pad), fill) for x in lines).encode(
        "utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(lines), width)
    rows, columns = table(a, "\n" * edits, "\n").T.copy(), table(b, "", "\r").T.copy()
    band = np.uint8 if edits <= 3 else np.uint64
    full = band((1 << (2 * edits + 1)) - 1)
    one = band(1)
    plus, minus = np.full(len(a), int(full) >> edits << edits, dtype=band), np.zeros(len(a), dtype=band)
    diagonal = np.clip(m - n + edits, 0, 2 * edits).astype(band)
    distance = np.abs(m - n)
    for j in range(n.max()):
        equal = np.zeros(len(a), dtype=band)
        for r in range(2 * edits + 1):
            equal |= (rows[j + r] == columns[j]).astype(band) << band(r)
        same = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        right_plus, right_minus = minus | ~(same | plus) & full, same & plus
        distance += ((same >> diagonal & one) == 0) & (j < n) & (j >= n - m)
        plus, minus = right_minus | ~(same >> one | right_plus) & full, same >> one & right_plus
    return distance <= edits


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to a row number, and the names and lengths of the text's lines in order."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        split = [t.split("\n") if t is not None else [] for t in batch.column(1).to_pylist()]
        yield pa.record_batch([pa.array(np.arange(row, row + batch.num_rows)), batch.column(0),
                               pa.array([[_name(x) for x in t] for t in split], pa.list_(pa.int64())),
                               pa.array([[len(x) for x in t] for t in split], pa.list_(pa.int32()))], names=["row", "id", "lines", "sizes"])
        row += batch.num_rows


def _segments(edits: int, least: int):
    """Arrow function: texts to (segment, node) rows, each distinct line once a batch.

    Of the lines that share a segment within a batch only the first is passed on under it; the
    others are tied to that one under a name of their own, so a very frequent segment stays a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in chunks(texts):
                lines = list({x for t in texts[part] if t for x in t.split("\n") if len(x) >= least and x.strip()})
                if not lines:
                    continue
                found = probes(lines, edits)
                node = np.repeat(np.array([_name(x) for x in lines]), found.shape[1])
                keys, first, which = np.unique(found.reshape(-1), return_index=True, return_inverse=True)
                hub = node[first][which]
                tied = np.unique(np.stack((node, hub), axis=1)[node != hub], axis=0)
                tie = mix(mix(tied[:, 0].view(np.uint64)) + tied[:, 1].view(np.uint64)).view(np.int64)
                yield pa.record_batch([pa.array(np.concatenate((keys.view(np.int64), tie, tie))),
                                       pa.array(np.concatenate((node[first], tied[:, 0], tied[:, 1])))], names=["segment", "node"])

    return run


def _alike(size: np.ndarray) -> Iterator[slice]:
    """Slices of pairs in order of size, as many as fit when all are padded to the largest of them, or one pair."""
    lo = 0
    while lo < len(size):
        some = size[lo:lo + PAIRS_AT_ONCE]
        n = max(1, int(np.searchsorted(np.arange(1, len(some) + 1) * some, PAIRED_CHARS, "right")))
        yield slice(lo, lo + n)
        lo += n


def _confirm(edits: int):
    """The links among groups of (node, line) rows: pairs with a common segment and few enough edits."""
    def solve(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, lines = rows.column("node").to_numpy(), rows.column("line").to_pylist()
        group = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
        keys = probes(lines, edits)
        keys = mix(keys + mix(group)[:, None])
        order = np.argsort(keys, axis=None, kind="stable")
        keys, owner = keys.reshape(-1)[order], order // keys.shape[1]
        links = [np.zeros((0, 2), dtype=np.int64)]
        # Entries at a growing distance in sorted order, until no key reaches that far.
        at = np.arange(len(keys))
        for step in range(1, len(keys)):
            at = at[at + step < len(keys)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            pairs = np.unique(np.sort(np.stack((owner[at], owner[at + step]), axis=1), axis=1), axis=0)
            pairs = pairs[nodes[pairs[:, 0]] != nodes[pairs[:, 1]]]
            size = np.array([len(lines[i]) for i in pairs[:, 0]], dtype=np.int64)
            pairs, size = pairs[by_size := np.argsort(size, kind="stable")], size[by_size]
            for part in _alike(size):
                some = pairs[part]
                links.append(nodes[some[within([lines[i] for i in some[:, 0]], [lines[i] for i in some[:, 1]], edits)]])
        found = np.unique(np.concatenate(links), axis=0)
        return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return solve


def line_classes(documents: DataFrame, scanned: DataFrame, id: str, text: str, edits: int, least: int) -> DataFrame:
    """(node, root) of the distinct lines that have a near copy."""
    segments = documents.select(text).mapInArrow(_segments(edits, least), "segment bigint, node bigint")
    hub = F.min("node").over(Window.partitionBy("segment")).alias("hub")
    candidates = segments.select("node", hub).where("node != hub").distinct()
    clusters = components(candidates.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # One document of each candidate line gives its text.
    places = scanned.select("id", F.posexplode("lines").alias("place", "node")).join(clusters.select("node"), "node", "left_semi")
    wanted = places.groupBy("node").agg(F.min(F.struct("id", "place")).alias("at")).groupBy(F.col("at.id").alias("of")).agg(
        F.collect_list(F.struct("node", "at.place")).alias("wanted"))
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("of")))
    lines = source.select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w")).select(
        "w.node", F.get("lines", F.col("w.place")).alias("line")).where("line is not null")
    members = clusters.join(lines, "node")
    links = compared(placed(members, F.length("line"), BLOCK_CHARS).select(*KEY, "node", "line"), _confirm(edits), "a bigint, b bigint")
    return components(links)


def repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", edits: int = EDITS, least: int = LEAST_CHARS,
                   copy_percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_lines``, ``n_repeated``, the lines seen before, and ``drop``, the places of those to take out.

    Every line but the first of its class (by id, then row, then place) is
    repeated and taken out.  Only a copy keeps the lines it has from its
    original, once each, so document deduplication still finds the two alike.
    A document is a copy if these lines are ``copy_percent`` of the characters
    that it and the original have without the lines repeated from elsewhere.
    """
    prepare(documents.sparkSession)
    kind = documents.schema[id].dataType.simpleString()
    scanned = saved(documents.select(id, text).mapInArrow(_scan, f"row bigint, id {kind}, lines array<bigint>, sizes array<int>"))
    classes = line_classes(documents, scanned, id, text, edits, least)
    places = scanned.select("row", "id", "sizes", F.posexplode("lines").alias("place", "node")).where("node != 0").select(
        "row", "id", "place", "node", F.get("sizes", F.col("place")).alias("size"))
    known = places.join(classes, "node", "left").select("row", "id", "place", "size", F.coalesce("root", "node").alias("root"))
    firsts = known.groupBy("root").agg(F.min(F.struct("id", "row", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = known.join(firsts, "root").where((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place"))).select(
        "row", "place", "size", "root", F.col("first.row").alias("of"))

    # Within a document: by line, then by the document that has the line first, then all.
    by_line = repeated.repartition("row").groupBy("row", "of", "root").agg(
        F.min(F.struct("place", "size")).alias("once"), F.collect_list("place").alias("places"), F.sum("size").alias("size"))
    by_first = by_line.groupBy("row", "of").agg(F.sum("once.size").alias("shared"), F.collect_list("once.place").alias("once"),
                                                F.flatten(F.collect_list("places")).alias("places"), F.sum("size").alias("size"))
    by_row = by_first.groupBy("row").agg(F.max(F.when(F.col("of") != F.col("row"), F.struct("shared", "of", "once"))).alias("most"),
                                         F.flatten(F.collect_list("places")).alias("places"), F.sum("size").alias("size"))
    total = F.aggregate(F.zip_with("lines", "sizes", lambda x, n: F.when(x != 0, n).otherwise(0)), F.lit(0).cast("bigint"), lambda a, n: a + n)
    judged = saved(scanned.join(by_row, "row", "left").select(
        "row", "id", F.size(F.filter("lines", lambda x: x != 0)).cast("bigint").alias("n_lines"), "places", "most",
        (total - F.coalesce("size", F.lit(0))).alias("own")))
    likely = judged.where(100 * F.col("most.shared") >= copy_percent * F.col("own")).select("row", "own", "most.*")
    copies = likely.join(judged.select(F.col("row").alias("of"), F.col("own").alias("others")), "of").where(
        100 * F.col("shared") >= copy_percent * (F.col("own") + F.col("others"))).select("row", "once")
    none = F.array().cast("array<int>")
    places = F.coalesce("places", none)
    return judged.join(copies, "row", "left").select(
        F.col("id").alias(id), "n_lines", F.size(places).cast("bigint").alias("n_repeated"),
        F.array_sort(F.array_except(places, F.coalesce("once", none))).alias("drop"))


def without_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines; other columns are unchanged.

    Rows that are equal in id and text stay equal: they lose the lines of the one that loses fewest.
    """
    keyed, key = with_row_key(documents, id, text)
    drop = free_name(keyed, "drop")
    found = repeated_lines(keyed, id=key, text=text, **options)
    cut = found.groupBy(key).agg(F.min_by("drop", F.size("drop")).alias(drop)).where(F.size(drop) > 0)
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains(drop, i)), "\n")
    return keyed.join(cut, key, "left").withColumn(text, F.when(F.col(drop).isNull(), F.col(text)).otherwise(kept)).select(documents.columns)
