"""Passages of fifty words or more that documents share, exactly or nearly.

Every word shingle gets a random rank per hash function.  In the Cartesian tree
over a text's ranks, a node's shingle is the minimum of every stretch within the
node's span, so the nodes that span fifty words or more are the text's compact
windows: about n / 25 of them stand for the signatures of all its passages.

1. The keys of all windows are counted.  Few occur in two different texts, and
   only windows with such a key are looked at again.
2. Windows with equal keys are joined where their intervals leave room for a
   common passage.  Joined windows on one diagonal form a passage.
3. Only texts with such a passage leave their partitions.  Each passage is
   trimmed to the shingles both sides have and confirmed on its full sets.

Texts that are equal are compared once.  Null texts and texts of fewer than
fifty words share no passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.clusters import KEY, compared
from gridloom.llm.columns import bitmap, saved
from gridloom.llm.words import BY_WHITE_SPACE, chunks, mix, prepare, rolling, words

SHINGLE = 5
LEAST_WORDS = 50
#: One minimum in common makes two windows candidates.  At a similarity of 0.8 five functions miss 0.03% of single windows.
FUNCTIONS = 5
#: Bits of the maps of repeated keys and of texts with candidates.
BITS = 1 << 26
#: Shingles that two windows must have room for in common; fewer than a passage has, since edits shift them.
LEAST_ROOM = 40
MEMBERS_PER_GROUP = 256
#: Words by which neighbouring minima of one passage may be shifted against each other.
MOST_SHIFTED = 16
_WORD = re.compile("[^\x20\x09-\x0D]+")


def window_minima(ranks: np.ndarray, width: int) -> np.ndarray:
    """Smallest rank in each window of ``width``, by doubling the windows."""
    reach = 1
    while reach * 2 <= width:
        ranks = np.minimum(ranks[:-reach], ranks[reach:])
        reach *= 2
    return np.minimum(ranks[:len(ranks) - (width - reach)], ranks[width - reach:])


def spans(ranks: np.ndarray, places: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each node of the Cartesian trees reaches: to the nearest smaller rank on both sides, or the text's end.

    ``places`` holds the nodes in order.  It must hold the ancestors of each, so
    the nearest smaller ranks are among them.
    """
    low = ranks[places]
    out = []
    for step, edge in ((-1, begins), (1, ends)):
        n = len(places)
        near = np.arange(n) + step
        inside = lambda at: (at >= 0) & (at < n)
        while True:
            at = np.clip(near, 0, max(n - 1, 0))
            larger = inside(near) & (begins[at] == begins) & (low[at] > low)
            if not larger.any():
                break
            near[larger] = near[at[larger]]  # all between is larger still
        found = inside(near) & (begins[at] == begins)
        out.append(np.where(found, places[at] - step, edge))
    return out[0], out[1]


def compact_windows(shingles: np.ndarray, first: np.ndarray, with_spans: bool = True) -> tuple[np.ndarray, ...]:
    """(text, key, place, left, right) of the nodes that span a passage of the least length, for every hash function.

    ``place`` is where the minimum lies and ``left`` to ``right`` its span, counted in shingles of the text.
    Without ``with_spans`` the last two are left out.
    """
    width = LEAST_WORDS - SHINGLE + 1
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(shingles) < width:
        return (np.zeros(0, dtype=np.int64),) * (5 if with_spans else 3)
    starts = np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:])
    index = np.arange(len(shingles), dtype=np.uint64) & np.uint64(63)  # tells the place within a window
    out = []
    for f in range(FUNCTIONS):
        ranks = mix(shingles ^ mix(np.array([f + 1], dtype=np.uint64))) & ~np.uint64(63) | index
        low = window_minima(ranks, width)[starts]
        place = starts + ((low & np.uint64(63)).astype(np.int64) - starts & 63)
        place = place[np.append(True, place[1:] != place[:-1])] if len(place) else place
        text = owner[place]
        span = spans(ranks, place, first[text], first[text + 1] - 1) if with_spans else ()
        key = mix((ranks[place] >> np.uint64(6)) + np.uint64(f)).view(np.int64)
        out.append((text, key, *(x - first[text] for x in (place, *span))))
    return tuple(np.concatenate(x) for x in zip(*out))


def _hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of several texts in a row, and where each text's begin."""
    found = words(texts, BY_WHITE_SPACE)
    parts = [rolling(found.hashes[a:b], SHINGLE) for a, b in zip(found.first, found.first[1:])]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64), np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)


def _windows(batch: pa.RecordBatch, with_spans: bool = True) -> Iterator[tuple[np.ndarray, ...]]:
    """(node, key, place, left, right) of the different texts in a batch, a few megabytes at a time."""
    names, one = np.unique(batch.column(0).to_numpy(), return_index=True)
    texts = batch.column(1).take(pa.array(one)).to_pylist()
    for part in chunks(texts):
        text, *rest = compact_windows(*_hashes(texts[part]), with_spans)
        yield names[part][text], *rest


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key once, with the smallest and the largest text that has it."""
    for batch in batches:
        for node, key, _ in _windows(batch, with_spans=False):
            if len(key):
                order = np.argsort(key)
                key, node = key[order], node[order]
                begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                yield pa.record_batch([pa.array(key[begins]), pa.array(np.minimum.reduceat(node, begins)), pa.array(np.maximum.reduceat(node, begins))],
                                      names=["key", "least", "most"])


def _held(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values & (BITS - 1)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def _repeated(known):
    """The windows whose key occurs in other texts too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        for batch in batches:
            for found in _windows(batch):
                kept = _held(bits, found[1])
                yield pa.record_batch([pa.array(x[kept]) for x in found], names=["node", "key", "place", "left", "right"])

    return run


def _named(known):
    """The texts with candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        for batch in batches:
            yield batch.filter(pa.array(_held(bits, batch.column(0).to_numpy())))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of text of every run, from texts with their runs."""
    fields = ("cluster", "low", "from", "shift", "drift")
    for batch in batches:
        out: dict[str, list] = {k: [] for k in (*fields, "node", "text")}
        for node, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            found = _WORD.findall(text)
            for r in runs:
                for k in fields:
                    out[k].append(r[k])
                out["node"].append(node)
                out["text"].append(" ".join(found[r["from"]:r["to"]]))
        whole = lambda k: pa.array(out[k], pa.int64())
        yield pa.record_batch([whole("cluster"), whole("low"), whole("node"), whole("from"), whole("shift"), whole("drift"), pa.array(out["text"], pa.string())],
                              names=["cluster", "low", "node", "from", "shift", "drift", "text"])


def _stretches(shared: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Runs of shared shingles, united over edits as long as enough of the whole is shared."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], shared.astype(np.int8), [0])))).tolist()
    out: list[list[int]] = []
    for lo, hi in zip(edges[::2], edges[1::2]):
        # Similarity s of two texts of n shingles means 2 * s / (1 + s) * n in common.
        if out and (out[-1][2] + hi - lo) * (100 + percent) >= 2 * percent * (hi - out[-1][0]):
            out[-1][1:] = [hi, out[-1][2] + hi - lo]
        else:
            out.append([lo, hi, hi - lo])
    return [(lo, hi) for lo, hi, _ in out if hi - lo + SHINGLE - 1 >= LEAST_WORDS]


def _equal(mine: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The stretches of ``mine`` that ``other`` has word for word, and where."""
    width = LEAST_WORDS - SHINGLE + 1
    if min(len(mine), len(other)) < width:
        return []
    known, place = np.unique(rolling(other, width), return_index=True)
    sought = rolling(mine, width)
    at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    begins = np.flatnonzero(known[at] == sought)
    out: list[tuple[int, int, int, int]] = []
    i = 0
    while i < len(begins):
        a, c = int(begins[i]), int(place[at[begins[i]]])
        most = min(len(mine) - a, len(other) - c)
        differs = mine[a:a + most] != other[c:c + most]
        n = int(np.argmax(differs)) if differs.any() else most
        if out and out[-1][2] == c and a <= out[-1][1]:  # a repeated word or phrase goes on for longer than there
            out[-1] = (out[-1][0], a + n, c, max(out[-1][3], c + n))
        else:
            out.append((a, a + n, c, c + n))
        i = int(np.searchsorted(begins, a + max(n, width) - width + 1))
    return out


def confirmed(mine: np.ndarray, other: np.ndarray, percent: int) -> list[tuple[int, int, int, int, float]]:
    """(from, to) of the passages in ``mine``, (from, to) of each in ``other``, and how similar their shingles are.

    A stretch that is not similar enough as a whole is parted at its widest
    edit, and what both have word for word is a passage in any case.
    """
    shared = np.isin(mine, other)
    out = []
    parts = _stretches(shared, percent)
    while parts:
        a, b = parts.pop()
        # The same first and last shingle, where the shift expects them.
        near = lambda at: (lambda x: int(x[np.argmin(np.abs(x - at))]))(np.flatnonzero(other == mine[at]))
        c, d = near(a), near(b - 1) + 1
        x, y = np.unique(mine[a:b]), np.unique(other[c:d])
        common = len(np.intersect1d(x, y, assume_unique=True))
        union = len(x) + len(y) - common
        if 100 * common >= percent * union and min(b - a, d - c) + SHINGLE - 1 >= LEAST_WORDS:
            out.append((a, b, c, d, common / union))
            continue
        edges = np.flatnonzero(np.diff(shared[a:b].astype(np.int8))) + a + 1
        if len(edges):
            widest = 2 * int(np.argmax(edges[1::2] - edges[::2]))
            parts += [(lo, hi) for lo, hi in ((a, int(edges[widest])), (int(edges[widest + 1]), b)) if hi - lo + SHINGLE - 1 >= LEAST_WORDS]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], shared.astype(np.int8), [0])))).tolist()
    for lo, hi in zip(edges[::2], edges[1::2]):
        if hi - lo + SHINGLE - 1 >= LEAST_WORDS and not any(a <= lo and hi <= b for a, b, *_ in out):
            out += [(lo + a, lo + b, c, d, 1.0) for a, b, c, d in _equal(mine[lo:hi], other)]
    return out


def _confirm(percent: int):
    """Compare each passage with the text of its group's hub; rows without ``shift`` are the hubs."""
    def solve(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, low = rows.column("node").to_numpy(), rows.column("from").to_numpy()
        clusters = rows.column("cluster").to_numpy()
        shifts, drifts, texts = (rows.column(c).to_pylist() for c in ("shift", "drift", "text"))
        out = []
        for lo, hi in zip(cuts, cuts[1:]):
            all_, first = _hashes(texts[lo:hi])
            group = [all_[a:b] for a, b in zip(first, first[1:])]
            hub = next((i for i in range(hi - lo) if shifts[lo + i] is None), None)
            if hub is None:
                continue
            for i, mine in enumerate(group):
                if shifts[lo + i] is None or not len(mine):
                    continue
                # Both sides begin at the same word of the passage, or where the hub's text does.
                begin = max(0, int(low[lo + i]) - shifts[lo + i])
                other = group[hub][begin:int(low[lo + i]) - shifts[lo + i] + drifts[lo + i] + len(mine)]
                for a, b, c, d, similarity in confirmed(mine, other, percent):
                    out.append((int(nodes[lo + i]), int(low[lo + i]) + a, int(low[lo + i]) + b + SHINGLE - 1,
                                int(clusters[lo]), begin + c, begin + d + SHINGLE - 1, similarity))
        columns = list(zip(*out)) or [[]] * 7
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.float64())],
                               names=["node", "start", "end", "hub", "source_start", "source_end", "similarity"])

    return solve


def shared_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per passage of a document that another document has too.

    ``start`` and ``end`` count words; ``source``, ``source_start`` and
    ``source_end`` are one document with the passage and its place there, and
    ``similarity`` is that of their shingles.  Each passage is reported for all
    documents that have it but the one named as source.  Copies of a whole text
    name the smallest id with that text.
    """
    prepare(documents.sparkSession)
    texts = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("node"), F.col(text).alias("text")).where("text is not null")
    once = texts.select("node", "text")
    share = documents.sparkSession.sparkContext.broadcast
    marked = lambda column: share(bitmap(column.select(F.pmod(column.columns[0], F.lit(BITS))), BITS))
    keys = once.mapInArrow(_keys, "key bigint, least bigint, most bigint").groupBy("key").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    # Windows are dealt once by key and pairs once by their texts; the steps after that need no other order.
    windows = once.mapInArrow(_repeated(marked(keys.where("least != most").select("key"))), "node bigint, key bigint, place bigint, `left` bigint, `right` bigint").repartition("key").distinct()
    hubs = windows.withColumn("hub", F.min(F.struct("node", "place", "left", "right")).over(Window.partitionBy("key")))
    room = F.least(F.col("place") - F.col("left"), F.col("hub.place") - F.col("hub.left")) + F.least(
        F.col("right") - F.col("place"), F.col("hub.right") - F.col("hub.place")) + 1
    paired = hubs.where((F.col("node") != F.col("hub.node")) & (room >= LEAST_ROOM)).select(
        "node", "place", F.col("hub.node").alias("hub"), (F.col("place") - F.col("hub.place")).alias("shift")).repartition("node", "hub").distinct()

    # Minima that lie close together and nearly on one diagonal belong to one passage; edits in it shift the rest.
    line = Window.partitionBy("node", "hub").orderBy("place", "shift")
    apart = (F.col("place") - F.lag("place").over(line) > 2 * LEAST_WORDS) | (F.abs(F.col("shift") - F.lag("shift").over(line)) > MOST_SHIFTED)
    runs = paired.withColumn("break", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("run", F.sum("break").over(line)).groupBy("node", "hub", "run").agg(
        F.greatest(F.min("place") - LEAST_WORDS, F.lit(0)).alias("from"), (F.max("place") + LEAST_WORDS + SHINGLE).alias("to"),
        F.max("shift").alias("shift"), (F.max("shift") - F.min("shift")).alias("drift"))
    runs = saved(runs.drop("run"))

    groups = runs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS_PER_GROUP).alias("groups"))
    named = once.mapInArrow(_named(marked(runs.select("node").union(runs.select("hub")))), "node bigint, text string").dropDuplicates(["node"])
    # A text has no more runs than windows, so they fit beside it, and its words are split once.
    cuts = runs.join(groups, "hub").withColumn("low", F.pmod(F.xxhash64("node", "shift"), "groups")).groupBy("node").agg(
        F.collect_list(F.struct(F.col("hub").alias("cluster"), "low", "from", "to", "shift", "drift")).alias("runs"))
    sides = named.join(cuts, "node").select("node", "text", "runs").mapInArrow(
        _cut, "cluster bigint, low bigint, node bigint, `from` bigint, shift bigint, drift bigint, text string")
    hubs = groups.join(named, F.col("hub") == F.col("node")).select(
        F.col("hub").alias("cluster"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("low"), "node",
        F.lit(0).cast("bigint").alias("from"), F.lit(None).cast("bigint").alias("shift"), F.lit(0).cast("bigint").alias("drift"), "text")
    rows = sides.unionByName(hubs).withColumn("high", F.lit(0).cast("bigint")).select(*KEY, "node", "from", "shift", "drift", "text")
    passages = compared(rows, _confirm(percent), "node bigint, start bigint, end bigint, hub bigint, source_start bigint, source_end bigint, similarity double")

    owners = saved(texts.select("id", "node", F.regexp_count("text", F.lit(_WORD.pattern)).cast("bigint").alias("n")))
    first = owners.groupBy("node").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.count("*").alias("copies"))
    between = passages.join(first.select(F.col("node").alias("hub"), F.col("first").alias("source")), "hub").join(owners.select("id", "node"), "node").select(
        F.col("id").alias(id), "start", "end", "source", "source_start", "source_end", "similarity")
    copies = owners.select("id", "node").join(first.where((F.col("copies") > 1) & (F.col("n") >= LEAST_WORDS)), "node").where(~F.col("id").eqNullSafe(F.col("first"))).select(
        F.col("id").alias(id), F.lit(0).cast("bigint").alias("start"), F.col("n").alias("end"), F.col("first").alias("source"),
        F.lit(0).cast("bigint").alias("source_start"), F.col("n").alias("source_end"), F.lit(1.0).alias("similarity"))
    return between.unionByName(copies)
