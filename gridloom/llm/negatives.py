"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Vectors are rotated at random and stored as a few one-bit codes, each of what
the codes before it leave, with the alignment of code and vector.  Popcounts
between these codes and the bit planes of an anchor estimate a score, and the
Cauchy-Schwarz inequality bounds what is left out, so every score lies in a
known interval.  Only rows whose interval can still reach an anchor's best ones
are scored exactly, on integers.  The intervals hold for all vectors, not just
for most, so the result is that of comparing everything.

Anchors and rows meet in a grid of blocks of bounded size.  A cell keeps a few
rows per anchor, and only these are merged over the cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.columns import saved
from gridloom.llm.words import prepare

CODES = 4
PLANES = 6
ANCHORS_PER_BLOCK = 4096
ROWS_PER_BLOCK = 1 << 16
PARTITIONS = 20_000
ANCHORS_AT_ONCE, ROWS_AT_ONCE, PAIRS_AT_ONCE = 128, 2048, 50_000
#: Scaled components up to this keep scores within 64 bits.
LARGEST = 1 << 22
_FAR = 1 << 62


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation whose width is a whole number of 64-bit words."""
    full = -(-max(size, 1) // 64) * 64
    return np.linalg.qr(np.random.default_rng(3).normal(size=(full, full)))[0][:, :size]


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (rows, code, word) of the vectors, and for each row its alignment with every code and the length of the rest."""
    rest = vectors @ turn.T
    root = np.sqrt(rest.shape[1])
    codes, sizes = [], []
    for _ in range(CODES):
        positive = rest >= 0
        sign = np.where(positive, 1 / root, -1 / root)
        along = (rest * sign).sum(axis=1)
        rest = rest - along[:, None] * sign
        codes.append(np.packbits(positive, axis=1, bitorder="little").view(np.uint64))
        sizes.append(along)
    sizes.append(np.sqrt((rest * rest).sum(axis=1)))
    return np.stack(codes, axis=1), np.stack(sizes, axis=1)


class Anchors:
    """Some anchors, with bit planes of their rotated vectors and the best rows found for each of their ranges of scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, turn: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        self.ids, self.labels, self.vectors, self.high, self.most = ids, labels, vectors, high, most
        turned = vectors @ turn.T
        self.root = np.sqrt(turned.shape[1])
        self.base = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.base) / ((1 << PLANES) - 1), 1e-9)
        level = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        near = self.base[:, None] + self.step[:, None] * level
        self.total = near.sum(axis=1)
        self.lost = np.sqrt(((turned - near) ** 2).sum(axis=1))
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        self.planes = np.stack([np.packbits(level >> p & 1, axis=1, bitorder="little").view(np.uint64) for p in range(PLANES)], axis=1)
        self.found = np.zeros((0, 3), dtype=np.int64)  # range (anchor * ranges + its number), score, id
        self.floor = low.copy()

    def interval(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of all anchors with all rows, and how far off they can be."""
        score = np.zeros((len(self.ids), len(codes)))
        for c in range(CODES):
            inside = np.zeros(score.shape, dtype=np.int32)
            for p in range(PLANES):
                for w in range(codes.shape[2]):
                    inside += np.bitwise_count(self.planes[:, p, w, None] & codes[:, c, w]).astype(np.int32) << p
            ones = np.bitwise_count(codes[:, c]).sum(axis=1)
            score += (2 * (self.step[:, None] * inside + self.base[:, None] * ones) - self.total[:, None]) * (sizes[:, c] / self.root)
        coded, rest = np.abs(sizes[:, :CODES]).sum(axis=1), sizes[:, CODES]
        return score, self.lost[:, None] * coded + self.length[:, None] * (rest + 1e-9 * coded) + 1

    def look(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: np.ndarray, sizes: np.ndarray, same: bool) -> None:
        """Take in rows of the anchors' own label, or of other labels."""
        score, off = self.interval(codes, sizes)
        fits = np.zeros(score.shape, dtype=bool)
        for r in range(self.high.shape[1]):
            fits |= (score + off >= self.floor[:, r, None]) & (score - off <= self.high[:, r, None])
        anchor, row = np.nonzero(fits & ((self.labels[:, None] == labels) == same) & (self.ids[:, None] != ids))
        for at in range(0, len(anchor), PAIRS_AT_ONCE):
            i, j = anchor[at:at + PAIRS_AT_ONCE], row[at:at + PAIRS_AT_ONCE]
            self._keep(i, np.einsum("ij,ij->i", self.vectors[i], vectors[j]), ids[j])

    def _keep(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        ranges = self.high.shape[1]
        all_ = [self.found]
        for r in range(ranges):
            ok = (score >= self.floor[anchor, r]) & (score <= self.high[anchor, r])
            all_.append(np.stack((anchor[ok] * ranges + r, score[ok], ids[ok]), axis=1))
        rows = np.concatenate(all_)
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows[place < self.most]
        last = rows[place == self.most - 1]
        self.floor.reshape(-1)[last[:, 0]] = last[:, 1]


def _encode(size: int, scale: int):
    """Vectors to whole numbers and codes, beside their id, label and whether they are an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            lists = batch.column(3)
            vectors = np.zeros((batch.num_rows, size))
            vectors[np.arange(size) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().cast(pa.float64()).to_numpy()
            vectors = np.floor(vectors * scale)
            packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (vectors.astype("<i4"), *one_bit_codes(vectors, turn))]
            yield pa.record_batch([*batch.columns[:3], *packed], names=["id", "label", "anchor", "vector", "codes", "sizes"])

    return run


def _matrix(column: pa.ChunkedArray | pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, *shape)


def _search(size: int, most: int, same: bool):
    """Best rows per anchor and range of every cell; a cell's anchors come before its rows."""
    def block(parts: list[pa.RecordBatch], turn: np.ndarray) -> Iterator[Anchors]:
        table = pa.Table.from_batches(parts)
        for at in range(0, table.num_rows, ANCHORS_AT_ONCE):
            some = table.slice(at, ANCHORS_AT_ONCE)
            limits = [np.array(some.column(c).to_pylist(), dtype=np.int64) for c in ("low", "high")]
            yield Anchors(some.column("id").to_numpy(), some.column("label").to_numpy(), _matrix(some.column("vector"), "<i4", size).astype(np.int64), turn, *limits, most)

    def results(anchors: list[Anchors]) -> Iterator[pa.RecordBatch]:
        for a in anchors:
            at, score, id = np.ascontiguousarray(a.found.T)
            ranges = a.high.shape[1]
            yield pa.record_batch([pa.array(a.ids[at // ranges]), pa.array((at % ranges).astype(np.int32)), pa.array(score), pa.array(id)],
                                  names=["anchor", "range", "score", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        cell, waiting, anchors = None, [], []
        for batch in batches:
            cells, is_row = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (is_row[1:] != is_row[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if lo < hi and cells[lo] != cell:
                    yield from results(anchors)
                    cell, waiting, anchors = cells[lo], [], []
                part = batch.slice(lo, hi - lo)
                if lo < hi and not is_row[lo]:
                    waiting.append(part)
                    continue
                if waiting:
                    anchors, waiting = list(block(waiting, turn)), []
                for at in range(0, part.num_rows if anchors else 0, ROWS_AT_ONCE):
                    rows = part.slice(at, ROWS_AT_ONCE)
                    look = (rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), "<i4", size).astype(np.int64),
                            _matrix(rows.column("codes"), "<u8", CODES, turn.shape[0] // 64), _matrix(rows.column("sizes"), "<f8", CODES + 1), same)
                    for a in anchors:
                        a.look(*look)
        yield from results(anchors)

    return run


def _best(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], size: int, most: int, same: bool) -> DataFrame:
    """(anchor, range, score, id, rank): the ``most`` best rows of every anchor in each of its ranges of scores."""
    down, across = grid
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    none = F.lit(None).cast("array<bigint>")
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    columns = ["cell", "is_row", "id", "label", "vector", "codes", "sizes", "low", "high"]
    left = anchors.withColumn("row_block", numbers(down)).withColumn("cell", F.col("row_block") * across + own(across)).withColumns(
        {"is_row": F.lit(False), "codes": F.lit(None).cast("binary"), "sizes": F.lit(None).cast("binary")})
    right = rows.withColumn("anchor_block", numbers(across)).withColumn("cell", own(down) * across + F.col("anchor_block")).withColumns(
        {"is_row": F.lit(True), "low": none, "high": none})
    partitions = min(down * across, PARTITIONS)
    dealt = left.select(columns).union(right.select(columns)).repartitionById(partitions, F.pmod("cell", F.lit(partitions)).cast("int"))
    found = dealt.sortWithinPartitions("cell", "is_row", "id").mapInArrow(_search(size, most, same), "anchor bigint, range int, score bigint, id bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels in a range below the positive's score.

    A score is the inner product of ``floor(scale * x)`` over the components;
    higher scores come first, ties by smaller id.  An anchor's positives are
    the first ``positives`` other rows of its label, and a positive's negatives
    the first ``negatives`` rows whose score is ``low`` to ``high`` percent of
    its own.  One row each: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Ids are whole numbers.  Rows without an id, label or vector, or with a
    component that is missing, not finite or beyond 2 ** 22 after scaling,
    take no part.  Of rows that share an id one takes part, the one with the
    smallest vector.  A shorter vector counts as if zeros followed.
    """
    spark = embeddings.sparkSession
    prepare(spark)
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * scale) <= LARGEST))  # NaN is larger than any number
    rows = embeddings.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & fits).select(
        F.col(id).cast("bigint").alias("id"), F.struct(F.col(vector).alias("vector"), F.xxhash64(label).alias("label"), is_anchor.alias("anchor")).alias("row"))
    one = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.anchor", "row.vector")
    size = one.agg(F.max(F.size("vector"))).first()[0] or 1
    coded = saved(one.mapInArrow(_encode(size, scale), "id bigint, label bigint, anchor boolean, vector binary, codes binary, sizes binary"))
    n_rows, n_anchors = coded.agg(F.count("*"), F.count_if("anchor")).first()
    # At least as many blocks of rows as the cluster runs at once, so that small tables are spread too.
    grid = (max(-(-n_rows // ROWS_PER_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions"))), max(-(-n_anchors // ANCHORS_PER_BLOCK), 1))

    anchors, rows = coded.where("anchor").select("id", "label", "vector"), coded.drop("anchor")
    limit = lambda x: F.array(F.lit(x).cast("bigint"))
    near = _best(anchors.withColumns({"low": limit(-_FAR), "high": limit(_FAR)}), rows, grid, size, positives, True)
    near = saved(near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "id"))).alias("near")))

    # Anchors with fewer positives get empty ranges for the rest, so that all have the same number.
    def limits(use, empty: int) -> Column:
        return F.concat(F.transform("near", lambda p: use(p["score"])), F.array_repeat(F.lit(empty).cast("bigint"), F.lit(positives) - F.size("near")))

    down = lambda x: ((x - F.pmod(x, F.lit(100))) / 100).cast("bigint")
    ranged = anchors.join(near, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", limits(lambda s: -down(-s * low), _FAR).alias("low"), limits(lambda s: down(s * high), -_FAR).alias("high"))
    found = _best(ranged, rows, grid, size, negatives, False)
    return found.join(near, "anchor").withColumn("positive", F.get("near", F.col("range"))).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
