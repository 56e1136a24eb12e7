"""Documents packed into token sequences of a fixed length, as few as possible.

Every partition packs its pieces best-fit decreasing.  A lower bound from
dual-feasible functions certifies how many sequences a partition needs at
least; partitions above their bound hand the pieces of their unfilled
sequences to the next round, where newly mixed partitions of bounded size pack
them, until a round saves no sequence.  Only keys and lengths take part; the
tokens are joined to their places at the end.

A document's tokens are followed by one end token, so a null or empty text is
that token alone.  Only documents longer than a sequence are cut.  Repeated
rows are packed like any other rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from gridloom.llm.columns import free_name, saved
from gridloom.llm.words import chunks, prepare

#: Split of a text into the pieces that byte-pair merges stay within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = 0
PIECES_PER_PARTITION = 50_000
KNOWN_WORDS = 500_000


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these sizes needs, the best of a family of dual-feasible functions.

    For each threshold e, pieces longer than capacity - e count as a whole
    sequence, pieces shorter than e as nothing and others by their length.
    """
    count = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    tokens = np.cumsum(count * np.arange(capacity + 1))
    pieces = np.cumsum(count)
    e = np.arange(capacity // 2 + 1)
    below = np.where(e > 0, tokens[np.maximum(e - 1, 0)], 0)
    middle = tokens[capacity - e] - below
    return int(np.max(pieces[-1] - pieces[capacity - e] - (-middle // capacity)))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of every piece and the room left in every bin.

    Bins are kept in stacks by room left; a bit set of the stacks in use finds the tightest fit.
    """
    place, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    room: list[int] = []
    used = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = used >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = stacks[left].pop()
            if not stacks[left]:
                used ^= 1 << left
        else:
            left, b = capacity, len(room)
            room.append(capacity)
        place[i], offset[i] = b, capacity - left
        left -= size
        room[b] = left
        if left:
            stacks[left].append(b)
            used |= 1 << left
    return place, offset, np.array(room, dtype=np.int64)


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    No token spans the border between a character and a space after it, so a
    text is the sum of its words with their leading space.  Each word is
    encoded once and looked up from then on.
    """

    _uneven = re.compile(r" \s| \Z")
    _border = re.compile(r"(?<=\S)(?= )")

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.length = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.length[rank] = len(token)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), dtype="<u4").tobytes()

    def learn(self, new: list[str]) -> None:
        """Encode words (given without their leading space) in one call, and cut the ids at the words' ends."""
        alone = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        self.known.update((w, self._ids(" " + w)) for w in alone)
        together = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        if together:
            ids = np.array(self.model.encode_ordinary(" " + " ".join(together)), dtype="<u4")
            ends = np.cumsum([len(w.encode("utf-8", "replace")) + 1 for w in together])
            cuts = np.searchsorted(np.cumsum(self.length[ids]), ends) + 1
            data, cuts = ids.tobytes(), (cuts * 4).tolist()
            self.known.update(zip(together, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = []
        for t in texts:
            if self._uneven.search(t):
                head, *rest = self._border.split(t)
                split.append((head, [w[1:] for w in rest]))
            else:
                head, *rest = t.split(" ")
                split.append((head, rest))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(list({w for _, rest in split for w in rest} - self.known.keys()))
        for head, rest in split:
            yield self._ids(head) + b"".join(map(self.known.__getitem__, rest))


def token_pieces(documents: DataFrame, ranks_path: str | None = None, capacity: int = 2048,
                 id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens: id, piece, start, length and ids.

    ``ranks_path`` is a byte-pair vocabulary in rank format, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.  If
    a document is cut, its first piece takes the remainder.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    end = np.array([END_TOKEN], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in chunks(texts):
                row, piece, start, length, ids = [], [], [], [], []
                for i, data in enumerate(encoder.encode(texts[part]), part.start):
                    data += end
                    n = len(data) // 4
                    first = n % capacity or capacity
                    for k, lo in enumerate([0, *range(first, n, capacity)]):
                        hi = first if k == 0 else lo + capacity
                        row.append(i), piece.append(k), start.append(lo), length.append(hi - lo), ids.append(data[4 * lo:4 * hi])
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    schema = StructType([StructField(id, documents.schema[id].dataType), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])
    return documents.select(id, text).mapInArrow(cut, schema)


def _pack_partition(round: int, capacity: int, last: bool):
    """Pack one partition; rows of sequences that may still gain from an exchange come back with ``open``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        sizes = table.column("length").to_numpy()
        bins, offsets, room = best_fit_decreasing(sizes, capacity)
        certified = len(room) == lower_bound(sizes, capacity)
        # A certified partition can only save the rounding of its bound, which its emptiest sequence holds.
        open_bins = (room == room.max()) & (np.cumsum(room == room.max()) == 1) & (room > 0) if certified else room > 0
        first = (round << 56) + (TaskContext.get().partitionId() << 28)
        for name, values in (("sequence_id", first + bins), ("offset", offsets), ("open", open_bins[bins] & (not last))):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=10_000)

    return pack


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: where each lies, without gaps from 0.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are kept.
    """
    prepare(pieces.sparkSession)
    key = free_name(pieces, "key")
    stored = saved(pieces.withColumn(key, F.monotonically_increasing_id()))
    schema = StructType([StructField(key, LongType()), StructField("length", LongType()), StructField("sequence_id", LongType()),
                         StructField("offset", LongType()), StructField("open", BooleanType())])
    todo, done = stored.select(key, F.col("length").cast("bigint").alias("length")), []
    held, sequences = None, 0
    for round in range(64):
        partitions = -(-todo.count() // PIECES_PER_PARTITION) or 1
        packed = saved(todo.repartition(partitions).mapInArrow(_pack_partition(round, capacity, partitions == 1), schema))
        # Every sequence has one piece at offset 0.
        if held is not None and packed.where("offset = 0").count() >= sequences:
            break
        done.append(packed.where(~F.col("open")))
        held = packed.where("open")
        sequences = held.where("offset = 0").count()
        if not sequences:
            break
        todo = held.select(key, "length")
    out = held
    for more in done:
        out = out.unionByName(more)
    return stored.join(out.select(key, "sequence_id", "offset"), key).select(*pieces.columns, "sequence_id", "offset")
