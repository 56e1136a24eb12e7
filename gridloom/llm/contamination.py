"""Benchmark passages found in documents by a prefix-filtered set join.

An item is split into windows of ten words (a shorter item is one window).  A
document that holds a window holds every shingle of it, so it is enough to
join on one necessary shingle, the one that is rarest in the corpus.  The
shingle's place in the window bounds where the window can start, and the hash
of the whole window at that place confirms it.

Texts are read once.  A bit map of fixed size, built from the items'
shingles, lets only positions that may matter leave that pass.

Null and empty texts have no words and hold nothing.  Repeated rows are
searched one by one.  Items with the same words are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridloom.llm.columns import saved, with_row_key
from gridloom.llm.words import BY_PUNCTUATION, chunks, prepare, rolling, words

#: Bits of the map of known shingles: 8 MiB, whatever the number of items.
MAP_BITS = 1 << 26
SHINGLE = 5

WINDOWS = StructType([StructField("window", LongType()), StructField("n", LongType()),
                      StructField("shingles", ArrayType(LongType()))])


def _item_windows(size: int):
    """Arrow function: (item id, text) to one row per window with its shingle hashes in order."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words(batch.column(1).to_pylist(), BY_PUNCTUATION)
            row, window, length, inside = [], [], [], []
            for i in range(batch.num_rows):
                h = found.hashes[found.first[i]:found.first[i + 1]]
                if len(h):
                    n = min(size, len(h))
                    k = min(SHINGLE, n)
                    small = rolling(h, k).view(np.int64)
                    for at, w in enumerate(rolling(h, n).view(np.int64).tolist()):
                        row.append(i), window.append(w), length.append(n)
                        inside.append(small[at:at + n - k + 1])
            yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), pa.array(window, pa.int64()), pa.array(length, pa.int64()),
                                   pa.array(inside, pa.list_(pa.int64()))], names=["item", "window", "n", "shingles"])

    return split


def _shingle_map(windows: DataFrame) -> np.ndarray:
    """Bit map of the shingles' hashes; at most MAP_BITS / 32768 rows reach the driver."""
    bits = windows.select(F.explode("shingles").alias("s")).select((F.pmod("s", F.lit(MAP_BITS)) + 1).alias("bit"))  # bitmaps count from 1
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = np.zeros(MAP_BITS // 8 + 8192, dtype=np.uint8)
    for r in rows:
        lo = (r["bucket"] - 1) * 4096
        out[lo:lo + 4096] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out


def _positions(known, sizes: list[int]):
    """Arrow function: (document id, text) to a row number, word count and the positions of known shingles.

    A position carries the hashes of the windows that may hold its shingle,
    from the one that starts earliest; 0 where the text has no such window.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts):
                found = words(texts[part], BY_PUNCTUATION)
                n_rows = part.stop - part.start
                hits = [[] for _ in range(n_rows)]
                document = np.repeat(np.arange(n_rows), np.diff(found.first))
                for n in sizes:
                    k = min(SHINGLE, n)
                    small, large = rolling(found.hashes, k), rolling(found.hashes, n)
                    bit = small % np.uint64(MAP_BITS)
                    at = np.flatnonzero((known.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
                    at = at[document[at] == document[at + k - 1]] if len(at) else at
                    for p in at.tolist():
                        d = document[p]
                        starts = range(p - (n - k), p + 1)
                        around = [int(large[s].view(np.int64)) if s >= found.first[d] and s + n <= found.first[d + 1] else 0 for s in starts]
                        hits[d].append({"n": n, "at": p - int(found.first[d]), "shingle": int(small[p].view(np.int64)), "windows": around})
                yield pa.record_batch([
                    pa.array(np.arange(row, row + n_rows)), batch.column(0).slice(part.start, n_rows),
                    pa.array(np.diff(found.first).astype(np.int64)), pa.array(hits, HITS)], names=["row", "id", "n_words", "hits"])
                row += n_rows

    return scan


HITS = pa.list_(pa.struct([("n", pa.int64()), ("at", pa.int64()), ("shingle", pa.int64()), ("windows", pa.list_(pa.int64()))]))
HITS_SQL = "array<struct<n:bigint,at:bigint,shingle:bigint,windows:array<bigint>>>"


def _covered(spans: Column) -> Column:
    """Words covered by spans (start, end) sorted by start."""
    done = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(spans, done, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")))["n"]


def contamination(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``spans``, ``n_hit`` and ``items``.

    ``spans`` are the item windows found (start and end, in words), ``n_hit``
    the words inside them and ``items`` the items they belong to; a clean
    document has null ``spans`` and ``items``.
    """
    spark = documents.sparkSession
    prepare(spark)
    schema = StructType([StructField("item", benchmark.schema[item].dataType), *WINDOWS.fields])
    windows = saved(benchmark.select(item, item_text).mapInArrow(_item_windows(window), schema))
    sizes = sorted(r["n"] for r in windows.select("n").distinct().collect())
    known = spark.sparkContext.broadcast(_shingle_map(windows))
    kind = documents.schema[id].dataType.simpleString()
    scanned = saved(documents.select(id, text).mapInArrow(_positions(known, sizes), f"row bigint, id {kind}, n_words bigint, hits {HITS_SQL}"))
    places = scanned.where(F.size("hits") > 0).select("row", F.explode("hits").alias("h")).select("row", "h.*")

    # The rarest shingle of each window is the one that every document holding the window is joined on.
    frequency = places.groupBy("n", "shingle").agg(F.count("*").alias("places"))
    inside = windows.select("window", "n", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    prefix = inside.join(frequency, ["n", "shingle"], "left").groupBy("window", "n").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "offset")).alias("rarest")).select(
        "window", "n", "rarest.shingle", "rarest.offset")
    # Windows at a position run from the earliest start, so the one with the shingle at `offset` comes that far from the end.
    hits = places.join(prefix, ["n", "shingle"]).where(
        (F.col("at") >= F.col("offset"))
        & (F.get("windows", F.size("windows") - 1 - F.col("offset")) == F.col("window"))).select(
        "row", "window", "n", (F.col("at") - F.col("offset")).alias("start"))
    items = hits.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window").groupBy("row").agg(
        F.collect_set("item").alias("items"))
    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"))
    out = scanned.select("row", "id", "n_words").join(spans, "row", "left").join(items, "row", "left")
    return out.select(F.col("id").alias(id), "n_words", "spans", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"), "items")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    keyed, key = with_row_key(documents, id, text)
    found = contamination(keyed, benchmark, id=key, text=text, **options).where("n_hit > 0").select(key).distinct()
    return keyed.join(found, key, "left_anti").select(documents.columns)
