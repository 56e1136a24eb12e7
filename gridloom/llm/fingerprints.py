"""I-Match fingerprints: texts are alike if the same telling terms are left of them.

Terms found in very many documents tell little and terms found nowhere else
tell nothing, so a lexicon keeps the band between.  The sorted terms that a text
has in the lexicon are hashed not once but for each of many small, random,
separate subsets of the lexicon.  An edit then changes a few of these hashes and
leaves the others, and the share that stays the same tells how many terms differ.

Subsets shrink as texts grow, so that each gets about a term of a text, whatever
its length.  A fingerprint holds two sizes of subset, so texts of up to twice as
many terms have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridloom.llm.columns import bitmap
from gridloom.llm.words import BY_PUNCTUATION, chunks, mix, prepare, words

#: Places for terms in a lexicon; terms that share one are taken for one term.
PLACES = 1 << 24
SUBSETS = 64
#: Terms in a larger part of all documents are left out, as are those in fewer than the least number of documents.
LARGEST_PART = 0.1
LEAST_DOCUMENTS = 2
_HEAD, _LENGTH = 5, 5 + 2 * SUBSETS


def _terms(texts: list) -> Iterator[np.ndarray]:
    """The sorted, distinct terms of each text, as hashes."""
    for part in chunks(texts):
        found = words(texts[part], BY_PUNCTUATION)
        for lo, hi in zip(found.first, found.first[1:]):
            yield np.unique(found.hashes[lo:hi])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have a term, by the term's place in the lexicon."""
    for batch in batches:
        found = [np.unique(t & np.uint64(PLACES - 1)) for t in _terms(batch.column(0).to_pylist())]
        place, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, dtype=np.uint64),) * 2
        yield pa.record_batch([pa.array(place.astype(np.int64)), pa.array(n.astype(np.int64))], names=["place", "n"])


def lexicon(documents: DataFrame, text: str = "text", largest_part: float = LARGEST_PART, least: int = LEAST_DOCUMENTS) -> bytes:
    """The terms within the band of document frequencies, as a bitmap of fixed size."""
    prepare(documents.sparkSession)
    most = documents.count() * largest_part
    counted = documents.select(text).mapInArrow(_places, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    return bitmap(counted.where((F.col("n") >= least) & (F.col("n") <= most)).select("place"), PLACES)


def fingerprint(terms: np.ndarray) -> str:
    """Fingerprint of sorted, distinct term hashes: the size of the subsets, the number of terms and a byte per subset, in hexadecimal."""
    n = len(terms)
    level = max(int(SUBSETS).bit_length() - 1, int(n - 1).bit_length() if n else 0)
    out = np.zeros(_LENGTH, dtype=np.uint8)
    out[0] = level
    out[1:_HEAD] = np.frombuffer(np.array([n], dtype="<u4").tobytes(), dtype=np.uint8)
    spread = mix(terms)
    for i in range(2):
        subset = spread >> np.uint64(64 - level - i)  # one of 2 ** level subsets, of which the first ones are kept
        kept = subset < SUBSETS
        sums = np.zeros(SUBSETS, dtype=np.uint64)
        np.add.at(sums, subset[kept].astype(np.int64), mix(terms[kept] ^ np.uint64(0x5BD1E995)))
        filled = np.bincount(subset[kept].astype(np.int64), minlength=SUBSETS) > 0
        out[_HEAD + i * SUBSETS:_HEAD + (i + 1) * SUBSETS] = np.where(filled, sums % np.uint64(255) + np.uint64(1), 0)
    return out.tobytes().hex()


def fingerprints(table: DataFrame, known: bytes, columns: dict[str, str]) -> DataFrame:
    """The table with a fingerprint for each text column; ``columns`` maps text columns to the names of the new ones.

    A text without terms of the lexicon is told by all its terms, and one
    without any word by its characters.  Null counts as empty.  Equal texts
    have equal fingerprints.  New columns replace those of the same name.
    """
    spark = table.sparkSession
    prepare(spark)
    bits = spark.sparkContext.broadcast(known)
    texts = list(columns)
    kept = [c for c in table.columns if c not in columns.values()]
    schema = StructType([table.schema[c] for c in kept] + [StructField(c, StringType()) for c in columns.values()])

    def of(text: str | None, terms: np.ndarray, band: np.ndarray) -> str:
        place = terms & np.uint64(PLACES - 1)
        inside = terms[band[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
        if not len(terms) and text:
            inside = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")).astype(np.uint64)
        return fingerprint(inside if len(inside) else terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.frombuffer(bits.value, dtype=np.uint8)
        for batch in batches:
            new = []
            for c in texts:
                values = batch.column(c).to_pylist()
                new.append(pa.array([of(t, x, band) for t, x in zip(values, _terms(values))], pa.string()))
            yield pa.record_batch([*(batch.column(c) for c in kept), *new], names=schema.names)

    return table.mapInArrow(run, schema)


def alike(a: list[str], b: list[str]) -> np.ndarray:
    """The estimated share of terms that pairs of fingerprints have in common, from 0 to 1."""
    read = lambda x: np.frombuffer(bytes.fromhex("".join(x)), dtype=np.uint8).reshape(-1, _LENGTH)
    x, y = read(a), read(b)
    if not len(x):
        return np.zeros(0)
    level = np.stack((x[:, 0], y[:, 0])).astype(np.int64)
    common = level.max(axis=0)
    subsets = lambda z, own: z[np.arange(len(z))[:, None], _HEAD + np.clip(common - own, 0, 1)[:, None] * SUBSETS + np.arange(SUBSETS)]
    same = (subsets(x, level[0]) == subsets(y, level[1])).mean(axis=1)
    size = lambda z: np.ascontiguousarray(z[:, 1:_HEAD]).view("<u4")[:, 0].astype(np.float64)
    total = size(x) + size(y)
    # A subset stays the same if none of the differing terms falls into it.
    with np.errstate(divide="ignore"):
        differing = np.log(same) / np.log1p(-0.5 ** common)
    likeness = np.clip(1 - differing / np.maximum(total, 1), 0, 1)
    likeness[np.abs(level[0] - level[1]) > 1] = 0
    likeness[(x == y).all(axis=1)] = 1
    return likeness


def likeness(a: str, b: str) -> Column:
    """How alike the texts of two fingerprint columns are: 1 for equal fingerprints, near 0 for texts on other matters.

    Texts whose numbers of terms differ more than fourfold count as not alike.
    """
    @F.pandas_udf("double")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(alike(x.tolist(), y.tolist()))

    return run(a, b)
