"""Phrases whose words stand together far more often than chance, with exact counts.

A phrase can be frequent only if all pairs of neighbouring words in it are.  So
the corpus is first read for these pairs; they leave a bitmap of fixed size.

The second reading gives the edges of a weighted de Bruijn graph: from each word
on, the longest stretch of frequent pairs, five words at most, or fewer where a
piece of text or the frequent pairs end.  The weight of every edge flows to the
nodes it begins with, so one sum over the edges counts all shorter phrases too,
those at the end of a piece included.  A node whose whole flow comes in or goes
out by one edge lies inside an unary path; it is merged into the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.columns import bitmap, saved
from gridloom.llm.words import IN_PIECES, PIECE_ENDS, chunks, mix, prepare, words

MOST_WORDS = 5
#: Bits of the bitmap of frequent pairs.  A pair that shares another's bit is followed in vain, no more.
BITS = 1 << 25
#: Text whose edges are counted at once; smaller than elsewhere, since each edge is written out.
EDGE_BYTES = 3 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MARKS = bytes(b in PIECE_ENDS for b in range(256))


def _positions(texts: list, languages: list) -> tuple:
    """The words of the texts, the number of each word's language among ``kinds``, a hash of word and language, and whether the next word is in the same piece."""
    found = words(texts, IN_PIECES)
    follows = np.zeros(len(found.hashes), dtype=bool)
    if len(follows):
        raw = b" ".join(b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts) + b" "
        marks = np.cumsum(np.frombuffer(raw.translate(_MARKS), dtype=np.uint8), dtype=np.int32)
        follows[:-1] = marks[found.starts[1:]] == marks[found.ends[:-1] - 1]
        ends = found.first[1:]
        follows[ends[ends > 0] - 1] = False
    kinds = list(dict.fromkeys(languages))
    language = np.repeat(np.array([kinds.index(k) for k in languages], dtype=np.int64), np.diff(found.first))
    salts = np.array([xxhash.xxh3_64_intdigest(k) for k in kinds], dtype=np.uint64)
    return found, language, kinds, mix(found.hashes + salts[language]), follows


def _longer(shorter: np.ndarray, hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the stretches of ``k`` words from those of one word less; 0 where the words end."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    n = max(len(hashes) - k + 1, 0)
    out[:n] = mix(shorter[:n] * _BASE + hashes[k - 1:])
    return out


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring words occurs in a stretch of the corpus, by hash."""
    for batch in batches:
        texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in chunks(texts):
            *_, hashes, follows = _positions(texts[part], languages[part])
            pairs, counts = np.unique(_longer(hashes, hashes, 2)[follows], return_counts=True)
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])


def _edges(frequent):
    """(lang, phrase, n): the longest stretch of frequent pairs from each word on; the phrase without words counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(frequent.value, dtype=np.uint8)
        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts, EDGE_BYTES):
                found, language, kinds, hashes, follows = _positions(texts[part], languages[part])
                edge, reach = hashes.copy(), np.ones(len(hashes), dtype=np.int64)
                stretch, more = hashes, follows
                for k in range(2, MOST_WORDS + 1):
                    stretch = _longer(stretch, hashes, k)
                    if k == 2:
                        bit = stretch & np.uint64(BITS - 1)
                        pair = more = follows & (known[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1)
                    else:
                        more = more & np.append(pair[k - 2:], np.zeros(min(k - 2, len(pair)), dtype=bool))
                    edge[more], reach[more] = stretch[more], k
                _, at, counts = np.unique(edge, return_index=True, return_counts=True)
                spans = zip(found.starts[at].tolist(), found.ends[at + reach[at] - 1].tolist())
                phrases = [b" ".join(found.data[a:b].split()) for a, b in spans]
                total = np.bincount(language, minlength=len(kinds))
                lang = pa.array(kinds, pa.string()).take(pa.array(np.concatenate((language[at], np.arange(len(kinds))))))
                yield pa.record_batch([lang, pa.array(phrases + [b""] * len(kinds), pa.binary()).cast(pa.string()), pa.array(np.concatenate((counts, total)))],
                                      names=["lang", "phrase", "n"])

    return run


def phrase_counts(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100) -> DataFrame:
    """(lang, phrase, n): all phrases of up to five words that occur ``least`` times, and the empty phrase, which counts all words."""
    spark = documents.sparkSession
    prepare(spark)
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")).where("text is not null")
    pairs = texts.mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = spark.sparkContext.broadcast(bitmap(pairs.select(F.pmod("pair", F.lit(BITS))), BITS))
    edges = texts.mapInArrow(_edges(frequent), "lang string, phrase string, n bigint")
    word = F.split("phrase", " ", -1)
    nodes = F.transform(F.sequence(F.lit(1), F.size(word)), lambda k: F.array_join(F.slice(word, 1, k), " "))
    return edges.select("lang", F.explode(nodes).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, covered: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words in each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times among ``n`` words.  Of its cuts in two parts
    with ``l`` and ``r`` occurrences the one with the lowest score counts, the
    first one of equals; the score is 1000 * a * n / (l * r), rounded down.
    Phrases that occur ``covered`` percent of their times inside one longer
    phrase are left out.  Higher scores come first, then larger ``a``, then the
    phrase in byte order.

    Texts are lower-cased (A to Z) and split into pieces at punctuation marks and
    line breaks.  Null texts have no words; a null language is ``und``.  Repeated
    rows count as often as they occur.  A table without words gives no rows.
    """
    return ranked(saved(phrase_counts(documents, text, lang, least)), covered, most)


def ranked(counts: DataFrame, covered: int = 100, most: int = 2000) -> DataFrame:
    """The best phrases of a table of phrase counts; see ``collocations``."""
    word = F.split("phrase", " ", -1)
    size = F.size(word)
    part = lambda at, n: F.array_join(F.slice(word, at, n), " ")
    phrases = counts.where(size > 1)
    paths = phrases.select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    open_ = phrases.join(paths, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("n") * covered)

    cuts = open_.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    parts = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    total = counts.where("phrase = ''").select("lang", "n")
    wide = lambda x: f"cast({x} as decimal(19, 0))"  # products may pass 64 bits
    score = F.expr(f"(1000 * ({wide('a')} * {wide('n')})) div ({wide('l')} * {wide('r')})")
    scored = cuts.join(parts("left", "l"), ["lang", "left"]).join(parts("right", "r"), ["lang", "right"]).join(total, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
