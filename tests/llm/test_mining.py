"""Phrase collocations, fingerprints and hard negatives against plain brute-force versions, on small made-up tables with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm import fingerprints, negatives, phrases

ASCII_LOWER = {a: a + 32 for a in range(65, 91)}


def best_phrases(rows: list, least: int, most: int) -> list:
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of every piece."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            counts[lang or "und"].update(" ".join(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and " " in p}
        inside = lambda p, a: any(b >= a and p != q and f" {p} " in f" {q} " for q, b in frequent.items())
        ranked = []
        for p, a in frequent.items():
            if not inside(p, a):
                w = p.split(" ")
                cuts = [(count[" ".join(w[:k])], count[" ".join(w[k:])]) for k in range(1, len(w))]
                score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
                ranked.append((-score, -a, p.encode(), (p, a, *cuts[k], total[lang], score)))
        out += [(lang, i, *x[-1]) for i, x in enumerate(sorted(ranked)[:most], 1)]
    return out


def test_collocations(spark):
    rng = random.Random(5)
    stock = ["new york", "state of the art", "a", "b", "c", "É", "x\ty", "of the", "the", "of"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(stock) + rng.choice([" ", " ", "  ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 40)))) for _ in range(120)]
    rows += [("en", "New YORK " * 3000), ("de", None), ("de", ""), ("fr", " .\n, "), ("en", "one"), rows[0], rows[0]]
    # The extra columns bear names that the operator uses itself.
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    for least, most in ((5, 1000), (20, 4)):
        found = phrases.collocations(table, least=least, most=most).collect()
        assert sorted(map(tuple, found)) == sorted(best_phrases(rows, least, most))
        assert found
    assert phrases.collocations(table.limit(0)).collect() == []


def test_phrase_scores_beyond_64_bits(spark):
    counts = [("", 4_000_000_000_000), ("a", 3_000_000_000), ("b", 3_000_000_000), ("a b", 2_000_000_000)]
    assert 1000 * 2_000_000_000 * 4_000_000_000_000 > 1 << 64
    table = spark.createDataFrame([("en", *c) for c in counts], "lang string, phrase string, n bigint")
    assert [r["score"] for r in phrases.ranked(table).collect()] == [1000 * 2_000_000_000 * 4_000_000_000_000 // 3_000_000_000 ** 2]


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(6))
    stock = [word() for _ in range(3000)]
    texts = [" ".join(rng.choice(stock) for _ in range(n)) for n in [6, 20, 60, 200, 900, 9000] * 30]
    edited = [t[:-(len(t) // 4)] + texts[(i + 7) % len(texts)][:len(t) // 4] for i, t in enumerate(texts)]
    odd = [None, "", "?!", "…", "the", *texts[:2]]
    table = spark.createDataFrame([(i, t, e, 0) for i, (t, e) in enumerate(zip(texts + odd, edited + odd))], "id int, text string, edited string, print int").repartition(3)
    known = fingerprints.lexicon(table, largest_part=0.5)
    out = fingerprints.fingerprints(table, known, {"text": "print", "edited": "edited_print"})
    rows = sorted(out.withColumn("near", fingerprints.likeness("print", "edited_print")).collect())
    assert [r["id"] for r in rows] == list(range(len(texts + odd)))
    prints = [r["print"] for r in rows]
    near = np.array([r["near"] for r in rows])
    assert near[:180].mean() > 0.6 and (near[:180] > 0.4).mean() > 0.9
    other = fingerprints.alike(prints[:179], prints[1:180])
    assert other.mean() < 0.1 and ((near[:179] > other).mean() > 0.97)
    assert (near[180:] == 1).all() and prints[-2:] == prints[:2]
    assert prints[180] == prints[181] and len(set(prints[181:185])) == 4
    assert fingerprints.fingerprints(table.limit(0), fingerprints.lexicon(table.limit(0)), {"text": "print"}).collect() == []


def test_lexicon_keeps_a_band_of_document_frequencies(spark):
    texts = ["common rare0 middle", "common rare1 middle", "common rare2", "common common rare3", "common", None, ""]
    known = fingerprints.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"), largest_part=0.5)
    held = lambda w: (lambda p: known[p >> 3] >> (p & 7) & 1)(int(next(fingerprints._terms([w]))[0]) % fingerprints.PLACES)
    assert [held(w) for w in ("common", "middle", "rare0", "unseen")] == [0, 1, 0, 0]


def nearest(rows: list, is_anchor) -> list:
    vectors = np.floor(256 * np.array([r[1] for r in rows], dtype=float)).astype(np.int64)
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    out = []
    for i in np.flatnonzero([is_anchor(x) for x in ids]):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out += [(ids[i], ids[p], k, ids[j], score[p], score[j]) for k, j in enumerate(fits, 1)]
    return out


@pytest.mark.parametrize("size", [3, 64, 70])
def test_hard_negatives(spark, size):
    rng = np.random.default_rng(size)
    centers = rng.normal(size=(12, size))
    rows = [(i, (centers[rng.integers(12)] + rng.normal(size=size) * 0.6).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(600)]
    rows += [(600 + i, rows[10][1], i % 3) for i in range(40)]  # ties
    rows += [(650, [0.0] * size, 1), (651, rows[3][1], 99)]  # no direction; a label of its own
    odd = [(660, None, 1), (661, [float("nan")] + [0.0] * (size - 1), 1), (662, [float("inf")] * size, 2), (663, [None] * size, 0), (664, rows[0][1], None), (None, rows[0][1], 0), rows[5], rows[5]]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, score int").repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = nearest(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_t(2, size=(500, 100)) * 256).astype(np.int64)
    turn = negatives.rotation(100)
    everywhere = np.zeros((500, 1), dtype=np.int64)
    anchors = negatives.Anchors(np.arange(500), np.zeros(500), vectors, turn, everywhere, everywhere, 1)
    score, off = anchors.interval(*negatives.one_bit_codes(vectors, turn))
    assert (np.abs(score - vectors @ vectors.T) <= off).all()
    assert np.median(off) < 0.3 * np.median(np.linalg.norm(vectors, axis=1)) ** 2
