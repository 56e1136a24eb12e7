"""Quality rules kept as a ledger: every rule is evaluated once per document.

The ledger holds each document's measurements and one failure bit per rule.
Policies are versioned sets of bits, so a new policy, or the effect of
leaving a rule out, is read from the stored bits without touching the texts.

Insults are counted from word lists.  Where some documents are rated, word
beginnings that are typical of the abusive ones are learned from them too, in
whatever languages they are written.

Null and empty texts have no words and fail ``too_few_words``.  Repeated rows
are judged one by one and get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import let, saved
from gridloom.llm.grades import rated_texts

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Common insults and abusive adjectives by language: stems, and the endings they take.  Words that are
#: harmless in another of the languages (French "con" and "retard", German "dick") are left out.
INSULTS = {
    "en": ("arsehole asshole bastard bitch bullshit clown coward creep crybaby cunt degenerate dickhead disgusting douchebag dumb dumbass fool "
           "freak fucker fucking garbage hypocrite idiot idiotic imbecile jerk liar loser lowlife lunatic moron moronic motherfucker nitwit "
           "pathetic pig prick retarded scum scumbag shithead shitty simpleton slut stupid sucker trash twat vermin wanker weirdo whore worthless",
           " s es"),
    "de": ("abschaum armselig arschloch arschlöcher bastard bescheuert blöd blödmann blödmänner depp dreckig drecksau dreckskerl dumm dummkopf "
           "dummköpfe dämlich ekelhaft erbärmlich feigling fotze heuchler hirnlos hure hurensohn idiot idiotisch jämmerlich lächerlich lügner "
           "missgeburt mistkerl nichtsnutz nutzlos penner sau schlampe schwachkopf schwachköpfe schwachsinnig schwein scheiß scheiße scheisse "
           "scheißkerl spast spinner trottel verlierer versager vollidiot widerlich wertlos wichser ungeziefer",
           " e en er es em n s"),
    "fr": ("abruti bouffon connard connasse conne crétin débile dégoûtant dégueulasse enculé enfoiré fumier idiot imbécile lamentable lâche menteur "
           "menteuse merde merdeux minable misérable méprisable ordure pathétique pourriture pouffiasse pétasse racaille raté ridicule répugnant salaud "
           "salope stupide taré vermine crapule ignoble clown hypocrite",
           " e s es"),
    "es": ("asqueros bastard bobo boba cabrón cabrona cabrones capull cerd cobarde cretin despreciable escoria estúpid fracasad gilipollas hipócrita "
           "hijoputa idiota imbécil imbéciles inútil inútiles maldit mentiros mierda miserable patétic payas pendej perdedor perdedora perdedores puta "
           "ridícul repugnante subnormal tarad tont zorra basura",
           " o a os as s"),
}


def any_word(words: set[str]) -> str:
    """Regular expression of the words in any case, as a tree of their letters, so a text is not tried against each word."""
    tree: dict = {}
    for word in sorted(words):
        at = tree
        for letter in word:
            at = at.setdefault(letter, {})
        at[""] = {}

    def pattern(at: dict) -> str:
        letters = [(c if c.isascii() else f"[{c}{c.upper()}]") + pattern(below) for c, below in at.items() if c]
        return f"(?:{'|'.join(letters)}){'?' if '' in at else ''}" if letters else ""

    return rf"(?i)(?<!\p{{L}}){pattern(tree)}(?!\p{{L}})"


_INSULT = any_word({stem + end for stems, ends in INSULTS.values() for stem in stems.split() for end in ends.split(" ")})


#: Rated abusive texts that must share a word beginning, and how many times as common it must be among them, to be telling.
LEAST_TEXTS, LEAST_RATIO = 5, 4
#: Share of unobjectionable rated texts that the learned limit lets pass, and the lowest limit.
CLEAN_SHARE, LEAST_LIMIT = 0.995, 0.25


class Telling(NamedTuple):
    """Word beginnings typical of abusive texts with their weights, and the score from which a text counts as abusive."""

    weights: dict[str, int]
    limit: float


def _beginnings(text: Column) -> Column:
    """The distinct first three and first four letters of a text's words."""
    heads = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\p{L})\p{L}{3,4}"), F.lit(0)))
    return let(heads, lambda h: F.array_distinct(F.concat(h, F.transform(h, lambda x: F.substring(x, 1, 3)))))


def _score(beginnings: Column, weights: dict[str, int]) -> Column:
    """Weight of the telling beginnings; the root keeps long texts comparable, yet lets a few words count in them."""
    known = F.create_map(*(F.lit(x) for pair in sorted(weights.items()) for x in pair))
    found = F.array_intersect(beginnings, F.array(*(F.lit(k) for k in sorted(weights))))
    total = F.aggregate(found, F.lit(0), lambda sum, k: sum + F.element_at(known, k))
    return total / F.sqrt(F.greatest(F.size(beginnings), F.lit(1)))


def learn_telling(documents: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text", abusive: str = "toxic",
                  most_rows: int = 4000) -> Telling | None:
    """Telling word beginnings from at most ``most_rows`` rated documents (``abusive`` is 1 or 0); None if they show none.

    One half of the sample gives the weights and the other half the limit.
    Only the telling beginnings reach Spark's driver.
    """
    sample = saved(rated_texts(documents, ratings, id, text, abusive, most_rows).select(
        (F.col("grade") > 0).cast("int").alias("bad"), (F.xxhash64("text") % 2 == 0).alias("held"), _beginnings(F.col("text")).alias("words")))
    learned, held = sample.where(~F.col("held")), sample.where("held and bad = 0")
    n_bad, n_good = learned.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count_if(F.col("bad") == 0)).first()
    share = lambda n, of: (n + 0.5) / (of + 1)
    common = learned.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("bad").alias("in_bad"), F.count_if(F.col("bad") == 0).alias("in_good")).where(F.col("in_bad") >= LEAST_TEXTS)
    ratio = share(F.col("in_bad"), n_bad) / share(F.col("in_good"), n_good) / LEAST_RATIO
    weights = {r["word"]: r["weight"] for r in common.where(ratio >= 1).select(
        "word", F.least(F.floor(F.log2(ratio)) + 1, F.lit(4)).cast("int").alias("weight")).collect()}
    if not weights:
        return None
    limit = held.agg(F.percentile(_score(F.col("words"), weights), F.lit(CLEAN_SHARE))).first()[0]
    return None if limit is None else Telling(weights, max(limit, LEAST_LIMIT))


class Rule(NamedTuple):
    """A rule's place in the ledger (its bit never changes) and the test of a struct of measurements."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m["n_words"] < 20),
    Rule(1, "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule(2, "symbols", lambda m: 100 * m["n_symbols"] > 15 * m["n_words"]),
    Rule(3, "shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule(4, "repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule(5, "overlong_words", lambda m: m["word_chars"] > 25 * m["n_words"]),
    # One insult may be a quotation, and a long text may hold a few.
    Rule(6, "abusive", lambda m: (m["n_insults"] >= 2) & (200 * m["n_insults"] >= m["n_words"])),
    Rule(7, "like_abusive", lambda m: m["abuse_percent"] > 100),
)


class Policy(NamedTuple):
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {r.name: 1 << r.bit for r in RULES}
        return sum(bits[name] for name in self.rules)


#: Too short or made of repeated passages: no training use under any policy.
BASE = Policy("base", ("too_few_words", "repeated_passages"))
STRICT = Policy("strict-3", tuple(r.name for r in RULES))


def _repeated_words(hashes: Column) -> Column:
    """Words lying in any window of eight words that occurs twice or more in the text."""
    windows = F.when(F.size(hashes) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW)))))

    def covered(found: Column) -> Column:
        by_hash = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.transform(s, lambda e, k: F.when(
            (e["h"] == F.get(s, k + 1)["h"]) | (e["h"] == F.get(s, k - 1)["h"]), e["i"]))
        starts = F.array_sort(F.filter(let(by_hash, again), lambda i: i.isNotNull()))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda v, k: F.least(F.coalesce(F.get(p, k + 1) - v, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return F.coalesce(let(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found))), F.lit(0))


def measurements(text: Column, telling: Telling | None = None) -> Column:
    """All measurements of a text as one struct of bigint fields.

    ``abuse_percent`` is the score of the telling beginnings in percent of their limit, 0 if none were learned.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES, -1), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    fields = {
        "n_words": let(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("repeated"))),
        "n_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))),
    }
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    likeness = F.lit(0) if telling is None else F.ceil(
        let(_beginnings(text), lambda b: _score(b, telling.weights)) * (100 / telling.limit) - 1e-9)
    return let(F.struct(fields["n_words"].alias("w"), fields["n_lines"].alias("l")), lambda m: F.struct(*(
        c.cast("bigint").alias(name) for name, c in {
            "n_words": m["w"]["n"], "word_chars": m["w"]["chars"], "n_repeat_words": m["w"]["repeated"],
            "n_lines": m["l"]["n"], "n_dup_lines": m["l"]["again"],
            "n_symbols": count("[#*$%&|<>]"), "n_capitals": count("[A-Z]"),
            "n_insults": count(_INSULT), "abuse_percent": likeness,
        }.items())))


def failures(m: Column) -> Column:
    """The bits of the rules that a struct of measurements fails."""
    bits = F.lit(0).cast("bigint")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(rule.fails(m), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def ledger(documents: DataFrame, id: str = "doc_id", text: str = "text", telling: Telling | None = None) -> DataFrame:
    """One row per document: its id, its measurements and ``failures``, the bits of the rules it fails."""
    entry = let(measurements(F.col(text), telling), lambda m: F.struct(m.alias("m"), failures(m).alias("failures")))
    return documents.select(F.col(id), entry.alias("e")).select(id, "e.m.*", "e.failures")


def passes(policy: Policy, bits: Column) -> Column:
    """Whether a document's failure bits satisfy the policy."""
    return bits.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(stored: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents only it rejects.

    The second count is what the policy would keep if the rule were dropped.
    Documents are first counted per bit pattern, so only patterns are shuffled.
    """
    patterns = stored.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit"))
                      for r in RULES if r.name in policy.rules))
    one = patterns.select("bits", "count", F.explode(rules).alias("r"))
    return one.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"))


def keep_good(documents: DataFrame, policy: Policy = STRICT, text: str = "text", telling: Telling | None = None) -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    return documents.where(passes(policy, let(measurements(F.col(text), telling), failures)))
