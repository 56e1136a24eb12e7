"""Secret scanning: trigram index first, regular expressions on the candidates only.

From every rule's regular expression a Boolean trigram query is derived:
alternatives, each a set of trigrams that a match must contain.  The index
stores, with each document, a bitmap of which of those trigrams occur, so the
postings of a trigram are one bit column, intersecting them is a bitwise AND,
and no text is shuffled.  A rule whose matches need no trigram scans all texts.

Null and empty texts hold no secrets.  Repeated rows are scanned one by one.
"""

from __future__ import annotations

from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import let


class Rule(NamedTuple):
    """A kind of secret; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0


#: Assignments of credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats with a fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + PREFIX_RULES

GAP = "\0"
MOST_ALTERNATIVES = 64


def _strings(parsed) -> list[str]:
    """Texts whose pieces between gaps appear in this order in every match, one per alternative."""
    out = [""]
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            found = [chr(arg)]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            found = [chr(a) for _, a in arg]
        elif name == "SUBPATTERN":
            found = _strings(arg[-1])
        elif name == "BRANCH":
            found = [s for branch in arg[1] for s in _strings(branch)]
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            found = ["", *_strings(arg[2])]
        elif name == "MAX_REPEAT" and arg[0] > 0:
            found = [s + GAP for s in _strings(arg[2])]
        else:
            found = [GAP]
        if len(out) * len(found) > MOST_ALTERNATIVES:
            found = [GAP]
        out = [a + b for a in out for b in found]
    return out


def trigram_query(regex: str) -> list[frozenset[str]]:
    """Lower-cased trigrams: a match has all those of at least one set.  Empty: any text may match."""
    pieces = [s.lower().split(GAP) for s in _strings(_parser.parse(regex))]
    sets = {frozenset(p[i:i + 3] for p in ps for i in range(len(p) - 2)) for ps in pieces}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def index(text: Column, trigrams: list[str]) -> Column:
    """Bitmap of the trigrams that occur in a text, 62 to a bigint."""
    lower = F.lower(text)

    def bits(low: Column) -> Column:
        groups = [trigrams[i:i + 62] for i in range(0, len(trigrams), 62)]
        word = lambda g: sum((F.when(low.contains(t), 1 << i).otherwise(0).cast("bigint") for i, t in enumerate(g)),
                             F.lit(0).cast("bigint"))
        return F.array(*map(word, groups))

    return let(lower, bits)


def _has(bitmap: Column, trigrams: list[str], query: list[frozenset[str]]) -> Column:
    """Intersect the postings of each alternative and unite the alternatives."""
    found = F.lit(not query)
    for needed in query:
        every = F.lit(True)
        for word in range(0, len(trigrams), 62):
            mask = sum(1 << i for i, t in enumerate(trigrams[word:word + 62]) if t in needed)
            if mask:
                every = every & (F.get(bitmap, F.lit(word // 62)).bitwiseAND(F.lit(mask)) == mask)
        found = found | every
    return found


#: Matches of a rule whose places are added up in one go.
MATCHES_PER_BLOCK = 256
SPANS = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Where the rule matches: lengths of the matches and of the text between them, added up."""
    pattern = F.lit(rule.regex)
    between = F.transform(F.split(text, rule.regex, -1), lambda s: F.length(s))
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: F.length(s))
    checked = (F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda s: F.length(s) >= rule.least)
               if rule.least else F.transform(matches, lambda n: F.lit(True)))
    steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("n"), checked.alias("ok"))
    nothing = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["place"].alias("place"), (s["end"] + by).alias("end"), s["kind"].alias("kind"))

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + s["gap"]
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), (begin + s["n"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((begin + s["n"]).alias("at"), F.when(s["ok"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(SPANS).alias("spans"))

    def in_blocks(steps: Column) -> Column:
        # Each block begins at 0 and is moved to its place, since a growing list is copied at every step.
        last = F.floor((F.size(steps) - 1) / MATCHES_PER_BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(F.slice(steps, i * MATCHES_PER_BLOCK + 1, F.lit(MATCHES_PER_BLOCK)), start, step))

        def united(blocks: Column) -> Column:
            begins = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda b, x: F.concat(b, F.array(F.element_at(b, -1) + x["at"])))
            return F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), lambda b, by: F.transform(b["spans"], lambda s: moved(s, by))))

        return F.when(F.size(steps) > 0, let(blocks, united)).otherwise(nothing)

    return F.coalesce(let(steps, in_blocks), nothing)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, the secrets found, by start and then rule order.

    Positions count characters from 0; ``end`` is exclusive.
    """
    queries = {r.kind: trigram_query(r.regex) for r in rules}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    whole = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast(SPANS)
    found = let(index(whole, trigrams), lambda bitmap: F.array_sort(F.concat(*(
        F.when(_has(bitmap, trigrams, queries[r.kind]), _spans(whole, r, place)).otherwise(nothing)
        for place, r in enumerate(rules)))))
    return documents.select(F.col(id), found.alias("spans"))
