"""Main text of web pages by two passes over their blocks.

The first pass decides blocks by length, link density and density of stop
words; blocks inside menus, footers, adverts and the like are never text.
Short or wordless blocks stay open, and in the second pass take the label of
the nearest decided block in the same part of the page.  If a page marks its
article (``article`` or ``main``) and it holds text, nothing outside counts.

Null and empty pages, and pages without main text, give an empty string.
Unclosed tags, comments and scripts are read as browsers read them.  Repeated
rows are extracted one by one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.llm.words import prepare

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.S | re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("aside button dialog footer form head menu nav".split())
ARTICLE = frozenset(("article", "main"))

#: Words in a class, id or role that mark a part of the page as something else than its text.
_OTHER_PART = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:
    ads?|adv|advert\w*|alert|author-?box|banner|breadcrumbs?|byline|comments?|complementary|consent|cookies?|disclaimer|discussion|
    disqus|gdpr|login|menu|modal|nav\w*|newsletter|notices?|notification|outbrain|paywall|popup|promo\w*|reader-?comments?|
    recommend\w*|related|replies|respond|search|share|sharing|side-?bar|signup|social|sponsor\w*|subscri\w*|taboola|tags|toolbar|
    warning|widget)(?![a-z])""", re.X | re.I)
_PAGE_FRAME = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:header|footer|masthead|contentinfo)(?![a-z])""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one
you were all her she there would their we him been has when who will no more if out so up said what its about than into them can only
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei
le la les de des et un une du en que qui dans pour par sur au plus ne pas ce il sont avec est son
el los las del y una por con para su se lo como más pero sus""".split())

LINKS_MOST = 0.4
SHORT = 70
STOP_LEAST = 0.15


class Block(NamedTuple):
    text: str
    link_share: float
    part: int
    excluded: bool


class _Open(NamedTuple):
    tag: str
    excluded: bool
    part: int


def blocks(page: str) -> tuple[list[Block], set[int]]:
    """The page's blocks in order, and the numbers of the parts that are its articles."""
    out: list[Block] = []
    articles: set[int] = set()
    path = [_Open("", False, 0)]
    pieces: list[str] = []
    linked: list[bool] = []
    link = False
    parts = 0

    def close() -> None:
        texts = [html.unescape(p) for p in pieces]
        text = " ".join("".join(texts).split())
        if text:
            sizes = [len("".join(t.split())) for t in texts]
            share = sum(n for n, in_link in zip(sizes, linked) if in_link) / sum(sizes)
            out.append(Block(text, share, path[-1].part, path[-1].excluded))
        pieces.clear(), linked.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()]), linked.append(link)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" "), linked.append(False)
        elif tag == "a":
            link = not m["end"]
        if tag in BLOCKS:
            close()
        if tag in VOID:
            continue
        if m["end"]:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if depth:
                if tag not in BLOCKS:
                    close()
                del path[depth:]
            continue
        above = path[-1]
        if above.tag == tag and tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
            path.pop()
            above = path[-1]
        inside = above.part in articles
        rest = m["rest"]
        excluded = tag in NEVER_TEXT or tag == "header" and not inside
        if rest and tag not in ("html", "body", *ARTICLE):
            excluded = excluded or bool(_HIDDEN.search(rest) or _OTHER_PART.search(rest) or not inside and _PAGE_FRAME.search(rest))
        if excluded and tag not in BLOCKS:
            close()
        if tag in ARTICLE and not inside:
            parts += 1
            articles.add(parts)
            path.append(_Open(tag, above.excluded, parts))
        elif tag in BLOCKS or excluded:
            path.append(_Open(tag, above.excluded or excluded, above.part))
    if at < len(page):
        pieces.append(page[at:]), linked.append(link)
    close()
    return out, articles


def _decide(block: Block, in_article: bool) -> bool | None:
    """Whether a block is main text, or None while its neighbours have to tell."""
    if block.excluded or block.link_share > LINKS_MOST:
        return False
    if len(block.text) < SHORT:
        return None
    tokens = block.text.lower().split()
    if sum(t.strip(".,;:!?\"'()") in STOP_WORDS for t in tokens) >= STOP_LEAST * len(tokens):
        return True
    return None if in_article else False


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by a space."""
    found, articles = blocks(page or "")
    labels = [_decide(b, b.part in articles) for b in found]
    candidates = [i for i, b in enumerate(found) if not b.excluded and labels[i] is not False]
    if any(found[i].part in articles for i in candidates):
        candidates = [i for i in candidates if found[i].part in articles]
    near: dict[int, list[tuple[int, int]]] = {}
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            part = found[i].part
            if labels[i] is not None and not found[i].excluded:
                last[part] = i
            elif labels[i] is None and part in last:
                near.setdefault(i, []).append((abs(i - last[part]), not labels[last[part]]))
    # A tie goes to text; a part without any decided block is text if it is an article.
    keep = lambda i: labels[i] or (not min(near[i])[1] if i in near else found[i].part in articles)
    return " ".join(found[i].text for i in candidates if keep(i))


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns to ``keep`` and ``text``, its main text."""
    prepare(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column(len(keep)).to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns[:len(keep)], texts], names=[*keep, "text"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html).mapInArrow(run, f"{kinds}, text string")
