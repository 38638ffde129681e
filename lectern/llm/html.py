"""Main text of web pages by tree scoring.

Every text block passes points for its length and commas to the elements around it,
discounted by the share of its characters that are links. The element with most points is
the core of the article. What lies beside it is kept if it has enough points of its own or is
running text with few links; so is what lies beside the parent, as long as the parent holds
mostly such text or is part of an <article> or <main>. Elements that are
never article text (menus, headers, footers, sidebars, notices, adverts, forms, scripts,
reader comments) are left out before scoring, by tag, role or words of their class and id.
Such words also name layouts ("has-sidebar"), so an element around the article stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.I | re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("nav header footer aside form button select head iframe svg dialog menu".split())
NEVER_TEXT_LABELS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer header menu modal nav navbar navigation newsletter notice popup promo related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split())
# Names of text that can be longer than the article it comes with.
_BESIDE_ARTICLE = re.compile(r"(?:^|\s)(?:comments?|disqus|cookies?|consent|modal|popup)(?![a-z])", re.I)
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote".split())
MOST_LINKS = 1 / 3  # share of link characters in running text
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    hidden: bool
    labels: list[str] = field(default_factory=list)  # those that name something other than article text
    points: float = 0.0
    plain_chars: int = 0  # outside links
    around_article: bool = False


@dataclass
class _Block:
    parent: _Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


def _suspect_labels(tag: str, attributes: str) -> list[str]:
    """Values of class, id and role with a word that names something other than article text."""
    if tag in ("html", "body", "main", "article") or not attributes:
        return []
    return [label for found in _LABELS.findall(attributes) if (label := "".join(found))
            and not NEVER_TEXT_LABELS.isdisjoint(re.split(r"[^a-z]+", label.lower()))]


def _hide_labelled(elements: list[_Element], blocks: list[_Block]) -> None:
    """Hide elements by their labels, except those around the first article or most of the text.

    ``elements`` are in page order. Comments and notices can be longer than the article, and
    so can an advert ("ad", not "has-ad") beside an <article>: they only stay if there is no
    other text.
    """
    for block in blocks:
        block.parent.plain_chars += sum(map(len, block.parts)) - block.link_chars
    for tag in ("main", "article"):
        element = next((e for e in elements if e.tag == tag and not e.hidden), None)
        while element:
            element.around_article = True
            element = element.parent
    for element in reversed(elements[1:]):
        element.parent.plain_chars += element.plain_chars
    everything, marked = elements[0].plain_chars, elements[0].around_article
    for element in elements[1:]:
        if element.labels and not element.around_article:
            beside = any(_BESIDE_ARTICLE.search(label) or marked and not NEVER_TEXT_LABELS.isdisjoint(label.lower().split())
                         for label in element.labels)
            element.hidden |= element.plain_chars < everything if beside else 2 * element.plain_chars <= everything
        element.hidden |= element.parent.hidden


def _blocks(html: str) -> list[tuple[_Element, str, float]]:
    """(element, text, share of link characters) of every visible block, in page order."""
    here = root = _Element("", None, False)
    elements, blocks, links, at = [root], [_Block(root)], 0, 0

    def text(piece: str) -> None:
        if piece and not here.hidden:
            blocks[-1].parts.append(piece)
            blocks[-1].link_chars += len(piece) if links else 0

    for found in _MARKUP.finditer(html):
        text(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            continue
        if found[2]:
            element = here
            while element.parent and element.tag != tag:
                element = element.parent
            here = element.parent or here
        elif tag not in VOID:
            if here.tag == "p" or here.tag == tag and tag in _ENDS_ITSELF:
                here = here.parent
            here = _Element(tag, here, here.hidden or tag in NEVER_TEXT, _suspect_labels(tag, found[4]))
            elements.append(here)
        if blocks[-1].parts:
            blocks.append(_Block(here))
        else:
            blocks[-1].parent = here
    text(html[at:].partition("<")[0] if re.search(r"<[/a-z][^>]*\Z", html[at:], re.I) else html[at:])

    _hide_labelled(elements, blocks)
    found = []
    for block in blocks:
        if block.parent.hidden:
            continue
        raw = "".join(block.parts)
        if words := " ".join(unescape(raw).split()):
            found.append((block.parent, words, block.link_chars / len(raw)))
    return found


@dataclass(eq=False)
class _Part:
    """An element with visible text, or (without parts of its own) one block of text."""
    parent: _Part | None
    tag: str = ""
    points: float = 0.0
    chars: float = 0.0
    link_chars: float = 0.0
    running_chars: float = 0.0  # in paragraphs, headings and lists
    parts: list[_Part] = field(default_factory=list)
    kept: bool = False


def _parts(blocks: list[tuple[_Element, str, float]]) -> tuple[list[_Part], list[_Part]]:
    """The elements around ``blocks``, each after its parent, and one part per block."""
    known: dict[_Element, _Part] = {}
    elements, leaves = [], []
    for element, words, link_share in blocks:
        path = []
        while element and element not in known:
            path.append(element)
            element = element.parent
        for e in reversed(path):
            known[e] = part = _Part(known.get(e.parent), e.tag)
            elements.append(part)
            if part.parent:
                part.parent.parts.append(part)
        around = known[path[0] if path else element]
        leaf = _Part(around, chars=len(words), link_chars=len(words) * link_share,
                     running_chars=len(words) * (around.tag in TEXT_TAGS))
        around.parts.append(leaf)
        leaves.append(leaf)
    for part in leaves + elements[::-1]:
        if part.parent:
            part.parent.chars += part.chars
            part.parent.link_chars += part.link_chars
            part.parent.running_chars += part.running_chars
    return elements, leaves


def _in_article(part: _Part | None) -> bool:
    while part and part.tag not in ("article", "main"):
        part = part.parent
    return part is not None


def _keep_around(core: _Part) -> None:
    """Mark ``core`` and the article text beside it and beside the elements around it."""
    bound = core
    while bound and bound.tag not in ("article", "main"):
        bound = bound.parent
    core.kept, here, kept_chars = True, core, core.chars
    while here.parent and here is not bound:  # what stands beside an article is not part of it
        for part in here.parent.parts:
            few_links = part.link_chars < MOST_LINKS * part.chars
            running = bound or 2 * part.running_chars > part.chars
            if part is not here and (part.points >= max(2.0, core.points / 5)
                                     or few_links and running):
                part.kept = True
                kept_chars += part.chars
        if here.parent.tag in ("body", "html") or not bound and kept_chars < 0.8 * here.parent.chars:
            break
        here = here.parent


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none.

    Character references are decoded and white space within a block becomes one space.
    Unclosed, truncated and badly nested markup is accepted.
    """
    blocks = _blocks(html or "")
    elements, leaves = _parts(blocks)
    scored: dict[int, _Part] = {}
    for leaf, (_, words, link_share) in zip(leaves, blocks):
        points = (1 + words.count(",") + min(len(words) / 100, 3)) * (1 - link_share)
        around = leaf.parent
        if around.tag in TEXT_TAGS and around.parent:
            around = around.parent
        for share in (1, 0.5, 0.25):
            around.points += points * share
            scored[id(around)] = around
            if not around.parent:
                break
            around = around.parent
    # A marked article holds the text, however long the replies beside it are.
    marked = [e for e in scored.values() if e.points > 0 and _in_article(e)]
    core = max(marked or scored.values(), key=lambda e: e.points, default=None)
    if not core or core.points <= 0:
        return ""
    _keep_around(core)
    for part in elements + leaves:
        part.kept |= bool(part.parent and part.parent.kept)
    return " ".join(words for leaf, (_, words, _) in zip(leaves, blocks) if leaf.kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` (main text) and ``n_chars`` (its code points) to every page.

    A null page gives an empty text. Columns that already have these names are replaced.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return (pages.withColumn("text", extracted(F.col(html)))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract(pages).select("page_id", "url", "text", "n_chars")
