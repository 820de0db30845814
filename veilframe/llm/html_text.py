"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at the tags that start a new line.  Each block is
described by its own word count and link density, by those of the blocks
before and after it, and by whether it stands in an article or in a part that
its tags or their names call, or hint to be, page furniture.  A decision tree, grown on the
labelled pages in ``EXAMPLES``, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from veilframe.llm.frames import free_name
from veilframe.llm.words import column

# Tags that stay within a line of text; br is a white space there.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is not text of the page.
SILENT = frozenset("script style title textarea noscript template svg math iframe object select button canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset("article main".split())
FURNITURE = frozenset("nav aside footer form dialog menu fieldset head".split())
# Furniture whose articles are not the page's own; an article or main element in other furniture is.
ASIDES = FURNITURE - {"form", "fieldset"}
# Words in class, id or role that speak for furniture.
ASIDE_WORDS = (
    "ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|comments?|disqus|repl(?:y|ies)|respond|"
    "related|recommended|teasers?|trending|complementary|contentinfo|dialog"
)
FURNITURE_WORDS = (
    f"{ASIDE_WORDS}|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    "side-?bar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|social|footer|masthead|toolbar|search|"
    "pagination|pager|disclaimer|tags"
)
# share-bar names a part of the page; share-enabled and tags-politics tell something about the text.
PARTS = "areas?|articles|banner|bars?|block|body|box|buttons?|col(?:umn)?|container|content|footer|form|group|header|icons?|inner|items?|links?|list|menu|messages?|nav|notice|panel|popup|posts?|row|section|slot|stories|text|thread|title|tools|unit|widget|wrap(?:per)?"
# has-sidebar and the like tell what else the page has.
_START = r"(?i)(?<![a-z])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bno[-_])"
_END = rf"(?![a-z])(?![-_](?!(?:{ASIDE_WORDS}|{FURNITURE_WORDS}|{PARTS}|\d+)(?![a-z])))"
HINTS = re.compile(rf"{_START}(?:{FURNITURE_WORDS})(?![a-z])")
FURNITURE_NAMES = re.compile(rf"{_START}(?:{FURNITURE_WORDS}){_END}")
ASIDE_NAMES = re.compile(rf"{_START}(?:{ASIDE_WORDS}){_END}|(?<!\S)(?:side-?bar|widgets?|modal|popup|footer|nav|menu)(?!\S)")
# A form that holds one of these is a wrapper of the page.
PAGE_PARTS = frozenset("nav main article h1".split())
FEATURES = ("content", "furniture", "words", "links", "words_before", "links_before", "words_after", "links_after")

_MARK = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|[!?])")
_STOP = re.compile(r""">|=\s*["']""")
_SILENT_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in SILENT}
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

# Labelled pages, made up for training: lines that begin with + are main text.
EXAMPLES = (
    """<header><a href=/>Daily Post</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
    <div class=ad>Buy now and save money on everything this week only.</div>
    <article><h1>+Storm reaches the coast</h1><p>+A strong storm reached the coast last night and closed several roads to all traffic.</p><p>+Indeed.</p>
    <p>+Read the <a href=/c>full report of the weather service</a></p><aside>More storms are expected in the coming weeks by most forecasters.</aside>
    <div class="share-bar"><a href=/x>Share</a></div><p>+Trains run again.</p><section id=comments><p>I saw it from my window and it was quite frightening, to be honest.</p></section></article>
    <footer>All rights reserved by the Daily Post publishing company.</footer>""",
    """<div class=menu><a href=/1>Home</a> <a href=/2>About</a></div><div id=body><h2>+On keeping bees</h2>
    <p>+Bees need a quiet place that gets the morning sun and is safe from the wind all year round.</p>
    <p>+In spring the keeper looks into each hive and counts the frames that hold brood and honey.</p><p>+They also need water close by, which many people who begin with bees tend to forget.</p></div>
    <div><a href=/3>Ten tools for the garden</a></div><div><a href=/4>How to plant an apple tree in autumn</a></div><div>Copyright 2020</div>""",
    """<div><a href=/>Start</a></div><div><a href=/k>Contact</a></div><p>+The council met on Tuesday to discuss the new bridge across the river and its cost to the town.</p>
    <p>+Members could not agree on who should pay for the work, and put the vote off until next month.</p><form><p>Enter your address to get our letter with all the news every week.</p></form>
    <div class="cookie-notice">We use cookies to give you the best experience on our site, as described in our policy.</div>""",
    """<div class="has-sidebar menu-left"><article><h1>+Ferry back in service</h1><p>+The ferry runs again after two weeks in the dock.</p><div class=comments><article><p>About time, my way to work took an hour longer without it.</p></article></div></article>
    <div class=sidebar><article><p>The ten best islands for a short trip with the whole family this summer.</p></article></div></div>""",
    """<form id=page><nav><a href=/>Home</a></nav><h1>+Opening hours of the town library from the first of May until the end of August</h1><p>+The library opens at nine on all days but Sunday, and closes at six in the evening.</p></form>""",
    """<main><h1>+Notes</h1><p>+Short.</p><ul><li>+First point</li><li>+Second point</li></ul><p>+<a href=/s>Source</a></p></main><div>Imprint</div><div><a href=/p>Privacy</a></div>""",
    """<article><p>+Only this.</p></article>""",
    """<article><p>+<a href=/t>Further reading</a></p></article>""",
    """<article><h1>+Apples</h1></article>""",
    """<p>+A plain page without any other parts still has a text that somebody wrote for others to read.</p>""",
    """<div><a href=/1>Home</a></div><div>Sign in</div>""",
    """<div><a href=/>Start</a></div><div class="post share-enabled"><h1>+The weekly market moves from Saturday to Friday as of next month</h1>
    <p>+The town has moved the market because the square is needed for the repair of the old well.</p><p>+Stalls open early.</p>
    <p>+Those who sell there were told last week, and most of them said that the new day suits them.</p></div>
    <div><a href=/5>Five markets in the region that are worth a visit on a long weekend with friends</a></div>""",
    """<div class="entry tags-politics"><h2>+A new school for the north of the town is to open in autumn</h2><p>+The school will have room for three hundred children and a hall that clubs may use.</p>
    <p>+No one objected.</p><p>+Work on the building begins in March and is to take about a year and a half.</p><div><a href=/6>Why the old school on the hill had to close its doors after ninety years</a></div></div>""",
    """<div><a href=/>Start</a></div><h1>+Fog</h1><p>+Fog lay over the whole valley until noon, and no boat left the harbour before one.</p>""",
    """<div>Page not found</div><div>Back</div><div>Terms of use</div>""",
)


@dataclass
class Block:
    text: str
    links: float  # share of the words that are link text
    content: bool
    furniture: float  # 1: by tag or name, 0.5: a name hints at it

    @property
    def words(self) -> int:
        return len(self.text.split())


def _marks(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, tag and attributes of each piece of markup; one that never ends takes the rest of the page, and a silent element its content."""
    at = 0
    while mark := _MARK.search(page, at):
        at = mark.end()
        if mark[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        else:
            while stop := _STOP.search(page, at):
                at = stop.end()
                if stop[0] == ">":
                    break
                end = page.find(stop[0][-1], at)  # a quoted value may hold anything
                at = end + 1 if end >= 0 else len(page)
            else:
                at = len(page)
        tag, attributes = (mark[3] or "").lower(), page[mark.end() : at].rstrip(">")
        if tag in SILENT and not mark[2] and not attributes.endswith("/"):
            end = _SILENT_END[tag].search(page, at)
            at = end.start() if end else len(page)
        yield mark.start(), at, bool(mark[2]), tag, attributes


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space made single."""
    found: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    opened: list[tuple[str, bool, float, bool, int]] = []  # block elements: tag, in content, in furniture, in an aside, number of the form around
    forms: list[int] = []  # of each block
    n_forms, wrappers = 0, {0}
    tags: Counter[str] = Counter()  # of those
    linked, at = False, 0
    outside = False, 0.0, False, 0

    def close_block() -> None:
        text = " ".join("".join(t for t, _ in pieces).split())
        if text:
            total = len(text.split())
            in_links = len("".join(t if link else " " for t, link in pieces).split())
            content, furniture, _, form = opened[-1][1:] if opened else outside
            forms.append(form)
            found.append(Block(text, min(1.0, in_links / total), content, furniture))
        pieces.clear()

    for start, after, end, tag, attributes in _marks(page):
        if start > at:
            pieces.append((html.unescape(page[at:start]), linked))
        at = after
        if tag == "a":
            linked = not end
        elif tag == "br":
            pieces.append((" ", linked))
        elif tag and tag not in INLINE and tag not in SILENT:
            close_block()
            linked = False
            if end:
                while tags[tag]:
                    last = opened.pop()[0]
                    tags[last] -= 1
                    if last == tag:
                        break
            elif tag not in VOID:
                if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and opened and opened[-1][0] == tag:
                    tags[opened.pop()[0]] -= 1
                content, furniture, aside, form = opened[-1][1:] if opened else outside
                names = " ".join("".join(n) for n in _NAMES.findall(attributes))
                named, hidden = tag not in ("html", "body", *CONTENT), bool(_HIDDEN.search(attributes))
                if tag in PAGE_PARTS:
                    wrappers.add(form)
                if tag in CONTENT:
                    content, furniture = True, 0.0
                aside |= tag in ASIDES or hidden or (named and bool(ASIDE_NAMES.search(names)))
                if aside or tag == "fieldset" or (tag == "header" and not content) or (named and FURNITURE_NAMES.search(names)):
                    furniture = 1.0
                elif named and HINTS.search(names):
                    furniture = max(furniture, 0.5)
                if tag == "form":
                    n_forms += 1
                    form = n_forms
                opened.append((tag, content, furniture, aside, form))
                tags[tag] += 1
    pieces.append((html.unescape(page[at:]), linked))
    close_block()
    for block, form in zip(found, forms, strict=True):
        block.furniture = max(block.furniture, float(form not in wrappers))
    return found


def features_of(blocks: list[Block]) -> np.ndarray:
    """FEATURES of each block."""
    own = np.array([(b.words, b.links) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    place = np.array([(b.content, b.furniture) for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([place, own, np.vstack([none, own[:-1]])[: len(own)], np.vstack([own[1:], none])[: len(own)]])


@dataclass
class Leaf:
    main: bool


@dataclass
class Split:
    feature: int
    bound: float
    low: Split | Leaf
    high: Split | Leaf


def grow(x: np.ndarray, main: np.ndarray, least: int = 1) -> Split | Leaf:
    """Decision tree that splits where the Gini impurity falls most, the first feature of equals."""
    if main.all() or not main.any():
        return Leaf(bool(main[0]))
    impurity = lambda y: 2 * y.sum() * (1 - y.mean()) if len(y) else 0.0
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= bound
            if min(low.sum(), (~low).sum()) >= least:
                after = impurity(main[low]) + impurity(main[~low])
                if best is None or after < best[0] - 1e-9:
                    best = after, feature, bound, low
    if best is None:
        return Leaf(main.mean() > 0.5)
    _, feature, bound, low = best
    return Split(feature, float(bound), grow(x[low], main[low], least), grow(x[~low], main[~low], least))


def is_main(tree: Split | Leaf, features: np.ndarray) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.bound else tree.high
    return tree.main


def trained_tree() -> Split | Leaf:
    """The tree grown on EXAMPLES."""
    pages = [blocks_of(page) for page in EXAMPLES]
    main = np.array([b.text.startswith("+") for blocks in pages for b in blocks])
    return grow(np.vstack([features_of(blocks) for blocks in pages]), main)


def main_text(page: str, tree: Split | Leaf) -> str:
    """The main blocks of a page, one per line."""
    blocks = blocks_of(page)
    return "\n".join(b.text for b, x in zip(blocks, features_of(blocks), strict=True) if is_main(tree, x))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page as ``text_col`` (underscores appended if the name is taken).

    A null page, or one without main text, gives an empty text.
    """
    text_col, tree = free_name(pages, text_col), trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in column(batch, html_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return pages.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField(text_col, T.StringType())]))
