"""Extract the main text of web pages with boosted trees over their elements.

Each element is judged by its subtree's text and link density, the words in its tag and
attributes, its depth and its siblings.  One pass over the tree then picks the most
likely choice in which nothing inside a dropped element is kept.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.llm.boosting import BoostedTrees, fit

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(script|style|title|textarea|template|noscript|svg|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a line of text; they are kept or dropped with their block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out, and the elements whose start ends them.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"]),
}


@dataclass
class Page:
    """Elements in page order; the first stands for the page itself."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    #: Pieces of text with their element; None between two blocks.
    texts: list[tuple[int, str | None]] = field(default_factory=list)
    #: Characters of each element's own text that stand in links.
    linked: list[int] = field(default_factory=lambda: [0])


def parse(source: str) -> Page:
    """The block elements of a page and its text; broken markup is read as browsers do."""
    page, at, end, in_link = Page(), 0, 0, False
    parents, tags, texts = page.parents, page.tags, page.texts
    for token in _TOKEN.finditer(source):
        if token.start() > end:
            texts.append((at, source[end : token.start()]))
            if in_link:
                page.linked[at] += token.start() - end
        end = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                texts.append((at, " "))
            continue
        texts.append((at, None))
        if token[2]:
            node = at
            while node > 0 and tags[node] != tag:
                node = parents[node]
            if node > 0:
                at = parents[node]
        elif tag not in _VOID and tag not in ("html", "body"):
            if at and tag in _ENDED_BY.get(tags[at], ()):
                at = parents[at]
            page.linked.append(0)
            parents.append(at)
            tags.append(tag)
            page.names.append(token[4])
            at = len(tags) - 1
    if end < len(source):
        texts.append((at, source[end:]))
    return page


def _tokens(page: Page, node: int) -> list[str]:
    """The tag and the words of class, id and role."""
    found = ["<" + page.tags[node]]
    if "=" in page.names[node]:
        for names in _NAMES.findall(page.names[node]):
            found += _PART.findall("".join(names).lower())
    return found


def _features(page: Page, leanings: dict[str, float]) -> np.ndarray:
    """One row per element of the page."""
    n, parents, tags = len(page.tags), page.parents, page.tags
    text, links, stops, inside, children, paragraphs = [0] * n, page.linked[:], [0] * n, [1] * n, [0] * n, [0] * n
    for node, piece in page.texts:
        if piece:
            text[node] += len(piece)
            stops[node] += piece.count(".") + piece.count(",")
    for node in range(n - 1, 0, -1):
        parent = parents[node]
        text[parent] += text[node]
        links[parent] += links[node]
        stops[parent] += stops[node]
        inside[parent] += inside[node]
        paragraphs[parent] += paragraphs[node] + (tags[node] == "p")
        children[parent] += 1
    total, rows = max(text[0], 1), [(0.0,) * 15]
    depth, lowest, highest, seen = [0] * n, [0.0] * n, [0.0] * n, [0] * n
    for node in range(1, n):
        parent = parents[node]
        own = [leanings.get(token, 0.0) for token in _tokens(page, node)]
        depth[node] = depth[parent] + 1
        lowest[node], highest[node] = min(lowest[parent], *own), max(highest[parent], *own)
        seen[parent] += 1
        rows.append((
            math.log1p(text[node]), text[node] / inside[node], links[node] / max(text[node], 1), stops[node] / max(text[node], 1),
            text[node] / total, text[node] / max(text[parent], 1), depth[node], children[node], children[parent], seen[parent] / children[parent],
            paragraphs[node], min(own), max(own), lowest[node], highest[node]))
    return np.array(rows)


@dataclass
class PageModel:
    trees: BoostedTrees
    leanings: dict[str, float]

    def kept(self, pages: list[Page]) -> list[list[bool]]:
        """For each page, which elements belong to the main text."""
        features = [_features(page, self.leanings) for page in pages]
        chances = np.clip(self.trees.chances(np.concatenate(features)), 1e-4, 1 - 1e-4) if pages else np.zeros(0)
        gains = np.log(chances / (1 - chances)).tolist()
        found, first = [], 0
        for page in pages:
            found.append(_decode(page.parents, gains[first : first + len(page.tags)]))
            first += len(page.tags)
        return found


def _decode(parents: list[int], gains: list[float]) -> list[bool]:
    """Keep the elements with the highest total gain so that the kept part starts once per branch.

    Above the main text an element is open: it gives nothing itself and its children choose
    freely.  A kept element may drop a child; everything inside a dropped one is dropped.
    """
    n = len(parents)
    keep, leave = gains[:], [0.0] * n
    for node in range(n - 1, 0, -1):
        keep[parents[node]] += max(keep[node], 0.0)
        leave[parents[node]] += max(keep[node] - 1.0, leave[node], 0.0)
    state = [1] + [0] * (n - 1)  # 0: dropped, 1: open, 2: kept
    for node in range(1, n):
        above = state[parents[node]]
        if above == 2:
            state[node] = 2 if keep[node] > 0 else 0
        elif above == 1:
            state[node] = 2 if keep[node] - 1.0 > max(leave[node], 0.0) else 1 if leave[node] > 0 else 0
    return [s == 2 for s in state]


def main_text(page: Page, kept: list[bool]) -> str:
    """Kept text, one line per block, with white space and character references resolved."""
    blocks, block = [], []
    for node, piece in [*page.texts, (0, None)]:
        if piece is not None:
            if kept[node]:
                block.append(piece)
        elif block:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


#: Usual names of page parts, as (tag, words of class or id).
_MAIN = [("article", "post entry story"), ("main", "content main article"), ("div", "article content post entry story body text"), ("section", "article content story")]
_OTHER = [
    ("nav", "nav menu navbar breadcrumb navigation"), ("header", "header masthead top banner logo"), ("footer", "footer bottom copyright legal"),
    ("aside", "sidebar related widget aside recommended popular"), ("div", "ad ads advert advertisement sponsor promo"), ("div", "cookie notice consent alert popup newsletter"),
    ("form", "search login subscribe signup form contact"), ("section", "comments comment replies discussion respond"), ("div", "share social toolbar tags meta pager"),
]


def example_page(chance: random.Random) -> tuple[str, str]:
    """An invented page in one of many usual layouts, and its main text.

    Blocks of the main text carry the attribute ``data-main``, which no feature reads.
    """
    word = lambda: "".join(chance.choice("aeioubcdfglmnprst") for _ in range(chance.randint(1, 9)))
    words = lambda a, b: " ".join(word() for _ in range(chance.randint(a, b)))
    sentences = lambda: " ".join(words(4, 18).capitalize() + chance.choice([".", ".", ",", "?"]) for _ in range(chance.randint(1, 6)))
    kept: list[str] = []

    def element(tag: str, names: str, inner: str) -> str:
        tag = tag if chance.random() < 0.6 else "div"
        name = "" if tag != "div" and chance.random() < 0.6 else f' {chance.choice(["class", "id"])}="{chance.choice(names.split())}{chance.choice(["", "", "-" + word()])}"'
        return f"<{tag}{name}>{inner}</{tag}>"

    def other() -> str:
        tag, names = chance.choice(_OTHER)
        links = "".join(f"<li><a href='/{word()}'>{words(1, 4)}</a></li>" for _ in range(chance.randint(2, 9)))
        inner = {"nav": f"<ul>{links}</ul>", "form": f"<label>{words(1, 3)}</label><input name='q'>"}.get(tag) or chance.choice(
            [words(2, 12), f"<p>{sentences()}</p>", f"<h3>{words(1, 4)}</h3><ul>{links}</ul>", f"&copy; {words(2, 8)}", f"<div><b>{word()}</b><p>{sentences()}</p></div>" * chance.randint(1, 4)])
        return element(tag, names, inner)

    def block(tag: str) -> str:
        text = words(2, 9) if tag[0] == "h" else sentences()
        kept.append(text)
        marked = [f"<{chance.choice('abi')}>{w}</a>" if chance.random() < 0.03 else w for w in text.split()]
        return f"<{tag} data-main>{' '.join(marked)}" + ("" if tag == "p" and chance.random() < 0.15 else f"</{tag}>")

    parts = [block("h1")] if chance.random() < 0.8 else []
    for _ in range(chance.choice([1, 1, 2, 4, 8, 14])):
        parts.append(block(chance.choice(["p"] * 8 + ["h2", "blockquote"])))
        if chance.random() < 0.06:
            parts.append(other())
    main = element(*chance.choice(_MAIN), "".join(parts))
    around = [other() for _ in range(chance.randint(0, 4))] + [main] + [other() for _ in range(chance.randint(0, 4))]
    if chance.random() < 0.5:
        at = around.index(main)
        a, b = chance.randint(0, at), chance.randint(at + 1, len(around))
        around[a:b] = [element("div", "wrapper container page layout row site", "".join(around[a:b]))]
    return "<html><head><title>x</title></head><body>" + "".join(around) + "</body></html>", "\n".join(kept)


def train(pages: int = 1200, seed: int = 5) -> PageModel:
    """Learn from ``pages`` invented pages, whose main text is known element by element."""
    chance, parsed, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = parse(example_page(chance)[0])
        size = len(page.tags)
        good = ["data-main" in names for names in page.names]
        other, share = [False] * size, [0] * size
        for node, piece in page.texts:
            other[node] |= bool(piece and piece.strip()) and not good[node]
        for node in range(size - 1, 0, -1):
            parent = page.parents[node]
            good[parent] |= good[node]
            other[parent] |= other[node]
            share[parent] += good[node]
        parsed.append(page)
        labels.append([good[i] and (not other[i] or share[i] > 2) for i in range(size)])
    counts: dict[str, list[int]] = {}
    for page, main in zip(parsed, labels):
        for node in range(1, len(page.tags)):
            for token in _tokens(page, node):
                counts.setdefault(token, [0, 0])[main[node]] += 1
    leanings = {token: math.log((good + 1) / (bad + 1)) for token, (bad, good) in counts.items() if good + bad >= 10}
    rows = np.concatenate([_features(page, leanings) for page in parsed])
    return PageModel(fit(rows, np.concatenate(labels).astype(float)), leanings)


def page_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole html.

    The text is empty for null and empty pages and for pages without main text.  Repeated
    rows get equal results, other columns are ignored, and an empty table gives an empty
    result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for first in range(0, len(batch), 64):
                parsed = [parse(source.as_py() or "") for source in batch["html"].slice(first, 64)]
                texts += map(main_text, parsed, shared.value.kept(parsed))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return source.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
