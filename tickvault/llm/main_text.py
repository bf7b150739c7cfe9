"""Extract the main text of web pages by the text and punctuation density of their tag paths."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Mapping
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Their content is code or raw text, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others start a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold the article.
ASIDE = {"aside", "button", "dialog", "footer", "form", "header", "head", "menu", "nav", "object", "select", "svg", "canvas", "audio", "video"} | RAW
#: Words in class, id and role names that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|legal|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\s_-])", re.I)
#: Share of a page's unlinked text outside furniture; with less, a wrapper of the page was taken for furniture.
LEAST_FREE = 0.1
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：¿¡]")


#: Their names say what the text is about, not what part of the page it is.
TEXT = HEADINGS | {"p", "pre", "blockquote", "td", "th", "dt", "dd"}


@dataclass
class Block:
    """One run of text between block elements, and the share of it inside links.

    ``path`` and ``furniture`` are nodes of the page's trees: its tag path, and the innermost element around
    it that looks like page furniture (0: none). ``article`` is the innermost article or main element, by where it starts.
    """

    path: int
    text: str
    linked: float
    furniture: int
    article: int | None
    aside: bool = False


@dataclass
class Page:
    """The blocks of a page in order. Both trees name each node's parent, which always comes before it."""

    blocks: list[Block]
    parents: list[int]  # of tag paths; equal paths are one node
    tags: list[str]  # the last tag of each path
    around: list[int]  # of elements that look like furniture
    elements: list[tuple[int, str]]  # where each of them starts, and its tag


class Open(NamedTuple):
    """An open element and what holds for all text inside it."""

    tag: str
    path: int
    furniture: int
    article: int | None
    link: bool
    paragraph: int | None  # place of the outermost open paragraph or heading


def parse(html: str) -> Page:
    """Read a page in one pass. Unclosed and stray tags are taken as browsers do, more or less.

    Script, style and other raw content ends at its own end tag only, whatever stands in it.
    """
    page = Page([], [0], [""], [0], [(0, "")])
    steps: dict[tuple[int, str], int] = {}
    stack, opened = [Open("", 0, 0, None, False, None)], Counter()
    pieces: list[tuple[str, bool]] = []

    def flush() -> None:
        text = " ".join("".join(t for t, _ in pieces).split())
        if text:
            links = sum(len(t.strip()) for t, in_link in pieces if in_link)
            page.blocks.append(Block(stack[-1].path, text, min(1.0, links / len(text)), stack[-1].furniture, stack[-1].article))
        pieces.clear()

    def close(first: int) -> None:
        opened.subtract(x.tag for x in stack[first:])
        del stack[first:]

    at = 0
    while token := TOKEN.match(html, at):
        at = token.end()
        closing, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                pieces.append((unescape(token[0]), stack[-1].link))
            continue
        if tag == "br":
            pieces.append((" ", False))
        if tag not in INLINE:
            flush()
        if closing:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph and the line's elements with it
                if stack[-1].paragraph is not None:
                    close(stack[-1].paragraph)
                if tag in ("li", "tr", "td", "th", "dd", "dt", "option") and stack[-1].tag == tag:
                    close(len(stack) - 1)
            outer = stack[-1]
            names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes))
            named = bool(names and tag not in TEXT and FURNITURE.search(names))
            furniture, article, path = outer.furniture, outer.article, outer.path
            if tag in HEADINGS and outer.tag == "header" and (opened["article"] > 0 or opened["main"] > 0):
                furniture = page.around[furniture]  # an article's own title
            elif tag in ASIDE or named and tag not in ("html", "body", "article", "main"):
                page.around.append(furniture)
                page.elements.append((token.start(), tag))
                furniture = len(page.around) - 1
            if tag in ("article", "main"):
                article = None if named else token.start()  # a reader's comment may be an article element too
            if tag not in INLINE:
                path = steps.setdefault((path, f"{tag}.{names}" if names else tag), len(page.parents))
                if path == len(page.parents):
                    page.parents.append(outer.path)
                    page.tags.append(tag)
            starts = len(stack) if outer.paragraph is None and (tag == "p" or tag in HEADINGS) else outer.paragraph
            stack.append(Open(tag, path, furniture, article, outer.link or tag == "a", starts))
            opened[tag] += 1
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.I).search(html, at)
                at = end.start() if end else len(html)
    flush()
    return page


def _below(parents: list[int], chosen: Container[int]) -> list[bool]:
    """Which nodes of a tree are chosen or lie below a chosen one."""
    inside = [0 in chosen]
    for node in range(1, len(parents)):
        inside.append(node in chosen or inside[parents[node]])
    return inside


def _sums(parents: list[int], own: Mapping[int, float]) -> list[float]:
    """What each node of a tree and all below it hold."""
    held = [own.get(node, 0) for node in range(len(parents))]
    for node in range(len(parents) - 1, 0, -1):
        held[parents[node]] += held[node]
    return held


def set_furniture_aside(page: Page) -> None:
    """Mark the blocks inside page furniture, but not for the sake of elements that wrap the page's content.

    What looks like furniture is a wrapper if it holds the article or main element with the most text, and that
    is more than all text outside furniture. On pages without such an element it is one if it holds most
    of the unlinked text and hardly any is left outside furniture.
    """
    sizes = [len(b.text) * (1 - b.linked) for b in page.blocks]
    articles, own = defaultdict(float), defaultdict(float)
    for b, size in zip(page.blocks, sizes):
        own[b.furniture] += size
        if b.article is not None:
            articles[b.article] += size
    free, wrappers = own[0], set()
    if articles:
        largest = max(articles, key=articles.get)
        if articles[largest] > free:
            node = next(b.furniture for b in page.blocks if b.article == largest)
            while node:  # all that is open around the article
                if page.elements[node][0] < largest:
                    wrappers.add(node)
                node = page.around[node]
    else:
        held, total = _sums(page.around, own), sum(sizes)
        for node, (_, tag) in enumerate(page.elements):
            if node and 2 * held[node] > total and (tag == "form" or tag not in ASIDE):
                if free >= LEAST_FREE * total:
                    break
                wrappers.add(node)  # from the outermost inwards
                free += own[node] if page.around[node] in wrappers or not page.around[node] else 0
    aside = _below(page.around, set(range(1, len(page.around))) - wrappers)
    for b in page.blocks:
        b.aside = aside[b.furniture]


def path_scores(page: list[Block]) -> np.ndarray:
    """Each block's content score: its tag path's text and punctuation per node, fused and smoothed.

    Long, punctuated text under few nodes marks an article's path; menus spread little text over many
    nodes. Scores are smoothed over neighbouring blocks, which lifts headings and short paragraphs
    between long ones, and are zero inside page furniture.
    """
    nodes, chars, marks = defaultdict(int), defaultdict(float), defaultdict(int)
    for b in page:
        nodes[b.path] += 1
        chars[b.path] += len(b.text) * (1 - b.linked)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
    score = np.array([np.sqrt(chars[b.path] / nodes[b.path] * (1 + marks[b.path] / nodes[b.path])) for b in page])
    score[[b.aside for b in page]] = 0
    padded = np.pad(score, 1, mode="edge")
    return np.where(score > 0, (padded[:-2] + 2 * score + padded[2:]) / 4, 0)


def main_text(html: str | None, threshold: float = 0.25) -> str:
    """The page's article, one line per block; empty if there is none.

    Paths whose best smoothed score reaches ``threshold`` times the page's deviation from zero are
    content. So are all other paths below the article or main element that holds the most content text,
    unless they are furniture or mostly links: lists, tables and headings of the article. Without such an
    element, the innermost one around all content takes its place, so titles and sections stay together.
    """
    tree = parse(html or "")
    set_furniture_aside(tree)
    page = tree.blocks
    score = path_scores(page) if page else np.zeros(0)
    if not score.any():
        return ""
    best: dict[int, float] = defaultdict(float)
    for b, s in zip(page, score):
        best[b.path] = max(best[b.path], s)
    least = threshold * float(np.sqrt(np.mean(np.square(score[score > 0]))))
    content = {path for path, s in best.items() if s >= least}
    held: dict[int, int] = defaultdict(int)
    for b in page:
        if b.path in content and not b.aside:
            held[tree.parents[b.path]] += len(b.text)
    home, node = 0, max(held, key=held.get)
    while node:
        home = node if tree.tags[node] in ("article", "main") else home  # the outermost one, if they are nested
        node = tree.parents[node]
    if not home:
        everything = _sums(tree.parents, held)
        home = max(node for node, n in enumerate(everything) if n == everything[0])
    inside = _below(tree.parents, {home})
    return "\n".join(b.text for b in page if not b.aside and inside[b.path] and (
        b.path in content or b.linked < 0.5 or tree.tags[b.path] in ("td", "th")))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages with a column ``text``: the article of the whole html, without page furniture and markup.

    Character references are decoded, white space inside a block becomes one space, and blocks follow
    in page order on lines of their own. Null, empty and article-less pages give an empty text. Every
    page is judged alone, so the job never shuffles.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.col(f"`{html}`").cast("string")))
