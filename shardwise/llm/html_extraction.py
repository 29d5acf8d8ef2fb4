"""Main text of web pages by tag-path ratios.

Nodes of a page that play the same part hang on the same path of tags.  For each
path, the text length, the punctuation and the text inside links are added up and
divided by the number of nodes.  The ratios are fused into one score for each path
and smoothed along the page, and the paths that reach a share of the page's own
average are content.  Their nodes show where the article is; shorter nodes inside
it, such as headings, belong to it too.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.session import read_table

# A path is content if its smoothed score reaches this share of the page's average, weighted by text length.
THRESHOLD = 0.2
# A path with more than this share of its text in links is a list of links.
MOST_LINKED = 0.5
# The article lies in the smallest element with this share of the content found.
ARTICLE_SHARE = 0.8

# Elements whose source is read up to their end tag, and to the end of the page without one.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
# Elements inside a line that hold no article text.
_LEFT_OUT = {"button", "select", "datalist", "template", "svg", "math", "object", "audio", "video", "canvas", "map"}
# Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold text rather than other blocks; the article is never just one of these.
_LEAVES = {"p", "li", "dd", "dt", "pre", "blockquote", "tr", "figcaption", "caption", "summary", *_HEADINGS}
# Elements that start a new block of text.
_BLOCKS = {
    "html", "body", "head", "address", "article", "aside", "center", "details", "dialog", "div", "dl", "fieldset", "figure",
    "footer", "form", "header", "hgroup", "hr", "legend", "main", "menu", "nav", "ol", "search", "section", "table", "thead",
    "tbody", "tfoot", "ul", *_LEAVES,
}
# The start of one of these ends an open element of the first set, unless one of the second set is nearer.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
# Elements, roles and words in a class or id that mark what surrounds an article.
_AROUND = {"head", "nav", "footer", "aside", "menu", "dialog", "search"}
_ROLES = {
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search",
}
_LABELS = {
    "ad", "ads", "adsense", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "commentlist", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pager", "pagination", "popup", "promo", "promotion",
    "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}

_MARKUP = re.compile(
    r"""<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)(?:((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|([^>]*)>))"""
)
_CUT_OFF = re.compile(r"</?[a-zA-Z]|<!")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")


@dataclass
class Block:
    """Text between two block boundaries, the element that holds it and how many of its characters are in links."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """Elements in page order, each with its parent, tag, tag path and whether it surrounds the article; and the text."""

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])
    around: list[bool] = field(default_factory=lambda: [False])
    blocks: list[Block] = field(default_factory=list)


def _tokens(source: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ("", text, ""), start tags as ("<", name, attributes) and end tags as ("/", name, "")."""
    at, last, unclosed = 0, source.rfind(">") + 1, set()
    while match := _MARKUP.search(source, at, last):
        if match.start() > at:
            yield "", html.unescape(source[at : match.start()]), ""
        at, name = match.end(), (match[2] or "").lower()
        if not name:
            mark = "-->" if match[0] == "<!--" else ">"
            end = source.find(mark, at)
            at = end + len(mark) if end >= 0 else len(source)
        elif match[1]:
            yield "/", name, ""
        elif name in _RAW or (name in _LEFT_OUT and name not in unclosed):
            end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(source, at)
            if end:
                at = end.end()
            elif name in _RAW:
                at = len(source)
            else:
                unclosed.add(name)
        else:
            yield "<", name, match[3] or match[4] or ""
    cut = _CUT_OFF.search(source, at)
    yield "", html.unescape(source[at : cut.start() if cut else len(source)]), ""


def _marked(attributes: str) -> bool:
    """Whether attributes say that an element is hidden or surrounds the article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in _ROLES):
            return True
        if name == "style" and _NOT_SHOWN.search(value):
            return True
        if name in ("class", "id"):
            for label in value.split():
                words = [word.lower() for word in _LABEL_WORD.findall(label)]
                # "has-sidebar" describes a page with a sidebar, not the sidebar.
                if words and words[0] not in ("has", "no", "with", "without") and not _LABELS.isdisjoint(words):
                    return True
    return False


def parse(source: str) -> Page:
    """Read a page as browsers do where it matters here; unclosed, misplaced and cut-off tags are no errors."""
    page, stack, opened, known = Page(), [0], Counter(), {}
    marks, titled = set(), set()
    pieces: list[str] = []
    linked = link_depth = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append(Block(stack[-1], text, linked))
        pieces.clear()
        linked = 0

    def close(tags: set[str], unless: set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``unless`` is nearer."""
        nonlocal link_depth
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in tags:
                opened.subtract(page.tags[element] for element in stack[depth:])
                del stack[depth:]
                # A link that was never closed ends with the element it started in.
                link_depth = 0 if link_depth > depth else link_depth
                return
            if tag in unless:
                return

    for kind, name, attributes in _tokens(source):
        if not kind:
            pieces.append(name)
            linked += len(name.strip()) if link_depth else 0
        elif name == "a":
            link_depth = len(stack) if kind == "<" and "href" in attributes.lower() else 0
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        elif name in _BLOCKS:
            end_block()
            if kind == "/":
                close({name}, set())
                continue
            close({"p"}, {"table"})
            if name in _ENDS:
                close(*_ENDS[name])
            if name in _VOID:
                continue
            parent, element = stack[-1], len(page.tags)
            page.parents.append(parent)
            page.tags.append(name)
            page.paths.append(known.setdefault((page.paths[parent], name), len(known) + 1))
            page.around.append(name in _AROUND or (name == "header" and not (opened["article"] or opened["main"])))
            if name == "form" or (name not in ("html", "body", "main", "article") and _marked(attributes)):
                marks.add(element)
            if name in ("main", "h1") and not page.around[element]:
                titled.add(element)
            stack.append(element)
            opened[name] += 1
    end_block()

    # What holds the title or the main part surrounds nothing, however it is labelled.
    for element in range(len(page.tags) - 1, 0, -1):
        if element in titled:
            titled.add(page.parents[element])
    for element in range(1, len(page.tags)):
        page.around[element] |= page.around[page.parents[element]] or (element in marks and element not in titled)
    return page


def path_scores(page: Page, blocks: list[Block]) -> tuple[dict[int, float], dict[int, float]]:
    """Smoothed score of each tag path that holds ``blocks``, and the share of its text that is in links."""
    sums = defaultdict(lambda: np.zeros(4))
    for block in blocks:
        sums[page.paths[block.element]] += (1, len(block.text), len(_PUNCTUATION.findall(block.text)), block.linked)
    linked = {path: min(1.0, links / length) for path, (_, length, _, links) in sums.items()}
    fused = {path: length / n * (1 + marks / n) * (1 - linked[path]) for path, (n, length, marks, _) in sums.items()}
    along = np.pad([fused[page.paths[block.element]] for block in blocks], 1, mode="edge")
    smooth = (along[:-2] + 4 * along[1:-1] + along[2:]) / 6
    scores = defaultdict(float)
    for block, score in zip(blocks, smooth):
        scores[page.paths[block.element]] += score / sums[page.paths[block.element]][0]
    return scores, linked


def main_text(source: str | None) -> str:
    """The article of a page, one line for each block of text; empty if there is none."""
    page = parse(source or "")
    blocks = [block for block in page.blocks if not page.around[block.element]]
    if not blocks:
        return ""
    scores, linked = path_scores(page, blocks)
    score = np.array([scores[page.paths[block.element]] for block in blocks])
    length = np.array([len(block.text) for block in blocks])
    content = score >= THRESHOLD * np.average(score, weights=length)

    inside = np.zeros(len(page.tags))
    np.add.at(inside, [block.element for block in blocks], length * content)
    for element in range(len(inside) - 1, 0, -1):
        inside[page.parents[element]] += inside[element]
    article = max(i for i, tag in enumerate(page.tags) if tag not in _LEAVES and inside[i] >= ARTICLE_SHARE * inside[0])
    above = article
    while above and page.tags[above] not in ("article", "main"):
        above = page.parents[above]
    article = above or article
    within = [i == article for i in range(len(page.tags))]
    for element in range(article + 1, len(within)):
        within[element] = within[page.parents[element]]

    # Without an element of its own, the article reaches from the first content to the last.
    first, last = np.flatnonzero(content)[[0, -1]]
    loose = page.tags[article] in ("", "html", "body")
    kept = []
    for i, block in enumerate(blocks):
        tag = page.tags[block.element]
        belongs = within[block.element] and (not loose or first <= i <= last or tag in _HEADINGS)
        if not above:
            belongs |= bool(content[i]) or tag == "h1"
        if belongs and (tag in _HEADINGS or linked[page.paths[block.element]] <= MOST_LINKED):
            kept.append(block.text)
    return "\n".join(kept)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(source.as_py()) for source in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row for each row of ``pages``.

    White space inside a block of text becomes one space, and blocks are joined by a line break in page order.
    A null or empty page, and one without an article, gives an empty text.  Ids and URLs may be null, and
    repeated rows stay repeated.  Other columns are ignored.  An empty table gives an empty result.
    """
    texts = pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
