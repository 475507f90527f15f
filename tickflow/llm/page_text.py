"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element; menus, forms, adverts and the
like are left out.  Summed over a sliding window of lines, text length surges where
the article begins and dives where it ends; everything between the two points is
kept, short lines included.  Article elements are a hint only: pages also use them
for teasers.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
#: Characters in a window that open an article, on pages that have so many.
SURGE = 80
#: Elements that never hold article text.
SKIPPED = "nav|aside|footer|form|button|select|option|textarea|noscript|template|svg|iframe|dialog|menu|object|canvas|head"
#: Elements whose content is not markup.
RAW = "script|style|title|textarea|noscript|template|svg|iframe"
#: Elements that do not end a line.
INLINE = "a|abbr|b|bdi|bdo|big|br|cite|code|data|del|dfn|em|font|i|img|ins|kbd|label|mark|q|s|samp|small|span|strike|strong|sub|sup|time|tt|u|var|wbr"
#: Words in class, id or role that mark page furniture.
FURNITURE = (
    "ad|ads|advert|advertisement|advertising|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|disqus|"
    "footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo|"
    "related|replies|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget"
)
#: First words of class names that describe the page around furniture, such as ``has-sidebar``.
LAYOUT = "has|with|no|not|without|is|hide|hidden"
_PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!svg\b[^>]*/>)({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I
)
_MARKS = re.compile(r"(?:\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_SKIPPED, _INLINE, _FURNITURE, _LAYOUT = (frozenset(x.split("|")) for x in (SKIPPED, INLINE, FURNITURE, LAYOUT))
_VOID = frozenset("area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr".split("|"))


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _SKIPPED or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    marks = " ".join("".join(m) for m in _MARKS.findall(attributes)).lower()
    named = (re.split(r"[^a-z]+", mark) for mark in marks.split())
    return any(words[0] not in _LAYOUT and not _FURNITURE.isdisjoint(words) for words in named) or bool(_HIDDEN.search(attributes))


def _closed(parts: list[re.Match]) -> set[int]:
    """Positions of the opening tags of page furniture that have a closing tag of their own."""
    opened: dict[str, list[int]] = {}
    closed = set()
    for i, part in enumerate(parts):
        name = (part[3] or "").lower()
        if name in _SKIPPED:
            if not part[2]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                closed.add(opened[name].pop())
    return closed


def _wrapping_forms(parts: list[re.Match]) -> set[int]:
    """Positions of the opening tags of forms that hold most of the page's text: the page is built inside them."""
    opened: list[tuple[int, int]] = []
    spans, total = [], 0
    for i, part in enumerate(parts):
        if part[5]:
            total += len(part[5].strip())
        elif (part[3] or "").lower() == "form":
            if not part[2]:
                opened.append((i, total))
            elif opened:
                start, before = opened.pop()
                spans.append((start, total - before))
    spans += [(start, total - before) for start, before in opened]
    return {start for start, size in spans if 2 * size > total and size > SURGE}


def page_lines(source: str) -> list[tuple[str, int, float]]:
    """One entry per block outside page furniture: its text, the number of the article element it lies in (0 for none), and the share of link text."""
    lines: list[tuple[str, int, float]] = []
    text: list[str] = []
    linked = depth = articles = number = links = 0
    skipping, whole = "", False
    parts = list(_PARTS.finditer(source))
    closed, wrapping = _closed(parts), _wrapping_forms(parts)

    def end_line() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                lines.append((joined, number if articles else 0, linked / len(joined)))
            text.clear()
            linked = 0

    for i, part in enumerate(parts):
        raw, closing, name, attributes, words = part.groups()
        name = (name or "").lower()
        if skipping:
            if name == skipping:
                depth += -1 if closing else not attributes.endswith("/")
            elif name in ("article", "main") and not closing and not whole:
                depth = 0  # furniture that was never closed ends where the article begins
            if depth:
                continue
            skipping = ""
            if name not in ("article", "main"):
                continue
        if words is not None:
            text.append(words)
            linked += len(words) * (links > 0)
        elif name == "br":
            text.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name:
            furniture = not closing and name not in _VOID and name not in ("html", "body", "article", "main") and i not in wrapping and _is_furniture(name, attributes, articles > 0)
            if furniture or name not in _INLINE:
                end_line()
            if furniture and not attributes.endswith("/"):
                skipping, depth, whole = name, 1, i in closed
            elif name in ("article", "main"):
                number += not closing and not articles
                articles = max(0, articles + (-1 if closing else 1))
    end_line()
    return lines


def _densest(lines: list[str]) -> list[str]:
    """The longest run of text between a surge and a dive of the text length over windows of lines."""
    lengths = [len(text) for text in lines] + [0] * WINDOW
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines) + 1)]
    surge = max(1, min(SURGE, max(sums)))
    best, start, chosen = 0, None, (0, 0)
    for i, total in enumerate(sums):
        if start is None and total >= surge:
            start = i
            while start and lines[start - 1]:  # short lines right before the surge, such as titles
                start -= 1
        elif start is not None and not total:
            if (size := sum(lengths[start:i])) > best:
                best, chosen = size, (start, i)
            start = None
    return [text for text in lines[slice(*chosen)] if text]


def main_text(source: str | None) -> str:
    """The article of a page, one line per block; '' when there is none."""
    lines = page_lines(source or "")
    marked = _densest([text if article else "" for text, article, _ in lines])
    # Outside an article element, lines made of links count as furniture too.
    teasers = len({article for _, article, _ in lines if article}) > 1
    free = _densest([text if (not teasers if article else links < 0.6) else "" for text, article, links in lines])
    # Article elements that hold the smaller part of the text are not the article.
    return "\n".join(marked if 2 * sum(map(len, marked)) >= sum(map(len, free)) else free)


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page.

    A null, empty or text-free page gets an empty text.  Broken markup is read as far
    as it goes: an unclosed block ends at the next one.  An existing column named
    ``text_column`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py()) for s in sources], pa.string())

    return pages.withColumn(text_column, extract(F.col(html_column)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = with_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
