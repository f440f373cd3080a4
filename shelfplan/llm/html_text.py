"""Main text of web pages by the distribution of text over their lines.

Markup is stripped and the page becomes a list of lines, one for each block of text. The text
lengths of a few neighbouring lines are summed in a sliding window. Where the sums surge, the
main text begins; where they dive to nothing, it ends. Lines in menus, headers, footers,
sidebars, notices, adverts, forms and comments carry no weight and are never kept. Headings and paragraphs
are kept wherever they stand, for a menu or an advert may part them from the rest of the main
text. If a page marks its articles, each line inside them weighs as much as a surge, and the others nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.workspace import table
from shelfplan.session import ship_package

WINDOW = 3
SURGE = 80

HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>")
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|</?[a-zA-Z][^>]*>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements that hold no main text, and words in class, id or role that mark such an element.
ASIDE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "cookie", "cookies", "consent", "notice", "popup", "modal",
    "newsletter", "subscribe", "share", "social", "related", "comment", "comments", "footer", "header"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Beside one of these, such a word tells how the page looks, as in "has-sidebar" or "comments-open".
STATE_WORDS = {"has", "with", "without", "no", "is", "open", "opened", "closed", "enabled", "disabled", "active"}
SPACES = {"br", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose end tag may be left out: the next block ends them.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
MAIN_ELEMENTS = {"article", "main"}
# Asides that end where a main element begins: pages leave them open, or put everything into one form.
ENDED_BY_MAIN = {"nav", "header", "form", "menu", "button", "select"}
# Elements that mark a line as running text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_ELEMENTS = {"p", "blockquote", *HEADINGS}


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE_ELEMENTS:
        return True
    if not attributes or name in ("body", "html", *MAIN_ELEMENTS):
        return False
    words = ASIDE_WORDS - {"header"} if name in HEADINGS else ASIDE_WORDS
    names = [set(re.split(r"[^a-z0-9]+", n)) for m in NAMES.finditer(attributes) for n in "".join(m.groups("")).lower().split()]
    return any(words & parts and not STATE_WORDS & parts for parts in names)


def _without_hidden(page: str) -> str:
    """Comments and scripts leave no trace, not even inside a word; other hidden elements part words."""
    return HIDDEN.sub(lambda m: " " if m[1] and m[1].lower() not in ("script", "style", "template") else "", page)


def page_lines(page: str) -> Iterator[tuple[str, bool, bool, bool]]:
    """The page's blocks of text in order: (text, in an aside, in a marked article, a heading or paragraph)."""
    page = _without_hidden(page)
    parts: list[str] = []
    aside, aside_depth, main_depth, at, block = "", 0, 0, 0, ""

    def line() -> Iterator[tuple[str, bool, bool, bool]]:
        if text := " ".join(html.unescape("".join(parts)).split()):
            yield text, bool(aside), main_depth > 0, block in TEXT_ELEMENTS
        parts.clear()

    for tag in TAG.finditer(page):
        parts.append(page[at:tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if name in SPACES:
            parts.append(" ")
        starts_aside = not aside and not closing and name not in VOID and _is_aside(name, attributes)
        if name in INLINE and not starts_aside and name != aside or name in SPACES or not name:
            continue
        yield from line()
        block = "" if closing else name
        if name in MAIN_ELEMENTS and not closing and aside in ENDED_BY_MAIN:
            aside = ""
        if aside and aside in OPEN_ENDED and name not in INLINE:
            aside = ""
            starts_aside = not closing and name not in VOID and _is_aside(name, attributes)
        if starts_aside:
            aside, aside_depth = name, 1
        elif name == aside:
            aside_depth += -1 if closing else 1
            aside = aside if aside_depth else ""
        elif name in MAIN_ELEMENTS and not aside:
            main_depth = max(0, main_depth + (-1 if closing else 1))
    parts.append(page[at:])
    yield from line()


def main_text(page: str | None) -> str:
    """The lines between surge and dive and all headings and paragraphs, joined by empty lines.

    On a page that marks its articles these are the lines inside them. The text is empty if there are none.
    """
    lines = list(page_lines(page or ""))
    marked = any(in_main and not aside for _, aside, in_main, _ in lines)
    weights = [0 if aside or marked > in_main else len(text) + (SURGE + 1) * in_main for text, aside, in_main, _ in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge, kept, start = min(SURGE, max(sums, default=0) / 2), [], 0
    while start < len(sums):
        end = start
        while end < len(sums) and sums[end]:
            end += 1
        surges = end > start and max(sums[start:end]) > surge
        kept += [line[0] for line, weight in zip(lines[start:end], weights[start:end]) if weight and (surges or line[3])]
        start = end + 1
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (page_id, url, text), one per input row; a null or empty page gives an empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(htmls: pd.Series) -> pd.Series:
        return htmls.map(main_text)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text(html_col).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
