"""Main text of web pages by the distribution of text over lines.

The markup is stripped, and each block element becomes a line. Navigation, adverts
and the like are left out. Over a sliding window of the other lines, the article
shows as a surge in text length that holds until a list of links. The first surge and
the last dive are the article's outer bounds: every line between them is kept,
however short it is and whether or not it is a link.
"""

from __future__ import annotations

import html
import re
from bisect import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE_CHARS = 80

# Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose content is not the article's text.
OUTSIDE = frozenset(
    "aside button datalist dialog footer form head header iframe menu nav noscript object select svg template".split()
)
# The same, where an ordinary element says what it is: whole names in its class, id or role.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget ad-banner ad-container ad-slot ad-wrapper comment-list "
    "comment-section comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-menu "
    "newsletter-signup related-articles related-posts share-buttons site-footer site-nav social-links".split()
)
# Neither these elements nor any that contain them are left out.
HOLDERS = frozenset("article body html main".split())
NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Comments, declarations and elements whose content is not markup, then any tag.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"""
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.DOTALL | re.IGNORECASE,
)


def names_outside(attributes: str) -> bool:
    """Whether a class, id or role among an element's attributes stands for a part outside the article."""
    names = " ".join("".join(m) for m in NAMING.findall(attributes)).lower().replace("_", "-")
    return not OUTSIDE_NAMES.isdisjoint(names.split())


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page in order: the text, its characters outside links, and whether an article element holds it.

    Parts outside the article are left out. An element that is never closed doesn't
    count as such a part, nor as a link. Without an article element, ``main`` stands for it.
    """
    tokens = [(m.start(), m.end(), m[2], (m[3] or "").lower(), m[4] or "") for m in TOKEN.finditer(page)]
    # For every opening tag of a part outside the article, the token that closes it.
    closing: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, (_, _, slash, name, _) in enumerate(tokens):
        if name and name not in VOID:
            if not slash:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                closing[opened[name].pop()] = i

    holders = [i for i, (_, _, slash, name, _) in enumerate(tokens) if name in HOLDERS and not slash]

    def holds_article(i: int) -> bool:
        after = bisect(holders, i)
        return tokens[i][3] in HOLDERS or (after < len(holders) and holders[after] < closing[i])

    holder = "article" if "article" in opened else "main"
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    free = at = depth = 0
    link_end = -1

    def end_line() -> None:
        nonlocal free
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, free, depth > 0))
        parts.clear()
        free = 0

    i = 0
    while i <= len(tokens):
        start, end, slash, name, attributes = tokens[i] if i < len(tokens) else (len(page), len(page), "", "html", "")
        if start > at:
            piece = page[at:start]
            parts.append(piece)
            free += 0 if i <= link_end else len(piece.strip())
        at = max(at, end)
        if name in BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        elif name == "a" and i in closing and "href" in attributes.lower():
            link_end = closing[i]
        if name == holder:
            depth = max(0, depth - 1) if slash else depth + 1
        # A header inside the article has its headline.
        outside = name in OUTSIDE and not (name == "header" and depth)
        if i in closing and (outside or (attributes and names_outside(attributes))) and not holds_article(i):
            if name not in BLOCKS:
                end_line()
            i = closing[i]
            at = tokens[i][1]
        i += 1
    return lines


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE_CHARS) -> str:
    """The article's lines, joined by line breaks; empty for null, empty or text-free pages."""
    lines = page_lines(page or "")
    if not lines:
        return ""
    # Short lines that are nothing but links have no length, unless they are the article's own.
    lengths = np.array([free or (len(text) if own or len(text) >= surge else 0) for text, free, own in lines])
    ahead = np.convolve(np.concatenate([lengths, [0] * window]), np.ones(window, dtype=np.int64))[window - 1 :]
    surge = min(surge, int(ahead.max()))
    # A window full of such lines, or more of them, is a list of links; the stretches lie between these lists.
    edges = np.diff(np.concatenate([[0], lengths == 0, [0]]).astype(np.int64))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lists = ends - begins >= window
    stretches = zip([0, *ends[lists]], [*begins[lists], len(lines)], strict=True)
    kept = [(i, j) for i, j in stretches if i < j and (ahead[i:j].max() >= surge or any(own for *_, own in lines[i:j]))]
    return "\n".join(text for text, *_ in lines[kept[0][0] : kept[-1][1]]) if kept else ""


def extract_text(pages: DataFrame, page: str = "html", text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Add the main text of every row's HTML and its length in characters.

    The whole page is read and nothing of the article is cut. Character references
    are decoded, white space inside a line becomes one blank, and lines are joined
    by one line break. Null, empty and text-free pages give an empty text. Columns
    that bear the names of the added ones are replaced.
    """

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(lambda page: main_text(page if isinstance(page, str) else None)).astype(object)

    return pages.withColumn(text, extracted(F.col(page))).withColumn(n_chars, F.length(text).cast("long"))
