"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element becomes one line. Lines of
menus, page headers and footers, sidebars, notices, adverts, forms and reader
comments are left out, as are lines outside the article where the page marks
one. Elsewhere text lengths without links are summed over a sliding window of
lines: text surges where the sum passes a threshold and dives where it falls to
nothing, and every line from the first surge's stretch to the last one's is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

#: Lines in a window, and its text length (code points) at which text surges.
WINDOW, SURGE = 3, 80

RAW = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)(?:>|$)|<[!?/][^>]*+(?:>|$)""", re.I)
NAMES = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SPACE = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset("article main".split())
#: Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hgroup hr li main menu nav ol p pre search section table tbody td tfoot th thead tr ul".split()
    ),
    "li": frozenset({"li"}),
    **dict.fromkeys(("dd", "dt"), frozenset({"dd", "dt"})),
    **dict.fromkeys(("td", "th"), frozenset("td th tr tbody tfoot".split())),
    "tr": frozenset("tr tbody tfoot".split()),
    "option": frozenset("option optgroup".split()),
}
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button head".split())
#: Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted recommended related respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)


def _aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if not attributes.strip() or tag in ("body", "html", "article", "main"):
        # An article inside the comments is already inside an element that counts as aside.
        return tag == "article" and "comment" in attributes.lower()
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role"):
            for word in value.split():
                parts = [p.lower() for p in PART.findall(word)]
                if ASIDE_WORDS & set(parts) and parts[0] not in ("has", "with", "no", "without"):
                    return True
    return False


def lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """Each block of a page: text, length of its link text, whether in an article, whether beside the article."""
    out: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    linked = depth = within = 0
    aside = ""  # the open element that is not part of the article
    inside: list[str] = []  # what is open in it, if its end tag may be left out
    in_link = False

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            out.append((text, min(linked, len(text)), within > 0, bool(aside)))
        parts.clear()
        linked = 0

    page = RAW.sub(" ", page)
    end = 0
    for m in TAG.finditer(page):
        if m.start() > end:
            parts.append(text := page[end : m.start()])
            linked += len(text) * in_link
        end = m.end()
        tag = (m[2] or m[5] or "").lower()
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if tag == "a":
            in_link = not closing
        if tag in SPACE:
            parts.append(" ")
        if aside in ENDED_BY and tag and tag not in INLINE:
            if closing and tag in inside:
                del inside[inside.index(tag) :]
            elif not inside and (tag == aside or tag not in ENDED_BY if closing else tag in ENDED_BY[aside]):
                close()
                aside = ""
            elif not closing and tag not in VOID and tag not in ENDED_BY:
                inside.append(tag)
        hides = not aside and not closing and tag not in VOID and _aside(tag, attributes)
        if hides or tag and tag not in SPACE and (tag not in INLINE or aside == tag):
            close()
        if aside in ENDED_BY:
            continue
        if aside:
            depth += (tag == aside) * (-1 if closing else 1)
            if depth == 0:
                close()
                aside = ""
        elif hides:
            aside, depth = tag, 1
            inside.clear()
        elif tag in MAIN:
            within = max(0, within + (-1 if closing else 1))
    parts.append(page[end:])
    close()
    return out


def main_text(page: str | None) -> str:
    """Blocks of the article joined by an empty line; white space inside a block is one space."""
    found = [x for x in lines(page or "") if not x[3]]
    marked = [x for x in found if x[2]]
    found = marked or found
    weights = [len(text) - (0 if marked else linked) for text, linked, _, _ in found]  # links in an article are part of it
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    surge = min(SURGE, max(sums, default=0) / 2)
    surges = [i for i, total in enumerate(sums) if total and total >= surge]
    if not surges:
        return ""
    first, end = surges[0], surges[-1] + 1
    while any(weights[max(0, first - WINDOW) : first]):
        first -= 1
    while any(weights[end : end + WINDOW]):
        end += 1
    filled = [i for i in range(first, end) if weights[i]]
    return "\n\n".join(x[0] for x in found[filled[0] : filled[-1] + 1])


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``; empty for a null page or one without text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, html_col):
            texts = pa.array([main_text(x) for x in b.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), texts], [*others, text_col])

    others = [c for c in pages.columns if c not in (html_col, text_col)]
    kinds = pages.select(*others).schema.add(text_col, "string")
    return pages.select(*others, F.col(html_col)).mapInArrow(run, kinds)
