"""The main text of web pages, found by scoring the page's element tree.

Every paragraph passes points for its length and commas to the elements around
it; an element's points are discounted by the share of its text that is links.
The element with the most points is the article; where the page marks none, so
is all that reads like further parts of it, however deep either is wrapped. What pages put around or into articles (menus, adverts,
forms, comments and so on) takes no part. A class or id that names such a thing
counts only where the text below it bears it out: layout wrappers around the
whole article carry such names too.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trxlens.llm.arrow_rows import map_batches, slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")  # "userComments" is two words

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup; it ends at their own end tag.
_RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
_CLOSED_BY_BLOCK = frozenset(("p",))
# An element that ends an open one of these before it starts, up to the nearest list or table.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
_SCOPES = frozenset("ul ol dl table select".split())
_ARTICLE = frozenset(("article", "main"))

# Never part of an article.
_OUTSIDE = frozenset("nav footer aside label head script style noscript template svg math button select option datalist dialog iframe object canvas audio video menu textarea title".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus replies respond "
    "sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations toolbar "
    "tooltip skip paywall disclaimer outbrain taboola form".split()
)
# Parts that class names join to these without a mark, as in "commentlist" and "pagefooter".
_JOINED_AFTER = tuple("list section area box form wrap wrapper container block bar thread links buttons item items".split())
_JOINED_BEFORE = tuple("user reader page site post main left right top bottom".split())
# Elements that are text rather than hold it: "share-price" is no share button there.
_TEXTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li td th dd dt".split())
# Of these, what holds prose of its own, often more than the article does.
_OTHER_PROSE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus replies respond cookie cookies "
    "consent gdpr newsletter related recommended recommendations disclaimer outbrain taboola".split()
)
_OWN_NAMES = frozenset("with has no without".split())  # "has-sidebar" names what an element holds, not what it is


class Element:
    __slots__ = ("tag", "parent", "outside", "names", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, outside: bool, names: tuple[str, ...] = ()):
        self.tag, self.parent, self.outside, self.names = tag, parent, outside, names
        self.points, self.chars, self.linked = 0.0, 0, 0


def _is_outside(tag: str, attributes: str, parent: Element) -> bool:
    if parent.outside or tag in _OUTSIDE:
        return True
    if tag == "header":  # a page's header, not that of an article or section
        while parent and parent.tag not in _ARTICLE and parent.tag != "section":
            parent = parent.parent
        return parent is None
    if not attributes or tag in ("html", "body"):
        return False
    return any(name == "role" and value.lower() in _OUTSIDE_ROLES for name, value in _attributes(attributes))


def _attributes(text: str) -> list[tuple[str, str]]:
    """Attributes with their names in lower case and their values without quotes."""
    return [(name.lower(), value.strip("\"'")) for name, value in _ATTRIBUTE.findall(text)]


@functools.lru_cache(maxsize=10_000)
def _label_words(label: str) -> tuple[str, ...]:
    """The words of a class or id, in lower case."""
    words: list[str] = []
    for word in map(str.lower, _WORDS.findall(label)):
        for part in _JOINED_AFTER:
            if word.endswith(part) and word[: -len(part)] in _OUTSIDE_NAMES:
                words.append(word[: -len(part)])
                break
        else:
            part = next((p for p in _JOINED_BEFORE if word.startswith(p) and word[len(p) :] in _OUTSIDE_NAMES), "")
            words.append(word[len(part) :])
    return tuple(words)


def _outside_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The labels among class and id that name something outside articles; a form's own tag is such a label too.

    Many pages lie in one form as a whole, which is then a wrapper like any other.
    """
    found = ["<form>"] if tag == "form" else []
    if not attributes or tag in ("html", "body"):
        return tuple(found)
    for name, value in _attributes(attributes):
        if name in ("class", "id"):
            for label in value.split():
                words = _label_words(label)
                if not words or words[0] in _OWN_NAMES:
                    continue
                named = [w in _OUTSIDE_NAMES for w in (words[:1] if tag in _ARTICLE else words)]
                if all(named) if tag in _TEXTS else any(named):
                    found.append(label)
    return tuple(found)


def text_blocks(html: str) -> list[tuple[Element, str, int]]:
    """The page's blocks of text in order: the element that holds each, its text, and how much of it is links."""
    root = Element("", None, False)
    open_, blocks, held, linked = [root], [], [], 0
    links = 0  # open link elements

    def flush() -> None:
        nonlocal held, linked
        if held:
            if text := " ".join("".join(held).split()):
                at = open_[-1]
                while at.tag in _INLINE:
                    at = at.parent
                blocks.append((at, text, min(linked, len(text))))
            held, linked = [], 0

    def close(count: int) -> None:
        nonlocal links
        for element in open_[count:]:
            links -= element.tag == "a"
        del open_[count:]

    def close_within(tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest of ``scopes``."""
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in scopes:
                break
            if open_[i].tag in tags:
                close(i)

    at, end = 0, len(html)
    while at < end:
        found = _TAG.search(html, at)
        stop = found.start() if found else end
        if stop > at and not open_[-1].outside:
            piece = unescape(html[at:stop])
            held.append(piece)
            linked += len(piece) if links else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            held.append(" ")
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    close(i)
                    break
                if tag in _INLINE and open_[i].tag not in _INLINE:
                    break
            continue
        if tag in _VOID:
            continue
        if tag in _SIBLINGS:
            close_within(_SIBLINGS[tag], _SCOPES)
        elif tag not in _INLINE:
            close_within(_CLOSED_BY_BLOCK, _SCOPES | _ARTICLE)
        if tag in _RAW:
            ending = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = ending.end() if ending else end
            continue
        parent = open_[-1]
        outside = _is_outside(tag, attributes, parent)
        open_.append(Element(tag, parent, outside, () if outside else _outside_names(tag, attributes)))
        links += tag == "a"
    flush()
    return blocks


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _above(element: Element | None) -> Iterator[Element]:
    """The element and all that hold it."""
    while element is not None:
        yield element
        element = element.parent


def _is_prose(label: str) -> bool:
    return not _OTHER_PROSE.isdisjoint(_label_words(label))


def _without_furniture(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """Leave out the blocks below elements whose class or id names page furniture, unless the page shows them to be wrappers.

    A name is a wrapper's if most of the page's points lie below it; one for
    other prose, such as comments, only if no paragraph is free of such names.
    Where a marked article has text of its own, a name must cover nearly all.
    So is every name around the page's main element or best article.
    """
    above = {e: list(_above(e)) for e in {b[0] for b in blocks}}
    names = {e: {x for up in path for x in up.names} for e, path in above.items()}
    if not any(names.values()):
        return blocks
    points = [_points(text) * (1 - linked / len(text)) for _, text, linked in blocks]

    marks = any(not names[e] and any(up.tag in _ARTICLE for up in above[e]) for e in above)
    most = 0.9 if marks else 0.5

    def wrappers(own: list[int], prose: bool) -> set[str]:
        below: dict[str, float] = {}
        for i in own:
            for x in names[blocks[i][0]]:
                below[x] = below.get(x, 0) + points[i]
        return {x for x, n in below.items() if _is_prose(x) == prose and n > most * sum(points[i] for i in own)}

    free = any(len(text) > 80 and linked < 0.25 * len(text) and not names[e] for e, text, linked in blocks)
    known = set() if free else wrappers([*range(len(blocks))], True)
    known |= wrappers([i for i, b in enumerate(blocks) if not any(_is_prose(x) for x in names[b[0]] - known)], False)

    articles: dict[Element, float] = {}
    for (element, *_), n in zip(blocks, points):
        if marked := [e for e in above[element] if e.tag in _ARTICLE and not e.names]:
            articles[marked[-1]] = articles.get(marked[-1], 0) + n
    around: set[Element] = set()
    if articles:
        prose = {e: any(_is_prose(x) for up in _above(e) for x in up.names) for e in articles}
        best = max(articles, key=lambda e: (e.tag == "main", not prose[e], articles[e]))
        if best.tag == "main" or not prose[best] or articles[best] > sum(n for (e, *_), n in zip(blocks, points) if not names[e]):
            around = set(_above(best))

    def is_furniture(label: str) -> bool:
        if label in known:
            return False
        for x in known:  # "a-widget-heading" where "a-widget" is a wrapper
            if label.startswith((x + "-", x + "_")):
                return not _OUTSIDE_NAMES.isdisjoint(_label_words(label[len(x) :]))
        return True

    left_out = {e for e, path in above.items() if any(up.names and up not in around and any(map(is_furniture, up.names)) for up in path)}
    return [b for b in blocks if b[0] not in left_out]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line ends; white space within a block is one space."""
    blocks = _without_furniture(text_blocks(html or ""))
    scored: set[Element] = set()
    for element, text, linked in blocks:
        points = _points(text)
        share, up = 1.0, element if element.tag not in _TEXTS else element.parent
        while up is not None:
            up.points += share * points
            up.chars += len(text)
            up.linked += linked
            scored.add(up)
            share, up = share / 2, up.parent
    if not scored:
        return ""
    value = lambda e: e.points * (1 - e.linked / max(e.chars, 1))
    best = None
    for element, *_ in blocks:  # in page order, so that the first of equals wins
        while element is not None:
            if element in scored and (best is None or value(element) > value(best)):
                best = element
            element = element.parent
    around = best
    while around is not None:  # a page that marks its article says where it ends
        best = around if around.tag in _ARTICLE else best
        around = around.parent
    if best.tag not in _ARTICLE:
        return "\n".join(_with_other_sections(best, blocks))
    return "\n".join(text for element, text, _ in blocks if best in _above(element))


def _with_other_sections(best: Element, blocks: list[tuple[Element, str, int]]) -> list[str]:
    """The texts of ``best`` and of the other sections of its article.

    The article is the outermost element that also holds, beside ``best``, a
    title, a paragraph, a section or anything else with a fifth of its points.
    All in it belongs to it but what is mostly links.
    """
    path = list(_above(best))
    depth = {e: i for i, e in enumerate(path)}
    branches: dict[Element | int, list[int]] = {}  # what hangs off the path, each piece by its topmost element
    levels: dict[Element | int, int] = {}
    for i, (element, *_) in enumerate(blocks):
        branch: Element | int = i
        while element not in depth:
            branch, element = element, element.parent
        branches.setdefault(branch, []).append(i)
        levels[branch] = depth[element]
    core = sum(_points(text) for element, text, _ in blocks if best in _above(element))
    top, kept = 0, []
    for branch, own in branches.items():
        texts = [blocks[i][1] for i in own]
        if levels[branch] and 2 * sum(blocks[i][2] for i in own) > sum(map(len, texts)):
            continue
        kept += own
        tag = branch.tag if isinstance(branch, Element) else ""
        if tag in ("h1", "h2", "section") or max(map(len, texts)) > 80 or sum(map(_points, texts)) >= 0.2 * core:
            top = max(top, levels[branch])
    article = path[top]
    return [blocks[i][1] for i in sorted(kept) if article in _above(blocks[i][0])]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    A NULL or empty page, or one without an article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, "html"):
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": [len(x) for x in texts]}

    return map_batches(pages.select("page_id", "url", F.col("html")), run, "page_id long, url string, text string, n_chars long")
