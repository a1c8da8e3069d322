"""Main text of web pages, by the container that a host's pages agree on.

Every page names the container that holds nearly all of its running text, as a
path of tags and classes with numbers generalised.  The pages of a host vote,
and the text is then taken from the winning path.  A page with an odd layout,
a short article or a long side column so still yields the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.runtime import write_table

# A comment, declaration or tag.  A quoted value may hold ">".  What a page that is cut off, or
# a quote without an end, leaves of a tag is markup too.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>"""
    r"""|<[/a-zA-Z](?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+\Z|<[/a-zA-Z][^>]*(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NUMBER = re.compile(r"\d+")

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page, up to their end tag.
_RAW = frozenset("script style title textarea noscript template iframe svg object select annotation annotation-xml".split())
# Those that run to the end of the page without one.
_TO_THE_END = frozenset("script style title textarea".split())
# Elements that run on within a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd maction".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold the blocks of an article.
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
# Elements, and words in the names of elements, that mark what surrounds an article.
_AROUND = frozenset("nav footer aside form button dialog menu".split())
_AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(nav|navbar|navigation|menu|header|masthead|footer|sidebar|side|aside|complementary|ads?|advert|"
    r"adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookie|cookies|consent|notice|notices|"
    r"alert|popup|modal|overlay|comment|comments|commentlist|disqus|replies|share|sharing|social|related|"
    r"recommended|breadcrumb|breadcrumbs|newsletter|subscribe|subscription|signup|login|search|widget|toolbar|"
    r"pagination|pager|contentinfo)(?:$|[\s_-])",
    re.I,
)
# A new element of the first kind ends an open one of the second, whose end tag may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_COMMENTS = frozenset("comment comments commentlist disqus replies".split())

# Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512

MOST = 0.85  # share of a container's text that one inside it must hold to be preferred


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    around: bool
    parent: Element | None = None
    size: int = 0  # characters of running text inside
    depth: int = 0
    word: str = ""  # a word in its names that may mark what surrounds an article
    children: list[Element] = field(default_factory=list)


def _chain(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _without_surroundings(found: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside elements whose names mark surroundings.

    Layout names such as "has-sidebar" also stand on wrappers of the article.  So a
    name says nothing where the element holds the page's main element or largest
    article.  Inside that, or on a page without one, it says nothing where the element
    holds most running text, alone or together with others of the same word.
    """
    if not any(x.word for top, _, _ in found for x in _chain(top)):
        return found
    sizes: Counter = Counter()
    for top, _, size in found:
        for x in _chain(top):
            sizes[x] += size
    def most(size: int, word: str) -> bool:
        return size > (MOST if word in _COMMENTS else 0.5) * sizes[scope]

    cores = [x for x in sizes if x.tag == "main"] or [x for x in sizes if x.tag == "article" and not x.word]
    core = max(cores, key=sizes.get, default=None)
    scope = core or next(x for x in sizes if not x.parent)
    wrappers = set(_chain(core))
    wrappers |= {x for x, size in sizes.items() if x.word and scope in _chain(x) and most(size, x.word)}
    marks = [{x.word for x in _chain(top) if x.word and x not in wrappers and x.tag not in ("main", "article")} for top, _, _ in found]
    together: Counter = Counter()
    inside = [scope in _chain(top) for top, _, _ in found]
    for words, within, (_, _, size) in zip(marks, inside, found, strict=True):
        for word in words if within else ():
            together[word] += size
    return [
        x
        for x, words, within in zip(found, marks, inside, strict=True)
        if not words or within and all(most(together[word], word) for word in words)
    ]


def page_blocks(html: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The page's root, and its blocks of text with the element each lies in, without
    those that surround the article."""
    root = Element("", "", False)
    top, found, parts, linked, links = root, [], [], 0, 0
    unclosed = set()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text and not top.around:
            # A heading belongs to the article even where it is a link.
            found.append((top, text, len(text) if top.tag in _HEADINGS else max(0, len(text) - 2 * linked)))
        linked = 0

    at, length = 0, len(html)
    while at < length:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else length]
        if text:
            parts.append(text)
            if links:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
            if name == "br":
                parts.append(" ")
            continue
        if name in _RAW:
            if not tag[1] and not tag[3].endswith("/") and name not in unclosed:
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                if close:
                    at = close.end()
                elif name in _TO_THE_END:
                    at = length
                else:
                    unclosed.add(name)
            continue
        end_block()
        links = 0
        if tag[1]:
            up = top
            while up.tag and up.tag != name:
                up = up.parent
            if up.tag:
                top = up.parent
            continue
        if name in _VOID:
            continue
        if top.tag == "p":  # every block ends an open paragraph
            top = top.parent
        while top.tag in _ENDS.get(name, ()):
            top = top.parent
        if top.depth == DEEPEST:
            top = top.parent
        names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(tag[3])} if tag[3] else {}
        marked = " ".join(names.values())
        # The header of an article holds its title; that of a page does not.
        inside = name == "header" and not re.search(r"(?:^|/)(?:article|main)", top.path)
        word = _AROUND_NAMES.search(marked) if marked and name not in ("html", "body") else None
        around = top.around or name in _AROUND or inside
        step = ".".join([name, *sorted(_NUMBER.sub("#", names.get("class", "")).split())])
        new = Element(name, f"{top.path}/{step}" if name in _CONTAINERS else top.path, around, top)
        new.depth = top.depth + 1
        new.word = word[1].lower() if word else ""
        top.children.append(new)
        top = new
    end_block()
    blocks = []
    for top, text, size in _without_surroundings(found):
        holder = next(x for x in _chain(top) if not x.tag or x.tag in _CONTAINERS)
        blocks.append((holder, text))
        for x in _chain(holder):
            x.size += size
    return root, blocks


def best_path(root: Element) -> str:
    """The path of the main or article element that holds nearly all running text, or
    else of the innermost container that leaves no running text or heading outside."""
    for share in (MOST, 1.0):
        found = root
        while found.tag not in ("main", "article"):
            inner = max(found.children, key=lambda x: x.size, default=None)
            if not inner or not inner.size or inner.tag not in _CONTAINERS or inner.size < share * found.size:
                break
            found = inner
        else:
            break
    return found.path


def text_at(blocks: list[tuple[Element, str]], path: str) -> str:
    """The blocks inside containers with the path, in page order."""
    return "\n\n".join(text for holder, text in blocks if holder.path == path or holder.path.startswith(path + "/"))


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_text(
    pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """One row per page: its key, url and main ``text``.

    White space within a block becomes one space, and blocks are two line ends
    apart.  Null and empty pages have an empty text.  Pages without a host, and
    pages that lack their host's path, use their own best container.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(page_blocks(x or "")[0]) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                root, blocks = page_blocks(source or "")
                texts.append((path and text_at(blocks, path)) or text_at(blocks, best_path(root)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [page, url, "text"])

    hosts = pages.select(_host(url).alias("host"), html).where("host <> ''")
    votes = hosts.mapInArrow(vote, "host string, path string").where("path <> ''").groupBy("host", "path").count()
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    winners = write_table(votes.withColumn("place", first).where("place = 1").select("host", "path"), f"{folder}/paths")
    # Pages without a host can't match; keys of their own spread them over the tasks.
    host = F.coalesce(F.nullif(_host(url), F.lit("")), F.concat(F.lit("/"), F.xxhash64(page, html).cast("string")))
    located = pages.select(page, url, html, host.alias("host")).join(winners, "host", "left")
    key = pages.schema[page].dataType.simpleString()
    return located.select(page, url, html, "path").mapInArrow(extract, f"`{page}` {key}, `{url}` string, text string")
