"""Main text of web pages, by page wrappers inferred for each host.

Pages of one host come from few templates. Each page is read as a stream of
structural tags and text slots. Aligning the streams of a host one after another
gives its wrapper, a regular expression without alternatives: what only some
streams have becomes an optional group, what follows itself becomes a repeated
one, and texts that differ at one place become a slot for text. Text that stayed the same at its
place in the wrapper belongs to the template. A page's main text is what its articles hold,
all of it; in a page without an article it is the content that isn't the template's.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import sliced
from starmart.session import materialize, shuffle_partitions

SLOT = "#"
LONGEST_GROUP = 12  # tokens in a group that folding looks for
TEXT = "\x1f"  # comes before the mark of a slot's text
FAN = 50  # streams or wrappers of a host that one task aligns before the results are aligned

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Tags that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Blocks whose end tags pages often leave out; they hold text, not other structure.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr thead tbody tfoot option pre blockquote figcaption caption".split())
#: Elements that are never part of an article's text.
OUTSIDE = frozenset("head title nav footer aside form button select menu dialog iframe object".split())
#: Words in class, id or role that mark boilerplate.
MARKED = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that make a class say what an element has or is set to, as in has-sidebar or comments-open, and not what it is.
STATES = frozenset("has with without no is open opened closed enabled disabled".split())
#: Text blocks that end where any other begins, and those that end before certain others.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre dt figcaption caption option".split())
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}}


def marks(attributes: str) -> list[str]:
    """Words of an element's class, id and role that mark it as boilerplate."""
    names = [re.findall("[a-z]+", name) for found in NAMED.findall(attributes) for name in "".join(found).lower().split()]
    return sorted({word for words in names if not STATES.intersection(words) for word in words} & MARKED)


def read_page(html: str) -> Iterator[tuple[str, str]]:
    """Tokens of a page in order: structural tags as (tag, ''), blocks of text as (SLOT, text).

    End tags of text blocks count only where the block is marked as boilerplate.
    """
    parts: list[str] = []
    marked: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield SLOT, text

    for found in MARKUP.finditer(html):
        parts.append(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name in EMPTY:
            parts.append(" ")
            continue
        yield from block()
        if found[2]:
            if name not in TEXT_BLOCKS or name in marked:
                yield f"/{name}", ""
            if name in marked:
                marked.remove(name)
        else:
            words = marks(found[4])
            if words and name in TEXT_BLOCKS:
                marked.append(name)
            yield ".".join([name, *words]), ""
    parts.append(html[at:])
    yield from block()


def shape(item: str | tuple) -> str | tuple:
    """A token or group with texts left out of its slots."""
    return item.partition(TEXT)[0] if isinstance(item, str) else tuple(map(shape, item))


def absorbed(items: list, group: tuple) -> list:
    """``items`` with every run of ``group``, whatever its texts, folded into one repeated group."""
    size, folded, out, at = len(group), ("+", *group), [], 0
    while at < len(items):
        if items[at] == folded or tuple(map(shape, items[at : at + size])) == group:
            at += 1 if items[at] == folded else size
            if not out or out[-1] != folded:
                out.append(folded)
        else:
            out.append(items[at])
            at += 1
    return out


def folded(items: list) -> list:
    """``items`` with adjacent groups of one shape folded, shortest first."""
    shapes = list(map(shape, items))
    for size in range(1, LONGEST_GROUP + 1):
        at = 0
        while at + 2 * size <= len(items):
            group = tuple(shapes[at : at + size])
            if group == tuple(shapes[at + size : at + 2 * size]):
                items, shapes = (own[:at] + absorbed(own[at:], group) for own in (items, shapes))
            at += 1
    return items


def groups(items: list, mark: str) -> Iterator[tuple]:
    """The inner tokens of all groups of one kind at the top level."""
    for item in items:
        if isinstance(item, tuple) and item[0] == mark:
            yield item[1:]


def same_slot(x: str | tuple, y: str | tuple) -> str | tuple:
    """What two tokens of one shape have in common: their text, now seen twice, or else a slot for any text."""
    if not isinstance(x, str) or TEXT not in x or TEXT not in y:
        return shape(x)
    place, _, text = x.partition(TEXT)
    return f"{place}{TEXT}!{text[1:]}" if text[1:] == y.partition(TEXT)[2][1:] else place


def aligned(a: list, b: list) -> list:
    """A wrapper that covers both: common tokens stay, the rest becomes optional. Memory grows with their lengths only."""
    for group in dict.fromkeys([*groups(a, "+"), *groups(b, "+")]):
        a, b = absorbed(a, group), absorbed(b, group)
    bare = lambda item: item[1:] if isinstance(item, tuple) and item[0] == "?" else (item,)
    xs, ys = ([(token, bare(item) != (item,)) for item in own for token in bare(item)] for own in (a, b))
    out = []
    for kind, start, end, first, last in SequenceMatcher(None, *[[shape(token) for token, _ in own] for own in (xs, ys)], autojunk=False).get_opcodes():
        if kind == "equal":
            for (x, x_optional), (y, y_optional) in zip(xs[start:end], ys[first:last]):
                token = same_slot(x, y)
                out.append(("?", token) if x_optional or y_optional else token)
        else:
            out += [("?", token) for token, _ in xs[start:end] + ys[first:last]]
    return absorbed_options(out)


def absorbed_options(items: list) -> list:
    """Optional tokens without their immediate repetitions."""
    return [item for i, item in enumerate(items) if not i or item != items[i - 1] or not isinstance(item, tuple)]


def flat(items: list | tuple) -> Iterator[str]:
    """The tokens of a wrapper in order."""
    for item in items:
        if isinstance(item, str):
            yield item
        else:
            yield from flat(item[1:])


def slot_paths(tokens: Iterator[str]) -> Iterator[tuple[str, ...]]:
    """For each text slot, the elements that are open around it."""
    stack: list[str] = []
    for token in tokens:
        if token == SLOT:
            yield tuple(stack)
        elif token[0] == "/":
            names = [element.partition(".")[0] for element in stack]
            if token[1:] in names:
                del stack[len(names) - 1 - names[::-1].index(token[1:]) :]
        else:
            name, _, words = token.partition(".")
            while stack and (last := stack[-1].partition(".")[0]) in TEXT_BLOCKS and (last in PARAGRAPHS or name in ENDED_BY.get(last, ())):
                stack.pop()
            if words or name not in TEXT_BLOCKS:
                stack.append(token)


@lru_cache(maxsize=10_000)
def is_article(path: tuple[str, ...]) -> bool:
    """Whether an article or main element is open and the path goes on to no boilerplate."""
    return any(element.partition(".")[0] in ("article", "main") for element in path) and is_content(path)


@lru_cache(maxsize=10_000)
def is_content(path: tuple[str, ...]) -> bool:
    """Whether no element of the path is boilerplate by its tag or marked so.

    A header within an article is not. Marks on a main element, on what is around it,
    and on an outermost article say nothing about the text inside.
    """
    names = [element.partition(".")[0] for element in path]
    article = names.index("article") if "article" in names else len(names)
    inside = len(names) - names[::-1].index("main") if "main" in names else 0
    for at, (name, element) in enumerate(zip(names, path)):
        if name in OUTSIDE or name == "header" and at < article:
            return False
        if name != element and at >= inside and at != article and name not in ("html", "body"):
            return False
    return True


def without_outer_marks(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path without marks on elements around its outermost article."""
    names = [element.partition(".")[0] for element in path]
    article = names.index("article") if "article" in names else 0
    return (*names[:article], *path[article:])


def main_slots(paths: list[tuple[str, ...]]) -> tuple[set[tuple[str, ...]], bool]:
    """Those of a page's paths that can hold its main text, and whether they are an article's.

    These are slots of its articles, or all content slots if it has none. If only marked elements
    are left, articles within them are the main text.
    """
    known = set(paths)
    if article := set(filter(is_article, known)):
        return article, True
    if content := set(filter(is_content, known)):
        return content, False
    return {path for path in known if is_article(without_outer_marks(path))}, True


def text_mark(text: str) -> str:
    """A short name for a text."""
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def slot_of(path: tuple[str, ...]) -> str:
    return SLOT + "/".join(path)


def page_stream(html: str) -> list[str]:
    """The tokens of a page, each text slot with the elements open around it, and with a mark of its text where the template may own it."""
    tokens = list(read_page(html))
    paths = list(slot_paths(token for token, _ in tokens))
    slots, article = main_slots(paths)
    open_, following = set() if article else slots, iter(paths)
    return [
        token if token != SLOT else slot_of(path := next(following)) + (f"{TEXT}={text_mark(text)}" if path in open_ else "")
        for token, text in tokens
    ]


def template_texts(wrapper: list) -> frozenset[str]:
    """The slots of a wrapper that always had one text, with the text's mark; none if no slot ever had different ones."""
    found = list(flat(wrapper))
    fixed = frozenset(token.replace(f"{TEXT}!", TEXT) for token in found if f"{TEXT}!" in token)
    varied = any(token[0] == SLOT and f"{TEXT}!" not in token and is_content(tuple(token.partition(TEXT)[0][1:].split("/"))) for token in found)
    return fixed if varied else frozenset()


def main_text(html: str, template: frozenset[str]) -> str:
    """The main text of a page, given the texts of its host's template."""
    tokens = list(read_page(html))
    paths = list(slot_paths(token for token, _ in tokens))
    slots, article = main_slots(paths)
    found = zip(paths, (text for token, text in tokens if token == SLOT))
    return " ".join(text for path, text in found if path in slots and (article or slot_of(path) + TEXT + text_mark(text) not in template))


def packed(wrapper: list) -> str:
    return json.dumps(wrapper)


def unpacked(text: str) -> list:
    def tuples(item):
        return item if isinstance(item, str) else tuple(map(tuples, item))

    return [tuples(item) for item in json.loads(text)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from all pages (columns ``host``, ``html``).

    Equal streams count once. The others are aligned in groups of about FAN, then the groups' wrappers, and so
    on, so a host with very many pages keeps no single task busy.
    """

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, htmls in sliced(batches, 1):
            found = {(host.as_py(), packed(folded(page_stream(html)))) for host, html in zip(batch.column(0), htmls)}
            yield pa.RecordBatch.from_pylist([{"host": host, "wrapper": wrapper} for host, wrapper in found], schema=fields)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            for host, text, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if wrapper is not None and (host, part) != last:
                    yield pa.RecordBatch.from_pylist([{"host": last[0], "wrapper": packed(wrapper)}], schema=fields)
                    wrapper = None
                last, wrapper = (host, part), unpacked(text) if wrapper is None else aligned(wrapper, unpacked(text))
        if wrapper is not None:
            yield pa.RecordBatch.from_pylist([{"host": last[0], "wrapper": packed(wrapper)}], schema=fields)

    fields = pa.schema([("host", pa.string()), ("wrapper", pa.string())])
    columns, partitions = "host string, wrapper string", shuffle_partitions(pages.sparkSession)
    wrappers = materialize(pages.select("host", "html").mapInArrow(streams, columns).distinct(), "page-streams")
    while True:
        sizes = wrappers.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        if (sizes.agg(F.max("n")).first()[0] or 0) <= 1:
            return wrappers
        part = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / FAN)).alias("part")
        dealt = wrappers.join(sizes, "host").select("host", "wrapper", part).repartition(partitions, "host", "part").sortWithinPartitions("host", "part", "wrapper")
        wrappers = materialize(dealt.mapInArrow(align, columns), "page-wrappers")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page.

    One row per input row: the key, the URL, ``text`` and ``n_chars``, its code
    points. References are decoded, white space within a block becomes one space, and
    blocks are joined by one space. An article's text is kept whole, even if other pages have it
    too. Without an article, text that the host's pages always have at the same place goes.
    Null and empty pages, and pages without main
    text, give empty text. Null URLs share the empty host. Repeated rows repeat each
    other. A very long page is read by one task.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"), host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[str]] = {}
        for batch, htmls in sliced(batches, 2):
            texts = []
            for at, (page, host) in enumerate(zip(htmls, batch.column(3).to_pylist())):
                if host not in known:
                    if len(known) > 1_000:
                        known.clear()
                    known[host] = template_texts(unpacked(batch.column(4)[at].as_py()))
                texts.append(main_text(page, known[host]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[key, url, "text", "n_chars"])

    joined = rows.join(infer_wrappers(rows), "host").select("key", "url", "html", "host", "wrapper")
    return joined.mapInArrow(extract, f"`{key}` {joined.schema['key'].dataType.simpleString()}, `{url}` string, text string, n_chars long")
