"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text blocks, each known by the elements around it. Pages of a host
are aligned one after the other: blocks that repeat become a repeated group, blocks that only some
pages have become optional, and text that differs becomes a slot. The result is a union-free
regular expression of the host's pages, the wrapper. It tells which text is the host's own, like
menus and notices, and which belongs to the single page.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wxframe.llm.names import free_names
from wxframe.llm.urlfilter import url_parts

BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends an open element of these kinds, up to the nearest element that may hold it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "option": ({"option"}, {"select"})}
ENDS |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
ENDS |= dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
ENDS["tr"] = ({"tr", "td", "th"}, {"table"})

#: Elements around text that is never part of an article.
OUTSIDE = set("head nav footer aside form menu dialog button select search fieldset".split())
#: A class, id or role made of these words, and of words for a place or part, marks such elements.
OUTSIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices notification pagination "
    "popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe teaser widget".split()
)
PART_WORDS = set(
    "area articles author bar body bottom box button buttons container content footer global group header heading inner item "
    "items left link links list main meta outer post posts primary reader readers right secondary section site slot text "
    "thread title top unit user users wrap wrapper".split()
)
#: Of these, the ones that mark an ``article`` element as something else than the page's article.
OTHER_ARTICLES = set("advertisement comment comments promo related replies reply sponsored teaser".split())
#: Elements whose ids are made from their text.
TEXT_BLOCKS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*>",
    re.S | re.I,
)
MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def names_furniture(name: str, attributes: str) -> bool:
    """Whether a whole class, id or role of an element names a part of the page around articles."""
    for kind, value in MARKS.findall(attributes):
        if kind.lower() == "id" and name in TEXT_BLOCKS:
            continue
        for mark in value.strip("\"'").lower().split():
            words = set(re.findall(r"[^\W\d_]+", mark))
            if words & (OTHER_ARTICLES if name == "article" else OUTSIDE_WORDS) and words <= OUTSIDE_WORDS | PART_WORDS:
                return True
    return False


def blocks(page: str) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order: path of elements, text, characters inside links.

    A path names the open block elements; ``!`` marks one that holds no article text. Character
    references are decoded and white space becomes single blanks. Unclosed elements end where
    HTML ends them.
    """
    out: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    link_at, linked, at = None, 0, 0

    def flush() -> None:
        nonlocal linked, link_at
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if link_at is not None:
                linked, link_at = linked + sum(map(len, parts[link_at:])), 0
            if text:
                out.append(("/".join(label for _, label in stack), text, min(linked, len(text))))
            parts.clear()
            linked = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            if link_at is not None:
                linked, link_at = linked + sum(map(len, parts[link_at:])), None
            if not m["end"]:
                link_at = len(parts)
        elif name in ("br", "img", "wbr", "input"):
            parts.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        ends, within = ENDS.get(name, ((), ()))
        for i in range(len(stack) - 1, -1, -1) if ends else ():
            if stack[i][0] in within:
                break
            if stack[i][0] in ends:
                del stack[i:]
                break
        if name != "hr":
            within_article = any(n in ("article", "main") for n, _ in stack)
            outside = name in OUTSIDE or (name == "header" and not within_article)
            outside |= name not in ("html", "body", "main") and names_furniture(name, m["more"])
            stack.append((name, name + "!" * outside))
    parts.append(page[at:])
    flush()
    return out


def folded(paths: list[str], longest: int = 4) -> list[tuple[str, bool]]:
    """Paths with each group that repeats next to itself written once and marked as repeated."""
    items = [(p, False) for p in paths]
    for size in range(1, longest + 1):
        out: list[tuple[str, bool]] = []
        for item in items:
            out.append(item)
            if [p for p, _ in out[-size:]] == [p for p, _ in out[-2 * size : -size]]:
                del out[-size:]
                out[-size:] = [(p, True) for p, _ in out[-size:]]
        items = out
    return items


def in_article(path: str) -> bool:
    return not {"article", "main"}.isdisjoint(path.split("/"))


def candidates(found: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """The blocks that can be article text: those in ``article`` or ``main``, on a page without them all unmarked ones."""
    usable = [b for b in found if "!" not in b[0]]
    return [b for b in usable if in_article(b[0])] or usable


def text_key(path: str, text: str) -> str:
    return xxhash.xxh3_64_hexdigest(f"{path}\n{text}")


def joined(texts: dict[str, int], more: dict[str, int], most: int = 1000) -> dict[str, int]:
    """Pages for each text of a slot, added up in ``texts``.

    Of very many texts the rare ones are forgotten. What the last one forgotten counted is taken
    off all, so no text ever counts for more pages than it is on. All that is taken off is added up
    under an empty key, so it still shows that the texts of the slot differ.
    """
    for key, pages in more.items():
        texts[key] = texts.get(key, 0) + pages
    if len(texts) > 2 * most:
        total = sum(texts.values())
        texts.pop("", None)
        least = sorted(texts.values(), reverse=True)[most]
        texts = {key: pages - least for key, pages in texts.items() if pages > least}
        texts[""] = total - sum(texts.values())
    return texts


def aligned(wrapper: list[list], page: list[list]) -> list[list]:
    """One wrapper for both. Items are ``[path, repeated, optional, pages for each text]``.

    Matching items join. An item that only one side has becomes optional in its place.
    """
    a, b = [i[0] for i in wrapper], [i[0] for i in page]
    if a != b:
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            x, y = wrapper[i], page[j]
            out.append([x[0], x[1] or y[1], x[2] or y[2], joined(x[3], y[3])])
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            out.append([*wrapper[i][:2], True, wrapper[i][3]])
            i += 1
        else:
            out.append([*page[j][:2], True, page[j][3]])
            j += 1
    return once(out)


def once(items: list[list]) -> list[list]:
    """Items with each path in its first place only, so that moving blocks don't lengthen a wrapper."""
    first: dict[str, list] = {}
    for item in items:
        if (known := first.setdefault(item[0], item)) is not item:
            known[1], known[3] = True, joined(known[3], item[3])
    return list(first.values())


def page_wrapper(found: list[tuple[str, str, int]]) -> list:
    """The wrapper of a single page: pages with and without an article element, and the items."""
    found = candidates(found)
    texts: dict[str, dict[str, int]] = {}
    for path, text, _ in found:
        texts.setdefault(path, {})[text_key(path, text)] = 1
    items = once([[path, repeated, False, {}] for path, repeated in folded([p for p, _, _ in found])])
    marked = bool(found) and in_article(found[0][0])
    return [int(marked), int(bool(found) and not marked), [[*i[:3], texts[i[0]]] for i in items]]


def both(wrapper: list, other: list) -> list:
    """The wrapper of all pages of two wrappers."""
    return [wrapper[0] + other[0], wrapper[1] + other[1], aligned(wrapper[2], other[2])]


def host_texts(wrapper: list, least_pages: int = 4) -> list[str]:
    """Keys of the texts that are no slots: the same in the same place on most pages of the host.

    A text on fewer than ``least_pages`` may as well come from copies of one article.

    Pages with an article element and pages without one are compared among themselves. Headings
    always count as slots, as many articles have the same ones. Where the entries of a table or list
    differ on most pages, those that don't are its labels, and they belong to the article.
    """
    out: dict[str, list[str]] = {}
    differing = set()
    for path, _, _, texts in wrapper[2]:
        pages = wrapper[0] if in_article(path) else wrapper[1]
        if re.search(r"(?:^|/)h[1-6](?:/|$)", path):
            continue
        same = [key for key, n in texts.items() if key and n >= least_pages and 2 * n > pages]
        holder = re.match(r".*/(?:table|dl|ul|ol)(?=/)" if in_article(path) else r".*/(?:table|dl)(?=/)", path)
        place = holder[0] if holder else path
        out.setdefault(place, []).extend(same)
        if holder and 2 * (sum(texts.values()) - sum(texts[key] for key in same)) > pages:
            differing.add(place)
    return [key for place, same in out.items() if place not in differing for key in same]


def article(found: list[tuple[str, str, int]], known: set[str]) -> str:
    """The article among a page's blocks, without the texts ``known`` to be the host's own.

    These stay where they are most of the page's text outside links: it is then a copy of others.
    """
    usable = candidates(found)
    own = [b for b in usable if text_key(*b[:2]) not in known] if known else usable
    size = lambda some: sum(len(text) - linked for _, text, linked in some)
    return "\n".join(text for _, text, _ in (own if own and 2 * size(own) >= size(usable) else usable))


def main_texts(pages: DataFrame, folder: str) -> DataFrame:
    """Every row of ``pages`` with the article in ``text`` and its length in ``n_chars``.

    Blocks are joined by line breaks in page order. NULL, empty and textless pages give an empty
    text. Pages with a NULL or malformed url form one host. Pages without an article element give
    all text outside menus, headers, forms and the like. Text that most pages of a host share is
    left out; hosts of less than four pages don't show it. Columns of ``pages`` named ``text`` or
    ``n_chars`` are replaced.

    Each task first joins its own pages of a host to one wrapper, so a host with a large share of
    all pages is combined before the shuffle. Wrappers are written to ``folder``.
    """
    spark = pages.sparkSession
    host = url_parts(F.col("url").cast("string"))[0]

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        texts = 0
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = page_wrapper(blocks(page.as_py() or ""))
                texts += sum(len(item[3]) for item in found[2])
                wrappers[host] = both(wrappers[host], found) if host in wrappers else found
                if texts > 300_000:
                    yield rows(wrappers)
                    wrappers, texts = {}, 0
        yield rows(wrappers)

    def rows(wrappers: dict[str, list]) -> pa.RecordBatch:
        columns = [pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["wrapper_host", "wrapper"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            columns = [pa.array([last], pa.string()), pa.array([host_texts(wrapper)], pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays(columns, ["wrapper_host", "host_texts"])

        last = wrapper = None
        for batch in batches:
            for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = json.loads(text)
                if wrapper and host != last:
                    yield row()
                    wrapper = None
                last, wrapper = host, both(wrapper, found) if wrapper else found
        if wrapper:
            yield row()

    partial = pages.select(host, F.col("html").cast("string")).mapInArrow(infer, "wrapper_host string, wrapper string")
    partial = partial.repartition("wrapper_host").sortWithinPartitions("wrapper_host")
    partial.mapInArrow(join, "wrapper_host string, host_texts array<string>").write.mode("error").parquet(folder)
    wrappers = spark.read.parquet(folder)

    @pandas_udf("string")
    def extract(pages: pd.Series, texts: pd.Series) -> pd.Series:
        out = [article(blocks(page or ""), set(() if known is None else known)) for page, known in zip(pages, texts)]
        return pd.Series(out, dtype=object)

    own, other, texts = free_names(pages, "page_host", "wrapper_host", "host_texts")
    found = pages.withColumn(own, host).join(wrappers.toDF(other, texts), F.col(own) == F.col(other), "left")
    found = found.withColumn("text", extract(F.col("html").cast("string"), texts))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).drop(own, other, texts)
