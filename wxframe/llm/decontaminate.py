"""Finding benchmark passages in documents by Wu-Manber search over words.

Test strings are windows of consecutive benchmark words. A table of shifts tells, for the last
words of the current position, how far the search can move without missing a test string. Where
it can't move, the bucket of those words names the test strings that end alike, and comparing
them word by word confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wxframe.llm.names import free_names

#: Letters, digits and everything outside ASCII belong to words; A-Z become a-z, the rest is blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


class WuManber:
    """Searches word lists for test strings that all have ``length`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[int]], length: int):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict = defaultdict(list)
        for pattern, owners in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.furthest), length - end)
            self.buckets[pattern[-self.block :]].append((list(pattern), owners))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start and owners of every occurrence, from left to right."""
        at, end, length, furthest, shift = self.length, len(words), self.length, self.furthest, self.shift.get
        pair = self.block == 2
        while at <= end:
            key = (words[at - 2], words[at - 1]) if pair else (words[at - 1],)
            move = shift(key, furthest)
            if move:
                at += move
                continue
            for pattern, owners in self.buckets[key]:
                if words[at - length : at] == pattern:
                    yield at - length, owners
            at += 1


def searchers(texts: list[str | None], window: int) -> list[WuManber]:
    """One searcher for the windows of all texts, and one for each length of shorter texts."""
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
    for i, text in enumerate(texts):
        words = words_of(text)
        n = min(window, len(words))
        for w in {tuple(words[a : a + n]) for a in range(len(words) - n + 1)} if n else ():
            by_length[n][w].append(i)
    return [WuManber(patterns, n) for n, patterns in sorted(by_length.items())]


@lru_cache(maxsize=2)
def _searchers(texts: tuple[str | None, ...], window: int) -> list[WuManber]:
    """One set of searchers per worker process and pass."""
    return searchers(texts, window)


def search(words: list[bytes], finders: list[WuManber]) -> tuple[list[list[int]], set[int]]:
    """The merged spans of words inside occurrences, and the texts they come from."""
    found, owners = [], set()
    for finder in finders:
        for start, of in finder.find(words):
            found.append((start, start + finder.length))
            owners.update(of)
    spans: list[list[int]] = []
    for a, b in sorted(found):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return spans, owners


def _search_column(items: list[tuple[str | None, str | None]], window: int):
    ids, texts = zip(*items) if items else ((), ())

    @pandas_udf("n_words long, spans array<array<long>>, items array<string>")
    def matches(column: pd.Series) -> pd.DataFrame:
        finders, rows = _searchers(texts, window), []
        for text in column:
            words = words_of(text)
            spans, owners = search(words, finders)
            rows.append((len(words), spans, list({ids[i] for i in owners} - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return matches


def _covered(spans: Column) -> Column:
    """Words inside at least one of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s[1] - F.greatest(s[0], acc["reach"]))).alias("n"),
        F.greatest(acc["reach"], s[1]).alias("reach"),
    )
    return F.aggregate(F.sort_array(spans), start, step, lambda acc: acc["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_chars: int = 50_000_000) -> DataFrame:
    """Every row of ``docs`` with ``n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the document words inside any occurrence of a window of ``window`` benchmark
    words; a shorter benchmark text is one window. ``n_items`` counts the benchmark items with an
    occurrence; the digest is of their ids, sorted as text and joined by commas. NULL and wordless
    texts match nothing, and benchmark rows without an id give hits but no item. Columns of
    ``docs`` with these names are replaced.

    The benchmark is a given set of queries: the driver reads it in passes of at most
    ``pass_chars`` characters, each searched for as a column of its own, and tasks hold one copy
    of its search tables. Documents are neither shuffled nor cut.
    """
    passes: list[list[tuple[str | None, str | None]]] = [[]]
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        size += len(row.text or "")
        if size > pass_chars and passes[-1]:
            passes.append([])
            size = len(row.text or "")
        passes[-1].append((row.item_id, row.text))

    text = F.col("text").cast("string")
    (name,) = free_names(docs, "matches_found")
    found = docs.withColumn(name, F.array(*[_search_column(items, window)(text) for items in passes]))
    all_found = F.col(name)
    items = F.array_sort(F.array_distinct(F.flatten(all_found["items"])))
    return found.withColumns(
        {
            "n_words": all_found[0]["n_words"],
            "n_hit": _covered(F.flatten(all_found["spans"])),
            "n_items": F.size(items).cast("long"),
            "items_sha256": F.sha2(F.array_join(items, ","), 256),
            "contaminated": F.size(F.flatten(all_found["spans"])) > 0,
        }
    ).drop(name)


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their columns unchanged."""
    texts = docs.select(F.struct("*").alias("whole_row"), F.col("text"))
    return contamination(texts, benchmark, window).where("not contaminated").select("whole_row.*")
