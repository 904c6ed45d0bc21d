"""Token counts of whole texts by byte-pair merging, without producing token ids.

The merge rules come from a sentencepiece BPE model. A word starts as its characters. The
adjacent pair with the best rule merges first, the leftmost of equals, until no rule applies.
The number of tokens is the number of symbols at the start minus the number of merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wxframe.llm.memo import Memo

SPACE = "▁"  # stands for a blank in the model's pieces


def merge_rules(model_bytes: bytes) -> dict[str, float]:
    """The model's pieces with their priority; a lower number merges first.

    Only models whose merges stay within a word and whose texts are not rewritten before
    merging can be counted word by word; others raise ``ValueError``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_bytes)
    plain = (
        i
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    )
    rules = {model.id_to_piece(i): -model.get_score(i) for i in plain}
    if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in rules):
        raise ValueError("the model has pieces that span words")
    probe = "a  ﬁ ½ Å "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("the model rewrites texts before merging")
    return rules


def count_symbols(word: str, rules: dict[str, float]) -> int:
    """Tokens of one word: its characters less the merges made.

    A heap holds the pairs that a rule can merge and linked lists hold each symbol's
    neighbours. A heap entry is stale when its pair no longer has the length it was pushed
    with. A character outside the vocabulary counts as its UTF-8 bytes.
    """
    n = len(word)
    heap = [(rules[p], i, 2) for i in range(n - 1) if (p := word[i : i + 2]) in rules]
    heapify(heap)
    size, after, before = [1] * n, list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        _, i, length = heappop(heap)
        j = after[i]
        if j == n or not size[i] or size[i] + size[j] != length:
            continue
        end = i + length
        size[i], size[j], after[i] = length, 0, end
        merges += 1
        if end < n:
            before[end] = i
            if (p := word[i : end + size[end]]) in rules:
                heappush(heap, (rules[p], i, len(p)))
        if i and (p := word[before[i] : end]) in rules:
            heappush(heap, (rules[p], before[i], len(p)))
    if rules.keys() >= set(word):
        return n - merges
    return n - merges + sum(len(c.encode()) - 1 for i, c in enumerate(word) if size[i] == 1 and c not in rules)


class Counter:
    """Counts whole texts, remembering the words seen."""

    def __init__(self, rules: dict[str, float]):
        self.rules = rules
        self.memo = Memo(self._count)
        inside = {p[i : i + 2] for p in rules for i in range(len(p) - 1)}
        # Marks that no piece joins to a letter before them: such a word ends in a token of its own.
        self.loose = {c for c in ".,;:!?" if c in rules and not any(b[1] == c and b[0].isalpha() for b in inside)}

    def _count(self, word: str) -> int:
        if word[-1:] in self.loose and word[-2:-1].isalpha():
            return self.memo[word[:-1]] + 1
        # A word after a line break has no blank before it; every other word has one.
        return count_symbols(word if word[:1] == "\n" else SPACE + word, self.rules)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or " \n" in text or text[0] == " " or text[0] == "\n" or text[-1] == " ":
            words = re.findall(r" *[^ \n]+| +|\n", " " + text)
            return sum(
                self.memo[w[1:]] if w[0] == " " and w[1:2] not in ("", " ")
                else count_symbols(w.replace(" ", SPACE), self.rules)
                for w in words
            )
        return sum(map(self.memo.__getitem__, text.replace("\n", " \n").split(" ")))


@lru_cache(maxsize=2)
def _counter(model_bytes: bytes) -> Counter:
    """One counter per worker process, so words stay known from task to task."""
    return Counter(merge_rules(model_bytes))


def token_counter(model_path: str):
    """A column function giving the number of tokens of a text column; NULL counts 0."""
    model_bytes = Path(model_path).read_bytes()
    merge_rules(model_bytes)  # refuses an unsuitable model before any task starts

    @pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        count = _counter(model_bytes)
        return pd.Series([count(t) for t in texts], dtype="int64")

    return n_tokens


def with_token_counts(docs: DataFrame, model_path: str, limit: int = 4096, text: str | Column = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    NULL and empty texts count 0. Columns of ``docs`` with these names are replaced. No row is
    dropped, repeated or moved: the count needs no shuffle.
    """
    text = F.col(text) if isinstance(text, str) else text
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": token_counter(model_path)(text),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
