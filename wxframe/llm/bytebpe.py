"""Byte-level byte-pair encoding of whole texts, and decoding of ids back to bytes.

The vocabulary is a rank file: one line per token, its bytes in base64 and its rank. A text is cut
into pieces by a split pattern, and each piece is merged on its own: of all adjacent tokens that
form a known one, the pair with the lowest rank merges first, the leftmost of equals.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wxframe.llm.memo import joined

#: Letters, numbers and marks with the blank before them, English endings, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = regex.compile(SPLIT_PATTERN)
#: A blank beside other white space or at an end of the text, or the mark that texts are cut at.
WIDE_SPACE = r" [\pZ\x09-\x0D\x1C-\x1F\x{85}]|[\pZ\x09-\x0D\x1C-\x1F\x{85}] |\A | \z|\x00"
NO_PAIR = 1 << 62


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece.

    The leaves of a segment tree are the piece's byte positions. A leaf holds the rank of the
    pair whose first token starts there, joined with the position, so the root is always the
    leftmost pair of lowest rank. A merge changes three leaves: the pair's own, that of the token
    it takes in, and that of the token before. Each change climbs only while it alters a parent.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    pair = lambda start, end: ranks[p] * width + start if (p := piece[start:end]) in ranks else NO_PAIR
    tree = array("q", [NO_PAIR]) * (2 * width)
    for i in range(n - 1):
        tree[width + i] = pair(i, i + 2)
    for v in range(width - 1, 0, -1):
        tree[v] = min(tree[2 * v], tree[2 * v + 1])
    end, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))

    def put(position: int, value: int) -> None:
        v = width + position
        tree[v] = value
        while v > 1:
            v >>= 1
            least = min(tree[2 * v], tree[2 * v + 1])
            if tree[v] == least:
                return
            tree[v] = least

    while tree[1] < NO_PAIR:
        i = tree[1] % width
        taken = end[i]
        stop = end[i] = end[taken]
        put(taken, NO_PAIR)
        put(i, pair(i, end[stop]) if stop < n else NO_PAIR)
        if stop < n:
            before[stop] = i
        if i:
            put(before[i], pair(before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class PieceMerger:
    """Merges many short pieces at once, one merge of each at a time.

    The segment trees of all pieces of like length are the columns of one array. Tokens are known
    by their ids, and a sorted list of pairs of ids tells which two tokens make a third.
    """

    def __init__(self, ranks: dict[bytes, int]):
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        pairs = np.array(sorted((a << 32 | b, r) for a, b, r in splits if a is not None and b is not None), np.int64)
        self.pairs, self.made = pairs.reshape(-1, 2).T.copy()
        self.nothing = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)] + [self.nothing], np.int64)

    def ranks_at(self, left: np.ndarray, right: np.ndarray, position, width: int) -> np.ndarray:
        """Leaves for pairs of neighbours: rank and position, or ``NO_PAIR``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at] * width + position, NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        width = 1 << int(sizes.max() - 1).bit_length()
        position = np.arange(width)[:, None]
        starts = position < sizes
        tokens = np.full((width + 1, n), self.nothing, np.int64)
        tokens[:-1].T[starts.T] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((2 * width, n), NO_PAIR, np.int64)
        tree[width:] = self.ranks_at(tokens[:-1], tokens[1:], position, width)
        for v in range(width - 1, 0, -1):
            np.minimum(tree[2 * v], tree[2 * v + 1], out=tree[v])
        # Row r of column c is item r * n + c of the flat arrays below.
        flat, token = tree.ravel(), tokens.ravel()
        end = np.repeat(np.arange(1, width + 2), n)
        before = end - 2
        live = np.flatnonzero(tree[1] < NO_PAIR)
        while len(live):
            made, i = np.divmod(tree[1][live], width)
            here = i * n + live
            taken = end[here]
            stop = end[taken * n + live]
            end[here], before[stop * n + live], token[here] = stop, i, made
            starts[taken, live] = False
            # The first token has none before it; the leaf of the token taken in stands for that one.
            earlier = np.where(i > 0, before[here], taken)
            left = np.where(i > 0, token[earlier * n + live], self.nothing)
            rows = np.concatenate((taken, i, earlier)) + width
            columns = np.concatenate((live, live, live))
            flat[rows * n + columns] = np.concatenate(
                (
                    np.full(len(live), NO_PAIR),
                    self.ranks_at(made, token[stop * n + live], i, width),
                    self.ranks_at(left, made, earlier, width),
                )
            )
            while rows[0] > 1:
                rows >>= 1
                children = 2 * rows * n + columns
                flat[rows * n + columns] = np.minimum(flat[children], flat[children + n])
            live = live[tree[1][live] < NO_PAIR]
        raw = tokens[:-1].T[starts.T].astype("<i4").tobytes()
        cuts = (4 * np.cumsum(np.concatenate(([0], starts.sum(axis=0))))).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


class ByteCodec:
    """Encodes texts and decodes ids; remembers words it has met, up to ``limit`` characters."""

    def __init__(self, rank_file: bytes, limit: int = 6_000_000):
        self.ranks = read_ranks(rank_file)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.merger = PieceMerger(self.ranks)
        self.memo, self.size, self.limit = {}, 0, limit

    def _merge(self, pieces: list[str], longest: int = 64) -> None:
        """Put the ids of new pieces into the memo."""
        raws = [p.encode() for p in pieces]
        widths = np.array([0 if r in self.ranks or len(r) > longest else (len(r) - 1).bit_length() for r in raws])
        for i in np.flatnonzero(widths == 0).tolist():
            self.memo[pieces[i]] = np.array(merge_bytes(raws[i], self.ranks), "<i4").tobytes()
        for width in range(1, longest.bit_length()):
            alike = np.flatnonzero(widths == width).tolist()
            for at in range(0, len(alike), 5000):
                some = alike[at : at + 5000]
                self.memo.update(zip([pieces[i] for i in some], self.merger.merge([raws[i] for i in some])))

    def encode(self, texts: Iterable[str | None], block: int = 1 << 23) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; NULL counts as empty.

        Works on about ``block`` characters of text at a time.
        """
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > block:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        """Look up each different word of the texts once.

        A piece never reaches across a lone blank, but takes it along in front. So texts are cut
        there, and each word is split into pieces only once. Texts in which a blank has more white
        space beside it are split as they are.
        """
        column = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(column, WIDE_SPACE)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", column), " ", "\0 "), "\0")
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if self.size > self.limit:
            self.memo, self.size = {}, 0
        own = {i: PIECES.findall(texts[i]) for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()}
        new = [w for w in words if w not in self.memo]
        pieces = list(map(PIECES.findall, new))
        self._merge(list(set().union(*pieces, *own.values()) - self.memo.keys()))
        ids = self.memo.__getitem__
        self.memo.update([(w, b"".join(map(ids, p))) for w, p in zip(new, pieces) if len(p) != 1])
        self.size += sum(map(len, new))
        cut_ids = joined(list(map(ids, words)), coded.indices.to_numpy(), cut.offsets.to_numpy(), 4)
        for i, of_text in enumerate(cut_ids):
            yield b"".join(map(ids, own[i])) if i in own else of_text

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteCodec:
    """One codec per worker process, so pieces stay known from task to task."""
    return ByteCodec(rank_file)


def with_token_ids(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of the whole text, to every row; special strings are plain text.

    NULL and empty texts have no ids. A column of that name is replaced. No row is dropped,
    repeated or moved.
    """
    ranks = Path(rank_path).read_bytes()

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        ids = list(codec.encode(t.as_py() for t in texts))
        ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return docs.withColumn("token_ids", encode(F.col(text)))


def with_decoded_bytes(coded: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that a column of ids stands for; NULL gives no bytes.

    An id outside the vocabulary fails the job. Ids cut out of a text may give broken UTF-8. A
    column of that name is replaced.
    """
    ranks = Path(rank_path).read_bytes()

    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        return pa.array([codec.decode(np.asarray(i.values)) if i.is_valid else b"" for i in lists], pa.binary())

    return coded.withColumn("decoded", decode(F.col(ids)))


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The first digest is of the decimal ids joined by a blank, the second of the bytes that the
    ids decode to, which equals the digest of the text itself.
    """
    coded = with_token_ids(docs.select("doc_id", "text"), rank_path)
    return with_decoded_bytes(coded, rank_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
