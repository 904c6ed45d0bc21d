"""URL filtering by rules and host lists held in a Bloom filter cascade.

A cascade tells exactly which keys of a known universe are listed. Its first level is a Bloom
filter of the listed keys. The second holds the unlisted keys that pass the first by mistake, the
third the listed ones that pass the second, and so on until no mistake is left. The first level
that a key fails decides. Looking up a URL then needs no join, only a few bits per listed key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wxframe.llm.names import free_names

ALLOW, BLOCK, HOST = "allow ", "block ", "host "

#: Bytes of a filter that travel together.
PIECE = 4096

#: Words that mark a host as unwanted when one of them stands alone in its name.
UNWANTED_HOST_WORDS = ("adult", "bet", "bets", "casino", "drugs", "escort", "gambling", "malware", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path up to a query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def hash_pair(key: Column) -> Column:
    """Two hashes of a key. The number comes first, so that neither follows from the other."""
    return F.struct(F.xxhash64(F.lit(1), key).alias("x"), F.xxhash64(F.lit(2), key).alias("y"))


def bit_places(x: np.ndarray, y: np.ndarray, depth: int, hashes: int, n_bits: int) -> Iterator[np.ndarray]:
    """The bits of keys in a level. Each level mixes the hashes anew, so keys that share all bits part in the next."""
    x = (x.view(np.uint64) ^ np.uint64(depth)) * np.uint64(0x9E3779B97F4A7C15)
    x, y = x ^ (x >> np.uint64(32)), y.view(np.uint64) | np.uint64(1)
    for i in range(hashes):
        yield (x + np.uint64(i) * y) % np.uint64(n_bits)


@dataclass(frozen=True)
class Level:
    bits: bytes
    hashes: int
    depth: int

    def holds(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bits, found = np.frombuffer(self.bits, np.uint8), np.ones(len(x), bool)
        for at in bit_places(x, y, self.depth, self.hashes, len(bits) * 8):
            found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found

    def column(self):
        @pandas_udf("boolean")
        def holds(x: pd.Series, y: pd.Series) -> pd.Series:
            return pd.Series(self.holds(x.to_numpy(), y.to_numpy()))

        return holds


def _level(keys: DataFrame, depth: int, bits_per_key: int, max_bytes: int) -> Level | None:
    """A Bloom filter of the columns ``x, y``; None beyond the limit.

    Tasks set the bits of their keys, and the executors join these, so the driver gets one filter.
    """
    n = keys.count()
    size = max(64, -(-n * bits_per_key // 8))
    if size > max_bytes:
        return None
    hashes = max(1, round(bits_per_key * 0.7))

    def fill(frames):
        bits = np.zeros(-(-size // PIECE) * PIECE, np.uint8)
        for f in frames:
            for at in bit_places(f.x.to_numpy(), f.y.to_numpy(), depth, hashes, size * 8):
                np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        pieces = bits.reshape(-1, PIECE)
        for part in np.flatnonzero(pieces.any(axis=1)):
            yield pd.DataFrame({"part": [part], "bits": [pieces[part].tobytes()]})

    @pandas_udf("binary")
    def united(pieces: pd.Series) -> bytes:
        return np.bitwise_or.reduce([np.frombuffer(p, np.uint8) for p in pieces]).tobytes()

    bits = bytearray(-(-size // PIECE) * PIECE)
    filled = keys.mapInPandas(fill, "part long, bits binary").groupBy("part").agg(united("bits"))
    for part, piece in filled.toLocalIterator():
        bits[part * PIECE : (part + 1) * PIECE] = piece
    return Level(bytes(bits[:size]), hashes, depth)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def listed(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether each key of the universe is listed, decided by the first level it fails."""
        answer = np.full(len(x), len(self.levels) % 2 == 1)
        open_ = np.arange(len(x))
        for depth, level in enumerate(self.levels):
            holds = level.holds(x[open_], y[open_])
            answer[open_[~holds]] = depth % 2 == 1
            open_ = open_[holds]
        return answer


def build_cascade(universe: DataFrame, folder: str, max_bytes: int = 256 << 20) -> Cascade | None:
    """A cascade over ``universe(x, y, listed)``, whose keys are pairs of 64-bit hashes.

    The universe has every key that will ever be looked up. Only false positives go on to the
    next level, so levels shrink quickly. Returns None when a level would exceed ``max_bytes``.
    """
    spark = universe.sparkSession
    universe.groupBy("x", "y").agg(F.max("listed").alias("listed")).write.mode("error").parquet(folder)
    keys, levels = spark.read.parquet(folder), []
    inside, outside = keys.where("listed"), keys.where("not listed")
    while True:
        level = _level(inside, len(levels), 12 if not levels else 4, max_bytes)
        if level is None:
            return None
        levels.append(level)

        wrong = outside.where(level.column()("x", "y")).checkpoint()
        if wrong.isEmpty():
            return Cascade(tuple(levels))
        inside, outside = wrong, inside


def _candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit: each domain above the host with each usable start of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    starts = F.filter(starts, lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, rules: dict[str, str], folder: str, blocked_hosts: DataFrame | None = None, max_bytes: int = 256 << 20) -> DataFrame:
    """Every row of ``pages`` with ``host, path, rule, verdict``.

    ``rules`` maps a host followed by the start of a path, like ``example.org/en/``, to ``allow`` or
    ``block``. A rule fits its host and all subdomains; the longest that fits wins, and of equally
    long ones the one with the longer host. Without a rule, a host in ``blocked_hosts(host)`` is
    blocked and any other allowed. Without ``blocked_hosts``, hosts of ``pages`` with an unwanted
    word in their name are blocked. NULL and malformed urls have no host or path and are allowed.
    Columns of ``pages`` with these names are replaced.

    Rules and hosts are looked up in one cascade over all keys that the urls of ``pages`` can ask
    for. If it would exceed ``max_bytes``, a join on the host replaces the cascade's host list.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.withColumns({"host": host, "path": path})
    lengths = sorted({len(r) - r.index("/") for r in rules})
    asked = F.array_distinct(_candidates(F.col("host"), F.col("path"), lengths))

    if blocked_hosts is None:
        word = rf"(^|[.-])({'|'.join(map(re.escape, UNWANTED_HOST_WORDS))})([.-]|$)"
        blocked_hosts = pages.select("host").where(F.col("host").rlike(word))
    kinds = {"allow": ALLOW, "block": BLOCK}
    listed_rules = spark.createDataFrame([(kinds[v] + r,) for r, v in rules.items()], "key string")
    listed = listed_rules.union(blocked_hosts.select(F.concat(F.lit(HOST), "host")))
    keys = lambda: F.concat(
        F.transform(asked, lambda k: F.concat(F.lit(ALLOW), k)),
        F.transform(asked, lambda k: F.concat(F.lit(BLOCK), k)),
        F.array(F.concat(F.lit(HOST), "host")),
    )
    places = pages.select("host", "path").distinct()
    universe = places.select(F.explode(keys()).alias("key")).select(hash_pair(F.col("key")).alias("k"), F.lit(False).alias("listed"))
    universe = universe.union(listed.select(hash_pair(F.col("key")), F.lit(True))).select("k.x", "k.y", "listed")
    cascade = build_cascade(universe, folder, max_bytes)
    if cascade is None:
        return _judged_by_join(pages, rules, blocked_hosts, asked)

    @pandas_udf("rule string, verdict string")
    def verdict(asked_keys: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        flat = np.concatenate([np.empty(0, np.int64), *hashes])
        hit = iter(cascade.listed(flat[::2].copy(), flat[1::2].copy()).tolist())
        rows = []
        for keys in asked_keys:
            found = [k.split(" ", 1) for k in keys if next(hit)]
            fitting = [(len(k), k.index("/"), k, kind) for kind, k in found if kind != HOST.strip()]
            rows.append(max(fitting)[2:] if fitting else (None, "block" if found else "allow"))
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    # Exploding one-element arrays makes the keys columns of their own, computed once a row.
    own, hashed, judged = free_names(pages, "keys_asked", "keys_hashed", "judged")
    found = pages.withColumn(own, F.explode(F.array(keys())))
    pair = lambda k: F.array(hash_pair(k)["x"], hash_pair(k)["y"])
    found = found.withColumn(hashed, F.explode(F.array(F.flatten(F.transform(own, pair)))))
    found = found.withColumn(judged, verdict(own, hashed))
    return found.withColumns({"rule": F.col(judged)["rule"], "verdict": F.col(judged)["verdict"]}).drop(own, hashed, judged)


def _longest_first(rules: Column) -> Column:
    size = lambda k: F.struct(F.length(k).alias("n"), F.instr(k, "/").alias("host"), k.alias("key"))
    return F.sort_array(F.transform(rules, size), asc=False)


def _judged_by_join(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, asked: Column) -> DataFrame:
    """The same verdicts where the host list is too long for a filter."""
    verdicts = F.create_map(*[F.lit(x) for r, v in rules.items() for x in (r, v)])
    fitting = F.filter(asked, lambda k: F.map_contains_key(verdicts, k))
    (other,) = free_names(pages, "blocked_host")
    blocked = blocked_hosts.select(F.col("host").alias(other)).distinct()
    rule = F.get(_longest_first(fitting), F.lit(0))["key"]
    found = pages.withColumn("rule", rule).join(blocked, F.col("host") == F.col(other), "left")
    own = F.when(F.col(other).isNotNull(), "block").otherwise("allow")
    return found.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), own)).drop(other)
