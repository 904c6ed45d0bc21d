"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact verification.

A document is the set of its five-word shingles. Equal sets are one class from the start. Other
classes meet when a band of their MinHash signatures agrees. Their signatures are then compared
batch by batch, and a pair is given up as soon as the probability that it is similar enough falls
under a chosen bound. What survives is verified on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.graph import components
from wxframe.llm.groups import groups, in_cells
from wxframe.llm.names import free_names

HASHES, BATCH = 120, 30
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
MIX = _random.integers(0, 1 << 63, 6, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, A-Z taken as a-z.

    Words are separated by ASCII white space. A text with fewer words is one shingle, a text
    without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(words):
        mixed = (mixed ^ hashes[i : i + n]) * MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each hash function."""
    folded = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(folded), 4096):
        np.minimum(least, (FACTORS[:, None] * folded[at : at + 4096] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def band_rows(similarity: float, miss: float) -> int:
    """Hashes in a band: as many as still let a pair of ``similarity`` share a band.

    The probability that it shares none is at most ``miss``, if bands of one hash reach that.
    """
    fitting = (r for r in range(HASHES, 0, -1) if HASHES % r == 0 and (1 - similarity**r) ** (HASHES // r) <= miss)
    return next(fitting, 1)


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    bands = HASHES // rows
    mixed = np.arange(bands, dtype=np.uint64) + np.uint64(1)
    for column in least.reshape(bands, rows).T:
        mixed = (mixed ^ column.astype(np.uint64)) * MIX[0]
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


@lru_cache(maxsize=8)
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """Matches needed after each batch for a pair to stay in the race.

    With all similarities equally likely beforehand, a pair with fewer matches has a similarity
    of at least ``similarity`` with a probability under ``miss``. Signatures keep 8 bits of each
    hash, so unlike shingles also match once in 256 times.
    """
    at = (np.arange(20_000) + 0.5) / 20_000
    match = at + (1 - at) / 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for k in range(n + 1):
            weight = k * np.log(match) + (n - k) * np.log1p(-match)
            weight = np.exp(weight - weight.max())
            if weight[at >= similarity].sum() >= miss * weight.sum():
                needed.append(k)
                break
    return tuple(needed)


def surviving_links(signatures: np.ndarray, needed: tuple[int, ...]) -> Iterator[tuple[int, int]]:
    """Links that join everything connected by surviving pairs, each row's group found once."""
    group = np.arange(len(signatures))
    for i in range(len(signatures)):
        others = np.flatnonzero(group != group[i])
        if not len(others):
            return
        matches = np.zeros(len(others), np.int64)
        for b, least in enumerate(needed):
            part = slice(b * BATCH, (b + 1) * BATCH)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        for j in others.tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, j


def verified_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join everything connected by pairs with enough shingles in common."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    group, inside = np.arange(len(sets)), np.zeros(ids.max() + 1, bool)
    for i in range(len(sets)):
        if (group == group[i]).all():
            return
        own = ids[starts[i] : starts[i] + sizes[i]]
        inside[own] = True
        common = np.add.reduceat(inside[ids], starts, dtype=np.int64)
        inside[own] = False
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, j


def near_duplicates(
    docs: DataFrame, folder: str, percent: int = 85, miss: float = 1e-4, cell_docs: int = 2000, cell_shingles: int = 1_000_000
) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets share at least ``percent`` in 100 of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks that
    document. Texts without words and rows with a NULL ``doc_id`` are linked with nothing and
    kept. Rows that repeat a ``doc_id`` count as one document where links are concerned.

    Signatures are written to ``folder`` once. Equal sets are compared as one. Candidates leave
    the search as a few links for each document, never as all pairs of a group, and groups too
    large for a task are spread over cells of bounded size. Full texts are read a second time
    only to verify the documents that have a surviving candidate.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    per_band = band_rows(percent / 100, miss)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for text in part.column(1):
                    found = shingles(text.as_py())
                    least = signature(found)
                    key = xxhash.xxh3_128(found.tobytes()).digest()
                    rows.append((len(found), key, least.astype(np.uint8).tobytes(), band_keys(least, per_band)))
                n, keys, signatures, bands = zip(*rows)
                flat = pa.array(np.concatenate(bands))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (HASHES // per_band)), flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), lists],
                    ["doc_id", "n", "key", "signature", "bands"],
                )

    signed = "doc_id bigint, n bigint, key binary, signature binary, bands array<bigint>"
    docs.mapInArrow(sign, signed).write.mode("error").parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    usable = signed.where("n > 0 and doc_id is not null")
    any_of = lambda c: F.first(c).alias(c)  # equal sets have equal signatures
    usable.groupBy("key").agg(F.min("doc_id").alias("node"), any_of("n"), any_of("signature"), any_of("bands")).write.mode(
        "error"
    ).parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = banded.join(shared, "band").join(classes.select("node", "signature"), "node")
    blocks = F.ceil(F.col("members") / cell_docs)
    cells = in_cells(met.select("band", "node", "signature", "members"), "band", F.col("node"), blocks)
    needed = least_matches(percent / 100, miss)

    def links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for cell in groups(batches, 3):
            nodes = cell.column(3).to_pylist()
            rows = np.frombuffer(b"".join(cell.column(4).to_pylist()), np.uint8).reshape(-1, HASHES)
            found += ((nodes[i], nodes[j]) for i, j in surviving_links(rows, needed))
            if len(found) > 10_000:
                yield links(found)
                found = []
        yield links(found)

    candidates = components(cells.select("band", "low", "high", "node", "signature").mapInArrow(survive, "a bigint, b bigint"))
    members = candidates.join(classes.select("node", "n"), "node").checkpoint()
    total = members.groupBy("component").agg(F.sum("n").alias("total"))
    texts = docs.join(members.join(total, "component"), docs["doc_id"] == F.col("node")).dropDuplicates(["doc_id"])
    blocks = F.ceil(F.col("total") / cell_shingles)
    cells = in_cells(texts.select("component", "node", "text", "total"), "component", F.col("node"), blocks)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, 3):
            nodes = cell.column(3).to_pylist()
            sets = [shingles(text.as_py()) for text in cell.column(4)]
            yield links([(nodes[i], nodes[j]) for i, j in verified_links(sets, percent)])

    linked = components(cells.select("component", "low", "high", "node", "text").mapInArrow(verify, "a bigint, b bigint"))
    found = classes.join(linked, "node", "left").select("key", F.coalesce("component", "node").alias("found"))
    own = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    out = signed.join(found, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(own, F.col("found")).otherwise(F.col("doc_id")).alias("component_id")
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_distinct(docs: DataFrame, folder: str, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with the columns unchanged.

    The document with the smallest ``doc_id`` stays. Rows that repeat both ``doc_id`` and text
    are copies, and one of them stays.
    """
    other, name = free_names(docs, "other_id", "text_digest")
    gone = near_duplicates(docs, folder, percent).where("not kept").select(F.col("doc_id").alias(other)).distinct()
    left = docs.join(gone, F.col("doc_id") == F.col(other), "left_anti")
    return left.withColumn(name, F.xxhash64("text")).dropDuplicates(["doc_id", name]).drop(name)
