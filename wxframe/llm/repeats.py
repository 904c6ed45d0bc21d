"""Removing long strings that occur more than once anywhere in a corpus.

Every string of ``length`` bytes contains an anchor: the short piece in it with the smallest
hash. Equal strings have equal anchors at the same place, so strings can only be equal where
anchors are. Most anchors occur once and are done with. Where an anchor and all bytes around it
repeat, everything there repeats. Only where the surroundings differ are the texts themselves
needed: they are cut out, brought together by anchor and suffix-sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.groups import groups, in_cells
from wxframe.llm.suffixes import repeated_starts

PIECE = 40  # bytes of an anchor
CHUNK = 1 << 22  # positions searched for anchors at a time; must stay below 2 ** 24
_random = np.random.default_rng(20240301)
BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
TIMES = _random.integers(0, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def _piece_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` = 32 + 8 bytes from each position on, by doubling."""
    level, eight = BYTE[raw], None
    for i, step in enumerate((1, 2, 4, 8, 16)):
        if step == 8:
            eight = level
        level = level[:-step] * TIMES[i] + level[step:]
    n = len(raw) - PIECE + 1
    mixed = level[:n] * TIMES[5] + eight[32 : 32 + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * TIMES[6]
    return mixed ^ (mixed >> np.uint64(29))


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes in ``raw``."""
    width, low = length - PIECE + 1, np.uint64((1 << 24) - 1)
    places, hashes = [], []
    for at in range(0, len(raw) - length + 1, CHUNK):
        found = _piece_hashes(raw[at : at + CHUNK + length - 1])
        # Hash and place in one number: the smallest of a stretch also tells where it is.
        least = (found & ~low) | np.arange(len(found), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        picked = np.unique(least & low).astype(np.int64)
        places.append(picked + at)
        hashes.append(found[picked])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) sorted and joined where they touch."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], np.append(reach[:-1][new[1:]], reach[-1])], axis=1)


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, np.int64)) for c in columns], names.split())


def without_repeats(docs: DataFrame, folder: str, length: int = 200, cell_contexts: int = 5000, block_bytes: int = 1 << 21) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Each byte covered by a string of ``length`` bytes that also starts elsewhere, in the same
    document or another, is removed. All copies go; strings are judged on the input. ``kept`` has
    the remaining bytes. NULL counts as empty, and texts under ``length`` bytes stay whole.
    Repeated rows are documents of their own, so their texts repeat.

    Anchors are written to ``folder``. Counting them needs no text and combines on the map side.
    An anchor with very many different surroundings is spread over cells of ``cell_contexts``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("raw"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "raw"))
    reach = length - PIECE  # an anchor's strings start at most so far before it

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for key, text in zip(part.column(0).to_numpy(), part.column(1)):
                    raw = text.as_py()
                    if len(raw) < length:
                        continue
                    at, anchor = anchors(np.frombuffer(raw, np.uint8), length)
                    view = memoryview(raw)
                    around = np.fromiter(
                        (xxhash.xxh3_64_intdigest(view[max(0, p - reach) : p + length], seed=min(p, reach)) for p in at.tolist()),
                        np.uint64, len(at),
                    )
                    out.append(np.stack([anchor.view(np.int64), around.view(np.int64), np.full(len(at), key), at, np.full(len(at), len(raw))]))
                if out:
                    yield _table("anchor around row_key at n", *np.concatenate(out, axis=1))

    places = "anchor bigint, around bigint, row_key bigint, at bigint, n bigint"
    docs.select("row_key", "raw").mapInArrow(find, places).write.mode("error").parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    again = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("around") != F.max("around")).alias("differ"))
    found.join(again.where("times > 1").drop("times"), "anchor").write.mode("error").parquet(f"{folder}/again")
    again = spark.read.parquet(f"{folder}/again")

    whole = F.struct(F.greatest(F.col("at") - reach, F.lit(0)).alias("a"), F.least(F.col("at") + length, F.col("n")).alias("b"))
    contexts = again.where("differ").groupBy("anchor", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("row_key", "at")).alias("one")
    )
    contexts = contexts.select("anchor", "around", "times", "one.*").checkpoint()
    many = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"))
    wanted = contexts.join(many, "anchor").groupBy("row_key").agg(F.collect_list(F.struct("anchor", "around", "at", "contexts")).alias("wanted"))
    place = F.xxhash64("doc_id", "row_key").alias("row_key")
    texts = docs.join(wanted, "row_key").select(place, "raw", F.explode("wanted").alias("w"))
    left = F.greatest(F.col("w.at") - reach, F.lit(0))
    cut = texts.select(
        "w.anchor", "w.around", "w.contexts", "w.at", left.alias("left"), "row_key",
        F.substring(F.col("raw"), (left + 1).cast("int"), (F.col("w.at") + length - left).cast("int")).alias("raw"),
    )
    cells = in_cells(cut, "anchor", F.col("around"), F.ceil(F.col("contexts") / cell_contexts))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for cell in groups(batches, 3):
            cell = _promising(cell, length)
            if cell.num_rows > 1:
                held.append(cell)
                size += cell.column(7).nbytes
            if size > block_bytes:
                yield _compared(held, length)
                held, size = [], 0
        if held:
            yield _compared(held, length)

    cells = cells.select("anchor", "low", "high", "around", "at", "left", "row_key", "raw")
    partly = cells.mapInArrow(compare, "anchor bigint, around bigint, a bigint, b bigint")
    partly = partly.groupBy("anchor", "around").agg(F.collect_set(F.struct("a", "b")).alias("parts"))
    # Surroundings that occur twice or more repeat whole, however others differ from them.
    known = contexts.select("anchor", "around", (F.col("times") > 1).alias("repeats")).join(partly, ["anchor", "around"], "left")
    parts = F.transform("parts", lambda s: F.struct((s["a"] + F.col("at")).alias("a"), (s["b"] + F.col("at")).alias("b")))
    spans = again.where("not differ").select("row_key", F.array(whole).alias("spans")).union(
        again.where("differ").join(known.where("repeats or parts is not null"), ["anchor", "around"]).select(
            "row_key", F.when(F.col("repeats"), F.array(whole)).otherwise(parts)
        )
    )
    spans = spans.groupBy("row_key").agg(F.flatten(F.collect_set("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text, starts, ends in zip(*(part.column(i) for i in (1, 2, 3))):
                    raw = text.as_py()
                    gone = merged(np.array([starts.as_py() or [], ends.as_py() or []], np.int64).T)
                    edges = [0, *gone.ravel().tolist(), len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
                n, removed, runs, digests, kept = zip(*rows)
                longs = [pa.array(c, pa.int64()) for c in (n, removed, runs)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *longs, pa.array(digests), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    joined = docs.join(spans, "row_key", "left").select("doc_id", "raw", F.col("spans.a").alias("starts"), F.col("spans.b").alias("ends"))
    return joined.mapInArrow(remove, out)


def _promising(cell: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The rows of a cell that can share a string of ``length`` bytes with another row.

    Such a string holds the anchor and at least half of its other bytes on one side of it. A row
    that shares neither half with any other row has no string in common with one.
    """
    half, sides = (length - PIECE) // 2, ({}, {})
    keys = []
    for at, left, text in zip(cell.column(4).to_pylist(), cell.column(5).to_pylist(), cell.column(7)):
        raw, p = text.as_py(), at - left
        before = raw[p - half : p] if p >= half else None
        after = raw[p + PIECE : p + PIECE + half]
        keys.append((before, after if len(after) == half else None))
        for seen, key in zip(sides, keys[-1]):
            seen[key] = seen.get(key, 0) + 1
    wanted = [any(key is not None and seen[key] > 1 for seen, key in zip(sides, pair)) for pair in keys]
    return cell if all(wanted) else cell.filter(pa.array(wanted))


def _compared(cells: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """What repeats in the surroundings of anchors, as spans relative to each anchor."""
    rows = pa.Table.from_batches(cells)
    anchor, around, at, left, key = (rows.column(i).to_numpy() for i in (0, 3, 4, 5, 6))
    raw = rows.column(7).to_pylist()
    sizes = np.array([len(r) for r in raw])
    first = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(raw)), sizes)
    offset = np.arange(len(row)) - first[row]
    usable = offset + length <= sizes[row]
    origin = (key[row].view(np.uint64) * TIMES[7]) ^ (left[row] + offset).astype(np.uint64)
    marks = np.flatnonzero(repeated_starts(np.frombuffer(b"".join(raw), np.uint8), usable, origin, length))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(marks) != 1) | (np.diff(row[marks]) != 0)])) if len(marks) else marks
    ends = np.append(new[1:], len(marks))[: len(new)] - 1
    rows_, begin = row[marks[new]], offset[marks[new]]
    shift = left[rows_] - at[rows_]
    return _table("anchor around a b", anchor[rows_], around[rows_], begin + shift, offset[marks[ends]] + length + shift)
