"""Token-id files: one compressed frame per document, a shared dictionary and an offset index.

A store is a folder with two Parquet tables. ``dictionary`` has one row: the zstandard
dictionary trained on serialized id arrays, its SHA-256 and the bytes per id. ``blocks`` holds
the documents in ascending ``doc_id`` order, many to a row: their frames one after the other in
``data``, and in the index columns each document's id, frame offset and position in the token
stream. ``first_doc`` and ``last_doc`` bound a block's ids, so reading a few short documents skips the
row groups that can't hold them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.wordencoder import WordEncoder, word_encoder
from wxframe.sources.tables import work_dir

BLOCKS = (
    "shard int, block int, first_doc bigint, last_doc bigint, doc_ids array<bigint>, offsets array<bigint>, starts array<bigint>, "
    "n_tokens bigint, dictionary string, data binary"
)


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from serialized id arrays; few samples serve as one themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _sample(docs: DataFrame, rows: int) -> list[str]:
    """Up to ``rows`` whole texts spread over the table by a hash of ``doc_id``; only to train on."""
    total = docs.count()
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= int(2_000_000 * rows / max(total, 1))
    found = docs.where(spread).orderBy(F.xxhash64("doc_id"), "text").limit(rows)
    return [r.text for r in found.select("text").collect() if r.text]


@contextmanager
def _small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at a time, which bounds the bytes that each holds."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    sample_docs: int = 500,
    docs_per_shard: int = 10_000,
    block_bytes: int = 1 << 20,
) -> None:
    """Encode every whole text with a tokenizers file, append ``end_id``, and write the store.

    NULL texts count as empty, rows with a NULL ``doc_id`` come first and repeated rows are all
    kept. Other columns are ignored. The dictionary is trained on at most ``sample_docs`` texts;
    every document is encoded. Documents are dealt to shards by ranges of ``doc_id``, so a task
    holds one block at a time and no global sort runs twice.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spec = Path(tokenizer).read_text()
    first = WordEncoder(spec)
    end = b"" if end_id is None else np.array([end_id], dtype=first.dtype).tobytes()
    width = first.dtype.itemsize
    dictionary = train_dictionary([ids + end for ids in first.encode(_sample(docs, sample_docs))])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame(
        [(digest, bytearray(dictionary), width)], "hash string, dictionary binary, width int"
    ).coalesce(1).write.mode("error").parquet(f"{folder}/dictionary")

    shards = max(1, -(-docs.count() // docs_per_shard))
    cuts = [i / shards for i in range(1, shards)]
    bounds = np.array(docs.select(F.percentile_approx("doc_id", cuts, 10_000)).first()[0] or [] if cuts else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        zstd = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            counts, frames = [], []
            for raw in encoder.encode(batch.column(1).to_pylist()):
                counts.append((len(raw) + len(end)) // width)
                frames.append(zstd.compress(raw + end))
            shard = [0 if i is None else int(np.searchsorted(bounds, i)) for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch.column(0), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                ["shard", "doc_id", "n", "frame"],
            )
            pa.default_memory_pool().release_unused()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard, block, start, size = [], None, 0, 0, 0

        def row() -> pa.RecordBatch:
            lengths = np.cumsum([0] + [len(f) for _, _, f in held])[:-1]
            starts = start + np.cumsum([0] + [n for _, n, _ in held])[:-1]
            ids = [d for d, _, _ in held]
            known = [d for d in ids if d is not None] or [None]
            columns = [shard, block, known[0], known[-1], ids, lengths.tolist(), starts.tolist()]
            columns += [sum(n for _, n, _ in held), digest, b"".join(f for _, _, f in held)]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names)

        names = [c.split()[0] for c in BLOCKS.split(", ")]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, pa.int64(), pa.string(), pa.binary()]
        word_encoder.cache_clear()  # all texts are encoded by now
        for batch in batches:
            for s, doc, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (s != shard or size + len(frame) > block_bytes):
                    yield row()
                    start, block = start + sum(n for _, n, _ in held), block + 1
                    held, size = [], 0
                if s != shard:
                    shard, block, start = s, 0, 0
                held.append((doc, n, frame))
                size += len(frame)
        if held:
            yield row()

    encoded = docs.mapInArrow(encode, "shard int, doc_id bigint, n bigint, frame binary")
    ordered = encoded.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "n", "frame")
    # Readers load a row group at a time, so groups are kept at a few blocks.
    with _small_batches(spark):
        ordered.mapInArrow(pack, BLOCKS).write.mode("error").option("parquet.block.size", 8 * block_bytes).parquet(f"{folder}/blocks")


@lru_cache(maxsize=2)
def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def _decoder(spark: SparkSession, folder: str):
    found = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest, dtype = bytes(found.dictionary), found.hash, np.dtype(f"<u{found.width}")

    def decode(frame: bytes, of: str) -> np.ndarray:
        if of != digest:
            raise ValueError("the block was written with another dictionary")
        return np.frombuffer(_decompressor(dictionary).decompress(frame), dtype=dtype).astype("<u4")

    return decode


def store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store back: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids of all documents before it in the store, ``ids_crc32`` the
    checksum of its ids as 32-bit little-endian integers. The result is written to the shared
    working folder first, as the store is read a few blocks at a time.
    """
    decode = _decoder(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    before, total = {}, 0
    for r in blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").toLocalIterator():
        before[r.shard], total = total, total + r.n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # the worker may have written the store just before
        for batch in batches:
            for row in range(batch.num_rows):
                b = batch.slice(row, 1).to_pylist()[0]
                ends = [*b["offsets"][1:], len(b["data"])]
                ids = [decode(b["data"][a:z], b["dictionary"]) for a, z in zip(b["offsets"], ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array([before[b["shard"]] + s for s in b["starts"]], pa.int64()),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = blocks.select("shard", "doc_ids", "offsets", "starts", "dictionary", "data")
    summary = columns.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    stored = work_dir(spark, "token-summary") + "/documents"
    with _small_batches(spark, 4):
        summary.write.parquet(stored)
    return spark.read.parquet(stored)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids of the named documents: ``doc_id, ids``, from the frames that hold them alone."""
    decode = _decoder(spark, folder)
    wanted = F.array(*[F.lit(int(d)).cast("long") for d in doc_ids])
    inside = [(F.col("first_doc") <= int(d)) & (F.col("last_doc") >= int(d)) for d in doc_ids]
    blocks = spark.read.parquet(f"{folder}/blocks").where(reduce(or_, inside, F.lit(False)))
    places = blocks.select("data", "dictionary", F.posexplode("doc_ids").alias("i", "doc_id"), "offsets").where(
        F.array_contains(wanted, F.col("doc_id"))
    )
    end = F.coalesce(F.get("offsets", F.col("i") + 1), F.octet_length("data"))
    begin = F.get("offsets", F.col("i"))
    frame = F.substring(F.col("data"), (begin + 1).cast("int"), (end - begin).cast("int"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [decode(f, d).tolist() for f, d in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])

    return places.select("doc_id", frame.alias("frame"), "dictionary").mapInArrow(read, "doc_id bigint, ids array<bigint>")
