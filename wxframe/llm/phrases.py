"""Collocations: phrases whose words stand together more often than their parts would by chance.

All phrases that occur ``least`` times are found with exact counts, in few passes over the texts
(Toivonen's method). A sample proposes phrases. A full pass counts the phrases proposed and their
border: phrases that aren't proposed although both their parts are, the phrase without its last
word and the phrase without its first. A frequent phrase on the border shows that the sample
missed something. It joins the proposals, and a second pass counts the border this gives, the
border of that border, and so on, which leaves no frequent phrase uncounted.

Tasks know the proposed phrases as a bit map of fixed size, however many there are. A phrase that
is in it by chance is counted too, which costs time and changes no result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 5
#: Bits of the map of proposed phrases and of one of its stored blocks, in powers of two.
MAP_BITS, BLOCK_BITS = 27, 15
NEXT_WORD = 0x9FB21C651E98DF25
BREAK = b"."
#: Marks and line breaks end a piece; no phrase crosses them.
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
FIELDS = {"lang": pa.string(), "size": pa.int32(), "phrase": pa.string(), "n": pa.int64()}


class _Numbers(dict):
    """Numbers words in the order they are met; a break is number 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = new = len(self)
        return new


def _blocks(raw: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A long text in blocks that end at a break."""
    at = 0
    while at < len(raw):
        end = raw.find(BREAK, at + size) + 1 or len(raw)
        yield raw[at:end]
        at = end


def _places(hashes: np.ndarray) -> np.ndarray:
    """The bit of the map for each phrase."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _hash(lang: str, phrase: str) -> int:
    """The hash of a phrase, as :func:`count_run` builds it word by word."""
    total = xxhash.xxh3_64_intdigest(lang)
    for i, word in enumerate(phrase.split(" ")):
        total = (total * (NEXT_WORD if i else 1) + xxhash.xxh3_64_intdigest(word)) % (1 << 64)
    return total


def _in_map(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 != 0


def count_run(lang: str, words: np.ndarray, names: list[bytes], proposed, counted, least: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one run of numbered words.

    A phrase is known by the numbers of its two parts, so no two phrases are ever confused. It is
    counted when the map ``proposed`` has both parts, each met ``least`` times here. What was
    counted under an earlier map, ``counted``, is left out, and anything new may be a part too.
    """
    texts = pa.array([w.decode() for w in names], pa.string())
    own = np.array([xxhash.xxh3_64_intdigest(w) for w in names], np.uint64)[words]
    rolled = own + np.uint64(xxhash.xxh3_64_intdigest(lang))
    at = np.flatnonzero(words)
    parts, old = words[at].astype(np.int64), np.full(len(words), counted is not None)
    for size in range(1, LONGEST + 1):
        _, start, which, n = np.unique(parts, return_index=True, return_inverse=True, return_counts=True)
        start = at[start]
        places = _places(rolled[start])
        new = np.flatnonzero(~old[start] & (n >= least))
        of_words = [pc.take(texts, pa.array(words[start[new] + i])) for i in range(size)]
        phrases = pc.binary_join_element_wise(*of_words, " ")
        columns = [pa.repeat(lang, len(new)), pa.repeat(size, len(new)), phrases, n[new]]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, FIELDS.values())], [*FIELDS])

        numbers, known, before = np.zeros(len(rolled), np.int64), np.zeros(len(rolled), bool), np.zeros(len(rolled), bool)
        numbers[at] = which
        part = _in_map(proposed, places) & (n >= least)
        if counted is not None:
            part |= ~old[start]
            before[at] = (old[start] & _in_map(counted, places))[which]
        known[at] = part[which]
        at = np.flatnonzero(known[:-1] & known[1:])
        parts, old = numbers[at] << 32 | numbers[at + 1], before[:-1] & before[1:]
        rolled = rolled[:-1] * np.uint64(NEXT_WORD) + own[size:]
        if not len(at):
            return


def count_phrases(docs: DataFrame, proposed: np.ndarray, counted: np.ndarray | None = None, least: int = 1, run: int = 1_000_000) -> DataFrame:
    """Occurrences of phrases in all texts: ``lang, size, phrase, n``.

    The row of size 0 has the number of words of its language. Each task adds up runs of about
    ``run`` words before anything is shuffled.
    """
    maps = docs.sparkSession.sparkContext.broadcast((proposed, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, words) in held.items():
                words = np.frombuffer(words, np.int32)
                if maps.value[1] is None:
                    total = [[lang], [0], [""], [np.count_nonzero(words)]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(total, FIELDS.values())], [*FIELDS])
                yield from count_run(lang, words, list(numbers), *maps.value, least)

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                numbers, words = held.setdefault(lang.as_py(), (_Numbers(), array("i", [0])))
                for block in _blocks(text.as_py().encode().lower().translate(BREAKS)):
                    before = len(words)
                    words.extend(map(numbers.__getitem__, block.replace(BREAK, b" . ").split()))
                    words.append(0)
                    size += len(words) - before
                if size > run:
                    yield from counts()
                    held, size = {}, 0
        yield from counts()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.mapInArrow(count, "lang string, size int, phrase string, n bigint")
    return parts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def phrase_map(phrases: DataFrame) -> np.ndarray:
    """The bit map of all phrases that longer ones can be made of, put together on the executors."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array(list(map(_hash, *(c.to_pylist() for c in batch.columns))), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_places(hashes))], ["place"])

    parts = phrases.where(F.col("size").between(1, LONGEST - 1)).select("lang", "phrase")
    blocks = parts.mapInArrow(place, "place bigint").groupBy(F.shiftright("place", BLOCK_BITS).alias("block"))
    bits = np.zeros((1 << (MAP_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.col("place") % (1 << BLOCK_BITS)).alias("bits")).toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_phrases(docs: DataFrame, folder: str, least: int = 100, share: float = 0.1) -> DataFrame:
    """Every phrase of one to five words that occurs ``least`` times in its language, counted exactly.

    ``docs`` has ``doc_id, lang, text``. ``share`` of the documents serve as the sample; it
    changes how much the two passes count, not the result. ``folder`` must be new and shared.
    """
    spark = docs.sparkSession
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    anything = np.full(1 << (MAP_BITS - 3), 255, np.uint8)
    proposed = phrase_map(count_phrases(sample, anything, least=2).where(F.col("n") >= max(2, least * share / 3)))
    frequent = (F.col("n") >= least) | (F.col("size") == 0)
    count_phrases(docs, proposed).where(frequent).write.mode("error").parquet(f"{folder}/pass=1")
    wider = proposed | phrase_map(spark.read.parquet(f"{folder}/pass=1"))
    if (wider != proposed).any():
        count_phrases(docs, wider, proposed).where(frequent).write.mode("error").parquet(f"{folder}/pass=2")
    return spark.read.parquet(folder).drop("pass")


def collocations(phrases: DataFrame, least: int = 100, top: int = 2000, inside: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``phrases`` comes from :func:`frequent_phrases`. Cut in two, a phrase scores 1000 times its
    count ``a`` over what chance would give from the counts ``l`` and ``r`` of its parts; its
    weakest cut counts, the first of equals. A phrase is left out when a longer one around it has
    at least ``inside`` per cent of its count. Ties in score go by count, then by phrase.
    """
    longer = phrases.where(f"size > 1 and n >= {least}").select("lang", "size", "phrase", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    around = longer.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = longer.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    count_of = lambda name, n: phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    cuts = cuts.join(phrases.where("size = 0").select("lang", "n"), "lang")
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(17))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    scored = weakest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of 64 parts first, so that no task sorts all phrases of a language.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
