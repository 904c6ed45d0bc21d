"""How text filters overlap: what each one removes alone, first, or after others.

Every document gets one bit for each filter it fails. Documents with the same bits behave alike
under any order of the filters, so the report for all orders comes from the counts of the bit
combinations, not from running the filters again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters in bit order: too few words, too few different words, capitals, marks, exact copy.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
MARKS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))


def failed_rules(text: str, least_words: int = 100, least_distinct: int = 80, most_capitals: int = 10) -> int:
    """Bits of the filters that look at one text alone; words are parted by ASCII white space.

    A: fewer than ``least_words`` words. B: fewer than ``least_distinct`` per cent different
    words. C: more than ``most_capitals`` per cent A-Z. D: any of the marks ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    failed = (
        len(words) < least_words,
        100 * len(set(words)) < least_distinct * len(words),
        100 * capitals > most_capitals * len(text),
        MARKS.search(raw) is not None,
    )
    return sum(f << i for i, f in enumerate(failed))


def rule_failures(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id, part, text_hash, failed``: the language, a hash of the text and failed rules.

    NULL languages and texts count as empty.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = pa.array([failed_rules(t.as_py()) for t in batch.column(3)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], ["doc_id", "part", "text_hash", "failed"])

    return _texts(docs).select("doc_id", "part", "text_hash", "text").mapInArrow(judge, "doc_id bigint, part string, text_hash bigint, failed int")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def later_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows whose text a row with a smaller ``doc_id`` has too: ``doc_id, part, text_hash``.

    ``hashes`` has the text hash of each document. The first document of each
    repeated text is joined to all rows by hash and exact text. A hash with more than a
    thousandth of all rows is dealt to several tasks; there are fewer than a thousand of those.
    """
    texts = _texts(docs)
    share = max(1, hashes.count() // 1000)
    hot = hashes.groupBy("text_hash").count().where(F.col("count") > share)
    hot = F.broadcast(hot.select("text_hash", F.ceil(F.col("count") / share).cast("int").alias("slots")))
    firsts = texts.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first < last").join(hot, "text_hash", "left")
    firsts = firsts.select("text_hash", "text", "first", F.explode(F.sequence(F.lit(0), F.coalesce("slots", F.lit(1)) - 1)).alias("slot"))
    rows = texts.join(hot, "text_hash", "left").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.coalesce("slots", F.lit(1))).cast("int"))
    a, b = rows.alias("a"), firsts.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("text_hash", "slot", "text")]
    return a.join(b, [*same, F.col("a.doc_id") > F.col("b.first")], "left_semi").select("doc_id", "part", "text_hash")


def failure_counts(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Documents per ``part, failed, good, toxic``, where ``failed`` has a bit for each filter.

    ``labels`` has ``doc_id, quality, toxic``; documents without a label are neither good nor
    toxic, and one label of 1 is enough where an id has several. Rows that repeat a ``doc_id`` are
    documents of their own; none is an earlier copy of another. ``folder`` must be new and shared.
    """
    rule_failures(docs).write.mode("error").parquet(f"{folder}/rules")
    rules = docs.sparkSession.read.parquet(f"{folder}/rules")
    copies = later_copies(docs, rules).withColumns({"failed": F.lit(1 << COPY), "n": F.lit(0)})
    bits = rules.withColumn("n", F.lit(1)).unionByName(copies)
    bits = bits.groupBy("doc_id", "part", "text_hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    counted = bits.join(marks, "doc_id", "left").select("part", "failed", *known, "n")
    return counted.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def order_report(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of failed combinations.

    ``removed`` fail this step's filter and none before it, ``redundant`` fail it but are gone
    already, ``unique_fails`` fail it alone, ``good_lost`` and ``toxic_lost`` are removed documents
    with that label. ``shapley`` is what the filter removes in all orders together: a document
    that fails k filters is removed by each of them in one k-th of the orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = lambda letter: F.instr("filter_order", letter)
    mask = lambda chosen: reduce(Column.__add__, (F.when(chosen(place(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))
    steps = steps.withColumns({"earlier": mask(lambda p: p < F.col("step")), "own": mask(lambda p: p == F.col("step"))})
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, n="n": F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0)).cast("long")
    steps = steps.withColumn("in_orders", F.col("n") * F.expr(f"{len(orders)} div greatest(1, bit_count(failed))"))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(fails, "in_orders").alias("shapley"),
    )


def filter_audit(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The report of :func:`order_report` for ``docs`` with ``doc_id, lang, text``."""
    return order_report(failure_counts(docs, labels, folder))
