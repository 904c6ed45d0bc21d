"""Mixing sources to target weights with integer quotas of equal-token blocks.

Every source gets a target in words. Its documents are dealt to shards, and highest-quotient
apportionment (Sainte-Laguë) gives each shard a whole number of equal blocks. A shard then takes
its documents in a seeded order until the quota is full. A quota larger than the shard repeats it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.names import free_names


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code-point order, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Share the total size by weight, no source above ``most`` times its size.

    What a capped source can't take goes to the others by weight, until none is above its cap.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any() and weights[free].sum() > 0:
        left = sizes.sum() - target[~free].sum()
        target[free] = left * weights[free] / weights[free].sum()
        over = free & (target > most * sizes)
        if not over.any():
            break
        target[over] = most * sizes[over]
        free &= ~over
    return target


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats by the highest quotients ``votes / (2 * got + 1)``, the first of equals winning.

    All but a few seats follow from rounding at a common divisor; only the last ones are given
    out or taken back one by one, so the number of seats doesn't matter.
    """
    votes = np.asarray(votes, float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    got = np.maximum(np.floor(votes * seats / votes.sum() + 0.5).astype(np.int64), 0)
    while (missing := seats - int(got.sum())) > 0:
        got[np.argmax(votes / (2 * got + 1))] += 1
    while missing < 0:
        got[len(got) - 1 - np.argmin(np.where(got > 0, votes / np.maximum(2 * got - 1, 1), np.inf)[::-1])] -= 1
        missing += 1
    return got


def mix_sizes(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    seed: int = 17,
    most: int = 3,
    block_words: int = 100,
    docs_per_shard: int = 20_000,
) -> DataFrame:
    """Per document ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words, ``target`` is the source's, ``copies`` says how often the mix takes the
    document (0 to ``most``) and ``taken`` how many words that gives. Without ``weights`` they
    cycle 1, 2, 3 over the sources. NULL texts have no words; a NULL source is a source. Repeated
    rows are separate documents. Equal inputs and seeds give equal mixes.

    Only ids, sources and sizes are shuffled. Shards are bounded by ``docs_per_shard``, so a
    source with a large share of all rows has many. The totals of sources and shards are worked
    on by the driver: one row for each ``docs_per_shard`` documents and for each source.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sources = docs.groupBy("source").agg(F.count("*").alias("n")).collect()
    spark = docs.sparkSession
    parts = spark.createDataFrame([(r.source, -(-r.n // docs_per_shard)) for r in sources], "key string, parts int")
    shard = F.pmod(F.xxhash64(order), F.col("parts")).cast("int").alias("shard")
    dealt = sized.join(parts, F.col("source").eqNullSafe(F.col("key"))).select("doc_id", "source", "size", shard)

    totals = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or "", r.shard))
    size: dict[str | None, int] = {}
    for r in totals:
        size[r.source] = size.get(r.source, 0) + r.words
    weights = weights or cycled_weights(list(size))
    names = list(size)
    targets = dict(zip(names, capped_targets([size[s] for s in names], [weights.get(s, 0) for s in names], most)))
    shares = np.array([targets[r.source] * r.words / size[r.source] if size[r.source] else 0 for r in totals])
    quotas = sainte_lague(shares, round(shares.sum() / block_words))
    rows = [
        (r.source, r.shard, size[r.source], float(targets[r.source]), r.words, min(int(q) * block_words, most * r.words))
        for r, q in zip(totals, quotas)
    ]
    plan = spark.createDataFrame(
        rows, "key string, part int, source_size long, target double, shard_size long, quota long"
    )

    own = Window.partitionBy("source", "shard")
    line = own.orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rest = F.when(F.col("shard_size") > 0, F.col("quota") % F.greatest("shard_size", F.lit(1))).otherwise(0)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))).otherwise(0)
    placed = (
        dealt.join(plan, F.col("source").eqNullSafe(F.col("key")) & (F.col("shard") == F.col("part")))
        .select("*", order.alias("order"), rest.alias("rest"), passes.cast("int").alias("passes"))
        .withColumn("used", F.lit(False))
    )
    gap = F.col("rest") - F.coalesce(F.sum(F.when(F.col("used"), F.col("size"))).over(own), F.lit(0))
    for _ in range(3):  # documents in seeded order, then those that still fit behind one that didn't
        placed = placed.withColumn("gap", gap)
        fits = ~F.col("used") & (F.col("size") <= F.col("gap"))
        placed = placed.withColumn("used", F.col("used") | (fits & (F.sum(F.when(fits, F.col("size"))).over(line) <= F.col("gap"))))
    # One more document fills what is left, if taking it comes nearer to the quota than leaving it.
    placed = placed.withColumn("gap", gap)
    miss = F.when(~F.col("used"), F.abs(F.col("size") - F.col("gap")))
    best = F.row_number().over(own.orderBy(miss.asc_nulls_last(), "order", "doc_id", "size"))
    extra = F.coalesce((best == 1) & (miss < F.col("gap")), F.lit(False))
    copies = F.col("passes") + (F.col("used") | extra).cast("int")
    return placed.withColumn("copies", F.least(copies, F.lit(most))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sizes` takes them, with their columns unchanged.

    Rows that share a ``doc_id`` are all taken as often as the one taken most.
    """
    key, times, copy = free_names(docs, "mixed_id", "mixed_copies", "mixed_copy")
    taken = mix_sizes(docs, **options).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(times))
    found = docs.join(taken.where(F.col(times) > 0), F.col("doc_id").eqNullSafe(F.col(key)))
    return found.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times, copy)
