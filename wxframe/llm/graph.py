"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links(a, b)``: ``node`` and ``component``, the smallest node it can reach.

    Links are rewritten in turns until every node points at its component's smallest one. A turn
    ties the larger neighbours of each node to the smallest neighbour, then the smaller ones.
    The number of turns grows with the logarithm of the longest path. Each turn's links are
    written to the checkpoint folder, so a lost executor doesn't repeat earlier turns.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    seen, now = None, digest(stars)
    while seen != now:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = down.union(least).distinct().checkpoint()
        seen, now = now, digest(stars)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
