"""Connected components of a large graph of links, by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.storage import stored


def _hook(links: DataFrame, to_larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each node to the least
    node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if to_larger else links
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = both.join(least, "a")
    if to_larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return tied.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is linked with, directly
    or through others) for every node of ``links(a, b)`` but the least ones
    themselves. Each step writes its links, so a lost executor costs one step;
    the number of steps grows with the logarithm of the longest chain."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.agg(state).first()[0]
    while True:
        links = stored(_hook(_hook(links, True), False), "links")
        after = links.agg(state).first()[0]
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
