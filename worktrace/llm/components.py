"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.llm.frames import settle

#: Up to this many links, neighbours are looked up in a table sent to all tasks (some megabytes) instead of a shuffle.
SENT_TO_ALL = 100_000
#: Links read by one task at least.
READ_TOGETHER = 50_000


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, as ``high`` and ``low`` end."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )


def _lookup(table: DataFrame, links: int) -> DataFrame:
    return F.broadcast(table) if links <= SENT_TO_ALL else table


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node that is not the smallest of its own.

    ``links`` has two bigint columns, ``a`` and ``b``. Each pass first ties every node's larger
    neighbours to its smallest one, then ties its smaller neighbours together, until all nodes of
    a component point at one node. The number of passes grows with the logarithm of the number of
    nodes. Neighbours are never gathered into one row, so a node may have any number of them.
    """
    links = settle(_ordered(links))
    before = _state(links)
    while before[0]:
        links = links.coalesce(before[0] // READ_TOGETHER + 1)
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        outward = both.where("v > u").join(_lookup(least, before[0]), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = _ordered(outward)
        root = large.groupBy("high").agg(F.min("low").alias("m"))
        inward = large.join(_lookup(root, before[0]), "high").select(F.col("low").alias("a"), F.col("m").alias("b"))
        links = settle(_ordered(inward.union(root)))
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
