"""Near-duplicate documents told by 64-bit SimHash fingerprints.

Every run of words votes on all 64 bits of its text's fingerprint, so texts that share most runs get
fingerprints that differ in few bits. Fingerprints within ``most_bits`` bits of each other have at
least ``8 - most_bits`` of their 8 bytes in common, at the same positions. An inverted index finds
those: it lists the fingerprints by the bytes they hold at that many positions. Lists of single bytes
would hold 1/256 of all fingerprints each; lists of four bytes at once hold few that don't belong
together, at any table size. Of each pair found, the bytes shared at all positions are counted, pairs
with fewer than the guaranteed number are dropped, and the differing bits of the rest decide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktrace.llm.components import connected_components
from worktrace.llm.frames import map_texts, settle

BYTES = 8
SEED = 42
#: Word runs whose votes are counted at once.
COUNTED = 1 << 16
#: Pairs that may be left for each fingerprint before they are compared one by one.
LEFT_PAIRS = 4
#: Most times that a long list is thinned out by comparing it with one of its members.
THINNINGS = 6


def fingerprint(text: str, words: int = 4) -> int:
    """The SimHash of a text's ``words``-word runs, A-Z read as a-z, as a signed 64-bit number; 0 without words.

    A run's hash is the XXH64 of its words joined by single spaces. A bit is 1 if more than half of
    all runs have it, repeated runs counted each time. Fewer words make up one run together.
    """
    from xxhash import xxh64_digest

    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(found)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), COUNTED):
        runs = zip(starts[at : at + COUNTED], ends[at : at + COUNTED])
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in runs])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big", signed=True)


def _masks(positions: int) -> list[int]:
    """For every choice of ``positions`` byte positions, the 64-bit number with those bytes set."""
    masks = [sum(0xFF << (8 * i) for i in chosen) for chosen in combinations(range(BYTES), positions)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(a: str, b: str, most_bits: int) -> Column:
    """Whether two fingerprints share enough bytes at their positions and differ in few enough bits."""
    shared = " + ".join(f"CAST((({a} ^ {b}) & {m}) = 0 AS INT)" for m in _masks(1))
    return F.expr(f"{a} <> {b} AND {shared} >= {BYTES - most_bits} AND bit_count({a} ^ {b}) <= {most_bits}")


def _still_apart(index: DataFrame, found: DataFrame) -> DataFrame:
    """``index`` with every fingerprint's component, without the lists that hold only one component."""
    key = ["mask", "bytes"]
    labelled = index.select(*key, "print").join(found.toDF("print", "component"), "print", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "print"))
    mixed = labelled.groupBy(*key).agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return settle(labelled.join(mixed.where("least < most").select(*key), key))


def group_fingerprints(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """``print`` and ``component``, the smallest fingerprint reachable over links of at most ``most_bits`` bits.

    ``prints`` holds distinct fingerprints (``print``, bigint) and how many documents have each
    (``copies``). Fingerprints that are the smallest of their component are left out.

    Each list is first compared with its most copied member, then with members picked at random,
    while many pairs of different components remain. Those that do remain are all compared, so a
    large group of similar fingerprints costs few comparisons and no link is lost.
    """
    if not 0 <= most_bits < BYTES:
        raise ValueError(f"most_bits must lie between 0 and {BYTES - 1}")
    key = ["mask", "bytes"]
    masks = F.array(*[F.lit(m) for m in _masks(BYTES - most_bits)])
    index = prints.select("print", "copies", F.explode(masks).alias("mask")).withColumn("bytes", F.expr("print & mask"))
    lists = index.groupBy(*key).agg(F.max_by("print", F.expr("shiftleft(least(copies, 1048576), 40) + (xxhash64(print) & 1099511627775)")).alias("pivot"), F.count("*").alias("n"))
    index = settle(index.drop("copies").join(lists.where("n > 1").drop("n"), key))

    links = index.where(_linked("print", "pivot", most_bits)).select(F.col("print").alias("a"), F.col("pivot").alias("b"))
    found = connected_components(links)
    allowed = LEFT_PAIRS * prints.count()
    for k in range(THINNINGS):
        index = _still_apart(index, found)
        sizes = index.groupBy(*key, "component").agg(F.count("*").alias("n")).groupBy(*key)
        left = sizes.agg(F.expr("sum(n) * sum(n) - sum(n * n)").alias("pairs")).agg(F.sum(F.col("pairs").cast("decimal(38,0)"))).first()[0]
        if (left or 0) <= 2 * allowed:
            break
        pivots = index.groupBy(*key).agg(F.max_by("print", F.xxhash64("print", F.lit(k))).alias("pivot"))
        links = index.join(pivots, key).where(_linked("print", "pivot", most_bits)).select(F.col("print").alias("a"), F.col("pivot").alias("b"))
        found = connected_components(found.toDF("a", "b").union(links))
    others = index.select(*key, F.col("print").alias("other"), F.col("component").alias("other_component"))
    pairs = index.join(others, key).where("print < other AND component <> other_component")
    links = pairs.where(_linked("print", "other", most_bits)).select(F.col("print").alias("a"), F.col("other").alias("b"))
    return connected_components(found.toDF("a", "b").union(links)).toDF("print", "component")


def simhash_copies(docs: DataFrame, most_bits: int = 4, words: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits, directly or over others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group, null if none has one. Null texts count as
    empty; all texts without words share the fingerprint zero and are linked like any other. Other
    columns of ``docs`` are not read.
    """
    marked = settle(map_texts(docs, ["doc_id"], "print BIGINT", lambda texts: {"print": [fingerprint(t, words) for t in texts]}))
    prints = settle(marked.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    grouped = prints.select("print", "least").join(group_fingerprints(prints.select("print", "copies"), most_bits), "print", "left")
    grouped = settle(grouped.withColumn("component", F.coalesce("component", "print")))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = grouped.select("print", "component").join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return marked.join(of_print, "print").select("doc_id", digits, "component_id")
