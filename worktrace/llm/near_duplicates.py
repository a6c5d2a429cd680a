"""Near-duplicate documents: min-max hashing, banding, and exact confirmation of every link.

A document's set holds its distinct runs of words. Under each hash function both the smallest and
the largest value of the set are kept, so one evaluation gives two entries of the signature.
Entries are joined into bands; documents that agree on a band are candidates, and a candidate pair
becomes a link only when its full sets are similar enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.llm.components import connected_components
from worktrace.llm.frames import map_texts, settle
from worktrace.llm.hashing import mix, run_hashes, word_hashes

#: Two sets at the similarity threshold of 0.8 share no band with a probability of about 3 in a million.
BANDS, BAND_ENTRIES = 24, 4

#: Word runs held by at most this many candidates lead to pairs directly; others only bound an overlap.
RARE = 24

#: Bands of at most this many different texts are compared pair by pair.
SMALL_BAND = 64


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words, A-Z read as a-z.

    A text of fewer words has its whole word sequence as its only run; one without words has none.
    """
    hashes, owner = word_hashes([t.encode("utf-8", "surrogatepass").lower() for t in texts])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs, out = run_hashes(hashes, words), []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            out.append(np.unique(runs[start : end - words + 1]))
        else:
            out.append(run_hashes(hashes[start:end], max(1, end - start)))
    return out


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set, a row of band keys and a row with one byte of every signature entry."""
    functions = BANDS * BAND_ENTRIES // 2
    factors = mix(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1)
    items, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    low, high = np.empty((functions, len(sets)), np.uint64), np.empty((functions, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        values = items * factor
        low[i], high[i] = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    keys = np.repeat(mix(np.arange(BANDS, dtype=np.uint64))[:, None], len(sets), axis=1)
    for k in range(BAND_ENTRIES // 2):  # the entries of one band come from different functions
        keys = mix(keys ^ np.roll(low, -k * BANDS, axis=0)[:BANDS])
        keys = mix(keys ^ np.roll(high, -k * BANDS - BANDS // 2, axis=0)[:BANDS])
    entries = np.concatenate([mix(low), mix(high)]).T
    return keys.T.view(np.int64), entries.astype(np.uint8).view(np.int8)


def _sketch(texts: list[str], words: int) -> dict:
    sets = shingle_sets(texts, words)
    full = [i for i, s in enumerate(sets) if len(s)]
    bands, signatures = [None] * len(sets), [None] * len(sets)
    if full:
        for i, keys, entries in zip(full, *_signatures([sets[i] for i in full]), strict=True):
            bands[i], signatures[i] = keys, entries
    return {
        "n_shingles": [len(s) for s in sets],
        "set_a": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "set_b": np.array([np.bitwise_xor.reduce(mix(~s)) for s in sets], np.uint64).view(np.int64),
        "bands": bands,
        "signature": signatures,
    }


def _links(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap by at least ``percent`` of their union.

    Pairs whose signatures agree on far fewer entries than such sets do are not compared in full.
    Five standard deviations below the expected number leave out one link in some millions.
    """
    entries, share = BANDS * BAND_ENTRIES, percent / 100
    least = int(entries * share - 5 * (entries * share * (1 - share)) ** 0.5)
    agree = F.expr("size(filter(zip_with(signature_a, signature_b, (x, y) -> x = y), x -> x))")
    close = (
        pairs.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(signatures.toDF("a", "signature_a"), "a")
        .join(signatures.toDF("b", "signature_b"), "b")
        .where(agree >= least)
        .select("a", "b")
    )
    return (
        close.join(sets.toDF("a", "items_a"), "a")
        .join(sets.toDF("b", "items_b"), "b")
        .withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .where(f"100 * shared >= {percent} * (size(items_a) + size(items_b) - shared)")
        .select("a", "b")
    )


def _unsettled(rows: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with each node's component, and the bands that hold several, each with one of its nodes."""
    labelled = rows.select("band", "node", "size").join(found, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(
        F.min("component").alias("first"),
        F.max("component").alias("last"),
        F.max_by("node", F.xxhash64("node", "band")).alias("other"),
        F.count("*").alias("nodes"),
    )
    return labelled, mixed.where("first < last").select("band", "other", "nodes")


def _remaining_pairs(rows: DataFrame, items: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Every pair of nodes in different components that may still be similar enough.

    In a large band, pairs with rare items in common are found by those, and the rest by the band.
    The rare items that two sets do not share lie outside their overlap, which bounds it from above;
    pairs that stay under the threshold are left out. A pair comes from the first band it shares.
    Small bands give all their pairs.
    """
    small = rows.where(f"nodes <= {SMALL_BAND}").select("band", "node", "size", "component")
    others = small.toDF("band", "other", "other_size", "other_component")
    by_small_band = small.join(others, "band").where(
        "node < other AND component <> other_component"
        f" AND 100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    )
    rows = rows.where(f"nodes > {SMALL_BAND}")
    nodes = rows.select("node", "size", "component").distinct()
    held = nodes.join(items.toDF("node", "items"), "node").select("node", "component", F.explode("items").alias("item"))
    rare = held.groupBy("item").agg(F.count("*").alias("n")).where(f"n <= {RARE}")
    held = settle(held.join(rare, "item"))
    again = held.select("item", F.col("node").alias("other"), F.col("component").alias("other_component"))
    shared = held.where("n > 1").join(again, "item").where("node < other AND component <> other_component")
    shared = shared.groupBy("node", "other").agg(F.count("*").alias("shared"))
    counts = nodes.join(held.groupBy("node").agg(F.count("*").alias("rare")), "node", "left")
    counts = settle(counts.select("node", "component", "size", F.expr("size - coalesce(rare, 0)").alias("common")))
    others = counts.toDF("other", "other_component", "other_size", "other_common")
    # With r rare items shared, two sets overlap by at most r and the smaller number of common items.
    bound = f"{100 + percent} * (least(common, other_common) + shared) >= {percent} * (size + other_size)"
    by_item = shared.join(counts, "node").join(others, "other").where(bound)
    possible = counts.where(f"100 * common >= {percent} * size").join(bands, "node")
    rows = settle(rows.select("band", "node").join(possible, "node"))
    others = rows.toDF("other", "band", "other_component", "other_size", "other_common", "other_bands")
    by_band = rows.join(others, "band").where(
        f"node < other AND component <> other_component AND {bound.replace('shared', '0')}"
        " AND array_position(zip_with(bands, other_bands, (x, y) -> x = y), true) = array_position(bands, band)"
    )
    found = [x.select("node", "other") for x in (by_small_band, by_item, by_band)]
    return found[0].union(found[1]).union(found[2]).toDF("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 4) -> DataFrame:
    """Group documents whose sets of ``words``-word runs overlap by ``percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links)
    and ``kept`` (true for that document alone). Documents without words, or with a null text, are
    linked with nothing. Texts given under one doc_id count as linked. Rows with a null doc_id are
    never kept back: they take the component of their text's other copies, or null, and ``kept`` is
    true only in the latter case. Other columns of ``docs`` are not read.

    Equal sets are folded into one before any comparison. The rest are compared with the most
    copied text of their band, then, in large bands, with one picked at random. Texts linked so far need no
    comparison with each other; pairs in different components are then compared unless a bound on
    their overlap rules them out. So a large group of near copies costs few comparisons and loses
    no link.
    """
    sketch = settle(
        map_texts(
            docs,
            ["doc_id"],
            "n_shingles BIGINT, set_a BIGINT, set_b BIGINT, bands ARRAY<BIGINT>, signature ARRAY<TINYINT>",
            lambda texts: _sketch(texts, words),
        )
    )
    same = ["set_a", "set_b", "n_shingles"]
    folded = settle(
        sketch.where("n_shingles > 0")
        .groupBy(*same)
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
        .where("node IS NOT NULL")
    )
    rows = folded.select(
        F.explode("bands").alias("band"),
        "node",
        F.col("n_shingles").alias("size"),
        F.expr("shiftleft(least(copies, 1073741824), 32) + (xxhash64(node) & 4294967295)").alias("weight"),
    )
    shared = rows.groupBy("band").agg(F.max_by("node", "weight").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    rows = settle(rows.join(shared.drop("n"), "band").drop("weight"))
    wanted = rows.select(F.col("node").alias("doc_id")).distinct()
    items = map_texts(
        docs.join(wanted, "doc_id", "left_semi"),
        ["doc_id"],
        "items ARRAY<BIGINT>",
        lambda texts: {"items": [s.view(np.int64) for s in shingle_sets(texts, words)]},
    )
    items = settle(items.where("size(items) > 0"))

    placed = sketch.drop("bands", "signature").join(folded.select("set_a", "set_b", "n_shingles", "node"), same, "left")
    repeated = placed.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("z")).where("b < z")
    by_id = placed.join(repeated, "doc_id").select(F.col("node").alias("a"), "b").where("a <> b")

    signatures = folded.select("node", "signature")
    pairs = rows.select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    found = connected_components(_links(pairs, signatures, items, percent).union(by_id))
    labelled, mixed = _unsettled(rows, found)
    others = found.toDF("other", "other_component")
    pairs = labelled.join(mixed.where(f"nodes > {SMALL_BAND}"), "band").join(others, "other", "left")
    pairs = pairs.where("component <> coalesce(other_component, other)").select("node", "other").toDF("a", "b")
    found = connected_components(found.toDF("a", "b").union(_links(pairs, signatures, items, percent)))
    labelled, mixed = _unsettled(rows, found)
    labelled = settle(labelled.join(mixed.drop("other"), "band"))
    pairs = _remaining_pairs(labelled, items, folded.select("node", "bands"), percent)
    found = connected_components(found.toDF("a", "b").union(_links(pairs, signatures, items, percent)))

    component = F.coalesce("component", "node", "doc_id")
    return placed.join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )
