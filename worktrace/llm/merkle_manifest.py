"""A Merkle manifest of a document table: one root hash, and for every row a proof that leads to it.

Rows are hashed and stand in order within their source. Every three neighbours are hashed into one
node until a single one, the source's subroot, is left; the subroots are then joined into the root
in the same way. A row's proof holds the hashes of its neighbours on every level of that way up.

Proofs come from pointer jumping. At first every node knows its parent and the hashes beside it.
Joining the table of nodes with itself puts the parent's pointer and hashes behind the node's own,
which doubles the distance covered, so a tree of a thousand million rows takes five joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import settle

#: Nodes joined into one parent.
FAN = 3
#: The number under which the tree over all subroots is kept; sources count from 0.
TOP = -1
#: The number of no tree.
NOWHERE = -2
#: Largest number of ancestors sent to all tasks at once, each with at most a few kilobytes of hashes.
SENT_TO_ALL = 5_000


def row_hash(columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: of each column ``-`` if null, else its length in UTF-8 bytes, ``:`` and its value."""
    values = [(changed or {}).get(c, F.col(c)).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def number_rows(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, a row's position within ``group`` from 0, and ``n``, the size of its group.

    Rows are sorted across all tasks at once, so a group of any size is spread over as many tasks as
    it needs. Only one row for each task and group is brought together to add up the positions.
    """
    keys = [*group, *order]
    numbered = settle(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("at", 33))
    parts = numbered.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("part").alias("_part"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("n"),
    )
    same = F.col("part") == F.col("_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return numbered.join(shifts, same).withColumn("place", F.col("at") + F.col("shift")).select(*rows.columns, "place", "n")


def _grow(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join ``level`` up to one node per tree: the runs joined on each level, and all trees' last nodes."""
    runs, last = [], []
    no_item = F.lit(None).cast(level.schema["item"].dataType).alias("item")
    parent = F.sha2(F.expr("array_join(transform(nodes, x -> lower(hex(x.digest))), '')"), 256)
    while True:
        last.append(level.where("n = 1").select("tree", "digest"))
        run = [F.col("tree"), F.expr(f"place DIV {FAN}").alias("place"), F.expr(f"(n + {FAN - 1}) DIV {FAN}").alias("n")]
        nodes = F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes")
        joined = settle(level.where("n > 1").groupBy(*run).agg(nodes))
        if joined.isEmpty():
            return runs, settle(_union(last))
        runs.append(joined.withColumn("height", F.lit(len(runs))))
        level = joined.select("tree", "place", "n", F.unhex(parent).alias("digest"), no_item)


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _node(tree, height, place) -> Column:
    return F.struct(F.lit(tree).cast("long").alias("tree"), F.lit(height).alias("height"), place.alias("place"))


def _pointers(runs: DataFrame, trees: int) -> DataFrame:
    """Each node with a pointer ``up`` to its parent, null where that is the root, and the hashes beside it."""
    last = F.col("n") == 1
    to_root = last & ((F.col("tree") == TOP) | F.lit(trees == 1))
    parent = F.when(to_root, None).when(last, _node(TOP, 0, F.col("tree")))
    parent = parent.otherwise(_node(F.col("tree"), F.col("height") + 1, F.col("place")))
    beside = "aggregate(filter(nodes, x -> x.place {} node.place), X'', (all, x) -> concat(all, x.digest))"
    return runs.select("*", F.explode("nodes").alias("node")).select(
        _node(F.col("tree"), F.col("height"), F.col("node.place")).alias("id"),
        F.col("node.item").alias("item"),
        parent.alias("up"),
        F.array(F.struct(F.expr(beside.format("<")).alias("before"), F.expr(beside.format(">")).alias("after"))).alias("path"),
    )


def _jump(nodes: DataFrame, step: int) -> DataFrame:
    """Send every pointer, which leads ``step`` levels up, on by its target's pointer."""
    above = nodes.where(f"id.tree = {TOP} OR id.height >= {step}")
    above = above.select(F.col("id").alias("target"), F.col("up").alias("next"), F.col("path").alias("more"))
    if above.count() <= SENT_TO_ALL:
        above = F.broadcast(above)
    # Later jumps only land on nodes that lie at least twice as high, so the others are left behind.
    nodes = nodes.where(f"item IS NOT NULL OR id.tree = {TOP} OR id.height >= {2 * step}")
    # A node that has arrived looks for a target that isn't there, a different one each, so that all spread evenly.
    wanted = F.coalesce("up", _node(NOWHERE, F.col("id.height"), F.col("id.tree") + F.col("id.place")))
    moved = nodes.join(above, wanted == F.col("target"), "left")
    path = F.when(F.col("target").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
    return moved.select("id", "item", F.col("next").alias("up"), path.alias("path"))


def prove_rows(docs: DataFrame, columns: list[str], group: str, order: str, later: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``, with its place in the Merkle tree over all of them.

    Rows are hashed over ``columns`` and ordered by ``order`` within ``group`` (nulls first; rows that
    tie are ordered by their hash). ``later`` names columns whose values may have changed since:
    a row is verified if its present values still lead to the root. Returns ``order``, ``leaf``,
    ``subroot``, ``root``, ``path`` (per level the hashes before and after the node, as binary),
    ``proof_sha256`` (the hash of those hashes as hex), ``folded_root`` (what the present values lead
    to) and ``verified``. An empty table gives an empty result.
    """
    hashed = docs.select(
        F.col(group).alias("source"), F.col(order).alias("key"), row_hash(columns).alias("digest"), row_hash(columns, later).alias("present")
    )
    # The number tells rows apart that are equal in everything else.
    hashed = settle(hashed.withColumn("number", F.monotonically_increasing_id()))
    rows = number_rows(hashed, ["source"], ["key", "digest", "number"])
    sources = rows.where("place = 0").select("source").withColumn("tie", F.lit(0))
    sources = settle(number_rows(sources, ["tie"], ["source"]).select(F.col("source").alias("_source"), F.col("place").alias("tree")))
    trees = sources.count()
    if trees <= SENT_TO_ALL:
        sources = F.broadcast(sources)
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    item = F.struct("key", "digest", F.when(F.col("present") != F.col("digest"), F.col("present")).alias("present"), "tree")
    leaves = settle(rows.select("tree", "place", "n", "digest", item.alias("item")))

    runs, subroots = _grow(leaves)
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("n"), "digest")
    top_runs, roots = _grow(top.withColumn("item", F.lit(None).cast(leaves.schema["item"].dataType)))

    # A source of one row is its own subroot: its pointer leads to the tree above by an empty step.
    alone = leaves.where("n = 1").select(
        _node(F.col("tree"), 0, F.col("place")).alias("id"),
        "item",
        F.when(F.lit(trees > 1), _node(TOP, 0, F.col("tree"))).alias("up"),
        F.expr("filter(array(named_struct('before', X'', 'after', X'')), x -> false)").alias("path"),
    )
    nodes = settle(_union([alone, *(_pointers(r, trees) for r in [*runs, *top_runs])]).repartition("id"))
    jumps = math.ceil(math.log2(max(1, len(runs)) + len(top_runs)))
    for k in range(jumps):
        nodes = _jump(nodes, 2**k)
        if k < jumps - 1:
            nodes = settle(nodes)

    root = roots.first()
    subroots = subroots.select(F.col("tree").alias("_tree"), F.lower(F.hex("digest")).alias("subroot"))
    if trees <= SENT_TO_ALL:
        subroots = F.broadcast(subroots)
    proven = nodes.where("item IS NOT NULL").select("item.*", "path").join(subroots, F.col("tree") == F.col("_tree"))
    proof = F.sha2(F.expr("array_join(transform(path, x -> lower(hex(concat(x.before, x.after)))), '')"), 256)
    folded = F.expr(
        "aggregate(path, lower(hex(coalesce(present, digest))),"
        " (node, x) -> sha2(concat(lower(hex(x.before)), node, lower(hex(x.after))), 256))"
    )
    return proven.select(
        F.col("key").alias(order),
        F.lower(F.hex("digest")).alias("leaf"),
        "subroot",
        F.lit(root and root.digest.hex()).cast("string").alias("root"),
        "path",
        proof.alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
