"""Mixing sources to target weights under one token budget.

The budget runs down a tree of domains, languages and sources. A branch that has too few tokens for
its share leaves the rest to its siblings; only what they cannot take either goes back up. Each
source then gives its documents in a seeded order, epoch after epoch, until its budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import lookup, settle

#: Documents whose order is worked out together when a source's last epoch ends among them.
ORDERED_TOGETHER = 2000


def share_out(children: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    ``children`` has one row per branch, with its parent's budget. A branch is filled when the
    budget, less what smaller branches take in full, still gives it more than it holds.
    """
    fullness = F.expr("capacity / weight")
    order = Window.partitionBy(*parents).orderBy(fullness)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    whole = Window.partitionBy(*parents)
    levels = children.withColumn("level", level).withColumn("filled", F.col("level") >= fullness)
    rest = F.coalesce(F.max(F.when(~F.col("filled"), F.col("level"))).over(whole), F.lit(0.0))
    given = F.when(F.col("filled"), F.col("capacity")).otherwise(rest * F.col("weight"))
    return levels.withColumn("budget", F.least("capacity", given)).drop("level", "filled")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, max_epochs: int, weights: dict[str, float]) -> DataFrame:
    """Add ``budget`` to ``leaves``, which hold ``tokens`` per combination of ``levels``.

    ``weights`` maps a branch, written as its names joined by ``/``, to its share among its
    siblings; branches not named weigh 1. A leaf can give its tokens ``max_epochs`` times.
    """
    table = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    above = None
    for depth in range(1, len(levels) + 1):
        branch = levels[:depth]
        name = F.concat_ws("/", *branch)
        weight = F.coalesce(table[name], F.lit(1.0)) if table is not None else F.lit(1.0)
        nodes = leaves.groupBy(*branch).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        if above is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget))).withColumn("root", F.lit(0))
            above = share_out(nodes, ["root"]).drop("root")
        else:
            above = share_out(nodes.join(above.select(*branch[:-1], "budget"), branch[:-1]), branch[:-1])
    return leaves.drop("capacity").join(above.select(*levels, "budget"), levels)


def mix_sources(
    docs: DataFrame,
    domain: Column,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    weights: dict[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Choose how often each document is used: ``doc_id``, ``domain``, ``lang``, ``source``, ``n_tokens``, ``epochs``.

    Tokens are runs of characters other than white space. The budget is ``budget_share`` of all
    tokens. One row per row of ``docs``: ``epochs`` is 0 for a document left out. The document at
    which a source reaches its budget is used whole. Null domains, languages and sources are
    branches named ``none``; documents without tokens are used once.
    """
    named = [F.coalesce(c.cast("string"), F.lit("none")).alias(n) for c, n in ((domain, "domain"), (F.col("lang"), "lang"), (F.col("source"), "source"))]
    levels = ["domain", "lang", "source"]
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = settle(docs.select("doc_id", *named, tokens.alias("n_tokens"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")))
    leaves = settle(sized.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")).where("tokens > 0"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = leaf_budgets(leaves, levels, total * budget_share, max_epochs, weights or {})
    planned = lookup(
        planned.withColumn("full", F.floor(F.col("budget") / F.col("tokens")))
        .withColumn("left", F.col("budget") - F.col("full") * F.col("tokens"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("documents") / ORDERED_TOGETHER)))
        .select(*levels, "full", "left", "blocks")
    )
    # The last epoch's order: blocks by one hash, documents inside a block by another.
    order = F.xxhash64("draw", "full")
    drawn = sized.where("n_tokens > 0").join(planned, levels).withColumn("place", order)
    drawn = drawn.withColumn("block", F.pmod("place", "blocks"))
    blocks = drawn.groupBy(*levels, "block").agg(F.sum("n_tokens").alias("size"), F.first("left").alias("left"))
    until = F.sum("size").over(Window.partitionBy(*levels).orderBy("block"))
    blocks = blocks.withColumn("start", until - F.col("size")).select(*levels, "block", "size", "start")
    drawn = drawn.join(blocks, [*levels, "block"])
    cut = F.expr("start < left AND start + size > left")
    within = Window.partitionBy(*levels, "block").orderBy("place", "doc_id", "n_tokens")
    reached = F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    output = ["doc_id", *levels, "n_tokens"]
    inside = drawn.where(cut).withColumn("extra", (F.col("start") + reached < F.col("left")).cast("int"))
    outside = drawn.where(~cut).withColumn("extra", (F.col("start") < F.col("left")).cast("int"))
    used = inside.union(outside).select(*output, (F.col("full") + F.col("extra")).cast("int").alias("epochs"))
    return used.union(sized.where("n_tokens = 0").select(*output, F.lit(1).alias("epochs")))
