"""Exact top-k search over vectors by histogram selection.

Every query is scored against every vector several times. Each pass counts scores in finer steps
around the k-th largest one, until its value is known; the last pass returns the rows that reach it,
and ties go to the smaller id.

Queries and vectors are dealt into panels that fit in a task's memory, and a task scores one panel
of queries against one of vectors. So each vector is sent once per panel of queries, not once per
query, and the number of partitions is the session's own, however many panels there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import settle

#: Most bytes of vectors in a panel, and the least below which panels are not split to busy more cores.
PANEL_BYTES, LEAST_PANEL_BYTES = 16 << 20, 1 << 20
#: Scores that a task holds at a time, and score steps per pass.
SCORES_AT_ONCE, STEPS = 4_000_000, 1024


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``v``, each component x as floor(256 x); rows with null or non-finite components are left out."""
    good = F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    whole = F.expr(f"transform({vector}, x -> CAST(floor(256 * CAST(x AS DOUBLE)) AS DOUBLE))")
    return table.where("vec_id IS NOT NULL").where(good).select("vec_id", whole.alias("v"))


def _extent(rows: DataFrame) -> tuple[int, float]:
    """Bytes of all vectors once filled up to the longest, and the largest squared length."""
    squares = F.expr("aggregate(v, 0D, (a, x) -> a + x * x)")
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max(squares)).first()
    return n * (width or 0) * 8, longest or 0.0


def _dealt(rows: DataFrame, own: str, panels: int, other: str, other_panels: int) -> DataFrame:
    """``rows`` dealt evenly into panels, each sent to every panel of the other side."""
    number = F.pmod(F.monotonically_increasing_id(), F.lit(panels)).alias(own)
    return rows.select("*", number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_panels - 1)).cast("array<long>")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _candidates(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """For some queries at a time, the scores that may be among a query's ``k`` largest, ties included.

    A score below a query's known lower bound, or with ``k`` larger ones in its panel, cannot be.
    """
    if queries.empty or vectors.empty:
        return
    width = max(queries["v"].map(len).max(), vectors["v"].map(len).max())
    ids, columns = vectors["vec_id"].to_numpy(), _matrix(vectors["v"], width).T
    at_once = max(1, SCORES_AT_ONCE // len(ids))
    for first in range(0, len(queries), at_once):
        part = queries.iloc[first : first + at_once]
        asked, start = part["vec_id"].to_numpy(), part["low"].to_numpy()
        scores = _matrix(part["v"], width) @ columns
        scores[asked[:, None] == ids] = -np.inf
        low = start
        if len(ids) > k:
            low = np.maximum(low, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= low[:, None]) & (scores > -np.inf))
        yield pd.DataFrame({"query_id": asked[row], "vec_id": ids[column], "score": scores[row, column], "low": start[row]})


def _counts(k: int, step: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores of a panel counted per query and step above the query's lower bound."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"vec_id": [], "step": [], "n": []}, dtype=np.int64)]
        for found in _candidates(queries, vectors, k):
            found["step"] = np.minimum((found["score"] - found["low"]) // step, STEPS).astype(np.int64)
            parts.append(found.groupby(["query_id", "step"]).size().reset_index(name="n").rename(columns={"query_id": "vec_id"}))
        return pd.concat(parts)

    return run


def _best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best rows of a panel for each query."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for found in _candidates(queries, vectors, k):
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            best = found[found.groupby("query_id").cumcount() < k]
            parts.append(best[["query_id", "vec_id", "score"]].astype(np.int64))
        return pd.concat(parts)

    return run


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with the vectors other than itself.

    Both frames have ``vec_id`` and ``v``, as :func:`usable_vectors` returns them. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Shorter vectors count as filled up with zeros.
    A query id given more than once is searched once, with its least vector; repeated rows among
    the searched vectors are results of their own. Scores are exact below 2^53.
    """
    vectors = settle(vectors)
    queries = settle(queries.groupBy("vec_id").agg(F.min("v").alias("v")))
    (searched, longest), (asked, longest_query) = _extent(vectors), _extent(queries)
    reach = float(np.ceil(np.sqrt(longest) * np.sqrt(longest_query))) + 1
    q_panels = max(1, -(-asked // PANEL_BYTES))
    wanted = -(-3 * queries.sparkSession.sparkContext.defaultParallelism // q_panels)
    c_panels = max(1, -(-searched // PANEL_BYTES), min(wanted, -(-searched // LEAST_PANEL_BYTES)))
    right = _dealt(vectors, "c", c_panels, "q", q_panels).groupBy("q", "c")

    def panels(bounded: DataFrame, work: Callable, schema: str) -> DataFrame:
        return _dealt(bounded, "q", q_panels, "c", c_panels).groupBy("q", "c").cogroup(right).applyInPandas(work, schema)

    width = 1
    while width * STEPS <= 2 * reach:
        width *= STEPS
    bounds = queries.withColumn("low", F.lit(-reach))
    while True:
        counts = panels(bounds, _counts(k, width), "vec_id BIGINT, step BIGINT, n BIGINT")
        counts = counts.groupBy("vec_id", "step").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("vec_id").orderBy(F.desc("step")))
        kth = counts.withColumn("upto", above).groupBy("vec_id").agg(
            F.coalesce(F.max(F.when(F.col("upto") >= k, F.col("step"))), F.min("step")).alias("step")
        )
        bounds = settle(bounds.join(kth, "vec_id").withColumn("low", F.col("low") + F.col("step") * width).drop("step"))
        if width == 1:
            break
        width //= STEPS

    found = panels(bounds, _best(k), "query_id BIGINT, vec_id BIGINT, score BIGINT")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
