"""Quality rules: plain limits first, then outliers among documents of the same language and source.

Each document becomes a vector of transformed text statistics. For every language and source the
minimum-covariance-determinant method estimates the centre and spread of the bulk of the vectors,
so junk does not move them, and documents at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.llm.frames import lookup, map_texts, settle
from worktrace.llm.hashing import mix, run_hashes, word_hashes

_SPACES, _SYMBOLS, _MARKS = b" \t\n\r\x0b\f", b"#*$%&|<>", b"!?\"'(),-./:;=@[]^_`{}~+\\"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WINDOW = 8

#: The vector: mean word length, and the shares of symbols, capitals, other marks and repeated words.
FEATURES = [
    "ln(word_chars / n_words)",
    "sqrt(n_symbols / n_words)",
    "sqrt(n_capitals / word_chars)",
    "sqrt(n_marks / word_chars)",
    "sqrt(n_repeat_words / n_words)",
]
#: Smallest standard deviation assumed for each, so that a constant statistic has a distance too.
FLOORS = [0.06, 0.15, 0.06, 0.06, 0.15]
#: Share of a group's vectors that the estimate covers, and the factor that makes it fit normal data.
COVERED, CONSISTENT = 0.75, 1.41
#: Groups with fewer documents are judged together.
LEAST_GROUP = 50

STATISTICS = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,"
    " n_capitals BIGINT, n_marks BIGINT"
)


def text_statistics(texts: list[str]) -> dict:
    """Word, character, line and repetition counts of each text."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    hashes, owner = word_hashes(coded)
    runs = run_hashes(hashes, _WINDOW)
    whole = owner[: len(runs)] == owner[_WINDOW - 1 :] if len(runs) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    _, kind, seen = np.unique(
        runs[at] ^ mix(owner[at].astype(np.uint64)), return_inverse=True, return_counts=True
    )
    repeated = at[seen[kind] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + _WINDOW, -1)
    covered = np.cumsum(edges)[:-1] > 0
    without = lambda b, chars: len(b) - len(b.translate(None, chars))
    duplicates = []
    for b in coded:
        lines = [x for x in b.split(b"\n") if x and not x.isspace()]
        duplicates.append(len(lines) - len(set(lines)))
    return {
        "n_words": np.bincount(owner, minlength=len(texts)),
        "word_chars": [len(t) - without(b, _SPACES) for t, b in zip(texts, coded, strict=True)],
        "n_symbols": [without(b, _SYMBOLS) for b in coded],
        "n_dup_lines": duplicates,
        "n_repeat_words": np.bincount(owner[covered], minlength=len(texts)),
        "n_capitals": [without(b, _CAPITALS) for b in coded],
        "n_marks": [without(b, _MARKS) for b in coded],
    }


def _shape(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's covariance into the matrix that gives distances."""
    k = len(FEATURES)
    for frame in groups:
        spread = np.zeros((len(frame), k, k))
        for i in range(k):
            for j in range(k):
                spread[:, i, j] = frame[f"s{min(i, j)}{max(i, j)}"]
        inverse = np.linalg.inv(spread * CONSISTENT + np.diag(np.square(FLOORS)))
        out = frame[["stratum", *(f"c{i}" for i in range(k))]].copy()
        for i in range(k):
            for j in range(i, k):
                out[f"w{i}{j}"] = inverse[:, i, j] * (1 if i == j else 2)
        yield out


def _distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance; short texts, whose shares vary more, weigh less."""
    k = len(FEATURES)
    terms = [f"w{i}{j} * (x{i} - c{i}) * (x{j} - c{j})" for i in range(k) for j in range(i, k)]
    joined = rows.join(centres, "stratum")
    return joined.withColumn("distance", F.expr(f"({' + '.join(terms)}) * n_words / (n_words + 100)")).select(
        *rows.columns, "distance"
    )


def _robust_centres(rows: DataFrame, steps: int) -> DataFrame:
    """Centre and distance matrix per stratum by concentration steps from the medians.

    Each step keeps the nearest part of every stratum and takes mean and covariance of that, which
    never raises the covariance's determinant. All documents take part in every step.
    """
    k = len(FEATURES)
    weights = ", ".join(f"w{i}{j} DOUBLE" for i in range(k) for j in range(i, k))
    schema = f"stratum STRING, {', '.join(f'c{i} DOUBLE' for i in range(k))}, {weights}"
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    medians = [F.percentile_approx(f"x{i}", 0.5).alias(f"c{i}") for i in range(k)]
    start = [F.lit(float(i == j) * FLOORS[i] ** 2).alias(f"s{i}{j}") for i, j in pairs]
    centres = lookup(rows.groupBy("stratum").agg(*medians).select("*", *start).mapInPandas(_shape, schema))
    for _ in range(steps):
        near = _distance(rows, centres)
        limit = lookup(near.groupBy("stratum").agg(F.percentile_approx("distance", COVERED).alias("limit")))
        near = near.join(limit, "stratum").where("distance <= limit")
        means = [F.avg(f"x{i}").alias(f"c{i}") for i in range(k)]
        spread = [F.covar_pop(f"x{i}", f"x{j}").alias(f"s{i}{j}") for i, j in pairs]
        centres = lookup(near.groupBy("stratum").agg(*means, *spread).mapInPandas(_shape, schema))
    return centres


def quality_rules(docs: DataFrame, most_distance: float = 15.0, steps: int = 3) -> DataFrame:
    """Judge every document by limits and by its distance from its language and source.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. Returns ``doc_id``, the counts of
    :func:`text_statistics`, ``base_failed`` (fewer than 20 words, or over 30 % of the words in
    repeated 8-word runs), ``distance`` (null where ``base_failed``) and ``kept``. One row per row
    of ``docs``; a null text counts as empty, a null language or source is a group of its own.
    """
    group = F.to_json(F.struct("lang", "source"))
    measured = settle(
        map_texts(docs.select("doc_id", group.alias("stratum"), "text"), ["doc_id", "stratum"], STATISTICS, text_statistics)
        .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    sizes = measured.where("NOT base_failed").groupBy("stratum").agg(F.count("*").alias("n"))
    small = lookup(sizes.where(f"n < {LEAST_GROUP}").select("stratum", F.lit("small groups").alias("shared")))
    vectors = [F.expr(x).alias(f"x{i}") for i, x in enumerate(FEATURES)]
    rows = measured.where("NOT base_failed").join(small, "stratum", "left")
    rows = rows.select("row", F.coalesce("shared", "stratum").alias("stratum"), "n_words", *vectors)
    rows = settle(rows)
    judged = _distance(rows, _robust_centres(rows, steps)).select("row", "distance")
    return (
        measured.join(judged, "row", "left")
        .withColumn("kept", F.expr(f"NOT base_failed AND coalesce(distance <= {most_distance}, true)"))
        .drop("row", "stratum")
    )
