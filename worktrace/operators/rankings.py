"""Load stored summaries into a queryable store and rank users by mean minutes.

Loading adds whole ``working_minutes`` and ``idle_minutes`` to every stored
summary row. A value loads only when it reads ``<date> <H>:<M>:<rest>``: text
without spaces, one space, then hours and minutes as decimal integers, each
followed by a colon. Seconds are dropped before anything is averaged, so a
stored ``2023-10-02 01:30:59`` is 90 minutes. A negative working time stored
as the previous day's ``23:55:00`` therefore loads as 1435 minutes. Rows that
do not read this way are not loaded.

Rankings aggregate per user with partial (map-side) aggregation and take the
top k with a distributed ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOUR_MINUTE = r"(?s)^[^ ]+ ([0-9]+):([0-9]+):.*$"

STORE_COLUMNS = [
    "file_name",
    "row_no",
    "user_name",
    "idle_time",
    "working_hours",
    "start_time",
    "end_time",
    "working_minutes",
    "idle_minutes",
]


def _minutes(text: str):
    t = F.col(text)
    ok = F.coalesce(t.rlike(_HOUR_MINUTE), F.lit(False))
    h = F.regexp_extract(t, _HOUR_MINUTE, 1).try_cast("int")
    m = F.regexp_extract(t, _HOUR_MINUTE, 2).try_cast("int")
    return F.when(ok, F.try_add(F.try_multiply(h, F.lit(60)), m))


def enrich_minutes(exports: DataFrame) -> DataFrame:
    """Summary rows with ``working_minutes`` and ``idle_minutes``; rows that fail either are dropped.

    ``work_date`` is dropped; every other column is kept as text, exactly as given.
    """
    out = exports.select(
        "file_name",
        "row_no",
        "user_name",
        "idle_time",
        "working_hours",
        "start_time",
        "end_time",
        _minutes("working_hours").alias("working_minutes"),
        _minutes("idle_time").alias("idle_minutes"),
    )
    return out.where(F.col("working_minutes").isNotNull() & F.col("idle_minutes").isNotNull())


def unfit_minutes(exports: DataFrame) -> DataFrame:
    """``file_name, row_no`` of rows whose times read well but whose minutes do not fit in 32 bits."""
    readable = F.col("working_hours").rlike(_HOUR_MINUTE) & F.col("idle_time").rlike(_HOUR_MINUTE)
    fits = _minutes("working_hours").isNotNull() & _minutes("idle_time").isNotNull()
    return exports.where(readable & ~fits).select("file_name", "row_no")


def user_buckets(store: DataFrame) -> DataFrame:
    """Per user: loaded rows and plain means of working and idle minutes."""
    return (
        store.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.avg("working_minutes").alias("avg_working_minutes"),
            F.avg("idle_minutes").alias("avg_idle_minutes"),
        )
    )


def top_users(store: DataFrame, metric: str = "working", k: int = 30, highest: bool = True) -> DataFrame:
    """The k users with the highest (or lowest) mean minutes, in rank order; ties go to the smaller name."""
    if metric not in ("working", "idle"):
        raise ValueError("metric must be working or idle")
    if k < 0:
        raise ValueError("k must not be negative")
    minutes = f"{metric}_minutes"
    users = store.where("user_name IS NOT NULL").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum(minutes).alias("total"), F.count(minutes).alias("n"), F.avg(minutes).alias("avg_minutes")
    )
    # Whole minutes, then the rest to 25 digits: means that differ never tie, as they could as doubles.
    exact = F.expr("total DIV n"), F.expr("CAST(total % n AS DECIMAL(24,12)) / CAST(n AS DECIMAL(12,0))")
    order = [c.desc() if highest else c.asc() for c in exact]
    return users.orderBy(*order, "user_name").limit(k).select("user_name", "doc_count", "avg_minutes")
