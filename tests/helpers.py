"""Small builders and plain-Python models used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_DDL = "sample_id BIGINT, date_time TIMESTAMP_NTZ, user_name STRING, keyboard DOUBLE, mouse DOUBLE"


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Made-up activity samples for the tests as a raw-log frame."""
    return spark.createDataFrame(rows, RAW_DDL)


def pattern_rows(
    pattern: str,
    user: str = "u1@example.test",
    day: dt.date = dt.date(2024, 3, 4),
    start: dt.time = dt.time(9, 0, 0),
    step: int = 300,
    first_id: int = 1,
) -> list[tuple]:
    """One sample every ``step`` seconds from ``start``: ``A`` active, ``I`` idle, ``N`` NULL keyboard."""
    base = dt.datetime.combine(day, start)
    rows = []
    for i, c in enumerate(pattern):
        t = base + dt.timedelta(seconds=step * i)
        kb, ms = {"A": (3.0, 1.0), "I": (0.0, 0.0), "N": (None, 0.0)}[c]
        rows.append((first_id + i, t, user, kb, ms))
    return rows


def model_idle(flags: list[bool], min_run: int = 5, sample_seconds: int = 300, lagged: bool = False) -> int:
    """Sequential idle rule over one user-day's ordered idle flags."""
    total, k = 0, 0
    for i, idle in enumerate(flags):
        k = k + 1 if idle else 0
        credit = min_run * sample_seconds if k == min_run else sample_seconds if k > min_run else 0
        if lagged and i == len(flags) - 1:
            credit = 0
        total += credit
    return total


def model_streaks(flags: list[bool]) -> list[int]:
    out, k = [], 0
    for idle in flags:
        k = k + 1 if idle else 0
        out.append(k)
    return out


def model_runs(flags: list[bool], min_run: int = 5) -> list[tuple[int, int]]:
    """(first index, length) of every maximal idle run of at least ``min_run``."""
    runs, start = [], None
    for i, idle in enumerate(flags + [False]):
        if idle and start is None:
            start = i
        elif not idle and start is not None:
            if i - start >= min_run:
                runs.append((start, i - start))
            start = None
    return runs
