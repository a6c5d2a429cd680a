"""Reports over the daily summary: means, comparisons with a mean, lateness, attendance.

The input of every function here is a daily summary frame with
``user_name, work_date, start_time, end_time, idle_seconds, working_seconds``.

Comparisons with a mean are exact: "value above the mean of N rows whose sum
is S" is tested as ``value * N > S`` in integers, so a value equal to the mean
is on neither side. A global mean is a scalar subquery: Spark runs the
aggregate once, partially on every partition, and inlines the single result;
its input shuffle is shared with the main query, nothing is collected by the
caller and no side is broadcast blindly. A mean per date is an equi-join with
the per-date aggregate, which adaptive execution broadcasts only when its
measured size allows.

The ``legacy`` forms reproduce older scripts' arithmetic on purpose: means of
timestamps anchored at midnight (the anchor dates enter the mean) read on a
12-hour clock.

Expressions are written as SQL text so that each reaches Spark in one call.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktrace.functions.timecols import (
    anchored_sql,
    clock12_seconds_sql,
    epoch_sql,
    floor_div_sql,
    format_clock12_sql,
    hms_to_seconds,
    signed_duration_sql,
    sod_sql,
    trunc_div_sql,
)

METRICS = {"working": "working_seconds", "idle": "idle_seconds"}
_OPS = {"above": ">", "below": "<"}
_START = sod_sql("start_time")


def _op(direction: str) -> str:
    if direction not in _OPS:
        raise ValueError("direction must be 'above' or 'below'")
    return _OPS[direction]


def _compare(value: Column, count: Column, total: Column, direction: str) -> Column:
    if _op(direction) == ">":
        return value * count > total
    return value * count < total


def _scalars(one_row: DataFrame, *names: str) -> list[Column]:
    """Fields of a one-row aggregate as columns of a single scalar subquery."""
    packed = one_row.select(F.struct(*names).alias("_s")).scalar()
    return [packed.getField(n) for n in names]


# Filters --------------------------------------------------------------------


def threshold_filter(
    summary: DataFrame, column: str = "idle_seconds", direction: str = "above", value: int = 3600
) -> DataFrame:
    """Rows whose ``column`` is strictly above or below ``value``; rows equal to it go."""
    if column not in ("idle_seconds", "working_seconds"):
        raise ValueError("column must be idle_seconds or working_seconds")
    return summary.where(f"{column} {_op(direction)} {int(value)}")


def late_filter(summary: DataFrame, cutoff: str = "10:00:00") -> DataFrame:
    """Rows whose start time of day, on a 24-hour clock, is strictly after ``cutoff``."""
    return summary.where(f"{_START} > {hms_to_seconds(cutoff)}")


def _late_sql(cutoff: str, legacy: bool) -> str:
    seconds = hms_to_seconds(cutoff)  # also checks that the cut-off is HH:MM:SS
    if legacy:
        # The older script compares the start written as 12-hour hh:mm:ss text with the cut-off text.
        return f"{format_clock12_sql(_START)} > '{cutoff}'"
    return f"{_START} > {seconds}"


def late_counts(summary: DataFrame, cutoff: str = "10:00:00", legacy: bool = False) -> DataFrame:
    """Per user, the number of late days; users never late are absent."""
    return summary.where(_late_sql(cutoff, legacy)).groupBy("user_name").agg(F.expr("count(1) AS count"))


def late_users_on_day(summary: DataFrame, day: _dt.date | str, cutoff: str = "09:30:00") -> DataFrame:
    """Users whose row for ``day`` starts strictly after ``cutoff``."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return summary.where(
        f"work_date = DATE'{d.isoformat()}' AND {_START} > {hms_to_seconds(cutoff)}"
    ).select("user_name")


def later_than_avg_late(summary: DataFrame, cutoff: str = "10:00:00", legacy: bool = False) -> DataFrame:
    """Late days that start after the mean start of all late days; one row per such day."""
    s = clock12_seconds_sql(_START) if legacy else _START
    late = summary.where(_late_sql(cutoff, legacy)).selectExpr("user_name", f"CAST({s} AS BIGINT) AS s")
    n, total = _scalars(late.agg(F.expr("count(1) AS n"), F.expr("sum(s) AS total")), "n", "total")
    return late.where(_compare(F.col("s"), n, total, "above")).select("user_name")


def days_vs_mean(
    summary: DataFrame, metric: str = "working", direction: str = "above", per_date: bool = False
) -> DataFrame:
    """Whole rows whose metric is strictly above or below the mean of all rows (or of their date)."""
    col = METRICS[metric]
    if not per_date:
        totals = summary.agg(F.expr("count(1) AS n"), F.expr(f"sum({col}) AS total"))
        n, total = _scalars(totals, "n", "total")
        return summary.where(_compare(F.col(col), n, total, direction))
    per_day = summary.groupBy("work_date").agg(F.expr("count(1) AS _n"), F.expr(f"sum({col}) AS _total"))
    return (
        summary.join(per_day, "work_date", "inner")
        .where(f"{col} * _n {_op(direction)} _total")
        .select(*summary.columns)
    )


# Means per user --------------------------------------------------------------


def avg_duration(summary: DataFrame) -> DataFrame:
    """Per user: days, and floor of the mean working and idle seconds."""
    return (
        summary.groupBy("user_name")
        .agg(F.expr("count(1) AS days"), F.expr("sum(working_seconds) AS _w"), F.expr("sum(idle_seconds) AS _i"))
        .selectExpr(
            "user_name",
            "days",
            f"{floor_div_sql('_w', 'days')} AS avg_working_seconds",
            f"{floor_div_sql('_i', 'days')} AS avg_idle_seconds",
        )
    )


def user_metrics(summary: DataFrame, cutoff: str = "10:00:00") -> DataFrame:
    """Per user: days, floor of the mean working and idle seconds, and late days (0 for users never late), in one pass."""
    totals = summary.groupBy("user_name").agg(
        F.expr("count(1) AS days"),
        F.expr("sum(working_seconds) AS _w"),
        F.expr("sum(idle_seconds) AS _i"),
        F.expr(f"count_if({_late_sql(cutoff, False)}) AS late_days"),
    )
    means = f"{floor_div_sql('_w', 'days')} AS avg_working_seconds", f"{floor_div_sql('_i', 'days')} AS avg_idle_seconds"
    return totals.selectExpr("user_name", "days", *means, "late_days")


def _legacy_mean_seconds(summary: DataFrame) -> DataFrame:
    # Mean of epoch seconds of the anchored timestamps, truncated, then read as a time of day.
    w = epoch_sql(anchored_sql("work_date", "working_seconds"))
    i = epoch_sql(anchored_sql("work_date", "idle_seconds"))
    return (
        summary.groupBy("user_name")
        .agg(F.expr("count(1) AS _n"), F.expr(f"sum({w}) AS _w"), F.expr(f"sum({i}) AS _i"))
        .selectExpr(
            "user_name",
            f"pmod({trunc_div_sql('_w', '_n')}, 86400) AS working_tod",
            f"pmod({trunc_div_sql('_i', '_n')}, 86400) AS idle_tod",
        )
    )


def avg_duration_legacy(summary: DataFrame) -> DataFrame:
    """Per user mean working and idle time as ``hh:mm:ss`` on a 12-hour clock, anchor dates included."""
    return _legacy_mean_seconds(summary).selectExpr(
        "user_name",
        f"{format_clock12_sql('working_tod')} AS avg_working",
        f"{format_clock12_sql('idle_tod')} AS avg_idle",
    )


def users_vs_avg(
    summary: DataFrame, metric: str = "working", direction: str = "above", legacy: bool = False
) -> DataFrame:
    """Users whose mean is strictly above or below the unweighted mean of all users' means.

    Non-legacy means are floored whole seconds (``avg_duration``). The legacy
    mean is the 12-hour reading of the anchored-timestamp mean, in seconds
    (hours times 3600), so the comparison stays exact.
    """
    if metric not in METRICS:
        raise ValueError("metric must be working or idle")
    if legacy:
        m = _legacy_mean_seconds(summary).selectExpr(
            "user_name", f"CAST({clock12_seconds_sql(f'{metric}_tod')} AS BIGINT) AS m"
        )
    else:
        m = avg_duration(summary).selectExpr("user_name", f"avg_{metric}_seconds AS m")
    u, total = _scalars(m.agg(F.expr("count(1) AS u"), F.expr("sum(m) AS total")), "u", "total")
    return m.where(_compare(F.col("m"), u, total, direction)).select("user_name")


def attendance(summary: DataFrame, working_days: int = 4) -> DataFrame:
    """Per user: ``present`` = summary rows, ``leave`` = working_days - present (not clamped)."""
    return (
        summary.groupBy("user_name")
        .agg(F.expr("count(1) AS present"))
        .selectExpr("user_name", "present", f"CAST({int(working_days)} - present AS BIGINT) AS leave")
    )


def global_mean(summary: DataFrame) -> DataFrame:
    """One row: mean idle seconds, mean working seconds and mean start second of day."""
    return summary.agg(
        F.expr("avg(idle_seconds) AS mean_idle_seconds"),
        F.expr("avg(working_seconds) AS mean_working_seconds"),
        F.expr(f"avg({_START}) AS mean_start_seconds"),
    )


def avg_report(summary: DataFrame, metric: str = "working") -> DataFrame:
    """``user_name, avg_hours``: floored mean as ``[-]HH:MM:SS``, lowest first, ties by user name."""
    a = avg_duration(summary).selectExpr("user_name", f"avg_{metric}_seconds AS a")
    return a.orderBy("a", "user_name").selectExpr("user_name", f"{signed_duration_sql('a')} AS avg_hours")


# Raw-log reports ---------------------------------------------------------------


def distinct_users(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL logins, compared exactly."""
    return raw.where("user_name IS NOT NULL").select("user_name").distinct()


def count_by_user(raw: DataFrame) -> DataFrame:
    """Rows per non-NULL login over the whole log, repeated rows included."""
    return raw.where("user_name IS NOT NULL").groupBy("user_name").agg(F.expr("count(1) AS samples"))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.expr("count(1) AS row_count")).selectExpr(
        "row_count", f"CAST({len(df.columns)} AS INT) AS column_count"
    )


def file_date_coverage(raw: DataFrame) -> DataFrame:
    """Per arriving file and sample date: rows, and whether the date is before the file's own date.

    The file's date is the ``YYYY-MM-DD`` in its name (``usrlog_YYYY-MM-DD.csv``);
    these (file, date) pairs are what an incremental refresh recomputes.
    """
    file_day = "try_to_date(regexp_extract(source_file, '(\\\\d{4}-\\\\d{2}-\\\\d{2})', 1), 'yyyy-MM-dd')"
    return (
        raw.where("date_time IS NOT NULL")
        .groupBy("source_file", F.expr("to_date(date_time) AS sample_date"))
        .agg(F.expr("count(1) AS samples"))
        .selectExpr("source_file", "sample_date", "samples", f"coalesce(sample_date < {file_day}, false) AS late")
    )
