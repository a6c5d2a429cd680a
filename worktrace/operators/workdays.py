"""Reports that compare a user's days with each other: unusual days, weeks, absences, workstations and stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.functions.timecols import hms_to_seconds
from worktrace.operators.activity import SUMMARY_COLUMNS, daily_summary, office_hours


def with_median(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the exact median of ``value`` over all rows with the same ``group``.

    The median of an even number of values is the mean of the middle two. Rows
    are sorted and numbered, not gathered into one value, so a large group
    spills to disk instead of filling memory.
    """
    numbered = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS _place", f"count(1) OVER (PARTITION BY {group}) AS _size"
    )
    middle = f"avg(CASE WHEN _place IN ((_size + 1) DIV 2, _size DIV 2 + 1) THEN {value} END) OVER (PARTITION BY {group}) AS {name}"
    return numbered.selectExpr("*", middle).drop("_place", "_size")


def unusual_days(summary: DataFrame, factor: float = 5) -> DataFrame:
    """Days whose working time lies more than ``factor`` spreads from what the user usually works.

    ``usual_seconds`` is the median of the user's working times and
    ``spread_seconds`` the median distance from it. With a spread of 0 every
    day that differs is unusual.
    """
    days = with_median(summary.select("user_name", "work_date", "working_seconds"), "user_name", "working_seconds", "usual_seconds")
    days = days.withColumn("_distance", F.abs(F.col("working_seconds") - F.col("usual_seconds")))
    days = with_median(days, "user_name", "_distance", "spread_seconds")
    return days.where(F.col("_distance") > F.col("spread_seconds") * F.lit(float(factor))).drop("_distance")


def weekly_report(summary: DataFrame, cutoff: str = "10:00:00") -> DataFrame:
    """Each user's weeks from Monday to Sunday, with the change in working time from the calendar week before.

    Returns ``user_name, week_start, days, late_days, working_seconds,
    idle_seconds, working_change``; the last is NULL without a row in the week
    before. A day is late when it starts after ``cutoff``.
    """
    late = f"hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) > {hms_to_seconds(cutoff)}"
    weeks = summary.withColumn("week_start", F.expr("date_sub(work_date, weekday(work_date))")).groupBy("user_name", "week_start").agg(
        F.count("*").alias("days"),
        F.count_if(F.expr(late)).alias("late_days"),
        F.sum("working_seconds").alias("working_seconds"),
        F.sum("idle_seconds").alias("idle_seconds"),
    )
    # The window looks back by seven calendar days, so a missing week is never skipped.
    before = (
        "sum(working_seconds) OVER (PARTITION BY user_name ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    )
    return weeks.selectExpr("*", f"working_seconds - {before} AS working_change")


def absence_periods(raw: DataFrame) -> DataFrame:
    """Each user's absences: the longest runs of days without an in-office sample that hold a weekday.

    Returns ``user_name, first_day, last_day, days``: the first and last weekday
    of the absence and the number of its weekdays. The time covered runs from
    the first to the last day of the whole log, also before a user's first day
    and after the last.
    """
    present = office_hours(raw).selectExpr("user_name", "to_date(ts) AS day").distinct()
    whole = office_hours(raw).selectExpr("to_date(ts) AS day")
    in_order = "OVER (PARTITION BY user_name ORDER BY day)"
    days = present.selectExpr("user_name", "day", f"lag(day) {in_order} AS before", f"lead(day) {in_order} AS after")
    days = days.withColumns({"first": whole.agg(F.min("day")).scalar(), "last": whole.agg(F.max("day")).scalar()})
    away = days.selectExpr(
        "user_name",
        """explode(array(
             named_struct('from', coalesce(date_add(before, 1), first), 'to', date_sub(day, 1)),
             CASE WHEN after IS NULL THEN named_struct('from', date_add(day, 1), 'to', last) END)) AS away""",
    ).where("away IS NOT NULL").select("user_name", "away.*")
    # From Saturday or Sunday on to Monday, or back to Friday.
    away = away.selectExpr(
        "user_name",
        "date_add(`from`, CASE weekday(`from`) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END) AS first_day",
        "date_sub(`to`, CASE weekday(`to`) WHEN 5 THEN 1 WHEN 6 THEN 2 ELSE 0 END) AS last_day",
    ).where("first_day <= last_day")
    weekends = "(datediff(last_day, first_day) + weekday(first_day)) DIV 7 * 2"
    return away.selectExpr("*", f"CAST(datediff(last_day, first_day) + 1 - {weekends} AS BIGINT) AS days")


def working_time_by_host(raw: DataFrame) -> DataFrame:
    """The daily summary of every user on every workstation, and how many share them.

    Returns the summary's columns with ``host`` (NULL is a host of its own),
    ``user_hosts``, the hosts the user was on that day, and ``host_users``, the
    users on that host that day. Idle runs are formed from one host's samples
    alone: the scan takes login and host together as the name.
    """
    named = raw.where("user_name IS NOT NULL").withColumn("user_name", F.struct("user_name", "host"))
    by_host = daily_summary(named).select("user_name.user_name", "user_name.host", *SUMMARY_COLUMNS[1:])
    return by_host.selectExpr(
        "*", "count(1) OVER (PARTITION BY work_date, user_name) AS user_hosts", "count(1) OVER (PARTITION BY work_date, host) AS host_users"
    )


def summary_history(current: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per user and day out of the current summary and decoded exports.

    ``stored`` has the summary's columns with ``file_name`` and ``row_no``. The
    current row wins, with both NULL; among stored rows the one of the greatest
    file name, then row number. Rows are taken whole.
    """
    columns = [*SUMMARY_COLUMNS, "file_name", "row_no"]
    current = current.select(*SUMMARY_COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("row_no"))
    rank = F.struct(F.col("file_name").isNull(), "file_name", "row_no")
    rows = current.union(stored.select(*columns)).groupBy("user_name", "work_date")
    return rows.agg(F.max_by(F.struct(*columns[2:]), rank).alias("row")).select("user_name", "work_date", "row.*")
