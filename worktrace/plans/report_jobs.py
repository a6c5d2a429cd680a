"""Report jobs over the daily summary of the activity log table.

Each job derives the summary from ``activity_samples`` and reports on it; the
defaults (cut-offs, thresholds, working days) follow the office's rules and
can be changed through the operator functions in ``worktrace.operators.reports``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from worktrace.operators import activity, reports
from worktrace.plans.activity_jobs import samples_table, summary_table, with_summary
from worktrace.session import scratch_path
from worktrace.sources.sinks import read_csv_back, write_ordered_csv


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of idle, working and start time over all summary rows."""
    return reports.global_mean(summary_table(spark, tables_dir))


def avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, floored mean working and idle seconds."""
    return reports.avg_duration(summary_table(spark, tables_dir))


def avg_duration_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the older scripts' 12-hour means of anchored timestamps."""
    return reports.avg_duration_legacy(summary_table(spark, tables_dir))


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with more than an hour of idle time."""
    return reports.threshold_filter(summary_table(spark, tables_dir), "idle_seconds", "above", 3600)


def late_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that started after 10:00:00."""
    return reports.late_filter(summary_table(spark, tables_dir), "10:00:00")


def late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late days (after 10:00:00) per user."""
    return reports.late_counts(summary_table(spark, tables_dir))


def late_counts_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late days per user on the older 12-hour text comparison."""
    return reports.late_counts(summary_table(spark, tables_dir), legacy=True)


def late_users_on_day(spark: SparkSession, tables_dir: str, day: _dt.date | str = "2024-04-26") -> DataFrame:
    """Users who started after 09:30:00 on one day.

    Only that day's samples are summarized: the day is given to the scan as a
    plain range on ``date_time``, which the Parquet reader uses to skip data.
    """
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    lo = _dt.datetime.combine(d, _dt.time())
    raw = samples_table(spark, tables_dir).where(
        (F.col("date_time") >= F.lit(lo)) & (F.col("date_time") < F.lit(lo + _dt.timedelta(days=1)))
    )
    return reports.late_users_on_day(activity.daily_summary(raw), d)


def later_than_avg_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late days starting after the mean start of late days."""
    return reports.later_than_avg_late(summary_table(spark, tables_dir))


def later_than_avg_late_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same on the older 12-hour clock."""
    return reports.later_than_avg_late(summary_table(spark, tables_dir), legacy=True)


def days_above_avg_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with working time above the mean of all days."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "working", "above")


def days_below_avg_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with working time below the mean of all days."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "working", "below")


def days_above_avg_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with idle time above the mean of all days."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "idle", "above")


def days_above_daily_mean_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the users idle longer than that date's mean."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "idle", "above", per_date=True)


def days_below_daily_mean_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the users working less than that date's mean."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "working", "below", per_date=True)


def users_above_avg_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose mean working time is above the mean of users' means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "working", "above")


def users_below_avg_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose mean working time is below the mean of users' means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "working", "below")


def users_above_avg_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose mean idle time is above the mean of users' means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "idle", "above")


def users_below_avg_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose mean idle time is below the mean of users' means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "idle", "below")


def users_above_avg_working_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users_above_avg_working on the older 12-hour anchored means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "working", "above", legacy=True)


def users_below_avg_working_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users_below_avg_working on the older 12-hour anchored means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "working", "below", legacy=True)


def users_above_avg_idle_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users_above_avg_idle on the older 12-hour anchored means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "idle", "above", legacy=True)


def users_below_avg_idle_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users_below_avg_idle on the older 12-hour anchored means."""
    return reports.users_vs_avg(summary_table(spark, tables_dir), "idle", "below", legacy=True)


def attendance(spark: SparkSession, tables_dir: str, working_days: int = 4) -> DataFrame:
    """Days present and days of leave per user."""
    return reports.attendance(summary_table(spark, tables_dir), working_days)


def _written_report(spark: SparkSession, report: DataFrame, label: str, output_dir: str | None) -> DataFrame:
    out = output_dir or scratch_path(spark, label)
    write_ordered_csv(report, out)
    return read_csv_back(spark, out, "user_name STRING, avg_hours STRING")


def avg_working_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean working time per user as text, lowest first, written as one ordered CSV and read back."""
    return _written_report(spark, reports.avg_report(summary_table(spark, tables_dir), "working"), "avg-working", output_dir)


def avg_idle_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean idle time per user as text, lowest first, written as one ordered CSV and read back."""
    return _written_report(spark, reports.avg_report(summary_table(spark, tables_dir), "idle"), "avg-idle", output_dir)


# Reference SQL (DuckDB dialect) for the reports, built on the summary CTEs.

_SOD = "(hour({c}) * 3600 + minute({c}) * 60 + second({c}))"
_START = _SOD.format(c="start_time")
_H12 = "((({s}) // 3600 + 11) % 12 + 1)"
_CLOCK12_TEXT = "printf('%02d:%02d:%02d', " + _H12 + ", (({s}) // 60) % 60, ({s}) % 60)"
_CLOCK12_SECONDS = "(" + _H12 + " * 3600 + ({s}) % 3600)"

GLOBAL_MEAN_SQL = with_summary(f"""
SELECT avg(idle_seconds) AS mean_idle_seconds, avg(working_seconds) AS mean_working_seconds,
       avg({_START}) AS mean_start_seconds
FROM daily_summary""")

_PER_USER = """per_user AS (
  SELECT user_name, count(*) AS days,
         CAST(floor(sum(working_seconds) / count(*)) AS BIGINT) AS avg_working_seconds,
         CAST(floor(sum(idle_seconds) / count(*)) AS BIGINT) AS avg_idle_seconds
  FROM daily_summary GROUP BY user_name
)"""

AVG_DURATION_SQL = with_summary(f", {_PER_USER}\nSELECT * FROM per_user")

_LEGACY = """legacy AS (
  SELECT user_name,
         CAST(trunc(sum(epoch(CAST(work_date AS TIMESTAMP) + to_seconds(working_seconds))) / count(*)) AS BIGINT) % 86400 AS working_tod,
         CAST(trunc(sum(epoch(CAST(work_date AS TIMESTAMP) + to_seconds(idle_seconds))) / count(*)) AS BIGINT) % 86400 AS idle_tod
  FROM daily_summary GROUP BY user_name
)"""

AVG_DURATION_LEGACY_SQL = with_summary(f""", {_LEGACY}
SELECT user_name, {_CLOCK12_TEXT.format(s='working_tod')} AS avg_working, {_CLOCK12_TEXT.format(s='idle_tod')} AS avg_idle
FROM legacy""")

THRESHOLD_FILTER_SQL = with_summary("SELECT * FROM daily_summary WHERE idle_seconds > 3600")
LATE_FILTER_SQL = with_summary(f"SELECT * FROM daily_summary WHERE {_START} > 36000")
LATE_COUNTS_SQL = with_summary(
    f"SELECT user_name, count(*) AS count FROM daily_summary WHERE {_START} > 36000 GROUP BY user_name"
)
LATE_COUNTS_LEGACY_SQL = with_summary(
    f"SELECT user_name, count(*) AS count FROM daily_summary "
    f"WHERE {_CLOCK12_TEXT.format(s=_START)} > '10:00:00' GROUP BY user_name"
)
LATE_USERS_ON_DAY_SQL = with_summary(
    f"SELECT user_name FROM daily_summary WHERE work_date = DATE '2024-04-26' AND {_START} > 34200"
)
LATER_THAN_AVG_LATE_SQL = with_summary(f""", late AS (
  SELECT user_name, {_START} AS s FROM daily_summary WHERE {_START} > 36000
)
SELECT user_name FROM late WHERE s * (SELECT count(*) FROM late) > (SELECT sum(s) FROM late)""")
LATER_THAN_AVG_LATE_LEGACY_SQL = with_summary(f""", late AS (
  SELECT user_name, {_CLOCK12_SECONDS.format(s=_START)} AS s FROM daily_summary
  WHERE {_CLOCK12_TEXT.format(s=_START)} > '10:00:00'
)
SELECT user_name FROM late WHERE s * (SELECT count(*) FROM late) > (SELECT sum(s) FROM late)""")


def _days_vs_mean_sql(col: str, op: str) -> str:
    return with_summary(
        f"SELECT * FROM daily_summary WHERE {col} * (SELECT count(*) FROM daily_summary) "
        f"{op} (SELECT sum({col}) FROM daily_summary)"
    )


def _per_date_sql(col: str, op: str) -> str:
    return with_summary(f""", per_date AS (
  SELECT work_date, count(*) AS n, sum({col}) AS total FROM daily_summary GROUP BY work_date
)
SELECT d.user_name, d.work_date, d.start_time, d.end_time, d.idle_seconds, d.working_seconds
FROM daily_summary d JOIN per_date p USING (work_date) WHERE d.{col} * p.n {op} p.total""")


DAYS_ABOVE_AVG_WORKING_SQL = _days_vs_mean_sql("working_seconds", ">")
DAYS_BELOW_AVG_WORKING_SQL = _days_vs_mean_sql("working_seconds", "<")
DAYS_ABOVE_AVG_IDLE_SQL = _days_vs_mean_sql("idle_seconds", ">")
DAYS_ABOVE_DAILY_MEAN_IDLE_SQL = _per_date_sql("idle_seconds", ">")
DAYS_BELOW_DAILY_MEAN_WORKING_SQL = _per_date_sql("working_seconds", "<")


def _users_vs_avg_sql(metric: str, op: str, legacy: bool = False) -> str:
    if legacy:
        m = _CLOCK12_SECONDS.format(s=f"{metric}_tod")
        source = f", {_LEGACY}, m AS (SELECT user_name, {m} AS m FROM legacy)"
    else:
        source = f", {_PER_USER}, m AS (SELECT user_name, avg_{metric}_seconds AS m FROM per_user)"
    return with_summary(
        f"{source}\nSELECT user_name FROM m WHERE m * (SELECT count(*) FROM m) {op} (SELECT sum(m) FROM m)"
    )


USERS_ABOVE_AVG_WORKING_SQL = _users_vs_avg_sql("working", ">")
USERS_BELOW_AVG_WORKING_SQL = _users_vs_avg_sql("working", "<")
USERS_ABOVE_AVG_IDLE_SQL = _users_vs_avg_sql("idle", ">")
USERS_BELOW_AVG_IDLE_SQL = _users_vs_avg_sql("idle", "<")
USERS_ABOVE_AVG_WORKING_LEGACY_SQL = _users_vs_avg_sql("working", ">", legacy=True)
USERS_BELOW_AVG_WORKING_LEGACY_SQL = _users_vs_avg_sql("working", "<", legacy=True)
USERS_ABOVE_AVG_IDLE_LEGACY_SQL = _users_vs_avg_sql("idle", ">", legacy=True)
USERS_BELOW_AVG_IDLE_LEGACY_SQL = _users_vs_avg_sql("idle", "<", legacy=True)

ATTENDANCE_SQL = with_summary(
    "SELECT user_name, count(*) AS present, 4 - count(*) AS leave FROM daily_summary GROUP BY user_name"
)


def _avg_report_sql(metric: str) -> str:
    a = f"avg_{metric}_seconds"
    return with_summary(f""", {_PER_USER}
SELECT user_name,
       printf('%s%02d:%02d:%02d', CASE WHEN {a} < 0 THEN '-' ELSE '' END,
              abs({a}) // 3600, (abs({a}) // 60) % 60, abs({a}) % 60) AS avg_hours
FROM per_user ORDER BY {a}, user_name""")


AVG_WORKING_REPORT_SQL = _avg_report_sql("working")
AVG_IDLE_REPORT_SQL = _avg_report_sql("idle")
