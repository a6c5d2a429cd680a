"""Jobs over the activity log table: the daily summary in its layouts and the sample-level views.

Every job takes the session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected. ``activity_samples`` columns are
``sample_id, source_file, host, date_time, user_name, keyboard, mouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.operators import activity, layouts, reports
from worktrace.session import read_table, scratch_path
from worktrace.sources.files import read_log_directory
from worktrace.sources.sinks import read_csv_back, read_layout_file, write_csv_new, write_layout

SUMMARY_DDL = (
    "user_name STRING, work_date DATE, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "idle_seconds BIGINT, working_seconds BIGINT"
)


def samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity log with only the columns the summary reads (pruned at the scan)."""
    return read_table(spark, tables_dir, "activity_samples").select(
        "sample_id", "date_time", "user_name", "keyboard", "mouse"
    )


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary over the whole activity log."""
    return activity.daily_summary(samples_table(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and day: first and last sample, idle and working seconds."""
    return summary_table(spark, tables_dir)


def _as_file(spark: SparkSession, summary: DataFrame, layout: str, output_dir: str | None) -> DataFrame:
    """Write ``summary`` in a layout as CSV with a header into a new folder, and return what the files hold."""
    out = output_dir or scratch_path(spark, "summary-file")
    write_layout(summary, layout, out)
    rows = read_layout_file(spark, layout, out)
    return rows.withColumn("date", F.to_date("date")) if "date" in rows.columns else rows


def daily_summary_lagged(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The summary with lagged idle credit, written in the dated text layout."""
    return _as_file(spark, activity.daily_summary(samples_table(spark, tables_dir), lagged=True), "dated", output_dir)


def daily_summary_pandas_layout(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The summary written as date-time text, durations anchored at midnight."""
    return _as_file(spark, summary_table(spark, tables_dir), "pandas", output_dir)


def daily_summary_time_only(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The summary written as 24-hour ``HH:mm:ss`` values; negative working time wraps."""
    return _as_file(spark, summary_table(spark, tables_dir), "time_only", output_dir)


def encode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with durations stored as timestamps anchored at midnight."""
    return layouts.to_spark_layout(summary_table(spark, tables_dir))


def office_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples taken from 08:30:00 to 19:30:00 inclusive, with whole-second times."""
    return activity.office_hours(samples_table(spark, tables_dir))


def idle_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with its idle flag."""
    raw = read_table(spark, tables_dir, "activity_samples")
    return raw.select("sample_id", activity.idle_flag().alias("idle"))


def idle_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of consecutive idle samples per user and day."""
    return activity.idle_streak(samples_table(spark, tables_dir))


def idle_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credited idle run with its first and last sample."""
    return activity.idle_runs(samples_table(spark, tables_dir))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logins of the activity log."""
    return reports.distinct_users(read_table(spark, tables_dir, "activity_samples").select("user_name"))


def count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per login over the whole log."""
    return reports.count_by_user(read_table(spark, tables_dir, "activity_samples").select("user_name"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the activity log."""
    return reports.table_shape(read_table(spark, tables_dir, "activity_samples"))


def file_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arriving daily file, the sample dates it carries and whether they are late."""
    raw = read_table(spark, tables_dir, "activity_samples").select("source_file", "date_time")
    return reports.file_date_coverage(raw)


def summarize_log_folder(spark: SparkSession, log_dir: str, output_dir: str, lagged: bool = False) -> DataFrame:
    """Read every daily CSV log of ``log_dir``, write the summary as CSV with a header into the new folder ``output_dir``.

    Returns the summary read back from what was written. An existing
    ``output_dir`` is an error: earlier output is never replaced.
    """
    summary = activity.daily_summary(read_log_directory(spark, log_dir), lagged=lagged)
    write_csv_new(summary, output_dir)
    return read_csv_back(spark, output_dir, SUMMARY_DDL)


def summarize_table_to_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily summary of the activity table as CSV into a new folder and read it back."""
    out = output_dir or scratch_path(spark, "daily-summary")
    write_csv_new(summary_table(spark, tables_dir), out)
    return read_csv_back(spark, out, SUMMARY_DDL)



# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# same tables registered as views. The idle rule is written as grouped runs
# (a run is the idle samples after the same number of active ones), which is
# independent of the two-level scan the jobs use.

SUMMARY_CTES_SQL = """
samples AS (
  SELECT sample_id, user_name, date_trunc('second', date_time) AS ts, keyboard, mouse,
         coalesce(keyboard = 0, false) AND coalesce(mouse = 0, false) AS idle
  FROM activity_samples
  WHERE user_name IS NOT NULL AND date_time IS NOT NULL
), in_office AS (
  SELECT *, CAST(ts AS DATE) AS work_date FROM samples
  WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 30600 AND 70200
), labelled AS (
  SELECT *,
         sum(CASE WHEN idle THEN 0 ELSE 1 END) OVER w AS grp,
         row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY user_name, work_date) AS day_n
  FROM in_office
  WINDOW w AS (PARTITION BY user_name, work_date ORDER BY ts, sample_id, idle ROWS UNBOUNDED PRECEDING)
), idle_stretches AS (
  SELECT user_name, work_date, grp, count(*) AS n, max(rn) = max(day_n) AS final,
         min(ts) AS run_start, max(ts) AS run_end, min(rn) AS first_rn
  FROM labelled WHERE idle
  GROUP BY user_name, work_date, grp
), idle_days AS (
  SELECT user_name, work_date,
         sum(CASE WHEN n >= 5 THEN 300 * n ELSE 0 END) AS idle_seconds,
         sum(CASE WHEN final AND n = 5 THEN 1500 WHEN final AND n > 5 THEN 300 ELSE 0 END) AS lag_drop
  FROM idle_stretches
  GROUP BY user_name, work_date
), spans AS (
  SELECT user_name, work_date, min(ts) AS start_time, max(ts) AS end_time
  FROM in_office GROUP BY user_name, work_date
), summary_both AS (
  SELECT s.user_name, s.work_date, s.start_time, s.end_time,
         CAST(coalesce(i.idle_seconds, 0) AS BIGINT) AS idle_seconds,
         CAST(coalesce(i.idle_seconds, 0) - coalesce(i.lag_drop, 0) AS BIGINT) AS lagged_idle_seconds,
         CAST(epoch(s.end_time) - epoch(s.start_time) AS BIGINT) AS span_seconds
  FROM spans s LEFT JOIN idle_days i USING (user_name, work_date)
), daily_summary AS (
  SELECT user_name, work_date, start_time, end_time, idle_seconds,
         span_seconds - idle_seconds AS working_seconds
  FROM summary_both
)"""


def with_summary(select: str) -> str:
    """A complete statement: the summary CTEs followed by ``select``."""
    return f"WITH {SUMMARY_CTES_SQL}\n{select}"


DAILY_SUMMARY_SQL = with_summary("SELECT * FROM daily_summary")

DAILY_SUMMARY_LAGGED_SQL = with_summary("""
SELECT user_name,
       strftime(CAST(work_date AS TIMESTAMP) + to_seconds(lagged_idle_seconds), '%Y-%m-%d %H:%M:%S') AS idle_time,
       strftime(CAST(work_date AS TIMESTAMP) + to_seconds(span_seconds - lagged_idle_seconds), '%Y-%m-%d %H:%M:%S') AS working_hours,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') AS end_time,
       work_date AS date
FROM summary_both""")

DAILY_SUMMARY_PANDAS_LAYOUT_SQL = with_summary("""
SELECT user_name,
       strftime(CAST(work_date AS TIMESTAMP) + to_seconds(idle_seconds), '%Y-%m-%d %H:%M:%S') AS idle_time,
       strftime(CAST(work_date AS TIMESTAMP) + to_seconds(working_seconds), '%Y-%m-%d %H:%M:%S') AS working_hours,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') AS end_time
FROM daily_summary""")

_WRAP = "printf('%02d:%02d:%02d', (({x} % 86400 + 86400) % 86400) // 3600, ((({x} % 86400 + 86400) % 86400) // 60) % 60, ({x} % 86400 + 86400) % 60)"

DAILY_SUMMARY_TIME_ONLY_SQL = with_summary(f"""
SELECT user_name, work_date AS date,
       {_WRAP.format(x='idle_seconds')} AS idle_time,
       {_WRAP.format(x='working_seconds')} AS working_hours,
       strftime(start_time, '%H:%M:%S') AS start_time,
       strftime(end_time, '%H:%M:%S') AS end_time
FROM daily_summary""")

ENCODE_SUMMARY_SQL = with_summary("""
SELECT user_name, start_time, end_time,
       CAST(work_date AS TIMESTAMP) + to_seconds(idle_seconds) AS idle_time,
       CAST(work_date AS TIMESTAMP) + to_seconds(working_seconds) AS working_hour
FROM daily_summary""")

OFFICE_HOURS_SQL = with_summary("SELECT sample_id, user_name, ts, keyboard, mouse FROM in_office")

IDLE_FLAG_SQL = """
SELECT sample_id, coalesce(keyboard = 0, false) AND coalesce(mouse = 0, false) AS idle
FROM activity_samples"""

IDLE_STREAK_SQL = with_summary("""
SELECT sample_id, user_name, work_date, ts,
       CAST(CASE WHEN idle THEN rn - coalesce(max(CASE WHEN NOT idle THEN rn END) OVER (
              PARTITION BY user_name, work_date ORDER BY rn ROWS UNBOUNDED PRECEDING), 0)
            ELSE 0 END AS BIGINT) AS k
FROM labelled""")

IDLE_RUNS_SQL = with_summary("""
SELECT user_name, work_date,
       CAST(row_number() OVER (PARTITION BY user_name, work_date ORDER BY first_rn) AS INTEGER) AS run_no,
       run_start, run_end, CAST(n AS BIGINT) AS samples, CAST(300 * n AS BIGINT) AS idle_seconds
FROM idle_stretches WHERE n >= 5""")

DISTINCT_USERS_SQL = "SELECT DISTINCT user_name FROM activity_samples WHERE user_name IS NOT NULL"

COUNT_BY_USER_SQL = """
SELECT user_name, count(*) AS samples FROM activity_samples
WHERE user_name IS NOT NULL GROUP BY user_name"""

TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM activity_samples"

FILE_DATE_COVERAGE_SQL = """
SELECT source_file, CAST(date_time AS DATE) AS sample_date, count(*) AS samples,
       coalesce(CAST(date_time AS DATE) < try_cast(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE), false) AS late
FROM activity_samples WHERE date_time IS NOT NULL
GROUP BY source_file, CAST(date_time AS DATE)"""
