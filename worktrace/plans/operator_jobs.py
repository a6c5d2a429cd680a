"""Single-operator jobs over the given tables: projections, sorts, limits, joins and column functions.

Each job applies one building block of the library to a whole table (or to
the daily summary derived from it) and returns a DataFrame, so every building
block can be run and checked on its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.functions.timecols import (
    decimal_hours,
    epoch_seconds,
    format_clock12,
    format_hms,
    parse_datetime_text,
    parse_time_text,
    second_of_day,
    seconds_between,
)
from worktrace.operators import activity, rankings, records, reports
from worktrace.plans.activity_jobs import SUMMARY_CTES_SQL, samples_table, summary_table, with_summary
from worktrace.session import read_table, scratch_path
from worktrace.sources.sinks import read_csv_back, write_csv_new

SUMMARY_DDL = (
    "user_name STRING, work_date DATE, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "idle_seconds BIGINT, working_seconds BIGINT"
)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four columns a daily log file carries, picked by name."""
    return read_table(spark, tables_dir, "activity_samples").select("date_time", "user_name", "keyboard", "mouse")


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary rows without their work date, as loading into the store drops it."""
    return read_table(spark, tables_dir, "summary_exports").drop("work_date")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole activity log read back through the catalog as a named view."""
    read_table(spark, tables_dir, "activity_samples").createOrReplaceTempView("activity_samples")
    return spark.table("activity_samples")


def sql_query(spark: SparkSession, tables_dir: str, min_seconds: int = 28800) -> DataFrame:
    """SQL text with named parameters over the daily summary: days per user with more than ``min_seconds`` of work."""
    summary_table(spark, tables_dir).createOrReplaceTempView("daily_summary")
    return spark.sql(
        "SELECT user_name, count(*) AS days FROM IDENTIFIER(:table) "
        "WHERE working_seconds > :min_seconds GROUP BY user_name",
        args={"table": "daily_summary", "min_seconds": min_seconds},
    )


def first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last in-office sample per user and day, idle or not."""
    s = activity.prepare_samples(samples_table(spark, tables_dir))
    return s.groupBy("user_name", "work_date").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("samples")
    )


def idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle seconds per user and day."""
    return summary_table(spark, tables_dir).select("user_name", "work_date", "idle_seconds")


def idle_time_lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle seconds per user and day with lagged credit (a day's last sample earns nothing)."""
    lagged = activity.daily_summary(samples_table(spark, tables_dir), lagged=True)
    return lagged.select("user_name", "work_date", "idle_seconds")


def working_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span from first to last sample, idle time and working time = span - idle, per user and day."""
    s = summary_table(spark, tables_dir)
    return s.select(
        "user_name",
        "work_date",
        seconds_between("start_time", "end_time").alias("span_seconds"),
        "idle_seconds",
        "working_seconds",
    )


def join_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user metrics side by side: days, mean working and idle seconds, late days."""
    return reports.user_metrics(summary_table(spark, tables_dir))


def compare_to_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows whose working time is above the mean of all rows (exact comparison)."""
    return reports.days_vs_mean(summary_table(spark, tables_dir), "working", "above")


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-office samples in time order, ties by sample id (a distributed range sort)."""
    return activity.office_hours(samples_table(spark, tables_dir)).orderBy("ts", "sample_id", "user_name")


def sort_by_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by mean working time, highest first, ties by login."""
    return reports.avg_duration(summary_table(spark, tables_dir)).orderBy(
        F.col("avg_working_seconds").desc(), "user_name"
    )


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` summary rows by date and login, as a preview shows them."""
    return summary_table(spark, tables_dir).orderBy("work_date", "user_name").limit(n)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored start times parsed from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (fraction dropped); unreadable text is NULL."""
    e = read_table(spark, tables_dir, "summary_exports")
    return e.select("file_name", "row_no", "start_time", parse_datetime_text("start_time").alias("start_ts"))


def format_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day's start as its date, its 24-hour time and its 12-hour time."""
    s = summary_table(spark, tables_dir)
    sod = second_of_day("start_time")
    return s.select(
        "user_name",
        "work_date",
        F.to_date("start_time").cast("string").alias("start_date"),
        format_hms(sod).alias("start_24h"),
        format_clock12(sod).alias("start_12h"),
    )


def epoch_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day's start as seconds since 1970-01-01 read as UTC, and back to a timestamp."""
    s = summary_table(spark, tables_dir)
    e = epoch_seconds("start_time")
    back = F.timestamp_add("SECOND", e, F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    return s.select("user_name", "work_date", e.alias("start_epoch"), back.alias("start_again"))


def decimal_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working and idle time per user and day as fractional hours."""
    s = summary_table(spark, tables_dir)
    return s.select(
        "user_name",
        "work_date",
        decimal_hours("working_seconds").alias("working_hours"),
        decimal_hours("idle_seconds").alias("idle_hours"),
    )


def time_part_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored working time: the text from character 12 on read as ``HH:mm:ss``, in seconds; NULL when unreadable."""
    e = read_table(spark, tables_dir, "summary_exports")
    return e.select(
        "file_name", "row_no", parse_time_text("substring(working_hours, 12)").alias("working_seconds")
    )


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and minute pulled out of stored ``date H:M:S`` working times as integers; NULL when absent."""
    e = read_table(spark, tables_dir, "summary_exports")
    pattern = r"(?s)^[^ ]+ ([0-9]+):([0-9]+):.*$"
    ok = F.coalesce(F.col("working_hours").rlike(pattern), F.lit(False))
    return e.select(
        "file_name",
        "row_no",
        F.when(ok, F.regexp_extract("working_hours", pattern, 1).try_cast("int")).alias("hours"),
        F.when(ok, F.regexp_extract("working_hours", pattern, 2).try_cast("int")).alias("minutes"),
    )


def enrich_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries with whole working and idle minutes; rows that do not read are left out."""
    return rankings.enrich_minutes(read_table(spark, tables_dir, "summary_exports"))


def full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last name joined by a space; NULL when either is missing."""
    people = records.parse_people_lines(read_table(spark, tables_dir, "people_lines"))
    return people.select(F.concat("first_name", F.lit(" "), "last_name").alias("name"))


def age_from_year(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Age in ``as_of``'s year from the year of birth; NULL when the year is missing."""
    people = records.parse_people_lines(read_table(spark, tables_dir, "people_lines"))
    return people.select("yearofbirth", F.try_subtract(F.lit(as_of.year), F.col("yearofbirth")).alias("age"))


def sink_csv_single(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily summary written as a single CSV part with a header into a new folder, read back."""
    out = output_dir or scratch_path(spark, "summary-one-file")
    write_csv_new(summary_table(spark, tables_dir), out, single_file=True)
    return read_csv_back(spark, out, SUMMARY_DDL)


# Reference SQL (DuckDB dialect).

PROJECT_COLUMNS_SQL = "SELECT date_time, user_name, keyboard, mouse FROM activity_samples"
DROP_COLUMNS_SQL = (
    "SELECT file_name, row_no, user_name, idle_time, working_hours, start_time, end_time FROM summary_exports"
)
SCAN_TABLE_SQL = "SELECT * FROM activity_samples"
SQL_QUERY_SQL = with_summary(
    "SELECT user_name, count(*) AS days FROM daily_summary WHERE working_seconds > 28800 GROUP BY user_name"
)
FIRST_LAST_SEEN_SQL = with_summary(
    "SELECT user_name, work_date, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS samples "
    "FROM in_office GROUP BY user_name, work_date"
)
IDLE_TIME_SQL = with_summary("SELECT user_name, work_date, idle_seconds FROM daily_summary")
IDLE_TIME_LAGGED_SQL = with_summary("SELECT user_name, work_date, lagged_idle_seconds AS idle_seconds FROM summary_both")
WORKING_TIME_SQL = with_summary(
    "SELECT user_name, work_date, span_seconds, idle_seconds, span_seconds - idle_seconds AS working_seconds "
    "FROM summary_both"
)
JOIN_USER_METRICS_SQL = f"""WITH {SUMMARY_CTES_SQL}, per_user AS (
  SELECT user_name, count(*) AS days,
         CAST(floor(sum(working_seconds) / count(*)) AS BIGINT) AS avg_working_seconds,
         CAST(floor(sum(idle_seconds) / count(*)) AS BIGINT) AS avg_idle_seconds
  FROM daily_summary GROUP BY user_name
), late AS (
  SELECT user_name, count(*) AS late_days FROM daily_summary
  WHERE hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) > 36000 GROUP BY user_name
)
SELECT p.user_name, p.days, p.avg_working_seconds, p.avg_idle_seconds, coalesce(l.late_days, 0) AS late_days
FROM per_user p LEFT JOIN late l USING (user_name)"""
COMPARE_TO_MEAN_SQL = with_summary(
    "SELECT * FROM daily_summary WHERE working_seconds * (SELECT count(*) FROM daily_summary) "
    "> (SELECT sum(working_seconds) FROM daily_summary)"
)
SORT_BY_TIME_SQL = with_summary("SELECT sample_id, user_name, ts, keyboard, mouse FROM in_office")
LIMIT_ROWS_SQL = with_summary("SELECT * FROM daily_summary ORDER BY work_date, user_name LIMIT 20")
DECIMAL_HOURS_SQL = with_summary(
    "SELECT user_name, work_date, working_seconds / 3600.0 AS working_hours, idle_seconds / 3600.0 AS idle_hours "
    "FROM daily_summary"
)
FULL_NAME_SQL = """
WITH f AS (SELECT str_split(line, ',') AS p FROM people_lines)
SELECT p[1] || ' ' || p[2] AS name FROM f"""


_H12 = "((hour(start_time) + 11) % 12 + 1)"

PARSE_TIMESTAMP_SQL = """
SELECT file_name, row_no, start_time,
       CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
            THEN try_strptime(left(start_time, 19), '%Y-%m-%d %H:%M:%S') END AS start_ts
FROM summary_exports"""
FORMAT_DATE_TIME_SQL = with_summary(f"""
SELECT user_name, work_date, CAST(CAST(start_time AS DATE) AS VARCHAR) AS start_date,
       strftime(start_time, '%H:%M:%S') AS start_24h,
       printf('%02d:%02d:%02d', {_H12}, minute(start_time), second(start_time)) AS start_12h
FROM daily_summary""")
EPOCH_SECONDS_SQL = with_summary(
    "SELECT user_name, work_date, CAST(epoch(start_time) AS BIGINT) AS start_epoch, start_time AS start_again "
    "FROM daily_summary"
)
_TIME_PART = "substr(working_hours, 12)"
TIME_PART_SECONDS_SQL = f"""
SELECT file_name, row_no,
       CASE WHEN regexp_matches({_TIME_PART}, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$')
             AND CAST(substr({_TIME_PART}, 1, 2) AS INTEGER) < 24 AND CAST(substr({_TIME_PART}, 4, 2) AS INTEGER) < 60
             AND CAST(substr({_TIME_PART}, 7, 2) AS INTEGER) < 60
            THEN CAST(substr({_TIME_PART}, 1, 2) AS INTEGER) * 3600 + CAST(substr({_TIME_PART}, 4, 2) AS INTEGER) * 60
                 + CAST(substr({_TIME_PART}, 7, 2) AS INTEGER) END AS working_seconds
FROM summary_exports"""
_HM = r"(?s)^[^ ]+ ([0-9]+):([0-9]+):.*$"
EXTRACT_FIELDS_SQL = f"""
SELECT file_name, row_no,
       CASE WHEN regexp_matches(working_hours, '{_HM}') THEN try_cast(regexp_extract(working_hours, '{_HM}', 1) AS INTEGER) END AS hours,
       CASE WHEN regexp_matches(working_hours, '{_HM}') THEN try_cast(regexp_extract(working_hours, '{_HM}', 2) AS INTEGER) END AS minutes
FROM summary_exports"""
SORT_BY_AGGREGATE_SQL = with_summary("""
SELECT user_name, count(*) AS days,
       CAST(floor(sum(working_seconds) / count(*)) AS BIGINT) AS avg_working_seconds,
       CAST(floor(sum(idle_seconds) / count(*)) AS BIGINT) AS avg_idle_seconds
FROM daily_summary GROUP BY user_name ORDER BY avg_working_seconds DESC, user_name""")
AGE_FROM_YEAR_SQL = """
WITH f AS (SELECT str_split(line, ',') AS p FROM people_lines),
y AS (SELECT CASE WHEN regexp_matches(trim(p[3], ' '), '^[+-]?[0-9]+$') THEN try_cast(trim(p[3], ' ') AS INTEGER) END AS yearofbirth FROM f)
SELECT yearofbirth, 2024 - yearofbirth AS age FROM y"""
