"""Jobs that explain the activity log, search the notes and keep stored tables up to date.

Every job takes the session and the folder holding the Parquet tables and
returns a DataFrame. Jobs that write do so into a new folder: the one given as
``output_dir``, or one under the shared scratch folder.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.operators import layouts, log_views, pseudonyms, records, text_index as index, workdays
from worktrace.plans.activity_jobs import SUMMARY_CTES_SQL, samples_table, summary_table, with_summary
from worktrace.plans.export_jobs import DECODE_SUMMARY_SQL, exports_table
from worktrace.plans.text_jobs import SCAN_DELIMITED_SQL, SINK_DELIMITED_SQL
from worktrace.session import read_table, scratch_path
from worktrace.sources.archive import add_to_archive, read_archive
from worktrace.sources.sinks import read_layout, write_layout


def text_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of the notes, the files and lines that hold it and how often."""
    return index.build_index(read_table(spark, tables_dir, "text_lines"))


def employee_sync(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The employee table after all delivered feed lines, written to ``employees``; unusable lines go to ``set_aside``."""
    out = output_dir or scratch_path(spark, "employee-sync")
    tables = [read_table(spark, tables_dir, name) for name in ("employees", "employee_feed")]
    updated, aside = records.sync_employees(*tables)
    updated.write.parquet(f"{out}/employees")
    aside.write.parquet(f"{out}/set_aside")
    return spark.read.parquet(f"{out}/employees")


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a user worked far more or far less than usual."""
    return workdays.unusual_days(summary_table(spark, tables_dir))


def log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long silences inside a user's day, which the summary counts as working time."""
    return log_views.log_gaps(samples_table(spark, tables_dir))


def summary_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored and current summaries as one history, written to ``history``; rows that don't decode go to ``set_aside``."""
    out = output_dir or scratch_path(spark, "summary-history")
    stored, rejected = layouts.decode_exports(exports_table(spark, tables_dir))
    workdays.summary_history(summary_table(spark, tables_dir), stored).write.parquet(f"{out}/history")
    rejected.write.parquet(f"{out}/set_aside")
    return spark.read.parquet(f"{out}/history")


def office_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, active users and workstations in each half hour of the log."""
    raw = read_table(spark, tables_dir, "activity_samples")
    return log_views.office_occupancy(raw)


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every row of each daily log file."""
    return log_views.log_file_audit(read_table(spark, tables_dir, "activity_samples"))


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's weeks and the change in working time from the week before."""
    return workdays.weekly_report(summary_table(spark, tables_dir))


def summary_export_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily summary written in each stored layout and read back, with whether each row came back intact."""
    out = output_dir or scratch_path(spark, "summary-layouts")
    summary_table(spark, tables_dir).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    back = []
    for layout in layouts.LAYOUTS:
        write_layout(summary, layout, out)
        back.append(layouts.decode_exports(read_layout(spark, layout, out))[0].withColumn("layout", F.lit(layout)))
    values = ["start_time", "end_time", "idle_seconds", "working_seconds"]
    key = ["layout", "user_name", "work_date"]
    decoded = reduce(DataFrame.union, back).select(*key, *values)
    wanted = summary.select(F.explode(F.array(*[F.lit(x) for x in layouts.LAYOUTS])).alias("layout"), *key[1:], F.struct(*values).alias("stored"))
    intact = F.col("stored").eqNullSafe(F.struct(*values))
    return wanted.join(decoded, key, "left").select(*key, *values, intact.alias("intact"))


def working_time_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily working time per user and workstation, with how many users share each."""
    return workdays.working_time_by_host(read_table(spark, tables_dir, "activity_samples"))


def work_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of activity without a break."""
    return log_views.work_stretches(samples_table(spark, tables_dir))


def absence_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user was away, and for how many working days."""
    return workdays.absence_periods(samples_table(spark, tables_dir))


def activity_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """The activity log as one table by day, each sample once, after adding all samples that it lacked."""
    root = archive_dir or scratch_path(spark, "activity-archive")
    add_to_archive(read_table(spark, tables_dir, "activity_samples"), root)
    return read_archive(spark, root)


def pseudonymous_log(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The activity log with codes for users and workstations; working times stay the same.

    One ``key`` gives the same codes in every run. Without one, a new key is drawn and forgotten,
    so that the codes fit no other table.
    """
    return pseudonyms.pseudonymize(read_table(spark, tables_dir, "activity_samples"), key or secrets.token_bytes(32))


def employee_transfer_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which employees come back damaged from text files, and in which columns.

    Records that hold a line break are written like all others, but apart, since their pieces could
    pass for lines of another employee.
    """
    out = output_dir or scratch_path(spark, "employee-transfer")
    employees = read_table(spark, tables_dir, "employees")
    lines = records.encode_employee_line(employees).withColumn("one_line", ~F.col("line").rlike(r"[\r\n]"))
    lines.write.partitionBy("one_line").text(out)
    written = spark.read.schema("line STRING, one_line BOOLEAN").text(out)
    return records.damaged_columns(employees, written.where("one_line"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

ACTIVITY_ARCHIVE_SQL = """
SELECT DISTINCT sample_id, CAST(date_time AS DATE) AS work_date, source_file, host, date_time, user_name, keyboard, mouse
FROM activity_samples WHERE user_name IS NOT NULL AND date_time IS NOT NULL"""

EMPLOYEE_TRANSFER_CHECK_SQL = f"""
WITH employee_feed AS (
  SELECT 'lines' AS file_name, emp_no AS line_no, line
  FROM ({SINK_DELIMITED_SQL.replace("AS line", "AS line, emp_no")}) WHERE NOT regexp_matches(line, '[\\r\\n]')
), back AS ({SCAN_DELIMITED_SQL})
SELECT e.emp_no, coalesce(b.ok, false) AS readable, CASE WHEN b.ok THEN list_filter([
  {", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in records.EMPLOYEE_COLUMNS)}
], lambda c: c IS NOT NULL) END AS changed
FROM employees e LEFT JOIN back b ON b.line_no = e.emp_no"""

EMPLOYEE_SYNC_SQL = f"""
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY file_name DESC, line_no DESC) AS newest
  FROM ({SCAN_DELIMITED_SQL}) WHERE ok AND emp_no IS NOT NULL
)
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM usable WHERE newest = 1
UNION ALL
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees
WHERE emp_no NOT IN (SELECT emp_no FROM usable)"""

UNUSUAL_DAYS_SQL = with_summary("""
SELECT user_name, work_date, working_seconds, usual_seconds, spread_seconds FROM (
  SELECT *, median(distance) OVER (PARTITION BY user_name) AS spread_seconds FROM (
    SELECT *, abs(working_seconds - usual_seconds) AS distance FROM (
      SELECT *, median(working_seconds) OVER (PARTITION BY user_name) AS usual_seconds FROM daily_summary)))
WHERE distance > 5 * spread_seconds""")

LOG_GAPS_SQL = with_summary("""
SELECT *, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds FROM (
  SELECT user_name, work_date, lag(ts) OVER (PARTITION BY user_name, work_date ORDER BY ts) AS gap_start, ts AS gap_end FROM in_office)
WHERE epoch(gap_end) - epoch(gap_start) >= 1500""")

SUMMARY_HISTORY_SQL = with_summary(f"""
SELECT user_name, work_date, start_time, end_time, idle_seconds, working_seconds, file_name, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, work_date ORDER BY file_name DESC NULLS FIRST, row_no DESC) AS newest FROM (
    SELECT *, NULL AS file_name, NULL AS row_no FROM daily_summary
    UNION ALL BY NAME SELECT * FROM ({DECODE_SUMMARY_SQL})))
WHERE newest = 1""")

OFFICE_OCCUPANCY_SQL = """
SELECT date_trunc('hour', date_time) + to_minutes(CAST(minute(date_time) // 30 * 30 AS INTEGER)) AS slot_start,
       count(DISTINCT user_name) AS users,
       count(DISTINCT CASE WHEN NOT (coalesce(keyboard = 0, false) AND coalesce(mouse = 0, false)) THEN user_name END) AS active_users,
       count(DISTINCT host) AS hosts
FROM activity_samples WHERE user_name IS NOT NULL AND date_time IS NOT NULL GROUP BY 1"""

LOG_FILE_AUDIT_SQL = """
WITH marked AS (
  SELECT *, user_name IS NOT NULL AND date_time IS NOT NULL AS known,
         hour(date_time) * 3600 + minute(date_time) * 60 + second(date_time) BETWEEN 30600 AND 70200 AS inside
  FROM activity_samples)
SELECT source_file, count(*) AS samples, count(*) FILTER (WHERE NOT known) AS no_user_or_time,
       count(*) FILTER (WHERE known AND NOT inside) AS outside_hours, count(*) FILTER (WHERE known AND inside) AS used,
       count(*) FILTER (WHERE known AND inside AND (keyboard IS NULL OR mouse IS NULL)) AS no_counter,
       count(*) - count(DISTINCT sample_id) AS resent
FROM marked GROUP BY source_file"""

WEEKLY_REPORT_SQL = with_summary("""
SELECT a.*, CAST(a.working_seconds - b.working_seconds AS BIGINT) AS working_change
FROM (SELECT user_name, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS days,
             count(*) FILTER (WHERE CAST(start_time AS TIME) > TIME '10:00:00') AS late_days,
             CAST(sum(working_seconds) AS BIGINT) AS working_seconds, CAST(sum(idle_seconds) AS BIGINT) AS idle_seconds
      FROM daily_summary GROUP BY 1, 2) a
LEFT JOIN (SELECT user_name, CAST(date_trunc('week', work_date) AS DATE) + 7 AS week_start, sum(working_seconds) AS working_seconds
           FROM daily_summary GROUP BY 1, 2) b ON a.user_name = b.user_name AND a.week_start = b.week_start""")

SUMMARY_EXPORT_ROUNDTRIP_SQL = with_summary("""
SELECT layout, user_name, work_date, start_time, end_time,
       CASE WHEN layout = 'time_only' THEN idle_seconds % 86400 ELSE idle_seconds END AS idle_seconds,
       CASE WHEN layout = 'time_only' THEN working_seconds + idle_seconds - idle_seconds % 86400 ELSE working_seconds END AS working_seconds,
       layout <> 'time_only' OR idle_seconds < 86400 AS intact
FROM daily_summary, (VALUES ('spark'), ('pandas'), ('dated'), ('time_only')) AS layouts(layout)""")

# The summary with login and host together in the place of the login.
WORKING_TIME_BY_HOST_SQL = f"""
WITH by_name AS (
  SELECT sample_id, date_time, keyboard, mouse, struct_pack(login := user_name, host := host) AS user_name
  FROM activity_samples WHERE user_name IS NOT NULL
), {SUMMARY_CTES_SQL.replace("FROM activity_samples", "FROM by_name")}
SELECT user_name.login AS user_name, user_name.host AS host, work_date, start_time, end_time, idle_seconds, working_seconds,
       count(*) OVER (PARTITION BY user_name.login, work_date) AS user_hosts,
       count(*) OVER (PARTITION BY user_name.host, work_date) AS host_users
FROM daily_summary"""

WORK_STRETCHES_SQL = """
WITH active AS (
  SELECT DISTINCT user_name, date_trunc('second', date_time) AS ts FROM activity_samples
  WHERE user_name IS NOT NULL AND date_time IS NOT NULL AND NOT (coalesce(keyboard = 0, false) AND coalesce(mouse = 0, false))
), marked AS (
  SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY user_name ORDER BY ts)) >= 1500, true) AS begins FROM active
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_name ORDER BY ts) AS stretch FROM marked
)
SELECT user_name, min(ts) AS stretch_start, max(ts) AS stretch_end, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS stretch_seconds
FROM numbered GROUP BY user_name, stretch"""

# A weekday without a row belongs to the absence told by the number of the user's days before it.
ABSENCE_PERIODS_SQL = with_summary("""
SELECT user_name, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM (
  SELECT u.user_name, c.day, count(p.work_date) AS earlier, max(p.work_date) AS latest
  FROM (SELECT DISTINCT user_name FROM daily_summary) u
  CROSS JOIN (SELECT CAST(unnest(generate_series(CAST(min(work_date) AS TIMESTAMP), CAST(max(work_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
              FROM daily_summary) c
  LEFT JOIN daily_summary p ON p.user_name = u.user_name AND p.work_date <= c.day
  WHERE isodow(c.day) < 6 GROUP BY 1, 2)
WHERE latest IS NULL OR latest < day GROUP BY user_name, earlier""")
