"""Jobs over text: tokens and word counts of notes, reduction of partial counts, record files.

``text_lines`` holds ``file_name, line_no, line``; ``mapper_output`` holds
``file_name, line`` with ``word<TAB>count`` lines from earlier map tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worktrace.operators import records, words
from worktrace.session import read_table, scratch_path
from worktrace.sources.sinks import latest_run, read_csv_back, write_ordered_csv, write_text_run

COUNTS_DDL = "Words STRING, Counts BIGINT"


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lower-cased white-space token of every line."""
    return words.tokenize(read_table(spark, tables_dir, "text_lines"))


def word_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Token counts of all lines, most frequent first, written as one ordered CSV and read back."""
    counts = words.word_count(read_table(spark, tables_dir, "text_lines").select("line"))
    out = output_dir or scratch_path(spark, "word-count")
    write_ordered_csv(counts, out)
    return read_csv_back(spark, out, COUNTS_DDL)


def scan_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-count lines split at the first tab."""
    return words.scan_key_value(read_table(spark, tables_dir, "mapper_output"))


def sum_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sum of valid partial counts per word, most frequent first, written as one ordered CSV and read back."""
    pairs = words.scan_key_value(read_table(spark, tables_dir, "mapper_output"), keep=())
    out = output_dir or scratch_path(spark, "sum-counts")
    write_ordered_csv(words.sum_counts(pairs), out)
    return read_csv_back(spark, out, COUNTS_DDL)


def sink_delimited(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Employees as comma-separated text lines without a header, written to a new folder and read back."""
    lines = records.encode_employee_line(read_table(spark, tables_dir, "employees"))
    out = output_dir or scratch_path(spark, "employees-text")
    lines.write.mode("errorifexists").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee feed lines parsed into typed rows with an ``ok`` flag."""
    return records.parse_employee_lines(read_table(spark, tables_dir, "employee_feed"))


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines as typed rows, by the external table's field rules."""
    return records.parse_people_lines(read_table(spark, tables_dir, "people_lines"))


def people_rows(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """People as loaded into the ORC table: full name, year of birth, age, address, zip."""
    return records.people_rows(records.parse_people_lines(read_table(spark, tables_dir, "people_lines")), as_of)


def text_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Read a text folder (one row per line, column ``value``), apply ``transform`` and write a new run of the output.

    With no transform the lines are copied unchanged. Every run writes a new
    run folder under ``output_dir`` and nothing earlier is deleted; the
    output of the job is the latest run (:func:`read_text_job_output`), so
    running twice gives the same output, never an appended one.
    """
    lines = spark.read.text(input_dir)
    result = transform(lines) if transform is not None else lines
    return write_text_run(result, output_dir)


def read_text_job_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines of the latest run of :func:`text_job` under ``output_dir``."""
    run = latest_run(spark, output_dir)
    if run is None:
        return spark.createDataFrame([], "line STRING")
    return spark.read.text(run).withColumnRenamed("value", "line")


# Reference SQL (DuckDB dialect). Token lower-casing needs Unicode's full
# case mapping, which DuckDB's lower() does not do, so the token jobs are
# checked against a plain Python model instead.

# Unicode White_Space code points plus U+001C..U+001F, as a regular-expression class.
_WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIPPED = f"regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')"

SCAN_KEY_VALUE_SQL = f"""
WITH s AS (SELECT file_name, {_STRIPPED} AS s FROM mapper_output)
SELECT file_name, split_part(s, chr(9), 1) AS word, substr(s, strpos(s, chr(9)) + 1) AS count
FROM s WHERE strpos(s, chr(9)) > 0"""

SUM_COUNTS_SQL = f"""
WITH s AS (SELECT {_STRIPPED} AS s FROM mapper_output),
pairs AS (
  SELECT split_part(s, chr(9), 1) AS word,
         regexp_replace(substr(s, strpos(s, chr(9)) + 1), '^{_WS}+|{_WS}+$', '', 'g') AS c
  FROM s WHERE strpos(s, chr(9)) > 0
)
SELECT word AS Words, CAST(sum(try_cast(c AS BIGINT)) AS BIGINT) AS Counts
FROM pairs WHERE regexp_matches(c, '^[+-]?[0-9]+$') AND try_cast(c AS BIGINT) IS NOT NULL
GROUP BY word ORDER BY Counts DESC, Words"""

SINK_DELIMITED_SQL = """
SELECT concat_ws(',', coalesce(CAST(emp_no AS VARCHAR), 'null'), coalesce(strftime(birth_date, '%Y-%m-%d'), 'null'),
                 coalesce(first_name, 'null'), coalesce(last_name, 'null'), coalesce(gender, 'null'),
                 coalesce(strftime(hire_date, '%Y-%m-%d'), 'null')) AS line
FROM employees"""


def _date_field_sql(f: str) -> str:
    return (
        f"CASE WHEN regexp_matches({f}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') "
        f"THEN try_strptime({f}, '%Y-%m-%d')::DATE END"
    )


SCAN_DELIMITED_SQL = f"""
WITH f AS (
  SELECT file_name, line_no, str_split(line, ',') AS p FROM employee_feed
), v AS (
  SELECT file_name, line_no, p, len(p) >= 6 AS enough,
         p[1] AS e, p[2] AS b, p[3] AS fn, p[4] AS ln, p[5] AS g, p[6] AS h
  FROM f
), t AS (
  SELECT *,
         CASE WHEN regexp_matches(e, '^[+-]?[0-9]+$') THEN try_cast(e AS BIGINT) END AS e_v,
         {_date_field_sql('b')} AS b_v, {_date_field_sql('h')} AS h_v
  FROM v
), o AS (
  SELECT *, coalesce(enough
         AND (e IN ('null', '') OR e_v IS NOT NULL)
         AND (b IN ('null', '') OR b_v IS NOT NULL)
         AND (h IN ('null', '') OR h_v IS NOT NULL), false) AS ok
  FROM t
)
SELECT file_name, line_no, ok,
       CASE WHEN ok THEN e_v END AS emp_no,
       CASE WHEN ok THEN b_v END AS birth_date,
       CASE WHEN ok AND fn <> 'null' THEN fn END AS first_name,
       CASE WHEN ok AND ln <> 'null' THEN ln END AS last_name,
       CASE WHEN ok AND g <> 'null' THEN g END AS gender,
       CASE WHEN ok THEN h_v END AS hire_date
FROM o"""


def _int32_sql(f: str) -> str:
    return f"CASE WHEN regexp_matches(trim({f}, ' '), '^[+-]?[0-9]+$') THEN try_cast(trim({f}, ' ') AS INTEGER) END"


EXTERNAL_TABLE_SQL = f"""
WITH f AS (SELECT str_split(line, ',') AS p FROM people_lines)
SELECT p[1] AS first_name, p[2] AS last_name, {_int32_sql('p[3]')} AS yearofbirth,
       p[4] AS address, {_int32_sql('p[5]')} AS zip
FROM f"""

PEOPLE_ETL_SQL = f"""
WITH t AS ({EXTERNAL_TABLE_SQL})
SELECT first_name || ' ' || last_name AS name, yearofbirth, 2024 - yearofbirth AS age, address, zip FROM t"""
