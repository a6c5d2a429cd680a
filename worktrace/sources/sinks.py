"""Writers: CSV into a new folder, ordered single-file reports, text output kept as runs.

Nothing here deletes or overwrites a folder it was given. Output that a job
"replaces" on every run is written as a new run folder under the output
folder, and readers take the latest run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from worktrace.operators.layouts import ENCODERS, FILE_COLUMNS
from worktrace.sources.attempts import commit_attempt, committed_attempts

# Timestamps keep their microseconds in CSV text; whole seconds read back unchanged.
CSV_TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _csv(writer: DataFrameWriter) -> DataFrameWriter:
    return (
        writer.option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_WRITE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv_new(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write CSV with a header into a folder that must not exist yet; never replaces output."""
    out = df.repartition(1) if single_file else df
    _csv(out.write.mode("errorifexists")).csv(path)
    return path


def write_ordered_csv(df: DataFrame, path: str, order: list[Column | str] | None = None, single_file: bool = True) -> str:
    """Write CSV with a header whose rows keep the frame's order, or that of ``order``.

    One file means that one task does the final sort and writes it; the work
    before the sort stays parallel. For a large result give ``order`` and
    ``single_file=False``: every part is then sorted by its own task, and the
    parts follow each other by name.
    """
    if order and single_file:
        out = df.repartition(1).sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
        out = out.coalesce(1) if single_file else out
    _csv(out.write.mode("errorifexists")).csv(path)
    return path


def write_text_run(df: DataFrame, output_dir: str) -> str:
    """Write one string column as plain text lines into a new run folder under ``output_dir``.

    Run folders are named ``run-<UTC time>-<random>``, so names sort by time;
    earlier runs stay untouched and :func:`latest_run` finds the newest.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{output_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").text(path)
    commit_attempt(df.sparkSession, output_dir, stamp, path)
    return path


def latest_run(spark: SparkSession, output_dir: str) -> str | None:
    """The newest complete run folder under ``output_dir``, or None."""
    runs = committed_attempts(spark, output_dir)
    return runs[max(runs)] if runs else None


def read_csv_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by these writers, with its schema."""
    return spark.read.option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_READ).schema(schema).csv(path)


def write_layout(summary: DataFrame, layout: str, root: str) -> str:
    """Write a daily summary in a stored layout as CSV with a header into the new folder ``<root>/<layout>``.

    Every value is quoted, so logins keep their commas, quotes, backslashes and line breaks.
    """
    path = f"{root.rstrip('/')}/{layout}"
    writer = ENCODERS[layout](summary).write.mode("errorifexists").option("header", True).option("quoteAll", True)
    writer = writer.option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def read_layout_file(spark: SparkSession, layout: str, root: str) -> DataFrame:
    """The rows of ``<root>/<layout>`` as text, in the layout's own columns."""
    schema = ", ".join(f"`{c}` STRING" for c in FILE_COLUMNS[layout])
    reader = spark.read.schema(schema).option("header", True).option("multiLine", True)
    # No value is missing, so an empty one is an empty text; a NULL would be this mark.
    return reader.option("escape", '"').option("nullValue", "\x00").csv(f"{root.rstrip('/')}/{layout}")


def read_layout(spark: SparkSession, layout: str, root: str) -> DataFrame:
    """The rows of ``<root>/<layout>`` as text, in the columns that the export decoder reads."""
    columns = FILE_COLUMNS[layout]
    return read_layout_file(spark, layout, root).select(
        F.concat(F.lit(f"{layout}/"), "_metadata.file_name").alias("file_name"),
        F.lit(None).cast("int").alias("row_no"),
        "user_name",
        (F.col("date") if "date" in columns else F.lit(None).cast("string")).alias("work_date"),
        "idle_time",
        F.col("working_hour" if layout == "spark" else "working_hours").alias("working_hours"),
        "start_time",
        "end_time",
    )
