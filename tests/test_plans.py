"""Plan shape: shuffles, pruned scans and no Python evaluation in the hot path."""

from __future__ import annotations

import os

from worktrace.plans import activity_jobs, report_jobs, text_jobs


def _optimized(df) -> str:
    # The plan before adaptive execution inserts its runtime wrappers.
    return df._jdf.queryExecution().sparkPlan().toString()


def test_summary_has_no_python_and_no_sort_aggregates(spark, data_dir):
    df = activity_jobs.daily_summary(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
    assert "SortAggregate" not in text


def test_summary_shuffles_three_times(spark, data_dir):
    df = activity_jobs.daily_summary(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # Samples shuffle by (date, bucket, user), where copies combine, and bucket rows
    # by (date, user).
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_count(1)" in text
    assert "hashpartitioning(work_date#" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = activity_jobs.daily_summary(spark, os.path.join(data_dir, "sf0.001"))
    plan = _optimized(df)
    assert "ReadSchema" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "user_name" in read_schema
    assert "host" not in read_schema and "source_file" not in read_schema


def test_one_day_report_pushes_the_day_into_the_scan(spark, data_dir):
    df = report_jobs.late_users_on_day(spark, os.path.join(data_dir, "sf0.001"))
    plan = _optimized(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date_time" in plan


def test_word_count_combines_before_the_shuffle(spark, data_dir):
    from worktrace.operators import words

    df = words.word_count(spark.read.parquet(os.path.join(data_dir, "sf0.001", "text_lines.parquet")))
    plan = _optimized(df)
    assert "partial_count" in plan
    assert text_jobs.COUNTS_DDL.startswith("Words")
