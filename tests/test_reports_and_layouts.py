"""Reports, summary layouts and the export decoder on small summaries built by the tests."""

from __future__ import annotations

import datetime as dt

from worktrace.operators import rankings, reports

SUMMARY_DDL = (
    "user_name STRING, work_date DATE, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "idle_seconds BIGINT, working_seconds BIGINT"
)


def _row(user, day, start, idle, working, span=None):
    """A made-up summary row for the tests."""
    d = dt.date.fromisoformat(day)
    st = dt.datetime.combine(d, dt.time.fromisoformat(start))
    end = st + dt.timedelta(seconds=span if span is not None else idle + working)
    return (user, d, st, end, idle, working)


def _summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_DDL)


def test_users_above_and_below_partition_the_users(spark):
    rows = [_row("u1", f"2019-10-2{i}", "09:00:00", 0, 7200) for i in (1, 2, 3)]
    rows += [_row("u2", "2019-10-21", "09:00:00", 0, 18000), _row("u3", "2019-10-21", "09:00:00", 0, 28800)]
    s = _summary(spark, rows)
    above = {r.user_name for r in reports.users_vs_avg(s, "working", "above").collect()}
    below = {r.user_name for r in reports.users_vs_avg(s, "working", "below").collect()}
    assert above == {"u3"} and below == {"u1"}


def test_avg_duration_floors_toward_minus_infinity(spark):
    rows = [_row("a", "2024-03-04", "09:00:00", 0, 2999), _row("a", "2024-03-05", "09:00:00", 0, 5400)]
    rows += [_row("b", "2024-03-04", "09:00:00", 0, 0), _row("b", "2024-03-05", "09:00:00", 0, -1, span=0)]
    got = {r.user_name: r.avg_working_seconds for r in reports.avg_duration(_summary(spark, rows)).collect()}
    assert got == {"a": 4199, "b": -1}


def test_legacy_means_include_the_anchor_dates(spark):
    rows = [_row("u", d, "09:00:00", 0, 28800) for d in ("2019-10-21", "2019-10-22", "2019-10-24")]
    rows.append(_row("v", "2019-10-21", "09:00:00", 1800, 3600))
    got = {r.user_name: r for r in reports.avg_duration_legacy(_summary(spark, rows)).collect()}
    assert got["u"].avg_working == "04:00:00"
    assert got["v"].avg_idle == "12:30:00"


def test_late_rules_and_twelve_hour_clock(spark):
    starts = ["10:00:00", "10:00:01", "12:59:59", "14:30:00", "13:05:00"]
    rows = [_row("u", f"2024-03-{4 + i:02d}", s, 0, 3600) for i, s in enumerate(starts)]
    s = _summary(spark, rows)
    assert reports.late_counts(s).collect()[0]["count"] == 4
    assert reports.late_counts(s, legacy=True).collect()[0]["count"] == 2
    assert reports.late_filter(s).count() == 4


def test_later_than_mean_late_start(spark):
    starts = ["09:00:00", "10:10:00", "10:20:00", "11:30:00"]
    rows = [_row(f"u{i}", "2024-03-04", s, 0, 3600) for i, s in enumerate(starts)]
    got = [r.user_name for r in reports.later_than_avg_late(_summary(spark, rows)).collect()]
    assert got == ["u3"]


def test_attendance_is_not_clamped(spark):
    rows = [_row("a", f"2024-03-0{i}", "09:00:00", 0, 60) for i in range(1, 4)]
    rows += [_row("b", f"2024-03-0{i}", "09:00:00", 0, 60) for i in range(1, 6)]
    got = {r.user_name: (r.present, r.leave) for r in reports.attendance(_summary(spark, rows), 4).collect()}
    assert got == {"a": (3, 1), "b": (5, -1)}


def test_signed_duration_report_text(spark):
    rows = [_row("neg", "2024-03-04", "09:00:00", 390, -90, span=300), _row("long", "2024-03-04", "00:00:00", 0, 90000)]
    got = [tuple(r) for r in reports.avg_report(_summary(spark, rows), "working").collect()]
    assert got == [("neg", "-00:01:30"), ("long", "25:00:00")]


def _exports(spark, rows):
    ddl = (
        "file_name STRING, row_no INT, user_name STRING, work_date STRING, idle_time STRING, "
        "working_hours STRING, start_time STRING, end_time STRING"
    )
    return spark.createDataFrame(rows, ddl)


def test_minutes_enrichment_and_rankings(spark):
    # Made-up stored summaries for the test, one deliberately unreadable.
    rows = [
        ("a/spark/1.csv", 1, "u2", None, "2023-10-02 00:30:59", "2023-10-01 23:55:00", "x", "y"),
        ("a/spark/1.csv", 2, "u1", None, "2023-10-02 00:30:00", "2023-10-01 23:55:00", "x", "y"),
        ("a/time_only/1.csv", 3, "u3", "2023-10-02", "00:30:00", "08:00:00", "x", "y"),
        ("a/spark/1.csv", 4, "u4", None, "NaT", "2023-10-02 08:00:00", "x", "y"),
    ]
    store = rankings.enrich_minutes(_exports(spark, rows))
    got = {r.user_name: (r.working_minutes, r.idle_minutes) for r in store.collect()}
    assert got == {"u2": (1435, 30), "u1": (1435, 30)}
    top = [r.user_name for r in rankings.top_users(store, "working", 1, True).collect()]
    bottom = [r.user_name for r in rankings.top_users(store, "working", 1, False).collect()]
    assert top == ["u1"] and bottom == ["u1"]
