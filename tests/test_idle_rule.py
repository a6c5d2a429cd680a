"""The idle rule, idle streaks and idle runs against hand-made patterns and a sequential model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from worktrace.operators import activity
from tests.helpers import model_idle, model_runs, model_streaks, pattern_rows, raw_frame

# (pattern, span, idle, working, lagged idle, lagged working) in seconds, one sample every 300 s.
PATTERNS = [
    ("A", 0, 0, 0, 0, 0),
    ("AAAA", 900, 0, 900, 0, 900),
    ("AIIIIA", 1500, 0, 1500, 0, 1500),
    ("AIIIIIA", 1800, 1500, 300, 1500, 300),
    ("AIIIIIIIA", 2400, 2100, 300, 2100, 300),
    ("IIIAIII", 1800, 0, 1800, 0, 1800),
    ("IIIIIAIIIIIIA", 3600, 3300, 300, 3300, 300),
    ("AIIIII", 1500, 1500, 0, 0, 1500),
    ("AIIIIII", 1800, 1800, 0, 1500, 300),
    ("IIIIII", 1500, 1800, -300, 1500, 0),
]


@pytest.mark.parametrize("bucket_seconds", [300, 60, 900, 86400])
def test_hand_made_patterns(spark, bucket_seconds):
    rows = []
    for i, p in enumerate(PATTERNS):
        rows += pattern_rows(p[0], user=f"u{i}@example.test", first_id=100 * i)
    raw = raw_frame(spark, rows)
    plain = {r.user_name: r for r in activity.daily_summary(raw, bucket_seconds=bucket_seconds).collect()}
    lag = {r.user_name: r for r in activity.daily_summary(raw, lagged=True, bucket_seconds=bucket_seconds).collect()}
    for i, (pattern, span, idle, working, lag_idle, lag_working) in enumerate(PATTERNS):
        user = f"u{i}@example.test"
        assert (plain[user].idle_seconds, plain[user].working_seconds) == (idle, working), pattern
        assert (lag[user].idle_seconds, lag[user].working_seconds) == (lag_idle, lag_working), pattern


def test_office_hours_bounds(spark):
    day = dt.date(2024, 3, 4)
    times = [dt.time(8, 29, 59), dt.time(8, 30, 0), dt.time(19, 30, 0), dt.time(19, 30, 1)]
    rows = [(i, dt.datetime.combine(day, t), "u@example.test", 1.0, 1.0) for i, t in enumerate(times)]
    rows.append((9, dt.datetime(2024, 3, 4, 12, 0, 0, 999999), "u@example.test", 1.0, 1.0))
    rows.append((10, None, "u@example.test", 1.0, 1.0))
    rows.append((11, dt.datetime(2024, 3, 4, 12, 0), None, 1.0, 1.0))
    kept = activity.office_hours(raw_frame(spark, rows)).orderBy("sample_id").collect()
    assert [r.sample_id for r in kept] == [1, 2, 9]
    assert kept[2].ts == dt.datetime(2024, 3, 4, 12, 0, 0)


def test_null_counter_is_activity(spark):
    raw = raw_frame(spark, pattern_rows("IIINIII"))
    assert activity.daily_summary(raw).collect()[0].idle_seconds == 0


def test_negative_zero_is_zero_and_nan_is_activity(spark):
    rows = pattern_rows("IIIII")
    rows[0] = (rows[0][0], rows[0][1], rows[0][2], -0.0, 0.0)
    raw = raw_frame(spark, rows)
    assert activity.daily_summary(raw).collect()[0].idle_seconds == 1500
    rows[1] = (rows[1][0], rows[1][1], rows[1][2], float("nan"), 0.0)
    assert activity.daily_summary(raw_frame(spark, rows)).collect()[0].idle_seconds == 0


def test_runs_do_not_leak_between_users_or_days(spark):
    rows = pattern_rows("AIII", user="a@example.test", start=dt.time(19, 0))
    rows += pattern_rows("II", user="a@example.test", day=dt.date(2024, 3, 5), start=dt.time(8, 30), first_id=50)
    rows += pattern_rows("II", user="b@example.test", start=dt.time(19, 20), first_id=80)
    out = activity.daily_summary(raw_frame(spark, rows)).collect()
    assert all(r.idle_seconds == 0 for r in out) and len(out) == 3


def test_gaps_neither_break_nor_lengthen_a_run(spark):
    rows = pattern_rows("III", start=dt.time(9, 0)) + pattern_rows("II", start=dt.time(11, 0), first_id=10)
    row = activity.daily_summary(raw_frame(spark, rows)).collect()[0]
    assert row.idle_seconds == 1500


def test_repeated_rows_count_and_equal_times_order_by_sample_id(spark):
    base = dt.datetime(2024, 3, 4, 10, 0, 0)
    # Four idle samples, one of them sent twice: five idle rows in a row.
    rows = [(i, base + dt.timedelta(seconds=300 * i), "k@example.test", 0.0, 0.0) for i in range(4)]
    rows.append(rows[2])
    assert activity.daily_summary(raw_frame(spark, rows)).collect()[0].idle_seconds == 1500
    # Equal times: ids decide the order, so the active sample splits the idle ones 2 + 3.
    tie = [(1, base, "k@example.test", 0.0, 0.0), (2, base, "k@example.test", 0.0, 0.0),
           (3, base, "k@example.test", 5.0, 0.0), (4, base, "k@example.test", 0.0, 0.0),
           (5, base, "k@example.test", 0.0, 0.0), (6, base, "k@example.test", 0.0, 0.0)]
    assert activity.daily_summary(raw_frame(spark, tie)).collect()[0].idle_seconds == 0


def _random_log(seed: int):
    """Made-up samples for a few users over two days, with equal times, copies and gaps."""
    rng = random.Random(seed)
    rows, sid = [], 0
    for user in ["p@example.test", "q@example.test", "kiosk@example.test"]:
        for day in [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]:
            t = dt.datetime.combine(day, dt.time(8, rng.randint(0, 59)))
            for _ in range(rng.randint(1, 120)):
                t += dt.timedelta(seconds=rng.choice([0, 0, 1, 60, 300, 300, 300, 900, 3600]))
                sid += 1
                idle = rng.random() < 0.7
                kb = 0.0 if idle else float(rng.randint(1, 9))
                if rng.random() < 0.03:
                    kb = None
                rows.append((sid, t, user, kb, 0.0))
                if rng.random() < 0.05:
                    rows.append(rows[-1])
    rng.shuffle(rows)
    return rows


def _model(rows):
    by_day: dict = {}
    for sid, t, user, kb, ms in rows:
        if t is None or user is None:
            continue
        sod = t.hour * 3600 + t.minute * 60 + t.second
        if not 30600 <= sod <= 70200:
            continue
        by_day.setdefault((user, t.date()), []).append((t, sid, kb == 0 and ms == 0))
    out = {}
    for key, samples in by_day.items():
        samples.sort(key=lambda s: (s[0], s[1], s[2]))
        flags = [s[2] for s in samples]
        out[key] = (samples, flags)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_seconds", [1, 300, 3600])
def test_matches_sequential_model(spark, seed, bucket_seconds):
    rows = _random_log(seed)
    model = _model(rows)
    raw = raw_frame(spark, rows).repartition(5)
    got = {(r.user_name, r.work_date): r for r in activity.daily_summary(raw, bucket_seconds=bucket_seconds).collect()}
    lagged = {
        (r.user_name, r.work_date): r
        for r in activity.daily_summary(raw, lagged=True, bucket_seconds=bucket_seconds).collect()
    }
    assert set(got) == set(model)
    for key, (samples, flags) in model.items():
        span = int((samples[-1][0] - samples[0][0]).total_seconds())
        assert got[key].idle_seconds == model_idle(flags)
        assert got[key].working_seconds == span - model_idle(flags)
        assert lagged[key].idle_seconds == model_idle(flags, lagged=True)
        assert got[key].idle_seconds + got[key].working_seconds == span


@pytest.mark.parametrize("bucket_seconds", [1, 300, 3600])
def test_streaks_and_runs_match_model(spark, bucket_seconds):
    rows = [r for r in _random_log(7)]
    # Streak rows are matched by sample id, so drop copies for this check.
    seen, unique = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            unique.append(r)
    model = _model(unique)
    raw = raw_frame(spark, unique)
    streaks = {r.sample_id: r.k for r in activity.idle_streak(raw, bucket_seconds=bucket_seconds).collect()}
    runs = {}
    for r in activity.idle_runs(raw, bucket_seconds=bucket_seconds).collect():
        runs.setdefault((r.user_name, r.work_date), []).append(r)
    for key, (samples, flags) in model.items():
        assert [streaks[s[1]] for s in samples] == model_streaks(flags)
        expected = model_runs(flags)
        got = sorted(runs.get(key, []), key=lambda r: r.run_no)
        assert [r.run_no for r in got] == list(range(1, len(expected) + 1))
        assert [(r.run_start, r.run_end, r.samples) for r in got] == [
            (samples[i][0], samples[i + n - 1][0], n) for i, n in expected
        ]
        assert sum(r.idle_seconds for r in got) == model_idle(flags)


def _shuffles(frame) -> int:
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_samples_are_shuffled_once(spark):
    """Samples move by bucket and bucket rows by day; no other shuffle makes the summary dearer."""
    raw = raw_frame(spark, pattern_rows("AIIIIIA"))
    assert _shuffles(activity.daily_summary(raw)) == 2


def test_idle_runs_scan_the_samples_once(spark):
    """Runs inside a bucket and runs across buckets come out of the same pass."""
    plan = activity.idle_runs(raw_frame(spark, pattern_rows("AIIIIIA")))._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.split("\n") if "Sort [" in line and "sample_id#" in line]) == 1


def test_samples_are_sorted_by_a_number_before_the_login(spark):
    """Sorting samples by login text, or by a day that many of them share, takes most of a scan's time."""
    raw = raw_frame(spark, pattern_rows("AIIIIIA"))
    for frame in (activity.daily_summary(raw), activity.idle_streak(raw), activity.idle_runs(raw)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        sorts = [line for line in plan.split("\n") if "Sort [" in line and "sample_id#" in line]
        assert sorts and all("Sort [place#" in line for line in sorts)


def test_result_does_not_depend_on_partitioning(spark):
    rows = _random_log(11)
    a = sorted(activity.daily_summary(raw_frame(spark, rows).repartition(1)).collect())
    b = sorted(activity.daily_summary(raw_frame(spark, rows).repartition(13)).collect())
    assert a == b
