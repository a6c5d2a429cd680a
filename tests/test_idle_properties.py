"""Property checks of the idle scan on generated logs (made-up users and samples)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from worktrace.operators import activity
from tests.helpers import model_idle, raw_frame

STEP = st.sampled_from([0, 1, 60, 299, 300, 300, 300, 301, 900, 7200])
SAMPLE = st.tuples(STEP, st.booleans(), st.integers(min_value=1, max_value=3))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.lists(SAMPLE, min_size=1, max_size=60), min_size=1, max_size=4),
    bucket_seconds=st.sampled_from([1, 7, 60, 300, 3600]),
)
def test_scan_matches_model_for_any_log(spark, days, bucket_seconds):
    rows, model, sid = [], {}, 0
    for i, samples in enumerate(days):
        user = f"user{i % 2}@example.test"
        day = dt.date(2024, 3, 4) + dt.timedelta(days=i)
        t = dt.datetime.combine(day, dt.time(8, 30))
        flags, times = [], []
        for step, idle, copies in samples:
            t = min(t + dt.timedelta(seconds=step), dt.datetime.combine(day, dt.time(19, 30)))
            sid += 1
            for _ in range(copies):
                rows.append((sid, t, user, 0.0 if idle else 2.0, 0.0))
                flags.append(idle)
                times.append(t)
        model[(user, day)] = (flags, int((times[-1] - times[0]).total_seconds()))
    raw = raw_frame(spark, rows)
    got = {(r.user_name, r.work_date): r for r in activity.daily_summary(raw, bucket_seconds=bucket_seconds).collect()}
    lag = {(r.user_name, r.work_date): r for r in activity.daily_summary(raw, True, bucket_seconds=bucket_seconds).collect()}
    assert set(got) == set(model)
    for key, (flags, span) in model.items():
        assert got[key].idle_seconds == model_idle(flags)
        assert got[key].working_seconds == span - model_idle(flags)
        assert lag[key].idle_seconds == model_idle(flags, lagged=True)
