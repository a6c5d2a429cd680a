"""Building-block jobs without reference SQL, checked against their definitions on the test tables."""

from __future__ import annotations

import datetime as dt
import os

from worktrace.plans import operator_jobs as O


def test_column_functions_agree(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = O.format_date_time(spark, tables).collect()
    assert rows
    for r in rows:
        h, m, s = (int(x) for x in r.start_24h.split(":"))
        h12 = int(r.start_12h[:2])
        assert h12 == (h + 11) % 12 + 1 and r.start_12h[2:] == r.start_24h[2:]
        assert r.start_date == str(r.work_date)
    for r in O.epoch_seconds_job(spark, tables).limit(200).collect():
        assert r.start_again == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.start_epoch)


def test_text_field_jobs(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    for r in O.parse_timestamp(spark, tables).collect():
        if r.start_ts is not None:
            assert r.start_time[:19] == r.start_ts.strftime("%Y-%m-%d %H:%M:%S")
    for r in O.extract_fields(spark, tables).collect():
        assert (r.hours is None) == (r.minutes is None)
    seconds = [r.working_seconds for r in O.time_part_seconds(spark, tables).collect()]
    assert all(s is None or 0 <= s < 86400 for s in seconds)
    ages = O.age_from_year(spark, tables).collect()
    assert all((r.age is None) == (r.yearofbirth is None) for r in ages)
    assert all(r.age is None or r.age == 2024 - r.yearofbirth for r in ages)


def test_sort_by_aggregate_orders_users(spark, data_dir):
    rows = O.sort_by_aggregate(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = [(-r.avg_working_seconds, r.user_name) for r in rows]
    assert keys == sorted(keys)
