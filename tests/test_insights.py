"""Search index, employee updates, layout files and log views on small made-up inputs, and the index against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import pattern_rows, raw_frame
from worktrace.operators import activity, log_views, pseudonyms, rankings, text_index, workdays
from worktrace.plans import insight_jobs
from worktrace.session import read_table
from worktrace.sources.archive import add_to_archive, read_archive


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_plain_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    count, lines = defaultdict(int), defaultdict(set)
    for row in pq.read_table(os.path.join(tables, "text_lines.parquet")).to_pylist():
        for word in row["line"].split():
            count[word.lower(), row["file_name"]] += 1
            lines[word.lower(), row["file_name"]].add(row["line_no"])
    files = defaultdict(int)
    for word, _ in count:
        files[word] += 1
    got = {(r.token, r.file_name): (r.occurrences, r.lines, r.files) for r in insight_jobs.text_index(spark, tables).collect()}
    assert got == {k: (n, sorted(lines[k]), files[k[0]]) for k, n in count.items()}


def test_lines_that_hold_all_words(spark):
    rows = [("a", 1, "The cat"), ("a", 2, "the dog the"), ("a", 3, "dog, cat"), ("b", 7, "the THE dog"), ("c", 1, "the"), ("c", 2, "dog")]
    index = text_index.build_index(spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING"))
    find = lambda *words: {r.file_name: (r.lines, r.occurrences) for r in text_index.find_lines(index, list(words)).collect()}
    assert find("The", "dog") == {"a": ([2], 4), "b": ([7], 3)}
    assert find("cat") == {"a": ([1, 3], 2)}
    assert find("dog", "bird") == {} and find() == {}


def test_gaps_are_found_across_slots(spark):
    times = ["09:00:00", "09:24:59", "09:50:00", "09:50:00", "10:14:59", "12:00:00"]
    rows = [(i, dt.datetime.fromisoformat(f"2024-03-04 {t}"), "u", 0.0, 0.0) for i, t in enumerate(times)]
    gaps = lambda least: [(str(r.gap_start.time()), r.gap_seconds) for r in log_views.log_gaps(raw_frame(spark, rows), least).orderBy("gap_start").collect()]
    assert gaps(1500) == [("09:24:59", 1501), ("10:14:59", 6301)]
    assert gaps(1499) == [("09:00:00", 1499), ("09:24:59", 1501), ("09:50:00", 1499), ("10:14:59", 6301)]
    assert len(gaps(1)) == 4
    with pytest.raises(ValueError):
        gaps(0)


def test_stretches_pass_midnight(spark):
    night = pattern_rows("AAIIIIIAA", start=dt.time(23, 40)) * 2
    got = [(str(r.stretch_start), r.stretch_seconds) for r in log_views.work_stretches(raw_frame(spark, night)).orderBy("stretch_start").collect()]
    assert got == [("2024-03-04 23:40:00", 300), ("2024-03-05 00:15:00", 300)]
    assert log_views.work_stretches(raw_frame(spark, night), 1801).count() == 1


def test_shifted_working_times_have_the_same_unusual_days(spark):
    worked = [100, 110, 90, 105, 95, 900, 100, 130]
    days = lambda shift: spark.createDataFrame(
        [("u", dt.date(2024, 3, 1 + i), w + shift) for i, w in enumerate(worked)] + [("two", dt.date(2024, 3, 1), 0), ("two", dt.date(2024, 3, 2), 9999)],
        "user_name STRING, work_date DATE, working_seconds BIGINT",
    )
    found = [[r.work_date.day for r in workdays.unusual_days(days(shift)).collect()] for shift in (0, -5000)]
    assert found == [[6], [6]]


def test_copies_of_a_sample_are_counted_in_pieces(spark, monkeypatch):
    """A sample sent again many times continues the count with every copy."""
    rows = pattern_rows("AIIA")
    rows = rows[:2] + [rows[2]] * 23 + rows[3:] * 5
    monkeypatch.setattr(activity, "COPIES_AT_ONCE", 4)
    got = activity.idle_streak(raw_frame(spark, rows)).collect()
    assert sorted(r.k for r in got) == [0] * 6 + list(range(1, 25))


def test_an_archive_is_the_same_after_loads_in_any_order(spark, data_dir, scratch):
    """Loads that overlap and repeat give the table of one load, and set each unusable sample aside once."""
    raw = read_table(spark, os.path.join(data_dir, "odd"), "activity_samples")
    parts = [raw.where("source_file > 'usrlog_2024-04'"), raw.where("sample_id % 3 = 0"), raw, raw]
    contents = []
    for name, loads in {"once": [raw], "often": parts}.items():
        root = os.path.join(scratch, name)
        for load in loads:
            add_to_archive(load, root)
        aside = spark.read.parquet(f"{root}/set_aside")
        contents.append((sorted(map(str, read_archive(spark, root).collect())), sorted(map(str, aside.collect()))))
    assert contents[0] == contents[1] and contents[0][1]
    assert sum(map(len, contents[0])) == raw.select("sample_id").distinct().count()


def test_codes_hide_names_and_keep_working_times(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "activity_samples")
    key = b"made up for this test"
    coded = pseudonyms.pseudonymize(raw, key)
    code = lambda column, name: name if name is None else hmac.new(key, f"{column}:{name}".encode(), hashlib.sha256).hexdigest()
    want = [(r.sample_id, code("host", r.host), code("user_name", r.user_name)) for r in raw.collect()]
    assert sorted(map(str, want)) == sorted(str((r.sample_id, r.host, r.user_name)) for r in coded.collect())
    times = lambda table, name: sorted((name(r[0]), *r[1:]) for r in activity.daily_summary(table).collect())
    assert times(coded, str) == times(raw, lambda user: code("user_name", user))
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(raw, b"short")
    long_key = b"k" * 100
    row = spark.createDataFrame([("ü",)], "host STRING")
    got = pseudonyms.pseudonymize(row, long_key, ("host",)).first().host
    assert got == hmac.new(long_key, "host:ü".encode(), hashlib.sha256).hexdigest()


def test_means_closer_than_a_double_tells_are_ranked(spark):
    """Two means of large counts that are equal as doubles."""
    ddl = "user_name STRING, working_minutes BIGINT, idle_minutes BIGINT"
    store = spark.createDataFrame([("a", 2**60, 0), ("b", 2**60 + 1, 0), ("c", 1, 0), ("c", 2, 0)], ddl)
    assert [r.user_name for r in rankings.top_users(store).collect()] == ["b", "a", "c"]
    assert [r.user_name for r in rankings.top_users(store, highest=False).collect()] == ["c", "a", "b"]
