"""Files, the embedded database, the warehouse load and the streaming refreshes, on files the tests write."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from worktrace.operators import words
from worktrace.plans import activity_jobs, text_jobs
from worktrace.session import default_checkpoint_dir
from worktrace.sources import  sinks, warehouse
from tests.helpers import pattern_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _write_log(folder: str, name: str, rows: list[tuple], header: str = "DateTime,user_name,keyboard,mouse") -> None:
    os.makedirs(folder, exist_ok=True)
    cols = header.split(",")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for sid, t, user, kb, ms in rows:
            values = {
                "sample_id": str(sid),
                "DateTime": t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
                "user_name": user,
                "keyboard": "" if kb is None else str(kb),
                "mouse": "" if ms is None else str(ms),
                "host": "pc-1",
            }
            f.write(",".join(values[c] for c in cols) + "\n")


def _day_rows(day: dt.date, user: str, pattern: str, first_id: int) -> list[tuple]:
    return pattern_rows(pattern, user=user, day=day, first_id=first_id)


def test_log_folder_to_csv_summary_and_no_overwrite(spark, scratch):
    logs = os.path.join(scratch, "logs")
    day1, day2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    _write_log(logs, "usrlog_2024-03-04.csv", _day_rows(day1, "a@example.test", "AIIIIIA", 1))
    _write_log(logs, "usrlog_2024-03-05.csv", _day_rows(day2, "a@example.test", "AIIIII", 20))
    out = os.path.join(scratch, "summary")
    got = {(r.user_name, r.work_date): r for r in activity_jobs.summarize_log_folder(spark, logs, out).collect()}
    assert got[("a@example.test", day1)].idle_seconds == 1500
    assert got[("a@example.test", day2)].idle_seconds == 1500
    with pytest.raises(AnalysisException):
        activity_jobs.summarize_log_folder(spark, logs, out)


def test_ordered_csv_keeps_rank_order(spark, scratch):
    df = spark.createDataFrame([(f"u{i:03d}", i % 7) for i in range(300)], "user_name STRING, v INT").repartition(9)
    out = os.path.join(scratch, "ordered")
    sinks.write_ordered_csv(df, out, ["v", "user_name"])
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    want = sorted(((i % 7, f"u{i:03d}") for i in range(300)))
    assert lines[0] == "user_name,v"
    assert lines[1:] == [f"{u},{v}" for v, u in want]


def test_text_job_output_is_the_latest_run(spark, scratch):
    src = os.path.join(scratch, "notes")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("one\n\ntwo two\none\n")
    out = os.path.join(scratch, "copy")
    first = text_jobs.text_job(spark, src, out)
    second = text_jobs.text_job(spark, src, out)
    assert first != second and os.path.isdir(first.replace("file:", ""))
    got = sorted(r.line for r in text_jobs.read_text_job_output(spark, out).collect())
    assert got == sorted(["one", "", "two two", "one"])
    text_jobs.text_job(spark, src, out, transform=lambda df: df.where("value != ''"))
    assert text_jobs.read_text_job_output(spark, out).count() == 3


def test_people_load_appends_to_orc(spark, scratch):
    src = os.path.join(scratch, "people")
    os.makedirs(src)
    with open(os.path.join(src, "p.csv"), "w", encoding="utf-8") as f:
        # Made-up people records for the test.
        f.write("Ann,Roe,1990,Elm St,12345\nBo,Li,x,Oak,1\n")
    suffix = uuid.uuid4().hex[:8]
    orc_dir = os.path.join(scratch, "orc")
    args = (spark, src, f"ext_{suffix}", f"orc_{suffix}", dt.date(2024, 1, 1), orc_dir)
    warehouse.load_people(*args)
    warehouse.load_people(*args)
    got = sorted(tuple(r) for r in spark.table(f"orc_{suffix}").collect())
    assert got == sorted([("Ann Roe", 1990, 34, "Elm St", 12345), ("Bo Li", None, None, "Oak", 1)] * 2)


def test_people_from_a_second_folder_replace_the_view(spark, scratch):
    name = f"ext_{uuid.uuid4().hex[:8]}"
    for who in ("Ann", "Bo"):
        folder = os.path.join(scratch, who)
        os.makedirs(folder)
        with open(os.path.join(folder, "p.csv"), "w", encoding="utf-8") as f:
            f.write(f"{who},Roe,1990,Elm St,12345\n")  # made-up people records for the test
        assert [r.first_name for r in warehouse.declare_people_table(spark, name, folder).collect()] == [who]
        assert [tuple(r) for r in spark.newSession().table(name).collect()] == [(who, "Roe", 1990, "Elm St", 12345)]


def test_another_kind_of_table_is_not_redirected(spark, scratch):
    name = f"ext_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name}_lines (value STRING) USING parquet LOCATION '{scratch}/other'")
    with pytest.raises(ValueError, match="not an external text table"):
        warehouse.declare_people_table(spark, name, scratch)


def test_large_counts_are_summed_or_fail_with_the_word(spark):
    pairs = spark.createDataFrame([("v", "9223372036854775806"), ("v", "1"), ("w", "x")], "word STRING, count STRING")
    assert [tuple(r) for r in words.sum_counts(pairs).collect()] == [("v", 2**63 - 1)]
    with pytest.raises(Exception, match="do not fit in 64 bits: v"):
        words.sum_counts(pairs.union(spark.createDataFrame([("v", "1")], pairs.schema))).collect()


def test_a_cluster_must_name_its_shared_folder():
    assert os.path.isdir(default_checkpoint_dir("local[4]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_checkpoint_dir("spark://host:7077")
