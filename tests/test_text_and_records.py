"""Tokens, word counts, partial-count reduction and the comma-separated record formats."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from worktrace.operators import words

# Made-up note lines with tricky separators, casing and scripts.
LINES = [
    "The the  THE, cat",
    "",
    "   ",
    "a\tb c d　e\u001ff​g",
    "İstanbul ΟΔΟΣ ΣΑΣ",
    "trailing space ",
    "x" * 50 + " " + "y",
    "naïve CAFÉ café",
]


def _python_tokens(line: str) -> list[str]:
    # str.split() splits on the same white space: Unicode White_Space plus U+001C..U+001F.
    return [t.lower() for t in line.split()]


def _lines(spark, lines):
    return spark.createDataFrame([("f.txt", i + 1, s) for i, s in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")


def test_tokenize_matches_python(spark):
    got = {}
    for r in words.tokenize(_lines(spark, LINES)).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.token))
    for i, line in enumerate(LINES, start=1):
        want = list(enumerate(_python_tokens(line), start=1))
        assert sorted(got.get(i, [])) == want, line


def test_word_count_order_and_example(spark):
    rows = words.word_count(_lines(spark, LINES).select("line")).collect()
    counts = Counter(t for line in LINES for t in _python_tokens(line))
    assert {r.Words: r.Counts for r in rows} == dict(counts)
    keys = [(-r.Counts, r.Words) for r in rows]
    assert keys == sorted(keys)
    assert [(r.Words, r.Counts) for r in rows[:2]] == [("café", 2), ("the", 2)]


def test_word_count_on_the_text_table_matches_python(spark, data_dir):
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, "sf0.01", "text_lines.parquet")).to_pydict()
    want = Counter(t for line in table["line"] for t in _python_tokens(line))
    got = words.word_count(spark.read.parquet(os.path.join(data_dir, "sf0.01", "text_lines.parquet"))).collect()
    assert {r.Words: r.Counts for r in got} == dict(want)


def _pairs(spark, lines):
    return spark.createDataFrame([("m", s) for s in lines], "file_name STRING, line STRING")


def test_scan_key_value_and_sum_counts(spark):
    # Made-up partial-count lines for the test, some deliberately malformed.
    lines = ["a\t2", "a\t3", "b\tx", "c", "  d\t+4  ", "e\t3.5", "f\t1e3", "g\t\t1", "h\t", "a\t-1", "\t7"]
    kv = [tuple(r) for r in words.scan_key_value(_pairs(spark, lines)).collect()]
    assert ("m", "g", "\t1") in kv and ("m", "d", "+4") in kv
    # Stripping removes a trailing or leading tab, which leaves "h" and "7" without one.
    assert {w for _, w, _ in kv} == {"a", "b", "d", "e", "f", "g"}
    got = {r.Words: r.Counts for r in words.sum_counts(words.scan_key_value(_pairs(spark, lines), keep=())).collect()}
    assert got == {"a": 4, "d": 4, "g": 1}


def test_white_space_class_is_unicode_white_space():
    pattern = re.compile("[" + "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "]")
    assert pattern.match("​") is None
    assert pattern.match("\u001f") and pattern.match("　")
