"""A search index over text files: for each word the files and lines that hold it, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.operators.words import tokenize


def build_index(lines: DataFrame, text: str = "line") -> DataFrame:
    """``token, file_name, occurrences, lines, files`` for every word and file that holds it.

    ``lines`` has ``file_name``, ``line_no`` and the text. Words are those of
    :func:`worktrace.operators.words.tokenize`. ``lines`` of the result lists
    the distinct line numbers in ascending order; ``files`` counts the files
    that hold the word.

    Occurrences are combined per word, file and line first, inside every
    partition before the shuffle. A word that all files share is therefore
    spread by file and line, and only its counts come together.
    """
    by_line = tokenize(lines, text).groupBy("token", "file_name", "line_no").agg(F.count("*").alias("n"))
    by_file = by_line.groupBy("token", "file_name")
    postings = by_file.agg(F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("lines"))
    # Counting files from the same sums lets Spark reuse the shuffle by line.
    files = by_file.agg(F.sum("n").alias("n")).groupBy("token").agg(F.count_if(F.col("n") > 0).alias("files"))
    return postings.join(files, "token")


def find_lines(index: DataFrame, words: list[str]) -> DataFrame:
    """``file_name, lines, occurrences`` of the files in which some line holds all of ``words``.

    Case does not matter. ``lines`` are those lines; ``occurrences`` counts the
    words in the whole file. No words give no files.
    """
    wanted = sorted({w.lower() for w in words})
    held = index.where(F.col("token").isin(wanted)).groupBy("file_name")
    found = held.agg(F.collect_list("lines").alias("each"), F.sum("occurrences").alias("occurrences"))
    common = F.aggregate(F.slice("each", 2, max(1, len(wanted))), F.col("each")[0], F.array_intersect)
    found = found.where(F.size("each") == len(wanted)).select("file_name", common.alias("lines"), "occurrences")
    return found.where("size(lines) > 0")
