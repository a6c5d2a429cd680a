"""Word counting over text lines and reduction of partial counts.

White space is every character with the Unicode White_Space property plus the
information separators U+001C..U+001F (what Python's ``str.split()`` splits
on). The zero-width space U+200B is not white space. Tokens are lower-cased one
by one with the full Unicode default mapping, so ``İ`` becomes ``i̇`` and a
final capital sigma becomes ``ς``; punctuation stays inside tokens.

Counting is a plain ``groupBy(word)``: Spark combines counts inside every
partition before the shuffle, so a very frequent word costs one partial row
per partition, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode White_Space plus the four information separators.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_STRIP = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_VALID_COUNT = r"^[+-]?[0-9]+\z"


def strip_white_space(c):
    """Remove white space (as above) from both ends of a string column."""
    return F.regexp_replace(c, _STRIP, "")


def tokenize(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based within its line) and ``token``."""
    pieces = F.filter(F.split(F.col(text), WHITE_SPACE_CLASS + "+"), lambda p: p != "")
    return lines.select(*keep, F.posexplode(pieces).alias("pos", "piece")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), F.lower("piece").alias("token")
    )


def count_words(tokens: DataFrame, token: str = "token") -> DataFrame:
    """``Words, Counts`` per distinct token (unordered)."""
    return tokens.groupBy(F.col(token).alias("Words")).agg(F.count(F.lit(1)).alias("Counts"))


def order_counts(counts: DataFrame) -> DataFrame:
    """Most frequent first, ties by word in code-point order."""
    return counts.orderBy(F.col("Counts").desc(), F.col("Words").asc())


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Lower-cased white-space tokens of all lines with their counts, most frequent first."""
    return order_counts(count_words(tokenize(lines, text, keep=())))


def scan_key_value(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Split each stripped line at its first tab into ``word`` and ``count`` text; lines without a tab go."""
    stripped = strip_white_space(F.col(text))
    parts = F.split(stripped, "\t", 2)
    return (
        lines.select(*keep, stripped.alias("_s"), parts.alias("_p"))
        .where(F.instr(F.col("_s"), "\t") > 0)
        .select(*keep, F.col("_p")[0].alias("word"), F.col("_p")[1].alias("count"))
    )


def sum_counts(pairs: DataFrame) -> DataFrame:
    """Sum valid integer counts per word; malformed counts are skipped. Most frequent first.

    A count is valid when, stripped of white space, it is an optional sign
    followed by ASCII digits. A count or a sum too large for the result fails
    the run with the word in its message; it is never left out.
    """
    c = strip_white_space(F.col("count"))
    too_large = F.raise_error(F.concat(F.lit("the counts of this word do not fit in 64 bits: "), "word"))
    exact = F.coalesce(F.regexp_replace(c, r"^\+", "").try_cast("decimal(28,0)"), too_large.cast("decimal(28,0)"))
    valid = pairs.where(c.rlike(_VALID_COUNT)).select("word", exact.alias("n"))
    sums = valid.groupBy("word").agg(F.sum("n").alias("n"))
    total = F.coalesce(F.col("n").try_cast("long"), too_large.cast("long"))
    return order_counts(sums.select(F.col("word").alias("Words"), total.alias("Counts")))
