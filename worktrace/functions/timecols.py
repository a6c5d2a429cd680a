"""Column helpers for times of day, durations and their text forms.

Everything here is zone-free: timestamps are ``timestamp_ntz`` and every
conversion goes through calendar fields (year, month, day, hour, minute,
second) or day counts, never through the session time zone. Spark's
``date_format`` and ``timestamp_diff`` on ``timestamp_ntz`` consult the session
zone and would shift times that fall in a daylight-saving gap, so they are not
used.

Durations are signed ``bigint`` seconds. They are encoded as text or as
anchored timestamps only at the edges (see ``worktrace.operators.layouts``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

_EPOCH_DATE = _dt.date(1970, 1, 1)


def col_(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz`` (towards the past)."""
    t = col_(ts)
    micros = ((F.date_part(F.lit("SECOND"), t) - F.second(t)) * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", -micros, t)


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds after midnight of a timestamp, 0..86399, as int."""
    t = col_(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def hms_to_seconds(text: str) -> int:
    """Parse ``HH:mm:ss`` into seconds after midnight (for parameters)."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 of a date or timestamp, zone-free."""
    return F.datediff(F.to_date(col_(d)), F.lit(_EPOCH_DATE))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as UTC."""
    t = col_(ts)
    return day_number(t).cast("long") * SECONDS_PER_DAY + second_of_day(t)


def midnight(d: Column | str) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    return F.to_date(col_(d)).cast("timestamp_ntz")


def anchored(d: Column | str, seconds: Column | str) -> Column:
    """Midnight of date ``d`` plus a signed number of seconds, as ``timestamp_ntz``.

    This is how stored summaries write a duration: two hours fifteen minutes
    on 2024-03-04 is ``2024-03-04 02:15:00``; minus 300 s is
    ``2024-03-03 23:55:00``.
    """
    return F.timestamp_add("SECOND", col_(seconds), midnight(d))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (both whole-second ntz)."""
    return epoch_seconds(end) - epoch_seconds(start)


def format_hms(seconds: Column | str) -> Column:
    """Seconds 0..86399 as ``HH:mm:ss``."""
    s = col_(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def format_wrapped_hms(seconds: Column | str) -> Column:
    """Any signed seconds taken modulo one day, as ``HH:mm:ss`` (-300 reads 23:55:00)."""
    return format_hms(F.pmod(col_(seconds), F.lit(SECONDS_PER_DAY)))


def format_signed_duration(seconds: Column | str) -> Column:
    """Signed seconds as ``[-]HH:MM:SS`` with hours not wrapped (90000 reads 25:00:00)."""
    s = col_(seconds)
    a = F.abs(s)
    body = F.format_string("%02d:%02d:%02d", F.floor(a / 3600), F.floor(a / 60) % 60, a % 60)
    return F.when(s < 0, F.concat(F.lit("-"), body)).otherwise(body)


def format_datetime(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    t = col_(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
    )


def clock12_hour(hour: Column) -> Column:
    """Hour on a 12-hour clock: 0 and 12 read 12, 13..23 read 1..11."""
    return (hour + 11) % 12 + 1


def format_clock12(seconds_of_day: Column | str) -> Column:
    """Seconds after midnight as ``hh:mm:ss`` on a 12-hour clock, without AM/PM."""
    s = col_(seconds_of_day)
    return F.format_string(
        "%02d:%02d:%02d", clock12_hour(F.floor(s / 3600)), F.floor(s / 60) % 60, s % 60
    )


def clock12_seconds(seconds_of_day: Column | str) -> Column:
    """The value ``hh*3600 + mm*60 + ss`` read back from the 12-hour text of a time."""
    s = col_(seconds_of_day)
    return clock12_hour(F.floor(s / 3600)) * 3600 + s % 3600


def decimal_hours(seconds: Column | str) -> Column:
    """Seconds as fractional hours, ``(h*3600 + m*60 + s) / 3600``."""
    return col_(seconds).cast("double") / 3600.0


# Text forms accepted when reading stored values back, as they stand in SQL text.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\\z"
TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z"


def parse_datetime_sql(text: str, keep_fraction: bool = False) -> str:
    """SQL for :func:`parse_datetime_text` over the SQL expression ``text``."""

    def field(pos: int, length: int) -> str:
        return f"try_cast(substring({text}, {pos}, {length}) AS INT)"

    hour, minute, sec = field(12, 2), field(15, 2), field(18, 2)
    seconds = f"CAST({sec} AS DECIMAL(8,6))"
    if keep_fraction:
        frac = f"try_cast(CASE WHEN length({text}) > 19 THEN concat('0', substring({text}, 20, 7)) END AS DECIMAL(8,6))"
        seconds = f"CAST({sec} + coalesce({frac}, 0) AS DECIMAL(8,6))"
    return (
        f"CASE WHEN {text} RLIKE '{DATETIME_TEXT}' AND {hour} < 24 AND {minute} < 60 AND {sec} < 60 "
        f"THEN try_make_timestamp_ntz({field(1, 4)}, {field(6, 2)}, {field(9, 2)}, {hour}, {minute}, {seconds}) END"
    )


def parse_datetime_text(text: str, keep_fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (a column name or SQL expression) to ``timestamp_ntz``.

    Anything else gives NULL: impossible dates and times (2023-02-30,
    25:00:00), empty values and markers such as ``NaT``. The fraction (up to
    six digits) is dropped unless ``keep_fraction``. After one pattern test
    the fields are fixed-width substrings.
    """
    return F.expr(parse_datetime_sql(text, keep_fraction))


def parse_time_sql(text: str) -> str:
    """SQL for :func:`parse_time_text` over the SQL expression ``text``."""
    h, m, s = (f"try_cast(substring({text}, {pos}, 2) AS INT)" for pos in (1, 4, 7))
    return f"CASE WHEN {text} RLIKE '{TIME_TEXT}' AND {h} < 24 AND {m} < 60 AND {s} < 60 THEN {h} * 3600 + {m} * 60 + {s} END"


def parse_time_text(text: str) -> Column:
    """Parse ``HH:mm:ss[.ffffff]`` text into whole seconds after midnight; NULL when it is not one."""
    return F.expr(parse_time_sql(text))


def parse_date_sql(text: str) -> str:
    """SQL for :func:`parse_date_text` over the SQL expression ``text``."""
    return f"CASE WHEN {text} RLIKE '{DATE_TEXT}' THEN try_to_date({text}, 'yyyy-M-d') END"


def parse_date_text(text: str) -> Column:
    """Parse ``yyyy-M-d`` text (one- or two-digit month and day) to a date; NULL if not a real date."""
    return F.expr(parse_date_sql(text))


# The same helpers as SQL text, for building a whole expression in one call
# (``selectExpr``/``F.expr``). Arguments are SQL expressions, e.g. column names.


def sod_sql(ts: str) -> str:
    """Whole seconds after midnight of a timestamp."""
    return f"(hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}))"


def epoch_sql(ts: str) -> str:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as UTC, zone-free."""
    return f"(CAST(datediff(to_date({ts}), DATE'1970-01-01') AS BIGINT) * 86400 + {sod_sql(ts)})"


def anchored_sql(day: str, seconds: str) -> str:
    """Midnight of ``day`` plus signed ``seconds``, as ``timestamp_ntz``."""
    return f"timestampadd(SECOND, {seconds}, CAST(to_date({day}) AS TIMESTAMP_NTZ))"


def floor_div_sql(num: str, den: str) -> str:
    """Exact floor of ``num / den`` for integers with ``den > 0``."""
    return f"CAST((({num}) - pmod({num}, {den})) DIV ({den}) AS BIGINT)"


def trunc_div_sql(num: str, den: str) -> str:
    """Exact ``num / den`` truncated toward zero for integers with ``den > 0``."""
    return f"(CASE WHEN ({num}) < 0 THEN -{floor_div_sql(f'abs({num})', den)} ELSE {floor_div_sql(num, den)} END)"


def clock12_hour_sql(seconds_of_day: str) -> str:
    """Hour on a 12-hour clock (0 and 12 read 12) of seconds after midnight."""
    return f"((CAST(({seconds_of_day}) DIV 3600 AS INT) + 11) % 12 + 1)"


def format_clock12_sql(seconds_of_day: str) -> str:
    """Seconds after midnight as ``hh:mm:ss`` on a 12-hour clock."""
    s = seconds_of_day
    return f"format_string('%02d:%02d:%02d', {clock12_hour_sql(s)}, CAST((({s}) DIV 60) % 60 AS INT), CAST(({s}) % 60 AS INT))"


def clock12_seconds_sql(seconds_of_day: str) -> str:
    """``hh*3600 + mm*60 + ss`` read back from the 12-hour text of a time."""
    return f"({clock12_hour_sql(seconds_of_day)} * 3600 + ({seconds_of_day}) % 3600)"


def signed_duration_sql(seconds: str) -> str:
    """Signed seconds as ``[-]HH:MM:SS`` with hours not wrapped."""
    a = f"abs({seconds})"
    return (
        f"concat(CASE WHEN ({seconds}) < 0 THEN '-' ELSE '' END, "
        f"format_string('%02d:%02d:%02d', {a} DIV 3600, ({a} DIV 60) % 60, {a} % 60))"
    )
