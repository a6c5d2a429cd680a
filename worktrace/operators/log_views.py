"""Views of the raw activity log: silences, stretches of work, occupancy of the office, and an account of every file.

None of them puts all samples of a login into one task. Samples are first
combined per slot of time, inside every partition before the shuffle, and
windows run over those slots. Their number depends on the time covered, not on
how many samples a shared login sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.functions.timecols import epoch_sql, hms_to_seconds
from worktrace.operators.activity import DEFAULT_OFFICE_END, DEFAULT_OFFICE_START, IDLE_SQL, prepare_samples

#: The shortest idle time that earns credit: five samples of 300 seconds.
DEFAULT_BREAK_SECONDS = 1500

_SECOND_OF_DAY = "(hour(date_time) * 3600 + minute(date_time) * 60 + second(date_time))"


def _at_second(seconds: str) -> str:
    return f"timestampadd(SECOND, {seconds}, CAST(to_date(date_time) AS TIMESTAMP_NTZ))"


def log_gaps(
    raw: DataFrame,
    min_gap: int = DEFAULT_BREAK_SECONDS,
    start: str = DEFAULT_OFFICE_START,
    end: str = DEFAULT_OFFICE_END,
) -> DataFrame:
    """Silences of at least ``min_gap`` seconds between two in-office samples of one user and day.

    Returns ``user_name, work_date, gap_start, gap_end, gap_seconds``. Two
    samples in one slot of ``min_gap`` seconds are closer than that, so the
    first and last sample of each slot tell all gaps.
    """
    if min_gap < 1:
        raise ValueError("min_gap must be at least 1 second")
    slots = (
        prepare_samples(raw, start, end)
        .groupBy("work_date", F.expr(f"sod DIV {min_gap}").alias("slot"), "user_name")
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last"))
        .selectExpr("*", "lag(last) OVER (PARTITION BY work_date, user_name ORDER BY slot) AS gap_start")
    )
    gaps = slots.selectExpr(
        "user_name", "work_date", "gap_start", "gap_end", f"{epoch_sql('gap_end')} - {epoch_sql('gap_start')} AS gap_seconds"
    )
    return gaps.where(f"gap_seconds >= {min_gap}")


def work_stretches(raw: DataFrame, min_break: int = DEFAULT_BREAK_SECONDS) -> DataFrame:
    """Each user's stretches of active samples that follow each other within less than ``min_break`` seconds.

    Returns ``user_name, stretch_start, stretch_end, stretch_seconds``. Samples
    of any time of day and any host count; idle and missing samples make a
    break alike, and midnight makes none.
    """
    if min_break < 1:
        raise ValueError("min_break must be at least 1 second")
    active = raw.where(f"user_name IS NOT NULL AND date_time IS NOT NULL AND NOT ({IDLE_SQL})")
    active = active.selectExpr("user_name", f"{_at_second(_SECOND_OF_DAY)} AS ts")
    slots = active.groupBy("user_name", F.expr(f"floor({epoch_sql('ts')} / {min_break})").alias("slot"))
    slots = slots.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = "OVER (PARTITION BY user_name ORDER BY slot)"
    slots = slots.selectExpr("*", f"lag(last) {in_order} AS before").selectExpr(
        "*", f"sum(CASE WHEN {epoch_sql('first')} - {epoch_sql('before')} < {min_break} THEN 0 ELSE 1 END) {in_order} AS stretch"
    )
    stretches = slots.groupBy("user_name", "stretch").agg(F.min("first").alias("stretch_start"), F.max("last").alias("stretch_end"))
    seconds = f"{epoch_sql('stretch_end')} - {epoch_sql('stretch_start')} AS stretch_seconds"
    return stretches.selectExpr("user_name", "stretch_start", "stretch_end", seconds)


def office_occupancy(raw: DataFrame, slot_seconds: int = 1800) -> DataFrame:
    """How many users, active users and hosts each slot of ``slot_seconds`` saw, counted exactly.

    Returns ``slot_start, users, active_users, hosts`` for every slot with a
    sample that has a user and a time. Slots begin at midnight and at multiples
    of their length. Users and hosts are made distinct together, by slot and
    name, so all three counts take one pass.
    """
    if slot_seconds < 1:
        raise ValueError("slot_seconds must be at least 1")
    start = _at_second(f"{_SECOND_OF_DAY} DIV {slot_seconds} * {slot_seconds}")
    names = f"""explode(array(
        named_struct('kind', 'user', 'name', user_name, 'active', NOT ({IDLE_SQL})),
        named_struct('kind', 'host', 'name', host, 'active', false))) AS seen"""
    seen = raw.where("user_name IS NOT NULL AND date_time IS NOT NULL").selectExpr(f"{start} AS slot_start", names)
    seen = seen.where("seen.name IS NOT NULL").groupBy("slot_start", "seen.kind", "seen.name").agg(F.bool_or("seen.active").alias("active"))
    return seen.groupBy("slot_start").agg(
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if("active").alias("active_users"),
        F.count_if(F.col("kind") == "host").alias("hosts"),
    )


def log_file_audit(raw: DataFrame, start: str = DEFAULT_OFFICE_START, end: str = DEFAULT_OFFICE_END) -> DataFrame:
    """Account for every row of each log file: used by the daily summary, left out and why, or sent again.

    Returns ``source_file, samples, no_user_or_time, outside_hours, used,
    no_counter, resent``; the three in the middle add up to ``samples``.
    Distinct samples are counted by file and sample id, so one very large file
    is spread over many tasks.
    """
    lo, hi = hms_to_seconds(start), hms_to_seconds(end)
    marked = raw.selectExpr(
        "source_file",
        "sample_id",
        "user_name IS NOT NULL AND date_time IS NOT NULL AS known",
        f"coalesce({_SECOND_OF_DAY} BETWEEN {lo} AND {hi}, false) AS inside",
        "keyboard IS NULL OR mouse IS NULL AS no_counter",
    )
    return marked.groupBy("source_file").agg(
        F.count("*").alias("samples"),
        F.count_if(F.expr("NOT known")).alias("no_user_or_time"),
        F.count_if(F.expr("known AND NOT inside")).alias("outside_hours"),
        F.count_if(F.expr("known AND inside")).alias("used"),
        F.count_if(F.expr("known AND inside AND no_counter")).alias("no_counter"),
        (F.count("*") - F.count_distinct("sample_id")).alias("resent"),
    )
