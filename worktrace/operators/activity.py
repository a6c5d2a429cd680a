"""From raw keyboard/mouse samples to one summary row per user and day.

The idle rule
-------------
Walk one user's in-office samples of one day in time order (ties by sample
id). A sample is idle when both counters are exactly 0; a missing counter
counts as activity. Every maximal run of ``n`` consecutive idle samples is
worth ``sample_seconds * n`` seconds when ``n >= min_run`` (defaults 300 s and
5) and nothing otherwise. The rule counts samples, not elapsed time, so a gap
in the log neither breaks a run nor adds to it. Working time is the span from
the first to the last sample minus idle time, and may be negative.

A lagged variant credits a sample only when the user-day has a later sample,
so a run that ends the day loses its last credit (300 s, or the whole
``min_run * sample_seconds`` when the run is exactly ``min_run`` long).

How it runs
-----------
A plain window over (user, day) would put every sample of a login into one
task, and a shared kiosk login can hold a large share of all rows. The scan is
therefore split, and every step is a window or a grouped aggregate:

0. Samples are dealt out by time bucket of ``bucket_seconds`` (1800 by
   default) per (user, day), as narrow rows. Copies of a sample (re-sent rows:
   same user, time, id and flag) collapse there into one row with a weight.
   They are counted as they are read, so a huge group of copies takes no memory.
1. Inside a bucket a running count of active samples, ``c``, labels each idle
   sample with the stretch it belongs to; grouping by ``c`` gives the bucket's
   idle stretches: the leading one (``c == 0``), the trailing one (``c`` at its
   maximum) and complete inner ones, which are credited at once. A bucket holds
   half an hour of one login, so no task holds a whole hot user-day.
2. Per (user, day) one narrow row per bucket remains, at most
   ``86400 / bucket_seconds`` of them whatever the data volume. A second
   window links the trailing stretch of one bucket through all-idle buckets to
   the leading stretch of the next bucket with activity, which closes the
   runs that cross bucket borders.

The summary takes two shuffles: samples by (date, bucket, user) and bucket
rows by (date, user). Every sample is shuffled once; for a login sampled every
300 s there are six samples to a bucket row. Times travel as seconds of the day
and become timestamps again in the result.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktrace.functions.timecols import hms_to_seconds

DEFAULT_OFFICE_START = "08:30:00"
DEFAULT_OFFICE_END = "19:30:00"
DEFAULT_MIN_RUN = 5
DEFAULT_SAMPLE_SECONDS = 300
DEFAULT_BUCKET_SECONDS = 1800
#: Copies of one sample that are written out from one row at a time.
COPIES_AT_ONCE = 10_000

USER_DAY = ["user_name", "work_date"]
SUMMARY_COLUMNS = ["user_name", "work_date", "start_time", "end_time", "idle_seconds", "working_seconds"]
SUMMARY_DDL = (
    "user_name STRING, work_date DATE, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "idle_seconds BIGINT, working_seconds BIGINT"
)


IDLE_SQL = "coalesce(keyboard = 0, false) AND coalesce(mouse = 0, false)"
_SOD_SQL = "(hour({c}) * 3600 + minute({c}) * 60 + second({c}))"
_AT_SQL = "timestampadd(SECOND, {sod}, CAST({day} AS TIMESTAMP_NTZ))"


def idle_flag() -> Column:
    """True exactly when ``keyboard`` and ``mouse`` are both 0; NULL or any other value means activity."""
    return F.expr(IDLE_SQL)


def with_idle_flag(raw: DataFrame) -> DataFrame:
    """Add a boolean ``idle`` column to every sample row, keeping all rows."""
    return raw.withColumn("idle", idle_flag())


def office_hours(
    raw: DataFrame, start: str = DEFAULT_OFFICE_START, end: str = DEFAULT_OFFICE_END
) -> DataFrame:
    """Keep samples taken from ``start`` to ``end`` (both included) after dropping rows without user or time.

    ``raw`` has ``sample_id, date_time, user_name, keyboard, mouse``. The result
    has ``sample_id, user_name, ts, keyboard, mouse`` with ``ts`` truncated to
    whole seconds. The time-of-day test is not a range on the stored column,
    so it is applied after the scan; give date ranges as plain comparisons on
    ``date_time`` before calling this to have them pushed into the scan.

    Expressions here and in the scan are written as SQL text: each is handed
    to Spark in one call, which keeps building the plan cheap.
    """
    # Dropping the fraction leaves the time of day's whole seconds unchanged, so
    # the whole-second time is rebuilt once as midnight plus those seconds.
    return _within(raw, start, end).selectExpr("sample_id", "user_name", f"{_TS_SQL} AS ts", "keyboard", "mouse")


_TS_SQL = _AT_SQL.format(sod=_SOD_SQL.format(c="date_time"), day="to_date(date_time)")


def _within(raw: DataFrame, start: str, end: str) -> DataFrame:
    """The rows of ``raw`` with a user and a time of day from ``start`` to ``end``."""
    lo, hi = hms_to_seconds(start), hms_to_seconds(end)
    sod = _SOD_SQL.format(c="date_time")
    return raw.where(f"user_name IS NOT NULL AND date_time IS NOT NULL AND {sod} BETWEEN {lo} AND {hi}")


def prepare_samples(
    raw: DataFrame, start: str = DEFAULT_OFFICE_START, end: str = DEFAULT_OFFICE_END
) -> DataFrame:
    """In-office samples as ``user_name, work_date, ts, sample_id, idle, sod``, the input of the scan.

    ``sod`` is the time of day in seconds. It is read from the stored time, so
    that a job which needs no ``ts`` never builds it.
    """
    return _within(raw, start, end).selectExpr(
        "user_name",
        "to_date(date_time) AS work_date",
        f"{_TS_SQL} AS ts",
        "sample_id",
        f"{IDLE_SQL} AS idle",
        f"{_SOD_SQL.format(c='date_time')} AS sod",
    )


def _credited(n: str, min_run: int) -> str:
    return f"(CASE WHEN {n} >= {min_run} THEN {n} ELSE 0 END)"


def _exprs(*texts: str) -> list[Column]:
    return [F.expr(t) for t in texts]


def _stage(method):
    """Build a scan stage once per scan, so results that read a stage twice
    (streaks read both samples and buckets) plan one identical subtree whose
    shuffle Spark reuses."""

    @functools.wraps(method)
    def cached(self):
        if method.__name__ not in self._built:
            self._built[method.__name__] = method(self)
        return self._built[method.__name__]

    return cached


class IdleScan:
    """The idle scan over prepared samples (copies combined, then two window levels); build once, read several results."""

    def __init__(
        self,
        samples: DataFrame,
        min_run: int = DEFAULT_MIN_RUN,
        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    ) -> None:
        if min_run < 1:
            raise ValueError("min_run must be at least 1")
        if not 1 <= bucket_seconds <= 86400:
            raise ValueError("bucket_seconds must lie in 1..86400")
        self.min_run = min_run
        self.bucket_seconds = bucket_seconds
        self.key = ["place", "work_date", "bucket", "user_name"]
        # Level 0: samples are dealt out by bucket, and copies of a sample (same
        # user, time, id and flag) collapse there into one row with a weight
        # ``w``; the scan below counts weights.
        sod = "sod" if "sod" in samples.columns else _SOD_SQL.format(c="ts")
        narrow = samples.selectExpr("user_name", "work_date", f"{sod} AS sod", "sample_id", "idle")
        # No sample lacks a day or bucket. Saying so here leaves a later join on them
        # nothing to add to one of its sides, so both read the same shuffle.
        dealt = narrow.selectExpr("*", f"CAST(sod DIV {bucket_seconds} AS INT) AS bucket")
        dealt = dealt.where("work_date IS NOT NULL AND bucket IS NOT NULL")
        dealt = dealt.selectExpr("hash(work_date, bucket, user_name) AS place", "*").repartition(*self.key)
        self.samples = dealt.groupBy(*self.key, "sod", "sample_id", "idle").agg(F.expr("count(1) AS w"))
        self._built: dict[str, DataFrame] = {}

    # Level 1: one window per (user, day, bucket). The sort before a window
    # compares its first column as a plain number and looks at the others only
    # where that is equal. ``place``, a hash of the bucket's key, tells nearly
    # all buckets apart, which keeps the sort off the login text.
    _BUCKET = "PARTITION BY place, work_date, bucket, user_name ORDER BY sod, sample_id, idle"

    @_stage
    def labelled_samples(self) -> DataFrame:
        """Weighted samples with ``c``, the running count of active samples in the bucket."""
        w = self._BUCKET
        return self.samples.selectExpr(
            "*",
            f"sum(CASE WHEN idle THEN 0 ELSE 1 END) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c",
        )

    @_stage
    def stretches(self) -> DataFrame:
        """One row per (user, day, bucket, c): an active sample and the idle samples after it."""
        return self.labelled_samples().groupBy(*self.key, "c").agg(
            *_exprs(
                "sum(w) AS n",
                "sum(CASE WHEN idle THEN w ELSE 0 END) AS n_idle",
                "min(sod) AS first_sod",
                "max(sod) AS last_sod",
            )
        )

    @_stage
    def buckets(self) -> DataFrame:
        """One narrow row per (user, day, bucket) describing its idle stretches."""
        m = self.min_run
        agg = self.stretches().groupBy(*self.key).agg(
            *_exprs(
                "max(c) AS actives",
                "sum(n) AS n",
                "min(first_sod) AS first_sod",
                "max(last_sod) AS last_sod",
                "coalesce(sum(CASE WHEN c = 0 THEN n_idle END), 0) AS lead_n",
                "max_by(n_idle, c) AS last_n_idle",
                f"coalesce(sum(CASE WHEN c > 0 THEN {_credited('n_idle', m)} END), 0) AS credited_after_active",
            )
        )
        trail_n = "CASE WHEN actives > 0 THEN last_n_idle ELSE 0 END"
        return agg.selectExpr(
            *self.key,
            "actives",
            "n",
            "first_sod",
            "last_sod",
            "lead_n",
            f"{trail_n} AS trail_n",
            f"credited_after_active - {_credited(trail_n, m)} AS inner_credited",
        )

    # Level 2: bounded number of bucket rows per (user, day).
    _DAY = "PARTITION BY work_date, user_name"
    _RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

    @_stage
    def grouped_buckets(self) -> DataFrame:
        """Bucket rows with ``grp`` (count of active buckets so far) and ``carry_in``.

        ``carry_in`` is the length of the idle run still open when the bucket
        begins, which the bucket's leading idle samples continue.
        """
        d, r = self._DAY, self._RUNNING
        b = self.buckets().selectExpr(
            "*", f"sum(CASE WHEN actives > 0 THEN 1 ELSE 0 END) OVER ({d} ORDER BY bucket {r}) AS grp"
        )
        b = b.selectExpr(
            "*",
            f"sum(CASE WHEN actives > 0 THEN trail_n ELSE n END) OVER ({d}, grp ORDER BY bucket {r}) AS carry_out",
        )
        return b.selectExpr("*", f"lag(carry_out, 1, 0) OVER ({d} ORDER BY bucket) AS carry_in")

    @_stage
    def groups(self) -> DataFrame:
        """One row per (user, day, grp): an active bucket and the all-idle buckets after it.

        ``entering`` is the run that ends in the group's active bucket (the
        previous group's open tail plus this bucket's leading idle samples);
        ``final`` is the run still open at the end of the day, on the last
        group only.
        """
        g = self.grouped_buckets().groupBy(*USER_DAY, "grp").agg(
            *_exprs(
                "min(first_sod) AS first_sod",
                "max(last_sod) AS last_sod",
                "coalesce(max(CASE WHEN actives > 0 THEN lead_n END), 0) AS head_lead_n",
                "sum(CASE WHEN actives > 0 THEN trail_n ELSE n END) AS tail_n",
                "coalesce(sum(inner_credited), 0) AS inner_credited",
            )
        )
        w = f"OVER ({self._DAY} ORDER BY grp)"
        staged = g.selectExpr(
            *USER_DAY,
            "grp",
            "first_sod",
            "last_sod",
            "inner_credited",
            "tail_n",
            f"CASE WHEN grp >= 1 THEN coalesce(lag(tail_n) {w}, 0) + head_lead_n ELSE 0 END AS entering",
            f"lead(grp) {w} IS NULL AS is_last",
        )
        return staged.selectExpr(
            *USER_DAY,
            "grp",
            "first_sod",
            "last_sod",
            "inner_credited",
            "entering",
            "CASE WHEN is_last THEN tail_n ELSE 0 END AS final",
        )

    def day_totals(self) -> DataFrame:
        """Per (user, day): first and last sample, credited idle samples and the length of the closing run."""
        m = self.min_run
        credited = f"{_credited('entering', m)} + inner_credited + {_credited('final', m)}"
        return self.groups().groupBy(*USER_DAY).agg(
            *_exprs(
                "min(first_sod) AS start_sod",
                "max(last_sod) AS end_sod",
                f"sum({credited}) AS idle_samples",
                "sum(final) AS final_run",
            )
        )

    def runs(self) -> DataFrame:
        """Every credited run: ``user_name, work_date, grp, first_sod, last_sod, samples``; ``grp`` orders a day's runs.

        A run inside a bucket is complete there and leaves it only when it is
        credited. A bucket's first and last stretch always leave it, since
        they may belong to a longer run. Each stretch but a leading one begins
        with an active sample, so counting those tells the runs of a day apart.
        """
        m = self.min_run
        # An active sample matters only where it begins the bucket's last stretch.
        stretches = (
            self.labelled_samples()
            .selectExpr(
                "*",
                "sum(CASE WHEN idle THEN 0 ELSE 1 END) OVER (PARTITION BY place, work_date, bucket, user_name) AS actives",
            )
            .where("idle OR c = actives")
            .groupBy(*self.key, "c", "actives")
            .agg(
                *_exprs(
                    "sum(CASE WHEN idle THEN w ELSE 0 END) AS n_idle",
                    "min(CASE WHEN idle THEN sod END) AS first_sod",
                    "max(CASE WHEN idle THEN sod END) AS last_sod",
                )
            )
            .where(f"c = 0 OR c = actives OR n_idle >= {m}")
        )
        grouped = stretches.selectExpr(
            *USER_DAY,
            "n_idle",
            "first_sod",
            "last_sod",
            f"sum(CASE WHEN c > 0 THEN 1 ELSE 0 END) OVER ({self._DAY} ORDER BY bucket, c {self._RUNNING}) AS grp",
        )
        runs = grouped.groupBy(*USER_DAY, "grp").agg(
            *_exprs("min(first_sod) AS first_sod", "max(last_sod) AS last_sod", "sum(n_idle) AS samples")
        )
        return runs.where(f"samples >= {m}")

    def streaks(self) -> DataFrame:
        """Per sample row: ``k``, the number of consecutive idle samples ending at it within its user-day.

        A weighted row stands for ``w`` identical samples in a row; it is
        expanded back here, the copies of an idle sample taking consecutive
        counts. It is first cut into pieces of bounded size, so any number of
        copies fits in memory.
        """
        running = f"OVER ({self._BUCKET} {self._RUNNING})"
        s = self.labelled_samples().selectExpr(
            "*", f"sum(CASE WHEN idle THEN w ELSE 0 END) {running} AS idle_weight"
        ).selectExpr(
            "*",
            f"CASE WHEN idle THEN idle_weight - coalesce(max(CASE WHEN NOT idle THEN idle_weight END) {running}, 0) "
            "ELSE 0 END AS k_local",
        )
        carry = self.grouped_buckets().select(*self.key, "carry_in")
        columns = ["sample_id", "user_name", "work_date"]
        # Nearly every row stands for one sample and is its own only copy.
        expanded = "explode(CASE WHEN w = 1 THEN array(0L) ELSE sequence({0}) END)"
        pieces = s.join(carry, self.key, "inner").selectExpr(
            *columns,
            f"{_AT_SQL.format(sod='sod', day='work_date')} AS ts",
            "idle",
            "w",
            "k_local + CASE WHEN c = 0 THEN carry_in ELSE 0 END - w AS k_before",
            f"{expanded.format(f'0L, w - 1, {COPIES_AT_ONCE}L')} AS piece",
        )
        copies = pieces.selectExpr(
            *columns, "ts", "idle", "k_before", f"{expanded.format(f'piece, least(piece + {COPIES_AT_ONCE - 1}, w - 1)')} AS copy"
        )
        return copies.selectExpr(*columns, "ts", "CAST(CASE WHEN idle THEN k_before + copy + 1 ELSE 0 END AS BIGINT) AS k")


def summarize(
    samples: DataFrame,
    lagged: bool = False,
    min_run: int = DEFAULT_MIN_RUN,
    sample_seconds: int = DEFAULT_SAMPLE_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Daily summary from prepared samples (see :func:`prepare_samples`)."""
    t = IdleScan(samples, min_run, bucket_seconds).day_totals()
    idle = f"idle_samples * {sample_seconds}"
    if lagged:
        dropped = f"CASE WHEN final_run = {min_run} THEN {min_run} WHEN final_run > {min_run} THEN 1 ELSE 0 END"
        idle = f"({idle} - ({dropped}) * {sample_seconds})"
    return t.selectExpr(
        "user_name",
        "work_date",
        f"{_AT_SQL.format(sod='start_sod', day='work_date')} AS start_time",
        f"{_AT_SQL.format(sod='end_sod', day='work_date')} AS end_time",
        f"CAST({idle} AS BIGINT) AS idle_seconds",
        f"CAST(end_sod - start_sod - {idle} AS BIGINT) AS working_seconds",
    )


def daily_summary(
    raw: DataFrame,
    lagged: bool = False,
    start: str = DEFAULT_OFFICE_START,
    end: str = DEFAULT_OFFICE_END,
    min_run: int = DEFAULT_MIN_RUN,
    sample_seconds: int = DEFAULT_SAMPLE_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Raw samples to ``user_name, work_date, start_time, end_time, idle_seconds, working_seconds``.

    One row per (user_name, work_date); user names are compared exactly and
    hosts are ignored. Repeated rows count. ``lagged`` selects the lagged idle
    credit.
    """
    return summarize(prepare_samples(raw, start, end), lagged, min_run, sample_seconds, bucket_seconds)


def idle_streak(
    raw: DataFrame,
    start: str = DEFAULT_OFFICE_START,
    end: str = DEFAULT_OFFICE_END,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per in-office sample, ``k``: consecutive idle samples ending at it (0 for an active one)."""
    return IdleScan(prepare_samples(raw, start, end), bucket_seconds=bucket_seconds).streaks()


def idle_runs(
    raw: DataFrame,
    start: str = DEFAULT_OFFICE_START,
    end: str = DEFAULT_OFFICE_END,
    min_run: int = DEFAULT_MIN_RUN,
    sample_seconds: int = DEFAULT_SAMPLE_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every credited idle run with its first and last sample, numbered per user-day in sample order.

    Only credited runs and the first and last stretch of every bucket are
    sorted by user-day; the samples stay spread by time bucket.
    """
    runs = IdleScan(prepare_samples(raw, start, end), min_run, bucket_seconds).runs()
    return runs.selectExpr(
        "user_name",
        "work_date",
        "CAST(row_number() OVER (PARTITION BY work_date, user_name ORDER BY grp) AS INT) AS run_no",
        f"{_AT_SQL.format(sod='first_sod', day='work_date')} AS run_start",
        f"{_AT_SQL.format(sod='last_sod', day='work_date')} AS run_end",
        "CAST(samples AS BIGINT) AS samples",
        f"CAST(samples * {sample_seconds} AS BIGINT) AS idle_seconds",
    )
