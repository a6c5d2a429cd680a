"""Collocations: phrases whose parts occur together more often than their own frequencies suggest.

Only the longest windows are counted: from every word on, up to five words of the same piece of text,
padded where the piece ends. One ROLLUP over the five columns then sums ever shorter beginnings,
which gives the frequency of every phrase of one to five words without counting each length apart.

A phrase can only be frequent if all shorter ones in it are. Two passes over the texts first count
pairs and then triples of neighbouring words by hash, and windows end before one that is too rare, so
most of them shrink to a word or two before anything is shuffled. The filters that carry this have a
fixed size. On a corpus that fills them, fewer windows shrink, and the counts stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import settle, text_slices
from worktrace.llm.hashing import mix, run_hashes, word_hashes

#: Most words of a phrase.
LONGEST = 5
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: A-Z become a-z, marks and line breaks that end a piece a line feed, and tabs a space.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Word runs that are counted beforehand.
CHECKED = (2, 3)
#: Hash values that they are counted by, and bits of the filter of frequent ones (16 MB each).
RUN_HASHES, FILTER_BITS = 1 << 40, 1 << 27
#: Bits that one row of the filter holds.
BITMAP = 32_768
#: Most languages whose word totals are sent to all tasks.
SENT_TO_ALL = 5_000
#: Phrases of one language ranked by one task before the best are brought together.
RANKED_TOGETHER = 100_000


def _later(flags: np.ndarray, k: int) -> np.ndarray:
    """For every word the flag of the one ``k`` words on, false where there is none."""
    return np.concatenate([flags[k:], np.zeros(min(k, len(flags)), bool)])


class _Pieces:
    """The words of several texts in a row: their hashes, places in ``data``, texts and languages."""

    def __init__(self, texts: list[str], langs: pa.Array):
        coded = [t.encode("utf-8", "surrogatepass").translate(_CLEAN) for t in texts]
        self.hashes, self.text = word_hashes(coded)
        self.data = b"\n".join(coded) + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff((data != 32) & (data != 10), prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)
        self.joined = np.concatenate([piece[1:] == piece[:-1], np.zeros(min(1, len(piece)), bool)])
        names = langs.dictionary_encode()
        keys, _ = word_hashes([b"x" + n.encode() for n in names.dictionary.to_pylist()])
        self.lang = mix(keys)[np.asarray(names.indices)][self.text]

    def runs(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on and of their language; 0 at the end."""
        found = run_hashes(self.hashes, size)
        found = (found ^ self.lang[: len(found)]) & np.uint64(RUN_HASHES - 1)
        return np.concatenate([found, np.zeros(len(self.hashes) - len(found), np.uint64)])

    def held(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """For each column of the windows, whether the window from a word on still holds a word there."""
        frequent = []
        for size, filled in zip(CHECKED, filters):
            place = self.runs(size) & np.uint64(FILTER_BITS - 1)
            bits = filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)
            frequent.append((size, bits & 1 == 1))
        columns = [np.ones(len(self.hashes), bool)]
        for k in range(1, LONGEST):
            held = columns[-1] & _later(self.joined, k - 1)
            for size, flags in frequent:
                if size <= k + 1:
                    held &= _later(flags, k + 1 - size)
            columns.append(held)
        return columns


def _frequent_runs(texts: DataFrame, size: int, filters: list[np.ndarray], least: int) -> np.ndarray:
    """A bit for every run of ``size`` words, by its hash; set for all that occur ``least`` times in a language."""
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_slices(batch):
                pieces = _Pieces(part, rows.column("lang"))
                found, n = np.unique(pieces.runs(size)[pieces.held(known.value)[size - 1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["run", "n"])

    counts = texts.mapInArrow(run, "run BIGINT, n BIGINT").groupBy("run").agg(F.sum("n").alias("n"))
    kept = counts.where(F.col("n") >= least).select((F.col("run") % FILTER_BITS).alias("bit"))
    maps = kept.groupBy(F.expr(f"bit DIV {BITMAP}").alias("row")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP).alias("bits"))
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():  # at most 4096 rows of 4 KB
        filled[row.row * BITMAP // 8 : (row.row + 1) * BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return filled


def _windows(pieces: _Pieces, langs: pa.Array, filters: list[np.ndarray]) -> pa.RecordBatch:
    """Each different window of ``pieces`` with its number of occurrences."""
    n = len(pieces.hashes)
    key, lead = pieces.lang, []
    for k, held in enumerate(pieces.held(filters)):
        at = np.minimum(np.arange(n) + k, max(0, n - 1))
        key = mix(key + np.where(held, pieces.hashes[at], np.uint64(0)) * np.uint64(2 * k + 3))
        lead.append((at, held))
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    at = np.stack([a[first] for a, _ in lead])
    held = np.stack([h[first] for _, h in lead])
    _, example, place = np.unique(pieces.hashes[at], return_index=True, return_inverse=True)
    example = at.ravel()[example]
    words = pa.array([pieces.data[a:b] for a, b in zip(pieces.starts[example].tolist(), pieces.ends[example].tolist())] + [b""], pa.binary())
    words = words.cast(pa.string())
    place = np.where(held, place.reshape(held.shape), len(words) - 1)
    columns = [words.take(pa.array(p)) for p in place]
    return pa.RecordBatch.from_arrays([langs.take(pa.array(pieces.text[first])), *columns, pa.array(counts)], names=["lang", *WORDS, "n"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of every phrase of up to five words that occurs ``least`` times.

    One more row per language, of size 0, counts all its words. Null languages are named ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    filters: list[np.ndarray] = []
    for size in CHECKED:
        filters.append(_frequent_runs(texts, size, filters, least))
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_slices(batch):
                yield _windows(_Pieces(part, rows.column("lang")), rows.column("lang"), known.value)

    schema = ", ".join(f"{c} STRING" for c in ["lang", *WORDS])
    longest = texts.mapInArrow(run, f"{schema}, n BIGINT").groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("n")).where("lang IS NOT NULL")
    sums = sums.withColumn("words", F.filter(F.array(*WORDS), lambda w: w.isNotNull()))
    # Padding is an empty word; a beginning that reaches into it says nothing new.
    sums = sums.where(f"NOT array_contains(words, '') AND (size(words) = 0 OR n >= {least})")
    return sums.select("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), "n")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of every language that occur at least ``least`` times.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and
    tabs; A-Z count as a-z. Cut in two, a phrase scores ``1000 * a * n / (l * r)``, rounded down, where
    ``a``, ``l`` and ``r`` count the phrase and its two parts and ``n`` all words of the language. Its
    worst cut counts. A phrase is left out if a longer one holds it wherever it occurs.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ordered within a
    language by score, then ``a``, then the phrase. Null texts count as empty, null languages as
    ``und``. Repeated rows count each time. Other columns of ``docs`` are not read.
    """
    counts = settle(phrase_counts(docs, least))
    words = F.split("phrase", " ")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", join(1, F.col("k")).alias("left"), join(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = counts.where("size >= 1")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    totals = counts.where("size = 0").select("lang", "n")
    cuts = cuts.join(F.broadcast(totals) if totals.count() <= SENT_TO_ALL else totals, "lang")
    exact = "CAST({} AS DECIMAL(38, 0))"
    product = lambda *factors: reduce(lambda x, y: f"({x} * {y})", [exact.format(f) for f in factors])
    score = F.expr(f"{product('1000 * a', 'n')} DIV {product('l', 'r')}")
    worst = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What holds a phrase at every occurrence also does so with one word more before or after it.
    shorter = F.explode(F.array(join(1, F.col("size") - 1), join(2, F.col("size") - 1)))
    within = phrases.where("size > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = worst.join(within, ["lang", "phrase"], "left").where("held IS NULL OR held < a")
    kept = settle(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = kept.count() // RANKED_TOGETHER + 1
    dealt = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    for group in (["lang", "share"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(f"rank <= {best}")
    return dealt.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
