"""Secrets in texts, told apart by who else has them.

Patterns find candidate credentials. Every candidate's value is then counted over the whole corpus
by distinct repositories and owners: a value that many owners or many repositories have is a copied
example, one that a single owner or two keep in a few repositories looks live. Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import settle

#: Kind, pattern, the group that holds the value, and its least length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("key", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
]
#: A bare key must mix cases and digits, and counts as a secret only while it looks live.
MIXED = ["[a-z]", "[A-Z]", "[0-9]"]


def _matches(kind: str, pattern: str, group: int) -> Column:
    """The lengths of the texts between matches and the matches with their values; null where there is none."""
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size"), values.alias("value"))
    return F.when(F.regexp_like("text", F.lit(pattern)), found).alias(kind)


#: The text with everything at ``secret_places`` replaced. ``at`` is how far the text has been copied.
_CUT = """
aggregate(secret_places, named_struct('at', 0, 'parts', array('')),
  (done, place) -> named_struct(
    'at', greatest(done.at, place.end),
    'parts', CASE WHEN place.start < done.at THEN done.parts
             ELSE concat(done.parts, array(substring(text, done.at + 1, place.start - done.at), '<secret>')) END),
  done -> concat(array_join(done.parts, ''), substring(text, done.at + 1)))
"""


def find_candidates(docs: DataFrame, repository: str, owner: str) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` with a row number and a hash of the text, and one row per candidate.

    A candidate has its kind, span, value, repository and owner.

    Spans count code points and exclude their end. Matches of one kind do not overlap.
    """
    scanned = settle(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.expr(repository).alias("repository"),
            F.expr(owner).alias("owner"),
            *[_matches(kind, pattern, group) for kind, pattern, group, _ in PATTERNS],
        )
    )
    each = []
    for order, (kind, _, _, least) in enumerate(PATTERNS):
        match = scanned.where(F.col(kind).isNotNull()).select("row", "repository", "owner", F.posexplode(kind).alias("n", "m"))
        before = Window.partitionBy("row").orderBy("n")
        end = F.sum(F.expr("m.gap + coalesce(m.size, 0)")).over(before)
        spans = match.select(
            "row", "repository", "owner",
            F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
            (end - F.expr("m.size")).alias("start"), end.alias("end"), F.expr("m.value").alias("value"),
        )
        spans = spans.where(f"length(value) >= {least}")
        if kind == "key":
            for part in MIXED:
                spans = spans.where(F.col("value").rlike(part))
        each.append(spans)
    found = each[0]
    for more in each[1:]:
        found = found.union(more)
    return scanned.select("row", "doc_id", "text_hash"), found


def judge_candidates(found: DataFrame, most_owners: int = 2, most_repositories: int = 3) -> DataFrame:
    """Add ``live``: whether few enough owners and few enough repositories in the corpus have the candidate's value.

    Values are compared by hash and counted per repository and owner before they are brought
    together, so a value copied into a large share of all documents is no burden.
    """
    found = found.withColumn("hash", F.sha2("value", 256))
    places = found.groupBy("hash", "repository", "owner").agg(F.count("*").alias("copies"))
    spread = places.groupBy("hash").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    return found.join(spread, "hash").withColumn("live", live).drop("hash", "repositories")


def scan_secrets(docs: DataFrame, repository: str = "concat_ws('/', source, lang)", owner: str = "source") -> DataFrame:
    """Secrets of every text, with one row per row of ``docs``.

    ``repository`` and ``owner`` are SQL expressions over ``docs``; where the owner is null the value
    counts as having no other owner. Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``;
    ``base_sha256``, a digest of those spans; ``spans``, all spans as ``kind:start:end`` by start;
    ``n_live`` and ``n_copied``. A null text counts as empty. A bare mixed-case key is a secret
    only if it looks live, the other kinds always are.
    """
    rows, found = find_candidates(docs, repository, owner)
    judged = judge_candidates(found).where("kind <> 'key' OR live")
    ordered = F.sort_array(F.collect_list(F.struct("start", "kind_order", F.expr("concat_ws(':', kind, start, end)").alias("span"))))
    by_row = judged.groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_copied"),
        ordered.alias("all"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_assign", "n_access", "n_hex")]
    more = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_copied")]
    base = F.expr("array_join(transform(filter(all, x -> x.kind_order < 3), x -> x.span), ',')")
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        *counts,
        F.sha2(F.coalesce(base, F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.expr("array_join(transform(all, x -> x.span), ',')"), F.lit("")).alias("spans"),
        *more,
    )


def redact_secrets(docs: DataFrame, repository: str = "concat_ws('/', source, lang)", owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``<secret>``; all rows and columns stay.

    Texts are cut exactly where a secret was found. The same word elsewhere, and all else, stays as
    it is; secrets that overlap are replaced together. They go back to their texts by doc_id and a
    hash of the text, so rows without a doc_id are covered and do not gather in one group.
    """
    numbered = docs.select("doc_id", "source", "lang", "text")
    rows, found = find_candidates(numbered, repository, owner)
    live = judge_candidates(found).where("live").join(rows, "row")
    place = F.struct((F.col("end") - F.length("value")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    places = live.groupBy(F.col("doc_id").alias("secret_doc"), "text_hash").agg(F.sort_array(F.collect_set(place)).alias("secret_places"))
    same = F.col("doc_id").eqNullSafe(F.col("secret_doc")) & (F.xxhash64("text") == F.col("text_hash"))
    text = F.when(F.col("secret_places").isNull(), F.col("text")).otherwise(F.expr(_CUT))
    return docs.join(places, same, "left").withColumn("text", text).select(*docs.columns)
