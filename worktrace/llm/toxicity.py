"""Toxicity scores from gradient-boosted trees over a few dense text features.

The abuse lexicon is learned from labelled documents; the features are its densities, how close
its words stand to the second person, and the rates of capitals, punctuation and disguised words.
An isotonic fit on documents the trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktrace.llm.frames import bounded_sample, map_texts, settle

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours du dich dir dein deine ihr euch tu toi te ton ta tes vous votre tú ti tus usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
FEATURES = ["strong", "mild", "near_you", "capitals", "marks", "disguised"]
_NEAR = 5
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
_MARKS = re.compile(r"[!?]")
_WORD = re.compile(r"[^\W\d_]+")


def learn_lexicon(labelled: DataFrame) -> dict[str, bool]:
    """Words much commoner in toxic than in other documents; true for those that hardly occur elsewhere.

    A word must occur in at least 5 toxic documents and in 1 % of them, which bounds the lexicon.
    Documents with equal texts count once.
    """
    texts = labelled.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    words = F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word")
    toxic, other = (int(x or 0) for x in texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    counts = texts.select("toxic", words).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    often = counts.where(f"bad >= {max(5, toxic // 100)}")
    lift = F.expr(f"(bad + 0.5) / {toxic + 1} / ((n - bad + 0.5) / {other + 1})")
    return {r.word: r.lift >= 20 for r in often.select("word", lift.alias("lift")).where("lift >= 4").collect()}


def _features(texts: list[str], lexicon: dict[str, bool]) -> dict:
    out: dict[str, list] = {name: [] for name in FEATURES}
    for text in texts:
        lower = text.lower()
        words = _WORD.findall(lower)
        hits = [i for i, w in enumerate(words) if w in lexicon]
        hidden = _DISGUISED.findall(lower)
        found = [x for x in hidden if x.translate(DISGUISES).replace("*", "") in lexicon]
        strong = sum(lexicon[words[i]] for i in hits) + len(found)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits)
        size = len(words) + 1
        out["strong"].append(100 * strong / (size + 20))
        out["mild"].append(100 * (len(hits) + len(found) - strong) / (size + 20))
        out["near_you"].append(100 * near / (size + 20))
        out["capitals"].append(sum(map(str.isupper, text)) / (len(text) + 1))
        out["marks"].append(len(_MARKS.findall(text)) / size)
        out["disguised"].append(len(hidden) / size)
    return out


def score_toxicity(docs: DataFrame, labelled: DataFrame, most_rows: int = 20000) -> DataFrame:
    """Score every text of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1; other rows are left out); a sample
    of about ``most_rows`` of it trains the model. Only texts enter a score. A null text counts as
    empty. Without toxic or without other training documents every score is 0.
    """
    rows = bounded_sample(labelled.where("toxic IN (0, 1)").select("doc_id", "text", "toxic"), most_rows)
    rows = settle(rows.repartition(8))
    if rows.select("toxic").distinct().count() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    lexicon = learn_lexicon(rows)
    schema = ", ".join(f"{name} DOUBLE" for name in FEATURES)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def featured(frame: DataFrame, columns: list[str]) -> DataFrame:
        return vector.transform(map_texts(frame, columns, schema, lambda texts: _features(texts, lexicon)))

    known = settle(featured(rows, ["doc_id", "toxic"]).repartition(2))
    held_back = F.expr("pmod(xxhash64(doc_id, 1), 4) = 0")
    learned = known.where(~held_back)
    if learned.select("toxic").distinct().count() < 2:  # too few rows to hold any back
        learned = known
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=7).fit(learned)
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    unseen = trees.transform(known.where(held_back)).select(F.col("toxic").cast("double").alias("label"), margin)
    if unseen.isEmpty():
        unseen = trees.transform(known).select(F.col("toxic").cast("double").alias("label"), margin)
    calibrated = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(unseen)
    scored = calibrated.transform(trees.transform(featured(docs, ["doc_id"])).select("doc_id", margin))
    return scored.select("doc_id", "score", F.expr("CAST(score >= 0.5 AS INT)").alias("predicted"))
