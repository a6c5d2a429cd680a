"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text is given the language whose
profile differs least from the text's own list, by how far each n-gram is out of place.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktrace.llm.frames import map_texts

#: Length of a profile, and of the list taken from a text.
PROFILE = 400
#: The language of texts without letters.
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a text's lower-cased words, word edges included, as codes with their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    one, two = codes[codes > 0], (codes[:-1] << 21) | codes[1:]
    inner = codes[1:-1] > 0
    three = ((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[inner]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def _ranked(text: str) -> np.ndarray:
    grams, counts = ngrams(text)
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def _ngram_lists(texts: list[str]) -> dict:
    both = [ngrams(t) for t in texts]
    return {"gram": [g for g, _ in both], "n": [n for _, n in both]}


def learn_profiles(docs: DataFrame, most_docs: int = 1250) -> dict[str, np.ndarray]:
    """Profiles of the languages named in ``lang``, each from about ``most_docs`` of its documents.

    A language with no more documents than that is learned from all of them, however rare it is. What reaches the driver is ``PROFILE`` numbers per language.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    shares = labelled.groupBy("lang").agg((most_docs / F.count("*")).alias("share"))
    drawn = F.expr("pmod(xxhash64(doc_id, text), 1000000000) < share * 1000000000")
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn)
    grams = map_texts(sample, ["lang"], "gram ARRAY<BIGINT>, n ARRAY<BIGINT>", _ngram_lists)
    pairs = grams.select("lang", F.explode(F.arrays_zip("gram", "n")).alias("x"))
    counts = pairs.groupBy("lang", F.col("x.gram").alias("gram")).agg(F.sum("x.n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.select("lang", "gram", order.alias("place")).where(f"place <= {PROFILE}")
    lists: dict[str, list] = {}
    for row in sorted(top.collect()):
        lists.setdefault(row.lang, []).append((row.place, row.gram))
    return {lang: np.array([g for _, g in sorted(x)]) for lang, x in lists.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Predict the language of every text: ``doc_id``, ``lang_pred`` and ``score``.

    Only ``text`` is used. ``score`` is 0 when two languages fit equally well and nears 1 as the
    second best fits worse. Texts that are null or hold no letter, and all texts when there are no
    profiles, get ``und`` and 0. Equal distances go to the language whose name sorts first.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    places = np.full((len(known) + 1, len(names)), -1)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(texts: list[str]) -> dict:
        langs, scores = [], []
        for text in texts:
            grams = _ranked(text)
            if not len(names) or not len(grams) or not grams.any():
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, grams)
            at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
            found = places[at]
            moved = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(grams))[:, None])).sum(axis=0)
            order = np.argsort(moved, kind="stable")
            second = moved[order[1]] if len(names) > 1 else PROFILE * len(grams)
            langs.append(names[order[0]])
            scores.append(float(1 - moved[order[0]] / second) if second else 0.0)
        return {"lang_pred": langs, "score": scores}

    return map_texts(docs, ["doc_id"], "lang_pred STRING, score DOUBLE", predict)
