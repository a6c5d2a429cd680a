"""Merkle manifest, SimHash groups and collocations against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from worktrace.llm import collocations, merkle_manifest, simhash_copies

# The last columns clash with names the operators use themselves.
DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, place STRING, print STRING, n STRING, w1 STRING, tree STRING"
WORDS = "amber birch cedar delta ember fjord".split()


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" "] * 12 + [", ", "\n", ".", "\t", "  "]) for _ in range(n))


def _rows() -> list[tuple]:
    texts = [None, "", " \n\t", "one", "ÉTÉ été!é", "a\x0bb\x0cc\rd", *[_text(i, 40 + i) for i in range(40)], _text(1, 30_000), _text(7, 47), _text(7, 47)]
    sources = [None, "a", "é", "z", "solo"]
    return [(i, t, ["en", None, "de"][i % 3], sources[min(4, i % 5 if i != 9 else 4) if i % 5 != 4 or i == 9 else 1], i, *["x"] * 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DDL)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each of them the hashes before and after it on every level."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            start = at - at % 3
            for i in held[at]:
                paths[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 3])))
        held = [sum(held[k : k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [_sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("size", [0, 1, 2, 49])
def test_proofs_lead_to_the_root(spark, size):
    rows, columns = _rows()[:size], ["doc_id", "source", "text"]
    leaf = lambda d, s, t: _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d, s, t)))
    by_source = defaultdict(list)
    for d, t, _, s, *_ in rows:
        by_source[s].append((d, t))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_climb([leaf(d, s, t) for d, t in by_source[s]]) for s in order]
    root, upper = _climb([subroot for subroot, _ in trees]) if trees else (None, [])
    want = {}
    for s, (subroot, paths), above in zip(order, trees, upper):
        for (d, t), path in zip(by_source[s], paths):
            path, now = path + above, leaf(d, s, t.replace("e", "") if t and d % 2 else t)
            for before, after in path:
                now = _sha(before + now + after)
            want[d] = (leaf(d, s, t), subroot, root, _sha("".join(a + b for a, b in path)), now, now == root)
    changed = F.expr("CASE WHEN doc_id % 2 = 1 THEN replace(text, 'e', '') ELSE text END")
    got = merkle_manifest.prove_rows(spark.createDataFrame(rows, DDL), columns, "source", "doc_id", {"text": changed}).drop("path")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(None, "a", "en", "s", 1, *["x"] * 5)] * 5 + [(3, "b", "en", "s", 1, *["x"] * 5)] * 2
    got = merkle_manifest.prove_rows(spark.createDataFrame(rows, DDL), ["doc_id", "text"], "source", "doc_id").collect()
    assert len(got) == 7 and all(r.verified for r in got) and len({r.leaf for r in got}) == 2


def _print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    votes = Counter(bit for r in runs for bit in range(64) if xxhash.xxh64_intdigest(r.encode(), 42) >> bit & 1)
    return sum(1 << bit for bit, n in votes.items() if 2 * n > len(runs))


def test_fingerprints_equal_brute_force(docs):
    got = {r.doc_id: r.fingerprint for r in simhash_copies.simhash_copies(docs).collect()}
    assert got == {d: f"{_print(t):016x}" for d, t, *_ in _rows()}


@pytest.mark.parametrize("allowed", [4, 0])
def test_close_fingerprints_are_grouped(spark, monkeypatch, allowed):
    """Clouds of similar fingerprints, also when every long list has to be thinned out first."""
    monkeypatch.setattr(simhash_copies, "LEFT_PAIRS", allowed)
    rng = random.Random(6)
    prints = {0, -1}
    for _ in range(12):
        centre = rng.getrandbits(64) - (1 << 63)
        for _ in range(40):
            changed = centre
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                changed ^= 1 << bit if bit < 63 else -(1 << 63)
            prints.add(changed)
    prints = sorted(prints)
    group = {p: p for p in prints}
    for _ in prints:
        before = dict(group)
        for p in prints:
            group[p] = min(group[q] for q in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4)
        if before == group:
            break
    table = spark.createDataFrame([(p, 1) for p in prints], "print BIGINT, copies BIGINT")
    found = {r.print: r.component for r in simhash_copies.group_fingerprints(table).collect()}
    assert {p: found.get(p, p) for p in prints} == group


def test_texts_without_words_form_one_group(spark):
    rows = [(5, None), (3, ""), (9, " \n"), (None, "\t"), (7, "some words")]
    got = simhash_copies.simhash_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 3), (3, 3), (9, 3), (None, 3), (7, 7)}
    assert simhash_copies.simhash_copies(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


def _collocations(rows: list[tuple], least: int, best: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(words[i : i + m] for m in range(1, 6) for i in range(len(words) - m + 1))
    found = set()
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {p[i : i + m]: a for p, a in sorted(phrases.items(), key=lambda x: x[1]) for m in range(2, len(p)) for i in range(len(p) - m + 1)}
        scored = []
        for p, a in phrases.items():
            score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            if held.get(p, 0) < a:
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("least,best,together", [(3, 10**6, 10**6), (20, 30, 7)])
def test_collocations_equal_brute_force(docs, monkeypatch, least, best, together):
    monkeypatch.setattr(collocations, "RANKED_TOGETHER", together)
    got = collocations.collocations(docs, least, best).collect()
    assert len(got) > 50 and {tuple(r) for r in got} == _collocations(_rows(), least, best)


def test_a_full_filter_changes_no_count(docs, monkeypatch):
    """With eight hashes for all word runs the filters rule nothing out."""
    want = {tuple(r) for r in collocations.phrase_counts(docs, 5).collect()}
    monkeypatch.setattr(collocations, "RUN_HASHES", 8)
    assert {tuple(r) for r in collocations.phrase_counts(docs, 5).collect()} == want


def test_collocations_of_nothing(spark):
    for rows in ([], [(1, None, None), (2, "", "en")]):
        assert collocations.collocations(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).count() == 0
