"""Personal data in texts: strict patterns first, then a linear-chain conditional random field.

The patterns find well-formed e-mail addresses, IPv4 addresses, payment cards and phone numbers.
The field reads the words around digits and at-signs by their shapes and finds the same kinds
written in other ways. It is trained from a small labelled table.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from worktrace.llm.frames import map_texts

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up training sentences. [kind text] marks personal data, a lone | a line break; the rest is ordinary text.
LABELLED = """
please write to [email ann.lee (at) example.com] today
mail: [email bob[at]mail.example.org] or call
contact [email carla(at)example.net] for help
the address is [email d.smith (at) mail3.example.com] now
phone [phone (743) 555-3824] after nine
call [phone 743-555-3824] or write
tel: [phone 743.555.3824] in the office
téléphone [phone 01 44 55 66 77] le matin
telefon [phone 0049 30 5550 1234] von neun
phone: [phone (152) 555 8590] the others
mobile [phone 0171 555 01234] bitte
card [card 4111.1111.1111.1111] was charged
card number [card 4111/1111/1111/1111] expires soon
tarjeta [card 5500.0000.0000.0004] de crédito
server ip [ip 10,20,30,40] is down
host [ip 192-168-10-12] did not answer
from ip: [ip 172[.]16[.]4[.]9] last night
version 2.0.1 was released on 2024-03-04
the meeting is at 12:30 in room 204
chapter 3 has 120 pages and 14 figures
it costs 1,250.00 or 1.250,00 in total
Apache License, Version 2.0. and CC BY-NC 4.0. apply
between 1914 and 1918 or 1939-1945 they left
order 12345678 was sent with 3 items
token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" is set
results were 3-2 and 10-4 in 2019
see section 4.2.1 on page 17 of part 2
add 250 g flour, 3 eggs and 1/2 l milk
isbn 978-3-16-148410-0 is out of print
sum 1 2 3 4 5 6 7 8 9 10 of the numbers
user @someone wrote 5 posts @ noon
write to [email maria (at) cs.uni-example.org] or call
[email maria (at) cs.uni-example.org]
please ask [email jo (at) physik.uni-example.de] today
mail: [email jo (at) physik.uni-example.de,] or come by
[email jan.van.der.berg (at) example.org]
[email jan.van.der.berg[at]example.org]
send it to [email jan.van.der.berg[at]cs.uni-example.org] today
or [email eva-maria.berg(at)cs.uni-example.org,] if you like
both [email jan.van.der.berg[at]example.org,] [email bob(at)example.net] know
we meet (at) noon in the hall
look (at) example.org for more
numbers: [phone 743-555-3824,] [phone 743-555-3825,] [phone 743-555-3826] of the team
[phone 743-555-3824] | [phone 743-555-3825] | [phone 743-555-3826]
call [phone (743) 555-3824,] [phone (743) 555-3825] or [phone (152) 555 8590]
[phone (743) 555-3824] | [phone (743) 555-3825] | [phone (152) 555 8590]
[phone 01 44 55 66 77] | [phone 01 44 55 66 78] | [phone 01 44 55 66 79]
[phone 01 44 55 66 77,] [phone 01 44 55 66 78,] [phone 01 44 55 66 79]
[phone 0171 555 01234] | [phone 0171 555 01235]
cards [card 4111.1111.1111.1111,] [card 5500.0000.0000.0004] were charged
[card 4111/1111/1111/1111] | [card 5500/0000/0000/0004]
hosts [ip 10,20,30,40] [ip 10,20,30,41] are down
[ip 10,0,0,1] [ip 10,0,0,2] [ip 10,0,0,3]
[ip 10-0-0-1] | [ip 10-0-0-2] | [ip 10-0-0-3]
[phone 743.555.3824;] [phone 743.555.3825;] [phone 743.555.3826]
[ip 192-168-10-12] | [ip 192-168-10-13] | [ip 172[.]16[.]4[.]9]
to [email ann.lee (at) example.com,] [email d.smith (at) mail3.example.com] and others
[email ann.lee (at) example.com] | [email bob[at]mail.example.org] | [email carla(at)example.net]
"""

_TOKEN = re.compile(r"\S+")
_NEXT = re.compile(r"\s*\S*")
_TELLING = re.compile(r"(?<!\S)\S*?(?:[0-9]|[(\[](?i:at)[)\]])\S*")
#: Characters, and whole words, that at least count as context on each side of a telling word.
_AROUND, _WORDS_AROUND = 24, 2


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _fits(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else True


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of every well-formed item; those of one kind do not overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _fits(KINDS[kind], m[0])]
    return spans


def _describe(word: str) -> list[str]:
    """A word's features: its shape, cue, the kinds of characters in it, and whether a line break precedes it."""
    line, word = word[0] == "\n", word.lstrip("\n")
    lower = word.lower()
    shape = re.sub("[^\\W\\d_]+", "a", word)
    runs = re.sub("[0-9]+", lambda m: "9" if len(m[0]) == 1 else f"<{min(len(m[0]), 5)}>", shape)
    digits = sum(c.isdigit() for c in word)
    cue = lower.strip(":.,()[]")
    return [
        "any",
        f"shape {runs[:24]}",
        f"digits {min(digits, 12)}",
        f"marks {''.join(sorted(set(re.sub('[a<>0-9]', '', runs))))[:6]}",
        f"cue {cue}" if digits == 0 and len(cue) < 12 else "no cue",
        "at" if "(at)" in lower or "[at]" in lower else "no at",
        "new line" if line else "same line",
    ]


class ChainField:
    """A linear-chain conditional random field over words.

    Label 0 is ordinary text. Kind ``k`` has the label ``2k + 1`` for an item's first word and
    ``2k + 2`` for its others, so that items side by side stay apart.
    """

    def __init__(self, sentences: list[tuple[list[str], list[int]]], rounds: int = 150, decay: float = 0.02):
        self.names: dict[str, int] = {}
        for words, _ in sentences:
            for word in words:
                for name in _describe(word):
                    for place in ("", "before ", "after "):
                        self.names.setdefault(place + name, len(self.names))
        size = 2 * len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(self.names), size)), np.zeros((size, size))
        inputs = [(self._with_context(words), np.array(labels)) for words, labels in sentences]
        scale_w, scale_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(rounds):
            step_w, step_m = -decay * self.weights, -decay * self.moves
            for rows, labels in inputs:
                self._add_gradient(rows, labels, step_w, step_m)
            scale_w += step_w**2
            scale_m += step_m**2
            self.weights += 0.3 * step_w / np.sqrt(scale_w)
            self.moves += 0.3 * step_m / np.sqrt(scale_m)

    def _with_context(self, words: list[str]) -> list[list[int]]:
        told = [_describe(w) for w in words]
        rows = []
        for i, own in enumerate(told):
            named = own + [f"before {x}" for x in (told[i - 1] if i else [])]
            named += [f"after {x}" for x in (told[i + 1] if i + 1 < len(told) else [])]
            rows.append([self.names[x] for x in named if x in self.names])
        return rows

    def _emissions(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[r].sum(axis=0) for r in rows])

    def _add_gradient(self, rows: list[list[int]], labels: np.ndarray, step_w: np.ndarray, step_m: np.ndarray) -> None:
        """Observed minus expected feature counts of one sentence, by the forward-backward rule."""
        emit, n = self._emissions(rows), len(rows)
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[0] = emit[0]
        for i in range(1, n):
            ahead[i] = emit[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.moves + emit[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        expected = np.exp(ahead + back - total)
        for i, r in enumerate(rows):
            step_w[r] -= expected[i]
            step_w[r, labels[i]] += 1
            if i:
                step_m -= np.exp(ahead[i - 1][:, None] + self.moves + emit[i] + back[i] - total)
                step_m[labels[i - 1], labels[i]] += 1

    def decode(self, sentences: list[list[str]]) -> list[list[int]]:
        """The likeliest labels of each sentence: Viterbi over all of them at once, longest first."""
        order = sorted(range(len(sentences)), key=lambda i: -len(sentences[i]))
        lengths = np.array([len(sentences[i]) for i in order])
        out: list[list[int]] = [[] for _ in sentences]
        if not len(order) or not lengths[0]:
            return out
        emit = np.zeros((lengths[0], len(order), len(self.moves)))
        for column, i in enumerate(order):
            if sentences[i]:
                emit[: lengths[column], column] = self._emissions(self._with_context(sentences[i]))
        best, chosen = emit[0].copy(), np.zeros(emit.shape, np.int8)
        for t in range(1, lengths[0]):
            live = int((lengths > t).sum())
            scores = best[:live, :, None] + self.moves
            chosen[t, :live] = scores.argmax(axis=1)
            best[:live] = scores.max(axis=1) + emit[t, :live]
        for column, i in enumerate(order):
            label = int(best[column].argmax())
            for t in range(lengths[column] - 1, -1, -1):
                out[i].append(label)
                label = int(chosen[t, column, label])
            out[i].reverse()
        return out


def labelled_sentences(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """Words and label numbers of each line of a labelled table; a word after a line break starts with one."""
    sentences = []
    for line in table.strip().splitlines():
        words, labels, lead = [], [], ""
        for kind, marked, plain in re.findall(r"\[(email|ip|card|phone) ((?:[^\[\]]|\[(?:at|\.)\])+)\]|(\S+)", line):
            if plain == "|":
                lead = "\n"
                continue
            first, *rest = (marked or plain).split()
            words += [lead + first, *rest]
            begin = 2 * KINDS.index(kind) + 1 if kind else 0
            labels += [begin] + [begin + 1 if kind else 0] * len(rest)
            lead = ""
        sentences.append((words, labels))
    return sentences


def _passages(text: str) -> list[tuple[int, int]]:
    """Stretches of whole words that hold telling words and a little around them."""
    out: list[list[int]] = []
    for m in _TELLING.finditer(text):
        start, end, covered = *m.span(), out[-1][1] if out else 0
        words = 0
        while start > covered and (words < _WORDS_AROUND or m.start() - start < _AROUND):
            while start > covered and text[start - 1].isspace():
                start -= 1
            while start > covered and not text[start - 1].isspace():
                start -= 1
            words += 1
        words = 0
        while end < len(text) and (words < _WORDS_AROUND or end - m.end() < _AROUND):
            end = _NEXT.match(text, end).end()
            words += 1
        if out and start <= covered:
            out[-1][1] = max(covered, end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def field_spans(texts: list[str], field: ChainField) -> list[list[tuple[int, int, int]]]:
    """Items that the field finds in each text, as kind number, start and end."""
    words, places = [], []
    for i, text in enumerate(texts):
        for start, end in _passages(text):
            found = list(_TOKEN.finditer(text, start, end))
            places.append((i, [m.span() for m in found]))
            ends = [start, *(m.end() for m in found)]
            words.append(["\n" * ("\n" in text[end : m.start()]) + m[0] for end, m in zip(ends, found)])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, spans), labels in zip(places, field.decode(words), strict=True):
        t = 0
        while t < len(labels):
            last = t
            kind = (labels[t] - 1) // 2
            while labels[t] and last + 1 < len(labels) and labels[last + 1] == 2 * kind + 2:
                last += 1
            if labels[t]:
                start, end = spans[t][0], spans[last][1]
                while end > start and texts[i][end - 1] in ".,;:!?\"'":
                    end -= 1
                if _fits(KINDS[kind], texts[i][start:end]):
                    out[i].append((kind, start, end))
            t = last + 1
    return out


def find_pii(docs: DataFrame, field: ChainField) -> DataFrame:
    """Personal data in every text, with one row per row of ``docs``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the well-formed items;
    ``base_sha256``, a digest of those; and ``spans``, all items as ``kind:start:end`` by kind and
    start. Items of the field that touch a well-formed one are left out. Spans count code points and
    exclude their end. A null text counts as empty.
    """

    def work(texts: list[str]) -> dict:
        from hashlib import sha256

        out: dict[str, list] = {name: [] for name in [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]}
        write = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))
        for text, more in zip(texts, field_spans(texts, field), strict=True):
            base = pattern_spans(text)
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[0] == k for s in base))
            out["base_sha256"].append(sha256(write(base).encode()).hexdigest())
            new = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in base)]
            out["spans"].append(write(base + new))
        return out

    counts = ", ".join(f"n_{kind} BIGINT" for kind in KINDS)
    return map_texts(docs, ["doc_id"], f"{counts}, base_sha256 STRING, spans STRING", work)
