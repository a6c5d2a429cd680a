"""SentencePiece encoding and decoding with a weighted transducer.

The model's normaliser, pieces and byte fallback are compiled into one machine that reads a text and
writes piece ids. Composing it with a text gives a lattice whose cheapest path is the encoding.
In a unigram model a piece costs its negative log probability. In a merge (BPE) model a piece costs
nothing, but may follow another only if merging their joined text yields just those two pieces;
exactly one path meets that everywhere, and it is the one that merging the whole text gives.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from worktrace.llm.frames import map_texts

SPACE = "▁"
#: Most entries each of a worker's memories may hold before it starts afresh.
REMEMBERED = 150_000


def load_model(path: str | None = None) -> bytes:
    """A model file's contents; by default the 32k merge model in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Transducer:
    """A compiled model: :meth:`encode` gives the ids of a text, :meth:`decode` the text of ids."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        self.prefix = rules.add_dummy_prefix
        self.library = SentencePieceProcessor(model_proto=model)
        self.merging = spec.trainer_spec.model_type == 2
        kinds = ModelProto.SentencePiece
        self.cost = {p.piece: -p.score for p in spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.piece in self.cost}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.dear = max(self.cost.values()) + 10
        self.longest = max(map(len, self.cost))
        self.written = [self._output(p, kinds) for p in spec.pieces]
        self.outputs = pa.array(self.written, pa.large_binary())
        self.reach: dict[str, int] = {}
        for piece in self.cost:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 2))
        self.units = self._unit_pattern()
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, list[list[tuple[str, float, float]]] | None] = {}

    def _unit_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can cross: at line breaks, before spaces, and between a word and most marks."""
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.cost):
            return re.compile(".+", re.DOTALL)
        crossed = {b for p in self.cost for a, b in zip(p, p[1:]) if a.isalnum()}
        marks = "".join(re.escape(c) for c in ".,;:!?*$%&#|" if c not in crossed) or "\n"
        return re.compile(rf"\n|{SPACE}*[^{SPACE}\n](?:[^{SPACE}\n{marks}]|(?<![^\W_])(?!\n)[{marks}])*|{SPACE}+")

    @staticmethod
    def _output(piece, kinds) -> bytes:
        if piece.type == kinds.BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == kinds.CONTROL:
            return b""
        return b" \xe2\x81\x87 " if piece.type == kinds.UNKNOWN else piece.piece.replace(SPACE, " ").encode()

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            joined = [self.cost.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least == inf:
                break
            at = joined.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, piece: str) -> list[list[tuple[str, float, float]]] | None:
        """The parts that begin ``piece`` and those that end it while it is merged, each with the costs of the merges
        that make and use it; None if merging does not end in ``piece`` or its costs do not rise from merge to merge."""
        if piece in self.edges:
            return self.edges[piece]
        parts, cost, at_ends = list(piece), -inf, [[], []]
        made = [-inf, -inf]
        while len(parts) > 1:
            joined = [self.cost.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least == inf or least < cost:
                break
            at, cost = joined.index(least), least
            for side, touched in enumerate((at == 0, at == len(parts) - 2)):
                if touched:
                    at_ends[side].append((parts[-side], made[side], cost))
                    made[side] = cost
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        for side in (0, 1):
            at_ends[side].append((piece, made[side], inf))
        self.edges[piece] = at_ends if len(parts) == 1 else None
        return self.edges[piece]

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging the text of two pieces leaves just those two.

        It does unless the parts at their border merge with each other before they merge with their own
        neighbours; of equal merges the left one comes first.
        """
        left, right = self._edges(before), self._edges(piece)
        if left is None or right is None:
            return self._merge(before + piece) == [before, piece]
        i = j = 0
        while i < len(left[1]) and j < len(right[0]):
            (a, a_made, a_used), (b, b_made, b_used) = left[1][i], right[0][j]
            across = self.cost.get(a + b, inf)
            if across <= max(a_made, b_made):
                return self._merge(before + piece) == [before, piece]
            if across < a_used and across <= b_used and across < inf:
                return False
            i, j = (i + 1, j) if a_used <= b_used else (i, j + 1)
        return True

    def _may_follow(self, before: str, piece: str) -> bool:
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        allowed = self._stay_apart(before, piece) if before else self._merge(piece) == [piece]
        self.follows[before, piece] = allowed
        return allowed

    def _only_path(self, unit: str) -> list[str]:
        """The one path of a merge model on which every piece may follow the one before.

        Only one path reaches any position, so a position that leads nowhere is never tried again.
        """
        path, ends, dead, size = [""], [0], set(), len(unit)
        cost, reach, follows = self.cost, self.reach, self.follows
        start, limit, before = 0, size, ""
        while start < size:
            end = start + reach.get(unit[start : start + 3], 2)
            if end > limit:
                end = limit
            while end > start:
                piece = unit[start:end]
                if (piece in cost or end == start + 1) and end not in dead:
                    allowed = follows.get((before, piece))
                    if allowed or (allowed is None and self._may_follow(before, piece)):
                        break
                end -= 1
            if end > start:
                path.append(piece)
                ends.append(end)
                start, limit, before = end, size, piece
            else:
                dead.add(start)
                limit = ends.pop() - 1
                path.pop()
                start, before = ends[-1], path[-1]
        return path[1:]

    def _cheapest_path(self, unit: str) -> list[str]:
        """The path of a unigram model with the least total cost."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(inf, 0)] * len(unit)
        for end in range(1, len(unit) + 1):
            for start in range(max(0, end - self.longest), end):
                cost = best[start][0] + self.cost.get(unit[start:end], self.dear if end - start == 1 else inf)
                if cost < best[end][0]:
                    best[end] = (cost, start)
        path, end = [], len(unit)
        while end:
            path.append(unit[best[end][1] : end])
            end = best[end][1]
        return path[::-1]

    def _shortest_path(self, unit: str) -> list[int]:
        """Ids along the shortest path through the lattice of one unit."""
        ids: list[int] = []
        for piece in self._only_path(unit) if self.merging else self._cheapest_path(unit):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> list[int]:
        if self.plain:
            text = (" " if self.prefix and text else "") + text
            text = text.replace(" ", SPACE)
        else:
            text = self.library.normalize(text)
        ids: list[int] = []
        known = self.known
        for unit in self.units.findall(text):
            path = known.get(unit)
            if path is None:
                path = self.older.get(unit) or self._shortest_path(unit)
                if len(known) >= REMEMBERED:
                    # Units met since the last change stay at hand, so common ones are never worked out again.
                    self.older, self.known = known, {}
                    known = self.known
                known[unit] = path
            ids += path
        return ids

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.written[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def decode_lists(self, lists: pa.ListArray) -> list[str]:
        """The text of every list of ids, looked up for all of them at once; empty for a null list."""
        offsets = np.asarray(lists.offsets)
        pieces = self.outputs.take(lists.values.slice(offsets[0], offsets[-1] - offsets[0]))
        places = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)[offsets - offsets[0]].tolist()
        written = memoryview(pieces.buffers()[2] or b"")
        texts = [str(written[a:b], "utf-8", "replace") for a, b in zip(places, places[1:])]
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


@functools.lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def encode_texts(docs: DataFrame, model: bytes, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` and ``pieces``, the ids of each text's encoding; none for a null or empty text."""

    def work(texts: list[str]) -> dict:
        machine = _transducer(model)
        return {"pieces": [machine.encode(t) for t in texts]}

    return map_texts(docs, list(columns), "pieces ARRAY<INT>", work)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``pieces`` and ``text``, the text that the ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100)
                texts = machine.decode_lists(rows.column("pieces"))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, encoded.select("doc_id", "pieces").schema.add("text", "string"))
