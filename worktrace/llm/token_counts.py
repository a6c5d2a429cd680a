"""Token counts that stay current as documents are edited.

Each document keeps a segment tree. Its leaves are stretches of whole pre-tokens with their length
and number of tokens; every inner node holds the sums below it. An edit re-encodes only the leaves
it touches, with the characters around it that can shift a pre-token border, and updates the sums
on their way to the root.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from worktrace.llm.frames import map_texts

#: How the byte-level vocabulary splits a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a leaf ends at the next border.
LEAF = 512
#: White space after another character, and a mark after a letter, always start a pre-token, whatever surrounds the two.
_BORDER = regex.compile(r"\P{White_Space}\p{White_Space}|\p{L}[^\p{White_Space}\p{L}\p{N}]")
TREE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"


def load_ranks(path: str | None = None) -> bytes:
    """A rank file's contents; by default the 50k byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=merges, special_tokens={})


class TokenTree:
    """Sums of characters and tokens in heap order: node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.first = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, encoding) -> TokenTree:
        return cls._over(*cls._leaves(text, encoding))

    @staticmethod
    def _leaves(text: str, encoding) -> tuple[list[int], list[int]]:
        borders = [0]
        while border := _BORDER.search(text, borders[-1] + LEAF):
            borders.append(border.start() + 1)
        parts = [text[a:b] for a, b in zip(borders, [*borders[1:], len(text)], strict=True)]
        return [len(p) for p in parts], [len(encoding.encode_ordinary(p)) for p in parts]

    @classmethod
    def _over(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        first = 1 << (len(chars) - 1).bit_length()
        spare = [0] * (first - len(chars))
        tree = cls([0] * first + chars + spare, [0] * first + tokens + spare)
        for i in range(first - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, position: int, removed: int, inserted: str, encoding) -> tuple[str, TokenTree, int]:
        """Replace ``removed`` characters at ``position``: the new text, its tree, and the characters encoded."""
        position = min(max(position, 0), len(text))
        removed = min(max(removed, 0), len(text) - position)
        changed = text[:position] + inserted + text[position + removed :]
        if not text:
            return changed, TokenTree.build(changed, encoding), len(changed)
        left, start = self._find(min(max(0, position - 2), len(text) - 1))
        right, right_start = self._find(min(position + removed, len(text) - 1))
        end = right_start + self.chars[right] + len(changed) - len(text)
        region = changed[start:end]
        if len(region) > 8 * LEAF:  # too much for one leaf: new leaves stand between the others, which keep their counts
            new = self._leaves(region, encoding)
            sums = [old[self.first : left] + put + old[right + 1 :] for old, put in zip((self.chars, self.tokens), new)]
            full = [(c, t) for c, t in zip(*sums) if c]
            return changed, self._over(*map(list, zip(*full))), len(region)
        for leaf in range(left, right + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[left], self.tokens[left] = len(region), len(encoding.encode_ordinary(region))
        low, high = left // 2, right // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return changed, self, len(region)


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``tree`` to keep for later edits; a null text counts as empty."""

    def work(texts: list[str]) -> dict:
        trees = [TokenTree.build(t, encoder(ranks)) for t in texts]
        return {"n_tokens": [t.tokens[1] for t in trees], "tree": [{"chars": t.chars, "tokens": t.tokens} for t in trees]}

    return map_texts(docs, ["doc_id", "text"], f"n_tokens BIGINT, tree {TREE}", work)


def recount_tokens(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Apply each document's ``edits`` and bring its count up to date.

    ``counted`` holds the columns of :func:`count_tokens` and ``edits``, an array of structs
    ``position``, ``removed`` and ``inserted`` in characters, applied in order. Positions outside
    the text are moved to its nearest end; null parts of an edit count as 0 or as nothing. Returns
    ``doc_id``, the new ``text``, ``tree`` and ``n_tokens``, ``n_encoded``, the characters that had
    to be encoded anew, and ``n_tokens_before``, the count before the edits.
    """
    rows = counted.select("doc_id", "text", "tree", "edits")
    schema = counted.select("doc_id", "text", "tree").schema
    for name in ("n_tokens", "n_encoded", "n_tokens_before"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, encoding = to_arrow_schema(schema), encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(at, 500).to_pylist():
                    text, encoded = row["text"] or "", 0
                    tree = TokenTree(row["tree"]["chars"], row["tree"]["tokens"])
                    before = tree.tokens[1]
                    for e in row["edits"] or []:
                        if e:
                            change = (e["position"] or 0, e["removed"] or 0, e["inserted"] or "")
                            text, tree, n = tree.edit(text, *change, encoding)
                            encoded += n
                    kept = {"chars": tree.chars, "tokens": tree.tokens}
                    out.append((row["doc_id"], text, kept, tree.tokens[1], encoded, before))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)

    return rows.mapInArrow(run, schema)
