"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of 64 pieces (a word with the white space before it),
at places where no token crosses. Each leaf keeps its characters and tokens; a
segment tree over the leaves keeps their sums. An edit finds its leaves by
walking down the character sums. Only these leaves and one neighbour on each
side, as context, are encoded again, and only the sums above them change.

A NULL text is an empty one. Edits are applied in the order of ``number``, each
to the result of the one before; positions beyond the end mean the end. Texts
without edits keep their count.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.frames import add_columns, add_text_columns, broadcast_if_small
from claimgraph.llm.tokens import _PIECES, Encoder, share_tokenizer, shared_encoder
from claimgraph.workspace import materialize, ship_package

LEAF_PIECES = 64
LEAF_COLUMNS = ("leaf_chars", "leaf_tokens")


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        self.sums = [[0] * self.leaves + s + [0] * (self.leaves - len(s)) for s in (chars, tokens)]
        for s in self.sums:
            for node in range(self.leaves - 1, 0, -1):
                s[node] = s[2 * node] + s[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.sums[0][node] and self.sums[0][node + 1]:
                start += self.sums[0][node]
                node += 1
        return node - self.leaves, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        for s, value in zip(self.sums, (chars, tokens)):
            node = leaf + self.leaves
            change = value - s[node]
            while node:
                s[node] += change
                node //= 2

    def edit(self, text: str, at: int, removed: int, inserted: str, encoder: Encoder) -> tuple[str, int]:
        """Replace characters; returns the new text and how many characters were encoded."""
        at = min(max(at, 0), len(text))
        end = min(at + max(removed, 0), len(text))
        (first, start), (last, last_start) = self.find(at), self.find(end)
        stop = last_start + self.sums[0][last + self.leaves]
        # The nearest leaf with text on each side is context.
        while first and (start == at or start + self.sums[0][first + self.leaves] >= at) and start:
            first -= 1
            start -= self.sums[0][first + self.leaves]
            if self.sums[0][first + self.leaves]:
                break
        while last + 1 < self.leaves and stop < len(text):
            last += 1
            stop += self.sums[0][last + self.leaves]
            if self.sums[0][last + self.leaves]:
                break
        region = text[start:at] + inserted + text[end:stop]
        pieces = _PIECES.findall(region)
        each = -(-len(pieces) // (last - first + 1)) or 1
        for k, leaf in enumerate(range(first, last + 1)):
            part = pieces[k * each : (k + 1) * each]
            own = "".join(part)
            self.set(leaf, len(own), encoder.count(own))
        return text[:at] + inserted + text[end:], len(region)


def _leaves(text: str, encoder: Encoder) -> tuple[list[int], list[int]]:
    """Characters and tokens of each leaf of a text."""
    pieces = _PIECES.findall(text)
    parts = [pieces[k : k + LEAF_PIECES] for k in range(0, len(pieces), LEAF_PIECES)]
    texts = ["".join(part) for part in parts]
    return [len(t) for t in texts], [encoder.count(t) for t in texts]


def token_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add the characters and tokens of each leaf, ``leaf_chars`` and ``leaf_tokens``, to every text."""
    ship_package(documents.sparkSession)
    definition = share_tokenizer(documents.sparkSession, tokenizer)

    def build(texts: pa.Array) -> dict[str, pa.Array]:
        encoder = shared_encoder(definition.value)
        leaves = [_leaves(text.as_py() or "", encoder) for text in texts]
        return {name: pa.array([own[k] for own in leaves], pa.list_(pa.int64())) for k, name in enumerate(LEAF_COLUMNS)}

    return add_text_columns(documents, build, "leaf_chars array<long>, leaf_tokens array<long>")


def count_after_edits(texts: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``edits`` (``doc_id``, ``number``, ``at``, ``removed``, ``inserted``) to texts.

    Adds ``tokens_before``, ``tokens_after`` and ``encoded_chars``, puts the edited text
    in ``text`` and its leaves in ``leaf_chars`` and ``leaf_tokens``. If the texts come
    with their leaves, from :func:`token_trees` or earlier edits, nothing but the
    regions of the edits is encoded; otherwise the leaves are made first.
    """
    ship_package(texts.sparkSession)
    definition = share_tokenizer(texts.sparkSession, tokenizer)
    lists = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "at", "removed", "inserted"))).alias("_edits"))
    size = F.aggregate("_edits", F.lit(64), lambda total, e: total + 48 + F.coalesce(F.octet_length(e["inserted"]), F.lit(0)))
    joined = texts.join(broadcast_if_small(materialize(lists), size), "doc_id", "left")
    text_at, edits_at = joined.columns.index("text"), joined.columns.index("_edits")
    leaves_at = [joined.columns.index(c) for c in LEAF_COLUMNS if c in joined.columns]

    def apply(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoder, rows = shared_encoder(definition.value), []
        for row, (text, changes) in enumerate(zip(batch.column(text_at), batch.column(edits_at))):
            text, encoded = text.as_py() or "", 0
            chars, tokens = [batch.column(at)[row].as_py() for at in leaves_at] or _leaves(text, encoder)
            tree = TokenTree(chars, tokens)
            before = tree.tokens
            for e in changes.as_py() or ():
                text, n = tree.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "", encoder)
                encoded += n
            rows.append((text, before, tree.tokens, encoded, *(s[tree.leaves :] for s in tree.sums)))
        columns = list(zip(*rows)) or [()] * 6
        names = ("text", "tokens_before", "tokens_after", "encoded_chars", *LEAF_COLUMNS)
        kinds = (pa.string(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2)
        return {n: pa.array(c, kind) for n, c, kind in zip(names, columns, kinds)}

    added = "text string, tokens_before long, tokens_after long, encoded_chars long, leaf_chars array<long>, leaf_tokens array<long>"
    return add_columns(joined, apply, added).drop("_edits")
