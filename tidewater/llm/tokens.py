"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of about ``LEAF`` characters, only where the tokenizer always starts a new
pre-token: before a single space between two other characters. The counts of the leaves add up to
that of the text. A segment tree keeps the characters and tokens below each node. An edit
re-encodes the leaves that it touches, with the neighbour whose boundary it could undo, and updates the sums above them.

Edits name characters of the text as it was, ascend and do not overlap; an edit beyond the end counts as at the end.
Null texts have no tokens, and take edits as empty ones. Null edits are none.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LEAF = 512
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_ENCODERS: dict[int, object] = {}


def read_ranks(path: str | None = None) -> bytes:
    """A public byte-pair vocabulary as rank lines, by default the English one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


def encoder(ranks: bytes):
    """The tokenizer of these rank lines; one is kept per process."""
    import tiktoken

    key = hash(ranks)
    if key not in _ENCODERS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODERS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _ENCODERS[key]


def leaves(text: str) -> list[str]:
    """The text in pieces whose token counts add up."""
    out, start = [], 0
    while len(text) - start > LEAF and (cut := _CUT.search(text, start + LEAF)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the leaves of a text: node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        parts = leaves(text)
        width = 1 << (len(parts) - 1).bit_length()
        pad = [0] * (width - len(parts))
        tree = cls([0] * width + [len(p) for p in parts] + pad, [0] * width + [count(p) for p in parts] + pad)
        for node in range(width - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]``; the new text and the number of characters encoded for it."""
        start = min(start, len(text))
        end = max(start, min(end, len(text)))
        first, low = self.find(max(0, start - 2))
        last, high = self.find(min(len(text), end + 1))
        high += self.chars[last]
        region = text[low:start] + new + text[end:high]
        for node in range(first, last + 1):
            self.chars[node] = self.tokens[node] = 0
        self.chars[first], self.tokens[first] = len(region), sum(map(count, leaves(region)))
        while last > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._sum(node)
        return text[:low] + region + text[high:], len(region)


def with_token_tree(df: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Add ``n_tokens`` and the segment tree of the text, ``tree_chars`` and ``tree_tokens``."""
    df = df.drop(*[c for c in df.columns if c.lower() in ("n_tokens", "tree_chars", "tree_tokens")])
    at, ranks = df.columns.index(text), ranks or read_ranks()
    schema = _with(df.schema, "n_tokens long, tree_chars array<int>, tree_tokens array<int>")

    def build(batches):
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            trees = [TokenTree.of(t or "", lambda s: len(encode(s))) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.tokens[1] for t in trees], pa.int64()), pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                 pa.array([t.tokens for t in trees], pa.list_(pa.int32()))], names=schema.names)

    return df.mapInArrow(build, schema)


def recount_edited(df: DataFrame, edits: str = "edits", text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Apply ``edits`` (array of start, end, text) to texts with trees: text, count and tree become those of the edited text.

    ``n_encoded`` tells how many characters had to be encoded.
    """
    df = df.drop(*[c for c in df.columns if c.lower() == "n_encoded"])
    schema, ranks = _with(df.schema, "n_encoded long"), ranks or read_ranks()
    places = [df.columns.index(c) for c in (text, edits, "tree_chars", "tree_tokens", "n_tokens")]

    def recount(batches):
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            out = []
            for own, changes, chars, tokens in zip(*(batch.column(i).to_pylist() for i in places[:4])):
                tree, encoded, own = TokenTree(chars, tokens), 0, own or ""
                size = len(own)
                for change in reversed(changes or []):
                    own, more = tree.edit(own, min(change["start"], size), min(change["end"], size), change["text"] or "", lambda s: len(encode(s)))
                    encoded += more
                out.append((own, changes, tree.chars, tree.tokens, tree.tokens[1], encoded))
            columns = list(batch.columns)
            for i, values in zip(places, zip(*out)):
                columns[i] = pa.array(values, columns[i].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x[5] for x in out], pa.int64())], names=schema.names)

    return df.mapInArrow(recount, schema)


def _with(schema: StructType, more: str) -> StructType:
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
