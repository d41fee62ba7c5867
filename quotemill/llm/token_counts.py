"""Incremental token counts that are updated after edits without re-encoding whole documents.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, so counts are additive
across any guaranteed pre-token boundary. Each document stores a segment tree whose leaves are short runs of
pre-tokens and whose nodes hold the character and token counts of their subtrees. An edit locates the affected
leaves by character count, re-encodes only those, and updates their ancestors.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, sort_array, struct, transform

from quotemill.llm.columns import text_or_empty, with_struct_fields

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 256

# The pre-tokenization pattern that the byte-level BPE rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character pairs that SPLIT_PATTERN always puts in separate pre-tokens, regardless of context.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?/。，、]")

_MAX_LEAVES_PER_NODE = 4
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_TREE_DDL = "token_tree struct<chars: array<int>, tokens: array<int>>"

Leaf = tuple[int, int]
Measure = Callable[[str], list[Leaf]]


class TokenCounter:
    """Counts tokens using a tiktoken rank file. Special token strings are treated as ordinary text."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS):
        self._ranks = Path(ranks_path).read_bytes()
        self._leaf_chars = leaf_chars

    def index(self, docs_df: DataFrame) -> DataFrame:
        """Add each document's `n_tokens`, and the `token_tree` to store with it for later edits.

        Null text is treated as empty and has no tokens. Each row is counted independently, including duplicates.
        """

        @arrow_udf(f"n_tokens bigint, {_TREE_DDL}")
        def build_tree_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_leaves = self._measure()
            for texts in batches:
                trees = (TokenTree.over(compute_leaves(text.as_py())) for text in texts)
                results = [(tree.n_tokens, (tree.chars, tree.tokens)) for tree in trees]
                yield pa.array(
                    results,
                    pa.struct({"n_tokens": pa.int64(), "token_tree": _TREE_ARROW_TYPE}),
                )

        return with_struct_fields(
            docs_df, build_tree_udf.asNondeterministic()(text_or_empty())
        )

    def apply_edits(self, indexed_df: DataFrame) -> DataFrame:
        """Apply each row's `edits` and update its `text`, `n_tokens` and `token_tree`.

        An edit replaces the code points in [`start`, `end`) of the original text with `replacement`.
        Edits are sorted by (`start`, `end`, `replacement`). Positions are clamped between the end of the
        previous edit and the end of the text. An edit with a null position is ignored, a null replacement
        deletes the range, and null `edits` is a no-op. A row without a tree is indexed first.

        `n_encoded_chars` is the number of characters re-encoded for the edits. The result can be edited again.
        """
        fields = {
            "text": pa.string(),
            "n_tokens": pa.int64(),
            "n_encoded_chars": pa.int64(),
            "token_tree": _TREE_ARROW_TYPE,
        }

        @arrow_udf(f"text string, n_tokens bigint, n_encoded_chars bigint, {_TREE_DDL}")
        def apply_edits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_leaves = self._measure()
            for rows in batches:
                yield pa.array(
                    [
                        _apply_sorted_edits(compute_leaves, **row.as_py())
                        for row in rows
                    ],
                    pa.struct(fields),
                )

        valid_edits = F.filter(
            "edits", lambda e: e["start"].isNotNull() & e["end"].isNotNull()
        )
        sortable_edits = transform(
            valid_edits,
            lambda e: struct(*(e[f].alias(f) for f in ("start", "end", "replacement"))),
        )
        row = struct(
            text_or_empty().alias("text"),
            "token_tree",
            sort_array(sortable_edits).alias("edits"),
        )
        return with_struct_fields(
            indexed_df, apply_edits_udf.asNondeterministic()(row)
        ).drop("edits")

    def _measure(self) -> Measure:
        """Return a function that splits text into leaves at safe boundaries and counts their characters and tokens."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        encoding = tiktoken.Encoding(
            "counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def compute_leaves(text: str) -> list[Leaf]:
            leaves, start = [], 0
            while start < len(text):
                boundary = _SAFE_BOUNDARY.search(text, start + self._leaf_chars)
                end = boundary.start() if boundary else len(text)
                leaves.append(
                    (end - start, len(encoding.encode_ordinary(text[start:end])))
                )
                start = end
            return leaves

        return compute_leaves


class TokenTree:
    """A segment tree of character and token counts. The root is node 1, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[Leaf]) -> TokenTree:
        """Build a tree from (characters, tokens) leaves, padded to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        return tree.replace(width, 2 * width, leaves)

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text."""
        node = 1
        start = 0
        position = max(0, min(position, self.chars[1] - 1))
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= position:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, start: int, end: int, leaves: list[Leaf]) -> TokenTree:
        """Replace the nodes in [`start`, `end`) with new leaves and update their ancestors' counts.

        Excess leaves are merged. Only above `_MAX_LEAVES_PER_NODE` is the tree rebuilt, using the stored counts.
        """
        leaves_per_node = -(-len(leaves) // (end - start))
        if leaves_per_node > _MAX_LEAVES_PER_NODE:
            nodes = list(zip(self.chars, self.tokens))
            return TokenTree.over(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : start] + leaves + nodes[end:]
                    if leaf[0]
                ]
            )
        groups = [
            leaves[i * leaves_per_node : (i + 1) * leaves_per_node]
            for i in range(end - start)
        ]
        self.chars[start:end] = [
            sum(n_chars for n_chars, _ in group) for group in groups
        ]
        self.tokens[start:end] = [
            sum(n_tokens for _, n_tokens in group) for group in groups
        ]
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            for sums in self.chars, self.tokens:
                sums[start:end] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(start, end)
                ]
        return self


def _apply_sorted_edits(
    compute_leaves: Measure,
    text: str,
    token_tree: dict | None,
    edits: list[dict] | None,
) -> tuple:
    """Apply sorted edits from left to right.

    Invariant: the edited text is `flushed_parts`, then `buffer`, then `text[n_read:]`. The buffer
    consists of whole leaves and is all that an edit has to copy, regardless of text length.
    """
    tree = (
        TokenTree(**token_tree) if token_tree else TokenTree.over(compute_leaves(text))
    )
    flushed_parts = []
    n_flushed = 0
    buffer = ""
    n_read = 0
    previous_end = 0
    n_encoded = 0
    for edit in edits or ():
        old_start = min(max(edit["start"], previous_end), len(text))
        previous_end = min(max(edit["end"], old_start), len(text))
        length_delta = tree.chars[1] - len(text)
        start = old_start + length_delta
        end = previous_end + length_delta

        # A boundary depends on the characters on both sides of it, so extend the dirty range by one at each end.
        (first_leaf, first_start), (last_leaf, last_start) = tree.leaf_at(
            start - 1
        ), tree.leaf_at(end)
        read_end = max(n_read, last_start + tree.chars[last_leaf] - length_delta)
        buffer = buffer + text[n_read:read_end]
        n_read = read_end
        flushed_parts.append(buffer[: first_start - n_flushed])
        buffer = buffer[first_start - n_flushed :]
        n_flushed = first_start
        dirty_end = last_start + tree.chars[last_leaf] - n_flushed
        dirty_text = (
            buffer[: start - n_flushed]
            + (edit["replacement"] or "")
            + buffer[end - n_flushed : dirty_end]
        )
        buffer = dirty_text + buffer[dirty_end:]
        tree = tree.replace(first_leaf, last_leaf + 1, compute_leaves(dirty_text))
        n_encoded += len(dirty_text)
    return (
        "".join((*flushed_parts, buffer, text[n_read:])),
        tree.n_tokens,
        n_encoded,
        (tree.chars, tree.tokens),
    )
