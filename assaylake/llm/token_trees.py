"""Incremental token counting: update counts after edits without re-encoding the whole text.

Byte-level BPE never merges across pre-tokens, and no pre-token extends from a non-whitespace character into whitespace.
Splitting a text at those boundaries therefore preserves its token count. The segments are the leaves of a segment tree
that sums character and token counts. An edit locates the affected leaves by character offset, re-encodes them, and
updates the sums in their ancestors.
"""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.llm.buffers import iter_text_chunks

# The pre-tokenization pattern used by GPT-2 and compatible vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")

# The encoder's regex engine can overflow its stack on longer segments, so those are pre-tokenized separately.
_MAX_DIRECT_ENCODE_CHARS = 100_000

_TOKEN_COUNT_SCHEMA = "text string, n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer that uses `PRE_TOKEN_PATTERN`."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local `.tiktoken` file, in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )


class SegmentTokenCounter:
    """Splits text into segments of about `segment_chars` and counts their tokens. Create one instance per task."""

    def __init__(self, ranks: dict[bytes, int], segment_chars: int):
        self._ranks = ranks
        self._segment_chars = segment_chars
        self._encode = self._encoder(PRE_TOKEN_PATTERN)
        self._encode_pre_token = None

    def segments(self, text: str) -> tuple[list[int], list[int]]:
        """Split `text` into segments and return their character counts and token counts."""
        char_counts, token_counts, start = [], [], 0
        while start < len(text):
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + self._segment_chars)
            stop = boundary.start() if boundary else len(text)
            char_counts.append(stop - start)
            token_counts.append(self._count(text[start:stop]))
            start = stop
        return char_counts, token_counts

    def _count(self, segment: str) -> int:
        if len(segment) <= _MAX_DIRECT_ENCODE_CHARS:
            return len(self._encode(segment))
        self._encode_pre_token = self._encode_pre_token or self._encoder(r"(?s).+")
        return sum(
            len(self._encode_pre_token(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, segment)
        )

    def _encoder(self, pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "given", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
        return encoding.encode_ordinary


@dataclass
class TokenTree:
    """Two parallel segment trees: node 1 is the root, node `i` sums `2i` and `2i + 1`, and unused leaves hold 0."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, char_counts: list[int], token_counts: list[int]) -> "TokenTree":
        width = 1 << max(len(char_counts) - 1, 0).bit_length()
        tree = cls(
            *(
                [0] * width + leaves + [0] * (width - len(leaves))
                for leaves in (char_counts, token_counts)
            )
        )
        tree._add_up(width, width + max(len(char_counts), 1) - 1)
        return tree

    def edit(
        self,
        text: str,
        start: int,
        stop: int,
        replacement: str,
        counter: SegmentTokenCounter,
    ) -> tuple[str, int]:
        """Replace `text[start:stop]`, update the tree, and return the new text and the re-encoded character count."""
        # Include one character of context on each side so that the outer boundaries fall between unchanged characters.
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(min(stop, len(text) - 1))
        region_stop = last_start + self.chars[last]
        region = text[region_start:start] + replacement + text[stop:region_stop]
        self._replace_leaves(first, last, *counter.segments(region))
        return text[:region_start] + region + text[region_stop:], len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` and its start offset. For empty text, return the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _replace_leaves(
        self, first: int, last: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        padding = last - first + 1 - len(char_counts)
        for tree, leaves in ((self.chars, char_counts), (self.tokens, token_counts)):
            tree[first : last + 1] = leaves + [0] * padding
        if padding >= 0:
            self._add_up(first, last)
            return
        # The new leaves do not fit in the replaced range, so rebuild the tree from the existing leaf counts.
        width = (len(self.chars) + padding) // 2
        rebuilt = TokenTree.over(
            *(
                [count for count in tree[width:] if count]
                for tree in (self.chars, self.tokens)
            )
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, segment_chars: int = 256
) -> DataFrame:
    """Add `n_tokens` for the full `text`, and the `token_tree` used by `apply_edits`. Requires no shuffle.

    Null text becomes an empty string with zero tokens. Special tokens are encoded as ordinary text. Rows are processed
    independently, so IDs may be null or duplicated. Other columns pass through unless an output has the same name.
    """

    def count_document(counter: SegmentTokenCounter, text: str) -> tuple:
        tree = TokenTree.over(*counter.segments(text))
        return text, tree.tokens[1], vars(tree)

    return _map_documents(
        documents, vocabulary, segment_chars, count_document, [], _TOKEN_COUNT_SCHEMA
    )


def apply_edits(
    documents: DataFrame, vocabulary: Vocabulary, segment_chars: int = 256
) -> DataFrame:
    """Apply each row's `edits` to `text`, `n_tokens` and `token_tree`, and add `encoded_chars` (characters encoded).

    `edits` is an array of `(start, delete, insert)` with 0-based code point offsets, and is dropped from the output.
    Edits apply in order, each to the result of the previous one. Ranges are clamped to the text. A null list, edit or
    start is a no-op; a null `delete` or `insert` deletes or inserts nothing. The tree is rebuilt if it is null or does
    not match the text's length.
    """

    def edit_document(
        counter: SegmentTokenCounter,
        text: str,
        stored: dict | None,
        edits: list[dict | None] | None,
    ) -> tuple:
        is_valid = (
            stored and stored["tokens"] and (stored["chars"] or [])[1:2] == [len(text)]
        )
        tree, encoded_chars = (
            (TokenTree(**stored), 0)
            if is_valid
            else (TokenTree.over(*counter.segments(text)), len(text))
        )
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                stop = min(max(edit["start"] + (edit["delete"] or 0), start), len(text))
                text, region_chars = tree.edit(
                    text, start, stop, edit["insert"] or "", counter
                )
                encoded_chars += region_chars
        return text, tree.tokens[1], vars(tree), encoded_chars

    return _map_documents(
        documents,
        vocabulary,
        segment_chars,
        edit_document,
        ["token_tree", "edits"],
        f"{_TOKEN_COUNT_SCHEMA}, encoded_chars long",
    )


def _map_documents(
    df: DataFrame,
    vocabulary: Vocabulary,
    segment_chars: int,
    func: Callable,
    extra_cols: list[str],
    output_ddl: str,
) -> DataFrame:
    """Replace `text` and `extra_cols` with the `output_ddl` columns returned by `func(counter, text, *extra_cols)`."""
    if segment_chars < 1:
        raise ValueError(f"segment_chars must be at least 1, got {segment_chars}")
    output_schema = StructType.fromDDL(output_ddl)
    input_cols = ["text", *extra_cols]
    df = df.drop(*(name for name in output_schema.names if name not in input_cols))
    df = df.withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    arrow_schema = to_arrow_schema(output_schema)
    ranks = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SegmentTokenCounter(ranks.value, segment_chars)
        for batch in batches:
            for rows, _ in iter_text_chunks(batch["text"]):
                results = [
                    func(counter, *row)
                    for row in zip(
                        *(batch[name][rows].to_pylist() for name in input_cols)
                    )
                ]
                passthrough = batch[rows].drop_columns(input_cols)
                columns = [
                    pa.array(values, field.type)
                    for field, values in zip(arrow_schema, zip(*results))
                ]
                yield pa.record_batch(
                    [*passthrough.columns, *columns],
                    [*passthrough.column_names, *arrow_schema.names],
                )

    return df.mapInArrow(
        encode,
        StructType(
            [
                *(field for field in df.schema if field.name not in input_cols),
                *output_schema,
            ]
        ),
    )
