import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.llm.token_trees import (
    PRE_TOKEN_PATTERN,
    SegmentTokenCounter,
    TokenTree,
    Vocabulary,
    apply_edits,
    count_tokens,
)
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.texts import documents, make_prose

EDITED_DOCUMENT_SCHEMA = "doc_id bigint, text string, edits array<struct<start: int, delete: int, insert: string>>"
FRAGMENTS = st.lists(
    st.sampled_from([*"ab'sé1!🙂 \n\t\xa0\x1c", "  ", "the", "'ll"]), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def count_whole(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.fixture(scope="module")
def tiny_segments(vocabulary) -> SegmentTokenCounter:
    return SegmentTokenCounter(vocabulary.ranks, 2)


@given(
    text=FRAGMENTS,
    edits=st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 12), FRAGMENTS), max_size=6
    ),
)
@settings(max_examples=400)
def test_root_count_matches_full_tokenization_after_each_edit(
    tiny_segments, count_whole, text, edits
):
    tree = TokenTree.over(*tiny_segments.segments(text))
    assert tree.tokens[1] == count_whole(text)
    for start, length, insert in edits:
        start, stop = min(start, len(text)), min(start + length, len(text))
        expected = text[:start] + insert + text[stop:]
        text, _ = tree.edit(text, start, stop, insert, tiny_segments)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            count_whole(expected),
        )


def test_counts_tokens_in_segments_exceeding_encoder_limit(tiny_segments, count_whole):
    text = "ab,c's" * 20_000 + " " * 120_000 + "end"
    assert sum(tiny_segments.segments(text)[1]) == count_whole(text)
    assert sum(tiny_segments.segments(" " * 1_100_000)[1]) == 1_100_000


def test_edits_to_stored_trees_retokenize_incrementally(
    spark, tmp_path, vocabulary, count_whole
):
    long_text = make_prose(0, 50_000)
    cases = [
        (
            (1, long_text, [(1000, 5, "new"), (200_000, 0, " 🙂 ")]),
            f"{long_text[:1000]}new{long_text[1005:200_002]} 🙂 {long_text[200_002:]}",
        ),
        ((None, None, [(0, 3, "from nothing")]), "from nothing"),
        ((2, "", None), ""),
        *[((3, "all of it", [(-5, 100, None)]), "")] * 2,
        (
            (
                4,
                "<|endoftext|>",
                [None, (None, 1, "x"), (99, None, "!"), (99, -3, "?")],
            ),
            "<|endoftext|>!?",
        ),
    ]
    counted_df = count_tokens(
        documents(spark, [row for row, _ in cases], EDITED_DOCUMENT_SCHEMA), vocabulary
    )
    counted_df.write.parquet(str(tmp_path / "trees"))
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    assert_same_rows(
        stored_df.select("doc_id", "n_tokens"),
        [(row[0], count_whole(row[1] or "")) for row, _ in cases],
    )
    edited_df = apply_edits(stored_df, vocabulary)
    assert "Exchange" not in get_executed_plan(edited_df)
    assert_same_rows(
        edited_df.select(
            "doc_id", "text", "n_tokens", F.col("encoded_chars") < 1200, "score"
        ),
        [(row[0], text, count_whole(text), True, "extra") for row, text in cases],
    )


def test_rebuilds_missing_or_stale_trees(spark, vocabulary, count_whole):
    counted_df = count_tokens(
        documents(
            spark, [(1, "one", [(0, 0, "so ")]), (2, "two", [])], EDITED_DOCUMENT_SCHEMA
        ),
        vocabulary,
    )
    stale_df = counted_df.withColumns(
        {
            "text": F.lit("many words"),
            "token_tree": F.expr("if(doc_id = 1, token_tree, NULL)"),
        }
    )
    assert_same_rows(
        apply_edits(stale_df, vocabulary).select("doc_id", "n_tokens"), [(1, 3), (2, 2)]
    )
    assert apply_edits(
        count_tokens(documents(spark, [], EDITED_DOCUMENT_SCHEMA), vocabulary),
        vocabulary,
    ).isEmpty()
