import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.llm.buffers import RaggedArray, lengths_to_bounds
from assaylake.llm.hashing import SLAB_SIZE, RollingHash
from assaylake.llm.winnowing import (
    Winnower,
    fingerprint,
    fingerprint_similarity,
    matching_positions,
    with_fingerprints,
)
from tests.comparison import get_executed_plan
from tests.llm.texts import documents, make_prose
from tests.rows import make_df

HASHER = RollingHash()


def reference_winnow_positions(text: bytes, gram: int, window: int) -> list[int]:
    ngrams = (
        np.frombuffer(text[start : start + gram], np.uint8)
        for start in range(len(text) - gram + 1)
    )
    hashes = [int(HASHER.grams(ngram, gram)[0]) >> 20 for ngram in ngrams]
    windows = (
        range(start, start + window) for start in range(len(hashes) - window + 1)
    )
    return sorted(
        {min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows}
    )


def winnow_positions(texts: list[bytes], gram: int, window: int) -> list[list[int]]:
    data = RaggedArray(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_bounds([len(text) for text in texts]),
    )
    selected = Winnower(gram, window).select(data)
    return [selected.position[selected.text == i].tolist() for i in range(len(texts))]


@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_each_window_selects_its_rightmost_minimum(texts, gram, window):
    assert winnow_positions(texts, gram, window) == [
        reference_winnow_positions(text, gram, window) for text in texts
    ]


def test_winnowing_matches_reference_across_slab_boundaries():
    text = make_prose(0, SLAB_SIZE // 3).encode()
    assert len(text) > 2 * SLAB_SIZE and winnow_positions([text], 7, 12) == [
        reference_winnow_positions(text, 7, 12)
    ]


@pytest.mark.parametrize(("gram", "window"), [(12, 16), (25, 76)])
def test_locates_shared_passages_at_guarantee_threshold(spark, gram, window):
    passages = [make_prose(seed, 40)[: gram + window - 1] for seed in range(40)]
    pairs = [
        (
            f"{make_prose(100 + i, 30)}🙂{passage}#",
            f"{'é' * i}{passage}{make_prose(200 + i, 30)}",
        )
        for i, passage in enumerate(passages)
    ]
    pairs_df = make_df(spark, "a string, b string", pairs)
    fingerprint_cols = (fingerprint(column, gram, window) for column in "ab")
    for a, b, matches in pairs_df.select(
        "*", matching_positions(*fingerprint_cols)
    ).collect():
        assert matches and all(
            a[left : left + gram] == b[right : right + gram] for left, right in matches
        )


def test_similarity_approximates_ngram_overlap(spark):
    text = make_prose(1, 2000)
    unrelated = make_prose(2, 2000)
    pairs = [
        (text, text),
        (text, text[: len(text) // 2]),
        (text, unrelated),
        (None, ""),
        ("", "a"),
        ("short", "shore"),
    ]
    pairs_df = make_df(spark, "a string, b string", pairs)
    scores_df = pairs_df.select(
        fingerprint_similarity(fingerprint("a", 25, 76), fingerprint("b", 25, 76))
    )
    assert [row[0] for row in scores_df.collect()] == [
        1,
        pytest.approx(0.5, abs=0.06),
        0,
        1,
        0,
        0,
    ]

    # The text generator uses few syllables, so unrelated texts share some n-grams of the default length.
    left_ngrams, right_ngrams = (
        {doc[pos : pos + 12] for pos in range(len(doc) - 11)}
        for doc in (text, unrelated)
    )
    baseline_jaccard = pytest.approx(
        len(left_ngrams & right_ngrams) / len(left_ngrams | right_ngrams), abs=0.002
    )
    scores_df = pairs_df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert [row[0] for row in scores_df.collect()] == [
        1,
        pytest.approx(0.5, abs=0.06),
        baseline_jaccard,
        1,
        0,
        0,
    ]


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    long_text = make_prose(3, 60_000)
    docs_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "hi"),
            (2, "hi"),
            (3, long_text),
            (4, long_text),
            (5, "a" * 105),
        ],
    )
    fingerprints_df = with_fingerprints(docs_df)
    assert (
        "Exchange" not in get_executed_plan(fingerprints_df)
        and fingerprints_df.columns == docs_df.columns
    )
    null_fp, empty_fp, short_fp, short_dup_fp, long_fp, long_dup_fp, tied_fp = (
        row.fingerprint for row in fingerprints_df.collect()
    )
    assert (
        null_fp == empty_fp == ([], [])
        and short_fp == short_dup_fp
        and short_fp.positions == [0]
    )
    assert long_fp == long_dup_fp and long_fp.positions[-1] >= len(long_text) - 27
    assert tied_fp.positions == list(range(15, 94))
    assert with_fingerprints(
        docs_df.filter("doc_id = 5"), 25, 76
    ).first().fingerprint.positions == list(range(75, 81))
    assert with_fingerprints(docs_df.filter(F.lit(False))).isEmpty()


def test_short_near_duplicates_have_nonzero_similarity(spark):
    pairs = []
    for length in range(54, 200):
        text = make_prose(length, 60)[:length]
        unrelated = make_prose(1000 + length, 60).upper()
        midpoint = length // 2
        pairs += [
            (text, text[:midpoint] + unrelated[: length - midpoint]),
            (text, f"{unrelated}{text}{unrelated}"),
        ]
        pairs.append((text, f"{text[:midpoint]}#{text[midpoint + 1 :]}"))
    pairs_df = make_df(spark, "a string, b string", pairs)
    scores = [
        score
        for score, in pairs_df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert min(scores) > 0 and max(scores[0::3] + scores[1::3]) < 1


@pytest.mark.parametrize(("gram", "window"), [(12, 16), (25, 76)])
def test_text_shorter_than_window_selects_rightmost_minimum(spark, gram, window):
    ascii_text = make_prose(4, 60).encode("ascii", "ignore").decode()
    texts = [
        source[:length]
        for source in (ascii_text, "a" * 100)
        for length in range(gram, gram + window)
    ]
    expected = [
        reference_winnow_positions(text.encode(), gram, len(text) - gram + 1)
        for text in texts
    ]
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(text, text[pos : pos + gram]) for text, (pos,) in zip(texts, expected)],
    )
    fingerprints = pairs_df.select(
        fingerprint("a", gram, window), fingerprint("b", gram, window)
    ).collect()
    assert [text_fp.positions for text_fp, _ in fingerprints] == expected
    assert all(text_fp.hashes == ngram_fp.hashes for text_fp, ngram_fp in fingerprints)


def test_multiple_fingerprint_columns_share_one_python_eval_node(spark):
    texts_df = make_df(
        spark,
        "a string, b string, c string",
        [(make_prose(1, 40), make_prose(1, 40), None)],
    )
    fingerprints_df = texts_df.select(
        *(fingerprint(name).alias(name) for name in texts_df.columns)
    )
    assert get_executed_plan(fingerprints_df).count("ArrowEvalPython") == 1
    a, b, c = fingerprints_df.first()
    assert a == b and a.hashes and not c.hashes
