import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assaylake.llm.queries import repeated_passages
from assaylake.llm.substring_dedup import remove_repeats, with_repeated_spans
from assaylake.llm.suffix_sort import bucket_pointers
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import configured
from tests.llm.texts import (
    SMALL_LIMITS_CONF,
    documents,
    segments_outside_spans,
    make_prose,
    reference_repeated_spans,
    mutate_words,
)


@given(
    st.text("ab\0", max_size=300).map(str.encode),
    st.integers(1, 120),
    st.integers(1, 3),
)
def test_bucket_pointers_order_suffixes_lexicographically(data, depth, n_copies):
    data *= n_copies
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    ordered = sorted(
        (data[start : start + depth], pointers[start])
        for start in range(len(data) - depth + 1)
    )
    assert all(
        p == q if a == b else p < q for (a, p), (b, q) in zip(ordered, ordered[1:])
    )


def make_edge_case_corpus() -> list[tuple]:
    passage = make_prose(1, 60)
    original = make_prose(2, 400)
    rng = random.Random(0)
    ascii_text = make_prose(3, 80).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{ascii_text[:200]}>",
        f"({ascii_text[:200]})",
        f"<{ascii_text[200:399]}>",
        f"({ascii_text[200:399]})",
        original,
        *(mutate_words(original, 4, seed) for seed in range(6)),
        *(
            f"{make_prose(10 + i, 30)} {passage} {make_prose(50 + i, 30)}"
            for i in range(30)
        ),
        f"{make_prose(4, 50)} | {make_prose(5, 20)} | {make_prose(4, 50)}",
        "a" * 200,
        "b" * 201,
        "cd" * 3000,
        f"{make_prose(6, 10)} {'spam ' * 45}{make_prose(7, 10)}",
        make_prose(8, 25),
        make_prose(9, 25),
        make_prose(8, 25) + make_prose(9, 25),
        f"é{make_prose(90, 45)}ü",
        f"©{make_prose(90, 45)}ä",
        "".join(rng.choices(["x" * 70, "y", "z" * 99], k=300)),
        f"{make_prose(91, 50_000)} {passage}",
    ]
    return [
        *enumerate(texts),
        (None, make_prose(92, 60)),
        (None, make_prose(93, 60)),
        (3, make_prose(92, 50)),
        *[(500, make_prose(94, 60))] * 2,
    ]


@pytest.mark.parametrize(
    ("limits", "min_bytes"),
    [({}, 200), (SMALL_LIMITS_CONF, 200), (SMALL_LIMITS_CONF, 31)],
)
def test_repeated_spans_match_brute_force_reference(spark, limits, min_bytes):
    rows = make_edge_case_corpus()
    expected = [
        (*row, spans)
        for row, spans in zip(
            rows, reference_repeated_spans([text for _, text in rows], min_bytes)
        )
    ]
    with configured(spark, limits):
        actual = with_repeated_spans(documents(spark, rows), min_bytes).collect()
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual],
        expected,
    )


def test_remove_repeats_preserves_columns_and_valid_utf8(spark):
    rows = make_edge_case_corpus()
    expected = [
        (
            doc_id,
            text
            and "".join(
                segment.decode(errors="ignore")
                for segment in segments_outside_spans(text, spans)
            ),
            "extra",
        )
        for (doc_id, text), spans in zip(
            rows, reference_repeated_spans([text for _, text in rows], 200)
        )
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text", "spans"), expected)
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_counts_and_digests_match_reference(spark, small_data):
    rows = read_stored_rows(small_data, "documents")
    expected = []
    for row, spans in zip(
        rows, reference_repeated_spans([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        deduplicated = b"".join(segments_outside_spans(row["text"], spans))
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, small_data), expected)
