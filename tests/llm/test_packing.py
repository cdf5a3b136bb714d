from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from assaylake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    pack_texts,
    sequence_costs,
)
from assaylake.llm.queries import SEQUENCE_LENGTHS, packed_sequences
from tests.comparison import assert_same_rows, get_executed_plan, read_stored_rows
from tests.llm.texts import documents, make_prose, words
from tests.rows import make_df


def test_assigns_piece_to_best_fit_bin():
    assert best_fit_decreasing([1, 4, 5, 7], {10: 10}) == (
        [1, 1, 1, 0],
        [9, 5, 0, 0],
        [10, 10],
    )


@pytest.mark.parametrize(
    ("costs", "capacities"), [({4: 4, 8: 7}, [8, 8, 4]), ({4: 4, 8: 9}, [4] * 5)]
)
def test_new_bin_uses_capacity_with_lowest_cost_per_token(costs, capacities):
    assert best_fit_decreasing([4] * 5, costs)[2] == capacities


def test_underfilled_bin_is_downsized():
    assert best_fit_decreasing([4, 4, 4], {8: 9, 11: 10}) == (
        [1, 0, 0],
        [0, 4, 0],
        [8, 8],
    )


@given(st.lists(st.integers(1, 16)).map(sorted))
def test_bins_are_filled_contiguously_and_use_smallest_sufficient_capacity(lengths):
    bins, offsets, capacities = best_fit_decreasing(
        lengths, sequence_costs([4, 8, 16], overhead=1)
    )
    assert_valid_packing(
        [
            (bin_id, capacities[bin_id], *piece)
            for bin_id, *piece in zip(bins, offsets, lengths)
        ],
        [4, 8, 16],
    )


def assert_valid_packing(pieces: list[tuple], allowed_capacities: list[int]) -> float:
    """Validate `(sequence_id, capacity, offset, length)` rows and return the capacity utilization."""
    sequences = defaultdict(list)
    for sequence_id, capacity, offset, length in pieces:
        sequences[sequence_id, capacity].append((offset, length))
    assert len(dict(sequences.keys())) == len(sequences)
    for (_, capacity), spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert capacity == min(
            size for size in allowed_capacities if size >= sum(lengths)
        )
    return sum(piece[3] for piece in pieces) / max(
        1, sum(capacity for _, capacity in sequences)
    )


def test_input_documents_pack_losslessly_with_high_utilization(spark, medium_data):
    pieces = packed_sequences(spark, medium_data).orderBy("start").collect()
    assert (
        assert_valid_packing(
            [(*piece[:3], piece.length) for piece in pieces], SEQUENCE_LENGTHS
        )
        >= 0.99
    )
    texts = defaultdict(str)
    for piece in pieces:
        assert piece.length == len(words(piece.text)) and piece.start == len(
            words(texts[piece.doc_id])
        )
        texts[piece.doc_id] += piece.text
    assert texts == {
        row["doc_id"]: row["text"] for row in read_stored_rows(medium_data, "documents")
    }


def test_packs_edge_case_rows_across_multiple_batches(spark):
    long_text = f" {make_prose(1, 50_001)}\n"
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, long_text),
        *[(5, "the same row")] * 900,
    ]
    packed = pack_texts(
        documents(spark, rows), sequence_costs([50, 1000]), lot_bytes=40_000
    )
    pieces = packed.orderBy("start").collect()
    assert_valid_packing([(*piece[:3], piece.length) for piece in pieces], [50, 1000])
    assert Counter(piece.doc_id for piece in pieces) == {None: 1, 4: 51, 5: 900}
    assert "".join(piece.text for piece in pieces if piece.doc_id == 4) == long_text
    assert len({piece.sequence_id for piece in pieces if piece.doc_id == 5}) >= 8
    for sequence in assemble_sequences(packed).collect():
        assert (
            sequence.length == len(words(" ".join(sequence.texts))) <= sequence.capacity
        )
    assert pack_texts(documents(spark, []), {8: 1}).isEmpty()


def test_packing_generic_pieces_is_independent_of_partitioning(spark):
    pieces = make_df(
        spark,
        "id int, length int, capacity string",
        [(n, n % 9 or None, "extra") for n in range(90)],
    )
    packed = pack_pieces(pieces, {8: 1}, 3, ["id"])
    assert get_executed_plan(packed).count("Exchange") == 1 and packed.count() == 80
    assert_same_rows(pack_pieces(pieces.repartition(7), {8: 1}, 3, ["id"]), packed)
    with pytest.raises(PythonException, match="fits no permitted"):
        pack_pieces(pieces, {7: 1}, 1, ["id"]).collect()
