from assaylake.operators.search import analogs
from tests.comparison import assert_same_rows
from tests.growth.crowds import SIMILAR_PAIRS, run_with_bounded_shuffle


def test_compound_families_does_not_reshuffle_oversized_buckets(spark):
    rows = run_with_bounded_shuffle(spark, analogs.compound_families)
    assert_same_rows(
        rows,
        [
            (member, first, 2)
            for first, second, _ in SIMILAR_PAIRS
            for member in (first, second)
        ],
    )
