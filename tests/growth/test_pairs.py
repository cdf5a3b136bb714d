from assaylake import settings
from assaylake.operators.search import analogs
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.growth.crowds import SIMILAR_PAIRS, COMPOUNDS, run_with_bounded_shuffle
from tests.growth.measuring import run_and_measure_shuffle
from tests.rows import make_df


def test_pairs_are_deduplicated_without_reshuffling_oversized_buckets(spark):
    rows = run_with_bounded_shuffle(spark, analogs.similar_pairs)
    assert_same_rows(
        rows, [(first, second, 1, 1, score) for first, second, score in SIMILAR_PAIRS]
    )


def test_shuffle_stays_small_for_buckets_near_cell_limit(spark):
    catalog = make_df(spark, "compounds", COMPOUNDS)
    with configured(spark, {settings.CELL_ROWS.key: 640}):
        rows, shuffle_bytes = run_and_measure_shuffle(
            spark, lambda: analogs.similar_pairs(catalog)
        )
    assert shuffle_bytes < 350 * len(COMPOUNDS)
    assert_same_rows(
        rows, [(first, second, 1, 1, score) for first, second, score in SIMILAR_PAIRS]
    )
