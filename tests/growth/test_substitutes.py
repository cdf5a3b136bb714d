from assaylake import settings
from assaylake.operators.search import analogs
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.growth.crowds import SIMILAR_PAIRS, COMPOUNDS, run_with_bounded_shuffle
from tests.growth.measuring import run_and_measure_shuffle
from tests.rows import make_df


def test_purchasable_analogs_does_not_reshuffle_oversized_buckets(spark):
    rows = run_with_bounded_shuffle(spark, analogs.purchasable_analogs)
    assert_same_rows(
        rows,
        [
            (withdrawn, for_sale, None, score)
            for withdrawn, for_sale, score in SIMILAR_PAIRS
        ],
    )


def test_for_sale_compounds_in_oversized_buckets_are_not_replicated_for_self_join(
    spark,
):
    compounds = [
        row
        for row in COMPOUNDS
        if row["purchasable"] == "for-sale" or row["zinc_id"] < "c0020"
    ]
    catalog = make_df(spark, "compounds", compounds)
    with configured(
        spark, {settings.CELL_ROWS.key: 64, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        rows, shuffle_bytes = run_and_measure_shuffle(
            spark, lambda: analogs.purchasable_analogs(catalog)
        )
    assert shuffle_bytes < 650 * len(compounds)
    assert_same_rows(
        rows,
        [
            (withdrawn, for_sale, None, score)
            for withdrawn, for_sale, score in SIMILAR_PAIRS[:20]
        ],
    )
