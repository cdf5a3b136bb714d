"""A synthetic catalog whose fingerprints use so few bit positions that every bucket is oversized."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from assaylake import settings
from tests.conftest import configured
from tests.growth.measuring import run_and_measure_shuffle
from tests.models.fingerprints import tanimoto_matrix
from tests.rows import make_compound, make_df


def _make_analog_pairs() -> list[dict]:
    """Generate withdrawn compounds, each followed by a close analog that is for sale."""
    rng = random.Random(0)
    return [
        make_compound(
            f"c{pair_id:04}{offset}", on_bits[offset : offset + 45], purchasable=status
        )
        for pair_id, on_bits in enumerate(
            rng.sample(range(150), 48) for _ in range(1000)
        )
        for offset, status in ((0, "withdrawn"), (3, "for-sale"))
    ]


COMPOUNDS = _make_analog_pairs()
IDS = [row["zinc_id"] for row in COMPOUNDS]
_SCORES = tanimoto_matrix(COMPOUNDS)
SIMILAR_PAIRS = [
    (IDS[a], IDS[b], float(_SCORES[a, b]))
    for a, b in zip(*(_SCORES >= 0.8).nonzero())
    if a < b
]


def run_with_bounded_shuffle(
    spark: SparkSession, job: Callable[[DataFrame], DataFrame]
) -> list[Row]:
    with configured(spark, {settings.BUCKET_ROWS.key: 32}):
        rows, shuffle_bytes = run_and_measure_shuffle(
            spark, lambda: job(make_df(spark, "compounds", COMPOUNDS))
        )
    assert shuffle_bytes < 1_500 * len(COMPOUNDS)
    return rows
