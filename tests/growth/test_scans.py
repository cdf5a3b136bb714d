import numpy as np

from assaylake.functions.arrays import pack_rows
from assaylake.operators.search.matching import Matcher
from assaylake.operators.search.metrics import Hamming
from assaylake.settings import TILE_ROWS
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.rows import make_df


def test_scan_emits_only_top_k_across_batches(spark):
    words = pack_rows(
        np.random.default_rng(0).random((20_000, 1024), np.float32) < 0.03
    )
    queries = make_df(
        spark, "id bigint, query array<bigint>", enumerate(words[:150].tolist())
    )
    items = make_df(
        spark, "other bigint, item array<bigint>", enumerate(words.tolist())
    ).coalesce(1)
    expected = []
    for query_id in range(150):
        distances = np.bitwise_count((words ^ words[query_id]).view(np.uint64)).sum(
            axis=1
        )
        expected += [
            (query_id, int(i), float(distances[i]))
            for i in np.argsort(distances, kind="stable")[:5]
        ]
    with configured(spark, {TILE_ROWS.key: len(words)}):
        assert_same_rows(
            Matcher(Hamming(), "id", "other").shortlist(queries, items, 5), expected
        )
