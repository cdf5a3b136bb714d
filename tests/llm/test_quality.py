import zlib

import numpy as np
import pytest

from assaylake.llm.quality import (
    fit_pairwise_ranker,
    filter_by_quality,
    score_documents,
)
from assaylake.llm.queries import quality_scores
from tests.comparison import assert_same_rows, get_executed_plan, read_stored_rows
from tests.llm.texts import documents, make_prose
from tests.rows import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text: a repeated phrase for odd seeds, noisy uppercase words for even seeds."""
    words = make_prose(seed, 80).split()
    return (
        " ".join(words[:4] * 20)
        if seed % 2
        else " ".join(f"{word.upper()}$$" for word in words)
    )


CORPUS = [
    (
        doc_id,
        make_corrupted_text(doc_id // 4) if doc_id % 4 == 0 else make_prose(doc_id, 80),
    )
    for doc_id in range(100)
]
KNOWN_LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(40)]


def test_ranker_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights, (left, right) = np.array([2.0, -1.0, 0.0]), rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(len(left)) < 1 / (1 + np.exp((right - left) @ weights)))[
        :, None
    ]
    assert fit_pairwise_ranker(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    ) == pytest.approx(weights, abs=0.07)


def test_accuracy_on_held_out_labels(spark, medium_data):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_data).collect()
    }
    assert len(scored_by_id) == len(read_stored_rows(medium_data, "documents"))
    for row in scored_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality in (0, 1):
        labelled = [
            scored_by_id[row["doc_id"]]
            for row in read_stored_rows(medium_data, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in labelled if row.held_out])
            >= 0.97
        )


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_data)
    )


def test_filter_handles_edge_case_rows_and_labels(spark):
    high_quality_rows = [
        (None, make_prose(200, 50)),
        (201, make_prose(201, 60_000)),
        CORPUS[1],
    ]
    docs_df = documents(
        spark,
        [
            *CORPUS,
            *high_quality_rows,
            (None, make_corrupted_text(1)),
            (202, None),
            (203, ""),
            (204, " \n"),
        ],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [
            *KNOWN_LABELS,
            KNOWN_LABELS[0],
            (None, 0),
            (41, None),
            (42, 7),
            (43, 0),
            (43, 1),
            (202, 1),
            (999, 0),
        ],
    )
    filtered_df = filter_by_quality(docs_df, labels_df, sample_per_label=15)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [*(row for row in CORPUS if row[0] % 4), *high_quality_rows],
    )


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_reject_share_caps_rejection_rate(spark, share):
    scores_df = score_documents(
        documents(spark, CORPUS),
        make_df(spark, LABEL_SCHEMA, KNOWN_LABELS),
        reject_share=share,
    )
    assert 100 * share - 3 <= scores_df.filter("NOT accepted").count() <= 100 * share


@pytest.mark.parametrize(
    ("rows", "labels"), [(CORPUS, []), (CORPUS, [(1, 1)]), ([], KNOWN_LABELS)]
)
def test_accepts_all_documents_when_no_preference_pairs_exist(spark, rows, labels):
    scores_df = score_documents(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert scores_df.filter("accepted").count() == len(rows)
