from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, read_stored_rows
from tests.llm.texts import (
    reference_components,
    documents,
    segments_outside_spans,
    make_prose,
    reference_repeated_spans,
    mutate_words,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages(spark, docs, data_dir, output_dir) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, medium_data, tmp_path):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    filtered, deduped, trimmed, mixed, packed = map(
        sorted, run_stages(spark, docs, medium_data, tmp_path)
    )

    accepted_ids = {row.doc_id for row in filtered}
    labels = read_stored_rows(medium_data, "labels")
    assert sum(
        (label["doc_id"] in accepted_ids) == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
    assert deduped == [
        filtered[i]
        for i in sorted(
            set(reference_components([row.text for row in filtered], "0.8"))
        )
    ]
    for before, spans, after in zip(
        deduped,
        reference_repeated_spans([row.text for row in deduped], 200),
        trimmed,
        strict=True,
    ):
        assert after.text == "".join(
            part.decode(errors="ignore")
            for part in segments_outside_spans(before.text, spans)
        )
        assert after.n_chars == len(after.text)
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) in (2, 3)
    packed_words = defaultdict(Counter)
    mixed_words = defaultdict(Counter)
    for rows, word_counts in ((packed, packed_words), (mixed, mixed_words)):
        for row in rows:
            word_counts[row.doc_id].update(words(row.text))
    assert packed_words == mixed_words
    assert_same_rows(corpus_pipeline.run(spark, medium_data), packed)


def test_all_stages_handle_edge_case_rows(spark, small_data, tmp_path):
    passage = make_prose(1, 60)
    original = make_prose(2, 200)
    texts = [
        None,
        "",
        original,
        mutate_words(original, 1, 0),
        f"{make_prose(3, 90)}\n{passage}",
        f"{make_prose(4, 90)} {passage}",
        make_prose(5, 30_000),
    ]
    rows = [(10**9 + i, text, None, None, None) for i, text in enumerate(texts)]
    rows += [rows[2], (None, make_prose(6, 40), "xx", None, -1)]
    results = run_stages(
        spark, documents(spark, rows, DOCUMENT_SCHEMA), small_data, tmp_path
    )
    assert [len(result) for result in results] == [7, 5, 5, 5, 12]
    assert all(row.spans == "extra" for row in results[3])
    assert sum(piece.length for piece in results[4]) == 200 + 90 + 90 + 30_000 + 40


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_produces_empty_output(spark, small_data, stage):
    assert stage(spark, documents(spark, [], DOCUMENT_SCHEMA), small_data).isEmpty()
