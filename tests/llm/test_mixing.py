from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assaylake.llm.flow import allocate_capped_shares, min_cost_flow
from assaylake.llm.mixing import mix_sources
from assaylake.llm.queries import cycling_weights, source_mix
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import NO_BROADCAST_CONF, configured
from tests.llm.texts import documents, make_prose, words

PATTERNS = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")]
SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        100,
        {"a": 3, "b": 2, "c": 1, "empty": 5},
        {"a": 6, "b": 45, "c": 300, "d": 9, "empty": 0},
    )
    assert shares == {"a": 6, "b": 45, "c": 49, "d": 0, "empty": 0}


def test_weights_cycle_in_code_point_order_with_null_last():
    assert cycling_weights(dict.fromkeys([None, "b", "a", "Z"], 1)) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        None: 1,
    }


@given(
    st.lists(st.integers(0, 6), min_size=6, max_size=6),
    st.lists(st.integers(0, 400), min_size=3, max_size=3),
)
def test_flow_equals_min_cut_and_rerouting_cannot_reduce_cost(units, demands):
    sizes = {pattern: 16 * unit for pattern, unit in zip(PATTERNS, units)}
    quotas = dict(zip("abc", demands))
    flows = min_cost_flow(sizes, quotas, 3)
    outflow = {pattern: flow.total() for pattern, flow in flows.items()}
    assert all(set(flows[p]) <= set(p) and outflow[p] <= 3 * sizes[p] for p in PATTERNS)
    assert sum(flows.values(), Counter()) <= Counter(quotas)

    cuts = [
        {source for source, in_cut in zip("abc", mask) if in_cut}
        for mask in product((0, 1), repeat=3)
    ]
    capacity = min(
        sum(quotas[s] for s in cut)
        + sum(3 * sizes[p] for p in PATTERNS if set(p) - cut)
        for cut in cuts
    )
    assert sum(outflow.values()) == capacity
    for src, dst in product(PATTERNS, repeat=2):
        rerouted = {**outflow, src: outflow[src] - 1, dst: outflow[dst] + 1}
        feasible = all(
            sum(rerouted[p] for p in PATTERNS if set(p) <= cut)
            <= sum(quotas[s] for s in cut)
            for cut in cuts
        )
        if (
            src != dst
            and feasible
            and rerouted[src] >= 0
            and rerouted[dst] <= 3 * sizes[dst]
        ):
            assert 16 * outflow[dst] // sizes[dst] >= 16 * rerouted[src] // sizes[src]


def test_shared_documents_are_assigned_to_source_that_would_be_oversampled(spark):
    memberships = (
        [["web"]] * 10 + [["web", "books", "web"]] * 8 + [["books"]] * 2 + [[]]
    )
    rows = [(doc_id, "w " * 16, sources) for doc_id, sources in enumerate(memberships)]
    mix = mix_sources(
        documents(
            spark,
            rows,
            SOURCE_DOCUMENT_SCHEMA.replace("source string", "source array<string>"),
        ),
        {"web": 1, "books": 1},
        20 / 21,
    )
    expected = [["web"]] * 10 + [["books"]] * 10 + [[]]
    assert_same_rows(mix.picks().select("doc_id", "drawn_for"), enumerate(expected))


def test_mixing_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, make_prose(doc_id, 20), "large") for doc_id in range(200)]
    rows += [
        (None, "a b", None),
        (None, "c d", None),
        (7, "e f", "small"),
        (7, "e f", "small"),
        (300, None, "small"),
    ]
    rows += [(301, "", "wordless"), (302, make_prose(1, 60_000), "unweighted")]
    df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = {"large": 1, "small": 1, None: 1, "wordless": 1}
    mix = mix_sources(df, weights, budget_share=2024 / 64_008)
    targets = [
        ("large", 4000, 2000.0),
        (None, 4, 12.0),
        ("small", 4, 12.0),
        ("wordless", 0, 0.0),
        ("unweighted", 60_000, 0.0),
    ]
    assert_same_rows(mix.sources, targets)
    mixed_df = mix.documents()
    assert mixed_df.columns == df.columns and mix.picks().count() == len(rows)
    sample_counts = Counter(
        map(tuple, mixed_df.select("doc_id", "text", "source").collect())
    )
    assert sorted(sample_counts[row] for row in rows[:200]) == [0] * 100 + [1] * 100
    assert [sample_counts[row] for row in rows[200:]] == [3, 3, 6, 6, 0, 0, 0]
    assert_same_rows(
        mix_sources(df.repartition(5), weights, budget_share=2024 / 64_008).picks(),
        mix.picks(),
    )


def test_accepts_empty_input_and_rejects_too_many_source_combinations(spark):
    assert (
        mix_sources(documents(spark, [], SOURCE_DOCUMENT_SCHEMA), cycling_weights)
        .documents()
        .isEmpty()
    )
    with configured(spark, NO_BROADCAST_CONF), pytest.raises(
        ValueError, match="combinations of sources"
    ):
        mix_sources(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], SOURCE_DOCUMENT_SCHEMA),
            cycling_weights,
        )


def test_each_source_is_sampled_within_half_a_document_of_target(spark, medium_data):
    docs_by_id = {
        row["doc_id"]: row for row in read_stored_rows(medium_data, "documents")
    }
    by_source = defaultdict(list)
    for row in source_mix(spark, medium_data).collect():
        assert row.size == len(words(docs_by_id[row.doc_id]["text"])) and row.taken in [
            row.size * n for n in range(4)
        ]
        by_source[docs_by_id.pop(row.doc_id)["source"]].append(row)
    assert not docs_by_id
    weights = cycling_weights(by_source)
    total = sum(rows[0].source_size for rows in by_source.values())
    for source, rows in by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            total * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )
