import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from assaylake.llm.__main__ import main
from assaylake.llm.sharding import assign_shards, schedule_groups, write_shards
from tests.comparison import assert_same_rows, read_stored_rows
from tests.llm.texts import documents, make_prose


def reference_shard_loads(sizes: list[int], n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@given(
    st.dictionaries(st.integers(1, 3000), st.integers(1, 150), max_size=8),
    st.integers(1, 6),
)
def test_histogram_scheduling_matches_per_group_scheduling(histogram, n_shards):
    loads = [0] * n_shards
    for size, counts in schedule_groups(
        sorted(histogram.items(), reverse=True), n_shards
    ):
        for shard, count in counts.items():
            loads[shard] += size * count
    assert loads == reference_shard_loads(list(Counter(histogram).elements()), n_shards)


def assert_valid_shard_assignment(
    assignments: list, rows: list[tuple], n_shards: int
) -> None:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(data) + 1, zlib.crc32(data)) for i, data in encoded
    )
    slots_by_shard = defaultdict(list)
    loads = [0] * n_shards
    group_sizes = Counter()
    group_shard_pairs = set()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
        group_sizes[row.text_crc32] += row.size
        group_shard_pairs.add((row.text_crc32, row.shard))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(group_shard_pairs) == len(
        group_sizes
    ) and loads == reference_shard_loads(list(group_sizes.values()), n_shards)


def test_cli_writes_valid_shard_assignments(spark, medium_data, tmp_path):
    main(
        ["balanced_shards", "--data", medium_data, "--output", str(tmp_path / "shards")]
    )
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(medium_data, "documents")
    ]
    assert_valid_shard_assignment(
        spark.read.parquet(str(tmp_path / "shards")).collect(), rows, 16
    )


def test_assignment_handles_edge_cases_skew_and_repartitioning(spark):
    rows = [(doc_id, f"tie {doc_id:03}") for doc_id in range(200)] + [
        (doc_id, "copy é") for doc_id in range(200, 300)
    ]
    rows += [
        (None, None),
        (1, ""),
        (None, "no id"),
        rows[5],
        (400, make_prose(1, 60_000)),
    ]
    assignments_df = assign_shards(documents(spark, rows), 4)
    assert_valid_shard_assignment(assignments_df.collect(), rows, 4)
    assert_same_rows(
        assign_shards(documents(spark, rows).repartition(7), 4), assignments_df
    )
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_write_shards_colocates_rows_by_custom_group_key(spark, tmp_path):
    rows = [
        (1, "aaaaaaaaa", "x"),
        (2, "b", "x"),
        (3, "cccc", None),
        (3, "cccc", None),
        (4, "d", "y"),
    ]
    write_shards(
        documents(spark, rows, "doc_id bigint, text string, site string"),
        str(tmp_path / "out"),
        2,
        "site",
    )
    written_df = spark.read.parquet(str(tmp_path / "out")).select(
        "doc_id", "text", "site", "shard"
    )
    assert_same_rows(
        written_df, [(*row, shard) for row, shard in zip(rows, [0, 0, 1, 1, 1])]
    )
