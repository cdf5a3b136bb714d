import math
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from assaylake.operators.catalog import records
from assaylake.operators.catalog.drugs import search_by_drug_name
from assaylake.operators.catalog.setup import ASPIRIN_SMILES, setup_and_verify
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.operators.search.exact import search_by_structure
from assaylake.plans import catalog, chemistry, search
from assaylake.sources.inputs import read_table
from assaylake.sources.tables import Table
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import NO_BROADCAST_CONF, configured
from tests.models import molecules
from tests.rows import bitstring, make_df, make_structures_df


def list_warehouse_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


def read_sorted_valid_records(data_dir: str) -> list[tuple]:
    """Return `(record_id, smiles, tranche_name)` for each valid record, sorted by record ID."""
    sorted_records = sorted(
        (row["record_id"], row["smiles"])
        for row in read_stored_rows(data_dir, "raw_structures")
    )
    return [
        (*record, f"drug-like-{i % 5}")
        for i, record in enumerate(sorted_records)
        if molecules.read(record[1])
    ]


def test_malformed_properties_are_quarantined(spark, warehouse):
    # Synthetic properties, some deliberately malformed.
    payloads = [
        None,
        "",
        " ",
        '[{"SPS": 1}]',
        '{"SPS": 0.5',
        '{"SPS": "0.5", "FractionCSP3": 1}',
        '{"sps": 1, "SPS": 2, "SPS": 3}',
    ]
    table = warehouse.table("typed")
    quarantine = warehouse.table("quarantine")
    raw_df = make_df(
        spark,
        "raw_structures",
        [{"record_id": i, "props_json": payload} for i, payload in enumerate(payloads)],
    )
    records.ingest_records(raw_df, table, quarantine)
    expected = (
        [("missing", None, None)] * 2
        + [("malformed", None, None)] * 3
        + [("ok", None, 1.0), ("ok", 3.0, None)]
    )
    assert [
        row[-1:] + row[-3:-1] for row in table.read().orderBy("record_id").collect()
    ] == expected
    assert_same_rows(
        quarantine.read().select("props_json"),
        [(payload,) for payload in payloads[2:5]],
    )


def test_catalog_build_assigns_sequential_ids_and_is_idempotent(
    spark, small_data, warehouse
):
    catalog_df = catalog.catalog_build(spark, small_data, warehouse=warehouse.root)
    expected = [
        (f"ZINC{n:012d}", *record, "clean", "for-sale")
        for n, record in enumerate(read_sorted_valid_records(small_data), 1)
    ]
    assert_same_rows(
        catalog_df.select(
            "zinc_id", "record_id", "smiles", "tranche_name", "reactive", "purchasable"
        ),
        expected,
    )
    features_df = (
        chemistry.molecular_descriptors(spark, small_data)
        .join(
            chemistry.circular_fingerprint(spark, small_data).drop("n_features"),
            "record_id",
        )
        .join(
            catalog.ingest_records(spark, small_data).select(
                "record_id", "sps", "fraction_csp3"
            ),
            "record_id",
        )
    )
    assert_same_rows(catalog_df.select(*features_df.columns), features_df)
    files_before = list_warehouse_files(warehouse)
    assert_same_rows(
        catalog.catalog_build(spark, small_data, warehouse=warehouse.root), catalog_df
    )
    assert list_warehouse_files(warehouse) == files_before


def test_expand_catalog_cycles_through_valid_records(spark, small_data):
    seeds = read_sorted_valid_records(small_data)
    expected = [
        (f"ZINC{i + 1:012d}", *seeds[i % len(seeds)])
        for i in range(len(seeds) * 25 // 2)
    ]
    assert_same_rows(catalog.expand_catalog(spark, small_data), expected)
    assert_same_rows(
        records.expand_catalog(read_table(spark, small_data, "raw_structures"), 3),
        expected[:3],
    )
    assert records.expand_catalog(make_structures_df(spark, ["bad"]), 10).isEmpty()


@pytest.mark.parametrize("job", [catalog.catalog_merge_changes, catalog.change_feed])
def test_change_feed_jobs_are_idempotent(spark, small_data, warehouse, job):
    first_run_df = job(spark, small_data, warehouse=warehouse.root)
    files_before = list_warehouse_files(warehouse)
    assert_same_rows(job(spark, small_data, warehouse=warehouse.root), first_run_df)
    assert list_warehouse_files(warehouse) == files_before


def test_profile_estimates_are_within_tolerance(spark, medium_data):
    compounds = read_stored_rows(medium_data, "compounds")
    profile = catalog.catalog_profile(spark, medium_data).collect()
    assert sum(row.n_compounds for row in profile) == len(compounds)
    for row in profile:
        tranche_rows = [c for c in compounds if c["tranche_name"] == row.tranche_name]
        assert row.n_searchable == sum(
            len(c["ecfp"] or []) == 1024 and set(c["ecfp"]) <= {0, 1}
            for c in tranche_rows
        )
        assert row.n_structures == pytest.approx(
            len({c["smiles"] for c in tranche_rows} - {None}), rel=0.03
        )
        for column, quantile, estimate in (
            ("mwt", 0.5, row.mwt_p50),
            ("mwt", 0.95, row.mwt_p95),
            ("logp", 0.5, row.logp_p50),
        ):
            values = sorted(c[column] for c in tranche_rows if c[column] is not None)
            assert any(
                value == estimate and abs(i - quantile * len(values)) <= 1
                for i, value in enumerate(values, 1)
            )


class TestSearchIndex:

    def test_drug_name_search_recall(self, spark, medium_data):
        searchable_compounds = (
            c
            for c in read_stored_rows(medium_data, "compounds")
            if len(c["ecfp"] or []) == 1024 and max(c["ecfp"]) < 2
        )
        fingerprints = {
            c["zinc_id"]: int("".join(str(int(bit)) for bit in c["ecfp"]), 2)
            for c in searchable_compounds
        }
        hits_df = (
            search.search_by_drug_name(spark, medium_data)
            .filter("rank > 0")
            .select("drug_zinc_id", "distance", "zinc_id")
        )
        actual = set(map(tuple, hits_df.collect()))
        expected = {
            (drug_zinc_id, distance, zinc_id)
            for drug_zinc_id, *_ in actual
            for distance, zinc_id in sorted(
                ((fingerprints[drug_zinc_id] ^ fingerprint).bit_count(), zinc_id)
                for zinc_id, fingerprint in fingerprints.items()
            )[:5]
            if distance <= 20
        }
        assert len(expected - actual) <= 0.03 * len(expected) and all(
            distance for _, distance, _ in expected - actual
        )

    @pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
    def test_nearest_neighbour_recall(self, spark, medium_data, warehouse, limits):
        exact_hits = (
            search.search_by_bitstring(spark, medium_data)
            .filter("distance <= 20")
            .collect()
        )
        with configured(spark, limits):
            hits_df = search.indexed_search(
                spark, medium_data, warehouse=warehouse.root
            )
            indexed_hits = {
                (hit.query_id, hit.zinc_id, hit.distance) for hit in hits_df.collect()
            }
        missed_distances = [
            hit.distance
            for hit in exact_hits
            if (hit.query_id, hit.zinc_id, hit.distance) not in indexed_hits
        ]
        assert (
            len(missed_distances) <= 0.03 * len(exact_hits)
            and 0 not in missed_distances
        )
        files_before = list_warehouse_files(warehouse)
        assert_same_rows(
            search.indexed_search(spark, medium_data, warehouse=warehouse.root), hits_df
        )
        assert list_warehouse_files(warehouse) == files_before

    def test_recall_report_counts_overlap_of_exact_and_indexed_hits(
        self, spark, small_data
    ):
        indexed_hits = {
            (hit.query_id, hit.zinc_id)
            for hit in search.indexed_search(spark, small_data).collect()
        }
        bands = defaultdict(list)
        for hit in (
            search.search_by_bitstring(spark, small_data).filter("rank > 0").collect()
        ):
            bands[math.ceil(hit.distance / 10) * 10].append(
                (hit.query_id, hit.zinc_id) in indexed_hits
            )
        expected = [
            (band, len(hits), sum(hits), sum(hits) / len(hits))
            for band, hits in bands.items()
        ]
        assert_same_rows(search.index_recall(spark, small_data), expected)


class TestSetup:

    def test_backfills_missing_fingerprints(self, spark, warehouse):
        seed_df = make_structures_df(
            spark, [ASPIRIN_SMILES, *(f"{'C' * n}O" for n in range(1, 20))]
        )
        catalog_df = make_df(spark, "compounds", []).unionByName(
            records.expand_catalog(seed_df, 250), allowMissingColumns=True
        )
        warehouse.table("catalog").replace(catalog_df.drop("ecfp"))
        hits_df = setup_and_verify(
            warehouse,
            "unused",
            FeaturizationConfig(make_df(spark, "atom_types", [])),
            "catalog",
            "index",
        )
        result_df = hits_df.select(
            "rank", F.right("zinc_id", F.lit(12)).cast("int"), "distance", "ready"
        )
        assert_same_rows(
            result_df, [(rank, 20 * rank - 19, 0, True) for rank in range(1, 6)]
        )
