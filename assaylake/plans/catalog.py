"""Jobs that build, update and inspect the compound catalog and its search index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.functions.registry import register_functions
from assaylake.operators.catalog import profile, records, store
from assaylake.operators.catalog.index import SearchIndex
from assaylake.operators.catalog.setup import setup_and_verify
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.settings import SHUFFLE_PARTITIONS
from assaylake.sources.inputs import (
    input_version_tag,
    read_with_schema_check,
    read_table,
    read_tables,
    repartition_small_scan,
    stream_table,
    table_path,
)
from assaylake.sources.schemas import COMPOUND_COLUMNS, COMPOUND_SCALARS
from assaylake.sources.tables import Warehouse
from assaylake.streaming.compounds import sync_index, ingest_structures

# BUILT_* tables are derived from `raw_structures`, and COMPOUND_* tables from the `compounds` input table.
BUILT_CATALOG = "catalog"
BUILT_INDEX = "catalog_index"
COMPOUND_CATALOG = "compounds"
COMPOUND_INDEX = "compound_index"


def vector_summary() -> list[Column]:
    """Return columns for the length (`width`) and popcount (`on_bits`) of the `ecfp` vector."""
    return [
        F.array_size("ecfp").alias("width"),
        bits.vector_popcount("ecfp").alias("on_bits"),
    ]


def compound_index(tables: Warehouse, data_dir: str) -> SearchIndex:
    """Return the search index for the `compounds` input table, building it on first use."""
    index = SearchIndex(tables, COMPOUND_INDEX)
    index.create(read_table(tables.spark, data_dir, "compounds"))
    return index


def _load_recipe(spark: SparkSession, data_dir: str) -> FeaturizationConfig:
    return FeaturizationConfig(read_table(spark, data_dir, "atom_types"))


def _load_merged_catalog(tables: Warehouse, data_dir: str) -> store.Catalog:
    """Return the catalog with `compound_changes` merged in, initializing it from `compounds` on first use."""
    catalog = store.Catalog(tables, COMPOUND_CATALOG)
    if not catalog.exists():
        catalog.replace(
            repartition_small_scan(
                read_table(tables.spark, data_dir, "compounds"), "zinc_id"
            )
        )
    changes_args = tables.spark, data_dir, "compound_changes"
    catalog.merge(read_table(*changes_args), input_version_tag(*changes_args))
    return catalog


def _read_updated_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.apply_changes(
        *read_tables(spark, data_dir, "compounds", "compound_changes")
    )


def ingest_records(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the structure records into a typed table and quarantine malformed properties."""
    tables = Warehouse(spark, warehouse)
    source = read_with_schema_check(
        spark, table_path(data_dir, "raw_structures"), "raw_structures", "parquet"
    )
    records.ingest_records(
        source, tables.table("records"), tables.table("records_quarantine")
    )
    return tables.table("records").read()


def catalog_build(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the catalog from the structure records if it does not already exist."""
    catalog = store.Catalog(Warehouse(spark, warehouse), BUILT_CATALOG)
    catalog.build(table_path(data_dir, "raw_structures"), _load_recipe(spark, data_dir))
    packed = catalog.read().withColumn("words", bits.vector_to_words("ecfp"))
    return packed.select(
        "record_id",
        *COMPOUND_SCALARS,
        bits.words_to_bitstring("words").alias("bitstring")
    )


def catalog_setup_and_verify(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the catalog and its index, verify their consistency, and search for aspirin as a smoke test."""
    path = table_path(data_dir, "raw_structures")
    return setup_and_verify(
        Warehouse(spark, warehouse),
        path,
        _load_recipe(spark, data_dir),
        BUILT_CATALOG,
        BUILT_INDEX,
    )


def expand_catalog(
    spark: SparkSession, data_dir: str, *, growth: float = 12.5
) -> DataFrame:
    """Generate a catalog of `growth` times the valid record count by cycling through the valid records."""
    return records.expand_catalog(
        read_table(spark, data_dir, "raw_structures"),
        lambda n_valid: int(growth * n_valid),
    )


def catalog_merge_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Merge the inserts, updates and deletes from `compound_changes` and return the updated catalog."""
    merged = _load_merged_catalog(Warehouse(spark, warehouse), data_dir).read()
    return merged.select(*COMPOUND_SCALARS, *vector_summary(), "commit_version")


def change_feed(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write and return the net changes between the original and updated catalog."""
    feed = Warehouse(spark, warehouse).table("compound_differences")
    old = read_table(spark, data_dir, "compounds")
    new = _read_updated_compounds(spark, data_dir).select(*COMPOUND_COLUMNS)
    tag = input_version_tag(spark, data_dir, "compounds", "compound_changes")
    feed.append(store.change_feed(old, new, "zinc_id"), tag)
    return feed.read_tagged(tag).select(
        "change_type", *COMPOUND_SCALARS, bits.vector_popcount("ecfp").alias("on_bits")
    )


def index_build(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the compound search index if needed and return its contents."""
    indexed = compound_index(Warehouse(spark, warehouse), data_dir).read()
    return indexed.select(
        *COMPOUND_SCALARS, bits.words_to_bitstring("words").alias("bitstring")
    )


def index_status(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report how far the index lags behind the updated catalog."""
    return compound_index(Warehouse(spark, warehouse), data_dir).status(
        _read_updated_compounds(spark, data_dir)
    )


def stream_index_sync(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply all pending changes to the index and return its contents."""
    tables = Warehouse(spark, warehouse)
    index = compound_index(tables, data_dir)
    change_stream = stream_table(spark, data_dir, "compound_changes")
    sync_index(
        change_stream, index, tables.stream_checkpoint(COMPOUND_INDEX)
    ).awaitTermination()
    return index.read().select(
        *COMPOUND_SCALARS,
        bits.words_to_bitstring("words").alias("bitstring"),
        "commit_version"
    )


def stream_structure_intake(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Validate and featurize pending records, then return all records labelled as accepted or rejected."""
    tables = Warehouse(spark, warehouse)
    accepted = tables.table("intake")
    rejected = tables.table("intake_quarantine")
    record_stream = stream_table(spark, data_dir, "raw_structures")
    checkpoint = tables.stream_checkpoint("intake")
    ingest_structures(
        record_stream, _load_recipe(spark, data_dir), accepted, rejected, checkpoint
    ).awaitTermination()
    combined = (
        accepted.read()
        .withColumn("destination", F.lit("accepted"))
        .unionByName(
            rejected.read().withColumn("destination", F.lit("rejected")),
            allowMissingColumns=True,
        )
    )
    return combined.select(
        "record_id", "destination", "smiles", "mwt", "logp", "ring_count", "bitstring"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five compounds ordered by ID."""
    compounds = read_table(spark, data_dir, "compounds").select(
        *COMPOUND_SCALARS, F.array_size("ecfp").alias("width")
    )
    return profile.preview_rows(compounds, "zinc_id")


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, distinct structure count, and typical molecular weight and logP per tranche."""
    return profile.profile_tranches(read_table(spark, data_dir, "compounds"))


def export_bitstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's fingerprint as a bitstring, or null if the stored vector is invalid."""
    packed = read_table(spark, data_dir, "compounds").select(
        "zinc_id", bits.vector_to_words("ecfp").alias("words")
    )
    return packed.select(
        "zinc_id",
        bits.words_to_bitstring("words").alias("bitstring"),
        bits.popcount("words").alias("on_bits"),
    )


# Salt the join key to avoid skew from frequently updated compounds.
SCORE_CHANGES_SQL = """
    WITH upserts AS (
        SELECT *, pmod(hash(change_id), {salts}) AS salt FROM {changes} WHERE change_type != 'delete'
    ), changed AS (
        SELECT DISTINCT change_id, zinc_id, salt, to_bitstring(ecfp) AS bitstring FROM upserts
    ), stored AS (
        SELECT /*+ MERGE(wanted) */ zinc_id, salt, to_bitstring(ecfp) AS stored_bitstring
        FROM (SELECT DISTINCT zinc_id, salt FROM upserts) AS wanted JOIN {compounds} USING (zinc_id)
    ), packed AS (
        SELECT /*+ MERGE(stored) */ *, pack_bitstring(bitstring) AS new, pack_bitstring(stored_bitstring) AS old
        FROM changed JOIN stored USING (zinc_id, salt)
    )
    SELECT change_id, zinc_id, bitstring, is_bitstring(bitstring) AS usable,
           bit_hamming(new, old) AS hamming, bit_tanimoto(new, old) AS tanimoto
    FROM packed
"""


def score_changes_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each upserted fingerprint against the stored one using the registered SQL functions."""
    register_functions(spark)
    changes, compounds = read_tables(spark, data_dir, "compound_changes", "compounds")
    return spark.sql(
        SCORE_CHANGES_SQL,
        changes=changes,
        compounds=compounds,
        salts=SHUFFLE_PARTITIONS.of(spark),
    )
