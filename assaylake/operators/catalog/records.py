"""Transform supplier structure records into catalog rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits, json
from assaylake.functions.binding import bind_columns
from assaylake.functions.identity import compound_id
from assaylake.functions.text import has_text
from assaylake.operators.chemistry.fingerprint import (
    DEFAULT_FINGERPRINT,
    CircularFingerprint,
)
from assaylake.operators.chemistry.graph import map_distinct_structures
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.operators.scaling.blocks import with_global_running_counts
from assaylake.operators.scaling.sizing import repartition_for_compute
from assaylake.operators.search.exact import with_packed_fingerprint
from assaylake.sources.schemas import COMPOUND_COLUMNS
from assaylake.sources.tables import Table
from assaylake.sources.workspace import materialize

N_TRANCHES = 5


def with_properties(records: DataFrame) -> DataFrame:
    """Parse `sps` and `fraction_csp3` from `props_json` and add a parse `status`: `ok`, `missing` or `malformed`."""
    props_json = F.col("props_json")
    status = (
        F.when(~has_text(props_json), "missing")
        .when(json.is_json_object(props_json), "ok")
        .otherwise("malformed")
    )

    def extract_number(name: str) -> Column:
        return F.when(
            F.col("status") == "ok", json.as_number(json.get_member(props_json, name))
        )

    properties = {
        "sps": extract_number("SPS"),
        "fraction_csp3": extract_number("FractionCSP3"),
    }
    return records.withColumn("status", status).withColumns(properties)


def ingest_records(records: DataFrame, table: Table, quarantine: Table) -> None:
    """Overwrite `table` with all parsed records and `quarantine` with the raw JSON of the malformed ones."""
    parsed = with_properties(records)
    quarantine.replace(
        parsed.filter("status = 'malformed'").select(
            "record_id", "supplier", "props_json", "sent_at"
        )
    )
    table.replace(
        parsed.select(
            "record_id", "smiles", "supplier", "sps", "fraction_csp3", "status"
        )
    )


def with_ecfp(
    df: DataFrame, key: str, featurizer: CircularFingerprint = DEFAULT_FINGERPRINT
) -> DataFrame:
    """Add `ecfp`, the fingerprint of `smiles` as a float vector, or null for an invalid structure."""
    packed = with_packed_fingerprint(df, key, featurizer)
    return _unpack_fingerprints(
        repartition_for_compute(packed, key, sized_like=df), featurizer
    ).select(*df.columns, "ecfp")


def build_catalog_rows(records: DataFrame, config: FeaturizationConfig) -> DataFrame:
    """Build a compound row per record with a valid structure: ID, tranche, descriptors, properties and fingerprint."""
    parsed = with_properties(records).select(
        "record_id", "smiles", "sps", "fraction_csp3"
    )
    featurized = materialize(
        config.describe(parsed, "record_id", packed=True).drop("n_features")
    )
    numbered, _ = _number_valid_records(featurized.select("record_id", "valid"))
    compounds = (
        repartition_for_compute(featurized, "record_id", sized_like=records)
        .join(numbered.hint("merge"), "record_id")
        .select(
            "*",
            compound_id(F.col("number") + 1).alias("zinc_id"),
            F.lit("clean").alias("reactive"),
            F.lit("for-sale").alias("purchasable"),
        )
    )
    # Catalog files are sorted by ID. Sort while fingerprints are still packed to avoid sorting wide rows on write.
    sorted_compounds = compounds.sortWithinPartitions("zinc_id")
    return _unpack_fingerprints(sorted_compounds, config.featurizer).select(
        "record_id", *COMPOUND_COLUMNS
    )


def expand_catalog(records: DataFrame, size: int | Callable[[int], int]) -> DataFrame:
    """Generate `size` rows by cycling through the valid records in order and assigning new IDs.

    `size` may be a function of the number of valid records.
    """
    validated = materialize(
        map_distinct_structures(records.select("record_id", "smiles"), "record_id")
    )
    seeds, n_seeds = _number_valid_records(validated)
    target_size = size(n_seeds) if callable(size) else size
    row_ids = records.sparkSession.range(target_size if n_seeds else 0).withColumn(
        "number", F.col("id") % max(n_seeds, 1)
    )
    expanded = row_ids.join(seeds, "number")
    return expanded.select(
        compound_id(F.col("id") + 1).alias("zinc_id"),
        "record_id",
        "smiles",
        "tranche_name",
    )


def _number_valid_records(validated: DataFrame) -> tuple[DataFrame, int]:
    """Assign each valid record a zero-based `number` and a tranche, and return those records and their count.

    Tranches are assigned round-robin over all records, so an invalid record advances the tranche but not the number.
    """
    with_counts, totals = with_global_running_counts(
        validated, ["record_id"], {"place": F.lit(1), "number": F.col("valid")}
    )
    tranche = F.concat(F.lit("drug-like-"), F.col("place") % N_TRANCHES)
    return (
        with_counts.filter("valid")
        .withColumn("tranche_name", tranche)
        .drop("valid", "place"),
        totals["number"],
    )


def _unpack_fingerprints(
    packed: DataFrame, featurizer: CircularFingerprint
) -> DataFrame:
    return bind_columns(
        packed, ecfp=bits.words_to_vector_sql("words", featurizer.n_bits)
    ).withMetadata("ecfp", featurizer.origin)
