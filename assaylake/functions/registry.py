"""SQL functions for the fingerprint and namespace expressions. Spark inlines them, so no Python runs per row."""

from pyspark.sql import SparkSession

from assaylake.functions import bits
from assaylake.functions.identity import memory_namespace_sql


def register_functions(spark: SparkSession, n_bits: int = bits.N_BITS) -> list[str]:
    """Register the SQL functions in this session and return their names. Idempotent.

    The three metrics take packed fingerprints, as produced by `pack_bitstring`.
    """
    metric_parameters = "a ARRAY<BIGINT>, b ARRAY<BIGINT>"
    definitions = {
        "is_bitstring": (
            "text STRING",
            "BOOLEAN",
            bits.is_bitstring_sql("text", n_bits),
        ),
        "to_bitstring": (
            "vector ARRAY<FLOAT>",
            "STRING",
            bits.to_bitstring_sql("vector", n_bits),
        ),
        "from_bitstring": (
            "text STRING",
            "ARRAY<FLOAT>",
            bits.from_bitstring_sql("text", n_bits),
        ),
        "pack_bitstring": (
            "text STRING",
            "ARRAY<BIGINT>",
            bits.bitstring_to_words_sql("text", n_bits),
        ),
        "bit_hamming": (metric_parameters, "INT", bits.hamming_sql("a", "b", n_bits)),
        "bit_tanimoto": (
            metric_parameters,
            "DOUBLE",
            bits.tanimoto_sql("a", "b", n_bits),
        ),
        "bit_cosine": (metric_parameters, "DOUBLE", bits.cosine_sql("a", "b", n_bits)),
        "memory_namespace": (
            "user_id STRING",
            "STRING",
            memory_namespace_sql("user_id"),
        ),
    }
    for name, (parameters, return_type, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
        )
    return list(definitions)
