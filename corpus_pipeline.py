"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the last
preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.lsh_forest import drop_near_duplicates
from assaylake.llm.mixing import mix_sources
from assaylake.llm.packing import pack_texts, sequence_costs
from assaylake.llm.quality import filter_by_quality
from assaylake.llm.queries import (
    SEQUENCE_LENGTHS,
    cycling_weights,
    read_corpus,
    read_training_labels,
)
from assaylake.llm.substring_dedup import remove_repeats
from assaylake.sources.workspace import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on the `labels` table."""
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes. Documents that become empty are kept."""
    return remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears once per draw, from zero to three times."""
    return mix_sources(
        docs, cycling_weights, budget_share=1.0, max_passes=3
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, into training sequences. Return one row per piece, with its text."""
    return pack_texts(docs, sequence_costs(SEQUENCE_LENGTHS))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory for the next stage."""
    docs = read_corpus(spark, sf_dir)
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
