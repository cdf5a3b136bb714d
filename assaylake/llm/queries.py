"""Predefined jobs over a directory of Parquet tables, using the same settings as the corpus pipeline."""

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.boilerplate import extract_main_text
from assaylake.llm.curve_search import nearest_neighbours
from assaylake.llm.flow import Source
from assaylake.llm.lsh_forest import find_near_duplicate_groups
from assaylake.llm.mixing import mix_sources
from assaylake.llm.packing import pack_texts, sequence_costs
from assaylake.llm.quality import score_documents
from assaylake.llm.sharding import assign_shards
from assaylake.llm.substring_dedup import bytes_outside_spans, with_repeated_spans
from assaylake.sources.inputs import repartition_small_scan, table_path

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, table)))


def is_held_out(id_column: str) -> Column:
    """Return true for the 25% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out("doc_id")
    )


def cycling_weights(sizes: Mapping[Source, int]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources sorted by name, nulls last."""
    return dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "repeated_chars", "marked_chars"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's words into sequences of the allowed lengths."""
    return pack_texts(read_corpus(spark, data_dir), sequence_costs(SEQUENCE_LENGTHS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of at least 200 bytes and a hash of the remaining text."""
    with_spans = with_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=200
    )
    text = F.coalesce("text", F.lit(""))
    return with_spans.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(text, F.col("spans")), 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), threshold=0.85, shingle_words=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels that are not held out."""
    scores = score_documents(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with at most three passes."""
    plan = mix_sources(
        read_corpus(spark, data_dir), cycling_weights, budget_share=1.0, max_passes=3
    )
    assignments = plan.picks().join(
        F.broadcast(plan.sources), F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    return assignments.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("drawn_for")).alias("taken"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts."""
    return assign_shards(read_corpus(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
