"""Best-fit decreasing bin packing into training sequences of several allowed lengths.

Pieces are hash-partitioned into buckets of bounded size (the `lot` column), and each bucket is packed by one task. A
bucket holds thousands of pieces with the same length distribution as the corpus, so packing buckets independently adds
negligible waste.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.llm.buffers import concat_ranges, iter_text_chunks
from assaylake.llm.words import find_words
from assaylake.settings import SHUFFLE_PARTITIONS

_PLACEMENT_SCHEMA = "sequence_id long, capacity int, offset int"


def sequence_costs(
    lengths: Sequence[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Return each length's cost: overhead, tokens and attention, which doubles the token cost at `attention_span`."""
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces longest first and return each piece's bin and offset, and each bin's capacity.

    `lengths` must be sorted in ascending order. Each piece goes into the open bin, of any size, that it fits most
    tightly. If none fits, a new bin is opened with the size that has the lowest cost per token, given how much of it
    the remaining pieces could fill. Finally, each bin is resized to the cheapest size that holds its contents.
    """
    prefix_sums = list(accumulate(lengths, initial=0))
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []
    open_bins = []
    for piece_idx in reversed(range(len(lengths))):
        length = lengths[piece_idx]
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (
                    cost
                    / min(
                        size,
                        length
                        + prefix_sums[
                            bisect_right(lengths, size - length, hi=piece_idx)
                        ],
                    ),
                    size,
                )
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[piece_idx], offsets[piece_idx] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bins,
        offsets,
        [
            min((cost, size) for size, cost in costs.items() if size >= load)[1]
            for load in bin_loads
        ],
    )


def pack_pieces(
    pieces: DataFrame,
    costs: Mapping[int, float],
    n_buckets: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Add `sequence_id`, its `capacity` and the piece's `offset` to rows whose `length` counts tokens of any kind.

    `costs` maps each allowed length to the cost of one sequence. `key_columns` should uniquely identify a piece: their
    hash determines the bucket and breaks ties. Sequence ids are unique but not consecutive. Pieces whose length is null
    or below 1 are dropped, and a piece above the maximum allowed length raises an error. Input columns with the same
    name as an output column are replaced.
    """
    costs = _validate_costs(costs)
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    pieces = pieces.drop(*placement_schema.names)
    key_hash = F.xxhash64(*key_columns)
    bucketed = pieces.filter("length > 0").select(
        F.pmod(key_hash, F.lit(n_buckets)).cast("int").alias("lot"),
        "length",
        key_hash.alias("draw"),
        F.struct("*").alias("piece"),
    )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        lengths = bucket["length"].to_numpy()
        if lengths.max() > max(costs):
            raise ValueError(
                f"a piece of length {lengths.max()} fits no permitted sequence"
            )
        length_order = np.lexsort((bucket["draw"].to_numpy(), lengths))
        bins, offsets, capacities = map(
            np.array, best_fit_decreasing(lengths[length_order].tolist(), costs)
        )
        output_order = np.lexsort((offsets, bins))
        return pa.table(
            {
                "sequence_id": bins[output_order] * n_buckets
                + bucket["lot"][0].as_py(),
                "capacity": capacities[bins[output_order]].astype(np.int32),
                "offset": offsets[output_order].astype(np.int32),
                "piece": bucket["piece"].take(length_order[output_order]),
            }
        )

    # Assign buckets to partitions round-robin. Hash partitioning would give some tasks several buckets and others none.
    bucketed = bucketed.repartitionById(
        min(n_buckets, SHUFFLE_PARTITIONS.of(pieces.sparkSession)), "lot"
    )
    packed = bucketed.groupBy("lot").applyInArrow(
        pack_bucket, StructType([*placement_schema, bucketed.schema["piece"]])
    )
    return packed.select(*placement_schema.names, "piece.*")


def pack_texts(
    documents: DataFrame, costs: Mapping[int, float], lot_bytes: int = 8 << 20
) -> DataFrame:
    """Pack `(doc_id, text)` and return `(sequence_id, capacity, offset, doc_id, start, length, text)` per piece.

    Lengths and offsets are in words. Only documents above the maximum sequence length are split, into full-length
    pieces and a remainder. `start` is the index of a piece's first word, and a document's pieces concatenate to its
    text. Texts without words, including nulls, produce no pieces. Duplicate rows and rows with a null id are packed
    like any other. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("doc_id", "text").alias("document"),
    )
    # The per-row overhead keeps a bucket of very short texts from holding too many pieces.
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + 64)).first()
    pieces = texts.mapInArrow(
        partial(_split_texts, longest=max(_validate_costs(costs))),
        "doc_id long, document long, copy long, start long, length int, text string",
    )
    n_buckets = max(1, math.ceil((total_bytes or 0) / lot_bytes))
    return pack_pieces(pieces, costs, n_buckets, ["document", "copy", "start"]).drop(
        "document", "copy"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_texts` output to `(sequence_id, capacity, length, doc_ids, texts)`, ordering pieces by offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    return packed.groupBy("sequence_id", "capacity").agg(
        F.sum("length").alias("length"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["text"].alias("texts"),
    )


def _validate_costs(costs: Mapping[int, float]) -> dict[int, float]:
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            f"need at least one permitted length, and positive lengths and costs, got {costs}"
        )
    return dict(costs)


def _split_texts(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces of at most `longest` words.

    `copy` numbers the duplicate rows within a task. It is a salt that spreads them across buckets in any input order.
    """
    occurrences = Counter()
    for batch in batches:
        copy_numbers = []
        for doc_hash in batch["document"].to_pylist():
            copy_numbers.append(occurrences[doc_hash])
            occurrences[doc_hash] += 1
        batch = batch.append_column("copy", pa.array(copy_numbers, pa.int64()))
        for rows, texts in iter_text_chunks(batch["text"]):
            word_spans = find_words(texts)
            n_words = np.diff(word_spans.bounds)
            n_pieces = -(-n_words // longest)
            doc_idx, start = (
                np.repeat(np.arange(len(n_pieces)), n_pieces),
                concat_ranges(np.zeros_like(n_pieces), n_pieces) * longest,
            )
            stop = np.minimum(start + longest, n_words[doc_idx])
            word_starts = np.append(word_spans.starts, 0)
            first_word = word_spans.bounds[doc_idx]
            byte_starts = np.where(
                start == 0, texts.bounds[doc_idx], word_starts[first_word + start]
            )
            byte_stops = np.where(
                stop == n_words[doc_idx],
                texts.bounds[doc_idx + 1],
                word_starts[first_word + stop],
            )
            text_bytes = texts.values.tobytes()
            piece_texts = pa.array(
                [
                    text_bytes[a:b]
                    for a, b in zip(byte_starts.tolist(), byte_stops.tolist())
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][rows].take(doc_idx)
                        for name in ("doc_id", "document", "copy")
                    },
                    "start": start,
                    "length": (stop - start).astype(np.int32),
                    "text": piece_texts.view(pa.string()),
                }
            )
