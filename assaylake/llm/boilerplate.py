"""Boilerplate removal for web pages, using a suffix array over each host's token streams.

Each page becomes a token stream with one token per text block and its tag. Spark sorts the suffixes of all of a host's
streams, so a large host is spread over as many tasks as it needs. Adjacent suffixes from different pages that share a
prefix of at least `min_chars` characters form a repeat. Blocks covered by a repeat are boilerplate, unless they share a
container with the page's unique content, as a quotation does. Even then, a block is boilerplate if it appears on most
of the host's pages, or on most of the host's pages with the same template.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    lengths_to_bounds,
    change_mask,
    run_bounds,
    iter_text_chunks,
)
from assaylake.llm.html_blocks import Block, Template, blocks_and_template, page_blocks
from assaylake.llm.keys import KEY_COLUMNS, row_key
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.scaling.sizing import prepare_join_side
from assaylake.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"

# Number of characters that a block's tags contribute to the length of a repeat.
_TAG_CHARS = 8

# Weight given to text inside an `article` or `main` element when choosing the page's main container.
_DECLARED_WEIGHT = 5

# Minimum page count for template detection. Fewer pages could share a paragraph by chance.
_MIN_TEMPLATE_PAGES = 5

# Fraction of pages at which a repeat counts as boilerplate rather than a quotation, in a declared article and elsewhere.
_ARTICLE_SHARE, _OTHER_SHARE = 0.9, 0.5

# Pages are counted at three levels of granularity: (host), (host, frame) and (host, frame, layout).
_TEMPLATE_COLUMNS = Template._fields
_COUNT_COLUMNS = ("pages", "frame_pages", "layout_pages")


def extract_main_text(
    pages_df: DataFrame, min_chars: int = 32, use_markup: bool = True
) -> DataFrame:
    """Return `(page_id, url, text, repeated_chars, marked_chars)` for each `(page_id, url, html)` input row.

    `text` contains the article's blocks in page order, joined by blank lines. `repeated_chars` counts the characters
    removed by the suffix array pass. That pass cannot detect reader comments or boilerplate on single-page hosts, so
    a markup filter follows and removes another `marked_chars` characters. If `use_markup` is false, element names and
    classes are not used as signals.

    Null HTML yields empty text. Pages whose URL has no host are grouped under one host. Rows that match on all three
    columns count as one page and get the same result. An article that appears under several ids is kept for each.
    Ids may be null or non-unique, and other columns are ignored.
    """
    keyed_df = pages_df.select(
        *row_key("page_id", "url", "html"), F.col("page_id").cast("long"), "url", "html"
    )
    keyed_df = keyed_df.withColumn(
        "html", F.make_valid_utf8(F.coalesce("html", F.lit("")))
    )
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    )
    streams_df = keyed_df.select(
        *KEY_COLUMNS, host_hash.alias("host"), "html"
    ).mapInArrow(
        partial(_build_token_streams, min_chars=min_chars, use_markup=use_markup),
        "key_id long, key_tag int, host long, frame long, layout long, tokens binary, depths array<int>",
    )
    streams_df = materialize(streams_df.dropDuplicates(KEY_COLUMNS))
    join_keys = ["host", *_TEMPLATE_COLUMNS]
    sizes_df = salted_join(
        streams_df.select(*KEY_COLUMNS, *join_keys),
        _count_pages(streams_df, "host", F.count("*")),
        join_keys,
        KEY_COLUMNS,
    )
    sizes_df = sizes_df.select(*KEY_COLUMNS, F.struct(*_COUNT_COLUMNS).alias("sizes"))
    repeats_df = (
        _find_repeats(streams_df)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("start", "depth", *_COUNT_COLUMNS)).alias("repeats")
        )
    )

    # Re-reading the pages is cheaper than materializing their blocks, which are compressed for their only shuffle.
    blocks_df = keyed_df.mapInArrow(
        partial(_extract_compressed_blocks, use_markup=use_markup),
        "key_id long, key_tag int, page_id long, url string, blocks binary",
    )
    return (
        blocks_df.join(sizes_df.hint("merge"), KEY_COLUMNS)
        .join(repeats_df.hint("merge"), KEY_COLUMNS, "left")
        .mapInArrow(
            partial(_extract_batch_texts, use_markup=use_markup),
            "page_id long, url string, text string, repeated_chars long, marked_chars long",
        )
    )


def _count_pages(df: DataFrame, group_key: str, count_expr: Column) -> DataFrame:
    """Compute `_COUNT_COLUMNS` for each `group_key` and template."""
    layout_counts_df = df.groupBy(group_key, *_TEMPLATE_COLUMNS).agg(
        count_expr.alias("layout_pages")
    )
    return layout_counts_df.withColumns(
        {
            "pages": F.sum("layout_pages").over(Window.partitionBy(group_key)),
            "frame_pages": F.sum("layout_pages").over(
                Window.partitionBy(group_key, "frame")
            ),
        }
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], parse: Callable
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for row_slice, _ in iter_text_chunks(batch["html"]):
            pages = [parse(html) for html in batch["html"][row_slice].to_pylist()]
            yield batch[row_slice].drop_columns("html"), pages


def _build_token_streams(
    batches: Iterator[pa.RecordBatch], min_chars: int, use_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Hash each block to an 8-byte token and compute how many tokens each suffix needs to reach `min_chars`.

    Each page starts and ends with a separator. It counts as `min_chars - 1` characters, so that a short first or last
    block can still form a repeat.
    """
    separator = bytes(8)
    separator_chars = min_chars - 1
    for batch, pages in _parse_batches(
        batches, partial(blocks_and_template, use_markup=use_markup)
    ):
        for name in _TEMPLATE_COLUMNS:
            batch = batch.append_column(
                name,
                pa.array(
                    [getattr(template, name) for _, template in pages], pa.int64()
                ),
            )
        tokens, depths = [], []
        for blocks, _ in pages:
            hashes = (
                xxhash.xxh3_64_digest(f"{block.tag}>{block.text}".encode())
                for block in blocks
            )
            tokens.append(b"".join([separator, *hashes, separator]))
            char_offsets = lengths_to_bounds(
                [
                    separator_chars,
                    *(len(block.text) + _TAG_CHARS for block in blocks),
                    separator_chars,
                ]
            )
            prefix_ends = np.searchsorted(char_offsets, char_offsets[:-2] + min_chars)
            depths.append(
                (prefix_ends - np.arange(len(prefix_ends)))[
                    prefix_ends < len(char_offsets)
                ].tolist()
            )
        batch = batch.append_column("tokens", pa.array(tokens, pa.binary()))
        yield batch.append_column("depths", pa.array(depths, pa.list_(pa.int32())))


def _find_repeats(streams_df: DataFrame) -> DataFrame:
    """Return the suffixes that start with a repeat, with the repeat's distinct page counts in `_COUNT_COLUMNS`."""
    suffixes_df = streams_df.mapInArrow(
        _generate_suffixes,
        "key_id long, key_tag int, host long, frame long, layout long, prefix binary, start int, new boolean",
    )
    sort_keys = ["host", "prefix", *_TEMPLATE_COLUMNS, *KEY_COLUMNS, "start"]
    suffix_array_df = suffixes_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    intervals_df = materialize(
        suffix_array_df.mapInArrow(
            _find_lcp_intervals,
            "key_id long, key_tag int, start int, depth int, pages long, frame_pages long, layout_pages long, "
            "seam struct<seam_id: long, frame: long, layout: long, new: boolean>",
        )
    )
    interior_df = intervals_df.filter("seam IS NULL").drop("seam")
    boundary_df = intervals_df.filter("seam IS NOT NULL").select(
        *KEY_COLUMNS, "start", "depth", "seam.*"
    )
    totals_df = prepare_join_side(
        _count_pages(boundary_df, "seam_id", F.count_if("new"))
    )
    if totals_df is None:
        return interior_df
    return interior_df.union(
        boundary_df.join(totals_df, ["seam_id", *_TEMPLATE_COLUMNS]).select(
            interior_df.columns
        )
    ).filter("pages > 1")


def _generate_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each suffix truncated to its depth in tokens. `new` flags a prefix's first occurrence on its page."""
    for batch in batches:
        row_indices, prefixes, starts, is_first = [], [], [], []
        for row_index, (tokens, depths) in enumerate(
            zip(batch["tokens"].to_pylist(), batch["depths"].to_pylist())
        ):
            first_start_by_prefix = {}
            for start, depth in enumerate(depths):
                prefixes.append(tokens[8 * start : 8 * (start + depth)])
                is_first.append(
                    first_start_by_prefix.setdefault(prefixes[-1], start) == start
                )
            row_indices += [row_index] * len(depths)
            starts += range(len(depths))
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(pa.array(row_indices, pa.int32()))
                    for name in (*KEY_COLUMNS, "host", *_TEMPLATE_COLUMNS)
                },
                "prefix": pa.array(prefixes, pa.binary()),
                "start": pa.array(starts, pa.int32()),
                "new": pa.array(is_first, pa.bool_()),
            }
        )


def _find_lcp_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each batch of the suffix array for intervals that share a host and prefix.

    The first and last intervals may cross a batch boundary, so they get a `seam` key for summing their page counts.
    """
    for batch in batches:
        host, prefix = batch["host"], batch["prefix"]
        key_changed = pc.or_(
            pc.not_equal(host[1:], host[:-1]), pc.not_equal(prefix[1:], prefix[:-1])
        )
        is_interval_start = np.append(True, key_changed.to_numpy(zero_copy_only=False))
        bounds, cumulative_pages = run_bounds(is_interval_start), lengths_to_bounds(
            batch["new"].to_numpy(zero_copy_only=False)
        )
        group_start_masks = np.logical_or.accumulate(
            [
                is_interval_start,
                *(change_mask(batch[name].to_numpy()) for name in _TEMPLATE_COLUMNS),
            ]
        )
        page_counts = [
            np.repeat(np.diff(cumulative_pages[edges]), np.diff(edges))
            for edges in map(run_bounds, group_start_masks)
        ]
        boundary_ids = np.zeros(len(batch), np.uint64)
        is_boundary = np.zeros(len(batch), bool)
        for start, stop in (bounds[:2], bounds[-2:]):
            boundary_ids[start:stop] = xxhash.xxh3_64_intdigest(
                prefix[start].as_py(), host[start].as_py() % 2**64
            )
            is_boundary[start:stop] = True
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "start")},
                "depth": (pc.binary_length(prefix).to_numpy() // 8).astype(np.int32),
                **dict(zip(_COUNT_COLUMNS, page_counts)),
                "seam": pa.StructArray.from_arrays(
                    [
                        boundary_ids.view(np.int64),
                        *(batch[name] for name in (*_TEMPLATE_COLUMNS, "new")),
                    ],
                    ["seam_id", *_TEMPLATE_COLUMNS, "new"],
                    mask=pa.array(~is_boundary),
                ),
            }
        ).filter(is_boundary | (page_counts[0] > 1))


def _extract_compressed_blocks(
    batches: Iterator[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch, pages in _parse_batches(
        batches, partial(page_blocks, use_markup=use_markup)
    ):
        compressed_blocks = [
            zlib.compress(json.dumps(blocks, ensure_ascii=False).encode())
            for blocks in pages
        ]
        yield batch.append_column("blocks", pa.array(compressed_blocks, pa.binary()))


def _extract_batch_texts(
    batches: Iterator[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, _ in iter_text_chunks(batch["blocks"]):
            pages = zip(
                *(
                    batch[name][row_slice].to_pylist()
                    for name in ("blocks", "repeats", "sizes")
                )
            )
            texts, repeated_chars, marked_chars = zip(
                *(_extract_page_text(*page, use_markup) for page in pages)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][row_slice] for name in ("page_id", "url")},
                    "text": pa.array(texts, pa.string()),
                    "repeated_chars": pa.array(repeated_chars, pa.int64()),
                    "marked_chars": pa.array(marked_chars, pa.int64()),
                }
            )


def _extract_page_text(
    compressed_blocks: bytes,
    repeats: list[dict] | None,
    group_sizes: dict,
    use_markup: bool,
) -> tuple[str, int, int]:
    blocks = [
        Block(*fields) for fields in json.loads(zlib.decompress(compressed_blocks))
    ]
    coverage = {
        count_col: _compute_block_coverage(len(blocks), repeats or [], count_col)
        for count_col in _COUNT_COLUMNS
    }
    block_stats = list(
        zip(
            blocks,
            coverage["pages"],
            _flag_template_blocks(blocks, coverage, group_sizes),
        )
    )

    scores, non_template_scores = Counter(), Counter()
    for block, _, in_template in block_stats:
        if not block.furniture:
            weighted_chars = (len(block.text) - block.link_chars) * (
                _DECLARED_WEIGHT if block.article else 1
            )
            scores[block.container, block.article] += weighted_chars
            non_template_scores[block.container, block.article] += (
                0 if in_template else weighted_chars
            )
    main_container, article_id = max(
        scores,
        key=lambda candidate: (non_template_scores[candidate], scores[candidate]),
        default=(None, 0),
    )

    # An article duplicated across several pages still counts as unique content if it appears only on those pages.
    n_copies = min(
        (
            n_pages
            for block, n_pages, _ in block_stats
            if block.container == main_container
        ),
        default=1,
    )
    content_containers = {
        block.container for block, n_pages, _ in block_stats if n_pages <= n_copies
    }
    content_blocks = [
        block
        for block, n_pages, in_template in block_stats
        if n_pages <= n_copies
        or block.container in content_containers
        and not in_template
    ]
    article_texts = [
        block.text
        for block in (
            _filter_article_blocks(content_blocks, main_container, article_id)
            if use_markup
            else content_blocks
        )
    ]
    total_chars, content_chars = (
        sum(len(block.text) for block in block_list)
        for block_list in (blocks, content_blocks)
    )
    return (
        "\n\n".join(article_texts),
        total_chars - content_chars,
        content_chars - sum(map(len, article_texts)),
    )


def _compute_block_coverage(
    n_blocks: int, repeats: list[dict], count_col: str
) -> list[int]:
    """Return each block's maximum `count_col` over the repeats that cover it, or 1 if there are none."""
    coverage = [1] * (n_blocks + 2)
    for repeat in repeats:
        for token_index in range(repeat["start"], repeat["start"] + repeat["depth"]):
            coverage[token_index] = max(coverage[token_index], repeat[count_col])
    return coverage[1:-1]


def _flag_template_blocks(
    blocks: list[Block], coverage: dict[str, list[int]], group_sizes: dict[str, int]
) -> list[bool]:
    """Flag the blocks that appear on too many pages of their host or template to be quotations."""
    host_flags = []
    combined_flags = []
    chars_by_flag = Counter()
    for block, host_pages, frame_pages, layout_pages in zip(
        blocks, *(coverage[count_col] for count_col in _COUNT_COLUMNS)
    ):
        min_share = _ARTICLE_SHARE if block.article else _OTHER_SHARE
        min_pages = (
            _MIN_TEMPLATE_PAGES
            if block.article
            else max(2, min(_MIN_TEMPLATE_PAGES, group_sizes["pages"]))
        )
        host_flags.append(
            host_pages >= max(min_pages, min_share * group_sizes["pages"])
        )
        combined_flags.append(
            host_flags[-1]
            or frame_pages
            >= max(_MIN_TEMPLATE_PAGES, min_share * group_sizes["frame_pages"])
            or layout_pages
            >= max(_MIN_TEMPLATE_PAGES, min_share * group_sizes["layout_pages"])
        )
        if not block.furniture and not host_flags[-1]:
            chars_by_flag[combined_flags[-1]] += (
                len(block.text) - block.link_chars
            ) * (_DECLARED_WEIGHT if block.article else 1)
    # Pages that share most of their text are versions of the same article, even if they have their own template.
    return host_flags if chars_by_flag[True] > chars_by_flag[False] else combined_flags


def _filter_article_blocks(
    blocks: list[Block], main_container: int | None, article_id: int
) -> list[Block]:
    """Select the article's blocks based on markup.

    If no element declares an article, it is assumed to span from its title to the end of `main_container`.
    """
    blocks = [block for block in blocks if not block.furniture]
    body_indices = [
        i for i, block in enumerate(blocks) if block.container == main_container
    ]
    if article_id or not body_indices:
        return [block for block in blocks if block.article == article_id]
    title_index = max(
        (
            i
            for i, block in enumerate(blocks[: body_indices[0] + 1])
            if block.tag == "h1"
        ),
        default=body_indices[0],
    )
    article_span = blocks[title_index : body_indices[-1] + 1]
    return [
        block
        for block in article_span
        if block.container == main_container
        or block.tag == "h1"
        or 2 * block.link_chars < len(block.text)
    ]
