"""Exact substring deduplication using suffix arrays and longest previous factors.

A *window* is a substring of ``min_bytes`` bytes. It is a duplicate if its suffix has a previous factor of that
length in a document with a smaller id. The corpus's suffix array does not fit in one task, so it is built
in buckets, partitioned so that identical windows always land in the same one:

1. Documents are hash-partitioned into *blocks*. Each window selects a content-defined *anchor* of half
   its length (winnowing). Adjacent windows with the same anchor form a *segment*.
2. Anchors are counted across the corpus. A window with a unique anchor cannot be a duplicate, so its
   bytes are never shuffled to a bucket.
3. Each block sorts its remaining suffixes and resolves local duplicates. A substring is
   therefore emitted once per block, regardless of how many copies the block has.
4. Unresolved segments are shuffled to their anchor's bucket, where a suffix sort compares the actual bytes.
   To avoid skew, the windows of a hot anchor are partitioned individually by a hash of all their bytes.
5. The matches are shuffled back to the blocks, which remove the duplicate spans from their documents.

Hashes are used only for routing. A collision adds a little work but never changes the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from delaylens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    flatten_lists,
    concat_with_uint64_view,
    list_lengths,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from delaylens.llm.documents import select_ids_and_bytes, quoted_col, to_utf8_bytes
from delaylens.llm.suffix_arrays import longest_previous_factors, sort_suffixes

MIN_REPEAT_BYTES = 50
BLOCK_BYTES = 16 * 2**20
HOT_ANCHOR_THRESHOLD = 2**14

# Use few buckets so messages are well batched. Each is sorted in lanes (sub-partitions) to limit memory use.
_NUM_LANES = 64
_SORT_BATCH_WINDOWS = 2**17
_WINNOWING_STEP = 2**15
_MAX_DOC_ID = 2**63 - 1
_REPEAT_SENTINEL = -1

# Each message row batches everything one task sends to another, as parallel lists.
# Its segment bytes are concatenated and compressed.
_ROUTING_FIELDS = {"bucket": pa.int32(), "block": pa.int32()}
_RUN_FIELDS = {
    "start": pa.list_(pa.int32()),
    "windows": pa.list_(pa.int32()),
    "same_as": pa.list_(pa.int32()),
}
_ANCHOR_COUNTS_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "anchor": pa.list_(pa.int32()), "count": pa.list_(pa.int32())}
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {"block": pa.int32(), "anchor": pa.list_(pa.int64()), "hot": pa.list_(pa.bool_())}
)
_CONTENT_FIELDS = {
    "doc_id": pa.list_(pa.int64()),
    "lane": pa.list_(pa.int8()),
    "data": pa.binary(),
}
_SEGMENTS_SCHEMA = pa.schema({**_ROUTING_FIELDS, **_RUN_FIELDS, **_CONTENT_FIELDS})
_MATCHES_SCHEMA = pa.schema({"block": pa.int32(), **_RUN_FIELDS})
_DEDUP_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``row`` (the input columns, with the text emptied), ``n_bytes``, ``spans``
    (the maximal removed ranges, as byte offsets ``start`` and exclusive ``end``) and ``kept`` (the remaining
    bytes). With ``whole_characters``, a character is removed only if all its bytes are covered.

    Null texts are treated as empty. Duplicates within a document, or across rows with the same id, are kept.
    Null ids sort last. ``block_bytes`` and ``hot_anchor`` only affect performance:
    a task holds one block of whole documents and sorts a bounded number of suffixes at a time.
    """
    if not 2 <= min_bytes <= _WINNOWING_STEP:
        raise ValueError(f"min_bytes must be between 2 and {_WINNOWING_STEP}")
    total_bytes = (
        select_ids_and_bytes(docs).agg(F.sum(octet_length("data"))).first()[0] or 0
    )
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / block_bytes),
    )
    steps = _DedupSteps(min_bytes, n_blocks, hot_anchor, whole_characters)

    columns = [
        substring("text", 1, 0).alias(name) if name == "text" else quoted_col(name)
        for name in docs.columns
    ]
    keyed_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
        to_utf8_bytes().alias("data"),
        struct(*columns).alias("row"),
    )
    blocks = keyed_docs.groupBy("block")

    def apply_per_bucket(
        messages: DataFrame, step: Callable, schema: StructType
    ) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(lambda rows: step(rows), schema)

    def apply_per_block(
        messages: DataFrame, step: Callable, schema: StructType
    ) -> DataFrame:
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            lambda texts, rows: step(texts, rows), schema
        )

    # The three steps that need the texts reuse the same shuffle output, which Spark writes once.
    counts = blocks.applyInArrow(
        lambda texts: steps.count_anchors(texts),
        from_arrow_schema(_ANCHOR_COUNTS_SCHEMA),
    )
    shared_anchors = apply_per_bucket(
        counts, steps.find_shared_anchors, from_arrow_schema(_SHARED_ANCHORS_SCHEMA)
    )
    segments = apply_per_block(
        shared_anchors, steps.judge_block, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    matches = apply_per_bucket(
        segments, steps.judge_bucket, from_arrow_schema(_MATCHES_SCHEMA)
    )
    return apply_per_block(
        matches,
        steps.cut,
        StructType(
            [keyed_docs.schema["row"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
        ),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by :func:`deduplicate_substrings` from ``docs``, respecting character boundaries.

    Documents whose entire text is removed are dropped. Null and empty texts are unchanged, as are all
    other columns, except that ``n_chars`` is recomputed for modified texts.
    """
    is_modified = size("spans") > 0
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    deduplicated = deduplicate_substrings(docs, min_bytes, whole_characters=True).where(
        ~is_modified | (F.length("kept") > 0)
    )
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


class _DocumentBlock:
    """A block's documents, concatenated in an order that is deterministic across steps and task retries."""

    def __init__(self, docs: pa.Table):
        self.number = docs["block"][0].as_py()
        self.order = pc.sort_indices(
            docs, [("doc_id", "ascending"), ("data", "ascending")]
        ).to_numpy()
        self.doc_ids = docs["doc_id"].to_numpy()[self.order]
        texts = docs["data"]
        self.offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy()[self.order]
        )
        self.data, self.view = concat_with_uint64_view(
            (texts[row].as_py() for row in self.order), self.offsets[-1]
        )

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, 8):
            hashes = mix64(
                hashes + (self.view[starts + offset] << 8 * max(0, offset + 8 - length))
            )
        return hashes

    def segments(
        self, min_bytes: int, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, window count and anchor key (bucket in the high bits, hash in the low 32)."""
        n_windows = len(self.data) - min_bytes + 1
        chunk_bounds = pairwise([*range(0, n_windows, _WINNOWING_STEP), n_windows])
        chunks = [
            self._winnow(start, stop, min_bytes, n_buckets)
            for start, stop in chunk_bounds
        ]
        return (
            tuple(map(np.concatenate, zip(*chunks)))
            if chunks
            else (np.empty(0, np.int64),) * 3
        )

    def _winnow(
        self, start: int, stop: int, min_bytes: int, n_buckets: int
    ) -> tuple[np.ndarray, ...]:
        """Select each window's anchor: the candidate with the lowest prefix hash, or the leftmost on a tie."""
        anchor_bytes = min_bytes // 2
        n_candidates = min_bytes - anchor_bytes + 1
        prefixes = self.view[start : stop + n_candidates - 1] << 8 * max(
            0, 8 - anchor_bytes
        )
        priority = (prefixes * GOLDEN_RATIO_64 >> 48).astype(np.uint32)
        minimizers = _sliding_minimum(
            priority << 16 | np.arange(len(prefixes), dtype=np.uint32), n_candidates
        )
        boundaries = run_offsets(minimizers)
        anchors = start + (minimizers[boundaries[:-1]] & 0xFFFF).astype(np.int64)
        doc_indices = self.doc_at(anchors)
        starts = np.maximum(start + boundaries[:-1], self.offsets[doc_indices])
        window_counts = (
            np.minimum(
                start + boundaries[1:], self.offsets[doc_indices + 1] - min_bytes + 1
            )
            - starts
        )
        is_valid = window_counts > 0
        hashes = self.hashes(anchors[is_valid], anchor_bytes)
        keys = (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF
        return (
            starts[is_valid].astype(np.int32),
            window_counts[is_valid].astype(np.int32),
            keys.astype(np.int64),
        )


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side logic for the five deduplication steps.

    A match is a run of windows in a block. It is either a confirmed duplicate, or it inherits the duplicate
    status of the identical run at ``same_as`` in the same document.
    """

    min_bytes: int
    buckets: int
    hot_anchor: int
    whole_characters: bool

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        anchors, counts = np.unique(
            block.segments(self.min_bytes, self.buckets)[2], return_counts=True
        )
        return _pack_messages(
            _ANCHOR_COUNTS_SCHEMA,
            anchors >> 32,
            block.number,
            anchor=anchors.astype(np.int32),
            count=counts,
        )

    def find_shared_anchors(self, counts: pa.Table) -> pa.Table:
        anchors = (
            flatten_lists(counts["anchor"]).view(np.uint32).astype(np.int64)
            | counts["bucket"][0].as_py() << 32
        )
        _, inverse = np.unique(anchors, return_inverse=True)
        totals = np.bincount(inverse, flatten_lists(counts["count"]))[inverse]
        is_shared = totals > 1
        source_blocks = np.repeat(
            counts["block"].to_numpy(), list_lengths(counts["anchor"])
        )
        return _pack_messages(
            _SHARED_ANCHORS_SCHEMA,
            source_blocks[is_shared],
            anchor=anchors[is_shared],
            hot=totals[is_shared] >= self.hot_anchor,
        )

    def judge_block(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        starts, window_counts, anchors = block.segments(self.min_bytes, self.buckets)
        shared_anchors = flatten_lists(messages["anchor"])
        candidates = np.flatnonzero(_is_in(anchors, shared_anchors))
        candidates = candidates[np.argsort(anchors[candidates])]
        starts = starts[candidates]
        window_counts = window_counts[candidates]
        anchors = anchors[candidates]
        is_hot = _is_in(
            anchors, shared_anchors[flatten_lists(messages["hot"]).astype(bool)]
        )
        local_counts = np.diff(run_offsets(anchors))
        repeats_locally = np.repeat(local_counts > 1, local_counts)

        output_tables = [_SEGMENTS_SCHEMA.empty_table()]
        unresolved_runs = []
        for chunk in chunk_slices(window_counts, _SORT_BATCH_WINDOWS):
            positions = concat_ranges(starts[chunk], window_counts[chunk])
            same_as = positions.copy()
            needs_comparison = np.repeat(repeats_locally[chunk], window_counts[chunk])
            same_as[needs_comparison] = self._compare_within(
                block, positions[needs_comparison]
            )
            is_unresolved = same_as == positions
            output_tables.append(
                self._verdicts_to_self(
                    block, positions[~is_unresolved], same_as[~is_unresolved]
                )
            )

            positions = positions[is_unresolved]
            is_hot_window = np.repeat(is_hot[chunk], window_counts[chunk])[
                is_unresolved
            ]
            partition_keys = np.repeat(
                mix64(anchors[chunk].astype(np.uint64)), window_counts[chunk]
            )[is_unresolved]
            partition_keys[is_hot_window] = block.hashes(
                positions[is_hot_window], self.min_bytes
            )
            run_starts, run_lengths = _find_consecutive_runs(positions, partition_keys)
            unresolved_runs.append(
                (partition_keys[run_starts], positions[run_starts], run_lengths)
            )
        if unresolved_runs:
            output_tables.append(
                self._segments_to_buckets(
                    block, *map(np.concatenate, zip(*unresolved_runs))
                )
            )
        return pa.concat_tables(output_tables)

    def judge_bucket(self, messages: pa.Table) -> pa.Table:
        local_matches = (
            messages.filter(messages["data"].is_null())
            .select(_MATCHES_SCHEMA.names)
            .cast(_MATCHES_SCHEMA)
        )
        segments = messages.filter(messages["data"].is_valid())
        starts, window_counts, doc_ids, lanes = (
            flatten_lists(segments[name])
            for name in ("start", "windows", "doc_id", "lane")
        )
        source_blocks = np.repeat(
            segments["block"].to_numpy(), list_lengths(segments["start"])
        )
        offsets = lengths_to_offsets(window_counts + self.min_bytes - 1)
        decompress = zstandard.ZstdDecompressor().decompress
        _, view = concat_with_uint64_view(
            (decompress(payload.as_py()) for payload in segments["data"]), offsets[-1]
        )

        def find_duplicate_runs(
            lane_segments: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            segment_indices = np.repeat(lane_segments, window_counts[lane_segments])
            order, lcp = sort_suffixes(
                view,
                concat_ranges(offsets[lane_segments], window_counts[lane_segments]),
                self.min_bytes,
            )
            is_duplicate = np.empty(len(order), bool)
            is_duplicate[order] = (
                longest_previous_factors(
                    lcp, doc_ids[segment_indices[order]], self.min_bytes
                )
                > 0
            )
            positions = concat_ranges(
                starts[lane_segments], window_counts[lane_segments]
            )[is_duplicate]
            block_ids = source_blocks[segment_indices[is_duplicate]]
            run_starts, run_lengths = _find_consecutive_runs(positions, block_ids)
            return block_ids[run_starts], positions[run_starts], run_lengths

        lane_order = np.argsort(lanes, kind="stable")
        runs = map(
            find_duplicate_runs,
            np.split(lane_order, run_offsets(lanes[lane_order])[1:-1]),
        )
        destinations, positions, run_lengths = map(np.concatenate, zip(*runs))
        matches = _pack_messages(
            _MATCHES_SCHEMA,
            destinations,
            start=positions,
            windows=run_lengths,
            same_as=np.full(len(destinations), _REPEAT_SENTINEL),
        )
        return pa.concat_tables([local_matches, matches])

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        is_duplicate = np.zeros(len(block.data), bool)
        for positions, same_as in _iter_match_windows(matches):
            is_duplicate[positions] = True if same_as is None else is_duplicate[same_as]
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.min_bytes - 1
        merge_offsets = run_offsets(
            np.cumsum(starts > np.roll(ends, 1)), block.doc_at(starts)
        )
        starts = starts[merge_offsets[:-1]]
        ends = ends[merge_offsets[1:] - 1]
        if self.whole_characters:
            for _ in range(3):
                starts = starts + (block.view[starts] & 0xC0 == 0x80)
                ends = ends - (block.view[ends] & 0xC0 == 0x80)
            starts, ends = starts[starts < ends], ends[starts < ends]

        run_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(block.data)
        )
        retained_bytes = block.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = block.offsets[block.doc_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "row": docs["row"].take(block.order),
                "n_bytes": np.diff(block.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _compare_within(
        self, block: _DocumentBlock, positions: np.ndarray
    ) -> np.ndarray:
        """Map each window to ``_REPEAT_SENTINEL`` if it is a duplicate, else its first occurrence (possibly itself)."""
        order, lcp = sort_suffixes(block.view, positions, self.min_bytes)
        factors = longest_previous_factors(
            lcp, block.doc_ids[block.doc_at(positions)][order], self.min_bytes
        )
        is_group_start = lcp < self.min_bytes
        first_occurrences = np.minimum.reduceat(
            positions[order], np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        same_as = np.empty_like(positions)
        same_as[order] = np.where(factors > 0, _REPEAT_SENTINEL, first_occurrences)
        return same_as

    def _verdicts_to_self(
        self, block: _DocumentBlock, positions: np.ndarray, same_as: np.ndarray
    ) -> pa.Table:
        run_starts, run_lengths = _find_consecutive_runs(
            positions, np.where(same_as == _REPEAT_SENTINEL, 0, positions - same_as)
        )
        destinations = np.full(len(run_starts), block.number)
        return _pack_messages(
            _SEGMENTS_SCHEMA,
            destinations,
            block.number,
            start=positions[run_starts],
            windows=run_lengths,
            same_as=same_as[run_starts],
        )

    def _segments_to_buckets(
        self,
        block: _DocumentBlock,
        partition_keys: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> pa.Table:
        metadata = {
            "doc_id": block.doc_ids[block.doc_at(starts)],
            "lane": partition_keys // self.buckets % _NUM_LANES,
        }
        messages = _pack_messages(
            _SEGMENTS_SCHEMA,
            partition_keys % self.buckets,
            block.number,
            start=starts,
            windows=window_counts,
            **metadata,
        )
        starts, sizes = (
            flatten_lists(messages["start"]),
            flatten_lists(messages["windows"]) + self.min_bytes - 1,
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        row_bounds = pairwise(lengths_to_offsets(list_lengths(messages["start"])))
        payloads = [
            compress(block.data[concat_ranges(starts[start:stop], sizes[start:stop])])
            for start, stop in row_bounds
        ]
        return messages.drop_columns("data").append_column(
            "data", pa.array(payloads, pa.binary())
        )


def _pack_messages(
    schema: pa.Schema,
    destinations: np.ndarray,
    source_block: int | None = None,
    **items,
) -> pa.Table:
    """Group ``items`` into lists, with one row per distinct destination (stored in the schema's first column)."""
    order = np.argsort(destinations)
    offsets = run_offsets(destinations[order])
    columns = {
        name: to_list_array(pa.array(values).take(order), offsets)
        for name, values in items.items()
    }
    columns[schema.names[0]] = group_keys = pa.array(destinations[order[offsets[:-1]]])
    if source_block is not None:
        columns["block"] = pa.repeat(source_block, len(group_keys))
    return pa.table(
        [
            columns.get(field.name, pa.nulls(len(group_keys))).cast(field.type)
            for field in schema
        ],
        schema,
    )


def _iter_match_windows(
    matches: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield ``(positions, None)`` batches for duplicates, then ``(positions, same_as)`` batches for back-references."""
    starts, window_counts, same_as = (
        flatten_lists(matches[name]) for name in _RUN_FIELDS
    )
    for is_reference in (False, True):
        runs = np.flatnonzero((same_as != _REPEAT_SENTINEL) == is_reference)
        for chunk in chunk_slices(window_counts[runs], _SORT_BATCH_WINDOWS):
            batch = runs[chunk]
            yield concat_ranges(starts[batch], window_counts[batch]), (
                concat_ranges(same_as[batch], window_counts[batch])
                if is_reference
                else None
            )


def _find_consecutive_runs(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with the same key."""
    offsets = run_offsets(positions - np.arange(len(positions)), keys)
    return offsets[:-1], np.diff(offsets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )
