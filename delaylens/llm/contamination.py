"""Benchmark decontamination using a set similarity join with prefix filtering.

A *window* is a run of consecutive words in a benchmark item, represented as a set of positional shingles.
If a document span contains ``needed`` of a window's ``n`` shingles, it must contain at least one of any
``n - needed + 1`` of them (Chaudhuri et al., 2006). Only that *prefix* is joined, and it consists of
the shingles that are rarest in the corpus. Length and position filters prune the candidates, and
the rest are verified word by word, so hash collisions cannot produce false matches.

The corpus is scanned twice, to count and to join, and its texts are never shuffled. Tasks receive only
a Bloom filter of bounded size, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from delaylens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
)
from delaylens.llm.bloom import build_bloom_filter, probe_bloom_filter
from delaylens.llm.documents import select_ids_and_bytes, to_utf8_bytes
from delaylens.llm.words import TokenizedBatch
from delaylens.operators.lookup import broadcast_if_small, join_lookup
from delaylens.schemas import require_columns
from delaylens.storage.scratch import materialize

_CHUNK_BYTES = 2**19
_OUTPUT_BATCH_WORDS = 2**18
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a ``containment`` fraction of the shingles in ``window_words`` consecutive item words.

    An item shorter than a window forms one window, and an item shorter than a shingle forms one shingle.
    A containment of 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into windows, and containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted distinct ``item_ids`` for each row of ``docs``.

    ``spans`` are the maximal runs of matched words, as word offsets ``start`` and exclusive ``end``. Null
    texts have no words, and items without words have no windows. Duplicate rows are preserved, even
    with a null id. An item with a null id still matches words but is omitted from ``item_ids``.
    """
    return _build_report(docs, benchmark, config).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no window of ``benchmark``, unchanged."""
    contaminated = broadcast_if_small(
        _build_report(docs, benchmark, config)
        .filter("n_hit > 0")
        .select(*_DOCUMENT_KEYS)
    )
    keyed_docs = docs.select(
        col("doc_id").alias("id"),
        xxhash64(to_utf8_bytes()).alias("hash"),
        struct("*").alias("row"),
    )
    return keyed_docs.join(
        contaminated, expr("id <=> doc_id AND hash = text_hash"), "left_anti"
    ).select("row.*")


def _build_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = select_ids_and_bytes(docs).withColumn("text_hash", xxhash64("data"))
    windows = materialize(_build_item_windows(benchmark, config))
    shingles = windows.select("words", "shingles").distinct()
    shingles = shingles.select(
        "words",
        size("shingles").alias("n"),
        posexplode("shingles").alias("place", "shingle"),
    )
    shingles = materialize(shingles.withColumn("width", size("words") - col("n") + 1))
    widths = sorted(shingles.agg(collect_set("width")).first()[0])

    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            _count_shingles(texts, build_bloom_filter(shingles, "shingle"), widths),
            config,
        )
    )
    scanned = materialize(
        _generate_candidates(
            texts, build_bloom_filter(prefixes, "shingle"), widths, config
        )
    )
    matches = materialize(
        _verify_candidates(
            scanned.filter("position IS NOT NULL").join(prefixes, ["shingle", "width"])
        )
    )

    items = (
        matches.select(*_DOCUMENT_KEYS, "words")
        .distinct()
        .join(windows.select("words", "item_id").distinct(), "words")
    )
    items = items.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    documents = scanned.filter("position IS NULL").select(*_DOCUMENT_KEYS, "n_words")
    spans = coalesce("spans", array())
    return join_lookup(
        documents,
        join_lookup(_merge_spans(matches), items, _DOCUMENT_KEYS),
        _DOCUMENT_KEYS,
    ).select(
        *documents.columns,
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per item window, with ``item_id``, ``words`` and the hashed ``shingles``."""
    items = require_columns(benchmark, ("item_id", "text"), "benchmark").select(
        "item_id", to_utf8_bytes().alias("data")
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            for width, hashes in _hash_shingles(
                words, range(1, config.shingle_words + 1)
            ):
                item_idx = np.flatnonzero(
                    np.minimum(words.counts, config.shingle_words) == width
                )
                n_windows = (
                    np.maximum(words.counts[item_idx] - config.window_words, 0) + 1
                )
                starts = concat_ranges(words.offsets[item_idx], n_windows)
                item_idx = np.repeat(item_idx, n_windows)
                sizes = np.minimum(words.counts[item_idx], config.window_words)
                shingles = to_list_array(
                    hashes[concat_ranges(starts, sizes - width + 1)],
                    lengths_to_offsets(sizes - width + 1),
                )
                word_lists = to_list_array(
                    words.spelled(concat_ranges(starts, sizes)),
                    lengths_to_offsets(sizes),
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_idx),
                        "words": word_lists,
                        "shingles": shingles,
                    }
                )

    window_schema = StructType.fromDDL("words array<binary>, shingles array<long>")
    return items.mapInArrow(
        extract_windows, StructType([items.schema["item_id"], *window_schema])
    )


def _count_shingles(
    texts: DataFrame, bloom_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Compute the corpus frequency of each ``shingle`` that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            for _, _, _, shingles in _filter_shingles(words, bloom_filter, widths):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "frequency"],
                )

    partial_counts = texts.select("data").mapInArrow(
        count_partition, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's ``n - needed + 1`` rarest shingles, then drop those absent from the corpus."""
    rarity_rank = row_number().over(
        Window.partitionBy("words").orderBy(asc_nulls_first("frequency"), "place")
    )
    min_overlap = ceil(col("n") * lit(config.containment).cast("decimal(10, 9)"))
    ranked = join_lookup(shingles, frequencies, ["shingle"]).withColumns(
        {"rarity": rarity_rank, "needed": min_overlap}
    )
    return ranked.filter("rarity <= n - needed + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _generate_candidates(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    widths: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Emit one row per document, plus one per Bloom filter hit with its ``position`` and surrounding ``context``."""
    shingle_fields = {
        "position": pa.int64(),
        "context_start": pa.int64(),
        "shingle": pa.int64(),
        "width": pa.int32(),
    }
    candidate_fields = {**shingle_fields, "context": pa.list_(pa.binary())}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            doc_columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": pa.array(words.counts),
            }
            yield pa.record_batch(
                doc_columns
                | {
                    name: pa.nulls(len(batch), data_type)
                    for name, data_type in candidate_fields.items()
                }
            )
            for width, text_idx, positions, shingles in _filter_shingles(
                words, bloom_filter, widths
            ):
                context_radius = (
                    config.window_words - width if width == config.shingle_words else 0
                )
                starts = np.maximum(positions - context_radius, 0)
                sizes = (
                    np.minimum(
                        positions + width + context_radius, words.counts[text_idx]
                    )
                    - starts
                )
                for chunk in chunk_slices(sizes, _OUTPUT_BATCH_WORDS):
                    context = words.spelled(
                        concat_ranges(
                            words.offsets[text_idx[chunk]] + starts[chunk], sizes[chunk]
                        )
                    )
                    yield pa.record_batch(
                        {
                            **{
                                name: column.take(text_idx[chunk])
                                for name, column in doc_columns.items()
                            },
                            "position": positions[chunk],
                            "context_start": starts[chunk],
                            "shingle": shingles[chunk],
                            "width": np.full(chunk.stop - chunk.start, width, np.int32),
                            "context": to_list_array(
                                context, lengths_to_offsets(sizes[chunk])
                            ),
                        }
                    )

    return texts.mapInArrow(
        scan_partition,
        "doc_id long, text_hash long, n_words long, "
        "position long, context_start long, shingle long, width int, context array<binary>",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the verified matches, with the document keys, the window's ``words``, ``start`` and ``end``."""
    start = col("position") - col("place")
    aligned = candidates.withColumns({"start": start, "end": start + size("words")})
    is_long_enough = col("n_words") >= size("words")
    is_in_bounds = (col("start") >= 0) & (col("end") <= col("n_words"))
    context_offset = (col("start") - col("context_start")).cast("int")

    def is_shingle_match(position: Column) -> Column:
        return F.slice("context", context_offset + position, col("width")) == F.slice(
            "words", position, col("width")
        )

    n_matching = size(F.filter(sequence(lit(1), "n"), is_shingle_match))
    meets_threshold = when(is_long_enough & is_in_bounds, n_matching).otherwise(
        0
    ) >= col("needed")
    return (
        aligned.filter(meets_threshold)
        .select(*_DOCUMENT_KEYS, "words", "start", "end")
        .distinct()
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = matches.select(
        *_DOCUMENT_KEYS, "start", "end", (col("start") > prev_max_end).alias("opens")
    )
    runs = runs.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        *_DOCUMENT_KEYS, "run"
    )
    spans = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedBatch]]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["data"], _CHUNK_BYTES):
            yield batch[chunk], TokenizedBatch(batch["data"][chunk])


def _hash_shingles(
    words: TokenizedBatch, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each width, yield the hashes of the shingles starting at each word, ignoring text boundaries."""
    word_hashes = hashes = words.hashes()
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[width - 1 :]
        if width in widths:
            yield width, hashes.view(np.int64)


def _filter_shingles(
    words: TokenizedBatch, bloom_filter: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple]:
    """For each width, yield the text indices, positions and hashes of the shingles that pass the Bloom filter."""
    for width, hashes in _hash_shingles(words, widths):
        word_idx = probe_bloom_filter(bloom_filter, hashes)
        text_idx = words.text_of(word_idx)
        is_in_bounds = word_idx + width <= words.offsets[text_idx + 1]
        word_idx = word_idx[is_in_bounds]
        text_idx = text_idx[is_in_bounds]
        yield width, text_idx, word_idx - words.offsets[text_idx], hashes[word_idx]
