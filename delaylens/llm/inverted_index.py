"""A sharded inverted index, built within each input partition to avoid shuffling text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from delaylens.llm.arrays import to_list_array, run_offsets, text_chunk_slices
from delaylens.llm.documents import select_ids_and_bytes
from delaylens.llm.words import TokenizedBatch

SHARD_BYTES = 6 * 2**20
POSTING_DTYPE = np.dtype([("doc", "<u2"), ("count", "<u4")])

_MAX_SHARD_DOCS = 2**16
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per shard: ``doc_ids`` and their ``lengths``, ``terms`` and their ``doc_counts``, and ``postings``.

    Terms are lowercased runs of letters, marks and digits. Posting lists are concatenated in term order,
    and each posting holds a shard-local document index and a term frequency. No scores are stored, so
    indexes can be persisted and unioned. Rows with a null id are dropped, duplicate rows are indexed
    separately, and a null text is treated as an empty document.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["data"], shard_bytes):
                for start in range(chunk.start, chunk.stop, _MAX_SHARD_DOCS):
                    yield _build_shard(
                        batch[start : min(start + _MAX_SHARD_DOCS, chunk.stop)]
                    )

    schema = "doc_ids array<long>, lengths array<long>, terms array<binary>, doc_counts array<int>, postings binary"
    return select_ids_and_bytes(docs).dropna().mapInArrow(index_partition, schema)


def term_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``term`` and ``count``, using the same tokenization as :func:`build_index`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["data"], SHARD_BYTES):
                terms, term_idx, doc_idx, counts = _count_terms(batch["data"][chunk])
                doc_ids = batch["doc_id"][chunk].take(doc_idx)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "term": terms.take(term_idx), "count": counts}
                )

    return (
        select_ids_and_bytes(docs)
        .dropna()
        .mapInArrow(count_partition, "doc_id long, term binary, count long")
    )


def _count_terms(data: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the term index, document index and count of each term-document pair."""
    texts = pa.array(
        [text.decode(errors="replace") for text in data.to_pylist()], pa.string()
    )
    words = TokenizedBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )
    encoded = words.spelled(np.arange(len(words))).dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(data)), words.counts
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a shard, ordering documents by most frequent term, then descending length, to tighten per-block bounds."""
    terms, term_idx, doc_idx, counts = _count_terms(docs["data"])
    lengths = np.bincount(doc_idx, counts, len(docs)).astype(np.int64)
    top_term_keys = np.zeros(len(docs), np.int64)
    np.maximum.at(top_term_keys, doc_idx, counts << 32 | term_idx)
    doc_order = np.lexsort((-lengths, top_term_keys & 0xFFFFFFFF))
    doc_idx = np.argsort(doc_order)[doc_idx]
    posting_order = np.argsort(term_idx << 32 | doc_idx)
    postings = np.empty(len(doc_idx), POSTING_DTYPE)
    postings["doc"], postings["count"] = doc_idx[posting_order], counts[posting_order]
    arrays = {
        "doc_ids": docs["doc_id"].take(doc_order),
        "lengths": lengths[doc_order],
        "terms": terms,
        "doc_counts": np.diff(run_offsets(term_idx)).astype(np.int32),
    }
    columns = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.record_batch(columns | {"postings": pa.array([postings.tobytes()])})
