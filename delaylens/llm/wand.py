"""Block-max WAND (Ding and Suel, 2011) over one index shard, vectorised across a batch of queries.

Documents are scanned in order, one superblock at a time, and each query's threshold is its k-th best
score so far. Short (*leading*) posting lists are always scored. Long (*lagging*) lists are first estimated
by upper bounds. A document is a *pivot* if its leading score plus the lagging lists' maxima reaches the
threshold. It needs full scoring only if it also reaches the threshold with its own block's maxima. Blocks
are aligned by document across all lists (Dimopoulos et al., 2013), so each check is an array operation.

Scores are integer multiples of :data:`SCORE_UNIT`, so sums are exact in any order: bounds need no
floating-point tolerance, and identical documents get the same score in any shard.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaylens.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from delaylens.llm.inverted_index import POSTING_DTYPE

SCORE_UNIT = 2.0**-24

_BLOCK_DOCS = 16
_SUPERBLOCK_DOCS = 256
_LAGGING_SHARE = 1 / 24
_PAIRS_PER_BATCH = 2**19
_POSTINGS_PER_BATCH = 2**19


class QueryBatch(NamedTuple):
    """A batch of queries in compressed sparse row (CSR) format.

    Query ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``terms`` (indices into ``vocabulary``) and ``counts``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray


class TopK:
    """Running top-k documents per query, by descending score, then ascending id. Score 0 marks an empty slot."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k))
        self.doc_ids = np.zeros((n_queries, k), np.int64)
        self.n_scored = 0

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter each query's top k, as a column vector."""
        return np.maximum(self.scores[queries, -1:], 1)

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-document matrix of full scores into the top k."""
        self.n_scored += scores.size
        k = self.scores.shape[1]
        is_candidate = scores >= self.thresholds(queries)
        exceeds_k = is_candidate.sum(axis=1) > k
        if exceeds_k.any():
            is_candidate[exceeds_k] = (
                scores[exceeds_k]
                >= np.partition(scores[exceeds_k], -k, axis=1)[:, [-k]]
            )
        row, column = np.nonzero(is_candidate)
        updated_queries = queries[is_candidate.any(axis=1)]
        merged_queries = np.concatenate((np.repeat(updated_queries, k), queries[row]))
        merged_scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[row, column])
        )
        merged_doc_ids = np.concatenate(
            (self.doc_ids[updated_queries].ravel(), doc_ids[column])
        )
        order = np.lexsort((merged_doc_ids, -merged_scores, merged_queries))
        top_idx = order[
            np.searchsorted(merged_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            merged_scores[top_idx],
            merged_doc_ids[top_idx],
        )


class Shard:
    """A shard's posting lists for the terms in ``queries``, with BM25 impacts computed from corpus-wide statistics."""

    def __init__(
        self,
        row: pa.RecordBatch,
        queries: QueryBatch,
        mean_length: float,
        k1: float,
        b: float,
    ):
        self.queries = queries
        self.doc_ids = flatten_lists(row["doc_ids"])
        sizes = flatten_lists(row["doc_counts"])
        term_ids = (
            pc.index_in(row["terms"].flatten(), queries.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_query_term = term_ids >= 0
        postings = np.frombuffer(row["postings"][0].as_buffer(), POSTING_DTYPE)
        posting_mask = np.repeat(is_query_term, sizes)
        docs = postings["doc"][posting_mask]
        term_freqs = postings["count"][posting_mask]
        term_ids = term_ids[is_query_term]
        sizes = sizes[is_query_term]
        length_norm = k1 * (1 - b + b * flatten_lists(row["lengths"]) / mean_length)
        saturation = term_freqs * (k1 + 1) / (term_freqs + length_norm[docs])
        impacts = np.ceil(
            np.repeat(queries.idf[term_ids], sizes) * saturation / SCORE_UNIT
        )

        is_lagging = sizes > _LAGGING_SHARE * len(self.doc_ids)
        self.docs, self.impacts = docs, impacts
        self.leading_start, self.leading_size = np.zeros(
            (2, len(queries.idf)), np.int64
        )
        self.leading_start[term_ids], self.leading_size[term_ids] = (
            lengths_to_offsets(sizes)[:-1],
            sizes * ~is_lagging,
        )

        n_lagging = np.count_nonzero(is_lagging)
        lagging_mask = np.repeat(is_lagging, sizes)
        self.lagging_row = np.full(len(queries.idf), -1)
        self.lagging_row[term_ids[is_lagging]] = np.arange(n_lagging)
        self.lagging = np.zeros((n_lagging, len(self.doc_ids)))
        self.lagging[
            np.repeat(np.arange(n_lagging), sizes[is_lagging]), docs[lagging_mask]
        ] = impacts[lagging_mask]
        self.block_max = np.maximum.reduceat(
            self.lagging, np.arange(0, len(self.doc_ids), _BLOCK_DOCS), axis=1
        )
        self.list_max = self.block_max.max(axis=1)

    def search(self, top_k: TopK) -> None:
        """Update ``top_k`` with this shard's documents, reusing thresholds from earlier shards for pruning."""
        batch_size = max(1, _PAIRS_PER_BATCH // max(self.lagging.shape))
        for start in range(0, len(self.queries.ids), batch_size):
            self._search(
                np.arange(start, min(start + batch_size, len(self.queries.ids))), top_k
            )

    def _search(self, query_indices: np.ndarray, top_k: TopK) -> None:
        offsets = self.queries.offsets[query_indices[0] : query_indices[-1] + 2]
        terms, counts = (
            values[offsets[0] : offsets[-1]]
            for values in (self.queries.terms, self.queries.counts)
        )
        query_rows = np.repeat(np.arange(len(query_indices)), np.diff(offsets))
        leading_scores = self._leading_scores(
            query_rows, terms, counts, len(query_indices)
        )

        is_lagging = self.lagging_row[terms] >= 0
        list_ids, column = np.unique(
            self.lagging_row[terms[is_lagging]], return_inverse=True
        )
        weights = np.zeros((len(query_indices), len(list_ids)))
        weights[query_rows[is_lagging], column] = counts[is_lagging]
        list_bound = weights @ self.list_max[list_ids, None]
        block_bound = weights @ self.block_max[list_ids]

        for start in range(0, len(self.doc_ids), _SUPERBLOCK_DOCS):
            superblock = slice(start, start + _SUPERBLOCK_DOCS)
            score_gap = top_k.thresholds(query_indices) - leading_scores[:, superblock]
            pivot_rows = np.flatnonzero((list_bound >= score_gap).any(axis=1))
            block_ids = (start + np.arange(score_gap.shape[1])) // _BLOCK_DOCS
            is_candidate = (
                block_bound[pivot_rows][:, block_ids] >= score_gap[pivot_rows]
            )
            rows = pivot_rows[is_candidate.any(axis=1)]
            docs = np.flatnonzero(is_candidate.any(axis=0))
            if len(rows):
                span = slice(start + docs[0], start + docs[-1] + 1)
                scores = (
                    leading_scores[rows, span]
                    + weights[rows] @ self.lagging[list_ids, span]
                )
                top_k.offer(query_indices[rows], self.doc_ids[span], scores)

    def _leading_scores(
        self,
        query_rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        n_queries: int,
    ) -> np.ndarray:
        scores = np.zeros(n_queries * len(self.doc_ids))
        sizes = self.leading_size[terms]
        for chunk in chunk_slices(sizes, _POSTINGS_PER_BATCH):
            postings = concat_ranges(self.leading_start[terms[chunk]], sizes[chunk])
            flat_indices = (
                np.repeat(query_rows[chunk] * len(self.doc_ids), sizes[chunk])
                + self.docs[postings]
            )
            np.add.at(
                scores,
                flat_indices,
                np.repeat(counts[chunk], sizes[chunk]) * self.impacts[postings],
            )
        return scores.reshape(n_queries, -1)
