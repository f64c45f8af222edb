"""Exact top-k BM25 search. Each index shard is searched independently using corpus-wide statistics.

Queries are broadcast to the shards in size-bounded batches. Each task keeps one top-k list per query across
its shards. The lists are merged in a two-level aggregation, so no single task collects all the results.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    length,
    log1p,
    max_by,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from delaylens.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from delaylens.llm.inverted_index import term_counts
from delaylens.llm.wand import SCORE_UNIT, QueryBatch, Shard, TopK
from delaylens.operators.lookup import broadcast_if_small, join_lookup
from delaylens.operators.ordering import with_running_total
from delaylens.schemas import require_columns
from delaylens.storage.scratch import materialize

QUERY_BATCH_BYTES = 48 * 2**20

_BYTES_PER_TERM = 20
_MERGE_FAN_IN = 1024


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    batch_bytes: int = QUERY_BATCH_BYTES
) -> DataFrame:
    """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each ``query_id``, using its full ``text``.

    ``index`` is read several times, so it should be persisted. Terms are weighted by their frequency in the query,
    with IDF ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by ascending id. Only documents matching a
    query term are returned, so null or empty queries produce no rows, nor do queries with a null id. Rows with
    the same query id are merged into one query, using each term's maximum count.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_docs, mean_length = (
        index.select(explode("lengths").alias("n")).agg(count("n"), avg("n")).first()
    )
    batched_queries = materialize(
        _assign_query_batches(_weight_query_terms(index, queries, n_docs), batch_bytes)
    )

    def search_query_batch(batch_id: int) -> DataFrame:
        broadcast_queries = index.sparkSession.sparkContext.broadcast(
            tuple(
                _pack_queries(batched_queries.filter(col("wave") == batch_id).toArrow())
            )
        )

        def search_shards(
            shard_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batch = QueryBatch(*broadcast_queries.value)
            top_k = TopK(len(query_batch.ids), k)
            for shard_batch in shard_batches:
                for row in range(len(shard_batch)):
                    Shard(
                        shard_batch.slice(row, 1),
                        query_batch,
                        mean_length or 1.0,
                        k1,
                        b,
                    ).search(top_k)
            yield _to_hits_batch(query_batch.ids, top_k)

        partial_hits = index.mapInArrow(
            search_shards,
            "query_id long, hits array<struct<cost: double, doc_id: long>>",
        )
        keyed_hits = partial_hits.withColumn(
            "tasks", floor(spark_partition_id() / _MERGE_FAN_IN)
        )
        top_k_agg = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias(
            "hits"
        )
        merged_hits = materialize(
            keyed_hits.groupBy("query_id", "tasks")
            .agg(top_k_agg)
            .groupBy("query_id")
            .agg(top_k_agg)
        )
        broadcast_queries.destroy()
        return merged_hits

    hits = reduce(
        DataFrame.union,
        map(
            search_query_batch,
            batched_queries.agg(collect_set("wave")).first()[0] or [0],
        ),
    )
    ranked = hits.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score"
    )


def _weight_query_terms(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """Return each query's terms that occur in the corpus, with their ``count`` and ``idf``."""
    texts = require_columns(queries, ("query_id", "text"), "queries").select(
        col("query_id").alias("doc_id"), "text"
    )
    query_terms = (
        term_counts(texts)
        .groupBy(col("doc_id").alias("query_id"), "term")
        .agg(F.max("count").alias("count"))
    )
    query_terms = materialize(query_terms)
    shard_doc_freqs = index.select(
        inline(arrays_zip("terms", "doc_counts")).alias("term", "df")
    )
    shard_doc_freqs = shard_doc_freqs.join(
        broadcast_if_small(query_terms.select("term").distinct()), "term", "left_semi"
    )
    idf = log1p((n_docs - F.sum("df") + 0.5) / (F.sum("df") + 0.5))
    return join_lookup(
        query_terms, shard_doc_freqs.groupBy("term").agg(idf.alias("idf")), ["term"]
    ).filter("idf IS NOT NULL")


def _assign_query_batches(terms: DataFrame, batch_bytes: int) -> DataFrame:
    """Return one row per query with its batch id in ``wave``. A batch is under ``batch_bytes`` plus one query."""
    queries = terms.groupBy("query_id").agg(
        collect_list(struct("term", "count", "idf")).alias("terms"),
        max_by("term", "count").alias("favourite"),
        F.sum(length("term") + _BYTES_PER_TERM).alias("size"),
    )
    query_hash = xxhash64("query_id")
    with_offsets = with_running_total(
        queries,
        col("size"),
        order=[query_hash, "query_id"],
        block=shiftright(query_hash, 52),
    )
    return with_offsets.select(
        "query_id",
        "terms",
        "favourite",
        floor(col("before") / batch_bytes).alias("wave"),
    )


def _pack_queries(queries: pa.Table) -> QueryBatch:
    """Build a batch sorted by each query's most frequent term, so queries that share posting lists are adjacent."""
    queries = queries.sort_by("favourite")
    terms, counts, idfs = queries["terms"].combine_chunks().flatten().flatten()
    terms = terms.dictionary_encode()
    idf_by_term = np.empty(len(terms.dictionary))
    idf_by_term[terms.indices.to_numpy()] = idfs.to_numpy()
    ids = queries["query_id"].to_numpy()
    offsets = lengths_to_offsets(list_lengths(queries["terms"]))
    return QueryBatch(
        ids,
        offsets,
        terms.indices.to_numpy(),
        counts.to_numpy(),
        terms.dictionary,
        idf_by_term,
    )


def _to_hits_batch(query_ids: np.ndarray, top_k: TopK) -> pa.RecordBatch:
    """Convert top-k results to a record batch. Scores are negated so an ascending sort puts the best hit first."""
    is_hit = top_k.scores > 0
    hits = pa.StructArray.from_arrays(
        [-SCORE_UNIT * top_k.scores[is_hit], top_k.doc_ids[is_hit]], ["cost", "doc_id"]
    )
    hits_batch = pa.record_batch(
        {
            "query_id": query_ids,
            "hits": to_list_array(hits, lengths_to_offsets(is_hit.sum(axis=1))),
        }
    )
    return hits_batch.filter(is_hit.any(axis=1))
