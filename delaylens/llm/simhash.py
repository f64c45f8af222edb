"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact copies becomes one node. By the pigeonhole
principle, fingerprints within Hamming distance ``radius`` match on at least one of any ``radius + 1``
disjoint bit masks. A *shard* holds the fingerprints that match under one such mask. Oversized shards
are split recursively on the remaining bits, which bounds tree size at any scale or skew without losing edges.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from delaylens.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
)
from delaylens.llm.bk_trees import build_trees, search_trees
from delaylens.llm.components import to_star_edges, connected_components
from delaylens.llm.documents import select_ids_and_bytes
from delaylens.operators.lookup import join_lookup
from delaylens.storage.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
MAX_SHARD_SIZE = 2048
MAX_BROADCAST_NODES = 200_000

_INITIAL_SPLITS = 2
_PROBES_PER_ROW = 256
_VISITS_PER_BATCH = 2**20
_SHINGLES_PER_BATCH = 2**15
_SHARD_KEYS = ["mask", "bits"]


def fingerprint(data: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes as the strict bitwise majority of their word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is one shingle; a text with no words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(data)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    *,
    max_shard: int = MAX_SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are preserved.
    Rows with a null id are also matched; ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = select_ids_and_bytes(docs).select(
        "doc_id", fingerprint(col("data"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_fingerprints(
        nodes, radius, max_shard=max_shard, max_broadcast_nodes=max_broadcast_nodes
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    node_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(
        fingerprints,
        join_lookup(node_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        ),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id
    cannot be distinguished, so all of them are kept.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, radius)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    *,
    max_shard: int = MAX_SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return (``high``, ``low``) edges that give the same connected components as all pairs within ``radius``.

    The input ``fingerprint`` values must be distinct. Each shard's members probe its BK-tree in small
    batches distributed across all tasks. The trees are broadcast if their total node count is at most
    ``max_broadcast_nodes``; otherwise they are joined to their probes with a shuffle.
    """
    trees = materialize(
        _build_shards(fingerprints, radius, max_shard).mapInArrow(
            _build_shard_trees,
            "mask long, bits long, nodes array<long>, parent array<int>, distance array<tinyint>",
        )
    )
    starts = sequence(lit(1), size("nodes"), lit(_PROBES_PER_ROW))
    probe_batches = transform(
        starts, lambda start: F.slice("nodes", start, _PROBES_PER_ROW)
    )
    probes = trees.select(*_SHARD_KEYS, explode(probe_batches).alias("probes"))
    if (trees.agg(F.sum(size("nodes"))).first()[0] or 0) <= max_broadcast_nodes:
        probes = probes.repartition("mask", "probes")
        trees = broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_nodes = list_lengths(batch["nodes"])
            n_probes = list_lengths(batch["probes"])
            for chunk in chunk_slices(n_nodes * n_probes, _VISITS_PER_BATCH):
                *forest, probe_values = (
                    flatten_lists(batch[x][chunk])
                    for x in ("nodes", "parent", "distance", "probes")
                )
                tree_ids = np.repeat(
                    np.arange(chunk.stop - chunk.start), n_probes[chunk]
                )
                pairs = search_trees(
                    *forest,
                    lengths_to_offsets(n_nodes[chunk]),
                    probe_values,
                    tree_ids,
                    radius,
                )
                yield pa.record_batch(list(to_star_edges(*pairs)), ["high", "low"])

    return probes.join(trees, _SHARD_KEYS).mapInArrow(search, "high long, low long")


def _build_shards(fingerprints: DataFrame, radius: int, max_shard: int) -> DataFrame:
    """Build shards (``mask``, ``bits``, ``nodes``) of size 2 to ``max_shard`` covering every pair within ``radius``."""
    if not 0 <= radius < 64 or max_shard < 2 ** (radius + 1):
        raise ValueError(
            "radius must be from 0 to 63, and max_shard at least 2 ** (radius + 1)"
        )
    members, masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    for _ in range(_INITIAL_SPLITS):
        members, masks = _split_shards(members, masks, radius)
    shards = []
    while True:
        sizes = members.groupBy(*_SHARD_KEYS).count().filter("count > 1")
        members = materialize(
            join_lookup(members, sizes, _SHARD_KEYS).filter("count > 1")
        )
        within_limit, oversized = members.filter(
            col("count") <= max_shard
        ), members.filter(col("count") > max_shard)
        shards.append(
            within_limit.groupBy(*_SHARD_KEYS).agg(
                sort_array(collect_list("fingerprint")).alias("nodes")
            )
        )
        masks = [
            mask for (mask,) in oversized.select("mask").distinct().take(len(masks))
        ]
        if not masks:
            return reduce(DataFrame.union, shards)
        members, masks = _split_shards(oversized, masks, radius)
        members = members.distinct()


def _split_shards(
    members: DataFrame, masks: Sequence[int], radius: int
) -> tuple[DataFrame, list[int]]:
    """Replicate each member under ``radius + 1`` child masks, each adding a disjoint subset of the unmasked bits."""
    child_masks = {}
    for mask in masks:
        free_bits = [
            (-1 if bit == 63 else 1) << bit for bit in range(64) if not mask >> bit & 1
        ]
        child_masks[mask] = sorted(
            {
                mask | sum(free_bits[offset :: radius + 1])
                for offset in range(radius + 1)
            }
        )
    entries = ", ".join(
        f"{mask}L, array({', '.join(f'{x}L' for x in masks)})"
        for mask, masks in child_masks.items()
    )
    exploded = members.select(
        "fingerprint", explode(expr(f"map({entries})[mask]")).alias("mask")
    )
    exploded = exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    return exploded, sorted({mask for masks in child_masks.values() for mask in masks})


def _build_shard_trees(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        sizes = list_lengths(batch["nodes"])
        for chunk in chunk_slices(sizes, _VISITS_PER_BATCH):
            offsets = lengths_to_offsets(sizes[chunk])
            parent, distance = build_trees(
                flatten_lists(batch["nodes"][chunk]), offsets
            )
            columns = [
                *batch[chunk].columns,
                to_list_array(parent, offsets),
                to_list_array(distance, offsets),
            ]
            yield pa.record_batch(columns, [*batch.schema.names, "parent", "distance"])


def _simhash(data: bytes | None, shingle_words: int) -> int:
    words = (data or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while packed := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(packed, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )
