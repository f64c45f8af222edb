"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from delaylens.llm.bk_trees import build_trees, search_trees
from delaylens.llm.components import connected_components
from delaylens.llm.jobs import group_near_duplicates
from delaylens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import collect_multiset, documents, prose, read_sample_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_cluster_roots(values, radius=3):
    clusters = {value: {value} for value in values}
    for left, right in combinations(clusters, 2):
        if distance(left, right) <= radius and clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {value: min(members) for value, members in clusters.items()}


def make_clustered_hashes(seed, n_values):
    """Generate hashes by flipping 1-5 bits of earlier ones, so many pairs fall just inside or outside the radius."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(5)] + [0, 2**63]
    while len(values) < n_values:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted({to_signed_int64(value) for value in values})


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_bk_tree_search_matches_brute_force_within_each_shard(radius):
    nodes = np.random.default_rng(0).permutation(make_clustered_hashes(1, 300))
    offsets = np.array([0, 1, 100, len(nodes)])
    shard_ids = np.repeat(np.arange(3), np.diff(offsets))
    matches = search_trees(
        nodes, *build_trees(nodes, offsets), offsets, nodes, shard_ids, radius
    )
    members = list(zip(nodes.tolist(), shard_ids))
    expected = [
        (a, b)
        for a, shard_a in members
        for b, shard_b in members
        if shard_a == shard_b and distance(a, b) <= radius
    ]
    assert sorted(zip(*matches)) == sorted(expected)


def test_long_chain_and_star_graph_each_form_one_component(spark):
    edges = [(node + 1, node) for node in range(200)] + [
        (5000, node) for node in range(1000, 3000)
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "high long, low long"))
    assert collect_multiset(roots_df, "root") == {(0,): 200, (1000,): 2000}


def test_edge_case_documents_are_grouped_and_deduplicated(spark):
    long_text = prose(1, 70_000)
    rows = [
        (9, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        (5, None),
        (6, ""),
        (7, " \t\x0b"),
    ]
    rows += [(1, "One É"), (1, "One É"), (2, "one\né"), (3, "one É"), (None, "alone")]
    expected_components = [4, 4, 4, 5, 5, 5, 1, 1, 2, 3, None]
    docs_df = documents(spark, rows)
    assert collect_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    ) == Counter(
        (doc_id, to_signed_int64(reference_simhash(text)), component)
        for (doc_id, text), component in zip(rows, expected_components)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (1,): 1,
        (2,): 1,
        (3,): 1,
        (4,): 1,
        (5,): 1,
        (None,): 2,
    }


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_group_near_duplicates_matches_brute_force(spark, small_sample):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_rows(
            small_sample, "documents", ["doc_id", "text"]
        )
    }
    roots = reference_cluster_roots(fingerprints.values())
    assert set(collect_multiset(group_near_duplicates(spark, small_sample))) == {
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if roots[fingerprints[other_id]] == roots[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    }
