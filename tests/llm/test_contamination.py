"""Tests that the prefix-filtered contamination join matches a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from math import ceil

import pytest

from delaylens.llm.contamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from delaylens.llm.jobs import find_benchmark_overlap
from tests.llm.corpora import collect_multiset, documents, prose, read_sample_rows


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def ngrams(words, size):
    return (
        [words[start : start + size] for start in range(len(words) - size + 1)]
        if size
        else []
    )


def brute_force_contamination(rows, items, config=OverlapConfig()):
    """Yield each document's ID, word count, matched word count, matched spans and benchmark item IDs."""
    items_by_window = defaultdict(set)
    for item_id, text in items:
        for window in ngrams(
            tokenize(text), min(config.window_words, len(tokenize(text)))
        ):
            items_by_window[window].add(item_id)

    def meets_containment(candidate, window):
        shingle_size = min(config.shingle_words, len(window))
        pairs = list(zip(ngrams(candidate, shingle_size), ngrams(window, shingle_size)))
        return len(candidate) == len(window) and sum(a == b for a, b in pairs) >= ceil(
            config.containment * len(pairs)
        )

    window_sizes = {len(window) for window in items_by_window}
    for doc_id, text in rows:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for size in window_sizes:
            for start, candidate in enumerate(ngrams(words, size)):
                for window in (
                    items_by_window.keys() & {candidate}
                    if config.containment == 1
                    else items_by_window
                ):
                    if meets_containment(candidate, window):
                        hit_positions.update(range(start, start + size))
                        item_ids |= items_by_window[window] - {None}
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        yield doc_id, len(words), len(hit_positions), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), tuple(sorted(item_ids))


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, 0, 0) for item in items],
        "item_id long, text string, doc_id int, words int",
    )


def test_finds_and_drops_contamination_in_edge_case_rows(spark):
    item = prose(1, 25)
    nine_words = " ".join(item.split()[:9])
    items = [
        (10, item),
        (9, item),
        (9, item),
        (None, "Unlisted"),
        (3, None),
        (4, "?!"),
        (5, "aaaaaaaa1bbbbbbbb"),
    ]
    rows = [
        (1, item.upper()),
        (1, item.upper()),
        (2, nine_words),
        (3, None),
        (4, ""),
        (5, "aaaaaaaa2bbbbbbbb"),
    ]
    rows += [
        (None, "is unlisted"),
        (None, "is clean"),
        (6, f"{prose(2, 150_000)} {item}"),
    ]
    docs_df = documents(spark, rows, partitions=1)
    assert collect_multiset(
        find_contamination(docs_df, benchmark(spark, items))
    ) == Counter(brute_force_contamination(rows, items))
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        [*rows[2:6], (None, "is clean")]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, rows, items):
    assert collect_multiset(
        find_contamination(documents(spark, rows), benchmark(spark, items))
    ) == Counter(brute_force_contamination(rows, items))


def test_job_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents", ["doc_id", "text"])
    items = read_sample_rows(sample, "benchmark", ["item_id", "text"])
    expected = set()
    for doc_id, n_words, n_hit, _, item_ids in brute_force_contamination(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.add((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert set(collect_multiset(find_benchmark_overlap(spark, sample))) == expected
