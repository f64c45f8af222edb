"""Tests that substring deduplication matches a brute-force sliding-window comparison."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylens.llm.arrays import sliding_uint64_view
from delaylens.llm.jobs import cut_repeated_passages
from delaylens.llm.repeats import deduplicate_substrings, remove_repeats
from delaylens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpora import collect_multiset, documents, prose, read_sample_rows


def brute_force_repeats(rows, width):
    """Yield each document's ID, byte length, duplicate spans and retained bytes."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda entry: entry[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in texts:
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def run_cut_repeats(spark, rows, *args, **options):
    return collect_multiset(
        deduplicate_substrings(documents(spark, rows), *args, **options),
        "row.doc_id",
        "n_bytes",
        "spans",
        "kept",
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), max_size=70).map(bytes),
    st.integers(1, 20),
    st.integers(1, 9),
)
def test_longest_previous_factors_match_brute_force(text, depth, document_bytes):
    starts = np.arange(max(0, len(text) - depth + 1))
    suffixes = [text[start : start + depth] for start in starts]
    suffix_array, lcp = sort_suffixes(
        sliding_uint64_view(np.frombuffer(text, np.uint8)), starts, depth
    )
    assert [suffixes[index] for index in suffix_array] == sorted(suffixes)

    def longest_match_length(start):
        earlier_suffixes = suffixes[: start - start % document_bytes]
        return max(
            (
                len(os.path.commonprefix([suffixes[start], other]))
                for other in earlier_suffixes
            ),
            default=0,
        )

    for min_length in (1, 3):
        expected = [
            (
                longest_match_length(start)
                if longest_match_length(start) >= min_length
                else 0
            )
            for start in suffix_array
        ]
        assert (
            longest_previous_factors(
                lcp, suffix_array // document_bytes, min_length
            ).tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("width", "hot_anchor"), [(50, 10**6), (50, 2), (7, 4), (2, 50)]
)
def test_overlapping_texts_match_brute_force_regardless_of_partitioning(
    spark, width, hot_anchor
):
    rng = random.Random(width)
    sources = [prose(seed, 60) for seed in range(4)] + [
        "ab" * 150,
        "é€😀" * 40,
        "\0" * 200,
    ]

    def make_overlapping_text(seed):
        excerpts = (
            rng.choice(sources)[rng.randrange(90) :][: rng.randrange(160)]
            for _ in range(3)
        )
        return prose(100 + seed, 2).join(excerpts)

    rows = [
        (doc_id, make_overlapping_text(doc_id))
        for doc_id in rng.sample(range(-50, 500), 120)
    ]
    rows += [
        rows[0],
        (900, None),
        (901, ""),
        (None, sources[0]),
        (None, prose(9, 30)),
        (None, prose(9, 30)),
    ]
    assert run_cut_repeats(
        spark, rows, width, block_bytes=2000, hot_anchor=hot_anchor
    ) == Counter(brute_force_repeats(rows, width))


def test_match_requires_min_length_within_single_earlier_document(spark):
    text = prose(1, 60)
    rows = [
        (1, text[:49]),
        (2, text[49:98]),
        (3, text[:98]),
        (4, "#" + text[10:60] + "#"),
        (5, text[200:260] * 3),
    ]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in run_cut_repeats(spark, rows)
    }
    assert spans_by_doc == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: ()}


def test_deduplicates_very_long_and_periodic_texts(spark):
    long_text = prose(2, 100_000)
    periodic_text = "tick tock " * 100_000
    rows = [
        (1, long_text),
        (2, periodic_text),
        (3, f"<{long_text}>{periodic_text[:5000]}|"),
    ]
    retained_by_doc = {
        doc_id: retained_bytes
        for doc_id, _, _, retained_bytes in run_cut_repeats(spark, rows)
    }
    assert retained_by_doc == {
        1: long_text.encode(),
        2: periodic_text.encode(),
        3: b"<>|",
    }


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = prose(3, 60)
    docs_df = documents(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"A ũ{passage}è Z"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(
        collect_multiset(deduplicated_df, "doc_id", "text", "n_chars", "block")
    ) == {
        (1, f"é{passage}é", len(passage) + 2, "block"),
        (2, "A ũè Z", 6, "block"),
        (4, None, None, "block"),
        (5, "", 0, "block"),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_tables_and_texts_shorter_than_window(spark, rows):
    assert run_cut_repeats(spark, rows) == Counter(brute_force_repeats(rows, 50))


def test_job_matches_brute_force_and_shuffles_texts_once(spark, small_sample):
    report_df = cut_repeated_passages(spark, small_sample)
    assert {tuple(row) for row in report_df.collect()} == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_sample_rows(small_sample, "documents", ["doc_id", "text"]), 50
        )
    }
    assert (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
