"""Tests that BPE encoding matches tiktoken and decoding restores the original bytes."""

import hashlib
import os
import random
import struct
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, repeat

from delaylens.llm.bpe import SPLIT_PATTERN, Tokenizer, encode_documents, read_ranks
from delaylens.llm.jobs import RANK_FILE, tokenize_documents
from delaylens.llm.rank_queue import RankQueue
from tests.llm.corpora import collect_multiset, documents, prose, read_sample_rows

BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, ranks, rows):
    tokenizer = Tokenizer(ranks)
    encode = make_tiktoken_encoder(ranks)
    encoded_df = encode_documents(
        documents(spark, rows).withColumn("token_ids", lit("old")), tokenizer
    )
    actual = collect_multiset(
        encoded_df.select("doc_id", "token_ids", tokenizer.decode(col("token_ids")))
    )
    expected = Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert [row[0] for row in (actual - expected) + (expected - actual)] == []


def test_rank_queue_pops_in_order_across_bitmap_words():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 63, 64, 300_000]), np.arange(6))
    assert queue.pop()[0] == 63
    queue.push(np.array([0, 4096]), np.array([7, 8]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [7]), (64, [1, 4]), (4096, [2, 8]), (299_999, [0])]


def test_edge_case_texts_match_tiktoken(spark, ranks):
    texts = [
        None,
        "",
        " ",
        "\0",
        "I'll  go\r\n\r\n  it's 12345!",
        "<|endoftext|>",
        "日本語のテキスト 😀😀",
        "a\x1c\x85  b  ",
    ]
    assert_matches_tiktoken(
        spark, ranks, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )


def test_very_long_pre_tokens_match_tiktoken(spark, ranks):
    texts = [
        "a" * 30_001,
        " " * 20_000 + "x",
        "=-" * 9_000,
        prose(1, 8_000).replace(" ", ""),
        "7" * 10_000,
    ]
    assert_matches_tiktoken(spark, ranks, list(enumerate(texts)))


def test_multi_megabyte_pre_token_round_trips(spark, ranks):
    tokenizer = Tokenizer(ranks)
    docs_df = spark.range(1).select(
        repeat(lit("Donaudampfschifffahrtskapitän"), 100_000).alias("text")
    )
    assert docs_df.select(
        tokenizer.decode(tokenizer.encode(col("text"))).cast("string") == col("text")
    ).first()[0]


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_when_merged_tokens_rank_before_their_parts(spark, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 300 + 2 * rank for rank, token in enumerate(rng.sample(tokens, 48))
    }
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)]
    assert_matches_tiktoken(spark, ranks, list(enumerate(texts)))


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([104, 256],), ([-1],), ([None],)],
        "ids array<int>",
    )
    decoded_df = ids_df.coalesce(1).select(Tokenizer(BYTE_RANKS).decode(col("ids")))
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_accepts_empty_table_and_rejects_incomplete_vocabulary(spark):
    assert_matches_tiktoken(spark, BYTE_RANKS, [])
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_tokenize_job_reports_token_counts_and_digests(spark, ranks, small_sample):
    encode = make_tiktoken_encoder(ranks)
    expected = set()
    for doc_id, text in read_sample_rows(small_sample, "documents", ["doc_id", "text"]):
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(collect_multiset(tokenize_documents(spark, small_sample))) == expected
