"""Jobs that run each operator over a full table in a data directory and report digests and counts."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from delaylens.llm import quality, toxicity
from delaylens.llm.bpe import Tokenizer, encode_documents, read_ranks
from delaylens.llm.contamination import find_contamination
from delaylens.llm.documents import read_corpus_table
from delaylens.llm.inverted_index import build_index
from delaylens.llm.licences import fit_licence_model, scan_licences
from delaylens.llm.repeats import deduplicate_substrings
from delaylens.llm.search import search
from delaylens.llm.simhash import find_near_duplicate_groups
from delaylens.llm.warc_reader import read_packages, resolve_revisits
from delaylens.llm.warc_writer import PAGE_ID_HEADER, write_packages
from delaylens.sources.tables import repartition_for_parsing
from delaylens.storage.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_ID_MODULUS = 100

# (modulus, remainder) of the doc_id CRC-32 that selects the labels held out from training for evaluation.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(holdout))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged WARC files with deduplicated payloads, and report the records read back."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"), out_dir or new_scratch_path(spark)
    )
    return resolve_revisits(read_packages(packages), PAGE_ID_HEADER).select(
        col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
        "error",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer(spark, tokenizer_dir)

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            pa.string(),
        )

    return encode_documents(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2(tokenizer.decode(col("token_ids")), 256).alias("decoded_sha256"),
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, and report removal counts and a digest of the rest."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document's SimHash and the smallest id in its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, and score every document."""
    labels = read_training_labels(spark, data_dir, QUALITY_HOLDOUT)
    model = quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    scored = _read_documents(spark, data_dir).select(
        "doc_id", model.score().alias("score")
    )
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT, quality.THRESHOLD))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with the full text of each document whose id is divisible by 100, and report the BM25 top 10."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % QUERY_ID_MODULUS == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(materialize(build_index(repartition_for_parsing(docs))), queries)


def identify_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every paragraph of every document, and report the licences confirmed by a licence notice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, as counts of matched words and items."""
    report = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels, then score and flag documents using per-language thresholds."""
    labels = read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    model = toxicity.fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    flagged = toxicity.flag_toxic(_read_documents(spark, data_dir), model)
    return flagged.select(
        *_prediction_columns(TOXICITY_HOLDOUT, toxicity.THRESHOLD),
        "threshold",
        "flagged",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(holdout: tuple[int, int]) -> Column:
    modulus, remainder = holdout
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _prediction_columns(
    holdout: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
