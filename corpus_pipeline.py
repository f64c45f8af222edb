"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from delaylens.llm.bpe import encode_documents
from delaylens.llm.contamination import drop_contaminated
from delaylens.llm.documents import read_corpus_table
from delaylens.llm.jobs import (
    QUALITY_HOLDOUT,
    load_multilingual_tokenizer,
    read_training_labels,
)
from delaylens.llm.quality import drop_low_quality, fit_quality_model
from delaylens.llm.repeats import remove_repeats
from delaylens.llm.simhash import drop_near_duplicates
from delaylens.storage.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with the compression-based quality classifier. Keep all rows if none is labelled."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, sf_dir, QUALITY_HOLDOUT)),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster.

    Null and empty texts form a single cluster. Rows with a null id are retained.
    """
    return drop_near_duplicates(docs)


def cut_later_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes found in an earlier document, and drop documents this empties."""
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return encode_documents(docs, load_multilingual_tokenizer(spark))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_later_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read.

    Each stage writes to a new subdirectory of ``out_dir``, which defaults to a new path in the
    cluster's shared scratch directory.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
