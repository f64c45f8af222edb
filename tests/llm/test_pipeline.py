"""Tests that each corpus pipeline stage removes the bad data injected for it and preserves clean documents."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from delaylens.llm.documents import read_corpus_table
from delaylens.llm.jobs import load_multilingual_tokenizer
from tests.llm.corpora import collect_multiset, documents, read_sample_rows


def test_injected_bad_data_is_removed_at_expected_stage(spark, sample, tmp_path):
    texts = dict(read_sample_rows(sample, "documents", ["doc_id", "text"]))
    high_quality_texts = [
        texts[doc_id]
        for doc_id, label in read_sample_rows(sample, "labels", ["doc_id", "quality"])
        if label
    ]
    # Reverse the word order of high-quality documents to get new, clean texts. All injected rows are synthetic.
    clean_texts = [
        " ".join(text.split()[::-1][50:350])
        for text in sorted(set(high_quality_texts), key=len)[-60::12]
    ]
    benchmark_text = max(
        (text for (text,) in read_sample_rows(sample, "benchmark", ["text"])), key=len
    )
    injected_texts = {
        -9: clean_texts[0],
        -8: " | ".join(word for word in clean_texts[4].split() if len(word) > 5),
        -7: clean_texts[0].replace(" ", "\n", 1),
        -6: f"{clean_texts[1]}#{clean_texts[0][100:600]}",
        -5: f"{clean_texts[2]} {benchmark_text}",
    }
    original_df = read_corpus_table(spark, sample, "documents")
    injected_df = (
        documents(spark, injected_texts.items())
        .withColumn("source", lit("planted"))
        .select(*original_df.columns)
    )
    original_df.union(injected_df).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample}/{name}.parquet", tmp_path)

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}").filter("doc_id < 0")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(stage_df.dtypes == original_df.dtypes for stage_df in stage_dfs[:-1])
    assert [
        sorted(doc_id for (doc_id,) in collect_multiset(stage_df, "doc_id"))
        for stage_df in stage_dfs
    ] == [
        [-9, -7, -6, -5],
        [-9, -6, -5],
        [-9, -6, -5],
        [-9, -6],
        [-9, -6],
    ]
    decoded_text = (
        load_multilingual_tokenizer(spark).decode(col("token_ids")).cast("string")
    )
    assert dict(
        result_df.filter("doc_id < 0").select("doc_id", decoded_text).collect()
    ) == {-9: clean_texts[0], -6: f"{clean_texts[1]}#"}


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.PIPELINE_STAGES).values(), [6, 4, 6, 6, 6])),
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_sample, stage, n_kept
):
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "twice"),
        (-3, "twice"),
        (None, "no id"),
        (-4, "long " * 99_999),
    ]
    assert (
        len(stage(spark, documents(spark, edge_case_rows), small_sample).collect())
        == n_kept
    )
    assert stage(spark, documents(spark, []), small_sample).collect() == []
