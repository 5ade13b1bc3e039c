from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, rows, benchmark_rows) -> str:
    df = create_documents_df(spark, rows, lang=pa.string()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(df).write.parquet(str(data_dir / "documents.parquet"))
    create_documents_df(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(24)
    clean_texts = [random_text(rng, 300) for _ in range(30)]
    boilerplate = random_text(rng, 8)
    benchmark_text = random_text(rng, 30)
    rows = [
        *[
            (doc_id, f"{text}\n{boilerplate}", "aa")
            for doc_id, text in enumerate(clean_texts)
        ],
        (40, "совсем другой язык", None),
        (41, clean_texts[1], "aa"),
        (42, clean_texts[2].replace(" ka", "\nka"), "aa"),
        (43, f"{random_text(rng, 100)} {benchmark_text}", "aa"),
        (44, random_text(rng, 50_000), None),
        *[(45, random_text(rng, 20), "aa")] * 2,
        (None, random_text(rng, 20), "aa"),
        *[(doc_id, text, "aa") for doc_id, text in EDGE_CASE_ROWS[:4]],
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, benchmark_text)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs_df.schema
    expected_ids = {row[0] for row in rows}
    dropped_ids_by_stage = {
        "language_id": {40, 9001, 9002, 9003, 9004},
        "line_dedup": {41},
        "near_dedup": {42},
        "decontamination": {43},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - dropped_ids_by_stage[name],
        )
        assert docs_df.schema == schema
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    results = docs_df.collect()
    assert len(results) == len(expected_ids) and [
        row.doc_id for row in results if boilerplate in row.text
    ] == [0]
    assert all(
        row.n_chars == len(row.text) and row[name] == "mine"
        for row in results
        for name in CONFLICTING_COLUMN_NAMES
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == expected_ids


def test_most_sample_documents_are_packed_into_sequences(spark, small_dir):
    packed_count = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert (
        0.7
        < packed_count / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 1
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
