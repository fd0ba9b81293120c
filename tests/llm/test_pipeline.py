import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import get_token_ids


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "predicted", "n_lines", "contaminated"
    )
    docs_df.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    body, other_body, footer, question = (
        generate_random_text(rng, n_words) for n_words in (200, 50, 12, 15)
    )
    rows = [
        # Synthetic toxic document. It is filtered out before line deduplication, so the next document keeps the footer.
        (100, f"You worthless idiot.\n{footer}"),
        (101, f"{body}\n{footer}"),
        (102, f"{other_body}\n{footer}"),
        (103, f"{body}\n\n{footer}"),
        (104, body.replace(" ", "\t")),
        (105, f"{generate_random_text(rng, 30)} {question}"),
        *edge_case_rows(),
    ]
    write_corpus(spark, tmp_path, rows, [(1, question)])
    encoded_rows = corpus_pipeline.run(
        spark, str(tmp_path), work_dir=str(tmp_path / "stages")
    ).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        for stage_df in stage_dfs
    )
    doc_ids_by_stage = [
        sorted(row.doc_id for row in stage_df.filter("doc_id >= 100").collect())
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [101, 102, 103, 104, 105],
        [101, 102, 104, 105],
        [101, 102, 105],
        [101, 102],
    ]
    assert len(encoded_rows) == len(set(edge_case_rows())) + 2
    [deduplicated_row] = (row for row in encoded_rows if row.doc_id == 102)
    assert (
        deduplicated_row.token_ids,
        deduplicated_row.n_chars,
        deduplicated_row.SCORE,
    ) == (get_token_ids(tokenizer, other_body), len(other_body), "mine")


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
