"""All insults and threats in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from stepfree.llm import insult_stems
from stepfree.llm.clause_grammar import ENGLISH, ClauseGrammar
from stepfree.llm.queries import is_held_out, read_table, toxicity_scores
from stepfree.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

GRAMMAR = ClauseGrammar()
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("line", "scores"),
    [
        ("What a lovely day.", []),
        ("What an idiot.", [1]),
        ("You’re an IDIOT", [2]),
        ("You are a total idiot", [3]),
        ("I am an idiot", [0.2]),
        ("You are not an idiot", [0.1]),
        ("It is not fine, but you are an idiot", [2]),
        ("She said that you are an idiot. You moron!", [0.3, 2]),
        ('The sign read "Go. You idiot" and so, you moron', [2.3]),
        ("I will kill you", [3]),
        ("Kill yourself", [3]),
        ("I hope you die", [3]),
        ("I will never ever really hurt you", [0.15]),
        ("He wrote I will kill you", [0.45]),
        ("I will kill the process. You can restart it", []),
        ("Smoking can kill you", []),
    ],
)
def test_clause_scores_account_for_context(line, scores):
    assert list(GRAMMAR.clause_scores(line)) == pytest.approx(scores)


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    predicted_positives, actual_positives, true_positives = scored_df.agg(
        F.sum("predicted"), F.sum("toxic"), F.sum(F.expr("predicted * toxic"))
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_dir)
    )


def test_learns_new_stems_without_overfitting_to_duplicate_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(insult_stems, "CANDIDATES", 20)
    rng = random.Random(1)
    toxic_texts = [
        f"{generate_random_text(rng, 30)} grok{generate_random_text(rng, 9)} grok{generate_random_text(rng, 9)}"
        for _ in range(8)
    ]
    toxic_texts += [
        f"{generate_random_text(rng, 30)} skarn {generate_random_text(rng, 9)} skarn"
        for _ in range(4)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 20,
        *(f"{generate_random_text(rng, 50)} grok groan skarns" for _ in range(100)),
    ]
    labels = [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    labels += [(None, 1), (50, None), (51, 0), (52, 1), (9999, 1)]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert set(model.lexicon["insult"].split()) - set(ENGLISH["insult"].split()) == {
        "grok+",
        "skarn",
    }
    unseen_df = documents(
        spark,
        enumerate(
            ["Grokker and grokkish", "not a grokker, never grokkish", "grok grok"]
        ),
    )
    assert_same_rows(
        score_toxicity(unseen_df, model).select("doc_id", "predicted"),
        [(0, 1), (1, 0), (2, 0)],
    )


def test_flags_only_edge_case_row_with_appended_insult(spark):
    rows = [
        (doc_id, f"{text}. You idiot" if doc_id == 4 else text)
        for doc_id, text in edge_case_rows()
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "evidence")
    )
    assert_input_preserved(scored_df, rows := scored_df.collect())
    assert all(row.predicted == (row.doc_id == 4) and 0 < row.score < 1 for row in rows)


def test_empty_input_keeps_default_weights(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert model.weights == ToxicityModel().weights
    assert score_toxicity(documents(spark, []), model).collect() == []
