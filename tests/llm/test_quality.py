import random

from pyspark.sql import functions as F

from stepfree.llm.quality import QualityRule, apply_quality_rules, plan_rule_order
from stepfree.llm.queries import quality_report, read_table
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labeled_df = quality_report(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labeled_df.filter("not base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.2


def test_low_quality_texts_fail_expected_rules(spark):
    text = generate_random_text(random.Random(1), 40)
    texts_by_rule = {
        None: text,
        "too_few_words": "just nine words are not enough for this rule",
        "repeated_phrases": f"{text} {text}",
        "symbol_heavy": text.replace(" ", "# "),
        "shouting": text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1040))),
        "odd_word_length": text.replace(" ", "abcdefghijklmnop "),
    }
    result_df = apply_quality_rules(documents(spark, enumerate(texts_by_rule.values())))
    assert_same_rows(
        result_df.select("text", "failed_rule", "kept"),
        [(t, rule, not rule) for rule, t in texts_by_rule.items()],
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(metrics):
        return (
            F.size(
                F.array_distinct(
                    F.transform(
                        F.sequence(F.length(metrics["text"]), F.lit(30_000)),
                        lambda n: -n,
                    )
                )
            )
            > 0
        )

    rules = [
        QualityRule("useless", lambda metrics: F.length(metrics["text"]) < 0),
        QualityRule("dear", expensive_predicate),
        QualityRule("cheap", lambda metrics: F.length(metrics["text"]) > 1),
    ]
    plan = plan_rule_order(documents(spark, enumerate(["a", "ab"] * 100)), rules)
    assert [(entry.rule.name, entry.rejected_share) for entry in plan] == [
        ("cheap", 0.5),
        ("dear", 1.0),
        ("useless", 0.0),
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda metrics: metrics["n_words"] == 0),
        QualityRule(
            "fragile", lambda metrics: F.assert_true(metrics["n_words"] > 0).isNotNull()
        ),
    ]
    result_df = apply_quality_rules(
        documents(spark, [(1, ""), (2, "word")]), rules, sample_rows=0
    )
    assert_same_rows(
        result_df.select("doc_id", "failed_rule"), [(1, "empty"), (2, None)]
    )


def test_report_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(quality_report(spark, sample_dir))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "n_words", "kept"
    )
    result_df = apply_quality_rules(docs_df, report=["n_words"])
    assert_input_preserved(result_df, rows := result_df.collect())
    assert {(row.n_words, row.kept) for row in rows} == {
        (0, False),
        (1, False),
        (3, False),
        (60, True),
        (30_000, True),
    }


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
