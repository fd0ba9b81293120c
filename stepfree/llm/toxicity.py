"""Toxicity scoring: a clause grammar extracts evidence, weighted by logistic regression on labelled documents."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.clause_grammar import ENGLISH, ClauseGrammar
from stepfree.llm.documents import (
    document_key,
    repartition_fixed,
    sanitize_text,
    with_arrow_columns,
)
from stepfree.llm.insult_stems import learn_insults
from stepfree.operators.joins import materialize_and_coalesce, lookup_join

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 15_000

# Strength of the L2 regularization toward the initial weights. Matters when labels are few or separable.
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the weights that map its evidence to the log-odds of toxicity.

    ``weights`` holds the intercept and the coefficients of ``ln(1 + evidence)`` and ``ln(1 + evidence per 1,000
    bytes)``. By default, one targeted insult or two untargeted ones put a text of any length over the threshold.
    """

    lexicon: Mapping[str, str] = field(default_factory=ENGLISH.copy)
    weights: tuple[float, ...] = (-4.0, 5.0, 0.0)


def with_evidence(docs: DataFrame, lexicon: Mapping[str, str] = ENGLISH) -> DataFrame:
    """Add ``n_clauses``, the number of clauses the grammar matches, and ``evidence``, the sum of their scores."""
    grammar = ClauseGrammar(lexicon)

    def compute_evidence(texts: pa.Array) -> dict:
        lines_per_doc = pc.split_pattern(texts, "\n")
        lines = lines_per_doc.flatten()
        is_candidate = pc.match_substring_regex(
            lines, grammar.trigger_pattern, ignore_case=True
        )
        doc_indices = pc.list_parent_indices(lines_per_doc).filter(is_candidate)
        clause_counts = np.zeros(len(texts), np.int64)
        evidence = np.zeros(len(texts))
        for doc_index, line in zip(
            doc_indices.to_pylist(), lines.filter(is_candidate).to_pylist(), strict=True
        ):
            for score in grammar.clause_scores(line):
                clause_counts[doc_index] += 1
                evidence[doc_index] += score
        return {"n_clauses": clause_counts, "evidence": evidence}

    return with_arrow_columns(
        docs, "n_clauses bigint, evidence double", compute_evidence, sanitize_text()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    *,
    training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Extend a model's insult lexicon and refit its weights to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Trains on the full text of at most ``training_documents`` labelled documents, sampled by a hash of their ids.
    Label rows with nulls and ids with conflicting labels are ignored. For duplicate ids, the first document is
    used. With no labels, the model is unchanged.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("toxic").isin(0, 1)
    ).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg("toxic").alias("toxic")).filter(
        F.col("toxic").isin(0, 1)
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(
        training_documents
    )
    labelled_df = lookup_join(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
    train_df = (
        repartition_fixed(labelled_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min_by("text", document_key()).alias("text"))
    )
    train_df = materialize_and_coalesce(
        with_evidence(train_df.withColumnRenamed("doc_id", "row"), base_model.lexicon)
    )

    lexicon = {
        **base_model.lexicon,
        "insult": " ".join(
            [*base_model.lexicon["insult"].split(), *learn_insults(train_df)]
        ),
    }
    examples = with_evidence(train_df, lexicon).select("toxic", *_feature_columns())
    examples = np.array(sorted(examples.collect()), float).reshape(
        -1, len(examples.columns)
    )
    return ToxicityModel(
        lexicon,
        _fit_weights(examples[:, 1:], examples[:, 0], np.array(base_model.weights)),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the evidence columns, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scoring reads only the text, row by row and without a shuffle, so null and duplicate ids have no effect. A null
    or empty text has no evidence and scores like any clean text. Long texts are not truncated.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.weights, _feature_columns(), strict=True)
    )
    scored_df = with_evidence(docs, model.lexicon).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _feature_columns() -> list[Column]:
    density = 1000 * F.col("evidence") / F.greatest(F.octet_length("text"), F.lit(1))
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(density)]


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit L2-regularized logistic regression using Newton's method with a backtracking line search."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = PRIOR_STRENGTH / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds) + penalty

    weights = prior
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())
