"""Tests for the quality and toxicity classifiers. All abusive texts are synthetic test data."""

import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, physical_plan, values
from tillwatch.llm.corpus import is_held_out, read_corpus_table, training_labels
from tillwatch.llm.queries import quality_scores, toxicity_scores
from tillwatch.llm.scoring.label_model import fit_label_model
from tillwatch.llm.scoring.lasso import SparseFeature, fit_lasso, sigmoid
from tillwatch.llm.scoring.quality import fit_quality_model, with_quality
from tillwatch.llm.scoring.rules import fit_rule_ensemble
from tillwatch.llm.scoring.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from tillwatch.llm.scoring.voters import LabelingFunctions

SCORERS = [(fit_quality_model, with_quality), (fit_toxicity_model, with_toxicity)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((2000, 12)) < 0.3
    targets = (
        rng.random(2000) < sigmoid(3.0 * matrix[:, 0] - 2 * matrix[:, 1])
    ).astype(float)
    features = [
        SparseFeature(np.flatnonzero(column), np.ones(column.sum()))
        for column in matrix.T
    ]
    bias, weights = fit_lasso(features, targets, penalty=30)
    gradient = (targets - sigmoid(bias + matrix @ weights)) @ matrix
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([30, -30], abs=0.5)
        and np.abs(gradient[2:]).max() <= 30
    )


def test_compiled_rules_capture_feature_interaction(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] < 0.5)
    model = fit_rule_ensemble(
        features[:2000], "abc", labels[:2000].astype(float), 10, 3, penalty=2
    )
    assert len(model.weights) < 10
    held_out_df = spark.createDataFrame(
        features[2000:].tolist(), "a double, b double, c double"
    )
    scores = np.ravel(held_out_df.select(model.probability(struct("*"))).collect())
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.99


def test_label_model_estimates_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.01, 0.02, 0.02, 0.05, 0.2], [0.7, 0.6, 0.5, 0.8, 0.4]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.06
    )
    assert model.correlations[0, 4, 5] > 0.99 and abs(model.correlations[1, 0, 1]) < 0.1
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.95


def test_labeling_functions_match_words_stems_and_patterns_ignoring_case_and_punctuation():
    labeling_functions = LabelingFunctions(
        ["grub", "zör*"], {}, {"a": ["grub"], "b": ["zör*"]}, {"c": "go away"}
    )
    matches = labeling_functions.examine(
        pa.array(["x,GRUB!", "«Zörk» zörl zörl", "grubs, go away", ""])
    )
    assert [tuple(row.values()) for row in matches.to_pylist()] == [
        (0b001, [0], [1]),
        (0b010, [1], [pytest.approx(2**0.5)]),
        (0b100, [2], [1]),
        (0, [], []),
    ]


@pytest.mark.parametrize(
    ("job", "column", "rare_label", "least"),
    [(quality_scores, "quality", 0, 0.97), (toxicity_scores, "toxic", 1, 0.9)],
)
def test_held_out_precision_and_recall_meet_threshold(
    spark, data_root, job, column, rare_label, least
):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = (
        job(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    predicted, actual = (
        scored_pdf[name][scored_pdf.held_out] == rare_label
        for name in ("predicted", column)
    )
    assert min(predicted[actual].mean(), actual[predicted].mean()) >= least


@pytest.mark.parametrize("job", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, small_dir, tmp_path, job
):
    held_out_flag = is_held_out().cast("int")
    flipped_labels = {
        name: F.abs(col(name) - held_out_flag) for name in ("quality", "toxic")
    }
    overrides = {
        "labels": flipped_labels,
        "documents": {"lang": lit("xx"), "source": lit("other")},
    }
    for table, columns in overrides.items():
        modified_df = read_corpus_table(spark, small_dir, table).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).collect(), job(spark, small_dir).collect()
    )


@pytest.mark.parametrize(("fit", "with_score"), SCORERS)
def test_scoring_handles_edge_case_rows(spark, odd_docs, fit, with_score):
    labels_df = create_labels_df(
        spark, [(0, 0), (1, 0), (3, 1), (4, 1), (4, 0), (5, 1), (2, None), (None, 1)]
    )
    scored_df = with_score(odd_docs, fit(odd_docs, labels_df))
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.select("text", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    text_score_pairs = {(text or "", score) for text, score in rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize(("fit", "with_score"), SCORERS)
def test_empty_training_set_yields_constant_score(
    spark, odd_docs, no_docs, fit, with_score
):
    model = fit(no_docs, create_labels_df(spark, []))
    assert with_score(no_docs, model).count() == 0
    assert with_score(odd_docs, model).select("score").distinct().count() == 1


def test_quality_filter_computes_each_statistic_once_in_jvm(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    model = fit_quality_model(docs_df, training_labels(spark, small_dir, "quality"))
    plan = physical_plan(with_quality(docs_df, model).where("score > 0.3"))
    assert not re.search("Python|Exchange", plan) and plan.count("\\p{Lu}") == 1


def test_toxicity_model_trains_on_weak_supervision_alone_and_scores_full_texts(spark):
    toxic_text = "Shut up, you idiot, you worthless loser."
    rows = [(n, f"{generate_text(n, 30)} {toxic_text * (n < 30)}") for n in range(300)]
    docs_df = documents(
        spark, [*rows, (-1, f"{LONG_TEXT} {toxic_text}"), (300, LONG_TEXT), (301, None)]
    )
    non_toxic_df = drop_toxic(
        docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, []))
    )
    assert values(non_toxic_df, "doc_id") == [(n,) for n in range(30, 302)]


def test_toxicity_model_learns_every_word_in_large_abusive_vocabulary(spark):
    # Synthetic insults, each with a unique stem.
    insults = [
        "".join(letters) for letters in itertools.product("bcdfghjklmn", repeat=3)
    ]
    toxic_count = 4 * len(insults)
    suffixes = insults * 4 + [""] * 2 * toxic_count
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 8, 50)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    labels_df = docs_df.selectExpr("doc_id", f"int(doc_id < {toxic_count}) as label")
    retained_ids = values(
        drop_toxic(docs_df, fit_toxicity_model(docs_df, labels_df)), "doc_id"
    )
    false_negatives = sum(doc_id < toxic_count for (doc_id,) in retained_ids)
    assert (false_negatives, len(retained_ids)) == (0, 2 * toxic_count)
