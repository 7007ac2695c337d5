"""Test ordinal regression parameter recovery and toxicity scoring on held-out text. The insults are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from homeward.llm import queries
from homeward.llm.corpus import read_table
from homeward.llm.ordinal import OrdinalModel, SparseRows
from homeward.llm.toxicity import fit_severity_model, score_toxicity, drop_toxic
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

INSULTS_BY_SEVERITY = {
    0: [""],
    1: ["dweeb", "twerp"],
    2: ["Grotbag,", "slimewad"],
    3: ["VILEWRETCH!", "rotspawn"],
}
LABEL_SCHEMA = "doc_id long, severity int"


def make_text_with_severity(doc_id):
    rng = random.Random(doc_id)
    return " ".join(
        [
            generate_text(doc_id, 30),
            *rng.choices(INSULTS_BY_SEVERITY[doc_id % 4], k=2),
            generate_text(-doc_id, 10),
        ]
    )


@pytest.fixture(scope="module")
def graded(spark):
    return make_documents(spark, [(i, make_text_with_severity(i)) for i in range(600)])


@pytest.fixture(scope="module")
def model(spark, graded):
    return fit_severity_model(
        graded, table(spark, [(i, i % 4) for i in range(400)], LABEL_SCHEMA), "severity"
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, 0.5, 0, 1.2])
    thresholds = np.array([0.5, 1.5, 3])
    dense = rng.poisson(0.5, (20_000, 4)).astype(float)
    grades = np.array([0, 1, 2, 5])[
        np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    ]
    features = SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape)
    fitted = OrdinalModel.fit(features, grades, sparsity=0.1)
    assert fitted.weights == pytest.approx(weights, abs=0.08)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.08)
    assert fitted.expected_grades(
        fitted.probabilities_above(features)
    ).mean() == pytest.approx(grades.mean(), rel=0.01)


def test_predicts_severity_of_held_out_texts(graded, model):
    scored = score_toxicity(graded.filter("doc_id >= 400"), model).collect()
    assert len(model.regression.thresholds) == 3
    assert all(
        (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0) for row in scored
    )
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in scored]) < 0.05
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(1, 100_000) + " rotspawn slimewad" * 500),
        (2, generate_text(1, 100_000)),
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, rows), model), "doc_id"
    ) == [(2,)]


def test_learns_from_binary_labels_on_sample_corpus(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    fitted = fit_severity_model(docs, labels.filter("doc_id % 4 > 0"), "toxic")
    scored_df = score_toxicity(docs, fitted).join(
        labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    positive_rates_df = (
        scored_df.filter("doc_id % 4 = 0")
        .groupBy("truth")
        .agg(avg(col("toxic").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        positive_rates_df
    )
    assert fitted.regression.grades.tolist() == [0, 1, 2, 3]
    assert false_positive_rate < 0.01
    assert true_positive_rate > 0.85


def test_scoring_does_not_shuffle(spark, sample):
    scored_df = queries.toxicity_severity(spark, str(sample))
    assert scored_df.count() == read_table(spark, str(sample), "documents").count()
    assert "Exchange" not in get_physical_plan(scored_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, graded):
    labels = table(spark, [(i, i % 4) for i in range(600)], LABEL_SCHEMA)
    unsampled_ids = labels.orderBy(xxhash64("doc_id")).offset(100).select("doc_id")
    baseline_model, subset_model = (
        fit_severity_model(docs, labels, "severity", max_training_rows=100)
        for docs in (
            graded,
            graded.join(unsampled_ids, "doc_id", "anti").repartition(5),
        )
    )
    assert np.array_equal(
        baseline_model.regression.weights, subset_model.regression.weights
    )


def test_edge_case_rows_and_empty_table(spark, model):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(score_toxicity(docs, model), "toxic", "grade") == [
        (False, 0)
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(docs)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, severity",
    [
        ([], 0),
        ([(1, None), (None, 2), (77, 1)], 0),
        ([(1, 0), (4, 0)], 0),
        ([(5, 1), (5, 2), (6, 2)], 2),
    ],
    ids=["no labels", "unusable labels", "only clean", "only one bad grade"],
)
def test_degenerate_labels_produce_constant_predictions(spark, labels, severity):
    docs = make_edge_case_documents(spark)
    fitted = fit_severity_model(
        docs, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA)), "severity"
    )
    assert set(
        collect_sorted_rows(score_toxicity(docs, fitted), "toxic", "expected_severity")
    ) == {(severity > 0, severity)}
