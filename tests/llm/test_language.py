"""Test language identification: held-out accuracy, multiple centroids and rejection of unknown languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from homeward.llm import queries
from homeward.llm.corpus import read_table
from homeward.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows, table

LETTERS = "abdeghiklmnoprstué"


def generate_language_sample(seed, alphabet):
    """Generate text in a synthetic language by mapping the base letters to the given alphabet."""
    return generate_text(seed, 30).translate(str.maketrans(LETTERS, alphabet))


CYRILLIC = "абдегхиклмнопрстуэ"
GREEK = "αβδεγηικλμνοπρστυέ"
SHIFTED = LETTERS[1:] + LETTERS[0]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on imbalanced data where the majority language uses two scripts."""
    rows = [
        (i, generate_language_sample(i, CYRILLIC if i % 5 == 0 else LETTERS), "two")
        for i in range(900)
    ]
    rows += [(i, generate_language_sample(i, SHIFTED), "one") for i in range(900, 1000)]
    return fit_language_model(
        table(spark, rows, "doc_id long, text string, lang string"),
        max_rows_per_language=300,
    )


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = dict(read_parquet_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, str(sample)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_rows_do_not_leak_into_training(spark, sample, tmp_path):
    held_out = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
    corrupted_columns = {
        name: expr(f"if({held_out}, 'xx', {name})")
        for name in ("lang", "text", "source")
    }
    read_table(spark, str(sample), "documents").withColumns(
        corrupted_columns
    ).write.parquet(str(tmp_path / "documents.parquet"))
    original_df, corrupted_df = (
        queries.predicted_languages(spark, str(path)).where("NOT held_out")
        for path in (sample, tmp_path)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(corrupted_df)


def test_accepts_known_scripts_and_rejects_unknown_script(spark, model):
    alphabets = [LETTERS, CYRILLIC, SHIFTED, GREEK]
    docs = make_documents(
        spark,
        [(i, generate_language_sample(i, alphabets[i % 4])) for i in range(2000, 2400)],
    )
    predictions = identify_languages(docs, model).toPandas()
    by_alphabet = predictions.groupby(predictions.doc_id % 4)
    assert [set(languages) for _, languages in by_alphabet.language][:3] == [
        {"two"},
        {"two"},
        {"one"},
    ]
    assert by_alphabet.score.min()[:3].min() > 5 * by_alphabet.score.max()[3]
    assert by_alphabet.rejected.mean().tolist() == pytest.approx([0, 0, 0, 1], abs=0.15)
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-5)


def test_classify_uses_full_text_and_ignores_case_punctuation_and_batching(model):
    text = generate_text(1, 50)
    variants = [
        text,
        text.upper().replace(" ", "!! 7 "),
        generate_text(1, 200) + f" {generate_language_sample(2, SHIFTED)}" * 5_000,
    ]
    plain_pred, noisy_pred, long_pred = model.classify(
        [variant.encode() for variant in variants]
    ).to_pylist()
    assert plain_pred == noisy_pred == model.classify([text.encode()])[0].as_py()
    assert long_pred["language"] == "one"


def test_edge_case_rows_and_empty_table(spark, model):
    label = expr("CASE WHEN doc_id < 4 THEN 'none' WHEN doc_id < 7 THEN 'xx' END")
    docs = make_edge_case_documents(spark).withColumn("lang", label)
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    without_letters = [
        row for row in predictions if row.doc_id is not None and row.doc_id < 4
    ]
    assert [tuple(row[1:]) for row in without_letters] == [("und", 0, True)] * 4
    assert [row.language for row in predictions].count("xx") == len(EDGE_CASE_ROWS) - 4
    assert identify_languages(make_documents(spark, []), model).collect() == []
    assert set(
        collect_sorted_rows(
            identify_languages(docs, fit_language_model(docs.limit(0))), "language"
        )
    ) == {("und",)}


@pytest.mark.parametrize("texts", [[""], ["7"], ["a"], ["", "́ 12"], ["", "a", ""]])
def test_batches_shorter_than_an_ngram(model, texts):
    predictions = model.classify([text.encode() for text in texts]).to_pylist()
    assert [prediction["language"] != "und" for prediction in predictions] == [
        text == "a" for text in texts
    ]
