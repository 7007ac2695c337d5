"""Toxicity severity scoring with cumulative-link ordinal regression on term frequencies.

Spark selects the words associated with higher grades. The regression is then fitted on a bounded sample, and scoring
runs in one pass without a shuffle. Weights are non-negative, so benign words cannot offset abusive ones.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    xxhash64,
)

from homeward.llm.ordinal import OrdinalModel, SparseRows
from homeward.llm.ragged import RaggedArray
from homeward.llm.words import HashIndex, word_hashes
from homeward.llm.workers import Text, struct_array, text_column
from homeward.runtime import materialize_as_parquet

MAX_TRAINING_ROWS = 20_000
MAX_WORDS = 2_000
SPARSITY = 0.02
FLAGGED_GRADES = 3
REJECT_PROBABILITY = 0.5

# Term frequencies are per this many words. Also added to the text length so one word cannot dominate a short text.
_RATE_PER_WORDS = 100
# Chi-squared critical value for p = 0.01 with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 6.63


@dataclass(frozen=True)
class SeverityModel:
    """A vocabulary of word hashes, sorted ascending, and the ordinal regression fitted on it."""

    words: np.ndarray
    regression: OrdinalModel

    def column(self, spark: SparkSession, text: Text) -> Column:
        """Return a struct of ``expected_severity``, the median ``grade`` and ``toxic_probability``, P(grade > 0)."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            prob_above = self.regression.probabilities_above(
                _extract_features(texts, self.words)
            )
            prob_at_least = np.hstack(
                [np.ones((len(texts), 1)), prob_above, np.zeros((len(texts), 1))]
            )
            return struct_array(
                expected_severity=self.regression.expected_grades(prob_above).astype(
                    float
                ),
                grade=self.regression.median_grades(prob_above).astype(np.int32),
                toxic_probability=prob_at_least[
                    :, np.count_nonzero(self.regression.grades <= 0)
                ],
            )

        return text_column(
            spark,
            score_batch,
            text,
            "expected_severity double, grade int, toxic_probability double",
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    text: Text = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_WORDS,
    sparsity: float = SPARSITY,
    flagged_grades: int = FLAGGED_GRADES,
) -> SeverityModel:
    """Fit a severity model on the integer column ``grade_col`` of ``labels`` (0 is clean, higher is more severe).

    Training uses the ``max_training_rows`` labelled ids with the smallest hashes and the ``max_words`` most
    significant words. Labels with a null id, a null grade or no matching document are ignored. Each id keeps its
    highest grade, and the sample is deduplicated on text and grade. With no valid labels, every text scores as clean.

    If the labels are binary (0 or 1), the flagged texts are ranked by an initial fit and split into ``flagged_grades``
    quantile buckets. Grades above 1 then indicate the strength of the evidence relative to other flagged texts.
    """
    valid_labels = labels.selectExpr(
        "doc_id", f"CAST(`{grade_col}` AS INT) AS grade"
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    label_sample = max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    texts = docs.select("doc_id", coalesce(text, lit("")).alias("text"))
    sample = materialize_as_parquet(
        texts.join(broadcast(label_sample), "doc_id").select("text", "grade").distinct()
    )

    vocab = _select_significant_words(sample, max_words)
    features, grades = _training_matrix(sample, vocab)
    if not len(grades):
        return SeverityModel(
            vocab, OrdinalModel(np.zeros(1, int), np.zeros(0), np.zeros(0))
        )
    regression = OrdinalModel.fit(features, grades, sparsity)
    if regression.grades.tolist() == [0, 1] and flagged_grades > 1:
        scores = features.times(regression.weights)
        bucket_edges = np.quantile(
            scores[grades == 1], np.arange(1, flagged_grades) / flagged_grades
        )
        active_features = replace(
            features,
            values=features.values * (regression.weights > 0)[features.columns],
        )
        regression = OrdinalModel.fit(
            active_features,
            grades * (1 + np.searchsorted(bucket_edges, scores)),
            sparsity,
        )
    active_mask = regression.weights > 0
    return SeverityModel(
        vocab[active_mask], replace(regression, weights=regression.weights[active_mask])
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    text: Text = "text",
    reject_probability: float = REJECT_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``expected_severity``, ``grade`` and ``toxic_probability`` for each input row.

    A text is toxic if its probability exceeds ``reject_probability``. Null and empty texts score the same as any text
    with no vocabulary words. Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.column(docs.sparkSession, text).alias("score"))
    return scored.select(
        "doc_id",
        (col("score.toxic_probability") > reject_probability).alias("toxic"),
        "score.*",
    )


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    text: Text = "text",
    reject_probability: float = REJECT_PROBABILITY,
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` would flag as toxic."""
    return docs.filter(
        model.column(docs.sparkSession, text)["toxic_probability"] <= reject_probability
    )


def _extract_features(texts: list[bytes], vocab: np.ndarray) -> SparseRows:
    """Return square-root term frequencies, normalized so that length alone cannot make a clean text look toxic."""
    hashes = word_hashes(texts)
    positions, col_indices = HashIndex(vocab).find(hashes.values)
    row_indices = np.searchsorted(hashes.offsets, positions, "right") - 1
    packed_indices, counts = np.unique(
        row_indices << 32 | col_indices, return_counts=True
    )
    term_freqs = (
        counts
        * _RATE_PER_WORDS
        / (_RATE_PER_WORDS + hashes.lengths[packed_indices >> 32])
    )
    return SparseRows(
        packed_indices >> 32,
        packed_indices & 0xFFFFFFFF,
        np.sqrt(term_freqs),
        (len(texts), len(vocab)),
    )


def _select_significant_words(sample: DataFrame, max_words: int) -> np.ndarray:
    """Return sorted hashes of the words most associated with grades above the minimum, by a chi-squared test."""

    def hash_distinct_words(texts: list[bytes]) -> pa.Array:
        hashes = word_hashes(texts)
        return pa.array(
            [np.unique(hashes[row]).view(np.int64) for row in range(len(texts))],
            pa.list_(pa.int64()),
        )

    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.zeros(0, np.uint64)
    num_docs = sum(grade_counts.values())
    min_grade = min(grade_counts)
    base_rate = 1 - grade_counts[min_grade] / num_docs
    distinct_words = text_column(
        sample.sparkSession, hash_distinct_words, "text", "array<long>"
    )
    by_word = sample.select(explode(distinct_words).alias("word"), "grade").groupBy(
        "word"
    )
    doc_freq = count("*")
    excess = count_if(col("grade") > min_grade) - doc_freq * base_rate
    statistic = try_divide(
        excess * F.abs(excess),
        base_rate * (1 - base_rate) * doc_freq * (1 - doc_freq / num_docs),
    )
    significant = by_word.agg(statistic.alias("statistic")).filter(
        col("statistic") > _CHI_SQUARED_THRESHOLD
    )
    top_words = (
        significant.orderBy(desc("statistic"), "word").limit(max_words).collect()
    )
    return np.sort(np.array([row.word for row in top_words], np.int64).view(np.uint64))


def _training_matrix(
    sample: DataFrame, vocab: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix (at most ``max_training_rows`` by ``max_words``) and grades to the driver.

    Row order is independent of partitioning.
    """

    def vectorize(texts: list[bytes]) -> pa.Array:
        features = _extract_features(texts, vocab)
        columns = RaggedArray.from_lengths(
            features.columns, np.bincount(features.rows, minlength=len(texts))
        )
        return struct_array(
            columns=columns.to_lists(),
            values=columns.with_values(features.values).to_lists(),
        )

    vector = text_column(
        sample.sparkSession,
        vectorize,
        "text",
        "columns array<long>, values array<double>",
    )
    df = sample.select(
        "grade", xxhash64("text").alias("order"), vector.alias("row")
    ).select("grade", "order", "row.*")
    table = df.toArrow().sort_by([("order", "ascending"), ("grade", "ascending")])
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return (
        SparseRows(*(array.to_numpy() for array in arrays), (len(table), len(vocab))),
        table["grade"].to_numpy(),
    )
