"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different scripts or registers. Each centroid has a radius that covers nearly all of its
training texts. A text outside the radius of its nearest centroid is rejected as a likely unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, create_map, inline, lit, pmod, xxhash64

from homeward.llm.ragged import RaggedArray
from homeward.llm.words import character_class_table, code_points, segment_texts
from homeward.llm.workers import Text, chunks, struct_array, text_column, to_utf8
from homeward.runtime import collect_at_most
from homeward.tasks import Batches, map_batches

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
MAX_ROWS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 500
COVERAGE = 0.99

_BUCKET_BITS = 15
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 10
# With fewer rows, a centroid overfits its training texts and its radius is unreliable.
_MIN_ROWS_PER_CENTROID = 10
_LETTERS = regex.compile(r"\p{L}+")
_LETTERS_AND_MARKS = regex.compile(r"[\p{L}\p{M}]+")
# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights per n-gram bucket, plus each centroid's language, unit vector and maximum accepted distance."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def classify(self, texts: list[bytes]) -> pa.Array:
        buckets, weights = _tfidf_vectors(texts, self.idf)
        # Append a sentinel centroid, selected only if the text has no letters or the model has no languages.
        similarities = np.vstack(
            [
                _cosine_similarities(buckets, weights, self.centroids),
                np.where(buckets.lengths, -1, 1),
            ]
        )
        nearest = similarities.argmax(axis=0)
        scores = np.where(
            nearest < len(self.languages), similarities.max(axis=0).clip(0, 1), 0
        )
        return struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=scores,
            rejected=1 - scores > np.append(self.radii, 0)[nearest],
        )


def fit_language_model(
    labelled_docs: DataFrame,
    language: str = "lang",
    text: Text = "text",
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
    coverage: float = COVERAGE,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``language`` and at least one letter in their text.

    Document frequencies are computed over all such rows. Each language is clustered in its own task, on a sample
    capped at ``max_rows_per_language`` rows. Each radius covers the fraction ``coverage`` of its centroid's rows.
    Returns an empty model if no rows are usable, and raises if there are more than ``MAX_LANGUAGES`` languages.
    """
    docs = labelled_docs.select(
        "doc_id",
        col(language).cast("string").alias("language"),
        to_utf8(text).alias("text"),
    )
    docs = docs.filter("language IS NOT NULL")
    language_counts = collect_at_most(
        docs.groupBy("language").count(), MAX_LANGUAGES, "languages"
    )
    idf = _inverse_document_frequencies(
        docs, sum(count for _, count in language_counts)
    )

    def vectorize(texts: list[bytes]) -> pa.Array:
        buckets, weights = _tfidf_vectors(texts, idf)
        return struct_array(
            buckets=buckets.to_lists(), weights=buckets.with_values(weights).to_lists()
        )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")[:max_rows_per_language]
        bucket_lists = sample["buckets"].combine_chunks()
        buckets = RaggedArray.from_lengths(
            bucket_lists.flatten().to_numpy(), bucket_lists.value_lengths().to_numpy()
        )
        weights = sample["weights"].combine_chunks().flatten().to_numpy()
        centroids, radii = _spherical_k_means(
            buckets, weights, centroids_per_language, coverage
        )
        return pa.table(
            {
                "language": sample["language"][: len(radii)],
                "centroid": list(centroids),
                "radius": radii,
            }
        )

    count_by_language = create_map(
        *(lit(value) for pair in language_counts for value in pair)
    ).cast("map<string, long>")
    is_sampled = (
        pmod("draw", count_by_language[col("language")]) < max_rows_per_language
    )
    sampled_docs = docs.withColumn("draw", xxhash64("doc_id", "text")).filter(
        is_sampled
    )
    vector = text_column(
        docs.sparkSession, vectorize, "text", "buckets array<int>, weights array<float>"
    )
    sample = sampled_docs.dropDuplicates(["language", "draw"]).select(
        "language", "draw", inline(array(vector))
    )
    grouped = sample.filter("size(buckets) > 0").groupBy("language")
    clusters = grouped.applyInArrow(
        fit_centroids, "language string, centroid array<float>, radius double"
    ).toArrow()
    clusters = clusters.sort_by([("language", "ascending"), ("radius", "descending")])
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_BUCKETS)
    )
    return LanguageModel(
        idf, clusters["language"].to_pylist(), centroids, clusters["radius"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: Text = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``language``, cosine similarity ``score`` and ``rejected`` flag.

    Null texts and texts without letters are rejected as ``und`` with score 0, as are all texts if the model is empty.
    Ties between languages are broken alphabetically. Null ids and duplicate rows are preserved, and empty input
    returns no rows. The model is broadcast, at 128 KB per centroid.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "language string, score double, rejected boolean"
    prediction = text_column(
        docs.sparkSession,
        lambda texts: broadcast_model.value.classify(texts),
        text,
        schema,
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _ngram_counts(texts: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct n-gram buckets and their counts. Consecutive non-letters form one word boundary."""
    batches, boundaries = segment_texts(texts)
    buckets, counts = zip(*map(_segment_ngram_counts, batches), strict=True)
    if len(batches) == 1:
        return buckets[0], counts[0]
    merged = RaggedArray.concatenate(buckets).join_rows(boundaries)
    flat_indices, inverse = np.unique(
        merged.owners() * _NUM_BUCKETS + merged.values, return_inverse=True
    )
    return _group_buckets_by_text(flat_indices, len(texts)), np.bincount(
        inverse, np.concatenate(counts)
    )


def _segment_ngram_counts(texts: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
    chars = code_points(texts)
    has_letter = chars.with_values(
        character_class_table(_LETTERS)[chars.values]
    ).reduce(np.logical_or)
    in_word = character_class_table(_LETTERS_AND_MARKS)[chars.values]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[chars.offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, chars.lengths)
    symbols = (chars.values * in_word)[keep_mask]

    index_dtype = np.promote_types(
        np.min_scalar_type(len(texts) * _NUM_BUCKETS), np.uint32
    )
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=index_dtype) << _BUCKET_BITS, chars.lengths
    )[keep_mask]
    hashes = np.ones(len(symbols) + 1, np.uint32)
    flat_indices = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] + (hashes[:-1] >> 16) + symbols[shift:]
        ) * _HASH_MULTIPLIER
        is_valid = (
            row_offsets[: len(hashes)] == row_offsets[shift:] if shift else symbols > 0
        )
        flat_indices.append(
            (row_offsets[shift:] | hashes >> (32 - _BUCKET_BITS))[is_valid]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return _group_buckets_by_text(unique_indices, len(texts)), counts


def _group_buckets_by_text(flat_indices: np.ndarray, texts: int) -> RaggedArray:
    """Convert sorted flat indices (``text_index * _NUM_BUCKETS + bucket``) into one row of buckets per text."""
    row_offsets = np.arange(texts + 1, dtype=flat_indices.dtype) << _BUCKET_BITS
    return RaggedArray(
        (flat_indices & (_NUM_BUCKETS - 1)).astype(np.int32),
        np.searchsorted(flat_indices, row_offsets),
    )


def _tfidf_vectors(
    texts: list[bytes], idf: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    buckets, counts = _ngram_counts(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets.values]
    return buckets, weights / np.repeat(
        np.sqrt(buckets.with_values(weights**2).reduce()), buckets.lengths
    )


def _cosine_similarities(
    buckets: RaggedArray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a similarity matrix with one row per centroid and one column per text."""
    indices = buckets.values.astype(np.intp)
    dot_products = [
        buckets.with_values(centroid[indices] * weights).reduce()
        for centroid in centroids
    ]
    return np.array(dot_products, float).reshape(len(centroids), len(buckets))


def _inverse_document_frequencies(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_frequencies(batches: Batches) -> Iterator[dict]:
        frequencies = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                frequencies += np.bincount(
                    _ngram_counts(batch["text"][chunk].to_pylist())[0].values,
                    minlength=_NUM_BUCKETS,
                )
        yield {
            "bucket": np.flatnonzero(frequencies),
            "texts": frequencies[frequencies > 0],
        }

    bucket_counts = (
        map_batches(docs.select("text"), count_frequencies, "bucket int, texts long")
        .groupBy("bucket")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.bincount(
        bucket_counts[0].to_numpy(), bucket_counts[1].to_numpy(), _NUM_BUCKETS
    )
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _spherical_k_means(
    buckets: RaggedArray, weights: np.ndarray, max_clusters: int, coverage: float
) -> tuple[np.ndarray, ...]:
    """Fit up to ``max_clusters`` centroids and their radii. Texts in undersized clusters are reassigned."""

    def sum_by_cluster(labels: np.ndarray) -> np.ndarray:
        flat_indices = (
            np.repeat(labels, buckets.lengths) * _NUM_BUCKETS + buckets.values
        )
        return np.bincount(
            flat_indices, weights, (labels.max() + 1) * _NUM_BUCKETS
        ).reshape(-1, _NUM_BUCKETS)

    labels = np.arange(len(buckets)) % np.clip(
        len(buckets) // _MIN_ROWS_PER_CENTROID, 1, max_clusters
    )
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(labels)
        centroids = _normalize_rows(
            sum_by_cluster(labels)[sizes >= min(_MIN_ROWS_PER_CENTROID, sizes.max())]
        )
        nearest = _cosine_similarities(buckets, weights, centroids).argmax(axis=0)
        previous_labels, labels = labels, np.unique(nearest, return_inverse=True)[1]
        if np.array_equal(previous_labels, labels):
            break

    # Use leave-one-out distances, since a training text is closer to its own centroid than an unseen text would be.
    cluster_sums = sum_by_cluster(labels)
    dot_products = _cosine_similarities(buckets, weights, cluster_sums)[
        labels, np.arange(len(labels))
    ]
    leave_one_out_norms = np.sqrt(
        np.maximum((cluster_sums**2).sum(axis=1)[labels] - 2 * dot_products + 1, 1)
    )
    distances = (1 - (dot_products - 1) / leave_one_out_norms).clip(0, 1)
    radii = [
        np.quantile(distances[labels == k], coverage, method="higher")
        for k in range(len(cluster_sums))
    ]
    return _normalize_rows(cluster_sums), np.array(radii)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
