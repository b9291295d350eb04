"""Nearest-centroid language identification, with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language is
clustered with spherical k-means, so that its scripts, dialects or registers get separate centroids. A text
is assigned the language of the most similar centroid, and is rejected if that cosine similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.rows import bounded_sample
from tillfold.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    sum_arrays,
    with_computed_columns,
)
from tillfold.llm.texts import LETTER, MARK, TextBlock, iter_text_blocks

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: a matrix with one centroid per column, and their language labels.

    ``usual_scores`` holds each language's baseline: the mean score of its training texts by log length.
    Short texts have low similarity to every centroid, so they get a lower rejection threshold.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual_scores: dict[str, np.ndarray] = field(default_factory=dict)

    def identify(self, docs: DataFrame, min_score_ratio: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``letters`` (letter count).

        Each ``text`` is classified as a whole. It is rejected if its score is below ``min_score_ratio``
        times the baseline for its length and language; ``lang_pred`` still holds the nearest language.
        Ties are broken by language name. Null texts and texts without letters are labelled ``und``, score
        0 and are rejected. A model fitted on no data predicts ``und`` for every text, but rejects only
        null and letterless ones. All rows are preserved, including duplicates, and existing columns with
        these four names are overwritten.
        """

        def predict_batch(texts: pa.Array) -> Iterator[Columns]:
            return (
                self._identify(block, min_score_ratio)
                for block in iter_text_blocks(texts)
            )

        schema = "lang_pred string, score double, rejected boolean, letters long"
        return with_computed_columns(docs, predict_batch, schema, "text")

    def _identify(self, block: TextBlock, min_score_ratio: float) -> Columns:
        letter_counts = np.add.reduceat(
            block.kinds >= LETTER, block.bounds[:-1], dtype=np.int64
        )
        vectors = _iter_tfidf_vectors(block, self.idf)
        cosines = np.stack(
            [
                values @ self.centroids.take(features, axis=0)
                for features, values in vectors
            ]
        )
        languages = np.where(
            letter_counts > 0, self.languages[cosines.argmax(axis=1)], UNDETERMINED
        )
        scores = (
            np.where(letter_counts > 0, cosines.max(axis=1), 0)
            .astype(float)
            .clip(0, 1)
            .round(6)
        )
        baselines = np.zeros(len(block))
        for language in self.usual_scores.keys() & set(languages):
            mask = languages == language
            baselines[mask] = np.interp(
                np.log2(letter_counts[mask] + 1), *self.usual_scores[language]
            )
        rejected = (letter_counts == 0) | (scores < min_score_ratio * baselines)
        return {
            "lang_pred": languages,
            "score": scores,
            "rejected": rejected,
            "letters": letter_counts,
        }


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a model on the documents with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and baseline scores use all such documents. Centroids are fitted on at most
    ``sample_size`` documents per language, with one task per language. Each centroid takes 128 KB,
    so a ``ValueError`` is raised if more than ``MAX_CENTROIDS`` are needed.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    labelled_df = (
        docs.select("doc_id", "text", "lang").dropna(subset="lang").filter(has_letter)
    )
    idf = _compute_idf(labelled_df.select("text"))

    def fit_centroids(sample: pa.Table) -> Columns:
        blocks = iter_text_blocks(sample.sort_by("draw")["text"])
        vectors = [
            vector for block in blocks for vector in _iter_tfidf_vectors(block, idf)
        ]
        encoded = [
            centroid.tobytes()
            for centroid in _spherical_k_means(vectors, centroids_per_language)
        ]
        return {
            "lang": sample["lang"][:1].to_pylist() * len(encoded),
            "centroid": encoded,
        }

    sample_df = bounded_sample(labelled_df, ["lang"], sample_size)
    centroids_df = map_groups(
        sample_df, "lang", fit_centroids, "lang string, centroid binary"
    )
    centroid_rows = centroids_df.orderBy("lang", "centroid").take(MAX_CENTROIDS + 1)
    if len(centroid_rows) > MAX_CENTROIDS:
        raise ValueError(f"The values of lang need more than {MAX_CENTROIDS} centroids")
    if not centroid_rows:
        return LanguageModel(
            idf,
            np.zeros((_NUM_FEATURES, 1), np.float32),
            np.array([UNDETERMINED], object),
        )
    centroids = np.stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows], axis=1
    )
    model = LanguageModel(
        idf, centroids, np.array([row.lang for row in centroid_rows], object)
    )
    return replace(
        model, usual_scores=_compute_baseline_scores(model.identify(labelled_df))
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_documents(batches: Batches) -> np.ndarray:
        counts = np.zeros(_NUM_FEATURES + 1)
        for batch in batches:
            counts[-1] += len(batch)
            for block in iter_text_blocks(batch["text"]):
                counts[:-1] += np.bincount(
                    _count_ngrams(block)[0], minlength=_NUM_FEATURES
                )
        return counts

    counts = sum_arrays(texts, count_documents, (_NUM_FEATURES + 1,))
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def _compute_baseline_scores(predictions: DataFrame) -> dict[str, np.ndarray]:
    """Return interpolation points per language: the origin, then the mean score per log2 length bucket."""
    log_length = F.log2(F.col("letters") + 1)
    # Filtering on the prediction before the aggregate would make Spark compute it twice.
    correct = F.col("lang") == F.col("lang_pred")
    means_df = predictions.groupBy("lang", F.floor(log_length)).agg(
        F.avg(F.when(correct, log_length)).alias("length"),
        F.avg(F.when(correct, F.col("score"))).alias("score"),
    )
    curves: dict[str, list[tuple[float, float]]] = {}
    for row in means_df.dropna().collect():
        curves.setdefault(row.lang, [(0, 0)]).append((row.length, row.score))
    return {language: np.array(sorted(points)).T for language, points in curves.items()}


def _count_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated feature indices of all texts, their counts, and each text's offsets.

    Each letter produces a unigram, a bigram with the preceding character, and a trigram with both
    neighbours. Any character other than a letter or combining mark is treated as a word boundary.
    """
    letters = block.lowered * (block.kinds >= MARK)
    is_letter = letters > 0
    text_keys = np.repeat(
        np.arange(len(block), dtype=np.uint32) << _FEATURE_BITS, np.diff(block.bounds)
    )
    hashes, keys = np.uint32(0), []
    for shift in (0, 1, -1):
        hashes = ((hashes ^ hashes >> 15) + np.roll(letters, shift)) * _HASH_MULTIPLIER
        keys.append((text_keys | hashes >> (32 - _FEATURE_BITS)).compress(is_letter))
    distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        distinct % _NUM_FEATURES,
        counts,
        distinct.searchsorted(np.arange(len(block) + 1) << _FEATURE_BITS),
    )


def _iter_tfidf_vectors(
    block: TextBlock, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and weights. Sublinear TF keeps repeated words from dominating."""
    features, counts, offsets = _count_ngrams(block)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    for start, end in zip(offsets, offsets[1:]):
        yield features[start:end], weights[start:end] / np.linalg.norm(
            weights[start:end]
        )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit-length centroids, using k-means++ initialisation."""
    active_features = np.unique(np.concatenate([features for features, _ in vectors]))
    points = np.zeros((len(vectors), len(active_features)), np.float32)
    for point, (features, values) in zip(points, vectors):
        point[active_features.searchsorted(features)] = values
    rng = np.random.default_rng(0)
    centres = points[:1]
    for _ in range(num_clusters - 1):
        distances = (1 - (points @ centres.T).max(axis=1).astype(float)).clip(1e-12)
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        labels = (points @ centres.T).argmax(axis=1)
        sums = (labels == np.unique(labels)[:, None]).astype(np.float32) @ points
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    centroids = np.zeros((len(centres), _NUM_FEATURES), np.float32)
    centroids[:, active_features] = centres
    return centroids
