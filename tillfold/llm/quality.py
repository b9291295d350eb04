"""Score document quality by co-training (Blum and Mitchell, 1998).

Two logistic classifiers are trained on separate feature views. The content view uses word, character
and repetition features. The metadata view uses metadata fields and text layout, but not the words.
In each round, each classifier pseudo-labels its high-confidence documents for the other to train on.
Held-out labelled documents are used to calibrate the classifiers and fit their ensemble weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillfold.llm.rows import bounded_sample
from tillfold.llm.tasks import Batches, Columns, map_batches, with_computed_columns
from tillfold.llm.texts import (
    CAPITAL,
    SYMBOL,
    TextBlock,
    bounds_to_segment_ids,
    iter_text_blocks,
)
from tillfold.operators.joins import broadcast_if_small
from tillfold.operators.staging import stage

_VIEWS = ("content", "metadata")
_WORD_FEATURES = 512
_SYMBOL_FEATURES = 61
_METADATA_FEATURES = 512
_CONTENT_FEATURES = _WORD_FEATURES + _SYMBOL_FEATURES + CAPITAL + 1 + 3
_CALIBRATION_INTERVAL = 4
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ViewClassifier:
    """A logistic classifier with Platt scaling. The last element of each array is the intercept."""

    weights: np.ndarray
    scaling: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each row is high quality."""
        return _compute_logits(
            _compute_logits(features, self.weights)[:, None], self.scaling
        )


@dataclass(frozen=True)
class QualityModel:
    """The two view classifiers, their ensemble weights and the number of pseudo-labels each was trained on."""

    fields: tuple[str, ...]
    views: dict[str, ViewClassifier]
    blend: np.ndarray
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``content_score``, ``metadata_score`` and the combined ``quality_score``, each from 0 to 1.

        A null or blank text has a ``quality_score`` of 0, and a null field is treated as its own category.
        A model trained without labels scores all other documents 0.5. All rows are preserved, including
        duplicates, and existing columns with these three names are overwritten.
        """

        def score_batch(texts: pa.Array, metadata: pa.Array) -> Iterator[Columns]:
            for block in iter_text_blocks(texts):
                block_metadata = metadata[: len(block)]
                metadata = metadata[len(block) :]
                features = _content_features(block) / np.float32(
                    255
                ), _to_feature_matrix("metadata", block_metadata)
                logits = np.column_stack(
                    [self.views[name].log_odds(x) for name, x in zip(_VIEWS, features)]
                )
                has_text = [bool(text.strip()) for text in block.texts]
                scores = (
                    *_sigmoid(logits).T,
                    _sigmoid(_compute_logits(logits, self.blend)) * has_text,
                )
                yield dict(
                    zip(
                        ("content_score", "metadata_score", "quality_score"),
                        np.round(scores, 6),
                    )
                )

        schema = "content_score double, metadata_score double, quality_score double"
        return with_computed_columns(
            docs, score_batch, schema, "text", _metadata_features(docs, self.fields)
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    fields: Sequence[str] = ("source", "lang", "n_chars"),
    max_labelled: int = 8000,
    rounds: int = 3,
    labels_per_round: int = 500,
    confidence: float = 0.95,
) -> QualityModel:
    """Train on labelled and unlabelled documents. ``labels`` maps ``doc_id`` to ``quality`` (0 or 1).

    The views are fitted on a sample of at most ``max_labelled`` labelled documents. In each of the
    ``rounds``, both score all unlabelled documents, and each gives the other up to ``labels_per_round``
    pseudo-labels with a probability of at least ``confidence``, matching the labelled class distribution.
    ``fields`` lists the metadata columns. Null and conflicting labels are ignored.
    """
    unanimous_label = F.when(F.min("quality") == F.max("quality"), F.min("quality") > 0)
    valid_labels = labels.groupBy("doc_id").agg(unanimous_label.alias("good")).dropna()
    features = stage(
        _extract_features(docs, fields).join(
            broadcast_if_small(valid_labels), "doc_id", "left"
        )
    )
    labelled = features.withColumn("labelled", F.col("good").isNotNull()).filter(
        "labelled"
    )
    sample = (
        bounded_sample(labelled, ["labelled"], max_labelled).toArrow().sort_by("draw")
    )
    is_held_out = np.arange(1, len(sample) + 1) % _CALIBRATION_INTERVAL == 0
    calibration = sample.filter(is_held_out)
    training = sample.filter(~is_held_out).select(features.columns)
    positive_rate = (pc.sum(sample["good"], min_count=0).as_py() + 1) / (
        len(sample) + 2
    )
    class_quota = labels_per_round * F.when(F.col("good"), positive_rate).otherwise(
        1 - positive_rate
    )

    train_sets = dict.fromkeys(_VIEWS, training)
    views = {name: _fit_view(name, training, calibration) for name in _VIEWS}
    for round_number in range(1, rounds + 1):
        candidates = _select_pseudo_labels(
            features.filter("good IS NULL"), views, confidence
        )
        sampled_candidates = bounded_sample(
            candidates, ["pupil", "good"], labels_per_round, round_number
        )
        selected = (
            sampled_candidates.filter(F.col("draw") <= F.ceil(class_quota))
            .toArrow()
            .sort_by("doc_id")
        )
        for name, train_set in train_sets.items():
            new_rows = selected.filter(
                (pc.field("pupil") == name)
                & ~pc.field("doc_id").isin(train_set["doc_id"])
            )
            train_sets[name] = pa.concat_tables(
                [train_set, new_rows.select(features.columns).cast(train_set.schema)]
            )
            views[name] = _fit_view(
                name, train_sets[name], calibration, views[name].weights
            )

    logits = np.column_stack(
        [
            views[name].log_odds(_to_feature_matrix(name, calibration[name]))
            for name in _VIEWS
        ]
    )
    ensemble_weights = _fit_logistic(
        logits, calibration["good"], ridge=1, expected=np.array([0.5, 0.5, 0])
    )
    pseudo_label_counts = {
        name: len(train_set) - len(training) for name, train_set in train_sets.items()
    }
    return QualityModel(tuple(fields), views, ensemble_weights, pseudo_label_counts)


def _extract_features(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Encode both views in a few hundred bytes per document, so training rounds need not reread the text."""

    def encode_content(texts: pa.Array) -> Iterator[Columns]:
        return (
            {"content": [row.tobytes() for row in _content_features(b)]}
            for b in iter_text_blocks(texts)
        )

    metadata = _metadata_features(docs, fields).alias("metadata")
    with_metadata = docs.select(F.col("doc_id").cast("long"), "text", metadata)
    return with_computed_columns(
        with_metadata, encode_content, "content binary", "text"
    ).drop("text")


def _content_features(block: TextBlock) -> np.ndarray:
    """Return hashed word, symbol and character class frequencies and repetition rates, quantised to uint8."""
    words, num_docs = block.words(), len(block)
    word_doc_indices = bounds_to_segment_ids(words.bounds)
    char_doc_indices = bounds_to_segment_ids(block.bounds)
    word_counts = np.diff(words.bounds).clip(1)[:, None]
    char_counts = np.diff(block.bounds)[:, None]

    def count_by_bucket(
        doc_indices: np.ndarray, values: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        flat_indices = doc_indices * num_buckets + (values % num_buckets).astype(
            np.intp
        )
        return np.bincount(flat_indices, minlength=num_docs * num_buckets).reshape(
            num_docs, num_buckets
        )

    is_symbol = block.kinds == SYMBOL
    hashed_word_counts = count_by_bucket(word_doc_indices, words.keys, _WORD_FEATURES)
    repeats_previous = (words.keys[1:] == words.keys[:-1]) & (
        word_doc_indices[1:] == word_doc_indices[:-1]
    )
    lines_by_doc = [
        [line for line in text.splitlines() if line] for text in block.texts
    ]
    features = np.hstack(
        [
            np.sqrt(hashed_word_counts / word_counts),
            np.sqrt(
                count_by_bucket(
                    char_doc_indices[is_symbol],
                    block.codes[is_symbol],
                    _SYMBOL_FEATURES,
                )
                / char_counts
            ),
            np.sqrt(
                count_by_bucket(char_doc_indices, block.kinds, CAPITAL + 1)
                / char_counts
            ),
            (hashed_word_counts.max(axis=1, keepdims=True) - 1).clip(0) / word_counts,
            np.bincount(word_doc_indices[1:][repeats_previous], minlength=num_docs)[
                :, None
            ]
            / word_counts,
            [
                [(len(lines) - len(set(lines))) / max(len(lines), 1)]
                for lines in lines_by_doc
            ],
        ]
    )
    return np.rint(features * 255).astype(np.uint8)


def _metadata_features(docs: DataFrame, fields: Sequence[str]) -> Column:
    """Hash metadata fields and layout statistics to feature indices. Numbers are bucketed on a log scale."""

    def to_log_bucket(value: Column, buckets_per_doubling: int) -> Column:
        return F.floor(F.log2(F.abs(value.cast("double")) + 1) * buckets_per_doubling)

    def count_segments(separator: str) -> Column:
        return num_bytes - F.octet_length(F.replace("text", F.lit(separator))) + 1

    num_bytes = F.octet_length("text")
    field_values = [
        (
            to_log_bucket(docs[name], 1)
            if isinstance(docs.schema[name].dataType, NumericType)
            else docs[name]
        )
        for name in fields
    ]
    layout = [
        to_log_bucket(count_segments("\n"), 1),
        to_log_bucket(num_bytes / count_segments("\n"), 2),
        to_log_bucket(num_bytes / count_segments(" "), 8),
    ]
    hashes = [
        F.hash(F.lit(index), value)
        for index, value in enumerate([*field_values, *layout])
    ]
    return F.array(*(F.pmod(hashed, F.lit(_METADATA_FEATURES)) for hashed in hashes))


def _to_feature_matrix(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a view's stored features into a dense matrix."""
    if view == "content":
        quantised = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        return quantised.reshape(-1, _CONTENT_FEATURES) / np.float32(255)
    features = np.zeros((len(column), _METADATA_FEATURES), np.float32)
    features[
        np.asarray(pc.list_parent_indices(column)), np.asarray(pc.list_flatten(column))
    ] = 1
    return features


def _select_pseudo_labels(
    unlabelled: DataFrame, views: dict[str, ViewClassifier], confidence: float
) -> DataFrame:
    """Return each view's high-confidence rows, with the label in ``good`` and the other view in ``pupil``."""

    def label_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            view_logits = [
                views[name].log_odds(_to_feature_matrix(name, batch[name]))
                for name in _VIEWS
            ]
            for logits, target_view in zip(view_logits, reversed(_VIEWS)):
                # If the views disagree, use only the more confident label so they do not exchange errors.
                is_confident = (_sigmoid(np.abs(logits)) >= confidence) & (
                    logits * sum(view_logits) > 0
                )
                selected = dict(
                    zip(batch.column_names, batch.filter(is_confident).columns)
                )
                yield selected | {
                    "good": logits[is_confident] > 0,
                    "pupil": pa.repeat(target_view, np.count_nonzero(is_confident)),
                }

    return map_batches(
        unlabelled, label_batches, f"{unlabelled.schema.toDDL()}, pupil string"
    )


def _fit_view(
    name: str,
    train_set: pa.Table,
    calibration: pa.Table,
    start: np.ndarray | None = None,
) -> ViewClassifier:
    ridge = 0.05 if name == "content" else 1.0
    weights = _fit_logistic(
        _to_feature_matrix(name, train_set[name]), train_set["good"], ridge, start=start
    )
    raw_logits = _compute_logits(_to_feature_matrix(name, calibration[name]), weights)[
        :, None
    ]
    return ViewClassifier(
        weights,
        _fit_logistic(
            raw_logits, calibration["good"], ridge=1, expected=np.array([1.0, 0])
        ),
    )


def _fit_logistic(
    features: np.ndarray,
    labels: pa.ChunkedArray,
    ridge: float,
    expected: np.ndarray | float = 0,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and L2 regularisation towards ``expected``."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    signs = np.where(np.asarray(labels), 1.0, -1.0)
    weights = np.zeros(design_matrix.shape[1]) + expected if start is None else start

    def loss(candidate_weights: np.ndarray) -> float:
        log_losses = np.logaddexp(
            0, -signs * _compute_logits(features, candidate_weights)
        )
        return log_losses.sum() + ridge / 2 * np.sum(
            (candidate_weights - expected) ** 2
        )

    for _ in range(_NEWTON_STEPS):
        error_probs = _sigmoid(-signs * _compute_logits(features, weights))
        gradient = (
            ridge * (weights - expected)
            - (signs * error_probs).astype(design_matrix.dtype) @ design_matrix
        )
        scaled = (
            design_matrix
            * np.sqrt(error_probs * (1 - error_probs) + 1e-12).astype(
                design_matrix.dtype
            )[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-3:
            break
        weights = min(
            (weights - step * step_size for step_size in (1, 0.5, 0.1, 0.01)), key=loss
        )
    return weights


def _compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.einsum("ij,j->i", features, weights[:-1].astype(features.dtype))
        + weights[-1]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
