"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus.

Each token is masked in turn and predicted from its left and right context, and the log-probabilities
are summed. The network is trained by iterative parameter mixing (McDonald et al., 2010): in each round,
every task trains a local copy on its own partition, and the copies are averaged.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sum_arrays,
    with_computed_columns,
)
from tillfold.llm.texts import TextBlock, bounds_to_segment_ids, iter_text_blocks
from tillfold.llm.window_network import WindowNetwork
from tillfold.operators.joins import join_lookup
from tillfold.operators.staging import stage

_SUFFIX_BUCKETS = 256
_STEP_TOKENS = 4096
_SCORING_BATCH_TOKENS = 16_384
_COUNTING_BATCH_TOKENS = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary with one token ID per frequent token and one per suffix bucket of rare tokens.

    ``numbers`` holds the IDs of the ``frequent`` keys, followed by those of the suffix buckets. ``counts``
    holds the frequency of each ID.
    """

    frequent: pd.Index
    numbers: np.ndarray
    counts: np.ndarray

    def encode(
        self, block: TextBlock, padding: int
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return concatenated token IDs with padding around each text, plus per-text lengths and rare keys."""
        keys, bounds = _hash_tokens(block)
        vocab_indices = self.frequent.get_indexer(keys)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        vocab_indices[rare_positions] = (
            len(self.frequent) + keys[rare_positions] % _SUFFIX_BUCKETS
        )
        padded = np.full(len(keys) + padding * (len(block) + 2), len(self.numbers))
        padded[np.arange(len(keys)) + padding * (bounds_to_segment_ids(bounds) + 1)] = (
            self.numbers.take(vocab_indices)
        )
        return (
            padded,
            np.diff(bounds),
            pa.ListArray.from_arrays(
                rare_positions.searchsorted(bounds), keys[rare_positions]
            ),
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its lexicon, and a table of the ``key`` and ``count`` of every rare token."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each full ``text``.

        Tokens are lowercased words and runs of punctuation. Rare tokens split their suffix bucket's
        probability in proportion to their counts, and unseen tokens get a count of 1. A null or blank text
        has no tokens, a log-likelihood of 0 and a null perplexity. All rows are preserved, including
        duplicates, and existing columns with these three names are overwritten.
        """
        digest_col = f"digest_{uuid.uuid4().hex}"
        keyed = docs.withColumn(
            digest_col, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        )
        predictions = stage(
            self._predict(keyed.select(digest_col, "text"))
            .drop("text")
            .dropDuplicates([digest_col])
        )
        rare = predictions.select(digest_col, F.explode("rare").alias("key")).join(
            self.rare_counts, "key"
        )
        terms = predictions.select(digest_col, "size", "term").union(
            rare.select(digest_col, F.lit(0), F.log("count"))
        )
        # Sum as decimals so the result does not depend on aggregation order.
        num_tokens = F.sum("size")
        log_likelihood = F.sum(F.col("term").cast("decimal(28, 12)")).cast("double")
        scores = terms.groupBy(digest_col).agg(
            num_tokens.alias("n_tokens"),
            log_likelihood.alias("pseudo_log_likelihood"),
            F.exp(F.try_divide(-log_likelihood, num_tokens)).alias("pseudo_perplexity"),
        )
        return join_lookup(
            keyed.drop(*scores.columns[1:]), scores, [digest_col], "left"
        ).drop(digest_col)

    def _predict(self, docs: DataFrame) -> DataFrame:
        """Add each text's token count (``size``), ``rare`` keys and score (``term``), assuming rare counts of 1."""
        lexicon = self.lexicon
        network = self.network
        weights = self.weights
        radius = self.network.radius
        suffix_ids = lexicon.numbers[-_SUFFIX_BUCKETS:]
        log_bucket_counts = np.zeros(network.edge + 1)
        log_bucket_counts[suffix_ids] = np.log(lexicon.counts[suffix_ids])

        def score_texts(texts: pa.Array) -> Iterator[Columns]:
            for block in iter_text_blocks(texts):
                tokens, counts, rare_keys = lexicon.encode(block, radius)
                batches = _iter_token_batches(tokens, radius, _SCORING_BATCH_TOKENS)
                log_probs = np.concatenate(
                    [network.log_probabilities(weights, batch) for batch in batches]
                )
                log_probs -= log_bucket_counts.take(tokens[radius:-radius])
                totals = np.add.reduceat(
                    log_probs, np.cumsum(counts + radius) - (counts + radius)
                )
                yield {"size": counts, "term": totals, "rare": rare_keys}

        return with_computed_columns(
            docs, score_texts, "size long, term double, rare array<long>", "text"
        )


def fit_masked_model(
    docs: DataFrame,
    min_count: int = 5,
    radius: int = 2,
    rounds: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.1,
) -> MaskedModel:
    """Train on all tokens for ``epochs`` passes, with ``radius`` tokens of context on each side.

    Every token that occurs at least ``min_count`` times gets its own target and context weights, with no
    cap on vocabulary size. Rarer tokens have too few examples, so they use their suffix bucket's weights.

    Each epoch hash-partitions the documents across ``rounds``. Tasks run Adagrad, and their parameters are
    averaged, weighted by token count, so the model depends slightly on how the input is partitioned.
    """
    lexicon, rare_counts = count_tokens(docs, min_count)
    network = WindowNetwork(lexicon.counts, radius)
    weights = network.initial_weights()
    squared_grads = network.initial_squares()
    for round_index in range(epochs * rounds):
        round_texts = docs.where(
            F.pmod(F.xxhash64("doc_id"), rounds) == round_index % rounds
        ).select("text")
        _train_round(
            round_texts, lexicon, network, weights, squared_grads, learning_rate
        )
    return MaskedModel(lexicon, network, weights, rare_counts)


def count_tokens(docs: DataFrame, min_count: int) -> tuple[Lexicon, DataFrame]:
    """Count tokens. Return a lexicon of those seen at least ``min_count`` times and a DataFrame of the rest."""

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        blocks = (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        )
        while key_arrays := _take_keys(blocks):
            yield dict(
                zip(
                    ("key", "count"),
                    np.unique(np.concatenate(key_arrays), return_counts=True),
                )
            )

    partial_counts = map_batches(
        docs.select("text"), count_partition_tokens, "key long, count long"
    )
    totals = stage(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    frequent = totals.where(F.col("count") >= min_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    rare = totals.where(F.col("count") < min_count)
    bucket_rows = (
        rare.groupBy(F.pmod("key", _SUFFIX_BUCKETS)).agg(F.sum("count")).collect()
    )
    buckets, bucket_counts = np.array(bucket_rows, np.int64).reshape(-1, 2).T
    # Add-one smoothing: each suffix bucket also accounts for one unseen token.
    counts = np.append(
        frequent["count"].to_numpy(),
        1.0 + np.bincount(buckets, bucket_counts, _SUFFIX_BUCKETS),
    )
    order = np.argsort(-counts, kind="stable")
    return (
        Lexicon(pd.Index(frequent["key"].to_numpy()), np.argsort(order), counts[order]),
        rare,
    )


def _take_keys(blocks: Iterator[TextBlock]) -> list[np.ndarray]:
    key_arrays, num_tokens = [], 0
    while num_tokens < _COUNTING_BATCH_TOKENS and (block := next(blocks, None)):
        key_arrays.append(_hash_tokens(block)[0])
        num_tokens += len(key_arrays[-1])
    return key_arrays


def _hash_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token so that the hash modulo ``_SUFFIX_BUCKETS`` depends only on its last two characters."""
    tokens = block.words_and_symbols()
    suffix_hashes = (
        block.lowered.take(tokens.ends - 2) * (tokens.ends - tokens.starts > 1)
    ) * 31
    suffix_hashes += block.lowered.take(tokens.ends - 1)
    return (tokens.keys * _SUFFIX_BUCKETS + suffix_hashes % _SUFFIX_BUCKETS).view(
        np.int64
    ), tokens.bounds


def _iter_token_batches(
    tokens: np.ndarray, radius: int, max_tokens: int = _STEP_TOKENS
) -> Iterator[np.ndarray]:
    """Yield evenly sized batches that overlap only by their context, so each token is masked exactly once."""
    num_masked = len(tokens) - 2 * radius
    bounds = np.linspace(0, num_masked, -(-num_masked // max_tokens) + 1).astype(int)
    return (tokens[start : end + 2 * radius] for start, end in zip(bounds, bounds[1:]))


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    network: WindowNetwork,
    weights: np.ndarray,
    squared_grads: np.ndarray,
    learning_rate: float,
) -> None:
    """Add the tasks' token-weighted mean update to ``weights`` and the Adagrad accumulator, in place."""
    split_points = np.cumsum([len(weights), len(squared_grads)])
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (lexicon, network, weights, squared_grads)
    )

    def train_partition(batches: Batches) -> np.ndarray:
        lexicon, network, weights, squared_grads = broadcast_model.value
        state = np.concatenate([weights, squared_grads, np.ones(1, np.float32)])
        num_tokens = 0
        local_weights, local_squared_grads, _ = np.split(state, split_points)
        for block in (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        ):
            tokens, counts, _ = lexicon.encode(block, network.radius)
            num_tokens += int(counts.sum())
            for minibatch in _iter_token_batches(tokens, network.radius):
                network.learn(
                    local_weights, local_squared_grads, minibatch, learning_rate
                )
        local_weights -= weights
        local_squared_grads -= squared_grads
        state *= num_tokens
        return state

    *deltas, (num_tokens,) = np.split(
        sum_arrays(texts, train_partition, (split_points[-1] + 1,), large=True),
        split_points,
    )
    broadcast_model.destroy()
    for values, delta in zip((weights, squared_grads), deltas):
        delta /= max(num_tokens, 1)
        values += delta
