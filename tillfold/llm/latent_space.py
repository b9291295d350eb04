"""Latent semantic analysis of passages, using a randomised SVD of their TF-IDF matrix.

The matrix is never materialised. Documents are stored as arrays of term ids, each task splits its documents
into overlapping passages, and only vocabulary-sized matrix products are aggregated across the cluster.
The method is the range finder of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillfold.llm.tasks import Batches, Columns, sum_arrays, with_computed_columns
from tillfold.llm.texts import TextBlock, bigram_keys, iter_text_blocks

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

_PASSAGE_BATCH_SIZE = 2048
_OVERSAMPLING = 8
_MIN_QUERY_WEIGHT = 1000
_LARGE_GROUP_THRESHOLD = 64


class Vocabulary:
    """Term ids for the words and bigrams of the given texts. Id 0 is reserved for out-of-vocabulary terms."""

    def __init__(self, texts: Sequence[str | None]):
        words = TextBlock(texts).words()
        self.keys = pd.Index(
            np.setdiff1d(np.concatenate([words.keys, bigram_keys(words)]), np.uint64(0))
        )
        self.size = len(self.keys) + 1

    def encode(self, block: TextBlock) -> list[np.ndarray]:
        """Encode each text with one row per word: the term ids of the word and of the bigram it starts."""
        words = block.words()
        term_ids = np.zeros((len(words.keys), 2), np.int32)
        term_ids[:, 0] = self.keys.get_indexer(words.keys) + 1
        both_known = np.flatnonzero((term_ids[:-1, 0] > 0) & (term_ids[1:, 0] > 0))
        term_ids[both_known, 1] = (
            self.keys.get_indexer(bigram_keys(words)[both_known]) + 1
        )
        return np.split(term_ids, words.bounds[1:-1])

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Encode documents as ``doc_id`` and ``terms``, the input format for each pass over the corpus."""

        def encode_batch(texts: pa.Array) -> Iterator[Columns]:
            return (
                {"terms": [terms.tobytes() for terms in self.encode(b)]}
                for b in iter_text_blocks(texts)
            )

        return with_computed_columns(docs, encode_batch, "terms binary", "text").select(
            "doc_id", "terms"
        )


class Passages(NamedTuple):
    """A batch of rows of the sparse passage-term matrix.

    ``texts`` and ``starts`` hold each passage's text index and word offset. ``terms`` concatenates the
    distinct term ids of each passage, and ``sizes`` holds the number of ids per passage.
    """

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term matrix by ``matrix``, which has one row per term."""
        return _sum_groups(matrix, self.terms, self.sizes)

    def add_transposed(self, matrix: np.ndarray, acc: np.ndarray) -> None:
        """Add the transposed passage-term matrix times ``matrix`` (one row per passage) to ``acc``."""
        entries = np.sort(
            self.terms.astype(np.int64) << 32
            | np.repeat(np.arange(len(matrix)), self.sizes)
        )
        term_ids, counts = np.unique(self.terms, return_counts=True)
        acc[term_ids] += _sum_groups(matrix, entries & 0xFFFFFFFF, counts)

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, as a column vector."""
        return np.sqrt(
            np.add.reduceat(idf.take(self.terms) ** 2, self.sizes.cumsum() - self.sizes)
        )[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """A fitted space: IDF weights, the query passage weight, and the top singular vectors and values."""

    idf: np.ndarray
    query_weight: float
    axes: np.ndarray
    singular_values: np.ndarray

    def folding(self) -> Callable[[Passages], np.ndarray]:
        """Return a function that embeds passages as unit vectors in this space (LSA fold-in).

        Components are divided by their singular values, so those of frequent words do not dominate.
        Components weaker than one query passage are damped, as they only distinguish its paraphrases.
        """
        scales = self.singular_values / (self.singular_values**2 + self.query_weight)
        projection = (self.idf[:, None] * self.axes * scales).astype(np.float32)

        def embed_passages(passages: Passages) -> np.ndarray:
            vectors = passages.times(projection)
            return (
                vectors
                / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-20)[:, None]
            )

        return embed_passages


def fit_latent_space(
    corpus: DataFrame, queries: list[np.ndarray], vocab_size: int, rank: int
) -> LatentSpace:
    """Fit a truncated SVD on the passages of a staged ``corpus`` and the ``queries``, in three passes.

    Term frequencies are binary, and passages are L2-normalised. The total weight of the query passages is
    at least that of the corpus, so the queries stay well represented however large the corpus grows.
    """
    query_batches = list(split_passages(queries))

    def aggregate(
        add: Callable[[Passages, np.ndarray], None], *shape: int
    ) -> tuple[np.ndarray, np.ndarray]:
        def accumulate(passage_batches: Iterator[Passages]) -> np.ndarray:
            acc = np.zeros(shape, np.float32 if len(shape) > 1 else float)
            for passages in passage_batches:
                add(passages, acc)
            return acc

        def sum_partition(batches: Batches) -> np.ndarray:
            return accumulate(
                passages
                for batch in batches
                for passages in split_passages(decode(batch))
            )

        return sum_arrays(corpus.select("terms"), sum_partition, shape), accumulate(
            iter(query_batches)
        )

    def add_frequencies(passages: Passages, acc: np.ndarray) -> None:
        acc += np.bincount(passages.terms, minlength=vocab_size)
        acc[0] += len(passages.sizes)

    frequencies, query_frequencies = aggregate(add_frequencies, vocab_size)
    query_weight = max(frequencies[0] / query_frequencies[0], _MIN_QUERY_WEIGHT)
    frequencies += query_frequencies
    idf = (np.log((1 + frequencies[0]) / (1 + frequencies)) + 1).astype(np.float32)

    def add_sketch(passages: Passages, acc: np.ndarray) -> None:
        passages.add_transposed(
            passages.times(random_matrix) / passages.norms(idf) ** 2, acc
        )

    width = min(rank + _OVERSAMPLING, vocab_size)
    random_matrix = idf[:, None] * np.random.default_rng(0).standard_normal(
        (vocab_size, width), np.float32
    )
    corpus_sum, query_sum = aggregate(add_sketch, vocab_size, width)
    basis = np.linalg.qr(idf[:, None] * (corpus_sum + query_weight * query_sum)).Q

    def add_gram_matrix(passages: Passages, acc: np.ndarray) -> None:
        projected = passages.times(weighted_basis) / passages.norms(idf)
        acc += projected.T @ projected

    weighted_basis = (idf[:, None] * basis).astype(np.float32)
    corpus_sum, query_sum = aggregate(add_gram_matrix, width, width)
    eigenvalues, eigenvectors = np.linalg.eigh(corpus_sum + query_weight * query_sum)
    leading = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return LatentSpace(
        idf,
        query_weight,
        basis @ eigenvectors[:, leading],
        np.sqrt(eigenvalues[leading]),
    )


def decode(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Deserialise a batch of term id arrays written by ``Vocabulary.encode_documents``."""
    return [
        np.frombuffer(terms.as_buffer(), np.int32).reshape(-1, 2)
        for terms in batch["terms"]
    ]


def split_passages(texts: list[np.ndarray]) -> Iterator[Passages]:
    """Split each text into passages with 50% overlap, skipping those with no in-vocabulary term."""
    lengths = np.array([len(text) for text in texts], np.int64)
    counts = np.maximum(-(-lengths // STRIDE) - 1, 1)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = (np.arange(len(text_ids)) - (counts.cumsum() - counts)[text_ids]) * STRIDE
    # Shift the last passage of each text back so that it is also full length.
    starts = np.minimum(starts, (lengths - PASSAGE_WORDS).clip(0)[text_ids])
    padded_lengths = np.maximum(lengths, PASSAGE_WORDS)
    offsets = (padded_lengths.cumsum() - padded_lengths)[text_ids] + starts
    for batch_start in range(0, len(offsets), _PASSAGE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
        padded = [
            _pad_text(text)
            for text in texts[text_ids[batch_start] : text_ids[batch][-1] + 1]
        ]
        padded[-1] = padded[-1][: starts[batch][-1] + PASSAGE_WORDS]
        padded[0] = padded[0][starts[batch_start] :]
        windows = np.lib.stride_tricks.sliding_window_view(
            np.concatenate(padded).ravel(), 2 * PASSAGE_WORDS
        )
        terms = windows[2 * (offsets[batch] - offsets[batch_start])]
        terms[:, -1] = 0
        terms.sort(axis=1)
        is_first = terms[:, 1:] != terms[:, :-1]
        sizes = np.count_nonzero(is_first, axis=1)
        if (mask := sizes > 0).any():
            yield Passages(
                text_ids[batch][mask],
                starts[batch][mask],
                sizes[mask],
                terms[:, 1:][is_first],
            )


def _pad_text(text: np.ndarray) -> np.ndarray:
    pad_length = PASSAGE_WORDS - len(text)
    return (
        text
        if pad_length <= 0
        else np.concatenate([text, np.zeros((pad_length, 2), np.int32)])
    )


def _sum_groups(
    matrix: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each consecutive group of ``indices``.

    Large groups are summed individually. The rest are sorted by size and summed together, one
    vectorised step per element position.
    """
    order = np.argsort(-sizes)
    starts = (sizes.cumsum() - sizes)[order]
    sizes = sizes[order]
    sums = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    *active_counts, num_large = np.searchsorted(
        -sizes, -np.arange(_LARGE_GROUP_THRESHOLD + 1)
    )
    for group in range(num_large):
        sums[group] = matrix.take(indices[starts[group] :][: sizes[group]], axis=0).sum(
            axis=0
        )
    for step, end in enumerate(active_counts):
        sums[num_large:end] += matrix.take(
            indices.take(starts[num_large:end] + step), axis=0
        )
    return sums.take(np.argsort(order), axis=0)
