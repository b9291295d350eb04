"""Detect documents that contain verbatim or paraphrased benchmark items.

Corpus and item passages are embedded in a shared latent semantic space, and every corpus passage is
compared with every item passage by cosine similarity. The text around each candidate is verified using
its word-level longest common subsequence (LCS) with the item and the presence of the item's answer.
Surrounding text can dilute the similarity of an item shorter than a passage, so short items are also
checked wherever enough of their words occur close together.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillfold.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    Vocabulary,
    split_passages,
    decode,
    fit_latent_space,
)
from tillfold.llm.tasks import Batches, Columns, map_batches
from tillfold.llm.texts import TextBlock
from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.operators.staging import stage, stage_and_measure
from tillfold.sources.tables import empty_table

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, lcs_share double, answer_found boolean, kind string, cosine double,"
    " first_word long, last_word long"
)
_ITEM_PASSAGE_BATCH_SIZE = 128
_STEPS_PER_WINDOW = 32
_WORD_BATCH_SIZE = 2**14
_MIN_SEARCH_WORDS = 4


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate passages and confirming leaks.

    ``rank`` is the number of latent dimensions, and ``min_cosine`` is the similarity threshold for
    candidates. A candidate is a leak if its LCS covers ``min_share`` of the item's words, if it covers
    ``min_share_with_answer`` and the answer is present, or if ``min_excerpt`` consecutive words match.
    The LCS may span at most ``max_spread`` times the item's length, since any text contains scattered
    common words. An item without an answer is treated as a completion task: its last ``closing_words``
    words are the answer, and ``min_share_with_answer`` applies to the preceding words.
    """

    rank: int = 64
    min_cosine: float = 0.55
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_excerpt: int = 13
    closing_words: int = 5
    max_spread: float = 2


class Leak(NamedTuple):
    """A verified match between a benchmark item and a span of a document."""

    lcs_share: float
    answer_found: bool
    kind: str
    cosine: float
    first_word: int
    last_word: int


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_characters: int = 100_000,
) -> DataFrame:
    """Return the best match for each pair of document and leaked benchmark item.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``,
    ``item_id``, ``lcs_share``, ``answer_found``, ``kind`` (verbatim, paraphrase, answer or excerpt),
    ``cosine``, and the zero-based ``first_word`` and ``last_word`` of the match. Case and punctuation
    are ignored. Items are processed in blocks of about ``block_characters`` characters, which limits
    the data collected to the driver and sent to tasks, and the number of items per latent space.

    Documents and items whose text is null or has no words never match. Duplicate rows produce one
    result, rows with a null ID are reported under that null ID, and other columns are ignored.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    leaks_df = empty_table(docs_df.sparkSession, _LEAKS_SCHEMA)
    for item_rows in _iter_item_blocks(benchmark_df, block_characters):
        # Staging a block's leaks allows its latent space and encoded corpus to be released.
        leaks_df = leaks_df.union(
            stage(_find_block_leaks(texts_df, item_rows, criteria))
        )
    best_matches_df = leaks_df.groupBy("doc_id", "item_id").agg(
        F.max(F.struct(*Leak._fields)).alias("best")
    )
    return best_matches_df.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop every row whose ``doc_id`` has a leak, preserving all columns."""
    contaminated_df = (
        find_leaks(docs_df, benchmark_df, criteria).select("doc_id").distinct()
    )
    return null_safe_join(
        docs_df, broadcast_if_small(contaminated_df), ["doc_id"], "left_anti"
    )


class BenchmarkItem:
    """A benchmark item encoded as term IDs, with exact checks for verifying candidate spans."""

    def __init__(self, words: list[int], answer: list[int], closing_words: int = 0):
        self.words, self.size = words, len(words)
        self.question_size = self.size if answer else max(self.size - closing_words, 0)
        self.answer = answer or words[self.question_size :]
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def common_lengths(self, words: list[int]) -> list[int]:
        """Return the LCS length between the item and each prefix of ``words``.

        Uses the bit-parallel algorithm of Crochemore et al. (2001), with one bit per word of the item.
        """
        unmatched = all_bits = (1 << self.size) - 1
        lengths = []
        for word in words:
            if matched := unmatched & self.places.get(word, 0):
                unmatched = (unmatched + matched | unmatched - matched) & all_bits
            lengths.append(self.size - unmatched.bit_count())
        return lengths

    def has_run(self, words: list[int], length: int) -> bool:
        """Check whether ``words`` and the item share an n-gram of the given length."""
        run_masks, run_length = [self.places.get(word, 0) for word in words], 1
        while run_length < length and any(run_masks):
            step = min(run_length, length - run_length)
            run_masks = [
                mask & next_mask >> step
                for mask, next_mask in zip(run_masks, run_masks[step:])
            ]
            run_length += step
        return any(run_masks)

    def align(self, words: list[int], window_size: int) -> tuple[int, int, int]:
        """Return the length, first index and last index of the LCS within ``window_size`` words."""
        lengths = self.common_lengths(words)
        lcs_length = lengths[-1]
        last = lengths.index(lengths[-1])
        first = last - BenchmarkItem(self.words[::-1], []).common_lengths(
            words[last::-1]
        ).index(lcs_length)
        if last - first < window_size:
            return lcs_length, first, last
        starts = range(0, len(words), math.ceil(window_size / _STEPS_PER_WINDOW))
        start = max(
            starts, key=lambda i: self.common_lengths(words[i : i + window_size])[-1]
        )
        lcs_length, first, last = self.align(
            words[start : start + window_size], window_size
        )
        return lcs_length, start + first, start + last

    def check(
        self, words: list[int], offset: int, cosine: float, criteria: LeakCriteria
    ) -> Leak | None:
        """Return the leak in a span starting at word ``offset`` of its document, or ``None``."""
        lcs_upper_bound = self.common_lengths(words)[-1]
        has_excerpt = lcs_upper_bound >= criteria.min_excerpt and self.has_run(
            words, criteria.min_excerpt
        )
        min_lcs_with_answer = (
            criteria.min_share_with_answer * self.question_size
            + self.size
            - self.question_size
        )
        if (
            not has_excerpt
            and lcs_upper_bound / self.size < criteria.min_share
            and lcs_upper_bound < min_lcs_with_answer
        ):
            return None
        lcs_length, first, last = self.align(
            words, math.ceil(criteria.max_spread * self.size)
        )
        answer_found = any(
            words[i : i + len(self.answer)] == self.answer for i in range(len(words))
        )
        lcs_share = lcs_length / self.size
        kind_flags = {
            "verbatim": self.has_run(words, self.size),
            "paraphrase": lcs_share >= criteria.min_share,
            "answer": answer_found and lcs_length >= min_lcs_with_answer,
            "excerpt": has_excerpt,
        }
        if not any(kind_flags.values()):
            return None
        return Leak(
            lcs_share,
            answer_found,
            max(kind_flags, key=kind_flags.get),
            cosine,
            offset + first,
            offset + last,
        )


class ShortItemIndex:
    """Inverted index that finds candidates for items shorter than a passage, using a window sized per item.

    A leak can omit only a limited number of the item's words, so the remainder of any larger subset must
    occur within its window. Indexing the rarest words prunes most positions with no false negatives.
    """

    def __init__(
        self, items: list[BenchmarkItem], idf: np.ndarray, criteria: LeakCriteria
    ):
        self.needed, self.widths = np.ones((2, len(items)), np.int64)
        postings = set()
        for item_idx, item in enumerate(items):
            if 0 < item.size < PASSAGE_WORDS:
                min_lcs_with_answer = (
                    item.size
                    - (1 - criteria.min_share_with_answer) * item.question_size
                )
                min_lcs = min(
                    criteria.min_share * item.size,
                    min_lcs_with_answer,
                    criteria.min_excerpt,
                    item.size,
                )
                min_lcs = max(math.ceil(round(min_lcs, 6)), 1)
                self.needed[item_idx] = min_hits = max(
                    math.ceil(min_lcs / 2), min(min_lcs, _MIN_SEARCH_WORDS)
                )
                self.widths[item_idx] = max(
                    math.ceil(criteria.max_spread * item.size), item.size
                )
                rarest_words = sorted(item.words, key=idf.take, reverse=True)[
                    : item.size - min_lcs + min_hits
                ]
                postings.update((word, item_idx) for word in rarest_words)
        terms, self.holders = (
            np.array(sorted(postings), np.int64).reshape(-1, 2).T.copy()
        )
        self.counts = np.bincount(terms, minlength=len(idf))
        self.ends = self.counts.cumsum()

    def places(self, documents: list[np.ndarray]) -> set[tuple[int, int, int]]:
        """Return candidates as (document index, item index, stride-aligned offset of the first hit)."""
        candidates: set[tuple[int, int, int]] = set()
        if not documents or not len(self.holders):
            return candidates
        words = np.concatenate([document[:, 0] for document in documents])
        doc_offsets = np.cumsum([0, *map(len, documents)])
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            item_indices, first_positions, last_positions = self._clusters(
                words[start : start + _WORD_BATCH_SIZE + self.widths.max()]
            )
            doc_indices = (
                doc_offsets.searchsorted(start + first_positions, side="right") - 1
            )
            match_starts = (
                (start + first_positions - doc_offsets[doc_indices]) // STRIDE * STRIDE
            )
            in_same_doc = start + last_positions < doc_offsets[doc_indices + 1]
            candidates.update(
                zip(
                    *(
                        column[in_same_doc].tolist()
                        for column in (doc_indices, item_indices, match_starts)
                    )
                )
            )
        return candidates

    def _clusters(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index and first and last hit positions for each window with enough index hits."""
        counts = self.counts.take(words)
        positions = np.repeat(np.arange(len(words)), counts)
        posting_indices = np.arange(len(positions)) + (
            self.ends.take(words) - counts.cumsum()
        ).take(positions)
        hits = np.sort(self.holders.take(posting_indices) << 32 | positions)
        item_indices = hits >> 32
        end_indices = np.arange(len(hits)) + self.needed.take(item_indices) - 1
        last_hits = hits.take(end_indices, mode="clip")
        in_window = (end_indices < len(hits)) & (
            last_hits - hits < self.widths.take(item_indices)
        )
        return (
            item_indices[in_window],
            hits[in_window] & 0xFFFFFFFF,
            last_hits[in_window] & 0xFFFFFFFF,
        )


def _iter_item_blocks(
    benchmark_df: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    answer_expr = (
        "string(answer)" if "answer" in benchmark_df.columns else "string(NULL)"
    )
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "text", f"{answer_expr} AS answer"
    ).distinct()
    non_empty_df = items_df.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    char_count = F.length(F.concat_ws("", "text", "answer"))
    running_totals = Groups.of(non_empty_df, []).with_running_totals(
        items_df.columns, end=char_count
    )
    with_block_df = running_totals.rows.withColumn(
        "block", F.floor((F.col("end") - char_count) / block_characters)
    )
    staged_df, block_ids = stage_and_measure(with_block_df, F.collect_set("block"))
    for block_id in sorted(block_ids):
        yield sorted(
            staged_df.filter(F.col("block") == block_id).collect(),
            key=lambda row: row.text,
        )


def _find_block_leaks(
    texts_df: DataFrame, item_rows: list[Row], criteria: LeakCriteria
) -> DataFrame:
    questions = [row.text for row in item_rows]
    answers = [row.answer for row in item_rows]
    vocabulary = Vocabulary(questions + answers)
    item_ids = [row.item_id for row in item_rows]
    queries = vocabulary.encode(TextBlock(questions))
    items = [
        BenchmarkItem(
            query[:, 0].tolist(), answer[:, 0].tolist(), criteria.closing_words
        )
        for query, answer in zip(queries, vocabulary.encode(TextBlock(answers)))
    ]
    corpus_df = stage(vocabulary.encode_documents(texts_df))
    latent_space = fit_latent_space(corpus_df, queries, vocabulary.size, criteria.rank)
    embed = latent_space.folding()
    short_item_index = ShortItemIndex(items, latent_space.idf, criteria)
    embedded_batches = [
        (passages.texts, passages.starts, embed(passages))
        for passages in split_passages(queries)
    ]
    passage_to_item, item_starts, item_vectors = map(
        np.concatenate, zip(*embedded_batches)
    )

    def find_candidates(
        documents: list[np.ndarray],
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (document index, item index, estimated start offset).

        All passages of one occurrence map to the same offset, so even a long item is checked only a few times.
        """
        max_cosines: dict[tuple[int, int, int], float] = {}
        for passages in split_passages(documents):
            vectors = embed(passages)
            for batch_start in range(0, len(item_vectors), _ITEM_PASSAGE_BATCH_SIZE):
                cosines = (
                    item_vectors[batch_start : batch_start + _ITEM_PASSAGE_BATCH_SIZE]
                    @ vectors.T
                )
                match_indices = np.flatnonzero(cosines >= criteria.min_cosine)
                item_passages = batch_start + match_indices // len(vectors)
                doc_passages = match_indices % len(vectors)
                match_starts = (
                    (passages.starts[doc_passages] - item_starts[item_passages])
                    // STRIDE
                    * STRIDE
                )
                candidates = zip(
                    passages.texts[doc_passages].tolist(),
                    passage_to_item[item_passages].tolist(),
                    match_starts.tolist(),
                )
                for candidate, cosine in zip(
                    candidates, cosines.take(match_indices).tolist()
                ):
                    max_cosines[candidate] = max(cosine, max_cosines.get(candidate, 0))
        return max_cosines

    def find_short_item_leaks(
        documents: list[np.ndarray],
    ) -> Iterator[tuple[int, int, Leak]]:
        """Yield (document index, item index, leak) for each short item match, with a placeholder cosine of 0."""
        for doc_idx, item_idx, start in sorted(short_item_index.places(documents)):
            item = items[item_idx]
            margin = (
                int(short_item_index.widths[item_idx])
                + PASSAGE_WORDS
                + len(item.answer)
            )
            offset = max(start - margin, 0)
            words = documents[doc_idx][offset : start + STRIDE + margin, 0].tolist()
            if leak := item.check(words, offset, 0, criteria):
                yield doc_idx, item_idx, leak

    def with_cosine(leak: Leak, document: np.ndarray, item_idx: int) -> Leak:
        """Return the leak with the cosine similarity between a short item and its matched span."""
        matched_passages = next(
            split_passages([document[leak.first_word : leak.last_word + 1]])
        )
        cosine = (
            embed(matched_passages)
            @ item_vectors[passage_to_item.searchsorted(item_idx)]
        ).max()
        return leak._replace(cosine=round(float(cosine), 4))

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            documents, doc_ids, best_leaks = (
                decode(batch),
                batch["doc_id"].to_pylist(),
                {},
            )
            for (doc_idx, item_idx, start), cosine in find_candidates(
                documents
            ).items():
                item = items[item_idx]
                margin = PASSAGE_WORDS + item.size // 4 + len(item.answer)
                offset = max(start - margin, 0)
                words = documents[doc_idx][
                    offset : start + item.size + margin, 0
                ].tolist()
                if leak := item.check(words, offset, round(cosine, 4), criteria):
                    pair = doc_ids[doc_idx], item_ids[item_idx]
                    best_leaks[pair] = max(leak, best_leaks.get(pair, leak))
            for doc_idx, item_idx, leak in find_short_item_leaks(documents):
                pair = doc_ids[doc_idx], item_ids[item_idx]
                if pair not in best_leaks or leak[:3] > best_leaks[pair][:3]:
                    best_leaks[pair] = with_cosine(leak, documents[doc_idx], item_idx)
            if best_leaks:
                columns = zip(*(pair + leak for pair, leak in best_leaks.items()))
                yield dict(zip(("doc_id", "item_id", *Leak._fields), columns))

    return map_batches(corpus_df, verify_candidates, _LEAKS_SCHEMA)
