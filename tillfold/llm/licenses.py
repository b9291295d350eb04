"""Detect licences in documents using the Dice coefficient of word bigrams.

A passage of n bigrams that shares s of them with a template of m bigrams has the coefficient 2s / (n + m).
To reach a threshold t, n must lie between m*t/(2 - t) and m*(2 - t)/t, and s must be at least the lower
bound. These size bounds prune nearly all templates for a document before any full comparison.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillfold.llm.license_templates import LicenseTemplate, build_default_templates
from tillfold.llm.tasks import Columns, with_computed_columns
from tillfold.llm.texts import TextBlock, Tokens, bigram_keys, iter_text_blocks

# Spelling variants mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
}
_TOLERANCE = 1e-9


class LicenseMatch(NamedTuple):
    """A matched licence and its zero-based character span, from ``start`` to ``end`` (exclusive)."""

    license_id: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add all ``matches`` in each full ``text``, best first, and the top match's ``license_id`` and ``dice``.

    Matching ignores case, punctuation, line breaks and British spelling, and compares bigrams as multisets.
    Overlapping passages that reach ``min_dice`` are ranked by whether they contain their template's name,
    then its version, then by Dice coefficient times shared bigram count, so a full text outranks a notice
    inside it. Ties are broken by licence id. A full text or header with no matching name falls back to its
    closest template, but a notice prefix alone does not match.

    Texts without a licence, including null and empty ones, get empty ``matches`` and null in the other two
    columns. All rows are preserved, including duplicates, and existing columns with these three names are
    overwritten.
    """
    index = TemplateIndex(
        build_default_templates() if templates is None else templates, min_dice
    )

    def scan_batch(texts: pa.Array) -> Iterator[Columns]:
        for block in iter_text_blocks(texts):
            matches = index.scan(block)
            ids, coefficients = zip(
                *(ranked[0][:2] if ranked else (None, None) for ranked in matches)
            )
            yield {"license_id": ids, "dice": coefficients, "matches": matches}

    match_fields = "license_id string, dice double"
    schema = (
        f"{match_fields}, matches array<struct<{match_fields}, start int, end int>>"
    )
    return with_computed_columns(docs, scan_batch, schema, "text")


class TemplateIndex:
    """An inverted index from bigrams to the templates that contain them, with templates sorted by size."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.min_dice = min_dice - _TOLERANCE
        self.min_ratio = min_dice / (2 - min_dice) - _TOLERANCE
        self.spellings = [
            TextBlock(pair).words().keys for pair in _SPELLING_VARIANTS.items()
        ]
        sizes = (
            np.diff(TextBlock([template.text for template in templates]).words().bounds)
            - 1
        )
        if not len(sizes) or sizes.min() < 1:
            raise ValueError("There must be templates, each of at least two words")
        self.templates = [templates[i] for i in np.argsort(sizes, kind="stable")]
        self.sizes = np.sort(sizes)
        self.names = self._phrases([template.name for template in self.templates])
        self.versions = self._phrases([template.version for template in self.templates])
        words = self._words(TextBlock([template.text for template in self.templates]))
        keys = bigram_keys(words)
        self.bigrams = pd.Index(np.unique(keys[keys != 0]))
        bigram_ids = np.split(self.bigrams.get_indexer(keys), words.bounds[1:-1])
        self.contents = [Counter(ids[:-1].tolist()) for ids in bigram_ids]
        posting_lists: list[list[tuple[int, int]]] = [[] for _ in self.bigrams]
        for template_id, bigram_counts in enumerate(self.contents):
            for bigram, count in bigram_counts.items():
                posting_lists[bigram].append((template_id, count))
        self.holders = [np.array(postings).T for postings in posting_lists]

    def scan(self, block: TextBlock) -> list[list[LicenseMatch]]:
        """Return the non-overlapping licence matches for each text, best first."""
        words = self._words(block)
        bigrams = self.bigrams.get_indexer(bigram_keys(words))
        known_positions = np.flatnonzero(bigrams >= 0)
        offsets = known_positions.searchsorted(words.bounds)
        # Size filter: a text's number of indexed bigrams limits the largest template it can match.
        template_limits = self.sizes.searchsorted(
            np.diff(offsets) / self.min_ratio, side="right"
        )
        matches = [[] for _ in block.texts]
        is_matched = np.zeros(len(bigrams), bool)
        for text_id in np.flatnonzero(template_limits):
            positions = known_positions[offsets[text_id] : offsets[text_id + 1]]
            passages = [
                passage
                for template_id in self._candidates(
                    bigrams[positions], template_limits[text_id]
                )
                for passage in self._passages(
                    template_id, positions, bigrams[positions], words.keys
                )
            ]
            for _, _, license_id, first, last, dice in sorted(passages):
                if not is_matched[first : last + 1].any():
                    is_matched[first : last + 1] = True
                    span = (
                        np.array([words.starts[first], words.ends[last]])
                        - block.bounds[text_id]
                    )
                    matches[text_id].append(LicenseMatch(license_id, dice, *span))
        return matches

    def _words(self, block: TextBlock) -> Tokens:
        words = block.words()
        for variant, canonical in self.spellings:
            words.keys[words.keys == variant] = canonical
        return words

    def _phrases(self, texts: list[str]) -> list[bytes]:
        words = self._words(TextBlock(texts))
        return [keys.tobytes() for keys in np.split(words.keys, words.bounds[1:-1])]

    def _candidates(self, bigrams: np.ndarray, template_limit: int) -> np.ndarray:
        """Return the ids of templates that share enough bigrams with the full text to possibly match."""
        overlap = np.zeros(template_limit, np.int64)
        for bigram, count in Counter(bigrams.tolist()).items():
            postings = self.holders[bigram]
            template_ids, counts = postings[
                :, : postings[0].searchsorted(template_limit)
            ]
            overlap[template_ids] += np.minimum(counts, count)
        return np.flatnonzero(overlap >= self.min_ratio * self.sizes[:template_limit])

    def _passages(
        self,
        template_id: int,
        positions: np.ndarray,
        bigrams: np.ndarray,
        words: np.ndarray,
    ) -> Iterator[tuple[list[bool], float, str, int, int, float]]:
        """Yield the best qualifying passage, if any, starting at each template bigram in a text.

        Each tuple starts with its primary sort key: flags for a missing template name and version.
        """
        size = self.sizes[template_id]
        counts = self.contents[template_id]
        template = self.templates[template_id]
        phrases = self.names[template_id], self.versions[template_id]
        is_hit = [bigram in counts for bigram in bigrams.tolist()]
        positions = positions[is_hit]
        excess_starts = _last_excess_starts(bigrams[is_hit].tolist(), counts)
        stops = positions.searchsorted(positions + size / self.min_ratio)
        for start in np.flatnonzero(
            stops - np.arange(len(positions)) >= self.min_ratio * size
        ):
            window = slice(start, stops[start])
            overlap = np.cumsum(excess_starts[window] < start)
            dice = 2 * overlap / (positions[window] - positions[start] + 1 + size)
            first, ends = positions[start], positions[window] + 1
            candidates = [
                (
                    [
                        phrase not in words[first : ends[end] + 1].tobytes()
                        for phrase in phrases
                    ],
                    -dice[end],
                    end,
                )
                for end in np.flatnonzero(dice >= self.min_dice)
            ]
            if candidates:
                is_missing, _, best = min(candidates)
                if not (template.is_notice and any(is_missing)):
                    score = dice[best] * overlap[best]
                    yield is_missing, -score, template.license_id, first, ends[
                        best
                    ], dice[best]


def _last_excess_starts(hits: list[int], template_counts: Counter) -> np.ndarray:
    """For each hit, return the last window start at which it exceeds its bigram's template count, or -1."""
    positions_by_bigram: dict[int, list[int]] = {}
    starts = np.full(len(hits), -1)
    for i, bigram in enumerate(hits):
        previous_positions = positions_by_bigram.setdefault(bigram, [])
        if len(previous_positions) >= template_counts[bigram]:
            starts[i] = previous_positions[-template_counts[bigram]]
        previous_positions.append(i)
    return starts
