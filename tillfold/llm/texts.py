"""Pack texts into a single code point array for vectorised scanning without Python loops."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Character classes. Order matters: word characters are >= DIGIT and letters are >= LETTER.
SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = range(6)

_BLOCK_CHARACTERS = 2**17
_BLOCK_TEXTS = 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Token hashes and spans for a block. The tokens of text i are at ``bounds[i]:bounds[i + 1]``."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Whole texts as code points, each followed by a line break. A null text counts as empty."""

    def __init__(self, texts: Sequence[str | None]):
        self.texts = [text or "" for text in texts]
        joined = "\n".join([*self.texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in self.texts)])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each code point."""
        return _character_tables()[0].take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercase code point of each character."""
        return _character_tables()[1].take(self.codes)

    def words(self) -> Tokens:
        """Tokenize into runs of alphanumeric characters."""
        return self._runs(self.kinds >= DIGIT)

    def words_and_symbols(self) -> Tokens:
        """Tokenize into words and runs of punctuation or other symbols."""
        return self._runs(np.minimum(self.kinds, DIGIT))

    def _runs(self, char_classes: np.ndarray) -> Tokens:
        """Return runs of the same non-zero class, keyed by a 64-bit hash of their lowercase text."""
        boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
        start_indices = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        size = len(char_classes)
        powers, inverses = (
            _default_hash_powers()
            if size <= 2 * _BLOCK_CHARACTERS
            else _compute_hash_powers(size)
        )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.lowered * powers[:size], out=prefix_sums[1:])
        keys = _mix_hash((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
        return Tokens(keys, starts, ends, starts.searchsorted(self.bounds))


def iter_text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextBlock]:
    """Yield the texts in order, in blocks sized for the CPU cache. A text is never split across blocks."""
    buffer, num_chars = [], 0
    for value in texts.cast(pa.large_binary()):
        buffer.append((value.as_py() or b"").decode(errors="replace"))
        num_chars += len(buffer[-1])
        if num_chars >= _BLOCK_CHARACTERS or len(buffer) == _BLOCK_TEXTS:
            yield TextBlock(buffer)
            buffer, num_chars = [], 0
    if buffer:
        yield TextBlock(buffer)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Convert segment boundary offsets to a segment id for each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def bigram_keys(tokens: Tokens) -> np.ndarray:
    """Return the hash of the bigram starting at each token, or 0 for the last token of a text."""
    keys = _mix_hash(tokens.keys) + np.roll(tokens.keys, -1)
    keys[tokens.bounds[tokens.bounds > 0] - 1] = 0
    return keys


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> 31) * np.uint64(_HASH_MULTIPLIER)
    return keys ^ keys >> 29


def _compute_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Compute powers of the multiplier and of its modular inverse, which shifts a rolling hash to offset 0."""
    bases = _HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _default_hash_powers() -> tuple[np.ndarray, ...]:
    return _compute_hash_powers(2 * _BLOCK_CHARACTERS)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for all Unicode code points."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lowercase.view("U1")
    char_classes = np.full(len(lowercase), SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isnumeric(characters)] = DIGIT
    char_classes[np.strings.isalpha(characters)] = LETTER
    symbols = np.flatnonzero(char_classes[:0x20000] == SYMBOL).tolist()
    char_classes[
        [code for code in symbols if unicodedata.category(chr(code))[0] == "M"]
    ] = MARK
    is_upper = (char_classes == LETTER) & np.strings.isupper(characters)
    char_classes[is_upper] = CAPITAL
    lowercase[is_upper] = [
        ord(character.lower()[0]) for character in characters[is_upper]
    ]
    return char_classes, lowercase
