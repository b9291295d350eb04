"""Encode texts and count tokens with a given byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

# Pre-tokenization regex for GPT-2-style byte-level BPE. Whitespace is matched 65,536 characters
# at a time, since a run of a million overflows the regex engine's stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""
_BYTES_PER_BATCH = 4 * 2**20
# Cannot occur inside a word, because there is always a split point between these two characters.
_SEPARATOR = "a!"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary is serialised with the job, so executors do not need the file.

    Every text ends with an end-of-text token, which uses the next free id. Null texts are treated as empty.
    """

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a rank file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
            ).read_bytes()
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        encoding = _load_encoding(self.rank_file)
        for text in texts.cast(pa.large_binary()):
            tokens = encoding.encode_ordinary(
                (text.as_py() or b"").decode(errors="replace")
            )
            yield np.array([*tokens, encoding.max_token_value], np.int32)

    def count(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of per-text token counts matching ``encode``. Words are deduplicated per batch."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        batch_starts = np.unique(bounds[:-1] // _BYTES_PER_BATCH, return_index=True)[1]
        for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
            yield self._count(
                data[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )

    def _count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        split_points = _find_safe_split_points(data, bounds)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        # Encode all distinct words in one call, with a special token after each as a delimiter.
        joined = _SEPARATOR.encode().join(
            [*words.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        encoding = _load_encoding(self.rank_file)
        tokens = encoding.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        tokens_per_word = (
            np.diff(np.flatnonzero(tokens == encoding.max_token_value), prepend=-1) - 1
        )
        cumulative_counts = np.concatenate(
            [[0], tokens_per_word[words.indices.to_numpy()].cumsum()]
        )
        return np.diff(cumulative_counts[split_points.searchsorted(bounds)]) + 1


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where the regex splits regardless of context.

    These fall before a space adjacent to a visible ASCII character, and at the end of an ASCII word.
    """
    lowercase = data | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    # A trailing space must not be treated as adjacent to the first character of the next text.
    is_split[bounds - 1] = False
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[bounds] = True
    return np.flatnonzero(is_split)


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
