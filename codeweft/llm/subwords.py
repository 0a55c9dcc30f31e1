"""Hashed word and character n-gram features for the text classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codeweft.llm.words import (
    TextSegments,
    get_positions_in_runs,
    split_words,
    get_run_offsets,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes a text's words, word bigrams and within-word character n-grams into buckets.

    Averaging features loses the signal that a text is repetitive, so each repeated bigram also
    counts towards a dedicated bucket at the last index.
    """

    bucket_bits: int = 20
    min_chars: int = 2
    max_chars: int = 4

    @property
    def buckets(self) -> int:
        return (1 << self.bucket_bits) + 1

    def features(self, texts: pa.Array) -> Iterator[Features]:
        """Yield the concatenated bucket indices and the per-text counts for each feature type."""
        words = split_words(texts)
        if not len(words.values):
            return
        # Each word's length includes its leading space. A trailing space terminates the last word.
        padded_lengths = pc.utf8_length(words.values).to_numpy().astype(np.int64) + 1
        code_points = np.frombuffer(
            f" {words.joined().decode()} ".encode("utf-32-le"), "<u4"
        )
        yield from self._of_words(words, code_points, padded_lengths)
        yield from self._of_characters(words, code_points, padded_lengths)

    def _of_words(
        self, words: TextSegments, code_points: np.ndarray, padded_lengths: np.ndarray
    ) -> Iterator[Features]:
        position_encoded = code_points[:-1] + (
            get_positions_in_runs(padded_lengths).astype(np.uint32) << 21
        )
        hashes = np.add.reduceat(
            _mix_hashes(position_encoded),
            get_run_offsets(padded_lengths),
            dtype=np.uint32,
        )
        yield self._bucket(hashes), words.counts

        same_text = words.owners[:-1] == words.owners[1:]
        bigram_hashes = (_mix_hashes(hashes[:-1]) + hashes[1:])[same_text]
        yield self._bucket(bigram_hashes), np.maximum(words.counts - 1, 0)

        bigram_keys = np.sort(words.owners[1:][same_text] << 32 | bigram_hashes)
        repeat_text_indices = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 32
        repeat_buckets = np.full(len(repeat_text_indices), self.buckets - 1, np.uint32)
        yield repeat_buckets, np.bincount(repeat_text_indices, minlength=words.texts)

    def _of_characters(
        self, words: TextSegments, code_points: np.ndarray, padded_lengths: np.ndarray
    ) -> Iterator[Features]:
        hashes = code_points
        within_word = np.ones(len(code_points) - 1, bool)
        for ngram_size in range(2, self.max_chars + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[ngram_size - 1 :]
            if ngram_size > 2:
                within_word = within_word[:-1] & (
                    code_points[ngram_size - 2 : -1] != _SPACE
                )
            if ngram_size >= self.min_chars:
                counts = words.totals(np.maximum(padded_lengths + 2 - ngram_size, 0))
                yield self._bucket(hashes[within_word]), counts

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return _mix_hashes(hashes) >> (32 - self.bucket_bits)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 15
    mixed *= _HASH_MULTIPLIER
    return mixed
