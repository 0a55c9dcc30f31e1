"""Vectorised Arrow helpers that tokenise batches of text without a per-word Python loop."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of a batch of texts, in order."""

    values: pa.Array
    owners: np.ndarray
    texts: int

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.texts)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-segment integer ``weights`` for each text."""
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)

    def joined(self) -> bytes:
        """Join the segments of all texts with single spaces."""
        all_segments = pa.ListArray.from_arrays([0, len(self.values)], self.values)
        separator = pa.scalar(" ", self.values.type)
        return pc.binary_join(all_segments, separator)[0].as_buffer().to_pybytes()


def split_words(texts: pa.Array) -> TextSegments:
    """Split on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return _build_segments(word_lists, pc.binary_length(word_lists.flatten()))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split on line feeds and drop blank lines."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    return _build_segments(
        line_lists, pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten()))
    )


def _build_segments(segment_lists: pa.Array, lengths: pa.Array) -> TextSegments:
    is_non_empty = pc.greater(lengths, 0)
    text_indices = pc.list_parent_indices(segment_lists).filter(is_non_empty).to_numpy()
    return TextSegments(
        segment_lists.flatten().filter(is_non_empty), text_indices, len(segment_lists)
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``. A longer text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, int]:
    """Return a zero-based integer code for each value, and the number of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def get_run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of the lengths)."""
    return np.cumsum(run_lengths) - run_lengths


def get_positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(run_lengths.sum()) - np.repeat(
        get_run_offsets(run_lengths), run_lengths
    )
