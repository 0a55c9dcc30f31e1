"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from codeweft.llm.words import (
    TextSegments,
    factorize,
    iter_batch_slices,
    split_lines,
    split_words,
)

# Regex character class for each character count column.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_digits": "[0-9]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)


def compute_text_counts(text: Column) -> Column:
    """Return exact counts for the full text as a struct of ``COUNT_COLUMNS``, treating null as empty.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return F.arrow_udf(_count_batch, schema)(text.cast("string"))


def _count_batch(texts: pa.Array) -> pa.Array:
    counts = {name: np.zeros(len(texts), np.int64) for name in COUNT_COLUMNS}
    for batch_slice in iter_batch_slices(texts):
        for name, values in _compute_counts(texts[batch_slice]).items():
            counts[name][batch_slice] = values
    return pa.StructArray.from_arrays(list(counts.values()), names=list(counts))


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.values).to_numpy()),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _distinct_counts(lines),
        "n_repeat_words": words.totals(_repeated_window_mask(words)),
        **{
            name: pc.count_substring_regex(texts, pattern).fill_null(0).to_numpy()
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }


def _distinct_counts(segments: TextSegments) -> np.ndarray:
    codes, _ = factorize(segments.values)
    text_indices = np.unique(codes * segments.texts + segments.owners) % segments.texts
    return np.bincount(text_indices, minlength=segments.texts)


def _repeated_window_mask(words: TextSegments) -> np.ndarray:
    codes, vocab_size = factorize(words.values)
    text_indices = words.owners[:-2]
    # Factorize bigrams first so that the collision-free trigram key fits in 64 bits.
    bigrams, _ = factorize(
        (text_indices * vocab_size + codes[:-2]) * vocab_size + codes[1:-1]
    )
    trigrams, num_distinct = factorize(bigrams * vocab_size + codes[2:])
    in_same_text = text_indices == words.owners[2:]
    is_repeated = in_same_text & (
        np.bincount(trigrams[in_same_text], minlength=num_distinct)[trigrams] > 1
    )
    mask = np.zeros(len(codes), bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
