"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codeweft.llm.words import (
    get_positions_in_runs,
    iter_batch_slices,
    split_words,
    get_run_offsets,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-z]+[{_PUNCTUATION}]?$"
_MAX_CACHED_WORDS = 3_000_000
_MAX_CACHE_BYTES = 96 << 20
_CHUNK_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. The output follows ``PIECES_SCHEMA``: the document
    id, zero-based piece index, start offset in tokens, length, and CRC-32 of the token ids as
    little-endian 32-bit integers. ``with_ids`` adds the token ``ids`` column. A null or empty text
    yields only ``end_id``, and duplicate rows yield duplicate pieces. Each text must fit in a
    Python worker's memory.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and only needs to exist on the driver. Set
    ``by_word`` for a tokenizer that discards whitespace, is case-insensitive and splits off
    punctuation: each worker then encodes a word once and caches the result, which produces the
    same ids several times faster.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_word_encoding(_load_tokenizer(tokenizer_json)):
        raise ValueError(
            "by_word needs a vocabulary that drops white space and ignores case"
        )
    # Workers cache a broadcast value, and the encoder stored in it, until a task no longer uses it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            encoder_cls = WordEncoder if by_word else TextEncoder
            state["encoder"] = encoder_cls(_load_tokenizer(state["definition"]))
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], _CHUNK_BYTES):
                ids, counts = state["encoder"].encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
                pieces = _split_into_pieces(
                    batch["doc_id"][chunk], terminated_ids, counts + 1, capacity
                )
                yield pieces if with_ids else pieces.drop_columns("ids")
        # Release unused Arrow memory so that an idle worker does not retain its peak allocation.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, PIECES_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    sample = pa.array([" It's 42,\tor  so.\r\nNext: Unheardofword, LINE; why? No! "])
    text_result = TextEncoder(tokenizer).encode(sample)
    word_result = WordEncoder(tokenizer).encode(sample)
    return np.array_equal(text_result[0], word_result[0])


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-counts // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), pieces_per_doc)
    piece_indices = get_positions_in_runs(pieces_per_doc)
    starts = piece_indices * capacity
    offsets = np.append(get_run_offsets(counts)[doc_indices] + starts, len(ids))
    little_endian_ids = ids.astype("<u4")
    checksums = [
        zlib.crc32(little_endian_ids[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": np.diff(offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        }
    )


class TextEncoder:
    """Encodes whole texts sequentially, since Spark already runs one task per core."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [
            np.array(
                self.tokenizer.encode(text or "", add_special_tokens=False).ids,
                np.int32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and stores the result in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.known = pa.table(_build_cache_entries(pa.array([], pa.string()), [0], []))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        ids = self._look_up(encoded.dictionary.cast(pa.string())).take(encoded.indices)
        return ids.flatten().to_numpy(), words.totals(
            pc.list_value_length(ids).to_numpy()
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses.

        Only the requested entries are copied. The cache is append-only and never copied in full.
        """
        match_indices = pc.index_in(self.known["word"], distinct_words)
        cached_ids = self.known["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null()
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices.to_numpy()] = False
        miss_indices = np.flatnonzero(is_miss)
        is_plain = np.asarray(
            pc.match_substring_regex(
                distinct_words.take(miss_indices), _PLAIN_WORD_PATTERN
            )
        )
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        output_order = np.empty(len(distinct_words), np.int64)
        output_order[
            np.concatenate([hit_indices.to_numpy(), plain_indices, other_indices])
        ] = np.arange(len(distinct_words))

        new_entries = pa.Table.from_batches(
            [
                self._encode_plain(distinct_words.take(plain_indices)),
                self._encode_any(distinct_words.take(other_indices)),
            ]
        )
        updated_cache = pa.concat_tables([self.known, new_entries])
        if (
            len(miss_indices)
            and len(updated_cache) <= _MAX_CACHED_WORDS
            and updated_cache.nbytes <= _MAX_CACHE_BYTES
        ):
            self.known = updated_cache
        return pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks]).take(
            output_order
        )

    def _encode_plain(self, words: pa.Array) -> pa.RecordBatch:
        """Call the model directly, as normalisation and pre-tokenization are trivial for plain words."""
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        punct_tokens = {char: tokenize(char) for char in _PUNCTUATION}
        for word in pc.ascii_lower(words).to_numpy(zero_copy_only=False):
            tokens = (
                tokenize(word[:-1]) + punct_tokens[word[-1]]
                if word[-1] in punct_tokens
                else tokenize(word)
            )
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return _build_cache_entries(words, offsets, ids)

    def _encode_any(self, words: pa.Array) -> pa.RecordBatch:
        ids, counts = [], [[0]]
        for word_batch in batched(words.to_numpy(zero_copy_only=False), 256):
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return _build_cache_entries(words, np.cumsum(np.concatenate(counts)), ids)


def _build_cache_entries(
    words: pa.Array, offsets: Sequence[int], ids: list[int]
) -> pa.RecordBatch:
    id_lists = pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.int32)
    )
    return pa.record_batch({"word": words, "ids": id_lists})
