"""Vectorized word tokenization and n-gram hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from flatworth.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_string_array,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordOffsets:
    """Byte offsets of the words in a batch of texts.

    Text ``i`` is ``data[text_bounds[i]:text_bounds[i + 1]]`` and contains the words with indices
    ``bounds[i]:bounds[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``. If given, ``translation_table`` is
    applied to the bytes before tokenizing.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        self.text_bounds, self.data = from_string_array(texts)
        if translation_table:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation_table), np.uint8
            )
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words, ignoring text boundaries."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)
