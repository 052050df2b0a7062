"""Vectorized tokenization of Arrow text batches into word hashes, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables that flag which byte values are word characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

# Matches UTF-8 spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
_WIDE_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.")
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """Flattened word arrays for a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``heads`` holds the first eight bytes of each word, packed into an integer.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    heads: np.ndarray

    def stems(self, size: int) -> TokenizedTexts:
        """Return the ``size``-byte prefix of each word longer than ``size``, which must be at most eight.

        Prefix hashes are not comparable with whole-word hashes.
        """
        word_indices = np.flatnonzero(self.lengths > size)
        prefixes = self.heads[word_indices] & _LOW_BYTES[size]
        return TokenizedTexts(
            splitmix64_finalize(prefixes),
            np.full(len(word_indices), size),
            np.searchsorted(word_indices, self.bounds),
            prefixes,
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each holding one ``column`` value plus up to ``max_bytes`` more."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch[start:end]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_words(text: bytes) -> int:
    """Count the words delimited by ASCII whitespace."""
    is_word_byte = np.frombuffer((b" " + text).translate(NON_SPACE), bool)
    return np.count_nonzero(is_word_byte[1:] > is_word_byte[:-1])


def split_words(texts: Sequence[bytes], alphabet: bytes = NON_SPACE) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``alphabet`` bytes and compute a 64-bit hash of each whole word."""
    data = b" ".join([b"", *texts, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2].copy()
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    text_bounds = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    prefixes = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = splitmix64_finalize(
        prefixes + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        word_indices = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[word_indices] + offset]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - offset, 8)]
        )
        hashes[word_indices] = splitmix64_finalize(hashes[word_indices] ^ chunks)
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return TokenizedTexts(hashes, lengths, text_bounds, prefixes)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize valid UTF-8 texts, ignoring case and punctuation."""
    lowercased = (
        text.replace("ß".encode(), b"ss") for text in encode_utf8(pc.utf8_lower(texts))
    )
    normalized = [
        (
            _WIDE_PUNCTUATION.sub(b" ", text)
            if 0xC2 in text or 0xE2 in text or 0xE3 in text
            else text
        )
        for text in lowercased
    ]
    return split_words(normalized, LETTERS_AND_DIGITS)


def to_lists(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. ``parts`` must not be empty."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def build_shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it is empty.
    """
    word_counts = np.diff(words.bounds)
    padding_offsets = np.arange(len(word_counts)) * (width - 1)
    padded_hashes = np.zeros(
        len(words.hashes) + len(word_counts) * (width - 1), np.uint64
    )
    padded_hashes[
        np.arange(len(words.hashes)) + np.repeat(padding_offsets, word_counts)
    ] = words.hashes
    shingles = np.zeros(len(padded_hashes) - (width - 1), np.uint64)
    for offset in range(width):
        shingles = (
            shingles * np.uint64(0xD1342543DE82EF95)
            + padded_hashes[offset : offset + len(shingles)]
        )
    shingles = splitmix64_finalize(shingles).view(np.int64)
    starts = words.bounds[:-1] + padding_offsets
    ends = starts + np.maximum(word_counts - (width - 1), word_counts > 0)
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
