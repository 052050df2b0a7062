"""Context-triggered piecewise hashing (fuzzy hashing): short fingerprints that stay similar when a text is edited.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise
hashing" (2006). The hash functions are custom, so fingerprints are not compatible with other tools.
"""

from __future__ import annotations

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WINDOW_BYTES = 7
_MIN_BLOCK_BYTES = 3
_SIGNATURE_LENGTH = 64
_HASH_RANGE = 1 << 64


def fingerprint(text: Column) -> Column:
    """Compute a fuzzy hash of ``text`` in the format ``block:fine:coarse``.

    Each signature has one character per chunk, with chunks of about ``block`` bytes in ``fine`` and
    twice that in ``coarse``. A rolling hash of the last seven bytes determines chunk boundaries, so
    an edit changes only the characters of the affected chunks. The block size grows with the text,
    and the chunks always cover all of it. Null is treated as empty text, whose fingerprint is
    ``3::``. The result depends only on the text.
    """

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data.as_py() or b"") for data in texts], pa.string()
        )

    return piecewise_hash(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score two fingerprints from 0 to 1, as one minus the normalized edit distance of their signatures.

    Only signatures with the same block size are compared, and the highest score is used. Returns 0 if
    the block sizes differ by more than a factor of two, 1 for equal fingerprints and null if either is null.
    """
    (left_block, left_fine, left_coarse), (right_block, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        when(left == right, 1.0)
        .when(
            left_block == right_block,
            greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_block == right_block * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_block * 2 == right_block, _edit_similarity(left_coarse, right_fine))
        .when(left_block != right_block, 0.0)
    )


def _parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(value, lit(":"), lit(part_number)) for part_number in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _compute_fingerprint(data: bytes) -> str:
    if not data:
        return f"{_MIN_BLOCK_BYTES}::"
    hashes = _rolling_hashes(data)[:-1]
    block_size = _MIN_BLOCK_BYTES
    while block_size * _SIGNATURE_LENGTH < len(data):
        block_size *= 2
    fine = _find_chunk_boundaries(hashes, block_size)
    coarse = _find_chunk_boundaries(hashes, 2 * block_size)
    while block_size > _MIN_BLOCK_BYTES and len(fine) < _SIGNATURE_LENGTH // 4:
        block_size //= 2
        fine, coarse = _find_chunk_boundaries(hashes, block_size), fine
    return f"{block_size}:{_compute_signature(data, fine)}:{_compute_signature(data, coarse)}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window that ends at each byte. Each step shifts one byte in and one out."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=1) >> 8 * (
        8 - _WINDOW_BYTES
    )
    return (windows + 1) * np.uint64(0x9E3779B97F4A7C15)


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> np.ndarray:
    return (hashes < _HASH_RANGE // block_size).nonzero()[0] + 1


def _compute_signature(data: bytes, boundaries: np.ndarray) -> str:
    """Hash each chunk to one character, merging adjacent chunks if repetitive text produces too many boundaries."""
    stride = len(boundaries) // (2 * _SIGNATURE_LENGTH) + 1
    chunks = pairwise([0, *boundaries[::stride].tolist(), len(data)])
    return "".join(
        [_ALPHABET[zlib.crc32(data[start:end]) % 64] for start, end in chunks]
    )
