"""Extract features for the two co-training views of a document: content and metadata."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from wickwork.llm.words import (
    TokenizedTexts,
    encode_utf8,
    distinct,
    split_normalized_words,
)

METADATA_COLUMNS = ("source", "lang", "n_chars")

_CATEGORY_BUCKETS = {"source": 32, "lang": 8}
_BYTE_CLASSES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    lambda byte: byte in b".,;:'\"()-",
    lambda byte: byte in b"!?",
    lambda byte: byte in b"#$%&*+/<=>@[\\]^_`{}~",
    lambda byte: byte == b"|",
    lambda byte: not byte.isascii(),
)
_CLASS_OF_BYTE = np.array(
    [
        [predicate(bytes([value])) for predicate in _BYTE_CLASSES]
        for value in range(256)
    ],
    float,
)
# Added to the denominator of every ratio so that very short texts do not produce extreme values.
_SMOOTHING_BYTES, _SMOOTHING_WORDS = 24, 4
# Stems pool word forms that are too rare to learn individually. Long texts contain most stems, so a
# stem only gets full weight if it is a prefix of at least one in every _WORDS_PER_STEM words.
_STEM_SIZES, _WORDS_PER_STEM = (4, 5, 6, 7), 200


def extract_terms(words: TokenizedTexts) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each text's term hashes (distinct words and full-weight stems) and their word-form signatures.

    A signature is the sum of the hashes of the text's distinct words that have the term, so it equals
    the word's hash when there is only one such word.
    """
    terms = [
        [distinct(words.hashes[start:end])] for start, end in pairwise(words.bounds)
    ]
    signatures = [doc_terms.copy() for doc_terms in terms]
    deduped_hashes = np.zeros_like(words.hashes)
    for start, end in pairwise(words.bounds):
        hashes, first_indices = np.unique(words.hashes[start:end], return_index=True)
        deduped_hashes[start + first_indices] = hashes
    for size in _STEM_SIZES:
        stems = words.stems(size)
        word_hashes = deduped_hashes[words.lengths > size]
        for doc_terms, doc_signatures, word_count, (start, end) in zip(
            terms, signatures, np.diff(words.bounds), pairwise(stems.bounds)
        ):
            order = start + np.argsort(stems.hashes[start:end])
            hashes, first_indices, counts = np.unique(
                stems.hashes[order], return_index=True, return_counts=True
            )
            is_frequent = counts * _WORDS_PER_STEM >= word_count
            doc_terms.append(hashes[is_frequent])
            doc_signatures.append(
                np.add.reduceat(word_hashes[order], first_indices)[is_frequent]
            )
    return tuple(
        [np.concatenate(parts).view(np.int64) for parts in parts_by_doc]
        for parts_by_doc in (terms, signatures)
    )


def build_content_features(
    texts: pa.Array, vocabularies: Sequence[pd.Index]
) -> list[np.ndarray]:
    """Build a matrix per vocabulary with one row per text: character and word ratios, then term weights in [0, 1]."""
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encode_utf8(texts)
        ]
    )
    char_ratios = (
        byte_counts
        @ _CLASS_OF_BYTE
        / (byte_counts.sum(axis=1, keepdims=True) + _SMOOTHING_BYTES)
    )

    words = split_normalized_words(texts)
    hashes, lengths, bounds, _ = words
    word_counts = np.diff(bounds)
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)
    adjacent_repeat_docs = doc_indices[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    short_word_docs = doc_indices[lengths <= 3]
    long_word_docs = doc_indices[lengths > 12]
    class_counts = [
        np.bincount(indices, minlength=len(texts))
        for indices in (adjacent_repeat_docs, short_word_docs, long_word_docs)
    ]
    duplicate_counts = word_counts - [
        len(distinct(hashes[start:end])) for start, end in pairwise(bounds)
    ]
    word_ratios = np.column_stack([*class_counts, duplicate_counts]) / (
        word_counts[:, None] + _SMOOTHING_WORDS
    )

    merged_vocab = reduce(pd.Index.union, vocabularies, pd.Index([], dtype=np.int64))
    stem_counts = sum(
        _term_counts(words.stems(size), merged_vocab) for size in _STEM_SIZES
    )
    term_weights = _term_counts(
        words, merged_vocab
    ) + stem_counts * _WORDS_PER_STEM / np.maximum(word_counts[:, None], 1)
    return [
        np.hstack(
            [
                char_ratios,
                word_ratios,
                term_weights[:, merged_vocab.get_indexer(vocab)].clip(max=1),
            ]
        )
        for vocab in vocabularies
    ]


def _term_counts(words: TokenizedTexts, vocabulary: pd.Index) -> np.ndarray:
    term_indices = vocabulary.get_indexer(words.hashes.view(np.int64))
    matched = np.flatnonzero(term_indices >= 0)
    counts = np.zeros((len(words.bounds) - 1, len(vocabulary)), np.float32)
    np.add.at(
        counts,
        (np.searchsorted(words.bounds, matched, "right") - 1, term_indices[matched]),
        1,
    )
    return counts


def build_metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Build a row of non-lexical features per document: sizes, line layout, compression ratio, source and language."""
    codec = pa.Codec("zstd", 1)

    def extract_layout_features(
        text: bytes, declared_length: int | None
    ) -> list[float]:
        line_lengths = list(map(len, text.split(b"\n")))
        smoothed_size = len(text) + _SMOOTHING_BYTES
        log_sizes = np.log1p(
            [
                max(declared_length or 0, 0),
                len(line_lengths),
                max(line_lengths),
                len(text) / len(line_lengths),
            ]
        )
        return [
            *log_sizes,
            max(line_lengths) / smoothed_size,
            len(codec.compress(text)) / smoothed_size,
            text.count(b" ") / smoothed_size,
        ]

    columns = [
        np.array(
            list(
                map(
                    extract_layout_features,
                    encode_utf8(batch["text"]),
                    batch["n_chars"].to_pylist(),
                )
            )
        )
    ]
    for name, num_buckets in _CATEGORY_BUCKETS.items():
        columns.append(
            np.eye(num_buckets)[
                [zlib.crc32(value) % num_buckets for value in encode_utf8(batch[name])]
            ]
        )
    return np.hstack(columns)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as one binary value, which Spark transfers much faster than an array."""
    return pa.array([row.tobytes() for row in matrix.astype(np.float32)], pa.binary())


def unpack_rows(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize one or more values produced by :func:`pack_rows` into a matrix."""
    rows = values.cast(pa.binary(values[0].as_buffer().size))
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    width = rows.type.byte_width
    return np.frombuffer(
        rows.buffers()[1].slice(rows.offset * width, len(rows) * width), "f4"
    ).reshape(len(rows), -1)
