"""Exact index of the term trigrams in a set of passages, independent of term weights and the latent space."""

from __future__ import annotations

import numpy as np
import pandas as pd

NGRAM_SIZE = 3

_FILTER_BITS = 20


class NgramIndex:
    """Inverted index from n-grams to their positions in ``queries``, which are zero-padded rows of up to 32 terms."""

    def __init__(self, queries: np.ndarray):
        query_indices, positions = np.nonzero(queries[:, NGRAM_SIZE - 1 :])
        hashes = _hash_ngrams(queries)[query_indices, positions]
        order = np.argsort(hashes)
        unique_hashes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._runs = pd.Index(unique_hashes)
        self._owners = query_indices[order]
        self._query_count = len(queries)
        self._masks = ((1 << NGRAM_SIZE) - 1 << positions[order]).astype(np.uint32)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_filter_indices(unique_hashes)] = True

    def overlaps(self, passages: np.ndarray, min_words: int) -> np.ndarray:
        """Return flat indices into a passage-by-query matrix where shared n-grams cover at least ``min_words`` query words."""
        positions, ngram_ids = self._find(passages)
        counts = self._counts[ngram_ids]
        posting_indices = np.arange(counts.sum()) + np.repeat(
            self._starts[ngram_ids] - (np.cumsum(counts) - counts), counts
        )
        passage_indices = np.repeat(
            positions // (passages.shape[1] - NGRAM_SIZE + 1), counts
        )
        pairs, pair_indices = np.unique(
            passage_indices * self._query_count + self._owners[posting_indices],
            return_inverse=True,
        )
        coverage_masks = np.zeros(len(pairs), np.uint32)
        np.bitwise_or.at(coverage_masks, pair_indices, self._masks[posting_indices])
        return pairs[np.bitwise_count(coverage_masks) >= min_words]

    def blanked(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return ``texts`` with every term that belongs to an indexed n-gram masked to 0."""
        padding = np.zeros(NGRAM_SIZE, np.int32)
        terms = np.concatenate([part for text in texts for part in (text, padding)])
        terms[self._find(terms)[0][:, None] + np.arange(NGRAM_SIZE)] = 0
        starts = np.cumsum([0, *(len(text) + len(padding) for text in texts)]).tolist()
        return [terms[start : start + len(text)] for start, text in zip(starts, texts)]

    def _find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat positions and ids of the indexed n-grams found in ``terms``."""
        hashes = _hash_ngrams(terms).ravel()
        positions = np.flatnonzero(self._filter.take(_filter_indices(hashes)))
        ngram_ids = self._runs.get_indexer(hashes[positions])
        return positions[ngram_ids >= 0], ngram_ids[ngram_ids >= 0]


def _hash_ngrams(terms: np.ndarray) -> np.ndarray:
    """Hash each n-gram along the last axis."""
    terms, ngram_count = terms.astype(np.uint64), terms.shape[-1] - NGRAM_SIZE + 1
    hashes = np.zeros((*terms.shape[:-1], ngram_count), np.uint64)
    for offset in range(NGRAM_SIZE):
        hashes += terms[..., offset : offset + ngram_count]
        hashes *= np.uint64(0xD1342543DE82EF95)
    return hashes


def _filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FILTER_BITS).view(np.int64)
