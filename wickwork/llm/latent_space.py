"""Latent semantic analysis of TF-IDF passages using a distributed randomized SVD.

Texts are encoded as ``terms``: arrays of vocabulary ids, with 0 for out-of-vocabulary words. The SVD
is the single-pass Nyström variant from Halko, Martinsson and Tropp (2011). Each task multiplies the Gram
matrix of its passages by a thin random matrix, and Spark sums the partial products. Only that sum,
which has one row per term, is factorized on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwork.llm.word_runs import NgramIndex
from wickwork.llm.words import split_batches

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 8
_TERMS_PER_SUM = 32
_CACHE_BLOCK_ROWS = 512


class Passages:
    """Texts split into ``strides`` of 16 terms. A passage spans two strides, so adjacent passages overlap by half.

    For each passage, ``first`` is its first stride's index, ``text`` its text's index and ``start`` its word offset.
    """

    def __init__(self, texts: Sequence[np.ndarray]):
        stride_counts = np.array([max(2, -(-len(terms) // STRIDE)) for terms in texts])
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        padded_terms = np.zeros(stride_counts.sum() * STRIDE, np.int32)
        for offset, terms in zip((stride_offsets * STRIDE).tolist(), texts):
            padded_terms[offset : offset + len(terms)] = terms
        self.strides = padded_terms.reshape(-1, STRIDE)
        self.text = np.repeat(np.arange(len(texts)), stride_counts - 1)
        self.first = np.arange(len(self.text)) + self.text
        self.start = (self.first - stride_offsets[self.text]) * STRIDE

    def terms(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.hstack(
            [self.strides[self.first[indices]], self.strides[self.first[indices] + 1]]
        )

    def sums(self, term_values: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by ``term_values``."""
        stride_sums = _sum_rows(term_values, self.strides)
        return stride_sums[self.first] + stride_sums[self.first + 1]

    def add_gram_product(
        self, total: np.ndarray, idf: np.ndarray, weighted: np.ndarray
    ) -> None:
        """Add ``A.T @ A @ X`` to ``total``, where ``A`` has roughly unit-length TF-IDF rows and ``weighted = idf * X``."""
        projected = self.sums(weighted) / np.maximum(
            self.sums(np.square(idf)[:, None]), 1e-12
        )
        stride_sums = np.zeros((len(self.strides) + 1, weighted.shape[1]), np.float32)
        stride_sums[self.first] = projected
        stride_sums[self.first + 1] += projected

        # Tree-reduce each term's strides in groups of four, padding with the extra all-zero stride.
        positions = np.flatnonzero(self.strides)
        occurrences = np.sort(
            self.strides.ravel()[positions].astype(np.int64) << 32 | positions // STRIDE
        )
        terms = occurrences >> 32
        rows = occurrences & 0xFFFFFFFF
        values = stride_sums
        while len(terms):
            starts = np.flatnonzero(np.diff(terms, prepend=-1))
            counts = np.diff(starts, append=len(terms))
            group_counts = -(-counts // 4)
            padded_rows = np.full(4 * group_counts.sum() + 4, len(values) - 1)
            padded_rows[
                np.arange(len(terms))
                + np.repeat(
                    4 * (np.cumsum(group_counts) - group_counts) - starts, counts
                )
            ] = rows
            values = _sum_rows(values, padded_rows.reshape(-1, 4))
            terms = np.repeat(terms[starts], group_counts)
            is_reduced = np.repeat(group_counts == 1, group_counts)
            total[terms[is_reduced]] += (
                idf[terms[is_reduced], None] * values[:-1][is_reduced]
            )
            terms = terms[~is_reduced]
            rows = np.flatnonzero(~is_reduced)


def read_terms(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(terms, np.int32) for terms in batch["terms"].to_pylist()]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", matrix, matrix), 1e-24))[:, None]
    )


def inverse_document_frequencies(
    encoded_df: DataFrame, vocab_size: int, query_ngrams: NgramIndex
) -> np.ndarray:
    """Compute the smoothed IDF of every term over all documents. Term 0 (out of vocabulary) has zero weight.

    Occurrences within ``query_ngrams`` matches are excluded, so copies of a query do not lower the IDF of its own terms.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "terms"):
            for terms in query_ngrams.blanked(read_terms(batch)):
                doc_freqs[terms] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts_df = (
        encoded_df.select("terms")
        .mapInArrow(count_documents, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    doc_freqs = np.zeros(vocab_size)
    terms, totals = counts_df.toArrow().columns
    doc_freqs[terms.to_numpy()] = totals
    idf = np.log((encoded_df.count() + 2) / (doc_freqs + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def term_vectors(
    encoded_df: DataFrame, queries: Passages, idf: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Compute term embeddings: each term's row of the leading right singular vectors, scaled by its IDF.

    A passage's embedding is the sum of its term embeddings. The factorized matrix contains all corpus
    passages and the ``queries``. Both parts get equal total weight; otherwise the latent space would
    retain little of what distinguishes the queries.
    """
    sketch_width = min(rank + _OVERSAMPLING, len(idf))

    def apply_query_gram(matrix: np.ndarray) -> np.ndarray:
        total = np.zeros((len(idf), sketch_width))
        queries.add_gram_product(total, idf, (idf[:, None] * matrix).astype(np.float32))
        return total / len(queries.first)

    # One power iteration over just the queries refines the random projection without scanning the corpus.
    gaussian = np.random.default_rng(seed).standard_normal((len(idf), sketch_width))
    projection = np.linalg.qr(apply_query_gram(gaussian) + 0.1 * gaussian / len(idf)).Q
    sketch = apply_query_gram(projection) + _mean_gram_product(
        encoded_df, idf, projection
    )

    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    above_tolerance = eigenvalues > 1e-6 * max(eigenvalues.max(), 1e-30)
    basis = np.linalg.svd(
        sketch
        @ (eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])),
        full_matrices=False,
    ).U
    return np.ascontiguousarray(idf[:, None] * basis[:, :rank], np.float32)


def _mean_gram_product(
    encoded_df: DataFrame, idf: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ projection`` over all corpus passages, divided by the passage count."""
    broadcast_weights = encoded_df.sparkSession.sparkContext.broadcast(
        (idf, (idf[:, None] * projection).astype(np.float32))
    )

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idf_weights, weighted_projection = broadcast_weights.value
        total = np.zeros_like(weighted_projection)
        passage_count = 0
        for batch in split_batches(batches, "terms"):
            passages = Passages(read_terms(batch))
            passages.add_gram_product(total, idf_weights, weighted_projection)
            passage_count += len(passages.first)
        if passage_count:
            starts = np.arange(0, len(total), _TERMS_PER_SUM)
            rows = [total[start : start + _TERMS_PER_SUM].tobytes() for start in starts]
            yield pa.record_batch(
                {
                    "start": starts,
                    "rows": rows,
                    "passages": np.full(len(starts), passage_count),
                }
            )

    def merge_partial_products(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, passage_count = 0.0, 0
        for batch in batches:
            total += sum(
                np.frombuffer(rows.as_buffer(), np.float32).astype(float)
                for rows in batch["rows"]
            )
            passage_count += batch["passages"].sum().as_py()
        yield pa.record_batch(
            {"start": [key[0].as_py()], "rows": [(total / passage_count).tobytes()]}
        )

    partials_df = encoded_df.select("terms").mapInArrow(
        compute_partial_products, "start long, rows binary, passages long"
    )
    mean = np.zeros_like(projection)
    for start, rows in (
        partials_df.groupBy(col("start"))
        .applyInArrow(merge_partial_products, "start long, rows binary")
        .collect()
    ):
        mean[start : start + _TERMS_PER_SUM] = np.frombuffer(rows).reshape(
            -1, projection.shape[1]
        )
    broadcast_weights.destroy()
    return mean


def _sum_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``values[indices].sum(axis=1)`` in blocks small enough to stay in the CPU cache."""
    sums = np.zeros((len(indices), values.shape[1]), values.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        block_sums = sums[start : start + _CACHE_BLOCK_ROWS]
        for column in indices[start : start + _CACHE_BLOCK_ROWS].T:
            block_sums += values.take(column, axis=0)
    return sums
