"""Detect verbatim and paraphrased benchmark contamination in a corpus using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and embedded in a shared latent
space (see ``latent_space``). Passages with high cosine similarity become candidates. Passages that
share n-grams with an item (see ``word_runs``) are also candidates, because the similarity of even an
exact copy drops as the surrounding text and the benchmark grow. A candidate is confirmed as a leak
if it contains the item's rare words and either preserves much of its word order or includes its answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wickwork.llm.documents import (
    DOCUMENT_KEY_DDL,
    join_on_document_key,
    document_key,
    unpack_row,
)
from wickwork.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    inverse_document_frequencies,
    read_terms,
    term_vectors,
    normalize_rows,
)
from wickwork.llm.whole_items import (
    WholeItemIndex,
    answer_window_size,
    has_unspaced_script,
)
from wickwork.llm.word_runs import NgramIndex
from wickwork.llm.words import TokenizedTexts, split_normalized_words, split_batches
from wickwork.session import (
    ScratchDirectory,
    create_local_dataframe,
    materialize,
    release_memory,
)

_LEAKS_SCHEMA = f"{DOCUMENT_KEY_DDL}, item_id long, word_offset long, cosine double, coverage double, has_answer boolean"
_LEAK_FIELDS = {
    "item_id": "int64",
    "word_offset": "int64",
    "cosine": "f8",
    "coverage": "f8",
    "has_answer": "bool",
}
_SUFFIX_WORDS = 5
_COSINE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds. Fractions are relative to one item passage: 32 words, or the whole item if shorter.

    A candidate either reaches ``min_cosine`` in a ``rank``-dimensional space or shares ``min_words``
    words with the passage in matching trigrams, as every verbatim copy does. Its surrounding text
    must contain ``min_weight`` of the passage's IDF weight. Their longest common subsequence must
    then be at least ``min_words`` long and cover ``min_coverage`` of the passage, or only
    ``min_answered_coverage`` if the item's answer is nearby. Items shorter than ``min_words``
    require an exact match.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_weight: float = 0.4
    min_coverage: float = 0.5
    min_answered_coverage: float = 0.3
    min_words: int = 6
    block_bytes: int = 1 << 20
    seed: int = 0


class _BenchmarkIndex(NamedTuple):
    """The latent space, plus each benchmark passage's terms, unit vector and item metadata (id, length, answer)."""

    idf: np.ndarray
    term_vectors: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray
    items: list[tuple[int | None, int, np.ndarray]]
    runs: NgramIndex


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per leaked ``doc_id`` and ``item_id`` pair, with the offset and scores of the best match.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last five words. Case and punctuation are ignored. The benchmark is broadcast in blocks of about
    ``block_bytes``, and each block is matched against the full text of every document.

    Items shorter than ``min_words``, including single words, and items in scripts without spaces are
    matched exactly and in full. These matches have a null ``cosine``, and their ``word_offset`` counts
    each character of an unspaced script as one word.

    Null or empty texts and items never match, and there is no length limit. Null ids are preserved
    and duplicate rows are reported once. Ties resolve to the first match. An empty corpus or
    benchmark returns no rows, and extra columns are ignored.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0]
        or 0
    )
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    leak_dfs = [create_local_dataframe(docs.sparkSession, _LEAKS_SCHEMA)]
    exact_match_dfs = []
    for block in range(num_blocks):
        table = (
            items_df.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        word_counts = np.diff(split_normalized_words(table["text"]).bounds)
        has_min_words = word_counts >= settings.min_words
        needs_exact_match = (~has_min_words & (word_counts > 0)) | has_unspaced_script(
            table["text"]
        )
        if has_min_words.any():
            leak_dfs.append(
                _search_benchmark_block(docs, table.filter(has_min_words), settings)
            )
            release_memory()
        if needs_exact_match.any():
            exact_match_dfs.append(
                _search_exact_matches(docs, table.filter(needs_exact_match))
            )
    leaks = reduce(DataFrame.union, leak_dfs + exact_match_dfs)
    if exact_match_dfs:
        rank_window = Window.partitionBy("identity", "item_id").orderBy(
            desc("coverage"), "word_offset", desc("cosine")
        )
        leaks = (
            leaks.withColumn("place", row_number().over(rank_window))
            .where(col("place") == 1)
            .drop("place")
        )
    return leaks.select("identity.doc_id", "*")


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, preserving all columns."""
    return unpack_row(join_on_document_key(docs, leaks.select("identity"), "left_anti"))


def _search_benchmark_block(
    docs: DataFrame, items: pa.Table, settings: LeakSettings
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    questions, answers = split_normalized_words(items["text"]), split_normalized_words(
        items["answer"]
    )
    vocabulary = sc.broadcast(pd.Index(np.union1d(questions.hashes, answers.hashes)))
    questions, answers = _encode_words(questions, vocabulary.value), _encode_words(
        answers, vocabulary.value
    )
    queries = Passages(questions)
    ngram_index = NgramIndex(queries.terms(slice(None)))
    item_metadata = [
        (item_id, len(question), answer if len(answer) else question[-_SUFFIX_WORDS:])
        for item_id, question, answer in zip(
            items["item_id"].to_pylist(), questions, answers
        )
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = _encode_words(
                split_normalized_words(batch["text"]), vocabulary.value
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "terms": [terms.tobytes() for terms in texts],
                }
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "terms"):
            if leaks := _find_leaks_in_texts(
                read_terms(batch), _BenchmarkIndex(*broadcast_index.value), settings
            ):
                yield _build_leak_batch(batch, leaks)

    with ScratchDirectory(docs.sparkSession, "decontamination") as scratch:
        texts_df = docs.select(document_key(), make_valid_utf8("text").alias("text"))
        encoded_df = scratch.store(
            texts_df.mapInArrow(encode, f"{DOCUMENT_KEY_DDL}, terms binary")
        )
        idf = inverse_document_frequencies(
            encoded_df, len(vocabulary.value) + 1, ngram_index
        )
        embeddings = term_vectors(
            encoded_df, queries, idf, settings.rank, settings.seed
        )
        vectors = normalize_rows(queries.sums(embeddings))
        passage_metadata = [item_metadata[text_idx] for text_idx in queries.text]
        broadcast_index = sc.broadcast(
            (
                idf,
                embeddings,
                queries.terms(slice(None)),
                vectors,
                passage_metadata,
                ngram_index,
            )
        )
        return materialize(
            encoded_df.mapInArrow(search, _LEAKS_SCHEMA).distinct(), "leaks"
        )


def _search_exact_matches(docs: DataFrame, items: pa.Table) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (WholeItemIndex(items), items["item_id"].to_pylist())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in split_batches(batches):
            leaks = {}
            for text_idx, item_idx, start, has_answer in index.copies(batch["text"]):
                leaks.setdefault(
                    (text_idx, item_ids[item_idx]),
                    dict(
                        zip(
                            _LEAK_FIELDS,
                            (item_ids[item_idx], start, None, 1.0, has_answer),
                        )
                    ),
                )
            if leaks:
                yield _build_leak_batch(batch, leaks)

    texts_df = docs.select(document_key(), make_valid_utf8("text").alias("text"))
    return materialize(texts_df.mapInArrow(search, _LEAKS_SCHEMA).distinct(), "leaks")


def _build_leak_batch(
    batch: pa.RecordBatch, leaks: dict[tuple[int, int | None], dict]
) -> pa.RecordBatch:
    leak_batch = pa.RecordBatch.from_pylist(
        list(leaks.values()), pa.schema(_LEAK_FIELDS)
    )
    return leak_batch.add_column(
        0, "identity", batch["identity"].take([text_idx for text_idx, _ in leaks])
    )


def _encode_words(words: TokenizedTexts, vocabulary: pd.Index) -> list[np.ndarray]:
    terms = (vocabulary.get_indexer(words.hashes) + 1).astype(np.int32)
    return [terms[start:end] for start, end in pairwise(words.bounds)]


def _find_candidates(
    passages: Passages, index: _BenchmarkIndex, settings: LeakSettings
) -> Iterator[tuple[int, int, float]]:
    """Yield sorted ``(passage, query, cosine)`` for pairs with shared n-grams, or high similarity and word overlap."""
    vectors = normalize_rows(passages.sums(index.term_vectors))
    weights = index.idf[index.terms]
    # Lower the threshold for items shorter than a stride, which are only a small part of any matching passage.
    thresholds = settings.min_cosine * np.sqrt(
        np.minimum(np.count_nonzero(index.terms, axis=1) / STRIDE, 1), dtype="f4"
    )
    batch_size = _COSINE_BATCH_SIZE // len(thresholds) + 1
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ index.vectors.T
        hits = np.flatnonzero(cosines >= thresholds)
        candidates = [
            index.runs.overlaps(
                passages.terms(slice(start, start + batch_size)),
                min(settings.min_words, STRIDE),
            )
        ]
        for chunk in np.array_split(hits, len(hits) // 4096 + 1):
            rows, queries = np.divmod(chunk, len(thresholds))
            query_terms = index.terms[queries]
            is_shared = np.zeros((len(chunk), PASSAGE_WORDS), bool)
            for term in passages.terms(start + rows).T:
                is_shared |= query_terms == term[:, None]
            has_min_overlap = (
                weights[queries] * (is_shared - settings.min_weight / 2)
            ).sum(axis=1) >= 0
            candidates.append(chunk[has_min_overlap])
        pairs = np.unique(np.concatenate(candidates))
        rows, queries = np.divmod(pairs, len(thresholds))
        yield from zip(
            (start + rows).tolist(), queries.tolist(), cosines.flat[pairs].tolist()
        )


def _find_leaks_in_texts(
    texts: list[np.ndarray], index: _BenchmarkIndex, settings: LeakSettings
) -> dict[tuple[int, int | None], dict]:
    """Return the best confirmed match for each ``(text index, item id)`` pair."""
    passages, leaks = Passages(texts), {}
    for passage_idx, query_idx, cosine in _find_candidates(passages, index, settings):
        text_idx = int(passages.text[passage_idx])
        start = int(passages.start[passage_idx])
        item_id, item_length, answer = index.items[query_idx]
        query_terms = index.terms[query_idx][index.terms[query_idx] > 0].tolist()
        context_terms = texts[text_idx][
            max(start - STRIDE, 0) : start + PASSAGE_WORDS + STRIDE
        ].tolist()
        if (
            index.idf[list({*query_terms} & {*context_terms})].sum()
            < settings.min_weight * index.idf[list({*query_terms})].sum()
        ):
            continue
        lcs_length = longest_common_subsequence(query_terms, context_terms)
        window_size = answer_window_size(item_length, len(answer))
        has_answer = _contains_ngram(
            texts[text_idx][max(start - window_size, 0) : start + window_size], answer
        )
        coverage = lcs_length / len(query_terms)
        required_coverage = (
            settings.min_answered_coverage if has_answer else settings.min_coverage
        )
        if lcs_length >= settings.min_words and coverage >= required_coverage:
            best_match = leaks.get((text_idx, item_id))
            if best_match is None or coverage > best_match["coverage"]:
                leaks[text_idx, item_id] = dict(
                    zip(
                        _LEAK_FIELDS,
                        (item_id, start, round(cosine, 3), coverage, has_answer),
                    )
                )
    return leaks


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term in filter(position_masks.__contains__, right):
        matches = unmatched & position_masks[term]
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _contains_ngram(terms: np.ndarray, ngram: np.ndarray) -> bool:
    return any(
        np.array_equal(terms[start : start + len(ngram)], ngram)
        for start in np.flatnonzero(terms == ngram[0])
    )
