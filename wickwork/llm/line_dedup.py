"""Deduplicate lines across documents, using two Bloom filters to reduce the shuffle.

Each line's hash sets a few bits in a *seen-once* filter, and bits that are set again are recorded in a
*seen-twice* filter. A line with any bit missing from the second filter is guaranteed to be unique. The
rest are duplicate candidates, and only they are shuffled to compute exact document counts and find
the first occurrence.

The filters are built in slices, so no task holds an entire filter. All bits for a hash fall in one
64-bit word, so a filter that is too large to broadcast can be probed with a join.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
)

from wickwork.llm.documents import (
    DOCUMENT_KEY_DDL,
    join_on_document_key,
    document_key,
    text_or_empty,
    unpack_row,
)
from wickwork.llm.words import encode_utf8, splitmix64_finalize, split_batches, to_lists
from wickwork.operators.shaping import MAX_BROADCAST_BYTES, join_lookup
from wickwork.session import ScratchDirectory, materialize, get_partition_count

_BITS_PER_LINE = 12
_BITS_PER_HASH = 3
_MAX_SLICE_WORDS = 1 << 19
_CANDIDATES_SCHEMA = f"{DOCUMENT_KEY_DDL}, key binary, line_numbers array<int>"


@dataclass(frozen=True)
class _BloomFilterLayout:
    """Dimensions of both Bloom filters: the number of slices and the number of 64-bit words per slice."""

    slices: int
    slice_words: int

    @classmethod
    def for_lines(cls, num_lines: int, min_slices: int) -> _BloomFilterLayout:
        num_words = num_lines * _BITS_PER_LINE // 64 + 1
        num_slices = max(min_slices, math.ceil(num_words / _MAX_SLICE_WORDS))
        return cls(num_slices, math.ceil(num_words / num_slices))

    @property
    def words(self) -> int:
        return self.slices * self.slice_words

    def locate(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and a row of its bit positions within that word."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        bits = (
            splitmix64_finalize(hashes)[:, None]
            >> np.arange(_BITS_PER_HASH, dtype=np.uint64) * 6
            & 63
        )
        return (hashes % self.words).astype(np.int64), bits.astype(np.int64)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    expected_lines: int | None = None,
    max_broadcast_bytes: int = 4 * MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing ASCII
    letters. Blank lines are always kept. ``keep_first`` also keeps a line's first occurrence in
    the document with the lowest id; null ids sort last, and the text hash breaks ties.

    A null or empty text counts as one blank line and is returned as empty; there is no length limit.
    Duplicate rows count as one document and all get the same result. Empty input returns no rows,
    and output columns replace existing columns of the same name. ``expected_lines`` sizes the filters
    and avoids a scan to count lines. An inaccurate estimate affects performance but never the result.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents")
    with ScratchDirectory(docs.sparkSession, "lines") as scratch:
        candidates_df = scratch.store(
            find_duplicate_candidates(docs, expected_lines, max_broadcast_bytes)
        )
        counts_df = candidates_df.groupBy("key").agg(
            count_distinct("identity").alias("documents"),
            F.min("identity").alias("first"),
        )
        duplicates_df = scratch.store(
            counts_df.filter(col("documents") >= min_documents).drop("documents")
        )
        num_to_keep = (lit(keep_first) & (col("identity") == col("first"))).cast("int")
        lines_to_drop = F.slice("line_numbers", num_to_keep + 1, size("line_numbers"))
        drops_by_doc = join_lookup(candidates_df, duplicates_df, ["key"]).groupBy(
            "identity"
        )
        drops_by_doc = materialize(
            drops_by_doc.agg(flatten(collect_set(lines_to_drop)).alias("dropped")),
            "dropped-lines",
        )

    @arrow_udf("text binary, n_lines long")
    def remove_lines_udf(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        results = map(
            _remove_lines, (text.as_py() or b"" for text in texts), dropped.to_pylist()
        )
        return pa.array(
            results,
            pa.struct([("text", pa.binary()), ("n_lines", pa.int64())]),
            size=len(texts),
        )

    cleaned_df = join_on_document_key(docs, drops_by_doc, "left").withColumn(
        "kept", remove_lines_udf(col("row.text").cast("binary"), "dropped")
    )
    return unpack_row(
        cleaned_df,
        text=col("kept.text").cast("string"),
        n_lines=col("kept.n_lines"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def find_duplicate_candidates(
    docs: DataFrame,
    expected_lines: int | None = None,
    max_broadcast_bytes: int = 4 * MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``line_numbers`` for each document and ``key`` that the Bloom filters flag as a possible duplicate.

    If the seen-twice filter exceeds ``max_broadcast_bytes``, it is probed with a sort-merge join.
    Lines are then shuffled as SHA-256 digests, which also replace their keys.
    """
    spark = docs.sparkSession
    if expected_lines is None:
        newline_count = octet_length(text_or_empty()) - octet_length(
            replace(text_or_empty(), lit("\n"))
        )
        expected_lines = docs.agg(F.sum(newline_count + 1)).first()[0] or 0
    layout = _BloomFilterLayout.for_lines(
        expected_lines, 8 * get_partition_count(spark)
    )
    filter_df = _build_duplicate_filter(docs, layout)
    texts_df = docs.select(document_key(), "text")

    if layout.words * 8 > max_broadcast_bytes:
        probes_df = texts_df.mapInArrow(
            lambda batches: _probe_duplicate_filter(batches, layout, None),
            f"{_CANDIDATES_SCHEMA}, word long, mask long",
        )
        words = filter_df.select(
            "slice", posexplode("words").alias("place", "bits")
        ).filter(col("bits") != 0)
        words = words.select(
            (col("slice") * layout.slice_words + col("place")).alias("word"), "bits"
        )
        candidates_df = probes_df.join(words.hint("merge"), "word").filter(
            col("bits").bitwiseAND(col("mask")) == col("mask")
        )
        return candidates_df.select("identity", "key", "line_numbers")

    full_filter = np.zeros((layout.slices, layout.slice_words), np.int64)
    for slice_id, words in zip(*filter_df.toArrow().columns):
        full_filter[slice_id.as_py()] = words.values
    broadcast_filter = spark.sparkContext.broadcast(full_filter.ravel())
    return texts_df.mapInArrow(
        lambda batches: _probe_duplicate_filter(
            batches, layout, broadcast_filter.value
        ),
        _CANDIDATES_SCHEMA,
    )


def _group_lines_by_key(text: bytes) -> dict[bytes, list[int]]:
    line_numbers: dict[bytes, list[int]] = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            line_numbers.setdefault(key, []).append(line_number)
    return line_numbers


def _build_duplicate_filter(docs: DataFrame, layout: _BloomFilterLayout) -> DataFrame:
    """Build the seen-twice filter as one row of ``words`` per ``slice``.

    Both per-batch filters are sparse, so they are shuffled as lists of set bit positions.
    """
    slice_bits = layout.slice_words * 64

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=16 << 20):
            word_indices, bits = layout.locate(
                [
                    key
                    for text in encode_utf8(batch["text"])
                    for key in _group_lines_by_key(text)
                ]
            )
            if not len(word_indices):
                continue
            positions, counts = np.unique(
                word_indices[:, None] * 64 + bits, return_counts=True
            )
            slice_ids, starts = np.unique(positions // slice_bits, return_index=True)
            positions = (positions % slice_bits).astype(np.int32)
            spans = [slice(*bounds) for bounds in pairwise([*starts, len(positions)])]
            seen_once = [positions[span] for span in spans]
            seen_twice = [positions[span][counts[span] > 1] for span in spans]
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "once": to_lists(seen_once),
                    "twice": to_lists(seen_twice),
                }
            )

    def merge_partial_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, slice_bits), bool)
        for batch in batches:
            positions, counts = np.unique(batch["once"].flatten(), return_counts=True)
            seen_twice[positions] |= seen_once[positions] | (counts > 1)
            seen_twice[batch["twice"].flatten().to_numpy()] = True
            seen_once[positions] = True
        words = np.packbits(seen_twice, bitorder="little").view("<i8")
        yield pa.record_batch({"slice": [key[0].as_py()], "words": to_lists([words])})

    partials_df = docs.select("text").mapInArrow(
        build_partial_filters, "slice long, once array<int>, twice array<int>"
    )
    return partials_df.groupBy("slice").applyInArrow(
        merge_partial_filters, "slice long, words array<long>"
    )


def _probe_duplicate_filter(
    batches: Iterator[pa.RecordBatch],
    layout: _BloomFilterLayout,
    seen_twice: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match ``seen_twice``. If it is None, yield every line's digest, word index and bitmask."""
    for batch in split_batches(batches, max_bytes=4 << 20):
        texts = enumerate(encode_utf8(batch["text"]))
        lines = [
            (row, key, line_numbers)
            for row, text in texts
            for key, line_numbers in _group_lines_by_key(text).items()
        ]
        word_indices, bits = layout.locate([key for _, key, _ in lines])
        masks = np.bitwise_or.reduce(1 << bits, axis=1)
        if seen_twice is None:
            lines = [
                (row, hashlib.sha256(key).digest(), line_numbers)
                for row, key, line_numbers in lines
            ]
        else:
            lines = list(compress(lines, seen_twice[word_indices] & masks == masks))
        if lines:
            rows, keys, line_numbers = zip(*lines)
            columns = {
                "identity": batch["identity"].take(list(rows)),
                "key": pa.array(keys, pa.binary()),
                "line_numbers": pa.array(line_numbers, pa.list_(pa.int32())),
            }
            yield pa.record_batch(
                columns
                | ({"word": word_indices, "mask": masks} if seen_twice is None else {})
            )


def _remove_lines(text: bytes, dropped: list[int] | None) -> tuple[bytes, int]:
    lines = text.split(b"\n")
    lines_to_drop = set(dropped or ())
    return b"\n".join(
        [
            line
            for line_number, line in enumerate(lines)
            if line_number not in lines_to_drop
        ]
    ), len(lines)
