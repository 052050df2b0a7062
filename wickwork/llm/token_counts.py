"""Byte-pair encoding (BPE) token counting using a heap and a linked list, without generating token ids."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# No piece contains a newline or a space after a non-space character, so pre-tokens can be encoded independently.
_PRETOKENIZE_PATTERN = re.compile(r" *[^ \n]+| +|\n")
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_WORD_LENGTH = 32
# The token count of this text changes under any case, width or whitespace normalization.
_PROBE_TEXT = "  The ﬁrst   ＡÅ\té 12345 <s> \U0001f9a9\r\n unbelievable "


def load_ranks(model_path: str) -> dict[str, int]:
    """Load the merge rank of each piece in a SentencePiece BPE model. Pieces with equal scores share a rank.

    Raises ``ValueError`` unless the model uses byte fallback and applies no normalization.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    if not all(map(_PRETOKENIZE_PATTERN.fullmatch, ranks)) or make_token_counter(ranks)(
        _PROBE_TEXT
    ) != len(model.encode(_PROBE_TEXT)):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalization"
        )
    return ranks


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full ``text``, excluding special tokens.

    The model defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. It is read only on the driver, and
    its fixed vocabulary is broadcast. Null or empty text has zero tokens, and there is no length
    limit. Rows are processed independently, so duplicates are preserved and empty input yields empty
    output. An existing ``n_tokens`` column is overwritten.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(path))

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = make_token_counter(broadcast_ranks.value)
        for texts in batches:
            yield pa.array([token_counter(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(make_valid_utf8("text")))


def make_token_counter(ranks: dict[str, int]) -> Callable[[str | None], int]:
    """Return a function that counts the tokens in a text, using a bounded cache of per-word counts."""

    class TokenCountCache(dict):
        def __missing__(self, pretoken: str) -> int:
            token_count = _count_bpe_tokens(pretoken, ranks)
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            if len(pretoken) <= _MAX_CACHED_WORD_LENGTH:
                self[pretoken] = token_count
            return token_count

    get_count = TokenCountCache().__getitem__
    return lambda text: (
        sum(
            map(
                get_count,
                _PRETOKENIZE_PATTERN.findall(" " + text.replace(_SPACE_MARK, " ")),
            )
        )
        if text
        else 0
    )


def _count_bpe_tokens(text: str, ranks: dict[str, int]) -> int:
    """Count tokens by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

    Symbols are identified by start offset; ``next_pos`` and ``prev_pos`` form a doubly linked list of offsets.
    """
    length, get_rank = len(text), ranks.get
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    heap = [
        (rank, pos, pos + 1, pos + 2)
        for pos in range(length - 1)
        if (rank := get_rank(text[pos : pos + 2])) is not None
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        merge_count += 1
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < length and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    if text.isascii():
        return length - merge_count
    unknown_chars = [
        char
        for pos, char in enumerate(text)
        if char not in ranks and next_pos[pos] == pos + 1
    ]
    return (
        length - len(unknown_chars) + len("".join(unknown_chars).encode()) - merge_count
    )
