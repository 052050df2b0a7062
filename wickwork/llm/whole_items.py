"""Exact matching for benchmark items unsuited to word-count scoring: short items and those written without spaces."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wickwork.llm.latent_space import PASSAGE_WORDS
from wickwork.llm.words import TokenizedTexts, split_normalized_words

_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class WholeItemIndex:
    """Index of benchmark items by word sequence. In scripts without spaces, each character counts as a word."""

    def __init__(self, items: pa.Table):
        words = _tokenize_multilingual(items["text"])
        self._numbers: dict[bytes, list[int]] = {}
        for item_index, (start, end) in enumerate(pairwise(words.bounds)):
            self._numbers.setdefault(words.hashes[start:end].tobytes(), []).append(
                item_index
            )
        answers = _tokenize_multilingual(items["answer"])
        self._answers = [
            answers.hashes[start:end] for start, end in pairwise(answers.bounds)
        ]

        # For each length in words, store the hashes of the item prefixes and complete items of that length.
        self._levels: list[tuple[pd.Index, pd.Index]] = []
        starts, lengths = words.bounds[:-1], np.diff(words.bounds)
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(lengths.max(initial=0)):
            starts, keys, lengths = [
                array[lengths > offset] for array in (starts, keys, lengths)
            ]
            keys = keys * _HASH_MULTIPLIER + words.hashes[starts + offset]
            self._levels.append(
                (
                    pd.Index(np.unique(keys)),
                    pd.Index(np.unique(keys[lengths == offset + 1])),
                )
            )

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int, int, bool]]:
        """Yield each exact match's text index, item index, word offset and whether the answer, if any, is nearby."""
        words = _tokenize_multilingual(texts)
        # Insert a 0 sentinel after each text so that matches cannot cross text boundaries.
        hashes = np.insert(words.hashes, words.bounds[1:], 0)
        bounds = words.bounds + np.arange(len(words.bounds))
        starts = np.arange(len(hashes))
        keys = np.zeros(len(hashes), np.uint64)
        for length, (prefix_hashes, item_hashes) in enumerate(self._levels, 1):
            keys = keys * _HASH_MULTIPLIER + hashes[starts + length - 1]
            matches_prefix = prefix_hashes.get_indexer(keys) >= 0
            starts = starts[matches_prefix]
            keys = keys[matches_prefix]
            if not len(starts):
                break
            match_starts = starts[item_hashes.get_indexer(keys) >= 0]
            for text_index, start in zip(
                (np.searchsorted(bounds, match_starts, "right") - 1).tolist(),
                match_starts.tolist(),
            ):
                for item_index in self._numbers.get(
                    hashes[start : start + length].tobytes(), ()
                ):
                    answer = self._answers[item_index]
                    window_size = answer_window_size(length, len(answer))
                    window = hashes[
                        max(start - window_size, bounds[text_index]) : min(
                            start + window_size, bounds[text_index + 1]
                        )
                    ]
                    yield text_index, item_index, start - int(
                        bounds[text_index]
                    ), answer.tobytes() in window.tobytes()


def answer_window_size(item_words: int, answer_words: int) -> int:
    """Return the number of words to search before and after an item for its answer."""
    return 2 * (item_words + answer_words) + PASSAGE_WORDS


def has_unspaced_script(texts: pa.ChunkedArray) -> np.ndarray:
    """Return whether each text contains characters from a script written without spaces between words."""
    return (
        pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN)
        .fill_null(False)
        .to_numpy()
    )


def _tokenize_multilingual(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    unpunctuated = pc.replace_substring_regex(texts, r"\p{P}", " ")
    return split_normalized_words(
        pc.replace_substring_regex(unpunctuated, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
