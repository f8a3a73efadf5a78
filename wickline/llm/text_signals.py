"""Character, word and line counts used by the text quality rules."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    span_mask,
    is_duplicated,
    mix64,
    segment_ids,
    run_offsets,
    segment_sums,
)
from wickline.llm.tasks import Columns, with_computed_columns
from wickline.llm.text import Words, code_points, ngram_hashes, is_space, span_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are in SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of REPEAT_WORDS words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_letter_words": "words with a letter",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
}

_LETTER, _CAPITAL, _SYMBOL = 1, 2, 4


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    classes = _LETTER * np.char.isalpha(characters).view(np.uint8)
    classes[np.char.isupper(characters)] |= _CAPITAL
    classes[list(SYMBOLS.encode())] = _SYMBOL
    return classes


def _count_distinct(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = hashes + mix64(text_ids)
    order = np.argsort(keys)
    return np.bincount(
        text_ids[order[run_offsets(keys[order])[:-1]]], minlength=n_texts
    )


def _character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    codes, offsets = code_points(texts, before=" ")
    classes = _character_classes().take(codes)
    space_mask = is_space(codes)
    letter_mask = (classes & _LETTER) > 0
    # After filtering to letters and whitespace, each word containing a letter gives one space-to-letter transition.
    letter_or_space = letter_mask | space_mask
    first_letters = (
        np.diff(letter_mask[letter_or_space].view(np.int8), prepend=np.int8(0)) > 0
    )
    return {
        "word_chars": segment_sums(~space_mask, offsets),
        "n_symbols": segment_sums(classes == _SYMBOL, offsets),
        "n_letters": segment_sums(letter_mask, offsets),
        "n_capitals": segment_sums(classes == _LETTER | _CAPITAL, offsets),
        "n_letter_words": segment_sums(
            first_letters,
            np.append(0, np.cumsum(segment_sums(letter_or_space, offsets))),
        ),
    }


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    starts, _ = words.windows(REPEAT_WORDS)
    starts = starts[
        is_duplicated(
            ngram_hashes(hashes, REPEAT_WORDS)[starts] + mix64(text_ids[starts])
        )
    ]
    equals_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return {
        "n_words": words.counts,
        "n_repeat_words": segment_sums(
            span_mask(starts, starts + REPEAT_WORDS, len(hashes)), words.offsets
        ),
        "n_distinct_words": _count_distinct(hashes, text_ids, len(words.counts)),
        "n_stutters": np.bincount(
            text_ids[1:][equals_previous], minlength=len(words.counts)
        ),
    }


def _line_signals(words: Words) -> dict[str, np.ndarray]:
    bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    nonblank = np.flatnonzero(np.diff(np.searchsorted(words.starts, bounds)))
    text_ids = np.searchsorted(words.byte_offsets, bounds[nonblank], "right") - 1
    n_lines = np.bincount(text_ids, minlength=len(words.counts))
    n_unique = _count_distinct(
        span_hashes(words.data, bounds[nonblank], bounds[nonblank + 1]),
        text_ids,
        len(n_lines),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_unique}


def measure(texts: pa.Array) -> Columns:
    """Compute the `SIGNALS` columns. Words and lines are compared by 64-bit hash, and only within the same text."""
    words = Words.of(texts)
    signals = _character_signals(texts) | _word_signals(words) | _line_signals(words)
    return [signals[name] for name in SIGNALS]


def with_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the `SIGNALS` columns, computed over the full text. All counts are 0 for a null text."""
    return with_computed_columns(
        docs, measure, ["text"], ", ".join(f"{name} long" for name in SIGNALS)
    )
