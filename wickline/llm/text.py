"""Text batches as flat arrays, avoiding a Python object per word or n-gram."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges

WHITESPACE = " \t\n\v\f\r"

_SPACE = re.compile(rb"\s")
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are in `WHITESPACE`."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def flat_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of the texts, each wrapped in `before` and `after`. Nulls become empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        values = pc.binary_join_element_wise(prefix, values, suffix, separator)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark strings may contain, with U+FFFD."""
    raw = texts.cast(pa.large_binary())
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text and text.decode(errors="replace") for text in raw.to_pylist()],
            pa.large_string(),
        )


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase the texts using Unicode case mapping."""
    return pc.utf8_lower(sanitize_utf8(texts))


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Like `flat_bytes`, but return code points instead of bytes."""
    wrapped = [
        before + text + after for text in sanitize_utf8(texts).fill_null("").to_pylist()
    ]
    return np.frombuffer(
        "".join(wrapped).encode("utf-32-le"), "<u4"
    ), counts_to_offsets([len(text) for text in wrapped])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of a flat array to an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of a flat array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    offsets = counts_to_offsets(block_counts)
    block_starts = np.repeat(starts - 8 * offsets[:-1], block_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, block_counts) - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTES[np.minimum(remaining, 8)]
    sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA)),
        ]
    )
    return np.diff(sums[offsets])


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` items."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


class TextChunk(NamedTuple):
    """A chunk of text starting at word index `position`. `repeated` is its leading overlap with the previous chunk."""

    position: int
    texts: pa.Array
    repeated: pa.Array | None


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int, overlap: int
) -> Iterator[TextChunk]:
    """Split a batch holding a single long text into chunks of about `chunk_bytes` bytes that share `overlap` words.

    Every window of `overlap` + 1 words falls in exactly one chunk. Any other batch is yielded unsplit.
    """
    if len(texts) != 1 or (pc.binary_length(texts)[0].as_py() or 0) <= chunk_bytes:
        yield TextChunk(0, texts, None)
        return
    data = texts[0].as_buffer()
    position, start, overlap_text = 0, 0, b""
    while start < len(data):
        end = (
            space.start()
            if (space := _SPACE.search(data, start + chunk_bytes))
            else len(data)
        )
        chunk = overlap_text + data[start:end].to_pybytes()
        yield TextChunk(
            position,
            pa.array([chunk]),
            pa.array([overlap_text]) if overlap_text else None,
        )
        words = chunk.split()
        n_consumed = max(len(words) - overlap, 0)
        position = position + n_consumed
        start = end
        overlap_text = b" ".join(words[n_consumed:])


class Words(NamedTuple):
    """A tokenized batch of texts. Words are byte spans of `data`, in which every text is followed by a newline."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> Words:
        """Tokenize the texts on the bytes matched by `is_separator`, which must include the newline."""
        data, byte_offsets = flat_bytes(texts, after=b"\n")
        boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window of `width` words within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the bytes from each word index in `first` through the corresponding one in `last`, inclusive."""
        sizes = self.ends[last] - self.starts[first]
        return binary_array(
            self.data[concat_ranges(self.starts[first], sizes)],
            counts_to_offsets(sizes),
        )
