"""Cross-document substring deduplication using super-k-mer partitioning (as in KMC 2, Deorowicz et al.).

A window is a fixed number of consecutive words. Its minimiser is the shorter n-gram within it that has the smallest
hash. Identical windows have the same minimiser, and adjacent windows usually share one. Adjacent windows that do are
shuffled to their minimiser's bucket as a single string (a super-k-mer), so the shuffle volume is about 3x the text
size instead of 13x for individual windows. Each bucket then sorts its windows and compares their words exactly.

Two measures limit bucket skew. Windows already identified as duplicates within their own input chunk are shuffled
without their text, and windows with a hot minimiser are partitioned by their own hash instead.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, xxhash64

from wickline.llm.arrays import (
    span_mask,
    is_duplicated,
    mix64,
    counts_to_offsets,
    segment_ids,
    chunk_slices,
    run_offsets,
    segment_sums,
)
from wickline.llm.tables import (
    select_texts_with_id,
    deduplicate_by_id,
    release_shuffles,
    temp_column_name,
    store,
)
from wickline.llm.tasks import (
    PORTION_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    map_chunks,
    with_computed_columns,
)
from wickline.llm.text import (
    Words,
    binary_array,
    flat_bytes,
    ngram_hashes,
    list_array,
    iter_text_chunks,
)
from wickline.session import get_shuffle_partitions
from wickline.sources.scratch import materialize

MAX_HOT_MINIMISERS = 2_000_000

# Buffer super-k-mers up to this size before encoding them, since larger payloads compress better.
_SEND_BUFFER_BYTES = 24 * 2**20
_SUPER_KMERS_PER_STEP = 50_000
# Minimum number of sampled windows needed to estimate a minimiser's load.
_MIN_SAMPLE_COUNT = 8
# Compression dictionary size, and the maximum count and byte length of the sampled windows used to train it.
_DICTIONARY_BYTES = 2**17
_EXAMPLES = 30_000
_EXAMPLE_BYTES = 512
# A bucket is processed in one step if its decoded size is at most this many bytes times its target window count.
_BYTES_PER_WINDOW = 32
_MASK = itemgetter(slice(4))


@dataclass(frozen=True)
class WindowConfig:
    """Window length and partitioning settings. Only `words` affects the result.

    `per_bucket` is the target number of distinct windows per bucket. Load is estimated by sampling one in
    `load_sampling` distinct windows across the corpus.
    """

    words: int = 13
    minimiser_words: int = 4
    per_bucket: int = 250_000
    load_sampling: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.words:
            raise ValueError(
                "a minimiser must have from one word to as many as a window"
            )


class _SuperKmers(NamedTuple):
    """Runs of `n_windows` consecutive windows from word `position` of a document. Known duplicates have empty text."""

    doc_id: np.ndarray
    position: np.ndarray
    n_windows: np.ndarray
    text: pa.Array


class _PayloadCodec:
    """Encodes super-k-mers as shuffle payloads and decodes them.

    A payload consists of a header, the texts as one compressed frame, and four metadata integers per super-k-mer. A
    larger corpus has more buckets and therefore fewer super-k-mers per payload, possibly just one. A shared dictionary
    keeps even these small payloads compressible.
    """

    # Header: a bitmask of which of the 32 metadata bytes are ever non-zero, and the number of super-k-mers.
    _HEAD = struct.Struct("<4sI")

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        self._decompress = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress

    @staticmethod
    def learn_dictionary(examples: list[bytes]) -> bytes:
        """Train a compression dictionary on the examples, or return an empty one if there is too little data."""
        if sum(map(len, examples)) < 4 * _DICTIONARY_BYTES:
            return b""
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, examples, k=32, d=6
        ).as_bytes()

    def pack(self, super_kmers: _SuperKmers, offsets: np.ndarray) -> list[bytes]:
        """Encode one payload for each segment of `super_kmers` delimited by `offsets`."""
        data, bounds = flat_bytes(super_kmers.text)
        metadata = (
            np.stack([*super_kmers[:3], np.diff(bounds)], axis=1)
            .astype("<i8")
            .view(np.uint8)
        )
        used_bytes = metadata.any(axis=0)
        mask, metadata = np.packbits(used_bytes).tobytes(), np.ascontiguousarray(
            metadata[:, used_bytes]
        )
        return [
            self._HEAD.pack(mask, stop - start)
            + self._compress(data[lo:hi])
            + metadata[start:stop].tobytes("F")
            for (start, lo), (stop, hi) in pairwise(
                zip(offsets.tolist(), bounds[offsets].tolist(), strict=True)
            )
        ]

    def unpacked_size(self, payload: bytes) -> int:
        """Return the decoded size of a payload in bytes."""
        _, count = self._HEAD.unpack_from(payload)
        return 32 * count + zstandard.frame_content_size(payload[self._HEAD.size :])

    def unpack(self, payloads: Iterable[bytes]) -> _SuperKmers:
        """Decode the super-k-mers of all payloads. Order is not preserved."""
        texts, metadata_blocks = [], []
        for mask, group in groupby(sorted(payloads, key=_MASK), _MASK):
            used_bytes = np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))
            byte_planes = []
            for payload in group:
                _, count = self._HEAD.unpack_from(payload)
                metadata_offset = len(payload) - count * len(used_bytes)
                texts.append(
                    self._decompress(payload[self._HEAD.size : metadata_offset])
                )
                byte_planes.append(
                    np.ndarray(
                        (len(used_bytes), count), np.uint8, payload, metadata_offset
                    )
                )
            packed_metadata = np.concatenate(byte_planes, axis=1).T
            metadata_blocks.append(np.zeros((len(packed_metadata), 32), np.uint8))
            metadata_blocks[-1][:, used_bytes] = packed_metadata
        *metadata, sizes = np.concatenate(metadata_blocks).view("<i8").T
        return _SuperKmers(
            *metadata,
            binary_array(
                np.frombuffer(b"".join(texts), np.uint8), counts_to_offsets(sizes)
            ),
        )


class _BucketPlan(NamedTuple):
    """Settings shared by all map tasks. `hot` holds the sorted minimisers that would each fill over 25% of a bucket."""

    n_buckets: int
    hot: np.ndarray
    dictionary: bytes


class _WindowBatch:
    """All windows in a batch of texts. `positions` gives each text's starting word offset within its document."""

    def __init__(
        self,
        width: int,
        doc_ids: np.ndarray,
        positions: np.ndarray | int,
        texts: pa.Array,
    ):
        self.width = width
        self.words = Words.of(texts)
        self.word_hashes = self.words.hashes()
        self.first_word, counts = self.words.windows(width)
        self.hashes = ngram_hashes(self.word_hashes, width)[self.first_word]
        self.text_no = segment_ids(counts)
        self.doc_id = doc_ids[self.text_no]
        self.position = self.first_word + np.repeat(
            positions - self.words.offsets[:-1], counts
        )

    def minimisers(self, width: int) -> np.ndarray:
        """Return the minimum hash over the `width`-word n-grams in each window."""
        min_hashes = ngram_hashes(self.word_hashes, width)
        for _ in range(self.width - width):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return min_hashes[self.first_word]

    def copies(self) -> np.ndarray:
        """Flag windows that also occur in a document with a smaller id. Hashes only select candidates to compare."""
        candidates = np.flatnonzero(is_duplicated(self.hashes))
        dup_mask = np.zeros(len(self.hashes), bool)
        if len(candidates):
            ranks = self._rank_sequences(self.first_word[candidates])
            min_doc_ids = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, ranks, self.doc_id[candidates])
            dup_mask[candidates] = self.doc_id[candidates] > min_doc_ids[ranks]
        return dup_mask

    def _rank_sequences(self, first_word: np.ndarray) -> np.ndarray:
        """Dense-rank windows by their exact words, so two windows share a rank if and only if they are identical."""
        word_indices = np.flatnonzero(
            span_mask(first_word, first_word + self.width, len(self.words.starts))
        )
        word_ids = (
            self.words.passages(word_indices, word_indices)
            .dictionary_encode()
            .indices.to_numpy()
        )
        window_word_ids = sliding_window_view(word_ids, self.width)[
            np.searchsorted(word_indices, first_word)
        ]
        sequences = binary_array(
            window_word_ids.ravel(), np.arange(len(window_word_ids) + 1) * self.width
        )
        return pc.rank(sequences, tiebreaker="dense").to_numpy().astype(np.int64)

    def runs(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of consecutive windows with equal keys."""
        offsets = run_offsets(self.text_no, *keys)
        return offsets[:-1], np.diff(offsets)

    def strings(
        self, run_starts: np.ndarray, n_windows: np.ndarray, dup_mask: np.ndarray
    ) -> _SuperKmers:
        """Build a super-k-mer for each run, omitting the text of known duplicates."""
        has_text = ~dup_mask[run_starts]
        first_word = self.first_word[run_starts[has_text]]
        data, bounds = flat_bytes(
            self.words.passages(
                first_word, first_word + n_windows[has_text] + self.width - 2
            )
        )
        text = binary_array(data, bounds[counts_to_offsets(has_text)])
        return _SuperKmers(
            self.doc_id[run_starts], self.position[run_starts], n_windows, text
        )


def _window_batches(
    width: int, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[_WindowBatch]:
    """Yield window batches for a chunk of documents. A very long document is split across several batches."""
    for chunk in iter_text_chunks(texts, PORTION_BYTES, width - 1):
        yield _WindowBatch(width, doc_ids.to_numpy(), chunk.position, chunk.texts)


def _sample_load(
    windows: WindowConfig, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    for batch in _window_batches(windows.words, doc_ids, texts):
        sampled = batch.hashes % windows.load_sampling == 0
        window_texts = batch.words.passages(
            batch.first_word[sampled], batch.first_word[sampled] + windows.words - 1
        )
        yield batch.minimisers(windows.minimiser_words)[sampled].view(
            np.int64
        ), window_texts


def _plan_buckets(texts: DataFrame, windows: WindowConfig, tasks: int) -> _BucketPlan:
    sample = map_chunks(
        texts, partial(_sample_load, windows), "minimiser long, window binary"
    ).distinct()
    loads = materialize(
        sample.groupBy("minimiser").agg(
            F.count("*").alias("count"), F.min("window").alias("example")
        )
    )
    total = loads.agg(F.sum("count")).first()[0] or 1
    n_buckets = tasks * math.ceil(
        total * windows.load_sampling / windows.per_bucket / tasks
    )
    hot = loads.filter(col("count") >= max(total / n_buckets / 4, _MIN_SAMPLE_COUNT))
    if hot.count() > MAX_HOT_MINIMISERS:
        hot = loads.filter(col("count") > total / MAX_HOT_MINIMISERS)
    minimisers = (
        hot.select("minimiser").toArrow()["minimiser"].to_numpy().view(np.uint64)
    )
    examples = (
        loads.filter(length("example") <= _EXAMPLE_BYTES)
        .orderBy(xxhash64("minimiser"))
        .limit(_EXAMPLES)
    )
    return _BucketPlan(
        n_buckets,
        np.sort(minimisers),
        _PayloadCodec.learn_dictionary(examples.toArrow()["example"].to_pylist()),
    )


def _route_super_kmers(
    windows: WindowConfig, hot: np.ndarray, batch: _WindowBatch
) -> tuple[np.ndarray, _SuperKmers]:
    """Group a batch's windows into super-k-mers and compute the hash that assigns each one to a bucket."""
    dup_mask = batch.copies()
    keys = batch.minimisers(windows.minimiser_words)
    if len(hot):
        keys = np.where(
            hot.take(np.searchsorted(hot, keys), mode="clip") == keys,
            batch.hashes,
            keys,
        )
    keys[dup_mask] = batch.doc_id[dup_mask]
    run_starts, n_windows = batch.runs(keys, dup_mask)
    return mix64(keys[run_starts]), batch.strings(run_starts, n_windows, dup_mask)


def _flush_send_buffer(
    codec: _PayloadCodec, buffer: list[pa.RecordBatch]
) -> Iterator[Columns]:
    """Flush the send buffer, producing one payload per bucket."""
    rows = pa.concat_batches(buffer)
    buffer.clear()
    order = np.argsort(rows["bucket"].to_numpy(), kind="stable")
    offsets = run_offsets(rows["bucket"].to_numpy()[order])
    for chunk in chunk_slices(np.diff(offsets), _SUPER_KMERS_PER_STEP):
        bounds = offsets[chunk.start : chunk.stop + 1]
        bucket_ids, *metadata, text = rows.take(order[bounds[0] : bounds[-1]]).columns
        super_kmers = _SuperKmers(*(column.to_numpy() for column in metadata), text)
        yield bucket_ids.take(bounds[:-1] - bounds[0]), codec.pack(
            super_kmers, bounds - bounds[0]
        )


def _emit_bucket_payloads(
    windows: WindowConfig, plan: _BucketPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    codec = _PayloadCodec(plan.dictionary)
    buffer = []
    buffered_bytes = 0
    doc_chunks = (chunk for batch in batches for chunk in iter_chunks(batch.columns))
    window_batches = chain.from_iterable(
        _window_batches(windows.words, *chunk) for chunk in doc_chunks
    )
    for hashes, super_kmers in map(
        partial(_route_super_kmers, windows, plan.hot), window_batches
    ):
        buffer.append(
            pa.record_batch(
                {
                    "bucket": (hashes % plan.n_buckets).astype(np.int32),
                    **super_kmers._asdict(),
                }
            )
        )
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= _SEND_BUFFER_BYTES:
            yield from _flush_send_buffer(codec, buffer)
            buffered_bytes = 0
    if buffer:
        yield from _flush_send_buffer(codec, buffer)


def _find_bucket_duplicates(
    windows: WindowConfig, codec: _PayloadCodec, payloads: Iterator[bytes]
) -> Iterator[Columns]:
    """Yield the word spans covered by a bucket's duplicate windows.

    A bucket that receives the same windows from many map tasks is processed incrementally. Each step carries forward
    only the windows not yet identified as duplicates.
    """
    buffer: list[bytes] = []
    next_payload = next(payloads, None)
    while next_payload is not None:
        remaining_bytes = max(
            _BYTES_PER_WINDOW * windows.per_bucket,
            sum(map(codec.unpacked_size, buffer)),
        )
        while next_payload is not None and remaining_bytes > 0:
            buffer.append(next_payload)
            remaining_bytes = remaining_bytes - codec.unpacked_size(next_payload)
            next_payload = next(payloads, None)
        super_kmers = codec.unpack(buffer)
        is_known_dup = pc.binary_length(super_kmers.text).to_numpy() == 0
        start = super_kmers.position[is_known_dup]
        yield super_kmers.doc_id[is_known_dup], start, start + super_kmers.n_windows[
            is_known_dup
        ] + windows.words - 1

        batch = _WindowBatch(
            windows.words, super_kmers.doc_id, super_kmers.position, super_kmers.text
        )
        dup_mask = batch.copies()
        run_starts, n_windows = batch.runs(dup_mask)
        is_dup_run = dup_mask[run_starts]
        start = batch.position[run_starts[is_dup_run]]
        yield batch.doc_id[run_starts[is_dup_run]], start, start + n_windows[
            is_dup_run
        ] + windows.words - 1
        if next_payload is not None:
            non_duplicates = batch.strings(
                run_starts[~is_dup_run], n_windows[~is_dup_run], dup_mask
            )
            buffer = codec.pack(
                non_duplicates, np.unique([0, len(non_duplicates.doc_id)])
            )


def _find_partition_duplicates(
    windows: WindowConfig, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    codec = _PayloadCodec(dictionary)
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"], strict=True)
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        yield from _find_bucket_duplicates(
            windows, codec, (payload.as_py() for _, payload in bucket_rows)
        )


def _find_duplicate_spans(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return word spans (`doc_id`, `start`, `end`) that cover all duplicate windows. Spans may overlap."""
    tasks = get_shuffle_partitions(texts.sparkSession)
    plan = _plan_buckets(texts, windows, tasks)
    mapper = partial(_emit_bucket_payloads, windows, plan)
    reducer = partial(_find_partition_duplicates, windows, plan.dictionary)
    # Sort first: map-side duplicate detection depends on row order, and a retried task must produce the same output.
    payloads = map_partitions(
        texts.sortWithinPartitions("doc_id"), mapper, "bucket int, parcel binary"
    )
    buckets = payloads.repartitionById(tasks, "bucket").sortWithinPartitions("bucket")
    spans = store(map_partitions(buckets, reducer, "doc_id long, start int, end int"))
    release_shuffles(texts.sparkSession)
    return spans.rows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove each word covered by a span, along with its trailing whitespace."""
    words = Words.of(texts)
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, end = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    remove_mask = span_mask(start, end, len(words.starts))

    doc = segment_ids(words.counts)
    runs = run_offsets(doc, remove_mask)
    start = runs[:-1][remove_mask[runs[:-1]]]
    end = runs[1:][remove_mask[runs[:-1]]]
    doc = doc[start]
    merged_spans = pa.StructArray.from_arrays(
        [start - words.offsets[doc], end - words.offsets[doc]], ["start", "end"]
    )

    line_feeds = words.byte_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], line_feeds[doc]
    )
    keep_mask = ~span_mask(words.starts[start], byte_ends, len(words.data))
    keep_mask[line_feeds] = False
    cleaned_texts = binary_array(
        words.data[keep_mask],
        counts_to_offsets(segment_sums(keep_mask, words.byte_offsets)),
    )
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        segment_sums(remove_mask, words.offsets),
        list_array(merged_spans, np.searchsorted(doc, np.arange(len(texts) + 1))),
    )


def remove_copied_passages(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are matched against the original input, and
    repeats within a single document are kept. Replaces `text`, and adds `n_words` (before removal), `n_removed`, and
    `removed_spans`, the half-open ranges of removed word indices. Whitespace between remaining words is preserved.

    A null text stays null, a text shorter than a window is unchanged, and texts are never truncated. Rows are
    deduplicated by id, keeping the row with the greatest text. Rows with a null id are excluded from matching and
    returned unchanged. Existing output columns are overwritten, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    spans_col = temp_column_name()
    duplicate_spans = _find_duplicate_spans(select_texts_with_id(docs), windows)
    doc_spans = duplicate_spans.groupBy("doc_id").agg(
        collect_list(F.struct("start", "end")).alias(spans_col)
    )
    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    return with_computed_columns(
        docs.join(doc_spans, "doc_id", "left"),
        _remove_spans,
        ["text", spans_col],
        schema,
    ).drop(spans_col)
