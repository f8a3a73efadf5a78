"""Shingle sets, their MinHash sketches, and the comparison of sketches inside a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from wickline.llm.tasks import Columns
from wickline.llm.text import Words, binary_array, flat_bytes, ngram_hashes, list_array

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, signature binary, parity binary"
# A tile is one block of a bucket's members, or two blocks that are compared with each other.
TILE_KEY = ("bucket", "low_block", "high_block")
TILE_MEMBER_COLUMNS = (*TILE_KEY, "block", "doc_id", "component")

# Tells for pairs of row numbers which of them pass.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SIGNATURE_MISS_RATE = 1e-8
_PARITY_BITS_PER_SHINGLE = 4
_SHINGLES_IN_CACHE = 32_768


@dataclass(frozen=True)
class MinHash:
    """Documents are near copies if they share `percent` of their distinct shingles of `shingle_words` words.

    A pair with the similarity s shares none of the bands with a chance of (1 - s^band_size)^bands. By default that
    is one in four million at the threshold, and one in a billion at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes positive")

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @cached_property
    def least_agreement(self) -> int:
        """The number of equal minima below which a pair at the threshold practically never falls."""
        n = self.n_hashes
        hit = self.percent
        miss = 100 - self.percent
        chances = accumulate(
            math.comb(n, k) * hit**k * miss ** (n - k) / 100**n for k in range(n + 1)
        )
        return next(
            k for k, at_most in enumerate(chances) if at_most > _SIGNATURE_MISS_RATE
        )

    def is_similar(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether two sets with `sizes` elements together, and `shared` in common, reach the threshold."""
        return 100 * shared >= self.percent * (sizes - shared)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes, and their offsets."""
        words = Words.of(texts)
        is_capital = (words.data >= ord("A")) & (words.data <= ord("Z"))
        hashes = words._replace(
            data=words.data | (is_capital.view(np.uint8) << 5)
        ).hashes()
        # Padding makes one shingle of a text with too few words.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        shingles = ngram_hashes(hashes, self.shingle_words)[
            concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        distinct = run_offsets(segment_ids(counts), shingles)[:-1]
        return shingles[distinct], np.searchsorted(distinct, offsets)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each set's minimum under each of the universal hash functions a * x + b mod 2^32, with a odd."""
        factors, summands = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        minima = np.zeros((len(sizes), self.n_hashes), np.uint32)
        for part in chunk_slices(sizes[filled], _SHINGLES_IN_CACHE):
            sets = filled[part]
            values = shingles[offsets[sets[0]] : offsets[sets[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[sets] - offsets[sets[0]]
            hashed = np.empty_like(values)
            least = np.empty((self.n_hashes, len(sets)), np.uint32)
            for factor, summand, row in zip(factors | 1, summands, least, strict=True):
                np.multiply(values, factor, out=hashed)
                hashed += summand
                np.minimum.reduceat(hashed, starts, out=row)
            minima[sets] = least.T
        return minima

    def sketch(self, texts: pa.Array) -> Columns:
        """The columns of `SKETCH`.

        `digest` identifies the whole set, `buckets` has a key per band, and `signature` a byte of each minimum. In
        `parity`, whose length is a power of two, each shingle has flipped one bit.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        rows = np.arange(len(offsets))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        minima = mix64(
            self._minima(shingles, offsets)
            + np.arange(self.n_hashes, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = minima.reshape(-1, self.band_size).sum(axis=1).view(np.int64)

        n_bits = 2 ** np.ceil(
            np.log2(np.maximum(sizes * _PARITY_BITS_PER_SHINGLE, 64))
        ).astype(np.int64)
        bit_offsets = counts_to_offsets(n_bits)
        flipped = np.repeat(bit_offsets[:-1], sizes) + (
            (shingles >> 32).view(np.int64) & np.repeat(n_bits - 1, sizes)
        )
        parity = np.packbits(
            np.bincount(flipped, minlength=bit_offsets[-1]).astype(np.uint8) & 1
        )
        return (
            sizes,
            digests,
            list_array(buckets, rows * self.bands),
            binary_array(minima.astype(np.uint8).ravel(), rows * self.n_hashes),
            binary_array(parity, bit_offsets // 8),
        )

    def exact_test(self, texts: pa.Array) -> PairPredicate:
        """A test of whether pairs of these texts are similar, by their full sets."""
        distinct = texts.dictionary_encode()
        shingles, offsets = self.shingle_sets(distinct.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        set_no = distinct.indices.to_numpy()

        def test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = np.stack([set_no[left], set_no[right]], axis=1)
            shared = [
                len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                for one, other in pairs
            ]
            return self.is_similar(np.array(shared), sizes[pairs].sum(axis=1))

        return test

    def confirm(self, left: pa.Array, right: pa.Array) -> Columns:
        """Whether each pair of texts is similar."""
        return [
            self.exact_test(pa.concat_arrays([left, right]))(
                *np.arange(2 * len(left)).reshape(2, -1)
            )
        ]


class Sketches:
    """The sketches of a batch of rows, for ruling out pairs without their texts."""

    def __init__(self, minhash: MinHash, batch: pa.RecordBatch):
        self._minhash = minhash
        self._sizes = batch["n_shingles"].to_numpy()
        self._signatures = flat_bytes(batch["signature"])[0].reshape(
            -1, minhash.n_hashes
        )
        parity, offsets = flat_bytes(batch["parity"])
        self._parity = parity.view(np.uint64)
        self._starts = offsets // 8
        self._widths = np.diff(offsets) // 8

    @property
    def tests(self) -> list[PairPredicate]:
        """What a similar pair passes, the cheapest first."""
        return [self._sizes_allow, self._signatures_agree, self._parities_allow]

    def _sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        one, other = self._sizes[left], self._sizes[right]
        return self._minhash.is_similar(np.minimum(one, other), one + other)

    def _signatures_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        equal = self._signatures.take(left, axis=0) == self._signatures.take(
            right, axis=0
        )
        return equal.sum(axis=1, dtype=np.uint16) >= self._minhash.least_agreement

    def _parities_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Every differing bit proves a shingle that only one side has. The wider side is folded to fit the other."""
        widths = np.minimum(self._widths[left], self._widths[right])
        offsets = counts_to_offsets(widths)
        differing = np.zeros(offsets[-1], np.uint64)
        for side in (left, right):
            differing ^= self._parity[concat_ranges(self._starts[side], widths)]
            folds = self._widths[side] // widths
            for fold in range(1, folds.max()):
                wide = np.flatnonzero(folds > fold)
                source = concat_ranges(
                    self._starts[side[wide]] + fold * widths[wide], widths[wide]
                )
                differing[concat_ranges(offsets[wide], widths[wide])] ^= self._parity[
                    source
                ]
        sizes = self._sizes[left] + self._sizes[right]
        return self._minhash.is_similar(
            (sizes - segment_sums(np.bitwise_count(differing), offsets)) // 2, sizes
        )


def filter_pairs(
    tests: Sequence[PairPredicate], left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that pass all tests."""
    for test in tests:
        if len(left):
            passed = test(left, right)
            left, right = left[passed], right[passed]
    return left, right


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows that are sorted by tile, so that no tile is split between batches, and give the tiles' offsets."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        offsets = run_offsets(*(rows[name].to_numpy() for name in TILE_KEY))
        held = [rows.slice(offsets[-2])]
        if offsets[-2]:
            yield rows.slice(0, offsets[-2]), offsets[:-1]
    for rows in held:
        yield rows, np.array([0, len(rows)])


def _find_matching_pairs(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    tests: Sequence[PairPredicate],
    merging: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of a tile that lie in different components and pass the tests.

    In each step, the next row of every tile is compared with the rows behind it. With `merging`, a pair that passes
    unites its components, so a tile gives fewer pairs than it has rows.
    """
    first, end = offsets[:-1], offsets[1:]
    low_end = first + segment_sums(
        rows["block"].to_numpy() == rows["low_block"].to_numpy(), offsets
    )
    first_partner = np.where(low_end < end, low_end, first)
    components = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    group = np.unique(
        segment_ids(end - first) * len(rows) + components, return_inverse=True
    )[1]
    for step in range((low_end - first).max(initial=1)):
        tiles = np.flatnonzero(first + step < low_end)
        pivot = first[tiles] + step
        start = np.maximum(first_partner[tiles], pivot + 1)
        left = np.repeat(pivot, end[tiles] - start)
        right = concat_ranges(start, end[tiles] - start)
        apart = group[left] != group[right]
        left, right = filter_pairs(tests, left[apart], right[apart])
        if merging and len(left):
            joined, chosen = np.unique(group[right], return_index=True)
            left, right = left[chosen], right[chosen]
            renamed = np.arange(len(rows))
            renamed[joined] = group[left]
            group = renamed[group]
        yield left, right


def _spanning_forest(
    rows: pa.RecordBatch, offsets: np.ndarray, tests: Sequence[PairPredicate]
) -> Columns:
    """The lower and the higher id of each link."""
    pairs = np.hstack(list(_find_matching_pairs(rows, offsets, tests, merging=True)))
    return list(np.sort(rows["doc_id"].to_numpy()[pairs], axis=0))


def propose_links(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each tile, a spanning forest of the pairs that the sketches don't rule out."""
    for rows, offsets in _rebatch_by_tile(batches):
        yield _spanning_forest(rows, offsets, Sketches(minhash, rows).tests)


def doubtful_members(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """The members of each tile that are in any pair that the sketches don't rule out."""
    for rows, offsets in _rebatch_by_tile(batches):
        doubtful = np.zeros(len(rows), bool)
        for left, right in _find_matching_pairs(
            rows, offsets, Sketches(minhash, rows).tests, merging=False
        ):
            doubtful[left] = doubtful[right] = True
        yield rows.select(TILE_MEMBER_COLUMNS).filter(doubtful).columns


def _first_shared_bucket_predicate(rows: pa.RecordBatch) -> PairPredicate:
    """A test that a pair passes only in the first of the buckets that it shares."""
    keys = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
    here = rows["bucket"].to_numpy()
    return (
        lambda left, right: keys[left, (keys[left] == keys[right]).argmax(axis=1)]
        == here[left]
    )


def settle_links(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each tile of members with their texts, a spanning forest of the pairs that are similar."""
    for rows, offsets in _rebatch_by_tile(batches):
        tests = [
            _first_shared_bucket_predicate(rows),
            *Sketches(minhash, rows).tests,
            minhash.exact_test(rows["text"]),
        ]
        yield _spanning_forest(rows, offsets, tests)
