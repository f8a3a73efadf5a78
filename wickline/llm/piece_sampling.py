"""SentencePiece segmentation sampling for subword regularization (Kudo, 2018), with lossless decoding.

A text's lattice has an edge for every piece that matches at each position. Forward filtering sums the weights of all
paths up to each position. Backward sampling then draws pieces one at a time from the end, each in proportion to the
weight of the paths through it, which gives an exact sample from the distribution over segmentations.

Each random number is derived by hashing the row's key and the position in its text, so a row's segmentation is
deterministic regardless of partitioning, batching or task retries.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
)
from wickline.llm.tasks import PORTION_BYTES, Columns, with_computed_columns
from wickline.llm.text import (
    binary_array,
    flat_bytes,
    is_continuation,
    list_array,
    sanitize_utf8,
)

MODEL_FILE = "piece_bpe_32k.model"
ALPHA = 0.2

_SPACE_MARK = "▁"
_NO_PIECE = -1
_DEAD_END, _ROOT = 0, 1
# Words in a batch are processed in lockstep, one byte per step. That is slow for the rare very long word, so words
# above this size are handled separately.
_LONG_WORD_BYTES = 128


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE scores (negated ranks) to log probabilities using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return -np.log(ranks * np.sum(1 / ranks))


class PieceLattice:
    """The vocabulary of a SentencePiece model with byte fallback, indexed for building lattices over UTF-8 bytes.

    Texts are not normalized, apart from the model's leading space, so that decoding is lossless.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        self._prefix = (
            b" "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
            else b""
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(): piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        }
        tokens = [b""] * len(processor)
        for token, piece in [
            *ids.items(),
            *((bytes([byte]), piece) for byte, piece in enumerate(self._byte_ids)),
        ]:
            tokens[piece] = token
        self._spellings = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens])

        vocab_log_probs = _log_probabilities(
            np.array(processor.get_score(list(ids.values())))
        )
        self.log_probabilities = np.full(len(processor), vocab_log_probs.min())
        self.log_probabilities[list(ids.values())] = vocab_log_probs
        self._index_suffixes(ids, tokens)
        self._build_trie(ids)

    def _index_suffixes(self, ids: dict[bytes, int], tokens: list[bytes]) -> None:
        """Index each piece's suffixes, so that the longest piece ending at a position identifies all the others."""
        chains = [
            [
                piece,
                *(
                    ids[token[start:]]
                    for start in range(1, len(token))
                    if token[start:] in ids
                ),
            ]
            for piece, token in enumerate(tokens)
        ]
        for token, piece in ids.items():
            if token.decode()[-1].encode() not in ids:
                chains[piece].append(self._byte_ids[token[-1]])
        self._chain_sizes = np.array([len(chain) for chain in chains])
        self._chain_starts = counts_to_offsets(self._chain_sizes)
        self._chains = np.array(
            [piece for chain in chains for piece in chain], np.int32
        )

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}, key=len
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._piece_at = np.array(
            [_NO_PIECE, *(ids.get(prefix, _NO_PIECE) for prefix in prefixes)], np.int32
        )
        self._children = np.zeros(
            256 * len(self._piece_at), np.min_scalar_type(len(prefixes))
        )
        self._children[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ] = [*nodes.values()][1:]
        self._inside_a_piece = np.zeros(256 * 256, bool)
        self._inside_a_piece[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each byte of the words. Only byte fallback pieces can end mid-character."""
        longest = self._byte_ids[data]
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        byte_idx = np.flatnonzero(~is_continuation(data))
        node = np.full(len(byte_idx), _ROOT)
        while len(byte_idx):
            node = self._children[256 * node + data[byte_idx]].astype(np.int64)
            piece = self._piece_at[node]
            matched = np.flatnonzero(piece != _NO_PIECE)
            longest[byte_idx[matched]] = piece[matched]
            active = np.flatnonzero((node != _DEAD_END) & has_next[byte_idx])
            byte_idx = byte_idx[active] + 1
            node = node[active]
        return longest

    def _filter_forward(
        self, longest: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths from a word's start to each of its lattice positions.

        Positions for word w start at offsets[w] + w, which is the position before its first byte.
        """
        sizes = np.diff(offsets)
        edge_sizes = self._sizes[self._chains]
        weights = log_weights[self._chains]
        forward = np.zeros(offsets[-1] + len(sizes))
        for word in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            start, end = offsets[word : word + 2]
            forward[start + word : end + word + 1] = self._filter_one(
                longest[start:end], log_weights
            )
            sizes[word] = 0
        by_size = np.argsort(-sizes, kind="stable")
        n_words = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        word_starts = offsets[by_size]
        for depth, count in enumerate(n_words):
            byte_idx = word_starts[:count] + depth
            position = byte_idx + by_size[:count] + 1
            piece = longest[byte_idx]
            n_edges = self._chain_sizes[piece]
            edges = concat_ranges(self._chain_starts[piece], n_edges)
            path_scores = (
                forward[np.repeat(position, n_edges) - edge_sizes[edges]]
                + weights[edges]
            )
            forward[position] = np.logaddexp.reduceat(
                path_scores, np.cumsum(n_edges) - n_edges
            )
        return forward

    def _filter_one(self, longest: np.ndarray, log_weights: np.ndarray) -> list[float]:
        """Run the equivalent of `_filter_forward` on a single long word."""
        edges = {}
        for piece in np.unique(longest).tolist():
            chain = self._chains[
                self._chain_starts[piece] : self._chain_starts[piece + 1]
            ]
            edges[piece] = list(
                zip(
                    self._sizes[chain].tolist(),
                    log_weights[chain].tolist(),
                    strict=True,
                )
            )
        forward = [0.0]
        for piece in longest.tolist():
            path_scores = [forward[-size] + weight for size, weight in edges[piece]]
            max_score = max(path_scores)
            forward.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in path_scores]))
            )
        return forward

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Return the piece ids of one segmentation per text, sampled in proportion to `probability ** alpha`."""
        prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", self._prefix)
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(prefixes, texts.cast(pa.binary()), b"")
        )
        # Split the lattice into independent words wherever two adjacent bytes never occur together in a piece.
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = ~(
            self._inside_a_piece[256 * data[:-1].astype(np.uint16) + data[1:]]
            | is_continuation(data[1:])
        )
        splits[text_offsets] = True
        bounds = np.flatnonzero(splits)
        words_per_text = np.diff(np.searchsorted(bounds, text_offsets))
        rng_states = np.repeat(
            mix64(seeds) - text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
            words_per_text,
        )
        rng_states += bounds[:-1].view(np.uint64) * GOLDEN_GAMMA
        piece_by_end = np.empty(len(data), np.int32)
        for chunk in chunk_slices(np.diff(bounds), PORTION_BYTES):
            start, end = bounds[[chunk.start, chunk.stop]]
            chunk_bounds = bounds[chunk.start : chunk.stop + 1] - start
            piece_by_end[start:end] = self._sample_words(
                data[start:end], chunk_bounds, rng_states[chunk], alpha
            )
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        ids = list_array(piece_by_end[ends], np.searchsorted(ends, text_offsets))
        return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def _sample_words(
        self, data: np.ndarray, bounds: np.ndarray, rng_states: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Run forward filtering once per distinct word, then sample each occurrence with its own random stream."""
        encoded = binary_array(data, bounds).dictionary_encode()
        word_data, word_offsets = flat_bytes(encoded.dictionary)
        longest = self._longest_pieces(word_data, word_offsets)
        log_weights = alpha * self.log_probabilities
        forward = self._filter_forward(longest, word_offsets, log_weights)
        word_ids = encoded.indices.to_numpy().astype(np.int64)

        def sample_piece(occurrence: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            """Sample the last piece of the first `remaining` bytes of each word occurrence."""
            random_bits = mix64(
                rng_states[occurrence] + remaining.view(np.uint64) * GOLDEN_GAMMA
            )
            end = word_offsets[word_ids[occurrence]] + remaining
            return self._draw(
                longest[end - 1],
                end + word_ids[occurrence],
                (random_bits >> 11) * 2.0**-53,
                forward,
                log_weights,
            )

        return self._sample_backward(bounds, sample_piece)

    def _sample_backward(
        self, bounds: np.ndarray, sample_piece: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Return the sampled piece ending at each byte, or `_NO_PIECE` if none ends there."""
        piece_by_end = np.full(bounds[-1], _NO_PIECE, np.int32)
        sizes = np.diff(bounds)
        occurrence = np.flatnonzero(sizes <= _LONG_WORD_BYTES)
        remaining = sizes[occurrence]
        while len(occurrence):
            piece_by_end[bounds[occurrence] + remaining - 1] = piece = sample_piece(
                occurrence, remaining
            )
            remaining = remaining - self._sizes[piece]
            occurrence = occurrence[remaining > 0]
            remaining = remaining[remaining > 0]
        # For long words, sample a piece at every position in one vectorized call, then backtrack from the end.
        for long_word in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            remaining = sizes[long_word]
            pieces = sample_piece(
                np.full(remaining, long_word), np.arange(1, remaining + 1)
            )
            while remaining:
                piece_by_end[bounds[long_word] + remaining - 1] = piece = pieces[
                    remaining - 1
                ]
                remaining -= self._sizes[piece]
        return piece_by_end

    def _draw(
        self,
        longest: np.ndarray,
        place: np.ndarray,
        uniform: np.ndarray,
        forward: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Select a piece ending at each lattice position in `place` by inverse CDF sampling with `uniform`."""
        sampled = longest.copy()
        piece = longest
        edge = self._chain_starts[longest]
        remaining_edges = self._chain_sizes[longest] - 1
        pending = np.arange(len(place))
        while len(pending):
            uniform = uniform - np.exp(
                forward[place - self._sizes[piece]]
                + log_weights[piece]
                - forward[place]
            )
            active = np.flatnonzero((uniform >= 0) & (remaining_edges > 0))
            pending = pending[active]
            place = place[active]
            uniform = uniform[active]
            edge = edge[active] + 1
            remaining_edges = remaining_edges[active] - 1
            sampled[pending] = piece = self._chains[edge]
        return sampled

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping control ids, null elements and out-of-range ids."""
        flat_ids = ids.flatten().fill_null(_NO_PIECE).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._sizes))
        data, offsets = flat_bytes(
            self._spellings.take(pa.array(flat_ids, mask=~in_vocab))
        )
        decoded = binary_array(
            data,
            offsets[
                counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        stripped = pc.binary_replace_slice(decoded, 0, len(self._prefix), b"")
        texts = pc.if_else(pc.starts_with(decoded, self._prefix), stripped, decoded)
        return sanitize_utf8(pc.if_else(ids.is_valid(), texts, None))


@lru_cache(maxsize=1)
def _lattice_for(model: bytes) -> PieceLattice:
    return PieceLattice(model)


def _read_model(model_file: str | None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ).read_bytes()


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    alpha: float = ALPHA,
    seed: int = 0,
    key: Column | str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add `ids`, a sampled segmentation of the full text that `decode_pieces` decodes losslessly.

    With `alpha` set to 0, all segmentations are equally likely; higher values favor the most likely one. Use a
    different `seed` for each training epoch. `model_file` defaults to `MODEL_FILE` under $TOKENIZER_DIR. With
    `verify`, the ids are also decoded, and a `lossless` column reports whether the round trip reproduced the text.

    A null text produces null, and an empty text produces an empty array. Rows with the same key and text get the same
    ids, even if the key is null. Output columns overwrite input columns of the same name. Empty input returns no rows.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be finite and not negative")
    model = _read_model(model_file)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> Columns:
        lattice = _lattice_for(model)
        ids = lattice.sample(texts, seeds.to_numpy(), alpha)
        return (
            [ids, pc.equal(lattice.decode(ids).fill_null(""), texts.fill_null(""))]
            if verify
            else [ids]
        )

    schema = "ids array<int>, lossless boolean" if verify else "ids array<int>"
    return with_computed_columns(
        docs, encode_batch, ["text", xxhash64(lit(seed).cast("long"), key)], schema
    )


def decode_pieces(rows: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    A null array decodes to null. Control ids, null elements and out-of-range ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. An existing `decoded` column is overwritten, and empty input returns no rows.
    """
    model = _read_model(model_file)
    return with_computed_columns(
        rows, lambda ids: [_lattice_for(model).decode(ids)], ["ids"], "decoded string"
    )
