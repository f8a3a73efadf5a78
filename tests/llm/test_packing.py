"""Tests for tokenization and packing, checked against the reference tokenizer and piece-by-piece best-two-fit."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    make_docs_df,
    with_conflicting_columns,
)
from wickline.llm.byte_bpe import BatchEncoder
from wickline.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from wickline.sources.scratch import create_local_df

FRAGMENTS = [
    *"ab1.'sé星🙂 \t\n\r\x1c\x85\xa0   　﻿",
    "  ",
    " the",
    "<|endoftext|>",
    "'ll",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_path(request.param).read_text()
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def brute_force_pack(lengths, capacity):
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        free_capacity = capacity - sum(sequence[:-1])
        candidates = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= free_capacity
        ]
        if len(sequence) > 1 and candidates:
            pair = max(candidates, key=lambda candidate: (sum(candidate), candidate))
            unpacked = sorted(
                (Counter([*unpacked, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        sequences.append(sorted(sequence))
    return sequences


def planned(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=10))
def test_histogram_plan_matches_brute_force_packing(counts):
    lengths = list(Counter(counts).elements())
    assert planned(lengths, 30) == brute_force_pack(lengths, 30)


def test_replacing_shortest_piece_uses_fewer_sequences_than_greedy_packing():
    assert planned([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(14)
    counts = {length: rng.randrange(10**9) for length in range(1, 1025)}
    plan = list(plan_sequences(counts, 1024))
    assert len(plan) < 5_000
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts


def test_sequences_contain_every_token_once_without_gaps(spark, scattered):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(200)),
        " a" * 63,
        " a" * 64,
        random_text(rng, 30_000),
    ]
    packed, baseline = (
        pack_pieces(tokenize_into_pieces(corpus(session, texts), capacity=64), 64)
        for session in (scattered, spark)
    )
    assert_same_rows(packed, baseline)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed))
    }
    pieces = records(packed.orderBy("doc_id", "piece"))
    assert sorted(sequences) == list(
        range(len(planned([piece["length"] for piece in pieces], 64)))
    )
    assert max(map(len, sequences.values())) == 64

    by_doc = defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append(piece)
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    for doc_id, text in enumerate(texts):
        parts = [
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            for piece in by_doc[doc_id]
        ]
        assert np.concatenate(parts).tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert all(len(part) == 64 for part in parts[1:])
        starts = accumulate(map(len, parts[:-1]), initial=0)
        assert [(piece["piece"], piece["start"]) for piece in by_doc[doc_id]] == list(
            enumerate(starts)
        )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, "a"), (1, "a"), (None, None)]), "ids", "length"
    )
    packed = pack_pieces(
        with_conflicting_columns(tokenize_into_pieces(docs), "offset", "row_no")
    )
    expected = [(1, 0, 0, "row_no"), (1, 0, 2, "row_no"), (None, 0, 4, "row_no")]
    assert_same_rows(
        packed.select("doc_id", "sequence_id", "offset", "row_no"), expected
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(tokenize_into_pieces(corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )
