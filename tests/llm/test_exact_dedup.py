"""Tests for exact deduplication against a brute-force reference that groups by full text, ignoring whitespace."""

import random
from collections import defaultdict

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from wickline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    group_info = {
        doc_id: (min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    }
    return [
        (*group_info[doc_id], group_info[doc_id][0] == doc_id)
        for doc_id in range(len(texts))
    ]


def test_groups_and_identities_are_independent_of_block_partitioning(spark, scattered):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab \n", k=rng.randrange(16))) for _ in range(600)]
    texts += (
        ["aaaa aaaa aaaa"] * 300
        + ["a" * size for size in range(17)]
        + ["éa", "é a", "aé", None, "a\x00"]
    )
    results = [
        exact_duplicates(corpus(session, texts), block_bytes=2)
        for session in (spark, scattered)
    ]
    assert collect_ordered_by_id(
        results[1], "keep_id", "group_size", "kept"
    ) == brute_force(texts)
    assert_same_rows(*results)


def test_edge_case_texts_and_long_texts_differing_only_at_the_end(spark):
    long_text = random_text(random.Random(2), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", " \t"),
        long_text + "x",
        long_text[:-1] + "x",
        "a b",
        "ab",
    ]
    result = exact_duplicates(corpus(spark, texts), block_bytes=2**17)
    assert collect_ordered_by_id(
        result, "keep_id", "group_size", "kept"
    ) == brute_force(texts)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "ab"),
        (3, "c"),
        (3, "a  b"),
        (None, "ab"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "kept", "identity")
    expected = [
        (-5, -5, 2, True),
        (3, 3, 1, True),
        (2**62, -5, 2, False),
        (None, None, 1, True),
    ]
    assert_same_rows(exact_duplicates(docs).drop("identity"), expected)
    deduplicated_df = drop_exact_duplicates(docs)
    assert collect_ordered_by_id(deduplicated_df, "text", "kept") == [
        ("a b", "kept"),
        ("c", "kept"),
        ("ab", "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(corpus(spark, [])).isEmpty()
