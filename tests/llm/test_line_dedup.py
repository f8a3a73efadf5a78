"""Tests for line deduplication against a brute-force reference that uses pairwise edit distances."""

import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
)
from wickline.llm.line_dedup import remove_repeated_lines, within_edit_distance
from wickline.llm.text import WHITESPACE


@cache
def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force(texts, max_edits, min_chars):
    def is_duplicate(left, right):
        return left == right or (
            min(len(left), len(right)) >= min_chars
            and levenshtein(left, right) <= max_edits
        )

    seen_lines, results = set(), []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            stripped = line.strip(WHITESPACE)
            if not stripped or not any(
                is_duplicate(stripped, seen_line) for seen_line in seen_lines
            ):
                output_lines.append(line)
            seen_lines |= {stripped} - {""}
        results.append("\n".join(output_lines))
    return results


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 6), (2, 5)])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    scattered, max_edits, min_chars
):
    rng = random.Random(6)
    lines = [
        "".join(rng.choices("aab🙂 ", k=rng.randrange(13))) for _ in range(500)
    ] + ["the common line"] * 250
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result = remove_repeated_lines(corpus(scattered, texts), max_edits, min_chars)
    assert collect_ordered_by_id(result, "text") == brute_force(
        texts, max_edits, min_chars
    )


def test_edge_case_texts_and_single_edit_anywhere_in_a_long_line(spark):
    long_line = random_text(random.Random(7), 10_000)
    one_edit_lines = [
        "é" + long_line,
        long_line[:-1],
        long_line[:30_000] + "#" + long_line[30_001:],
    ]
    two_edit_lines = ["#" + long_line + "#", long_line[:-2] + "##"]
    result = remove_repeated_lines(
        corpus(spark, [*EDGE_CASE_TEXTS, long_line, *one_edit_lines, *two_edit_lines])
    )
    assert collect_ordered_by_id(result, "text") == [
        *EDGE_CASE_TEXTS,
        long_line,
        "",
        "",
        "",
        *two_edit_lines,
    ]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    first = "Share this page\n\nShare this page"
    second = "news\n  Share this page!\r\n\nend"
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, first), (1, first), (2, second), (None, first)]),
        "n_lines",
        "line",
    )
    expected = [
        ("Share this page\n", 3, 1, "line"),
        ("news\n\nend", 4, 1, "line"),
        (first, 3, 0, "line"),
    ]
    assert (
        collect_ordered_by_id(
            remove_repeated_lines(docs), "text", "n_lines", "n_removed", "line"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus(spark, [])).isEmpty()
