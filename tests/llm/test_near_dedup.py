"""Tests for near-duplicate detection, checked against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from wickline.llm.components import connected_components
from wickline.llm.minhash import (
    MinHash,
    Sketches,
    filter_pairs,
    propose_links,
    settle_links,
)
from wickline.llm.near_dedup import drop_near_duplicates, near_duplicates
from wickline.sources.scratch import create_local_df


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def similar_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]


def brute_force(texts):
    components = brute_force_components(range(len(texts)), similar_pairs(texts))
    return [
        (len(shingles(text)), components[i], components[i] == i)
        for i, text in enumerate(texts)
    ]


def generate_near_duplicates(rng, n_words, count, max_edits):
    """Generate a random text and its variants, each made by replacing random words in an earlier text."""
    variants = [random_text(rng, n_words).split()]
    while len(variants) < count:
        variants.append(list(rng.choice(variants)))
        for _ in range(rng.randint(1, max_edits)):
            variants[-1][rng.randrange(n_words)] = random_text(rng, 1)
    return [" ".join(variant) for variant in variants]


def make_sketch_batch(texts, **columns):
    names = "n_shingles", "digest", "buckets", "signature", "parity"
    return pa.record_batch(
        dict(zip(names, MinHash().sketch(pa.array(texts)), strict=True)) | columns
    )


def test_connected_components_on_path_star_and_random_graphs(scattered):
    rng = random.Random(8)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((300, node) for node in range(100, 200)),
        (7, 7),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    actual = connected_components(
        create_local_df(scattered, [*edges, *edges[:9], (None, 1)], "a long, b long")
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual.rows.collect()) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
    assert actual.size == actual.rows.count()


def test_matches_brute_force_near_threshold_with_multi_block_buckets(scattered):
    rng = random.Random(9)
    passage = random_text(rng, 60)
    texts = generate_near_duplicates(rng, 120, 150, 4) + [
        f"{passage} {random_text(rng, rng.randrange(5, 60))}" for _ in range(80)
    ]
    texts += [texts[3].upper()] * 100
    rng.shuffle(texts)
    result = near_duplicates(corpus(scattered, texts), block_size=16)
    assert collect_ordered_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)


def test_handles_edge_case_texts_and_similarity_equal_to_threshold(spark):
    boundary_texts = ["a b c d e f g h", "A B C D E F G", "b c d e f g"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b",
        "A\tB",
        "a b c",
        "Ä b",
        "ä b",
    ]
    texts += generate_near_duplicates(random.Random(10), 50_000, 3, 900)
    result = near_duplicates(corpus(spark, texts), block_size=8)
    assert collect_ordered_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)


def test_sketch_filter_prunes_most_pairs_without_false_negatives():
    texts = generate_near_duplicates(random.Random(11), 130, 150, 4)
    texts += [text[:-30] for text in texts[:50]]
    left, right = filter_pairs(
        Sketches(MinHash(), make_sketch_batch(texts)).tests,
        *np.triu_indices(len(texts), 1),
    )
    true_pairs = similar_pairs(texts)
    assert set(true_pairs) <= set(zip(left, right, strict=True)) and len(
        left
    ) < 1.5 * len(true_pairs)


def test_bucket_collision_rate_reflects_jaccard_similarity():
    rng = random.Random(12)
    prefixes = [random_text(rng, 304) for _ in range(200)]
    pairs = [
        (f"{prefix} {random_text(rng, 50)}", f"{prefix} {random_text(rng, 50)}")
        for prefix in prefixes
    ]
    left, right = (
        np.array(make_sketch_batch(side)["buckets"].to_pylist())
        for side in zip(*pairs, strict=True)
    )
    assert abs((left == right).mean() - 0.75**4) < 0.02


@pytest.mark.parametrize("link", [propose_links, settle_links])
def test_block_of_duplicates_yields_spanning_tree_instead_of_all_pairs(link):
    texts = [random_text(random.Random(13), 200)] * 300
    ids = np.arange(300)
    zeros = np.zeros(300, int)
    tile = dict.fromkeys(("low_block", "high_block", "block"), zeros) | {
        "doc_id": ids,
        "component": ids,
    }
    first_bucket = zeros + make_sketch_batch(texts)["buckets"][0][0].as_py()
    ((src_ids, _),) = link(
        MinHash(),
        iter([make_sketch_batch(texts, bucket=first_bucket, text=texts, **tile)]),
    )
    assert len(src_ids) == 299


def test_finds_all_duplicates_in_cluster_just_below_threshold(spark):
    rng = random.Random(27)
    passage = random_text(rng, 174)
    suffixes = [random_text(rng, 29) for _ in range(200)]
    texts = [f"{passage} {suffix}" for suffix in suffixes]
    texts += [
        f"{passage} {' '.join(suffix.split()[:2])} {random_text(rng, 27)}"
        for suffix in suffixes[-20:]
    ]
    expected = brute_force(texts)
    assert 20 <= sum(not kept for *_, kept in expected) < 40
    assert (
        collect_ordered_by_id(
            near_duplicates(corpus(spark, texts)), "n_shingles", "component_id", "kept"
        )
        == expected
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(-1, "a b"), (-1, "a b"), (2, "A  b"), (None, "a b")]),
        "kept",
        "bucket",
    )
    assert collect_ordered_by_id(near_duplicates(docs), "component_id", "kept") == [
        (-1, True),
        (-1, False),
        (None, True),
    ]
    assert collect_ordered_by_id(drop_near_duplicates(docs), "doc_id", "kept") == [
        (-1, "kept"),
        (None, "kept"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(corpus(spark, [])).isEmpty()
