"""Tests for the predefined queries on a stored corpus, checked with reference SQL, labels or a round trip."""

import math
import zlib

import duckdb
import pytest

from tests.comparing import assert_same_rows
from wickline.llm import queries, queries_sql


@pytest.fixture(scope="module")
def database(medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{medium_data}/{name}.parquet')"
            )
        yield connection


@pytest.fixture
def labelled(spark, medium_data, database):
    def run_and_join_labels(query):
        ground_truth = database.sql(
            "FROM documents LEFT JOIN labels USING (doc_id)"
        ).df()
        result = query(spark, medium_data).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(ground_truth.doc_id)
        return result.merge(ground_truth, on="doc_id", suffixes=("", "_before"))

    return run_and_join_labels


def held_out_matches_fold(result, fold, n_folds):
    return list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in result.doc_id
    ]


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "near_dedup"])
def test_query_matches_reference_sql(spark, medium_data, database, name):
    result = getattr(queries, name)(spark, medium_data).toArrow()
    expected = database.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_held_out_quality(labelled):
    result = labelled(queries.quality_scores)
    held_out = result[result.held_out].dropna(subset="quality")
    assert (
        held_out_matches_fold(result, 2, 4)
        and (result.predicted == (result.score >= 0.7)).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85


def test_held_out_toxicity(labelled):
    result = labelled(queries.toxicity_scores)
    held_out = result[result.held_out].dropna(subset="toxic")
    assert (
        held_out_matches_fold(result, 0, 5)
        and (result.predicted == (result.score >= 0.5)).all()
    )
    positive_rates = held_out.predicted.groupby(held_out.toxic).mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] >= 0.4


def test_held_out_languages(labelled):
    result = labelled(queries.language_predictions)
    held_out = result[result.held_out]
    assert (
        held_out_matches_fold(result, 1, 3)
        and (held_out.lang_pred == held_out.lang).groupby(held_out.lang).mean().min()
        > 0.95
    )


def test_quality_rules_agree_with_unseen_labels(labelled):
    result = labelled(queries.quality_verdicts)
    base_passed = result[~result.base_failed].dropna(subset="quality")
    assert (base_passed.kept == base_passed.quality).groupby(
        base_passed.quality
    ).mean().min() > 0.97
    assert not result[result.base_failed].kept.any()


def test_line_dedup_removes_all_duplicate_lines(labelled):
    result = labelled(queries.line_dedup)
    before, after = (
        list(filter(None, "\n".join(result[name]).split("\n")))
        for name in ("text_before", "text")
    )
    assert (
        len(set(after))
        == len(after)
        == len(before) - result.n_removed.sum()
        > 0.99 * len(set(before))
    )


def test_every_sampled_segmentation_is_lossless(labelled):
    result = labelled(queries.sampled_pieces)
    assert result.lossless.all() and (result.n_pieces == result.ids.map(len)).all()


def test_packing_overhead_is_under_one_percent(spark, medium_data):
    pieces = (
        queries.packed_pieces(spark, medium_data)
        .toArrow()
        .to_pandas()
        .sort_values(["sequence_id", "offset"])
    )
    by_sequence = pieces.groupby("sequence_id").length
    assert (
        by_sequence.cumsum() - pieces.length == pieces.offset
    ).all() and by_sequence.sum().max() == 1024
    assert by_sequence.ngroups < 1.01 * math.ceil(pieces.length.sum() / 1024)
