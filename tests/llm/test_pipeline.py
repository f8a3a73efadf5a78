"""Per-stage and end-to-end tests for the corpus pipeline on a synthetic corpus."""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col, length, lit, upper
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from tests.llm.test_quality_rules import random_alphabetic_text
from wickline.llm.packing import TOKENIZER_FILE
from wickline.sources.scratch import materialize

RNG = random.Random(26)
FIRST, SECOND, THIRD, NAMELESS = (random_alphabetic_text(RNG, 200) for _ in range(4))
LONG = random_alphabetic_text(RNG, 30_000)
FOOTER = "All rights reserved by nobody"
PASSAGE = " ".join(SECOND.split()[20:80])
ROWS = [
    (1, f"{FIRST}\n{FOOTER}"),
    (1, f"{FIRST}\n{FOOTER}"),
    (2, f"{SECOND}\n{FOOTER}."),
    (3, f"{FIRST} and a few more words"),
    (4, f"{PASSAGE} {THIRD}"),
    (5, SECOND),
    (6, THIRD.replace(" ", " ### ")),
    (7, LONG),
    (None, NAMELESS),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
EXPECTED_TEXTS = {1: f"{FIRST}\n{FOOTER}", 2: SECOND, 4: THIRD, 7: LONG, None: NAMELESS}


def documents(spark, rows):
    metadata = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(
        make_docs_df(spark, rows).withColumns(metadata),
        "kept",
        "n_words",
        "n_removed",
        "document",
    )


def test_each_stage_removes_expected_text_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        rows = records(docs)
        assert docs.dtypes == input_dtypes
        for row in rows:
            assert (row["n_chars"], row["kept"], row["n_words"]) == (
                len(row["text"]),
                "kept",
                "n_words",
            )
        ids_by_stage.append(sorted(row["doc_id"] or 0 for row in rows))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 7],
        [0, 1, 2, 3, 4, 7],
        [0, 1, 2, 4, 7],
        [0, 1, 2, 4, 7],
    ]
    assert {row["doc_id"]: row["text"] for row in rows} == EXPECTED_TEXTS


@pytest.mark.parametrize(
    ("rows", "expected"), [(ROWS, EXPECTED_TEXTS), ([], {})], ids=["corpus", "empty"]
)
def test_packed_tokens_decode_to_cleaned_text(spark, tmp_path, rows, expected):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc = {}
    for piece in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece")):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_cli_writes_assembled_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    documents(spark, [(1, "two words"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--out", str(tmp_path / "sequences")]
    )
    (sequence,) = records(spark.read.parquet(str(tmp_path / "sequences")))
    assert sequence["pieces"] == [
        {"offset": 0, "doc_id": 1},
        {"offset": 3, "doc_id": 2},
    ]
    assert len(sequence["ids"]) == 4 * sequence["length"] == 16


def test_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls = []

    def uppercase_text(spark, docs, sf_dir):
        calls.append("shout")
        return docs.withColumn("text", upper("text"))

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        return docs.filter(
            assert_true(
                col("doc_id") < len(calls), "a failure made up for the test"
            ).isNull()
        )

    def run_pipeline():
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "home")).select(
            "doc_id", "text"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("shout", uppercase_text), ("fail_once", fail_once)]
    )
    documents(spark, [(1, "a"), (2, "b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(Exception, match="a failure made up"):
        run_pipeline()
    for _ in range(2):
        assert_same_rows(run_pipeline(), [(1, "A"), (2, "B")])
        assert calls == ["shout", "fail_once", "fail_once"]
    documents(spark, [(3, "c")]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert_same_rows(run_pipeline(), [(1, "A"), (2, "B"), (3, "C")])


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "substring_dedup"])
def test_dedup_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
    ]
    result = dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), "")
    expected = [
        (doc_id, text)
        for doc_id, text in dict.fromkeys(rows)
        if words(text) or name == "near_dedup"
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
