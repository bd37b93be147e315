"""Test the built-in corpus queries on sample tables against SQL, brute force or held-out rows."""

import os
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

from farefolio.llm import queries
from farefolio.llm.__main__ import main
from tests.llm.corpus import (
    documents,
    passages_by_brute_force,
    prose,
    spans_by_brute_force,
)
from tests.support import assert_same_rows, collect_tuples


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


@pytest.fixture(scope="module")
def texts(small_dir):
    return run_duckdb_query(small_dir, "SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.document_licenses, queries.LICENSE_MENTIONS_SQL),
    ],
    ids=["near_duplicates", "contamination", "licenses"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    expected = run_duckdb_query(medium_dir, sql)
    columns = [column[0] for column in expected.description]
    assert_same_rows(query(spark, medium_dir).select(columns), expected.fetchall())


def test_near_duplicates_report_cluster_size_and_direct_link_count(spark, tmp_path):
    chain = [prose("chain", num_words) for num_words in (44, 34, 27, 27)]
    rows = list(enumerate([*chain, prose("alone", 14), ""]))
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.near_duplicate_classes(spark, str(tmp_path))
    expected = [(0, 4, 1), (1, 4, 3), (2, 4, 2), (3, 4, 2), (4, 1, 0), (5, 1, 0)]
    assert_same_rows(result.select("doc_id", "n_members", "n_links"), expected)


def test_repeated_substrings_match_brute_force(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in spans_by_brute_force(
            texts, 400, keep_first=False
        )
    ]
    expected = [
        (*row, len(passages), sum(span["end"] - span["start"] for span in passages))
        for row, passages in zip(
            expected, passages_by_brute_force(texts, 51, keep_first=False)
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, small_dir), expected)


def test_reports_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    shared_parts = [passage, passage, passage.removesuffix(" w50"), ""]
    rows = [
        (n, f"{prose(n, 40)} {part} {prose(n + 10, 40)}")
        for n, part in enumerate(shared_parts)
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.repeated_substrings(spark, str(tmp_path))
    expected = [
        (0, 0, 1, len(passage)),
        (1, 0, 1, len(passage)),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert_same_rows(
        result.select("doc_id", "n_removed", "n_passages", "passage_bytes"), expected
    )


def test_deduplicates_long_paragraphs(spark, small_dir, texts):
    result = queries.paragraph_duplicates(spark, small_dir).collect()
    lines = [
        line
        for row in result
        for line in row.text.split("\n")
        if len(line.split()) >= 20
    ]
    assert len(lines) == len(set(lines)) and len(result) == len(texts)
    assert all(
        (row.n_removed == 0) == ((row.doc_id, row.text) in texts) for row in result
    )


def test_token_counts_match_reference_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = {
        text: len(tokenizer.encode(text, add_special_tokens=False)) for _, text in texts
    }
    expected = [
        (n, len(text.encode()), counts[text], counts[text] > 512) for n, text in texts
    ]
    assert_same_rows(queries.document_tokens(spark, small_dir), expected)


def test_source_mix_accounts_for_every_document(spark, small_dir, texts):
    mix_rows = collect_tuples(
        queries.source_mix(spark, small_dir).select("doc_id", "position")
    )
    positions = [position for _, position in mix_rows if position is not None]
    assert dict(mix_rows).keys() == dict(texts).keys() and len(set(positions)) == len(
        positions
    )


def test_language_identification_accuracy_on_held_out_rows(spark, medium_dir):
    labels = dict(
        run_duckdb_query(medium_dir, "SELECT doc_id, lang FROM documents").fetchall()
    )
    held_out = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.2)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(spark, medium_dir):
    labels = dict(
        run_duckdb_query(medium_dir, "SELECT doc_id, toxic FROM labels").fetchall()
    )
    held_out = queries.document_toxicity(spark, medium_dir).filter("held_out").collect()
    toxic_preds, clean_preds = (
        [r.predicted for r in held_out if labels.get(r.doc_id) == n] for n in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


def test_cli_writes_query_result(spark, small_dir, texts, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    fingerprints = dict(collect_tuples(spark.read.parquet(str(tmp_path / "out"))))
    assert len(fingerprints) == len(texts) and len(set(fingerprints.values())) == len(
        set(dict(texts).values())
    )
