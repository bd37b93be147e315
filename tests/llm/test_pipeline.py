import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farefolio.sources.parquet import write_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    insulting,
    make_edge_case_rows,
    prose,
)
from tests.support import make_arrow_table, assert_same_rows

METADATA_SCHEMA = "lang string, source string, n_chars bigint"
QUESTION = prose("question", 15)
PASSAGE = prose("passage", 51)


def add_metadata(rows):
    """Append a null language, a nullable source and the text length to each row."""
    return [
        (n, text, None, f"src{n % 2}" if n else None, len(text or ""))
        for n, text in rows
    ]


def write_data_dir(directory, document_rows, label_rows, benchmark_rows):
    tables = {
        "documents": (
            f"doc_id bigint, text string, {METADATA_SCHEMA}",
            add_metadata(document_rows),
        ),
        "labels": ("doc_id bigint, toxic int", label_rows),
        "benchmark": ("item_id bigint, text string", benchmark_rows),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture
def data_dir(tmp_path):
    document_rows = [
        (n, (prose if n % 6 else insulting)(n, 30 + n)) for n in range(240)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n in range(240)]
    return write_data_dir(tmp_path, document_rows, label_rows, [(1, QUESTION)])


def test_each_stage_removes_only_its_target_content(spark, data_dir, tmp_path):
    base_texts = {n: prose(("own", n), 100) for n in range(1, 9)}
    test_texts = {
        1: base_texts[1],
        2: base_texts[1],
        3: replace_words(base_texts[1], 0, 1),
        4: insulting(-4, 100),
        5: f"{base_texts[5]}({PASSAGE})",
        6: f"{base_texts[6]}[{PASSAGE}]",
        7: f"{base_texts[7]}: {QUESTION}?",
        8: QUESTION,
    }
    input_rows = [*test_texts.items(), *make_edge_case_rows()]
    non_toxic = [row for row in input_rows if row[0] != 4]
    doc_deduped = {row for row in non_toxic if row[0] not in (2, 3)} - {
        (None, prose("one", 70))
    }
    span_deduped = doc_deduped - {(6, test_texts[6])} | {(6, f"{base_texts[6]}[]")}
    decontaminated = span_deduped - {(7, test_texts[7]), (8, QUESTION)} | {
        (7, f"{base_texts[7]}: ?")
    }

    docs_df = documents(spark, add_metadata(input_rows), METADATA_SCHEMA)
    expected_dtypes, (*filter_stages, (_, mix_stage)) = (
        docs_df.dtypes,
        corpus_pipeline.STAGES,
    )
    for (name, stage), expected in zip(
        filter_stages,
        [non_toxic, doc_deduped, span_deduped, decontaminated],
        strict=True,
    ):
        docs_df = write_parquet(stage(spark, docs_df, data_dir), str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df,
            [
                (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES))
                for row in add_metadata(expected)
            ],
        )

    mixed_rows = mix_stage(spark, docs_df, data_dir).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} <= decontaminated
    weights = {
        source: size**0.5
        for source, size in docs_df.groupBy("source").count().collect()
    }
    slot_sources = list({row.mix_slot: row.source for row in mixed_rows}.values())
    for source, weight in weights.items():
        assert (
            abs(
                slot_sources.count(source)
                - len(slot_sources) * weight / sum(weights.values())
            )
            < 1
        )
    assert sorted(row.mix_position for row in mixed_rows) == list(
        range(len(decontaminated))
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [], []))
    assert result.isEmpty() and result.columns[-3:] == [
        "mix_position",
        "mix_slot",
        "mix_epoch",
    ]
