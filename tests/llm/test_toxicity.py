import numpy as np
import pyarrow as pa
import pytest

from farefolio.llm.subwords import NGRAM_SIZES, hash_subwords
from farefolio.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    TOXIC_WORDS,
    extract_alphanumeric_words,
    documents,
    insulting,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 6 else insulting)(n, 30 + n)) for n in range(240)]
    label_rows = [(n, int(n % 6 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


def test_subwords_include_words_and_space_padded_ngrams():
    texts = ["Ab, cdéfgh ab", None, "x", "", "y z"]
    words, *ngrams = hash_subwords(pa.array(texts))
    assert words.sizes.tolist() == [3, 0, 1, 0, 2]
    for size, (buckets, counts) in zip(NGRAM_SIZES, ngrams, strict=True):
        padded_words = [
            [f" {word} ".encode() for word in extract_alphanumeric_words(text)]
            for text in texts
        ]
        expected = [
            [word[i : i + size] for word in text for i in range(len(word) - size + 1)]
            for text in padded_words
        ]
        assert counts.tolist() == list(map(len, expected))
        all_ngrams = sum(expected, [])
        assert (
            len(set(zip(all_ngrams, buckets)))
            == len(set(all_ngrams))
            == len(set(buckets))
        )


def test_model_generalizes_to_unseen_texts_and_misspellings(model):
    def score_samples(make_text, *args):
        return model.scores(
            pa.array(make_text(1000 + n, 20 + 10 * n, *args) for n in range(50))
        )

    assert score_samples(prose).max() < 0.3 and score_samples(insulting).min() > 0.7
    assert (
        np.mean(
            score_samples(insulting, ("grumblef1tch", "SNARKWADLE", "fflibbertogs"))
            > 0.7
        )
        > 0.9
    )


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([f"{prose(0, 90_000)} {' '.join(TOXIC_WORDS * 1000)}"]))[
            0
        ]
        > 0.7
    )


def test_scores_all_rows_and_drops_only_toxic_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, insulting(-1, 80)), (None, insulting(-2, 80))]
    scores = collect_tuples(score_toxicity(documents(spark, rows), model))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for _, score in scores) and scores[0][1] == scores[1][1]
    non_toxic_df = drop_toxic(documents(spark, rows), model)
    assert get_physical_plan(non_toxic_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        non_toxic_df,
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES))
            for row in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize(("marks", "low", "high"), [([], 0.5, 0.5), ([(1, 0)], 0, 0.3)])
def test_training_handles_empty_and_single_class_labels(
    spark, no_documents, marks, low, high
):
    docs_df = documents(spark, [(1, prose(1, 50))])
    trained_model = train_toxicity_model(docs_df, labels(spark, marks))
    assert low <= score_toxicity(docs_df, trained_model).first().score <= high
    assert score_toxicity(no_documents, trained_model).isEmpty()
