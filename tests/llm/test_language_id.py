import random

import numpy as np
import pytest

from farefolio.llm.gru import PAD, Network
from farefolio.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import get_physical_plan, collect_tuples

# Two synthetic languages that share an alphabet and differ only in character order.
LANGUAGES = {"up": ("abc", "bcd", "cdé"), "down": ("cba", "dcb", "édc")}


def generate_text(language: str, seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(LANGUAGES[language], k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, n, 1 + n), lang)
        for n in range(40)
        for lang in LANGUAGES
    ]
    rows += [(1, None, "up"), (2, "", "never"), (None, "unlabelled", None)]
    return train_language_model(documents(spark, rows, "lang string"), steps=40)


@pytest.fixture
def network():
    weights = Network.random(3, 2, np.random.default_rng(0))
    return Network(*(values.astype(np.float64) for values in weights))


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 0, 1, 2], [2, 2, 1, PAD, PAD]]).T
    labels = np.array([0, 1])

    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(label_probs[windows != PAD]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.ndindex(*np.minimum(weights.shape, 4)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_network_uses_bidirectional_context_and_ignores_padding(network):
    def predict(*window):
        return network.probabilities(np.array([window]).T)[:, 0, 0].tolist()

    assert predict(1, 2, 3, PAD, PAD) == pytest.approx([*predict(1, 2, 3), 0, 0])
    assert predict(9, 2, 3)[1] != predict(1, 2, 3)[1] != predict(1, 2, 9)[1]


def test_classifies_unseen_texts_using_all_bytes(spark, model):
    labels = [*LANGUAGES] * 10
    texts = [generate_text(lang, 100 + n, 3 + n) for n, lang in enumerate(labels)]
    texts.append(f"{generate_text('up', 0, 15_000)} {generate_text('down', 0, 35_000)}")
    result_df = identify_languages(documents(spark, enumerate(texts)), model)
    *unmixed, mixed = result_df.collect()
    assert [row.lang_pred for row in unmixed] == labels and min(
        row.score for row in unmixed
    ) > 0.8
    assert mixed.lang_pred == "down"
    assert mixed.byte_shares == pytest.approx({"up": 0.3, "down": 0.7}, abs=0.01)
    assert "Exchange" not in get_physical_plan(result_df)


def test_labels_every_row_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 😀"), (2, "漢")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in LANGUAGES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_input_and_models_with_zero_or_one_language(
    spark, model, no_documents
):
    single_doc_df = documents(spark, [(1, "abc", "up")], "lang string")
    for training_df, expected in (
        (no_documents, ("und", 0)),
        (single_doc_df, ("up", 1)),
    ):
        result_df = identify_languages(single_doc_df, train_language_model(training_df))
        assert collect_tuples(result_df.select("lang_pred", "score")) == [expected]
    assert identify_languages(no_documents, model).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )
