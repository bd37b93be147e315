import pytest
from pyspark.sql.functions import col

from farefolio.llm.fingerprints import (
    compare_texts,
    fingerprint_documents,
    likeness,
    encode_lz78_phrases,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import make_df, collect_tuples


def dictionary(text: str | None) -> set[bytes]:
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def test_lz78_parses_text_into_shortest_unseen_phrases():
    assert dictionary("aababcaa") == {b"a", b"ab", b"abc", b"aa"}
    for text in ("", "aababcaa", "\x00" * 500, prose(0, 2000)):
        assert len(encode_lz78_phrases(text.encode())) == len(dictionary(text))


@pytest.mark.parametrize(("size", "tolerance"), [(256, 0.1), (10**6, 1e-3)])
def test_likeness_estimates_jaccard_similarity_of_lz78_dictionaries(
    spark, size, tolerance
):
    text = prose("text", 1500)
    pairs = [
        (text, text[:split] + prose("rest", 1500)[split:])
        for split in range(0, 12_000, 1500)
    ]
    pairs += [
        (text, text),
        (text, "0123456789" * 50),
        ("abc", "abd"),
        (text, None),
        (None, ""),
    ]
    df = make_df(spark, "text string, other string", pairs)
    compared_df = compare_texts(
        df, "text", ["other"], keep=["text", "other"], size=size
    )
    similarity_col = likeness(col("text_fingerprint"), col("other_fingerprint"), size)
    rows = collect_tuples(
        compared_df.select("text", "other", "other_likeness", similarity_col)
    )
    for left, right, actual, recomputed in rows:
        union = dictionary(left) | dictionary(right)
        exact = len(dictionary(left) & dictionary(right)) / len(union) if union else 1
        assert (
            actual
            == recomputed
            == pytest.approx(exact, abs=tolerance if 0 < exact < 1 else 0)
        )


def test_every_row_gets_bounded_fingerprint_of_full_text(spark, no_documents):
    suffix = " ".join(map(str, range(20_000)))
    rows = [*make_edge_case_rows(), (908, prose("long", 90_000) + suffix)]
    actual = collect_tuples(fingerprint_documents(documents(spark, rows)))
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in rows]
    texts = [text or "" for _, text in rows]
    fingerprints = [value for _, value in actual]
    assert (
        len(set(zip(texts, fingerprints))) == len(set(texts)) == len(set(fingerprints))
    )
    assert fingerprints[0] == "" and max(map(len, fingerprints)) == 8 * 256
    assert fingerprint_documents(no_documents).isEmpty()
