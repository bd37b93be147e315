from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farefolio.llm import suffix_dedup
from farefolio.llm.anchors import MAX_RUN_WINDOWS, find_anchor_runs
from farefolio.llm.arrays import flatten_bytes
from farefolio.llm.suffix_arrays import longest_previous_factors
from farefolio.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    make_edge_case_rows,
    passages_by_brute_force,
    prose,
    spans_by_brute_force,
)
from tests.support import assert_same_rows, collect_tuples


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.text("ab", min_size=1, max_size=25),
    st.integers(1, 4),
    st.integers(1, 70),
    st.randoms(),
)
def test_longest_previous_factors_match_brute_force(pattern, repeats, depth, rng):
    text = (pattern * repeats + "b" + pattern * repeats).encode()
    depth = min(depth, len(text))
    starts = rng.sample(range(len(text) - depth + 1), min(30, len(text) - depth + 1))
    suffixes = [text[start : start + depth] for start in starts]
    actual = longest_previous_factors(
        np.frombuffer(text, np.uint8), np.array(starts), depth
    )
    for i, (factor, source) in enumerate(zip(*actual)):
        prefix_lengths = [
            len(commonprefix([suffixes[i], other])) for other in suffixes[:i]
        ]
        assert factor == max(prefix_lengths, default=0)
        assert prefix_lengths[source] == factor if factor else source == -1


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1), st.integers(1, 24), st.data()
)
def test_runs_cover_each_window_once_with_content_defined_anchors(texts, length, data):
    texts, num_candidates = [*texts, texts[0][3:]], data.draw(st.integers(1, length))
    positions, anchors = [], {}
    runs = find_anchor_runs(*flatten_bytes(pa.array(texts)), length, num_candidates)
    for row, start, size, anchor, may_repeat in zip(*runs):
        starts = range(start, start + size - length + 1)
        windows = [texts[row][offset : offset + length] for offset in starts]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(row, offset) for offset in starts]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_repeated_character_text_splits_into_few_bounded_runs():
    runs = find_anchor_runs(*flatten_bytes(pa.array(["a" * 100_000])), 400, 300)
    assert runs.size.max() < MAX_RUN_WINDOWS + 400 and runs.size.sum() < 120_000


def make_repeated_substring_rows() -> list[tuple]:
    """Build rows with a frequent passage, duplicates, boundary-length repeats and self-overlaps."""
    passage = prose("passage", 90)
    ascii_text = prose("exact", 80).encode("ascii", "ignore").decode()
    texts = [
        f"{prose(n, n % 9)} {passage[n % 40 :]} {prose(-n, n % 70)}" for n in range(120)
    ]
    texts += [prose("copy", 150)] * 30 + [
        replace_words(prose("copy", 150), n, 1) for n in range(10)
    ]
    texts += [
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"({ascii_text[:399]})",
        ascii_text[:200],
        ascii_text[200:],
    ]
    texts += ["a" * 400, "b" * 401, "c" * 9000, "😀é" * 200, f"{prose('own', 80)}|" * 2]
    return list(enumerate(texts))[::-1] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("keep_first", "split_groups"), [(True, False), (True, True), (False, True)]
)
def test_spans_match_brute_force(spark, monkeypatch, keep_first, split_groups):
    if split_groups:
        monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 1)
    actual = collect_tuples(
        find_repeated_spans(
            documents(spark, make_repeated_substring_rows()), keep_first=keep_first
        )
    )
    expected = spans_by_brute_force(make_repeated_substring_rows(), 400, keep_first)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_repeated_word_rows() -> list[tuple]:
    """Build rows covering boundary lengths, case, spacing, templates, periodic text and long words."""
    words = [f"w{i}" for i in range(51)]
    texts = [
        " ".join(words),
        "\r\n\t".join(words).upper(),
        " ".join(words[:50]),
        words[50],
    ]
    texts += [f"x{' '.join(words)}", "a " * 51, "b " * 52, "c " * 9000, "d e " * 900]
    texts += [f"{prose('template', 50)} {i % 250}" for i in range(300)]
    texts += [" ".join(word * 2500 for word in words)] * 3
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(
    ("keep_first", "split_groups"), [(False, False), (True, True), (False, True)]
)
def test_passages_match_brute_force(spark, monkeypatch, keep_first, split_groups):
    if split_groups:
        monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 1)
    rows = make_repeated_substring_rows() + make_repeated_word_rows()
    actual = collect_tuples(
        find_repeated_spans(documents(spark, rows), keep_first=keep_first, min_words=51)
    )
    span_rows = spans_by_brute_force(rows, 400, keep_first)
    passages = passages_by_brute_force(rows, 51, keep_first)
    expected = [(*row, spans) for row, spans in zip(span_rows, passages)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_texts_without_words_have_no_passages(spark, no_documents):
    spans_df = find_repeated_spans(
        documents(spark, [(0, None), (1, ""), (2, " \n")]), min_words=1
    )
    assert collect_tuples(spans_df.select("passages")) == [([],)] * 3
    with pytest.raises(ValueError, match="at least one word"):
        find_repeated_spans(no_documents, min_words=0)


def test_span_removal_preserves_utf8_boundaries_and_columns(spark):
    # The repeated span starts and ends inside multi-byte UTF-8 characters.
    texts = ["é shared words è", "© shared words ê", " shared words ", None, ""]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    deduped_df = remove_repeated_spans(
        documents(spark, rows, "n_chars int"), min_bytes=10
    )
    expected = [rows[0], (1, "©ê", 2), *rows[3:]]
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_empty_table_has_no_spans(no_documents):
    assert find_repeated_spans(no_documents).isEmpty()
