import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farefolio.llm.automaton import SuffixAutomaton
from farefolio.llm.decontamination import BLOCK_BYTES, decontaminate, find_contamination
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    extract_alphanumeric_words,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

WORDS = st.lists(st.integers(0, 2), max_size=14)
QUESTION = prose("question", 30)
ITEMS = [
    (9, QUESTION),
    (10, f"{prose('lead', 5)} {QUESTION}"),
    (10, prose("same id", 12)),
    (11, "Short, item!"),
    (12, "item"),
    (None, prose("nameless", 15)),
    (13, None),
    (14, "?!"),
]


def benchmark(spark, items=ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


def word_ngrams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_reports_all_matching_ngrams_and_longest_match(items, text, window):
    automaton = SuffixAutomaton(
        [(str(i), words) for i, words in enumerate(items)], window
    )
    expected = {
        (offset + length, length, str(item_id))
        for item_id, words in enumerate(items)
        if (length := min(window, len(words)))
        for offset, ngram in enumerate(word_ngrams(text, length))
        if ngram in word_ngrams(words, length)
    }
    actual = set()
    for end, length, state, longest_match in automaton.scan(text):
        actual |= {(end, length, item_id) for item_id in automaton.items_at([state])}
        suffixes = [tuple(text[start:end]) for start in range(end)]
        matches = (
            s for s in suffixes for words in items if s in word_ngrams(words, len(s))
        )
        assert longest_match == max(map(len, matches))
    assert actual == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    words = QUESTION.split()
    texts = [
        f"é {QUESTION} end",
        ", ".join(words[3:13]).title().replace("Ss", "ß"),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join([*words[:12], "gap", *words[12:]]),
        f"a SHORT\nitem, items {prose('same id', 12)}",
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = extract_alphanumeric_words(text), set(), set()
        for item_id, item_text in ITEMS:
            length = min(10, len(extract_alphanumeric_words(item_text)))
            ngrams = set(word_ngrams(extract_alphanumeric_words(item_text), length)) - {
                ()
            }
            for i in (
                i
                for i, ngram in enumerate(word_ngrams(tokens, length))
                if ngram in ngrams
            ):
                hit_positions.update(range(i, i + length))
                item_ids.add(str(item_id))
        expected.append(
            (doc_id, len(tokens), len(hit_positions), sorted(item_ids - {"None"}))
        )

    hits_df = find_contamination(
        documents(spark, rows), benchmark(spark), block_bytes=block_bytes
    )
    assert "Exchange" not in get_physical_plan(hits_df)
    assert_same_rows(hits_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    details_df = hits_df.filter("doc_id = 0").select(
        "longest_match", "word_spans", "byte_spans"
    )
    assert collect_tuples(details_df) == [
        (
            30,
            [{"start": 1, "end": 31}],
            [{"start": 3, "end": 3 + len(QUESTION.encode())}],
        )
    ]


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    text = prose("own", 40)
    rows = [
        (0, f"{text}: {QUESTION}?"),
        (1, f"Q: {QUESTION}"),
        (2, text),
        (2, text),
        (None, None),
    ]
    clean_df = decontaminate(documents(spark, rows), benchmark(spark))
    expected = [(0, f"{text}: ?"), *rows[2:]]
    assert_same_rows(
        clean_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_span_removal_leaves_no_newly_formed_matches(spark):
    def remove_matching_ngrams(words):
        while starts := [
            i for i, ngram in enumerate(word_ngrams(words, 3)) if ngram in ngrams
        ]:
            hit_positions = {i + offset for i in starts for offset in range(3)}
            words = [word for i, word in enumerate(words) if i not in hit_positions]
        return words

    rng = random.Random(1)
    ngrams = word_ngrams("abcb", 3)
    texts = ["x a b a b a b c c c y", "a b c", None]
    texts += [" ".join(rng.choices("abc", k=length)) for length in range(200)]
    df = documents(spark, enumerate(texts))
    items_df = benchmark(spark, [(1, "a b c b")])
    cleaned = dict(
        collect_tuples(
            decontaminate(df, items_df, 3, max_coverage=1).select("doc_id", "text")
        )
    )
    assert cleaned[0] == "x  y"
    for doc_id, text in enumerate(texts):
        assert extract_alphanumeric_words(
            cleaned.get(doc_id)
        ) == remove_matching_ngrams(extract_alphanumeric_words(text))


def test_handles_empty_corpus_or_benchmark(spark, no_documents):
    assert find_contamination(no_documents, benchmark(spark)).isEmpty()
    hits_df = find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    )
    assert collect_tuples(hits_df.select("n_words", "n_hit", "item_ids")) == [
        (30, 0, [])
    ]
