"""Tests for text functions using synthetic inputs."""

import itertools
import random
import string

import pytest
from pyspark.sql.functions import array_join, flatten, size, transform

from farefolio.functions import text
from farefolio.sources.text import read_text_files
from tests.support import make_df

FRAGMENTS = [*"aB'’éİ\u212a😀 7\n\r\x1c\u2028", "\r\n"]


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(value,) for value in texts])
    return [row[0] for row in df.select(expression).collect()]


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(300)]


@pytest.mark.parametrize(
    ("whole", "expected"),
    [
        ("h *** START OF X *** body *** END OF X *** f", " body "),
        ("h ***START OF\nX***b***END OF", "b"),
        ("h *** START OF X *** body", "h *** START OF X *** body"),
        ("*** END OF X *** m *** START OF X *** t", ""),
        ("*** START OF X body *** END OF X ***", ""),
        ("*** START OF X ****** END OF X ***", ""),
        ("*** START OF X ***a*** START OF Y ***b*** END OF", "a*** START OF Y ***b"),
        ("*** start of x *** b *** end of", "*** start of x *** b *** end of"),
        ("😀😀 h *** START OF X ***body*** END OF X ***", "body"),
        (None, None),
    ],
)
def test_body(spark, whole, expected):
    assert evaluate_expression(spark, text.body("text"), [whole]) == [expected]


def test_split_lines_matches_python_splitlines(spark, random_texts):
    expected = [value.splitlines() for value in random_texts]
    assert (
        evaluate_expression(spark, text.split_lines("text"), random_texts) == expected
    )


def test_words_are_runs_of_letters_after_unicode_lower_casing(spark, random_texts):
    word_chars = set(string.ascii_lowercase + "'")
    runs_per_text = (
        itertools.groupby(value.lower(), word_chars.__contains__)
        for value in random_texts
    )
    expected = [
        ["".join(run) for is_word, run in runs if is_word] for runs in runs_per_text
    ]
    assert evaluate_expression(spark, text.words("text"), random_texts) == expected


def test_unicode_words_preserve_accents(spark):
    actual = evaluate_expression(
        spark, text.words("text", text.UNICODE_WORD), ["L'Été, 2 cafés"]
    )
    assert actual == [["l'été", "cafés"]]


def test_passages_preserve_content_and_word_boundaries(spark, random_texts):
    passages = text.passages("text", chars=3)
    rejoined = evaluate_expression(spark, array_join(passages, ""), random_texts)
    assert rejoined == random_texts
    passage_words = flatten(transform(passages, lambda passage: text.words(passage)))
    assert all(
        evaluate_expression(spark, passage_words == text.words("text"), random_texts)
    )


def test_long_unicode_text_is_not_truncated(spark):
    passages = text.passages(text.body("text"))
    word_counts = transform(passages, lambda passage: size(text.words(passage)))
    long_text = (
        "*** START OF " + "😀x" * 50_000 + "***" + "ab😀 " * 400_000 + "*** END OF"
    )
    assert sum(evaluate_expression(spark, word_counts, [long_text])[0]) == 400_000


def test_stop_word_count():
    assert len(set(text.STOP_WORDS)) == 90


def test_read_text_files_strips_bom_and_normalizes_line_endings(spark, tmp_path):
    (tmp_path / "book.txt").write_bytes(b"\xef\xbb\xbfab\r\ncd\r")
    (row,) = read_text_files(spark, str(tmp_path)).collect()
    assert row.text == "ab\ncd\n"
    assert row.path.endswith("book.txt")
