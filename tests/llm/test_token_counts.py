import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farefolio.llm.pretokens import (
    JsonPreTokenizer,
    SentencePiecePreTokenizer,
    load_pre_tokenizer,
)
from farefolio.llm.token_counts import (
    MAX_COMMON_PRETOKENS,
    count_tokens,
    collect_common_pretokens,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_df

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
# Contractions, whitespace variants, special tokens, and letters from recent Unicode versions.
FRAGMENTS = (
    *"aZ9é!'’ \t\n\r\x00\x1c\x85\xa0 ᠎́²漢😀Ᲊ꟎\U00010d4a\U000323b0",
    *(
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
        "<|endof",
        "<|ENDOFTEXT|>",
        "<s>",
        "<0x41>",
        "▁",
    ),
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def halves(name: str):
    pre_tokenizer = load_pre_tokenizer(get_tokenizer_path(name))
    return pre_tokenizer.split, pre_tokenizer.encoder()


def ids(name: str, text: str | None) -> list[int]:
    return whole_text_encoder(name)(text or "")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
def test_pretoken_encoding_matches_whole_text_encoding(name, text):
    split, encode = halves(name)
    assert sum(map(encode, split(text)), []) == ids(name, text)


@pytest.mark.parametrize(
    ("name", "common"),
    [
        (TOKENIZER_FILES[0], MAX_COMMON_PRETOKENS),
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[1], 900),
        (TOKENIZER_FILES[2], 900),
    ],
)
def test_token_counts_match_whole_text_encoding(spark, name, common):
    rows = [
        *make_edge_case_rows(),
        (1, "".join(FRAGMENTS)),
        (2, " ".join(FRAGMENTS) * 3),
        (3, "ab" * 3000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(ids(name, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), get_tokenizer_path(name), common), expected
    )


def test_broadcast_is_bounded_and_prioritizes_frequent_pretokens_even_if_long(spark):
    rows = [("=" * 80, 900, 3), ("a", 40, 1), ("b", 33, 1), ("rare", 1, 2)]
    pretokens_df = make_df(
        spark, "pretoken string, documents bigint, pieces bigint", rows
    )
    assert collect_common_pretokens(pretokens_df, 4, 86) == {
        "=" * 80: 3,
        "a": 1,
        "b": 1,
        "rare": 2,
    }
    assert (
        collect_common_pretokens(pretokens_df, 2, 86)
        == collect_common_pretokens(pretokens_df, 4, 81)
        == {"=" * 80: 3}
    )


def test_empty_table_has_no_token_counts(no_documents):
    assert count_tokens(no_documents, get_tokenizer_path(TOKENIZER_FILES[0])).isEmpty()


def test_rejects_tokenizer_with_add_prefix_space():
    config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="regardless of their place"):
        JsonPreTokenizer(json.dumps(config))


def test_rejects_sentencepiece_model_with_piece_spanning_words():
    # Synthetic model: move the word boundary marker into the middle of one piece.
    model = (
        Path(get_tokenizer_path(TOKENIZER_FILES[2]))
        .read_bytes()
        .replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="regardless of their place"):
        SentencePiecePreTokenizer(model)
