"""Split text into pre-tokens, the strings that a tokenizer encodes independently.

Encoding a text's pre-tokens one by one yields the same ids as encoding the full text. Tokenizers
that cannot guarantee this are rejected.
"""

import json
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Pre-tokenization regex used by byte-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The character that represents a space in SentencePiece.
SPACE_MARK = "▁"

_UNSUPPORTED_TOKENIZER_MESSAGE = (
    "This tokenizer does not encode pre-tokens regardless of their place"
)

Encoder = Callable[[str], list[int]]


class PreTokenizer(Protocol):
    """A tokenizer's split and encode steps. Serialized to tasks, which build their own encoders."""

    def split(self, text: str) -> list[str]:
        """Split the text into an ordered list of pre-tokens."""

    def encoder(self) -> Encoder:
        """Return a function that encodes one pre-token to token ids."""


class JsonPreTokenizer:
    """Pre-tokenizer for a Hugging Face ``tokenizers`` JSON definition.

    The library's pre-tokenizer is slow to call from Python, so the byte-level regex is applied
    directly. The two regex engines may support different Unicode versions, so each new character is
    tested on both. Text with a character they classify differently falls back to the library.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported_flags = "lstrip", "rstrip", "single_word", "normalized"
        if (
            not pre_tokenizer
            or any(
                step["type"] == "Metaspace" or step.get("add_prefix_space")
                for step in steps
            )
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
        ):
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)
        self._definition = definition
        self._normalizer = tokenizer.normalizer
        self._library = tokenizer.pre_tokenizer
        self._is_byte_level = pre_tokenizer[
            "type"
        ] == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._unusual = regex.compile(r"[^\t-\r -~\xa1-ɏ]")
        self._agreed: dict[str, bool] = {}

    def split(self, text: str) -> list[str]:
        """Split the text into ordered pre-tokens. Each special token is a single pre-token."""
        pretokens = []
        for index, part in enumerate(self._special.split(text)):
            pretokens += [part] if index % 2 else self._split_ordinary(part)
        return pretokens

    def encoder(self) -> Encoder:
        """Return an encoder that does not truncate, pad or add special tokens."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pretoken: tokenizer.encode(pretoken, add_special_tokens=False).ids

    def _split_ordinary(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._is_byte_level and all(
            map(self._agree_on, set(self._unusual.findall(text)))
        ):
            return self._pattern.findall(text, concurrent=False)
        return self._split_by_library(text)

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)
        ]

    def _agree_on(self, character: str) -> bool:
        if character not in self._agreed:
            sample = character.join(["a", "1", "!", " ", "a"])
            self._agreed[character] = self._pattern.findall(
                sample
            ) == self._split_by_library(sample)
        return self._agreed[character]


class SentencePiecePreTokenizer:
    """SentencePiece pre-tokenizer. Each pre-token is a normalized word with its leading spaces.

    SentencePiece does not pre-tokenize text itself. However, if no vocabulary piece spans a word
    and the following space, no token can cross that boundary.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        if SPACE_MARK not in pieces or not all(map(self._pattern.fullmatch, pieces)):
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)

    def split(self, text: str) -> list[str]:
        """Split the text into ordered pre-tokens, with spaces replaced by ``SPACE_MARK``."""
        return self._pattern.findall(self._processor.normalize(text), concurrent=False)

    def encoder(self) -> Encoder:
        """Return an encoder that compensates for the dummy prefix space the model may add."""
        return self._encode

    def _encode(self, pretoken: str) -> list[int]:
        if pretoken == SPACE_MARK:
            return [self._processor.piece_to_id(SPACE_MARK)]
        for text in (pretoken.removeprefix(SPACE_MARK), pretoken):
            if self._processor.normalize(text) == pretoken:
                return self._processor.encode(text)
        raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)


def load_pre_tokenizer(path: str) -> PreTokenizer:
    """Load a pre-tokenizer from a local file: SentencePiece for ``.model``, else ``tokenizers``."""
    file = Path(path)
    if file.suffix == ".model":
        return SentencePiecePreTokenizer(file.read_bytes())
    return JsonPreTokenizer(file.read_text(encoding="utf-8"))
