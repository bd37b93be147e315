"""Text normalization, boilerplate removal, line splitting and tokenization."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    element_at,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    rlike,
    size,
    split,
    startswith,
    substr,
    substring_index,
    transform,
    when,
)

# Token patterns, applied after lowercasing. They must not match whitespace.
ASCII_WORD = "[a-z']+"
UNICODE_WORD = r"[\p{L}']+"

# English function words, plus the fragments left by splitting contractions at a curly apostrophe.
STOP_WORDS = tuple("""
    a about all am an and are as at be been but by can could d did do does don down for from had
    has have he her him his i if in into is it its just ll m may me might my no not of on one or
    our out over re s said shall she should so t than that the their them then there these they
    this those to too up us ve very was we were what which who whom will with would you your
    """.split())

# Markers that separate the publisher's header and licence footer from the body.
START_MARKER_PREFIX = r"\*\*\* ?START OF"
START_MARKER = rf"(?s){START_MARKER_PREFIX}.*?\*\*\*"
END_MARKERS = ("*** END OF", "***END OF")

# LF, CR, vertical tab, form feed, U+0085, U+2028 and U+2029, then the separators U+001C to U+001E.
LINE_BREAK = r"[\v\x1C-\x1E]"

PASSAGE_CHARS = 32_768


def normalize_text(text: Column | str) -> Column:
    """Strip one leading byte-order mark (BOM) and normalize CRLF and CR line endings to LF."""
    has_bom = startswith(text, lit("\ufeff"))
    without_bom = substr(text, when(has_bom, 2).otherwise(1))
    return replace(_replace_crlf(without_bom), lit("\r"), lit("\n"))


def body(text: Column | str) -> Column:
    """Extract the untrimmed text between the first start marker and the first end marker.

    Returns the full text if either marker is missing, or an empty string if they overlap or are
    reversed. Splits on the markers instead of using offsets: Spark's regex offsets count UTF-16
    code units while substrings count code points, so an emoji in the header would shift the result.
    """
    before_end, has_end = text, lit(False)
    for marker in END_MARKERS:
        before_end = substring_index(before_end, marker, 1)
        has_end |= contains(text, lit(marker))
    body_text = coalesce(get(split(before_end, START_MARKER, 2), 1), lit(""))
    return coalesce(when(has_end & rlike(text, lit(START_MARKER)), body_text), text)


def split_lines(text: Column | str) -> Column:
    """Split text into lines without terminators. A trailing line break adds no empty line."""

    def drop_trailing_empty(lines: Column) -> Column:
        return F.slice(
            lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int")
        )

    # Bind the split result to a lambda argument so it is evaluated once, not once per reference.
    return transform(
        array(split(_replace_crlf(text), LINE_BREAK)), drop_trailing_empty
    )[0]


def words(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Lowercase the text and return the tokens matching ``pattern``, in order."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def passages(text: Column | str, chars: int = PASSAGE_CHARS) -> Column:
    """Split text into chunks of about ``chars`` characters, breaking only before whitespace."""
    chunks = regexp_extract_all(text, lit(rf"(?s).{{1,{chars}}}+\S*+"), 0)
    return when(octet_length(text) > chars, chunks).otherwise(array(text))


def is_content_word(
    word: Column | str = "word", stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return whether a word is longer than one character and is not a stop word."""
    word = col(word) if isinstance(word, str) else word
    return (length(word) > 1) & ~word.isin(list(stop_words))


def _replace_crlf(text: Column | str) -> Column:
    return replace(text, lit("\r\n"), lit("\n"))
