"""Test corpora and brute-force reference implementations. All text here is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "ra", "só", "ti", "ße", "wa", "yo", "ze")
TOXIC_WORDS = ("grumblefitch", "snarkwaddle", "flibbertog")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_id",
    "sort_id",
    "node",
    "words",
    "spans",
    "score",
    "found",
    "label",
    "count",
    "copies",
    "position",
    "document",
    "paragraph",
    "removed",
    "new_text",
    "_lane",
    "a.b",
)


def prose(seed: Hashable, words: int) -> str:
    """Generate deterministic random text. Different seeds share no long word sequence."""
    rng = random.Random(repr(seed))
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def replace_words(text: str, seed: Hashable, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with random tokens."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def insulting(seed: int, words: int, insults: tuple[str, ...] = TOXIC_WORDS) -> str:
    """Generate random text with a few words replaced by insults."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), 2 + words // 40):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and long texts; null, duplicate and extreme IDs; a repeated row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, ""),
        (904, "İ K \x00a 😀 a b"),
        (905, prose("long", 90_000)),
        (906, prose("twice", 70)),
        (906, prose("twice", 70)),
        (907, prose("one", 70)),
        (907, prose("other", 70)),
        (None, prose("nameless", 70)),
        (None, prose("one", 70)),
        (-(2**63), prose("lowest", 70)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with any extra fields and conflicting column names."""
    df = make_df(
        spark, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}", rows
    )
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets: Mapping, threshold_pct: int = 75) -> list[tuple]:
    """Return all key pairs whose sets are non-empty and meet the Jaccard similarity threshold."""
    return [
        (left, right)
        for (left, a), (right, b) in combinations(sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct rows sorted by ID, nulls last. Tie order is irrelevant for these corpora."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def spans_by_brute_force(
    rows: list[tuple], length: int, keep_first: bool
) -> list[tuple]:
    """Compute the expected ``find_repeated_spans`` output by enumerating every byte window."""
    texts = {row: (row[1] or "").encode() for row in deduplicate_and_sort(rows)}
    positions = [
        (row, i) for row, text in texts.items() for i in range(len(text) - length + 1)
    ]
    window_hashes = [hash(texts[row][i : i + length]) for row, i in positions]
    counts, seen = Counter(window_hashes), set()
    masks = {row: bytearray(len(text)) for row, text in texts.items()}
    for (row, i), window_hash in zip(positions, window_hashes):
        if window_hash in seen or not keep_first and counts[window_hash] > 1:
            masks[row][i : i + length] = b"x" * length
        seen.add(window_hash)
    return [
        (
            row[0],
            len(texts[row]),
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"x+", masks[row])
            ],
            bytes(byte for byte, masked in zip(texts[row], masks[row]) if not masked),
        )
        for row in rows
    ]


def passages_by_brute_force(
    rows: list[tuple], length: int, keep_first: bool
) -> list[list[dict]]:
    """Compute each row's expected ``passages`` by enumerating every window of ``length`` words."""
    occurrences = []
    for row in deduplicate_and_sort(rows):
        words = list(re.finditer(rb"\S+", ascii_lower(row[1]).encode()))
        for first, last in zip(words, words[length - 1 :]):
            window = b" ".join(first.string[first.start() : last.end()].split())
            occurrences.append((row, first.start(), last.end(), window))
    counts = Counter(window for *_, window in occurrences)
    seen = set()
    passages = {row: [] for row in rows}
    for row, start, end, window in occurrences:
        if window in seen or not keep_first and counts[window] > 1:
            if passages[row] and start < passages[row][-1]["end"]:
                start = passages[row].pop()["start"]
            passages[row].append({"start": start, "end": end})
        seen.add(window)
    return [passages[row] for row in rows]
