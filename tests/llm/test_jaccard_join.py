import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farefolio.llm import linking, partenum
from farefolio.llm.arrays import mix64
from farefolio.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    similar_pairs,
    similarity_classes,
)
from farefolio.llm.linking import Similarity
from farefolio.llm.partenum import Signings
from farefolio.llm.words import HashSets
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    documents,
    replace_words,
    deduplicate_and_sort,
    make_edge_case_rows,
    prose,
    shingle_set,
    find_similar_pairs,
)
from tests.support import assert_same_rows


def make_near_duplicate_rows() -> list[tuple]:
    """Build exact and borderline duplicates, a chain of edits, and texts sharing a passage."""
    original = prose("original", 120)
    passage = prose("passage", 60)
    texts = [
        original,
        original.upper(),
        original,
        "a b",
        "A  b",
        "a b c",
        "a a a a a a",
        "a " * 9,
    ]
    texts += [replace_words(original, seed, 1 + seed % 6) for seed in range(80)]
    texts += [f"{passage} {prose(seed, 5 + seed % 30)}" for seed in range(60)]
    texts += [prose("tie", num_words) for num_words in (44, 34, 26)]
    texts.append(prose("chain", 300))
    for step in range(25):
        texts.append(replace_words(texts[-1], step, 8))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def cluster_by_brute_force(rows: list[tuple]) -> tuple[dict, dict]:
    shingles = {row: shingle_set(row[1]) for row in rows}
    return shingles, find_connected_components(shingles, find_similar_pairs(shingles))


@pytest.mark.parametrize("threshold", [0.3, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("extra_parts", [1, partenum.EXTRA_PARTS])
def test_similar_sets_always_share_a_signature(monkeypatch, threshold, extra_parts):
    monkeypatch.setattr(partenum, "EXTRA_PARTS", extra_parts)
    rng, similarity, sets = random.Random(3), Similarity.of(threshold, 5), []
    for pair in range(1500):
        union = rng.choice([rng.randint(1, 12), rng.randint(1, 300)])
        overlap = next(
            count for count in range(union + 1) if similarity.reached(count, union)
        )
        values = mix64(np.arange(union) + 1000 * pair)
        left_only = rng.randint(0, union - overlap)
        sets += [np.sort(values[: left_only + overlap]), np.sort(values[left_only:])]

    signings = Signings.of(
        HashSets(np.concatenate(sets), np.array(list(map(len, sets)))), similarity
    )
    signatures, signing_ids = signings.used()
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    selected = signings.offered(counts[inverse])
    needs_fallback = signings.spare() <= 0
    join_keys = defaultdict(set)
    for row, signature in zip(
        signings.row[signing_ids[selected]], signatures[selected].tolist()
    ):
        join_keys[row].add(signature)
    for row, band in zip(
        signings.row[needs_fallback], signings.band[needs_fallback].tolist()
    ):
        join_keys[row].add(band)
    assert all(join_keys[row] & join_keys[row + 1] for row in range(0, len(sets), 2))
    assert len(selected) < len(signatures)


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_similarity_classes_match_brute_force(spark, request, monkeypatch, tiny_blocks):
    if tiny_blocks:
        monkeypatch.setattr(linking, "BLOCK_BYTES", 10_000)
        request.getfixturevalue("no_broadcasts")
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    shingles, clusters = cluster_by_brute_force(rows)
    expected = [
        (
            row[0],
            len(shingles[row]),
            deduplicate_and_sort(clusters[row])[0][0],
            sum(other in clusters[row] for other in rows),
        )
        for row in rows
    ]
    assert_same_rows(similarity_classes(documents(spark, rows)), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 30_000)
    first_ids = {text: doc_id for doc_id, text in reversed(make_near_duplicate_rows())}
    shingles = {doc_id: shingle_set(text, 3) for text, doc_id in first_ids.items()}
    pairs_df = similar_pairs(
        documents(spark, make_near_duplicate_rows()), threshold=0.8, shingle_words=3
    )
    assert_same_rows(
        pairs_df, [tuple(sorted(pair)) for pair in find_similar_pairs(shingles, 80)]
    )


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_similar_document_counts_match_brute_force(
    spark, request, monkeypatch, tiny_blocks
):
    if tiny_blocks:
        monkeypatch.setattr(linking, "BLOCK_BYTES", 10_000)
        request.getfixturevalue("no_broadcasts")
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    shingles, clusters = cluster_by_brute_force(rows)
    edges = find_similar_pairs({i: shingles[row] for i, row in enumerate(rows)})
    degrees = Counter(node for edge in edges for node in edge)
    first_ids = {
        row[1]: row[0] for row in reversed(deduplicate_and_sort(rows)) if shingles[row]
    }
    expected = [
        (
            row[0],
            first_ids.get(row[1], row[0]),
            deduplicate_and_sort(clusters[row])[0][0],
            degrees[i],
        )
        for i, row in enumerate(rows)
    ]
    assert_same_rows(count_similar_documents(documents(spark, rows)), expected)


def test_count_similar_documents_handles_empty_input(no_documents):
    assert count_similar_documents(no_documents).isEmpty()


def test_keeps_first_row_per_cluster_and_preserves_columns(spark):
    rows = make_near_duplicate_rows()[:40] + make_edge_case_rows()
    first_rows = {
        deduplicate_and_sort(cluster)[0]
        for cluster in cluster_by_brute_force(rows)[1].values()
    }
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in first_rows],
    )


def test_similarity_classes_handles_empty_input_and_rejects_invalid_threshold(
    no_documents,
):
    assert similarity_classes(no_documents).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        similarity_classes(no_documents, threshold=0)
