import random
import re
from itertools import permutations

import pyarrow as pa
import pytest

from farefolio.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    band_signatures,
    remove_repeated_paragraphs,
    find_repeated_paragraphs,
    tune_bands,
)
from farefolio.llm.paragraphs import EDGE_WORDS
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
from tests.support import assert_same_rows, collect_tuples


def test_tuned_bands_have_high_recall_at_threshold_and_few_false_positives():
    bands, width = tune_bands(0.75, 0.999)
    assert (bands, width) == (19, 4)
    word_lists = [prose(seed, 44).split() for seed in range(2000)]

    def hash_prefixes(num_words):
        texts = pa.array(" ".join(words[:num_words]) for words in word_lists)
        return band_signatures(texts, 5, bands, width).values.reshape(-1, bands)

    assert (hash_prefixes(44) == hash_prefixes(34)).any(axis=1).mean() >= 0.997
    assert (hash_prefixes(44) == hash_prefixes(12)).any(axis=1).mean() <= 0.05
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.999)


def test_removed_paragraphs_match_brute_force(spark):
    rng = random.Random(4)
    pool = [replace_words(prose(i % 5, 90), i, i % 4) for i in range(150)]
    pool += ["", "A short heading", prose("nineteen", 19), prose("twenty", 20)] * 8
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=doc_id % 7))) for doc_id in range(90)
    ]
    rows += make_edge_case_rows()

    def is_long(line):
        return len(line.split()) >= 20

    has_long_line = {
        row: any(map(is_long, (row[1] or "").encode().split(b"\n"))) for row in rows
    }
    lines = [
        (row, line)
        for row in deduplicate_and_sort(rows)
        for line in re.finditer(
            b".*\n?" if has_long_line[row] else b"(?s).+", (row[1] or "").encode()
        )
    ]
    shingles = {
        i: (
            shingle_set(line[0].decode())
            if is_long(line[0]) or not has_long_line[row]
            else set()
        )
        for i, (row, line) in enumerate(lines)
    }
    removed = {row: [] for row in rows}
    deduped = dict.fromkeys(rows, "")
    for i, cluster in sorted(
        find_connected_components(shingles, find_similar_pairs(shingles)).items()
    ):
        (row, line), (canonical_row, canonical_line) = lines[i], lines[min(cluster)]
        if line is canonical_line:
            deduped[row] += line[0].decode()
        else:
            canonical_ref = {
                "kept_doc_id": canonical_row[0],
                "kept_start": canonical_line.start(),
            }
            removed[row].append(
                {"start": line.start(), "end": line.end(), **canonical_ref}
            )
    expected = [
        (row[0], len((row[1] or "").encode()), removed[row], deduped[row])
        for row in rows
    ]
    actual = collect_tuples(
        find_repeated_paragraphs(
            documents(spark, rows), ParagraphDedupConfig(passage_words=None)
        )
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_passages_inside_paragraphs_and_across_short_lines(spark):
    def embed(seed, passage):
        return (
            f"{prose(('a', seed), 80)} {seed}<{passage}>{seed} {prose(('z', seed), 80)}"
        )

    passages = [f" {prose(('passage', i), 51)} " for i in range(30)]
    passages[1] = re.sub(r"((?: \S+){7}) ", "\\1\n ", passages[1])
    originals = [embed(i, passage) for i, passage in enumerate(passages)]
    repeats = [
        embed(100 + i, passage)
        for i, passage in enumerate(passages + passages[:1] * 50)
    ]
    rows = list(enumerate([*originals, *repeats, f"{repeats[2]} too", originals[1]]))
    df = documents(spark, rows + make_edge_case_rows()[:-2])
    deduped = {row.doc_id: row.text for row in find_repeated_paragraphs(df).collect()}

    assert [deduped[doc_id] for doc_id in range(30)] == originals and deduped[
        rows[-1][0]
    ] == ""
    assert all(
        deduped[doc_id] == (text or "") for doc_id, text in make_edge_case_rows()[:8]
    )
    for doc_id, text in rows[30:-2]:
        (before, rest, after), parts = re.split("[<>]", deduped[doc_id]), re.split(
            "[<>]", text
        )
        assert [before, after] == parts[::2] and len(rest.split()) <= 2 * EDGE_WORDS


def surround_with_prose(seed, passage):
    return (
        f"{prose(('a', seed), 80)} {seed}< {passage} >{seed} {prose(('z', seed), 80)}"
    )


def assert_only_boundary_words_remain(deduped_text, original_text, passages=1):
    before, rest, after = re.split("[<>]", deduped_text)
    assert [before, after] == re.split("[<>]", original_text)[::2]
    assert len(rest.split()) <= 2 * EDGE_WORDS * passages


def test_detects_passage_regardless_of_source_duplicate_count(spark):
    texts, original_ids, quoting_ids = [], [], []
    for num_copies in (31, 40, 200):
        lines = [prose((num_copies, i), 100) for i in range(5)]
        original_ids.append(len(texts))
        texts += ["\n".join(lines)] * num_copies
        quoting_ids.append(len(texts))
        texts.append(surround_with_prose(num_copies, " ".join(lines[2].split()[20:80])))
    rows = list(enumerate(texts))
    report_df = find_repeated_paragraphs(documents(spark, rows + rows[::3]))
    deduped = dict(collect_tuples(report_df.select("doc_id", "text")))

    assert {doc_id for doc_id, text in deduped.items() if text} == {
        *original_ids,
        *quoting_ids,
    }
    assert all(deduped[doc_id] == texts[doc_id] for doc_id in original_ids)
    for doc_id in quoting_ids:
        assert_only_boundary_words_remain(deduped[doc_id], texts[doc_id])


def test_preserves_source_of_overlapping_quotes_and_removes_repeats_within_document(
    spark,
):
    source = prose("quoted", 300)
    line = prose("echoed", 60)
    starts = [*range(0, 200, 4), *[0, 200] * 30]
    quotes = [
        surround_with_prose(n, " ".join(source.split()[i : i + 100]))
        for n, i in enumerate(starts)
    ]
    repeated_lines = f"{line}\n{replace_words(line, 0, 1)}"
    rows = list(enumerate([repeated_lines, repeated_lines, *[source] * 40, *quotes]))
    deduped = dict(
        collect_tuples(
            find_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
        )
    )

    assert [deduped[doc_id] for doc_id in range(42)] == [
        f"{line}\n",
        "",
        source,
        *[""] * 39,
    ]
    for doc_id, text in rows[42:]:
        assert_only_boundary_words_remain(deduped[doc_id], text)


def test_detects_adjacent_frequent_passages(spark):
    passages = [prose(("common", i), 60) for i in range(12)]
    sources = [
        surround_with_prose(i, passage)
        for i, passage in enumerate(passages * 40 + passages[:6])
    ]
    pairs = map(" ".join, permutations(passages, 2))
    rows = list(
        enumerate(
            sources
            + [surround_with_prose(f"p{i}", pair) for i, pair in enumerate(pairs)]
        )
    )
    deduped = dict(
        collect_tuples(
            find_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
        )
    )

    assert all(deduped[doc_id] == text for doc_id, text in rows[: len(passages)])
    for doc_id, text in rows[len(sources) :]:
        assert_only_boundary_words_remain(deduped[doc_id], text, passages=2)


def test_removes_short_duplicate_texts_and_keeps_short_lines_in_other_texts(spark):
    note = prose("note", 6)
    verse = "\n".join(prose(("verse", i), 8) for i in range(4))
    originals = [note, verse, "Hello", " \n", " \n", f"{note}\n{prose('brief', 12)}"]
    originals += [f"{note}\n{prose(seed, 30)}" for seed in range(2)]
    duplicates = [note, f"\n{note}\n", verse, f"{verse} too", "Hello"]
    report_df = find_repeated_paragraphs(
        documents(spark, list(enumerate(originals + duplicates)))
    )
    assert_same_rows(
        report_df.select("doc_id", "text"),
        list(enumerate(originals + [""] * len(duplicates))),
    )


def test_detects_shared_passage_of_repeating_words(spark):
    passages = [
        " ".join([prose(period, period)] * (60 // period)) for period in (1, 2, 3)
    ]
    rows = [
        (i, surround_with_prose(i, passage)) for i, passage in enumerate(passages * 2)
    ]
    deduped = dict(
        collect_tuples(
            find_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
        )
    )

    assert all(deduped[doc_id] == text for doc_id, text in rows[:3])
    for doc_id, text in rows[3:]:
        assert_only_boundary_words_remain(deduped[doc_id], text)


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    passage = prose("passage", 60)
    texts = [
        passage,
        f"Intro\n{replace_words(passage, 0, 1)}\nEnd",
        f"{passage}\n",
        None,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    deduped_df = remove_repeated_paragraphs(documents(spark, rows, "n_chars bigint"))
    expected = [rows[0], (1, "Intro\nEnd", 9), rows[3]]
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_find_repeated_paragraphs_handles_empty_input(no_documents):
    assert find_repeated_paragraphs(no_documents).isEmpty()
