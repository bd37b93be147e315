"""The license notices in this file are synthetic test data and do not license anything."""

import re
from string import ascii_lowercase

import pytest

from farefolio.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from farefolio.llm.licenses import scan_licenses
from tests.llm.corpus import (
    extract_alphanumeric_words,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import get_physical_plan


def find_template_matches(spark, texts, **scan_kwargs):
    """Return each text's template matches as ``(word, label, score)`` tuples."""
    scan_df = scan_licenses(documents(spark, enumerate(texts)), **scan_kwargs).orderBy(
        "doc_id"
    )
    return [
        [
            (match.word, match.label, match.score)
            for match in row.matches
            if not match.is_base
        ]
        for row in scan_df.collect()
    ]


def test_finds_every_base_phrase_occurrence(spark):
    texts = [
        "MIT License",
        "mit-license, the Apache\nLICENSE; mit mit license license",
        "general public general public license",
        "limit license, mit licenses, mıt license, MİT license, apache x license, public license",
        "license general public",
        f"{prose('long', 50_000)} general public license",
        f"MIT license {prose('often', 18)} " * 10_000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        words = extract_alphanumeric_words(text)
        occurrences = [
            (i, label)
            for i in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        expected.append((doc_id, len(words), occurrences))

    scan_df = scan_licenses(documents(spark, rows))
    actual = [
        (row.doc_id, row.n_words, [(m.word, m.label) for m in row.matches if m.is_base])
        for row in scan_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not any(
        op in get_physical_plan(scan_df) for op in ("Python", "InArrow", "NestedLoop")
    )


def test_tokenizer_splits_on_all_ascii_separators_without_regex_ranges(spark):
    separators = [*map(chr, range(256)), "\u2003", "\u2028", "😀"]
    rows = [
        *enumerate(f"{sep}MIT{sep}License{sep}" for sep in separators),
        *make_edge_case_rows(),
    ]
    expected = [
        (doc_id, len(words), int(words == ["mit", "license"]))
        for doc_id, text in rows
        for words in [extract_alphanumeric_words(text)]
    ]

    scan_df = scan_licenses(documents(spark, rows))
    patterns = re.findall(r"\[\^\\x[^\]]*\]", get_physical_plan(scan_df))
    assert patterns and not any("-" in pattern for pattern in patterns)
    actual = [(row.doc_id, row.n_words, len(row.matches)) for row in scan_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_ascii_templates_skip_translate_and_do_not_match_non_ascii_letters(spark):
    templates = [Template(letter, letter, (letter,)) for letter in ascii_lowercase]
    non_ascii = [chr(code) for code in (*range(0x80, 0xD800), *range(0xE000, 0x20000))]
    # The invalid UTF-8 is synthetic test data.
    texts = [
        " ".join(non_ascii).encode(),
        "É I K".encode(),
        b"\xe2\x84 K \xc3K \xff",
        b"",
        None,
    ]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text binary")
    scan_df = scan_licenses(df, templates)

    assert "translate(coalesce(" not in get_physical_plan(scan_df)
    assert [
        (row.n_words, [(match.word, match.label) for match in row.matches])
        for row in sorted(scan_df.collect())
    ] == [
        (len(non_ascii), []),
        (3, [(1, "i"), (2, "k")]),
        (4, [(1, "k")]),
        (0, []),
        (0, []),
    ]


def test_non_ascii_template_letters_are_case_sensitive(spark):
    templates = [Template("free", "Édition libérée", ("Édition libérée",))]
    texts = ["ÉDITION LIBéRéE", "édition libérée", "ÉDITION LIBÉRÉE"]
    assert find_template_matches(spark, texts, templates=templates) == [
        [(0, "free", 1)],
        [],
        [],
    ]


def test_each_embedded_template_matches_only_its_own_label(spark):
    texts = [
        f"{prose(i, i % 5)}\n{template.text}. {prose(-i, i % 3)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, matches in zip(
        TEMPLATES, find_template_matches(spark, texts), strict=True
    ):
        assert {label for _, label, _ in matches} == {template.label}
        assert max(score for _, _, score in matches) == 1


def test_fuzzy_matching_allows_edits_but_requires_key_phrases_and_word_order(spark):
    mpl_text = next(
        template.text for template in TEMPLATES if template.label == "mpl-2.0"
    )
    inserted, substituted, no_key_phrase, name_only, large_gap = find_template_matches(
        spark,
        [
            mpl_text.replace("is subject", "is and stays subject"),
            mpl_text.replace("Source Code", "little program"),
            mpl_text.replace("Public", "Private"),
            "I like the Mozilla Public License, v. 2.0",
            mpl_text.replace("of the", prose(0, 9)),
        ],
    )
    assert inserted == [(13, "mpl-2.0", 1)]
    assert substituted == [(11, "mpl-2.0", pytest.approx(0.85, abs=0.05))]
    assert no_key_phrase == name_only == large_gap == []


def test_rare_corpus_words_have_higher_weight(spark):
    templates = [Template("house", "common house terms singular", ("house terms",))]
    texts = ["house terms singular", "common house terms", *["common"] * 200]
    with_rare, with_common, *_ = find_template_matches(
        spark, texts, templates=templates
    )
    assert [label for _, label, _ in with_rare] == ["house"] and with_common == []


def test_handles_empty_input_and_rejects_key_phrase_missing_from_template(no_documents):
    assert scan_licenses(no_documents).isEmpty()
    with pytest.raises(Exception, match="needs key phrases"):
        scan_licenses(no_documents, [Template("odd", "some terms", ("other words",))])
