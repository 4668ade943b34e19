import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from soundloom.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from soundloom.llm.licenses import LicenseScanner, scan_licenses
from soundloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents,
    folded_words,
    sort_rows,
    edge_case_rows,
    prose,
    collect_result_rows,
)


def find_unnamed_notices(text):
    scanner = LicenseScanner(
        LICENSE_NAMES, LICENSE_NOTICES, min_match=4, max_gap=20, min_coverage=0.5
    )
    (spans,) = scanner.scan(pa.record_batch({"text": [text.encode()]}))["license_spans"]
    return [span for span in spans if not span.name]


@settings(deadline=None, database=None)
@given(
    templates=st.lists(st.text("abc", max_size=12), max_size=4),
    text=st.text("abcd", max_size=20),
)
def test_matching_statistics_and_end_positions_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        matching_suffixes = (
            text[start:stop]
            for start in range(stop)
            if any(text[start:stop] in t for t in templates)
        )
        match = next(matching_suffixes, "")
        end_positions = [
            (n, i)
            for n, t in enumerate(templates)
            for i in range(len(t) + 1)
            if match and t[:i].endswith(match)
        ]
        assert (length, automaton.ends[state]) == (len(match), end_positions)


@pytest.mark.parametrize("label", LICENSE_NOTICES)
def test_distinguishes_notice_in_comment_from_similar_licenses(label):
    comment = LICENSE_NOTICES[label].upper().replace("\n", "\n * ")
    n_words = len(folded_words(comment))
    assert find_unnamed_notices(f"{prose(1, 30)} /* {comment} */ {prose(2, 30)}") == [
        (30, 30 + n_words, label, "", 1.0)
    ]


def test_matches_edited_notice_but_not_scattered_fragments():
    words = folded_words(LICENSE_NOTICES["mit"])
    edited = [*words[:20], "acme", "corp", *words[23:50], "x", *words[50:]]
    assert find_unnamed_notices(" ".join(edited)) == [
        (0, len(edited), "mit", "", (len(words) - 3) / len(words))
    ]
    fragments = [" ".join(words[i : i + 15]) for i in range(0, len(words), 15)]
    assert (
        find_unnamed_notices(f" {prose(3, 40)} ".join(fragments))
        == find_unnamed_notices(" ".join(reversed(fragments)))
        == []
    )
    assert [span.start for span in find_unnamed_notices(" ".join(words * 2))] == [
        0,
        len(words),
    ]


def test_finds_all_license_name_occurrences(spark):
    texts = [
        "CC BY-NC, cc cc by; the MIT\nLicense.",
        "mit licensed",
        "ends with apache",
        "license",
        LICENSE_NOTICES["gpl"],
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (9, f"{prose('long', 100_000)} Apache License"),
    ]
    actual = collect_result_rows(
        scan_licenses(documents(spark, rows, "n_words")),
        "text",
        "n_words",
        "license_spans",
    )
    assert sort_rows(row[:1] for row in actual) == sort_rows(row[1:] for row in rows)
    name_words = {name: folded_words(name) for name in LICENSE_NAMES}
    for text, n_words, spans in actual:
        words = folded_words(text)
        candidates = (
            (i, name)
            for name in name_words
            for i, word in enumerate(words)
            if word == name_words[name][0]
        )
        expected = [
            (i, name)
            for i, name in candidates
            if words[i : i + len(name_words[name])] == name_words[name]
        ]
        assert n_words == len(words)
        assert sorted(
            (span["start"], span["name"]) for span in spans if span["name"]
        ) == sorted(expected)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
