import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.license_templates import BASE_TEMPLATES, STANDARD_TEMPLATES
from playmart.llm.licenses import TemplateAutomaton, scan_licenses
from playmart.llm.queries import document_licenses
from playmart.llm.words import split_words
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_text,
    read_stored_rows,
    table,
    tokenize,
)
from tests.support import collect_tuples

STANDARD_AUTOMATON = TemplateAutomaton(
    template.markup for template in STANDARD_TEMPLATES
)

# The copyright holder named here is fictional.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: * Redistributions of source code must
retain the copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. (c) Neither the name of Example Widgets Ltd nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_LICENSE_TEXT, {"bsd-3-clause"}),
        (BSD_LICENSE_TEXT.replace("must reproduce", "need not reproduce"), set()),
        (BSD_LICENSE_TEXT.replace("Example", "very " * 30), set()),
        ("It is DISTRIBUTED under the terms of the Expat licence.", {"mit"}),
        ("licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            {"cc-by-nc", "all-rights-reserved"},
        ),
        ("Ein Auto mit License Plate", set()),
    ],
    ids=range(8),
)
def test_templates_allow_variation_only_in_marked_regions(text, labels):
    matches = STANDARD_AUTOMATON.matches(split_words(text.encode()))
    assert {STANDARD_TEMPLATES[index].label for index, _, _ in matches} == labels


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("abc", max_size=14))
def test_automaton_matches_equivalent_regexes(letters):
    regex_by_template = {
        "a [b [c]] a": "a(bc?)?a",
        "{a|b c|} c <gap:2> b": "(a|bc|)c.{0,2}b",
        "<lead:1> [a] {b [a]|c} a": ".?a?(ba?|c)a",
        "a a": "aa",
    }
    expected = {
        (index, start): end
        for index, pattern in enumerate(regex_by_template.values())
        for start in range(len(letters))
        for end in range(start + 1, len(letters) + 1)
        if re.fullmatch(pattern, letters[start:end])
    }
    matches = TemplateAutomaton(regex_by_template).matches(
        [letter.encode() for letter in letters]
    )
    assert {(index, start): end for index, start, end in matches} == expected


@pytest.mark.parametrize("markup", ["a [b", "a } b", "[a] <any:3>", ""])
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


def test_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "CC_BY/NC cc by nc"),
        (3, "écc by nc"),
        (3, "écc by nc"),
    ]
    rows.append((4, generate_text(0, 100_000) + " under the MIT license"))
    scanned = scan_licenses(table(spark, TEXT_SCHEMA, rows), BASE_TEMPLATES)
    actual = collect_tuples(scanned, "doc_id", "n_words", "licenses.start")
    assert Counter(
        (doc_id, n_words, *starts) for doc_id, n_words, starts in actual
    ) == Counter(
        [(1, 0), (2, 0), (None, 6, 0, 3), (3, 3), (3, 3), (4, 100_004, 100_000)]
    )
    assert scan_licenses(table(spark, TEXT_SCHEMA)).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in document_licenses(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        words, row = tokenize(text), rows_by_id[doc_id]
        label_by_start = {
            start: template.label
            for template in BASE_TEMPLATES
            for phrase in [template.markup.split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        first = min(label_by_start, default=None)
        last = max(label_by_start, default=None)
        labels = sorted(set(label_by_start.values()))
        assert row[1:6] == (
            len(words),
            len(label_by_start),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        mentions_gpl = "gnu general public license version 3" in " ".join(words)
        assert ("gpl-3" in row.labels) == mentions_gpl
        assert (0 < row.score <= 1) if row.labels else row.score == 0
