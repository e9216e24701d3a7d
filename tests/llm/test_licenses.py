import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.llm import licenses, queries
from footfall.llm.license_rules import NAMES, RULES, Rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_rows

SCANNER = licenses.LicenseScanner(RULES)
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def get_unsuppressed_labels(text, scanner=SCANNER):
    return [hit.label for hit in scanner.scan(text.encode())[1] if not hit.suppressed]


def reference_phrase_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), min(starts), max(starts), labels


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("https://creativecommons.org/licenses/by-nc-sa/2.5/", ["cc-by-nc-sa-2.5"]),
        ("Creative Commons Attribution-ShareAlike License", ["cc-by-sa"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License", ["agpl"]),
        ("GPLv2 or the Apache License, Version 2.0", ["gpl-2.0", "apache-2.0"]),
        ("Released under the MIT License.", ["mit"]),
        ("the 3-clause BSD license", ["bsd-3-clause"]),
        (
            "Permission is hereby granted, free of charge, to any\nperson obtaining a copy",
            ["mit"],
        ),
        ("Copyright (c) 2020. Tous droits réservés.", ["copyright", "reserved"]),
        ("Er kam mit dem Zug. The general public has rights. Acc by then.", []),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_detects_every_license_by_spdx_identifier():
    for label, _, _, versions in NAMES:
        for spdx_id in [label, *(f"{label}-{version}" for version in versions.split())]:
            assert get_unsuppressed_labels(
                f"// SPDX-License-Identifier: {spdx_id.upper()}"
            ) == [spdx_id]


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sampled_from([rule for rule in RULES if "\\" not in rule.pattern]), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split()
    assert set(words) & set(rule.keywords.split())


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    rules = [
        Rule("inner", "b", "b c", 50),
        Rule("outer", "a", "a b c", 50),
        Rule("twin", "a", "a b c", 50),
        Rule("neighbour", "c", "c d", 50),
        Rule("weak", "d", "d e", 40),
        Rule("gated", "absent", "f", 90),
    ]
    assert get_unsuppressed_labels("a b c d e f", licenses.LicenseScanner(rules)) == [
        "outer",
        "neighbour",
    ]


def test_scans_edge_case_rows_without_shuffle(spark):
    rows = with_edge_case_rows([generate_text(1, 200_000) + " CC BY-SA 3.0"])
    scanned_df = licenses.scan_licenses(make_documents_df(spark, rows))
    assert "Exchange" not in get_physical_plan(scanned_df)
    actual = Counter(
        (doc_id, tuple(labels), score)
        for doc_id, _, _, labels, score in collect_rows(scanned_df)
    )
    unmatched_rows = [(doc_id, (), 0) for doc_id, _ in rows if doc_id != 0]
    assert actual == Counter(unmatched_rows + 2 * [(0, ("cc-by", "cc-by-sa-3.0"), 0.9)])


def test_literal_phrase_detection_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [text for text, in read_stored_rows(sample_dir, "documents", "text")]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by_CC\nBY cc cc by",
        "écc by",
        "Lesser General Public License cc byé",
    ]
    result = collect_rows(
        queries.document_licenses(spark, write_corpus(tmp_path, texts))
    )
    assert sorted(row[:6] for row in result) == [
        reference_phrase_matches(*row) for row in enumerate(texts)
    ]
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in result)
