import re

from hypothesis import given, settings
from hypothesis import strategies as st

from branchvoice.llm.license_rules import RULES
from branchvoice.llm.licenses import (
    RuleMatch,
    LicenseMatcher,
    resolve_overlaps,
    scan_licenses,
)
from tests.helpers import assert_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
)

# Synthetic license notices mapped to hand-assigned expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: BSD-3-Clause OR Apache-2.0": ["apache-2", "bsd-3-clause"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public\n * Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "the GNU General Public License as published by the Free Software Foundation; "
    "either version 2": ["gpl-2"],
    "LGPLv3, or the GNU GPL": ["gpl", "lgpl-3"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Licensed under CC BY 4.0.": ["cc-by"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit Lizenz. An Apache helicopter; cc by noon; submit license plates.": [],
    "under the MIT licenseé": [],
}


def test_assigns_most_specific_labels(spark):
    result_df = scan_licenses(make_corpus(spark, enumerate(NOTICES)))
    expected = [
        (doc_id, labels, bool(labels)) for doc_id, labels in enumerate(NOTICES.values())
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "labels", "score BETWEEN 0.1 AND 1"), expected
    )


def test_suppressed_detections_are_still_reported(spark):
    detections_df = scan_licenses(
        make_corpus(spark, [(1, "é, CC_BY_NC_SA")])
    ).selectExpr("inline(detections)")
    expected = [("cc-by-nc", 1, 4, True), ("cc-by-nc-sa", 1, 5, False)]
    assert_rows(detections_df.select("label", "start", "end", "suppressed"), expected)


@given(st.data())
@settings(deadline=None, max_examples=1500)
def test_prefilter_has_no_false_negatives(data):
    rule_index = data.draw(st.sampled_from(range(len(RULES))))
    simplified_pattern = RULES[rule_index].pattern.replace(r"\S+", "[a-z]{1,3}")
    words = (
        data.draw(st.from_regex(simplified_pattern, fullmatch=True)).encode().split()
    )
    assert LicenseMatcher([RULES[rule_index]]).hits(words)


@given(
    st.sets(
        st.tuples(st.integers(0, 3), st.integers(0, 9), st.integers(1, 5)), max_size=8
    )
)
def test_overlap_resolution_matches_brute_force(spans):
    matches = [
        RuleMatch(rule_index, start, start + length)
        for rule_index, start, length in spans
    ]

    def contains(outer, inner):
        covers = outer.start <= inner.start and inner.end <= outer.end
        return covers and (outer[1:] != inner[1:] or outer < inner)

    expected = set()
    for match in sorted(matches):
        overlaps = any(
            match.start < other.end and other.start < match.end for other in expected
        )
        if not overlaps and not any(contains(other, match) for other in matches):
            expected.add(match)
    assert resolve_overlaps(matches) == expected


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, random_text(1, 100_000) + " cc by nc" * 5000)]
    result_df = scan_licenses(with_clashing_columns(make_corpus(spark, rows)))
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert_rows(
        result_df.selectExpr("doc_id", "n_words", "size(detections)"),
        [
            (r[0], len(word_pattern.findall((r[1] or "").lower())), 5000 * (r[0] == 9))
            for r in rows
        ],
    )


def test_empty_table(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
