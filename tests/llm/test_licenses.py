"""Tests for license detection. The notices are synthetic or quote public license texts."""

import re

import pytest

from rosterlens.llm.license_rules import RULES, Rule
from rosterlens.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(RULES)
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "GNU Affero General Public License v3 or later": ["agpl-3.0"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either\n"
    " * version 2.1 of the License, or (at your option) any later version.": [
        "lgpl-2.1"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Copyright (c) 2031 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Neither the name of Some Body nor the names of its contributors": ["bsd-3-clause"],
    "Use the MIT license or the Mozilla Public License 2.0.": ["mit", "mpl-2.0"],
    "This part is not licensed under the MIT License.": [],
    "Licensed under the Wombat Sharing License.": ["unknown-license"],
    "Please submit license plates to the apache licensee.": [],
}


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_notices_get_most_specific_label(notice, labels):
    _, detections = SCANNER.scan(notice.encode())
    assert (
        sorted({d.label for d in detections if d.label and not d.suppressed}) == labels
    )


def test_no_rule_can_match_without_its_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        re.compile(rule.pattern)
        top_level_pattern, num_removed = rule.pattern, 1
        while num_removed:
            top_level_pattern, num_removed = re.subn(
                r"\([^()]*\)(\{[\d,]+\})?\??", " ", top_level_pattern
            )
        assert "|" not in top_level_pattern
        assert f" {rule.keyword} " in f" {top_level_pattern} "


def shortest_match(parsed_pattern):
    """Build a string matching a parsed regex, using first alternatives and minimum repetitions."""
    opcode_handlers = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(bounds[0]),
        "CATEGORY": lambda _: "7",
        "IN": lambda choices: shortest_match(choices[:1]),
        "BRANCH": lambda branch: shortest_match(branch[1][0]),
        "SUBPATTERN": lambda group: shortest_match(group[-1]),
        "MAX_REPEAT": lambda repeat: shortest_match(repeat[2]) * repeat[0],
        "MIN_REPEAT": lambda repeat: shortest_match(repeat[2]) * repeat[0],
        "ASSERT_NOT": lambda _: "",
    }
    return "".join(
        opcode_handlers[opcode.name](value) for opcode, value in parsed_pattern
    )


def test_every_rule_is_reachable_via_its_keyword():
    for rule_index, rule in enumerate(RULES):
        _, detections = SCANNER.scan(
            shortest_match(re._parser.parse(rule.pattern)).encode()
        )
        assert rule_index in {d.rule for d in detections}, rule.pattern


def test_containment_and_priority_resolve_overlaps():
    spans = [(0, 5, 50), (1, 2, 50), (4, 8, 50), (8, 9, 40), (9, 12, 30)]
    spans += [(20, 21, 90), (19, 25, 10), (0, 5, 50)]
    detections = [
        Detection(*span[:2], rule_index, "x", span[2])
        for rule_index, span in enumerate(spans)
    ]
    assert sorted(d.rule for d in resolve_overlaps(detections) if not d.suppressed) == [
        0,
        2,
        4,
        5,
    ]


def test_scans_full_text_and_finds_no_license_in_edge_case_rows(spark):
    rows = [
        (1, f"{generate_text(1, 50_000)} MIT--license, mit\nLICENSE"),
        *make_edge_case_rows(),
    ]
    results = scan_licenses(with_conflicting_columns(table(spark, rows))).collect()
    actual = [
        (row["doc_id"], [d[:2] for d in row["detections"]], *row[3:]) for row in results
    ]
    expected = [(1, [(50_000, 50_001), (50_002, 50_003)], ["mit"], 0.5)]
    assert sort_rows(actual) == sort_rows(
        expected + [(row[0], [], [], 0.0) for row in rows[1:]]
    )


def test_supports_custom_rules(spark):
    rules = [Rule.parse("house", 75, "<house rules> v[0-9]+")]
    result = scan_licenses(
        table(spark, [(1, "MIT License; House Rules v12")]), rules
    ).first()
    assert (result["licenses"], result["confidence"]) == (["house"], 0.75)
