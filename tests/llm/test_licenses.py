"""Tests for patience alignment and detection of license notices embedded in synthetic text."""

import itertools
import random

from hypothesis import given
from hypothesis import strategies as st

from coverline.llm import jobs, licenses
from coverline.llm.license_templates import TEMPLATES, LicenseTemplate
from coverline.llm.licenses import patience_align, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_with_ids,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.tables import read_rows, collect_rows

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
BSD_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
    key=len,
)


def compute_lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths = list(lengths)
        for i, right_word in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_word == right_word
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(
        a < next_a and b < next_b
        for (a, b), (next_a, next_b) in itertools.pairwise(pairs)
    )
    assert len(patience_align(left, left)) == len(left)


@given(st.permutations("abcdefghij"), st.permutations("cdefghijkl"))
def test_alignment_of_unique_words_matches_lcs_length(left, right):
    assert len(patience_align(left, right)) == compute_lcs_length(left, right)


def test_repeated_words_become_anchors_within_gaps():
    assert patience_align("xaMay", "pqarMsat") == [(1, 2), (2, 4), (3, 6)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"😀 the {prose(1, 30)} {template.text} {prose(2, 30)}"
        for template in TEMPLATES
    ]
    actual = collect_by_doc_id(scan_licenses(create_docs_with_ids(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        (notice,) = actual[doc_id]["notices"]
        assert (notice["license"], notice["coverage"]) == (template.license, 1)
        assert texts[doc_id][notice["start"] : notice["end"]] == template.text.rstrip(
            ".:"
        )


def test_detects_edited_and_repeated_notices_without_false_positives(spark):
    edited = (
        MIT.upper()
        .replace("\n", "\n * ")
        .replace("PERSON OBTAINING", "FOLK WHO GET")
        .replace("MERGE, ", "")
    )
    cases = {
        edited: ["MIT"],
        f"{MIT} {MIT}": ["MIT", "MIT"],
        f"{prose(0, 100_000)} All rights reserved. All rights reserved.": [
            "All-Rights-Reserved"
        ]
        * 2,
        "CC BY-NC 4.0, and the code is under the MIT license": ["CC-BY-NC-4.0", "MIT"],
        " ".join(MIT.split()[::-1]): [],
        MIT[:200]: [],
        "the GNU General Public License, version 1, has 3 parts": ["GPL-1.0"],
        "a license to study under the staff of MIT": [],
        "Send the cc by mail. Une voiture au GPL. Install Apache 2.0 first. Allow me some artistic license.": [],
    }
    actual = collect_by_doc_id(scan_licenses(create_docs_with_ids(spark, cases)))
    assert [
        [notice["license"] for notice in actual[doc_id]["notices"]]
        for doc_id in sorted(actual)
    ] == list(cases.values())
    assert (
        0.9 < actual[0]["notices"][0]["coverage"] < 1
        and actual[3]["license_category"] == "restricted"
    )


def test_detects_real_world_notices(spark):
    cases = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": ("MIT,GPL-3.0", "copyleft"),
        "// SPDX-License-Identifier: (GPL-2.0+ WITH A-note) OR BSD-3-Clause\nx": (
            "GPL-2.0,BSD-3-Clause",
            "copyleft",
        ),
        "SPDX-License-Identifier: EPL-2.0": ("EPL-2.0", "copyleft"),
        "SPDX-License-Identifier: Unheard-Of-1.0": ("Unheard-Of-1.0", "restricted"),
        f"Copyright (c) 2020, Someone\nAll rights reserved.\n\n{BSD_TEXT}": (
            "BSD-3-Clause",
            "permissive",
        ),
        f"All rights reserved. {prose(0, 50)} MIT License": (
            "All-Rights-Reserved,MIT",
            "proprietary",
        ),
        "MIT License": ("MIT", "permissive"),
        "Licence: MIT": ("MIT", "permissive"),
        "Licensed under GPLv3": ("GPL-3.0", "copyleft"),
        "Licensed under the Apache 2.0 license": ("Apache-2.0", "permissive"),
        "CC BY-NC 2.5": ("CC-BY-NC-2.5", "restricted"),
        "https://creativecommons.org/licenses/by-sa/4.0/": ("CC-BY-SA-4.0", "copyleft"),
        "Dual licensed under the MIT and GPL licenses": ("MIT,GPL", "copyleft"),
        "Released under the MIT license or the GNU LGPL": ("MIT,LGPL", "copyleft"),
        "GNU General Public License v3.0": ("GPL-3.0", "copyleft"),
        "Licensed under the GPL": ("GPL", "copyleft"),
        "Licensed under the GNU GPL version 2 or later": ("GPL-2.0", "copyleft"),
        "under the terms of the GNU General Public License": ("GPL", "copyleft"),
        "GNU Lesser General Public License, version 2.1": ("LGPL-2.1", "copyleft"),
        "under the GNU Free Documentation License": ("GFDL", "copyleft"),
        "Text is available under the Creative Commons Attribution-Share Alike License": (
            "CC-BY-SA",
            "copyleft",
        ),
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": (
            "CC-BY-NC-ND-3.0",
            "restricted",
        ),
        "Photo under CC BY-NC": ("CC-BY-NC", "restricted"),
        "Licensed under BSD-3-Clause": ("BSD-3-Clause", "permissive"),
        "under the 2-clause BSD license": ("BSD-2-Clause", "permissive"),
        "Distributed under the Boost Software License, Version 1.0": (
            "BSL-1.0",
            "permissive",
        ),
        "This work is in the public domain": (
            "LicenseRef-Public-Domain",
            "public_domain",
        ),
        "Proprietary and confidential": ("LicenseRef-Proprietary", "proprietary"),
    }
    results = sorted(
        collect_by_doc_id(scan_licenses(create_docs_with_ids(spark, cases))).items()
    )
    actual = [
        (
            ",".join(notice["license"] for notice in row["notices"]),
            row["license_category"],
        )
        for _, row in results
    ]
    assert actual == list(cases.values())


def test_scan_matches_brute_force_alignment(spark, monkeypatch):
    rng = random.Random(0)

    def corrupt_template(template):
        return " ".join(
            word if rng.random() > 0.08 else "edit" for word in template.text.split()
        )

    pools = enumerate([TEMPLATES[:60]] * 40 + [TEMPLATES] * 40)
    texts = [
        f" {prose(i, 30)} ".join(map(corrupt_template, rng.sample(pool, 3)))
        for i, pool in pools
    ]
    actual = collect_by_doc_id(scan_licenses(create_docs_with_ids(spark, texts)))
    monkeypatch.setattr(
        licenses, "_promising_starts", lambda words, *_: range(len(words))
    )
    tokenized_templates = [
        (template, licenses._tokenize(template.text), licenses._tokenize(template.keys))
        for template in TEMPLATES
    ]
    assert [actual[i]["notices"] for i in range(80)] == [
        licenses._find_notices(text, tokenized_templates, 0.8, 1.3) for text in texts
    ]


def test_ties_resolve_to_first_template(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "use", "use it freely")
        for name in ("First", "Second")
    ]
    assert (
        scan_licenses(create_docs_with_ids(spark, ["Use it freely."]), tied_templates)
        .first()
        .notices[0]
        .license
        == "First"
    )


def test_scan_handles_edge_cases(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "CC0 1.0")] * 2]
    actual = collect_rows(
        scan_licenses(
            add_conflicting_columns(table(spark, rows)).selectExpr("*", "1 AS notices")
        )
    )
    assert len(actual) == len(rows)
    assert all(
        row["license_category"]
        == (None if row["doc_id"] is not None else "public_domain")
        for row in actual
    )


def test_sample_licenses_match_substring_search(spark, sample_dir):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    actual = collect_by_doc_id(jobs.license_notices(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        expected = [
            name
            for name, phrase in license_phrases.items()
            if phrase in doc["text"].lower()
        ]
        assert actual[doc["doc_id"]]["licenses"] == ",".join(expected)
