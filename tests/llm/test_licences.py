"""Tests for licence scanning on synthetic notices, with pruning checked against brute-force template matching."""

import random
import re
import time
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import records, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from vocalog.llm import queries
from vocalog.llm.licence_templates import LicenceTemplate
from vocalog.llm.licences import scan_licences

WRAPPED_HEADER = """# Copyright 2001 Nobody
#
# Permission to use, copy, modify, and distribute this software for any
# purpose with or without fee is hereby granted, provided that the above
# copyright notice and this permission notice appear in all copies.
#
"""


def test_handles_varied_notice_formats_and_edge_cases(spark):
    cases = {
        f"{generate_text(1, 3000)} RELEASED under the  MIT licence! {generate_text(2)}": [
            "MIT"
        ],
        WRAPPED_HEADER + generate_text(3): ["ISC"],
        "/* SPDX-License-Identifier: GPL-2.0 */\nAll rights reserved.": [
            "All-Rights-Reserved",
            "GPL-2.0",
        ],
        "Licensed under CC BY 4.0\nLicensed under CC BY-NC-SA 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-SA-4.0",
        ],
        "This work is licensed under the Fishing License.": [],
        "She was released under the care of a licensed nurse.": [],
    }
    docs = documents(spark, EDGE_CASE_ROWS + list(enumerate(cases, 100)))
    actual = collect_sorted(scan_licences(docs), "doc_id", "licences", "licence")
    expected = [[]] * len(EDGE_CASE_ROWS) + list(cases.values())
    assert [row[1:] for row in actual] == [
        (names, min(names, default=None)) for names in expected
    ]
    assert scan_licences(docs.limit(0)).isEmpty()


def test_detects_notices_inside_longer_sentences(spark):
    cases = {
        "This software is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Corp, all rights reserved.": ["All-Rights-Reserved"],
        "All of our tools are released under the GNU General Public License, version 3, as of today.": [
            "GPL-3.0"
        ],
        "The code is available under the ISC License and the text is licensed under CC BY 4.0": [
            "CC-BY-4.0",
            "ISC",
        ],
        "Licensed under the GNU General Public License v3": ["GPL-3.0"],
        "Released under the GNU General Public License v3. Parts of it were once released under the GNU General Public"
        " License by others.": ["GPL", "GPL-3.0"],
        "As we said, this work is licensed under the Fishing License of the county.": [],
    }
    actual = collect_sorted(
        scan_licences(documents(spark, enumerate(cases))), "doc_id", "licences"
    )
    assert actual == list(enumerate(cases.values()))


def test_detects_only_declared_licences(spark):
    cases = {
        "This project is licensed under the EUPL.": [],
        "This project is licensed under the WTFPL.": [],
        "This project is licensed under the LGPLv3.": ["LGPL-3.0"],
        "This project is licensed under the AGPLv3.": ["AGPL-3.0"],
        "This project is licensed under the\nApache License, Version 2.0.": [
            "Apache-2.0"
        ],
        "Licensed under the GNU General Public License,\nversion 3.": ["GPL-3.0"],
        "SPDX-License-Identifier: LGPL-2.0": ["LGPL-2.0"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nthis or GPL": [
            "Apache-2.0",
            "ISC",
            "MIT",
        ],
        "MIT License\n\nCopyright 2001 Nobody": ["MIT"],
        "Name: tool\nLicense: MIT": ["MIT"],
        "Some say that the MIT License is too short.": [],
    }
    actual = collect_sorted(
        scan_licences(documents(spark, enumerate(cases))), "doc_id", "licences"
    )
    assert actual == list(enumerate(cases.values()))


def test_runtime_scales_linearly_with_notice_count(spark):
    def time_scan(n_notices):
        scan = scan_licences(
            documents(spark, [(0, "All rights reserved.\n" * n_notices)])
        )
        start = time.perf_counter()
        assert scan.first().licences == ["All-Rights-Reserved"]
        return time.perf_counter() - start

    assert time_scan(2000) * 60 > time_scan(32_000)


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_pruned_scan_matches_brute_force_on_multi_passage_texts(spark, percent):
    rng = random.Random(percent)
    vocab = [letter * size for letter in "abc" for size in (1, 2, 3)]
    notices = [rng.choices(vocab, k=rng.randint(2, 14)) for _ in range(12)]
    names = [
        notice[rng.randrange(len(notice)) :][: rng.randint(1, 3)] for notice in notices
    ]
    templates = [
        LicenceTemplate(f"L{k}", " ".join(notices[k]), " ".join(names[k]), k % 3 == 0)
        for k in range(12)
    ]

    def generate_passage():
        tokens = rng.choice(notices)[rng.choice([0, 0, 1, 3]) :] + rng.choices(
            vocab, k=rng.choice([0, 0, 1, 3])
        )
        return " ".join(tokens) + rng.choice([" ", ", ", ". ", "\n", "\n#\n"])

    def scan_brute_force(text):
        tokens = re.findall("[a-c]+", text)
        separators = re.split("[a-c]+", text)
        matches = {}
        for start, k in ((start, k) for start in range(len(tokens)) for k in range(12)):
            notice, name, end = notices[k], names[k], start + len(names[k])
            if tokens[start:end] != name:
                continue
            radius = 2 * max(
                len(other)
                for other, other_name in zip(notices, names)
                if other_name == name
            )
            notice_start = start - min(
                i for i in range(len(notice)) if notice[i : i + len(name)] == name
            )
            spans = (
                []
                if templates[k].stands_alone
                else [(notice_start, notice_start + len(notice))]
            )
            for delimiter in (". ", "\n", "\n#\n"):
                bounds = [
                    start - radius,
                    end + radius,
                    *(i for i, sep in enumerate(separators) if delimiter in sep),
                ]
                spans.append(
                    (
                        max(i for i in bounds if i <= start),
                        min(i for i in bounds if i >= end),
                    )
                )
            for span_start, span_end in spans:
                bigrams = set(pairwise(tokens[max(span_start, 0) : span_end]))
                ref_bigrams = set(pairwise(notice))
                if 200 * len(bigrams & ref_bigrams) >= percent * (
                    len(bigrams) + len(ref_bigrams)
                ):
                    match = (
                        -len(name),
                        -2
                        * len(bigrams & ref_bigrams)
                        / (len(bigrams) + len(ref_bigrams)),
                        f"L{k}",
                    )
                    matches[start] = min(matches.get(start, match), match)
        neg_score, licence = min(
            (match[1:] for match in matches.values()), default=(None, None)
        )
        return (
            licence,
            neg_score and -neg_score,
            sorted({match[2] for match in matches.values()}),
        )

    texts = [
        "".join(generate_passage() for _ in range(rng.randint(1, 5)))
        for _ in range(200)
    ]
    actual = collect_sorted(
        scan_licences(documents(spark, enumerate(texts)), templates, percent)
    )
    assert actual == [(k, *scan_brute_force(text)) for k, text in enumerate(texts)]


def test_detects_licences_in_sample_documents(spark, tables):
    markers = {
        "MIT License": "MIT",
        "version 3": "GPL-3.0",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    markers["All rights reserved"] = "All-Rights-Reserved"
    rows = records(tables, "documents")
    expected = [
        (row["doc_id"], name)
        for row in rows
        for marker, name in markers.items()
        if marker in row["text"]
    ]
    actual = queries.declared_licences(spark, tables).selectExpr(
        "doc_id", "explode(licences)"
    )
    assert expected and Counter(collect_sorted(actual)) == Counter(expected)
