"""Tests for license scanning. All files, paths and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tallyweir.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyweir.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

FILES_SCHEMA = "path STRING, text STRING"


def _format_license_text(license_id, prefix=""):
    text = max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )
    lines = [
        "Copyright (c) 2001 Example Widgets.",
        "All rights reserved.",
        *textwrap.wrap(text, 76),
    ]
    return "".join(f"{prefix}{line}\n" for line in lines)


def test_inline_notice_takes_precedence_over_nearest_license_file(spark):
    code = f"{generate_text(1, 10)}\n" * 60
    trailing_notice = f"{generate_text(2, 30_000)}\r\nLicensed under CC BY-NC 4.0."
    cases = [
        ("a/LICENSE", _format_license_text("MIT"), "MIT", "a/LICENSE", "license_file"),
        ("a/b/c/deep.py", code, "MIT", "a/LICENSE", "inherited"),
        ("./a//empty.py", "", "MIT", "a/LICENSE", "inherited"),
        (
            "a/own.py",
            _format_license_text("Apache-2.0", "# ") + code,
            "Apache-2.0",
            "a/own.py",
            "notice",
        ),
        ("a/own.py", None, "MIT", "a/LICENSE", "inherited"),
        (
            "a/v/COPYING.txt",
            _format_license_text("BSD-3-Clause"),
            "BSD-3-Clause",
            "a/v/COPYING.txt",
            "license_file",
        ),
        (
            "a/v/w/lib.c",
            "my driving licence",
            "BSD-3-Clause",
            "a/v/COPYING.txt",
            "inherited",
        ),
        (
            "a/x/license.md",
            "Ask first.",
            UNKNOWN_LICENSE,
            "a/x/license.md",
            "license_file",
        ),
        ("a/x/license.py", code, UNKNOWN_LICENSE, "a/x/license.md", "inherited"),
        (
            "ab/old.c",
            _format_license_text("GPL-2.0", " * ") + code,
            "GPL-2.0",
            "ab/old.c",
            "notice",
        ),
        (
            "ab/tag.c",
            "// SPDX-License-Identifier: LGPL-2.1",
            "LGPL-2.1",
            "ab/tag.c",
            "notice",
        ),
        ("ab/long.txt", trailing_notice, "CC-BY-NC-4.0", "ab/long.txt", "notice"),
        ("ab/long.txt", trailing_notice, "CC-BY-NC-4.0", "ab/long.txt", "notice"),
        ("ab/bare.c", code, None, None, "none"),
        (None, "Released under the MIT License.", "MIT", None, "notice"),
        (None, None, None, None, "none"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            spark.createDataFrame([row[:2] for row in cases], FILES_SCHEMA)
        )
    )
    actual = scanned_df.select("path", "license", "license_path", "origin").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )
    assert_conflicting_columns_preserved(scanned_df, "license", "similarity")


def _scan_texts(spark, texts):
    files_df = spark.createDataFrame(
        [(f"{n:04}", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    return [
        (row.license, row.similarity)
        for row in sorted(scan_licenses(files_df).collect())
    ]


def test_detects_every_template_embedded_in_paragraph(spark):
    texts = [
        f"{generate_text(1, 300)} {' '.join(template.text.split())} {generate_text(2, 300)}"
        for template in TEMPLATES
    ]
    assert _scan_texts(spark, texts) == [
        (template.license, 1.0) for template in TEMPLATES
    ]


def test_detects_notice_on_same_line_as_copyright_or_other_license_names(spark):
    holder = "Copyright (c) 2021 Example Widgets Inc."
    other_license = "the Apache License, Version 2.0"
    cases = {
        f"{holder} Licensed under the MIT License.": "MIT",
        "Photo by Example Studio, 2019. Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{holder} All rights reserved.": "LicenseRef-AllRightsReserved",
        f"{holder} All rights reserved. Released under the ISC License.": "ISC",
        f"{holder} Shared under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        f"{holder} Licensed under the MIT License. We once considered {other_license} too.": "MIT",
        f"{holder} The van's license plate is public, and parking needs permission.": None,
    }
    assert [license_id for license_id, _ in _scan_texts(spark, cases)] == list(
        cases.values()
    )


def _cosine_similarity(text, template_text, templates):
    def compute_tf_idf(passage):
        counts = Counter(re.findall(r"[a-z]+|\d+(?:\.\d+)?", passage.lower()))
        doc_freq = {
            term: sum(term in template.text.split() for template in templates)
            for term in counts
        }
        return {
            t: n * (1 + math.log((1 + len(templates)) / (1 + doc_freq[t])))
            for t, n in counts.items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(template_text)
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in text_vector.items()
    )
    return (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )


def test_similarity_is_tf_idf_cosine_with_ties_broken_by_name(spark, capsys):
    template_text = "licence to share and share alike 1.0"
    text = "Licence to share, share, share it 1.0"
    templates = [
        LicenseTemplate("Z", template_text),
        LicenseTemplate("A", template_text),
        LicenseTemplate("N", "no licence to sell"),
    ]
    files_df = spark.createDataFrame(
        [("LICENSE", text), ("LICENSE", text), ("d/e", "")], FILES_SCHEMA
    )
    scanned_df = scan_licenses(files_df, templates, min_similarity=0.5)
    expected = (
        "A",
        pytest.approx(_cosine_similarity(text, template_text, templates), abs=1e-6),
    )
    assert [(row.license, row.similarity) for row in scanned_df.collect()] == [
        expected
    ] * 3
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_table_returns_no_licenses(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
