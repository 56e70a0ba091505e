import math
import re
import textwrap
from collections import Counter

import pytest

from hazeloom.llm.license_scan import UNRECOGNISED, scan_licenses
from hazeloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hazeloom.sources.inline import create_small_df
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    PLAIN_TEXT,
    collect_column_by_doc_id,
    with_conflicting_columns,
)

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
FILES_SCHEMA = "doc_id long, path string, text string"


def make_files_df(spark, files):
    return create_small_df(
        spark, [(doc_id, *file[:2]) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(text, 60), "# ")


def test_detects_license_notices_regardless_of_formatting(spark):
    bsd3_header = format_as_comment(TEMPLATES["BSD-3-Clause"][1])
    cases = [
        (
            "a.py",
            f"# Copyright 2020 Nobody. All rights reserved.\n#\n{bsd3_header}",
            "BSD-3-Clause",
        ),
        (
            "b.py",
            f"{format_as_comment(TEMPLATES['BSD-2-Clause'][1])}\n\nimport os",
            "BSD-2-Clause",
        ),
        (
            "c.py",
            f"{format_as_comment(TEMPLATES['GPL-2.0'][2])}\n\n{PLAIN_TEXT}",
            "GPL-2.0",
        ),
        (
            "d.py",
            format_as_comment(TEMPLATES["LGPL-3.0"][2].replace("program", "library")),
            "LGPL-3.0",
        ),
        ("e.c", "/* SPDX-License-Identifier: MPL-2.0 */", "MPL-2.0"),
        (
            "f.md",
            f"{LONG_TEXT}\nLICENCED UNDER THE APACHE LICENCE, VERSION 2",
            "Apache-2.0",
        ),
        ("g.md", f"Licensed under CC BY-NC 4.0.\n{PLAIN_TEXT}", "CC-BY-NC-4.0"),
        ("h.md", "All rights reserved.", ALL_RIGHTS_RESERVED),
        ("i.md", "You need a driving licence, and permission to turn right.", None),
        ("j.md", PLAIN_TEXT, None),
    ]
    assert collect_column_by_doc_id(
        scan_licenses(make_files_df(spark, cases)), "license"
    ) == [expected for *_, expected in cases]


def test_similarity_matches_dense_cosine_similarity(spark):
    templates = {
        "x": ["license of red green"],
        "y": ["license of blue", "green blue permission"],
    }
    template_texts = [
        *templates["x"],
        *templates["y"],
        "spdx license identifier x",
        "spdx license identifier y",
    ]
    doc_freq = Counter(term for text in template_texts for term in text.split())

    def vectorize(text):
        counts = Counter(text.split()).items()
        weights = {
            term: (1 + math.log(n))
            * math.log(1 + len(template_texts) / doc_freq.get(term, 1))
            for term, n in counts
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    headers = ["license of red", "blue permission today", "license license blue red"]
    expected = [
        max(
            sum(w * vectorize(t).get(term, 0) for term, w in vectorize(h).items())
            for t in template_texts
        )
        for h in headers
    ]
    scanned_df = scan_licenses(
        make_files_df(spark, [("a", header) for header in headers]),
        templates,
        min_similarity=0,
    )
    assert collect_column_by_doc_id(scanned_df, "similarity") == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000_000, -1], ids=["broadcast", "salted"]
)
def test_files_inherit_nearest_directory_license_without_python_udfs(
    spark, written_plans, broadcast_bytes
):
    cases = [
        ("repo/LICENSE", MIT, "MIT", None, False),
        ("repo/src/deep/a.py", "pass", "MIT", "repo", False),
        ("./repo//src\\b.py", APACHE, "Apache-2.0", None, True),
        ("repo/vendor/COPYING.txt", APACHE, "Apache-2.0", None, False),
        ("repo/vendor/x/c.py", "pass", "Apache-2.0", "repo/vendor", False),
        ("repo/vendored/license.py", None, "MIT", "repo", False),
        ("repo/own/LICENSE", "Ask us first.", UNRECOGNISED, "repo/own", False),
        ("repo/own/d.py", "", UNRECOGNISED, "repo/own", False),
        ("dual/LICENSE-MIT", MIT, "MIT", None, False),
        ("dual/LICENSE-APACHE", APACHE, "Apache-2.0", None, False),
        ("dual/e.rs", "", "Apache-2.0 AND MIT", "dual", False),
        ("repository/f.py", "pass", None, None, False),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    scanned_df = scan_licenses(make_files_df(session, cases))
    actual = collect_sorted_tuples(
        scanned_df, "doc_id", "license", "inherited_from", "differs_from_folder"
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        "".join([*written_plans, get_physical_plan(scanned_df)]),
    )


def test_returns_result_for_every_edge_case_row(spark):
    rows = [
        *[(1, "LICENSE", MIT)] * 2,
        (None, None, None),
        (2, None, APACHE),
        (2, "", ""),
        (3, "a/b", None),
    ]
    files_df = with_conflicting_columns(create_small_df(spark, rows, FILES_SCHEMA))
    assert collect_sorted_tuples(
        scan_licenses(files_df), "doc_id", "license", "similarity"
    ) == [
        (None, None, None),
        (1, "MIT", 1),
        (1, "MIT", 1),
        (2, "Apache-2.0", 1),
        (2, "MIT", None),
        (3, "MIT", None),
    ]
    assert scan_licenses(files_df.limit(0)).collect() == []
