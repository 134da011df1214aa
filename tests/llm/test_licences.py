"""Tests that licence matching tolerates cosmetic changes and rejects substantive ones."""

import pathlib
import textwrap
from importlib import resources

import pytest

from tabmill.llm.known_licences import read_licences
from tabmill.llm.licences import licence_digests, scan_licences
from tests.compare import rows

DOCS_SCHEMA = "doc_id long, text string"
LICENCE_TEXTS_DIR = resources.files("tabmill.llm") / "licence_texts"
MIT, BSD = (
    (LICENCE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)
SYSTEM_LICENCES_DIR = pathlib.Path("/usr/share/common-licenses")


def test_matches_licences_after_normalisation(table):
    # The copyright holders and the modified licence are synthetic test data.
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence").upper(), 50), " * "
    )
    bsd_variant = (
        BSD.replace("1. ", "(a) ")
        .replace("2. ", "* ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    notices = "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT"
    cases = [
        (
            f"MIT License\n\n * Copyright (c) 2020 A. Person\n{commented_mit}",
            ["MIT"],
            "text",
        ),
        (
            f"© 1999 Some Group\r\nAll rights reserved.\r\n\r\n{bsd_variant}",
            ["BSD-3-Clause"],
            "text",
        ),
        (MIT.replace("free of charge", "for a fee"), [], None),
        (
            "Intro.\n\nThis work is licenced under the GNU General\nPublic Licence, version 3.",
            ["GPL-3.0"],
            "paragraph",
        ),
        ("filler\n" * 50_000 + notices, ["CC-BY-NC-4.0", "MIT"], "line"),
        ("It was not released under the MIT License.", [], None),
    ]
    result_df = scan_licences(
        table(
            [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)], DOCS_SCHEMA
        )
    )
    assert [row[2:] for row in rows(result_df)] == [case[1:] for case in cases]


def test_detects_multi_paragraph_headers_embedded_in_text(table):
    apache, gpl = (
        (LICENCE_TEXTS_DIR / f"{name}.txt").read_text()
        for name in ("Apache-2.0", "GPL-3.0-or-later")
    )
    rewrapped_apache = "\n".join(
        apache.replace("http:", "https:").replace("License", "Licence").split()
    )
    # The files, the copyright holder and the modified headers are synthetic test data.
    cases = [
        (
            f"Copyright 2020 A. Person\n\n{apache}\nimport os",
            ["Apache-2.0"],
            "paragraph",
        ),
        (
            f"A tool.\n\n{gpl}\nUsage.\n\n{BSD}\nThe end.",
            ["BSD-3-Clause", "GPL-3.0-or-later"],
            "paragraph",
        ),
        (
            f"#!/bin/sh\n{textwrap.indent(gpl, '# ')}exit 0",
            ["GPL-3.0-or-later"],
            "line",
        ),
        (f"Intro.\n{rewrapped_apache}\nMore.", ["Apache-2.0"], "line"),
        (f"{gpl.replace('free software', 'paid software')}\nMore.", [], None),
        (apache.replace("\n\n", "\n\nExcept on Sundays.\n\n"), [], None),
    ]
    result_df = scan_licences(
        table(
            [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)], DOCS_SCHEMA
        )
    )
    assert [row[2:] for row in rows(result_df)] == [case[1:] for case in cases]


def test_custom_licences_with_edge_cases_and_conflicting_columns(table):
    licences_df = table(
        [("House", "Share it."), ("Blank", "..."), ("Lost", None)],
        "licence string, text string",
    )
    records = [(None, "SHARE it!"), (1, None), (2, ""), (3, "other"), (3, "other")]
    result_df = scan_licences(
        table([(*row, "old") for row in records], f"{DOCS_SCHEMA}, licence string"),
        licences_df,
    )
    assert rows(
        result_df.selectExpr("doc_id", "canonical_digest is null", "licences")
    ) == [
        (1, True, []),
        (2, False, []),
        (3, False, []),
        (None, False, ["House"]),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="This system keeps no copies of the long licences.",
)
def test_matches_long_licences_by_digest(table):
    names = ("Apache-2.0", "GPL-2", "GPL-3", "MPL-2.0")
    apache, gpl2, gpl3, mozilla = (
        (SYSTEM_LICENCES_DIR / name).read_text() for name in names
    )
    # The copyright holder and the modified licence are synthetic test data.
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2021 Some Group"),
            ["Apache-2.0"],
        ),
        (apache.partition("APPENDIX:")[0], ["Apache-2.0"]),
        (textwrap.indent(gpl2, "# "), ["GPL-2.0"]),
        (gpl3.replace("https:", "http:").replace("\n", "\r\n"), ["GPL-3.0"]),
        (mozilla.upper(), ["MPL-2.0"]),
    ]
    texts = [text for text, _ in cases] + [
        gpl3.replace("free software", "paid software")
    ]
    matches_df = scan_licences(table(enumerate(texts), DOCS_SCHEMA)).filter(
        "scope = 'text'"
    )
    assert rows(matches_df.select("doc_id", "licences")) == [
        (i, licences) for i, (_, licences) in enumerate(cases)
    ]


def test_licences_loaded_from_directory_match_by_text_or_digest(spark, table, tmp_path):
    for name, text in {
        "House-1.0+.txt": "Share it.\nFreely.",
        "Old House": "Keep it.",
        "Blank.txt": "",
    }.items():
        (tmp_path / name).write_text(text)
    licences_df = read_licences(spark, str(tmp_path))
    docs = table(enumerate(["share it, freely", "KEEP IT", ""]), DOCS_SCHEMA)
    for reference_df in (licences_df, licence_digests(licences_df)):
        result_df = scan_licences(docs, reference_df).select("doc_id", "licences")
        assert rows(result_df) == [(0, ["House-1.0+"]), (1, ["Old House"]), (2, [])]
