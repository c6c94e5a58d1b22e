"""Tests for licence detection on a synthetic source tree."""

import math
import textwrap
from pathlib import Path

import pytest

from skytally.llm.licence_templates import GRANTS, RIGHTS_RESERVED
from skytally.llm.licences import UNRECOGNISED, scan_licences
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpora import random_words, with_clashing_columns


def make_files(spark, files):
    return spark.createDataFrame(files, "path string, text string")


def test_detects_notices_headers_and_licence_texts(spark):
    filler = " ".join(random_words(1, 50_000))
    lgpl_header = "\n".join(
        f"# {sentence}" for sentence in GRANTS["LGPL-2.1"].split(", ")
    )
    expected = {
        f"{filler}\nReleased under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licenced under GPLv2": "GPL-2.0",
        "Some words. Licensed under CC BY-NC 4.0. More words": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "// SPDX-License-Identifier: BSD-3-Clause\nint x;": "BSD-3-Clause",
        "All rights reserved.": RIGHTS_RESERVED,
        "Copyright Ann. All rights reserved.\nThis project is released under the ISC license.": "ISC",
        f"{lgpl_header}\nimport os": "LGPL-2.1",
        f"/* {GRANTS['BSD-2-Clause']} */": "BSD-2-Clause",
        f"/* {GRANTS['BSD-3-Clause']} */": "BSD-3-Clause",
        "Licensed under the Frobnitz License.": None,
        "She lost her driving licence in the public library.": None,
    }
    files_df = make_files(spark, [(str(i), text) for i, text in enumerate(expected)])
    actual = collect_by_key(scan_licences(files_df), "path", "licence")
    assert [actual[str(i)] for i in range(len(expected))] == list(expected.values())


def test_detects_line_wrapped_grants_at_any_position(spark):
    code = "\n".join(f"{name} = {name}_value()" for name in random_words(2, 300))
    layouts = {
        "docstring": ('"""\n', "", '"""\n'),
        "php": (
            "<?php\n/*\n * Copyright Ann\n * All rights reserved.\n *\n",
            " * ",
            "\n */\n",
        ),
        "package": ("package app;\n\n", "// ", "\n"),
        "plain": ("Copyright Ann\nAll rights reserved.\n\n", "", "\n\n"),
        "buried": (f"{code}\n", "# ", "\n"),
    }
    files = []
    for licence in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        clauses = GRANTS[licence].replace(": ", ":\n").replace(". ", ".\n").split("\n")
        for width, separator in ((24, "\n"), (72, "\n"), (76, "\n\n")):
            lines = separator.join(
                textwrap.fill(clause, width) for clause in clauses
            ).split("\n")
            for name, (prefix, comment_marker, suffix) in layouts.items():
                header = "\n".join(comment_marker + line for line in lines)
                files.append(
                    (f"{licence}/{name}{width}", prefix + header + suffix + code)
                )
    actual = collect_by_key(
        scan_licences(make_files(spark, files)), "path", "licence", "evidence"
    )
    assert actual == {path: (path.split("/")[0], "header") for path, _ in files}


def test_detects_full_licence_texts_regardless_of_title_position(spark):
    """Uses the published licence texts, most of which mention other licences. There is no template for the GFDL."""
    texts = {
        path.stem: path.read_text()
        for path in (Path(__file__).parent / "licence_texts").iterdir()
    }
    preambles = [
        "",
        "Copyright Ann\n\n",
        "Copyright Ann. All rights reserved.\nCopyright Bo\nCopyright Cy\n",
    ]
    files = [
        (f"{name}/{i}/COPYING", preamble + text)
        for name, text in texts.items()
        for i, preamble in enumerate(preambles)
    ]
    expected = {
        path: UNRECOGNISED if "GFDL" in path else path.split("/")[0]
        for path, _ in files
    }
    expected["GFDL-1.3/2/COPYING"] = RIGHTS_RESERVED
    assert (
        len(files) == 21
        and collect_by_key(scan_licences(make_files(spark, files)), "path", "licence")
        == expected
    )


def test_inherits_licence_from_nearest_ancestor_directory(spark):
    tree = {
        "app/LICENSE": (
            f"Copyright Ann\n\n{GRANTS['MIT']}",
            "MIT",
            "file",
            "app/LICENSE",
        ),
        "app/a/b/c/deep.py": ("x = 1", "MIT", "inherited", "app/LICENSE"),
        "./app//license.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/own.py": ("# Licensed under MPL-2.0", "MPL-2.0", "header", "app/own.py"),
        "app/lib/COPYING.txt": (
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
            + " ".join(random_words(1, 900)),
            "GPL-3.0",
            "file",
            "app/lib/COPYING.txt",
        ),
        "app/lib/x/y.c": ("", "GPL-3.0", "inherited", "app/lib/COPYING.txt"),
        "app/library/z.c": ("", "MIT", "inherited", "app/LICENSE"),
        "app/closed/LICENSE": (
            "Ask us first.",
            UNRECOGNISED,
            "file",
            "app/closed/LICENSE",
        ),
        "app/closed/secret.c": ("", UNRECOGNISED, "inherited", "app/closed/LICENSE"),
        "apple/alone.c": ("", None, "none", None),
        None: ("", None, "none", None),
    }
    scanned_df = scan_licences(
        make_files(spark, [(path, text) for path, (text, *_) in tree.items()])
    )
    actual = collect_by_key(scanned_df, "path", "licence", "evidence", "licence_path")
    assert actual == {path: expected[1:] for path, expected in tree.items()}


def test_cosine_similarity_with_duplicate_rows_and_clashing_columns(spark):
    files_df = make_files(
        spark, [("LICENSE", "red red shared unknown"), *[("src/a", None)] * 2]
    )
    templates = [("Red", "red shared"), ("Blue", "blue shared")]
    scanned_df = scan_licences(
        with_clashing_columns(files_df, "licence", "directory", "row", "others"),
        templates,
    )
    rare_idf = 1 + math.log(2)
    cosine = (rare_idf**3 + 1) / math.sqrt((rare_idf**4 + 2) * (rare_idf**2 + 1))
    assert (
        collect_rows(scanned_df, "licence", "similarity", "directory")
        == [("Red", pytest.approx(cosine), "mine")] * 3
    )


def test_empty_table(spark):
    assert collect_rows(scan_licences(make_files(spark, []))) == []
