import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
)
from tillworks.llm.license_scan import UNRECOGNISED, scan_licenses
from tillworks.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    BSD_CONDITIONS,
    BSD_DISCLAIMER,
    BSD_THIRD_CLAUSE,
    LICENSE_PASSAGES,
    Template,
)

FILES_SCHEMA = "doc_id long, path string, text string"

# Synthetic source file with a standard GPL header.
GPL_SOURCE = """/* Copyright Nobody.
 * All rights reserved.
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General
 * Public License as published by the Free Software Foundation; either
 * version 2 of the License, or (at your option) any later version.
 */
int main() {}"""


def test_files_declare_a_license_or_inherit_from_nearest_ancestor(spark):
    mit = f"Copyright Nobody\n\n{LICENSE_PASSAGES['MIT'][0]}"
    apache = (
        generate_prose(0, 30_000) + "\n# Licensed under the Apache License, Version 2.0"
    )
    cases = {
        "a/LICENSE": (mit, "MIT", "license file", "a/LICENSE"),
        "a/x.c": ("int x;", "MIT", "inherited", "a/LICENSE"),
        "./a//b/c/deep.c": (None, "MIT", "inherited", "a/LICENSE"),
        "a/b/main.c": (GPL_SOURCE, "GPL-2.0", "header", "a/b/main.c"),
        "a/b/long.txt": (apache, "Apache-2.0", "header", "a/b/long.txt"),
        "a/v/COPYING.md": (
            "Released under the ISC License.",
            "ISC",
            "license file",
            "a/v/COPYING.md",
        ),
        "a/v/licence": (
            "Released under the MIT License.",
            "MIT",
            "license file",
            "a/v/licence",
        ),
        "a/v/w/y.c": ("", "ISC", "inherited", "a/v/COPYING.md"),
        "a/odd/LICENSE": (
            "Ask me first.",
            UNRECOGNISED,
            "license file",
            "a/odd/LICENSE",
        ),
        "a/odd/z.c": ("int z;", UNRECOGNISED, "inherited", "a/odd/LICENSE"),
        "ab/licenses.c": ("A dog license costs five pounds at MIT.", None, None, None),
        "ab/mine.c": (
            "// All rights reserved",
            ALL_RIGHTS_RESERVED,
            "header",
            "ab/mine.c",
        ),
    }
    files_df = create_test_df(
        spark, [(n, path, cases[path][0]) for n, path in enumerate(cases)], FILES_SCHEMA
    )
    actual = (
        scan_licenses(files_df)
        .select("path", "license", "basis", "stated_in")
        .collect()
    )
    assert {row[0]: row[1:] for row in actual} == {
        path: cases[path][1:] for path in cases
    }


def test_bsd_variants_are_distinguished_and_override_all_rights_reserved(spark):
    notice = "Copyright Nobody.\nAll rights reserved."
    third_clause = BSD_THIRD_CLAUSE.replace("the copyright holder", "Nobody")
    bsd2 = "\n\n".join([notice, BSD_CONDITIONS, BSD_DISCLAIMER])
    bsd3 = "\n\n".join([notice, BSD_CONDITIONS, third_clause, BSD_DISCLAIMER])
    rows = [
        (1, "a/LICENSE", bsd2),
        (2, "b/LICENSE", bsd3),
        (3, "a/x.c", f"/* {bsd3} */"),
    ]
    actual = (
        scan_licenses(create_test_df(spark, rows, FILES_SCHEMA))
        .select("doc_id", "license")
        .collect()
    )
    assert dict(actual) == {1: "BSD-2-Clause", 2: "BSD-3-Clause", 3: "BSD-3-Clause"}


def scan_with_corpus(spark, corpus, files: dict[str, str]) -> dict[str, str]:
    """Return each file's license, scanning alongside a prose corpus for realistic IDF weights."""
    files_df = create_test_df(
        spark, [(None, *file) for file in files.items()], FILES_SCHEMA
    )
    docs = corpus(size="sf0.01").selectExpr("doc_id", "source AS path", "text")
    licenses_df = scan_licenses(docs.union(files_df.select(docs.columns))).where(
        "doc_id IS NULL"
    )
    return dict(licenses_df.select("path", "license").collect())


def test_near_miss_headers_are_not_misclassified(spark, corpus):
    # Synthetic headers in an ISC-licensed directory.
    headers = {
        "// SPDX-License-Identifier: CC-BY-ND-4.0": "CC-BY-ND-4.0",
        "# SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "SPDX-License-Identifier: CC-BY-3.0": UNRECOGNISED,
        "SPDX-License-Identifier: BSD-3-Clause-Clear": UNRECOGNISED,
        "SPDX-License-Identifier: Zlib": UNRECOGNISED,
        "Copyright 2020 Nobody and Sons Ltd. Licensed under the MIT License.": "MIT",
        "This work is not licensed under the MIT License.": "ISC",
        "Licensed under the Apache License, Version 1.1.": "ISC",
    }
    files = {f"x/{n}.c": f"{text}\nint x;" for n, text in enumerate(headers)}
    actual = scan_with_corpus(
        spark, corpus, files | {"x/LICENSE": LICENSE_PASSAGES["ISC"][0]}
    )
    assert dict(zip(headers, map(actual.get, files))) == headers


def test_system_license_files_are_identified_or_marked_unrecognised(spark, corpus):
    license_ids = {"BSD": "BSD-3-Clause", "Artistic": UNRECOGNISED}
    license_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    exact_names = (
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "LGPL-2.1",
        "MPL-1.1",
        "MPL-2.0",
    )
    license_ids |= dict(zip(exact_names, exact_names))
    license_paths = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name in license_ids
    ]
    if not license_paths:
        pytest.skip("this system keeps no licence texts")
    files = {f"{path.name}/LICENSE": path.read_text() for path in license_paths}
    expected = {
        f"{path.name}/LICENSE": license_ids[path.name] for path in license_paths
    }
    assert scan_with_corpus(spark, corpus, files) == expected


def test_pruned_matching_equals_brute_force_cosine_similarity(spark):
    rng = random.Random(0)
    words = "aa bb mm dd ee ff gg hh ii jj kk ll".split()

    def generate_line(vocabulary=words):
        return " ".join(
            rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(1, 6))
        )

    templates = [
        Template(f"L{n}", generate_line([*words, "unseen", "never"])) for n in range(8)
    ]
    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 3))) for _ in range(200)
    ]
    doc_freq = Counter(word for text in texts for word in set(text.split()))

    def compute_tfidf(text):
        counts = Counter(re.findall("[a-z]+", text)).items()
        weights = {w: n * (1 + math.log(201 / (1 + doc_freq[w]))) for w, n in counts}
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def max_similarity(text):
        pairs = (
            (compute_tfidf(p), compute_tfidf(t.text))
            for p in [text, *text.split("\n")]
            for t in templates
        )
        return max(
            sum(weight * b.get(word, 0) for word, weight in a.items()) for a, b in pairs
        )

    expected = {
        n: max_similarity(text)
        for n, text in enumerate(texts)
        if max_similarity(text) >= 0.75
    }
    files_df = create_test_df(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    actual_df = (
        scan_licenses(files_df, templates, 0.75).select("doc_id", "similarity").dropna()
    )
    assert 20 < len(expected) < 180 and dict(actual_df.collect()) == pytest.approx(
        expected
    )


def test_edge_case_rows_inherit_root_license_unless_path_is_null(spark):
    rows = [(doc_id, "d/same.txt", text) for doc_id, text in edge_case_rows()]
    rows += [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "", "x"),
        (None, None, None),
    ]
    actual = (
        scan_licenses(create_test_df(spark, rows, FILES_SCHEMA))
        .select("doc_id", "path", "license")
        .collect()
    )
    expected = [
        (doc_id, path, None if path is None else "MIT") for doc_id, path, _ in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_test_df(spark, [], FILES_SCHEMA)).collect() == []


def test_detects_all_corpus_notices_without_false_positives(corpus):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights"] = ALL_RIGHTS_RESERVED
    docs = corpus(size="sf0.01")
    actual = dict(
        scan_licenses(docs, path_col="source").select("doc_id", "license").collect()
    )
    for doc in docs.collect():
        candidates = {
            name for word, name in license_by_keyword.items() if f" {word} " in doc.text
        }
        assert actual[doc.doc_id] in (candidates or {None})
