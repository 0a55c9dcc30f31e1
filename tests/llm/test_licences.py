import random
import re
import textwrap
from pathlib import Path

import pytest

from codeweft.llm import queries
from codeweft.llm.licence_catalogue import (
    FULL_TEXTS,
    MIT,
    MOZILLA_HEADER,
    ALL_RIGHTS_RESERVED,
)
from codeweft.llm.licences import EQUIVALENT_SPELLINGS, HOLDER_DELIMITERS, scan_licences
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import assert_same_rows, make_df, collect_tuples

# The copyright holders in these texts are fictional.

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def reference_canonical_form(text):
    """Normalise a text in plain Python, assuming it has no copyright lines."""
    normalised = "".join(filter(str.isalnum, text.lower().replace("&", "and")))
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        normalised = normalised.replace(variant, standard)
    for prefix, suffix in HOLDER_DELIMITERS:
        normalised = re.sub(f"{prefix}.{{1,120}}?{suffix}", prefix + suffix, normalised)
    return normalised


def reference_findings(text, entries):
    """Match every line, paragraph range and the whole text by brute force, keeping the widest scope."""
    paragraphs = [part for part in text.split("\n\n") if reference_canonical_form(part)]
    ends = range(len(paragraphs) + 1)
    candidates = {
        "line": text.split("\n"),
        "paragraph": paragraphs,
        "passage": [
            "".join(paragraphs[start:end]) for end in ends for start in range(end - 1)
        ],
        "document": [text],
    }
    lookup = {
        reference_canonical_form(licence_text): licence
        for licence, licence_text in entries
    }
    matches = {
        lookup.get(reference_canonical_form(span)): scope
        for scope, spans in candidates.items()
        for span in spans
    }
    return tuple(sorted(finding for finding in matches.items() if finding[0]))


def run_licence_scan(spark, texts, catalogue=None):
    docs = documents(
        spark, [document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    return [row[2] for row in sorted(collect_tuples(scan_licences(docs, catalogue)))]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    wrapped = MIT.replace("above copyright notice", "above\ncopyright notice")
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2019-2024 Example Authors\n{MIT}",
        f"© Example\r\nAll rights reserved.\r\n{MIT.upper()}",
        textwrap.indent(f"Copyright <year> <owner>\n{wrapped}", " * "),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        MIT.replace("COPYRIGHT HOLDERS", "copyright\nowners"),
    ]
    assert run_licence_scan(spark, texts) == [(("MIT", "document"),)] * len(texts)


def test_each_full_text_matches_only_its_own_licence(spark):
    expected = [((licence, "document"),) for licence in FULL_TEXTS]
    assert run_licence_scan(spark, FULL_TEXTS.values()) == expected


def test_matches_bulleted_instead_of_numbered_clauses(spark):
    names = ("BSD-2-Clause", "BSD-3-Clause")
    texts = [re.sub(r"\n[123]\.", "\n  -", FULL_TEXTS[name]) for name in names]
    assert run_licence_scan(spark, texts) == [((name, "document"),) for name in names]


def test_modified_or_only_mentioned_licence_does_not_match(spark):
    texts = [
        MIT.replace("without restriction", "with restriction"),
        f"{MIT} It shall not be used on Sundays.",
        MIT[:-40],
        "This is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
        "Copyright 2020 Example",
    ]
    assert run_licence_scan(spark, texts) == [()] * len(texts)


def test_matches_whole_paragraphs_and_lines_in_longer_documents(spark):
    text = f"Intro\n \n{MOZILLA_HEADER}\nBody\n// SPDX-License-Identifier: MIT\nReleased under MIT."
    assert run_licence_scan(spark, [text]) == [
        (("MIT", "line"), ("MPL-2.0", "paragraph"))
    ]


def test_detects_multi_paragraph_licence_in_longer_document(spark):
    def embed_in_script(text):
        header = textwrap.indent(
            f"Copyright 2020 Example\n{text}", "# ", lambda line: True
        )
        return f"#!/bin/sh\n{header}\n\n\necho one\n\necho two"

    texts = [
        *FULL_TEXTS.values(),
        MIT.replace("without", "with"),
        f"{MIT} But not on Sundays.",
    ]
    expected = [
        ((name, "paragraph" if name == "MPL-2.0" else "passage"),)
        for name in FULL_TEXTS
    ]
    assert run_licence_scan(spark, map(embed_in_script, texts)) == [*expected, (), ()]


def test_scan_matches_brute_force_on_random_texts(spark):
    phrases = [
        "Do it",
        "use the program whilst you like",
        "ask the copyright holder",
        "a b c d e",
    ]
    phrases += [
        f"in no event shall we be liable for {'all that ' * 9}or the program",
        "Do it now",
    ]
    entries = [(f"L{n}", phrase) for n, phrase in enumerate(phrases)]
    rng = random.Random(1)
    substitutions = {
        "program": "programme",
        "holder": "owner",
        "we": "Example and its many friends",
    }

    def make_random_text():
        words = " ".join(rng.choices([*phrases, "noise"], k=rng.randint(1, 4))).split()
        variants = (
            rng.choice([word, substitutions.get(word, word.upper())]) for word in words
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "\n\n", "\n\n"]) for word in variants
        )

    texts = [make_random_text() for _ in range(400)]
    findings = run_licence_scan(
        spark, texts, make_df(spark, entries, "licence string, text string")
    )
    assert findings == [reference_findings(text, entries) for text in texts]


def test_detects_licence_split_across_many_paragraphs(spark):
    split_texts = [MIT.replace("\n", "\n\n"), "\n\n".join(MIT.split())]
    texts = [f"Intro\n\n{text}\n\nOutro" for text in split_texts]
    assert run_licence_scan(spark, texts) == [(("MIT", "passage"),)] * 2


def test_matches_current_spdx_ids_named_holders_and_inline_copyright_notices(spark):
    with_named_holder = FULL_TEXTS["BSD-3-Clause"].replace(
        "of the copyright holder", "of Example, Inc."
    )
    cases = {
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
        with_named_holder.replace(
            "THE COPYRIGHT HOLDER OR", "EXAMPLE, INC. OR"
        ): "BSD-3-Clause",
        f"Copyright (c) 2020 J. Example, Inc. {' '.join(MIT.split())}": "MIT",
    }
    assert run_licence_scan(spark, cases) == [
        ((name, "document"),) for name in cases.values()
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system ships no licence texts"
)
def test_official_texts_match_standalone_and_embedded(spark):
    files = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    files |= {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    texts = [(SYSTEM_LICENCES / file).read_text() for file in files]
    findings = run_licence_scan(
        spark, [*texts, *(f"Intro\n\n{text}\n\nOutro" for text in texts)]
    )
    scopes = ("document", "passage")
    assert findings == [((name, scope),) for scope in scopes for name in files.values()]


def test_detects_licence_and_version_from_standard_gnu_header(spark):
    header = """/* This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version. */"""
    assert run_licence_scan(spark, [f"{header}\n\nint x;"]) == [
        (("LGPL-2.1", "paragraph"),)
    ]


def test_supports_custom_catalogue(spark):
    entries = [
        ("Own", "Use it as you like."),
        ("Blank", " "),
        ("None", None),
        (None, "Unnamed"),
    ]
    catalogue = make_df(spark, entries, "licence string, text string")
    findings = run_licence_scan(
        spark, ["USE IT, as you like", MIT, "", "Unnamed"], catalogue
    )
    assert findings == [(("Own", "document"),), (), (), ()]
    assert run_licence_scan(spark, [MIT], catalogue.limit(0)) == [()]


def test_matches_despite_leading_spelling_variant_or_line_break(spark):
    spellings = [("&", "and"), *EQUIVALENT_SPELLINGS.items()]
    entries = [(standard, f"{standard} as you like") for _, standard in spellings]
    catalogue = make_df(
        spark, [*entries, ("Short", "A\n\nfree gift")], "licence string, text string"
    )
    texts = [f"{variant[0]}\n{variant[1:]} as you like" for variant, _ in spellings]
    findings = run_licence_scan(
        spark, [*texts, "A free gift", "Intro\n\nA\n\nfree gift"], catalogue
    )
    expected = [((standard, "document"),) for _, standard in spellings]
    assert findings == [*expected, (("Short", "document"),), (("Short", "passage"),)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = corpus.make_edge_case_documents()
    rows.append(document(1, f"{rows[10][1]}\nAll rights reserved."))
    result = scan_licences(corpus.with_clashing_columns(documents(spark, rows)))
    corpus.assert_no_python_udfs(result)
    expected = [
        (row[0], (ALL_RIGHTS_RESERVED,) * (row[0] == 1), rows.count(row))
        for row in set(rows)
    ]
    assert_same_rows(result.drop("findings"), expected)
    assert scan_licences(documents(spark, [])).isEmpty()


def test_query_detects_notices_in_provided_documents(spark, provided_tables):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = [
        (
            row["doc_id"],
            sorted(notices[line] for line in notices.keys() & row["text"].split("\n")),
        )
        for row in corpus.read_input_rows(provided_tables, "documents")
    ]
    result = queries.document_licences(spark, provided_tables.folder)
    assert any(licences for _, licences in expected)
    assert_same_rows(result.select("doc_id", "licences"), expected)
