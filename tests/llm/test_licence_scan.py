"""Tests for licence notice detection. All copyright holders are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents
from tests.support import assert_same_rows, get_physical_plan, read_input
from tianguis.llm import queries
from tianguis.llm.licence_rules import (
    LICENCE_KINDS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from tianguis.llm.licence_scan import _with_word_boundaries, scan_licences

BSD_GRANT = """/* Copyright (c) 2019 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written
 *    permission.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all.\n"
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either version {} of
the License, or (at your option) any later version."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. See the License for limitations under the License."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (GNU_NOTICE_TEMPLATE.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("Affero ", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (APACHE_NOTICE, ["Apache-2.0"], "permissive"),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "It is subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ["CC-BY-NC-SA"],
        "restricted",
    ),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE!!", ["MIT"], "permissive"),
    (
        "Text: CC BY-SA 3.0. Code is under the MIT license.",
        ["CC-BY-SA", "MIT"],
        "copyleft",
    ),
    ("© 2020 Example. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Community License.", [], "unknown"),
    ("At MIT they reserved a public room, and lost a driving licence.", [], "none"),
    (
        "A word. " * 50_000 + "Dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "Copyright 2001. " * 5000 + "Released under the ISC license.",
        ["ISC"],
        "permissive",
    ),
    ("This code is released under the GNU GPL v3.", ["GPL-3.0"], "copyleft"),
    (
        "Under the terms of the GNU GPL version 2 or later.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Released under AGPLv3.", ["AGPL-3.0"], "copyleft"),
    ("Under LGPL-2.1+", ["LGPL-2.1-or-later"], "weak_copyleft"),
    ("Subject to the MPL 2.0.", ["MPL-2.0"], "weak_copyleft"),
    ("Governed by the EPL 2.0.", ["EPL-2.0"], "weak_copyleft"),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Under the new BSD. Under BSL-1.0.", ["BSD-3-Clause", "BSL-1.0"], "permissive"),
    ("Text is available under the GFDL.", ["GFDL"], "copyleft"),
    ("Photo: CC_BY_NC. Text: CC\nBY", ["CC-BY-NC", "CC-BY"], "restricted"),
    ("It is no longer distributed under the GPL.", [], "unknown"),
    ("Sooner or later we all learn C++ anyway.", [], "none"),
    ("Released under GPLv2. Needs Python 3 or later.", ["GPL-2.0"], "copyleft"),
    (
        "Under GPLv2. Use that License or any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Licensed under the Example License 2 or later.", [], "unknown"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        *enumerate(case[0] for case in CASES),
        (None, APACHE_NOTICE),
        (None, APACHE_NOTICE),
    ]
    return scan_licences(documents(spark, rows)).collect()


@pytest.mark.parametrize("index", range(len(CASES)))
def test_detects_licences_and_kind(found, index):
    assert [(row.licences, row.kind) for row in found if row.doc_id == index] == [
        CASES[index][1:]
    ]


def test_reports_matched_sentences_per_row(found):
    sentences = [row.sentences for row in found if row.doc_id is None]
    assert sentences == [["names_apache2", "unknown"]] * 2


def test_supports_arbitrary_custom_sentence_patterns(spark):
    docs = documents(spark, [(1, "Do as you like, and buy me a beer.")])
    result_df = scan_licences(
        docs, {"beer": "buy me a beer"}, [LicenceRule("Beer", "permissive", "beer")]
    )
    assert result_df.first().licences == ["Beer"]


@pytest.mark.parametrize(
    "pattern", [*SENTENCE_PATTERNS.values(), "ab?c|(d|ef*)g", "(a )?b", r"x[(]y|\dz"]
)
@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_lookahead_preserves_all_matches(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert re.sub(_with_word_boundaries(pattern), "#", text) == re.sub(
        rf"\b(?:{pattern})\b", "#", text
    )


def test_rules_reference_known_sentences_and_kinds():
    for rule in LICENCE_RULES:
        assert (
            set(rule.sentences.replace("?", "").split()) <= set(SENTENCE_PATTERNS)
            and rule.kind in LICENCE_KINDS
        )


def test_query_detects_corpus_licences_without_shuffle_or_python_udf(spark, large_dir):
    licence_by_line = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                licence_by_line[line]
                for line in doc["text"].split("\n")
                if line in licence_by_line
            ),
        )
        for doc in read_input(large_dir, "documents")
    ]
    result_df = queries.licence_scan(spark, large_dir)
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert not {"Exchange", "Python"} & set(get_physical_plan(result_df).split())
