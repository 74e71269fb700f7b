"""Tests for recognising licence notices by matching ordered sequences of sentences."""

import random
import textwrap
from itertools import combinations

import pytest

from starmill.llm import jobs
from starmill.llm.licence_rules import CATEGORIES, RULES, SENTENCES, Rule
from starmill.llm.licences import PROSE, UNKNOWN, RuleSet, scan_licences
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows

# The copyright holder in these notices is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2001 Example Inc. All rights reserved."
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this work.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation; either version {}"
    " of the License, or (at your option) any later version."
)
RULE_BOOK = RuleSet()


@pytest.mark.parametrize(
    ("sentences", "licences"),
    [
        ([COPYRIGHT_NOTICE, *MIT], ["MIT"]),
        ([MIT[0], MIT[2]], ["MIT-0"]),
        (
            [*MIT[:2], "The Software shall be used for Good, not Evil.", MIT[2]],
            ["JSON"],
        ),
        ([COPYRIGHT_NOTICE, *BSD], ["BSD-3-Clause"]),
        ([*BSD[:3], BSD[4]], ["BSD-2-Clause"]),
        ([BSD[0], BSD[2], BSD[1], BSD[4]], []),
        ([*BSD[:3], "3. You may not redistribute it on Sundays.", BSD[4]], []),
        ([GPL.format("", 2)], ["GPL-2.0-or-later"]),
        ([GPL.format("Lesser ", 2.1)], ["LGPL-2.1-or-later"]),
        (["Distributed under GPLv3."], ["GPL-3.0"]),
        (["SPDX-License-Identifier: AGPL-3.0-or-later"], ["AGPL-3.0-or-later"]),
        (
            ["It is subject to the terms of the Mozilla Public License, v. 2.0."],
            ["MPL-2.0"],
        ),
        (
            [
                COPYRIGHT_NOTICE,
                'Licenced under the Apache Licence, Version 2.0 ("Licence").',
            ],
            ["Apache-2.0"],
        ),
        (
            ["Available under Creative Commons Attribution-ShareAlike 3.0."],
            ["CC-BY-SA-3.0"],
        ),
        (["Licensed under CC BY-NC-ND 4.0."], ["CC-BY-NC-ND-4.0"]),
        (["Licensed under CC BY 2.5."], ["CC-BY"]),
        (["This file is not released under the MIT License."], []),
        ([COPYRIGHT_NOTICE], ["LicenseRef-All-Rights-Reserved"]),
    ],
)
def test_recognises_notices_regardless_of_formatting(sentences, licences):
    notice = " ".join(sentences)
    comment = textwrap.indent(textwrap.fill(notice, 40, break_on_hyphens=False), " * ")
    for text in (
        notice,
        f"/*\n{comment}\n */\nint x;",
        f"{prose(1, 20)}.\n{notice.upper()}",
    ):
        detected, category, _ = RULE_BOOK.recognise(text)
        assert detected == licences
        assert (category == "unknown") == (not licences)


NON_COMMERCIAL = "LicenseRef-Non-Commercial"
# The added terms, package name and abridged licence bodies are synthetic test data.
APACHE = (
    "Apache License\nVersion 2.0, January 2004\n\nLicensor grants a license. {} You answer"
    " for claims made by reason of your accepting any such warranty or additional liability."
)
EDGE_CASES = [
    (
        " ".join([*MIT[:2], "Commercial use is forbidden.", MIT[2]]),
        [NON_COMMERCIAL, "MIT"],
        "non-commercial",
    ),
    (
        " ".join(
            [*BSD[:3], "3. It must not be used for any commercial purpose.", BSD[4]]
        ),
        [NON_COMMERCIAL],
        "non-commercial",
    ),
    (
        " ".join([*MIT, "You may not redistribute or sublicense it for money."]),
        ["MIT"],
        "unknown",
    ),
    (" ".join([*MIT, "Training on it is prohibited."]), ["MIT"], "unknown"),
    (
        " ".join([MIT[0].replace("this work", "it from a shop"), *MIT[1:]]),
        [],
        "unknown",
    ),
    ("Released under the MIT License to residents of Atlantis.", ["MIT"], "unknown"),
    ("Only the icons are released under the MIT License.", ["MIT"], "unknown"),
    ("Admission is subject to MIT approval, and you need permission.", [], "none"),
    ("Lunch is provided as is usual. Smoking is prohibited.", [], "none"),
    (
        "MIT License\n\n" + "\n\n".join([COPYRIGHT_NOTICE, *MIT]) + "\n\nSay hello.",
        ["MIT"],
        "permissive",
    ),
    (
        "Released under MIT. It sorts lists. See LICENSE.txt for details.",
        ["MIT"],
        "permissive",
    ),
    ("Name: foo\nLicense: GPL-3.0\nSize: 12", ["GPL-3.0"], "copyleft"),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], "copyleft"),
    (
        "/* SPDX-License-Identifier: GPL-2.0+ OR MIT */",
        ["(GPL-2.0-or-later OR MIT)"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: (MIT OR ISC) AND CC-BY-NC-4.0",
        ["(MIT OR ISC)", "CC-BY-NC-4.0"],
        "non-commercial",
    ),
    (
        "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: Apache-2.0 WITH Commons-Clause",
        ["Apache-2.0"],
        "unknown",
    ),
    ("SPDX-License-Identifier: MIT AND LicenseRef-House", ["MIT"], "unknown"),
    ("SPDX-License-Identifier: MIT OR ) ISC (", ["MIT"], "unknown"),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n",
        ["LGPL-3.0"],
        "copyleft",
    ),
    (
        "GNU Free Documentation License\n Version 1.3, 3 November 2008",
        ["GFDL-1.3"],
        "copyleft",
    ),
    ('The "Artistic License"\n\nPreamble', ["Artistic-1.0"], "copyleft"),
    (
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nThe contents of this file are subject to the"
        ' Mozilla Public License Version 1.1 (the "License"); you may not use this file except in'
        " compliance with the License. The Original Code is ___. All Rights Reserved.",
        ["MPL-1.1"],
        "copyleft",
    ),
    (APACHE.format(""), ["Apache-2.0"], "permissive"),
    (APACHE.format("You must not sell it."), [], "unknown"),
    (APACHE.format("Use of the Work is limited to teaching."), [], "unknown"),
    (APACHE.format("The Work may be used for research only."), [], "unknown"),
    (APACHE.format("You shall pay a tenth of your revenue."), [], "unknown"),
    (
        GPL.format("", 2) + " Training on it is prohibited.",
        ["GPL-2.0-or-later"],
        "unknown",
    ),
    (
        "GNU GENERAL PUBLIC LICENSE\nVersion 2\n\nYou may not copy it otherwise. This alternative"
        " is allowed only for noncommercial distribution and only if you received such an offer.",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed for noncommercial distribution only.",
        [NON_COMMERCIAL],
        "non-commercial",
    ),
]


@pytest.mark.parametrize(("text", "licences", "category"), EDGE_CASES)
def test_classifies_added_terms_spdx_expressions_fields_and_full_texts(
    text, licences, category
):
    assert RULE_BOOK.recognise(text)[:2] == (licences, category)


@pytest.mark.parametrize("notice", [MIT, BSD, [*BSD[:3], BSD[4]]])
def test_notice_with_unrecognised_sentence_is_unknown(notice):
    for position in range(1, len(notice)):
        for extra_sentence in (f"{prose(position, 7)}.", "Send a postcard."):
            text = "\n\n".join([*notice[:position], extra_sentence, *notice[position:]])
            assert (
                RULE_BOOK.recognise(text)[1]
                == RULE_BOOK.recognise(" ".join(text.split()))[1]
                == "unknown"
            )


@pytest.mark.parametrize(
    ("notice", "rights", "category"),
    [
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software, to deal in the Software without restriction, including without limitation"
            f" the rights to {{}} copies of the Software. {MIT[1]} {MIT[2]}",
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
            "permissive",
        ),
        (
            "This software is provided 'as-is'. In no event will the authors be held liable for"
            " damages. Permission is granted to anyone to use this software for any purpose, {}.",
            "including commercial applications, and to alter it, and redistribute it freely",
            "permissive",
        ),
        (
            "This is free and unencumbered software released into the public domain. Anyone is free"
            " to {} this software, for any purpose, commercial or non-commercial, and by any means.",
            "copy, modify, publish, use, compile, sell, or distribute",
            "public-domain",
        ),
    ],
    ids=["MIT", "Zlib", "Unlicense"],
)
def test_grant_missing_any_right_is_unknown(notice, rights, category):
    assert RULE_BOOK.recognise(notice.format(rights))[1] == category
    all_rights = rights.split(", ")
    for subset in combinations(all_rights, len(all_rights) - 1):
        assert RULE_BOOK.recognise(notice.format(", ".join(subset)))[1] == "unknown"


def test_keyword_prefilter_does_not_change_results(spark, sample_dir):
    rng = random.Random(1)
    snippets = [*MIT, *BSD, COPYRIGHT_NOTICE, *(text for text, *_ in EDGE_CASES)]
    texts = [*snippets, *("\n".join(rng.sample(snippets, 3)) for _ in range(100))]
    rows = [*enumerate(texts, 10**6), *read_sample_rows(sample_dir)]
    unfiltered_rule_set = RuleSet(cues=[""])
    expected = [(doc_id, *unfiltered_rule_set.recognise(text)) for doc_id, text in rows]
    assert_rows(scan_licences(documents(spark, rows)).drop("text"), expected)


def test_most_restrictive_licence_determines_category():
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0. License: MIT"
    sentences = ["under-MIT", "under-CC-BY-NC-4.0", "under-MIT"]
    assert RULE_BOOK.recognise(text) == (
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
        sentences,
    )


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        tokens = rule.sequence.replace("|", " ").split()
        assert {token.rstrip("?*") for token in tokens} <= {*SENTENCES, UNKNOWN, PROSE}
        assert rule.category in CATEGORIES


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    trailing_notice_row = (77, prose(1, 60_000) + ".\nRELEASED UNDER THE MIT LICENSE")
    scanned_df = scan_licences(
        documents(
            spark, [*EDGE_CASE_DOCUMENTS, trailing_notice_row, trailing_notice_row]
        )
    )
    expected = [(doc_id, [], "none") for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (77, ["MIT"], "permissive")
    ] * 2
    assert_rows(scanned_df.select("doc_id", "licences", "licence_category"), expected)


def test_supports_custom_rules(spark):
    rule_set = RuleSet(
        {"staff": "for staff only"}, [Rule("House", "restricted", "staff")], ["staff"]
    )
    scanned_df = scan_licences(documents(spark, [(1, "For staff, only!")]), rule_set)
    assert scanned_df.first().licences == ["House"]


def test_job_detects_licences_in_sample_documents(spark, larger_dir):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            " AND ".join(
                licence
                for notice, licence in licence_by_notice.items()
                if notice in text
            )
            or None,
        )
        for doc_id, text in read_sample_rows(larger_dir)
    ]
    assert any(licences for _, licences in expected)
    assert_rows(
        jobs.licence_scan(spark, larger_dir).select("doc_id", "licences"), expected
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_only_adds_columns(
        spark, scan_licences, ["licences", "licence_category", "licence_sentences"]
    )
