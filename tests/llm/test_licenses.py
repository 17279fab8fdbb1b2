from __future__ import annotations

import random
from unittest import mock

import pytest
import zstandard

from tallyhouse.llm.license_templates import (
    LICENSE_GRANTS,
    LICENSE_NAMES,
    TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import corpus, make_edge_case_documents, prose
from tests.support import assert_rows


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES)


def test_identifies_each_template_embedded_in_text(scanner):
    for name, wording in TEMPLATES:
        text = f"Some words first. {wording}\n\nAnd some after."
        assert [finding[2:4] for finding in scanner.findings(text)] == [
            (name, True)
        ], wording


def test_matching_ignores_comment_markers_and_case(scanner):
    wrapped = LICENSE_GRANTS["MIT"].upper().replace(", ", ",\n * ")
    assert [finding[2:4] for finding in scanner.findings(wrapped)] == [("MIT", True)]


@pytest.mark.parametrize(
    ("header", "name"),
    [
        (
            "# Redistribution and use in source and binary forms, with or without\n"
            "# modification, are permitted provided that the following conditions are met:\n\n",
            "LicenseRef-BSD-Family",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation; either version 2.1 of the License, or (at your option) any later version.",
            "LGPL-2.1-or-later",
        ),
        ("The photograph is licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    ],
)
def test_common_headers_are_confirmed(scanner, header, name):
    assert [finding[2:4] for finding in scanner.findings(header)] == [(name, True)]


@pytest.mark.parametrize(
    ("block", "missing", "added"),
    [
        ("This is not licensed under the MIT License.", [], ["not"]),
        ("Licensed under the Apache License, Version 1.1.", ["2.0"], []),
    ],
)
def test_significant_word_difference_is_reported_and_prevents_confirmation(
    scanner, block, missing, added
):
    result = scanner.identify(block)
    assert result.saved_bytes > 0 and not result.confirmed
    assert (result.missing_words, result.added_words) == (missing, added)


@pytest.mark.parametrize("names", [["MIT", "Apache-2.0"], list(LICENSE_NAMES)])
def test_notices_on_consecutive_lines_are_each_found_once(scanner, names):
    text = "\n".join(f"SPDX-License-Identifier: {name}" for name in names)
    assert [finding[2:4] for finding in scanner.findings(text)] == [
        (name, True) for name in names
    ]


@pytest.mark.parametrize(
    ("opening", "outcome"),
    [
        ("Released under the MIT License", ("MIT", True)),
        ("Not licensed under the Apache License, Version 2.0", ("Apache-2.0", False)),
    ],
)
def test_finds_multiple_notices_in_one_sentence(scanner, opening, outcome):
    findings = scanner.findings(f"{opening}, all rights reserved.")
    assert [finding[2:4] for finding in findings] == [
        outcome,
        ("LicenseRef-All-Rights-Reserved", True),
    ]


def test_scans_full_text_and_ignores_incidental_license_mentions(spark):
    filler = prose(random.Random(1), 30_000)
    licensed_doc = (
        1,
        f"All rights reserved.\n{filler}\nThis work is licensed under CC BY-NC 4.0.",
    )
    other_docs = [
        (2, "I lost my driving licence. Permission was denied."),
        *make_edge_case_documents(),
    ]
    assert_rows(
        scan_licenses(corpus(spark, [licensed_doc, *other_docs])).selectExpr(
            "doc_id", "licenses", "size(findings)"
        ),
        [(1, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], 2)]
        + [(doc_id, [], 0) for doc_id, _ in other_docs],
    )


def test_rejects_unmatchable_template(spark):
    with pytest.raises(ValueError, match="each must match"):
        scan_licenses(corpus(spark, []), [LicenseTemplate("X", "Do as you please.")])


def scan_outcomes(scanner, text):
    return [finding[2:4] for finding in scanner.findings(text)]


@pytest.mark.parametrize(
    ("text", "confirmed"),
    [
        ("This work isn't licensed under the MIT License.", False),
        ("This work is not in any way licensed under the MIT License.", False),
        ("This work is not, and never was, licensed under the MIT License.", False),
        ("None of the code, data or text is\nlicensed under the MIT License.", False),
        ("Code released under the MIT License cannot be merged.", False),
        ("Licensed under the MIT License-like terms below.", False),
        ("This isn’t a product, but it is licensed under the MIT License.", True),
        ("This is not part of the game and is licensed under the MIT License.", True),
        ("Do not edit\nLicensed under the MIT License with no warranty.", True),
        (
            'Licensed under the MIT License (the "License"); you may not use it otherwise.',
            True,
        ),
    ],
)
def test_notice_is_confirmed_unless_negated_in_same_clause(scanner, text, confirmed):
    assert scan_outcomes(scanner, text) == [("MIT", confirmed)]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("SPDX-License-Identifier: MIT AND GPL-3.0", ["MIT", "GPL-3.0"]),
        ("// SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
        ("SPDX-License-Identifier: Zlib", ["Zlib"]),
        ("SPDX-License-Identifier: Unlicense", ["Unlicense"]),
        (
            "# SPDX-License-Identifier: (LGPL-2.1+ WITH x-1) OR X11",
            ["LGPL-2.1-or-later", "X11"],
        ),
        ("License: MIT", ["MIT"]),
        ('{"license": "MIT OR Apache-2.0"}', ["MIT", "Apache-2.0"]),
        ("License: CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("License: MIT No Attribution License", ["MIT-0"]),
        (
            "Released under the GNU General Public License, version 2 or later",
            ["GPL-2.0-or-later"],
        ),
        ("License: Apache 2.0", ["Apache-2.0"]),
        ("License: pending", []),
    ],
)
def test_parses_complete_identifiers_and_expressions(scanner, text, names):
    assert scan_outcomes(scanner, text) == [(name, True) for name in names]


def test_unknown_identifier_is_reported_verbatim_with_expression(scanner):
    known, unknown = scanner.findings("SPDX-License-Identifier: ISC OR MIT-Festival.")
    assert known[2:4] == ("ISC", True) and unknown[2:4] == ("MIT-Festival", False)
    assert unknown[-2:] == (["festival"], "ISC OR MIT-Festival")


def test_confirmation_requires_compression_savings():
    with mock.patch.object(zstandard, "ZstdCompressor") as mock_compressor:
        mock_compressor.return_value.compress.return_value = b"same size"
        patched_scanner = LicenseScanner(TEMPLATES)
    outcomes = [
        outcome
        for _, wording in TEMPLATES[::20]
        for outcome in scan_outcomes(patched_scanner, wording)
    ]
    assert not any(confirmed for _, confirmed in outcomes)


def test_top_candidates_confirm_same_licenses_as_exhaustive_search(scanner):
    rng = random.Random(2)
    exhaustive_scanner = LicenseScanner(TEMPLATES, len(TEMPLATES))
    for _, wording in TEMPLATES[::3]:
        tokens = wording.rstrip(".").split()
        if len(tokens) > 15:
            tokens[rng.randrange(len(tokens))] = "perhaps"
        text = f"{prose(rng, rng.randrange(9))} {' '.join(tokens)}, {prose(rng, 5)}."
        expected = [
            name
            for name, confirmed in scan_outcomes(exhaustive_scanner, text)
            if confirmed
        ]
        assert [
            name for name, confirmed in scan_outcomes(scanner, text) if confirmed
        ] == expected, text


def test_ties_are_broken_by_template_order():
    identical_templates = [
        LicenseTemplate(name, "Licensed under our own terms.") for name in "BA"
    ]
    assert scan_outcomes(
        LicenseScanner(identical_templates), identical_templates[0].wording
    ) == [("B", True)]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ("the MIT License and the Apache License, Version 2.0", ["MIT", "Apache-2.0"]),
        (
            "either the Apache License 2.0 or the MIT License, at your option",
            ["Apache-2.0", "MIT"],
        ),
        ("the ISC License, the zlib License, or CC0 1.0", ["ISC", "Zlib", "CC0-1.0"]),
        (
            "the GPLv2 or later or, at your option, the MIT License",
            ["GPL-2.0-or-later", "MIT"],
        ),
        ("the MIT License and the authors thank you", ["MIT"]),
        ("LGPLv3", ["LGPL-3.0"]),
    ],
)
def test_grant_or_negation_applies_to_all_listed_licenses(scanner, names, expected):
    for opening, confirmed in ("This work is", True), ("This work is not", False):
        outcomes = scan_outcomes(scanner, f"{opening} licensed under {names}.")
        assert outcomes == [(name, confirmed) for name in expected]


def test_dual_license_notice_confirms_both_licenses(scanner):
    rng = random.Random(3)
    for _ in range(300):
        pair = rng.sample(list(LICENSE_NAMES), 2)
        text = "Released under {} or {}.".format(
            *(rng.choice(LICENSE_NAMES[spdx]) for spdx in pair)
        )
        assert scan_outcomes(scanner, text) == [(spdx, True) for spdx in pair], text


@pytest.mark.parametrize(
    ("text", "confirmed"),
    [
        ("Is this work licensed under the MIT License?", False),
        ("This work was previously licensed under the MIT License.", False),
        ("If this work were licensed under the MIT License, we could use it.", False),
        (
            "If you wonder, this work is licensed under the MIT License. Any questions?",
            True,
        ),
        (
            "This work is not only licensed under the MIT License but also free of charge.",
            True,
        ),
    ],
)
def test_questions_conditionals_and_past_licenses_are_not_confirmed(
    scanner, text, confirmed
):
    assert scan_outcomes(scanner, text) == [("MIT", confirmed)]
