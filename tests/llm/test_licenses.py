"""Licence scans against a plain Python scan of the same signatures. The texts are made up for the test."""

import random
import re

import pytest

from shoplens.llm.license_signatures import signatures
from shoplens.llm.licenses import PHRASES, SURENESS, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text, rules):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    base = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    padded = f" {' '.join(words)} "
    finds = [(3, label, p, f"(?<= )(?:{p})(?= )") for p, label in PHRASES.items()]
    finds += [(r.level, r.label, r.keyword, f"(?<= )(?:{r.pattern})(?= )") for r in rules]
    spans = [
        (m.start(), m.end(), level, place, label)
        for place, (level, label, _, pattern) in enumerate(finds) for m in re.finditer(pattern, padded)
    ]
    kept = [
        a for a in spans
        if not any(
            b[0] <= a[0] and b[1] >= a[1] and b[2] <= a[2] and (b[:2] != a[:2] or b[2:4] < a[2:4]) for b in spans if b is not a
        )
    ]
    starts = [i for i, _ in base]
    base_labels = {label for _, label in base}
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {a[4] for a in kept})), max((SURENESS[a[2]] for a in spans), default=0.0),
    )


def scanned(spark, texts, **options):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, labels string, start int")
    return {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(table, **options).collect()}


def test_equals_plain_scan(spark):
    rng = random.Random(5)
    pieces = [
        "MIT License", "the Apache\n\nLicense, Version 2.0", "GNU General Public License, version 3", "general public", "License",
        "CC BY-NC 4.0", "émit license", "mit licenses", "GPL v2 or later", "BSD 3-Clause", "all rights reserved", "mit", "Wörter",
        "SPDX-License-Identifier: MPL-2.0", "LGPLv2.1", "public", "apache", "2.0", " ", "...", "Creative Commons Attribution 4.0",
    ]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(400)]
    texts += [None, "", " \n", "word " * 30000 + "mit license", "MIT LICENSE " * 5000]
    rules, found = signatures(), scanned(spark, texts)
    for i, text in enumerate(texts[:-1]):
        assert found[i] == plain_scan(text, rules), text
    assert found[len(texts) - 1] == (10000, 5000, 0, 9998, "mit", "mit", 0.6)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
        ("Released under the MIT License.", "mit"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"),
        ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1"),
        ("Dual licensed: GPLv3 or later, or the Mozilla Public Licence 2.0", "gpl-3.0-or-later,mpl-2.0"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("Er kam mit Apache, General und Hut.", ""),
    ],
)
def test_well_known_notices(spark, text, labels):
    assert scanned(spark, [text])[0][5] == labels


def test_every_match_holds_its_keyword():
    """A signature is only tried on texts with its keyword, so the pattern must demand it."""
    rules = signatures()
    assert len(rules) > 300
    for rule in rules:
        before = re.split(rf"(?<!\w){rule.keyword}(?!\w)", rule.pattern)
        assert len(before) > 1 and not re.search(r"\?:[^)]*$", before[0]), rule


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "mit license"), (1, "mit license")], "doc_id long, text string")
    assert [tuple(r) for r in scan_licenses(table).collect()] == [(1, 2, 1, 0, 0, "mit", "mit", 0.6)]
    assert scan_licenses(table.limit(0)).collect() == []
