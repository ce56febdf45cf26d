"""Licence scan: whole, reworded and repeated licences, and texts that only look like one."""

from __future__ import annotations

import numpy as np

from tidewatch.llm.license_scan import COVERAGE, Template, _best, align, scan_licenses
from tidewatch.llm.license_templates import BSD_2, BSD_3, BSD_4, GPL, ISC, MIT, MIT_0, TEMPLATES, ZERO_BSD


def test_alignment_keeps_order():
    assert align([9, 1, 2, 3, 9], [1, 2, 3]) == [(1, 0), (2, 1), (3, 2)]
    assert align([5, 1, 5, 2, 5, 3], [1, 5, 2, 3]) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    assert len(align([3, 2, 1], [1, 2, 3])) == 1 and align([], [1]) == align([1], []) == []


def test_finds_licenses(documents):
    filler = "the software of the people is in the text and to the point, with notice. " * 40
    texts = [
        filler + MIT.upper().replace("\n", "\n * ") + filler,
        filler + MIT.replace("free of charge", "at no cost").replace("publish, ", "") + filler + GPL,
        "Licensed under CC BY-NC 4.0.\nmore\nLicensed under CC BY-NC 4.0.",
        filler, None, "", "licensed " * 20_000, "Permission is hereby granted, free of charge, to nobody.",
    ]
    rows = {r.doc_id: r.licenses for r in scan_licenses(documents(texts).withColumnRenamed("lang", "licenses")).collect()}
    assert [[m.license for m in rows[i]] for i in range(8)] == [["MIT"], ["MIT", "GPL-3.0"], ["CC-BY-NC-4.0"] * 2, [], [], [], [], []]
    assert rows[0][0].coverage == 1 and rows[1][0].coverage < 1
    assert [(m.first_word, m.last_word) for m in rows[2]] == [(0, 6), (8, 14)]
    assert scan_licenses(documents(["a"]).limit(0)).count() == 0


def test_tells_relatives_apart(documents):
    bsd = BSD_3.replace("Redistributions of", "1. Redistributions of").replace("Neither", "3. Neither").replace("the copyright holder", "Example Ltd")
    expected = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY-XY 4.0.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under the GNU Other General Public License, version 3.": [],
        GPL.replace("version 3", "version 2"): ["GPL-2.0"],
        bsd: ["BSD-3-Clause"], BSD_2: ["BSD-2-Clause"], BSD_4: ["BSD-4-Clause"], MIT: ["MIT"], MIT_0: ["MIT-0"], ISC: ["ISC"], ZERO_BSD: ["0BSD"],
    }
    rows = {r.doc_id: [m.license for m in r.licenses] for r in scan_licenses(documents(list(expected))).collect()}
    assert [rows[i] for i in range(len(expected))] == list(expected.values())


def test_every_template_finds_itself():
    own = [Template(name, text, COVERAGE) for name, text in TEMPLATES]
    for t in own:
        found = _best([m for other in own for m in other.find(np.array(t.words, np.uint64))])
        assert t.name in [m["license"] for m in found], t.name
