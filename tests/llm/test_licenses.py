from __future__ import annotations

import pytest

from tests.llm.helpers import documents
from wardline.llm import licenses

# Made-up texts around real notices.
TEXTS = [
    ("Some prose.\nReleased under the MIT License.\nMore prose follows.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0. And more.", ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 1.1. And more.", []),
    ("This file is released under the Mozilla Public License, v. 1.1.", []),
    ("This program is not licensed under the MIT License.", []),
    ("// SPDX-License-Identifier: MIT\nint main", ["MIT"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL"]),
    ("Distributed under the MIT license", ["MIT"]),
    ("The tool is released under the ISC License.", ["ISC"]),
    ("This work is licensed under CC BY-NC-SA 4.0 by its authors", ["CC-BY-NC-SA"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.", ["LGPL"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["AGPL"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL"]),
    ("Licensed under CC BY-NC 3.0.\nThen: Licensed under CC BY 4.0.", ["CC-BY-NC", "CC-BY"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
     "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\n"
     "furnished to do so, subject to the following conditions:", ["MIT"]),
    ("You need a driving license to rent a car here.", []),
    ("Licensed under the Bakery License of our town.", []),
    ("x " * 200_000 + "\nReleased under the MIT License.", ["MIT"]),
    ("", []), (None, []),
]


@pytest.mark.parametrize("text, expected", TEXTS)
def test_notices(text, expected):
    assert [n.license for n in licenses.notices(text)] == expected


@pytest.mark.parametrize("name, template", [(name, t) for name, texts in licenses.TEMPLATES.items() for t in texts])
@pytest.mark.parametrize("around", [
    "{}", "The License\n\nCopyright (c) 2020 John Smith\n\n{}\n\nUnless required by law, the software comes as it is.",
    "This project is {} See the file LICENSE for more", "# Copyright 2020\n# {}\n#\n# import os"])
def test_every_template_in_its_surroundings(name, template, around):
    assert [n.license for n in licenses.notices(around.format(template))] == [name]


def test_notices_with_other_words_before_them():
    text = "This project is licensed under the MIT License. The images are licensed under a Creative Commons Attribution 4.0 International License."
    assert [(n.license, n.missing, n.added) for n in licenses.notices(text)] == [("MIT", [], []), ("CC-BY", [], [])]


def test_the_ranking_by_compression_decides(monkeypatch):
    monkeypatch.setattr(licenses, "_gain", lambda *_: 0.0)
    assert licenses.notices("Released under the MIT License.") == []


def test_rows(spark):
    docs = documents(spark, list(enumerate(t for t, _ in TEXTS))).selectExpr("*", "'mine' license", "'mine' notice")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect())
    assert found == sorted((i, name) for i, (_, names) in enumerate(TEXTS) for name in names)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
    assert licenses.scan_licenses(docs.union(docs)).count() == 2 * len(found)
