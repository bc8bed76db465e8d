"""Licence notices inside longer documents; all documents are made up for the tests."""

import textwrap

from paysentry.llm.licences import TEMPLATES, TEXTS, find_licences


def test_notices_are_found_anywhere(spark):
    prose = "\n".join(f"Line {i} tells of river number {i * 7} and the towns along it." for i in range(60))
    full = {file.stem: file.read_text() for file in TEXTS.glob("*.txt")}

    def inside(text):
        return f"{prose}\n{textwrap.fill(text, 60)}\n{prose}"

    cases = [(inside(TEMPLATES["GPL-3.0-or-later"][0]), ["GPL-3.0-or-later"]),
             (inside(full["BSD-3-Clause"]), ["BSD-3-Clause"]), (inside(full["BSD-2-Clause"]), ["BSD-2-Clause"]),
             ("MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + full["MIT"], ["MIT"]),
             ("Copyright 2020 Jane Doe. Released under the MIT License.", ["MIT"]),
             (inside(TEMPLATES["CC-BY-NC-4.0"][1]), ["CC-BY-NC-4.0"]), (inside(TEMPLATES["CC-BY-4.0"][0]), ["CC-BY-4.0"]),
             (inside(full["Apache-2.0"]) + "\nReleased under the MIT License.", ["Apache-2.0", "MIT"]), (prose, [])]
    cases += [(text, [name]) for name, text in full.items()]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in find_licences(frame).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}
