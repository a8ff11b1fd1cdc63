"""Licence look-ups survive changes of case, layout, spelling and copyright lines."""

from __future__ import annotations

from zonecast.llm import licenses


def test_faithful_copies_are_found(spark):
    mit = licenses.SHORT_LICENCES["MIT"]
    # The copyright holders are made up for the test.
    changed = "Copyright (c) 2019 Some One\n(C) 2020-2021, Another\n\n  " + mit.upper().replace(",", " ;").replace("SUBLICENSE", "sub-licence").replace("\n", "\r\n\n")
    rows = [
        (1, mit), (2, changed), (3, mit.replace("free of charge", "for a fee")), (4, mit + "\nand more"), (5, None), (6, ""),
        (7, "Prose.\nreleased under the M.I.T License"), (8, "Prose.\n * Released under the mit licence!\nLicensed under CC BY-NC 4.0."),
        (9, licenses.SHORT_LICENCES["ISC"]), (9, licenses.SHORT_LICENCES["ISC"]), (None, "word " * 50_000),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, license string")
    got = licenses.scan(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    assert {i: r.license for i, r in found.items() if r.license} == {1: "MIT", 2: "MIT", 9: "ISC"}
    assert {i: r.notices for i, r in found.items() if r.notices} == {8: ["CC-BY-NC-4.0", "MIT"]}


def test_complete_licence_files_are_found(spark):
    text = licenses.SHORT_LICENCES
    # The copyright holders are made up for the test.
    files = {
        "MIT": "MIT License\n\nCopyright (c) 2021 Some One\n\n" + text["MIT"],
        "ISC": "ISC License\n\nCopyright (c) 2021, Some One\n\n" + text["ISC"].replace("and/or distribute", "and distribute"),
        "BSD-2-Clause": "BSD 2-Clause License\n\nCopyright (c) 2021, Some One\nAll rights reserved.\n\n" + text["BSD-2-Clause"],
        "BSD-3-Clause": "Copyright (c) 2021, Some One\nAll rights reserved.\n\n" + text["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(files.values())], "doc_id long, text string")
    assert [r.license for r in licenses.scan(docs).orderBy("doc_id").collect()] == list(files)


def test_no_documents(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
