"""Licence texts are recognised in any dress, and other texts are not."""

from importlib.resources import files

from keyfold.llm import licenses

MIT = files("keyfold.llm").joinpath("license_texts", "MIT.txt").read_text()


def test_copies_and_notices(spark):
    dressed = MIT.replace("<year> <copyright holders>", "1999 Some One").replace("License", "Licence").upper().replace(",", " ;").replace("\n\n", "\n")
    texts = [
        MIT, dressed, MIT.replace("free of charge", "for money"), None, "", "...", "Words.\n\n* released under the  MIT licence\nMore.\n" * 2,
        "licensed under cc by-nc 4.0\nReleased under the MIT License", "Words before. Released under the MIT License.",
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, license string")
    rows = {r["doc_id"]: r for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [rows[k]["license"] for k in range(len(texts))] == ["MIT", "MIT"] + [None] * 7
    assert [rows[k]["notices"] for k in range(6, 9)] == [["MIT"], ["CC-BY-NC-4.0", "MIT"], []]
    assert rows[0]["text_digest"] == rows[1]["text_digest"] != rows[2]["text_digest"]


def test_repeated_rows_stay_and_no_documents_give_none(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(None, "a")], "doc_id long, text string")
    known = licenses.known_licenses(spark)
    assert licenses.find_licenses(docs, known).count() == 4
    assert licenses.find_licenses(docs.limit(0), known).count() == 0


def test_whole_licences_without_title_or_year_and_in_other_lines(spark):
    folder = files("keyfold.llm").joinpath("license_texts")
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    rows = []
    for name in names:
        text = folder.joinpath(f"{name}.txt").read_text()
        paragraphs = "\n\n".join(p if "opyright (" in p else " ".join(p.split()) for p in text.split("\n\n")[1:])
        rows += [(name, text), (name, "\r\n".join(text.replace("https:", "http:").split("\n"))), (None, text + "\nOne more condition.")]
        if name == "BSD-3-Clause":
            rows += [(name, "Copyright (c) Some One\nAll rights reserved.\n\n" + paragraphs), (name, "BSD 3-Clause License\n\n" + text)]
    rows += [(name, folder.joinpath(f"{name}.txt").read_text().replace("51 Franklin Street, Fifth Floor", "59 Temple Place")) for name in ["GPL-2.0"]]
    rows += [("MIT", MIT.split("\n", 2)[2].replace("Copyright (c) <year> <copyright holders>", "Copyright (c) Some One")), ("MIT", "The MIT License (MIT)\n" + MIT.split("\n", 1)[1])]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [got[k] for k in range(len(rows))] == [name for name, _ in rows]


def test_lines_of_file_headers(spark):
    header = '# Copyright Some One\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\nimport os'
    texts = [header, "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["notices"] for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["GPL-2.0-or-later"], 2: ["MPL-2.0"]}
