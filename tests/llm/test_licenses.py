"""License notices in texts made up for the test."""

from rasterfold.llm.licenses import TEMPLATES, license_notices


def test_notices_in_text(spark):
    fill = " ".join(f"word{i}" for i in range(300))
    rows, want = [], set()
    for name, texts in TEMPLATES.items():
        for t in texts:
            for k, around in enumerate(("{}", fill + "\n{}", "{} " + fill, fill + " {} " + fill)):
                rows.append((len(rows), around.format(t.upper() if k == 1 else t)))
                want.add((len(rows) - 1, name))
    long = TEMPLATES["BSD-3-Clause"][0].split()
    rows.append((len(rows), fill + " " + " ".join(long[:9] + ["really"] + long[9:]) + " " + fill))
    want.add((len(rows) - 1, "BSD-3-Clause"))
    rows += [(900, None), (901, ""), (902, fill), (903, "a license for the car"), (904, "under the license of the city")]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == want
    assert all(r["contained"] >= 0.8 and r["first_word"] in (0, 300) for r in got)


def test_file_headers_name_their_license(spark):
    header = (
        "# This {0} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {1}General Public"
        " License as published by\n# the Free Software Foundation; either version {2} of the License, or\n# (at your option) any"
        " later version.\n#\n# This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."
    )
    isc = "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    texts = {
        "GPL-2.0": header.format("program", "", "2"),
        "GPL-3.0": header.format("program", "", "3"),
        "LGPL-2.1": header.format("library", "Lesser ", "2.1"),
        "LGPL-3.0": header.format("library", "Lesser ", "3"),
        "AGPL-3.0": header.format("program", "Affero ", "3"),
        "ISC": isc,
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.",
    }
    got = license_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == sorted((name, name) for name in texts)


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bsd_licenses_and_spdx_lines_are_told_apart(spark):
    opening, third = TEMPLATES["BSD"][0], TEMPLATES["BSD-3-Clause"][0]
    rows = [(1, opening), (2, f"{opening}:\n1. {third}")]
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT", "GPL-2.0", "GPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    rows += [(10 + i, f"# SPDX-License-Identifier: {n}\nimport os") for i, n in enumerate(names)]
    got = {}
    for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r["doc_id"], set()).add(r["license"])
    assert got == {1: {"BSD"}, 2: {"BSD", "BSD-3-Clause"}} | {10 + i: {n} for i, n in enumerate(names)}
