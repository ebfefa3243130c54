import re

from ledgerfold.llm.license_scan import PHRASES, scan_licenses

TEXTS = [
    None,
    "",
    "...",
    "Under the MIT License",
    "under the mit licenses, the MIT license",
    "Été under; the (MIT) License!\nApache License, Version 2.0; apache license version 20",
    "CC BY-NC 4.0 cc-by-nc-sa cc by nc cc by nc",
    "Distributed under the terms of the GNU General Public License, version 3.",
    "no words about it " * 5_000 + "under the mit license",
    "Under the MIT License",
]


def by_brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES.items():
        need = phrase.split()
        found += [(label, i) for i in range(len(words)) if words[i : i + len(need)] == need]
    return len(words), sorted(found)


def test_phrases_match_brute_force(spark):
    documents = spark.createDataFrame([(t, 1, "x") for t in TEXTS], "text string, words int, lower string")
    rows = scan_licenses(documents).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        got = row.licenses
        assert (got.n_words, sorted((p.label, p["first"]) for p in got.phrases)) == by_brute_force(row.text)
        assert (row.words, row.lower) == (1, "x")


def test_a_statement_hides_the_shorter_ones_inside_it(spark):
    documents = spark.createDataFrame([(TEXTS[7],), ("See cc by-nc-sa 4.0 here",)], "text string")
    first, second = [row.licenses.detections for row in scan_licenses(documents).collect()]
    assert [(d.label, d["first"], d["last"], d.confidence) for d in first] == [("gpl-3", 0, 11, 1.0)]
    assert [(d.label, d["first"], d["last"]) for d in second] == [("cc-by-nc-sa", 1, 6)]


HEADERS = {
    "SPDX-License-Identifier: MIT": {"mit"},
    "// SPDX-License-Identifier: Apache-2.0": {"apache-2"},
    "SPDX-License-Identifier: MPL-2.0": {"mpl-2"},
    "SPDX-License-Identifier: ISC": {"isc"},
    "/* SPDX-License-Identifier: LGPL-2.1-only */": {"lgpl-2.1"},
    "SPDX-License-Identifier: AGPL-3.0": {"agpl-3"},
    "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)": {"gpl-2", "mit"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": {"mit"},
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that": {"isc"},
    "Redistribution and use in source and binary forms, with or without\n# modification, are permitted": {"bsd"},
    "This is free and unencumbered software released into the public domain.": {"unlicense"},
    "This software is provided 'as-is', without any express or implied warranty.": {"zlib"},
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": {"bsl-1"},
    "under the terms of the GNU General Public License as published by the Free Software Foundation, "
    "either version 3 of the License": {"gpl-3"},
    "released under the GNU GPL version 3": {"gpl-3"},
    "It is Apache 2.0 or MPL 2.0": {"apache-2", "mpl-2"},
    "He hereby implied that the apache sat with mit and isc": set(),
}


def test_headers_and_opening_sentences(spark):
    rows = scan_licenses(spark.createDataFrame([(text,) for text in HEADERS], "text string")).collect()
    assert {row.text: {d.label for d in row.licenses.detections} for row in rows} == HEADERS


def test_further_identifiers(spark):
    names = {"BSD-3-Clause": "bsd-3", "EPL-2.0": "epl-2", "CC-BY-SA-4.0": "cc-by-sa", "Zlib": "zlib", "MIT-0": "mit-0"}
    texts = [(f"SPDX-License-Identifier: {name}", label) for name, label in names.items()]
    rows = scan_licenses(spark.createDataFrame(texts, "text string, label string")).collect()
    assert all({d.label for d in row.licenses.detections} == {row.label} for row in rows)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).count() == 0
