"""Licences found by notice and inherited by directory; secrets told from other long numbers."""

import random

from tablesmith.llm.licenses import NOTICES, scan_licenses
from tablesmith.llm.secrets import scan_secrets, secret_candidates


def test_licenses(spark):
    files = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c/f.txt", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/g.txt", "words\n# This work is licensed under the GNU General Public License, version 3."), ("a/h.txt", None),
             ("z/i.txt", "My driving license is new."), ("top.txt", ""), (None, "Released under the MIT License."), ("a/h.txt", None)]
    files = spark.createDataFrame([(*f, "l") for f in files], "path string, text string, license string")
    found = {r.path: (r.license, r.source, r.directory) for r in scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice", None), "a/b/COPYING": ("Apache-2.0", "notice", None),
                     "a/b/c/f.txt": ("Apache-2.0", "directory", "a/b"), "a/g.txt": ("GPL-3.0", "notice", None),
                     "a/h.txt": ("MIT", "directory", "a"), "z/i.txt": (None, None, None), "top.txt": (None, None, None)}
    assert scan_licenses(files.limit(0)).count() == 0


def test_usual_notices(spark):
    gnu = ("/* A tool.\n *\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any "
           "later version.\n */\nint main() {{}}\n")
    grant, full = [text for name, text in NOTICES if name == "MIT" and text.startswith("Permission")]
    two, three = [text for _, text in NOTICES if text.startswith("Redistribution")]
    comment = lambda text: "# Copyright 2020 The Authors\n#\n# " + text.replace("\n", "\n# ") + "\n\nx = 1\n"
    files = [("mit-tag.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("apache-tag.py", "# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
             ("gpl-tag.c", "// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("gpl2.c", gnu.format(2), "GPL-2.0"), ("gpl3.c", gnu.format(3), "GPL-3.0"),
             ("gpl2.txt", "Distributed under the GNU General Public License, version 2.", "GPL-2.0"),
             ("bsd.md", "BSD 3-Clause License", "BSD-3-Clause"), ("grant.js", "Copyright (c) 2020 A\n\n" + grant + "\n\nThe end", "MIT"),
             ("a/LICENSE", "Copyright (c) 2020 A\n\n" + full, "MIT"), ("b/LICENSE", "Copyright (c) 2020 B\n\n" + two, "BSD-2-Clause"),
             ("c/LICENSE", "Copyright (c) 2020 C\n\n" + three, "BSD-3-Clause"), ("two.py", comment(two), "BSD-2-Clause"), ("three.py", comment(three), "BSD-3-Clause"),
             ("d/COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nEveryone is permitted to copy.", "GPL-2.0"),
             ("other.c", "// SPDX-License-Identifier: Zlib", None), ("talk.txt", "The licence of my dog costs 3 euros, the license of my car 2.", None),
             ("blank.txt", "\n" * 100_000 + "# \n" * 100_000, None)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()}
    assert found == {path: license for path, _, license in files}


def test_unknown_licence_file_ends_inheritance(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a.txt", "x"), ("vendor/LICENSE", "All rights reserved by the owner."),
             ("vendor/lib/b.txt", "x"), ("src/license.py", "x = 1"), ("src/NOTICE", "Thanks to all."), ("src/c.txt", "x"),
             ("two/LICENSE-OTHER", "Ask the owner."), ("two/COPYING", "Licensed under the Apache License, Version 2.0."), ("two/d.txt", "x")]
    found = {r.path: (r.license, r.directory) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a.txt"] == found["src/c.txt"] == found["src/license.py"] == ("MIT", "")
    assert found["vendor/LICENSE"] == found["vendor/lib/b.txt"] == (None, "vendor")
    assert found["two/d.txt"] == ("Apache-2.0", "two")


def test_secrets(spark):
    draw = random.Random(1)  # all values are made up for the test
    code = lambda n, letters: "".join(draw.choices(letters, k=n))
    files, findings, secret = [], [], set()
    for i in range(200):
        value, number = code(40, "0123456789abcdef"), code(16, "0123456789")
        files.append((f"p{i}", f'some words token = "{value}" and order {number} of averyveryverylongword'))
        secret.add((f"p{i}", value))
        if i < 100:
            findings += [(f"p{i}", value, True), (f"p{i}", number, False)]
    files += [("none", None), ("empty", ""), files[0], (None, "x")]
    files = spark.createDataFrame([(*f, 1) for f in files], "path string, text string, value int")
    findings = spark.createDataFrame(findings, "path string, value string, is_secret boolean")
    words = spark.createDataFrame([("some",), (None,)], "word string")
    assert {(r.path, r.value) for r in scan_secrets(files, findings, words).collect()} == secret
    assert scan_secrets(files, findings.limit(0), words).count() == 400
    assert scan_secrets(files.limit(0), findings, words).count() == 0


def test_every_run_of_a_word_is_a_candidate(spark):
    draw = random.Random(2)  # all values are made up for the test
    a, b, c, d = ("".join(draw.choices("0123456789abcdef", k=40)) for _ in range(4))
    files = [("env", f"export aws_secret_access_key={a}"), ("one.json", f'{{"authentication_token":"{b}"}}'),
             ("packed.js", f'x={{"id":7,"first":"{c}","n":[1,2],"api_key":"{d}","end":"{"-." * 50_000}"}}')]
    files = spark.createDataFrame(files, "path string, text string")
    found = {(r.path, r.value): r for r in secret_candidates(files, spark.createDataFrame([("some",)], "word string")).collect()}
    assert set(found) == {("env", a), ("one.json", b), ("packed.js", c), ("packed.js", d)}
    assert [found[k].named for k in (("env", a), ("one.json", b), ("packed.js", c), ("packed.js", d))] == [1, 1, 0, 1]
    assert found["one.json", b].assigned == found["one.json", b].quoted == 1


def test_neighbouring_words_are_learnt(spark):
    draw = random.Random(3)  # all values are made up for the test
    code = lambda: "".join(draw.choices("0123456789abcdef", k=32))
    rows = [(f"p{i}", code(), code()) for i in range(200)]
    files = spark.createDataFrame([(p, f"zugangswort {a} then pruefsumme {b} end") for p, a, b in rows], "path string, text string")
    words = spark.createDataFrame([("then",)], "word string")
    for first in (True, False):  # the same texts, with either word naming the secret
        findings = spark.createDataFrame([x for p, a, b in rows[:120] for x in ((p, a, first), (p, b, not first))],
                                         "path string, value string, is_secret boolean")
        found = {(r.path, r.value) for r in scan_secrets(files, findings, words).collect()}
        assert found == {(p, a if first else b) for p, a, b in rows}
