"""License statements found in made-up texts, whole and with other case and marks."""

import random

from marketlake.llm.licenses import _APACHE_HEADER, _GNU_HEADER, GNU, STATEMENTS, TEXTS, _window_plan, find_licenses


def test_every_statement_is_found(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join(f"w{rng.randrange(500)}" for _ in range(n))

    rows, want = [(0, None, "x"), (1, "", "x"), (2, "the MIT License", "x"), (3, prose(30_000), "x")], set()
    for i in range(120):
        name = rng.choice(sorted(STATEMENTS))
        said = STATEMENTS[name].upper().replace(" ", "\n* ") if i % 3 == 0 else STATEMENTS[name]
        rows.append((10 + i, f"{prose(rng.randrange(50))} {said}. {prose(rng.randrange(50))}", "x"))
        want.add((10 + i, name))
    rows.append((500, f"{STATEMENTS['MIT']} or {STATEMENTS['GPL-3.0']}".replace("This", "That"), "x"))  # one shingle of nine differs
    want |= {(500, "MIT"), (500, "GPL-3.0")}
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, license string")
    got = find_licenses(docs).collect()
    assert {(r.doc_id, r.license) for r in got} == want
    assert len(got) == len(want)
    assert find_licenses(docs.limit(0)).count() == 0


def test_bands_follow_likeness():
    assert _window_plan(1) == (1, 1, 1)
    length, step, bands = _window_plan(40)
    assert (length, step) == (49, 10)
    assert (1 - 32 / 57) ** bands <= 1e-4


def test_texts_headers_and_notices_with_changed_words(spark):
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in TEXTS.glob("*.txt")}
    headers = {name: _GNU_HEADER.format(thing="program", name=f"GNU {kind}General Public License", version=version) for name, (kind, _, version) in GNU.items()}
    headers["Apache-2.0"] = _APACHE_HEADER
    rows, want = [], set()

    def add(text, *names):
        want.update((len(rows), name) for name in names)
        rows.append((len(rows), f"Made up for this test. {text} Nothing more."))

    for name, text in [*texts.items(), *headers.items()]:
        words = text.split()
        words[len(words) // 2] = "changed"
        add(" ".join(words), name)
    add("Yours under the MIT License.", "MIT")
    add("This book is shared under the GNU General Public License, version 3.", "GPL-3.0")
    add("This book is shared under the GNU General Public License, version 2.", "GPL-2.0")
    add("Use it under the terms of the Apache License 2.0, or licensed under GPLv3", "Apache-2.0", "GPL-3.0")
    add("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause")
    add("Pictures are under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0")
    add("They met under the MIT dome and left under the bridge.")
    got = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want
