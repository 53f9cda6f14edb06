"""Notices, reworded notices and texts that only mention licenses."""

from vetload.llm.licenses import TEMPLATES, _Template, license_notices, notices_in


def test_notices(spark):
    # made-up texts around public notices
    texts = [None, "", "no notice at all", "A driving licence is needed to drive here, as everybody knows.", "license",
             "İ line\nLicensed under the Apache License, Version 2.0.", "x\nlicensed under the APACHE license,\nversion 2.0. More text",
             "This work is licensed under the GNU General Public License, version 2.", "word " * 5000 + TEMPLATES["MIT"] + " word" * 5000]
    texts += [f"first line\n{t}\nlast line" for t in TEMPLATES.values()]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {r.doc_id: r for r in license_notices(df).collect()}
    want = {5: "Apache-2.0", 6: "Apache-2.0", 7: "GPL-2.0", 8: "MIT"} | {9 + i: n for i, n in enumerate(TEMPLATES)}
    assert {i: r.license for i, r in got.items()} == want
    assert got[7].differences == [] and got[6].differences == [] and got[5].position == 7
    assert license_notices(df.limit(0)).count() == 0


def test_restrictive_notices(spark):
    # made-up texts around public notices
    texts = ["one\nLicensed under CC BY-NC 4.0.\ntwo", "one\nAll rights reserved.\ntwo", "one\nLicensed under CC BY-ND 4.0.\ntwo"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_notices(df).collect())
    assert got == [(0, "CC-BY-NC-4.0-short"), (1, "all-rights-reserved"), (2, "CC-BY-ND-4.0-short")]


def test_reworded_notices_amid_text(spark):
    # made-up texts around public notices
    texts = {'Copyright A. Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': ("Apache-2.0", []),
             "Released under the MIT Licence and more words after it": ("MIT", ["license. -> licence"]),
             "This work is licensed under the GNU General Public License, version 2. Other text follows.": ("GPL-2.0", []),
             "This work is licensed under the GNU General Public License, version 1. Other text follows.": ("GPL-2.0", ["2. -> 1."]),
             "Some words before it. Available under the MIT License. Other text follows.": ("MIT", ["released -> available"])}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.license, r.differences) for r in license_notices(df).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_notice_of_a_text(spark):
    # made-up texts around public notices
    mit, apache, gpl = TEMPLATES["MIT"], TEMPLATES["Apache-2.0"], TEMPLATES["GPL-3.0"]
    texts = [f"{mit}\n{apache}", f"x {apache} {mit} y", f"{mit} {mit}", gpl.replace(" ", "\n# ") + " word" * 90 + f" {gpl} {mit.upper()}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.position, r.license) for r in license_notices(df).collect())
    assert got == [(0, 0, "MIT"), (0, len(mit) + 1, "Apache-2.0"), (1, 2, "Apache-2.0"), (1, len(apache) + 3, "MIT"),
                   (2, 0, "MIT"), (2, len(mit) + 1, "MIT"), (3, 0, "GPL-3.0"), (3, texts[3].rindex("This"), "GPL-3.0"),
                   (3, texts[3].rindex("RELEASED"), "MIT")]


def test_any_changed_word_is_tolerated():
    known = [_Template(name, t) for name, t in TEMPLATES.items()]
    for template in known:
        for i in range(len(template.words) if template.most else 0):
            changed = " ".join([*template.words[:i], "otherwise", *template.words[i + 1 :]])
            for text in (changed, f"{'some words ' * 40}{changed}{' more words' * 40}"):
                assert len(notices_in(text, known)) == 1, text
