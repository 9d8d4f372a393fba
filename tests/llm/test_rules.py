"""Quality rules, URL rules, licences and fingerprints against plain Python versions."""

import re

from pyspark.sql import functions as F

from lapsewatch.llm import fingerprints, license_scan, line_frequency, url_rules
from tests.llm.cases import SCHEMA, corpus, prose, words


def test_measures_match_brute_force(spark):
    docs = corpus()
    found = line_frequency.judge_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(found) == len(docs)
    text = {d[0]: d[1] or "" for d in docs}
    for r in found:
        t, w = text[r.doc_id], words(text[r.doc_id])
        places = {}
        for i in range(len(w) - 7):
            places.setdefault(tuple(w[i:i + 8]), []).append(i)
        repeated = {k for p in places.values() if len(p) > 1 for i in p for k in range(i, i + 8)}
        lines = [x for x in t.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_boilerplate_is_removed_and_depleted_documents_rejected(spark):
    menu = prose("menu", 30)
    docs = [(k, f"{prose(k, 60)}\n{menu.upper() if k % 2 else menu}", "host") for k in range(40)]
    docs += [(50, f"{menu}\nfew words", "host"), (51, f"{menu}\nfew words", "other")]
    docs += [(60 + k, prose("copy", 40), "host") for k in range(40)]
    found = {r.doc_id: r for r in line_frequency.judge_documents(
        spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert all(found[k].kept and found[k].boilerplate_words == 30 and found[k].clean_text == prose(k, 60)
               for k in range(40))
    assert not found[50].kept and not found[50].base_failed and found[51].kept
    assert all(found[60 + k].kept for k in range(40))


def test_url_rules(spark):
    rules = [url_rules.site_rule(*r) for r in [("com/", "allow"), ("example.com/en/", "block"),
                                               ("www.example.com/en/", "allow"), ("net/es/", "block"),
                                               ("my-site.org/a", "block")]]
    rules.append(url_rules.word_rule("cheap-pills", ["cheap", "pills"]))
    cases = {"http://Example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://a.example.com/EN/x?y=/en/": ("a.example.com", "/EN/x", "com/", "allow"),
             "http://x.com": ("x.com", "", None, "allow"), "http://x.com?q": ("x.com", "", None, "allow"),
             "http://a.net/es/#t": ("a.net", "/es/", "net/es/", "block"), "http://net/es/": ("net", "/es/", "net/es/", "block"),
             "x.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "http://my-site.org/abc": ("my-site.org", "/abc", "my-site.org/a", "block"),
             "http://cheap-pills.org/": ("cheap-pills.org", "/", "cheap-pills", "block"),
             "http://a.com/x\ny://z": ("a.com", "/x\ny://z", "com/", "allow")}
    pages = [(k, u, "old") for k, u in enumerate(cases)] + [(0, next(iter(cases)), "old")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, host string"), rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(pages)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_licenses_and_inheritance(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code\ncode"), ("a/y.py", None),
             ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("other/x", "code"),
             ("ab/x", ""), (None, "code"), ("a/b/d/COPYING", "Licensed under CC BY-NC 4.0."), ("a/b/d/e/f", "x"),
             ("a/y.py", None)]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    assert {r.path: (r.license, r.license_from) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a"), "a/y.py": ("MIT", "a"),
        "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "other/x": (None, None), "ab/x": (None, None), None: (None, None),
        "a/b/d/COPYING": ("CC-BY-NC-4.0", "a/b/d/COPYING"), "a/b/d/e/f": ("CC-BY-NC-4.0", "a/b/d")}


# The MIT licence as projects ship it, with another line width and a copyright line made up for the test.
MIT_FILE = """The MIT License (MIT)

Copyright (c) 2019 Example Project Developers

Permission is hereby granted, free of charge, to any
person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the
Software without restriction, including without
limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice
shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""
BSD_OPENING = """Copyright (c) 2019, Example Project Developers
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    * Redistributions of source code must retain the above copyright
      notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright
      notice, this list of conditions and the following disclaimer in the
      documentation and/or other materials provided with the distribution.
    * Neither the name of the project nor the names of its contributors may
      be used to endorse or promote products derived from this software
      without specific prior written permission.
"""
GPL_OPENING = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
GPL_HEADER = """/* frame.c -- Copyright (C) 2019 Example Project Developers
 *
 * This program is free software: you can redistribute it and/or modify it under
 * the terms of the GNU {}General Public License as published by the Free Software
 * Foundation, either version 3 of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful, but WITHOUT ANY
 * WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
 * PARTICULAR PURPOSE.  See the GNU {}General Public License for more details.
 */
"""


def test_license_files_and_file_headers(spark):
    code = "\n".join(f"int f{k}(void) {{ return {k}; }}" for k in range(300))
    files = {"mit/LICENSE": MIT_FILE, "bsd/LICENSE.txt": BSD_OPENING, "gpl/COPYING": GPL_OPENING,
             "x/gpl.c": GPL_HEADER.format("", "") + code, "x/agpl.c": GPL_HEADER.format("Affero ", "Affero ") + code,
             "x/mit.c": code + "\n" + MIT_FILE + code, "x/plain.c": code, "mit/src/a.c": code, "bsd/a.c": code,
             "gpl/a.c": code}
    found = license_scan.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {
        "mit/LICENSE": "MIT", "bsd/LICENSE.txt": "BSD-3-Clause", "gpl/COPYING": "GPL-3.0", "x/gpl.c": "GPL-3.0",
        "x/agpl.c": "AGPL-3.0", "x/mit.c": "MIT", "x/plain.c": None, "mit/src/a.c": "MIT", "bsd/a.c": "BSD-3-Clause",
        "gpl/a.c": "GPL-3.0"}


def test_every_license_text_is_its_own_best_match():
    known = license_scan.known_licenses()
    texts = license_scan.license_texts()
    assert len(texts) > 20
    assert all(license_scan.best_match(text, known) == (1.0, name) for name in texts for text in texts[name])
    assert license_scan.best_match("Mit.\nMit in der", known) == (0.0, None)


def test_fingerprints_estimate_and_merge(spark):
    a, b = prose("a", 1500), prose("b", 1500)
    docs = [(0, a), (1, a + " " + b), (2, b), (3, None), (4, ""), (5, "one two"), (6, "one two"), (7, "one")]
    rows = fingerprints.fingerprint(spark.createDataFrame(docs, "doc_id long, text string"))
    one = rows.select(F.col("doc_id").alias("i"), F.col("sketch").alias("x"))
    two = rows.select(F.col("doc_id").alias("j"), F.col("sketch").alias("y"))
    both = one.crossJoin(two).select(
        "i", "j", fingerprints.resemblance("x", "y").alias("same"), fingerprints.containment("x", "y").alias("part"),
        fingerprints.distinct_shingles(fingerprints.merged("x", "y")).alias("n"),
        (fingerprints.printed("x") == fingerprints.printed("y")).alias("equal"))
    found = {(r.i, r.j): r for r in both.collect()}
    assert abs(found[0, 1].same - 0.5) < 0.15 and found[0, 1].part > 0.75 and found[0, 2].same < 0.05
    assert abs(found[0, 2].n / 2992 - 1) < 0.3
    assert found[3, 4].same == 1 and found[3, 4].equal and found[5, 6].equal and found[5, 7].same == 0
    assert all(found[k, k].same == 1 for k in range(8))
    assert re.fullmatch(r"[0-9A-Za-z+/]*=*", rows.select(fingerprints.printed("sketch")).first()[0].replace("\r\n", ""))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_frequency.judge_documents(docs).count() == 0
    assert fingerprints.fingerprint(docs).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), [url_rules.site_rule("com/", "allow")]).count() == 0
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
