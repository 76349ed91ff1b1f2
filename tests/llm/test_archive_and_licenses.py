"""Exact round trip of the web archive, and license phrases against a plain search."""

from __future__ import annotations

import base64
import hashlib
import re

from strata.llm.archive import read_archive, write_archive
from strata.llm.licenses import scan_licenses
from tests.llm.texts import ODD, corpus, words

# Invented pages: repeated, empty and missing payloads, and an address with a line break.
PAGES = [(5, "http://a.example/", "<p>one</p>"), (3, None, "<p>one</p>"), (9, "http://b.example/\r\nX: y", "é\r\n\r\n"),
         (1, "u", None), (2, "u", ""), (4, "u", "<p>one</p>")]


def test_archive_restores_every_record(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' AS digest", "1 AS payload")
    write_archive(pages, str(tmp_path / "archive"))
    rows = {row.page_id: row for row in read_archive(spark, str(tmp_path / "archive")).collect()}
    first = {b"<p>one</p>": 3, "é\r\n\r\n".encode(): 9, b"": 1}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        payload = (html or "").encode()
        row, revisit = rows[page], first[payload] != page
        assert bytes(row.payload) == payload
        assert (row.record_type, row.refers_to) == (("revisit", first[payload]) if revisit else ("response", None))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        header, block = bytes(row.record).split(b"\r\n\r\n", 1)
        assert block == (b"" if revisit else payload) + b"\r\n\r\n"
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3


def test_small_payloads_are_all_responses(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(tmp_path / "archive"), least_bytes=5)
    kinds = {row.page_id: row.record_type for row in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert kinds == {5: "revisit", 3: "response", 9: "response", 1: "response", 2: "response", 4: "revisit"}


def test_license_phrases_and_texts(spark):
    filler = " ".join(words(1, 50))
    texts = [
        filler + " Licensed under CC-BY 4.0. All  Rights\nReserved!", "GNU General Public License", filler, filler + " Released under the MIT License.",
        "The MIT Licensee released it", "all rights. reserved all rights", "cc by cc by", "Éall rights reserved",
        "Licensed under the Apache License, Version 2.0.", *ODD, "license " * 200,
    ]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    result = {row.doc_id: row for row in scan_licenses(corpus(spark, texts)).collect()}
    for number, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = {(label, at) for phrase, label in phrases.items() for at in range(len(found))
                    if found[at : at + len(phrase.split())] == phrase.split()}
        assert result[number].n_words == len(found)
        assert {(hit.label, hit.start) for hit in result[number].phrases} == expected
    templates = {number: {hit.label for hit in row.templates} for number, row in result.items() if row.templates}
    assert templates == {1: {"gpl"}, 3: {"mit"}, 8: {"apache-2.0"}} or templates == {3: {"mit"}, 8: {"apache-2.0"}}
    assert scan_licenses(corpus(spark, [])).count() == 0


def test_mandatory_phrase_may_stand_apart_from_the_license_text(spark):
    comply = "you may not use this file except in compliance with the License"
    far = " ".join(words(1, 300))
    texts = [f"Apache License 2.0. {comply}", f"{comply} {far} Apache License 2.0", comply, f"Apache License 20 {comply}",
             comply[4:] + ". Apache License 2.0"]
    found = {row.doc_id: [(hit.label, hit.start) for hit in row.templates] for row in scan_licenses(corpus(spark, texts)).collect()}
    assert found == {0: [("apache-2.0", 4)], 1: [("apache-2.0", 0)], 2: [], 3: [], 4: [("apache-2.0", -1)]}


def test_license_text_is_found_without_its_rarest_words(spark):
    sentence = "this source code form is subject to the terms of the mozilla public license v 2 0".split()
    lacking = {"code", "form", "is", "source", "subject", "this"}
    texts = ["Mozilla Public License: " + " ".join("other" if word in lacking else word for word in sentence), "mozilla public license v 2 0 to the terms of the"]
    found = {row.doc_id: [(hit.label, hit.start) for hit in row.templates] for row in scan_licenses(corpus(spark, texts)).collect()}
    assert found == {0: [("mpl-2.0", 3)], 1: []}
