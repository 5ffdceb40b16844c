"""Secrets, licences, language and chat formatting on small made-up texts."""

import re

import pytest

from eventloom.llm.chat import format_conversations
from eventloom.llm.credentials import find_secrets
from eventloom.llm.language_id import identify, train
from eventloom.llm.licences import TEMPLATES, find_licences

# All credentials below are invented for these tests.
SECRETS = [
    (1, 'Password = "hunter2hunter2" and token=short', "assign:0:26"),
    (2, "token=secret: abcdefgh12", ""),  # the short value uses up the second keyword
    (3, "😀 AKIAABCDEFGHIJKL AKIASHORT " + "0a" * 16, "access:2:18,hex:29:61"),
    (4, "client_id: bobby then " + "Ab1" * 14, "identifier:0:16,key:22:64"),
    (5, "Ab1" * 14, ""),
    (6, "client_id: bobby " + "word " * 200 + "Ab1" * 14, ""),
    (7, None, ""),
    (8, "", ""),
    (9, "api-key=12345678 apikey=12345678 api_key:'12345678'", "assign:17:32,assign:33:50"),
    (10, "https://db.example/x secret: s3cr3ts3cr3t", "endpoint:0:20,assign:21:41"),
    (11, "Ab1+" * 400 + "\nclient_id: bobby", "key:0:1600,identifier:1601:1617"),
    (12, "https://db.example/" + "x" * 1000 + " secret: s3cr3ts3cr3t", "endpoint:0:1019,assign:1020:1040"),
    (13, "client_id: bobby" + " " * 400 + "Ab1+" * 400, "identifier:0:16,key:416:2016"),
    (14, "client_id: bobby" + " " * 401 + "Ab1+" * 400, ""),
]


def test_secrets_and_linked_parts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in SECRETS], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in find_secrets(docs).collect()}
    assert {i: r["spans"] for i, r in found.items()} == {i: s for i, _, s in SECRETS}
    assert (found[3]["n_assign"], found[3]["n_access"], found[3]["n_hex"]) == (0, 1, 1)
    assert found[4]["base_spans"] == ""
    assert find_secrets(docs.where("false")).collect() == []


def test_secrets_of_a_text_with_very_many(spark):
    text = "token=abcdefgh1 " * 20_000  # made up, too
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["base_spans"] == ",".join(f"assign:{i}:{i + 15}" for i in range(0, 320_000, 16))


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in identify(docs, train(docs)).collect()] == [("und", 0.0, False)]
    assert identify(docs.where("false"), train(docs.where("false"))).collect() == []


def test_licences_in_lines_and_paragraphs(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT license!\nMore text.", "MIT"),
        (2, "x\n\n" + TEMPLATES["GPL-3.0"][1].replace(" of ", "\nof ") + "\n\ny", "GPL-3.0"),
        (3, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0,CC-BY-NC-4.0"),
        (4, "The licence of the museum was not renewed under the new version of the law.", ""),
        (5, None, ""), (6, "", ""), (7, "word " * 50_000, ""),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, passage int")
    assert {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()} == {i: x for i, _, x in rows}


def test_licence_score_is_the_dice_coefficient_of_word_pairs(spark):
    docs = spark.createDataFrame([(1, "a b c d e x"), (2, "a b c x y z"), (3, "a b a b a b")], "doc_id long, text string")
    found = {r["doc_id"]: [n["score"] for n in r["notices"]] for r in find_licences(docs, {"own": ["A b, c d e", "a b a b a"]}).collect()}
    assert found == {1: [pytest.approx(8 / 9)], 2: [], 3: [pytest.approx(8 / 9)]}


def test_licences_among_other_words(spark):
    rows = [
        (1, "Copyright 2020 Foo. Licensed under the MIT License.", "MIT"),
        (2, "Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (3, "word " * 500 + "and all of it is released under the MIT License, " + "word " * 500 + "licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0,MIT"),
        (4, "The museum is licensed under the law of the city to sell tea, and the MIT has a licence.", ""),
    ]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()} == {i: x for i, _, x in rows}


def test_licences_and_their_relatives(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons {} License."
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clauses = ("\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
               "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
               "the documentation and/or other materials provided with the distribution.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.\n")
    disclaimer = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    rows = [
        (gnu.format("program", "General", "2"), "GPL-2.0"), (gnu.format("program", "General", "3"), "GPL-3.0"),
        (gnu.format("library", "Lesser General", "2.1"), "LGPL-2.1"), (gnu.format("library", "Lesser General", "3"), "LGPL-3.0"),
        (gnu.format("program", "Affero General", "3"), "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("Licensed under the GNU General Public License.", "GPL"),
        (commons.format("Attribution-NonCommercial-NoDerivatives 4.0 International"), "CC-BY-NC-ND-4.0"),
        (commons.format("Attribution-NonCommercial 4.0 International"), "CC-BY-NC-4.0"), (commons.format("Attribution 3.0 Unported"), "CC-BY-3.0"),
        (opening, "BSD"), (opening + clauses + disclaimer, "BSD-2-Clause"), (opening + clauses + third + disclaimer, "BSD-3-Clause"),
        ("Copyright 2020 Foo. " + opening + clauses + disclaimer, "BSD-2-Clause"),
        ("This project is licensed under the terms of the ISC license.", "ISC"), ("This project is licensed under the terms of the Foo license.", ""),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()} == {i: x for i, (_, x) in enumerate(rows)}


def test_language_of_held_out_texts(spark):
    words = {"aa": "sol mar luna rio casa", "bb": "zug berg wald zeit haus", "cc": "kivi talo vesi puu jarvi"}  # made-up samples
    rows = [(f"{x} {y} {z}" * 4, lang) for lang, some in words.items() for x in some.split() for y in some.split() for z in some.split()]
    model = train(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    tests = [(1, "luna casa mar rio", "aa"), (2, "wald zeit berg haus", "bb"), (3, "talo puu vesi " * 40_000, "cc"), (4, None, "und"), (5, "12 !?", "und"), (6, "", "und")]
    found = {r["doc_id"]: r for r in identify(spark.createDataFrame([(i, t, 0.5) for i, t, _ in tests], "doc_id long, text string, score double"), model).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: x for i, _, x in tests}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["accepted"] for i in range(1, 7)] == [True, True, True, False, False, False]
    foreign = identify(spark.createDataFrame([("это совсем другой язык и другие буквы " * 5,)], "text string"), model).first()
    assert not foreign["accepted"]


def test_conversations_keep_their_longest_form(spark):
    # Invented chat turns.
    chats = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hey"], 5: ["hi", "hello", "bye"], 6: [None], 7: ["hello", "hi"]}
    rows = [(c, k, "user" if k % 2 == 0 else "assistant", t, "x") for c, turns in chats.items() for k, t in enumerate(turns)]
    rows += [(8, None, None, "<|im_end|>", "x"), (None, 0, "user", "lost", "x")]
    found = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, hash string")).collect()}
    assert set(found) == {3, 4, 6, 7, 8}
    assert found[4]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhey<|im_end|>\n"
    assert found[3]["n_turns"] == 3
    assert len(re.findall("<[|]im_end", found[8]["text"])) == 1
