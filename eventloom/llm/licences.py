"""Licence notices in text, found by their word pairs."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.tables import read_table

PERCENT = 80
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
)
_BSD_TWO = _BSD + (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the "
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
# Usual wordings of notices and file headers, by SPDX identifier; an identifier
# without version or clauses stands for notices that do not tell them.  Words in
# [[ ]] tell a licence from its relatives: a notice must have them all.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the [[Apache]] License, Version [[2.0]] (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "[[Apache License Version 2.0, January 2004]]",
    ],
    "MIT": [_MIT + ", [[subject to the following conditions]]:"],
    "MIT-0": [_MIT + ". THE [[SOFTWARE IS PROVIDED]] \"AS IS\""],
    "GPL-3.0": [
        "This work is licensed under the [[GNU General Public License]], [[version 3]].",
        "This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU General Public License]] as published "
        "by the Free Software Foundation, either [[version 3]] of the License, or (at your option) any later version.",
        "[[GNU General Public License Version 3, 29 June 2007]]",
    ],
    "GPL-2.0": ["[[GNU General Public License Version 2, June 1991]]"],
    "LGPL-2.1": ["[[GNU Lesser General Public License Version 2.1, February 1999]]"],
    "LGPL-3.0": ["[[GNU Lesser General Public License Version 3, 29 June 2007]]"],
    "AGPL-3.0": ["[[GNU Affero General Public License Version 3, 19 November 2007]]"],
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD_TWO + "[[distribution. THIS SOFTWARE]] IS PROVIDED"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a [[BSD]]-style license that can be found in the LICENSE file.",
        _BSD_TWO + "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[[endorse or promote products]] derived from this software without specific prior written permission.",
    ],
    "BSD-4-Clause": [
        _BSD_TWO + "distribution. 3. All [[advertising materials]] mentioning features or use of this software must display the following acknowledgement:",
    ],
    "ISC": [_ISC + ", [[provided that the above copyright notice]] and this permission notice appear in all copies."],
    "0BSD": [_ISC + ". [[THE SOFTWARE IS PROVIDED]] \"AS IS\""],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [[Mozilla]] Public License, v. [[2.0]].",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the [[Mozilla]] Public License Version [[1.1]] (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "Unlicense": ["This is free and unencumbered software [[released into the public domain]]."],
    "BSL-1.0": ["Distributed under the [[Boost Software License]], Version 1.0."],
}
# Names of licences as short notices give them.
_NAMES = {
    "Apache-2.0": ["the [[Apache]] License, Version [[2.0]]", "the [[Apache License 2.0]]", "the [[Apache 2.0]] License"],
    "Apache-1.1": ["the [[Apache]] License, Version [[1.1]]"],
    "MIT": ["the [[MIT]] License"],
    "MIT-0": ["the [[MIT-0]] License", "the [[MIT No Attribution]] License"],
    "ISC": ["the [[ISC]] License"],
    "0BSD": ["the [[0BSD]] License", "the [[Zero-Clause BSD]] License"],
    "BSD": ["the [[BSD]] License"],
    "BSD-2-Clause": ["the [[BSD 2-Clause]] License", "the [[2-Clause BSD]] License", "the [[Simplified BSD]] License"],
    "BSD-3-Clause": ["the [[BSD 3-Clause]] License", "the [[3-Clause BSD]] License", "the [[New BSD]] License", "the [[Modified BSD]] License"],
    "MPL-2.0": ["the [[Mozilla]] Public License, Version [[2.0]]", "the [[Mozilla Public License 2.0]]"],
    "MPL-1.1": ["the [[Mozilla]] Public License, Version [[1.1]]"],
    "EPL-2.0": ["the [[Eclipse]] Public License, Version [[2.0]]", "the [[Eclipse Public License 2.0]]"],
    "EPL-1.0": ["the [[Eclipse]] Public License, Version [[1.0]]", "the [[Eclipse Public License 1.0]]"],
    "BSL-1.0": ["the [[Boost Software License]]"],
    "Artistic-2.0": ["the [[Artistic]] License [[2.0]]"],
    "Zlib": ["the [[zlib]] License"],
    "Unlicense": ["the [[Unlicense]]"],
    "CC0-1.0": ["[[CC0]] 1.0", "a Creative Commons [[CC0]] 1.0 Universal License"],
}
_GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _add_families() -> None:
    """Add the versions of the GNU and Creative Commons licences, then the short notices of all names."""
    for short, kind, versions in _GNU:
        full = f"GNU {kind} Public License"
        _NAMES.setdefault(short, []).extend([f"the [[{full}]]", f"the [[{short}]]", f"the [[GNU {short}]]"])
        for v in versions:
            name = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            _NAMES.setdefault(name, []).extend([f"the [[{full}]], [[version {v}]]", f"the [[{full} v{v}]]", f"the [[{short}v{v}]]",
                                                f"the [[{short} v{v}]]", f"the [[{short}]] [[version {v}]]", f"the [[{short} {v}]]"])
            grant = f"is free software; you can redistribute it and/or modify it under the terms of the [[{full}]]"
            TEMPLATES.setdefault(name, []).extend([
                f"{grant} as published by the Free Software Foundation; either [[version {v}]] of the License, or (at your option) any later version.",
                f"{grant} [[version {v}]] as published by the Free Software Foundation.",
            ])
    for short, full in _CREATIVE_COMMONS.items():
        _NAMES[f"CC-{short}"] = [f"[[CC {short}]]", f"a Creative Commons [[{full} License]]"]
        for v, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            _NAMES[f"CC-{short}-{v}"] = [f"[[CC {short} {v}]]", f"a Creative Commons [[{full} {v}]] {area} License"]
    for name, ways in _NAMES.items():
        forms = ("Licensed under {}.", "Released under {}.", "Licensed under the terms of {}.")
        TEMPLATES.setdefault(name, []).extend(form.format(way) for way in ways for form in forms)


_add_families()
_WORDING = "struct<licence:string,pairs:array<string>,repeated:array<struct<pair:string,times:int>>,size:int,agree:int,differ:int,marks:array<string>>"


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _wording(licence: str, text: str, percent: int) -> dict:
    """Word pairs of a wording, how many of them a notice must have, and its marks.

    A coefficient 2c / (n + m) with c at most min(n, m) bounds n from below, and
    so c.  ``differ`` counts different pairs.
    """
    words = _words(text)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    counts, m = Counter(pairs), len(pairs)
    least = -(-percent * m // (200 - percent))  # of n
    agree = -(-percent * (least + m) // 200)
    return {"licence": licence, "pairs": list(counts), "repeated": [{"pair": p, "times": n} for p, n in counts.items() if n > 1], "size": m,
            "agree": agree, "differ": agree - (m - len(counts)), "marks": [f" {' '.join(_words(x))} " for x in re.findall(r"\[\[(.*?)\]\]", text)]}


def _signs(wording: dict) -> set[str]:
    """Long words of which every notice of this wording has one: it lacks fewer pairs than are chosen here."""
    chosen = sorted(wording["pairs"], key=len, reverse=True)[: len(wording["pairs"]) - max(wording["differ"], 1) + 1]
    return {max(p.split(), key=len) for p in chosen}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def _within(part: Column, whole: Column) -> Column:
    """Whether ``whole`` has the words of ``part`` in a row."""
    return F.contains(F.concat(F.lit(" "), whole, F.lit(" ")), F.concat(F.lit(" "), part, F.lit(" ")))


def _marked(passage: Column, wording: Column) -> Column:
    return F.forall(wording["marks"], lambda m: F.contains(F.concat(F.lit(" "), passage, F.lit(" ")), m))


def _shared(own: Column, wording: Column) -> Column:
    """How many word pairs passage and wording have in common, repeated ones as often as both have them."""
    return F.aggregate(wording["repeated"], F.size(F.array_intersect(own, wording["pairs"])), lambda n, r: n + F.greatest(
        F.least(F.size(F.filter(own, lambda x: x == r["pair"])), r["times"]) - 1, F.lit(0)))


def _passages(plain: Column) -> Column:
    """Different lines and paragraphs, their words parted by single spaces."""
    lines = F.transform(F.split(plain, "\n", -1), lambda p: F.trim(p))
    paragraphs = F.transform(F.split(plain, r"\n *\n", -1), lambda p: F.trim(F.regexp_replace(p, r"[ \n]++", " ")))
    return F.array_distinct(F.concat(lines, paragraphs))


def _whole(plain: Column, near: Column, longest: int, percent: int) -> Column:
    """Lines and paragraphs that are notices as a whole, each with its best wording."""

    def best(passage: Column) -> Column:
        def score(own: Column) -> Column:
            scores = F.transform(near, lambda t: _with(_shared(own, t), lambda c: F.when(
                (200 * c >= percent * (F.size(own) + t["size"])) & _marked(passage, t),
                F.struct((2 * c / (F.size(own) + t["size"])).alias("score"), t["licence"].alias("licence"), passage.alias("passage")))))
            return F.array_max(scores)

        return _with(_pairs(F.split(passage, " ", -1)), score)

    sized = F.filter(_passages(plain), lambda p: (F.char_length(p) - F.char_length(F.replace(p, F.lit(" "), F.lit("")))).between(1, longest))
    return F.filter(F.transform(sized, best), lambda x: x.isNotNull())


def _windows(words: Column, spots: Column, near: Column, percent: int) -> Column:
    """Notices among other words, best ones first.

    A window starts at any pair of the wording, is as long as the wording at
    most and ends with the last pair of the wording in it.
    """

    def of_wording(t: Column) -> Column:
        def of_hits(hits: Column) -> Column:
            def window(hit: Column, k: Column) -> Column:
                def scored(inside: Column) -> Column:
                    n = F.element_at(inside, -1)["at"] - hit["at"] + 1
                    c = _shared(F.transform(inside, lambda x: x["pair"]), t)
                    return F.struct(c.alias("shared"), (2 * c / (n + t["size"])).alias("score"), t["licence"].alias("licence"), hit["at"].alias("start"),
                                    (hit["at"] + n).alias("end"), F.array_join(F.slice(words, hit["at"] + 1, n + 1), " ").alias("passage"))

                inside = F.filter(F.slice(hits, k + 1, t["size"]), lambda x: x["at"] < hit["at"] + t["size"])
                return F.when(F.get(hits, k + t["agree"] - 1)["at"] < hit["at"] + t["size"], _with(inside, scored))

            return F.filter(F.transform(hits, window), lambda x: (100 * x["score"] >= percent) & _marked(x["passage"], t))

        return _with(F.filter(spots, lambda s: F.array_contains(t["pairs"], s["pair"])), of_hits)

    return F.reverse(F.array_sort(F.flatten(F.transform(near, of_wording))))


def _apart(windows: Column) -> Column:
    """Of windows that share words only the first."""
    return F.aggregate(windows, F.slice(windows, 1, 0), lambda taken, w: F.when(
        F.exists(taken, lambda t: (t["start"] <= w["end"]) & (w["start"] <= t["end"])), taken).otherwise(F.concat(taken, F.array(w))))


def _merged(whole: Column, windows: Column, taken: Column) -> Column:
    """Whole passages, unless another licence explains their words better, and the windows outside them."""

    def of(passage: Column, some: Column) -> Column:
        return F.exists(some, lambda w: (w["licence"] == passage["licence"]) & _within(w["passage"], passage["passage"]))

    def merge(kept: Column) -> Column:
        rest = F.filter(taken, lambda w: ~F.exists(kept, lambda p: (w["licence"] == p["licence"]) & _within(w["passage"], p["passage"])))
        return F.array_distinct(F.concat(kept, F.transform(rest, lambda w: F.struct(w["score"], w["licence"], w["passage"]))))

    return _with(F.filter(whole, lambda p: of(p, taken) | ~of(p, windows)), merge)


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, percent: int = PERCENT) -> DataFrame:
    """Find licence notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    line, each paragraph (up to a blank line) and each run of words as long as
    a wording is compared with the wordings in ``templates`` (by default
    ``TEMPLATES``): it is a notice if the Dice coefficient of the word pairs is
    ``percent`` hundredths at least and it has all words that the wording puts
    in ``[[ ]]``.  Of runs that share words the one with most pairs in common
    with its wording counts, and only outside lines and paragraphs that are
    notices of the same licence.

    Returns a row per input row: ``doc_id``, ``licences`` (different
    identifiers found, by name, joined by commas; empty if there are none) and
    ``notices``, an array of ``score``, ``licence`` and ``passage`` (normalised)
    with the best wording of each different passage; of equally good ones the
    last identifier by name.  Null and empty texts have no notices.
    """
    wordings = [_wording(name, text, percent) for name, texts in (templates or TEMPLATES).items() for text in texts if len(_words(text)) > 1]
    if not wordings:
        raise ValueError("no wording has two words")
    known = F.lit(sorted({p for w in wordings for p in w["pairs"]}))
    signs = F.lit(sorted(set().union(*map(_signs, wordings))))
    table = F.from_json(F.lit(json.dumps(wordings)), f"array<{_WORDING}>")
    longest = max(w["size"] for w in wordings) * (200 - percent) // percent
    none = F.array().cast("array<struct<score:double,licence:string,passage:string>>")

    def search(plain: Column, words: Column) -> Column:
        def among(own: Column, have: Column) -> Column:
            near = F.filter(table, lambda t: (F.size(F.array_intersect(t["pairs"], have)) >= t["differ"]) & _marked(F.array_join(words, " "), t))
            spots = F.filter(F.transform(own, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda s: F.array_contains(have, s["pair"]))
            return _with(near, lambda t: F.when(F.size(t) > 0, _with(_windows(words, spots, t, percent), lambda w: _merged(
                _whole(plain, t, longest, percent), w, _apart(w)))).otherwise(none))

        return _with(_pairs(words), lambda own: _with(F.array_intersect(own, known), lambda have: among(own, have)))

    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}\n]++", " ")
    notices = _with(plain, lambda p: _with(F.split(F.trim(F.regexp_replace(p, r"[ \n]++", " ")), " ", -1), lambda w: F.when(
        (F.size(w) > 1) & F.arrays_overlap(w, signs), search(p, w)).otherwise(none)))
    found = docs.select("doc_id", notices.alias("notices"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct(F.col("notices.licence"))), ",").alias("licences"), "notices")


def run_find_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_table(spark, base_dir, "documents"))
