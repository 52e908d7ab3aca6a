"""Licence notices in documents, found by conditional compression.

Around licence terms, runs of three words that a licence wording has too show where it may
stand, across line ends and comment signs. That stretch is compressed alone and with the
wording as a raw zstandard dictionary. Every wording that saves enough is confirmed by its
exact differences from the stretch: few words may be missing, and none that names a licence
or a version may be missing or added. Numbers of clauses don't count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.worker import bound_batches, worker_state

# Wordings by licence identifier: short notices and the opening of the longer ones.
WORDINGS = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "GPL-3.0": [
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any "
        "later version.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any "
        "later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
}
# Words that tell one licence from another; numbers count as well.
NAMING = frozenset("apache mit gnu general lesser affero bsd cc by sa nc nd attribution sharealike noncommercial noderivatives neither mozilla eclipse isc boost".split())
TERMS = re.compile(r"licen[sc]e|permission is hereby|redistribut|permission to use|public domain|creative commons|\bCC ?(?:BY|0)", re.IGNORECASE)
REACH = 1_500  # characters kept on both sides of a term, more than the longest wording has
RUN = 3  # words in a run
LEAST_RUNS = 0.3  # share of a wording's runs that a stretch must have to be looked at
LEAST_SAVING = 0.3
LEAST_COVERED = 0.9
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.IGNORECASE | re.ASCII)
# An added number after one of these is a version, elsewhere that of a clause.
VERSIONED = frozenset("version versions v license licence gpl lgpl agpl apache mpl by sa nc nd".split())


def terms_of(text: str) -> list[str]:
    return [x.lower() for x in TERM.findall(text)]


class Wording:
    def __init__(self, licence: str, text: str):
        self.licence, self.words = licence, terms_of(text)
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary, write_content_size=False)

    def compare(self, words: list[str]) -> tuple[int, int, list[str], list[str]]:
        """Where this wording begins and ends in a stretch of words, which of its words are
        missing there, and which are added in between, without numbers of clauses."""
        same = [x for x in SequenceMatcher(None, self.words, words, autojunk=False).get_matching_blocks() if x.size]
        if not same:
            return 0, 0, self.words, []
        kept = {i for x in same for i in range(x.a, x.a + x.size)}
        matched = {i for x in same for i in range(x.b, x.b + x.size)}
        start, end = same[0].b, same[-1].b + same[-1].size
        added = [words[i] for i in range(start, end) if i not in matched
                 and not (words[i].isdigit() and len(words[i]) < 3 and words[i - 1] not in VERSIONED)]
        return start, end, [w for i, w in enumerate(self.words) if i not in kept], added


def load_wordings() -> tuple:
    plain = zstandard.ZstdCompressor(level=19, write_content_size=False)
    wordings = [Wording(licence, text) for licence, texts in WORDINGS.items() for text in texts]
    runs = defaultdict(list)
    for k, wording in enumerate(wordings):
        for i in range(len(wording.words) - RUN + 1):
            runs[tuple(wording.words[i:i + RUN])].append((k, i))
    return plain, wordings, dict(runs)


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around licence terms; those that touch are one."""
    start = end = None
    for term in TERMS.finditer(text):
        if end is not None and term.start() - REACH > end:
            yield start, end
            start = None
        start = max(0, term.start() - REACH) if start is None else start
        end = min(len(text), term.end() + REACH)
    if end is not None:
        yield start, end


def places(words: list[str], wordings: list[Wording], runs: dict) -> Iterator[tuple[Wording, int, int]]:
    """Wordings with the stretches of words in which they may stand."""
    begins = defaultdict(list)
    for at, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
        for k, i in runs.get(run, ()):
            begins[k].append((at - i, i))
    for k, found in begins.items():
        wording = wordings[k]
        size = len(wording.words)
        slack, group = size // 5, []
        for begin, i in [*sorted(found), (len(words) + size + slack, 0)]:
            if group and begin - group[-1][0] > slack:
                if len({x for _, x in group}) >= LEAST_RUNS * (size - RUN + 1):
                    yield wording, max(0, group[0][0]), min(len(words), group[-1][0] + size)
                group = []
            group.append((begin, i))


def licences_in(text: str | None) -> list[tuple[int, int, str, float, str]]:
    """Confirmed notices of a text: start, end, licence, share of bytes saved, missing words.
    Of notices of one licence that overlap, the longest stays."""
    plain, wordings, runs = worker_state("licence wordings", load_wordings)
    found = []
    for begin, stop in passages(text or ""):
        spans = [(begin + x.start(), begin + x.end()) for x in TERM.finditer(text[begin:stop])]
        words = [text[a:b].lower() for a, b in spans]
        for wording, low, high in places(words, wordings, runs):
            first, last, missing, added = wording.compare(words[low:high])
            if len(missing) > (1 - LEAST_COVERED) * len(wording.words) or any(w in NAMING or w[0].isdigit() for w in missing + added):
                continue
            start, end = spans[low + first][0], spans[low + last - 1][1]
            data = " ".join(text[start:end].split()).encode("utf-8")
            alone = len(plain.compress(data))
            saving = (alone - len(wording.compressor.compress(data))) / alone
            if saving >= LEAST_SAVING:
                found.append((start, end, wording.licence, float(saving), " ".join(missing)))
    kept, ends = [], {}
    for notice in sorted(found, key=lambda x: (x[2], x[0], -x[1])):
        if notice[0] >= ends.get(notice[2], 0):
            kept.append(notice)
            ends[notice[2]] = notice[1]
    return sorted(kept, key=lambda x: (x[0], -x[3]))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Per document doc_id, licences (distinct identifiers in order) and notices (start, end,
    licence, saving, missing). Documents without a notice have empty lists."""
    bound_batches(documents.sparkSession)
    notice = "array<struct<start:int,end:int,licence:string,saving:double,missing:string>>"

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("start", "end", "licence", "saving", "missing")
        for frame in frames:
            found = [licences_in(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "licences": [sorted({x[2] for x in f}) for f in found],
                                "notices": [[dict(zip(names, x)) for x in f] for f in found]})

    return documents.select("doc_id", "text").mapInPandas(scan, f"doc_id long, licences array<string>, notices {notice}")


def licence_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", F.array_join("licences", ",").alias("licences"), F.size("notices").alias("n_notices"))
