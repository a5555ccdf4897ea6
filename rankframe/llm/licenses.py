"""Licence recognition by sentences.

Sentences of licences and licence notices have identifiers. Texts are compared word by word, without
case, punctuation or line breaks, and only whole sentences count. A sentence may leave room for a name. The identifiers found in a text, in
order, are then matched against rules, each a sequence of identifiers; earlier rules go first, so a full
licence text is not reported again as its single sentences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.llm.arrays import LETTER_WORD, byte_set, per_chunk, window_codes, words_of

#: Stands once within a sentence for a name of any length, which may not span an empty line.
NAME = "{name}"

#: Known sentences by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "lgpl3-free": "This {name} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl21-free": "This {name} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl2-free": "This {name} is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-free": "This {name} is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-name": "Distributed under the Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "epl2-title": "Eclipse Public License - v 2.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc0": "To the extent possible under law, the author has dedicated all copyright and related rights to this work to the public domain worldwide.",
}

#: Licences by the sentences that state them, in the order of the rules.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-warranty")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-author")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("LGPL-2.0-or-later", ("lgpl2-free",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-or-later", ("agpl-free",)),
    ("MPL-2.0", ("mpl2-header",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-name",)),
    ("BSL-1.0", ("boost-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC0-1.0", ("cc0",)),
]

#: Bytes between words that may end a sentence: line breaks, and ``! . : ; ?``.
_SENTENCE_END = byte_set((0x0A, 0x0A), (0x0D, 0x0D), (0x21, 0x21), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))


def match_rules(found: list[str], rules=RULES) -> list[tuple[str, int]]:
    """The licences of a sequence of identifiers, each with the place of its first sentence."""
    result, at = [], 0
    while at < len(found):
        for license_name, sentences in rules:
            if tuple(found[at:at + len(sentences)]) == sentences:
                result.append((license_name, at))
                at += len(sentences)
                break
        else:
            at += 1
    return result


def find_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules=RULES) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``) the licence ``sentences`` found and the ``licenses``.

    Each licence has the word number at which it starts. Repeated rows and licences are all reported; a
    null or empty text has none.
    """
    names = list(sentences)
    parts = [(i, k, x) for i, s in enumerate(sentences.values()) for k, x in enumerate(s.split(NAME))]
    known = words_of(pa.array([x for _, _, x in parts]), LETTER_WORD, lower=True)
    named = {i for i, k, _ in parts if k}
    by_length = defaultdict(lambda: defaultdict(list))
    for (i, k, _), first, count in zip(parts, known.first, known.counts):
        by_length[int(count)][int(window_codes(known.code[first:first + count], int(count))[0])].append((i, k))
    by_length = {length: dict(codes) for length, codes in by_length.items()}

    def scan(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(chunk.column("text"), LETTER_WORD, lower=True)
        ends = np.append(0, np.cumsum(_SENTENCE_END[words.data]))
        n = len(words.code)
        border = np.ones(n + 1, bool)  # does a sentence start at this word?
        border[1:n] = ends[words.start[1:]] > ends[words.end[:-1]]
        border[words.first] = True
        hits, heads, tails = [], defaultdict(list), []
        for length, codes in by_length.items():
            windows = window_codes(words.code, length)
            for at in np.flatnonzero(np.isin(windows, np.fromiter(codes, np.uint64))):
                for i, part in codes[int(windows[at])]:
                    if i not in named:
                        if border[at] and border[at + length]:
                            hits.append((int(at), i))
                    elif part and border[at + length]:
                        tails.append((int(at), i))
                    elif not part and border[at]:
                        heads[i].append((int(at), int(at) + length))
        breaks = np.array([x.start() for x in re.finditer(rb"\n[ \t\r]*(?=\n)", words.data)] if tails else [], np.int64)
        for at, i in tails:  # the name stands between the end of the nearest head and the tail
            before = bisect_left(heads[i], at, key=lambda head: head[1]) - 1
            if before >= 0:
                start, end = heads[i][before]
                split = np.diff(np.searchsorted(breaks, [words.end[end - 1], words.start[at]]))[0] > 0
                if not split and words.row_of(start) == words.row_of(at):
                    hits.append((start, i))
        found = [[] for _ in range(chunk.num_rows)]
        for at, i in sorted(hits):
            found[int(words.row_of(at))].append((names[i], at))
        licenses = [[{"license": name, "word": x[i][1] - int(words.first[row])}
                     for name, i in match_rules([s for s, _ in x], rules)] for row, x in enumerate(found)]
        return pa.record_batch(
            [chunk.column("doc_id"), pa.array([[s for s, _ in x] for x in found], pa.list_(pa.string())),
             pa.array(licenses, pa.list_(pa.struct([("license", pa.string()), ("word", pa.int64())])))],
            names=["doc_id", "sentences", "licenses"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_chunk(scan), "doc_id long, sentences array<string>, licenses array<struct<license:string,word:long>>")
