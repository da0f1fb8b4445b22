"""Find licence notices in documents.

Text is read in overlapping windows about as long as the notice. MinHash values of a window, one
band each, retrieve notices that could be in it; a notice counts if enough of its word shingles
really are in the document there. Punctuation around words doesn't count, nor do comment marks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.words import Texts, mix, ngrams, read_texts, slices, word_hashes

#: Usual short notices and headers of source files, and the whole texts of licences. A caller can pass others.
NOTICES = {
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "lgpl-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
} | {f"{x.name.removesuffix('.txt')}-text": x.read_text("utf-8") for x in sorted((files("dwellwise.llm") / "notices").iterdir(), key=lambda x: x.name)}

SHINGLE, CONTAINED = 5, 0.8
#: A window holds at most 4.2 times a notice's shingles, so a notice of which 80 % is there shares a
#: fifth of them; 48 bands of one value each then miss it once in 20,000 times.
BANDS = 48
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _bare_words(column: pa.Array) -> tuple[Texts, np.ndarray]:
    """Words from their first letter or digit to their last, and the place of each among all words of its text."""
    t = read_texts(column, lower=True)
    plain = _PLAIN[t.data]
    # Typographic quotes, dashes and bullets (U+2000 to U+203F), and signs such as the copyright sign (U+0080 to U+00BF).
    for lead, following, size in ((0xE2, 0x80, 3), (0xC2, None, 2)):
        at = np.flatnonzero(t.data[:-1] == lead)
        at = at if following is None else at[t.data[at + 1] == following]
        for i in range(size):
            plain[at + i] = False
    inside = np.flatnonzero(plain)
    low, high = np.searchsorted(inside, t.starts), np.searchsorted(inside, t.ends)
    some = low < high
    doc = t.doc[some]
    bare = Texts(t.data, t.offsets, inside[low[some]], inside[high[some] - 1] + 1, np.searchsorted(doc, np.arange(len(t.offsets))), doc)
    return bare, (np.arange(len(t.doc)) - t.first[t.doc])[some]


def _value(shingles: np.ndarray, band: int) -> np.ndarray:
    x = shingles * _SEEDS[band]
    return x ^ (x >> np.uint64(29))


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row for each document and notice in it: doc_id, notice, first_word and share of its shingles found.

    A notice of fewer than five words is one shingle. A-Z match in either case. Licences that share
    most of their words are all given; the share tells which it is. Null texts have none;
    rows that repeat a document are scanned each. The notices go to every worker: a list, not a table.
    """
    grouped: dict[tuple[int, int], list[tuple[str, np.ndarray]]] = defaultdict(list)
    for name, text in notices.items():
        t, _ = _bare_words(pa.array([text], pa.string()))
        n = min(SHINGLE, len(t.doc))
        if n:
            own = np.unique(ngrams(t, word_hashes(t), n)[1])
            grouped[n, 1 << (len(own) - 1).bit_length()].append((name, own))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            t, place = _bare_words(batch.column("text"))
            hashes, ids, found = word_hashes(t), batch.column("doc_id").to_pylist(), {}
            for n in {n for n, _ in grouped}:
                at, values = ngrams(t, hashes, n)
                steps = sorted(step for k, step in grouped if k == n)
                if not len(at):
                    continue
                hits = {(step, i): [] for step in steps for i in range(len(grouped[n, step]))}
                for i, (_, own) in enumerate(grouped.get((n, 1), ())):
                    hits[1, i].append(np.flatnonzero(values == own[0]))
                steps = [step for step in steps if step > 1]
                for band in range(BANDS if steps else 0):
                    least, width = _value(values, band), 1
                    for step in steps:
                        if step > width:  # from minima of short stretches to those of longer ones
                            least = np.minimum.reduceat(least, np.arange(0, len(least), step // width))
                            width = step
                        window = np.minimum(least, np.append(least[1:], least[-1]))
                        for i, (_, own) in enumerate(grouped[n, step]):
                            hits[step, i].append(np.flatnonzero(window == _value(own, band).min()))
                for (step, i), windows in hits.items():
                    name, own = grouped[n, step][i]
                    for w in np.unique(np.concatenate(windows)).tolist():
                        # The notice may begin or end next to the window that retrieved it.
                        part = slice(max(0, (w - 1) * step), (w + 3) * step)
                        there = np.flatnonzero(np.isin(values[part], own)) + part.start
                        for d in np.unique(t.doc[at[there]]).tolist():
                            mine = there[t.doc[at[there]] == d]
                            share = len(np.unique(values[mine])) / len(own)
                            if share >= CONTAINED:
                                first = int(place[at[mine[0]]])
                                old = found.get((d, name), (first, share))
                                found[d, name] = (min(old[0], first), max(old[1], share))
            rows = [(ids[d], name, first, share) for (d, name), (first, share) in sorted(found.items())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.float64()))], ["doc_id", "notice", "first_word", "share"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, notice string, first_word long, share double")
