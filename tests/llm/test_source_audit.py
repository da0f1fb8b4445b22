"""Differences between sources, against plain counting of made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dwellwise.llm.source_audit import audit_sources


def plain(rows, least, top=50):
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(words)
        found[lang or ""].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in found[lang].items() if n >= least]
        own = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        every = shares(sum(own.values(), Counter()))
        price = {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(sum(abs(price[s][t] - price[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(price[s][t] - every[t], t) for t in kept if own[s][t] and price[s][t] > every[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(values[:limit])]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [50_000, 7])
def test_equals_plain_counts(spark, block_terms):
    rng = np.random.default_rng(8)
    words = [*"The river Stone window été ÉTÉ x y z über don't 12ab a-b".split(), *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30), p=np.arange(1, len(words) + 1) / sum(range(len(words) + 1)))), rng.choice(["en", "fr"]), rng.choice(["a", "b", "c", "B"])) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "xx", None), ("only here", None, "a"), ("\x7f@[`{", "en", "b"), ("river " * 40_000, "en", "a"), *[("same text twice", "fr", "a")] * 2]
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, n long").repartition(3)
    got = sorted(tuple(r) for r in audit_sources(frame, least_docs=5, block_terms=block_terms).collect())
    assert got == plain(rows, 5)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
