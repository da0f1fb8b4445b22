"""The tree of shared beginnings against a plain tree of made-up conversations."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from dwellwise.llm.prefix_tree import gather_turns, prefix_tree


def plain(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    out, found = [], {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(found[c][0] for c in below[node]) or 1
        saved = sum(found[c][1] for c in below[node])
        saved += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if convs[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_plain_tree(spark, partitions):
    rng = np.random.default_rng(6)
    convs = {int(c): tuple((str(rng.choice(["user", "bot"])), str(rng.choice(["a", "é", ""]))) for _ in range(rng.integers(1, 5))) for c in rng.permutation(150)}
    convs |= {c: (("user", "hello"), ("bot", "hi"), ("user", "hello")) for c in range(200, 320)}  # many copies
    convs |= {c: (("user", "hello"), ("bot", f"{c}")) for c in range(400, 430)}
    convs[500] = (("user", "x"),) * 600
    rows = [(c, i if i else None, role or None, text or None, 0) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    frame = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))
    frame = frame.unionByName(frame.limit(1).selectExpr("-5L as conv_id", "slice(turns, 1, 0) as turns"))
    convs[-5] = ()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((tuple(r) for r in prefix_tree(frame).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == plain(convs)


def test_empty_table(spark):
    assert prefix_tree(gather_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
